"""Declared schemas of the landing export, the layers and the star schema."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(12, 2)
RATING = DecimalType(3, 2)
TOTAL = DecimalType(38, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, TS = StringType(), LongType(), IntegerType(), TimestampType()

ORDER_DOCS = _schema(
    ("doc_seq", L), ("mongo_id", S), ("payload", S), ("source_collection", S), ("landed_at", TS)
)

ORDER_DOC_CHANGES = _schema(
    ("change_id", L), ("op", S), ("order_id", S), ("payload", S), ("changed_at", TS), ("received_at", TS)
)

BATCH_RUN = _schema(
    ("batch_id", S), ("pipeline_name", S), ("source_database", S), ("source_collection", S),
    ("started_at", TS), ("bronze_completed_at", TS), ("silver_completed_at", TS),
    ("gold_completed_at", TS), ("finished_at", TS), ("status", S), ("error_message", S),
    ("extracted_count", L), ("silver_accepted_count", L), ("silver_rejected_count", L),
    ("gold_loaded_count", L),
)

CHECK_RESULTS = _schema(
    ("check_id", L), ("batch_id", S), ("layer", S), ("check_name", S), ("status", S),
    ("severity", S), ("checked_count", L), ("failed_count", L), ("details", S), ("created_at", TS),
)

BRONZE = _schema(
    ("bronze_id", L), ("batch_id", S), ("mongo_id", S), ("first_doc_seq", L),
    ("source_collection", S), ("payload", S), ("payload_hash", S), ("extracted_count", L),
    ("extracted_at", TS),
)

# Flattened order fields in Silver column order.
ORDER_FIELDS = _schema(
    ("order_id", S), ("sold_at", TS), ("quantity", I), ("price", MONEY), ("discount", MONEY),
    ("tax", MONEY), ("customer_id", S), ("customer_name", S), ("customer_phone_number", S),
    ("customer_email", S), ("customer_membership", S), ("product_id", S), ("product_name", S),
    ("product_category", S), ("product_brand", S), ("quantity_in_stock", I), ("retailer_id", S),
    ("retailer_name", S), ("retailer_phone_number", S), ("retailer_email", S),
    ("retailer_rating", RATING), ("street", S), ("commune_ward", S), ("province_city", S),
    ("payment_type", S), ("method_provider", S),
)

SILVER_CLEAN = StructType(
    _schema(("silver_id", L), ("bronze_id", L), ("batch_id", S), ("mongo_id", S),
            ("first_doc_seq", L), ("payload_hash", S)).fields
    + ORDER_FIELDS.fields
    + [StructField("cleaned_at", TS, True)]
)

SILVER_REJECTED = _schema(
    ("rejected_id", L), ("bronze_id", L), ("batch_id", S), ("mongo_id", S), ("first_doc_seq", L),
    ("order_id", S), ("reject_rule", S), ("reject_reason", S), ("rejected_at", TS),
)

DIM_CUSTOMER = _schema(
    ("customer_key", L), ("customer_id", S), ("customer_name", S), ("phone_number", S),
    ("email", S), ("membership", S),
)
DIM_PRODUCT = _schema(
    ("product_key", L), ("product_id", S), ("product_name", S), ("product_category", S),
    ("product_brand", S), ("quantity_in_stock", I),
)
DIM_RETAILER = _schema(
    ("retailer_key", L), ("retailer_id", S), ("retailer_name", S), ("phone_number", S),
    ("email", S), ("rating", RATING),
)
DIM_ADDRESS = _schema(("address_key", L), ("street", S), ("commune_ward", S), ("province_city", S))
DIM_PAYMENT = _schema(("payment_key", L), ("payment_type", S), ("method_provider", S))
DIM_DATE = _schema(
    ("date_key", I), ("full_date", DateType()), ("day", ShortType()), ("month", ShortType()),
    ("year", I),
)

FACT_SALES = _schema(
    ("order_id", S), ("customer_key", L), ("retailer_key", L), ("product_key", L),
    ("quantity", I), ("price", MONEY), ("discount", MONEY), ("tax", MONEY), ("date_key", I),
    ("address_key", L), ("payment_key", L), ("loaded_at", TS), ("batch_id", S), ("silver_id", L),
)

JOB_AUDIT = _schema(
    ("job_id", L), ("job_name", S), ("status", S), ("records_processed", I), ("error_count", I),
    ("start_time", TS), ("end_time", TS),
)

ERROR_RECORDS = _schema(
    ("error_id", L), ("job_id", L), ("doc_seq", L), ("source_system", S), ("record_data", S),
    ("error_message", S), ("error_time", TS),
)

GOLD_TABLES = {
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_retailer": DIM_RETAILER,
    "dim_address": DIM_ADDRESS,
    "dim_payment": DIM_PAYMENT,
    "dim_date": DIM_DATE,
    "fact_sales": FACT_SALES,
}

DIMENSION_TABLES = tuple(name for name in GOLD_TABLES if name != "fact_sales")
# Id of the row whose attributes a stored customer, product or retailer has. Rows with
# a lower id came earlier, whenever they are loaded, and don't change it.
POSITION = "loaded_row_id"
STORED_TABLES = {
    name: StructType([*schema.fields, StructField(POSITION, L, True)])
    if name in ("dim_customer", "dim_product", "dim_retailer") else schema
    for name, schema in GOLD_TABLES.items()
}


def conform(df, schema: StructType):
    """Select the schema's columns in order, cast to their declared types.

    Columns missing from ``df`` become typed NULLs; extra columns are dropped.
    """
    from pyspark.sql import functions as F

    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def literal_rows(spark, rows: list, schema: StructType):
    """A small DataFrame of literal rows, built on the JVM side.

    ``rows`` are dicts (by field name) or tuples (in field order). Unlike
    ``createDataFrame`` on Python objects, this needs no Python worker to
    evaluate, so writing a run record or a commit row starts no process.
    """
    from pyspark.sql import functions as F

    if not rows:
        return empty(spark, schema)
    names = [f.name for f in schema.fields]
    structs = []
    for row in rows:
        values = row if isinstance(row, dict) else dict(zip(names, row))
        structs.append(F.struct(*[F.lit(values.get(f.name)).cast(f.dataType).alias(f.name)
                                  for f in schema.fields]))
    return spark.range(1).select(F.inline(F.array(*structs)))


def empty(spark, schema: StructType):
    """An empty DataFrame with the schema, built on the JVM side."""
    from pyspark.sql import functions as F

    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
