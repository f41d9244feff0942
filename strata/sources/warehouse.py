"""Tables of an existing warehouse: star schema, run log and check log.

An existing warehouse is given as one Parquet table per name. Its dimension
and fact tables seed the star schema that new batches merge into; its date
dimension is rebuilt from the fact's date keys, since only observed sale
dates are members.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import schemas
from strata.operators.dimensions import dates_from_keys

# Stored table name -> star-schema table name.
STORED_TABLES = {
    "wh_customer": "dim_customer",
    "wh_product": "dim_product",
    "wh_retailer": "dim_retailer",
    "wh_address": "dim_address",
    "wh_payment": "dim_payment",
    "wh_sales": "fact_sales",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_stored_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored dimension or fact table, read with its declared schema.

    Reading with the declared schema avoids a schema-inference pass over the
    files, and columns absent from older files read as NULL.
    """
    schema = schemas.GOLD_TABLES[STORED_TABLES[name]]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_star_schema(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The stored star schema as the seven Gold tables."""
    tables = {gold: read_stored_table(spark, folder, stored) for stored, gold in STORED_TABLES.items()}
    tables["dim_date"] = dates_from_keys(tables["fact_sales"])
    return tables


def read_run_log(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.BATCH_RUN).parquet(f"{folder.rstrip('/')}/run_log.parquet")


def read_check_log(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(schemas.CHECK_RESULTS).parquet(f"{folder.rstrip('/')}/check_log.parquet")
