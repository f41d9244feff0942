"""Sales per UTC day and retailer, maintained from landing documents read as a stream.

Documents can land up to months after the sale. Each order id counts once,
with its accepted document of the largest ``doc_seq``; a later document
replaces an earlier one's contribution, also on another day. The job keeps two
tables: the contributing documents and the changes of daily totals. A
micro-batch's winners are compared with the stored ones of the same orders, and
only changed orders add rows: their old contribution is subtracted and the new
one added. Totals are exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from strata import schemas
from strata.functions.timestamps import utc_date
from strata.operators.silver import classify_orders
from strata.session import spread
from strata.streaming.common import EpochTables, read_stream, run_available
from strata.streaming.order_merge import document_rows

ORDER_STATE = StructType([
    StructField("order_id", StringType()), StructField("doc_seq", LongType()),
    StructField("sale_date", DateType()), StructField("retailer_id", StringType()),
    StructField("units", LongType()), StructField("gross", schemas.TOTAL), StructField("net", schemas.TOTAL),
])
DAILY = StructType([
    StructField("sale_date", DateType()), StructField("retailer_id", StringType()),
    StructField("orders", LongType()), StructField("units", LongType()),
    StructField("gross", schemas.TOTAL), StructField("net", schemas.TOTAL),
])


def contributions(classified: DataFrame) -> DataFrame:
    """Accepted documents as per-order contributions, the newest per order id.

    ``classified`` must be materialised (cached or written): filtering the
    rule column of an unmaterialised classification would inline every
    validation expression into the filter.
    """
    accepted = classified.where(F.col("reject_rule").isNull())
    shaped = accepted.select(
        "order_id", F.col("first_doc_seq").alias("doc_seq"),
        utc_date(F.col("sold_at")).alias("sale_date"), "retailer_id",
        F.col("quantity").cast("long").alias("units"),
        (F.col("quantity") * F.col("price")).cast(schemas.TOTAL).alias("gross"),
        (F.col("quantity") * F.col("price") - F.col("discount") + F.col("tax")).cast(schemas.TOTAL).alias("net"),
    )
    return newest(shaped)


def newest(orders: DataFrame) -> DataFrame:
    """The row with the largest ``doc_seq`` per order id."""
    cols = [c for c in ORDER_STATE.fieldNames() if c != "order_id"]
    return orders.groupBy("order_id").agg(F.max_by(F.struct(*cols), F.col("doc_seq")).alias("w")).select(
        "order_id", "w.*")


def summed(changes: DataFrame) -> DataFrame:
    """Changes of daily totals, added up per day and retailer."""
    sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in DAILY.fields[2:]]
    return changes.groupBy("sale_date", "retailer_id").agg(*sums)


def apply_epoch(tables: EpochTables, batch: DataFrame, epoch: int) -> None:
    """Add one micro-batch to the order and daily tables."""
    classified = classify_orders(document_rows(spread(batch), "stream", 0)).cache()
    new = contributions(classified)
    stored = tables.read("orders", ORDER_STATE, before=epoch).join(new.select("order_id"), "order_id", "left_semi")
    old = newest(stored).select(*[F.col(c).alias(f"old_{c}") for c in ORDER_STATE.fieldNames()])
    joined = new.join(old, new.order_id == old.old_order_id, "left")
    changed = joined.where(F.col("old_doc_seq").isNull() | (F.col("doc_seq") > F.col("old_doc_seq"))).cache()
    try:
        amounts = ("units", "gross", "net")
        added = changed.select("sale_date", "retailer_id", F.lit(1).alias("orders"), *amounts)
        removed = changed.where(F.col("old_doc_seq").isNotNull()).select(
            F.col("old_sale_date").alias("sale_date"), F.col("old_retailer_id").alias("retailer_id"),
            F.lit(-1).alias("orders"), *[(-F.col(f"old_{c}")).alias(c) for c in amounts])
        tables.add("orders", epoch, changed.select(*ORDER_STATE.fieldNames()), newest)
        tables.add("daily", epoch, summed(added.unionByName(removed)), summed)
        tables.commit(epoch)
    finally:
        changed.unpersist()
        classified.unpersist()


def maintain_daily_revenue(spark: SparkSession, docs_path: str, work_dir: str,
                           files_per_trigger: int | None = None) -> EpochTables:
    """Stream documents into the daily totals; returns the state tables."""
    tables = EpochTables(spark, f"{work_dir}/state")
    stream = read_stream(spark, docs_path, schemas.ORDER_DOCS, files_per_trigger)
    run_available(stream.writeStream.foreachBatch(lambda b, e: apply_epoch(tables, b, e))
                  .option("checkpointLocation", f"{work_dir}/checkpoint"))
    return tables


def daily_revenue(tables: EpochTables) -> DataFrame:
    """Orders, units and amounts per day and retailer, without days whose orders all moved away."""
    return summed(tables.read("daily", DAILY)).where(F.col("orders") != 0)
