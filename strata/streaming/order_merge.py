"""Keep the sales fact current from landing documents read as a stream.

Each micro-batch is a load batch of its own: every document becomes one Bronze
row (no collapsing by source id, so each document is validated alone), the
order rules split it into accepted and quarantined rows, and the accepted
rows merge into the published star schema exactly as a batch load does. The
document with the highest ``doc_seq`` wins, as it would in a single batch; a
re-delivered epoch merges the same rows again with the same outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from strata import schemas
from strata.functions.json_values import canonical_json, payload_hash
from strata.operators.silver import classify_orders, clean_rows, rejected_rows
from strata.plans.batch_run import merge_gold, utc_now
from strata.plans.store import WarehouseStore
from strata.session import spread
from strata.streaming.common import read_stream, run_available


def document_rows(docs: DataFrame, batch_id: str, id_base: int) -> DataFrame:
    """One Bronze-shaped row per document, keyed by its position."""
    return docs.select(
        F.coalesce("mongo_id", F.lit("")).alias("mongo_id"),
        F.lit(batch_id).alias("batch_id"),
        (F.lit(id_base) + F.col("doc_seq")).alias("bronze_id"),
        F.col("doc_seq").alias("first_doc_seq"),
        "source_collection",
        canonical_json(F.col("payload")).alias("payload"),
    ).withColumn("payload_hash", payload_hash(F.col("payload")))


def _row_id_base(store: WarehouseStore, path: str) -> int:
    """The highest row id before the stream first started, kept for restarts."""
    schema = StructType([StructField("base", LongType())])
    kept = store.read_path(path, schema).first()
    if kept is None:
        schemas.literal_rows(store.spark, [(store.reserve_row_ids(0),)], schema).write.mode("overwrite").parquet(path)
        kept = store.read_path(path, schema).first()
    return kept["base"]


def stream_merge(spark: SparkSession, docs_path: str, store: WarehouseStore, work_dir: str,
                 files_per_trigger: int | None = None) -> None:
    """Merge streamed documents into ``store``; quarantine rejected ones.

    Of the documents of an order, customer, product or retailer the one with the
    highest ``doc_seq`` wins, in whatever micro-batches they arrive: row ids are a
    base, fixed when the stream first starts, plus ``doc_seq``, and what a higher id
    wrote is never replaced.
    """
    stream = read_stream(spark, docs_path, schemas.ORDER_DOCS, files_per_trigger)
    base = _row_id_base(store, f"{work_dir}/row_id_base")

    def merge(batch: DataFrame, epoch: int) -> None:
        batch_id = f"stream-{epoch}"
        now = utc_now()
        classified = classify_orders(document_rows(spread(batch), batch_id, base)).cache()
        try:
            rejected_rows(classified, now).write.mode("overwrite").parquet(f"{work_dir}/quarantine/epoch={epoch}")
            clean = clean_rows(classified, now)
            last_id = clean.agg(F.max("silver_id")).first()[0] or 0
            store.update_gold(lambda draft: merge_gold(draft, clean, batch_id, now), batch_id, now, last_id)
        finally:
            classified.unpersist()

    run_available(stream.writeStream.foreachBatch(merge).option("checkpointLocation", f"{work_dir}/checkpoint"))
