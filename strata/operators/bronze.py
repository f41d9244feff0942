"""Bronze: the raw, append-per-batch copy of the landing documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.json_values import canonical_json, mark_wide_integers, payload_hash


def bronze_ingest(docs: DataFrame, batch_id: str, extracted_count: int, id_base: int = 0,
                  extracted_at: dt.datetime | None = None, seq_col: str = "doc_seq") -> DataFrame:
    """One Bronze row per source document id of a landing export.

    ``seq_col`` is the load order. A NULL ``mongo_id`` counts as ``''``, so
    documents without an id share one row. ``first_doc_seq`` is the smallest
    position holding the id; the payload and collection come from the largest,
    with the payload rewritten as canonical JSON (text that is not JSON stays
    as it is) and hashed. ``bronze_id`` is ``id_base + first_doc_seq``: unique
    within the batch, increasing with load order and above every id of earlier
    batches when ``id_base`` is their high-water mark.

    Positions are unique. First and last ones are found from ids and positions alone, so
    a hot id, such as the empty one, is combined before the shuffle. Payloads then meet
    their position through a hash table of positions and are never sorted.
    """
    keyed = docs.select(
        F.coalesce(F.col("mongo_id"), F.lit("")).alias("mongo_id"),
        F.col(seq_col).alias("seq"),
        "payload",
        "source_collection",
    )
    ends = keyed.groupBy("mongo_id").agg(F.min("seq").alias("first_doc_seq"), F.max("seq").alias("seq"))
    latest = keyed.join(ends.hint("shuffle_hash"), ["mongo_id", "seq"]).withColumn("marked", mark_wide_integers(F.col("payload")))
    # filters of later steps aren't moved before an explode, so none repeats the parsing
    return latest.select(
        "mongo_id",
        F.lit(batch_id).alias("batch_id"),
        (F.lit(id_base).cast("long") + F.col("first_doc_seq")).alias("bronze_id"),
        "first_doc_seq",
        "source_collection",
        F.explode(F.array(canonical_json(F.col("payload"), F.col("marked")))).alias("payload"),
    ).select(
        "*",
        payload_hash(F.col("payload")).alias("payload_hash"),
        F.lit(extracted_count).cast("long").alias("extracted_count"),
        F.lit(extracted_at).cast("timestamp").alias("extracted_at"),
    )
