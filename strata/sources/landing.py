"""The landing collection: order documents as JSON text, and writes to it.

The landing export is a table with one row per stored document (``doc_seq``,
``mongo_id``, ``payload``, ``source_collection``, ``landed_at``). Later writes
arrive as a change feed of whole-document replacements and deletions keyed by
order id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.functions.json_values import field, json_type, keep_last_of_repeated_keys, parse_json_strict


def read_order_docs(spark: SparkSession, path: str) -> DataFrame:
    """Read a landing export with its declared schema, never an inferred one.

    From then on the session reads objects with repeated keys, see ``keep_last_of_repeated_keys``.
    """
    keep_last_of_repeated_keys(spark)
    return spark.read.schema(schemas.ORDER_DOCS).parquet(path)


def read_order_doc_changes(spark: SparkSession, path: str) -> DataFrame:
    """Read a change feed of landing writes with its declared schema, as ``read_order_docs`` does."""
    keep_last_of_repeated_keys(spark)
    return spark.read.schema(schemas.ORDER_DOC_CHANGES).parquet(path)


def top_level_type(text: Column) -> Column:
    """JSON type of a text's single top-level value, or 'invalid'."""
    parsed = parse_json_strict(text)
    return F.coalesce(json_type(parsed), F.lit("invalid"))


def landing_scan(docs: DataFrame) -> DataFrame:
    """Every landing row with the JSON type its payload holds.

    No filter, sample or deduplication: repeated documents give repeated rows.
    """
    return docs.select(
        "doc_seq", "mongo_id", "source_collection", "landed_at",
        top_level_type(F.col("payload")).alias("json_type"),
    )


def payload_order_id(text: Column) -> Column:
    """Top-level ``order_id`` of an object payload when it is a JSON string."""
    value = field(parse_json_strict(text), "$.order_id")
    # bound to a name, so that the text is parsed once
    return F.get(F.transform(F.array(value), lambda v: F.when(json_type(v) == "string", F.try_variant_get(v, "$", "string"))), 0)


def landing_reset(docs: DataFrame, prefix: str) -> DataFrame:
    """Keep every document whose string ``order_id`` does not start with ``prefix``.

    The prefix matches literally (no pattern characters). Documents without a
    string order id are always kept. Repeated rows stay repeated.
    """
    parsed = docs.select(F.struct("*").alias("doc"), payload_order_id(F.col("payload")).alias("order_id"))
    # a filter isn't moved before an explode, so each payload is parsed once, in the projection
    told = parsed.select("doc", F.explode(F.array("order_id")).alias("order_id"))
    return told.where(~F.coalesce(F.startswith("order_id", F.lit(prefix)), F.lit(False))).select("doc.*")


def _distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id: a change delivered twice applies once."""
    return changes.groupBy("change_id").agg(
        F.min_by(F.struct("op", "order_id", "payload"), F.col("received_at")).alias("c")
    ).select("change_id", "c.op", "c.order_id", "c.payload")


def change_summary(changes: DataFrame) -> DataFrame:
    """Net effect of a set of changes per order id, independent of arrival order.

    For each order id: ``last_delete`` is the newest deletion, ``first_insert``
    the oldest replacement after it (the write that re-creates the document),
    and ``last_*`` the newest change, which decides the final payload.
    """
    distinct = _distinct_changes(changes)
    deletes = (
        distinct.where(F.col("op") == "delete")
        .groupBy("order_id")
        .agg(F.max("change_id").alias("last_delete"))
    )
    return (
        distinct.join(deletes, "order_id", "left")
        .groupBy("order_id")
        .agg(
            F.first("last_delete").alias("last_delete"),
            F.min(
                F.when(
                    (F.col("op") == "replace")
                    & (F.col("change_id") > F.coalesce("last_delete", F.lit(-(2**63)))),
                    F.col("change_id"),
                )
            ).alias("first_insert"),
            F.max_by(F.struct("change_id", "op", "payload"), F.col("change_id")).alias("last"),
        )
        .select(
            "order_id", "last_delete", "first_insert",
            F.col("last.change_id").alias("last_change_id"),
            F.col("last.op").alias("last_op"),
            F.col("last.payload").alias("last_payload"),
        )
    )


def apply_changes(docs: DataFrame, summary: DataFrame) -> DataFrame:
    """Apply a per-order-id change summary (see ``change_summary``) to documents.

    Returns ``doc_seq, inserted_by, mongo_id, order_id, payload, last_change_id``:
    one row per resulting document.
    """
    with_ids = docs.select(
        "doc_seq", "mongo_id", "payload", payload_order_id(F.col("payload")).alias("order_id")
    )
    touched = summary.select("order_id")
    # documents without an order id match nothing; their positions spread them over all tasks
    spread_id = F.coalesce("order_id", F.col("doc_seq").cast("string"))
    changed = touched.select(F.col("order_id").alias("changed_id"))
    untouched = with_ids.withColumn("spread_id", spread_id).join(
        changed, (F.col("spread_id") == F.col("changed_id")) & F.col("order_id").isNotNull(), "left_anti").select(
        "doc_seq",
        F.lit(None).cast("long").alias("inserted_by"),
        "mongo_id", "order_id", "payload",
        F.lit(None).cast("long").alias("last_change_id"),
    )
    originals = (
        with_ids.where(F.col("order_id").isNotNull())
        .join(touched, "order_id", "left_semi")
        .groupBy("order_id")
        .agg(F.min_by(F.struct("doc_seq", "mongo_id"), F.col("doc_seq")).alias("first"))
    )
    replaced = summary.where(F.col("last_op") == "replace").join(originals, "order_id", "left")
    kept_original = F.col("last_delete").isNull() & F.col("first").isNotNull()
    rewritten = replaced.select(
        F.when(kept_original, F.col("first.doc_seq")).alias("doc_seq"),
        F.when(~kept_original, F.col("first_insert")).alias("inserted_by"),
        F.when(kept_original, F.col("first.mongo_id")).alias("mongo_id"),
        "order_id",
        F.col("last_payload").alias("payload"),
        "last_change_id",
    )
    return untouched.unionByName(rewritten)


def landing_upsert(docs: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply replacement and deletion writes keyed by order id to the documents.

    Changes apply in ``change_id`` order whatever their arrival order, and a
    change delivered twice applies once. A replacement merges the documents
    holding that order id into one (the smallest ``doc_seq`` and its source id)
    with the new payload, or inserts a new document (``doc_seq`` and
    ``mongo_id`` NULL, ``inserted_by`` the change) when none exists. A deletion
    removes every document holding the order id.
    """
    return apply_changes(docs, change_summary(changes))


def landing_as_export(landing: DataFrame) -> DataFrame:
    """Shape a landing set from ``landing_upsert`` as an export for a batch load.

    Inserted documents come after the existing ones in load order, in the
    order of the writes that created them, and receive a source id derived
    from that write, as the source store assigns one on insert.
    """
    max_seq = landing.agg(F.max("doc_seq")).first()[0] or 0
    return landing.select(
        F.coalesce("doc_seq", F.lit(max_seq) + F.col("inserted_by")).alias("doc_seq"),
        F.coalesce("mongo_id", F.format_string("c%023x", F.col("inserted_by"))).alias("mongo_id"),
        "payload",
        F.lit("orders_raw").alias("source_collection"),
        F.lit(None).cast("timestamp").alias("landed_at"),
    )
