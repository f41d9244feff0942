"""Profiles of the landing documents and layer-level counts.

Counts that combine several measures into one row are built as a union of
one-row aggregates folded by a global aggregate, so no cross join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.conversions import is_blank, strip_unicode
from strata.functions.json_values import field, json_type, parse_json_strict, text_value
from strata.functions.timestamps import canonical_sale_text, date_key, utc_date, written_date


def fold_measures(measures: list[DataFrame], names: list[str]) -> DataFrame:
    """Fold one-row ``(measure, value)`` frames into one row with a column per measure."""
    stacked = measures[0]
    for m in measures[1:]:
        stacked = stacked.unionByName(m)
    return stacked.agg(*[
        F.coalesce(F.sum(F.when(F.col("measure") == n, F.col("value"))), F.lit(0)).cast("long").alias(n)
        for n in names
    ])


def measure(df: DataFrame, name: str, value: F.Column) -> DataFrame:
    return df.agg(value.cast("long").alias("value")).select(F.lit(name).alias("measure"), "value")


def surplus_of(df: DataFrame, *keys: str) -> DataFrame:
    """Sum of (count - 1) over key values seen more than once, as a one-row frame."""
    return df.groupBy(*keys).count().where("count > 1").agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("value"))


def payload_field_profile(docs: DataFrame) -> DataFrame:
    """Documents per (field path, JSON type) over object payloads.

    Paths are the top-level keys and, for object values, ``parent.child``.
    Each payload is parsed once: its paths are built as one array per
    document and exploded in a single generator before the aggregate.
    """
    def as_entries(value: Column) -> Column:
        return F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))

    def path_type(name: Column, value: Column) -> Column:
        return F.struct(name.alias("field"), json_type(value).alias("json_type"))

    entries = as_entries(parse_json_strict(F.col("payload")))
    top = F.transform(entries, lambda e: path_type(e["key"], e["value"]))
    nested = F.flatten(F.transform(
        F.filter(entries, lambda e: json_type(e["value"]) == "object"),
        lambda e: F.transform(as_entries(e["value"]),
                              lambda c: path_type(F.concat_ws(".", e["key"], c["key"]), c["value"])),
    ))
    paths = docs.select(F.inline(F.concat(top, nested)))
    return paths.groupBy("field", "json_type").agg(F.count("*").alias("documents"))


def duplicate_surplus(docs: DataFrame) -> DataFrame:
    """Repeated landing documents: surplus rows per source id, order id and document."""
    raw = docs.select("mongo_id", "payload",
                      field(parse_json_strict(F.col("payload")), "$.order_id").alias("raw_order_id"))
    order = F.col("raw_order_id")
    with_order = raw.select(
        "mongo_id", "payload",
        F.when(json_type(order).isin("string", "number"), strip_unicode(text_value(order))).alias("order_key"),
    )
    measures = [
        surplus_of(docs.where(F.col("mongo_id").isNotNull()), "mongo_id").select(
            F.lit("by_mongo_id").alias("measure"), "value"),
        surplus_of(with_order.where(F.col("order_key").isNotNull() & (F.col("order_key") != "")),
                   "order_key").select(F.lit("by_order_id").alias("measure"), "value"),
        surplus_of(docs, "mongo_id", "payload").select(F.lit("by_document").alias("measure"), "value"),
    ]
    return fold_measures(measures, ["by_mongo_id", "by_order_id", "by_document"])


def sale_date_keys(docs: DataFrame) -> DataFrame:
    """Sale instant and date keys of every document with an accepted text ``sold_at``.

    ``utc_date_key`` is the layered path's key (UTC calendar date);
    ``local_date_key`` the direct path's (the date written in the text).
    """
    v = parse_json_strict(F.col("payload"))
    sold = field(v, "$.sold_at")
    text = F.when(json_type(sold) == "string", F.try_variant_get(sold, "$", "string"))
    canonical = docs.select("doc_seq", canonical_sale_text(text).alias("canonical"))
    return canonical.select(
        "doc_seq", F.col("canonical").try_cast("timestamp").alias("sold_at"),
        written_date(F.col("canonical")).alias("written"),
    ).where(F.col("sold_at").isNotNull()).select(
        "doc_seq", "sold_at",
        date_key(utc_date(F.col("sold_at"))).alias("utc_date_key"),
        date_key(F.col("written")).alias("local_date_key"),
    )


def reject_reason_summary(rejected: DataFrame) -> DataFrame:
    """Rejected rows per broken rule, and how many carry an order id."""
    return rejected.groupBy("reject_rule").agg(
        F.count("*").alias("rows"), F.count("order_id").alias("with_order_id"))


def last_document_per_order(clean: DataFrame) -> DataFrame:
    """Per order id, the accepted row that wins by load order, and the row count."""
    return clean.groupBy("order_id").agg(
        F.max_by(F.struct("mongo_id", "first_doc_seq"), F.col("first_doc_seq")).alias("w"),
        F.count("*").alias("rows"),
    ).select("order_id", F.col("w.mongo_id").alias("winner_mongo_id"),
             F.col("w.first_doc_seq").alias("winner_doc_seq"), "rows")


def silver_split_counts(bronze: DataFrame, clean: DataFrame, rejected: DataFrame) -> DataFrame:
    """How a Bronze batch split into accepted and rejected rows."""
    return fold_measures(
        [measure(bronze, "bronze_rows", F.count("*")), measure(clean, "accepted", F.count("*")),
         measure(rejected, "rejected", F.count("*"))],
        ["bronze_rows", "accepted", "rejected"],
    )


def layer_counts(bronze: DataFrame, clean: DataFrame, rejected: DataFrame, facts_of_batch: DataFrame) -> DataFrame:
    """Rows of a batch in each layer, and how many carry an order id."""
    bronze_order = text_value(field(parse_json_strict(F.col("payload")), "$.order_id"))
    parts = [
        bronze.agg(F.lit("bronze").alias("layer"), F.count("*").alias("rows"),
                   F.count_if(~is_blank(bronze_order)).alias("with_order_id")),
        clean.agg(F.lit("silver_clean").alias("layer"), F.count("*").alias("rows"),
                  F.count("order_id").alias("with_order_id")),
        rejected.agg(F.lit("silver_rejected").alias("layer"), F.count("*").alias("rows"),
                     F.count("order_id").alias("with_order_id")),
        facts_of_batch.agg(F.lit("gold").alias("layer"), F.count("*").alias("rows"),
                           F.count("order_id").alias("with_order_id")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
