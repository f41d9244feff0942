"""Preview a load, list what past loads wrote, and rebuild the warehouse after a loss."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata import schemas
from strata.operators.bronze import bronze_ingest
from strata.operators.dimensions import DIMENSIONS
from strata.operators.facts import MEASURES, order_winners, sale_date_key
from strata.operators.silver import classify_orders, clean_rows
from strata.plans.batch_run import merge_gold, write_silver
from strata.plans.store import SILVER_CLEAN, WarehouseStore
from strata.session import shared_dir

REFERENCES = tuple(spec.key for spec in DIMENSIONS)


def rebuild_warehouse(store: WarehouseStore, batch_ids: list[str], when: dt.datetime) -> int:
    """Build Silver and the star schema anew from stored Bronze batches alone.

    The result is that of loading the batches in turn into an empty warehouse.
    Both Silver partitions of each batch are replaced, the star schema is merged
    once and published as one version, and Bronze stays as it is.
    """
    for batch_id in batch_ids:
        write_silver(store, batch_id, when)
    turn = F.array_position(F.array(*map(F.lit, batch_ids)), F.col("batch_id"))
    silver = store.read_layer(SILVER_CLEAN).where(F.col("batch_id").isin(batch_ids))
    # later batches come after all positions of earlier ones
    width = (silver.agg(F.max("first_doc_seq")).first()[0] or 0) + 1
    ordered = silver.withColumn("first_doc_seq", turn * F.lit(width) + F.col("first_doc_seq"))
    last_id = silver.agg(F.max("silver_id")).first()[0] or 0
    return store.update_gold(lambda draft: merge_gold(draft, ordered, F.col("batch_id"), when), None, when, last_id, from_scratch=True)[0]


def load_preview(store: WarehouseStore, docs: DataFrame) -> DataFrame:
    """What loading an export would do to each sale; no table of the warehouse is written.

    ``effect`` is insert, update, same, or not_reloaded for facts without an
    accepted document. New customers, products and other members count as a
    change of the sale; changed names or other attributes do not.
    """
    shared_dir(store.spark)
    # validation must end before its result is filtered, see classify_orders
    classified = classify_orders(bronze_ingest(docs, "preview", 0)).checkpoint()
    new = order_winners(clean_rows(classified)).withColumn("date_key", sale_date_key())
    gold = store.current_gold()
    for spec in DIMENSIONS:
        new = new.join(gold[spec.table].select(spec.key, *spec.natural), list(spec.natural), "left")
    compared = [*MEASURES, "date_key", *REFERENCES]
    net = F.col("quantity") * F.col("price") - F.col("discount") + F.col("tax")

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("order_id", F.struct(*compared).alias(name), net.cast(schemas.TOTAL).alias(f"{name}_net"))

    both = side(gold["fact_sales"], "old").join(side(new, "new"), "order_id", "full_outer")
    effect = (F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "not_reloaded")
              .when(F.col("old").eqNullSafe(F.col("new")), "same").otherwise("update"))
    return both.select("order_id", effect.alias("effect"), "old_net",
                       F.when(F.col("new").isNull(), F.col("old_net")).otherwise(F.col("new_net")).alias("new_net"))


def fact_history(store: WarehouseStore) -> DataFrame:
    """Every version of each order's fact: one row for each load that wrote it.

    The oldest version that is left counts as having written all its facts.
    ``corrected`` tells whether a measure, the date or a reference differs from
    the order's row before. An order has at most one row per version.
    """
    kept = [v for v in store.gold_versions() if not v.removed]
    parts = []
    for number, version in enumerate(kept):
        facts = store.gold_tables(version)["fact_sales"]
        if number:
            facts = facts.where(F.col("loaded_at") == F.timestamp_micros(F.lit(version.at_us)))
            if version.batch_id:
                facts = facts.where(F.col("batch_id") == version.batch_id)
        parts.append(facts.withColumn("version", F.lit(version.version)))
    compared = F.struct(*MEASURES, "date_key", *REFERENCES)
    before = F.lag(compared).over(Window.partitionBy("order_id").orderBy("version"))
    return reduce(DataFrame.unionByName, parts).select(
        "order_id", "version", "batch_id", *MEASURES, "date_key",
        (before.isNotNull() & ~before.eqNullSafe(compared)).alias("corrected"))
