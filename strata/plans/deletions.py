"""Carry deletions in the landing collection over to the star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from strata import schemas
from strata.functions.conversions import strip_unicode
from strata.functions.json_values import field, parse_json_strict, text_value
from strata.plans.store import GoldDraft, WarehouseStore
from strata.session import new_work_dir

RETIRED = "retired_sales"
RETIRED_SALES = StructType([*schemas.FACT_SALES.fields, StructField("deleted_at", TimestampType())])


def deleted_orders(landing: DataFrame, changes: DataFrame) -> DataFrame:
    """``order_id`` and ``deleted_at`` of orders whose last change is a deletion and of which no document is left.

    ``landing`` holds the documents after the changes. Any JSON object that names the
    order counts, whether the order rules accept it or not. A change that was delivered
    twice counts as first delivered.
    """
    first = changes.groupBy("change_id").agg(F.min_by(F.struct("op", "order_id", "changed_at"), "received_at").alias("c")).select("change_id", "c.*")
    last = first.groupBy(strip_unicode(F.col("order_id")).alias("order_id")).agg(F.max_by(F.struct("op", "changed_at"), "change_id").alias("last"))
    gone = last.where("last.op = 'delete'").select("order_id", F.col("last.changed_at").alias("deleted_at"))
    left = landing.select(strip_unicode(text_value(field(parse_json_strict(F.col("payload")), "$.order_id"))).alias("order_id"))
    return gone.join(left, "order_id", "left_anti")


def retire_deleted(store: WarehouseStore, landing: DataFrame, changes: DataFrame, when: dt.datetime) -> DataFrame:
    """Take the facts of deleted orders out of the star schema; returns all facts held before.

    Retired facts are kept, with all their columns and ``deleted_at``, beside the version
    that no longer has them (see ``retired_sales``). Only their buckets are rewritten, and
    dimensions don't change. The result adds ``deleted_at`` to each fact, null unless it was retired.
    """
    path = new_work_dir(store.spark, "deleted")
    deleted_orders(landing, changes).write.parquet(path)
    deleted = store.spark.read.parquet(path)

    def retire(draft: GoldDraft) -> DataFrame:
        before = draft.stored["fact_sales"]
        gone = before.join(deleted, "order_id")
        gone.select(*RETIRED_SALES.fieldNames()).write.parquet(f"{draft.folder}/{RETIRED}")
        kept = draft.facts_to_replace(gone).join(deleted, "order_id", "left_anti")
        draft.write_facts(kept)
        draft.keep_dimensions()
        return before

    before = store.update_gold(retire, None, when, store.current_version().row_id_high)[1]
    return before.join(deleted, "order_id", "left")


def retired_sales(store: WarehouseStore) -> DataFrame:
    """All facts that were retired on the way to the current version."""
    versions, step, paths = {v.version: v for v in store.gold_versions()}, store.current_version(), []
    while step is not None:
        paths.append(f"{step.path}/{RETIRED}")
        step = versions.get(step.parent)
    out = schemas.empty(store.spark, RETIRED_SALES)
    for path in paths:
        try:
            out = out.unionByName(store.spark.read.schema(RETIRED_SALES).parquet(path))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise  # most versions retired nothing
    return out
