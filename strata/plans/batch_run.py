"""One audited load batch: landing export -> Bronze -> Silver -> Gold -> checks.

Every stage reads the previous layer's written partition of the batch, so
lineage is cut between stages and a lost executor only recomputes the stage
it was in. The run record is opened as ``running`` before any stage and
updated after each one. A stage error discards that stage's output, marks
the run ``failed`` with the first 2,000 characters of the error and re-raises.
After Gold is published the fifteen checks run; a failed gate marks the run
``failed`` but leaves the loaded data visible. Rerunning a batch id replaces
its partitions in every layer and merges Gold again, ending as one
uninterrupted run would.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from strata import schemas
from strata.operators import quality
from strata.operators.bronze import bronze_ingest
from strata.operators.dimensions import DIMENSIONS, changed_members, max_keys, new_dates
from strata.operators.facts import fact_rows, fact_upsert, fact_upsert_with_lineage, order_winners, resolve_keys, without_older
from strata.operators.silver import classify_orders, clean_rows, rejected_rows
from strata.plans.store import BRONZE, CHECK_RESULTS, SILVER_CLEAN, SILVER_REJECTED, GoldDraft, WarehouseStore

PIPELINE_NAME = "orders"
SOURCE_DATABASE = "landing"
SOURCE_COLLECTION = "orders_raw"
ERROR_TEXT_LIMIT = 2000

Clock = Callable[[], dt.datetime]
# A table's name and accepted rows, to those of the rows that count for the table.
RowsFor = Callable[[str, DataFrame], DataFrame]


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class StageFailure(RuntimeError):
    """A stage raised; the run record holds the error text."""


@dataclass
class GoldLoad:
    """What the Gold stage did."""

    rows_processed: int
    facts_inserted: int
    facts_updated: int
    new_members: dict[str, int]

    def as_row(self) -> dict:
        row = {
            "rows_processed": self.rows_processed,
            "facts_inserted": self.facts_inserted,
            "facts_updated": self.facts_updated,
        }
        for name in ("customers", "products", "retailers", "addresses", "payments", "dates"):
            row[f"new_{name}"] = self.new_members[name]
        return row


GOLD_LOADS = "etl/gold_load"
GOLD_LOAD_SCHEMA = StructType(
    [StructField(n, LongType()) for n in (
        "rows_processed", "facts_inserted", "facts_updated", "new_customers", "new_products",
        "new_retailers", "new_addresses", "new_payments", "new_dates")]
    + [StructField("batch_id", StringType())]
)

# Largest batch (bytes of its accepted rows, as measured) whose reduced members
# and order ids are broadcast into the Gold merges; larger batches are
# shuffle-joined. ``strata.broadcast.bytes`` overrides it.
BROADCAST_BYTES = 64 * 1024 * 1024
# What a row takes beside its texts: keys, amounts and the hash table's own fields.
ROW_BYTES = 200


def broadcast_bytes(spark) -> int:
    return int(spark.conf.get("strata.broadcast.bytes", str(BROADCAST_BYTES)))


def row_bytes() -> Column:
    """Size of an accepted row, texts included."""
    texts = [f.name for f in schemas.ORDER_FIELDS.fields if isinstance(f.dataType, StringType)]
    return F.octet_length(F.concat_ws("", *texts)) + F.lit(ROW_BYTES)


_PLURAL = {"customer": "customers", "product": "products", "retailer": "retailers",
           "address": "addresses", "payment": "payments"}


@dataclass
class Merge:
    """What a merge wrote: all tables, new members per dimension, and the fact rows it brought in."""

    tables: dict[str, DataFrame]
    new_members: dict[str, int]
    incoming: DataFrame


def merge_gold(draft: GoldDraft, silver: DataFrame, batch_id: str | Column | None, load_time: dt.datetime,
               keep_stored_lineage: bool = False, rows_for: RowsFor | None = None) -> Merge:
    """Merge accepted Silver rows into the star schema that a draft builds on.

    Dimensions are written first and read back, so the fact's key lookups
    read finished tables rather than recomputing the merges.

    Rows count in the order of their ``silver_id``: a member or fact that a row
    with a higher id wrote stays, so loads give the same result in any order.
    Rows that carry a ``date_key`` are dated by it instead of by ``sold_at``.
    With ``keep_stored_lineage`` updated facts keep their stored ``batch_id``
    and ``silver_id`` and new facts get none (the direct load). ``rows_for`` tells
    which of the rows count for a table, by default all.
    """
    rows_for = rows_for or (lambda table, rows: rows)
    stored = draft.stored
    bounds = silver.agg(F.min("first_doc_seq"), F.sum(row_bytes()), F.min("silver_id")).first()
    seq_floor = bounds[0] or 0
    small = (bounds[1] or 0) <= broadcast_bytes(silver.sparkSession)
    bases = max_keys(stored)

    def merge_one(spec) -> DataFrame:
        changed = changed_members(stored[spec.table], rows_for(spec.table, silver), spec, bases[spec.table], seq_floor, broadcast_batch=small)
        return draft.write_members(spec.table, changed)

    # The six dimension merges are independent: submit them as concurrent
    # Spark jobs so that small merges share the cluster instead of queueing.
    with ThreadPoolExecutor(max_workers=len(DIMENSIONS) + 1) as pool:
        futures = {spec.table: pool.submit(merge_one, spec) for spec in DIMENSIONS}
        futures["dim_date"] = pool.submit(lambda: draft.write_members("dim_date", new_dates(stored["dim_date"], silver)))
        written: dict[str, DataFrame] = {name: f.result() for name, f in futures.items()}
    sales = rows_for("fact_sales", silver)
    keyed = resolve_keys(order_winners(sales), written)
    old_facts = draft.facts_to_replace(sales)
    incoming = fact_rows(keyed, batch_id, load_time, silver_id_col=None if keep_stored_lineage else "silver_id")
    if keep_stored_lineage:
        merged = fact_upsert_with_lineage(old_facts, incoming)
    else:
        if (bounds[2] or 0) <= draft.base.row_id_high:  # rows that come later may be loaded already
            incoming = without_older(old_facts, incoming)
        merged = fact_upsert(old_facts, incoming, broadcast_incoming=small)
    written["fact_sales"] = draft.write_facts(merged)
    measures = [written[spec.table].agg(F.count_if(F.col(spec.key) > bases[spec.table]).alias(_PLURAL[spec.name]))
                for spec in DIMENSIONS]
    measures.append(written["dim_date"].join(stored["dim_date"].select("date_key"), "date_key", "left_anti")
                    .agg(F.count("*").alias("dates")))
    new_members = {k: int(v) for k, v in quality.collect_measures(measures).items()}
    return Merge(written, new_members, incoming)


def write_silver(store: WarehouseStore, batch_id: str, cleaned_at: dt.datetime) -> None:
    """Validate a batch's Bronze rows; replace its accepted and rejected Silver rows."""
    classified = classify_orders(store.read_batch(BRONZE, batch_id)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.write_batch(clean_rows(classified, cleaned_at), SILVER_CLEAN, batch_id)
        store.write_batch(rejected_rows(classified, cleaned_at), SILVER_REJECTED, batch_id)
    finally:
        classified.unpersist()


def gold_load(store: WarehouseStore, batch_id: str, load_time: dt.datetime,
              before_publish: Callable[[], None] | None = None, rows_for: RowsFor | None = None) -> GoldLoad:
    """Load one Silver batch into the six dimensions and the fact, all or nothing."""
    silver = store.read_batch(SILVER_CLEAN, batch_id)

    def load(draft: GoldDraft) -> GoldLoad:
        merge = merge_gold(draft, silver, batch_id, load_time, rows_for=rows_for)
        new_rows = merge.tables["fact_sales"].where(F.col("batch_id") == batch_id)
        counts = quality.collect_measures([
            silver.agg(F.count("*").alias("processed")),
            new_rows.join(draft.old_facts.select("order_id"), "order_id", "left_semi")
            .agg(F.count("*").alias("updated")),
            new_rows.agg(F.count("*").alias("incoming")),
        ])
        updated = int(counts["updated"])
        if before_publish:
            before_publish()
        return GoldLoad(int(counts["processed"]), int(counts["incoming"]) - updated, updated, merge.new_members)

    last_id = silver.agg(F.max("silver_id")).first()[0] or 0
    return store.update_gold(load, batch_id, load_time, last_id)[1]


def batch_check_rows(store: WarehouseStore, batch_id: str) -> list[dict]:
    """Compute the fifteen check results of a batch from its stored layers."""
    record = store.run_record(batch_id) or {}
    counters = quality.RunCounters(
        extracted_count=record.get("extracted_count") or 0,
        silver_accepted_count=record.get("silver_accepted_count") or 0,
        gold_loaded_count=record.get("gold_loaded_count") or 0,
    )
    clean = store.read_batch(SILVER_CLEAN, batch_id)
    gold = store.current_gold()
    facts_of_batch = gold["fact_sales"].where(F.col("batch_id") == batch_id)
    metrics = quality.batch_metrics(store.read_batch(BRONZE, batch_id), clean,
                                    store.read_batch(SILVER_REJECTED, batch_id), facts_of_batch, gold)
    return quality.check_rows(batch_id, counters, metrics)


def run_checks(store: WarehouseStore, batch_id: str, when: dt.datetime) -> DataFrame:
    """Run all checks (none short-circuits) and replace the batch's result rows."""
    rows = batch_check_rows(store, batch_id)
    for i, row in enumerate(rows, start=1):
        row["check_id"] = i
        row["created_at"] = when
    df = schemas.literal_rows(store.spark, rows, schemas.CHECK_RESULTS)
    store.write_batch(df.coalesce(1), CHECK_RESULTS, batch_id)
    return store.read_batch(CHECK_RESULTS, batch_id)


def new_record(batch_id: str, started_at: dt.datetime) -> dict:
    return {
        "batch_id": batch_id, "pipeline_name": PIPELINE_NAME, "source_database": SOURCE_DATABASE,
        "source_collection": SOURCE_COLLECTION, "started_at": started_at,
        "bronze_completed_at": None, "silver_completed_at": None, "gold_completed_at": None,
        "finished_at": None, "status": "running", "error_message": None,
        "extracted_count": 0, "silver_accepted_count": 0, "silver_rejected_count": 0,
        "gold_loaded_count": 0,
    }


def _later(clock: Clock, floor: dt.datetime) -> dt.datetime:
    """The clock's time, never earlier than the previous stage time."""
    now = clock()
    return now if now >= floor else floor


def run_batch(store: WarehouseStore, docs: DataFrame, batch_id: str,
              start_time: dt.datetime | None = None, clock: Clock = utc_now,
              seq_col: str = "doc_seq", stage_hook: Callable[[str], None] | None = None,
              raise_on_error: bool = True, row_id_base: int | None = None,
              rows_for: RowsFor | None = None) -> dict:
    """Run one audited batch and return its final run record.

    Batches may run at the same time. A row's id is its load position above
    ``row_id_base``, by default above all ids that were given before. Of an order or
    a member, the row with the highest id counts, so batches that were given their
    ranges in advance end alike in any order. ``rows_for`` is that of ``merge_gold``.

    ``stage_hook(stage)`` is called as each stage starts and once more with
    ``"gold:publish"`` just before Gold is published; an exception raised
    from it fails that stage like any other error.
    """
    spark = store.spark
    hook = stage_hook or (lambda stage: None)
    record = new_record(batch_id, start_time or clock())
    store.append_run_state(record)
    stage = "bronze"
    try:
        hook("bronze")
        extracted, last_seq = docs.agg(F.count("*"), F.max(seq_col)).first()
        base = store.reserve_row_ids(max(last_seq or 0, 0)) if row_id_base is None else row_id_base
        bronze = bronze_ingest(docs, batch_id, extracted, base, _later(clock, record["started_at"]), seq_col)
        store.write_batch(bronze, BRONZE, batch_id)
        record.update(extracted_count=extracted,
                      bronze_completed_at=_later(clock, record["started_at"]))
        store.append_run_state(record)

        stage = "silver"
        hook("silver")
        cleaned_at = _later(clock, record["bronze_completed_at"])
        write_silver(store, batch_id, cleaned_at)
        counts = quality.collect_measures([
            store.read_batch(SILVER_CLEAN, batch_id).agg(F.count("*").alias("accepted")),
            store.read_batch(SILVER_REJECTED, batch_id).agg(F.count("*").alias("rejected")),
        ])
        record.update(
            silver_accepted_count=int(counts["accepted"]),
            silver_rejected_count=int(counts["rejected"]),
            silver_completed_at=_later(clock, cleaned_at),
        )
        store.append_run_state(record)

        stage = "gold"
        hook("gold")
        load = gold_load(store, batch_id, _later(clock, record["silver_completed_at"]),
                         before_publish=lambda: hook("gold:publish"), rows_for=rows_for)
        store.write_rows(GOLD_LOADS, [{**load.as_row(), "batch_id": batch_id}], GOLD_LOAD_SCHEMA,
                         f"batch_id={batch_id}")
        record.update(gold_loaded_count=load.rows_processed,
                      gold_completed_at=_later(clock, record["silver_completed_at"]))
        store.append_run_state(record)

        stage = "checks"
        hook("checks")
        results = run_checks(store, batch_id, _later(clock, record["gold_completed_at"]))
        passed = quality.quality_gate(results).first()["passed"]
        record.update(
            status="success" if passed else "failed",
            error_message=None if passed else f"Data quality checks failed for batch {batch_id}",
            finished_at=_later(clock, record["gold_completed_at"]),
        )
        store.append_run_state(record)
        return record
    except Exception as exc:
        _discard_stage(store, stage, batch_id)
        floor = max(t for t in (record["started_at"], record["bronze_completed_at"],
                                record["silver_completed_at"], record["gold_completed_at"]) if t)
        record.update(status="failed", error_message=str(exc)[:ERROR_TEXT_LIMIT],
                      finished_at=_later(clock, floor))
        if stage == "gold":
            record.update(gold_loaded_count=0, gold_completed_at=None)
        store.append_run_state(record)
        if raise_on_error:
            raise StageFailure(f"{stage} stage of batch {batch_id} failed") from exc
        return record


def _discard_stage(store: WarehouseStore, stage: str, batch_id: str) -> None:
    """Drop what a failed stage wrote; unpublished Gold versions are never read."""
    tables = {"bronze": [BRONZE], "silver": [SILVER_CLEAN, SILVER_REJECTED], "checks": [CHECK_RESULTS]}
    for table in tables.get(stage, []):
        store.discard_batch(table, batch_id)


RUN_RECORD_COLUMNS = (
    "batch_id", "pipeline_name", "source_database", "source_collection", "status", "error_message",
    "extracted_count", "silver_accepted_count", "silver_rejected_count", "gold_loaded_count",
    "started_at", "finished_at",
)


def run_record_frame(store: WarehouseStore, batch_id: str, columns=RUN_RECORD_COLUMNS) -> DataFrame:
    """The stored run record of a batch, as a one-row DataFrame."""
    return store.run_records().where(F.col("batch_id") == batch_id).select(*columns)
