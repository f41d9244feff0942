"""Warehouse jobs over a folder of input tables, one function per job.

Every function takes ``(spark, folder)``: ``folder`` holds the landing export
(``order_docs``), its change feed (``order_doc_changes``), the run and check
logs of earlier loads (``run_log``, ``check_log``) and an existing star
schema (``wh_customer``, ``wh_product``, ``wh_retailer``, ``wh_address``,
``wh_payment``, ``wh_sales``), one Parquet table each.

Jobs about a load batch first run one audited batch of the whole landing
export into a copy of the existing warehouse, written under the session's
shared folder (``spark.checkpoint.dir``). That run is made once per session, as
long as the folder's tables stay the same, and shared by the jobs that report on it.
"""

from __future__ import annotations

import datetime as dt
import threading
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.functions.json_values import field, parse_json_strict, text_value
from strata.operators import affinity, forecasts, history, profiling, quality, reports
from strata.operators.constraints import constraint_violations as _constraint_violations
from strata.operators.dimensions import DIMENSIONS, surrogate_keys
from strata.operators.direct import order_repair as _order_repair
from strata.operators.direct import repair_orders
from strata.operators.facts import resolve_keys as _resolve_keys
from strata.operators.quality import check_view
from strata.operators.silver import classify_orders, clean_rows
from strata.plans import batch_run, deletions, direct_job, erasure, incremental, recovery
from strata.plans.store import BRONZE, CHECK_RESULTS, SILVER_CLEAN, SILVER_REJECTED, WarehouseStore
from strata.session import new_work_dir, spread
from strata.sources import generator, landing, warehouse
from strata.streaming import daily_revenue, landing_changes, order_merge
from strata.streaming.common import table_glob

# The batch id under which the jobs load the landing export.
BATCH_ID = "5b1f3c2a-7d4e-4f6a-9c8b-0a1b2c3d4e5f"
# A second batch id, for jobs that load the landing set again after it changed.
SECOND_BATCH_ID = "8e2d4c6b-1a3f-4e5d-8b7c-9f0e1d2c3b4a"
DIRECT_JOB_NAME = "direct_orders_load"

_lock = threading.RLock()
_shared: dict[tuple, object] = {}


def _key(spark: SparkSession, folder: str, *extra) -> tuple:
    """Names a shared result by session, folder and the state of the folder's tables."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    listed = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    tables = sorted((t.getPath().getName(), t.getLen(), t.getModificationTime()) for t in listed)
    return (spark.sparkContext.applicationId, path.toString(), *tables, *extra)


def _once(key: tuple, build):
    with _lock:
        if key not in _shared:
            _shared[key] = build()
        return _shared[key]


def order_docs(spark: SparkSession, folder: str) -> DataFrame:
    return spread(landing.read_order_docs(spark, f"{folder.rstrip('/')}/order_docs.parquet"))


def order_doc_changes(spark: SparkSession, folder: str) -> DataFrame:
    return spread(landing.read_order_doc_changes(spark, f"{folder.rstrip('/')}/order_doc_changes.parquet"))


def new_store(spark: SparkSession, folder: str, label: str) -> WarehouseStore:
    """An empty warehouse under the shared folder, seeded with the folder's star schema."""
    return WarehouseStore(spark, new_work_dir(spark, label), seed=lambda: warehouse.read_star_schema(spark, folder))


def loaded_store(spark: SparkSession, folder: str) -> WarehouseStore:
    """The warehouse after one audited batch of the whole landing export."""
    def build():
        store = new_store(spark, folder, "warehouse")
        batch_run.run_batch(store, order_docs(spark, folder), BATCH_ID)
        return store
    return _once(_key(spark, folder, "batch"), build)


def _stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return warehouse.read_stored_table(spark, folder, name)


def _results(spark: SparkSession, folder: str) -> DataFrame:
    return loaded_store(spark, folder).read_batch(CHECK_RESULTS, BATCH_ID)


def _check(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return check_view(_results(spark, folder), name)


# ----- quality checks of the loaded batch ---------------------------------

def bronze_count_matches_batch_audit(spark, folder):
    return _check(spark, folder, "bronze_count_matches_batch_audit")


def mongo_id_unique_within_batch(spark, folder):
    return _check(spark, folder, "mongo_id_unique_within_batch")


def source_order_id_present(spark, folder):
    return _check(spark, folder, "source_order_id_present")


def payload_hash_present(spark, folder):
    return _check(spark, folder, "payload_hash_present")


def bronze_rows_accounted_in_silver(spark, folder):
    return _check(spark, folder, "bronze_rows_accounted_in_silver")


def order_id_unique_within_batch(spark, folder):
    return _check(spark, folder, "order_id_unique_within_batch")


def required_fields_not_null(spark, folder):
    return _check(spark, folder, "required_fields_not_null")


def numeric_ranges_valid(spark, folder):
    return _check(spark, folder, "numeric_ranges_valid")


def rejected_rows_review(spark, folder):
    return _check(spark, folder, "rejected_rows_review")


def gold_count_matches_batch_audit(spark, folder):
    return _check(spark, folder, "gold_count_matches_batch_audit")


def fact_rows_have_silver_lineage(spark, folder):
    return _check(spark, folder, "fact_rows_have_silver_lineage")


def every_silver_row_loaded_to_fact(spark, folder):
    return _check(spark, folder, "every_silver_row_loaded_to_fact")


def fact_dimension_references_valid(spark, folder):
    return _check(spark, folder, "fact_dimension_references_valid")


def silver_gold_gross_amount_match(spark, folder):
    return _check(spark, folder, "silver_gold_gross_amount_match")


def silver_gold_net_amount_match(spark, folder):
    return _check(spark, folder, "silver_gold_net_amount_match")


def dq_check_results(spark, folder):
    """The fifteen stored check rows of the loaded batch."""
    return _results(spark, folder).select(
        "batch_id", "layer", "check_name", "status", "severity", "checked_count", "failed_count", "details")


def quality_gate(spark, folder):
    return quality.quality_gate(_results(spark, folder))


# ----- the batch run and its layers ---------------------------------------

def orders_batch_run(spark, folder):
    """Run record of one audited batch of the whole landing export."""
    return batch_run.run_record_frame(loaded_store(spark, folder), BATCH_ID)


def bronze_ingest(spark, folder):
    return loaded_store(spark, folder).read_batch(BRONZE, BATCH_ID).select(
        "mongo_id", "batch_id", "bronze_id", "first_doc_seq", "source_collection", "payload",
        "payload_hash", "extracted_count")


def silver_clean(spark, folder):
    cols = ["mongo_id", "batch_id", "first_doc_seq"] + schemas.ORDER_FIELDS.fieldNames()
    return loaded_store(spark, folder).read_batch(SILVER_CLEAN, BATCH_ID).select(*cols)


def silver_rejected(spark, folder):
    return loaded_store(spark, folder).read_batch(SILVER_REJECTED, BATCH_ID).select(
        "mongo_id", "batch_id", "order_id", "reject_rule", "reject_reason")


def silver_split_counts(spark, folder):
    store = loaded_store(spark, folder)
    return profiling.silver_split_counts(store.read_batch(BRONZE, BATCH_ID),
                                         store.read_batch(SILVER_CLEAN, BATCH_ID),
                                         store.read_batch(SILVER_REJECTED, BATCH_ID))


def layer_counts(spark, folder):
    store = loaded_store(spark, folder)
    facts = store.current_gold()["fact_sales"].where(F.col("batch_id") == BATCH_ID)
    return profiling.layer_counts(store.read_batch(BRONZE, BATCH_ID), store.read_batch(SILVER_CLEAN, BATCH_ID),
                                  store.read_batch(SILVER_REJECTED, BATCH_ID), facts)


def reject_reason_summary(spark, folder):
    return profiling.reject_reason_summary(loaded_store(spark, folder).read_batch(SILVER_REJECTED, BATCH_ID))


def last_document_per_order(spark, folder):
    return profiling.last_document_per_order(loaded_store(spark, folder).read_batch(SILVER_CLEAN, BATCH_ID))


def unloaded_rows(spark, folder):
    store = loaded_store(spark, folder)
    clean = store.read_batch(SILVER_CLEAN, BATCH_ID)
    facts = store.current_gold()["fact_sales"].where(F.col("batch_id") == BATCH_ID)
    return quality.unloaded_rows(clean, facts).select("mongo_id", "order_id")


def _gold(spark, folder, name):
    return loaded_store(spark, folder).current_gold()[name]


def dim_customer_merge(spark, folder):
    return _gold(spark, folder, "dim_customer")


def dim_product_merge(spark, folder):
    return _gold(spark, folder, "dim_product")


def dim_retailer_merge(spark, folder):
    return _gold(spark, folder, "dim_retailer")


def dim_address_merge(spark, folder):
    return _gold(spark, folder, "dim_address")


def dim_payment_merge(spark, folder):
    return _gold(spark, folder, "dim_payment")


def dim_date_merge(spark, folder):
    return _gold(spark, folder, "dim_date")


def fact_upsert(spark, folder):
    return _gold(spark, folder, "fact_sales")


def surrogate_key_assign(spark, folder):
    """Members of the merged dimensions, flagged new when absent from the stored ones."""
    gold = loaded_store(spark, folder).current_gold()
    seed = warehouse.read_star_schema(spark, folder)
    flagged = {}
    for spec in DIMENSIONS:
        stored = seed[spec.table].select(*spec.natural).distinct().withColumn("_stored", F.lit(True))
        flagged[spec.table] = gold[spec.table].join(stored, list(spec.natural), "left").withColumn(
            "is_new", F.col("_stored").isNull()).drop("_stored")
    return surrogate_keys(flagged)


def resolve_keys(spark, folder):
    store = loaded_store(spark, folder)
    clean = store.read_batch(SILVER_CLEAN, BATCH_ID)
    return _resolve_keys(clean, store.current_gold()).select(
        "mongo_id", "order_id", "customer_key", "product_key", "retailer_key", "address_key", "payment_key",
        "date_key")


def gold_load(spark, folder):
    stats = loaded_store(spark, folder).read_rows(batch_run.GOLD_LOADS, batch_run.GOLD_LOAD_SCHEMA)
    return stats.where(F.col("batch_id") == BATCH_ID).drop("batch_id")


def lineage_trace(spark, folder):
    """Lineage of one order of the loaded batch: the smallest order id it loaded."""
    store = loaded_store(spark, folder)
    fact = store.current_gold()["fact_sales"]
    chosen = fact.where(F.col("batch_id") == BATCH_ID).agg(F.min("order_id")).first()[0]
    return reports.lineage_trace(fact, store.read_layer(SILVER_CLEAN), store.read_layer(BRONZE), chosen or "")


# ----- scenarios: replay, second batch, failure ---------------------------

def batch_replay(spark, folder):
    """Sizes after a batch stopped in Silver, then in the checks, then rerun to the end."""
    store = new_store(spark, folder, "replay")
    docs = order_docs(spark, folder)
    for stop_at in ("silver", "checks"):
        def stop(stage, stop_at=stop_at):
            if stage == stop_at:
                raise RuntimeError(f"stopped during {stage}")
        batch_run.run_batch(store, docs, BATCH_ID, stage_hook=stop, raise_on_error=False)
    record = batch_run.run_batch(store, docs, BATCH_ID)
    counts = [
        ("bronze_rows", store.read_batch(BRONZE, BATCH_ID)),
        ("silver_clean_rows", store.read_batch(SILVER_CLEAN, BATCH_ID)),
        ("silver_rejected_rows", store.read_batch(SILVER_REJECTED, BATCH_ID)),
        ("fact_rows", store.current_gold()["fact_sales"]),
        ("check_rows", store.read_batch(CHECK_RESULTS, BATCH_ID)),
    ]
    folded = profiling.fold_measures([profiling.measure(df, name, F.count("*")) for name, df in counts],
                             [name for name, _ in counts])
    return folded.withColumn("status", F.lit(record["status"]))


def changed_export(spark, folder):
    """The landing export after the change feed was applied to it."""
    changed = landing.landing_upsert(order_docs(spark, folder), order_doc_changes(spark, folder))
    path = new_work_dir(spark, "landing")
    changed.write.parquet(path)
    return landing.landing_as_export(spark.read.parquet(path))


def _load_twice(spark, folder, label, first_clock=batch_run.utc_now, second_clock=batch_run.utc_now, store=None):
    """A warehouse after one batch, the change feed applied to landing, and a second batch."""
    store = store or new_store(spark, folder, label)
    batch_run.run_batch(store, order_docs(spark, folder), BATCH_ID, clock=first_clock)
    batch_run.run_batch(store, changed_export(spark, folder), SECOND_BATCH_ID, clock=second_clock)
    return store


def _second_store(spark, folder):
    return _once(_key(spark, folder, "second"), lambda: _load_twice(spark, folder, "second-batch"))


def second_batch_load(spark, folder):
    """Facts after a first batch, the change feed applied to landing, and a second batch."""
    return _second_store(spark, folder).current_gold()["fact_sales"].select(
        "order_id", "batch_id", "quantity", "price", "discount", "tax")


def fact_history_by_order(spark, folder):
    """Every version of each order's fact over two loads, for auditing late corrections."""
    return recovery.fact_history(_second_store(spark, folder))


def load_preview(spark, folder):
    """What a second load would do to each sale, before anything is written."""
    return recovery.load_preview(loaded_store(spark, folder), changed_export(spark, folder))


def _named_facts(gold, *columns):
    """Facts with natural keys and names looked up; facts without a member stay."""
    out = gold["fact_sales"]
    for spec in DIMENSIONS[:3]:
        names = [c for c in (f"{spec.name}_id", f"{spec.name}_name") if c in columns]
        if names:
            out = out.join(gold[spec.table].select(spec.key, *names), spec.key, "left")
    return out.select(*columns)


def incremental_batch_run(spark, folder):
    """Facts after a first batch, the change feed applied to landing, and a load of what changed."""
    store = new_store(spark, folder, "incremental")
    batch_run.run_batch(store, order_docs(spark, folder), BATCH_ID)
    incremental.run_incremental_batch(store, changed_export(spark, folder), SECOND_BATCH_ID)
    return _named_facts(store.current_gold(), "order_id", "batch_id", "quantity", "price", "discount", "tax", "customer_name")


def parallel_backfill(spark, folder):
    """Facts after loading each year of landing documents as a batch of its own, all at the same time."""
    store = new_store(spark, folder, "backfill")
    docs = order_docs(spark, folder)
    year = F.date_format("landed_at", "yyyy")
    years = sorted(r[0] for r in docs.select(year).distinct().collect() if r[0])
    incremental.backfill(store, docs, year, years)
    return _named_facts(store.current_gold(), "order_id", "batch_id", "quantity", "price", "discount", "tax",
                        "date_key", "customer_id", "customer_name")


def deleted_order_sync(spark, folder):
    """Facts of a first batch, and which of them went because their order was deleted in landing."""
    store = new_store(spark, folder, "deletions")
    batch_run.run_batch(store, order_docs(spark, folder), BATCH_ID)
    facts = deletions.retire_deleted(store, changed_export(spark, folder), order_doc_changes(spark, folder), batch_run.utc_now())
    net = F.col("quantity") * F.col("price") - F.col("discount") + F.col("tax")
    return facts.select("order_id", F.col("deleted_at").isNotNull().alias("retired"), "deleted_at", "batch_id", net.cast(schemas.TOTAL).alias("net"))


def customer_erasure(spark, folder, batch_id: str = BATCH_ID, customer_ids=("CUS-000000000002",)):
    """Facts after a load and the erasure of some customers, with the customer of the raw document behind each."""
    store = new_store(spark, folder, "erasure")
    docs = order_docs(spark, folder)
    batch_run.run_batch(store, docs, batch_id)
    erasure.erase_documents(docs, customer_ids).write.parquet(f"{store.root}/landing")
    erasure.erase_customers(store, customer_ids, batch_run.utc_now())
    raw_id = text_value(field(parse_json_strict(F.col("payload")), "$.customer.customer_id"))
    raw = store.read_batch(BRONZE, batch_id).select("batch_id", F.col("bronze_id").alias("silver_id"), raw_id.alias("bronze_customer_id"))
    gold = store.current_gold()
    members = gold["dim_customer"].select("customer_key", "customer_id", "customer_name")
    return gold["fact_sales"].join(members, "customer_key", "left").join(raw, ["batch_id", "silver_id"], "left").select(
        "order_id", "batch_id", "quantity", "price", "discount", "tax", "customer_id", "customer_name", "bronze_customer_id")


def batch_rollback(spark, folder):
    """Facts after two loads of which the second was undone."""
    store = _load_twice(spark, folder, "rollback")
    store.rollback(SECOND_BATCH_ID, batch_run.utc_now())
    return _named_facts(store.current_gold(), "order_id", "batch_id", "quantity", "price", "discount", "tax",
                        "date_key", "customer_name")


def warehouse_rebuild(spark, folder):
    """Facts rebuilt from the raw rows of two loads, as if the star schema had been lost."""
    store = _load_twice(spark, folder, "rebuild")
    recovery.rebuild_warehouse(store, [BATCH_ID, SECOND_BATCH_ID], batch_run.utc_now())
    return _named_facts(store.current_gold(), "order_id", "batch_id", "quantity", "price", "discount", "tax",
                        "date_key", "customer_id", "customer_name", "product_id", "retailer_id")


def gold_version_cleanup(spark, folder, now: dt.datetime | None = None):
    """Star schema versions after removing those published over a week ago.

    The stored warehouse is 8 days old, the first load 7.5 days, the second is new.
    """
    now = now or batch_run.utc_now()
    store = new_store(spark, folder, "cleanup")
    store.publish_seed(now - dt.timedelta(days=8))
    _load_twice(spark, folder, "cleanup", lambda: now - dt.timedelta(days=7, hours=12), lambda: now, store)
    rows = []
    for v in store.clean_up_gold(now):
        facts = spark.range(1).select(F.lit(None).cast("long").alias("fact_rows")) if v.removed else (
            store.gold_tables(v)["fact_sales"].agg(F.count("*").alias("fact_rows")))
        rows.append(facts.select(F.lit(v.version).cast("int").alias("version"),
                                 F.lit(v.batch_id).cast("string").alias("batch_id"),
                                 F.lit(v.removed).alias("removed"), "fact_rows"))
    return reduce(DataFrame.unionByName, rows)


def batch_failure_record(spark, folder, error_text: str | None = None):
    """Run record of a batch whose Gold stage raises after Bronze and Silver succeed."""
    message = error_text or ("Gold stage failed: merged tables could not be published\n" * 60)
    store = new_store(spark, folder, "failure")

    def fail(stage):
        if stage == "gold:publish":
            raise RuntimeError(message)
    batch_run.run_batch(store, order_docs(spark, folder), BATCH_ID, stage_hook=fail, raise_on_error=False)
    return batch_run.run_record_frame(store, BATCH_ID, (
        "batch_id", "status", "error_message", "extracted_count", "silver_accepted_count",
        "silver_rejected_count", "gold_loaded_count", "gold_completed_at", "finished_at"))


# ----- the direct load ------------------------------------------------------

def _direct(spark, folder):
    def build():
        store = new_store(spark, folder, "direct")
        result = direct_job.run_direct_load(store, order_docs(spark, folder), DIRECT_JOB_NAME)
        return store, result
    return _once(_key(spark, folder, "direct"), build)


def direct_load(spark, folder):
    store, _ = _direct(spark, folder)
    return store.current_gold()["fact_sales"]


def direct_error_records(spark, folder):
    store, result = _direct(spark, folder)
    return direct_job.read_error_records(store).where(F.col("job_id") == result.job_id).select(
        "doc_seq", "job_id", "source_system", "record_data", "error_message")


def direct_job_audit(spark, folder):
    store, result = _direct(spark, folder)
    return direct_job.job_audit(store).where(F.col("job_id") == result.job_id).select(
        "job_id", "job_name", "status", "records_processed", "error_count", "start_time", "end_time")


def order_repair(spark, folder):
    return _order_repair(repair_orders(order_docs(spark, folder)))


# ----- landing collection ---------------------------------------------------

def landing_scan(spark, folder):
    return landing.landing_scan(order_docs(spark, folder))


def landing_upsert(spark, folder):
    return landing.landing_upsert(order_docs(spark, folder), order_doc_changes(spark, folder))


def landing_reset(spark, folder, prefix: str = "ORD-0000001"):
    return landing.landing_reset(order_docs(spark, folder), prefix).select("doc_seq", "mongo_id", "payload")


def generate_orders(spark, folder):
    """As many generated orders as the landing export holds documents."""
    count = order_docs(spark, folder).count()
    return generator.order_documents(spark, 1, count)


def seed_landing(spark, folder, prefix: str = generator.DEFAULT_PREFIX):
    """Landing set after removing generated orders by prefix and upserting a fresh range.

    The range holds as many orders as the landing export has documents.
    """
    docs = order_docs(spark, folder)
    count = docs.count()
    kept = landing.landing_reset(docs, prefix)
    generated = generator.order_documents(spark, 1, count, prefix)
    offset = docs.agg(F.max("doc_seq")).first()[0] or 0
    new = generated.select(
        (F.col("doc_seq") + F.lit(offset)).alias("doc_seq"), "mongo_id", "payload", "order_id")
    kept_docs = kept.select("doc_seq", "mongo_id", "payload",
                            landing.payload_order_id(F.col("payload")).alias("order_id"))
    # no document that is left has the prefix, so none can share an id with a new one
    return kept_docs.unionByName(new)


def payload_field_profile(spark, folder):
    return profiling.payload_field_profile(order_docs(spark, folder))


def duplicate_surplus(spark, folder):
    return profiling.duplicate_surplus(order_docs(spark, folder))


def sale_date_keys(spark, folder):
    return profiling.sale_date_keys(order_docs(spark, folder))


# ----- reports over the stored warehouse ------------------------------------

def fact_listing(spark, folder):
    return reports.fact_listing(_stored(spark, folder, "wh_sales"))


def conform_schema(spark, folder):
    return reports.conform_facts(_stored(spark, folder, "wh_sales"))


def batch_scan(spark, folder):
    """Facts last loaded by the newest successful run of the run log."""
    runs = warehouse.read_run_log(spark, folder)
    newest = runs.where(F.col("status") == "success").orderBy(F.desc("started_at")).select("batch_id").first()
    return reports.batch_scan(_stored(spark, folder, "wh_sales"), newest["batch_id"] if newest else "")


def amount_totals_by_batch(spark, folder):
    return reports.amount_totals_by_batch(_stored(spark, folder, "wh_sales"))


def latest_batch(spark, folder):
    return reports.latest_batch(warehouse.read_run_log(spark, folder))


def latest_dq_report(spark, folder):
    return reports.latest_dq_report(warehouse.read_run_log(spark, folder), warehouse.read_check_log(spark, folder))


def star_join(spark, folder):
    return reports.star_join(_stored(spark, folder, "wh_sales"), _stored(spark, folder, "wh_customer"),
                             _stored(spark, folder, "wh_product"), _stored(spark, folder, "wh_retailer"))


def dq_failure_history(spark, folder):
    return reports.dq_failure_history(warehouse.read_check_log(spark, folder))


def run_duration_stats(spark, folder):
    return reports.run_duration_stats(warehouse.read_run_log(spark, folder))


def daily_sales_by_retailer(spark, folder):
    return reports.daily_sales_by_retailer(_stored(spark, folder, "wh_sales"), _stored(spark, folder, "wh_retailer"))


def sales_by_customer(spark, folder):
    return reports.sales_by_customer(_stored(spark, folder, "wh_sales"), _stored(spark, folder, "wh_customer"))


def customer_retention(spark, folder):
    return history.customer_retention(_stored(spark, folder, "wh_sales"))


def bought_together(spark, folder):
    return affinity.bought_together(*[_stored(spark, folder, n) for n in ("wh_sales", "wh_customer", "wh_product")])


def demand_forecast(spark, folder):
    return forecasts.demand_forecast(_stored(spark, folder, "wh_sales"), _stored(spark, folder, "wh_product"))


def restated_revenue(spark, folder):
    """Each month's revenue when it closed and now, from the landing documents."""
    docs = order_docs(spark, folder)
    path = new_work_dir(spark, "restated")
    # validation must end before its result is filtered, see classify_orders
    classify_orders(order_merge.document_rows(docs, "restated", 0)).write.parquet(path)
    accepted = clean_rows(spark.read.parquet(path)).withColumnRenamed("first_doc_seq", "doc_seq")
    return forecasts.restated_revenue(accepted.join(docs.select("doc_seq", "landed_at"), "doc_seq"))


def customer_history(spark, folder):
    """Every past state of each customer, from the stored members and the loaded orders."""
    return history.customer_history(_stored(spark, folder, "wh_customer"),
                                    loaded_store(spark, folder).read_batch(SILVER_CLEAN, BATCH_ID),
                                    order_docs(spark, folder))


def approx_distinct_customers(spark, folder):
    return reports.approx_distinct_customers(_stored(spark, folder, "wh_sales"))


def approx_order_value_quantiles(spark, folder):
    return reports.approx_order_value_quantiles(_stored(spark, folder, "wh_sales"))


def constraint_violations(spark, folder):
    names = ("wh_customer", "wh_product", "wh_retailer", "wh_address", "wh_payment", "wh_sales")
    return _constraint_violations({n: _stored(spark, folder, n) for n in names})


def orphan_facts(spark, folder):
    dims = {spec.table: _stored(spark, folder, f"wh_{spec.name}") for spec in DIMENSIONS}
    return reports.orphan_facts(_stored(spark, folder, "wh_sales"), dims)


# ----- streaming ------------------------------------------------------------

def landing_change_stream(spark, folder):
    """Landing set kept current by streaming the change feed."""
    work = new_work_dir(spark, "change-stream")
    log_dir = landing_changes.log_changes(spark, table_glob(folder, "order_doc_changes"), work)
    return landing_changes.current_landing(spark, order_docs(spark, folder), log_dir)


def stream_order_merge(spark, folder):
    """Sales fact kept current by streaming the landing export into the warehouse."""
    store = new_store(spark, folder, "order-stream")
    order_merge.stream_merge(spark, table_glob(folder, "order_docs"), store, f"{store.root}/stream")
    return store.current_gold()["fact_sales"].select(
        "order_id", "quantity", "price", "discount", "tax", "date_key", "batch_id")


def stream_daily_revenue(spark, folder):
    """Daily sales per retailer maintained from the streamed landing export."""
    work = new_work_dir(spark, "daily-revenue")
    tables = daily_revenue.maintain_daily_revenue(spark, table_glob(folder, "order_docs"), work)
    return daily_revenue.daily_revenue(tables)


def loaded_star_join(spark, folder):
    """Readable sales listing of the warehouse after loading the landing export."""
    gold = loaded_store(spark, folder).current_gold()
    return reports.star_join(gold["fact_sales"], gold["dim_customer"], gold["dim_product"], gold["dim_retailer"])
