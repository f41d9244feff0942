"""The direct load job: repair, load to Gold, record errors and audit the job.

The job is logged ``RUNNING`` before any work and ``SUCCESS`` when it
completes, even if some documents failed; documents that fail become error
records. If the job itself stops, it is logged ``FAILED`` and Gold is left
as it was, since the merged tables are only published at the end.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from strata import schemas
from strata.operators.direct import error_records, loadable_rows, repair_orders
from strata.plans.batch_run import Clock, merge_gold, utc_now
from strata.plans.store import WarehouseStore

JOB_AUDIT = "dw/etl_job_audit"
ERROR_RECORDS = "dw/etl_error_records"
SOURCE_SYSTEM = "landing.orders_raw"

JOB_STATES = StructType([
    StructField("job_id", LongType()), StructField("job_name", StringType()),
    StructField("status", StringType()), StructField("records_processed", IntegerType()),
    StructField("error_count", IntegerType()), StructField("start_time", TimestampType()),
    StructField("end_time", TimestampType()), StructField("state_seq", LongType()),
])


@dataclass
class DirectLoad:
    job_id: int
    status: str
    records_processed: int
    error_count: int


def _append_job_state(store: WarehouseStore, state: dict) -> None:
    row = {**state, "state_seq": time.time_ns() // 1000}
    df = schemas.literal_rows(store.spark, [row], JOB_STATES)
    df.coalesce(1).write.mode("append").parquet(f"{store.root}/{JOB_AUDIT}")


def job_audit(store: WarehouseStore) -> DataFrame:
    """Current state of every direct-load job."""
    states = store.read_rows(JOB_AUDIT, JOB_STATES)
    cols = [c for c in states.columns if c != "job_id"]
    return states.groupBy("job_id").agg(F.max_by(F.struct(*cols), F.col("state_seq")).alias("s")).select(
        "job_id", "s.job_name", "s.status", "s.records_processed", "s.error_count", "s.start_time", "s.end_time")


def read_error_records(store: WarehouseStore) -> DataFrame:
    return store.read_rows(ERROR_RECORDS, schemas.ERROR_RECORDS)


def run_direct_load(store: WarehouseStore, docs: DataFrame, job_name: str,
                    load_time: dt.datetime | None = None, clock: Clock = utc_now) -> DirectLoad:
    """Load documents straight into the published star schema."""
    last = store.read_rows(JOB_AUDIT, JOB_STATES).agg(F.max("job_id")).first()[0]
    job_id = int(last or 0) + 1
    state = {"job_id": job_id, "job_name": job_name, "status": "RUNNING", "records_processed": 0,
             "error_count": 0, "start_time": clock(), "end_time": None}
    _append_job_state(store, state)
    load_time = load_time or clock()
    try:
        repaired = repair_orders(docs).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            processed = repaired.count()
            errors = error_records(repaired, job_id, SOURCE_SYSTEM, load_time)
            errors_written = store.write_rows_frame(ERROR_RECORDS, errors, schemas.ERROR_RECORDS,
                                                    f"job_id={job_id}")
            error_count = errors_written.where(F.col("job_id") == job_id).count()
            # the documents count as newer than all that was loaded before
            rows = loadable_rows(repaired).withColumn("silver_id", F.lit(store.reserve_row_ids(1) + 1))
            store.update_gold(lambda draft: merge_gold(draft, rows, None, load_time, keep_stored_lineage=True), None, load_time)
        finally:
            repaired.unpersist()
    except Exception:
        end = clock()
        _append_job_state(store, {**state, "status": "FAILED", "end_time": max(end, state["start_time"])})
        raise
    end = clock()
    _append_job_state(store, {**state, "status": "SUCCESS", "records_processed": processed,
                              "error_count": error_count, "end_time": max(end, state["start_time"])})
    return DirectLoad(job_id, "SUCCESS", processed, error_count)
