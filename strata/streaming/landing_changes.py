"""Keep the landing collection current from its change feed, read as a stream.

Changes arrive late, out of ``change_id`` order and sometimes twice. Each
micro-batch appends every delivery to a change log under its epoch; the landing
set is the export with the logged changes applied. Which delivery of a repeated
change counts is decided over the whole log, so the result doesn't depend on the
order of files or on how arrivals are grouped into micro-batches, and no change
is ever too late.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from strata import schemas
from strata.sources.landing import apply_changes, change_summary
from strata.streaming.common import read_stream, run_available


def log_changes(spark: SparkSession, changes_path: str, work_dir: str,
                files_per_trigger: int | None = None) -> str:
    """Stream the change feed into a change log under ``work_dir``; returns its path."""
    log_dir = f"{work_dir}/change_log"
    stream = read_stream(spark, changes_path, schemas.ORDER_DOC_CHANGES, files_per_trigger)

    def append(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_dir}/epoch={epoch}")

    run_available(stream.writeStream.foreachBatch(append).option("checkpointLocation", f"{work_dir}/checkpoint"))
    return log_dir


def read_change_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """All logged deliveries; none if the feed had no file yet."""
    try:
        return spark.read.schema(schemas.ORDER_DOC_CHANGES).option("basePath", log_dir).parquet(log_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return schemas.empty(spark, schemas.ORDER_DOC_CHANGES)


def current_landing(spark: SparkSession, docs: DataFrame, log_dir: str) -> DataFrame:
    """The landing set after every logged change."""
    return apply_changes(docs, change_summary(read_change_log(spark, log_dir)))
