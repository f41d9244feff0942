"""Shared pieces of the streaming jobs: file sources and epoch-versioned tables.

Streaming state that outlives a micro-batch is kept as tables that grow per
epoch: epoch ``k`` reads what the epochs before it wrote, adds its own rows, then
records ``k`` as committed. Re-running an epoch after a failure (``foreachBatch``
may deliver an epoch again) replaces its rows by the same ones, so each epoch takes
effect exactly once.
Progress through the source is kept in the query's checkpoint folder, so a
restart neither skips nor repeats input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from strata import schemas
from strata.functions.json_values import keep_last_of_repeated_keys

# Every so many epochs a table is written whole.
WHOLE_EVERY = 100

_COMMITS = StructType([StructField("epoch", LongType())])


def table_glob(folder: str, name: str) -> str:
    """A path pattern matching exactly ``<folder>/<name>.parquet`` (file or folder).

    File stream sources need a folder or a pattern, not a single file path.
    """
    return f"{folder.rstrip('/')}/{name}[.]parquet"


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None = None):
    keep_last_of_repeated_keys(spark)
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def run_available(stream_writer) -> None:
    """Process everything available now, then stop."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()


class EpochTables:
    """State tables under ``root`` to which each committed epoch adds rows.

    Every ``WHOLE_EVERY`` epochs the table is folded and written whole, so that a
    reader never needs more folders than that.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, path: str, schema: StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return schemas.empty(self.spark, schema)

    def last_committed(self, before: int | None = None) -> int | None:
        commits = self._read(f"{self.root}/_commits", _COMMITS)
        if before is not None:
            commits = commits.where(F.col("epoch") < before)
        return commits.agg(F.max("epoch")).first()[0]

    def read(self, name: str, schema: StructType, before: int | None = None) -> DataFrame:
        """The rows of all committed epochs since the table was last written whole."""
        last = self.last_committed(before)
        if last is None:
            return schemas.empty(self.spark, schema)
        # a committed epoch has all its tables: a missing one must fail, not read as empty
        epochs = range(last - last % WHOLE_EVERY, last + 1)
        return self.spark.read.schema(schema).parquet(*(f"{self.root}/{name}/epoch={e}" for e in epochs))

    def add(self, name: str, epoch: int, rows: DataFrame, fold: Callable[[DataFrame], DataFrame]) -> None:
        """Write an epoch's rows. ``fold`` reduces a table's rows to those that still matter."""
        if epoch % WHOLE_EVERY == 0:
            rows = fold(self.read(name, rows.schema, before=epoch).unionByName(rows))
        rows.write.mode("overwrite").parquet(f"{self.root}/{name}/epoch={epoch}")

    def commit(self, epoch: int) -> None:
        schemas.literal_rows(self.spark, [(epoch,)], _COMMITS).write.mode("append").parquet(
            f"{self.root}/_commits")
