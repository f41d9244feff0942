"""Parquet layout of the warehouse under one root folder.

::

    <root>/bronze/orders_raw/batch_id=<id>/        one partition per batch
    <root>/silver/orders_clean/batch_id=<id>/
    <root>/silver/orders_rejected/batch_id=<id>/
    <root>/dq/check_results/batch_id=<id>/
    <root>/gold/<version folder>/<table>/           what a load wrote of the star schema
    <root>/gold/_log/                               one file per publication or rollback
    <root>/etl/batch_run/batch_id=<id>/             append-only run-record states

Layers are partitioned by ``batch_id`` so that a batch's rows are found by
partition pruning and a rerun replaces exactly its own partition. Plain Parquet
can't be merged in place, so a load writes a new version of the star schema and
publishes it by adding a log entry after all seven tables are written: readers see
the old star schema or the new one, never a mix.

A version shares with the one before it what the load didn't touch. The fact is
split into buckets by bits of a hash of the order id. Only the buckets that hold a
load's orders are written, and one that grows too large is split by further bits. A
dimension is a whole table and a small one of members that changed since. When the
small one has grown too large to be sent to every task, the dimension is written whole.

Several loads may run at the same time. One whose base version is no longer current
when it wants to publish merges its rows again, with what the other load published.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from strata import schemas
from strata.functions.json_values import keep_last_of_repeated_keys
from strata.plans.commit_log import CommitLog

BRONZE = "bronze/orders_raw"
SILVER_CLEAN = "silver/orders_clean"
SILVER_REJECTED = "silver/orders_rejected"
CHECK_RESULTS = "dq/check_results"

LAYER_SCHEMAS = {
    BRONZE: schemas.BRONZE,
    SILVER_CLEAN: schemas.SILVER_CLEAN,
    SILVER_REJECTED: schemas.SILVER_REJECTED,
    CHECK_RESULTS: schemas.CHECK_RESULTS,
}

# What happened to Gold versions: publish, restore (a rollback) and remove; and
# ranges of row ids that loads reserved. ``row_id_high`` is the highest id of either.
GOLD_LOG = StructType([
    StructField("seq", LongType()), StructField("event", StringType()), StructField("version", LongType()),
    StructField("parent", LongType()), StructField("path", StringType()), StructField("batch_id", StringType()),
    StructField("at_us", LongType()), StructField("row_id_high", LongType()),
    StructField("dimensions", ArrayType(StructType([
        StructField("name", StringType()), StructField("whole", StringType()), StructField("changes", StringType())]))),
    StructField("buckets", ArrayType(StructType([
        StructField("depth", IntegerType()), StructField("bits", LongType()), StructField("rows", LongType()),
        StructField("path", StringType())]))),
])

DAY_US = 86_400_000_000

RUN_STATES = StructType(schemas.BATCH_RUN.fields + [StructField("state_seq", LongType())])

# Most changed members that a dimension keeps apart. They are sent to every task that
# reads the dimension, by key only.
MOST_CHANGED = 1_000_000


@dataclass(frozen=True)
class StoredDimension:
    """Where a dimension lies: its whole table, and members that changed since it was written."""

    whole: str
    changes: str | None = None


@dataclass(frozen=True)
class FactBucket:
    """Facts whose order id has a hash that ends in ``depth`` given bits. No path means no facts."""

    depth: int = 0
    bits: int = 0
    rows: int = 0
    path: str | None = None


@dataclass(frozen=True)
class GoldVersion:
    """A star schema version and where its tables lie."""

    version: int
    parent: int | None = None
    path: str | None = None
    dimensions: dict[str, StoredDimension] = field(default_factory=dict)
    buckets: tuple[FactBucket, ...] = ()
    batch_id: str | None = None
    at_us: int | None = None
    row_id_high: int = 0
    removed: bool = False

    def data_paths(self) -> list[str]:
        paths = [p for d in self.dimensions.values() for p in (d.whole, d.changes)] + [b.path for b in self.buckets]
        return [p for p in paths if p]


def bucket_of_order(buckets: Sequence[FactBucket]) -> Column:
    """The place in ``buckets`` of the one that holds an order id."""
    depth = max(b.depth for b in buckets)
    places = [0] * (1 << depth)
    for place, b in enumerate(buckets):
        places[b.bits :: 1 << b.depth] = [place] * (1 << depth - b.depth)
    # parsed once, however many buckets there are
    return F.get(F.from_json(F.lit(str(places)), "array<int>"), F.hash("order_id").bitwiseAND(F.lit((1 << depth) - 1)))


def split_bucket(bucket: FactBucket, rows: int, most_rows: int) -> list[FactBucket]:
    """The buckets that replace one which is to hold ``rows`` facts."""
    extra = (max(1, -(-rows // most_rows)) - 1).bit_length()
    return [FactBucket(bucket.depth + extra, bucket.bits | i << bucket.depth) for i in range(1 << extra)]


class GoldDraft:
    """A version being written. Readers see nothing of it before ``publish``.

    ``stored`` holds the tables of the version it builds on. Customers, products and
    retailers have a further column, ``schemas.POSITION``.
    """

    def __init__(self, store: WarehouseStore, folder: str, base: GoldVersion, from_scratch: bool = False):
        self.store, self.folder, self.base = store, folder, base
        self.shared = GoldVersion(base.version) if from_scratch else base
        self.stored = store.empty_tables() if from_scratch else store.stored_tables(base)
        self.old_facts = self.stored["fact_sales"]
        self._dimensions: dict[str, StoredDimension] = {}
        self._buckets: list[FactBucket] = []

    def facts_to_replace(self, orders: DataFrame) -> DataFrame:
        """Stored facts of the buckets that hold the given rows' orders; only these are rewritten."""
        stored = self.shared.buckets
        old = stored or (FactBucket(rows=self.old_facts.count()),)
        added = {r["b"]: r["count"] for r in orders.groupBy(bucket_of_order(old).alias("b")).count().collect()}
        touched = {i: b for i, b in enumerate(old) if i in added or not stored}
        self._buckets = [b for i, b in enumerate(old) if i not in touched]
        for i, b in touched.items():
            self._buckets += split_bucket(b, b.rows + added.get(i, 0), self.store.bucket_rows)
        if stored:
            self.old_facts = self.store.read_facts(touched.values())
        return self.old_facts

    def write_facts(self, facts: DataFrame) -> DataFrame:
        """Write the facts of the buckets to be replaced; read all facts back."""
        path = f"{self.folder}/fact_sales"
        # Files sorted by lineage batch let row-group statistics skip
        # everything but one batch's facts in the per-batch checks.
        out = schemas.conform(facts, schemas.FACT_SALES).withColumn("bucket", bucket_of_order(self._buckets)).hint("rebalance", "bucket")
        out.sortWithinPartitions("bucket", "batch_id", "order_id").write.partitionBy("bucket").parquet(path)
        layout = StructType([*schemas.FACT_SALES.fields, StructField("bucket", IntegerType())])
        written = self.store.spark.read.schema(layout).parquet(path).groupBy("bucket").count().collect()
        for r in written:
            self._buckets[r["bucket"]] = replace(self._buckets[r["bucket"]], rows=r["count"], path=f"{path}/bucket={r['bucket']}")
        return self.store.read_facts(self._buckets)

    def write_members(self, name: str, changed: DataFrame) -> DataFrame:
        """Write a dimension's new and changed members; read the whole dimension back."""
        schema, path, spark = schemas.STORED_TABLES[name], f"{self.folder}/{name}-changes", self.store.spark
        key, before = schema.fieldNames()[0], self.shared.dimensions.get(name)
        schemas.conform(changed, schema).write.parquet(path)
        now = spark.read.schema(schema).parquet(path)
        if before and before.changes:
            earlier = spark.read.schema(schema).parquet(before.changes)
            earlier.join(now.select(key), key, "left_anti").select(*schema.fieldNames()).write.mode("append").parquet(path)
            now = spark.read.schema(schema).parquet(path)
        if before and now.count() <= self.store.most_changed:
            self._dimensions[name] = StoredDimension(before.whole, path)
        else:
            kept = self.stored[name].join(now.select(key), key, "left_anti")
            self._dimensions[name] = self._write_whole(name, kept.select(*schema.fieldNames()).unionByName(now))
            self.store._delete(path)
        return self.store.read_dimension(name, self._dimensions[name])

    def _write_whole(self, name: str, rows: DataFrame) -> StoredDimension:
        rows.write.parquet(f"{self.folder}/{name}")
        return StoredDimension(f"{self.folder}/{name}")

    def keep_dimensions(self, replaced: dict[str, DataFrame] | None = None) -> None:
        """Take over the dimensions of the version it builds on, but for those given anew; those of a seed are written."""
        kept = {name: d for name, d in self.shared.dimensions.items() if name not in (replaced or {})}
        rows = self.stored | (replaced or {})
        self._dimensions = {name: kept.get(name) or self._write_whole(name, rows[name]) for name in schemas.DIMENSION_TABLES}

    def write_stored(self) -> None:
        """Write the tables of the version it builds on, unchanged."""
        self.keep_dimensions()
        self.write_facts(self.facts_to_replace(self.old_facts.limit(0)))

    def publish(self, batch_id: str | None, when: dt.datetime, row_id_high: int = 0, version: int | None = None) -> int | None:
        """Make the fully written version the current star schema.

        Nothing happens if the version it builds on is no longer current; the result is then null.
        """
        while True:
            log = self.store.log.entries()
            if self.store.current_version(log) != self.base:
                return None
            number = self.store.gold_versions(log)[-1].version + 1 if version is None else version
            if self.store.log.add(
                    log, event="publish", version=number, parent=self.base.version if version is None else None,
                    path=self.folder, batch_id=batch_id, at_us=micros(when), row_id_high=max(row_id_high, self.base.row_id_high),
                    dimensions=[{"name": name, **asdict(d)} for name, d in self._dimensions.items()],
                    buckets=[asdict(b) for b in self._buckets]):
                return number


def micros(when: dt.datetime) -> int:
    """Microseconds since 1970. A time without a zone is local, as in Spark."""
    return round(when.timestamp() * 1_000_000)


class WarehouseStore:
    """Reads and writes the warehouse tables under ``root``.

    ``seed`` gives the star schema that the first load merges into (for
    example the tables of an existing warehouse); without it the first load
    starts from empty tables. A bucket of the fact with more than ``bucket_rows``
    sales is split, and a dimension with more than ``most_changed`` members changed
    since it was last written whole is written whole again.
    """

    def __init__(self, spark: SparkSession, root: str,
                 seed: Callable[[], dict[str, DataFrame]] | None = None, bucket_rows: int = 20_000_000,
                 most_changed: int = MOST_CHANGED):
        keep_last_of_repeated_keys(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self._seed = seed
        self.bucket_rows = bucket_rows
        self.most_changed = most_changed
        self.log = CommitLog(spark, f"{self.root}/gold/_log", GOLD_LOG)
        self._made: set[str] = set()

    # ----- batch-partitioned layers -------------------------------------

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def partition_path(self, table: str, batch_id: str) -> str:
        return f"{self.path(table)}/batch_id={batch_id}"

    def read_path(self, path: str, schema: StructType, base: str | None = None) -> DataFrame:
        """A table with its declared schema; empty as long as nothing was written."""
        reader = self.spark.read.schema(schema)
        if base:
            reader = reader.option("basePath", base)
        try:
            return reader.parquet(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return schemas.empty(self.spark, schema)

    def read_layer(self, table: str) -> DataFrame:
        """All batches of a layer; filter on ``batch_id`` to prune partitions."""
        return self.read_path(self.path(table), LAYER_SCHEMAS[table], base=self.path(table))

    def read_batch(self, table: str, batch_id: str) -> DataFrame:
        return self.read_layer(table).where(F.col("batch_id") == batch_id)

    def write_batch(self, df: DataFrame, table: str, batch_id: str) -> None:
        """Replace a batch's partition, also when the new content is empty."""
        out = schemas.conform(df, LAYER_SCHEMAS[table]).drop("batch_id")
        out.write.mode("overwrite").parquet(self.partition_path(table, batch_id))

    def discard_batch(self, table: str, batch_id: str) -> None:
        """Leave a batch's partition empty (used when its stage failed)."""
        self.write_batch(schemas.empty(self.spark, LAYER_SCHEMAS[table]), table, batch_id)

    # ----- versioned star schema ----------------------------------------

    def gold_versions(self, log: list[Row] | None = None) -> list[GoldVersion]:
        """Every version by number. Version 0 is the seed, unless it was published as tables."""
        log = self.log.entries() if log is None else log
        removed = {r["version"] for r in log if r["event"] == "remove"}
        found = {0: GoldVersion(0, removed=0 in removed)}
        for r in log:
            if r["event"] == "publish":
                found[r["version"]] = GoldVersion(
                    r["version"], r["parent"], r["path"], {d["name"]: StoredDimension(d["whole"], d["changes"]) for d in r["dimensions"]},
                    tuple(FactBucket(**b.asDict()) for b in r["buckets"]), r["batch_id"], r["at_us"], r["row_id_high"], r["version"] in removed)
        return [found[v] for v in sorted(found)]

    def current_version(self, log: list[Row] | None = None) -> GoldVersion:
        """The version that the newest publication or rollback made current."""
        log = self.log.entries() if log is None else log
        number = next((r["version"] for r in reversed(log) if r["event"] in ("publish", "restore")), 0)
        return next(v for v in self.gold_versions(log) if v.version == number)

    def current_gold(self) -> dict[str, DataFrame]:
        """The published star schema: seven tables by name."""
        return self.gold_tables(self.current_version())

    def gold_tables(self, version: GoldVersion) -> dict[str, DataFrame]:
        """A version's seven tables by name."""
        return {name: df.select(*schemas.GOLD_TABLES[name].fieldNames()) for name, df in self.stored_tables(version).items()}

    def empty_tables(self) -> dict[str, DataFrame]:
        return {name: schemas.empty(self.spark, schema) for name, schema in schemas.STORED_TABLES.items()}

    def stored_tables(self, version: GoldVersion) -> dict[str, DataFrame]:
        """A version's tables, dimensions with their load positions."""
        if version.path is None:
            seed = self._seed() if self._seed else {}
            return self.empty_tables() | {name: schemas.conform(df, schemas.STORED_TABLES[name]) for name, df in seed.items()}
        tables = {name: self.read_dimension(name, version.dimensions[name]) for name in schemas.DIMENSION_TABLES}
        return tables | {"fact_sales": self.read_facts(version.buckets)}

    def read_dimension(self, name: str, where: StoredDimension) -> DataFrame:
        """A dimension with its load positions, changed members taking the place of older ones."""
        # a published version has all its tables: a missing one must fail, not read as empty
        reader = self.spark.read.schema(schemas.STORED_TABLES[name])
        whole = reader.parquet(where.whole)
        if not where.changes:
            return whole
        changes, key = reader.parquet(where.changes), whole.columns[0]
        return whole.join(F.broadcast(changes.select(key)), key, "left_anti").select(*whole.columns).unionByName(changes)

    def read_facts(self, buckets: Iterable[FactBucket]) -> DataFrame:
        """The facts of some buckets."""
        paths = [b.path for b in buckets if b.path]
        if not paths:
            return schemas.empty(self.spark, schemas.FACT_SALES)
        return self.spark.read.schema(schemas.FACT_SALES).parquet(*paths)

    def draft_gold(self, from_scratch: bool = False) -> GoldDraft:
        """An unpublished version that builds on the current one, or on empty tables."""
        folder = f"{self.root}/gold/v-{uuid.uuid4().hex}"
        self._made.add(folder)
        base = self.current_version()
        return GoldDraft(self, folder, base, from_scratch)

    def update_gold(self, build: Callable[[GoldDraft], object], batch_id: str | None, when: dt.datetime, row_id_high: int = 0,
                    from_scratch: bool = False) -> tuple[int, object]:
        """Publish what ``build`` writes to a draft; returns the version and its result.

        If another load publishes first, ``build`` is called again with a draft on top of it.
        """
        while True:
            draft, version = self.draft_gold(from_scratch), None
            try:
                result = build(draft)
                version = draft.publish(batch_id, when, row_id_high)
            finally:
                if version is None:
                    self._delete(draft.folder)
            if version is not None:
                return version, result

    def publish_seed(self, when: dt.datetime) -> None:
        """Store the seed itself as version 0, before any load."""
        draft = self.draft_gold()
        draft.write_stored()
        if draft.base.path is not None or draft.publish(None, when, version=0) is None:
            raise ValueError("the warehouse already has published versions")

    def reserve_row_ids(self, count: int) -> int:
        """Reserve ``count`` row ids for one load; returns the id before the first.

        They are above all ids that were ever reserved or loaded.
        """
        while True:
            log = self.log.entries()
            highest = max((r["row_id_high"] or 0 for r in log), default=None)
            if highest is None:
                highest = int(self.current_gold()["fact_sales"].agg(F.max("silver_id")).first()[0] or 0)
            if self.log.add(log, event="reserve", row_id_high=highest + count):
                return highest

    def rollback(self, batch_id: str, when: dt.datetime) -> GoldVersion:
        """Make the version current that a batch's first load built on.

        Later loads are undone with it. All seven tables return together, since
        only one log entry is written. Bronze, Silver and audit rows stay. A batch
        that has no part in the current version changes nothing.
        """
        while True:
            log = self.log.entries()
            versions = {v.version: v for v in self.gold_versions(log)}
            current = step = self.current_version(log)
            target = None
            while step is not None:
                if step.batch_id == batch_id:
                    target = versions[step.parent]
                step = versions.get(step.parent)
            if target is None:
                return current
            if target.removed:
                raise ValueError(f"version {target.version} has been removed")
            if self.log.add(log, event="restore", version=target.version, at_us=micros(when)):
                return target

    def clean_up_gold(self, now: dt.datetime, keep_days: int = 7) -> list[GoldVersion]:
        """Remove versions aged more than ``keep_days`` whole days; return all versions.

        The current version always stays, as does data that a kept version shares.
        Only data that this object wrote is deleted; versions of other runs stay.
        """
        oldest_us = micros(now) - (keep_days + 1) * DAY_US
        self.remove_versions(lambda v: v.path in self._made and v.at_us <= oldest_us, now)
        return self.gold_versions()

    def remove_versions(self, chosen: Callable[[GoldVersion], bool], now: dt.datetime) -> list[str]:
        """Remove the chosen versions but never the current one; return data of theirs that is left to delete.

        Data that a kept version shares stays. What is left was written by other sessions,
        or couldn't be deleted.
        """
        left = set()
        while True:
            log = self.log.entries()
            current, versions = self.current_version(log).version, self.gold_versions(log)
            old = next((v for v in versions if not v.removed and v.version != current and chosen(v)), None)
            if old is None:
                return sorted(left)
            # logged first, so that no reader starts on a version that is being deleted
            if self.log.add(log, event="remove", version=old.version, at_us=micros(now)):
                used = {part for v in versions if v.version != old.version and not v.removed for part in v.data_paths()}
                left |= {path for path in set(old.data_paths()) - used if not self._delete(path)}

    def replace_partition(self, table: str, part: str, rows: DataFrame) -> None:
        """Replace one partition (``part`` = ``key=value``) by rows that are computed from it.

        They are written elsewhere first. That copy goes when the partition is complete, so
        that nothing is lost if the session ends in between.
        """
        draft = f"{self.root}/_replacing/{uuid.uuid4().hex}"
        self._made.add(draft)
        rows = rows.drop(part.split("=", 1)[0])
        rows.write.parquet(draft)
        self.spark.read.schema(rows.schema).parquet(draft).write.mode("overwrite").parquet(f"{self.path(table)}/{part}")
        self._delete(draft)

    def _delete(self, path: str) -> bool:
        """Delete what this object wrote, and nothing else; tells whether it is gone."""
        if not any(f"{path}/".startswith(f"{folder}/") for folder in self._made):
            return False
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)

    # ----- small per-run tables ------------------------------------------

    def write_rows(self, table: str, rows: list[dict], schema: StructType, part: str) -> DataFrame:
        """Replace one partition (``part`` = ``key=value``) of a small log table."""
        key = part.split("=", 1)[0]
        df = schemas.literal_rows(self.spark, rows, schema)
        df.drop(key).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/{table}/{part}")
        return self.read_rows(table, schema)

    def write_rows_frame(self, table: str, df: DataFrame, schema: StructType, part: str) -> DataFrame:
        """Replace one partition (``part`` = ``key=value``) of a table with a DataFrame."""
        key = part.split("=", 1)[0]
        schemas.conform(df, schema).drop(key).write.mode("overwrite").parquet(f"{self.root}/{table}/{part}")
        return self.read_rows(table, schema)

    def read_rows(self, table: str, schema: StructType) -> DataFrame:
        return self.read_path(f"{self.root}/{table}", schema, base=f"{self.root}/{table}")

    # ----- run records ---------------------------------------------------

    def append_run_state(self, record: dict) -> None:
        state = dict(record)
        state["state_seq"] = time.time_ns() // 1000
        # a folder for each batch, since Spark can't append to one folder from two loads at the same time
        schemas.literal_rows(self.spark, [state], RUN_STATES).drop("batch_id").write.mode("append").parquet(
            self.partition_path("etl/batch_run", state["batch_id"]))

    def run_states(self) -> DataFrame:
        return self.read_rows("etl/batch_run", RUN_STATES)

    def run_records(self) -> DataFrame:
        """Current record of every batch: its newest state."""
        states = self.run_states()
        latest = states.groupBy("batch_id").agg(
            F.max_by(F.struct(*[c for c in states.columns if c != "batch_id"]), F.col("state_seq")).alias("r")
        )
        return latest.select("batch_id", "r.*").select(*[f.name for f in RUN_STATES.fields])

    def run_record(self, batch_id: str) -> dict | None:
        row = self.run_records().where(F.col("batch_id") == batch_id).first()
        return row.asDict() if row else None
