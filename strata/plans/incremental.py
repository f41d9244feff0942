"""Loads of a part of the landing collection: only what changed, or several years side by side."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.operators.bronze import bronze_ingest
from strata.operators.dimensions import DIMENSIONS
from strata.operators.silver import classify_orders, clean_rows
from strata.plans.batch_run import run_batch
from strata.plans.store import BRONZE, SILVER_CLEAN, WarehouseStore
from strata.session import new_work_dir

# Dimensions whose members follow their last document, with the Silver column that names the member.
FOLLOWING = {spec.table: spec.natural[0] for spec in DIMENSIONS if spec.attributes}


def source_id() -> Column:
    """A document's id as Bronze has it: documents without one share the empty id."""
    return F.coalesce("mongo_id", F.lit(""))


def changed_documents(store: WarehouseStore, docs: DataFrame) -> DataFrame:
    """Which documents of an export a load needs to leave the warehouse as a full reload would.

    One row for each: its ``mongo_id``, and for the sales fact and each dimension that
    follows its members' last document, whether this document decides a row there.

    A document has changed unless the last Bronze row with its id has the same payload
    hash. Unchanged ones are needed where a deletion or a correction makes them the last
    document of their order, customer, product or retailer. What a stored row was loaded
    from is known from the row id it keeps, so only changed documents are validated.
    """
    last_seen = store.read_layer(BRONZE).groupBy("mongo_id").agg(
        F.max_by(F.struct("bronze_id", "payload_hash"), "bronze_id").alias("seen"))
    bronze = bronze_ingest(docs, "changes", 0)
    path = new_work_dir(store.spark, "changes")
    same = F.col("seen.payload_hash").eqNullSafe(F.col("payload_hash"))
    # unchanged documents stay without their payload
    bronze.join(last_seen, "mongo_id", "left").select(
        "mongo_id", "batch_id", "bronze_id", "first_doc_seq", F.when(~same, F.col("payload")).alias("payload"), "payload_hash",
        F.when(same, F.col("seen.bronze_id")).alias("known_id")).write.parquet(f"{path}/compared")
    compared = store.spark.read.parquet(f"{path}/compared")
    changed = compared.where("known_id is null")
    # validation must end before its result is filtered, see classify_orders
    classify_orders(changed.drop("known_id")).write.parquet(f"{path}/classified")
    keys = ["order_id", *FOLLOWING.values()]
    fresh = clean_rows(store.spark.read.parquet(f"{path}/classified")).select("mongo_id", "first_doc_seq", *keys, F.lit(None).cast("long").alias("known_id"))
    kept = compared.where("known_id is not null").select("mongo_id", "first_doc_seq", "known_id")
    loaded = store.read_layer(SILVER_CLEAN).select(F.col("silver_id").alias("known_id"), *keys)
    accepted = fresh.unionByName(kept.join(loaded, "known_id"))

    tables = store.stored_tables(store.current_version())
    needed = changed.select("mongo_id", F.lit(None).cast("string").alias("decides"))
    for table, key in {"fact_sales": "order_id", **FOLLOWING}.items():
        source = F.col("silver_id" if table == "fact_sales" else schemas.POSITION)
        last = accepted.groupBy(key).agg(F.max_by(F.struct("mongo_id", "known_id"), "first_doc_seq").alias("last"))
        stored = tables[table].select(key, source.alias("loaded_from"))
        moved = last.join(stored, key, "left").where("last.known_id is null or not last.known_id <=> loaded_from")
        needed = needed.unionByName(moved.select("last.mongo_id", F.lit(table).alias("decides")))
    decides = F.collect_set("decides")
    needed.groupBy("mongo_id").agg(*[F.array_contains(decides, t).alias(t) for t in ("fact_sales", *FOLLOWING)]).write.parquet(f"{path}/needed")
    return store.spark.read.parquet(f"{path}/needed")


def run_incremental_batch(store: WarehouseStore, docs: DataFrame, batch_id: str, **options) -> dict:
    """Run one audited batch with what changed in an export since the last one.

    Sales and dimensions end as after a full reload. A fact carries the new batch only if
    its order's last accepted document is new, has changed, or wasn't the last one before.
    ``options`` are those of ``run_batch``; the result is the run record.
    """
    needed = changed_documents(store, docs)
    chosen = docs.join(needed.select(F.col("mongo_id").alias("needed_id")), source_id() == F.col("needed_id"), "left_semi")

    def rows_for(table: str, silver: DataFrame) -> DataFrame:
        return silver.join(needed.where(table), "mongo_id", "left_semi") if table in needed.columns else silver

    return run_batch(store, chosen, batch_id, rows_for=rows_for, **options)


def backfill(store: WarehouseStore, docs: DataFrame, part: Column, names: list[str]) -> list[dict]:
    """Load parts of an export as batches that run at the same time; returns their run records.

    ``part`` gives the name of a document's batch, and ``names`` lists them in the order
    in which they count: the warehouse ends as if they had been loaded one after another.
    Each batch gets its range of row ids beforehand, and keeps it when it is run again.
    """
    width = (docs.agg(F.max("doc_seq")).first()[0] or 0) + 1
    earlier = {r["batch_id"]: r["base"] for r in store.read_layer(BRONZE).where(F.col("batch_id").isin(names)).groupBy("batch_id").agg(
        F.min(F.col("bronze_id") - F.col("first_doc_seq")).alias("base")).collect()}
    base = 0 if len(earlier) == len(names) else store.reserve_row_ids(width * len(names))
    bases = {name: earlier.get(name, base + i * width) for i, name in enumerate(names)}

    def load(name: str) -> dict:
        return run_batch(store, docs.where(part == name), name, row_id_base=bases[name], raise_on_error=False)

    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        return list(pool.map(load, names))
