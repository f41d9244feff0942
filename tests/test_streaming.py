import copy
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from conftest import SEED_ORDERS, docs_frame
from strata import jobs, schemas
from strata.plans.store import FactBucket, WarehouseStore
from strata.sources.landing import landing_upsert
from strata.streaming import common
from strata.streaming.daily_revenue import daily_revenue, maintain_daily_revenue
from strata.streaming.landing_changes import current_landing, log_changes
from strata.streaming.order_merge import stream_merge


def _split_by_landing(docs, target, parts):
    ranked = docs.withColumn("part", F.ntile(parts).over(Window.orderBy("landed_at", "doc_seq")))
    for part in range(1, parts + 1):
        ranked.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{target}/p{part:02d}")
    return f"{target}/p*"


def test_daily_revenue_does_not_depend_on_micro_batches(spark, data_dir, tmp_path, monkeypatch):
    # epochs 0 and 2 write whole tables, 1 and 3 only what changed
    monkeypatch.setattr(common, "WHOLE_EVERY", 2)
    folder = os.path.join(data_dir, "sf0.01")
    whole = sorted(tuple(r) for r in jobs.stream_daily_revenue(spark, folder).collect())
    pattern = _split_by_landing(jobs.order_docs(spark, folder), str(tmp_path / "docs"), 4)
    work = str(tmp_path / "work")
    tables = maintain_daily_revenue(spark, pattern, work, files_per_trigger=1)
    assert tables.last_committed() == 3
    assert sorted(tuple(r) for r in daily_revenue(tables).collect()) == whole
    # Restarting with no new input changes nothing.
    tables = maintain_daily_revenue(spark, pattern, work, files_per_trigger=1)
    assert sorted(tuple(r) for r in daily_revenue(tables).collect()) == whole


def test_changes_apply_whatever_the_order_of_files(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.01")
    changes = spark.read.parquet(f"{folder}/order_doc_changes.parquet")
    parts = changes.withColumn("part", F.ntile(3).over(Window.orderBy(F.desc("received_at"), "change_id")))
    for part in (1, 2, 3):
        # files are read in order of their age: the newest deliveries come first
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{tmp_path}/feed/p{part}")
    log = log_changes(spark, f"{tmp_path}/feed/p*", f"{tmp_path}/work", files_per_trigger=1)
    docs = jobs.order_docs(spark, folder)
    streamed, whole = current_landing(spark, docs, log), landing_upsert(docs, changes)
    assert streamed.exceptAll(whole).isEmpty() and whole.exceptAll(streamed).isEmpty()


def test_a_missing_published_table_raises(spark, tmp_path):
    store = WarehouseStore(spark, str(tmp_path))
    with pytest.raises(AnalysisException):
        lost = FactBucket(path=f"{tmp_path}/gold/v-lost/fact_sales/bucket=0")
        store.read_facts([lost]).count()


def test_stored_lineage_survives_mixed_layouts(spark, tmp_path):
    row = {f.name: None for f in schemas.FACT_SALES.fields} | {"order_id": "a", "batch_id": "b-1", "silver_id": 5}
    new = spark.createDataFrame([row], schemas.FACT_SALES)
    new.drop("batch_id", "silver_id").coalesce(1).write.parquet(f"{tmp_path}/wh_sales.parquet")
    new.coalesce(1).write.mode("append").parquet(f"{tmp_path}/wh_sales.parquet")
    assert {r["batch_id"] for r in jobs.conform_schema(spark, str(tmp_path)).collect()} == {None, "b-1"}


def test_streamed_star_schema_does_not_depend_on_micro_batches(spark, tmp_path):
    # invented corrections of one order, in which customer and shop change their names
    orders = []
    for number in range(1, 7):
        order = copy.deepcopy(SEED_ORDERS[number % 2]) | {"_id": f"d{number:023x}", "quantity": number}
        order["customer"] |= {"customer_id": "K-1", "customer_name": f"Name {number}"}
        order["retailer"] |= {"retailer_name": f"Shop {number}"}
        orders.append(order)

    def streamed(name, parts, stops):
        store = WarehouseStore(spark, str(tmp_path / name))
        for i, part in enumerate(parts):
            docs_frame(spark, orders).where(F.col("doc_seq").isin(part)).coalesce(1).write.parquet(f"{tmp_path}/{name}-docs/{i}")
            if i in stops:
                stream_merge(spark, f"{tmp_path}/{name}-docs/*", store, f"{tmp_path}/{name}-work", files_per_trigger=1)
        gold = store.current_gold()
        facts = gold["fact_sales"].select("order_id", "quantity", "price", "date_key").collect()
        members = [gold[t].drop(gold[t].columns[0]).collect() for t in ("dim_customer", "dim_product", "dim_retailer")]
        return [sorted(map(tuple, rows), key=repr) for rows in (facts, *members)]

    whole = streamed("whole", [[1, 2, 3, 4, 5, 6]], [0])
    assert whole[1][0][1] == "Name 6"
    # later documents first, with a restart in between
    assert streamed("parts", [[5, 6], [1, 4], [2, 3]], [1, 2]) == whole
