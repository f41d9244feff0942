"""Loads that run at the same time, and loads of only what changed, against one full load after another."""

import copy
import os

import pytest
from pyspark.sql import functions as F

from conftest import SEED_ORDERS, docs_frame
from strata import jobs
from strata.plans.batch_run import run_batch
from strata.plans.incremental import backfill, run_incremental_batch
from strata.plans.store import BRONZE, CHECK_RESULTS, FactBucket, WarehouseStore, split_bucket


def _orders(*changes):
    """Invented orders: the first seed order with other ids and details."""
    out = []
    for number, change in enumerate(changes, 1):
        order = copy.deepcopy(SEED_ORDERS[0]) | {"_id": f"b{number:023x}", "order_id": f"T-{number}"}
        order["customer"] |= change.pop("customer", {})
        out.append(order | change)
    return out


def _facts(store):
    gold = store.current_gold()
    rows = gold["fact_sales"].join(gold["dim_customer"], "customer_key").collect()
    return {r["order_id"]: (r["batch_id"], r["quantity"], r["customer_name"]) for r in rows}


def test_two_loads_from_one_version_keep_both_sales(spark, tmp_path):
    store = WarehouseStore(spark, str(tmp_path))
    first, second = docs_frame(spark, _orders({})), docs_frame(spark, SEED_ORDERS)

    def load_another(stage):
        # the second batch is published while the first is about to be
        if stage == "gold:publish" and store.current_version().version == 0:
            run_batch(store, second, "b")
    run_batch(store, first, "a", stage_hook=load_another)
    assert {k: v[0] for k, v in _facts(store).items()} == {"T-1": "a", "S-71": "b", "S-72": "b", "S-73": "b"}
    customers = store.current_gold()["dim_customer"]
    assert customers.count() == 2 == customers.select("customer_key").distinct().count()
    assert [v.parent for v in store.gold_versions()] == [None, 0, 1]


def test_parts_loaded_side_by_side_count_in_their_order(spark, tmp_path):
    named = lambda name: {"customer": {"customer_name": name}}
    orders = _orders({"order_id": "X", **named("Old")}, {"order_id": "Y"}, {"order_id": "X", "quantity": 9, **named("New")})
    docs = docs_frame(spark, orders)
    # the later document of X is in the part that counts first
    part = F.when(F.col("doc_seq") == 3, "2024").otherwise("2025")
    store = WarehouseStore(spark, str(tmp_path))
    want = {"X": ("2025", 4, "Ada Brook"), "Y": ("2025", 4, "Ada Brook")}
    assert {r["batch_id"] for r in backfill(store, docs, part, ["2024", "2025"])} == {"2024", "2025"}
    assert _facts(store) == want
    backfill(store, docs, part, ["2024"])
    assert _facts(store) == want
    assert store.read_layer(CHECK_RESULTS).count() == 30


def test_load_of_changes_equals_a_full_reload(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    full = jobs._named_facts(jobs._second_store(spark, folder).current_gold(), "order_id", "quantity", "price", "discount", "tax", "customer_name")
    got = jobs.incremental_batch_run(spark, folder).collect()
    assert sorted((tuple(r)[:1] + tuple(r)[2:] for r in got), key=repr) == sorted(map(tuple, full.collect()), key=repr)
    before = {r["order_id"]: r["batch_id"] for r in jobs.fact_upsert(spark, folder).collect()}
    kept = [r for r in got if r["batch_id"] != jobs.SECOND_BATCH_ID]
    assert len(got) > len(kept) > 0 and all(r["batch_id"] == before[r["order_id"]] for r in kept)


def test_only_what_matters_is_loaded_again(spark, tmp_path):
    name = lambda text: {"customer": {"customer_id": "K-1", "customer_name": text}}
    first = _orders({"order_id": "X", **name("First")}, {"order_id": "X", "quantity": 7, **name("Second")},
                    {"order_id": "Y", **name("Third")}, {"order_id": "Z", "customer": {"customer_id": "K-2"}})
    store = WarehouseStore(spark, str(tmp_path))
    run_batch(store, docs_frame(spark, first), "a")
    run_incremental_batch(store, docs_frame(spark, first), "same")
    assert store.read_batch(BRONZE, "same").count() == 0
    assert {k: v[0] for k, v in _facts(store).items()} == {"X": "a", "Y": "a", "Z": "a"}
    # Y goes: the second document of X names the customer again, but its sale is as it was
    run_incremental_batch(store, docs_frame(spark, [first[0], first[1]]), "b")
    assert [r["mongo_id"] for r in store.read_batch(BRONZE, "b").collect()] == [first[1]["_id"]]
    assert {k: v[::2] for k, v in _facts(store).items()} == {"X": ("a", "Second"), "Y": ("a", "Second"), "Z": ("a", "Ada Brook")}
    # the later document of X goes, so the unchanged first one decides its sale
    run_incremental_batch(store, docs_frame(spark, [first[0]]), "c")
    assert _facts(store)["X"] == ("c", 4, "First")


def test_full_buckets_split_and_small_changes_stay_small(spark, tmp_path):
    assert [(b.depth, b.bits) for b in split_bucket(FactBucket(2, 1), 30, 10)] == [(4, 1), (4, 5), (4, 9), (4, 13)]
    assert split_bucket(FactBucket(2, 1, 5, "x"), 10, 10) == [FactBucket(2, 1)]
    store = WarehouseStore(spark, str(tmp_path), bucket_rows=8, most_changed=3)
    many = _orders(*({"customer": {"customer_id": f"K-{i}"}} for i in range(20)))
    run_batch(store, docs_frame(spark, many), "a")
    first = store.current_version()
    assert sum(b.rows for b in first.buckets) == 20 and len(first.buckets) == 4
    run_batch(store, docs_frame(spark, [many[0] | {"quantity": 1}]), "b")
    second = store.current_version()
    assert len(set(first.buckets) & set(second.buckets)) == 3
    # one order writes no whole dimension
    assert all(second.dimensions[name].whole == d.whole for name, d in first.dimensions.items())
    run_batch(store, docs_frame(spark, many[:9]), "c")
    assert store.current_version().dimensions["dim_customer"].whole != first.dimensions["dim_customer"].whole
    gold = store.current_gold()
    assert gold["dim_customer"].count() == 20 == gold["dim_customer"].select("customer_key").distinct().count()
    assert gold["fact_sales"].count() == 20 == gold["fact_sales"].select("order_id").distinct().count()
