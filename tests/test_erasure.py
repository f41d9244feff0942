"""Erasing customers from every layer."""

import datetime as dt
import hashlib
import json
import os

import duckdb
import pytest

from conftest import SEED_ORDERS, docs_frame
from strata import jobs
from strata.plans import erasure
from strata.plans.batch_run import run_batch, utc_now
from strata.plans.store import BRONZE, SILVER_CLEAN, SILVER_REJECTED, WarehouseStore

TARGET = "K-17"


def _texts_below(path):
    """All text of the Parquet tables in a folder, by table file."""
    out = []
    for folder, _, files in os.walk(path):
        for name in files:
            if name.endswith(".parquet"):
                out += [str(r) for r in duckdb.sql(f"SELECT * FROM read_parquet('{folder}/{name}', hive_partitioning=false)").fetchall()]
    return out


@pytest.fixture(scope="module")
def erased(spark, tmp_path_factory):
    store = WarehouseStore(spark, str(tmp_path_factory.mktemp("erasure")))
    # made-up documents: one with fields that no rule reads, one broken, one rejected
    odd = dict(SEED_ORDERS[2], note=f"call {TARGET}", delivery={"phone": "555"}, tax=None, address="none")
    documents = [*SEED_ORDERS, json.dumps(odd)]
    run_batch(store, docs_frame(spark, documents), "a")
    run_batch(store, docs_frame(spark, [f'{{"customer": {{"customer_id": "{TARGET}"']), "b")
    before = [r.asDict() for r in store.current_gold()["fact_sales"].collect()]
    names = {r["customer_key"]: r["customer_id"] for r in store.current_gold()["dim_customer"].collect()}
    assert any(TARGET in t for t in _texts_below(store.root))
    left = erasure.erase_customers(store, [TARGET, "nobody"], utc_now())
    return store, before, names, left


def test_no_stored_file_holds_the_customer(erased):
    store, _, _, left = erased
    assert left == [] and not [t for t in _texts_below(store.root) if TARGET in t or "Ada Brook" in t]


def test_sales_stay_and_pass_to_one_member(erased):
    store, before, names, _ = erased
    gold = store.current_gold()
    members = {r["customer_key"]: r for r in gold["dim_customer"].collect()}
    after = {r["order_id"]: r.asDict() for r in gold["fact_sales"].collect()}
    assert len(after) == len(before) == 3 and len(members) == 2
    for fact in before:
        new = after[fact["order_id"]]
        want = erasure.ERASED if names[fact["customer_key"]] == TARGET else names[fact["customer_key"]]
        assert members[new["customer_key"]]["customer_id"] == want
        assert {**new, "customer_key": 0} == {**fact, "customer_key": 0}


def test_documents_keep_what_the_rules_read(erased):
    store, *_ = erased
    bronze = {r["bronze_id"]: r for r in store.read_layer(BRONZE).collect()}
    for row in bronze.values():
        assert row["payload_hash"] == hashlib.sha256(row["payload"].encode()).hexdigest()
    for row in store.read_layer(SILVER_CLEAN).collect():
        assert row["payload_hash"] == bronze[row["bronze_id"]]["payload_hash"]
        assert (row["customer_id"] == erasure.ERASED) == (row["customer_email"] is None)
    assert store.read_layer(SILVER_REJECTED).count() == 2
    texts = {r["first_doc_seq"]: r["payload"] for r in store.read_batch(BRONZE, "a").collect()}
    want = {k: v for k, v in SEED_ORDERS[2].items() if k != "_id"} | {
        "customer": {"customer_id": "ERASED", "customer_name": "ERASED"}}
    assert json.loads(texts[3]) == want
    assert texts[4] == json.dumps(want | {"tax": None, "address": "none"}, sort_keys=True, separators=(",", ":"))
    assert [r["payload"] for r in store.read_batch(BRONZE, "b").collect()] == [""]


def test_repeating_or_naming_nobody_changes_nothing(spark, erased):
    store, *_ = erased
    version, rows = store.current_version(), sorted(map(str, store.read_layer(BRONZE).collect()))
    for ids in ([TARGET], ["nobody"], [""], []):
        assert erasure.erase_customers(store, ids, utc_now()) == []
    assert store.current_version() == version and sorted(map(str, store.read_layer(BRONZE).collect())) == rows
    with pytest.raises(ValueError):
        store.rollback("b", dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc))


def test_only_the_listed_customer_changes_in_the_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    loaded = jobs.loaded_store(spark, folder).current_gold()
    names = loaded["dim_customer"].select("customer_key", "customer_id", "customer_name")
    target = "CUS-000000000002"
    want = {}
    for r in loaded["fact_sales"].join(names, "customer_key", "left").collect():
        member = (erasure.ERASED,) * 2 if r["customer_id"] == target else (r["customer_id"], r["customer_name"])
        want[r["order_id"]] = (r["batch_id"], r["quantity"], r["price"], r["discount"], r["tax"], *member)
    rows = jobs.customer_erasure(spark, folder).collect()
    assert {r["order_id"]: tuple(r)[1:8] for r in rows} == want and len(rows) == len(want)
    for r in rows:
        assert r["bronze_customer_id"] == (r["customer_id"] if r["batch_id"] == jobs.BATCH_ID else None)
    assert any(r["customer_id"] == erasure.ERASED for r in rows)
