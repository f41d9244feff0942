"""Undoing, rebuilding, previewing and auditing loads, against plain versions over two loads."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import SEED_ORDERS, docs_frame
from strata import jobs
from strata.operators import history
from strata.plans.batch_run import run_batch
from strata.plans.store import BRONZE, SILVER_CLEAN, WarehouseStore

VALUES = ("quantity", "price", "discount", "tax")


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def store(spark, folder):
    return jobs._second_store(spark, folder)


def _by_order(df):
    return {r["order_id"]: r for r in df.collect()}


def test_each_last_history_row_is_the_present_fact(spark, folder, store):
    rows = sorted(jobs.fact_history_by_order(spark, folder).collect(), key=lambda r: (r["order_id"], r["version"]))
    facts = _by_order(store.current_gold()["fact_sales"])
    last = {r["order_id"]: r for r in rows}
    assert set(last) == set(facts)
    for order_id, row in last.items():
        assert all(row[c] == facts[order_id][c] for c in ("batch_id", "date_key", *VALUES))
    for version, batch in ((1, jobs.BATCH_ID), (2, jobs.SECOND_BATCH_ID)):
        accepted = {r[0] for r in store.read_batch(SILVER_CLEAN, batch).select("order_id").collect()}
        assert {r["order_id"] for r in rows if r["version"] == version} == accepted
    firsts = {r["order_id"]: r for r in reversed(rows)}
    assert not any(r["corrected"] for r in firsts.values()) and any(r["corrected"] for r in rows)


def test_preview_adds_up_to_the_load_that_follows(spark, folder, store):
    preview = jobs.load_preview(spark, folder).collect()
    after = _by_order(store.current_gold()["fact_sales"])
    before = _by_order(store.gold_tables(store.gold_versions()[1])["fact_sales"])
    net = lambda r: r["quantity"] * r["price"] - r["discount"] + r["tax"]
    compared = (*VALUES, "date_key", "customer_key", "product_key", "retailer_key", "address_key", "payment_key")
    assert {r["order_id"] for r in preview} == set(after)
    for row in preview:
        new, old = after[row["order_id"]], before.get(row["order_id"])
        want = ("insert" if old is None else "not_reloaded" if new["batch_id"] != jobs.SECOND_BATCH_ID
                else "same" if all(new[c] == old[c] for c in compared) else "update")
        assert (row["effect"], row["new_net"]) == (want, net(new)), row
        assert row["old_net"] == (None if old is None else net(old))


def test_rebuild_equals_loading_into_an_empty_warehouse(spark, folder, store):
    rebuilt = {r["order_id"]: r for r in jobs.warehouse_rebuild(spark, folder).collect()}
    want, names = {}, {}
    for batch in (jobs.BATCH_ID, jobs.SECOND_BATCH_ID):
        for row in sorted(store.read_batch(SILVER_CLEAN, batch).collect(), key=lambda r: r["first_doc_seq"]):
            want[row["order_id"]] = row
            names[row["customer_id"]] = row["customer_name"]
    assert set(rebuilt) == set(want)
    for order_id, row in want.items():
        got = rebuilt[order_id]
        assert all(got[c] == row[c] for c in ("batch_id", "customer_id", "product_id", "retailer_id", *VALUES))
        assert got["date_key"] == int(row["sold_at"].strftime("%Y%m%d")) and got["customer_name"] == names[row["customer_id"]]


def test_old_versions_go_and_kept_ones_stay_complete(spark, folder, store):
    rows = {r["version"]: r for r in jobs.gold_version_cleanup(spark, folder).collect()}
    sizes = [store.gold_tables(v)["fact_sales"].count() for v in store.gold_versions()]
    assert [(rows[v]["batch_id"], rows[v]["removed"], rows[v]["fact_rows"]) for v in (0, 1, 2)] == [
        (None, True, None), (jobs.BATCH_ID, False, sizes[1]), (jobs.SECOND_BATCH_ID, False, sizes[2])]


def test_one_order_rewrites_one_bucket_and_can_be_undone(spark, tmp_path):
    store = WarehouseStore(spark, str(tmp_path), bucket_rows=1)
    at = [dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc) for day in (1, 2, 20)]
    run_batch(store, docs_frame(spark, SEED_ORDERS), "a", clock=lambda: at[0])
    first = store.current_version()
    run_batch(store, docs_frame(spark, [dict(SEED_ORDERS[0], quantity=9)]), "b", clock=lambda: at[1])
    second = store.current_version()
    assert len(set(first.buckets) - set(second.buckets)) == 1 and len(first.buckets) > 1
    assert store.current_gold()["fact_sales"].count() == 3
    assert store.rollback("never loaded", at[1]) == second
    assert store.rollback("b", at[1]) == first
    assert _by_order(store.current_gold()["fact_sales"])["S-71"]["quantity"] == 4
    assert store.read_layer(BRONZE).count() == 4
    # the version made current again stays at any age, with the buckets that others shared
    assert [v.removed for v in store.clean_up_gold(at[2])] == [False, False, True]
    assert store.current_gold()["fact_sales"].count() == 3
    with pytest.raises(Exception):
        store.gold_tables(second)["fact_sales"].count()
    assert store.rollback("a", at[2]).version == 0
    assert store.current_gold()["fact_sales"].count() == 0


def test_customer_history_equals_a_plain_walk(spark, monkeypatch):
    monkeypatch.setattr(history, "CHUNK", 3)
    names = ["customer_name", "phone_number", "email", "membership"]
    stored = spark.createDataFrame([("w", "Ann", None, None, None), ("x", "Bo", None, None, None)],
                                   "customer_id string, " + ", ".join(f"{n} string" for n in names))
    # made-up states of a customer with many orders, and of two with one
    orders = [("w", n, s) for n, s in enumerate("AAABBBBBAAACABBB", 1)] + [("y", 20, "Q"), ("x", 21, "Bo")]
    clean = spark.createDataFrame([(c, n, {"A": "Ann"}.get(s, s), None, None, None) for c, n, s in orders],
                                  "customer_id string, first_doc_seq long, customer_name string, "
                                  "customer_phone_number string, customer_email string, customer_membership string")
    docs = spark.range(1, 30).select(F.col("id").alias("doc_seq"), F.timestamp_seconds(F.col("id")).alias("landed_at"))
    got = history.customer_history(stored, clean, docs).withColumn("t", F.unix_seconds("valid_from")).withColumn(
        "u", F.unix_seconds("valid_to")).orderBy("customer_id", "version").collect()
    assert [(r["customer_id"], r["version"], r["customer_name"], r["t"], r["u"], r["is_current"]) for r in got] == [
        ("w", 1, "Ann", None, 4, False), ("w", 2, "B", 4, 9, False), ("w", 3, "Ann", 9, 12, False),
        ("w", 4, "C", 12, 13, False), ("w", 5, "Ann", 13, 14, False), ("w", 6, "B", 14, None, True),
        ("x", 1, "Bo", None, None, True), ("y", 1, "Q", 20, None, True)]


def test_retention_equals_its_sql(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    db = duckdb.connect()
    db.sql(f"CREATE VIEW wh_sales AS SELECT * FROM '{folder}/wh_sales.parquet'")
    want = sorted(db.sql(history.CUSTOMER_RETENTION_SQL).fetchall())
    assert sorted(tuple(r) for r in jobs.customer_retention(spark, folder).collect()) == want
