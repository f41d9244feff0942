"""Reports over months and deletions against plain versions of what they compute."""

import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import SEED_ORDERS, docs_frame
from strata import jobs, schemas
from strata.operators.forecasts import demand_forecast
from strata.plans.batch_run import run_batch, utc_now
from strata.plans.deletions import retire_deleted, retired_sales
from strata.plans.store import WarehouseStore


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_forecast_beats_the_month_before(spark, data_dir):
    sales, products = (spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet") for name in ("wh_sales", "wh_product"))
    rows = {(r["product_key"], r["month"]): r for r in demand_forecast(sales, products).collect()}
    months = sorted({month for _, month in rows})
    assert len(months) == 7 and len(rows) == 7 * products.count()
    units = defaultdict(int)
    for r in sales.select("product_key", "date_key", "quantity").collect():
        units[r["product_key"], r["date_key"] // 100] += r["quantity"]
    ours = before = 0
    for (product, month), r in rows.items():
        assert r["forecast"] >= 0 and r["actual"] == (None if month == months[-1] else units[product, month])
        if r["actual"] is not None:
            ours += (r["forecast"] - r["actual"]) ** 2
            last = month - 1 if month % 100 > 1 else month - 89
            before += (units[product, last] - r["actual"]) ** 2
    assert ours < 0.75 * before
    # facts of a month and later ones don't change its forecast
    cut = demand_forecast(sales.withColumn("quantity", F.when(F.col("date_key") < months[3] * 100, F.col("quantity")).otherwise(1)), products)
    assert all(rows[r["product_key"], r["month"]]["forecast"] == r["forecast"] for r in cut.collect() if r["month"] <= months[3])
    assert demand_forecast(sales.where("false"), products).count() == 0


def test_revenue_as_known_at_each_close(spark, folder):
    from strata.operators.silver import classify_orders, clean_rows
    from strata.streaming.order_merge import document_rows

    docs = jobs.order_docs(spark, folder)
    classified = classify_orders(document_rows(docs, "b", 0)).cache()
    landed = {r["doc_seq"]: r["landed_at"] for r in docs.select("doc_seq", "landed_at").collect()}
    orders = defaultdict(list)
    for r in sorted(clean_rows(classified).collect(), key=lambda r: r["first_doc_seq"]):
        at = landed[r["first_doc_seq"]]
        orders[r["order_id"]].append((f"{at:%Y-%m}", f"{r['sold_at']:%Y-%m}", r["quantity"] * r["price"] - r["discount"] + r["tax"]))
    classified.unpersist()
    want = defaultdict(lambda: [0, Decimal(0), Decimal(0), Decimal(0), 0, Decimal(0)])
    for documents in orders.values():
        for month in {sold for _, sold, _ in documents}:
            there = [d for d in documents if d[0] <= month]
            if there and there[-1][1] == month:
                want[month][0] += 1
                want[month][1] += there[-1][2]
        _, month, net = documents[-1]
        want[month][4] += 1
        want[month][5] += net
        if all(d[0] > month for d in documents):
            want[month][2] += net
    for cell in want.values():
        cell[3] = cell[5] - cell[1] - cell[2]
    got = {r["month"]: list(r)[1:] for r in jobs.restated_revenue(spark, folder).collect()}
    assert got == dict(want) and any(cell[2] for cell in want.values())


def test_deleted_orders_leave_the_star_schema(spark, tmp_path):
    store = WarehouseStore(spark, str(tmp_path))
    docs = docs_frame(spark, SEED_ORDERS)
    run_batch(store, docs, "a")
    # made-up changes: S-71 is deleted, S-72 deleted but written again, S-73 deleted while a padded document is left
    changes = [(1, "delete", "S-71", 1), (1, "replace", "S-71", 2), (2, "delete", "S-72", 1), (3, "replace", "S-72", 1), (4, "delete", " S-73", 1), (5, "delete", "S-99", 1)]
    feed = schemas.conform(spark.createDataFrame(changes, "change_id long, op string, order_id string, seconds long").withColumn(
        "received_at", F.timestamp_seconds("seconds")).withColumn("changed_at", F.timestamp_seconds("change_id")), schemas.ORDER_DOC_CHANGES)
    left = docs_frame(spark, [SEED_ORDERS[1], {"order_id": "S-73 "}, "S-71", "[1"])
    facts = retire_deleted(store, left, feed, utc_now())
    assert {r["order_id"]: r["t"] for r in facts.select("order_id", F.unix_seconds("deleted_at").alias("t")).collect()} == {"S-71": 1, "S-72": None, "S-73": None}
    assert {r["order_id"] for r in store.current_gold()["fact_sales"].collect()} == {"S-72", "S-73"}
    assert store.current_gold()["dim_customer"].count() == 2
    assert [(r["order_id"], r["quantity"], r["batch_id"]) for r in retired_sales(store).collect()] == [("S-71", 4, "a")]
    assert retire_deleted(store, left, feed, utc_now()).where("deleted_at is not null").count() == 0
    run_batch(store, docs_frame(spark, SEED_ORDERS[:1]), "b")
    assert store.current_gold()["fact_sales"].count() == 3 and retired_sales(store).count() == 1
