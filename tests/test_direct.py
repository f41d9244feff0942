import copy
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import SEED_ORDERS, docs_frame
from strata.operators.direct import order_repair, repair_orders
from strata.plans.batch_run import run_batch
from strata.plans.direct_job import job_audit, read_error_records, run_direct_load
from strata.plans.store import WarehouseStore


def _doc(**changes):
    doc = copy.deepcopy(SEED_ORDERS[0])
    for key, value in changes.items():
        if value is KeyError:
            del doc[key]
        else:
            doc[key] = value
    return doc


def test_repairs(spark):
    named = _doc()
    named["customer"] = dict(named["customer"], customer_name=" o'neil mary-jane ")
    docs = [_doc(quantity=KeyError), _doc(quantity=0), _doc(quantity=-3), _doc(price=KeyError), named,
            _doc(price=None), _doc(sold_at=KeyError), _doc(sold_at="2026-03-20T23:30:00-05:00"),
            _doc(quantity=2.9), _doc(price=-5)]
    rows = repair_orders(docs_frame(spark, docs)).orderBy("doc_seq").collect()
    assert [r["quantity"] for r in rows[:3]] == [1, 1, 1]
    assert rows[3]["price"] == Decimal("0.00")
    assert rows[4]["customer_name"] == "O'Neil Mary-Jane"
    assert rows[5]["repair_error"] is not None and rows[6]["repair_error"] is not None
    assert rows[7]["load_error"] is None and str(rows[7]["written_date"]) == "2026-03-20"
    assert rows[8]["quantity"] == 2
    assert rows[9]["repair_error"] is None and rows[9]["load_error"] is not None
    failed = [r["failed"] for r in order_repair(repair_orders(docs_frame(spark, docs))).orderBy("doc_seq").collect()]
    assert failed == [False, False, False, False, False, True, True, False, False, False]


def test_direct_load_keeps_lineage_and_logs_errors(spark, tmp_path):
    store = WarehouseStore(spark, str(tmp_path / "wh"))
    batch = "00000000-0000-4000-8000-0000000000d1"
    run_batch(store, docs_frame(spark, SEED_ORDERS), batch)
    before = store.current_gold()["fact_sales"].where(F.col("order_id") == "S-71").first()
    changed = _doc(quantity=7, sold_at="2026-03-20T23:30:00-05:00")
    new_order = _doc(order_id="S-81")
    broken = _doc(order_id="S-82", price=None)
    result = run_direct_load(store, docs_frame(spark, [changed, new_order, broken]), "direct test")
    gold = store.current_gold()["fact_sales"]
    after = gold.where(F.col("order_id") == "S-71").first()
    assert after["quantity"] == 7 and after["date_key"] == 20260320
    assert (after["batch_id"], after["silver_id"]) == (before["batch_id"], before["silver_id"])
    inserted = gold.where(F.col("order_id") == "S-81").first()
    assert inserted["batch_id"] is None and inserted["silver_id"] is None
    assert gold.where(F.col("order_id") == "S-82").count() == 0
    errors = read_error_records(store).where(F.col("job_id") == result.job_id).collect()
    assert [e["doc_seq"] for e in errors] == [3] and errors[0]["error_message"]
    audit = job_audit(store).where(F.col("job_id") == result.job_id).first()
    assert (audit["status"], audit["records_processed"], audit["error_count"]) == ("SUCCESS", 3, 1)
    assert audit["end_time"] >= audit["start_time"]


def test_direct_load_fact_key_is_raw_order_id(spark, tmp_path):
    store = WarehouseStore(spark, str(tmp_path / "wh"))
    padded = _doc(order_id=" S-71")
    run_direct_load(store, docs_frame(spark, [_doc(), padded]), "direct test")
    ids = sorted(r["order_id"] for r in store.current_gold()["fact_sales"].collect())
    assert ids == [" S-71", "S-71"]
