import copy
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import SEED_ORDERS, docs_frame
from strata.plans.batch_run import StageFailure, run_batch
from strata.plans.store import BRONZE, CHECK_RESULTS, SILVER_CLEAN, SILVER_REJECTED, WarehouseStore

BATCH = "00000000-0000-4000-8000-00000000000a"


def _checks(store, batch_id=BATCH):
    rows = store.read_batch(CHECK_RESULTS, batch_id).collect()
    return {r["check_name"]: r for r in rows}


def _failed(store, batch_id=BATCH):
    return {name for name, r in _checks(store, batch_id).items() if r["status"] == "failed"}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    store = WarehouseStore(spark, str(tmp_path_factory.mktemp("golden")))
    record = run_batch(store, docs_frame(spark, SEED_ORDERS), BATCH)
    return store, record


def test_golden_run_counts_and_status(golden):
    store, record = golden
    assert (record["extracted_count"], record["silver_accepted_count"], record["silver_rejected_count"],
            record["gold_loaded_count"]) == (3, 3, 0, 3)
    assert record["status"] == "success" and record["error_message"] is None
    assert record["started_at"] <= record["bronze_completed_at"] <= record["silver_completed_at"] \
        <= record["gold_completed_at"] <= record["finished_at"]


def test_golden_run_star_schema(golden):
    store, _ = golden
    gold = store.current_gold()
    sizes = {name: df.count() for name, df in gold.items()}
    assert sizes == {"dim_customer": 2, "dim_product": 3, "dim_retailer": 2, "dim_address": 2,
                     "dim_payment": 3, "dim_date": 3, "fact_sales": 3}
    dates = sorted(r[0] for r in gold["dim_date"].select("date_key").collect())
    assert dates == [20251103, 20251105, 20251224]
    facts = gold["fact_sales"]
    assert facts.where(F.col("batch_id") == BATCH).count() == 3
    assert facts.where(F.col("silver_id").isNull()).count() == 0


def test_golden_run_checks_all_pass(golden):
    store, _ = golden
    checks = _checks(store)
    assert len(checks) == 15 and not _failed(store)
    assert '"silver_gross_amount": "77.40"' in checks["silver_gold_gross_amount_match"]["details"]
    assert '"silver_net_amount": "83.49"' in checks["silver_gold_net_amount_match"]["details"]
    assert checks["rejected_rows_review"]["severity"] == "warning"


def _run_with(spark, tmp_path_factory, docs, name):
    store = WarehouseStore(spark, str(tmp_path_factory.mktemp(name)))
    record = run_batch(store, docs_frame(spark, docs), BATCH)
    return store, record


def test_repeated_document_fails_extract_audit(spark, tmp_path_factory):
    store, record = _run_with(spark, tmp_path_factory, SEED_ORDERS + [copy.deepcopy(SEED_ORDERS[2])], "repeat")
    assert _failed(store) == {"bronze_count_matches_batch_audit"}
    assert record["status"] == "failed"


def test_missing_order_id_fails_bronze_and_warns(spark, tmp_path_factory):
    extra = copy.deepcopy(SEED_ORDERS[0])
    extra["_id"] = "a00000000000000000000074"
    del extra["order_id"]
    store, record = _run_with(spark, tmp_path_factory, SEED_ORDERS + [extra], "no-order")
    assert _failed(store) == {"source_order_id_present", "rejected_rows_review"}
    assert record["status"] == "failed"


def test_quantity_zero_only_warns(spark, tmp_path_factory):
    extra = copy.deepcopy(SEED_ORDERS[0])
    extra.update({"_id": "a00000000000000000000074", "order_id": "S-74", "quantity": 0})
    store, record = _run_with(spark, tmp_path_factory, SEED_ORDERS + [extra], "qty-zero")
    assert _failed(store) == {"rejected_rows_review"}
    assert record["status"] == "success"


def test_padded_duplicate_order_keeps_last_and_fails_reconciliation(spark, tmp_path_factory):
    extra = copy.deepcopy(SEED_ORDERS[0])
    extra.update({"_id": "a00000000000000000000074", "order_id": " S-71", "quantity": 5})
    store, record = _run_with(spark, tmp_path_factory, SEED_ORDERS + [extra], "dup-order")
    assert _failed(store) == {"order_id_unique_within_batch", "gold_count_matches_batch_audit",
                              "every_silver_row_loaded_to_fact", "silver_gold_gross_amount_match",
                              "silver_gold_net_amount_match"}
    fact = store.current_gold()["fact_sales"].where(F.col("order_id") == "S-71").first()
    assert fact["quantity"] == 5


def test_quality_failures_reach_gold(spark, tmp_path_factory):
    extra = copy.deepcopy(SEED_ORDERS[0])
    extra.update({"_id": "a00000000000000000000074", "order_id": "S-74", "discount": 500})
    extra["retailer"] = dict(extra["retailer"], rating=7)
    store, record = _run_with(spark, tmp_path_factory, SEED_ORDERS + [extra], "ranges")
    assert _failed(store) == {"numeric_ranges_valid"}
    assert store.current_gold()["fact_sales"].count() == 4


def test_second_load_keeps_keys_and_moves_lineage(spark, tmp_path_factory):
    store = WarehouseStore(spark, str(tmp_path_factory.mktemp("second")))
    run_batch(store, docs_frame(spark, SEED_ORDERS), BATCH)
    keys_before = {r["customer_id"]: r["customer_key"] for r in store.current_gold()["dim_customer"].collect()}
    changed = copy.deepcopy(SEED_ORDERS[:2])
    del changed[1]["customer"]["email"]
    second = "00000000-0000-4000-8000-00000000000b"
    record = run_batch(store, docs_frame(spark, changed), second)
    gold = store.current_gold()
    keys_after = {r["customer_id"]: r["customer_key"] for r in gold["dim_customer"].collect()}
    assert keys_after == keys_before
    assert gold["dim_customer"].where(F.col("customer_id") == "K-42").first()["email"] is None
    lineage = {r["order_id"]: r["batch_id"] for r in gold["fact_sales"].collect()}
    assert lineage == {"S-71": second, "S-72": second, "S-73": BATCH}
    assert store.read_layer(BRONZE).count() == 5
    assert record["status"] == "success"


def test_empty_batch_passes_and_changes_nothing(spark, tmp_path_factory):
    store = WarehouseStore(spark, str(tmp_path_factory.mktemp("empty")))
    run_batch(store, docs_frame(spark, SEED_ORDERS), BATCH)
    before = sorted(store.current_gold()["fact_sales"].select("order_id", "batch_id").collect())
    empty = "00000000-0000-4000-8000-00000000000c"
    record = run_batch(store, docs_frame(spark, []), empty)
    assert record["status"] == "success" and record["extracted_count"] == 0
    assert not _failed(store, empty)
    assert sorted(store.current_gold()["fact_sales"].select("order_id", "batch_id").collect()) == before


def test_replay_after_stop_ends_like_one_run(spark, tmp_path_factory):
    store = WarehouseStore(spark, str(tmp_path_factory.mktemp("replay")))
    docs = docs_frame(spark, SEED_ORDERS)
    for stop_at in ("silver", "gold:publish", "checks"):
        def stop(stage, stop_at=stop_at):
            if stage == stop_at:
                raise RuntimeError("stopped")
        record = run_batch(store, docs, BATCH, stage_hook=stop, raise_on_error=False)
        assert record["status"] == "failed"
    record = run_batch(store, docs, BATCH)
    assert record["status"] == "success"
    sizes = (store.read_batch(BRONZE, BATCH).count(), store.read_batch(SILVER_CLEAN, BATCH).count(),
             store.read_batch(SILVER_REJECTED, BATCH).count(), store.current_gold()["fact_sales"].count(),
             store.read_batch(CHECK_RESULTS, BATCH).count())
    assert sizes == (3, 3, 0, 3, 15)
    assert store.current_gold()["dim_customer"].count() == 2


def test_gold_failure_keeps_stored_gold_and_error_text(spark, tmp_path_factory):
    store = WarehouseStore(spark, str(tmp_path_factory.mktemp("failure")))
    message = "x" * 2500

    def fail(stage):
        if stage == "gold:publish":
            raise RuntimeError(message)
    with pytest.raises(StageFailure):
        run_batch(store, docs_frame(spark, SEED_ORDERS), BATCH, stage_hook=fail)
    record = store.run_record(BATCH)
    assert record["status"] == "failed" and record["error_message"] == message[:2000]
    assert record["gold_loaded_count"] == 0 and record["gold_completed_at"] is None
    assert record["silver_accepted_count"] == 3 and record["finished_at"] is not None
    assert store.current_version().version == 0
    assert store.read_batch(CHECK_RESULTS, BATCH).count() == 0
    assert store.read_batch(SILVER_CLEAN, BATCH).count() == 3


def test_amounts_are_exact(golden):
    store, _ = golden
    facts = store.current_gold()["fact_sales"]
    total = facts.agg(F.sum(F.col("quantity") * F.col("price"))).first()[0]
    assert total == Decimal("77.40")
