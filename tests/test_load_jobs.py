"""Jobs that report on a load, against plain versions over the stored rows; checks that must fail."""

import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import SEED_ORDERS, docs_frame
from strata import jobs
from strata.operators.quality import RunCounters, batch_metrics, check_rows
from strata.plans.batch_run import run_batch
from strata.plans.store import BRONZE, SILVER_CLEAN, SILVER_REJECTED, WarehouseStore
from strata.sources.generator import DEFAULT_PREFIX

MEMBERS = {"customer": ("customer_id",), "product": ("product_id",), "retailer": ("retailer_id",),
           "address": ("street", "commune_ward", "province_city"), "payment": ("payment_type", "method_provider")}


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def layers(spark, folder):
    store = jobs.loaded_store(spark, folder)
    out = {name: store.read_batch(name, jobs.BATCH_ID).collect() for name in (BRONZE, SILVER_CLEAN, SILVER_REJECTED)}
    return out | {name: df.collect() for name, df in store.current_gold().items()}


def test_counts_per_layer(spark, folder, layers):
    bronze, clean, rejected = (layers[x] for x in (BRONZE, SILVER_CLEAN, SILVER_REJECTED))
    facts = [r for r in layers["fact_sales"] if r["batch_id"] == jobs.BATCH_ID]
    assert [tuple(r) for r in jobs.silver_split_counts(spark, folder).collect()] == [(len(bronze), len(clean), len(rejected))]
    got = {r["layer"]: r for r in jobs.layer_counts(spark, folder).collect()}
    assert {k: r["rows"] for k, r in got.items()} == {
        "bronze": len(bronze), "silver_clean": len(clean), "silver_rejected": len(rejected), "gold": len(facts)}
    assert got["silver_rejected"]["with_order_id"] == sum(r["order_id"] is not None for r in rejected)
    rules = Counter(r["reject_rule"] for r in rejected)
    assert {r["reject_rule"]: r["rows"] for r in jobs.reject_reason_summary(spark, folder).collect()} == rules


def test_last_document_wins(spark, folder, layers):
    orders = defaultdict(list)
    for r in layers[SILVER_CLEAN]:
        orders[r["order_id"]].append((r["first_doc_seq"], r["mongo_id"]))
    want = {k: (max(v)[1], max(v)[0], len(v)) for k, v in orders.items()}
    assert {r[0]: tuple(r)[1:] for r in jobs.last_document_per_order(spark, folder).collect()} == want
    assert any(n > 1 for *_, n in want.values())


def test_keys_are_those_of_the_members(spark, folder, layers):
    keys = {name: {tuple(r[c] for c in cols): r[f"{name}_key"] for r in layers[f"dim_{name}"]} for name, cols in MEMBERS.items()}
    clean = {r["mongo_id"]: r for r in layers[SILVER_CLEAN]}
    rows = jobs.resolve_keys(spark, folder).collect()
    assert len(rows) == len(layers[SILVER_CLEAN])
    for row in rows:
        order = clean[row["mongo_id"]]
        assert all(row[f"{name}_key"] == keys[name][tuple(order[c] for c in cols)] for name, cols in MEMBERS.items())
        assert row["date_key"] == int(order["sold_at"].strftime("%Y%m%d"))


def test_stored_members_keep_their_keys_and_new_ones_get_higher_ones(spark, folder):
    assigned = defaultdict(list)
    for r in jobs.surrogate_key_assign(spark, folder).collect():
        assigned[r["dimension"]].append(r)
    for name in ("customer", "product", "retailer"):
        stored = {r[f"{name}_id"]: r[f"{name}_key"] for r in spark.read.parquet(f"{folder}/wh_{name}.parquet").collect()}
        rows = next(rows for dimension, rows in assigned.items() if name in dimension)
        assert len({r["member_key"] for r in rows}) == len(rows)
        for r in rows:
            assert r["is_new"] == (r["key_part1"] not in stored)
            assert r["member_key"] > max(stored.values()) if r["is_new"] else r["member_key"] == stored[r["key_part1"]]


def test_lineage_leads_to_the_payload(spark, folder, layers):
    [row] = jobs.lineage_trace(spark, folder).collect()
    assert json.loads(row["payload"])["order_id"].strip() == row["order_id"]
    assert row["mongo_id"] in {r["mongo_id"] for r in layers[BRONZE]}


def test_gold_load_counts(spark, folder, layers):
    [row] = jobs.gold_load(spark, folder).collect()
    stored = {r[0] for r in spark.read.parquet(f"{folder}/wh_sales.parquet").select("order_id").collect()}
    loaded = {r["order_id"] for r in layers[SILVER_CLEAN]}
    assert (row["rows_processed"], row["facts_inserted"], row["facts_updated"]) == (
        len(layers[SILVER_CLEAN]), len(loaded - stored), len(loaded & stored))


def test_landing_scan_names_json_types(spark, folder):
    names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number", float: "number"}
    payloads = {r["doc_seq"]: r["payload"] for r in jobs.order_docs(spark, folder).collect()}
    got = {r["doc_seq"]: r["json_type"] for r in jobs.landing_scan(spark, folder).collect()}
    assert got.keys() == payloads.keys()
    for seq, text in payloads.items():
        try:
            assert got[seq] == names[type(json.loads(text))]
        except json.JSONDecodeError:
            assert got[seq] == "invalid"


def test_seeding_replaces_generated_orders_only(spark, folder):
    docs = jobs.order_docs(spark, folder).count()
    rows = jobs.seed_landing(spark, folder).collect()
    seeded = [r for r in rows if (r["order_id"] or "").startswith(DEFAULT_PREFIX)]
    assert len(seeded) == len({r["order_id"] for r in seeded}) == docs
    assert len(rows) - docs == jobs.landing_reset(spark, folder, DEFAULT_PREFIX).count()
    assert all(json.loads(r["payload"])["order_id"] == r["order_id"] for r in seeded)


def test_run_durations(spark, folder):
    runs = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/run_log.parquet").withColumn("month", F.date_format("started_at", "yyyy-MM")).collect():
        runs[r["month"], r["status"]].append(r)
    got = {(r["month"], r["status"]): r for r in jobs.run_duration_stats(spark, folder).collect()}
    assert got.keys() == runs.keys()
    for key, rows in runs.items():
        minutes = [(r["finished_at"] - r["started_at"]).total_seconds() / 60 for r in rows if r["finished_at"]]
        assert (got[key]["runs"], got[key]["finished_runs"]) == (len(rows), len(minutes))
        assert got[key]["extracted"] == sum(r["extracted_count"] for r in rows)
        assert got[key]["max_minutes"] == (pytest.approx(max(minutes)) if minutes else None)
        assert got[key]["avg_minutes"] == (pytest.approx(sum(minutes) / len(minutes)) if minutes else None)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    store = WarehouseStore(spark, str(tmp_path_factory.mktemp("checked")))
    run_batch(store, docs_frame(spark, SEED_ORDERS), "a")
    gold = store.current_gold()
    return {"bronze": store.read_batch(BRONZE, "a"), "clean": store.read_batch(SILVER_CLEAN, "a"),
            "rejected": store.read_batch(SILVER_REJECTED, "a"), "facts": gold["fact_sales"], "gold": gold}


@pytest.mark.parametrize("check, layer, damage, failed", [
    ("mongo_id_unique_within_batch", "bronze", lambda df: df.union(df.limit(1)), 1),
    ("payload_hash_present", "bronze", lambda df: df.withColumn("payload_hash", F.lit(None).cast("string")), 3),
    ("bronze_rows_accounted_in_silver", "clean", lambda df: df.where("order_id <> 'S-71'"), 1),
    ("required_fields_not_null", "clean", lambda df: df.withColumn("customer_name", F.lit("  ")), 3),
    ("fact_rows_have_silver_lineage", "facts", lambda df: df.withColumn("silver_id", F.lit(None).cast("long")), 3),
    ("fact_dimension_references_valid", "gold", lambda gold: gold | {"dim_product": gold["dim_product"].where("product_id <> 'P-atlas'")}, 1),
])
def test_checks_find_damaged_rows(loaded, check, layer, damage, failed):
    rows = loaded | {layer: damage(loaded[layer])}
    metrics = batch_metrics(rows["bronze"], rows["clean"], rows["rejected"], rows["facts"], rows["gold"])
    found = {r["check_name"]: r for r in check_rows("a", RunCounters(3, 3, 3), metrics)}
    assert (found[check]["status"], found[check]["failed_count"]) == ("failed", failed)
