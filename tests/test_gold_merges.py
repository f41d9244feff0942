import os

import pytest

from strata import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def clean_rows(spark, folder):
    return sorted((r.asDict() for r in jobs.silver_clean(spark, folder).collect()), key=lambda r: r["first_doc_seq"])


def _stored(spark, folder, name):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def test_customer_dimension_is_type_one(spark, folder, clean_rows):
    stored = {r["customer_id"]: r for r in _stored(spark, folder, "wh_customer")}
    expected = {cid: (r["customer_name"], r["phone_number"], r["email"], r["membership"]) for cid, r in stored.items()}
    first_seq = {}
    for row in clean_rows:
        expected[row["customer_id"]] = (row["customer_name"], row["customer_phone_number"],
                                        row["customer_email"], row["customer_membership"])
        first_seq.setdefault(row["customer_id"], row["first_doc_seq"])
    merged = {r["customer_id"]: r for r in (x.asDict() for x in jobs.dim_customer_merge(spark, folder).collect())}
    assert {k: (v["customer_name"], v["phone_number"], v["email"], v["membership"]) for k, v in merged.items()} \
        == expected
    top = max(r["customer_key"] for r in stored.values())
    for cid, row in stored.items():
        assert merged[cid]["customer_key"] == row["customer_key"]
    new = sorted((first_seq[c], merged[c]["customer_key"]) for c in merged if c not in stored)
    assert all(key > top for _, key in new)
    assert [k for _, k in new] == sorted(k for _, k in new)
    assert len({r["customer_key"] for r in merged.values()}) == len(merged)


def test_address_dimension_is_insert_only(spark, folder, clean_rows):
    stored = {(r["street"], r["commune_ward"], r["province_city"]): r["address_key"]
              for r in _stored(spark, folder, "wh_address")}
    merged = {(r["street"], r["commune_ward"], r["province_city"]): r["address_key"]
              for r in jobs.dim_address_merge(spark, folder).collect()}
    seen = {(r["street"], r["commune_ward"], r["province_city"]) for r in clean_rows}
    assert set(merged) == set(stored) | seen
    assert all(merged[k] == v for k, v in stored.items())


def test_fact_upsert_takes_last_row_per_order(spark, folder, clean_rows):
    stored = {r["order_id"]: r for r in _stored(spark, folder, "wh_sales")}
    last = {}
    for row in clean_rows:
        last[row["order_id"]] = row
    facts = {r["order_id"]: r.asDict() for r in jobs.fact_upsert(spark, folder).collect()}
    assert set(facts) == set(stored) | set(last)
    for order_id, row in last.items():
        fact = facts[order_id]
        assert (fact["quantity"], fact["price"], fact["discount"], fact["tax"]) == \
            (row["quantity"], row["price"], row["discount"], row["tax"])
        assert fact["batch_id"] == jobs.BATCH_ID
    for order_id, row in stored.items():
        if order_id not in last:
            assert (facts[order_id]["batch_id"], facts[order_id]["silver_id"]) == (row["batch_id"], row["silver_id"])


def test_resolve_keys_finds_every_member(spark, folder, clean_rows):
    resolved = jobs.resolve_keys(spark, folder)
    assert resolved.count() == len(clean_rows)
    assert resolved.dropna().count() == len(clean_rows)


def test_unloaded_rows_are_upsert_losers(spark, folder, clean_rows):
    last = {}
    for row in clean_rows:
        last[row["order_id"]] = row["mongo_id"]
    losers = sorted((r["mongo_id"], r["order_id"]) for r in clean_rows if last[r["order_id"]] != r["mongo_id"])
    got = sorted((r["mongo_id"], r["order_id"]) for r in jobs.unloaded_rows(spark, folder).collect())
    assert got == losers


def test_stream_order_merge_matches_batch_winners(spark, folder):
    streamed = {r["order_id"]: (r["quantity"], r["price"], r["discount"], r["tax"], r["date_key"])
                for r in jobs.stream_order_merge(spark, folder).collect()}
    # Each document stands alone in the stream, so the winner per order is its
    # accepted document with the largest position.
    from strata.operators.silver import classify_orders
    from strata.streaming.order_merge import document_rows

    classified = classify_orders(document_rows(jobs.order_docs(spark, folder), "b", 0)).cache()
    accepted = sorted((r.asDict() for r in classified.where("reject_rule is null").collect()),
                      key=lambda r: r["first_doc_seq"])
    classified.unpersist()
    last = {}
    for row in accepted:
        last[row["order_id"]] = row
    for order_id, row in last.items():
        assert streamed[order_id][:4] == (row["quantity"], row["price"], row["discount"], row["tax"])
    stored = {r["order_id"] for r in _stored(spark, folder, "wh_sales")}
    assert set(streamed) == stored | set(last)


def test_daily_revenue_stream_matches_batch(spark, folder):
    from collections import defaultdict

    from strata.operators.silver import classify_orders
    from strata.streaming.order_merge import document_rows

    classified = classify_orders(document_rows(jobs.order_docs(spark, folder), "b", 0)).cache()
    accepted = sorted((r.asDict() for r in classified.where("reject_rule is null").collect()),
                      key=lambda r: r["first_doc_seq"])
    classified.unpersist()
    last = {}
    for row in accepted:
        last[row["order_id"]] = row
    want = defaultdict(lambda: [0, 0, 0, 0])
    for row in last.values():
        key = (row["sold_at"].date(), row["retailer_id"])
        cell = want[key]
        cell[0] += 1
        cell[1] += row["quantity"]
        cell[2] += row["quantity"] * row["price"]
        cell[3] += row["quantity"] * row["price"] - row["discount"] + row["tax"]
    got = {(r["sale_date"], r["retailer_id"]): [r["orders"], r["units"], r["gross"], r["net"]]
           for r in jobs.stream_daily_revenue(spark, folder).collect()}
    assert got == dict(want)


def test_broadcast_and_shuffle_merges_agree(spark, folder):
    from strata.operators.dimensions import DIMENSIONS, changed_members, max_keys
    from strata.operators.facts import fact_upsert
    from strata.plans.store import SILVER_CLEAN

    store = jobs.loaded_store(spark, folder)
    silver = store.read_batch(SILVER_CLEAN, jobs.BATCH_ID)
    stored = jobs.new_store(spark, folder, "merges").draft_gold().stored
    bases = max_keys(stored)
    floor = silver.agg({"first_doc_seq": "min"}).first()[0]
    for spec in DIMENSIONS:
        runs = [sorted(tuple(r) for r in changed_members(stored[spec.table], silver, spec, bases[spec.table],
                                                         floor, broadcast_batch=flag).collect())
                for flag in (True, False)]
        assert runs[0] == runs[1], spec.name
    incoming = jobs.fact_upsert(spark, folder).where("batch_id = '%s'" % jobs.BATCH_ID)
    both = [sorted(tuple(r) for r in fact_upsert(stored["fact_sales"], incoming, flag).collect())
            for flag in (True, False)]
    assert both[0] == both[1]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_shuffled_merges_equal_broadcast_merges(spark, data_dir, scale):
    """Batches above the broadcast limit shuffle both sides; the tables must not change."""
    import datetime as dt

    from strata.plans.batch_run import merge_gold
    from strata.plans.store import SILVER_CLEAN

    source = os.path.join(data_dir, scale)
    silver = jobs.loaded_store(spark, source).read_batch(SILVER_CLEAN, jobs.BATCH_ID)
    when = dt.datetime(2026, 1, 1)

    def tables(limit):
        spark.conf.set("strata.broadcast.bytes", str(limit))
        try:
            merge = merge_gold(jobs.new_store(spark, source, "merges").draft_gold(), silver, "b", when)
            return {name: sorted(map(tuple, df.collect())) for name, df in merge.tables.items()}, merge.new_members
        finally:
            spark.conf.unset("strata.broadcast.bytes")

    assert tables(0) == tables(10**12)
