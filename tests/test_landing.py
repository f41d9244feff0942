import collections
import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata import jobs, schemas
from strata.functions.json_values import parse_json_strict
from strata.operators.bronze import bronze_ingest
from strata.operators.silver import classify_orders
from strata.sources import landing
from strata.sources.generator import order_documents
from strata.sources.landing import landing_as_export
from strata.streaming.landing_changes import current_landing, log_changes


def _order_id(payload):
    try:
        value = json.loads(payload)
    except (TypeError, ValueError):
        return None
    if isinstance(value, dict) and isinstance(value.get("order_id"), str):
        return value["order_id"]
    return None


def apply_changes_in_python(docs, changes):
    """Reference model: apply changes one at a time in change_id order.

    A change id delivered more than once applies with its first delivery.
    """
    current = [dict(doc_seq=d[0], inserted_by=None, mongo_id=d[1], order_id=_order_id(d[2]), payload=d[2],
                    last_change_id=None) for d in docs]
    seen = set()
    first_delivery = sorted(changes, key=lambda c: (c[0], c[4]))
    for change_id, op, order_id, payload, _ in first_delivery:
        if change_id in seen:
            continue
        seen.add(change_id)
        matching = [d for d in current if d["order_id"] == order_id]
        if op == "delete":
            current = [d for d in current if d["order_id"] != order_id]
        elif matching:
            keep = min(matching, key=lambda d: (d["doc_seq"] is None, d["doc_seq"] or 0))
            current = [d for d in current if d["order_id"] != order_id or d is keep]
            keep.update(payload=payload, last_change_id=change_id)
        else:
            current.append(dict(doc_seq=None, inserted_by=change_id, mongo_id=None, order_id=order_id,
                                payload=payload, last_change_id=change_id))
    return [(d["doc_seq"], d["inserted_by"], d["mongo_id"], d["order_id"], d["payload"], d["last_change_id"])
            for d in current]


def _key(row):
    return tuple("" if v is None else str(v) for v in row)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landing_upsert_matches_sequential_model(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    con = duckdb.connect()
    docs = con.execute(f"SELECT doc_seq, mongo_id, payload FROM '{folder}/order_docs.parquet'").fetchall()
    changes = con.execute(
        f"SELECT change_id, op, order_id, payload, received_at FROM '{folder}/order_doc_changes.parquet'").fetchall()
    want = sorted(apply_changes_in_python(docs, changes), key=_key)
    got = sorted((tuple(r) for r in jobs.landing_upsert(spark, folder).select(
        "doc_seq", "inserted_by", "mongo_id", "order_id", "payload", "last_change_id").collect()), key=_key)
    assert got == want


def test_change_stream_matches_batch_for_any_split(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.01")
    docs = jobs.order_docs(spark, folder)
    changes = jobs.order_doc_changes(spark, folder)
    batch = sorted((tuple(r) for r in landing.landing_upsert(docs, changes).collect()), key=_key)
    # Arrivals split into three files by arrival time, redeliveries included, read one file per trigger.
    feed = tmp_path / "feed"
    ordered = changes.withColumn("part", F.ntile(3).over(Window.orderBy("received_at", "change_id")))
    for part in (1, 2, 3):
        ordered.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(str(feed / f"p{part}"))
    work = str(tmp_path / "work")
    log_dir = log_changes(spark, str(feed / "p*"), work, files_per_trigger=1)
    streamed = sorted((tuple(r) for r in current_landing(spark, docs, log_dir).collect()), key=_key)
    assert streamed == batch
    # A restart with nothing new applies nothing twice.
    log_changes(spark, str(feed / "p*"), work, files_per_trigger=1)
    again = sorted((tuple(r) for r in current_landing(spark, docs, log_dir).collect()), key=_key)
    assert again == batch


def test_landing_reset_is_literal(spark):
    # Documents made up for the test.
    payloads = ['{"order_id": "ORD-1.5"}', '{"order_id": "ORDX1"}', '{"order_id": " ORD-1"}',
                '{"order_id": 15}', "[1]", '{"order_id": "ord-1"}', '{"order_id": "ORD-1"}']
    docs = spark.createDataFrame([(i, str(i), p, "orders_raw", None) for i, p in enumerate(payloads)],
                                 schemas.ORDER_DOCS)
    kept = [r["doc_seq"] for r in landing.landing_reset(docs, "ORD-1.").orderBy("doc_seq").collect()]
    assert kept == [1, 2, 3, 4, 5, 6]
    assert [r["doc_seq"] for r in landing.landing_reset(docs, "").orderBy("doc_seq").collect()] == [3, 4]


def test_duplicate_surplus_matches_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = duckdb.connect().execute(f"SELECT mongo_id, payload FROM '{folder}/order_docs.parquet'").fetchall()

    def surplus(keys):
        return sum(c - 1 for c in collections.Counter(keys).values() if c > 1)

    def order_key(payload):
        try:
            value = json.loads(payload)
        except (TypeError, ValueError):
            return None
        if not isinstance(value, dict):
            return None
        raw = value.get("order_id")
        if isinstance(raw, bool) or not isinstance(raw, (str, int, float)):
            return None
        text = raw.strip() if isinstance(raw, str) else json.dumps(raw)
        return text or None

    want = (surplus([m for m, _ in rows if m is not None]),
            surplus([k for k in (order_key(p) for _, p in rows) if k]),
            surplus(rows))
    got = jobs.duplicate_surplus(spark, folder).first()
    assert (got["by_mongo_id"], got["by_order_id"], got["by_document"]) == want


def test_payload_field_profile_matches_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    payloads = [p for (p,) in duckdb.connect().execute(f"SELECT payload FROM '{folder}/order_docs.parquet'").fetchall()]

    def kind(v):
        if v is None:
            return "null"
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, (int, float)):
            return "number"
        return {str: "string", list: "array", dict: "object"}[type(v)]

    want = collections.Counter()
    for text in payloads:
        try:
            doc = json.loads(text)
        except (TypeError, ValueError):
            continue
        if not isinstance(doc, dict):
            continue
        for key, value in doc.items():
            want[(key, kind(value))] += 1
            if isinstance(value, dict):
                for child, cv in value.items():
                    want[(f"{key}.{child}", kind(cv))] += 1
    got = {(r["field"], r["json_type"]): r["documents"] for r in jobs.payload_field_profile(spark, folder).collect()}
    assert got == dict(want)


def test_generated_orders_depend_on_their_index_alone(spark):
    one = order_documents(spark, 1, 400, num_partitions=1).collect()
    parts = order_documents(spark, 101, 200, num_partitions=7).collect()
    assert sorted(parts) == one[100:300]
    docs = [json.loads(r["payload"]) for r in one]
    assert [d["order_id"] for d in docs] == [r["order_id"] for r in one] == [f"ORD-LOAD-{i}" for i in range(1, 401)]
    assert all(d["quantity"] > 0 and 0 <= d.get("discount", 0) <= d["quantity"] * d["price"] for d in docs)
    assert {"2024-06-01" <= d["sold_at"] < "2026-02-01" for d in docs} == {True}
    names = {(d["customer"]["customer_id"], d["customer"]["customer_name"]) for d in docs}
    assert 50 < len(names) == len({i for i, _ in names})


def test_generated_orders_all_load(spark):
    rows = order_documents(spark, 1, 500)
    assert classify_orders(bronze_ingest(rows, "b", 500)).where("reject_reason is not null").count() == 0


def test_source_ids_of_generated_and_inserted_documents_differ(spark):
    inserted = spark.createDataFrame([(None, None, "{}", 7)], "doc_seq long, mongo_id string, payload string, inserted_by long")
    assert landing_as_export(inserted).first()["mongo_id"] != order_documents(spark, 7, 1).first()["mongo_id"]


def test_json_text_is_one_whole_value(spark):
    # Texts made up for the test, most of them broken on purpose.
    good = ['{"a":1}', ' [1, 2] ', '"x"', "-1.5", "null", "true"]
    bad = ["", "1 2", "1,2", '{"a":1}] [{"b":2}', '1} {"":2', '{"a":1} x', '{"a":', "1]"]
    rows = spark.createDataFrame([(x,) for x in good + bad], "text string").select(parse_json_strict(F.col("text")).isNotNull()).collect()
    assert [r[0] for r in rows] == [True] * len(good) + [False] * len(bad)
