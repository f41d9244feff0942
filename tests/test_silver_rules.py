import copy
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import SEED_ORDERS, docs_frame
from strata.operators.bronze import bronze_ingest
from strata.operators.silver import classify_orders

BASE = SEED_ORDERS[0]


def _variant(change):
    doc = copy.deepcopy(BASE)
    change(doc)
    return doc


def _set(path, value):
    def apply(doc):
        target = doc
        for key in path[:-1]:
            target = target[key]
        target[path[-1]] = value
    return apply


def _drop(path):
    def apply(doc):
        target = doc
        for key in path[:-1]:
            target = target[key]
        del target[path[-1]]
    return apply


def _both(*changes):
    def apply(doc):
        for c in changes:
            c(doc)
    return apply


# (change, expected reject reason or None for accepted, checks on the accepted row)
CASES = [
    (_set(["order_id"], None), "missing order_id", None),
    (_drop(["order_id"]), "missing order_id", None),
    (_set(["order_id"], "   "), "missing order_id", None),
    (_set(["order_id"], " ORD-1 "), None, {"order_id": "ORD-1"}),
    (_set(["order_id"], 0), None, {"order_id": "0"}),
    (_set(["order_id"], 7**60), None, {"order_id": str(7**60)}),
    (_drop(["sold_at"]), "invalid order fields: 'sold_at'", None),
    (_set(["sold_at"], 20260320), "invalid order fields: 'sold_at'", None),
    (_set(["sold_at"], "2026"), "invalid order fields: 'sold_at'", None),
    (_set(["sold_at"], "09:15:00"), "invalid order fields: 'sold_at'", None),
    (_set(["sold_at"], "2026-02-30"), "invalid order fields: 'sold_at'", None),
    (_set(["sold_at"], "2026-03-20\n"), "invalid order fields: 'sold_at'", None),
    (_set(["quantity"], 2.9), None, {"quantity": 2}),
    (_set(["quantity"], "2"), None, {"quantity": 2}),
    (_set(["quantity"], True), None, {"quantity": 1}),
    (_set(["quantity"], "2.9"), "invalid order fields: 'quantity'", None),
    (_set(["quantity"], None), "invalid order fields: 'quantity'", None),
    (_set(["quantity"], 0), "quantity must be greater than 0", None),
    (_set(["quantity"], -1), "quantity must be greater than 0", None),
    (_set(["quantity"], 0.5), "quantity must be greater than 0", None),
    (_set(["price"], "1.005"), None, {"price": Decimal("1.01")}),
    (_set(["price"], True), "invalid order fields: 'price'", None),
    (_set(["price"], "abc"), "invalid order fields: 'price'", None),
    (_set(["price"], None), "invalid order fields: 'price'", None),
    (_set(["price"], -0.001), "price must be greater than or equal to 0", None),
    (_drop(["discount"]), None, {"discount": Decimal("0.00")}),
    (_set(["discount"], None), "invalid order fields: 'discount'", None),
    (_set(["tax"], -1), "discount and tax must be greater than or equal to 0", None),
    (_both(_set(["customer"], "x"), _drop(["payment"])), "missing or invalid customer", None),
    (_set(["customer"], {}), "missing required field(s): customer_id, customer_name", None),
    (_both(_set(["address", "street"], ""), _set(["product", "product_id"], 0)),
     "missing required field(s): product_id, street", None),
    (_set(["retailer", "rating"], "good"), "invalid optional field: 'rating'", None),
    (_set(["retailer", "rating"], None), None, {"retailer_rating": None}),
    (_both(_set(["quantity"], 0), _drop(["customer"])), "quantity must be greater than 0", None),
    (_set(["price"], 10000000000), "invalid order fields: 'price'", None),
    (_set(["price"], "NaN"), "invalid order fields: 'price'", None),
    (_set(["retailer", "rating"], 10), "invalid optional field: 'rating'", None),
    (_set(["customer", "customer_name"], "   "), None, {"customer_name": "   "}),
    (_set(["product", "quantity_in_stock"], -1), None, {"quantity_in_stock": -1}),
]


@pytest.fixture(scope="module")
def classified(spark):
    docs = [_variant(change) for change, _, _ in CASES]
    for i, doc in enumerate(docs):
        doc["_id"] = f"id-{i:03d}"
    frame = docs_frame(spark, docs)
    bronze = bronze_ingest(frame, "b", frame.count())
    rows = classify_orders(bronze).orderBy("first_doc_seq").collect()
    return rows


@pytest.mark.parametrize("index", range(len(CASES)))
def test_rule_case(classified, index):
    _, reason, values = CASES[index]
    row = classified[index]
    assert row["reject_reason"] == reason
    for key, expected in (values or {}).items():
        assert row[key] == expected, key


def test_not_object_and_raw_order_id(spark):
    # Payload texts made up for the test, including broken JSON.
    frame = docs_frame(spark, ["[1]", "", '{"order_id": " X ", "sold_at": 5}', '{"order_id": 0}'])
    rows = classify_orders(bronze_ingest(frame.withColumn("mongo_id", F.col("doc_seq").cast("string")), "b", 4)) \
        .orderBy("first_doc_seq").collect()
    assert [r["reject_rule"] for r in rows] == ["not_object", "not_object", "invalid_fields", "invalid_fields"]
    assert rows[2]["raw_order_id"] == " X "
    assert rows[3]["raw_order_id"] is None


def test_offset_sale_time_takes_utc_date(spark):
    doc = _variant(_set(["sold_at"], "2026-03-20T23:30:00-05:00"))
    frame = docs_frame(spark, [doc])
    row = classify_orders(bronze_ingest(frame, "b", 1)).first()
    assert row["reject_rule"] is None
    assert str(row["sold_at"]) == "2026-03-21 04:30:00"


def test_bronze_collapses_repeated_ids_keeping_last_payload(spark):
    first = _variant(_set(["quantity"], 1))
    second = _variant(_set(["quantity"], 5))
    first["_id"] = second["_id"] = "same"
    frame = docs_frame(spark, [first, second, "not json"])
    rows = {r["mongo_id"]: r for r in bronze_ingest(frame, "b", 3, id_base=100).collect()}
    assert set(rows) == {"same", ""}
    assert rows["same"]["first_doc_seq"] == 1 and rows["same"]["bronze_id"] == 101
    assert json.loads(rows["same"]["payload"])["quantity"] == 5
    assert rows[""]["payload"] == "not json"
    assert all(r["extracted_count"] == 3 for r in rows.values())
