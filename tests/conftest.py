import json
import os
import tempfile

import pytest

from strata.session import build_session

def _order(number, sold_at, quantity, price, discount, tax, customer, product, shop, street, payment):
    names = {"K-17": "Ada Brook", "K-42": "Ravi Stone"}
    return {
        "_id": f"a{number:023x}", "order_id": f"S-{number}", "sold_at": sold_at,
        "quantity": quantity, "price": price, "discount": discount, "tax": tax,
        "customer": {"customer_id": customer, "customer_name": names[customer], "email": f"{customer}@mail.example"},
        "product": {"product_id": f"P-{product}", "product_name": product.title(), "quantity_in_stock": 3 * number},
        "retailer": {"retailer_id": f"R-{shop}", "retailer_name": f"{shop} Books", "rating": 3.5},
        "address": {"street": street, "commune_ward": "Old Town", "province_city": "Northport"},
        "payment": {"payment_type": payment, "method_provider": f"{payment} desk"},
    }


# Three orders invented for the tests: two share a customer, a shop and an address.
SEED_ORDERS = [
    _order(71, "2025-11-03T08:05:00Z", 4, 6.25, 1.00, 2.40, "K-17", "notebook", "Harbour", "3 Quay Street", "Cash"),
    _order(72, "2025-11-05T17:30:00Z", 1, 48.90, 0.00, 4.89, "K-42", "atlas", "Hilltop", "9 Mill Road", "Card"),
    _order(73, "2025-12-24T12:00:00Z", 10, 0.35, 0.50, 0.30, "K-17", "pencil", "Harbour", "3 Quay Street", "Account"),
]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="strata-tests", shuffle_partitions=4, driver_memory="6g")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def work_dir():
    return tempfile.mkdtemp(prefix="strata-test-")


def docs_frame(spark, documents, start_seq=1):
    """Landing export rows from documents; ``_id`` becomes ``mongo_id``.

    A document given as a string is stored as that payload text.
    """
    from strata import schemas

    rows = []
    for i, doc in enumerate(documents):
        if isinstance(doc, str):
            rows.append((start_seq + i, None, doc, "orders_raw", None))
            continue
        body = {k: v for k, v in doc.items() if k != "_id"}
        rows.append((start_seq + i, doc.get("_id"), json.dumps(body), "orders_raw", None))
    return spark.createDataFrame(rows, schemas.ORDER_DOCS)
