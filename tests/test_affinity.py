"""Products bought together, against the report's SQL."""

import os

import duckdb

from strata import jobs
from strata.operators import affinity


def test_equals_its_sql_also_for_split_customers(spark, data_dir, monkeypatch):
    folder = os.path.join(data_dir, "sf0.01")
    db = duckdb.connect()
    for name in ("wh_sales", "wh_customer", "wh_product"):
        db.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    want = sorted(db.sql(affinity.BOUGHT_TOGETHER_SQL).fetchall())
    assert len(want) > 100
    for block in (affinity.BLOCK, 2):
        monkeypatch.setattr(affinity, "BLOCK", block)
        assert sorted(tuple(r) for r in jobs.bought_together(spark, folder).collect()) == want


def test_both_directions_count_the_same(spark):
    # made-up purchases: customer 1 has no member, 9 is the walk-in customer
    sales = spark.createDataFrame([(1, 5), (1, 6), (1, 6), (2, 5), (2, 6), (2, 7), (9, 7), (9, 8), (3, 8)], "customer_key long, product_key long")
    customers = spark.createDataFrame([(9, affinity.WALK_IN_ID), (2, "x")], "customer_key long, customer_id string")
    products = spark.createDataFrame([(5, "pen")], "product_key long, product_name string")
    rows = {(r["product_key"], r["rank"]): tuple(r)[2:] for r in affinity.bought_together(sales, customers, products).collect()}
    assert rows == {
        (5, 1): ("pen", 6, None, 2, 1.0), (5, 2): ("pen", 7, None, 1, 0.5), (6, 1): (None, 5, "pen", 2, 1.0),
        (6, 2): (None, 7, None, 1, 0.5), (7, 1): (None, 5, "pen", 1, 1.0), (7, 2): (None, 6, None, 1, 1.0)}
    assert affinity.bought_together(sales.limit(0), customers, products).count() == 0
