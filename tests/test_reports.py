import math
import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from strata import jobs
from strata.operators import constraints, reports

TABLES = ("wh_sales", "wh_customer", "wh_product", "wh_retailer", "wh_address", "wh_payment", "run_log",
          "check_log")

CASES = {
    "fact_listing": (jobs.fact_listing, reports.FACT_LISTING_SQL),
    "amount_totals_by_batch": (jobs.amount_totals_by_batch, reports.AMOUNT_TOTALS_BY_BATCH_SQL),
    "star_join": (jobs.star_join, reports.STAR_JOIN_SQL),
    "dq_failure_history": (jobs.dq_failure_history, reports.DQ_FAILURE_HISTORY_SQL),
    "daily_sales_by_retailer": (jobs.daily_sales_by_retailer, reports.DAILY_SALES_BY_RETAILER_SQL),
    "sales_by_customer": (jobs.sales_by_customer, reports.SALES_BY_CUSTOMER_SQL),
    "orphan_facts": (jobs.orphan_facts, reports.ORPHAN_FACTS_SQL),
    "latest_dq_report": (jobs.latest_dq_report, reports.LATEST_DQ_REPORT_SQL),
    "constraint_violations": (jobs.constraint_violations, constraints.CONSTRAINT_VIOLATIONS_SQL),
}


def _duckdb_rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _normal(value):
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def _sorted(rows):
    return sorted((tuple(_normal(v) for v in row) for row in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    job, sql = CASES[name]
    got = _sorted(tuple(r) for r in job(spark, folder).collect())
    want = _sorted(_duckdb_rows(folder, sql))
    assert got == want


def test_approx_distinct_customers_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {(r["retailer_key"], r["month"]): (r["facts"], r["customers"])
           for r in jobs.approx_distinct_customers(spark, folder).collect()}
    exact = _duckdb_rows(folder, "SELECT retailer_key, date_key // 100, count(*), count(DISTINCT customer_key) "
                                 "FROM wh_sales GROUP BY 1, 2")
    assert len(got) == len(exact)
    for retailer, month, facts, customers in exact:
        approx_facts, approx = got[(retailer, month)]
        assert approx_facts == facts
        assert abs(approx - customers) <= 0.05 * customers


def test_order_value_quantiles_within_rank_error(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    values = {}
    for key, value in _duckdb_rows(folder, "SELECT payment_key, quantity * price - discount + tax FROM wh_sales"):
        values.setdefault(key, []).append(float(value))
    for row in jobs.approx_order_value_quantiles(spark, folder).collect():
        ordered = sorted(values[row["payment_key"]])
        n = len(ordered)
        assert row["facts"] == n
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            target = math.ceil(q * n)
            slack = 0 if n <= 100 else int(0.01 * n)
            allowed = {ordered[r - 1] for r in range(max(1, target - slack), min(n, target + slack) + 1)}
            assert got in allowed, (row["payment_key"], q)


def test_latest_batch_is_newest_run(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    row = jobs.latest_batch(spark, folder).first()
    newest = _duckdb_rows(folder, "SELECT batch_id, epoch_us(finished_at) - epoch_us(started_at) FROM run_log "
                                  "ORDER BY started_at DESC LIMIT 1")[0]
    assert (row["batch_id"], row["elapsed_us"]) == newest


def test_conform_schema_fills_defaults(spark, tmp_path):
    from strata import schemas
    from strata.operators.reports import conform_facts

    # An older fact file without lineage columns and with a NULL tax; made up for the test.
    old = spark.createDataFrame(
        [("O-1", 1, 2, 3, 1, Decimal("5.00"), Decimal("0.00"), None, 20260101, 4, 5, None)],
        "order_id string, customer_key long, retailer_key long, product_key long, quantity int, "
        "price decimal(12,2), discount decimal(12,2), tax decimal(12,2), date_key int, address_key long, "
        "payment_key long, loaded_at timestamp")
    row = conform_facts(old).first()
    assert row["tax"] == Decimal("0.00") and row["batch_id"] is None and row["silver_id"] is None
    got = [(f.name, f.dataType) for f in conform_facts(old).schema.fields]
    assert got == [(f.name, f.dataType) for f in schemas.FACT_SALES.fields]


def test_batch_scan_exact_match(spark):
    from strata.operators.reports import batch_scan

    # Facts with and without lineage; made up for the test.
    facts = spark.createDataFrame([("A", 1, Decimal("1.00"), Decimal("0"), Decimal("0"), "b1", 7),
                                   ("B", 1, Decimal("1.00"), Decimal("0"), Decimal("0"), None, None)],
                                  "order_id string, quantity int, price decimal(12,2), discount decimal(12,2), "
                                  "tax decimal(12,2), batch_id string, silver_id long")
    assert [r["order_id"] for r in batch_scan(facts, "b1").collect()] == ["A"]
    assert batch_scan(facts, "B1").count() == 0 and batch_scan(facts, "").count() == 0


def test_star_join_walk_in_share_is_kept(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    total = jobs.star_join(spark, folder).count()
    facts = spark.read.parquet(f"{folder}/wh_sales.parquet").count()
    assert total <= facts
    assert jobs.star_join(spark, folder).where(F.col("customer_name").isNull()).count() == 0


@pytest.mark.parametrize("limit", [0, 1_000_000])
def test_orphan_facts_flags_absent_and_null_keys(spark, monkeypatch, limit):
    from strata.operators import quality
    from strata.operators.dimensions import DIMENSIONS

    monkeypatch.setattr(quality, "ABSENT_KEYS_BROADCAST_LIMIT", limit)
    keys = [s.key for s in DIMENSIONS]
    members = {s.table: spark.createDataFrame([(1,), (2,)], f"{s.key} long") for s in DIMENSIONS}
    rows = [
        ("whole", 1, 2, 1, 2, 1),
        ("no_customer", 9, 1, 1, 1, 1),
        ("null_product", 1, None, 2, 2, 2),
        ("two_missing", 1, 1, 7, 1, 8),
        ("repeated_absent", 9, 2, 2, 2, 2),
    ]
    fact = spark.createDataFrame(rows, "order_id string, " + ", ".join(f"{k} long" for k in keys))
    got = {r["order_id"]: r["missing"] for r in reports.orphan_facts(fact, members).collect()}
    names = [s.name for s in DIMENSIONS]
    want = {}
    for order_id, *values in rows:
        absent = [n for n, v in zip(names, values) if v not in (1, 2)]
        if absent:
            want[order_id] = ", ".join(absent)
    assert got == want
