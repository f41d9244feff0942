"""Reports over the stored warehouse, run log and check log.

Aggregating reports reduce the fact table before joining a dimension: the
facts are first grouped by the dimension key (a partial, map-side aggregate
that collapses hot keys such as a walk-in customer), and only the reduced
rows are joined and grouped again by the dimension's natural key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.functions.timestamps import date_of_key, utc_date
from strata.operators.quality import missing_references
from strata.operators.dimensions import DIMENSIONS


def order_value() -> F.Column:
    """quantity x price - discount + tax of one fact (amounts per order)."""
    return F.col("quantity") * F.col("price") - F.col("discount") + F.col("tax")


def _total(col: F.Column) -> F.Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(schemas.TOTAL)


def fact_listing(fact: DataFrame) -> DataFrame:
    """Every stored sale with its measures and lineage, unfiltered."""
    return fact.select("order_id", "quantity", "price", "discount", "tax", "batch_id", "silver_id")


def batch_scan(fact: DataFrame, batch_id: str) -> DataFrame:
    """Facts whose lineage names ``batch_id`` exactly (NULL lineage never matches)."""
    return fact.where(F.col("batch_id") == F.lit(batch_id)).select(
        "order_id", "quantity", "price", "discount", "tax", "silver_id")


def conform_facts(fact: DataFrame) -> DataFrame:
    """Facts in the declared schema: missing lineage columns become NULL and a
    NULL discount or tax becomes 0.00."""
    conformed = schemas.conform(fact, schemas.FACT_SALES)
    zero = F.lit(0).cast(schemas.MONEY)
    return conformed.withColumn("discount", F.coalesce("discount", zero)).withColumn(
        "tax", F.coalesce("tax", zero)).select(*[f.name for f in schemas.FACT_SALES.fields])


def amount_totals_by_batch(fact: DataFrame) -> DataFrame:
    """Rows, gross and net per lineage batch; NULL lineage is a group of its own."""
    return fact.groupBy("batch_id").agg(
        F.count("*").alias("facts"),
        _total(F.col("quantity") * F.col("price")).alias("gross"),
        _total(order_value()).alias("net"),
    )


def newest_run(run_log: DataFrame) -> DataFrame:
    """The run with the greatest ``started_at``, whatever its status (top-1, no sort)."""
    return run_log.orderBy(F.desc("started_at")).limit(1)


def latest_batch(run_log: DataFrame) -> DataFrame:
    """Newest run with its counters and elapsed time in microseconds."""
    elapsed = F.unix_micros("finished_at") - F.unix_micros("started_at")
    return newest_run(run_log).select(
        "batch_id", "started_at", "status", "extracted_count", "silver_accepted_count",
        "silver_rejected_count", "gold_loaded_count", elapsed.alias("elapsed_us"),
    )


def latest_dq_report(run_log: DataFrame, check_log: DataFrame) -> DataFrame:
    """Check results of the newest run, ordered by layer and check name."""
    newest = newest_run(run_log).select("batch_id")
    return check_log.join(F.broadcast(newest), "batch_id", "left_semi").select(
        "batch_id", "layer", "check_name", "status", "severity", "checked_count", "failed_count", "details",
    ).orderBy("layer", "check_name")


def star_join(fact: DataFrame, customer: DataFrame, product: DataFrame, retailer: DataFrame) -> DataFrame:
    """Each sale with its date, customer, product and retailer names (inner joins)."""
    return (
        fact.select("order_id", "date_key", "customer_key", "product_key", "retailer_key")
        .join(customer.select("customer_key", "customer_name"), "customer_key")
        .join(product.select("product_key", "product_name"), "product_key")
        .join(retailer.select("retailer_key", "retailer_name"), "retailer_key")
        .select("order_id", date_of_key(F.col("date_key")).alias("full_date"),
                "customer_name", "product_name", "retailer_name")
    )


def lineage_trace(fact: DataFrame, silver: DataFrame, bronze: DataFrame, order_id: str) -> DataFrame:
    """One order's fact, traced by lineage to its Silver and Bronze rows."""
    wanted = fact.where(F.col("order_id") == F.lit(order_id)).where(F.col("silver_id").isNotNull())
    return (
        wanted.select("order_id", "batch_id", "silver_id")
        .join(silver.select("silver_id", "batch_id", "bronze_id"), ["silver_id", "batch_id"])
        .join(bronze.select("bronze_id", "batch_id", "mongo_id", "payload"), ["bronze_id", "batch_id"])
        .select("order_id", "batch_id", "mongo_id", "payload")
    )


def dq_failure_history(check_log: DataFrame) -> DataFrame:
    """Per check: batches run, batches failed, failed rows and the last failure time."""
    failed = F.col("status") == "failed"
    return check_log.groupBy("layer", "check_name").agg(
        F.countDistinct("batch_id").alias("batches"),
        F.countDistinct(F.when(failed, F.col("batch_id"))).alias("failed_batches"),
        F.coalesce(F.sum("failed_count"), F.lit(0)).cast("long").alias("failed_rows"),
        F.max(F.when(failed, F.col("created_at"))).alias("last_failed_at"),
    )


def run_duration_stats(run_log: DataFrame) -> DataFrame:
    """Runs per UTC month and status: counts, run minutes and extracted volume."""
    minutes = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(60_000_000.0)
    finished = F.col("finished_at").isNotNull()
    return run_log.groupBy(
        F.date_format(utc_date(F.col("started_at")), "yyyy-MM").alias("month"), "status"
    ).agg(
        F.count("*").alias("runs"),
        F.count_if(finished).alias("finished_runs"),
        F.avg(F.when(finished, minutes)).alias("avg_minutes"),
        F.max(F.when(finished, minutes)).alias("max_minutes"),
        F.coalesce(F.sum("extracted_count"), F.lit(0)).cast("long").alias("extracted"),
    )


def daily_sales_by_retailer(fact: DataFrame, retailer: DataFrame) -> DataFrame:
    """Orders, units, gross and net per sale date and retailer."""
    reduced = fact.groupBy("date_key", "retailer_key").agg(
        F.count("*").alias("facts"),
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("price")).alias("gross"),
        F.sum(order_value()).alias("net"),
    )
    return reduced.join(retailer.select("retailer_key", "retailer_id"), "retailer_key").groupBy(
        "date_key", "retailer_id"
    ).agg(
        F.sum("facts").cast("long").alias("facts"),
        F.sum("units").cast("long").alias("units"),
        _total(F.col("gross")).alias("gross"),
        _total(F.col("net")).alias("net"),
    )


def sales_by_customer(fact: DataFrame, customer: DataFrame) -> DataFrame:
    """Facts, net, first and last sale date and distinct retailers per customer."""
    reduced = fact.groupBy("customer_key", "retailer_key").agg(
        F.count("*").alias("facts"),
        F.sum(order_value()).alias("net"),
        F.min("date_key").alias("first_date_key"),
        F.max("date_key").alias("last_date_key"),
    )
    return reduced.join(customer.select("customer_key", "customer_id"), "customer_key").groupBy(
        "customer_id"
    ).agg(
        F.sum("facts").cast("long").alias("facts"),
        _total(F.col("net")).alias("net"),
        F.min("first_date_key").alias("first_date_key"),
        F.max("last_date_key").alias("last_date_key"),
        F.countDistinct("retailer_key").alias("retailers"),
    )


def approx_distinct_customers(fact: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Exact facts and estimated distinct customers per retailer and month (HyperLogLog++)."""
    return fact.groupBy("retailer_key", (F.col("date_key") / 100).cast("int").alias("month")).agg(
        F.count("*").alias("facts"),
        F.approx_count_distinct("customer_key", relative_error).cast("double").alias("customers"),
    )


def approx_order_value_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile order value per payment method.

    ``percentile_approx`` keeps a bounded sketch per group, so rank error is
    at most ``1 / accuracy`` of the group size whatever the group's size.
    """
    q = F.percentile_approx(order_value().cast("double"), [0.5, 0.9, 0.99], accuracy)
    return fact.groupBy("payment_key").agg(F.count("*").alias("facts"), q.alias("q")).select(
        "payment_key", "facts",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def orphan_facts(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Facts with a key that names no member, listing the absent dimensions."""
    flagged = missing_references(
        fact.select("order_id", *[s.key for s in DIMENSIONS]), dims, include_dates=False)
    names = [s.name for s in DIMENSIONS]
    any_missing = F.lit(False)
    for name in names:
        any_missing = any_missing | F.col(f"missing_{name}")
    return flagged.where(any_missing).select(
        "order_id",
        F.concat_ws(", ", *[F.when(F.col(f"missing_{n}"), F.lit(n)) for n in names]).alias("missing"),
    )


# Reference SQL of the reports, over the stored tables registered as views
# under their names (DuckDB dialect); tests compare each report with it.

FACT_LISTING_SQL = """
SELECT order_id, quantity, price, discount, tax, batch_id, silver_id FROM wh_sales
"""

AMOUNT_TOTALS_BY_BATCH_SQL = """
SELECT batch_id, count(*) AS facts,
       CAST(coalesce(sum(quantity * price), 0) AS DECIMAL(38,2)) AS gross,
       CAST(coalesce(sum(quantity * price - discount + tax), 0) AS DECIMAL(38,2)) AS net
FROM wh_sales GROUP BY batch_id
"""

STAR_JOIN_SQL = """
SELECT f.order_id, CAST(strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d') AS DATE) AS full_date,
       c.customer_name, p.product_name, r.retailer_name
FROM wh_sales f
JOIN wh_customer c ON f.customer_key = c.customer_key
JOIN wh_product p ON f.product_key = p.product_key
JOIN wh_retailer r ON f.retailer_key = r.retailer_key
"""

DQ_FAILURE_HISTORY_SQL = """
SELECT layer, check_name, count(DISTINCT batch_id) AS batches,
       count(DISTINCT CASE WHEN status = 'failed' THEN batch_id END) AS failed_batches,
       CAST(coalesce(sum(failed_count), 0) AS BIGINT) AS failed_rows,
       max(CASE WHEN status = 'failed' THEN created_at END) AS last_failed_at
FROM check_log GROUP BY layer, check_name
"""

DAILY_SALES_BY_RETAILER_SQL = """
SELECT f.date_key, r.retailer_id, count(*) AS facts, CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(sum(f.quantity * f.price) AS DECIMAL(38,2)) AS gross,
       CAST(sum(f.quantity * f.price - f.discount + f.tax) AS DECIMAL(38,2)) AS net
FROM wh_sales f JOIN wh_retailer r ON f.retailer_key = r.retailer_key
GROUP BY f.date_key, r.retailer_id
"""

SALES_BY_CUSTOMER_SQL = """
SELECT c.customer_id, count(*) AS facts,
       CAST(sum(f.quantity * f.price - f.discount + f.tax) AS DECIMAL(38,2)) AS net,
       min(f.date_key) AS first_date_key, max(f.date_key) AS last_date_key,
       count(DISTINCT f.retailer_key) AS retailers
FROM wh_sales f JOIN wh_customer c ON f.customer_key = c.customer_key
GROUP BY c.customer_id
"""

ORPHAN_FACTS_SQL = """
SELECT order_id, missing FROM (
  SELECT f.order_id, concat_ws(', ',
      CASE WHEN c.customer_key IS NULL THEN 'customer' END,
      CASE WHEN p.product_key IS NULL THEN 'product' END,
      CASE WHEN r.retailer_key IS NULL THEN 'retailer' END,
      CASE WHEN a.address_key IS NULL THEN 'address' END,
      CASE WHEN y.payment_key IS NULL THEN 'payment' END) AS missing
  FROM wh_sales f
  LEFT JOIN (SELECT DISTINCT customer_key FROM wh_customer) c ON f.customer_key = c.customer_key
  LEFT JOIN (SELECT DISTINCT product_key FROM wh_product) p ON f.product_key = p.product_key
  LEFT JOIN (SELECT DISTINCT retailer_key FROM wh_retailer) r ON f.retailer_key = r.retailer_key
  LEFT JOIN (SELECT DISTINCT address_key FROM wh_address) a ON f.address_key = a.address_key
  LEFT JOIN (SELECT DISTINCT payment_key FROM wh_payment) y ON f.payment_key = y.payment_key
) WHERE missing <> ''
"""

LATEST_DQ_REPORT_SQL = """
SELECT batch_id, layer, check_name, status, severity, checked_count, failed_count, details
FROM check_log
WHERE batch_id = (SELECT batch_id FROM run_log ORDER BY started_at DESC LIMIT 1)
ORDER BY layer, check_name
"""
