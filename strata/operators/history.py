"""What customers and cohorts looked like over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata import schemas
from strata.operators.dimensions import CUSTOMER

# Load positions per task of one customer's history.
CHUNK = 1_000_000


def customer_history(stored: DataFrame, clean: DataFrame, docs: DataFrame) -> DataFrame:
    """Every state each customer had, and when it held.

    A customer's stored member comes first, then the accepted orders in load
    order. Equal states in a row are one row. ``valid_from`` is when the document
    that opened a state landed, NULL for the stored member.

    One customer may hold a large part of all orders, so states are compared
    within chunks of load positions first. Only the states that open a chunk or
    differ from the one before go on, and are compared across chunks.
    """
    names = list(CUSTOMER.attributes)
    before = stored.select("customer_id", F.lit(-1).cast("long").alias("seq"), F.struct(*names).alias("state"))
    orders = clean.select("customer_id", F.col("first_doc_seq").alias("seq"),
                          F.struct(*[F.col(src).alias(dst) for dst, src in CUSTOMER.attributes.items()]).alias("state"))
    rows = before.unionByName(orders).withColumn("chunk", F.floor(F.col("seq") / CHUNK))
    chunk = Window.partitionBy("customer_id", "chunk").orderBy("seq")
    whole = Window.partitionBy("customer_id").orderBy("seq")
    last_of_chunk = F.lead("seq").over(chunk).isNull()
    previous = F.lag("state").over(chunk)
    # the last state of a chunk is what the first of the next one is compared with
    changes = rows.select("*", previous.alias("previous"), last_of_chunk.alias("is_last")).where(
        F.col("previous").isNull() | F.col("is_last") | ~F.col("previous").eqNullSafe(F.col("state")))
    previous = F.lag("state").over(whole)
    opened = changes.select("customer_id", "seq", "state", previous.alias("previous")).where(
        F.col("previous").isNull() | ~F.col("previous").eqNullSafe(F.col("state")))
    landed = opened.join(docs.select(F.col("doc_seq").alias("seq"), "landed_at"), "seq", "left")
    following = F.lead("seq").over(whole)
    return landed.select(
        "customer_id", F.row_number().over(whole).alias("version"), *[F.col(f"state.{n}").alias(n) for n in names],
        F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(whole).alias("valid_to"),
        following.isNull().alias("is_current"))


def customer_retention(fact: DataFrame) -> DataFrame:
    """Customers who come back, and what they spend, by months since their first purchase.

    Facts are first added up for each customer and month, so a customer with
    very many orders is one small group afterwards.
    """
    month = F.floor(F.col("date_key") / 100).cast("int")
    net = F.col("quantity") * F.col("price") - F.col("discount") + F.col("tax")
    monthly = fact.groupBy("customer_key", month.alias("month")).agg(
        F.count("*").alias("orders"), F.sum(net).cast(schemas.TOTAL).alias("net"))
    first = F.min("month").over(Window.partitionBy("customer_key"))
    cohorts = monthly.withColumn("cohort_month", first)
    months = F.floor(F.col("month") / 100) * 12 + F.col("month") % 100
    start = F.floor(F.col("cohort_month") / 100) * 12 + F.col("cohort_month") % 100
    counted = cohorts.groupBy("cohort_month", (months - start).cast("int").alias("months_since")).agg(
        F.count("*").alias("customers"), F.sum("orders").alias("orders"), F.sum("net").cast(schemas.TOTAL).alias("net"))
    # every customer of a cohort buys in its first month
    size = F.first("customers").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return counted.select("cohort_month", "months_since", size.alias("cohort_size"), "customers", "orders", "net")


# Reference SQL of the cohort report (DuckDB dialect, stored tables as views).
CUSTOMER_RETENTION_SQL = """
WITH sales AS (
  SELECT customer_key, date_key // 100 AS month, quantity * price - discount + tax AS net,
         min(date_key // 100) OVER (PARTITION BY customer_key) AS cohort_month
  FROM wh_sales
), sizes AS (
  SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size FROM sales GROUP BY cohort_month
)
SELECT cohort_month,
       CAST((month // 100 - cohort_month // 100) * 12 + month % 100 - cohort_month % 100 AS INTEGER) AS months_since,
       cohort_size, count(DISTINCT customer_key) AS customers, count(*) AS orders,
       CAST(sum(net) AS DECIMAL(38,2)) AS net
FROM sales JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
"""
