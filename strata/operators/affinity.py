"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Stands for everyone who buys without an account, so its purchases don't belong together.
WALK_IN_ID = "CUS-000000000001"
#: Other products listed for each product.
MOST_LISTED = 10
#: Products of one customer that meet in one task, as a mean.
BLOCK = 1000


def bought_together(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """For each product, the ten others that most of its customers also bought.

    Repeated purchases count once. Ties go to the smaller product key, and products that
    no customer bought with another one have no rows.

    A customer with very many products is split: its products are dealt to blocks, and
    each two blocks meet under a key of their own. Pairs are counted before they are
    shuffled, in one direction only.
    """
    walk_in = customers.where(F.col("customer_id") == WALK_IN_ID).select("customer_key")
    bought = sales.join(walk_in, "customer_key", "left_anti").select("customer_key", "product_key").distinct()
    blocks = bought.groupBy("customer_key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = bought.join(blocks, "customer_key").withColumn("block", F.pmod(F.xxhash64("product_key"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    one = dealt.select("customer_key", F.col("product_key").alias("one"), F.col("block").alias("left"), every.alias("right"))
    other = dealt.select("customer_key", F.col("product_key").alias("other"), every.alias("left"), F.col("block").alias("right"))
    pairs = one.join(other, ["customer_key", "left", "right"]).where("one < other").groupBy("one", "other").agg(
        F.count("*").alias("both_customers"))
    both_ways = F.inline(F.array(*[F.struct(F.col(a).alias("product_key"), F.col(b).alias("other_product_key"))
                                   for a, b in (("one", "other"), ("other", "one"))]))
    best = Window.partitionBy("product_key").orderBy(F.desc("both_customers"), "other_product_key")
    listed = pairs.select("both_customers", both_ways).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= MOST_LISTED)
    buyers = bought.groupBy("product_key").agg(F.count("*").alias("buyers"))
    names = products.select("product_key", "product_name")
    return listed.join(buyers, "product_key").join(names, "product_key", "left").join(
        names.toDF("other_product_key", "other_product_name"), "other_product_key", "left").select(
        "product_key", "rank", "product_name", "other_product_key", "other_product_name", "both_customers",
        (F.col("both_customers") / F.col("buyers")).alias("share"))


# Reference SQL (DuckDB dialect, stored tables as views).
BOUGHT_TOGETHER_SQL = """
WITH bought AS (
  SELECT DISTINCT customer_key, product_key FROM wh_sales
  WHERE customer_key NOT IN (SELECT customer_key FROM wh_customer WHERE customer_id = 'CUS-000000000001')
), pairs AS (
  SELECT a.product_key, b.product_key AS other_product_key, count(*) AS both_customers
  FROM bought a JOIN bought b ON a.customer_key = b.customer_key AND a.product_key <> b.product_key
  GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_key ORDER BY both_customers DESC, other_product_key) AS INTEGER) AS rank
  FROM pairs
)
SELECT product_key, rank, p.product_name, other_product_key, o.product_name AS other_product_name, both_customers,
       both_customers / (SELECT count(*) FROM bought b WHERE b.product_key = r.product_key) AS share
FROM ranked r LEFT JOIN wh_product p USING (product_key) LEFT JOIN wh_product o ON o.product_key = other_product_key
WHERE rank <= 10
"""
