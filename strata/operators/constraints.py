"""Declared constraints of the stored warehouse, checked as table scans.

Plain Parquet enforces no keys, so the constraints a relational store would
enforce on write are measured instead: NULLs in required columns, repeated
primary and natural keys, out-of-range fact measures and fact keys that name
no dimension member. Each (table, rule) is one aggregate; the results are a
union of one-row frames, one row per rule even when nothing is violated.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.dimensions import DIMENSIONS
from strata.operators.quality import missing_references

# Stored table -> (required columns, primary key, natural key).
TABLE_RULES = {
    "wh_customer": (("customer_key", "customer_id", "customer_name"), "customer_key", ("customer_id",)),
    "wh_product": (("product_key", "product_id", "product_name"), "product_key", ("product_id",)),
    "wh_retailer": (("retailer_key", "retailer_id", "retailer_name"), "retailer_key", ("retailer_id",)),
    "wh_address": (("address_key", "street", "commune_ward", "province_city"), "address_key",
                   ("street", "commune_ward", "province_city")),
    "wh_payment": (("payment_key", "payment_type", "method_provider"), "payment_key",
                   ("payment_type", "method_provider")),
    "wh_sales": (("order_id", "customer_key", "retailer_key", "product_key", "address_key", "payment_key",
                  "quantity", "price", "discount", "tax", "date_key", "loaded_at"), "order_id", ()),
}


def _any(conditions: list[F.Column]) -> F.Column:
    return reduce(lambda a, b: a | b, conditions)


def _row(df: DataFrame, table: str, rule: str, value: F.Column) -> DataFrame:
    return df.agg(F.coalesce(value, F.lit(0)).cast("long").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations")


def _surplus(df: DataFrame, table: str, rule: str, keys: tuple[str, ...]) -> DataFrame:
    counted = df.groupBy(*keys).count().where("count > 1")
    return _row(counted, table, rule, F.sum(F.col("count") - 1))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per (table_name, rule) over the stored warehouse tables."""
    parts = []
    for table, (required, primary, natural) in TABLE_RULES.items():
        df = tables[table]
        if table != "wh_sales":
            parts.append(_row(df, table, "not_null", F.count_if(_any([F.col(c).isNull() for c in required]))))
        parts.append(_surplus(df, table, "unique_key", (primary,)))
        if natural:
            parts.append(_surplus(df, table, "unique_natural", natural))
    dims = {spec.table: tables[f"wh_{spec.name}"] for spec in DIMENSIONS}
    flagged = missing_references(tables["wh_sales"], dims, include_dates=False)
    rules = {
        "not_null": _any([F.col(c).isNull() for c in TABLE_RULES["wh_sales"][0]]),
        "check_range": (F.col("quantity") <= 0) | (F.col("price") < 0) | (F.col("discount") < 0) | (F.col("tax") < 0),
        "reference": _any([F.col(f"missing_{s.name}") for s in DIMENSIONS]),
    }
    # one scan of the facts counts the violations of all three rules
    counts = flagged.agg(*[F.count_if(F.coalesce(broken, F.lit(False))).alias(rule) for rule, broken in rules.items()])
    parts.append(counts.select(F.inline(F.array(*[
        F.struct(F.lit("wh_sales").alias("table_name"), F.lit(rule).alias("rule"), F.col(rule).alias("violations"))
        for rule in rules]))))
    return reduce(DataFrame.unionByName, parts)


# Reference SQL of the constraint report (DuckDB dialect, stored tables as views).
CONSTRAINT_VIOLATIONS_SQL = """
WITH surplus AS (
  SELECT 'wh_customer' AS t, 'unique_key' AS r, sum(n - 1) AS v FROM (SELECT count(*) n FROM wh_customer GROUP BY customer_key HAVING count(*) > 1)
  UNION ALL SELECT 'wh_customer', 'unique_natural', sum(n - 1) FROM (SELECT count(*) n FROM wh_customer GROUP BY customer_id HAVING count(*) > 1)
  UNION ALL SELECT 'wh_product', 'unique_key', sum(n - 1) FROM (SELECT count(*) n FROM wh_product GROUP BY product_key HAVING count(*) > 1)
  UNION ALL SELECT 'wh_product', 'unique_natural', sum(n - 1) FROM (SELECT count(*) n FROM wh_product GROUP BY product_id HAVING count(*) > 1)
  UNION ALL SELECT 'wh_retailer', 'unique_key', sum(n - 1) FROM (SELECT count(*) n FROM wh_retailer GROUP BY retailer_key HAVING count(*) > 1)
  UNION ALL SELECT 'wh_retailer', 'unique_natural', sum(n - 1) FROM (SELECT count(*) n FROM wh_retailer GROUP BY retailer_id HAVING count(*) > 1)
  UNION ALL SELECT 'wh_address', 'unique_key', sum(n - 1) FROM (SELECT count(*) n FROM wh_address GROUP BY address_key HAVING count(*) > 1)
  UNION ALL SELECT 'wh_address', 'unique_natural', sum(n - 1) FROM (SELECT count(*) n FROM wh_address GROUP BY street, commune_ward, province_city HAVING count(*) > 1)
  UNION ALL SELECT 'wh_payment', 'unique_key', sum(n - 1) FROM (SELECT count(*) n FROM wh_payment GROUP BY payment_key HAVING count(*) > 1)
  UNION ALL SELECT 'wh_payment', 'unique_natural', sum(n - 1) FROM (SELECT count(*) n FROM wh_payment GROUP BY payment_type, method_provider HAVING count(*) > 1)
  UNION ALL SELECT 'wh_sales', 'unique_key', sum(n - 1) FROM (SELECT count(*) n FROM wh_sales GROUP BY order_id HAVING count(*) > 1)
), nulls AS (
  SELECT 'wh_customer' AS t, 'not_null' AS r, count(*) FILTER (WHERE customer_key IS NULL OR customer_id IS NULL OR customer_name IS NULL) AS v FROM wh_customer
  UNION ALL SELECT 'wh_product', 'not_null', count(*) FILTER (WHERE product_key IS NULL OR product_id IS NULL OR product_name IS NULL) FROM wh_product
  UNION ALL SELECT 'wh_retailer', 'not_null', count(*) FILTER (WHERE retailer_key IS NULL OR retailer_id IS NULL OR retailer_name IS NULL) FROM wh_retailer
  UNION ALL SELECT 'wh_address', 'not_null', count(*) FILTER (WHERE address_key IS NULL OR street IS NULL OR commune_ward IS NULL OR province_city IS NULL) FROM wh_address
  UNION ALL SELECT 'wh_payment', 'not_null', count(*) FILTER (WHERE payment_key IS NULL OR payment_type IS NULL OR method_provider IS NULL) FROM wh_payment
  UNION ALL SELECT 'wh_sales', 'not_null', count(*) FILTER (WHERE order_id IS NULL OR customer_key IS NULL OR retailer_key IS NULL OR product_key IS NULL OR address_key IS NULL OR payment_key IS NULL OR quantity IS NULL OR price IS NULL OR discount IS NULL OR tax IS NULL OR date_key IS NULL OR loaded_at IS NULL) FROM wh_sales
  UNION ALL SELECT 'wh_sales', 'check_range', count(*) FILTER (WHERE quantity <= 0 OR price < 0 OR discount < 0 OR tax < 0) FROM wh_sales
  UNION ALL SELECT 'wh_sales', 'reference', count(*) FILTER (WHERE customer_key NOT IN (SELECT customer_key FROM wh_customer WHERE customer_key IS NOT NULL)
      OR product_key NOT IN (SELECT product_key FROM wh_product WHERE product_key IS NOT NULL)
      OR retailer_key NOT IN (SELECT retailer_key FROM wh_retailer WHERE retailer_key IS NOT NULL)
      OR address_key NOT IN (SELECT address_key FROM wh_address WHERE address_key IS NOT NULL)
      OR payment_key NOT IN (SELECT payment_key FROM wh_payment WHERE payment_key IS NOT NULL)
      OR customer_key IS NULL OR product_key IS NULL OR retailer_key IS NULL OR address_key IS NULL OR payment_key IS NULL) FROM wh_sales
)
SELECT t AS table_name, r AS rule, CAST(coalesce(v, 0) AS BIGINT) AS violations FROM surplus
UNION ALL SELECT t, r, CAST(v AS BIGINT) FROM nulls
"""
