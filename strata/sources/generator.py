"""Invented order documents for load tests, made by Spark from nothing but an index.

Every choice is drawn from a hash of the order's index and the name of the choice,
so an index gives the same document in any range and on any number of tasks. The
catalogue is a garden wholesaler's: articles are a kind in a size, shops stand in
made-up places. Popularity falls off steeply, so that loads meet hot keys, and
about one order in twelve leaves out what may be left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kinds of articles with their price in cents for the smallest size.
ARTICLES = {"Seed tray": 190, "Trowel": 740, "Watering can": 1280, "Compost": 520, "Bulb mix": 310, "Trellis": 2450}
SIZES = ["S", "M", "L", "XL", "XXL"]
MAKERS = ["Fernhill", "Oakrise", "Mossbank"]
SYLLABLES = ["ba", "do", "fe", "ki", "lu", "mo", "na", "ri", "su", "ve"]
PAYMENT_WAYS = {"Invoice": "House account", "Debit": "Girocard", "Voucher": "Gift desk"}
CUSTOMERS, SHOPS, STREETS = 20_000, 60, 400
FIRST_DAY, DAYS = "2024-06-01", 600
DEFAULT_PREFIX = "ORD-LOAD-"


def _draw(choice: str, below: int, power: int = 1) -> Column:
    """A whole number from 0 to ``below - 1``; a higher ``power`` favours small ones."""
    share = F.pmod(F.xxhash64(F.lit(choice), F.col("id")), F.lit(1_000_003)) / F.lit(1_000_003.0)
    return F.floor(F.pow(share, F.lit(float(power))) * below).cast("int")


def _one_of(values: list, number: Column) -> Column:
    return F.get(F.array(*map(F.lit, values)), number % len(values))


def _name(number: Column) -> Column:
    """A pronounceable name for a number, different below ten thousand."""
    digits = [F.floor(number / 10**k).cast("int") % 10 for k in range(4)]
    return F.initcap(F.concat(*(_one_of(SYLLABLES, digit) for digit in digits)))


def _euros(cents: Column) -> Column:
    return (cents.cast("decimal(12,0)") / F.lit(100)).cast("decimal(12,2)")


def order_documents(spark: SparkSession, start_index: int, count: int, prefix: str = DEFAULT_PREFIX,
                    num_partitions: int | None = None) -> DataFrame:
    """``count`` generated orders from ``start_index`` as a landing export.

    Columns: ``doc_seq`` (the index), ``mongo_id`` (24 hex digits, of which the
    first is ``e``), ``order_id``, ``payload`` (JSON text), ``source_collection``,
    ``landed_at`` (NULL).
    """
    customer, shop, street = _draw("customer", CUSTOMERS, 3), _draw("shop", SHOPS, 2), _draw("street", STREETS)
    kind, size, way = _draw("kind", len(ARTICLES), 2), _draw("size", len(SIZES)), _draw("way", len(PAYMENT_WAYS))
    quantity = _draw("quantity", 24, 4) + 1
    price = _one_of(list(ARTICLES.values()), kind) * (size + 2) / 2
    total = F.round(price) * quantity
    sparse = _draw("sparse", 12) == 0
    sold_at = F.timestamp_seconds(F.unix_date(F.lit(FIRST_DAY).cast("date")) * 86400 + _draw("second", DAYS * 86400))
    document = F.struct(
        F.concat(F.lit(prefix), F.col("id").cast("string")).alias("order_id"),
        F.date_format(F.to_utc_timestamp(sold_at, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("sold_at"),
        quantity.alias("quantity"),
        _euros(F.round(price)).alias("price"),
        F.when(~sparse, _euros(F.floor(total * _draw("discount", 16, 3) / 100))).alias("discount"),
        F.when(~sparse, _euros(F.floor(total * 7 / 100))).alias("tax"),
        F.struct(
            F.format_string("K%05d", customer).alias("customer_id"),
            F.concat_ws(" ", _name(customer), _name(customer * 7 + 3)).alias("customer_name"),
            F.when(~sparse, F.format_string("k%d@mail.example", customer)).alias("email"),
        ).alias("customer"),
        F.struct(
            F.format_string("A%02d%s", kind, _one_of(SIZES, size)).alias("product_id"),
            F.concat_ws(" ", _one_of(list(ARTICLES), kind), _one_of(SIZES, size)).alias("product_name"),
            F.lit("Garden").alias("product_category"),
            _one_of(MAKERS, kind + size).alias("product_brand"),
            _draw("stock", 900).alias("quantity_in_stock"),
        ).alias("product"),
        F.struct(
            F.format_string("G%03d", shop).alias("retailer_id"),
            F.concat(_name(shop + 5000), F.lit(" Garden Centre")).alias("retailer_name"),
            (F.lit(5) - shop % 4 * F.lit(0.5)).cast("decimal(3,2)").alias("rating"),
        ).alias("retailer"),
        F.struct(
            F.format_string("%d %s Lane", street % 90 + 1, _name(street)).alias("street"),
            F.concat(F.lit("Ward "), (street % 12 + 1).cast("string")).alias("commune_ward"),
            _name(street % 9 + 7000).alias("province_city"),
        ).alias("address"),
        F.struct(
            _one_of(list(PAYMENT_WAYS), way).alias("payment_type"),
            _one_of(list(PAYMENT_WAYS.values()), way).alias("method_provider"),
        ).alias("payment"),
    )
    ids = spark.range(start_index, start_index + count, numPartitions=num_partitions)
    return ids.select(
        F.col("id").alias("doc_seq"),
        F.format_string("e%023x", "id").alias("mongo_id"),
        document.getField("order_id").alias("order_id"),
        F.to_json(document).alias("payload"),
        F.lit("orders_raw").alias("source_collection"),
        F.lit(None).cast("timestamp").alias("landed_at"),
    )
