"""Gold dimensions: type-1 merges and stable surrogate keys.

A batch's accepted Silver rows are reduced to one row per member before any
join: the latest attributes by load order (``max_by`` over a struct, so a
later NULL replaces an earlier value) and the member's first position. The
reduction is a partial aggregate, so a hot member such as a walk-in customer
is combined before the shuffle. The reduced batch is then joined with the
stored dimension by its natural key, and only new and changed members result.

New members get ``key_base + 1 + (first_seq - seq_floor)``: unique, above
every stored key, and increasing with the position of the member's first
row, with no global sort or row numbering.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.functions.timestamps import date_key, date_of_key, utc_date


@dataclass(frozen=True)
class DimensionSpec:
    """How a dimension is keyed and which Silver columns feed its attributes."""

    name: str
    key: str
    natural: tuple[str, ...]
    # Dimension column -> Silver column, for type-1 attributes. Empty for
    # insert-only dimensions whose members are their natural key.
    attributes: dict[str, str] = field(default_factory=dict)

    @property
    def table(self) -> str:
        return f"dim_{self.name}"


CUSTOMER = DimensionSpec(
    "customer", "customer_key", ("customer_id",),
    {"customer_name": "customer_name", "phone_number": "customer_phone_number",
     "email": "customer_email", "membership": "customer_membership"},
)
PRODUCT = DimensionSpec(
    "product", "product_key", ("product_id",),
    {"product_name": "product_name", "product_category": "product_category",
     "product_brand": "product_brand", "quantity_in_stock": "quantity_in_stock"},
)
RETAILER = DimensionSpec(
    "retailer", "retailer_key", ("retailer_id",),
    {"retailer_name": "retailer_name", "phone_number": "retailer_phone_number",
     "email": "retailer_email", "rating": "retailer_rating"},
)
ADDRESS = DimensionSpec("address", "address_key", ("street", "commune_ward", "province_city"))
PAYMENT = DimensionSpec("payment", "payment_key", ("payment_type", "method_provider"))

DIMENSIONS = (CUSTOMER, PRODUCT, RETAILER, ADDRESS, PAYMENT)


def max_keys(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Largest stored key of every dimension, fetched in one job."""
    parts = [tables[spec.table].agg(F.max(spec.key).alias("k")).select(F.lit(spec.table).alias("t"), "k")
             for spec in DIMENSIONS]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    found = {row["t"]: row["k"] for row in union.collect()}
    return {spec.table: int(found.get(spec.table) or 0) for spec in DIMENSIONS}


def batch_members(rows: DataFrame, spec: DimensionSpec, seq_col: str = "first_doc_seq") -> DataFrame:
    """One row per member in a batch: its first position, its latest attributes and the id of their row."""
    aggs = [F.min(seq_col).alias("first_seq")]
    if spec.attributes:
        latest = F.struct(*[F.col(src).alias(dst) for dst, src in spec.attributes.items()], F.col("silver_id").alias(schemas.POSITION))
        aggs.append(F.max_by(latest, F.col(seq_col)).alias("latest"))
    return rows.groupBy(*spec.natural).agg(*aggs)


def changed_members(stored: DataFrame, rows: DataFrame, spec: DimensionSpec, key_base: int, seq_floor: int,
                    seq_col: str = "first_doc_seq", broadcast_batch: bool = False) -> DataFrame:
    """A dimension's members that a batch adds or changes; adds an ``is_new`` flag column.

    Type-1 dimensions take every attribute of a batch member from its latest row,
    NULLs included, unless a row with a higher id was loaded before. Insert-only
    dimensions add unseen members and change nothing else. Stored members keep their keys.

    With ``broadcast_batch`` (for a batch whose size the caller has checked) the
    reduced batch is broadcast: the stored dimension is only scanned. Otherwise both
    sides are shuffled on the natural key.
    """
    members, natural = batch_members(rows, spec, seq_col), list(spec.natural)
    attributes = [*spec.attributes, schemas.POSITION] if spec.attributes else []
    known = stored.join((F.broadcast(members) if broadcast_batch else members), natural)
    new_key = F.lit(key_base + 1 - seq_floor).cast("long") + F.col("first_seq")
    latest = [F.col(f"latest.{c}").alias(c) for c in attributes]
    changed = members.join(known.select(*natural), natural, "left_anti").select(
        new_key.alias(spec.key), *natural, *latest, F.lit(True).alias("is_new"))
    if attributes:
        in_order = F.coalesce(F.col(schemas.POSITION) <= F.col(f"latest.{schemas.POSITION}"), F.lit(True))
        changed = changed.unionByName(known.where(in_order).select(spec.key, *natural, *latest, F.lit(False).alias("is_new")))
    schema = schemas.STORED_TABLES[spec.table]
    return changed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], "is_new")


def date_rows(rows: DataFrame, sold_at: str = "sold_at") -> DataFrame:
    """Distinct sale dates of a batch as date-dimension rows (UTC calendar)."""
    day = utc_date(F.col(sold_at))
    return rows.select(day.alias("full_date")).where(F.col("full_date").isNotNull()).distinct().select(
        date_key(F.col("full_date")).alias("date_key"),
        "full_date",
        F.dayofmonth("full_date").cast("short").alias("day"),
        F.month("full_date").cast("short").alias("month"),
        F.year("full_date").cast("int").alias("year"),
    )


def dates_from_keys(keys: DataFrame, key_col: str = "date_key") -> DataFrame:
    """Date-dimension rows for the distinct ``YYYYMMDD`` keys of a column."""
    return keys.select(F.col(key_col).cast("int").alias("date_key")).where(F.col("date_key").isNotNull()).distinct().select(
        "date_key",
        date_of_key(F.col("date_key")).alias("full_date"),
    ).select(
        "date_key", "full_date",
        F.dayofmonth("full_date").cast("short").alias("day"),
        F.month("full_date").cast("short").alias("month"),
        F.year("full_date").cast("int").alias("year"),
    )


def new_dates(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Date-dimension rows for sale dates that a batch observes first; gaps stay unfilled.

    Rows that carry a ``date_key`` are dated by it instead of by ``sold_at``.
    """
    dates = dates_from_keys(rows) if "date_key" in rows.columns else date_rows(rows)
    return dates.join(stored.select("date_key"), "date_key", "left_anti")


def surrogate_keys(merged: dict[str, DataFrame]) -> DataFrame:
    """Every member of the merged dimensions with its key and whether it is new."""
    parts = []
    for spec in DIMENSIONS:
        natural = list(spec.natural) + [None] * (3 - len(spec.natural))
        parts.append(merged[spec.table].select(
            F.lit(spec.name).alias("dimension"),
            *[(F.col(c) if c else F.lit(None).cast("string")).alias(f"key_part{i + 1}")
              for i, c in enumerate(natural)],
            F.col(spec.key).alias("member_key"),
            "is_new",
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
