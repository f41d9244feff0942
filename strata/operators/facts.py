"""Gold fact: key resolution and the last-row-wins upsert by order id."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.functions.timestamps import date_key, utc_date
from strata.operators.dimensions import DIMENSIONS

MEASURES = ("quantity", "price", "discount", "tax")


def sale_date_key(sold_at: str = "sold_at") -> F.Column:
    """``YYYYMMDD`` of the sale's calendar date in UTC."""
    return date_key(utc_date(F.col(sold_at)))


def resolve_keys(rows: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Swap each row's natural keys for the five dimension keys and add ``date_key``.

    Rows that already carry a ``date_key`` keep it; otherwise it is the UTC
    calendar date of ``sold_at``.

    Joins are exact equi-joins on the natural keys. Dimension sides carry only
    their key columns; the optimiser broadcasts those measured small at run
    time and sort-merges the rest, splitting skewed members such as a walk-in
    customer.
    """
    out = rows
    for spec in DIMENSIONS:
        keys = dims[spec.table].select(spec.key, *spec.natural)
        out = out.join(keys, list(spec.natural), "inner")
    if "date_key" in rows.columns:
        return out
    return out.withColumn("date_key", sale_date_key())


def order_winners(rows: DataFrame, seq_col: str = "first_doc_seq") -> DataFrame:
    """The row with the largest load position per order id, as a flat row.

    Later rows win whatever their ``sold_at``; ``rows_per_order`` counts the
    rows holding the order id.
    """
    cols = [c for c in rows.columns if c != "order_id"]
    return (
        rows.groupBy("order_id")
        .agg(F.max_by(F.struct(*cols), F.col(seq_col)).alias("w"), F.count("*").alias("rows_per_order"))
        .select("order_id", "w.*", "rows_per_order")
    )


def fact_rows(keyed: DataFrame, batch_id: str | F.Column | None, load_time: dt.datetime,
              silver_id_col: str | None = "silver_id") -> DataFrame:
    """Fact rows from resolved winners, stamped with the load time and the batch (an id or a column)."""
    return schemas.conform(
        keyed.select(
            "*",
            F.lit(load_time).cast("timestamp").alias("loaded_at"),
            F.lit(batch_id).cast("string").alias("batch_id_out"),
            (F.col(silver_id_col) if silver_id_col else F.lit(None)).cast("long").alias("silver_id_out"),
        ).drop("batch_id", "silver_id", "loaded_at_in")
        .withColumnRenamed("batch_id_out", "batch_id")
        .withColumnRenamed("silver_id_out", "silver_id"),
        schemas.FACT_SALES,
    )


def without_older(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming facts whose order isn't stored yet from a row with a higher ``silver_id``."""
    newer = stored.select("order_id", F.col("silver_id").alias("stored_id"))
    return incoming.join(newer, (incoming.order_id == newer.order_id) & (F.col("stored_id") > F.col("silver_id")), "left_anti")


def fact_upsert(stored: DataFrame, incoming: DataFrame, broadcast_incoming: bool = False) -> DataFrame:
    """Replace stored facts by order id with incoming ones and add new orders.

    Stored facts whose order id is not incoming keep every value, NULL lineage
    included. Nothing is deleted. ``incoming`` holds one row per order id.

    With ``broadcast_incoming`` (for a batch whose size the caller has
    checked) the incoming order ids are broadcast and the stored fact is only
    scanned and filtered, never shuffled; otherwise both sides are shuffled on
    ``order_id``.
    """
    keys = incoming.select("order_id")
    if broadcast_incoming:
        keys = F.broadcast(keys)
    kept = stored.join(keys, "order_id", "left_anti")
    return schemas.conform(kept, schemas.FACT_SALES).unionByName(incoming)


def fact_upsert_with_lineage(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """As ``fact_upsert``, but replaced facts keep their stored ``batch_id`` and ``silver_id``.

    New facts have none. One join of the stored fact gives both.
    """
    columns = schemas.FACT_SALES.fieldNames()
    old = stored.select("order_id", F.struct(*columns).alias("old"))
    new = incoming.select("order_id", F.struct(*columns).alias("new"))
    lineage = ("batch_id", "silver_id")
    return old.join(new, "order_id", "full_outer").select("order_id", *[
        F.col(f"old.{c}").alias(c) if c in lineage
        else F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c)
        for c in columns if c != "order_id"])
