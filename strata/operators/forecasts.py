"""Reports over months: expected demand, and revenue as it was known when a month closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.functions.timestamps import utc_date

#: Months whose mean is the forecast.
HISTORY_MONTHS = 12
#: Past months that are forecast too, to compare with what was sold.
BACKTEST_MONTHS = 6


def demand_forecast(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units of each product expected in the next month and in each of the last six, beside what was sold.

    A forecast is the mean of the twelve months before, or of as many as there are, so
    it depends on earlier months only. Months without a sale count as 0. The next month
    has no ``actual``. Sales of unknown products don't count; without sales there are no rows.
    """
    number = F.floor(F.col("date_key") / 10000) * 12 + F.floor(F.col("date_key") / 100) % 100 - 1
    monthly = sales.groupBy("product_key", number.alias("number")).agg(F.sum("quantity").alias("units"))
    start, last = sales.agg(F.min(number), F.max(number)).first()
    if last is None:
        targets = F.array().cast("array<long>")
        start = last = 0
    else:
        targets = F.sequence(F.lit(last - (BACKTEST_MONTHS - 1)), F.lit(last + 1))
    # a month counts for itself and for the forecasts of the twelve after it
    served = F.filter(targets, lambda t: (t >= F.col("number")) & (t <= F.col("number") + HISTORY_MONTHS))
    told = monthly.select("*", F.explode(served).alias("target")).groupBy("product_key", "target").agg(
        F.sum(F.when(F.col("number") < F.col("target"), F.col("units"))).alias("before"),
        F.sum(F.when(F.col("number") == F.col("target"), F.col("units"))).alias("sold"))
    past = F.greatest(F.lit(1), F.least(F.lit(HISTORY_MONTHS), F.col("target") - start))
    every = products.select("product_key", F.explode(targets).alias("target"))
    return every.join(told, ["product_key", "target"], "left").select(
        "product_key", (F.floor(F.col("target") / 12) * 100 + F.col("target") % 12 + 1).cast("int").alias("month"),
        (F.coalesce("before", F.lit(0)) / past).cast("double").alias("forecast"),
        F.when(F.col("target") <= last, F.coalesce("sold", F.lit(0))).cast("long").alias("actual"))


def month_of(when: str) -> Column:
    """The first day of a time's month in UTC."""
    return F.trunc(utc_date(F.col(when)), "month")


def restated_revenue(orders: DataFrame) -> DataFrame:
    """Each month's revenue as known when the month closed, and as known now.

    ``orders`` has one row for each accepted document: ``order_id``, ``doc_seq``,
    ``landed_at``, ``sold_at`` and the amounts. Of an order's documents the one with the
    highest ``doc_seq`` counts, among those that had landed by then. ``late_net`` is from
    orders of which none had landed, and ``corrected_net`` is the rest of the difference.
    """
    net = (F.col("quantity") * F.col("price") - F.col("discount") + F.col("tax")).cast(schemas.TOTAL)
    rows = orders.select("order_id", "doc_seq", month_of("landed_at").alias("landed"), month_of("sold_at").alias("month"), net.alias("net"))
    state = F.max_by(F.struct("month", "net"), "doc_seq").alias("last")
    # an order can only be in a month that one of its documents names
    months = rows.select("order_id", F.col("month").alias("closing")).distinct()
    closed = rows.join(months, "order_id").where("landed <= closing").groupBy("order_id", "closing").agg(state).where("last.month = closing")
    final = rows.groupBy("order_id").agg(state, F.min("landed").alias("first_landed"))
    zero = F.lit(0).cast(schemas.TOTAL)
    parts = closed.select(F.col("closing").alias("month"), F.col("last.net").alias("closed"), F.lit(None).cast(schemas.TOTAL).alias("final"), F.lit(False).alias("late")).unionByName(
        final.select("last.month", F.lit(None).cast(schemas.TOTAL).alias("closed"), F.col("last.net").alias("final"), (F.col("first_landed") > F.col("last.month")).alias("late")))
    total = lambda column: F.coalesce(F.sum(column), zero).cast(schemas.TOTAL)
    sums = parts.groupBy("month").agg(
        F.count("closed").alias("closed_orders"), total(F.col("closed")).alias("closed_net"), total(F.when(F.col("late"), F.col("final"))).alias("late_net"),
        F.count("final").alias("final_orders"), total(F.col("final")).alias("final_net"))
    return sums.select(
        F.date_format("month", "yyyy-MM").alias("month"), "closed_orders", "closed_net", "late_net",
        (F.col("final_net") - F.col("closed_net") - F.col("late_net")).cast(schemas.TOTAL).alias("corrected_net"), "final_orders", "final_net")
