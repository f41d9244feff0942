"""Data-quality checks of one load batch, the results table and the gate.

Each layer's metrics come from one fused aggregate over the batch's rows, so
Bronze, Silver and Gold are each scanned once for all their checks. Only the
resulting counters reach the driver, where they become the fifteen result
rows: ``(batch_id, layer, check_name, status, severity, checked_count,
failed_count, details)``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.functions.conversions import is_blank
from strata.functions.json_values import field, parse_json_strict, text_value
from strata.operators.dimensions import DIMENSIONS
from strata.session import shared_dir

# Check name -> layer, in the order the checks run.
CHECKS = {
    "bronze_count_matches_batch_audit": "bronze",
    "mongo_id_unique_within_batch": "bronze",
    "source_order_id_present": "bronze",
    "payload_hash_present": "bronze",
    "bronze_rows_accounted_in_silver": "silver",
    "order_id_unique_within_batch": "silver",
    "required_fields_not_null": "silver",
    "numeric_ranges_valid": "silver",
    "rejected_rows_review": "silver",
    "gold_count_matches_batch_audit": "gold",
    "fact_rows_have_silver_lineage": "gold",
    "every_silver_row_loaded_to_fact": "gold",
    "fact_dimension_references_valid": "gold",
    "silver_gold_gross_amount_match": "reconciliation",
    "silver_gold_net_amount_match": "reconciliation",
}
WARNING_CHECKS = frozenset({"rejected_rows_review"})

# Extra result columns per check, kept as the check's details.
DETAIL_COLUMNS = {
    "bronze_count_matches_batch_audit": (("batch_extracted_count", "bigint"), ("bronze_rows", "bigint")),
    "bronze_rows_accounted_in_silver": (
        ("bronze_rows", "bigint"), ("silver_clean_rows", "bigint"), ("silver_rejected_rows", "bigint")),
    "rejected_rows_review": (("silver_rejected_rows", "bigint"),),
    "gold_count_matches_batch_audit": (("batch_gold_loaded_count", "bigint"), ("gold_fact_rows", "bigint")),
    "silver_gold_gross_amount_match": (
        ("silver_gross_amount", "decimal(38,2)"), ("gold_gross_amount", "decimal(38,2)")),
    "silver_gold_net_amount_match": (
        ("silver_net_amount", "decimal(38,2)"), ("gold_net_amount", "decimal(38,2)")),
}

REQUIRED_TEXT = (
    "order_id", "customer_id", "customer_name", "product_id", "product_name", "retailer_id",
    "retailer_name", "street", "commune_ward", "province_city", "payment_type", "method_provider",
)


def gross() -> F.Column:
    """Exact sum of quantity x price (0 when empty)."""
    return F.coalesce(F.sum(F.col("quantity") * F.col("price")), F.lit(0)).cast(schemas.TOTAL)


def net() -> F.Column:
    """Exact sum of quantity x price - discount + tax (0 when empty)."""
    value = F.col("quantity") * F.col("price") - F.col("discount") + F.col("tax")
    return F.coalesce(F.sum(value), F.lit(0)).cast(schemas.TOTAL)


def surplus(df: DataFrame, *keys: str) -> DataFrame:
    """Rows beyond the first per key value: a one-row aggregate column source."""
    return df.groupBy(*keys).count().where("count > 1").agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("surplus")
    )


def collect_measures(frames: list[DataFrame]) -> dict:
    """Collect several one-row aggregates in one job, as ``{column: value}``.

    Each frame is turned into ``(measure, value)`` rows and all are unioned,
    so the driver receives one small result for every metric of every layer.
    """
    stacked = []
    for frame in frames:
        cols = frame.columns
        pairs = ", ".join(f"'{c}', cast(`{c}` as decimal(38,2))" for c in cols)
        stacked.append(frame.selectExpr(f"stack({len(cols)}, {pairs}) as (measure, value)"))
    union = stacked[0]
    for frame in stacked[1:]:
        union = union.unionByName(frame)
    return {row["measure"]: row["value"] for row in union.collect()}


def _as_int(values: dict, *names: str) -> None:
    for name in names:
        values[name] = int(values[name] or 0)


def _amount(value) -> Decimal:
    return (value if value is not None else Decimal("0")).quantize(Decimal("0.01"))


def bronze_measures(bronze: DataFrame) -> list[DataFrame]:
    order_text = text_value(field(parse_json_strict(F.col("payload")), "$.order_id"))
    return [
        bronze.agg(
            F.count("*").alias("bronze_rows"),
            F.count_if(is_blank(order_text)).alias("bronze_missing_order_id"),
            F.count_if(is_blank(F.col("payload_hash"))).alias("bronze_missing_hash"),
        ),
        surplus(bronze, "mongo_id").withColumnRenamed("surplus", "bronze_mongo_surplus"),
    ]


def required_failure() -> F.Column:
    """A clean row with a NULL sale time or a blank order id or required field."""
    cond = F.col("sold_at").isNull()
    for name in REQUIRED_TEXT:
        cond = cond | is_blank(F.col(name))
    return cond


def range_failure() -> F.Column:
    """A clean row with an out-of-range quantity, amount, stock or rating."""
    return F.coalesce(
        (F.col("quantity") <= 0)
        | (F.col("price") < 0)
        | (F.col("discount") < 0)
        | (F.col("tax") < 0)
        | F.coalesce(F.col("quantity_in_stock") < 0, F.lit(False))
        | (F.col("discount") > F.col("price") * F.col("quantity"))
        | F.coalesce((F.col("retailer_rating") < 0) | (F.col("retailer_rating") > 5), F.lit(False)),
        F.lit(False),
    )


def silver_measures(clean: DataFrame, rejected: DataFrame) -> list[DataFrame]:
    return [
        clean.agg(
            F.count("*").alias("clean_rows"),
            F.count_if(required_failure()).alias("clean_required_failed"),
            F.count_if(range_failure()).alias("clean_range_failed"),
            gross().alias("silver_gross"),
            net().alias("silver_net"),
        ),
        surplus(clean, "order_id").withColumnRenamed("surplus", "clean_order_surplus"),
        rejected.agg(F.count("*").alias("rejected_rows")),
    ]


def unloaded_rows(clean: DataFrame, facts: DataFrame) -> DataFrame:
    """Clean rows that no fact carries by ``(silver_id, batch_id)`` lineage."""
    carried = facts.where(F.col("silver_id").isNotNull()).select("silver_id", "batch_id")
    return clean.join(carried, ["silver_id", "batch_id"], "left_anti")


# Largest set of absent keys of one dimension that is broadcast to the facts
# (one key per row, a few MB as a hash relation); larger sets are joined by key.
ABSENT_KEYS_BROADCAST_LIMIT = 1_000_000


def missing_references(facts: DataFrame, dims: dict[str, DataFrame], include_dates: bool = True) -> DataFrame:
    """Facts with a flag per dimension telling whether its key has no member.

    One scan reduces the facts to the distinct keys of all dimensions (combined
    map-side), of which only those that name no member are kept. These absent keys
    are normally few or none: a set counted within ``ABSENT_KEYS_BROADCAST_LIMIT``
    is broadcast to the facts, a larger one is joined by key. The facts are not
    shuffled otherwise. A NULL key has no member. A fact is listed once however
    many of its keys miss.
    """
    lookups = [(spec.name, spec.key, dims[spec.table]) for spec in DIMENSIONS]
    if include_dates:
        lookups.append(("date", "date_key", dims["dim_date"]))

    def named(name: str, key: str) -> list[F.Column]:
        return [F.lit(name).alias("dimension"), F.col(key).cast("long").alias("member")]

    used = facts.select(F.inline(F.array(*[F.struct(*named(name, key)) for name, key, _ in lookups]))).where(
        F.col("member").isNotNull()).distinct()
    members = reduce(DataFrame.unionByName, [dim.select(*named(name, key)) for name, key, dim in lookups])
    shared_dir(facts.sparkSession)
    absent = used.join(members, ["dimension", "member"], "left_anti").checkpoint()
    sizes = {row["dimension"]: row["count"] for row in absent.groupBy("dimension").count().collect()}
    out = facts
    for name, key, _ in lookups:
        missing = F.col(key).isNull()
        if name in sizes:
            marker = absent.where(F.col("dimension") == name).select(F.col("member").alias(f"_absent_{name}"))
            if sizes[name] <= ABSENT_KEYS_BROADCAST_LIMIT:
                marker = F.broadcast(marker)
            out = out.join(marker, F.col(key) == F.col(f"_absent_{name}"), "left")
            missing = missing | F.col(f"_absent_{name}").isNotNull()
        out = out.withColumn(f"missing_{name}", missing).drop(f"_absent_{name}")
    return out


def gold_measures(facts_of_batch: DataFrame, clean: DataFrame, dims: dict[str, DataFrame]) -> list[DataFrame]:
    flagged = missing_references(facts_of_batch.select("order_id", *[s.key for s in DIMENSIONS], "date_key"), dims)
    any_missing = F.lit(False)
    for name in [s.name for s in DIMENSIONS] + ["date"]:
        any_missing = any_missing | F.col(f"missing_{name}")
    return [
        facts_of_batch.agg(
            F.count("*").alias("fact_rows"),
            F.count_if(F.col("silver_id").isNull()).alias("fact_null_lineage"),
            gross().alias("gold_gross"),
            net().alias("gold_net"),
        ),
        unloaded_rows(clean, facts_of_batch).agg(F.count("*").alias("unloaded")),
        flagged.agg(F.count_if(any_missing).alias("orphans")),
    ]


def batch_metrics(bronze: DataFrame, clean: DataFrame, rejected: DataFrame, facts_of_batch: DataFrame,
                  dims: dict[str, DataFrame]) -> dict:
    """Every metric the checks need, computed in one job."""
    values = collect_measures(
        bronze_measures(bronze) + silver_measures(clean, rejected) + gold_measures(facts_of_batch, clean, dims))
    _as_int(values, "bronze_rows", "bronze_missing_order_id", "bronze_missing_hash", "bronze_mongo_surplus",
            "clean_rows", "clean_required_failed", "clean_range_failed", "clean_order_surplus", "rejected_rows",
            "fact_rows", "fact_null_lineage", "unloaded", "orphans")
    for name in ("silver_gross", "silver_net", "gold_gross", "gold_net"):
        values[name] = _amount(values[name])
    return values


@dataclass
class RunCounters:
    """Counters of the run record that the checks compare against."""

    extracted_count: int
    silver_accepted_count: int
    gold_loaded_count: int


def _details(values: dict) -> str:
    def encode(v):
        return str(v) if isinstance(v, Decimal) else v
    return json.dumps({k: encode(v) for k, v in values.items()}, sort_keys=True, separators=(", ", ": "))


def check_rows(batch_id: str, counters: RunCounters, m: dict) -> list[dict]:
    """The fifteen check results of a batch as plain rows, from ``batch_metrics``."""
    results = {
        "bronze_count_matches_batch_audit": (
            counters.extracted_count, abs(m["bronze_rows"] - counters.extracted_count),
            {"batch_extracted_count": counters.extracted_count, "bronze_rows": m["bronze_rows"]}),
        "mongo_id_unique_within_batch": (m["bronze_rows"], m["bronze_mongo_surplus"], {}),
        "source_order_id_present": (m["bronze_rows"], m["bronze_missing_order_id"], {}),
        "payload_hash_present": (m["bronze_rows"], m["bronze_missing_hash"], {}),
        "bronze_rows_accounted_in_silver": (
            m["bronze_rows"], abs(m["bronze_rows"] - m["clean_rows"] - m["rejected_rows"]),
            {"bronze_rows": m["bronze_rows"], "silver_clean_rows": m["clean_rows"],
             "silver_rejected_rows": m["rejected_rows"]}),
        "order_id_unique_within_batch": (m["clean_rows"], m["clean_order_surplus"], {}),
        "required_fields_not_null": (m["clean_rows"], m["clean_required_failed"], {}),
        "numeric_ranges_valid": (m["clean_rows"], m["clean_range_failed"], {}),
        "rejected_rows_review": (
            m["bronze_rows"], m["rejected_rows"], {"silver_rejected_rows": m["rejected_rows"]}),
        "gold_count_matches_batch_audit": (
            counters.gold_loaded_count, abs(m["fact_rows"] - counters.gold_loaded_count),
            {"batch_gold_loaded_count": counters.gold_loaded_count, "gold_fact_rows": m["fact_rows"]}),
        "fact_rows_have_silver_lineage": (m["fact_rows"], m["fact_null_lineage"], {}),
        "every_silver_row_loaded_to_fact": (counters.silver_accepted_count, m["unloaded"], {}),
        "fact_dimension_references_valid": (m["fact_rows"], m["orphans"], {}),
        "silver_gold_gross_amount_match": (
            1, 0 if m["silver_gross"] == m["gold_gross"] else 1,
            {"silver_gross_amount": m["silver_gross"], "gold_gross_amount": m["gold_gross"]}),
        "silver_gold_net_amount_match": (
            1, 0 if m["silver_net"] == m["gold_net"] else 1,
            {"silver_net_amount": m["silver_net"], "gold_net_amount": m["gold_net"]}),
    }
    rows = []
    for name, layer in CHECKS.items():
        checked, failed, details = results[name]
        rows.append({
            "batch_id": batch_id, "layer": layer, "check_name": name,
            "status": "passed" if failed == 0 else "failed",
            "severity": "warning" if name in WARNING_CHECKS else "error",
            "checked_count": int(checked), "failed_count": int(failed),
            "details": _details(details),
        })
    return rows


def check_view(results: DataFrame, check_name: str) -> DataFrame:
    """One check's result row with its details expanded into typed columns."""
    cols = [F.col("status"), F.col("checked_count"), F.col("failed_count")]
    if check_name in WARNING_CHECKS:
        cols.insert(0, F.col("severity"))
    for name, dtype in DETAIL_COLUMNS.get(check_name, ()):
        cols.append(F.get_json_object("details", f"$.{name}").cast(dtype).alias(name))
    return results.where(F.col("check_name") == check_name).select(*cols)


def quality_gate(results: DataFrame) -> DataFrame:
    """Per batch: passes unless an error-severity check failed; warnings don't count."""
    failed = F.col("status") == "failed"
    return results.groupBy("batch_id").agg(
        F.count_if(failed & (F.col("severity") == "error")).alias("failed_error_checks"),
        F.count_if(failed & (F.col("severity") == "warning")).alias("failed_warning_checks"),
    ).select(
        "batch_id",
        (F.col("failed_error_checks") == 0).alias("passed"),
        "failed_error_checks",
        "failed_warning_checks",
    )
