"""The direct load: landing documents straight into the star schema.

Unlike the layered path, the direct load repairs what it can instead of
rejecting: absent amounts become 0, an absent or non-positive quantity
becomes 1 and the customer name is stripped and title-cased. Signs are not
checked by the repair; a negative amount fails the load like any value the
fact table cannot hold. Each document loads whole or not at all, and failed
documents become error records. Dates come from the calendar date written in
``sold_at``, ignoring its offset; facts are keyed by the raw order id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.functions import conversions as conv
from strata.functions.json_values import field, json_type, parse_json_strict
from strata.functions.timestamps import canonical_sale_text, date_key, written_date
from strata.operators.silver import NESTED, OPTIONAL_TEXT, REQUIRED, order_columns, read_order


def _first(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for cond, msg in checks:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(msg)) if expr is None else expr.when(c, F.lit(msg))
    return expr


def repair_orders(docs: DataFrame) -> DataFrame:
    """Every document with repaired values, ``repair_error`` and ``load_error``.

    ``repair_error`` is set when the lenient cleaning itself fails;
    ``load_error`` when the document cannot load (it includes repair errors).
    """
    parsed = docs.select("doc_seq", "payload", parse_json_strict(F.col("payload")).alias("v"))
    v = F.col("v")
    raw = parsed.select("*", read_order(v).alias("doc")).select(
        "doc_seq", "payload", F.col("doc").isNotNull().alias("is_object"), *order_columns("doc"),
        field(v, "$.customer").isNotNull().alias("customer_given"),
        field(v, "$.customer.customer_name").alias("r_customer_name_raw"),
    )
    kinds = ["order_id", "sold_at", "quantity", "price", "discount", "tax", "customer_name_raw", "stock", "rating"]
    raw = raw.select("*", *[json_type(F.col(f"r_{n}")).alias(f"t_{n}") for n in kinds])

    def r(n: str) -> Column:
        return F.col(f"r_{n}")

    def t(n: str) -> Column:
        return F.col(f"t_{n}")

    sold_text = F.when(t("sold_at") == "string", F.try_variant_get(r("sold_at"), "$", "string"))
    money = {n: F.when(r(n).isNull(), F.lit(0).cast(conv.WIDE_DECIMAL))
             .otherwise(conv.to_wide_decimal(r(n), t(n))) for n in ("price", "discount", "tax")}
    qty = F.when(r("quantity").isNull(), F.lit(0)).otherwise(conv.to_integer(r("quantity"), t("quantity")))
    present = (lambda n: r(n).isNotNull() & (t(n) != "null"))
    name_text = F.when(t("customer_name_raw") == "string", F.try_variant_get(r("customer_name_raw"), "$", "string"))
    cols = [
        "doc_seq", "payload", "is_object",
        F.when(t("order_id") == "string", F.try_variant_get(r("order_id"), "$", "string")).alias("order_id"),
        canonical_sale_text(sold_text).alias("sold_canonical"),
        qty.alias("quantity_raw"),
        *[conv.to_cents(money[n]).alias(n) for n in money],
        F.when(F.col("has_customer") & name_text.isNotNull(),
               conv.title_case(conv.strip_unicode(name_text))).alias("customer_name"),
        F.when(present("stock"), conv.to_integer(r("stock"), t("stock"))).alias("quantity_in_stock"),
        F.when(present("rating"), conv.to_cents(conv.to_wide_decimal(r("rating"), t("rating")), conv.RATING))
        .alias("retailer_rating"),
        *[n for n, _ in REQUIRED if n != "customer_name"],
        *[n for n, _ in OPTIONAL_TEXT],
        "r_stock", "r_rating", "customer_given", *[f"has_{n}" for n in NESTED],
    ]
    typed = raw.select(*cols)
    typed = typed.select("*", F.col("sold_canonical").try_cast("timestamp").alias("sold_at"),
                         written_date(F.col("sold_canonical")).alias("written_date"))
    repair_error = _first([
        (~F.col("is_object"), "payload is not a JSON object"),
        (F.col("sold_at").isNull(), "sold_at is absent or not an ISO-8601 date or date-time"),
        (F.col("price").isNull(), "price does not convert to an amount"),
        (F.col("discount").isNull(), "discount does not convert to an amount"),
        (F.col("tax").isNull(), "tax does not convert to an amount"),
        (F.col("quantity_raw").isNull(), "quantity does not convert to an integer"),
        (F.col("customer_given") & F.col("customer_name").isNull(),
         "customer is not an object with a text customer_name"),
    ])
    load_checks = [
        (F.col("order_id").isNull(), "order_id is not a text value"),
        *[(~F.col(f"has_{n}"), f"{n} is absent or not an object") for n in NESTED],
        *[(F.col(n).isNull(), f"{n} is absent or null") for n, _ in REQUIRED],
        ((F.col("price") < 0) | (F.col("discount") < 0) | (F.col("tax") < 0),
         "price, discount and tax must not be negative"),
        (F.col("r_stock").isNotNull() & ~F.is_variant_null(F.col("r_stock")) & F.col("quantity_in_stock").isNull(),
         "quantity_in_stock does not fit an integer"),
        (F.col("r_rating").isNotNull() & ~F.is_variant_null(F.col("r_rating")) & F.col("retailer_rating").isNull(),
         "rating does not fit decimal(3,2)"),
    ]
    load_error = F.coalesce(F.col("repair_error"), _first(load_checks))
    repaired = typed.select(
        "*",
        repair_error.alias("repair_error"),
        F.when(F.col("quantity_raw") > 0, F.col("quantity_raw")).otherwise(F.lit(1)).alias("quantity"),
    ).select("*", load_error.alias("load_error"))
    # callers keep the result, so it carries no parsed values
    return repaired.drop("r_stock", "r_rating", "customer_given", *[f"has_{n}" for n in NESTED])


def order_repair(repaired: DataFrame) -> DataFrame:
    """Per document: whether the lenient cleaning failed, and the repaired values."""
    ok = F.col("repair_error").isNull()
    return repaired.select(
        "doc_seq",
        (~ok).alias("failed"),
        *[F.when(ok, F.col(c)).alias(c) for c in
          ("sold_at", "quantity", "price", "discount", "tax", "customer_name")],
    )


def loadable_rows(repaired: DataFrame) -> DataFrame:
    """Documents that load, shaped like Silver rows so the Gold merges apply.

    ``first_doc_seq`` carries the document position (the load order) and
    ``date_key`` the calendar date written in ``sold_at``.
    """
    ok = repaired.where(F.col("load_error").isNull())
    return ok.select(
        F.col("doc_seq").alias("first_doc_seq"),
        *[c for c in schemas.ORDER_FIELDS.fieldNames() if c not in ("order_id",)],
        "order_id",
        date_key(F.col("written_date")).alias("date_key"),
    )


def error_records(repaired: DataFrame, job_id: int, source_system: str, when: dt.datetime) -> DataFrame:
    """One error record per document that could not load, with its payload text."""
    failed = repaired.where(F.col("load_error").isNotNull())
    return failed.select(
        F.col("doc_seq").alias("error_id"),
        F.lit(job_id).cast("long").alias("job_id"),
        "doc_seq",
        F.lit(source_system).alias("source_system"),
        F.col("payload").alias("record_data"),
        F.col("load_error").alias("error_message"),
        F.lit(when).cast("timestamp").alias("error_time"),
    )
