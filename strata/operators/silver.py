"""Silver: validate Bronze payloads and flatten them into typed order rows.

Each Bronze row is classified once. The rules apply in a fixed order and the
first failure wins:

==================  =========================================================
rule                fails when
==================  =========================================================
not_object          the payload is not a JSON object (or not JSON at all)
missing_order_id    ``order_id`` is absent, null or blank after stripping
invalid_fields      ``sold_at``, ``quantity``, ``price``, ``discount`` or
                    ``tax`` does not convert (absent discount or tax is 0)
bad_quantity        the truncated quantity is not above 0
bad_price           the unrounded price is below 0
bad_amounts         the discount or the tax is below 0
invalid_nested      customer, product, retailer, address or payment is not
                    an object
missing_required    one of the eleven required sub-object fields is falsy
invalid_optional    stock or rating is present but does not convert
==================  =========================================================

All of it is built-in column expressions over one parsed variant per row, so
the whole classification runs inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata import schemas
from strata.functions import conversions as conv
from strata.functions.json_values import field, is_falsy, is_falsy_text, json_type, parse_json_strict, text_value, wide_integer_text
from strata.functions.timestamps import parse_sale_time

NESTED = ("customer", "product", "retailer", "address", "payment")

# Required sub-object fields, in the order a reject reason lists them.
REQUIRED = (
    ("customer_id", "customer"),
    ("customer_name", "customer"),
    ("product_id", "product"),
    ("product_name", "product"),
    ("retailer_id", "retailer"),
    ("retailer_name", "retailer"),
    ("street", "address"),
    ("commune_ward", "address"),
    ("province_city", "address"),
    ("payment_type", "payment"),
    ("method_provider", "payment"),
)

# Optional text fields: Silver column -> JSON path.
OPTIONAL_TEXT = (
    ("customer_phone_number", "$.customer.phone_number"),
    ("customer_email", "$.customer.email"),
    ("customer_membership", "$.customer.membership"),
    ("product_category", "$.product.product_category"),
    ("product_brand", "$.product.product_brand"),
    ("retailer_phone_number", "$.retailer.phone_number"),
    ("retailer_email", "$.retailer.email"),
)

RULES = (
    "not_object", "missing_order_id", "invalid_fields", "bad_quantity", "bad_price",
    "bad_amounts", "invalid_nested", "missing_required", "invalid_optional",
)

_LINEAGE = ("bronze_id", "batch_id", "mongo_id", "first_doc_seq", "payload_hash")

# Fields whose JSON type decides how they convert; the others are read as text.
_TYPED = ("sold_at", "quantity", "price", "discount", "tax", "stock", "rating")

# Fields of the order itself.
ORDER_VALUES = ("order_id", "sold_at", "quantity", "price", "discount", "tax")


def _first_failure(checks: list[tuple[Column, Column]]) -> Column:
    """Value of the first (condition, value) pair whose condition holds."""
    expr = None
    for cond, value in checks:
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def _quoted(name: str) -> Column:
    return F.lit(f"'{name}'")


def _leaves() -> dict[str, tuple[str, str]]:
    """Where each sub-object field lies: column -> (sub-object, key)."""
    paths = {name: (parent, name) for name, parent in REQUIRED}
    paths |= {name: tuple(path.split(".")[1:]) for name, path in OPTIONAL_TEXT}
    return paths | {"stock": ("product", "quantity_in_stock"), "rating": ("retailer", "rating")}


LEAVES = _leaves()


def read_order(document: Column) -> Column:
    """All order fields of a parsed document in one pass, as a struct.

    Texts are read as text, see ``text_value``, and values that convert as JSON values.
    NULL unless the document is an object; a sub-object is NULL unless it is one.
    """
    parts = [f"{name}:variant" for name in ORDER_VALUES]
    for parent in NESTED:
        fields = [f"{key}:{'variant' if name in _TYPED else 'string'}" for name, (of, key) in LEAVES.items() if of == parent]
        parts.append(f"{parent}:struct<{','.join(fields)}>")
    return F.try_variant_get(document, "$", f"struct<{','.join(parts)}>")


def order_columns(doc: str) -> list[Column]:
    """The fields of a ``read_order`` struct: texts by name, JSON values as ``r_*``, and ``has_*`` for sub-objects."""
    return [
        *[F.col(f"{doc}.{name}").alias(f"r_{name}") for name in ORDER_VALUES],
        *[F.col(f"{doc}.{parent}.{key}").alias(f"r_{name}" if name in _TYPED else name)
          for name, (parent, key) in LEAVES.items()],
        *[F.col(f"{doc}.{name}").isNotNull().alias(f"has_{name}") for name in NESTED],
    ]


def _extract(bronze: DataFrame) -> DataFrame:
    """Parse each payload once and pull out the raw fields and their JSON types."""
    parsed = bronze.select(*_LINEAGE, "payload", parse_json_strict(F.col("payload")).alias("v"))
    read = parsed.select("*", read_order(F.col("v")).alias("doc"))
    stage = read.select(
        *_LINEAGE, "v",
        F.col("doc").isNotNull().alias("is_object"),
        wide_integer_text(F.col("payload"), "$.order_id", F.col("doc.order_id")).alias("wide_order_id"),
        *order_columns("doc"),
    )
    return stage.select("*", *[json_type(F.col(f"r_{name}")).alias(f"t_{name}") for name in _TYPED])


def _r(name: str) -> Column:
    return F.col(f"r_{name}")


def _t(name: str) -> Column:
    return F.col(f"t_{name}")


def _convert(extracted: DataFrame) -> DataFrame:
    """Typed values of the order fields; NULL where a value does not convert."""
    order_text = F.coalesce("wide_order_id", text_value(_r("order_id")))
    sold_text = F.when(_t("sold_at") == "string", F.try_variant_get(_r("sold_at"), "$", "string"))
    amounts = {
        name: F.when(_r(name).isNull(), F.lit(0).cast(conv.WIDE_DECIMAL))
        .otherwise(conv.to_wide_decimal(_r(name), _t(name)))
        if name in ("discount", "tax")
        else conv.to_wide_decimal(_r(name), _t(name))
        for name in ("price", "discount", "tax")
    }
    present = (lambda name: _r(name).isNotNull() & (_t(name) != "null"))
    rating_wide = conv.to_wide_decimal(_r("rating"), _t("rating"))
    cols = [
        "*",
        order_text.alias("order_text"),
        conv.strip_unicode(order_text).alias("order_id"),
        parse_sale_time(sold_text).alias("sold_at"),
        conv.to_integer(_r("quantity"), _t("quantity")).alias("quantity"),
        amounts["price"].alias("price_wide"),
        amounts["discount"].alias("discount_wide"),
        amounts["tax"].alias("tax_wide"),
        F.when(present("stock"), conv.to_integer(_r("stock"), _t("stock"))).alias("quantity_in_stock"),
        F.when(present("rating"), conv.to_cents(rating_wide, conv.RATING)).alias("retailer_rating"),
    ]
    converted = extracted.select(*cols)
    return converted.select(
        "*",
        conv.to_cents(F.col("price_wide")).alias("price"),
        conv.to_cents(F.col("discount_wide")).alias("discount"),
        conv.to_cents(F.col("tax_wide")).alias("tax"),
    )


def _classify_rules(converted: DataFrame) -> DataFrame:
    """Attach the first broken rule and its reason (NULL for accepted rows)."""
    invalid_field = _first_failure([
        (F.col("sold_at").isNull(), _quoted("sold_at")),
        (F.col("quantity").isNull(), _quoted("quantity")),
        (F.col("price").isNull(), _quoted("price")),
        (F.col("discount").isNull(), _quoted("discount")),
        (F.col("tax").isNull(), _quoted("tax")),
    ])
    bad_nested = _first_failure(
        [(~F.col(f"has_{name}"), F.lit(name)) for name in NESTED]
    )
    missing = F.concat_ws(", ", *[
        F.when(is_falsy_text(F.col(name), field(F.col("v"), f"$.{parent}.{name}")), F.lit(name)) for name, parent in REQUIRED
    ])
    present = (lambda name: _r(name).isNotNull() & (_t(name) != "null"))
    bad_optional = _first_failure([
        (present("stock") & F.col("quantity_in_stock").isNull(), _quoted("quantity_in_stock")),
        (present("rating") & F.col("retailer_rating").isNull(), _quoted("rating")),
    ])
    order_missing = F.col("order_text").isNull() | (F.col("order_id") == "")
    # what a rule and its reason share is told first, so that it is worked out once
    told = converted.select("*", invalid_field.alias("invalid_field"), bad_nested.alias("bad_nested"),
                            missing.alias("missing"), bad_optional.alias("bad_optional"))
    checks = [
        ("not_object", ~F.col("is_object"), F.lit("payload must be a JSON object")),
        ("missing_order_id", order_missing, F.lit("missing order_id")),
        ("invalid_fields", F.col("invalid_field").isNotNull(),
         F.concat(F.lit("invalid order fields: "), F.col("invalid_field"))),
        ("bad_quantity", F.col("quantity") <= 0, F.lit("quantity must be greater than 0")),
        ("bad_price", F.col("price_wide") < 0, F.lit("price must be greater than or equal to 0")),
        ("bad_amounts", (F.col("discount_wide") < 0) | (F.col("tax_wide") < 0),
         F.lit("discount and tax must be greater than or equal to 0")),
        ("invalid_nested", F.col("bad_nested").isNotNull(),
         F.concat(F.lit("missing or invalid "), F.col("bad_nested"))),
        ("missing_required", F.col("missing") != "",
         F.concat(F.lit("missing required field(s): "), F.col("missing"))),
        ("invalid_optional", F.col("bad_optional").isNotNull(),
         F.concat(F.lit("invalid optional field: "), F.col("bad_optional"))),
    ]
    ruled = told.select("*", _first_failure([(cond, F.lit(name)) for name, cond, _ in checks]).alias("reject_rule"))
    reason = _first_failure([(F.col("reject_rule") == name, msg) for name, _, msg in checks])
    raw_order_id = F.when(F.col("reject_rule").isNotNull() & ~is_falsy(_r("order_id")), F.col("order_text"))
    return ruled.select("*", reason.alias("reject_reason"), raw_order_id.alias("raw_order_id"))


def classify_orders(bronze: DataFrame) -> DataFrame:
    """Bronze rows with typed order fields, ``reject_rule`` and ``reject_reason``.

    Rows with a NULL ``reject_rule`` are accepted. The result is the common
    input of ``clean_rows`` and ``rejected_rows``; materialise it (persist or
    write) before filtering on the rule, or the optimiser inlines every
    validation expression into the filter.
    """
    classified = _classify_rules(_convert(_extract(bronze)))
    keep = list(_LINEAGE) + schemas.ORDER_FIELDS.fieldNames() + ["raw_order_id", "reject_rule", "reject_reason"]
    return classified.select(*keep)


def clean_rows(classified: DataFrame, cleaned_at: dt.datetime | None = None) -> DataFrame:
    """Accepted rows as Silver order rows; ``silver_id`` equals ``bronze_id``."""
    accepted = classified.where(F.col("reject_rule").isNull())
    return schemas.conform(
        accepted.select(
            "*",
            F.col("bronze_id").alias("silver_id"),
            F.lit(cleaned_at).cast("timestamp").alias("cleaned_at"),
        ),
        schemas.SILVER_CLEAN,
    )


def rejected_rows(classified: DataFrame, rejected_at: dt.datetime | None = None) -> DataFrame:
    """Rejected rows with their rule, reason and the raw (unstripped) order id."""
    rejected = classified.where(F.col("reject_rule").isNotNull()).drop("order_id")
    return schemas.conform(
        rejected.select(
            "*",
            F.col("bronze_id").alias("rejected_id"),
            F.when(F.col("reject_rule") != "not_object", F.col("raw_order_id")).alias("order_id"),
            F.lit(rejected_at).cast("timestamp").alias("rejected_at"),
        ),
        schemas.SILVER_REJECTED,
    )
