"""Typed conversions of JSON values, as built-in column expressions.

Every conversion uses ``try_*`` forms so that one bad value turns into NULL
(and then into a reject reason) instead of failing a task under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Wide exact type used before rounding, so that signs are tested on the
# unrounded amount and overflow is caught by the final cast.
WIDE_DECIMAL = DecimalType(38, 18)
MONEY = DecimalType(12, 2)
RATING = DecimalType(3, 2)

# Integer text as a dynamic language's int() reads it, minus digit separators.
INTEGER_TEXT = r"^\s*[+-]?\d+\s*$"
# Decimal text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# White space removed around identifiers: the Unicode White_Space characters
# plus the four information separators U+001C..U+001F, which a dynamic
# language's str.strip() also removes.
UNICODE_SPACE = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)


def strip_unicode(text: Column) -> Column:
    """Strip Unicode white space at both ends (``trim`` removes spaces only)."""
    return F.regexp_replace(text, f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$", "")


def is_blank(text: Column) -> Column:
    """True for NULL, empty text or text of ASCII spaces only."""
    return F.nullif(F.trim(text), F.lit("")).isNull()


def to_wide_decimal(value: Column, kind: Column) -> Column:
    """Exact decimal of a JSON number or decimal text; NULL for anything else.

    Booleans, null, objects, arrays, ``"NaN"`` and non-numeric text give NULL.
    Numbers go through their text so that ``true`` never becomes 1.
    """
    as_text = F.try_variant_get(value, "$", "string")
    return (
        F.when(kind == "number", as_text.try_cast(WIDE_DECIMAL))
        .when(
            (kind == "string") & as_text.rlike(DECIMAL_TEXT),
            F.trim(as_text).try_cast(WIDE_DECIMAL),
        )
    )


def to_cents(amount: Column, target: DecimalType = MONEY) -> Column:
    """Round half away from zero to the target scale; NULL when it overflows."""
    return F.round(amount, target.scale).try_cast(target)


def to_integer(value: Column, kind: Column) -> Column:
    """Integer of a JSON value: numbers truncate toward zero, booleans give 1 or 0.

    Integer text such as ``"2"`` converts; ``"2.9"``, null, objects, arrays
    and values beyond the int range give NULL.
    """
    as_text = F.try_variant_get(value, "$", "string")
    return (
        F.when(kind == "boolean", F.try_variant_get(value, "$", "boolean").cast("int"))
        .when(kind == "number", as_text.try_cast(WIDE_DECIMAL).try_cast("int"))
        .when(
            (kind == "string") & as_text.rlike(INTEGER_TEXT),
            F.trim(as_text).try_cast("int"),
        )
    )


def title_case(text: Column) -> Column:
    """Capitalise each run of letters and lower-case its rest: o'neil -> O'Neil.

    ``initcap`` only capitalises after spaces, giving O'neil.
    """
    runs = F.regexp_extract_all(text, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    return F.array_join(
        F.transform(
            runs,
            lambda run: F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substring(run, 2, 1 << 30))),
        ),
        "",
    )
