"""Column expressions over JSON text and parsed variant values.

Landing documents arrive as JSON text whose shape is not guaranteed. These
helpers parse the text once into a ``VARIANT`` and read typed values from it
while keeping three cases apart that a fixed-struct ``from_json`` would merge:
an absent key (SQL NULL), an explicit JSON ``null`` and a value of the wrong
JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# JSON allows only these four characters as insignificant white space.
_JSON_SPACE = "[ \\t\\n\\r]"

# Variants round integers of more than 38 digits. Those are parsed as text behind this
# character, which Unicode leaves to private use.
_MARK = "\uf8e5"
_WIDE_INTEGER = "-?[0-9]{39,}(?![0-9.eE])"
_TO_NEXT_WIDE = (r'(?s)\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+"|(?!' + _WIDE_INTEGER + r")-?[0-9][0-9.eE+-]*+)*+)("
                 + _WIDE_INTEGER + ")")


def keep_last_of_repeated_keys(spark: SparkSession) -> None:
    """Let the session parse objects that repeat a key, with the key's last value.

    Spark refuses such objects by default, although they are JSON.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def strip_json_space(text: Column) -> Column:
    """Remove JSON white space at both ends of the text."""
    return F.regexp_replace(text, f"^{_JSON_SPACE}+|{_JSON_SPACE}+$", "")


def is_single_json(text: Column) -> Column:
    """True for text that holds nothing after its first JSON value.

    The text is looked through inside an array, which must then have one element, and
    inside an object. Text that closes one of the two early leaves the other open.
    Whether the value itself is correct is left to the parser.
    """
    listed = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    named = F.json_object_keys(F.concat(F.lit('{"":'), text, F.lit("}")))
    return (listed == 1) & named.isNotNull()


def parse_json_strict(text: Column) -> Column:
    """Parse text holding exactly one JSON value into a variant, else NULL.

    ``try_parse_json`` reads the first value and ignores what follows it, so
    ``{"a":1} x`` would parse.
    """
    return F.when(is_single_json(text), F.try_parse_json(text))


_KIND_BY_HEAD = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def json_type(value: Column) -> Column:
    """JSON type name of a variant: object, array, string, number, boolean or null.

    SQL NULL (an absent key or unparseable text) gives SQL NULL.
    """
    head = F.substring_index(F.schema_of_variant(value), "<", 1)
    kinds = F.create_map(*[F.lit(x) for pair in _KIND_BY_HEAD.items() for x in pair])
    return F.when(value.isNotNull(), F.coalesce(F.try_element_at(kinds, head), F.lit("number")))


def field(value: Column, path: str) -> Column:
    """Variant at a JSON path such as ``$.customer.customer_id``; NULL if absent."""
    return F.try_variant_get(value, path, "variant")


def text_value(value: Column) -> Column:
    """A JSON value as text: strings as themselves, other values as JSON text.

    Absent keys and JSON null give SQL NULL.
    """
    return F.try_variant_get(value, "$", "string")


# JSON text of the falsy values.
_FALSY_JSON = r'^(null|""|false|\[\]|\{\}|-?0(\.0*)?([eE][-+]?[0-9]+)?)$'


def is_falsy(value: Column) -> Column:
    """Truthiness of a JSON value as a dynamic language sees it.

    Absent, null, ``""``, any zero number, ``false``, ``[]`` and ``{}`` are
    falsy. The string ``"0"`` and a string of spaces are truthy.
    """
    return F.coalesce(F.to_json(value).rlike(_FALSY_JSON), F.lit(True))


def is_falsy_text(text: Column, value: Column) -> Column:
    """``is_falsy`` of a JSON value whose ``text_value`` is known.

    The value itself is looked at only if its text starts as that of a falsy one may.
    """
    may_be = F.substring(text, 1, 1).isin("-", "0", "f", "[", "{")
    return F.when(text.isNull() | (text == ""), True).when(may_be, is_falsy(value)).otherwise(False)


def mark_wide_integers(text: Column) -> Column:
    """JSON text whose integers of more than 38 digits are strings, so that a variant can hold them."""
    return F.when(text.rlike("[0-9]{39}"), F.regexp_replace(text, _TO_NEXT_WIDE, f'$1"{_MARK}$2"')).otherwise(text)


def unmark_wide_integers(text: Column) -> Column:
    """Undo ``mark_wide_integers`` in JSON text."""
    return F.regexp_replace(text, f'"{_MARK}(-?[0-9]+)"', "$1")


def canonical_json(text: Column, marked: Column | None = None) -> Column:
    """Canonical JSON text: keys sorted at every level, no insignificant space.

    Integers keep all their digits. Text that is not exactly one JSON value is
    returned unchanged. ``marked`` is the text after ``mark_wide_integers``; give it as a
    column of its own where many rows are rewritten, since it is used more than once.
    """
    marked = mark_wide_integers(text) if marked is None else marked
    return F.coalesce(unmark_wide_integers(F.to_json(parse_json_strict(marked))), text)


def wide_integer_text(text: Column, path: str, value: Column) -> Column:
    """All digits of an integer that its variant ``value`` had to round; NULL for any other value."""
    rounded = F.try_variant_get(value, "$", "string").rlike("^-?[0-9.]+E[0-9]{2,}$")
    digits = F.when(rounded, F.get_json_object(text, path))
    return F.when(digits.rlike("^-?[0-9]{39,}$"), digits)


def payload_hash(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(text, 256)
