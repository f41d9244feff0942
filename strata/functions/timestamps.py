"""Sale-time parsing and calendar keys, independent of the session time zone.

Accepted text: an ISO-8601 date (``2026-03-20``), a date-time with ``T`` or a
space as separator, minutes or seconds, an optional fraction and an optional
``Z`` or ``+hh:mm`` offset, or a compact ``yyyyMMdd`` date. Text without an
offset is read as UTC and a date alone as midnight UTC. Year-only text, times
without a date and impossible dates such as ``2026-02-30`` are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


# Rewrites toward ``yyyy-MM-ddTHH:mm:ss[.f](Z|+hh:mm)``, applied in order. Each
# leaves text it does not match unchanged, so the chain stays one linear
# expression with no repeated sub-expressions.
_REWRITES = (
    (r"^(\d{4})(\d{2})(\d{2})\z", "$1-$2-$3"),                      # yyyyMMdd
    (r"^(\d{4}-\d{2}-\d{2})\z", "$1T00:00:00"),                     # date only
    (r"^(\d{4}-\d{2}-\d{2}) (\d{2}:)", "$1T$2"),                  # space separator
    (r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(Z|[+-]\d{2}:\d{2})?\z", "$1:00$2"),  # no seconds
    (r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)\z", "$1Z"),     # no offset: UTC
)
# Anything not in canonical form by now is emptied, so the cast yields NULL.
_CANONICAL_ONLY = (
    r"(?s)^(?!\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?(?:Z|[+-]\d{2}:\d{2})\z).*\z"
)


def canonical_sale_text(text: Column) -> Column:
    """Rewrite accepted text as ``yyyy-MM-ddTHH:mm:ss[.f]<zone>``, else ``''``."""
    out = text
    for pattern, replacement in _REWRITES:
        out = F.regexp_replace(out, pattern, replacement)
    return F.regexp_replace(out, _CANONICAL_ONLY, "")


def parse_sale_time(text: Column) -> Column:
    """Instant of an accepted sale-time text; NULL when the text is not accepted."""
    return canonical_sale_text(text).try_cast("timestamp")


def written_date(canonical: Column) -> Column:
    """Calendar date written in a canonical sale-time text, ignoring its offset.

    ``canonical`` is ``canonical_sale_text(text)``; the date is NULL when the
    text does not name a valid instant.
    """
    return F.when(canonical.try_cast("timestamp").isNotNull(), F.substring(canonical, 1, 10).try_cast("date"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def date_key(day: Column) -> Column:
    """``YYYYMMDD`` integer key of a date."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def date_of_key(key: Column) -> Column:
    """Date of a ``YYYYMMDD`` integer key; NULL for a key that names no date."""
    return F.try_to_date(F.lpad(key.cast("string"), 8, "0"), "yyyyMMdd")
