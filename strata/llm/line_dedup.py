"""Drop lines that many documents share, keeping them in one document.

Everything runs in DataFrame operations. Lines are exploded to fixed-width
hashes of their keys, so only those numbers are grouped and joined; the texts
themselves move once, to meet the numbers of their own dropped lines.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
#: Occurrences of one line are dealt to so many tasks when they meet its verdict.
SPREAD = 16


def _key(line: Column) -> Column:
    """A line without outer white space, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACES)), string.ascii_uppercase, string.ascii_lowercase)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_shared_lines(docs: DataFrame, min_documents: int = 3, min_chars: int = 20) -> DataFrame:
    """Each row of ``docs`` with its text freed of lines that are shared too widely.

    ``docs`` needs ``doc_id`` and ``text``. Lines end at a line feed. Lines whose
    keys are equal count as one line; a key of at least ``min_chars`` characters
    found in at least ``min_documents`` documents stays only in the document with
    the largest ``doc_id``, there with all its repeats.

    Returns ``row`` (the input row as a struct, so that no column name can
    clash), ``n_lines``, ``n_dropped`` and ``kept`` (the remaining text).

    A null or empty text is one empty line. Rows that share a ``doc_id`` count as
    one document, and so do all rows without one, which never are the largest.
    An empty table gives an empty result.
    """
    rows = docs.select(F.struct("*").alias("row")).withColumn("text_key", F.xxhash64("row.text"))
    lines = rows.select(F.col("row.doc_id").alias("doc_id"), "text_key", F.posexplode(_lines(F.col("row.text"))).alias("place", "line"))
    keys = lines.where(F.char_length(F.btrim("line", F.lit(SPACES))) >= min_chars).select(
        "doc_id", "text_key", "place",
        # 128 bits, so that different lines don't meet in a large corpus
        F.xxhash64(_key(F.col("line"))).alias("key"), F.xxhash64(F.lit(1), _key(F.col("line"))).alias("key_2"),
    )
    shared = (
        keys.select("key", "key_2", "doc_id").distinct()
        .groupBy("key", "key_2").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .select("key", "key_2", "keeper", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("spread"))
    )
    dropped = (
        keys.withColumn("spread", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int")).join(shared, ["key", "key_2", "spread"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_text")).agg(F.collect_set("place").alias("dropped"))
    )
    found = rows.join(dropped, F.col("row.doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_key") == F.col("of_text")), "left")
    found = found.select("row", "dropped", _lines(F.col("row.text")).alias("lines"))
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    left = F.array_join(F.transform(places, lambda i: F.get(F.col("lines"), i)), "\n")
    return found.select(
        "row",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.coalesce(F.col("row.text"), F.lit(""))).otherwise(left).alias("kept"),
    )
