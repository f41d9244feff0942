"""Fingerprint documents by what follows their common words.

Each common word of a text anchors a signature: the word and the chain of content
words after it. Text around the prose, such as menus and tables, has few common
words and leaves few traces. A fingerprint holds all signatures of a text, so
comparisons are exact at any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import BASE, FOLDED, find_words, mix, portions

#: Common words of English, German, French and Spanish that prose uses in most sentences.
COMMON_WORDS = """
a an and are as at be but by for from has have he in is it not of on or that the they this to was were with you
als auf aus bei das dem den der des die ein eine er für im ist mit nicht sich sie und von zu zum
au avec ce dans des du elle est et il la le les ne pas par pour que qui sur un une
con de del el en es esta la las lo los no para pero por que se su un una y
"""
#: Where texts have other words than these, one in so many words serves as an anchor too, chosen by its hash.
RARE_ANCHORS = 8
CHAIN = 2
NOTHING = np.zeros(0, np.uint32)

ANCHORS = np.unique(find_words(pa.array([COMMON_WORDS]), FOLDED).hash)


def signatures(texts: pa.Array) -> list[np.ndarray]:
    """For each text the hashes of its signatures, in order.

    A text with words but no chain has one signature, made of all its words; a
    text without words has none.
    """
    words = find_words(texts, FOLDED)
    common = np.isin(words.hash, ANCHORS)
    content = np.flatnonzero(~common)
    anchors = np.flatnonzero(common | (words.hash % np.uint64(RARE_ANCHORS) == 0))
    text_of = np.searchsorted(words.first, anchors, "right")
    made = words.hash[anchors]
    after = np.searchsorted(content, anchors, "right")
    whole = np.ones(len(anchors), bool)
    for k in range(CHAIN):
        there = after + k < len(content)
        at = content[np.minimum(after + k, len(content) - 1)] if len(content) else anchors
        whole &= there & (at < words.first[text_of])
        made = mix(made * np.uint64(BASE) + words.hash[at])
    made = (made[whole] >> np.uint64(32)).astype(np.uint32)
    bounds = np.searchsorted(anchors[whole], words.first)
    out = []
    for a, b, first, last in zip(bounds, bounds[1:], words.first, words.first[1:], strict=False):
        found = np.unique(made[a:b])
        if not len(found) and first < last:
            found = (mix(np.bitwise_xor.reduce(words.hash[first:last]) + np.arange(1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)
        out.append(found)
    return out


def written(signature: np.ndarray) -> str:
    """A fingerprint as text: the number of signatures, then each in hexadecimal digits."""
    return f"{len(signature)}:{signature.astype('>u4').tobytes().hex()}"


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The Jaccard similarity of two sets of signatures. Two empty sets are alike."""
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return shared / (len(one) + len(other) - shared) if len(one) or len(other) else 1.0


def with_next_text(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` in ranges of ``doc_id``, each range followed by the first row of the next.

    Columns: ``part``, ``doc_id``, ``text`` and ``guard``, which marks the rows that
    only follow. After the last range comes the first row of all. The bounds of the
    ranges, four for each shuffle partition, are the only ids the driver sees.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count = 4 * partitions
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    told = docs.agg(F.min(order).alias("first"), F.percentile_approx(order, [i / count for i in range(count)], 100 * count).alias("bounds")).first()
    firsts = np.unique([told["first"], *told["bounds"]] if told["bounds"] else [0]).astype(np.int64)

    @F.pandas_udf("int")
    def part_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(firsts, ids.to_numpy(), "right") - 1).astype("int32")

    @F.pandas_udf("boolean")
    def is_first(ids: pd.Series) -> pd.Series:
        return pd.Series(np.isin(ids.to_numpy(), firsts))

    rows = docs.select("doc_id", "text", order.alias("order"), part_of(order).alias("own"), is_first(order).alias("is_first"))
    before = F.pmod(F.col("own") - 1, F.lit(len(firsts))).cast("int")
    own, guard = F.struct(F.col("own").alias("part"), F.lit(False).alias("guard")), F.struct(before.alias("part"), F.lit(True).alias("guard"))
    rows = rows.select("doc_id", "text", "order", F.inline(F.when(F.col("is_first"), F.array(own, guard)).otherwise(F.array(own))))
    return rows.repartition(partitions, "part").sortWithinPartitions("part", "guard", "order", F.xxhash64("text")).select("part", "guard", "doc_id", "text")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each row's ``text`` and an edited copy, and compare it with that and with the next text.

    The edit replaces the last quarter of the characters by as many from the start
    of the next text, in order of ``doc_id``; the first text follows the last.

    Returns ``doc_id``, ``n_chars``, ``edited``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``. A null text is empty.
    A null ``doc_id`` comes first; rows that share a ``doc_id`` are ordered by the
    hashes of their texts. An empty table gives an empty result.
    """

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for part in portions(batch, "text"):
                rows = pa.Table.from_batches([part] if held is None else [held, part]).combine_chunks()
                held = pa.RecordBatch.from_pylist(rows.slice(len(rows) - 1).to_pylist(), schema=rows.schema)
                texts = [text or "" for text in rows.column("text").to_pylist()]
                edited = [text[: len(text) - len(text) // 4] + after[: len(text) // 4] for text, after in zip(texts, texts[1:], strict=False)]
                own = np.flatnonzero(~rows.column("guard").to_numpy()[:-1])
                plain, changed = signatures(pa.array(texts, pa.large_string())), signatures(pa.array(edited, pa.large_string()))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id").take(pa.array(own)).combine_chunks(),
                        pa.array([len(texts[i]) for i in own], pa.int64()),
                        pa.array([edited[i] for i in own], pa.string()),
                        pa.array([written(plain[i]) for i in own], pa.string()),
                        pa.array([written(changed[i]) for i in own], pa.string()),
                        pa.array([likeness(plain[i], changed[i]) for i in own], pa.float64()),
                        pa.array([likeness(plain[i], plain[i + 1]) for i in own], pa.float64()),
                    ],
                    ["doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
                )

    text, number = F.lit(""), F.lit(0.0)
    schema = docs.select("doc_id", F.lit(0).cast("long").alias("n_chars"), text.alias("edited"), text.alias("fingerprint"), text.alias("edited_fingerprint"), number.alias("near_edited"), number.alias("near_next")).schema
    return with_next_text(docs).mapInArrow(compared, schema)
