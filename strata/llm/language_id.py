"""Identify languages by cross-parsing against samples of each language.

A text is cut, from left to right, into the longest phrases that occur in a
language's sample. A suffix automaton of the sample gives each phrase in one
step per byte. The fewer phrases a text needs, for the sample's size, the closer
it is to that language.

The automata are laid out as one transition table, and many pieces of text walk
through it side by side, so the work per byte is an array lookup.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.words import portions

UNKNOWN = "und"
#: Texts are walked in pieces of so many bytes, all at once.
PIECE = 512
#: Texts of one language are searched for samples in groups, of which so many are joined at a time.
GROUPS = 8


def _letters(text: str) -> np.ndarray:
    """A text's bytes in lower case, each run of ASCII non-letters as one zero."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    data = np.where((data >= 128) | ((data >= 97) & (data <= 122)), data, 0)
    return data[(data != 0) | (np.concatenate(([1], data[:-1])) != 0)]


def suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that accepts every part of ``data``."""
    edges: list[dict[int, int]] = [{}]
    length, link, last = [0], [-1], 0
    for symbol in data:
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in edges[at]:
            edges[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = edges[at][symbol]
            if length[target] != length[at] + 1:
                # the target is also reached by longer parts: give the shorter ones a state of their own
                copy = len(edges)
                edges.append(dict(edges[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and edges[at].get(symbol) == target:
                    edges[at][symbol] = copy
                    at = link[at]
                target = copy
            link[new] = target
        last = new
    return edges


class CrossParser:
    """Counts the phrases that texts need under each language's sample."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [language for language, _ in samples]
        texts = [_letters(text) for _, text in samples]
        used = np.unique(np.concatenate([*texts, [0]]))
        #: Code 0 pads short pieces, code 1 is a byte that no sample has.
        self.codes = np.ones(256, np.uint8)
        self.codes[used] = np.arange(len(used)) + 2
        width = len(used) + 2
        tables, self.roots, at = [], [], 0
        for text in texts:
            edges = suffix_automaton(self.codes[text].tobytes())
            starts = np.arange(len(edges), dtype=np.int32) * width + at
            # where no edge leads on, a phrase ends (a negative entry) and the next begins with this byte
            first = np.full(width, at, np.int32)
            first[list(edges[0])] = starts[list(edges[0].values())]
            table = np.tile(~first, (len(edges), 1))
            table[:, 0] = starts
            table[np.repeat(np.arange(len(edges)), [len(x) for x in edges]), [c for x in edges for c in x]] = starts[[s for x in edges for s in x.values()]]
            tables.append(table.ravel())
            self.roots.append(at)
            at += table.size
        self.table = np.concatenate(tables)
        self.weights = np.array([np.log2(max(len(text), 2)) for text in texts])

    def rates(self, texts: list[str]) -> np.ndarray:
        """For each text and language: phrases times the sample's log length, per byte."""
        data = [self.codes[_letters(text)] for text in texts]
        sizes = np.array([len(x) for x in data])
        pieces = -(-sizes // PIECE)
        padded = np.zeros((pieces.sum(), PIECE), np.uint8)
        at = 0
        for x, n in zip(data, pieces, strict=True):
            padded[at : at + n].reshape(-1)[: len(x)] = x
            at += n
        state = np.repeat(np.array(self.roots, np.int32)[:, None], len(padded), axis=1)
        phrases = np.zeros(state.shape, np.int32)
        for codes in np.ascontiguousarray(padded.T):
            state = self.table[state + codes]
            ended = state < 0
            phrases += ended
            state ^= -ended.astype(np.int32)
        sums = np.concatenate((np.zeros((len(state), 1), np.int64), np.cumsum(phrases, axis=1)), axis=1)
        bounds = np.concatenate(([0], np.cumsum(pieces)))
        # one more phrase is open at the end
        return (sums[:, bounds[1:]] - sums[:, bounds[:-1]] + 1).T * self.weights / np.maximum(sizes, 1)[:, None]


@lru_cache(maxsize=2)
def _parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    """One parser for all tasks of a Python worker."""
    return CrossParser(samples)


def language_samples(labelled: DataFrame, passages: int = 200, passage_chars: int = 200) -> tuple[tuple[str, str], ...]:
    """A sample text for each language, in order of the languages' names.

    ``labelled`` needs ``text`` and ``lang``; rows without either are left out. A
    sample joins the middles, of at most ``passage_chars`` characters, of at most
    ``passages`` different texts, chosen by their hashes. These two bounds and the
    number of languages bound what reaches the driver.
    """
    texts = labelled.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text").alias("text_key"))
    chosen = texts.select("lang", "text_key").distinct()
    # within groups first, so that no task gets all texts of a language
    for groups in (GROUPS * GROUPS, GROUPS, 1):
        lowest = Window.partitionBy("lang", F.pmod("text_key", F.lit(groups))).orderBy("text_key")
        chosen = chosen.withColumn("n", F.row_number().over(lowest)).where(F.col("n") <= passages)
    middle = F.substring(F.col("text"), F.greatest(F.lit(1), F.floor((F.char_length("text") - passage_chars) / 2).cast("int") + 1), F.lit(passage_chars))
    # a bounded set of hashes; copies of a text meet in one row again
    found = texts.join(F.broadcast(chosen.select("lang", "text_key")), ["lang", "text_key"]).select("lang", "text_key", middle.alias("passage"))
    rows = found.groupBy("lang", "text_key").agg(F.min("passage").alias("passage")).collect()
    return tuple((lang, " ".join(r.passage for r in sorted(rows) if r.lang == lang)) for lang in sorted({r.lang for r in rows}))


def identify_languages(docs: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """``row`` (the other columns as a struct), ``lang_pred`` and ``score`` for each row of ``docs``.

    The whole ``text`` is read. ``score`` says by how much the best language beats
    the next, from 0 (a tie, which the first name wins) to 1. A text that is null
    or has no letter is ``und`` with score 0, and so is every text if there are no
    samples. Other columns are carried, never used. Repeated rows get equal results,
    and an empty table gives an empty one.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"), "text")
    shared = docs.sparkSession.sparkContext.broadcast(samples)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, "text", 1 << 21):
                texts = part.column("text").to_pylist()
                best, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
                known = [i for i, text in enumerate(texts) if text and any(map(str.isalpha, text))] if shared.value else []
                if known:
                    parser = _parser(shared.value)
                    rates = parser.rates([texts[i] for i in known])
                    order = np.sort(rates, axis=1)
                    score[known] = 1 - order[:, 0] / order[:, 1] if len(parser.languages) > 1 else 1.0
                    for i, k in zip(known, rates.argmin(axis=1), strict=True):
                        best[i] = parser.languages[k]
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(best, pa.string()), pa.array(score)], ["row", "lang_pred", "score"])

    schema = rows.select("row", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return rows.mapInArrow(predict, schema)
