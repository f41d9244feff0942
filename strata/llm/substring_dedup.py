"""Remove passages that repeat an earlier passage, word by word.

Every run of ``window`` words that also starts earlier in the corpus is found
exactly, level by level. The first level looks at runs of half that length, and
only at one run for each window: the one whose hash is lowest inside it. Equal
windows have equal lowest runs, so a window whose lowest run occurs nowhere else
is done. Only the others are extended to the full length and compared.

Windows travel as packed arrays of hashes and places, not as rows. Each task
compares its own windows first and passes on one of each kind, so that a passage
with millions of copies reaches the next task once for each earlier task.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import Words, find_words, mix, portions, run_hashes

#: Windows are passed on when a task holds so many.
HELD = 1 << 22
PLACES = "part int, hash binary, doc binary, text binary, at binary"
FIELDS = {"hash": np.uint64, "doc": np.int64, "text": np.uint32, "at": np.int32}

#: Where runs of words are: their hashes, the document's id and text, and the first word's number in it.
Places = dict[str, np.ndarray]
Test = Callable[[Places], np.ndarray]


def _packed(values: np.ndarray) -> bytes:
    """First bytes first, then all second bytes and so on: runs that shuffles compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _joined(places: list[Places]) -> Places:
    return {k: np.concatenate([np.zeros(0, kind), *(x[k] for x in places)]) for k, kind in FIELDS.items()}


def _of(places: Places, chosen: np.ndarray) -> Places:
    return {k: v[chosen] for k, v in places.items()}


def _read(table: pa.Table) -> Places:
    return _joined([{k: _unpacked(row[k], kind) for k, kind in FIELDS.items()} for row in table.select(list(FIELDS)).to_pylist()])


def _dealt(places: Places, parts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each part that any of the places goes to."""
    order = np.argsort(parts, kind="stable")
    found, starts = np.unique(parts[order], return_index=True)
    rows = [[_packed(v[chosen]) for chosen in np.split(order, starts[1:])] for v in places.values()] if len(found) else [[]] * len(places)
    yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), *(pa.array(x, pa.binary()) for x in rows)], ["part", *places])


def _kinds(places: Places) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by hash, then place; each one's kind, numbered in that order; and where each kind starts."""
    order = np.lexsort((places["at"], places["text"], places["doc"], places["hash"]))
    hashes = places["hash"][order]
    new = np.ones(len(order), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    return order, np.cumsum(new) - 1, np.flatnonzero(new)


def _later(places: Places) -> np.ndarray:
    """Which places hold what an earlier place holds too. Equal places, of repeated rows, are one place."""
    order, kind, start = _kinds(places)
    first = order[start][kind]
    out = np.zeros(len(order), bool)
    out[order] = np.any([places[k][order] != places[k][first] for k in ("doc", "text", "at")], axis=0)
    return out


def _repeated(places: Places) -> np.ndarray:
    """Which places hold what any other place holds too."""
    order, kind, start = _kinds(places)
    out = np.zeros(len(order), bool)
    out[order] = np.bincount(kind, _later(places)[order], len(start))[kind] > 0
    return out


def _names(places: Places) -> np.ndarray:
    """One number for each place, without what it holds."""
    return mix(places["doc"].view(np.uint64) ^ mix((places["text"].astype(np.uint64) << np.uint64(32)) | places["at"].astype(np.uint64)))


def _part(doc, parts, mod=operator.mod):
    """The part that a document goes to. Ids with a common factor are spread too (by a Lehmer generator)."""
    return mod(mod(mod(doc, 2**31 - 1) * 1_103_515_245, 2**31 - 1), parts)


def _to_docs(places: Places, parts: int) -> np.ndarray:
    """The parts of the places' documents."""
    return _part(places["doc"], parts).astype(np.int32)


def _passed_on(found: Iterator[Places], test: Test, parts: int) -> Iterator[pa.RecordBatch]:
    """What a task knows of its places, and one of each kind for the comparison with other tasks.

    The latter go to the part of their hash. Places that pass the test already go
    to their documents' parts, marked by a negative number.
    """

    def sent(held: list[Places]) -> Iterator[pa.RecordBatch]:
        places = _joined(held)
        known, one = test(places), ~_later(places)
        yield from _dealt(_of(places, one), (places["hash"][one] % np.uint64(parts)).astype(np.int32))
        yield from _dealt(_of(places, known), -1 - _to_docs(_of(places, known), parts))

    held, size = [], 0
    for places in found:
        held.append(places)
        size += len(places["at"])
        if size >= HELD:
            yield from sent(held)
            held, size = [], 0
    yield from sent(held)


def _compared(places: DataFrame, test: Test, parts: int) -> DataFrame:
    """The places that pass the test among those of all tasks, by their documents' parts."""

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        held = _read(table)
        if key[0].as_py() >= 0:
            held = _of(held, test(held))
        return pa.Table.from_batches(_dealt(held, _to_docs(held, parts)))

    return places.groupBy("part").applyInArrow(compare, PLACES)


def _lowest_runs(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows that lie inside a text, the start of each one's lowest half run, and all half runs' hashes."""
    half = window // 2
    runs = run_hashes(words.hash, half)
    lowest, width = np.arange(len(runs)), 1
    while width < window - half + 1:
        step = min(width, window - half + 1 - width)
        a, b = lowest[:-step], lowest[step:]
        lowest = np.where(runs[a] <= runs[b], a, b)
        width += step
    inside = np.ones(len(lowest), bool)
    for end in words.first[1:-1]:
        inside[max(0, end - window + 1) : end] = False
    windows = np.flatnonzero(inside)
    return windows, lowest[windows], runs


def _order(texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The ids of texts and 32 bits of their hashes, which set their order."""
    doc, text = (texts.column(k).to_numpy(zero_copy_only=False) for k in ("doc", "text_key"))
    return doc, text.astype(np.uint32)


def _with_text(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """A part's texts and their order, a few at a time."""
    for batch in table.select(["row", "doc", "text_key"]).to_batches():
        text = batch.column("row").field("text")
        yield from portions(pa.RecordBatch.from_arrays([text, batch.column("doc"), batch.column("text_key")], ["text", "doc", "text_key"]), "text")


def _places(texts: pa.RecordBatch, words: Words, hashes: np.ndarray, at: np.ndarray) -> Places:
    row = np.searchsorted(words.first, at, "right") - 1
    doc, text = _order(texts)
    return {"hash": hashes[at], "doc": doc[row], "text": text[row], "at": (at - words.first[row]).astype(np.int32)}


def drop_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Each row of ``docs`` without the words of windows that also start earlier.

    ``docs`` needs ``doc_id`` and ``text``. Words are runs without ASCII white
    space, taken unchanged; a window is ``window`` consecutive words of one text.
    Earlier means in a document with a smaller ``doc_id`` or further up in the same
    one. Windows are judged on the texts as given, not on what is left of them.

    Returns ``row`` (the input row as a struct), ``n_words``, ``n_removed`` and
    ``kept`` (the remaining words, joined by one space).

    A null text has no words. A null ``doc_id`` comes before all others. Rows with
    the same ``doc_id`` and different texts are ordered by their texts' hashes; with
    equal texts they are one document and get equal results. An empty table gives
    an empty result.

    The work is cut into ``spark.sql.shuffle.partitions`` parts, and a task holds
    one part of the texts at a time.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    order = doc.alias("doc"), F.xxhash64("text").alias("text_key")
    # both comparisons with texts read this table, so Spark shuffles the texts once
    texts = docs.select(F.struct("*").alias("row"), *order, _part(doc, parts, lambda a, b: F.pmod(a, F.lit(b))).cast("int").alias("part"))

    def half_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[Places]:
            for batch in batches:
                for part in portions(batch, "text"):
                    words = find_words(part.column("text"))
                    _, lowest, runs = _lowest_runs(words, window)
                    yield _places(part, words, runs, np.unique(lowest))

        return _passed_on(found(), _repeated, parts)

    def whole_windows(table: pa.Table, candidates: pa.Table) -> pa.Table:
        names = _names(_read(candidates))

        def found() -> Iterator[Places]:
            for part in _with_text(table):
                words = find_words(part.column("text"))
                windows, lowest, runs = _lowest_runs(words, window)
                at = np.unique(lowest)
                survives = np.zeros(len(runs), bool)
                survives[at] = np.isin(_names(_places(part, words, runs, at)), names)
                yield _places(part, words, run_hashes(words.hash, window), windows[survives[lowest]])

        return pa.Table.from_batches(_passed_on(found(), _later, parts))

    def remaining(table: pa.Table, later: pa.Table) -> pa.Table:
        places = _read(later)
        names = _names(places | {"at": np.zeros(len(places["at"]), np.int32)})
        by_name = np.argsort(names)
        names, starts = names[by_name], places["at"][by_name]
        counts, removed, kept = [], [], []
        for part in _with_text(table):
            docs_of, texts_of = _order(part)
            mine = _names({"doc": docs_of, "text": texts_of, "at": np.zeros(len(docs_of), np.int32)})
            for text, a, b in zip(part.column("text"), np.searchsorted(names, mine), np.searchsorted(names, mine, "right"), strict=True):
                words = (text.as_py() or "").encode().split()
                left = words
                if a < b:
                    ends = np.zeros(len(words) + 1, np.int32)
                    at = np.unique(starts[a:b])
                    ends[at] += 1
                    ends[at + window] -= 1
                    left = list(compress(words, np.cumsum(ends[:-1]) == 0))
                counts.append(len(words))
                removed.append(len(words) - len(left))
                kept.append(b" ".join(left).decode())
        return pa.table({"row": table.column("row"), "n_words": pa.array(counts, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())})

    grouped = texts.groupBy("part")
    repeated = _compared(docs.select("text", *order).mapInArrow(half_runs, PLACES), _repeated, parts)
    found = grouped.cogroup(repeated.groupBy("part")).applyInArrow(whole_windows, PLACES)
    later = _compared(found, _later, parts)
    schema = texts.select("row", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), F.lit("").alias("kept")).schema
    return grouped.cogroup(later.groupBy("part")).applyInArrow(remaining, schema)
