"""Pack tokenized documents into as few sequences of a fixed length as possible.

Only the histogram of lengths reaches the driver. Patterns of a few lengths that
fill a sequence exactly are fitted to it by non-negative least squares. Their
repeat counts are rounded down, and what is left over is packed by best fit,
equal lengths at a time. The plan gives, for each length, runs of consecutive
documents and where they go, so each document finds its place by its rank among
those of equal length. No group of documents is ever brought together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.token_ids import token_ids
from strata.llm.words import portions
from strata.session import shared_dir

#: Documents of one length are ranked in so many groups.
GROUPS = 256


class Run(NamedTuple):
    """``count`` pieces of one length that start at ``offset`` in consecutive sequences."""

    length: int
    count: int
    sequence: int
    offset: int


def patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """All sets of one to three of the lengths that add up to ``size``, padded with zeros."""
    there = np.zeros(size + 1, bool)
    there[lengths] = True
    there[0] = True
    a, b = np.meshgrid(np.flatnonzero(there), np.flatnonzero(there), indexing="ij")
    a, b = a[(a >= b)], b[(a >= b)]
    c = size - a - b
    fits = (c >= 0) & (c <= b)
    a, b, c = a[fits], b[fits], c[fits]
    return np.stack((a, b, c), axis=1)[there[c]]


def fit_repeats(columns: np.ndarray, wanted: np.ndarray, rounds: int = 20) -> np.ndarray:
    """How often to use each pattern, by non-negative least squares against a histogram.

    An active set method: patterns that would lower the error most join the set,
    a few at a time and none sharing a length; the set is solved exactly, and
    patterns that would turn negative leave it. Few patterns are in use at the
    end, which keeps the loss by rounding small. The rounds bound the time; what
    they leave unfitted is packed by best fit.
    """
    repeats = np.zeros(len(columns))
    used = np.zeros(len(columns), bool)
    goal = wanted.astype(float)
    goal[0] = 0

    def matrix(chosen: np.ndarray) -> np.ndarray:
        out = np.zeros((len(goal), len(chosen)))
        np.add.at(out, (columns[chosen], np.arange(len(chosen))[:, None]), 1)
        out[0] = 0
        return out

    for _ in range(rounds):
        rest = goal - np.bincount(columns.ravel(), np.repeat(repeats, 3), len(goal))
        rest[0] = 0
        gain = np.where(used, 0, rest[columns].sum(axis=1) / np.sqrt((columns > 0).sum(axis=1)))
        best = np.argsort(-gain, kind="stable")[:4096]
        best = best[gain[best] > 0.5]
        taken = np.zeros(len(goal), bool)
        joined = False
        for i in best:
            parts = columns[i][columns[i] > 0]
            if not taken[parts].any():
                taken[parts] = used[i] = joined = True
        if not joined:
            break
        while True:
            chosen = np.flatnonzero(used)
            a = matrix(chosen)
            solved = np.linalg.solve(a.T @ a + 1e-6 * np.eye(len(chosen)), a.T @ goal)
            if (solved > 0).all():
                repeats[:] = 0
                repeats[chosen] = solved
                break
            # go towards the solution until the first patterns reach zero; they leave the set
            now, down = repeats[chosen], solved <= 0
            step = np.min(now[down] / np.maximum(now[down] - solved[down], 1e-12))
            moved = now + step * (solved - now)
            out = down & (moved <= 1e-9)
            repeats[chosen] = np.where(out, 0, moved)
            used[chosen[out]] = False
    return repeats


def best_fit(left: np.ndarray, size: int) -> list[tuple[int, list[int]]]:
    """How often to fill a sequence with which lengths, from the longest to the shortest.

    Each length goes to the open sequences with the least room that still fits it.
    Sequences with equal contents are handled as one group.
    """
    room: list[list[tuple[int, list[int]]]] = [[] for _ in range(size + 1)]
    is_open = np.zeros(size + 1, bool)
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            fits = np.flatnonzero(is_open[length:])
            free = length + int(fits[0]) if len(fits) else size
            times, held = room[free].pop() if len(fits) else (count, [])
            each = min(free // length, count)
            filled = min(times, count // each)
            if len(fits) and filled < times:
                room[free].append((times - filled, held))
            is_open[free] = bool(room[free])
            room[free - each * length].append((filled, held + [length] * each))
            is_open[free - each * length] = True
            count -= filled * each
    return [group for groups in room for group in groups]


def packing_plan(counts: np.ndarray, size: int) -> tuple[list[Run], int]:
    """Runs for all pieces, given the number of pieces of each length, and the number of sequences."""
    left = counts.astype(np.int64)
    runs, sequences = [], 0

    def place(times: int, lengths: list[int]) -> None:
        nonlocal sequences
        offset = 0
        for length in lengths:
            runs.append(Run(length, times, sequences, offset))
            offset += length
        sequences += times

    columns = patterns(np.flatnonzero(left), size)
    repeats = np.floor(fit_repeats(columns, left) + 1e-3).astype(np.int64)
    for i in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        lengths = columns[i][columns[i] > 0].tolist()
        times = int(min(repeats[i], *(left[x] // lengths.count(x) for x in lengths)))
        if times:
            for x in lengths:
                left[x] -= times
            place(times, lengths)
    for times, lengths in best_fit(left, size):
        place(times, lengths)
    return runs, sequences


def token_pieces(docs: DataFrame, vocabulary: str, size: int, end_id: int) -> DataFrame:
    """The pieces of each document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``."""
    docs = docs.select("doc_id", "text")
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_ids(vocabulary)
        for batch in batches:
            for part in portions(batch, "text"):
                rows = []
                for row, text in enumerate(part.column("text").to_pylist()):
                    ids = encoder.encode(text or "") + end
                    # all but the first piece are full
                    bounds = [0, *range(len(ids) % (4 * size) or 4 * size, len(ids) + 1, 4 * size)]
                    rows += [(row, k, a // 4, (b - a) // 4, crc32(ids[a:b])) for k, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))]
                of, *columns = np.array(rows, np.int64).reshape(-1, 5).T
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(of)), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])], ["doc_id", "piece", "start", "length", "ids_crc32"])

    zero = F.lit(0).cast("long")
    return docs.mapInArrow(cut, docs.select("doc_id", F.lit(0).alias("piece"), zero.alias("start"), zero.alias("length"), zero.alias("ids_crc32")).schema)


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Where each piece of each document goes: ``sequence_id`` and ``offset``, beside the piece's own columns.

    A document is the ids of its whole ``text`` and ``end_id``; a null text is
    empty. Longer documents are cut into pieces of ``size`` ids, of which the first
    may be shorter. Sequences are filled from offset 0 without gaps.

    Rows that share a ``doc_id``, or have none, are packed one by one. An empty
    table gives an empty result. ``vocabulary`` is a path that every executor can
    open. The driver holds the histogram of at most ``size`` lengths in 256 groups,
    and patterns whose number grows with the square of ``size``.
    """
    shared_dir(docs.sparkSession)
    pieces = token_pieces(docs, vocabulary, size, end_id).withColumn("rank_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(GROUPS)).cast("int")).checkpoint()
    # full pieces fill a sequence each, so they need no rank
    full = F.col("length") == size
    told = pieces.where(~full).groupBy("length", "rank_group").count().toPandas()
    counts = np.zeros((size + 1, GROUPS), np.int64)
    counts[told["length"], told["rank_group"]] = told["count"]
    #: The rank of each group's first piece among all pieces of its length.
    first = np.cumsum(counts, axis=1) - counts
    runs, sequences = packing_plan(counts.sum(axis=1), size)
    length, count, sequence, offset = np.array(sorted(runs), np.int64).reshape(-1, 4).T
    before = np.cumsum(count) - count
    start_of = np.concatenate(([0], np.cumsum(counts.sum(axis=1))))

    ranked = pieces.where(~full).withColumn("rank", F.row_number().over(Window.partitionBy("length", "rank_group").orderBy("doc_id", "piece", "ids_crc32")))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size_of, group, rank = (batch.column(k).to_numpy() for k in ("length", "rank_group", "rank"))
            # runs in order of length cover the ranks of all pieces without gaps
            at = start_of[size_of] + first[size_of, group] + rank - 1
            run = np.searchsorted(before, at, "right") - 1
            kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), pa.array(sequence[run] + at - before[run]), pa.array(offset[run])], [*kept, "sequence_id", "offset"])

    schema = pieces.drop("rank_group").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    alone = pieces.where(full).drop("rank_group").withColumns({"sequence_id": F.monotonically_increasing_id() + sequences, "offset": F.lit(0).cast("long")})
    return ranked.mapInArrow(placed, schema).unionByName(alone)
