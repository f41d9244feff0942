"""Compress vectors to a few bytes: each part is replaced by the nearest entry of a codebook.

Space is cut into a grid of coarse cells. An entry can't be the nearest one to any
point of a cell if its smallest distance to the cell exceeds another entry's largest.
Each task remembers, by cell, the entries for which this isn't so, and computes
exact distances only to them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.vectors import as_matrix, grid_rows, group_means, squared_distances
from strata.session import shared_dir

#: Rows whose candidate distances are held at a time.
ROWS = 1024
#: Groups of equal labels whose sums are sent to every task; more are joined by key.
BROADCAST_LABELS = 100_000


class CellMemo:
    """Finds the nearest entry of a codebook, remembering which ones a cell leaves open."""

    def __init__(self, book: np.ndarray, width: int | None = None, most_cells: int = 1 << 14):
        """By default a cell is a quarter as wide as the entries are spread."""
        self.book, self.most_cells = book, most_cells
        self.width = width or max(1, int(book.std() / 4)) if book.size else 1
        self.open: dict[bytes, np.ndarray] = {}

    def open_entries(self, cells: np.ndarray) -> list[np.ndarray]:
        """The entries that may be nearest to some point of each cell, in ascending order."""
        least = np.zeros((len(cells), len(self.book)), np.int64)
        most = np.zeros_like(least)
        for axis, entries in enumerate(self.book.T):
            places, at = np.unique(cells[:, axis], return_inverse=True)
            below = places[:, None] * self.width - entries  # from the entry up to the cell's lower side
            above = -below - (self.width - 1)  # from the cell's upper side up to the entry
            least += (np.maximum(np.maximum(below, above), 0) ** 2)[at]
            most += (np.maximum(np.abs(below), np.abs(above)) ** 2)[at]
        return [np.flatnonzero(row) for row in least <= most.min(axis=1, keepdims=True)]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry (the first of several) and the squared distance to it."""
        cells = points // self.width
        keys = [row.tobytes() for row in cells]
        new = {key: i for i, key in enumerate(keys) if key not in self.open}
        if len(self.open) + len(new) > self.most_cells:
            self.open.clear()
            new = {key: i for i, key in enumerate(keys)}
        if new:
            self.open.update(zip(new, self.open_entries(cells[list(new.values())]), strict=True))
        lists = [self.open[key] for key in keys]
        sizes = np.array([len(x) for x in lists])
        entries, first = np.concatenate(lists), np.cumsum(sizes) - sizes
        distance = squared_distances(np.repeat(points, sizes, axis=0), self.book[entries])
        best = np.minimum.reduceat(distance, first)
        hits = np.flatnonzero(distance == np.repeat(best, sizes))
        return entries[hits[np.searchsorted(hits, first)]], best


def compress_vectors(table: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> DataFrame:
    """``row``, ``code``, ``error``, ``label_error`` and ``codebooks_sha256`` for each usable vector.

    ``table`` holds ``vec_id``, ``embedding`` and ``label``; ``row`` is the input row
    without its vector, whatever its other columns are called. ``code`` has a byte for
    each part, in hexadecimal, so ``entries`` is at most 256. ``error`` is the squared
    distance between a vector and what its code stands for, and ``label_error`` its sum
    over all rows of the same label, null being one too. The digest tells whether two
    codes come from the same codebooks.

    Vectors that are null or empty, have null or non-finite components, or are longer
    than a million, are left out, and so are those with another number of components
    than the one with the smallest id. Codebooks start from the vectors with the
    smallest ids; rows that repeat an id follow in the order of their vectors, and a
    null id comes last. Fewer vectors than entries make shorter codebooks. Of equally
    near entries the first wins, and an unused one stays as it is. An empty table
    gives an empty result.
    """
    shared_dir(table.sparkSession)
    rows = grid_rows(table).where(F.size("grid") > 0)
    order = (F.asc_nulls_last("row.vec_id"), F.col("grid"))
    size = F.size("grid")
    smallest = rows.orderBy(*order).select(size.alias("size")).first()
    width = smallest["size"] if smallest else parts
    rows = rows.where(size == width).checkpoint()
    first = np.array([r["grid"] for r in rows.orderBy(*order).select("grid").limit(entries).collect()], np.int64)
    bounds = [width * i // parts for i in range(parts + 1)]
    spans = [slice(a, b) for a, b in zip(bounds, bounds[1:], strict=False)]
    longest = max(s.stop - s.start for s in spans)
    books = [first.reshape(-1, width)[:, s].copy() for s in spans]

    def portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                yield part, as_matrix(part.column("grid"), width)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memos = [CellMemo(book) for book in books]
        counts = np.zeros((parts, entries), np.int64)
        totals = np.zeros((parts, entries, longest), np.int64)
        for _, points in portions(batches):
            for number, (span, memo) in enumerate(zip(spans, memos, strict=True)):
                chosen, _ = memo.nearest(points[:, span])
                counts[number] += np.bincount(chosen, minlength=entries)
                np.add.at(totals[number, :, : span.stop - span.start], chosen, points[:, span])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]),
             pa.array(list(totals[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memos = [CellMemo(book) for book in books]
        for batch, points in portions(batches):
            found = [memo.nearest(points[:, span]) for span, memo in zip(spans, memos, strict=True)]
            codes = np.stack([chosen for chosen, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([row.tobytes().hex() for row in codes]), pa.array(sum(d for _, d in found))],
                ["row", "code", "error"])

    for _ in range(rounds if len(first) else 0):
        means = group_means(rows.select("grid").mapInArrow(sums, "part int, entry int, n long, sums array<long>"), ["part", "entry"], longest)
        for (part, entry), mean in means.items():
            books[part][entry] = mean[: books[part].shape[1]]
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()
    schema = rows.select("row", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema
    found = rows.mapInArrow(coded, schema).checkpoint()
    totals = found.groupBy(F.col("row.label").alias("label")).agg(F.sum("error").alias("label_error")).checkpoint()
    if totals.limit(BROADCAST_LABELS + 1).count() <= BROADCAST_LABELS:
        totals = F.broadcast(totals)
    return found.join(totals, F.col("row.label").eqNullSafe(F.col("label"))).select(
        "row", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
