"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments, and each segment's values index all rows. A search
probes one segment after another with ever more flipped bits. After each step,
every code up to some Hamming distance must have been met in one of the segments;
once the k-th best verified distance is no larger, the answer is complete.

Rows and queries are dealt to blocks of bounded size and every block of queries
meets every block of rows, so no side is broadcast or gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sign_codes(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``code``: one bit for each number of a vector, 1 if it is above 0.

    Null or empty vectors have no code and are left out; a null number gives 0.
    """
    vectors = vectors.select("vec_id", F.col(column).alias("vector")).where(F.size("vector") > 0)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [np.packbits(np.nan_to_num(np.array(x, float)) > 0).tobytes() for x in batch.column("vector").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(codes, pa.binary())], ["vec_id", "code"])

    return vectors.mapInArrow(coded, vectors.select("vec_id", F.lit(b"").alias("code")).schema)


@cache
def flips(width: int, count: int) -> np.ndarray:
    """All numbers of ``width`` bits of which ``count`` are set."""
    return np.array([sum(1 << i for i in chosen) for chosen in combinations(range(width), count)], np.int64)


class MultiIndex:
    """Codes of one length, indexed by each of their segments."""

    def __init__(self, codes: np.ndarray, segment_bits: int):
        self.codes = codes
        bits = np.unpackbits(codes, axis=1)
        count = -(-bits.shape[1] // segment_bits)
        self.bounds = [bits.shape[1] * i // count for i in range(count + 1)]
        self.order, self.starts = [], []
        for values, width in zip(self.segments(codes), np.diff(self.bounds), strict=True):
            self.order.append(np.argsort(values, kind="stable"))
            self.starts.append(np.concatenate(([0], np.cumsum(np.bincount(values, minlength=1 << width)))))

    def segments(self, codes: np.ndarray) -> list[np.ndarray]:
        bits = np.unpackbits(codes, axis=1).astype(np.int64)
        return [bits[:, a:b] @ (1 << np.arange(b - a)) for a, b in zip(self.bounds, self.bounds[1:], strict=False)]

    def nearest(self, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The places and distances of the k nearest codes, equal distances by place."""
        distance = np.full(len(self.codes), -1, np.int64)
        wanted, parts = min(k, len(self.codes)), [int(x[0]) for x in self.segments(code[None])]
        counts = np.zeros(8 * len(code) + 1, np.int64)
        covered = -1
        for radius in range(max(np.diff(self.bounds)) + 1):
            for value, width, order, starts in zip(parts, np.diff(self.bounds), self.order, self.starts, strict=True):
                probes = value ^ flips(int(width), radius)
                a, size = starts[probes], starts[probes + 1] - starts[probes]
                found = order[np.repeat(a - np.cumsum(size) + size, size) + np.arange(size.sum())]
                found = found[distance[found] < 0]
                distance[found] = np.bitwise_count(self.codes[found] ^ code).sum(axis=1, dtype=np.int64)
                counts += np.bincount(distance[found], minlength=len(counts))
                # a code not met yet differs by more than the radius here and in each segment before, and by the radius in the others
                covered += 1
                if counts[: covered + 1].sum() >= wanted:
                    met = np.flatnonzero((distance >= 0) & (distance <= covered))
                    best = met[np.argsort(distance[met], kind="stable")[:wanted]]
                    return best, distance[best]
        met = np.argsort(distance, kind="stable")[:wanted]
        return met, distance[met]


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = 1 << 16, block_queries: int = 1 << 12) -> DataFrame:
    """The ``k`` rows nearest to each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``distance``.

    Both tables have ``vec_id`` and ``code``. Distances are Hamming distances, and
    equal ones are ranked by ``vec_id``. A query that is also a row finds itself.
    Only codes of a query's length are compared; a query without any gets no rows.
    Repeated rows are found as often as they occur, repeated queries answered once.
    """
    row_blocks = max(1, -(-rows.count() // block_rows))
    queries = queries.where("vec_id is not null").dropDuplicates(["vec_id"])
    query_blocks = max(1, -(-queries.count() // block_queries))
    dealt = lambda side, own, n: side.select("vec_id", "code", F.octet_length("code").alias("bytes"), F.pmod(F.xxhash64("vec_id", F.lit(own)), F.lit(n)).cast("int").alias(own))
    every = lambda other, n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(other)
    left = dealt(rows.where("vec_id is not null"), "row_block", row_blocks).select("*", every("query_block", query_blocks))
    right = dealt(queries, "query_block", query_blocks).select("*", every("row_block", row_blocks))

    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "distance": []}
        if len(rows) and len(queries):
            rows = rows.sort_by("vec_id")
            ids = rows.column("vec_id").to_numpy()
            index = MultiIndex(np.frombuffer(b"".join(rows.column("code").to_pylist()), np.uint8).reshape(len(rows), -1), max(4, min(16, len(rows).bit_length())))
            for query, code in zip(queries.column("vec_id").to_pylist(), queries.column("code").to_pylist(), strict=True):
                places, distances = index.nearest(np.frombuffer(code, np.uint8), k)
                out["query_id"] += [query] * len(places)
                out["vec_id"] += ids[places].tolist()
                out["distance"] += distances.tolist()
        return pa.table(out, pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "distance": pa.int32()}))

    keys = ["row_block", "query_block", "bytes"]
    found = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(search, "query_id long, vec_id long, distance int")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "distance")
