"""Cluster vectors around centroids, with exact distances only where a bound can't decide.

A few vectors serve as fixed pivots. Each vector's distances to them are computed
once and kept beside it. For a vector x, a centroid c and pivots p and q, Ptolemy's
inequality gives::

    |x - c| * |p - q|  >=  | |x - p| * |c - q|  -  |x - q| * |c - p| |

so a centroid whose bound exceeds the best distance found so far is passed over.
Bounds are rounded down by more than floating point can err, and all others are
checked in integers, so the clusters are those of an exhaustive search.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.vectors import as_matrix, grid_rows, group_means, squared_distances
from strata.session import shared_dir

#: Relative error that products and differences of rounded distances stay below.
ROUNDING = 2.0**-48


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The distance from each point to each pivot."""
    return np.sqrt(np.stack([squared_distances(points, p) for p in pivots], axis=1).astype(np.float64))


def lower_bounds(near: np.ndarray, center_near: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each point and centre a number that their squared distance is never below."""
    bound = np.zeros((len(near), len(center_near)))
    gaps = pivot_distances(pivots, pivots)
    for p, q in combinations(range(len(pivots)), 2):
        if gaps[p, q]:
            left = near[:, p, None] * center_near[None, :, q]
            right = near[:, q, None] * center_near[None, :, p]
            np.maximum(bound, (np.abs(left - right) - ROUNDING * (left + right)) / gaps[p, q], out=bound)
    return bound * bound * (1 - ROUNDING)


def nearest_centers(points: np.ndarray, near: np.ndarray, centers: np.ndarray,
                    pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre (the first of several) and the squared distance to it."""
    bound = lower_bounds(near, pivot_distances(centers, pivots), pivots)
    chosen = bound.argmin(axis=1)
    best = squared_distances(points, centers[chosen])
    for number, center in enumerate(centers):
        open_rows = np.flatnonzero((bound[:, number] <= best) & (chosen != number))
        distance = squared_distances(points[open_rows], center)
        better = (distance < best[open_rows]) | ((distance == best[open_rows]) & (number < chosen[open_rows]))
        rows = open_rows[better]
        chosen[rows], best[rows] = number, distance[better]
    return chosen, best


def cluster_vectors(table: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, seed: int = 3,
                    pivot_count: int = 4) -> DataFrame:
    """``row``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid`` for each usable vector.

    ``table`` holds ``vec_id`` and ``embedding``; ``row`` is the input row without
    its vector, whatever its other columns are called. Vectors that are null, have
    null or non-finite components or not exactly ``size`` of them, or are longer
    than a million, are left out. Distances are squared, between integers (see
    ``strata.llm.vectors``).

    The first centroids are the vectors with the lowest SHA-256 of ``<seed>:<vec_id>``;
    rows that repeat an id follow in the order of their vectors, and a null id comes
    last. Of equally near centroids the first wins, and one without vectors stays
    where it is. With fewer vectors than clusters there are as many clusters as
    vectors. An empty table gives an empty result.
    """
    shared_dir(table.sparkSession)
    rows = grid_rows(table, size)
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("row.vec_id").cast("string")), 256)
    first = rows.select(rank.alias("rank"), "grid").orderBy(F.asc_nulls_last("rank"), "grid").limit(clusters).collect()
    centers = np.array([r["grid"] for r in first], np.int64).reshape(-1, size)
    pivots = centers[:pivot_count].copy()

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = pivot_distances(as_matrix(batch.column("grid"), size), pivots)
            lists = pa.ListArray.from_arrays(np.arange(len(near) + 1, dtype=np.int32) * len(pivots), near.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "near"])

    def assigned(batch: pa.RecordBatch, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        points = as_matrix(batch.column("grid"), size)
        near = batch.column("near").flatten().to_numpy().reshape(len(points), len(pivots))
        return points, *nearest_centers(points, near, centers, pivots)

    def sums(centers: np.ndarray):
        def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, totals = np.zeros(len(centers), np.int64), np.zeros(centers.shape, np.int64)
            for batch in batches:
                points, chosen, _ = assigned(batch, centers)
                counts += np.bincount(chosen, minlength=len(centers))
                np.add.at(totals, chosen, points)
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(used, pa.int32()), pa.array(counts[used]), pa.array(list(totals[used]), pa.list_(pa.int64()))],
                ["cluster", "n", "sums"])
        return added

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, chosen, distance = assigned(batch, centers)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(chosen, pa.int32()), pa.array(distance)],
                                             ["row", "cluster", "distance"])

    points = rows.mapInArrow(measured, rows.select("*", F.array(F.lit(0.0)).alias("near")).schema).checkpoint()
    for _ in range(rounds if len(centers) else 0):
        means = group_means(points.select("grid", "near").mapInArrow(sums(centers), "cluster int, n long, sums array<long>"), ["cluster"], size)
        for (number,), mean in means.items():
            centers[number] = mean
    found = points.mapInArrow(labelled, rows.select("row", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).schema).checkpoint()
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    # one row for each centroid
    summary = table.sparkSession.createDataFrame(
        [(number, inertia.get(number, 0), sum(inertia.values()), center.tolist()) for number, center in enumerate(centers)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(summary), "cluster").select("row", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
