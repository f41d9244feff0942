"""Embedding vectors on an integer grid, where distances and means are exact.

A component x becomes floor(1024 * x). Sums of such integers don't depend on the
order in which tasks add them, so clusterings come out equal on every cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 1024
#: Vectors whose integers have a larger sum of squares are left out: the squared
#: distance between two of them might not fit in 64 bits.
LONGEST = float(1 << 60)


def on_grid(embedding: Column) -> Column:
    """The vector's integers, or null if it is null, has a null or non-finite component, or is too long."""
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x.cast("double")) <= float(1 << 20), F.lit(False)))
    grid = F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    squares = F.aggregate(grid, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return F.when(finite, F.when(squares <= LONGEST, grid))


def grid_rows(table: DataFrame, size: int | None = None) -> DataFrame:
    """``row`` (the input without its ``embedding``) and ``grid`` for each usable vector.

    With ``size``, only vectors of that many components are usable.
    """
    others = [F.col(f"`{c}`") for c in table.columns if c != "embedding"]
    rows = table.select(F.struct(*others).alias("row"), on_grid(F.col("embedding")).alias("grid"))
    return rows.where(F.col("grid").isNotNull() if size is None else F.size("grid") == size)


def as_matrix(column: pa.ListArray, size: int) -> np.ndarray:
    """A column of vectors as one integer matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), size)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The squared distance between each row of ``a`` and the same row of ``b``."""
    gap = a - b
    return np.einsum("ij,ij->i", gap, gap)


def group_means(parts: DataFrame, keys: list[str], size: int) -> dict[tuple, np.ndarray]:
    """Componentwise floor(sum / count) for each group, from the ``n`` and ``sums`` of many tasks."""
    sums = F.array(*(F.sum(F.col("sums")[i]) for i in range(size)))
    rows = parts.groupBy(*keys).agg(F.sum("n").alias("n"), sums.alias("sums")).collect()
    return {tuple(r[k] for k in keys): np.array(r["sums"], np.int64) // r["n"] for r in rows}
