"""Vector compression and clustering against exhaustive searches, with odd vectors."""

import random
from hashlib import sha256
from math import floor, inf, nan

import numpy as np
import pytest

from strata.llm.centroids import cluster_vectors, lower_bounds, pivot_distances
from strata.llm.vector_codes import CellMemo, compress_vectors

SIZE = 12


@pytest.fixture(scope="module")
def rows():
    """Invented vectors: random ones, copies, ties, repeated ids and unusable ones."""
    pick = random.Random(5)
    near = [[pick.gauss(0, 1) for _ in range(SIZE)] for _ in range(6)]
    out = [(i, [x + pick.gauss(0, 0.1) for x in near[i % 6]], pick.choice([None, 1, 2])) for i in range(150)]
    out += [(200 + i, [1.0] * SIZE if i % 2 else [-1.0] * SIZE, 7) for i in range(40)]
    out += [(3, [0.5] * SIZE, 1), (3, [0.5] * SIZE, 1), (None, [0.25] * SIZE, 1)]
    bad = [None, [], [None] * SIZE, [nan] + [0.0] * (SIZE - 1), [0.0] * (SIZE - 1) + [-inf], [1.0] * (SIZE - 1), [3e30] * SIZE]
    return out + [(1000 + i, v, 1) for i, v in enumerate(bad)]


@pytest.fixture(scope="module")
def table(spark, rows):
    # further columns with names that the operators use themselves
    full = [(*row, "x", 0) for row in rows]
    return spark.createDataFrame(full, "vec_id long, embedding array<float>, label int, row string, `cluster.n` int").repartition(3)


def usable(rows):
    good = [r for r in rows if r[1] and len(r[1]) == SIZE and all(x is not None and abs(x) < 1e6 for x in r[1])]
    return [(i, [floor(1024 * float(np.float32(x))) for x in v], label) for i, v, label in good]


def nearest(point, centers):
    return min((sum((a - b) ** 2 for a, b in zip(point, c, strict=True)), i) for i, c in enumerate(centers))


def moved(points, centers):
    members = [[] for _ in centers]
    for p in points:
        members[nearest(p, centers)[1]].append(p)
    return [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, centers, strict=True)]


def test_clusters_equal_an_exhaustive_search(table, rows):
    kept = usable(rows)
    rank = lambda r: (r[0] is None, sha256(f"3:{r[0]}".encode()).hexdigest(), r[1])
    centers = [v for _, v, _ in sorted(kept, key=rank)[:8]]
    for _ in range(10):
        centers = moved([v for _, v, _ in kept], centers)
    want = [(i, *nearest(v, centers)[::-1]) for i, v, _ in kept]
    got = cluster_vectors(table, size=SIZE).collect()
    assert sorted(((r.row.vec_id, r.cluster, r.distance) for r in got), key=repr) == sorted(want, key=repr)
    assert {r.inertia for r in got} == {sum(w[2] for w in want)}
    for r in got:
        assert r.centroid == centers[r.cluster] and r.row["cluster.n"] == 0
        assert r.cluster_inertia == sum(w[2] for w in want if w[1] == r.cluster)


def test_codes_equal_an_exhaustive_search(table, rows):
    kept = sorted(usable(rows), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    parts = [slice(3 * i, 3 * i + 3) for i in range(4)]
    books = [[v[part] for _, v, _ in kept[:16]] for part in parts]
    for _ in range(4):
        books = [moved([v[part] for _, v, _ in kept], book) for part, book in zip(parts, books, strict=True)]
    want = []
    for i, v, label in kept:
        found = [nearest(v[part], book) for part, book in zip(parts, books, strict=True)]
        want.append((i, "".join(f"{entry:02x}" for _, entry in found), sum(d for d, _ in found), label))
    got = compress_vectors(table, entries=16).collect()
    assert sorted(((r.row.vec_id, r.code, r.error, r.row.label) for r in got), key=repr) == sorted(want, key=repr)
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    for r in got:
        assert r.label_error == sum(w[2] for w in want if w[3] == r.row.label)
        assert r.codebooks_sha256 == sha256(text.encode()).hexdigest()


def test_tables_without_usable_vectors(table):
    for rows in (table.where("false"), table.where("vec_id >= 1000 and vec_id <> 1005")):
        assert cluster_vectors(rows, size=SIZE).count() == compress_vectors(rows).count() == 0


def test_few_vectors_make_few_clusters(table):
    few = table.where("vec_id in (0, 1)")
    assert {r.distance for r in cluster_vectors(few, size=SIZE).collect()} == {0}
    assert {r.error for r in compress_vectors(few).collect()} == {0}


def test_bounds_never_exceed_distances():
    pick = np.random.default_rng(1)
    for scale in (1, 1000, 1 << 25):
        points, centers = pick.integers(-scale, scale + 1, (300, 5)), pick.integers(-scale, scale + 1, (9, 5))
        centers[:4] = points[:4]
        pivots = centers[:4]
        bound = lower_bounds(pivot_distances(points, pivots), pivot_distances(centers, pivots), pivots)
        exact = ((points[:, None] - centers[None]) ** 2).sum(axis=2)
        assert (bound <= exact).all() and (bound > 0.5 * exact).any()


def test_cells_leave_out_only_dominated_entries():
    pick = np.random.default_rng(2)
    book = pick.integers(-300, 300, (64, 4))
    memo = CellMemo(book, width=32, most_cells=100)
    for _ in range(3):
        points = pick.integers(-300, 300, (500, 4))
        exact = ((points[:, None] - book[None]) ** 2).sum(axis=2)
        chosen, distance = memo.nearest(points)
        assert (chosen == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert np.mean([len(x) for x in memo.open.values()]) < 20
