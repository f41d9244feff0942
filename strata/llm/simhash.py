"""Group near-duplicate texts by the Hamming distance of their SimHash fingerprints.

Equal fingerprints are collapsed before any search. The distinct ones are dealt
to shards that fix all but two blocks of their bits: two fingerprints that differ
in at most two bits agree outside some two blocks, so they meet in at least one
shard, and the free bits bound the shard's size whatever the corpus holds. Each
shard is searched with a BK-tree. A tree travels nowhere: it is built in the task
that holds its shard, because the trees together grow with the corpus and have no
bound that would allow a broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from strata.llm.components import connected_components
from strata.session import shared_dir

SEED = 42
#: Digests that are summed at a time.
PART = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer.

    Words are runs without ASCII white space, with A-Z in lower case. A text of
    fewer words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = list(zip(*(words[i:] for i in range(shingle_words)), strict=False)) or [words]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(shingles), PART):
        digests = b"".join([xxh64_digest(b" ".join(x), SEED) for x in shingles[at : at + PART]])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(shingles)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` for each row of ``docs``, over the whole ``text``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array((fingerprint(text.as_py(), shingle_words) for text in batch.column("text")), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), values], ["doc_id", "fingerprint"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(hashed, docs.select("doc_id", F.lit(0).cast("long").alias("fingerprint")).schema)


class BkTree:
    """Integers in a tree whose edges carry the Hamming distance between child and parent."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def near(self, value: int, radius: int) -> list[int]:
        """The places of all values within the radius.

        By the triangle inequality these lie only behind edges whose distance is
        within the radius of the value's own distance to the parent.
        """
        found, ahead = [], [0] if self.values else []
        while ahead:
            at = ahead.pop()
            distance = (self.values[at] ^ value).bit_count()
            if distance <= radius:
                found.append(at)
            edges = self.children[at]
            ahead += [edges[d] for d in range(distance - radius, distance + radius + 1) if d in edges]
        return found

    def add(self, value: int) -> int:
        """Store a value that the tree doesn't hold yet and return its place."""
        new, at = len(self.values), 0
        self.values.append(value)
        self.children.append({})
        while at != new:
            at = self.children[at].setdefault((self.values[at] ^ value).bit_count(), new)
        return new


def links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Pairs within the radius that connect all values which any such pairs connect.

    A pair whose ends are connected already is left out, so there are fewer pairs
    than values.
    """
    tree, parent, out = BkTree(), [], []

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for value in values:
        near = tree.near(value, radius)
        new = tree.add(value)
        parent.append(new)
        for i in near:
            if top(i) != top(new):
                parent[top(i)] = top(new)
                out.append((tree.values[i], value))
    return out


def _shard_masks(max_bits: int) -> list[int]:
    """Masks that each free ``max_bits`` of three times as many blocks of bits, as signed integers."""
    blocks = 3 * max_bits
    bounds = [64 * i // blocks for i in range(blocks + 1)] if blocks else []
    block = [(1 << b) - (1 << a) for a, b in zip(bounds, bounds[1:], strict=False)]
    masks = [(1 << 64) - 1 - sum(free) for free in combinations(block, max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id`` for each row of ``docs``.

    Fingerprints link at ``max_bits`` (up to 7) or fewer differing bits, and
    ``component_id`` is the smallest ``doc_id`` reachable over any number of links.

    A null text is empty, and texts without words share fingerprint 0, which links
    like any other. Rows that share a ``doc_id`` keep a result each. A null
    ``doc_id`` is larger than all others. An empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    shards = distinct.select("fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in _shard_masks(max_bits)))).alias("mask", "shard"))
    shards = shards.groupBy("mask", "shard").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1).select("members")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [pair for members in batch.column("members") for pair in links(members.values.to_numpy().view(np.uint64).tolist(), max_bits)]
            ends = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])

    groups = connected_components(shards.mapInArrow(linked, "a long, b long"))
    rooted = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    return prints.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")
