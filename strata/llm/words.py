"""Words of many texts at once: boundaries and 64-bit hashes from the UTF-8 bytes.

Python tasks get their texts as Arrow arrays. The functions here find the
words of such an array and hash them, and runs of them, with array operations
over the shared byte buffer, so no text is turned into Python strings.

Hashes are sums of ``value * BASE**position`` modulo 2**64. The hash of any
run then follows from two prefix sums, whatever the length of the run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BLOCK_BYTES = 1 << 20

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the finaliser of SplitMix64)."""
    x = values.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def byte_map(separators: bytes, lower: bool = False) -> np.ndarray:
    """The value of each byte, 0 for separators; ``lower`` treats A-Z as a-z."""
    values = BYTE_VALUES.copy()
    if lower:
        values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


#: Words are runs of anything but ASCII white space, taken unchanged.
PLAIN = byte_map(WHITE_SPACE)
#: Words are runs of letters, digits and non-ASCII characters, in lower case.
FOLDED = byte_map(bytes(b for b in range(128) if not chr(b).isalnum()), lower=True)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(BASE, BLOCK_BYTES + 1), _powers(INVERSE, BLOCK_BYTES + 1)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE**i`` and ``BASE**-i`` for i below n."""
    return (_UP[:n], _DOWN[:n]) if n <= len(_UP) else (_powers(BASE, n), _powers(INVERSE, n))


class Words(NamedTuple):
    """Words in text order. ``first[d]`` to ``first[d + 1]`` are those of text d."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1 + texts.offset)[texts.offset :]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, values: np.ndarray = PLAIN) -> Words:
    """The words of each text, cut and hashed by a byte map."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (values != 0)[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    hashes = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        # as many whole words as fit in a block, one at least
        to = max(at + 1, int(np.searchsorted(end, start[at] + BLOCK_BYTES, "right")))
        origin = start[at]
        up, down = powers(int(end[to - 1] - origin) + 1)
        sums = np.zeros(len(up), np.uint64)
        np.cumsum(values[data[origin : end[to - 1]]] * up[:-1], out=sums[1:])
        a, b = start[at:to] - origin, end[at:to] - origin
        hashes[at:to] = (sums[b] - sums[a]) * down[a]
        at = to
    return Words(start, end, mix(hashes), np.searchsorted(start, offsets), data, offsets)


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` values from each place on, where so many follow."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.empty(n, np.uint64)
    for at in range(0, n, BLOCK_BYTES // 2):
        to = min(n, at + BLOCK_BYTES // 2)
        part = hashes[at : to + size - 1]
        up, down = powers(len(part) + 1)
        sums = np.zeros(len(up), np.uint64)
        np.cumsum(part * up[:-1], out=sums[1:])
        out[at:to] = (sums[size : size + to - at] - sums[: to - at]) * down[: to - at]
    return mix(out)


def portions(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about ``most_bytes`` together, one row at least."""
    offsets = text_bytes(batch.column(column))[1]
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to
