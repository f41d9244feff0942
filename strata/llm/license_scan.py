"""Find licence notices in documents and report how much of each is there, and where.

Templates are fingerprinted by winnowing into an inverted index, which is small and
goes to every task. A document's own winnowed fingerprints look up candidates, and
a banded alignment of words settles each one.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.license_texts import REQUIRED, TEMPLATES
from strata.llm.words import FOLDED, find_words, portions, run_hashes

#: Words in a fingerprinted run, and runs of which the lowest hash is kept. Any shared passage of RUN + KEEP_ONE_OF - 1 words shares a fingerprint.
RUN, KEEP_ONE_OF = 3, 2
#: Words by which an alignment may shift against the place that its fingerprint suggests.
BAND = 12
#: Words after a passage that may belong to a phrase which its template requires.
AFTER = 2


class Match(NamedTuple):
    """Words ``start`` to ``end`` of a text hold ``matched`` words of a template, in order."""

    template: str
    start: int
    end: int
    matched: int


def winnow(hashes: np.ndarray) -> np.ndarray:
    """The places of each lowest hash among neighbouring runs of words."""
    runs = run_hashes(hashes, RUN)
    if len(runs) < KEEP_ONE_OF:
        return np.arange(len(runs))
    windows = np.lib.stride_tricks.sliding_window_view(runs, KEEP_ONE_OF)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def align(template: np.ndarray, text: np.ndarray, shift: int) -> tuple[int, int, int]:
    """The most words of a template that a text holds in order, and the first and last of them in the text.

    Word i of the template may match the text's words from i + shift - BAND to
    i + shift + BAND. Of equally long alignments the shortest passage counts.
    """
    # for each place in the text: the best (words, -length so far, start) that ends there or before
    none = (0, 0, -1)
    row = defaultdict(lambda: none)
    best, at = none, -1
    for i, word in enumerate(template):
        now = defaultdict(lambda: none)
        low, high = max(0, i + shift - BAND), min(len(text), i + shift + BAND + 1)
        for j in range(low, high):
            here = max(row[j], now[j - 1])
            if text[j] == word:
                count, _, start = row[j - 1]
                start = j if start < 0 else start
                here = max(here, (count + 1, start - j, start))
                if here[:2] > best[:2] and here[2] == start:
                    best, at = here, j
            now[j] = here
        now[high] = now[high - 1]
        row = now
    return best[0], best[2], at + 1


def _words(text: str) -> np.ndarray:
    return find_words(pa.array([text]), FOLDED).hash


def _holds(data: bytes, part: bytes) -> bool:
    """Whether 64-bit words hold others in a row."""
    at = data.find(part)
    while at % 8 and at > 0:
        at = data.find(part, at + 1)
    return at >= 0


class TemplateIndex:
    """Templates by their winnowed fingerprints."""

    def __init__(self, templates: dict[str, str], required: dict[str, tuple[str, ...]]):
        self.words = {name: _words(text) for name, text in templates.items()}
        self.required = {name: [[_words(x).tobytes() for x in phrase.split("|")] for phrase in required.get(name, ())] for name in templates}
        self.places: dict[int, list[tuple[str, int]]] = defaultdict(list)
        for name, words in self.words.items():
            runs = run_hashes(words, RUN)
            # every run of a template is indexed, so a text's choice always meets it
            for at, run in enumerate(runs.tolist()):
                self.places[run].append((name, at))
        self.known = np.array(sorted(self.places), np.uint64)

    def tells(self, name: str, words: np.ndarray) -> bool:
        """Whether words hold all phrases that a template requires."""
        data = words.tobytes()
        return all(any(_holds(data, x) for x in phrase) for phrase in self.required[name])

    def match(self, name: str, words: np.ndarray, shift: int, least: float) -> Match | None:
        """The passage that holds at least a share of a template near a place, if there is one."""
        template = self.words[name]
        low, high = max(0, shift - BAND), min(len(words), shift + len(template) + BAND)
        if high - low < least * len(template) or not self.tells(name, words[low : high + AFTER]):
            return None
        if shift >= 0 and np.array_equal(words[shift : shift + len(template)], template):
            matched, start, end = len(template), shift, shift + len(template)
        else:
            # no alignment has more words than have an equal one within the band
            near = np.zeros(len(template), bool)
            for by in range(shift - BAND, shift + BAND + 1):
                a, b = max(0, -by), min(len(template), len(words) - by)
                if a < b:
                    near[a:b] |= template[a:b] == words[a + by : b + by]
            if near.sum() < least * len(template):
                return None
            matched, start, end = align(template, words, shift)
        return Match(name, start, end, matched) if matched >= least * len(template) and self.tells(name, words[start : end + AFTER]) else None

    def matches(self, words: np.ndarray, found: np.ndarray, least: float) -> list[Match]:
        """Passages of a text that hold at least a share of a template, given its places of known fingerprints.

        The passage with the most words of a template comes first. What is left
        of the text on both sides of it is aligned anew, so equal notices in a row
        are all found, and no two passages overlap.
        """
        runs, hits = run_hashes(words, RUN), defaultdict(list)
        for at in found.tolist():
            for name, place in self.places[int(runs[at])]:
                hits[name, at - place].append(at)
        # an entry without a match yet stands where its best possible one would
        ahead = [((-len(self.words[name]), 0, -len(places), shift, 0.0, name), shift, places, None) for (name, shift), places in hits.items()]
        heapify(ahead)
        # passages found so far, by place, between two empty ones at the text's ends
        starts, ends, out = [len(words)], [0], []
        while ahead:
            (*_, name), shift, places, match = heappop(ahead)
            free = defaultdict(list)
            for at in places:
                i = bisect_right(ends, at) - 1
                if at + RUN <= starts[i]:
                    free[ends[i], starts[i]].append(at)
            if match and (match.start >= ends[i := bisect_right(ends, match.start) - 1] and match.end <= starts[i]):
                out.append(match)
                # the free stretch around the passage becomes two
                starts.insert(i, match.start)
                ends.insert(i + 1, match.end)
                continue
            for (a, b), inside in free.items():
                new = self.match(name, words[a:b], shift - a, least)
                if new:
                    new = new._replace(start=new.start + a, end=new.end + a)
                    # nothing can beat an unbroken copy, so what else starts in it need not be aligned
                    unbroken = new.end - new.start == new.matched == len(self.words[name])
                    rank = (-new.matched, -1 if unbroken else 1, new.start - new.end, new.start, -new.matched / len(self.words[name]), name)
                    heappush(ahead, (rank, shift, inside, new))
        return sorted(out, key=lambda m: m.start)


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, least: float = 0.8) -> DataFrame:
    """One row for each notice in the texts of ``docs`` that has at least the share ``least`` of a template's words.

    Columns: ``doc_id``, ``license``, ``coverage`` (the share), ``start_byte`` and
    ``end_byte`` (the passage in the text's UTF-8 bytes) and ``passage``.

    Words are runs of letters and digits, in any case. Templates of fewer than three
    words are never found. A null text has no notices; rows that share a ``doc_id``
    are scanned one by one. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast((templates, {}) if templates else (TEMPLATES, REQUIRED))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(*shared.value)
        for batch in batches:
            for part in portions(batch, "text"):
                words = find_words(part.column("text"), FOLDED)
                places = winnow(words.hash)
                places = places[np.isin(run_hashes(words.hash, RUN)[places], index.known)]
                rows = []
                for row in np.unique(np.searchsorted(words.first, places, "right") - 1).tolist():
                    a, b = words.first[row], words.first[row + 1]
                    mine = places[(places >= a) & (places + RUN <= b)] - a
                    origin = int(words.offsets[row])
                    for match in index.matches(words.hash[a:b], mine, least):
                        start, end = int(words.start[a + match.start]), int(words.end[a + match.end - 1])
                        rows.append((row, match.template, match.matched / len(index.words[match.template]), start - origin, end - origin, words.data[start:end].tobytes().decode()))
                of, names, shares, starts, ends, passages = zip(*rows, strict=True) if rows else [()] * 6
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(of, pa.int64())), pa.array(names, pa.string()), pa.array(shares, pa.float64()), pa.array(starts, pa.int64()), pa.array(ends, pa.int64()), pa.array(passages, pa.string())],
                    ["doc_id", "license", "coverage", "start_byte", "end_byte", "passage"],
                )

    zero = F.lit(0).cast("long")
    return docs.mapInArrow(scanned, docs.select("doc_id", F.lit("").alias("license"), F.lit(0.0).alias("coverage"), zero.alias("start_byte"), zero.alias("end_byte"), F.lit("").alias("passage")).schema)
