"""Byte-level BPE encoding and decoding with a given vocabulary.

A chunk of text is merged through a segment tree over its neighbouring pairs. The
tree's root names the leftmost pair of the lowest rank. Merging it changes three
leaves at most, whose paths to the root are then renewed. Many chunks are merged
side by side, as the rows of one array.
"""

from __future__ import annotations

import gc
import json
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from strata.llm.words import portions

#: Unicode's white space; Python's own class has four control characters more.
SPACE = r"\t-\r \x85\xa0  -     　"


def _pattern(letters: str, numbers: str) -> regex.Pattern:
    """The split pattern that belongs to this kind of vocabulary, with white space spelt out."""
    return regex.compile(rf"(?V1)'s|'t|'re|'ve|'m|'ll|'d| ?{letters}+| ?{numbers}+| ?[^{SPACE}{letters}{numbers}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


PIECES = _pattern(r"\p{L}", r"\p{N}")


@cache
def _later() -> tuple[frozenset[str], regex.Pattern]:
    """Letters and numbers that the tokenizers library doesn't know yet, and a pattern that takes them for neither.

    The regex package knows a later version of Unicode.
    """
    everything, classes, later = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000)))), [], ""
    for name in (r"\p{L}", r"\p{N}"):
        unknown = "".join(x for x, _ in Split(Regex(f"{name}+"), "removed").pre_tokenize_str("".join(regex.findall(name, everything))))
        classes.append(f"[{name}--[{unknown}]]" if unknown else name)
        later += unknown
    return frozenset(later), _pattern(*classes)


def split_pattern(text: str) -> regex.Pattern:
    """The pattern that splits a text as the tokenizers library does; the exact one is slow and seldom needed."""
    if text.isascii():
        return PIECES
    later, exact = _later()
    return PIECES if later.isdisjoint(text) else exact


#: Pieces never span the end of such a chunk.
CHUNKS = regex.compile(rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
ADJACENT = re.compile(rf"[{SPACE}][{SPACE}]")
NONE = np.iinfo(np.int64).max
#: No four bytes of ids in a row look like this, wherever they begin.
END = b"\xff" * 4
#: Longer words are merged one by one, all places of the lowest rank at a time.
LONG = 1 << 10
#: Words whose ids are remembered in each Python worker, about 110 MB.
REMEMBERED = 700_000


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@contextmanager
def no_collection() -> Iterator[None]:
    """Hold off Python's cycle collector, which walks through all new lists and finds nothing."""
    was = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was:
            gc.enable()


class BytePairs:
    """A vocabulary with its merges, read from a tokenizer's JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        symbols, vocabulary = _byte_symbols(), told["model"]["vocab"]
        special = {x["content"]: x["id"] for x in told["added_tokens"]}
        self.special = {text: np.array([i], "<u4").tobytes() for text, i in special.items()}
        self.at_special = regex.compile("|".join(regex.escape(x) for x in sorted(special, key=len, reverse=True)) or r"(?!)")
        self.tokens = [b""] * (max([*vocabulary.values(), *special.values()]) + 1)
        for token, i in vocabulary.items():
            self.tokens[i] = token.encode() if token in special else bytes(symbols[c] for c in token)
        for token, i in special.items():
            self.tokens[i] = token.encode()
        self.of_byte = np.zeros(256, np.int64)
        for symbol, byte in symbols.items():
            self.of_byte[byte] = vocabulary[symbol]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in told["model"]["merges"]]
        keys = np.array([self._pair(vocabulary[a], vocabulary[b]) for a, b in pairs], np.int64)
        self.made = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.rank_of = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank_of]
        self.plain: dict[str, bytes] = dict(self.special)
        self.spaced: dict[str, bytes] = {}

    @staticmethod
    def _pair(a, b):
        return a << 32 | b

    def _leaves(self, a: np.ndarray, b: np.ndarray, at: np.ndarray, bits: int) -> np.ndarray:
        """Rank and place of each pair as one number, ``NONE`` if the pair doesn't merge; -1 is no token."""
        key = self._pair(a, b)
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[found] == key) & (a >= 0) & (b >= 0), self.rank_of[found] << bits | at, NONE)

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word; all have the same number of bits in their length."""
        n, size = len(words), max(map(len, words))
        bits = max(1, (size - 1).bit_length())
        leaves = 1 << bits
        lengths = np.fromiter(map(len, words), np.int64, n)
        ids = np.full((n, leaves + 1), -1, np.int64)
        inside = np.arange(leaves + 1) < lengths[:, None]
        ids[inside] = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        after = np.tile(np.arange(1, leaves + 2), (n, 1))
        before = after - 2
        tree = np.full((n, 2 * leaves), NONE)
        row, at = np.nonzero(inside[:, 1:])
        tree[row, at + leaves] = self._leaves(ids[row, at], ids[row, at + 1], at, bits)
        for level in range(bits - 1, -1, -1):
            a = 1 << level
            np.minimum(tree[:, 2 * a : 4 * a : 2], tree[:, 2 * a + 1 : 4 * a : 2], out=tree[:, a : 2 * a])
        open_rows = np.flatnonzero(tree[:, 1] != NONE)
        while len(open_rows):
            root = tree[open_rows, 1]
            at = root & (leaves - 1)
            gone = after[open_rows, at]
            follows, leads = after[open_rows, gone], before[open_rows, at]
            merged = self.made[root >> bits]
            ids[open_rows, at], ids[open_rows, gone] = merged, -1
            after[open_rows, at] = follows
            inner = follows <= leaves
            before[open_rows[inner], follows[inner]] = at[inner]
            next_id = np.where(inner, ids[open_rows, np.minimum(follows, leaves)], -1)
            lead = np.maximum(leads, 0)
            lead_id = np.where(leads >= 0, ids[open_rows, lead], -1)
            rows = np.concatenate((open_rows, open_rows, open_rows[leads >= 0]))
            place = np.concatenate((gone, at, lead[leads >= 0])) + leaves
            value = np.concatenate((np.full(len(at), NONE), self._leaves(merged, next_id, at, bits), self._leaves(lead_id, merged, lead, bits)[leads >= 0]))
            tree[rows, place] = value
            for _ in range(bits):
                place >>= 1
                tree[rows, place] = np.minimum(tree[rows, 2 * place], tree[rows, 2 * place + 1])
            open_rows = open_rows[tree[open_rows, 1] != NONE]
        left = ids >= 0
        ends = np.cumsum(left.sum(axis=1)) * 4
        flat = ids[left].astype("<u4").tobytes()
        return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def _merge_long(self, word: bytes) -> bytes:
        """The ids of one long word.

        A merge makes a token that only later merges use. So the root keeps its rank
        until all pairs of that rank are merged, and one step down the tree finds them.
        """
        n = len(word)
        bits = max(1, (n - 1).bit_length())
        leaves = 1 << bits
        ids = np.concatenate((self.of_byte[np.frombuffer(word, np.uint8)], [-1]))
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[n] = n
        tree = np.full(2 * leaves, NONE)
        at = np.arange(n)
        tree[leaves : leaves + n] = self._leaves(ids[at], ids[at + 1], at, bits)
        for level in range(bits - 1, -1, -1):
            tree[1 << level : 2 << level] = tree[2 << level : 4 << level].reshape(-1, 2).min(axis=1)
        while tree[1] != NONE:
            rank = tree[1] >> bits
            nodes = np.array([1])
            for _ in range(bits):
                nodes = np.stack((2 * nodes, 2 * nodes + 1), axis=1).ravel()
                nodes = nodes[(tree[nodes] != NONE) & (tree[nodes] >> bits == rank)]
            at = nodes - leaves
            # of pairs that share a token, the first merges, then the third and so on
            first = np.concatenate(([True], after[at[:-1]] != at[1:]))
            run = np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            gone = after[at]
            ids[at], ids[gone] = self.made[rank], -1
            after[at] = after[gone]
            before[after[at]] = at
            changed = np.unique(np.concatenate((at, before[at][before[at] >= 0])))
            tree[gone + leaves] = NONE
            tree[changed + leaves] = self._leaves(ids[changed], ids[after[changed]], changed, bits)
            places = np.unique(np.concatenate((gone, changed)) + leaves >> 1)
            while places[0]:
                tree[places] = np.minimum(tree[2 * places], tree[2 * places + 1])
                places = np.unique(places >> 1)
        return ids[ids >= 0].astype("<u4").tobytes()

    def merged(self, words: list[str]) -> dict[str, bytes]:
        """The ids of each word, words of like lengths together."""
        out = {word: self._merge_long(word.encode()) for word in words if len(word) > LONG}
        words = [word for word in words if word not in out]
        data = [word.encode() for word in words]
        bits = np.frompyfunc(int.bit_length, 1, 1)(np.fromiter(map(len, data), np.int64, len(data)) - 1).astype(np.int64)
        for alike in np.unique(bits):
            chosen = np.flatnonzero(bits == alike).tolist()
            step = max(1, (1 << 18) >> int(alike))
            for at in range(0, len(chosen), step):
                part = chosen[at : at + step]
                out.update(zip([words[i] for i in part], self._merge([data[i] for i in part]), strict=True))
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers.

        Texts of special tokens become those tokens.
        """
        with no_collection():
            return self._encode(texts)

    def _encode(self, texts: list[str]) -> list[bytes]:
        plain, spaced = [], []
        for text in texts:
            parts = self._parts(text)
            plain.append(parts[0])
            spaced.append(parts[1])
        chunks, words = set().union(*plain), set().union(*spaced)
        if len(self.spaced) + len(self.plain) > REMEMBERED:
            # frequent words are among those of any batch
            self.spaced = {word: self.spaced[word] for word in words if word in self.spaced}
            self.plain = dict(self.special)
        self._learn(self.plain, {word: word for word in chunks if word not in self.plain})
        self._learn(self.spaced, {word if word[:1] == "\n" else " " + word: word for word in words if word not in self.spaced})
        return [b"".join([*map(self.plain.__getitem__, a), *map(self.spaced.__getitem__, b)]) for a, b in zip(plain, spaced, strict=True)]

    def _learn(self, known: dict[str, bytes], words: dict[str, str]) -> None:
        """Add the ids of new words, given by their texts."""
        # most are searched as one text, in which a carriage return ends each word
        apart = [text for text in words if "\r" in text or text[-1:].isspace() or text[:1].isspace() and text[0] not in " \n" or ADJACENT.search(text)]
        pattern = split_pattern("".join(words))
        single = {text: pattern.findall(text) for text in apart}
        together = [text for text in words if text not in single]
        pieces = pattern.findall("".join([text + "\r" for text in together]))
        merged, new = {}, []
        for piece in {*pieces, *(x for found in single.values() for x in found)}:
            if piece[0] == " " and piece[1:] in self.spaced:
                merged[piece] = self.spaced[piece[1:]]
            else:
                new.append(piece)
        merged |= self.merged(new)
        # a word before a comma or a full stop will come without them too
        self.spaced.update((piece[1:], merged[piece]) for piece in new if piece[0] == " " and piece[1:2].isalpha())
        known.update((words[text], b"".join([merged[x] for x in found])) for text, found in single.items())
        merged["\r"] = END
        known.update(zip(map(words.__getitem__, together), b"".join(map(merged.__getitem__, pieces)).split(END)))

    def _parts(self, text: str) -> tuple[list[str], list[str]]:
        """Chunks as they are, then words that each follow a space or begin with their line feed."""
        if self.special and self.at_special.search(text):
            out, at = [], 0
            for found in self.at_special.finditer(text):
                out += [*CHUNKS.findall(text[at : found.start()]), found[0]]
                at = found.end()
            return out + CHUNKS.findall(text[at:]), []
        if ADJACENT.search(text):
            return CHUNKS.findall(text), []
        words = text.replace("\n", " \n").split(" ")
        return words[:1], words[1:]

    def decode(self, ids: bytes) -> str:
        """The text of ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


@lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """One vocabulary for all tasks of a Python worker."""
    return BytePairs(path)


def default_vocabulary() -> str:
    """The byte-level vocabulary of 50,257 tokens in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``row`` (the other columns as a struct), ``ids`` and ``decoded`` for each row of ``docs``.

    ``ids`` holds the ids of the whole ``text`` as little-endian unsigned 32-bit
    integers, ``decoded`` the text made from them. A null text is empty and has no
    ids. Every row has its own result, repeated ones too, and an empty table gives an
    empty result. ``vocabulary`` is a path that every executor can open.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"), "text")

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(vocabulary)
        for batch in batches:
            for part in portions(batch, "text"):
                ids = pairs.encode([text or "" for text in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(ids, pa.binary()), pa.array(map(pairs.decode, ids), pa.string())], ["row", "ids", "decoded"])

    return rows.mapInArrow(coded, rows.select("row", F.lit(b"").alias("ids"), F.lit("").alias("decoded")).schema)
