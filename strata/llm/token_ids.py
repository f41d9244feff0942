"""Token ids by a compiled encoder, for jobs that only need the ids.

The ids are those of ``strata.llm.bpe``, which also shows how they come about and
decodes them.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import tiktoken

from strata.llm.bpe import BytePairs, byte_pairs

#: The split pattern of the vocabulary, written so that words need no backtracking.
PIECES = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


class TokenIds:
    """Encodes texts with a byte-level vocabulary."""

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs
        # the encoder merges by the rank of what a merge makes, so it gets ranks for ids
        special = {text: int(np.frombuffer(i, "<u4")[0]) for text, i in pairs.special.items()}
        ids = [*pairs.of_byte.tolist(), *pairs.made.tolist()]
        self.ids = np.array([*ids, *special.values()], "<u4")
        ranks = {pairs.tokens[i]: rank for rank, i in enumerate(ids)}
        self.encoder = tiktoken.Encoding("byte pairs", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={text: len(ids) + k for k, text in enumerate(special)})

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; special tokens in the text become those tokens."""
        try:
            return self.ids[self.encoder.encode_to_numpy(text, allowed_special="all")].tobytes()
        except ValueError:
            # white space of several hundred thousand characters exceeds the encoder's stack
            return self.pairs.encode([text])[0]


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """One encoder for all tasks of a Python worker."""
    return TokenIds(byte_pairs(path))
