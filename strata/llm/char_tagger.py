"""Marks spans in text, character by character: a bidirectional LSTM with CRF transitions.

The network is small and written in numpy. It learns from windows of text with
labelled spans, on the machine that calls ``train``, and is then sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

#: ASCII characters are told apart; all others share one symbol, and so does padding.
SYMBOLS, OTHER, PAD = 130, 128, 129
#: Score of transitions that no labelling may take.
FORBIDDEN = -1e4

Span = tuple[int, int, int]


def symbols(text: str) -> np.ndarray:
    """The input symbol of each code point."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), OTHER).astype(np.int16)


def tag_row(spans: Sequence[Span], length: int) -> np.ndarray:
    """A tag for each character: 0 outside, ``2k + 1`` where a span of kind k begins, ``2k + 2`` within it."""
    tags = np.zeros(length, np.int64)
    for kind, start, end in spans:
        tags[start:end] = 2 * kind + 2
        tags[start] = 2 * kind + 1
    return tags


def spans_of(tags: np.ndarray) -> list[Span]:
    """The spans that a row of tags describes."""
    edges = [*np.flatnonzero((tags % 2 == 1) | (np.diff(tags, prepend=0) != 0) & (tags == 0)).tolist(), len(tags)]
    return [(int(tags[a] - 1) // 2, a, b) for a, b in zip(edges, edges[1:], strict=False) if tags[a]]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class CharTagger:
    """Weights by name. Those of the LSTM come twice: for reading forwards and backwards."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, kinds: int, hidden: int, rng: np.random.Generator) -> CharTagger:
        tags = 2 * kinds + 1
        normal = lambda *shape: rng.normal(0, 0.15, shape).astype(np.float32)
        weights = {"out": normal(2 * hidden, tags), "out_bias": np.zeros(tags, np.float32), "moves": normal(tags, tags),
                   "in": normal(2, SYMBOLS, 4 * hidden), "rec": normal(2, hidden, 4 * hidden)}
        weights["in"][:, :, hidden : 2 * hidden] += 1  # remember at first
        return cls(weights)

    def moves(self) -> np.ndarray:
        """Transition scores. Only its own kind's beginning or inside leads to an inside tag."""
        scores = self.weights["moves"].astype(np.float64)
        for tag in range(2, len(scores), 2):
            scores[[t for t in range(len(scores)) if t not in (tag, tag - 1)], tag] = FORBIDDEN
        return scores

    def _read(self, codes: np.ndarray) -> tuple[np.ndarray, list]:
        """States of both directions over time for rows of symbols, and what the gradient needs."""
        recurrent, (rows, length) = self.weights["rec"], codes.shape
        size = recurrent.shape[1]
        fed = np.stack([self.weights["in"][0][codes.T], self.weights["in"][1][codes.T[::-1]]], axis=1)
        state, cell = np.zeros((2, rows, size), np.float32), np.zeros((2, rows, size), np.float32)
        states, kept = np.empty((length, 2, rows, size), np.float32), []
        for t in range(length):
            gates = fed[t]
            gates += state @ recurrent
            gates[..., : 3 * size] = sigmoid(gates[..., : 3 * size])
            gates[..., 3 * size :] = np.tanh(gates[..., 3 * size :])
            before, cell = cell, gates[..., size : 2 * size] * cell + gates[..., :size] * gates[..., 3 * size :]
            squashed = np.tanh(cell)
            kept.append((gates, before, squashed))
            state = states[t] = gates[..., 2 * size : 3 * size] * squashed
        return states, kept

    def _read_gradient(self, codes: np.ndarray, states: np.ndarray, kept: list, given: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the LSTM's weights, from those of its states."""
        recurrent = self.weights["rec"]
        size = recurrent.shape[1]
        all_gates = np.empty((len(kept), *kept[0][0].shape), np.float32)
        later_state = later_cell = np.float32(0)
        for t in range(len(kept) - 1, -1, -1):
            gates, before, squashed = kept[t]
            i, f, o, new = (gates[..., k * size : (k + 1) * size] for k in range(4))
            at_state = given[t] + later_state
            at_cell = at_state * o * (1 - squashed**2) + later_cell
            at_gates = all_gates[t]
            np.concatenate([at_cell * new, at_cell * before, at_state * squashed], axis=-1, out=at_gates[..., : 3 * size])
            at_gates[..., : 3 * size] *= gates[..., : 3 * size] * (1 - gates[..., : 3 * size])
            at_gates[..., 3 * size :] = at_cell * i * (1 - new**2)
            later_state, later_cell = at_gates @ recurrent.transpose(0, 2, 1), at_cell * f
        gradient = {"in": np.zeros_like(self.weights["in"]), "rec": np.empty_like(recurrent)}
        for side, read in enumerate((codes.T, codes.T[::-1])):
            given_gates, read = all_gates[:, side].reshape(-1, 4 * size), read.ravel()
            order = np.argsort(read)
            used, first = np.unique(read[order], return_index=True)
            gradient["in"][side, used] = np.add.reduceat(given_gates[order], first)
            gradient["rec"][side] = states[:-1, side].reshape(-1, size).T @ given_gates[len(codes) :]
        return gradient

    @staticmethod
    def _joined(states: np.ndarray) -> np.ndarray:
        """Both directions side by side, in the order of the text."""
        return np.concatenate([states[:, 0], states[::-1, 1]], axis=2)

    def emissions(self, codes: np.ndarray) -> np.ndarray:
        """Scores by time, row and tag."""
        return self._joined(self._read(codes)[0]) @ self.weights["out"] + self.weights["out_bias"]

    def gradient(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean negative log likelihood of tagged rows, and its gradient."""
        states, kept = self._read(codes)
        joined = self._joined(states)
        scores = (joined @ self.weights["out"] + self.weights["out_bias"]).astype(np.float64)
        moves, (length, rows, count) = self.moves(), scores.shape
        # probabilities of all taggings up to and from each place, scaled to a sum of 1
        top = scores.max(axis=2, keepdims=True)
        here, step = np.exp(scores - top), np.exp(moves)
        here[0, :, 2::2] = 0
        ahead, back, scale = np.empty_like(here), np.ones_like(here), np.empty((length, rows, 1))
        for t in range(length):
            ahead[t] = here[t] * (ahead[t - 1] @ step if t else 1)
            scale[t] = ahead[t].sum(axis=1, keepdims=True)
            ahead[t] /= scale[t]
        for t in range(length - 2, -1, -1):
            back[t] = (here[t + 1] * back[t + 1] / scale[t + 1]) @ step.T
        total = (np.log(scale) + top).sum(axis=(0, 2))
        at_scores = ahead * back
        at_moves = step * np.tensordot(ahead[:-1], (here * back / scale)[1:], ((0, 1), (0, 1)))
        time, row = np.arange(length)[:, None], np.arange(rows)
        at_scores[time, row, tags.T] -= 1
        np.add.at(at_moves, (tags[:, :-1], tags[:, 1:]), -1)
        truth = scores[time, row, tags.T].sum(axis=0) + moves[tags[:, :-1], tags[:, 1:]].sum(axis=1)
        at_scores = (at_scores / rows).astype(np.float32)
        size = states.shape[3]
        at_states = at_scores @ self.weights["out"].T
        both = np.stack([at_states[:, :, :size], at_states[::-1, :, size:]], axis=1)
        out = {"out": np.tensordot(joined, at_scores, ((0, 1), (0, 1))), "out_bias": at_scores.sum(axis=(0, 1)), "moves": at_moves / rows}
        out |= self._read_gradient(codes, states, kept, both)
        return float((total - truth).mean()), out

    def decode(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best tags of each row, and by how much each one's score exceeds that of no span."""
        scores, moves = self.emissions(codes), self.moves().astype(np.float32)
        length, rows, count = scores.shape
        from_tag = np.empty((length, rows, count), np.int8)
        best = scores[0].copy()
        best[:, 2::2] += FORBIDDEN
        for t in range(1, length):
            options = best[:, :, None] + moves
            from_tag[t] = options.argmax(axis=1)
            best = options.max(axis=1) + scores[t]
        tags = np.empty((rows, length), np.int64)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(length - 1, 0, -1):
            tags[:, t - 1] = from_tag[t, np.arange(rows), tags[:, t]]
        gain = scores[np.arange(length)[:, None], np.arange(rows), tags.T] - scores[:, :, 0]
        return tags, gain.T


def train(windows: np.ndarray, tags: np.ndarray, kinds: int, hidden: int = 16, steps: int = 240, rows: int = 32,
          rate: float = 0.01, seed: int = 1) -> CharTagger:
    """A tagger fitted to tagged windows by Adam, with a rate that falls to zero."""
    rng = np.random.default_rng(seed)
    model = CharTagger.new(kinds, hidden, rng)
    mean = {name: np.zeros_like(w) for name, w in model.weights.items()}
    spread = {name: np.zeros_like(w) for name, w in model.weights.items()}
    for step in range(1, steps + 1 if len(windows) else 1):
        chosen = rng.integers(0, len(windows), rows)
        _, gradient = model.gradient(windows[chosen], tags[chosen])
        norm = np.sqrt(sum(float((g * g).sum()) for g in gradient.values()))
        for name, g in gradient.items():
            g = g * min(1.0, 5.0 / (norm + 1e-9))
            mean[name] = 0.9 * mean[name] + 0.1 * g
            spread[name] = 0.99 * spread[name] + 0.01 * g * g
            step_size = rate * (1 - (step - 1) / steps) / (1 - 0.9**step)
            change = step_size * mean[name] / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8)
            model.weights[name] = (model.weights[name] - change).astype(np.float32)
    return model
