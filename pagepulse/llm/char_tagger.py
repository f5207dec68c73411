"""A character tagger in numpy: a bidirectional LSTM whose scores feed a
conditional random field over span tags.

Tag 0 is "outside"; kind k has the tags 2k + 1 (first character) and 2k + 2
(later ones).  Windows are rows of character classes, class 0 being padding.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 12
EMBEDDED = 8
FORBIDDEN = -30.0


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _step_order(steps: int, reverse: bool) -> range:
    return range(steps - 1, -1, -1) if reverse else range(steps)


def _lstm(inputs: np.ndarray, recurrent: np.ndarray, reverse: bool, keep: bool):
    """Hidden states of one direction; with ``keep``, also what training needs."""
    steps, rows, _ = inputs.shape
    h = np.zeros((rows, HIDDEN), np.float32)
    c = np.zeros_like(h)
    states = np.empty((steps, rows, HIDDEN), np.float32)
    trace = []
    for t in _step_order(steps, reverse):
        z = inputs[t] + h @ recurrent
        gates = _sigmoid(z[:, :3 * HIDDEN])
        i, f, o = np.split(gates, 3, axis=1)
        g = np.tanh(z[:, 3 * HIDDEN:])
        before, previous = c, h
        c = f * c + i * g
        squashed = np.tanh(c)
        h = o * squashed
        states[t] = h
        if keep:
            trace.append((t, i, f, o, g, before, previous, squashed))
    return states, trace


def _lstm_gradient(trace, d_states: np.ndarray, recurrent: np.ndarray):
    d_inputs = np.empty((*d_states.shape[:2], 4 * HIDDEN), np.float32)
    d_recurrent = np.zeros_like(recurrent)
    dh = np.zeros(d_states.shape[1:], np.float32)
    dc = np.zeros_like(dh)
    for t, i, f, o, g, before, previous, squashed in reversed(trace):
        dh = dh + d_states[t]
        dc = dc + dh * o * (1 - squashed * squashed)
        dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f),
                             dh * squashed * o * (1 - o), dc * i * (1 - g * g)], axis=1)
        d_inputs[t] = dz
        d_recurrent += previous.T @ dz
        dh = dz @ recurrent.T
        dc = dc * f
    return d_inputs, d_recurrent


def _field_gradient(scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray):
    """Gradient of the negative log-likelihood of ``tags`` (steps x rows)."""
    steps, rows, kinds = scores.shape
    local = np.exp(scores - scores.max(2, keepdims=True))
    moves = np.exp(transitions)
    ahead = np.empty_like(local)
    behind = np.ones_like(local)
    ahead[0] = local[0] / local[0].sum(1, keepdims=True)
    for t in range(1, steps):
        value = (ahead[t - 1] @ moves) * local[t]
        ahead[t] = value / value.sum(1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        value = (behind[t + 1] * local[t + 1]) @ moves.T
        behind[t] = value / value.sum(1, keepdims=True)
    d_scores = ahead * behind
    d_scores /= d_scores.sum(2, keepdims=True)
    pairs = ahead[:-1, :, :, None] * moves * (local[1:] * behind[1:])[:, :, None, :]
    pairs /= pairs.sum((2, 3), keepdims=True)
    d_moves = pairs.sum((0, 1))
    np.subtract.at(d_moves, (tags[:-1].ravel(), tags[1:].ravel()), 1)
    t, r = np.indices(tags.shape)
    d_scores[t, r, tags] -= 1
    return d_scores / rows, d_moves / rows


class CharTagger:
    """Scores characters of windows and decodes tag sequences."""

    def __init__(self, classes: int, kinds: int, seed: int = 5):
        random = np.random.default_rng(seed)
        tags = 2 * kinds + 1

        def small(*shape):
            return (random.standard_normal(shape) * 0.2).astype(np.float32)

        self.weights = {"letters": small(classes, EMBEDDED), "out": small(2 * HIDDEN, tags),
                        "out_bias": np.zeros(tags, np.float32), "moves": np.zeros((tags, tags), np.float32)}
        for side in ("left", "right"):
            self.weights |= {f"{side}_in": small(EMBEDDED, 4 * HIDDEN), f"{side}_bias": np.zeros(4 * HIDDEN, np.float32),
                             f"{side}_recurrent": small(HIDDEN, 4 * HIDDEN)}
        # An inside tag only follows a tag of its own kind.
        self.barred = np.zeros((tags, tags), np.float32)
        for tag in range(2, tags, 2):
            self.barred[:, tag] = FORBIDDEN
            self.barred[[tag - 1, tag], tag] = 0

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Tag scores (rows x steps x tags) of windows (rows x steps)."""
        w, codes = self.weights, windows.T
        states = [_lstm((w["letters"] @ w[f"{side}_in"] + w[f"{side}_bias"])[codes], w[f"{side}_recurrent"],
                        side == "right", False)[0] for side in ("left", "right")]
        return (np.concatenate(states, 2) @ w["out"] + w["out_bias"]).transpose(1, 0, 2)

    def gradient(self, windows: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        w, codes = self.weights, windows.T
        embedded = w["letters"][codes]
        runs = [_lstm(embedded @ w[f"{side}_in"] + w[f"{side}_bias"], w[f"{side}_recurrent"], side == "right", True)
                for side in ("left", "right")]
        states = np.concatenate([run[0] for run in runs], 2)
        d_scores, d_moves = _field_gradient(states @ w["out"] + w["out_bias"], tags.T, w["moves"] + self.barred)
        found = {"moves": d_moves, "out": np.einsum("trh,trk->hk", states, d_scores), "out_bias": d_scores.sum((0, 1))}
        d_states = d_scores @ w["out"].T
        d_embedded = np.zeros_like(embedded)
        for k, side in enumerate(("left", "right")):
            d_inputs, found[f"{side}_recurrent"] = _lstm_gradient(
                runs[k][1], d_states[:, :, k * HIDDEN:(k + 1) * HIDDEN], w[f"{side}_recurrent"])
            found[f"{side}_in"] = np.einsum("tre,trz->ez", embedded, d_inputs)
            found[f"{side}_bias"] = d_inputs.sum((0, 1))
            d_embedded += d_inputs @ w[f"{side}_in"].T
        found["letters"] = np.zeros_like(w["letters"])
        np.add.at(found["letters"], codes, d_embedded)
        return found

    def fit(self, windows: np.ndarray, tags: np.ndarray, steps: int = 250, rows: int = 48,
            rate: float = 0.02, seed: int = 5) -> CharTagger:
        """Train by Adam on windows with a tag for each character."""
        random = np.random.default_rng(seed)
        mean = {name: np.zeros_like(value) for name, value in self.weights.items()}
        square = {name: np.zeros_like(value) for name, value in self.weights.items()}
        for step in range(1, steps + 1):
            picked = random.integers(0, len(windows), rows)
            for name, slope in self.gradient(windows[picked], tags[picked]).items():
                slope = np.clip(slope, -5, 5)
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope * slope
                pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
                self.weights[name] -= (pace * (mean[name] / (1 - 0.9 ** step))
                                       / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
        return self

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The likeliest tag sequence for scores of one stretch of text."""
        moves = self.weights["moves"] + self.barred
        best = scores[0] + self.barred[0]
        back = np.zeros(scores.shape, np.int64)
        for t in range(1, len(scores)):
            reached = best[:, None] + moves
            back[t] = reached.argmax(0)
            best = reached.max(0) + scores[t]
        path = np.empty(len(scores), np.int64)
        path[-1] = best.argmax()
        for t in range(len(scores) - 1, 0, -1):
            path[t - 1] = back[t, path[t]]
        return path
