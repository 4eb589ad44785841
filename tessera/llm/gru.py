"""A gated recurrent language model in numpy, with its output softmax factored into classes.

A word's probability is that of its class times that within its class. Frequent
words share classes of equal size, whose members have a softmax of their own;
each of the other classes stands for rare words, which the caller tells apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

HIDDEN = 16
# Steps of one window; the state is carried on, gradients are not.
WINDOW = 32
# Rows scored at once: they stay in a core's cache, and the products are small enough for BLAS to keep to one
# thread. Each core has a task already, so more threads would only wait for each other.
BLOCK = 512


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place: most time goes into passes over such arrays."""
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _gates(weights: np.ndarray) -> list[np.ndarray]:
    """The parts of the reset gate, the keep gate and the new value, each in one piece of memory."""
    return [np.ascontiguousarray(weights[:, k : k + HIDDEN]) for k in range(0, 3 * HIDDEN, HIDDEN)]


def _choose(states: np.ndarray, weights: np.ndarray, bias: np.ndarray, chosen: np.ndarray, grads: tuple | None) -> tuple:
    """The log-probability of the chosen column of each row under a softmax.

    With ``grads`` (of weights and bias), adds to them and returns the gradients of the states too.
    """
    scores, every = states @ weights, np.arange(len(states))
    scores += bias
    # States lie within -1 and 1. The limit is far beyond any score that a model trained here gives, and still finite.
    if (np.abs(weights).sum(0) + bias).max() > 80:
        np.minimum(scores, 80, out=scores)
    found = scores[every, chosen]
    np.exp(scores, out=scores)
    total = scores @ np.ones(scores.shape[1], scores.dtype)
    found -= np.log(total)
    if grads is None:
        return found, None
    # Dividing by the totals is left to the narrower factor of each product.
    scores[every, chosen] -= total
    share = -1 / total
    grads[0][...] += (states * share[:, None]).T @ scores
    grads[1][...] += share @ scores
    return found, (scores @ weights.T) * share[:, None]


class Model:
    """Tokens below ``size * classes`` are frequent words, class by class; each later token is a class of rare words."""

    def __init__(self, class_shares: np.ndarray, word_shares: np.ndarray, seed: int = 1):
        """Starts as the unigram model of the given shares: of all classes, and of words (classes, size) in theirs."""
        random = np.random.default_rng(seed)
        self.classes, self.size = word_shares.shape
        tokens = self.classes * self.size + len(class_shares) - self.classes
        # Short numbers are sorted by radix.
        self.short = np.min_scalar_type(tokens)
        self.weights = {
            "input": random.normal(0, 0.1, (tokens, 3 * HIDDEN)).astype(np.float32),
            "state": random.normal(0, 0.1, (HIDDEN, 3 * HIDDEN)).astype(np.float32),
            "class": np.zeros((HIDDEN, len(class_shares)), np.float32),
            "class_bias": np.log(class_shares).astype(np.float32),
            "word": np.zeros((self.classes, HIDDEN, self.size), np.float32),
            "word_bias": np.log(word_shares).astype(np.float32),
        }

    def class_of(self, tokens: np.ndarray) -> np.ndarray:
        frequent = self.classes * self.size
        return np.where(tokens < frequent, tokens // self.size, tokens - frequent + self.classes)

    def walk(self, state: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each row of ``tokens`` (steps, texts), and what the way back needs."""
        inputs, ways = _gates(self.weights["input"]), _gates(self.weights["state"])
        states, trace = np.empty((*tokens.shape, HIDDEN), np.float32), []
        for t, row in enumerate(tokens):
            reset, keep = (_sigmoid(np.take(x, row, 0) + state @ way) for x, way in zip(inputs[:2], ways[:2]))
            s = state @ ways[2]
            new = np.tanh(np.take(inputs[2], row, 0) + reset * s)
            trace.append((state, reset, keep, new, s))
            state = states[t] = new + keep * (state - new)
        return states, trace

    def log_likelihood(self, states: np.ndarray, tokens: np.ndarray, grads: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log of each token's probability (for rare words: their class's) after its state.

        With ``grads``, adds the gradients to it and returns those of the states too.
        """
        w, own = self.weights, self.class_of(tokens)
        found = np.empty(len(tokens), w["class"].dtype)
        back = None if grads is None else np.empty(states.shape, found.dtype)
        most = BLOCK if grads is None else BLOCK // 2
        for at in range(0, len(tokens), most):
            part = slice(at, at + most)
            into = None if grads is None else (grads["class"], grads["class_bias"])
            found[part], d = _choose(states[part], w["class"], w["class_bias"], own[part], into)
            if grads is not None:
                back[part] = d
        order = np.argsort(own.astype(self.short), kind="stable")
        borders = np.searchsorted(own[order], np.arange(self.classes + 1))
        for c in range(self.classes):
            for first in range(borders[c], borders[c + 1], most):
                at = order[first : min(first + most, borders[c + 1])]
                into = None if grads is None else (grads["word"][c], grads["word_bias"][c])
                inner, d = _choose(states[at], w["word"][c], w["word_bias"][c], tokens[at] - c * self.size, into)
                found[at] += inner
                if grads is not None:
                    back[at] += d
        return found, back

    def gradients(self, state: np.ndarray, tokens: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, dict]:
        """The state after a window, and the gradients of its log-likelihood, carried back to the window's start."""
        w = self.weights
        grads = {k: np.zeros_like(v) for k, v in w.items()}
        states, trace = self.walk(state, tokens)
        _, back = self.log_likelihood(states.reshape(-1, HIDDEN), targets.ravel(), grads)
        back, later = back.reshape(states.shape), np.zeros_like(state)
        ways_back = [np.ascontiguousarray(x.T) for x in _gates(w["state"])]
        into, by_gate = np.empty((3, *back.shape), back.dtype), _gates(grads["state"])
        for t in range(len(tokens) - 1, -1, -1):
            before, reset, keep, new, s = trace[t]
            d = back[t] + later
            later, rest = d * keep, 1 - keep
            d_new = np.multiply(d * rest, 1 - new * new, out=into[2, t])
            np.multiply(d_new * s, reset * (1 - reset), out=into[0, t])
            np.multiply(later, (before - new) * rest, out=into[1, t])
            # The input's share of the new value doesn't pass the reset gate.
            for total, way, x in zip(by_gate, ways_back, (into[0, t], into[1, t], d_new * reset)):
                total += before.T @ x
                later += x @ way
        grads["state"] = np.concatenate(by_gate, 1)
        order = np.argsort(tokens.ravel().astype(self.short), kind="stable")
        each, first = np.unique(tokens.ravel()[order], return_index=True)
        sums = [np.add.reduceat(x.reshape(-1, HIDDEN)[order], first) for x in into]
        grads["input"][each] += np.concatenate(sums, 1)
        return states[-1], grads

    def train(self, stream: np.ndarray, end: int, streams: int = 64, rate: float = 0.01) -> None:
        """One pass of Adam over ``stream``, tokens of texts that each close with ``end``, cut into parallel streams."""
        length = (len(stream) - 1) // streams
        if length < 1:
            return
        inputs, targets = (stream[k : k + streams * length].reshape(streams, length).T for k in (0, 1))
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        state = np.zeros((streams, HIDDEN), np.float32)
        for n, at in enumerate(range(0, length, WINDOW), 1):
            state, grads = self.gradients(state, inputs[at : at + WINDOW], targets[at : at + WINDOW])
            state = np.where(inputs[min(at + WINDOW, length) - 1][:, None] == end, 0, state).astype(np.float32)
            for k, g in grads.items():
                g = g / targets[at : at + WINDOW].size
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.weights[k] += rate * (first[k] / (1 - 0.9**n)) / (np.sqrt(second[k] / (1 - 0.99**n)) + 1e-6)

    def score(self, texts: list[np.ndarray], end: int) -> np.ndarray:
        """Natural log-likelihood of each whole text, all walked side by side window by window."""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        lengths = np.array([len(texts[i]) for i in order])
        flat, starts = np.concatenate([texts[i] for i in order]), np.cumsum(lengths) - lengths
        totals, state = np.zeros(len(texts)), np.zeros((len(texts), HIDDEN), np.float32)
        last = np.full(len(texts), end)
        for at in range(0, int(lengths[0]), WINDOW):
            active = int(np.searchsorted(-lengths, -at))
            steps = min(WINDOW, int(lengths[0]) - at)
            place = starts[:active] + at + np.arange(steps)[:, None]
            valid = at + np.arange(steps)[:, None] < lengths[:active]
            targets = np.where(valid, flat[np.minimum(place, len(flat) - 1)], end)
            states, _ = self.walk(state[:active], np.concatenate([last[None, :active], targets[:-1]]))
            found, _ = self.log_likelihood(states[valid], targets[valid])
            totals[:active] += np.bincount(np.nonzero(valid)[1], found, active)
            state, last = states[-1], targets[-1]
        out = np.empty(len(texts))
        out[order] = totals
        return out


def average(models: Iterator[tuple[float, dict[str, np.ndarray]]]) -> tuple[float, dict[str, np.ndarray]] | None:
    """The mean of models (tokens seen, weights), by tokens seen."""
    total, sums = 0.0, None
    for seen, weights in models:
        total += seen
        sums = {k: seen * v.astype(np.float64) + (sums[k] if sums else 0) for k, v in weights.items()}
    return (total, {k: (v / total).astype(np.float32) for k, v in sums.items()}) if total else None
