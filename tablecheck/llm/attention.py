"""A small causal self-attention language model in numpy.

One attention layer with a residual connection reads a window of token classes and
predicts the next class at every place.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

WINDOW = 48  # places a window holds
CONTEXT = 16  # places at its start that an earlier window has scored
LATER = np.triu(np.full((WINDOW, WINDOW), -1e9, dtype=np.float32), 1)  # causal mask


@dataclass
class Attention:
    embed: np.ndarray  # classes + 1 (the last one starts a text) x width
    place: np.ndarray  # WINDOW x width
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    out: np.ndarray  # width x classes
    bias: np.ndarray

    @staticmethod
    def fresh(classes: int, width: int, prior: np.ndarray) -> Attention:
        """Random weights; ``prior`` holds the log probabilities of the classes without context."""
        pick = np.random.default_rng(11)
        draw = lambda *shape: (pick.standard_normal(shape) * width**-0.5).astype(np.float32)
        return Attention(draw(classes + 1, width), 0.1 * draw(WINDOW, width), draw(width, width), draw(width, width),
                         draw(width, width), 0.1 * draw(width, classes), prior.astype(np.float32))

    def weights(self) -> np.ndarray:
        """All weights in a row."""
        return np.concatenate([part.ravel() for part in vars(self).values()])

    def with_weights(self, weights: np.ndarray) -> Attention:
        parts = np.split(weights.astype(np.float32), np.cumsum([part.size for part in vars(self).values()])[:-1])
        return Attention(*(new.reshape(old.shape) for new, old in zip(parts, vars(self).values())))

    def hidden(self, given: np.ndarray) -> tuple:
        """What is known at each place of a batch of windows, from that place and earlier ones."""
        x = self.embed[given] + self.place
        q, k, v = x @ self.query, x @ self.key, x @ self.value
        weight = q @ k.transpose(0, 2, 1)
        weight *= np.float32(x.shape[-1] ** -0.5)
        weight += LATER
        weight -= weight.max(axis=2, keepdims=True)
        np.exp(weight, out=weight)
        weight /= weight.sum(axis=2, keepdims=True)
        return x + weight @ v, (x, q, k, v, weight)

    def score(self, given: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Log probabilities of the wanted classes behind the context, in order; -1 pads."""
        hidden, wanted = self.hidden(given)[0][:, CONTEXT:].reshape(-1, self.out.shape[0]), wanted[:, CONTEXT:].ravel()
        logits = hidden @ self.out
        logits += self.bias
        logits -= logits.max(axis=1, keepdims=True)
        found = logits[np.arange(len(logits)), wanted]
        np.exp(logits, out=logits)
        return (found - np.log(logits.sum(axis=1)))[wanted >= 0]

    def gradients(self, given: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean loss over all places that aren't padding."""
        hidden, (x, q, k, v, weight) = self.hidden(given)
        flat = lambda a: a.reshape(-1, a.shape[-1])
        real = np.flatnonzero(wanted.ravel() >= 0)
        known = flat(hidden)[real]
        error = known @ self.out
        error += self.bias
        error -= error.max(axis=1, keepdims=True)
        np.exp(error, out=error)
        error /= error.sum(axis=1, keepdims=True) * max(len(real), 1)
        error[np.arange(len(real)), wanted.ravel()[real]] -= 1 / max(len(real), 1)
        d_hidden = np.zeros_like(hidden)
        flat(d_hidden)[real] = error @ self.out.T
        d_weight = d_hidden @ v.transpose(0, 2, 1)
        d_raw = weight * (d_weight - (d_weight * weight).sum(axis=2, keepdims=True)) * np.float32(x.shape[-1] ** -0.5)
        d_q, d_k, d_v = d_raw @ k, d_raw.transpose(0, 2, 1) @ q, weight.transpose(0, 2, 1) @ d_hidden
        d_x = d_hidden + d_q @ self.query.T + d_k @ self.key.T + d_v @ self.value.T
        embed = np.zeros_like(self.embed)
        np.add.at(embed, given.ravel(), flat(d_x))
        return {"embed": embed, "place": d_x.sum(axis=0), "query": flat(x).T @ flat(d_q), "key": flat(x).T @ flat(d_k),
                "value": flat(x).T @ flat(d_v), "out": known.T @ error, "bias": error.sum(axis=0)}


def windows(classes: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """(given, wanted) of overlapping windows; behind the context, each class is wanted once.

    ``start`` is the class that stands before the first one.
    """
    at = np.arange(0, len(classes), WINDOW - CONTEXT)[:, None] - CONTEXT + np.arange(WINDOW)
    padded = np.concatenate([np.full(CONTEXT + 1, start), classes, np.full(WINDOW, start)])
    return padded[at + CONTEXT], np.where((at >= 0) & (at < len(classes)), padded[at + CONTEXT + 1], -1)


class Adam:
    """Steps down the slopes, at a pace of its own for each weight."""

    def __init__(self):
        self.moments, self.steps = {}, 0

    def step(self, model: Attention, slopes: dict[str, np.ndarray], pace: float) -> None:
        self.steps += 1
        for name, slope in slopes.items():
            mean, square = self.moments.get(name, (0, 0))
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            self.moments[name] = mean, square
            getattr(model, name)[...] -= pace * (mean / (1 - 0.9**self.steps)) / (np.sqrt(square / (1 - 0.99**self.steps)) + 1e-8)


def train(texts: list[np.ndarray], prior: np.ndarray, width: int = 32, steps: int = 800, batch: int = 32,
          rate: float = 0.03) -> Attention:
    """Fit to texts of classes by Adam, on windows drawn evenly; without texts, only ``prior`` counts."""
    classes = len(prior)
    model = Attention.fresh(classes, width, prior)
    if not texts:
        model.out[:] = 0
        return model
    given, wanted = (np.concatenate(side) for side in zip(*(windows(text, classes) for text in texts)))
    pick, adam = np.random.default_rng(13), Adam()
    for step in range(1, steps + 1):
        chosen = pick.integers(0, len(given), batch)
        adam.step(model, model.gradients(given[chosen], wanted[chosen]), rate * min(1, step / 50) * (1 - 0.95 * step / steps))
    return model


def train_further(model: Attention, parts: Iterable[list[np.ndarray]], rate: float, batch: int = 32) -> int:
    """Fit to every window of all texts once, a part at a time; returns the number of windows."""
    pick, adam, seen = np.random.default_rng(17), Adam(), 0
    for texts in parts:
        given, wanted = (np.concatenate(side) for side in zip(*(windows(text, len(model.bias)) for text in texts)))
        wanted[:, :CONTEXT] = -1  # an earlier window has taught them
        order = pick.permutation(len(given))
        for chosen in (order[at: at + batch] for at in range(0, len(order), batch)):
            pace = rate * min(1, (adam.steps + 1) / 10) * len(chosen) / batch
            adam.step(model, model.gradients(given[chosen], wanted[chosen]), pace)
        seen += len(given)
    return seen
