"""A small causal self-attention language model over subwords, in numpy.

Every subword is a class of its own, numbered by frequency.  One layer of masked
self-attention and a feed-forward step predict the next class, first its group
and then the class within the group, and whether it ends its word.  So "end" and
the start of "endless" are different events, and all that can follow adds up to 1.
A text is given as codes: twice the class, plus 1 at the end of a word.  Long texts
are read in overlapping windows: the overlap only gives context, so that every
subword is learned from and scored exactly once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

WIDTH = 32
WINDOW = 32
OVERLAP = 8
WINDOWS_AT_ONCE = 256
STEPS = 450
WINDOWS_PER_STEP = 64
# Most windows that ``fit`` draws from; further ones replace some of them at random.
WINDOWS_HELD = 1 << 16
# Classes per group; neighbours in frequency share a group.
GROUP = 256


class Subwords(NamedTuple):
    """The class of each subword id; for each class, its log share in the corpus and the log odds of ending a word."""

    class_of: np.ndarray
    log_class: np.ndarray
    end_odds: np.ndarray


def subword_classes(counts: np.ndarray, ends: np.ndarray | None = None) -> Subwords:
    """Classes from the count of every id, the most frequent first.

    ``ends`` says how often each id ended a word; by default, half of the time.
    """
    ends = counts / 2 if ends is None else ends
    order = np.argsort(-counts, kind="stable")
    class_of = np.empty(len(counts), np.int64)
    class_of[order] = np.arange(len(counts))
    smoothed = counts[order] + 0.1
    odds = np.log((ends[order] + 0.1) / (counts[order] - ends[order] + 0.1))
    return Subwords(class_of, np.log(smoothed / smoothed.sum()), odds)


def windows(length: int) -> np.ndarray:
    """First positions of the windows that cover a text of ``length`` subwords."""
    return np.arange(0, max(1, length - OVERLAP), WINDOW - OVERLAP)


def flat(rows: np.ndarray) -> np.ndarray:
    """All rows of a batch below each other."""
    return rows.reshape(-1, rows.shape[-1])


def softmax(values: np.ndarray, axis: int) -> np.ndarray:
    """Probabilities along an axis, in place."""
    values -= values.max(axis, keepdims=True)
    np.exp(values, out=values)
    values /= values.sum(axis, keepdims=True)
    return values


def logits(table: np.ndarray, bias: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logits of all rows of a table for each row of ``y``, in columns whose largest value is 0."""
    found = table @ y.T
    found += bias[:, None]
    found -= found.max(0)
    return found


def log_share(table: np.ndarray, bias: np.ndarray, y: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log probability of one chosen row of a table for each row of ``y``."""
    found = logits(table, bias, y)
    own = found[chosen, np.arange(len(y))]
    return own - np.log(np.exp(found, out=found).sum(0))


def choice_gradients(
    table: np.ndarray, bias: np.ndarray, y: np.ndarray, chosen: np.ndarray, share: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradients for ``table``, ``bias`` and ``y``, where each row of ``y`` should choose one row of the table.

    Each choice weighs ``share`` in the loss.  Probabilities stay unscaled; the
    narrow ``y`` is scaled in their place.
    """
    p = logits(table, bias, y)
    np.exp(p, out=p)
    total = p.sum(0)
    p[chosen, np.arange(len(y))] -= total
    scale = np.float32(share) / total
    dy = p.T @ table
    dy *= scale[:, None]
    return p @ (y * scale[:, None]), p @ scale, dy


def summed(at: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers in ``at``, and for each the sum of its rows of ``values``."""
    order = np.argsort(at, kind="stable")
    starts = np.flatnonzero(np.diff(at[order], prepend=-1))
    return at[order[starts]], np.add.reduceat(values[order], starts, 0)


def by_group(chosen: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """The classes of each group that occurs among the chosen ones, and where it does."""
    group = chosen // GROUP
    order = np.argsort(group, kind="stable")
    starts = np.flatnonzero(np.diff(group[order], prepend=-1))
    for rows in np.split(order, starts[1:]):
        if len(rows):
            first = int(group[rows[0]]) * GROUP
            yield slice(first, first + GROUP), rows


class Adam:
    """Running moments of the gradients, and the moves of the weights that follow from them."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights, self.steps = weights, 0
        self.first = {k: np.zeros_like(v) for k, v in weights.items()}
        self.second = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, tuple[np.ndarray | None, np.ndarray]], rate: float) -> None:
        """Moves the given rows; those without any gradient stay as they are, like those left out."""
        self.steps += 1
        for k, (rows, g) in gradients.items():
            some = np.flatnonzero(g.any(1) if g.ndim == 2 else g)
            rows, g = some if rows is None else rows[some], g[some]
            first = self.first[k][rows] * np.float32(0.9) + np.float32(0.1) * g
            second = self.second[k][rows] * np.float32(0.99) + np.float32(0.01) * g * g
            self.first[k][rows], self.second[k][rows] = first, second
            first /= 1 - 0.9**self.steps
            first /= np.sqrt(second / (1 - 0.99**self.steps)) + 1e-8
            self.weights[k][rows] -= np.float32(rate) * first


class AttentionModel:
    """Weights by name; all arrays are in single precision."""

    def __init__(self, log_class: np.ndarray, end_odds: np.ndarray | None = None, seed: int = 5):
        end_odds = np.zeros(len(log_class)) if end_odds is None else end_odds
        end_odds = np.pad(end_odds, (0, -len(end_odds) % GROUP))
        # Classes that never occur fill up the last group.
        log_class = np.pad(log_class, (0, -len(log_class) % GROUP), constant_values=-30)
        draw, classes = np.random.default_rng(seed), len(log_class)
        shapes = {
            "embed": (classes + 1, WIDTH), "place": (WINDOW, WIDTH), "qkv": (WIDTH, 3 * WIDTH),
            "mix": (WIDTH, WIDTH), "up": (WIDTH, 2 * WIDTH), "down": (2 * WIDTH, WIDTH),
            "out": (classes, WIDTH), "group": (WIDTH, classes // GROUP),
        }
        self.weights = {k: draw.normal(0, 0.15, s).astype(np.float32) for k, s in shapes.items()}
        self.weights["bias"] = log_class.astype(np.float32)
        mass = np.exp(log_class).reshape(-1, GROUP).sum(1)
        self.weights["group_bias"] = np.log(mass).astype(np.float32)
        self.weights["end_bias"] = end_odds.astype(np.float32)
        self.weights["end"] = np.zeros(WIDTH, np.float32)
        self.start = classes  # stands before the first subword
        self.mask = np.tril(np.full((WINDOW, WINDOW), -1e9, np.float32), -1)  # keys by queries

    def _attend(self, inputs: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = w["embed"][inputs] + w["place"]
        q, k, v = np.split((flat(x) @ w["qkv"]).reshape(*inputs.shape, -1), 3, axis=-1)
        # Keys by queries here, so that sums over keys run along whole rows.
        a = k @ q.transpose(0, 2, 1)
        a *= np.float32(WIDTH**-0.5)
        a += self.mask
        a = softmax(a, 1).transpose(0, 2, 1)
        return {"x": x, "q": q, "k": k, "v": v, "a": a, "c": a @ v}

    def _feed(self, x: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        h = x + c @ self.weights["mix"]
        r = np.maximum(h @ self.weights["up"], 0)
        return h, r, h + r @ self.weights["down"]

    def log_probabilities(
        self, inputs: np.ndarray, targets: np.ndarray, counts: np.ndarray | None = None
    ) -> np.ndarray:
        """Natural log probability of the target codes where ``counts`` is true (or of all), in order.

        A class's probability is that of its group times its own within the
        group, so only the logits of one group are needed.
        """
        counts = np.ones(targets.shape, bool) if counts is None else counts
        w, s = self.weights, self._attend(inputs)
        y, code = self._feed(s["x"][counts], s["c"][counts])[2], targets[counts]
        t = code // 2
        found = log_share(w["group"].T, w["group_bias"], y, t // GROUP)
        for own, rows in by_group(t):
            found[rows] += log_share(w["out"][own], w["bias"][own], y[rows], t[rows] % GROUP)
        odds = y @ w["end"] + w["end_bias"][t]
        return found - np.logaddexp(0, np.where(code % 2, -odds, odds))

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray, counts: np.ndarray | None = None
    ) -> dict[str, np.ndarray]:
        """Gradient of the mean loss for each weight."""
        found = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for k, (rows, values) in self.row_gradients(inputs, targets, counts).items():
            found[k][slice(None) if rows is None else rows] = values
        return found

    def row_gradients(
        self, inputs: np.ndarray, targets: np.ndarray, counts: np.ndarray | None = None
    ) -> dict[str, tuple[np.ndarray | None, np.ndarray]]:
        """For each weight, the rows that the batch bears on (None: all) and their gradients of the mean loss.

        The loss is that of the targets where ``counts`` is true (or of all).  A batch
        holds few of all subwords, so most rows of the large tables are left out.
        """
        counts = np.ones(targets.shape, bool) if counts is None else counts
        w, s = self.weights, self._attend(inputs)
        c = s["c"][counts]
        h, r, y = self._feed(s["x"][counts], c)
        code = targets[counts]
        t, share = code // 2, 1 / code.size
        group, group_bias, dy = choice_gradients(w["group"].T, w["group_bias"], y, t // GROUP, share)
        g = {"group": group.T, "group_bias": group_bias}
        classes, out, bias = [], [], []
        for own, rows in by_group(t):
            found = choice_gradients(w["out"][own], w["bias"][own], y[rows], t[rows] % GROUP, share)
            classes.append(np.arange(own.start, own.stop))
            out.append(found[0])
            bias.append(found[1])
            dy[rows] += found[2]
        wrong = (1 / (1 + np.exp(-(y @ w["end"] + w["end_bias"][t]))) - code % 2).astype(np.float32)
        wrong *= np.float32(share)
        g["end"] = wrong @ y
        dy += wrong[:, None] * w["end"]
        dr = dy @ w["down"].T
        dr *= r > 0
        g["down"], g["up"] = r.T @ dy, h.T @ dr
        dh = dy + dr @ w["up"].T
        g["mix"] = c.T @ dh
        dc = np.zeros_like(s["c"])
        dc[counts] = dh @ w["mix"].T
        ds = dc @ s["v"].transpose(0, 2, 1)
        ds -= (dc * s["c"]).sum(-1, keepdims=True)
        ds *= s["a"]
        ds *= np.float32(WIDTH**-0.5)
        dqkv = np.concatenate(
            (ds @ s["k"], ds.transpose(0, 2, 1) @ s["q"], s["a"].transpose(0, 2, 1) @ dc), -1
        )
        g["qkv"] = flat(s["x"]).T @ flat(dqkv)
        dx = (flat(dqkv) @ w["qkv"].T).reshape(s["x"].shape)
        dx[counts] += dh
        g["place"] = dx.sum(0)
        classes = np.concatenate(classes)
        return {k: (None, v) for k, v in g.items()} | {
            "out": (classes, np.concatenate(out)), "bias": (classes, np.concatenate(bias)),
            "end_bias": summed(t, wrong), "embed": summed(inputs.ravel(), flat(dx)),
        }

    def _cut(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Input classes and target codes of a text's windows, and which targets count where."""
        at = windows(len(codes))[:, None] + np.arange(WINDOW)
        counts = at < len(codes)
        counts[1:, :OVERLAP] = False
        before = np.concatenate(([self.start], codes[:-1] // 2))
        at = np.minimum(at, len(codes) - 1)
        return before[at], codes[at], counts

    def fit(self, texts: Iterable[np.ndarray], steps: int = STEPS, seed: int = 3) -> int:
        """Adam over random windows of the texts; gives the number of windows drawn from.

        At most ``WINDOWS_HELD`` windows are kept, each of all windows as likely as
        the others.  Nothing happens without texts.
        """
        draw = np.random.default_rng(seed)
        inputs = targets = np.zeros((0, WINDOW), np.int64)
        counts, ranks = np.zeros((0, WINDOW), bool), np.zeros(0)
        waiting: list[tuple[np.ndarray, ...]] = []

        def kept() -> tuple[np.ndarray, ...]:
            own = draw.random(sum(len(c[0]) for c in waiting))
            all_ranks = np.concatenate((ranks, own))
            best = np.argsort(all_ranks, kind="stable")[:WINDOWS_HELD]
            return (
                np.concatenate((inputs, *(c[0] for c in waiting)))[best],
                np.concatenate((targets, *(c[1] for c in waiting)))[best],
                np.concatenate((counts, *(c[2] for c in waiting)))[best],
                all_ranks[best],
            )

        for text in texts:
            if len(text):
                waiting.append(self._cut(text))
            if len(waiting) == 256:
                inputs, targets, counts, ranks = kept()
                waiting.clear()
        inputs, targets, counts, ranks = kept()
        if not len(inputs):
            return 0
        adam = Adam(self.weights)
        for step in range(1, steps + 1):
            rows = draw.integers(len(inputs), size=WINDOWS_PER_STEP)
            rate = 0.01 * min(1, step / 20, 0.02 + (steps - step) / (0.7 * steps))
            adam.step(self.row_gradients(inputs[rows], targets[rows], counts[rows]), rate)
        return len(inputs)

    def read(self, batches: Iterable[list[np.ndarray]], seed: int = 3) -> int:
        """Adam over every window of all texts once; gives the number of windows.

        Windows are shuffled within each batch of texts.
        """
        adam, draw, seen = Adam(self.weights), np.random.default_rng(seed), 0
        for texts in batches:
            cut = [self._cut(t) for t in texts if len(t)]
            if not cut:
                continue
            inputs, targets, counts = (np.concatenate([c[k] for c in cut]) for k in range(3))
            order = draw.permutation(len(inputs))
            for rows in np.array_split(order, max(1, round(len(order) / WINDOWS_PER_STEP))):
                rate = 0.003 * min(1, (adam.steps + 1) / 20) / (1 + adam.steps / 200) ** 0.5
                adam.step(self.row_gradients(inputs[rows], targets[rows], counts[rows]), rate)
            seen += len(order)
        return seen

    def flat_weights(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def set_weights(self, row: np.ndarray) -> None:
        """Takes over weights in the order of ``flat_weights``."""
        ends = np.cumsum([w.size for w in self.weights.values()])
        for (name, old), new in zip(self.weights.items(), np.split(row, ends[:-1])):
            self.weights[name] = new.reshape(old.shape).astype(np.float32)

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of every code of all texts, one after the other."""
        cut = [self._cut(t) for t in texts]
        inputs, targets, counts = (np.concatenate([c[k] for c in cut]) for k in range(3))
        parts = [slice(at, at + WINDOWS_AT_ONCE) for at in range(0, len(inputs), WINDOWS_AT_ONCE)]
        return np.concatenate([self.log_probabilities(inputs[p], targets[p], counts[p]) for p in parts])
