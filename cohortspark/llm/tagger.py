"""A character-level tagger: a bidirectional LSTM with CRF transitions, trained in numpy from labelled spans."""

from __future__ import annotations

import numpy as np

#: Characters known one by one are ASCII; OTHER stands for all others, PAD for places outside the text.
OTHER, PAD = 128, 129
SYMBOLS = 130
WIDTH = 96
STRIDE = 48
#: Longer stretches are decoded in parts of this size, each with a margin on both sides that fixes its first and last tags.
PART, PART_MARGIN = 4096, 256


def char_ids(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.minimum(codes, OTHER).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Scores every character of a window for each tag; tag 0 is no entity. ``p`` holds all weights."""

    def __init__(self, tags: int, hidden: int = 20, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(np.float32)
        self.tags, self.hidden = tags, hidden
        self.p = {"out": draw(2 * hidden, tags), "bias": np.zeros(tags, np.float32), "step": np.zeros((tags, tags), np.float32)}
        for side in "fb":
            self.p[f"{side}in"], self.p[f"{side}rec"] = draw(SYMBOLS, 4 * hidden), draw(hidden, 4 * hidden)
            self.p[f"{side}in"][:, hidden : 2 * hidden] += 1  # remember at first

    def _run(self, ids: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        n, size = len(ids), self.hidden
        h = c = np.zeros((n, size), np.float32)
        out = np.empty((n, ids.shape[1], size), np.float32)
        given, rec = self.p[f"{side}in"], self.p[f"{side}rec"]
        for t in range(ids.shape[1]):
            z = given[ids[:, t]] + h @ rec
            gates, new = _sigmoid(z[:, : 3 * size]), np.tanh(z[:, 3 * size :])
            before, c = c, gates[:, size : 2 * size] * c + gates[:, :size] * new
            squashed = np.tanh(c)
            if keep is not None:
                keep.append((h, before, gates, new, squashed))
            h = gates[:, 2 * size :] * squashed
            out[:, t] = h
        return out

    def scores(self, ids: np.ndarray) -> np.ndarray:
        both = np.concatenate([self._run(ids, "f"), self._run(ids[:, ::-1], "b")[:, ::-1]], axis=2)
        return both @ self.p["out"] + self.p["bias"]

    def gradients(self, ids: np.ndarray, gold: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Negative log likelihood of the gold tags and its gradient for every weight."""
        n, length = ids.shape
        kept: dict[str, list] = {"f": [], "b": []}
        both = np.concatenate([self._run(ids, "f", kept["f"]), self._run(ids[:, ::-1], "b", kept["b"])[:, ::-1]], axis=2)
        scores, step = both @ self.p["out"] + self.p["bias"], self.p["step"]
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, length):
            ahead[:, t] = _logsum(ahead[:, t - 1, :, None] + step, 1) + scores[:, t]
        for t in range(length - 2, -1, -1):
            back[:, t] = _logsum(step + (scores[:, t + 1] + back[:, t + 1])[:, None, :], 2)
        total = _logsum(ahead[:, -1], 1)
        rows, places = np.arange(n)[:, None], np.arange(length)
        true = scores[rows, places, gold].sum(1) + step[gold[:, :-1], gold[:, 1:]].sum(1)
        slope = np.exp(ahead + back - total[:, None, None])
        slope[rows, places, gold] -= 1
        pairs = np.exp(ahead[:, :-1, :, None] + step + (scores + back)[:, 1:, None, :] - total[:, None, None, None]).sum((0, 1))
        np.add.at(pairs, (gold[:, :-1], gold[:, 1:]), -1)
        slope /= n
        grads = {"step": pairs / n, "out": np.einsum("nth,ntk->hk", both, slope, optimize=True), "bias": slope.sum((0, 1))}
        down = slope @ self.p["out"].T
        grads |= self._back(ids, down[:, :, : self.hidden], "f", kept["f"])
        grads |= self._back(ids[:, ::-1], down[:, ::-1, self.hidden :], "b", kept["b"])
        return float((total - true).mean()), grads

    def _back(self, ids: np.ndarray, down: np.ndarray, side: str, kept: list) -> dict[str, np.ndarray]:
        size, rec = self.hidden, self.p[f"{side}rec"]
        inner, slopes = np.zeros_like(rec), np.empty((*ids.shape, 4 * size), np.float32)
        dh = dc = np.zeros((len(ids), size), np.float32)
        for t in range(ids.shape[1] - 1, -1, -1):
            h, before, gates, new, squashed = kept[t]
            enter, stay, leave = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :]
            dh = dh + down[:, t]
            dc = dc + dh * leave * (1 - squashed**2)
            dz = np.concatenate([dc * new * enter * (1 - enter), dc * before * stay * (1 - stay),
                                 dh * squashed * leave * (1 - leave), dc * enter * (1 - new**2)], axis=1)
            slopes[:, t] = dz
            inner += h.T @ dz
            dh, dc = dz @ rec.T, dc * stay
        given = (np.arange(SYMBOLS)[:, None] == ids.ravel()).astype(np.float32) @ slopes.reshape(-1, 4 * size)
        return {f"{side}in": given, f"{side}rec": inner}

    def train(self, ids: np.ndarray, gold: np.ndarray, steps: int = 300, batch: int = 64, rate: float = 0.01, seed: int = 1) -> None:
        """Adam over random batches, with a falling rate."""
        rng = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for i in range(1, steps + 1):
            rows = rng.integers(0, len(ids), batch)
            _, grads = self.gradients(ids[rows], gold[rows])
            norm = max(1.0, float(np.sqrt(sum((g**2).sum() for g in grads.values()))) / 5)
            for k, g in grads.items():
                g = g / norm
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                size = rate * (1 - i / (steps + 1)) ** 0.5
                self.p[k] = (self.p[k] - size * (first[k] / (1 - 0.9**i)) / (np.sqrt(second[k] / (1 - 0.99**i)) + 1e-8)).astype(np.float32)


def windows(ids: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """Starts of the overlapping windows that hold a marked place, each with a neighbour's margin on both sides."""
    cells = np.unique(marked // STRIDE)
    cells = np.unique(np.concatenate([cells - 1, cells]))
    return cells * STRIDE


def tag_texts(tagger: Tagger, texts: list[np.ndarray], marked: list[np.ndarray], batch: int = 512) -> list[list[tuple[int, int, int]]]:
    """Spans (tag, start, end) in each text, looking at all windows that hold a marked place.

    Where windows overlap, their scores are averaged, those far from a window's edge counting more. Each stretch of
    joined windows is then decoded as a whole, so an entity that spans windows comes out once.
    """
    starts = [windows(t, m) for t, m in zip(texts, marked, strict=True)]
    offsets = np.arange(WIDTH)
    cut = []
    for text, places in zip(texts, starts, strict=True):
        at = places[:, None] + offsets
        inside = (at >= 0) & (at < len(text))
        cut.append(np.where(inside, text[np.clip(at, 0, len(text) - 1)], PAD))
    rows = np.concatenate(cut) if cut else np.zeros((0, WIDTH), np.int64)
    scores = np.concatenate([tagger.scores(rows[i : i + batch]) for i in range(0, len(rows), batch)] or [np.zeros((0, WIDTH, tagger.tags))])
    weight = np.minimum(offsets + 1, WIDTH - offsets).astype(np.float32)[:, None]
    stretches, owner, row = [], [], 0
    for i, places in enumerate(starts):
        for run in np.split(np.arange(len(places)), np.flatnonzero(np.diff(places) > STRIDE) + 1):
            if not len(run):
                continue
            low = int(places[run[0]])
            total = np.zeros((len(run) * STRIDE + WIDTH - STRIDE, tagger.tags), np.float32)
            seen = np.zeros((len(total), 1), np.float32)
            for k in run:
                a = int(places[k]) - low
                total[a : a + WIDTH] += scores[row + k] * weight
                seen[a : a + WIDTH] += weight
            skip = max(0, -low)
            stretches.append((total / seen)[skip : len(texts[i]) - low])
            owner.append((i, low + skip))
        row += len(places)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (i, low), tags in zip(owner, decode(stretches, tagger.p["step"]), strict=True):
        edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
        found[i] += [(int(tags[a]), low + int(a), low + int(b)) for a, b in zip(edges, edges[1:], strict=False) if tags[a]]
    return found


def decode(stretches: list[np.ndarray], step: np.ndarray) -> list[np.ndarray]:
    """The best tags of each stretch under the transitions."""
    parts = [(i, at) for i, stretch in enumerate(stretches) for at in range(0, len(stretch), PART)]
    tags = _decode_parts([stretches[i][max(0, at - PART_MARGIN) : at + PART + PART_MARGIN] for i, at in parts], step)
    out: list[list[np.ndarray]] = [[np.zeros(0, int)] for _ in stretches]
    for (i, at), some in zip(parts, tags, strict=True):
        out[i].append(some[min(at, PART_MARGIN) :][:PART])
    return [np.concatenate(x) for x in out]


def _decode_parts(stretches: list[np.ndarray], step: np.ndarray) -> list[np.ndarray]:
    """Decode many short stretches at a time, those of like length together."""
    out: list[np.ndarray] = [np.zeros(0, int)] * len(stretches)
    order = sorted(range(len(stretches)), key=lambda i: len(stretches[i]))
    for group in (order[i : i + 256] for i in range(0, len(order), 256)):
        sizes = np.array([len(stretches[i]) for i in group])
        scores = np.zeros((len(group), int(sizes.max()), len(step)), np.float32)
        for row, i in enumerate(group):
            scores[row, : sizes[row]] = stretches[i]
        best, came = scores[:, 0], np.zeros(scores.shape, np.int8)
        for t in range(1, scores.shape[1]):
            paths = best[:, :, None] + step
            came[:, t] = paths.argmax(1)
            best = np.where((t < sizes)[:, None], paths.max(1) + scores[:, t], best)
        tags = np.zeros(scores.shape[:2], int)
        last = best.argmax(1)
        for t in range(scores.shape[1] - 1, -1, -1):
            live = t < sizes
            tags[live, t] = last[live]
            last = np.where(live, came[np.arange(len(group)), t, last], last)
        for row, i in enumerate(group):
            out[i] = tags[row, : sizes[row]]
    return out
