"""Judge the quality of documents from a linear-chain conditional random field over their lines."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from rxlake.llm.common import Scorer, labelled_texts, map_texts
from rxlake.llm.hashing import word_bounds, word_hashes

# Bounds of the fit: labelled documents read, and their characters together.
SAMPLE_DOCUMENTS = 6_000
SAMPLE_CHARS = 15_000_000
STEPS = 250
THRESHOLD = 0.3

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "symbol": b"#$%&*@^~<>{}[]\\/=+_`",
    "bar": b"|",
    "bang": b"!?",
    "stop": b".",
    "comma": b",;:",
    "quote": b"\"'()-",
}
_TABLES = [np.isin(np.arange(256), list(chars)) for chars in _CLASSES.values()]
_BEYOND_ASCII = np.arange(256) >= 128
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


@dataclass(frozen=True)
class LineField:
    """Weights of line features and of label changes, and the scale of document scores."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    moves: np.ndarray
    slope: float = 1.0
    shift: float = 0.0


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, each line's length in bytes, and the first line of each text."""
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    text = np.frombuffer(b"\n".join(encoded) + b"\n", dtype=np.uint8)
    ends = np.flatnonzero(text == 10)
    bounds = np.concatenate(([0], ends + 1))
    lengths = np.diff(bounds) - 1
    text_starts = np.cumsum([0, *(len(e) + 1 for e in encoded[:-1])])
    first_lines = np.searchsorted(bounds, text_starts)
    size = np.maximum(lengths, 1)

    within = lambda places: np.diff(np.searchsorted(places, bounds))
    shares = [within(np.flatnonzero(t[text])) / size for t in (*_TABLES, _BEYOND_ASCII)]
    starts, stops = word_bounds(_SPACE[text])
    hashes = word_hashes(text, starts, stops)
    line = np.searchsorted(bounds, starts, side="right") - 1
    words = np.bincount(line, minlength=len(lengths))
    some = np.maximum(words, 1)
    same = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
    repeated = np.bincount(line[1:][same], minlength=len(lengths)) / some
    # The line number in the upper bits keeps the words of a line together when sorted.
    keys = np.sort((line.astype(np.uint64) << np.uint64(32)) | (hashes >> np.uint64(32)))
    fresh = keys[np.flatnonzero(np.diff(keys, prepend=~keys[:1]))] >> np.uint64(32)
    distinct = np.bincount(fresh.astype(np.int64), minlength=len(lengths)) / some
    own = np.column_stack(
        [*shares, repeated, distinct, np.log1p(words), lengths / some / 10, lengths == 0]
    ).astype(np.float32)
    return own, lengths, first_lines


def with_neighbours(own: np.ndarray, first_lines: np.ndarray) -> np.ndarray:
    """Each line's features beside those of the lines before and after it in its text."""
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first_lines] = 0
    after[first_lines[1:] - 1] = 0
    return np.hstack([own, before, after, np.ones((len(own), 1), np.float32)])


def forward_backward(
    scores: np.ndarray, first_lines: np.ndarray, moves: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the summed probability of each label change.

    `scores` are log odds of good for each line alone, `moves` log weights between neighbouring
    labels. All texts advance together, one line at a time.
    """
    n = len(scores)
    counts = np.diff(np.append(first_lines, n))
    order = np.argsort(-counts, kind="stable")
    starts, counts = first_lines[order], counts[order]
    local = np.ones((n, 2))
    local[:, 1] = np.exp(np.clip(scores, -30, 30))
    weights = np.exp(moves)
    ahead, behind = np.empty((n, 2)), np.ones((n, 2))
    longest = int(counts[0]) if len(counts) else 0
    active = np.searchsorted(-counts, -np.arange(1, longest + 1), side="right")
    for t in range(longest):
        at = starts[: active[t]] + t
        a = local[at] * (ahead[at - 1] @ weights if t else 1.0)
        ahead[at] = a / a.sum(axis=1, keepdims=True)
    for t in range(longest - 1, 0, -1):
        at = starts[: active[t]] + t
        b = (behind[at] * local[at]) @ weights.T
        behind[at - 1] = b / b.sum(axis=1, keepdims=True)
    both = ahead * behind
    inner = np.ones(n, dtype=bool)
    inner[first_lines] = False
    later = np.flatnonzero(inner)
    pairs = ahead[later - 1][:, :, None] * weights * (local * behind)[later][:, None, :]
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    return both[:, 1] / both.sum(axis=1), pairs.sum(axis=0)


def text_quality(good: np.ndarray, lengths: np.ndarray, first_lines: np.ndarray) -> np.ndarray:
    """Log odds of the length-weighted mean of a text's line probabilities."""
    weight = lengths + 1.0
    share = np.add.reduceat(good * weight, first_lines) / np.add.reduceat(weight, first_lines)
    share = np.clip(share, 1e-6, 1 - 1e-6)
    return np.log(share / (1 - share))


def train(texts: list[str], labels: list[int]) -> LineField:
    """Fit the field to texts whose lines all carry the text's label."""
    own, lengths, first_lines = line_features(texts)
    mean, spread = own.mean(axis=0), own.std(axis=0) + 1e-3
    x = with_neighbours((own - mean) / spread, first_lines)
    truth = np.asarray(labels, dtype=float)
    owner = np.repeat(np.arange(len(texts)), np.diff(np.append(first_lines, len(own))))
    y = truth[owner]
    inner = np.ones(len(y), dtype=bool)
    inner[first_lines] = False
    seen = np.diag([float((inner & (y == 0)).sum()), float((inner & (y == 1)).sum())])
    # Long texts weigh no more than short ones.
    weight = 1.0 / np.bincount(owner)[owner]
    params = np.zeros(x.shape[1] + 4)
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, STEPS + 1):
        w, moves = params[:-4], params[-4:].reshape(2, 2)
        good, changes = forward_backward(x @ w, first_lines, moves)
        gradient = np.concatenate(
            [
                x.T @ ((y - good) * weight) / len(texts) - 1e-3 * w,
                ((seen - changes) / len(y) - 1e-2 * moves).ravel(),
            ]
        )
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        scale = np.sqrt(second / (1 - 0.99**step)) + 1e-8
        params = params + 0.05 * first / (1 - 0.9**step) / scale
    w, moves = params[:-4], params[-4:].reshape(2, 2)
    good, _ = forward_backward(x @ w, first_lines, moves)
    slope, shift = calibrate(text_quality(good, lengths, first_lines), truth)
    return LineField(mean, spread, w, moves, slope, shift)


def calibrate(odds: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve from raw log odds to labels, by Newton's method."""
    x = np.column_stack([odds, np.ones(len(odds))])
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        w = w + np.clip(np.linalg.solve(curve, x.T @ (truth - p) - 1e-2 * (w - [1, 0])), -1, 1)
    return float(w[0]), float(w[1])


def fit(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> LineField | None:
    """Learn from at most about SAMPLE_DOCUMENTS texts, of SAMPLE_CHARS characters together.

    Every text labelled 0 or 1 is used when there are fewer. Returns None when there is none.
    """
    sample = labelled_texts(
        documents, labels, label_col, [(0, 1)], SAMPLE_DOCUMENTS, SAMPLE_CHARS, id_col, text_col
    )
    return train([t for _, t, _ in sample], [y for _, _, y in sample]) if sample else None


def _scorer(model: LineField | None) -> Scorer:
    def score(texts: list[str | None]) -> tuple[list[float]]:
        if model is None:
            return ([0.5] * len(texts),)
        own, lengths, first_lines = line_features([t or "" for t in texts])
        x = with_neighbours((own - model.mean) / model.spread, first_lines)
        good, _ = forward_backward(x @ model.weights, first_lines, model.moves)
        odds = text_quality(good, lengths, first_lines) * model.slope + model.shift
        return ((1 / (1 + np.exp(-np.clip(odds, -30, 30)))).tolist(),)

    return score


def judge(
    documents: DataFrame,
    model: LineField | None,
    text_col: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add `score`, the probability that a text is of good quality.

    Every line is labelled good or bad from its own and its neighbours' features; the marginals,
    weighted by line length, give the document's score. Null and empty texts count as one empty
    line. Without a model every score is 0.5. A column named `score` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return map_texts(documents, lambda: _scorer(shared.value), "score double", text_col, keep)
