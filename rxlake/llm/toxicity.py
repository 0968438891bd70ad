"""Score toxicity with a small bidirectional gated recurrent network, trained in numpy."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from rxlake.llm.common import Scorer, labelled_texts, map_texts
from rxlake.llm.quality import calibrate

# Bounds of the fit: rows read of each label, and their characters together.
SAMPLE_DOCUMENTS = 3_000
SAMPLE_CHARS = 8_000_000
EPOCHS = 4
THRESHOLD = 0.3

# A small sample is read more often, up to this many times.
MOST_EPOCHS = 20

# Words per window, and from one window to the next: neighbouring windows overlap.
WINDOW = 32
STRIDE = 16
VOCABULARY = 4_096
# Texts that must hold a word before the network knows it as a whole.
LEAST_TEXTS = 3
BUCKETS = 1 << 14
WORD_SIZE = 8
CHAR_SIZE = 8
HIDDEN = 8
BATCH_WINDOWS = 1_024
# Words whose network inputs a task remembers.
REMEMBERED = 300_000

_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Network:
    """Parameters by name, the row of each known word, and the scale of document scores."""

    words: dict[str, int]
    values: dict[str, np.ndarray]
    slope: float = 1.0
    shift: float = 0.0


def tokens(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def char_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed sequences of three to five bytes of each word with marked ends, and their counts.

    The buckets of the first word come first, then those of the second, and so on.
    """
    marked = [f"<{w}>".encode("utf-8", "surrogatepass") for w in words]
    lengths = np.array([len(m) for m in marked])
    text = np.frombuffer(b"".join(marked) + bytes(4), np.uint8).astype(np.uint32)
    ends = np.cumsum(lengths)
    left = np.repeat(ends, lengths) - np.arange(len(text) - 4)
    buckets, valid = np.empty((len(left), 3), np.uint32), np.empty((len(left), 3), bool)
    value = text[:-4] * np.uint32(0x01000193) + text[1:-3]
    for i, n in enumerate((3, 4, 5)):
        value = value * np.uint32(0x01000193) + text[n - 1 : len(text) - 5 + n]
        mixed = (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        buckets[:, i], valid[:, i] = (mixed >> np.uint32(12)) % BUCKETS, left >= n
    # A word of one letter has a single sequence of three bytes at least.
    return buckets[valid].astype(np.int64), np.add.reduceat(valid.sum(axis=1), ends - lengths)


def window_starts(n: int) -> range:
    """First words of the overlapping windows that cover a text of n words."""
    return range(0, max(1, n - (WINDOW - STRIDE)), STRIDE)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def recur(gates: np.ndarray, inner: np.ndarray, mask: np.ndarray | None, trace: list | None = None):
    """States of a gated recurrent layer; `gates` (time, windows, 3 x HIDDEN) are its inputs.

    States of padding are zero. With `trace`, each step's values are kept for the way back.
    """
    steps, n, _ = gates.shape
    h, two = np.zeros((n, HIDDEN), np.float32), 2 * HIDDEN
    out = np.empty((steps, n, HIDDEN), np.float32)
    for t in range(steps):
        from_state, given = h @ inner, gates[t]
        zr = sigmoid(from_state[:, :two] + given[:, :two])
        z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
        fresh = np.tanh(given[:, two:] + r * from_state[:, two:])
        last, h = h, fresh + z * (h - fresh)
        if mask is not None:
            h = h * mask[t][:, None]
        if trace is not None:
            trace.append((last, z, r, fresh, from_state[:, two:]))
        out[t] = h
    return out


def recur_back(slopes: np.ndarray, inner: np.ndarray, mask: np.ndarray, trace: list):
    """Gradients of `recur` for its gate inputs and its inner weights."""
    on_gates = np.empty((*slopes.shape[:2], 3 * HIDDEN), np.float32)
    on_inner, carried = np.zeros_like(inner), np.zeros_like(slopes[0])
    for t in range(len(slopes) - 1, -1, -1):
        last, z, r, fresh, candidate = trace[t]
        d = (slopes[t] + carried) * mask[t][:, None]
        d_fresh = d * (1 - z) * (1 - fresh**2)
        d_z = d * (last - fresh) * z * (1 - z)
        d_r = d_fresh * candidate * r * (1 - r)
        on_gates[t] = np.hstack([d_z, d_r, d_fresh])
        from_state = np.hstack([d_z, d_r, d_fresh * r])
        on_inner += last.T @ from_state
        carried = d * z + from_state @ inner.T
    return on_gates, on_inner


def attend(states: np.ndarray, mask: np.ndarray | None, v: dict[str, np.ndarray]):
    """Log odds of each window: its states, averaged by attention; also the attention."""
    weight = states @ v["attention"]
    if mask is not None:
        weight = np.where(mask > 0, weight, -30.0)
    weight = np.exp(weight - weight.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", weight, states)
    return pooled @ v["out"] + v["bias"], weight, pooled


def window_odds(ahead: np.ndarray, back: np.ndarray, mask, v: dict[str, np.ndarray]) -> np.ndarray:
    """Log odds of windows from the gate inputs of both directions."""
    turned = None if mask is None else mask[::-1]
    forward = recur(ahead, v["inner_ahead"], mask)
    backward = recur(back[::-1], v["inner_back"], turned)[::-1]
    return attend(np.concatenate([forward, backward], axis=2), mask, v)[0]


class Reader:
    """Turns words into rows of gate inputs, and texts into windows of such rows."""

    def __init__(self, network: Network):
        self.network = network
        self.reset()

    def reset(self) -> None:
        self.rows: dict[str, int] = {}
        self.gates = np.zeros((1024, 6 * HIDDEN), np.float32)
        self.gates[0] = self.network.values["gate_bias"]

    def learn(self, words: list[str]) -> None:
        """Work out the gate inputs of words not met before."""
        if len(self.rows) + len(words) > REMEMBERED:
            self.reset()
        v, start = self.network.values, len(self.rows) + 1
        known = self.network.words
        for at in range(0, len(words), 20_000):
            some = words[at : at + 20_000]
            buckets, sizes = char_grams(some)
            chars = np.add.reduceat(v["chars"][buckets], np.cumsum(sizes) - sizes)
            chars /= sizes[:, None].astype(np.float32)
            whole = v["words"][[known.get(w, 0) for w in some]]
            made = np.hstack([whole, chars]) @ v["outer"] + v["gate_bias"]
            end = start + len(some)
            if end > len(self.gates):
                grown = np.zeros((2 * end, 6 * HIDDEN), np.float32)
                grown[: len(self.gates)] = self.gates
                self.gates = grown
            self.gates[start:end] = made
            self.rows.update(zip(some, range(start, end), strict=True))
            start = end

    def windows(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the words of each window (0 is padding), and the text each belongs to."""
        new = set().union(*texts).difference(self.rows)
        if len(self.rows) + len(new) > REMEMBERED:
            self.reset()
            new = set().union(*texts)
        if new:
            self.learn(sorted(new))
        made, owner = [], []
        for i, words in enumerate(texts):
            n = len(words)
            starts = window_starts(n)
            padded = np.zeros(starts[-1] + WINDOW, np.int32)
            padded[:n] = list(map(self.rows.__getitem__, words))
            made.append(np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE])
            owner.append(np.full(len(starts), i))
        return np.concatenate(made), np.concatenate(owner)

    def odds(self, rows: np.ndarray) -> np.ndarray:
        """Log odds of every window."""
        out, full = np.empty(len(rows), np.float32), (rows > 0).all(axis=1)
        for some, padded in ((np.flatnonzero(full), False), (np.flatnonzero(~full), True)):
            for i in range(0, len(some), BATCH_WINDOWS):
                part = rows[some[i : i + BATCH_WINDOWS]].T
                gates = self.gates[part]
                mask = (part > 0).astype(np.float32) if padded else None
                ahead, back = gates[..., : 3 * HIDDEN], gates[..., 3 * HIDDEN :]
                values = self.network.values
                out[some[i : i + BATCH_WINDOWS]] = window_odds(ahead, back, mask, values)
        return out


def text_odds(reader: Reader, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The largest log odds among each text's windows, with all windows and the largest's place."""
    rows, owner = reader.windows(texts)
    odds = reader.odds(rows)
    order = np.lexsort((-odds, owner))
    best = order[np.searchsorted(owner, np.arange(len(texts)))]
    return odds[best], rows, best


def leaning(toxic: np.ndarray, seen: np.ndarray, share: float) -> np.ndarray:
    """How far the toxic texts among those `seen` exceed their usual share, in deviations."""
    return (toxic - seen * share) / np.sqrt(seen * share + 1)


def telling_words(texts: list[list[str]], truth: np.ndarray) -> list[str]:
    """The words that lean most to toxic or to clean texts, rare ones left out."""
    seen, toxic = Counter(), Counter()
    for words, label in zip(texts, truth, strict=True):
        own = set(words)
        seen.update(own)
        if label:
            toxic.update(own)
    words = sorted(w for w, n in seen.items() if n >= LEAST_TEXTS)
    counts = np.array([(toxic[w], seen[w]) for w in words], float).reshape(-1, 2).T
    order = np.argsort(-np.abs(leaning(*counts, truth.mean())), kind="stable")
    return [words[i] for i in order[:VOCABULARY]]


def initial(words: list[str], seed: int = 7) -> Network:
    """A network with small random weights and a row for each word that it knows as a whole."""
    draw = np.random.default_rng(seed)
    make = lambda *shape, scale: draw.normal(0, scale, shape).astype(np.float32)
    size = WORD_SIZE + CHAR_SIZE
    values = {
        "words": make(len(words) + 1, WORD_SIZE, scale=0.1),
        "chars": make(BUCKETS, CHAR_SIZE, scale=0.3),
        "outer": make(size, 6 * HIDDEN, scale=size**-0.5),
        "gate_bias": np.zeros(6 * HIDDEN, np.float32),
        "inner_ahead": make(HIDDEN, 3 * HIDDEN, scale=HIDDEN**-0.5),
        "inner_back": make(HIDDEN, 3 * HIDDEN, scale=HIDDEN**-0.5),
        "attention": make(2 * HIDDEN, scale=0.5),
        "out": make(2 * HIDDEN, scale=0.5),
        "bias": np.float32([-1.0]),
    }
    return Network({w: i for i, w in enumerate(words, start=1)}, values)


def lean(network: Network, texts: list[list[str]], truth: np.ndarray) -> None:
    """Start one input of each word and character sequence at how much it leans to toxic texts."""
    known = {w: i for i, w in enumerate(sorted(set().union(*texts)) or ["a"])}
    grams, sizes = char_grams(list(known))
    starts = np.cumsum(sizes) - sizes
    seen = {"words": np.zeros((2, len(network.words) + 1)), "chars": np.zeros((2, BUCKETS))}
    for words, label in zip(texts, truth.astype(int), strict=True):
        own = set(words)
        seen["words"][label][[network.words.get(w, 0) for w in own]] += 1
        places = [grams[starts[i] : starts[i] + sizes[i]] for i in map(known.get, own)]
        if places:
            seen["chars"][label][np.unique(np.concatenate(places))] += 1
    for name, (clean, toxic) in seen.items():
        # Character sequences occur in many words, so each of them says less.
        weight = 1.0 if name == "words" else 0.1
        lean_by = leaning(toxic, clean + toxic, truth.mean()) / 3
        network.values[name][:, 0] = weight * np.clip(lean_by, -3, 3)
    network.values["words"][0] = 0


def gradients(network: Network, windows: list[list[str]], truth: np.ndarray) -> dict:
    """Gradients of the logistic loss over one window per text."""
    v = network.values
    words = sorted(set().union(*windows)) or ["a"]
    place = {w: i for i, w in enumerate(words, start=1)}
    rows = np.zeros((WINDOW, len(windows)), np.int32)
    for i, w in enumerate(windows):
        rows[: len(w), i] = [place[x] for x in w]
    flat, sizes = char_grams(words)
    known = np.array([network.words.get(w, 0) for w in words])
    chars = np.add.reduceat(v["chars"][flat], np.cumsum(sizes) - sizes) / sizes[:, None]
    inputs = np.vstack([np.zeros(WORD_SIZE + CHAR_SIZE), np.hstack([v["words"][known], chars])])
    inputs = inputs.astype(np.float32)
    gates = (inputs @ v["outer"] + v["gate_bias"])[rows]
    mask = (rows > 0).astype(np.float32)
    ahead, back = [], []
    forward = recur(gates[..., : 3 * HIDDEN], v["inner_ahead"], mask, ahead)
    backward = recur(gates[::-1, :, 3 * HIDDEN :], v["inner_back"], mask[::-1], back)[::-1]
    states = np.concatenate([forward, backward], axis=2)
    odds, weight, pooled = attend(states, mask, v)

    error = ((sigmoid(odds) - truth) / len(truth)).astype(np.float32)
    on_pooled = error[:, None] * v["out"]
    on_weight = np.einsum("nh,tnh->tn", on_pooled, states)
    on_weight = weight * (on_weight - (weight * on_weight).sum(axis=0)) * mask
    on_states = weight[..., None] * on_pooled + on_weight[..., None] * v["attention"]
    d_ahead, inner_ahead = recur_back(on_states[..., :HIDDEN], v["inner_ahead"], mask, ahead)
    d_back, inner_back = recur_back(
        on_states[::-1, :, HIDDEN:], v["inner_back"], mask[::-1], back
    )
    on_gates = np.concatenate([d_ahead, d_back[::-1]], axis=2)
    by_word = np.zeros((len(words) + 1, 6 * HIDDEN), np.float32)
    np.add.at(by_word, rows, on_gates)
    on_inputs = (by_word @ v["outer"].T)[1:]
    on_words, on_chars = np.zeros_like(v["words"]), np.zeros_like(v["chars"])
    np.add.at(on_words, known, on_inputs[:, :WORD_SIZE])
    np.add.at(on_chars, flat, np.repeat(on_inputs[:, WORD_SIZE:] / sizes[:, None], sizes, axis=0))
    return {
        "words": on_words,
        "chars": on_chars,
        "outer": inputs.T @ by_word,
        "gate_bias": by_word[1:].sum(axis=0),
        "inner_ahead": inner_ahead,
        "inner_back": inner_back,
        "attention": np.einsum("tn,tnh->h", on_weight, states),
        "out": pooled.T @ error,
        "bias": error.sum(keepdims=True),
    }


def train(texts: list[str], labels: list[int]) -> Network:
    """Fit the network to labelled texts, each taught by its most toxic window so far."""
    # Equal words are one object, as the words of all texts are held together.
    known: dict[str, str] = {}
    split = [[known.setdefault(w, w) for w in tokens(t)] for t in texts]
    truth = np.asarray(labels, np.float32)
    network, draw = initial(telling_words(split, truth)), np.random.default_rng(11)
    lean(network, split, truth)
    first = {k: np.zeros_like(x) for k, x in network.values.items()}
    second = {k: np.zeros_like(x) for k, x in network.values.items()}
    step, epochs = 0, max(EPOCHS, min(MOST_EPOCHS, 2 * SAMPLE_DOCUMENTS // len(split)))
    for epoch in range(epochs):
        reader = Reader(network)
        _, rows, best = text_odds(reader, split)
        words = dict(zip(reader.rows.values(), reader.rows, strict=True))
        chosen = [[words[r] for r in rows[b] if r] for b in best]
        order = draw.permutation(len(split))
        rate = 0.02 * (1 - epoch / epochs) + 0.001
        size = max(16, min(128, len(split) // 16))
        for i in range(0, len(order), size):
            some, step = order[i : i + size], step + 1
            found = gradients(network, [chosen[j] for j in some], truth[some])
            for k, g in found.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                scale = np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6
                network.values[k] -= rate * first[k] / (1 - 0.9**step) / scale
    odds, _, _ = text_odds(Reader(network), split)
    slope, shift = calibrate(np.clip(odds, -12, 12), truth)
    return replace(network, slope=slope, shift=shift)


def fit(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> Network | None:
    """Learn from at most about SAMPLE_DOCUMENTS texts and SAMPLE_CHARS characters of each label.

    Every text labelled 0 or 1 is used when there are fewer. Returns None when there is none.
    """
    sample = labelled_texts(
        documents, labels, label_col, [(0,), (1,)], SAMPLE_DOCUMENTS, SAMPLE_CHARS, id_col, text_col
    )
    return train([t for _, t, _ in sample], [y for _, _, y in sample]) if sample else None


def _scorer(network: Network | None) -> Scorer:
    reader = Reader(network) if network else None

    def score(texts: list[str | None]) -> tuple[list[float]]:
        if reader is None:
            return ([0.0] * len(texts),)
        odds, _, _ = text_odds(reader, [tokens(t) for t in texts])
        odds = np.clip(odds, -12, 12) * network.slope + network.shift
        return (sigmoid(odds.astype(float)).tolist(),)

    return score


def judge(
    documents: DataFrame,
    network: Network | None,
    text_col: str = "text",
    keep: list[str] | None = None,
    result: str = "score",
) -> DataFrame:
    """Add `result`, the probability that a text is toxic: that of its most toxic window.

    Overlapping windows cover the whole text. Null and empty texts are one empty window. Without
    a network every score is 0. A column of the result's name is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(network)
    return map_texts(
        documents, lambda: _scorer(shared.value), f"`{result}` double", text_col, keep
    )
