"""Byte-pair encoding and decoding with a priority queue of merges."""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache
from heapq import heapify, heappop, heappush

import regex
from pyspark.sql import DataFrame

from rxlake.llm.common import Scorer, map_texts, tokenizer_file
from rxlake.llm.token_counts import byte_of_symbol

# Chunks whose tokens a task remembers; the memory is dropped when it is full.
REMEMBERED = 250_000

# White space as Unicode defines it; str.split() also splits at the four separators 1C to 1F.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SEPARATORS = re.compile("[\x1c-\x1f]")
_CHUNK = re.compile(f"[^{_SPACE}]+")


class BpeCodec:
    """Encoder and decoder of a lower-casing BPE vocabulary that marks word ends.

    Texts are brought to NFC, white space separates chunks, letters are lower-cased, and the
    file's own pattern splits chunks into words. Strings of special tokens become their ids.
    """

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        model = spec["model"]
        self.ids: dict[str, int] = dict(model["vocab"])
        self.end: str = model.get("end_of_word_suffix") or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(merges)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self.strings = {i: token for token, i in (self.ids | special).items()}
        self.byte_symbols = {b: c for c, b in byte_of_symbol().items()}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word = regex.compile(split["pattern"]["Regex"].replace(r"^\s", f"^{_SPACE}"))
        names = sorted(special, key=len, reverse=True)
        self.special_split = re.compile(f"({'|'.join(map(re.escape, names))})") if names else None
        self.chunks: dict[str, tuple[int, str, str]] = {}
        self.words: dict[str, list[int]] = {}

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word: merge the best-ranked pair until none is left."""
        symbols: list[str | None] = [self.byte_symbols[b] for b in word.encode("utf-8")]
        symbols[-1] += self.end
        n, ranks = len(symbols), self.ranks
        if n > 1:
            before, after = [*range(-1, n - 1)], [*range(1, n + 1)]
            queue = [
                (ranks[pair], i, pair)
                for i, pair in enumerate(zip(symbols, symbols[1:], strict=False))
                if pair in ranks
            ]
            heapify(queue)
            while queue:
                _, i, (left, right) = heappop(queue)
                j = after[i]
                # A stale entry names symbols that an earlier merge has replaced.
                if symbols[i] != left or j == n or symbols[j] != right:
                    continue
                symbols[i], symbols[j] = left + right, None
                after[i] = k = after[j]
                if k < n:
                    before[k] = i
                    if (pair := (symbols[i], symbols[k])) in ranks:
                        heappush(queue, (ranks[pair], i, pair))
                if (h := before[i]) >= 0 and (pair := (symbols[h], symbols[i])) in ranks:
                    heappush(queue, (ranks[pair], h, pair))
        return [self.ids[s] for s in symbols if s is not None and s in self.ids]

    def learn(self, word: str) -> list[int]:
        """Encode a word and remember its ids, for chunks that differ in case or punctuation."""
        ids = self.encode_word(word)
        if len(self.words) >= REMEMBERED:
            self.words.clear()
        if len(word) < 64:
            self.words[word] = ids
        return ids

    def encode_chunk(self, chunk: str) -> tuple[int, str, str]:
        """Token count, ids and vocabulary strings of a chunk without white space."""
        known = self.chunks.get(chunk)
        if known is None:
            # Sigma is lower-cased without regard to its place in the word.
            lowered = chunk.replace("Σ", "σ").lower()
            # A chunk of letters only is one word.
            words = [lowered] if lowered.isalpha() else self.word.findall(lowered)
            ids = [i for word in words for i in self.words.get(word) or self.learn(word)]
            known = (len(ids), " ".join(map(str, ids)), " ".join(map(self.strings.get, ids)))
            if len(self.chunks) >= REMEMBERED:
                self.chunks.clear()
            if len(chunk) < 64:
                self.chunks[chunk] = known
        return known

    def encode(self, text: str) -> tuple[int, str, str]:
        """Token count, ids joined by spaces, and the decoded text."""
        found: list[tuple[int, str, str]] = []
        for part in self.special_split.split(text) if self.special_split else [text]:
            if part in self.special:
                found.append((1, str(self.special[part]), part))
                continue
            if not part.isascii():
                part = unicodedata.normalize("NFC", part)
            chunks = _CHUNK.findall(part) if _SEPARATORS.search(part) else part.split()
            known = self.chunks
            found += [known.get(c) or self.encode_chunk(c) for c in chunks]
        found = [x for x in found if x[0]]
        return sum(x[0] for x in found), " ".join(x[1] for x in found), " ".join(x[2] for x in found)

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of `ids` in order, as a file without a decoder joins them."""
        return " ".join(self.strings[i] for i in ids if i in self.strings)


@lru_cache(maxsize=1)
def codec(vocabulary: bytes) -> BpeCodec:
    return BpeCodec(vocabulary)


def _scorer(vocabulary: bytes) -> Scorer:
    encode = codec(vocabulary).encode
    return lambda texts: tuple(zip(*[encode(t or "") for t in texts], strict=True)) or ([], [], [])


def encode_and_decode(
    documents: DataFrame,
    tokenizer: str,
    folder: str | None = None,
    text_col: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add `n_tokens`, `ids` (decimal, joined by spaces) and `decoded` of each whole text.

    `tokenizer` names a BPE vocabulary file in `folder` (default: the folder in TOKENIZER_DIR).
    A null or empty text has no tokens and decodes to an empty text. Result columns replace input
    columns of the same names.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer, folder))
    return map_texts(
        documents,
        lambda: _scorer(vocabulary.value),
        "n_tokens long, ids string, decoded string",
        text_col,
        keep,
    )
