"""Count the tokens of every text with a tokenizer's own library."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import DataFrame

from rxlake.llm.common import Scorer, map_texts, tokenizer_file

# Characters per encoded piece, and UTF-8 bytes per encoded batch.
PIECE_CHARS = 100_000
BATCH_BYTES = 1 << 20

# The split pattern that byte-level tokenizer files imply.
BYTE_LEVEL = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# One space between two other characters always starts a token of a byte-level vocabulary.
_CUT = re.compile(r"(?<=\S) (?=\S)")
# Characters of white space in a row from which the split pattern may run out of stack.
LONG_SPACE = 100_000
_LONG_SPACE = re.compile(rf"(?<!\s)\s{{{LONG_SPACE}}}")


def byte_of_symbol() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, inverted."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def split_text(text: str, size: int = PIECE_CHARS) -> list[str]:
    """Cut a long text before single spaces, where no token can span the cut."""
    pieces, start = [], 0
    while len(text) - start > size:
        cut = _CUT.search(text, start + size)
        if not cut:
            break
        pieces.append(text[start : cut.start()])
        start = cut.start()
    pieces.append(text[start:])
    return pieces


def batches_by_bytes(sizes: list[int], limit: int = BATCH_BYTES) -> list[range]:
    """Consecutive index ranges whose sizes add up to about `limit` each."""
    ranges, start, total = [], 0, 0
    for i, n in enumerate(sizes):
        if i > start and total + n > limit:
            ranges.append(range(start, i))
            start, total = i, 0
        total += n
    return [*ranges, range(start, len(sizes))] if sizes else []


@lru_cache(maxsize=4)
def byte_level_encoder(
    name: str, vocabulary: bytes, special: bool = True
) -> Callable[[list[str]], list[list[int]]] | None:
    """A function from texts to token ids for a `.json` file of plain byte-level BPE, else None.

    tiktoken encodes most texts, as it gives the same tokens as tokenizers several times faster.
    Its split pattern fails on very long white space, so tokenizers encodes texts that have any.
    Without `special`, special strings inside a text are plain text.
    """
    spec = json.loads(vocabulary)
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (
        model["type"] == "BPE"
        and split.get("type") == "ByteLevel"
        and split.get("use_regex", True)
        and not split.get("add_prefix_space")
        and not spec.get("normalizer")
        and not model.get("end_of_word_suffix")
        and not model.get("continuing_subword_prefix")
        and not model.get("ignore_merges")
    )
    if not plain:
        return None
    import tiktoken

    symbols = byte_of_symbol()
    marks = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {
        bytes(symbols[c] for c in token): i
        for token, i in model["vocab"].items()
        if token not in marks
    }
    encoding = tiktoken.Encoding(
        name,
        pat_str=BYTE_LEVEL,
        mergeable_ranks=ranks,
        special_tokens=marks if special else {},
    )
    slow = []

    def encode(texts: list[str]) -> list[list[int]]:
        hard = {i for i, t in enumerate(texts) if len(t) >= LONG_SPACE and _LONG_SPACE.search(t)}
        easy = [t for i, t in enumerate(texts) if i not in hard] if hard else texts
        if special:
            found = encoding.encode_batch(easy, num_threads=1, allowed_special="all")
        else:
            found = list(map(encoding.encode_ordinary, easy))
        if not hard:
            return found
        if not slow:
            slow.append(library_tokenizer(vocabulary))
            slow[0].encode_special_tokens = not special
        rest = iter(found)
        return [
            slow[0].encode(t, add_special_tokens=False).ids if i in hard else next(rest)
            for i, t in enumerate(texts)
        ]

    return encode


def library_tokenizer(vocabulary: bytes):
    """The tokenizers library's own reading of a `.json` file, without truncation or padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def length_encoder(name: str, vocabulary: bytes):
    """A function from a list of strings to their token counts, and whether texts may be cut for it.

    A `.model` file is read by sentencepiece, a `.json` file by `byte_level_encoder` if it can be,
    else by tokenizers.
    """
    if name.endswith(".model"):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        return lambda texts: [len(x) for x in pieces.encode(texts, num_threads=1)], False
    if encode := byte_level_encoder(name, vocabulary):
        return lambda texts: [len(x) for x in encode(texts)], True
    tokenizer = library_tokenizer(vocabulary)
    return lambda texts: [
        len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ], False


def _scorer(name: str, vocabulary: bytes) -> Scorer:
    count, may_cut = length_encoder(name, vocabulary)

    def score(texts: list[str | None]) -> tuple[list[int], list[int]]:
        pieces, owner, n_bytes = [], [], []
        for i, text in enumerate(texts):
            text = text or ""
            n_bytes.append(len(text.encode("utf-8", "surrogatepass")))
            parts = split_text(text) if may_cut else [text]
            pieces += parts
            owner += [i] * len(parts)
        totals = [0] * len(texts)
        for some in batches_by_bytes([len(p) for p in pieces]):
            for i, n in zip(some, count(pieces[some.start : some.stop]), strict=True):
                totals[owner[i]] += n
        return n_bytes, totals

    return score


def count_tokens(
    documents: DataFrame,
    tokenizer: str,
    folder: str | None = None,
    text_col: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` of each whole text; null counts as empty.

    `tokenizer` names a vocabulary file in `folder` (default: the folder in TOKENIZER_DIR). No
    begin, end or other special tokens are added; special strings inside a text count as the
    library's default has it. Result columns replace input columns of the same names.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer, folder))
    return map_texts(
        documents,
        lambda: _scorer(tokenizer, vocabulary.value),
        "n_bytes long, n_tokens long",
        text_col,
        keep,
    )
