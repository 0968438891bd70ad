"""Align the tokens that two tokenizers make of the same text, by the bytes that they cover.

A merge walks both token lists of all texts of a batch at once: one step moves every text on by one
link, with the places of all texts held in one array. Links are then weighed by how often their
pair of ids is linked in the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxlake.llm.common import Scorer, free_name, map_texts, quoted, settle, store, tokenizer_file
from rxlake.llm.token_counts import byte_level_encoder, byte_of_symbol

# Tokens after which a long text goes on as a part of its own, so that it does not hold up a batch.
PART_TOKENS = 256
# Tokens searched for a place where a part can begin.
PART_SEARCH = 16
# Bytes of text aligned at once; their tokens and links take some hundred times as much memory.
SLICE_BYTES = 1 << 20
# Pairs of ids whose totals may be sent to every executor; more of them are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000

RESULTS = (
    "n_a long, n_b long, n_groups long, n_links long, groups string, "
    "links array<struct<a:int,b:int,n:int>>"
)


def part_starts(a_ends: np.ndarray, b_ends: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Tokens of A that begin a part: those that begin a text, and some in long texts.

    A part may begin inside a text wherever a token of each side ends just before.
    """
    near = np.arange(PART_TOKENS, len(a_ends) - PART_SEARCH, PART_TOKENS)
    near = near[:, None] + np.arange(PART_SEARCH)
    ends = a_ends[near]
    both = b_ends[np.searchsorted(b_ends, ends)] == ends
    inner = near[np.arange(len(near)), both.argmax(axis=1)][both.any(axis=1)] + 1
    return np.union1d(texts, inner)


def merge(
    a_ends: np.ndarray, b_ends: np.ndarray, texts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links (token of A, token of B), and the tokens of A and B at which both sides end.

    `a_ends` and `b_ends` are where tokens end in the joined bytes of all texts; `texts` are the
    first tokens of A of each text. Every step emits one link of each unfinished part, moves on
    the side that ends first, or both, and drops the parts that are finished.
    """
    i = part_starts(a_ends, b_ends, texts)
    stop = np.append(i[1:], len(a_ends))
    j = np.searchsorted(b_ends, np.append(0, a_ends)[i], "right")
    links_a, links_b, cuts_a, cuts_b = [], [], [], []
    while len(i):
        gap = a_ends[i] - b_ends[j]
        links_a.append(i)
        links_b.append(j)
        both = gap == 0
        cuts_a.append(i[both])
        cuts_b.append(j[both])
        i, j = i + (gap <= 0), j + (gap >= 0)
        going = i < stop
        if not going.all():
            i, j, stop = i[going], j[going], stop[going]
    joined = [np.concatenate(x) for x in (links_a, links_b, cuts_a, cuts_b)]
    return joined[0], joined[1], np.sort(joined[2]), np.sort(joined[3])


class Side:
    """A tokenizer: token ids of texts, and the bytes of each id."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes]):
        self.encode, self.tokens = encode, tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)

    def covers(self, ids: list[int], text: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == text


def byte_side(name: str, vocabulary: bytes) -> Side:
    """A byte-level vocabulary, read with a space before each text."""
    from tokenizers import Tokenizer

    encode = byte_level_encoder(name, vocabulary, special=False)
    if encode is None:
        raise ValueError(f"{name} is not a plain byte-level vocabulary")
    symbols, ids = byte_of_symbol(), Tokenizer.from_str(vocabulary.decode()).get_vocab()
    tokens = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        tokens[i] = bytes(symbols.get(c, 0) for c in token)
    return Side(lambda texts: encode([f" {t}" for t in texts]), tokens)


def piece_side(vocabulary: bytes) -> Side:
    """A sentencepiece vocabulary, which puts a space before each text itself."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    tokens = [
        bytes([int(n[3:5], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode()
        for i, n in enumerate(names)
    ]
    return Side(lambda texts: pieces.encode(texts, num_threads=1), tokens)


def in_groups(
    a_ids: np.ndarray, b_ids: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray, width: int
) -> np.ndarray:
    """All tokens in the order of their groups, those of A first in each, as symbol numbers.

    The symbol of an id is twice the id, plus one for the last token of its side of a group;
    those of B come after the `width` ids of A.
    """
    last_a, last_b = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
    last_a[cuts_a] = last_b[cuts_b] = 1
    # Groups that end before each token, and what the other side has put down by then.
    before_a, before_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    out = np.empty(len(a_ids) + len(b_ids), np.int64)
    out[np.arange(len(a_ids)) + np.append(0, cuts_b + 1)[before_a]] = 2 * a_ids + last_a
    out[np.arange(len(b_ids)) + (cuts_a + 1)[before_b]] = 2 * (width + b_ids) + last_b
    return out


def _scorer(left: Side, right: Side) -> Scorer:
    width = len(left.tokens)
    # A comma follows an id inside its side of a group, a bar ends the side of A, a semicolon B's.
    symbols = [f"{i}{end}" for i in range(width) for end in ",|"]
    symbols += [f"{i}{end}" for i in range(len(right.tokens)) for end in ",;"]

    def score(texts: list[str | None]) -> tuple[pa.Array, ...]:
        given = [t or "" for t in texts]
        sides = []
        for a, b, text in zip(left.encode(given), right.encode(given), given, strict=True):
            whole = f" {text}".encode("utf-8", "surrogatepass")
            fits = bool(text) and left.covers(a, whole) and right.covers(b, whole)
            sides.append((a, b) if fits else ((), ()))
        all_a, all_b = zip(*sides, strict=True)
        n_a, n_b = (np.array(list(map(len, side))) for side in (all_a, all_b))
        a_ids, b_ids = (np.fromiter(chain.from_iterable(s), np.int64) for s in (all_a, all_b))
        firsts_a, firsts_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
        if not len(a_ids):
            zeros = pa.array(np.zeros(len(texts), np.int64))
            return *[zeros] * 4, pa.array([""] * len(texts)), [[] for _ in texts]
        links_a, links_b, cuts_a, cuts_b = merge(
            np.cumsum(left.sizes[a_ids]), np.cumsum(right.sizes[b_ids]), firsts_a[n_a > 0]
        )
        order = in_groups(a_ids, b_ids, cuts_a, cuts_b, width)
        text_of = np.repeat(np.arange(len(texts)), n_a)
        groups, at = [], 0
        for n in (n_a + n_b).tolist():
            groups.append("".join(map(symbols.__getitem__, order[at : at + n].tolist()))[:-1])
            at += n
        # Equal links of a text are counted once, with their number.
        pairs = width * len(right.tokens)
        keys = text_of[links_a] * pairs + b_ids[links_b] * width + a_ids[links_a]
        keys, times = np.unique(keys, return_counts=True)
        offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * pairs).astype(np.int32)
        keys %= pairs
        fields = [(keys % width).astype(np.int32), (keys // width).astype(np.int32), times.astype(np.int32)]
        links = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays([pa.array(f) for f in fields], ["a", "b", "n"])
        )
        count = lambda places: pa.array(np.bincount(text_of[places], minlength=len(texts)))
        return pa.array(n_a), pa.array(n_b), count(cuts_a), count(links_a), pa.array(groups), links

    return score


def align(
    documents: DataFrame,
    bytes_tokenizer: str,
    pieces_tokenizer: str,
    folder: str | None = None,
    text_col: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add the alignment of each text's tokens under a byte-level and a sentencepiece vocabulary.

    Both read the text with a space before it, special strings as plain text. Offsets at which a
    token of each side ends cut the tokens into `groups`, written `a1,a2|b1;a3|b2,b3`. Tokens that
    share a byte are linked: `links` holds each pair of ids (a, b) with its number of links n.
    Null and empty texts have no tokens, and neither do texts that one of the vocabularies does not
    give back byte for byte. Result columns replace input columns of the same names.
    """
    share = documents.sparkSession.sparkContext.broadcast
    a, b = (share(tokenizer_file(name, folder)) for name in (bytes_tokenizer, pieces_tokenizer))
    return map_texts(
        documents,
        lambda: _scorer(byte_side(bytes_tokenizer, a.value), piece_side(b.value)),
        RESULTS,
        text_col,
        keep,
        slice_bytes=SLICE_BYTES,
    )


def link_totals(aligned: DataFrame) -> DataFrame:
    """(a, b, total, best): the corpus-wide links of each pair of ids, and whether b has no commoner."""
    pairs = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("n").alias("total"))
    # One id of B has at most as many rows here as A has ids.
    return pairs.withColumn("best", F.col("total") == F.max("total").over(Window.partitionBy("b")))


def weigh_links(aligned: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Add to aligned texts `n_best` and `count_sum`, by the totals of their links in all texts.

    `n_best` counts the links whose pair is the commonest of its id of B, ties included;
    `count_sum` adds up the totals of all links. Both are 0 for a text without links. The aligned
    texts are written to the shared folder first, as they are read three times.
    """
    row = free_name(aligned, "row")
    aligned = store(aligned.withColumn(row, F.monotonically_increasing_id()))
    totals = settle(link_totals(aligned))
    if totals.count() <= broadcast_pairs:
        totals = F.broadcast(totals)
    links = aligned.select(quoted(row).alias("of"), F.inline("links")).join(totals, ["a", "b"])
    sums = links.groupBy("of").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).cast("long").alias("n_best"),
        F.sum(F.col("n") * F.col("total")).alias("count_sum"),
    )
    sums = sums.withColumnRenamed("of", row)
    kept = [c for c in aligned.columns if c.lower() not in (row.lower(), "n_best", "count_sum")]
    return aligned.select(row, *map(quoted, kept)).join(sums, row, "left").drop(row).fillna(
        0, ["n_best", "count_sum"]
    )
