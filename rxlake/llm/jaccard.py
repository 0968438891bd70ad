"""Join texts whose sets of word n-grams have a Jaccard similarity over a threshold.

Sets that can reach the threshold share one of their rarest n-grams. Spark brings the sets that
share such an n-gram together in cells of bounded size; each cell is joined exactly, with index
lists in order of set size and with answers derived from those of a similar set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxlake.llm.common import bounded_sample, map_texts, quoted, settle, text_slices
from rxlake.llm.hashing import mix, word_bounds, word_hashes

# N-grams in one cell; larger groups are dealt to pairs of blocks.
CELL_NGRAMS = 2_000_000
# Groups larger than a cell whose sizes may be sent to every executor.
BROADCAST_GROUPS = 1_000_000
# Texts that estimate how common words and n-grams are, and the longest of them. The estimate only
# sets the order in which n-grams are tried.
SAMPLE_DOCUMENTS = 2_000
SAMPLE_CHARS = 20_000
# Prefixes are longer by this share of the set, so that similar sets have many n-grams in common
# there and sets that share a short passage only are told apart early.
SHARED_PERCENT = 5
# Slots of the filter that tells which texts take part in a cell.
FILTER_WORDS = 1 << 17

_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Rarity:
    """Logarithmic counts of hashed words and of hashed n-grams in a sample."""

    words: np.ndarray
    ngrams: np.ndarray

    def order(self, word_levels: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        """N-grams as keys that sort the rare ones first; equal n-grams have equal keys."""
        seen = self.ngrams[ngrams >> np.uint64(42)].astype(np.uint64)
        by_words = np.minimum(word_levels, np.uint64(191))
        level = np.where(seen > 0, np.uint64(192) + np.minimum(seen, np.uint64(63)), by_words)
        return (level << np.uint64(56)) | (ngrams >> np.uint64(8))


def ngram_hashes(texts: list[str], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, the hashes of its n-grams in text order and those of their words.

    Letters A-Z are lower-cased and ASCII white space separates words. A text of fewer words is
    one n-gram; an empty one has none.
    """
    encoded = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
    text = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
    starts, ends = word_bounds(_SPACE[text])
    words = word_hashes(text, starts, ends)
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        rolled = rolled * _STEP + words[i : i + len(rolled)]
    rolled = mix(rolled)
    limits = np.searchsorted(starts, np.cumsum([0, *(len(e) + 1 for e in encoded)]))
    for a, b in zip(limits[:-1], limits[1:], strict=True):
        if b - a >= size or a == b:
            yield rolled[a : max(a, b - size + 1)], words[a:b]
        else:
            whole = np.uint64([b - a])
            for i in range(a, b):
                whole = mix(whole * _STEP + words[i : i + 1])
            yield whole, words[a:b]


def measure(texts: list[str], size: int) -> Rarity:
    """Count words and n-grams of a sample, in logarithmic steps."""
    words, ngrams = np.zeros(1 << 18, np.int64), np.zeros(1 << 22, np.int64)
    for text in texts:
        for found, own in ngram_hashes([text], size):
            words += np.bincount(own >> np.uint64(46), minlength=len(words)) if len(own) else 0
            np.add.at(ngrams, np.unique(found) >> np.uint64(42), 1)
    step = lambda counts, scale: np.minimum(np.log2(1 + counts) * scale, 47).astype(np.uint8)
    # An n-gram of a single sampled text is no sign of a passage that many texts share.
    return Rarity(step(words, 3), step(np.where(ngrams > 1, ngrams, 0), 4))


def set_digest(ngrams: np.ndarray) -> int:
    """A number that equal sets share, in the range of a Spark long."""
    both = np.uint64([mix(ngrams).sum(), np.bitwise_xor.reduce(mix(ngrams ^ _STEP))])
    return int(mix(both * np.uint64([1, _STEP])).sum().view(np.int64))


def shared_least(n: int | Column) -> int | Column:
    """N-grams that the prefixes of two similar sets share at least, by the size of the smaller."""
    share = n * SHARED_PERCENT
    return share // 100 + 1 if isinstance(n, int) else F.floor(share / 100) + 1


def prefix_length(n: int, percent: int) -> int:
    """How many of a set's first n-grams include `shared_least` of any set similar to it."""
    return min(n, n - -(-n * percent // 100) + shared_least(n))


def _summaries(rarity: Rarity, size: int, percent: int):
    """Per text: size and digest of its set, and its rarest n-grams."""

    def score(texts: list[str | None]) -> tuple[list, list, list]:
        counts, digests, prefixes = [], [], []
        for ngrams, words in ngram_hashes([t or "" for t in texts], size):
            if not len(ngrams):
                counts.append(0)
                digests.append(None)
                prefixes.append(None)
                continue
            levels = np.zeros(len(words) + 1, np.uint64)
            np.cumsum(rarity.words[words >> np.uint64(46)], out=levels[1:])
            span = min(size, len(words))
            keys = rarity.order((levels[span:] - levels[:-span])[: len(ngrams)], ngrams)
            ngrams, first = np.unique(ngrams, return_index=True)
            n = prefix_length(len(ngrams), percent)
            counts.append(len(ngrams))
            digests.append(set_digest(ngrams))
            prefixes.append(np.partition(keys[first], n - 1)[:n].view(np.int64))
        return counts, digests, prefixes

    return score


def join_cell(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The first linked set of each set's component, found by one exact join of all sets.

    Sets are visited by size. Each one's overlaps with all others come from the index lists of its
    n-grams, or, where the set before it is similar, from that one's overlaps and the lists of the
    n-grams in which the two differ. Sizes bound the block of sets that can be linked at all.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    ngrams = np.concatenate([sets[i] for i in order])
    _, ids, seen = np.unique(ngrams, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(order)), sizes)
    lists = owner[np.argsort(ids, kind="stable")]
    ends = np.cumsum(seen)
    own = np.split(ids, np.cumsum(sizes)[:-1])

    def overlaps(some: np.ndarray) -> np.ndarray:
        some = some[seen[some] > 1]
        counts = seen[some]
        places = np.arange(counts.sum()) + np.repeat(ends[some] - np.cumsum(counts), counts)
        return np.bincount(lists[places], minlength=len(order))

    label = np.arange(len(order))
    base, base_overlap = None, None
    for i, mine in enumerate(own):
        # The sets before this one that are large enough for a link.
        low = np.searchsorted(sizes, -(-sizes[i] * percent // 100))
        if i == low:
            continue
        # N-grams in only one of the two sets, against half of this set.
        if base is not None and len(mine) / 2 + len(own[base]) < 2 * base_overlap[i]:
            shared = np.isin(mine, own[base], assume_unique=True)
            gone = own[base][np.isin(own[base], mine, assume_unique=True, invert=True)]
            overlap = base_overlap - overlaps(gone) + overlaps(mine[~shared])
        else:
            overlap = overlaps(mine)
            base, base_overlap = i, overlap
        near, sides = overlap[low:i], sizes[low:i] + sizes[i]
        linked = label[low:i][near * (100 + percent) >= percent * sides]
        if len(linked):
            groups = np.unique(np.append(linked, label[i]))
            label[np.isin(label, groups)] = groups[0]
    first = np.empty(len(order), np.int64)
    first[order] = order[label]
    return first


def summarise(
    documents: DataFrame, size: int, percent: int, id_col: str, text_col: str
) -> DataFrame:
    """(id, ngrams, digest, prefix) of every text, kept in the checkpoint folder."""
    texts = documents.select(quoted(id_col).alias("id"), quoted(text_col).alias("text"))
    usual = texts.filter(F.length("text") <= SAMPLE_CHARS)
    sample = bounded_sample(usual, "id", SAMPLE_DOCUMENTS).select("text").collect()
    rarity = documents.sparkSession.sparkContext.broadcast(measure([t for (t,) in sample], size))
    made = map_texts(
        texts,
        lambda: _summaries(rarity.value, size, percent),
        "ngrams long, digest long, prefix array<long>",
        keep=["id"],
    )
    return settle(made)


def shared_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """(pivot, digest, id, ngrams): sets that share rare n-grams, under the smallest digest of each.

    A set stays only if its prefix shares as many n-grams with others as one similar set requires.
    """
    entries = sets.select("digest", F.explode("prefix").alias("ngram"))
    same = Window.partitionBy("ngram")
    shared = (
        entries.withColumn("pivot", F.min("digest").over(same))
        .withColumn("other", F.max("digest").over(same))
        .filter("pivot < other")
    )
    groups = settle(shared.groupBy("digest", "pivot").agg(F.count("*").alias("shared")))
    totals = groups.groupBy("digest").agg(
        F.sum("shared").alias("all"), F.count("*").alias("pivots")
    )
    smaller = F.ceil(F.col("ngrams") * percent / 100)
    able = totals.join(sets.select("digest", "id", "ngrams"), "digest")
    able = able.withColumn("least", shared_least(smaller)).filter(F.col("all") >= F.col("least"))
    # What two similar sets share lies under at most as many pivots as either has, so that one
    # pivot holds at least an even part of it for both.
    enough = F.col("shared") * F.col("pivots") >= F.col("least")
    return groups.join(able, "digest").filter(enough).select("pivot", "digest", "id", "ngrams")


def cells(members: DataFrame) -> DataFrame:
    """(pivot, left, right, digest): each group as one cell, or as a cell for each pair of blocks.

    Every two members of a group meet in a cell, and no cell grows with its group.
    """
    totals = members.groupBy("pivot").agg(F.sum("ngrams").alias("total"))
    blocks = F.floor(F.col("total") / CELL_NGRAMS).cast("int") + 1
    large = totals.filter(F.col("total") >= CELL_NGRAMS).select("pivot", blocks.alias("blocks"))
    large = settle(large)
    if large.count() <= BROADCAST_GROUPS:
        large = F.broadcast(large)
    dealt = members.join(large, "pivot", "left").fillna(1, ["blocks"])
    own = F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int")
    return dealt.withColumn("own", own).select(
        "pivot",
        "digest",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.col("blocks") - 1),
                lambda b: F.struct(
                    F.least(b, "own").alias("left"), F.greatest(b, "own").alias("right")
                ),
            )
        ).alias("cell"),
    ).select("pivot", "cell.*", "digest")


def members_filter(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size over the ids. It may let others pass but never misses one."""
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_WORDS * 64))
    bit = F.expr("shiftleft(1L, int(place % 64))")
    words = ids.select(place.alias("place")).withColumn("bit", bit)
    words = words.groupBy((F.col("place") / 64).cast("int").alias("word")).agg(F.bit_or("bit"))
    bitmap = np.zeros(FILTER_WORDS, np.int64)
    for word, bits in words.collect():
        bitmap[word] = bits
    return np.unpackbits(bitmap.view(np.uint8), bitorder="little").astype(bool)


def sets_of(
    documents: DataFrame, wanted: np.ndarray, size: int, id_col: str, text_col: str
) -> DataFrame:
    """(digest, set) of the texts whose ids may be wanted."""
    place = F.pmod(F.xxhash64(quoted(id_col)), F.lit(FILTER_WORDS * 64))
    texts = documents.select(place.alias("place"), quoted(text_col).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passing = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            some = batch.filter(pa.array(passing[batch.column(0).to_numpy()]))
            for part in text_slices(some, 1):
                sets = [np.unique(n) for n, _ in ngram_hashes(part.column(1).to_pylist(), size)]
                rows = [(set_digest(s), s.tobytes()) for s in sets if len(s)]
                yield pa.RecordBatch.from_pylist(
                    [{"digest": d, "set": b} for d, b in rows],
                    pa.schema([("digest", pa.int64()), ("set", pa.binary())]),
                )

    return texts.filter("text is not null").mapInArrow(run, "digest long, set binary")


def links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): digests of linked sets, at most one row for each member of a cell."""

    def join(cell: pa.Table) -> pa.Table:
        found = dict(zip(*[cell.column(c).to_pylist() for c in ("digest", "set")], strict=True))
        digests = np.fromiter(found, np.int64, len(found))
        first = join_cell([np.frombuffer(s, np.uint64) for s in found.values()], percent)
        linked = np.flatnonzero(first != np.arange(len(first)))
        return pa.table({"a": digests[linked], "b": digests[first[linked]]})

    placed = cells(members).join(sets, "digest")
    return placed.groupBy("pivot", "left", "right").applyInArrow(join, "a long, b long").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node that edges lead to, for each node of an edge.

    In turn, every node hands its larger neighbours, then its smaller ones, to the smallest node
    it knows, until nothing changes. Edges never outgrow their first number, and a node with very
    many neighbours is only summed up and joined, never gathered.
    """
    edges = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges, before = settle(edges.filter("u > v").distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.filter("u > v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = small.filter("u > v").unionAll(least.select("u", F.col("m").alias("v")))
        edges = settle(small.distinct())


def group_similar(
    documents: DataFrame,
    size: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(id, n_ngrams, component_id) of every document.

    Two texts are linked when their sets of `size`-word n-grams share at least `percent` percent
    of their union; `component_id` is the smallest id that links lead to, the own one included.
    Equal texts are always linked. Null and empty texts have no n-grams and link with nothing; a
    text of fewer words is one n-gram. Repeated rows are each returned. Other columns are ignored.
    """
    texts = summarise(documents, size, percent, id_col, text_col)
    sets = texts.filter("digest is not null").groupBy("digest")
    sets = sets.agg(*[F.min(c).alias(c) for c in ("id", "ngrams")], F.first("prefix").alias("prefix"))
    members = settle(shared_prefixes(sets, percent))
    wanted = members_filter(members.select("id").distinct())
    found = links(members, sets_of(documents, wanted, size, id_col, text_col), percent)
    roots = components(found)

    own = sets.select("digest", "id").join(roots, F.col("digest") == F.col("node"), "left")
    own = own.select("digest", "id", F.coalesce("root", "digest").alias("root"))
    least = own.groupBy("root").agg(F.min("id").alias("component_id"))
    labels = own.join(least, "root").select("digest", "component_id")
    return texts.join(labels, "digest", "left").select(
        F.col("id").alias(id_col),
        F.col("ngrams").alias("n_ngrams"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
