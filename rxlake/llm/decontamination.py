"""Find passages of benchmark questions and answers inside documents."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlake.llm.common import Scorer, free_name, map_texts, quoted

WINDOW_WORDS = 10
# Benchmark text held by one automaton; a larger benchmark is scanned in several passes.
BLOCK_CHARS = 8_000_000

_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)
_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
HITS = "array<struct<first:int,last:int,start:int,end:int,item:string>>"


def folded(text: str) -> bytes:
    """The text in UTF-8 and lower case, with spaces for all ASCII but digits and letters."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLD)


def normalised_words(text: str) -> list[bytes]:
    """Lower-cased words: runs of digits, a-z and any character beyond ASCII."""
    return folded(text).split()


def item_windows(text: str, size: int = WINDOW_WORDS) -> set[bytes]:
    """Each run of `size` words of an item, or all its words when there are fewer."""
    words = normalised_words(text)
    return {b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1)) if words}


def build_automaton(items: list[tuple[str | None, str]], size: int) -> ahocorasick.Automaton:
    """One automaton over the windows of all items; each knows its length and its items."""
    owners: dict[bytes, set[str | None]] = {}
    for item, text in items:
        for window in item_windows(text, size):
            owners.setdefault(window, set()).add(item)
    automaton = ahocorasick.Automaton()
    for window, ids in owners.items():
        key = f" {window.decode('latin-1')} "
        automaton.add_word(key, (window.count(b" ") + 1, sorted(ids, key=str)))
    automaton.make_automaton()
    return automaton


def scan(text: str, automaton: ahocorasick.Automaton) -> tuple[int, list[tuple]]:
    """Number of words, and a hit (first word, last word, start, end, item) per match.

    The normalised text is scanned once; word numbers lead back to the original's offsets.
    """
    words = normalised_words(text)
    if not words or not len(automaton):
        return len(words), []
    line = f" {b' '.join(words).decode('latin-1')} "
    found, spaces, at = [], 0, 0
    for end, (n, items) in automaton.iter(line):
        spaces += line.count(" ", at, end)
        at = end
        found += [(spaces - n, spaces - 1, item) for item in items]
    if not found:
        return len(words), []
    spans = [m.span() for m in _WORD.finditer(text)]
    return len(words), [(a, b, spans[a][0], spans[b][1], item) for a, b, item in found]


def _scorer(items: list[tuple[str | None, str]], size: int) -> Scorer:
    automaton = build_automaton(items, size)

    def score(texts: list[str | None]) -> tuple[list, list]:
        counts, hits = [], []
        for text in texts:
            n, found = scan(text or "", automaton)
            counts.append(n)
            hits.append([dict(zip(_HIT_FIELDS, h, strict=True)) for h in found])
        return counts, hits

    return score


_HIT_FIELDS = ("first", "last", "start", "end", "item")


def benchmark_blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple]]:
    """The items in blocks of bounded size, read one at a time; one unless the benchmark is very large."""
    rows = benchmark.select(
        quoted(item_col).cast("string").alias("item"), quoted(text_col).cast("string").alias("text")
    ).filter("text is not null")
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARS + 1
    key = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    for b in range(blocks):
        yield [tuple(r) for r in (rows if blocks == 1 else rows.filter(key == b)).distinct().collect()]


def words_covered(hits: Column) -> Column:
    """Words inside at least one hit: the size of the union of the word ranges."""
    step = lambda acc, h: F.struct(
        (acc.n + F.greatest(F.lit(0), h.last - F.greatest(h["first"] - 1, acc.upto))).alias("n"),
        F.greatest(acc.upto, h.last).alias("upto"),
    )
    start = F.struct(F.lit(0).alias("n"), F.lit(-1).alias("upto"))
    return F.aggregate(F.array_sort(hits), start, step, lambda acc: acc.n.cast("long"))


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add to each document its `n_words`, `n_hit`, `items` and `hits`.

    A document word is hit when it lies in any occurrence of a window of benchmark words. `items`
    lists the ids of the items found, sorted as strings; `hits` holds word ranges and character
    offsets in the original text. A null or empty text has no words and no hits. Items without
    words are never found; an item with a null id hits words but is not listed. Result columns
    replace input columns of the same names.
    """
    blocks = benchmark_blocks(benchmark, item_col, item_text_col)
    carried = [c for c in (documents.columns if keep is None else keep)]
    found, columns = documents, []
    for block in blocks:
        name = free_name(found, f"hits_{len(columns)}")
        found = map_texts(
            found,
            lambda block=block: _scorer(block, window_words),
            f"n_words long, {name} {HITS}",
            text_col,
            list(dict.fromkeys([*carried, text_col, *columns])),
        )
        columns.append(name)
    made = {"n_words", "n_hit", "items", "hits"}
    hits = F.concat(*[quoted(c) for c in columns])
    items = F.filter(F.transform(hits, lambda h: h["item"]), lambda i: i.isNotNull())
    return found.select(
        *[quoted(c) for c in carried if c.lower() not in made],
        "n_words",
        words_covered(hits).alias("n_hit"),
        F.array_sort(F.array_distinct(items)).alias("items"),
        hits.alias("hits"),
    )


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with their columns unchanged."""
    blocks = benchmark_blocks(benchmark, "item_id", "text")
    clean = documents
    for block in blocks:
        hits, words = free_name(documents, "hits"), free_name(documents, "n_words")
        clean = map_texts(
            clean, lambda block=block: _scorer(block, WINDOW_WORDS), f"{words} long, {hits} {HITS}"
        ).filter(F.size(quoted(hits)) == 0)
        clean = clean.select(*[quoted(c) for c in documents.columns])
    return clean
