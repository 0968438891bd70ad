"""Fingerprint texts by winnowing the hashes of their word sequences.

Only DataFrame functions run here.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxlake.llm.common import quoted

# Words per hashed sequence, and sequences per window. Texts that share GRAM_WORDS +
# WINDOW_GRAMS - 1 words in a row always share a fingerprint.
GRAM_WORDS = 3
WINDOW_GRAMS = 6
# Longer runs without white space are read character by character, and so are the scripts that
# write no spaces (Chinese, Japanese, Thai, Lao, Burmese and Khmer).
LONGEST_WORD = 40
_UNSPACED = (
    r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
    r"\x{20000}-\x{3ffff}"
)
_LETTER = rf"[^\s{_UNSPACED}]"
WORD = rf"(?<!{_LETTER}){_LETTER}{{1,{LONGEST_WORD}}}+(?!{_LETTER})|\S"
# Only texts with such a script or run need the slower search for words.
_NEEDS_SEARCH = rf"[{_UNSPACED}]|\S{{{LONGEST_WORD + 1}}}"
# A hash has 32 bits, a position 30; together they are one non-negative long.
_POSITION_BITS = 30

ROWS_PER_SLICE = 2_000
MOST_SLICES = 8_192


def winnow(text: Column) -> Column:
    """The selected hashes of a text with their positions, packed, in text order.

    Each window of WINDOW_GRAMS word sequences gives its smallest hash, the rightmost one on a
    tie. A text of fewer words than a sequence, or of fewer sequences than a window, still gives
    one; an empty or null text gives none.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.when(
        text.rlike(_NEEDS_SEARCH), F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    ).otherwise(F.array_remove(F.split(text, r"\s+", -1), ""))
    last = (1 << _POSITION_BITS) - 1

    def packed(words: Column) -> Column:
        gram = lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(GRAM_WORDS)])
        return F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(words) - GRAM_WORDS, F.lit(0))),
            lambda i: F.shiftleft(gram(i).bitwiseAND(0xFFFFFFFF), _POSITION_BITS) + (last - i),
        )

    def minima(grams: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(grams) - WINDOW_GRAMS, F.lit(0))),
            lambda i: F.least(*[F.get(grams, i + j) for j in range(WINDOW_GRAMS)]),
        )

    chosen = F.array_distinct(bound(bound(words, packed), minima))
    return F.when(F.length(text) > 0, chosen).otherwise(F.array().cast("array<long>"))


def bound(value: Column, then) -> Column:
    """Work out `value` once and hand it to `then`, whose lambdas may refer to it many times."""
    return F.element_at(F.transform(F.array(value), then), 1)


def hashes(fingerprint: Column) -> Column:
    """The hashes of a fingerprint without their positions."""
    return F.transform(fingerprint, lambda x: F.shiftright(x, _POSITION_BITS))


def positions(fingerprint: Column) -> Column:
    """The word positions of a fingerprint's hashes."""
    last = (1 << _POSITION_BITS) - 1
    return F.transform(fingerprint, lambda x: last - x.bitwiseAND(last))


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes as a share of all hashes of two fingerprints; two empty ones are alike."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)


def compare_with_edits(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Fingerprint each text, its edited text and its successor, and compare them.

    The successor is the document with the next larger id; after the last comes the first. The
    edited text has its last quarter replaced by as many characters from the start of the
    successor. Returns id, n_chars, edited, fingerprint, edited_fingerprint, near_edited and
    near_next, one row per document. Null texts are empty; rows with equal ids follow each other
    in a fixed order; null ids come first.

    Texts are shuffled once, into slices of consecutive ids; the first document of each slice is
    also sent to the slice before it.
    """
    docs = documents.select(
        quoted(id_col).alias("id"), F.coalesce(quoted(text_col), F.lit("")).alias("text")
    )
    ids = docs.filter("id is not null")
    count, least = ids.agg(F.count("*"), F.min("id")).first()
    slices = min(MOST_SLICES, count // ROWS_PER_SLICE + 1)
    shares = [i / slices for i in range(1, slices)]
    cuts = ids.agg(F.percentile_approx("id", shares, 100 * slices)).first()[0] if shares else []
    firsts = sorted({least, *cuts}) if count else [0]

    # One constant, however many slices there are.
    starts = F.from_json(F.lit(json.dumps(firsts)), f"array<{dict(docs.dtypes)['id']}>")
    order = F.coalesce("id", F.lit(firsts[0]))
    # Binary search for the last slice that starts at or before the id.
    steps = [1 << b for b in reversed(range(len(firsts).bit_length()))]
    at = F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda low, step: F.when(
            F.coalesce(F.get(starts, low + step) <= F.col("order"), F.lit(False)), low + step
        ).otherwise(low),
    )
    dealt = docs.withColumn("order", order).withColumn("slice", at)
    guest = F.when(
        F.get(starts, F.col("slice")) == F.col("order"),
        F.array(
            F.struct(F.col("slice"), F.lit(False).alias("guest")),
            F.struct(
                F.pmod(F.col("slice") - 1, F.lit(len(firsts))).alias("slice"),
                F.lit(True).alias("guest"),
            ),
        ),
    ).otherwise(F.array(F.struct(F.col("slice"), F.lit(False).alias("guest"))))
    dealt = dealt.withColumn("seat", F.explode(guest)).select("id", "text", "order", "seat.*")
    rows = Window.partitionBy("slice").orderBy("guest", "order", "id", F.xxhash64("text"))

    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    follower = F.coalesce(F.lead("text").over(rows), F.lit(""))
    edited = F.concat(
        F.substring(F.col("text"), F.lit(1), n - quarter),
        F.substring(F.col("next"), F.lit(1), quarter),
    )
    pairs = dealt.withColumn("next", follower).filter(~F.col("guest"))
    pairs = pairs.select("id", n.cast("long").alias("n_chars"), "text", "next", edited.alias("edited"))
    made = pairs.select(
        "id",
        "n_chars",
        "edited",
        winnow(F.col("text")).alias("fingerprint"),
        winnow(F.col("edited")).alias("edited_fingerprint"),
        hashes(winnow(F.col("next"))).alias("next_hashes"),
    )
    own, changed = hashes(F.col("fingerprint")), hashes(F.col("edited_fingerprint"))
    return made.select(
        F.col("id").alias(id_col),
        "n_chars",
        "edited",
        "fingerprint",
        "edited_fingerprint",
        likeness(own, changed).alias("near_edited"),
        likeness(own, F.col("next_hashes")).alias("near_next"),
    )
