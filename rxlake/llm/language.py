"""Identify the language of a text from its words, and from character n-grams of unseen words."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxlake.llm.common import Scorer, map_texts, quoted

# Bounds of the fitted model: labelled documents read, shared out over the languages with at least
# LEAST_DOCUMENTS for each, and words kept.
SAMPLE_DOCUMENTS = 8_000
LEAST_DOCUMENTS = 50
MODEL_WORDS = 60_000
LONGEST_GRAM = 5
# Characters of the words whose scores a task remembers from text to text.
REMEMBERED = 2_000_000

_WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"


def _has_letter(word: str) -> bool:
    return any(c.isalpha() for c in word)


@dataclass(frozen=True)
class LanguageModel:
    """Rows of `table`, with a log frequency per language, of known words and n-grams."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    table: np.ndarray


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word whose ends are marked."""
    marked = f"<{word}>"
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


def build_model(rows: list[tuple[str, str, int]]) -> LanguageModel:
    """A model from (language, word, count) rows, smoothed within words and each n-gram length."""
    languages = sorted({lang for lang, _, _ in rows})
    column = {lang: i for i, lang in enumerate(languages)}
    known: list[dict[str, int]] = [{}, {}]
    tables = [np.zeros((0, len(languages)), np.float32)]
    for length in range(LONGEST_GRAM + 1):
        keys, columns, counts = [], [], []
        for lang, word, n in rows:
            parts = grams(word, length) if length else [word]
            keys += parts
            columns += [column[lang]] * len(parts)
            counts += [n] * len(parts)
        place = {key: i for i, key in enumerate(dict.fromkeys(keys))}
        table = np.full((len(place), len(languages)), 0.5)
        np.add.at(table, ([place[k] for k in keys], columns), counts)
        start = sum(map(len, tables))
        known[length > 0].update((key, start + i) for key, i in place.items())
        tables.append(np.log(table / table.sum(axis=0)).astype(np.float32))
    return LanguageModel(languages, *known, np.concatenate(tables))


def fit(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> LanguageModel:
    """Learn from rows with a language: words are counted by Spark, the commonest ones kept.

    About SAMPLE_DOCUMENTS rows are read and MODEL_WORDS (language, word) pairs kept. Both are shared
    out evenly, so that a rare language keeps its words beside a common one.
    """
    rows = labelled.filter(quoted(lang_col).isNotNull() & quoted(text_col).isNotNull()).select(
        quoted(lang_col).cast("string").alias("lang"),
        quoted(text_col).alias("text"),
        F.pmod(F.xxhash64(quoted(id_col)), F.lit(1_000_000)).alias("part"),
    )
    sizes = rows.groupBy("lang").agg(F.count("*").alias("rows"))
    languages, total = sizes.agg(F.count("*"), F.sum("rows")).first()
    if (total or 0) > SAMPLE_DOCUMENTS:
        quota = max(SAMPLE_DOCUMENTS / languages, LEAST_DOCUMENTS)
        rows = rows.join(sizes, "lang").filter(F.col("part") * F.col("rows") < 1_000_000 * quota)
    rows = rows.select("lang", "text")

    def count(batches):
        for batch in batches:
            counts: dict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                counts[lang].update(_WORD.findall(text.lower()))
            flat = [(lang, w, n) for lang, c in counts.items() for w, n in c.items()]
            if flat:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in zip(*flat, strict=True)], names=["lang", "word", "n"]
                )

    counted = rows.mapInArrow(count, "lang string, word string, n long")
    totals = counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top = totals.withColumn("place", place).orderBy("place", "lang").limit(MODEL_WORDS)
    return build_model([tuple(r) for r in top.select("lang", "word", "n").collect()])


def word_rows(word: str, model: LanguageModel) -> list[int]:
    """Rows of the model whose mean scores a word: its own, else those of its longest known n-grams.

    A word without any known n-gram has no rows and no weight.
    """
    if (row := model.words.get(word)) is not None:
        return [row]
    for n in range(LONGEST_GRAM, 0, -1):
        if rows := [model.grams[g] for g in grams(word, n) if g in model.grams]:
            return rows
    return []


class _Scores(dict):
    """The words met so far, each with the row of its score in `table`.

    The scores of new words are worked out together, once per text.
    """

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model, self.chars = model, 0
        self.table = np.zeros((0, len(model.languages)), np.float32)
        self.fresh: list[list[int]] = []

    def __missing__(self, word: str) -> int:
        self.fresh.append(word_rows(word, self.model))
        self.chars += len(word)
        self[word] = row = len(self)
        return row

    def total(self, words: list[str]) -> np.ndarray:
        """Summed log frequencies per language of all words."""
        places = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        old = len(self) - len(self.fresh)
        if self.fresh:
            counts = np.array([len(rows) for rows in self.fresh])
            owner = np.repeat(np.arange(len(counts)), counts)
            parts = self.model.table[np.fromiter(chain.from_iterable(self.fresh), np.int64, len(owner))]
            sums = [np.bincount(owner, column, len(counts)) for column in parts.T]
            means = np.column_stack(sums) / np.maximum(counts, 1)[:, None]
            if len(self) > len(self.table):
                room = np.zeros((len(self) + len(self.table), means.shape[1]), np.float32)
                self.table = np.concatenate([self.table, room])
            self.table[old : len(self)] = means
            self.fresh = []
        return self.table[places].sum(axis=0, dtype=np.float64)


def _scorer(model: LanguageModel) -> Scorer:
    known = _Scores(model)

    def score(texts: list[str | None]) -> tuple[list[str], list[float]]:
        nonlocal known
        best, sure = [], []
        for text in texts:
            words = _WORD.findall((text or "").lower())
            if not model.languages or not any(map(_has_letter, words)):
                best.append(UNKNOWN)
                sure.append(0.0)
                continue
            if known.chars > REMEMBERED:
                known = _Scores(model)
            total = known.total(words)
            share = np.exp(total - total.max())
            best.append(model.languages[int(total.argmax())])
            sure.append(float(share.max() / share.sum()))
        return best, sure

    return score


def identify(
    documents: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add `lang_pred` and `score`, the posterior probability of that language.

    Words the model knows score by their log frequency per language. Any other word falls back to
    its character n-grams, from long to short. Texts that are null, empty or without a letter are
    `und` with score 0, and so is every text when the model has learned no language. Result
    columns replace input columns of the same names.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        documents,
        lambda: _scorer(shared.value),
        "lang_pred string, score double",
        text_col,
        keep,
    )
