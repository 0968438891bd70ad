"""Token alignment, licence wording and hard negatives against plain versions, on made-up rows."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rxlake.llm import alignment, hard_negatives, licenses
from rxlake.llm.token_counts import byte_of_symbol

tokenizers = pytest.importorskip("tokenizers")
sentencepiece = pytest.importorskip("sentencepiece")

LEFT, RIGHT = "byte_bpe_50k.json", "piece_bpe_32k.model"


def token_spans(text):
    """(id, start, end) in bytes of both tokenizers' tokens, by the libraries themselves."""
    folder = os.environ["TOKENIZER_DIR"]
    library = tokenizers.Tokenizer.from_file(os.path.join(folder, LEFT))
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, RIGHT))
    left = library.encode(f" {text}", add_special_tokens=False)
    a = [(i, bytes(byte_of_symbol()[c] for c in t)) for i, t in zip(left.ids, left.tokens)]
    b = [
        (i, bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
         else pieces.id_to_piece(i).replace("▁", " ").encode())
        for i in pieces.encode(text)
    ]
    sides = []
    for side in (a, b):
        end, spans = 0, []
        for i, token in side:
            spans.append((i, end, end + len(token)))
            end += len(token)
        sides.append(spans)
    same = {b"".join(t for _, t in side) for side in (a, b)} == {f" {text}".encode()}
    return sides if text and same else [[], []]


def test_long_texts_are_merged_in_parts():
    draw = np.random.default_rng(3)
    ends = np.arange(1, 20_000)
    a, b = (np.append(ends[draw.random(len(ends)) < 0.4], 20_000) for _ in range(2))
    starts = alignment.part_starts(a, b, np.array([0]))
    assert len(starts) > 20 and np.diff(starts).max() < 2 * alignment.PART_TOKENS
    links_a, links_b, cuts_a, cuts_b = alignment.merge(a, b, np.array([0]))
    both = np.intersect1d(a, b)
    assert (a[cuts_a] == both).all() and (b[cuts_b] == both).all()
    # Each step of the merge leaves one end behind, or two where both sides end.
    assert len(set(zip(links_a, links_b))) == len(links_a) == len(a) + len(b) - len(both)


def test_matching_runs_equal_those_of_a_plain_search(monkeypatch):
    draw = random.Random(2)
    monkeypatch.setattr(licenses, "LEAST_RUN", 1)
    monkeypatch.setattr(licenses, "PIECE_BYTES", 5)
    templates = [("t", " ".join(draw.choices("abc", k=12))) for _ in range(4)]
    scanner = licenses.Scanner(templates, {})
    known = [t.split() for _, t in templates]
    for _ in range(50):
        words = draw.choices("abcd", k=20)
        held = lambda run: any(run == k[i : i + len(run)] for k in known for i in range(len(k)))
        longest = [max(n for n in range(e + 2) if n == 0 or held(words[e + 1 - n : e + 1])) for e in range(20)]
        want = [(e, n) for e, n in enumerate(longest) if n and (e == 19 or longest[e + 1] <= n)]
        assert [(e, n) for e, n, _ in scanner.read(" ".join(words))[2]] == want


SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector string"


def mined(spark, rows):
    table = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)
    found = hard_negatives.mine(table, F.col("id") % 5 == 0, positives=2, negatives=3)
    return sorted((r.anchor_id, r.positive_id, r["rank"], r.negative_id, r.positive_score, r.negative_score) for r in found.collect())


def test_hard_negatives_equal_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 20)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    draw = np.random.default_rng(5)
    rows = [(i, draw.normal(0, 0.4, 12).tolist(), int(i * 7 % 3)) for i in range(120)]
    # Ties: many equal vectors under two labels.
    rows += [(i, rows[5][1], i % 2) for i in range(120, 150)]
    # Rows that take no part, and a repeated row.
    odd = [(150, None, 1), (151, rows[0][1], None), (152, [None] * 12, 1), (153, [float("nan")] * 12, 1),
           (155, [float("inf")] * 12, 1), (None, rows[0][1], 1), rows[7]]
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    whole = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 256).astype(int)
    want = []
    for a in np.flatnonzero(ids % 5 == 0):
        scores = whole @ whole[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:2]:
            fits = [i for i in order if labels[i] != labels[a]
                    and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            want += [(ids[a], ids[p], n, ids[i], scores[p], scores[i]) for n, i in enumerate(fits[:3], 1)]
    assert mined(spark, rows + odd) == sorted(want)


def test_anchors_repeated_for_every_tile_are_not_broadcast(spark):
    row = "array(struct(id, 1L as label, array(id) as vector)) as rows"
    tiles = spark.range(8).selectExpr("cast(id as int) as tile", row)
    goals = "cast(null as array<struct<id:long,score:long,low:long,high:long>>) as goals"
    anchors = spark.range(4).selectExpr("id", "1L as label", "array(id) as vector", goals)
    found = hard_negatives.search(tiles, 8, anchors, 4, 2)
    assert found.count() == 8 * 4 - 4
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_hard_negatives_of_large_values_and_none(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(0, [1.0], 1), (1, [1.0], 1)]) == []
    # 40,000 x 256 squared is beyond single precision; a vector without components scores 0.
    rows = [(0, [40000.0, 1.0], 1), (1, [40000.0, 0.5], 1), (2, [20000.0], 0), (3, [], 0)]
    big = (40000 * 256) ** 2
    assert mined(spark, rows) == [(0, 1, 1, 2, big + 256 * 128, big // 2)]
