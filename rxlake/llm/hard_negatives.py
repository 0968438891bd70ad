"""Find hard negatives: vectors of another label that are nearly as close to an anchor as its positives.

Vectors lie in tiles, dimension by dimension. An anchor reads a tile's dimensions in the order of its
own largest components; what the unread ones can still add narrows the rows that remain, until the
scores of those are exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxlake.llm.common import quoted, settle

# Vectors in a tile and anchors in a block, about; and dimensions read between two looks at the rows.
TILE_ROWS = 8_192
BLOCK_ANCHORS = 1_024
STEP = 8
# Tasks that share the pairs of tiles and blocks, at most; the driver keeps a record of each.
MOST_TASKS = 2_000
# Sums of whole numbers below this are exact in single precision.
EXACT_FLOAT = 1 << 24
ANY = 1 << 62


def scan(
    columns: np.ndarray,
    bounds: tuple[np.ndarray, np.ndarray],
    anchor: np.ndarray,
    rows: np.ndarray,
    windows: Sequence[tuple[int, int]],
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Those of `rows` that can be among the k best of any window, with their inner products.

    `columns` (dimensions, vectors) has the smallest and largest values `bounds` by dimension. A
    window (low, high) asks for the greatest scores from low to high. After every STEP dimensions a
    row stays if its score can still lie in a window and above the k-th best that is certain there.
    """
    low, high = anchor * bounds[0], anchor * bounds[1]
    order = np.argsort(-np.abs(anchor), kind="stable")[: np.count_nonzero(anchor)]
    least, most = np.minimum(low, high)[order], np.maximum(low, high)[order]
    total = np.zeros(len(rows), columns.dtype)
    for at in range(0, len(order), STEP):
        some = order[at : at + STEP]
        part = columns[some] if len(rows) == columns.shape[1] else columns[some[:, None], rows]
        total += anchor[some] @ part
        under, over = int(least[at + STEP :].sum()), int(most[at + STEP :].sum())
        stays = np.zeros(len(rows), bool)
        for first, last in windows:
            sure = total[(total >= first - under) & (total <= last - over)]
            floor = first - over
            if len(sure) >= k:
                floor = max(floor, int(np.partition(sure, -k)[-k]) + under - over)
            stays |= (total >= floor) & (total <= last - under)
        if not stays.all():
            rows, total = rows[stays], total[stays]
    return rows, total.astype(np.int64)


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors as rows of a matrix; shorter ones are filled up with zeros."""
    sizes, values = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def best_of_tile(tile: pa.StructArray, anchors: pa.StructArray, k: int) -> Iterator[tuple]:
    """(anchor, goal, its score, row, score) of the rows of a tile that each anchor looks for.

    An anchor without goals looks for the k best rows of its label; one with goals, for the k best of
    another label in the window of each goal.
    """
    ids, labels = tile.field("id").to_numpy(), tile.field("label").to_numpy()
    vectors, wanted = _matrix(tile.field("vector")), _matrix(anchors.field("vector"))
    width = min(vectors.shape[1], wanted.shape[1])
    columns, wanted = np.ascontiguousarray(vectors[:, :width].T), wanted[:, :width]
    bounds = columns.min(axis=1), columns.max(axis=1)
    widest = np.maximum(np.abs(bounds[0]), np.abs(bounds[1])).astype(float)
    if (np.abs(wanted) @ widest).max(initial=0) < EXACT_FLOAT:
        columns = columns.astype(np.float32)
    people = zip(*[anchors.field(c).to_pylist() for c in ("id", "label", "goals")], strict=True)
    for vector, (own, label, goals) in zip(wanted, people, strict=True):
        if goals is None:
            rows = np.flatnonzero((labels == label) & (ids != own))
            windows = [(-ANY, ANY)]
        else:
            rows = np.flatnonzero(labels != label)
            windows = [(g["low"], g["high"]) for g in goals]
        rows, scores = scan(columns, bounds, vector.astype(columns.dtype), rows, windows, k)
        for (low, high), goal in zip(windows, goals or [{"id": None, "score": None}], strict=True):
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            inside = inside[np.lexsort((ids[rows[inside]], -scores[inside]))[:k]]
            for i in inside:
                yield own, goal["id"], goal["score"], ids[rows[i]], scores[i]


FOUND = "anchor_id long, goal_id long, goal_score long, found_id long, found_score long"


def search(tiles: DataFrame, n_tiles: int, anchors: DataFrame, n_anchors: int, k: int) -> DataFrame:
    """What every anchor finds in every tile, at most k rows each.

    Anchors are gathered in blocks; each pair of a tile and a block is one row and meets in one task.
    Blocks are repeated for every tile, which size estimates miss: the merge hint keeps them from
    being collected for a broadcast.
    """
    n_blocks = -(-n_anchors // BLOCK_ANCHORS) or 1
    blocks = (
        anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int").alias("block"))
        .agg(F.collect_list(F.struct("id", "label", "vector", "goals")).alias("anchors"))
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1))))
    )
    spread = tiles.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    spread = spread.repartition(min(n_tiles * n_blocks, MOST_TASKS), "tile", "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in FOUND.split(", ")]
        for batch in batches:
            for i in range(batch.num_rows):
                tile, wanted = (batch.column(c).slice(i, 1).flatten() for c in ("rows", "anchors"))
                found = list(zip(*best_of_tile(tile, wanted, k), strict=True))
                if found:
                    arrays = [pa.array(x, pa.int64()) for x in found]
                    yield pa.RecordBatch.from_arrays(arrays, names)

    pairs = spread.join(blocks.hint("merge"), ["tile", "block"]).select("rows", "anchors")
    return pairs.mapInArrow(run, FOUND)


def best(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The k greatest scores of each key with their rank, ties going to the smaller id."""
    order = Window.partitionBy(*keys).orderBy(F.desc("found_score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def whole_vectors(
    rows: DataFrame, id_col: str, vector_col: str, label: Column, scale: int
) -> DataFrame:
    """(id, label, vector) of the rows that take part, with components as whole numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = lambda x: F.floor(x.cast("double") * scale)
    vector = quoted(vector_col)
    return rows.filter(F.forall(vector, finite)).select(
        quoted(id_col).cast("long").alias("id"),
        label.cast("long").alias("label"),
        F.transform(vector, whole).alias("vector"),
    ).filter("id is not null and label is not null")


def mine(
    embeddings: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label: Column | None = None,
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
) -> DataFrame:
    """Hard negatives of each anchor and positive: (anchor_id, positive_id, rank, negative_id, scores).

    `is_anchor` is a condition on the column `id`. Components times `scale` are rounded down, so that
    scores are exact inner products of whole numbers. An anchor's positives are the `positives` best
    other rows of its label. For each of them, the `negatives` best rows of another label are returned
    whose score lies between the percentages in `window` of the positive's. Ties go to the smaller
    id. Rows without an id or a label, or with a null, NaN or infinite component, take no part. Of
    rows that share an id, the one of the greatest label and vector does. A shorter vector counts as
    filled up with zeros.
    """
    label = quoted("label") if label is None else label
    rows = whole_vectors(embeddings, id_col, vector_col, label, scale)
    n_tiles = -(-rows.count() // TILE_ROWS) or 1
    once = rows.groupBy("id").agg(F.max(F.struct("label", "vector")).alias("r"))
    once = settle(once.select("id", "r.label", "r.vector"))
    tile = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(n_tiles)).cast("int")
    tiles = once.repartition(n_tiles, tile).groupBy(tile.alias("tile"))
    tiles = settle(tiles.agg(F.collect_list(F.struct("id", "label", "vector")).alias("rows")))
    anchors = once.filter(is_anchor)
    n_anchors = anchors.count()

    no_goals = F.lit(None).cast("array<struct<id:long,score:long,low:long,high:long>>")
    near = search(tiles, n_tiles, anchors.withColumn("goals", no_goals), n_anchors, positives)
    near = best(near, ["anchor_id"], positives)
    score = F.col("found_score")
    # The window in whole numbers: percentages of the positive's score, rounded inwards.
    low, high = F.ceil(score * window[0] / 100), F.floor(score * window[1] / 100)
    goal = F.struct(
        F.col("found_id").alias("id"), score.alias("score"), low.alias("low"), high.alias("high")
    )
    goals = near.filter(low <= high).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(goal).alias("goals")
    )
    found = search(tiles, n_tiles, anchors.join(goals, "id"), n_anchors, negatives)
    return best(found, ["anchor_id", "goal_id"], negatives).select(
        "anchor_id",
        F.col("goal_id").alias("positive_id"),
        "rank",
        F.col("found_id").alias("negative_id"),
        F.col("goal_score").alias("positive_score"),
        F.col("found_score").alias("negative_score"),
    )
