"""Helpers shared by the text operators: Arrow batches, free column names, bounded samples."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A scorer turns lists of texts (or None) into one list or array per result column.
Scorer = Callable[..., Sequence[object]]

SLICE_BYTES = 8 << 20
SLICE_ROWS = 1024


def quoted(name: str) -> Column:
    """A column by its exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def free_name(df: DataFrame, base: str) -> str:
    """`base`, with underscores appended until no column of `df` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def text_slices(
    batch: pa.RecordBatch, column: int, most_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds few rows and few bytes of text, or one long text."""
    start, size = 0, 0
    lengths = pc.binary_length(batch.column(column)).to_pylist()
    for i, n in enumerate(lengths):
        n = n or 0
        if i > start and (size + n > most_bytes or i - start >= SLICE_ROWS):
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += n
    if lengths:
        yield batch.slice(start)


def map_texts(
    df: DataFrame,
    make_scorer: Callable[[], Scorer],
    results: str,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
    also: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Append columns computed from each row's whole text in Arrow batches.

    `results` is a DDL list of the new columns; they replace columns of the same names. `keep`
    names the input columns to carry along (default: all). `make_scorer` runs once per task; its
    function gets the texts and then the columns named in `also`, about `slice_bytes` of text at once.
    Rows stay independent, so a lost task is simply run again.
    """
    schema = StructType.fromDDL(results)
    new = {f.name.lower() for f in schema}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    carried = list(dict.fromkeys([*kept, text_col, *also]))
    source = df.select(*[quoted(c) for c in carried])
    column, inputs = carried.index(text_col), [carried.index(c) for c in (text_col, *also)]
    out = StructType([*(source.schema[c] for c in kept), *schema])
    result_types = list(to_arrow_schema(schema).types)
    names = out.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = make_scorer()
        for batch in batches:
            for part in text_slices(batch, column, slice_bytes):
                made = scorer(*[part.column(i).to_pylist() for i in inputs])
                arrays = [
                    v if isinstance(v, pa.Array) else pa.array(v, type=t)
                    for v, t in zip(made, result_types, strict=True)
                ]
                old = [part.column(i) for i in range(len(kept))]
                yield pa.RecordBatch.from_arrays([*old, *arrays], names=names)

    return source.mapInArrow(run, out)


def remainder(id_col: str, modulus: int) -> Column:
    """crc32 of the id as text, modulo `modulus`: a fixed fold of the rows (a null id is fold 0)."""
    return F.coalesce(F.crc32(quoted(id_col).cast("string")) % modulus, F.lit(0)).cast("int")


def bounded_sample(df: DataFrame, id_col: str, rows: int) -> DataFrame:
    """About `rows` rows of `df` (all when it has fewer), chosen by a hash of the id."""
    total = df.count()
    if total <= rows:
        return df
    part = F.pmod(F.xxhash64(quoted(id_col)), F.lit(1_000_000))
    return df.filter(part < int(1_000_000 * rows / total))


def labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    groups: Sequence[tuple[int, ...]],
    rows: int,
    chars: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> list[tuple[str, str, int]]:
    """(id, text, label) of a sample to learn from, sorted by id.

    Of each group of labels it holds about `rows` texts and `chars` characters at most, and every
    text when there are fewer. Ids are chosen among the labels, so only the chosen texts move. A
    text longer than `chars` alone takes no part.
    """
    kinds = labels.select(quoted(id_col).alias("id"), quoted(label_col).alias("label"))
    chosen = [bounded_sample(kinds.filter(F.col("label").isin(*g)), "id", rows) for g in groups]
    size = F.length("text")
    texts = documents.select(quoted(id_col).alias("id"), quoted(text_col).alias("text"))
    found = texts.filter(size <= chars).join(F.broadcast(reduce(DataFrame.union, chosen)), "id")
    sizes = dict(found.groupBy("label").agg(F.sum(size)).collect())
    part, kept = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1_000_000)), F.lit(False)
    for group in groups:
        share = chars / max(1, sum(sizes.get(label, 0) for label in group))
        kept |= F.col("label").isin(*group) & (part < int(1_000_000 * min(1, share)))
    return sorted((str(i), text, label) for i, text, label in found.filter(kept).select("id", "text", "label").collect())


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, which all executors share.

    A session without one gets a temporary folder, which only a local master can use.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = context.getConf().get("spark.checkpoint.dir")
        if not folder and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def settle(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint folder, so that later steps reread it."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet to a new folder beside the checkpoints and read it back.

    Smaller than a checkpoint where rows hold long arrays, and later steps read only their columns.
    """
    path = f"{shared_folder(df.sparkSession)}/table-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's bytes, from `folder` or the folder named by TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()
