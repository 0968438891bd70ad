"""Turn raw documents into tokens for training: filter, deduplicate, decontaminate, mask, encode.

Each stage is a function of (spark, docs, source_dir). It works on every document that the stage
before it kept, and its result is written as Parquet before the next stage reads it. A document
may lack any value; no stage fails on it.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.llm import bpe, decontamination, jaccard, secrets, toxicity
from rxlake.llm.common import free_name, quoted, remainder, shared_folder

TOKENIZER = "word_bpe_49k.json"


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents that the toxicity network, fitted to the labels, does not reject."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").filter(remainder("doc_id", 4) != 2)
    score = free_name(docs, "toxicity")
    judged = toxicity.judge(docs, toxicity.fit(docs, labels), result=score)
    return judged.filter(quoted(score) < toxicity.THRESHOLD).drop(score)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of similar texts.

    Texts are similar when they share 80% of their five-word sequences. A repeated row stays once.
    """
    groups = jaccard.group_similar(docs, size=5, percent=80)
    first = groups.filter(F.col("component_id").eqNullSafe(F.col("doc_id")))
    kept = first.select(F.col("doc_id").alias("kept_id")).distinct()
    same = docs["doc_id"].eqNullSafe(kept["kept_id"])
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the documents without any passage of a benchmark question or answer."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return decontamination.without_benchmark(docs, benchmark)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask credentials inside texts; every document stays, with its new length."""
    masked = secrets.redact(docs)
    if "n_chars" not in docs.columns:
        return masked
    kind = docs.schema["n_chars"].dataType
    return masked.withColumn("n_chars", F.length("text").cast(kind)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encode every text; the result has each document's token ids instead of its text."""
    coded = bpe.encode_and_decode(docs, TOKENIZER, keep=["doc_id", "lang", "source"])
    ids = F.split("ids", " ").cast("array<int>")
    return coded.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        F.when(F.col("n_tokens") > 0, ids).otherwise(F.array().cast("array<int>")).alias("ids"),
        "decoded",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in `source_dir`, each written to the shared folder."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = f"{shared_folder(spark)}/corpus-{uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
