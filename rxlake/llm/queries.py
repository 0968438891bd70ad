"""Jobs that apply each text operator to the whole of its table, as compact result columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxlake.llm import (
    alignment,
    bpe,
    decontamination,
    extraction,
    fingerprints,
    hard_negatives,
    jaccard,
    language,
    licenses,
    quality,
    secrets,
    token_counts,
    toxicity,
)
from rxlake.llm.common import remainder

TOKEN_LIMIT = 512


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and a digest of the items."""
    documents = table(spark, source_dir, "documents")
    found = decontamination.find_passages(
        documents, table(spark, source_dir, "benchmark"), keep=["doc_id"]
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        sha256(F.array_join("items", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its predicted language; a quarter of the documents is never learned from."""
    documents = table(spark, source_dir, "documents")
    held_out = remainder("doc_id", 4) == 2
    model = language.fit(documents.filter(~held_out))
    found = language.identify(documents, model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its token count, and digests of its token ids and of the decoded text."""
    documents = table(spark, source_dir, "documents")
    coded = bpe.encode_and_decode(documents, "word_bpe_49k.json", keep=["doc_id"])
    return coded.select(
        "doc_id",
        "n_tokens",
        sha256(F.col("ids")).alias("ids_sha256"),
        sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it exceeds a context of TOKEN_LIMIT tokens."""
    documents = table(spark, source_dir, "documents")
    counted = token_counts.count_tokens(documents, "byte_bpe_50k.json", keep=["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per page: its main text and that text's length."""
    pages = table(spark, source_dir, "pages")
    found = extraction.extract(pages, keep=["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: how many credentials of each plain kind it holds, and where all of them are."""
    found = secrets.find_secrets(table(spark, source_dir, "documents"))
    kinds = [
        F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
        for kind in secrets.BASE_KINDS
    ]
    base = F.filter("spans", lambda s: s.kind.isin(*secrets.BASE_KINDS))
    return found.select(
        "doc_id",
        *kinds,
        sha256(secrets.spans_text(base)).alias("base_sha256"),
        secrets.spans_text(F.col("spans")).alias("spans"),
    )


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its fingerprint beside those of its edited text and of the next document."""
    found = fingerprints.compare_with_edits(table(spark, source_dir, "documents"))
    text = lambda c: F.array_join(
        F.transform(fingerprints.hashes(F.col(c)), lambda h: F.lpad(F.hex(h), 8, "0")), ""
    )
    return found.select(
        "doc_id",
        "n_chars",
        sha256(F.col("edited")).alias("edited_sha256"),
        text("fingerprint").alias("fingerprint"),
        text("edited_fingerprint").alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its number of 4-word shingles and the group of near copies it belongs to."""
    documents = table(spark, source_dir, "documents")
    found = jaccard.group_similar(documents, size=4, percent=85)
    return found.withColumnRenamed("n_ngrams", "n_shingles")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: the probability of good quality; a fifth is never learned from."""
    held_out = remainder("doc_id", 5) == 0
    documents = table(spark, source_dir, "documents")
    model = quality.fit(documents, table(spark, source_dir, "labels").filter(~held_out))
    found = quality.judge(documents, model, keep=["doc_id"])
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: the probability that it is toxic; a quarter is never learned from."""
    held_out = remainder("doc_id", 4) == 2
    documents = table(spark, source_dir, "documents")
    network = toxicity.fit(documents, table(spark, source_dir, "labels").filter(~held_out))
    found = toxicity.judge(documents, network, keep=["doc_id"])
    return found.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: how the tokens of two tokenizers align, and how usual their links are."""
    documents = table(spark, source_dir, "documents")
    aligned = alignment.align(
        documents, "byte_bpe_50k.json", "piece_bpe_32k.model", keep=["doc_id"]
    )
    groups = F.when(F.col("n_groups") > 0, sha256(F.col("groups"))).otherwise("")
    digest = aligned.withColumn("groups_sha256", groups).drop("groups")
    weighed = alignment.weigh_links(digest)
    counts = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    return weighed.select("doc_id", *counts, "groups_sha256")


def hard_negative_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per anchor (every hundredth vector) and positive: the best rows of another label in its window.

    Every seventh vector counts under the next label, as if it had been labelled wrongly.
    """
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(
        table(spark, source_dir, "embeddings"), F.col("id") % 100 == 0, label=shifted
    ).withColumn("rank", F.col("rank").cast("int"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: where plain licence phrases stand, and the licences that its text covers."""
    found = licenses.scan(table(spark, source_dir, "documents"), keep=["doc_id"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    plain = F.transform("phrases", lambda p: p.label)
    starts = F.transform("phrases", lambda p: p["first"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(plain).alias("base_labels"),
        joined(F.concat(plain, F.transform("spans", lambda s: s.label))).alias("labels"),
        "score",
    )
