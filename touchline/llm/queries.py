"""Every operator applied to a folder of Parquet tables.

Each function takes the session and the folder and returns the whole result;
hash columns sum up texts, ids and spans that are too long to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import bpe, licenses, lines, mixing, neighbours, passages, periods, pii, quality, secrets, setsketch, similar, whitening
from touchline.llm.spans import count_kind, spans_text


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document; a document is its own repository, its source the owner.

    The numbers of owners and repositories follow the order of the spans."""
    docs = _table(spark, folder, "documents")
    found = secrets.find_secrets(docs, owner="source", repository="doc_id")
    rules = F.col("rule_spans")
    numbers = lambda findings, of: F.array_join(F.col(f"{findings}.{of}").cast("array<string>"), ",").alias(f"{findings}_{of}")
    return found.select(
        "doc_id", *(count_kind(rules, i).alias(f"n_{secrets.KINDS[i]}") for i in range(3)),
        _digest(spans_text(rules, secrets.KINDS)).alias("base_sha256"),
        spans_text(F.sort_array(F.concat(rules, "added_spans")), secrets.KINDS).alias("spans"), "n_shared",
        spans_text(F.col("specific"), secrets.KINDS).alias("specific"), numbers("specific", "repositories"),
        spans_text(F.col("shared"), secrets.KINDS).alias("shared"), numbers("shared", "owners"), numbers("shared", "repositories"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document."""
    found = pii.find_personal_data(_table(spark, folder, "documents"))
    patterns = F.col("pattern_spans")
    return found.select(
        "doc_id", *(count_kind(patterns, i).alias(f"n_{pii.KINDS[i]}") for i in range(4)),
        _digest(spans_text(patterns, pii.KINDS)).alias("base_sha256"),
        spans_text(F.sort_array(F.concat(patterns, "added_spans")), pii.KINDS).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, searched among all."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document the mix takes."""
    mix = mixing.mix_sources(_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without lines that ten documents share."""
    kept = lines.drop_repeated_lines(_table(spark, folder, "documents"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", _digest(F.col("kept_text")).alias("kept_sha256"))


def token_ids(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Byte-level BPE ids per document and what they decode to."""
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe.encode_documents(_table(spark, folder, "documents"), path, with_ids=False).drop("ids")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict per document."""
    return quality.judge_quality(_table(spark, folder, "documents")).drop("cleaned_text")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences per document."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    groups = similar.similar_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without passages of earlier ones."""
    kept = passages.drop_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", _digest(F.col("kept_text")).alias("kept_sha256"))


def sketched_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it stays."""
    groups = setsketch.sketched_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", F.col("is_first").alias("kept"))


def periodic_text(docs: DataFrame) -> DataFrame:
    """The periodic runs of every document of ``docs`` and what collapsing them leaves."""
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periods.periodic_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        _digest(F.array_join(listed, "")).alias("runs_sha256"), _digest(F.col("collapsed_text")).alias("collapsed_sha256"),
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the four directions of most variance, whitened."""
    return whitening.whiten(_table(spark, folder, "embeddings"))
