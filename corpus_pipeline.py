"""Turn a table of documents into token ids for training.

The stages run in order, each on all that the one before it kept; results in
between are Parquet tables in the session's checkpoint folder.

Documents without words, null texts among them, go in the first stage.  Exact
repeats of a row count as one document and one of them stays.  A null id or
source is a value like any other, further columns pass through unchanged, and
an empty table gives an empty result.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import bpe, lines, mixing, quality, similar
from touchline.operators.lineage import cut_lineage


def _measured(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` up to date where the table has it."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove noise, menu and boilerplate lines and reject poor documents."""
    return _measured(quality.clean_documents(docs))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that ten documents or more share."""
    return _measured(lines.without_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return similar.keep_first(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources get their weights."""
    return mixing.take_copies(docs, mixing.mix_sources(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return bpe.encode_documents(docs, ranks)


STAGES = [
    ("quality rules", clean),
    ("line dedup", drop_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), spark, f"corpus-{name.replace(' ', '-')}")
    return docs
