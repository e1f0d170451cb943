"""The whole run from documents to token ids, over small made-up tables."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, `row` string, `key` int"


def prose(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n)) + "."


def stages(spark, docs, path):
    """What every stage returns, by its name."""
    found = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, path).write.parquet(f"{path}/{name}")
        docs = found[name] = spark.read.parquet(f"{path}/{name}")
    return found


def test_every_stage_takes_effect(spark, scratch):
    texts = {i: f"{prose(i)}\nThe same closing line of them all\n{prose(50 + i)}" for i in range(12)}
    close = texts[3].split(" ")
    close[60] = "changed"
    texts |= {20: " ".join(close), 21: texts[4], 22: None, 23: "", 24: "too short", 25: "again and again " * 40}
    rows = [(i, t, None, "one", None if i % 2 else 5, "r", None) for i, t in texts.items()]
    rows += [rows[5], (None, prose(99), None, "one", None, None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = stages(spark, docs, scratch)
    ids = {name: sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda i: -1 if i is None else i) for name, df in found.items()}
    good = [None, *range(12)]
    assert all(found[name].columns == docs.columns for name, _ in corpus_pipeline.STAGES[:-1])
    assert ids["quality rules"] == ids["line dedup"] == [None, *sorted([*range(12), 5, 20, 21])]
    lines = found["line dedup"].collect()
    assert all("closing line" not in r.text and r.n_chars == len(r.text) for r in lines)
    assert ids["near duplicates"] == ids["source mix"] == ids["tokens"] == good


@pytest.mark.parametrize("columns", [SCHEMA, "doc_id long, text string, source string"])
def test_empty_tables_stay_empty(spark, scratch, columns):
    assert all(df.isEmpty() for df in stages(spark, spark.createDataFrame([], columns), scratch).values())
