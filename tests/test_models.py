"""Models meet their held-out quality bars on the season they predict."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from touchline import jobs
from touchline.functions.parsing import dec
from touchline.plans import models, strength


@pytest.fixture(scope="module")
def matches(spark):
    return jobs.typed_season(spark, os.path.join(data_root(), "sf0.01"))


def test_outcome_prediction_beats_the_favourite_rule(matches, tmp_path):
    carry = matches.withColumns({"_h": dec("B365H"), "_d": dec("B365D"), "_a": dec("B365A")})
    pred = models.outcome_prediction(
        carry, model_path=str(tmp_path / "outcome-model"), keep=("FTHG", "FTAG", "_h", "_d", "_a")
    )
    assert os.path.exists(tmp_path / "outcome-model")
    sums = pred.agg(F.max(F.abs(F.col("p_home") + F.col("p_draw") + F.col("p_away") - 1))).collect()[0][0]
    assert sums < 1e-9
    scored = pred.where("FTHG IS NOT NULL AND FTAG IS NOT NULL")
    outcome = F.when(F.col("FTHG") > F.col("FTAG"), "H").when(F.col("FTHG") < F.col("FTAG"), "A").otherwise("D")
    favourite = F.when((F.col("_h") <= F.col("_d")) & (F.col("_h") <= F.col("_a")), "H").when(
        F.col("_d") <= F.col("_a"), "D").otherwise("A")
    r = scored.agg(
        F.avg((F.col("predicted") == outcome).cast("double")).alias("model"),
        F.avg((favourite == outcome).cast("double")).alias("rule"),
    ).collect()[0]
    assert r["model"] >= r["rule"] - 0.02


def test_total_goals_prediction_beats_the_training_mean(matches):
    pred = models.total_goals_prediction(matches, keep=("FTHG", "FTAG"))
    stats = models._stat_rows(matches)
    train_mean = stats.where("season < 2025 AND FTHG IS NOT NULL AND FTAG IS NOT NULL").agg(
        F.avg(F.col("FTHG") + F.col("FTAG"))).collect()[0][0]
    y = F.col("FTHG") + F.col("FTAG")
    r = pred.where("FTHG IS NOT NULL AND FTAG IS NOT NULL").agg(
        F.sqrt(F.avg((F.col("predicted_goals") - y) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(train_mean) - y) ** 2)).alias("mean"),
    ).collect()[0]
    assert r["model"] <= 0.9 * r["mean"]


def test_poisson_strengths_are_positive(spark):
    out = strength.poisson_team_strength(jobs.typed_season(spark, os.path.join(data_root(), "sf0.001")))
    rows = out.collect()
    assert rows and all(r["attack"] > 0 and r["defence"] > 0 for r in rows)
    assert len({r["home_advantage"] for r in rows}) == 1
