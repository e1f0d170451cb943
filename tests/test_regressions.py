"""Rows on which reports once went wrong, with results worked out by hand."""

import os
import time

import pytest

from touchline.operators.graph import connected_components, pagerank
from touchline.plans import approx, divisions, reports, strength, teams

FIELDS = "Div string, Date string, HomeTeam string, AwayTeam string, FTHG int, FTAG int, HTHG int, HTAG int, FTR string, HTR string, Referee string"


def table(spark, rows):
    return spark.createDataFrame([("E0", "01/09/2024", h, a, x, y, 0, 0, r, "D", ref) for h, a, x, y, r, ref in rows], FIELDS)


def test_visitor_wins_with_a_missing_opponent(spark):
    m = table(spark, [("Reading", None, 0, 1, "A", None), (None, "Reading", 0, 2, "A", None), ("Reading", "Reading", 0, 3, "A", None), ("X", None, 0, 1, "A", None)])
    assert sorted(r.FTAG for r in reports.team_matches_won_by_visitor(m).collect()) == [1, 2, 3, 3]


def test_pivot_of_results_that_differ_in_case_can_be_written(spark, scratch):
    m = table(spark, [("P", "Q", 1, 0, "A", None), ("P", "Q", 1, 0, "a", None), ("P", "Q", 1, 0, "a", None), ("P", "Q", 1, 0, None, None)])
    reports.result_pivot_dynamic(m).write.parquet(f"{scratch}/pivot")
    row = spark.read.parquet(f"{scratch}/pivot").first().asDict()
    assert row == {"HomeTeam": "P", "null": 1, "A": 1, "a_2": 2}


def test_referee_baseline_has_matches_without_referee(spark):
    m = table(spark, [("P", "Q", 1, 0, "H", "Ref"), ("P", "Q", 0, 1, "A", None), ("P", "Q", 0, 1, "A", None), ("P", "Q", 0, 1, "A", None)])
    rows = divisions.referee_home_win_share(m).collect()
    assert [(r.Referee, r.home_win_share, r.above_overall) for r in rows] == [("Ref", 1.0, 0.75)]


def test_goals_at_the_edge_of_integers(spark):
    m = table(spark, [("P", "Q", 2**31 - 1, 2**31 - 1, "D", None)])
    assert {r.over_share for r in teams.over_2_5_by_team(m).collect()} == {1.0}
    assert approx.approx_goal_quantiles(m).collect()[0].p50 is None


def test_strengths_belong_to_their_teams(spark):
    names = ["A", "B", "C", "Strong"]
    rows = [(h, a, 8 if h == "Strong" else 2, 8 if a == "Strong" else 2, "D", None) for h in names for a in names if h != a] * 3
    got = {r.team: r for r in strength.poisson_team_strength(table(spark, rows)).collect()}
    assert got["Strong"].attack / got["A"].attack == pytest.approx(4, rel=0.1)
    assert got["B"].defence == pytest.approx(got["A"].defence, rel=0.05)


def test_unfinished_graph_jobs_raise(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)], "src long, dst long")
    assert {r.component for r in connected_components(spark, chain).collect()} == {0}
    with pytest.raises(RuntimeError):
        connected_components(spark, chain, max_iter=1)
    with pytest.raises(RuntimeError):
        pagerank(spark, spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 2.0), ("a", "c", 1.0)], "src string, dst string, weight double"), max_iter=2)
