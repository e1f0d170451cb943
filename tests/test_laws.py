"""Laws that tie the reports together, on the table set with NULLs,
repeated lines and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from touchline import jobs
from touchline.plans import reports, teams


@pytest.fixture(scope="module")
def matches(spark):
    return jobs.typed_season(spark, os.path.join(data_root(), "odd")).cache()


def test_pivot_draws_sum_to_draw_count(matches):
    d = reports.result_pivot(matches).agg(F.sum("D")).collect()[0][0]
    assert d == reports.draw_count(matches).collect()[0][0]


def test_sparse_pivot_filled_is_dense_pivot(matches):
    dense = reports.result_pivot(matches)
    filled = reports.result_pivot_sparse(matches).fillna(0, subset=["A", "D", "H"])
    assert dense.exceptAll(filled).count() == 0 and filled.exceptAll(dense).count() == 0


def test_home_goal_totals_agree(matches):
    by_team = reports.home_goals_by_team(matches).agg(F.sum("Total")).collect()[0][0]
    assert by_team == reports.home_goals_total(matches).collect()[0][0]


def test_counts_equal_list_lengths(matches):
    assert reports.team_count(matches).collect()[0][0] == reports.team_list(matches).count()
    assert reports.high_scoring_count(matches).collect()[0][0] == reports.high_scoring_matches(matches).count()
    assert (reports.team_home_high_scoring_count(matches).collect()[0][0]
            == reports.team_home_high_scoring(matches).count())


def test_goal_band_counts_cover_every_row(matches):
    assert reports.goal_band_counts(matches).agg(F.sum("matches")).collect()[0][0] == matches.count()


def test_losses_for_all_teams_match_single_team_losses(matches):
    cols = ["Div", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG"]
    everyone = teams.team_losses_all(matches).where(F.col("team") == "Reading").select(*cols)
    one = reports.team_losses(matches, "Reading").select(*cols)
    assert everyone.exceptAll(one).count() == 0 and one.exceptAll(everyone).count() == 0


def test_home_teams_are_listed_among_all_sides(matches):
    home = reports.team_list(matches).where(F.col("List_Team").isNotNull()).select(F.col("List_Team").alias("team"))
    assert home.exceptAll(teams.team_list_all_sides(matches)).count() == 0


def test_team_record_adds_up(matches):
    rec = teams.team_record(matches)
    assert rec.where(F.col("played") != F.col("won") + F.col("drawn") + F.col("lost")).count() == 0
    # With both team names present, every goal is scored by one side and
    # conceded by the other.
    named = matches.where(F.col("HomeTeam").isNotNull() & F.col("AwayTeam").isNotNull())
    totals = teams.team_record(named).agg(F.sum("goals_for"), F.sum("goals_against")).collect()[0]
    assert totals[0] == totals[1]


def test_empty_season(spark):
    from touchline.plans import approx, quality
    from touchline.sources.season import conform_season, season_ingest

    raw = conform_season(spark.createDataFrame([], "Div string"))
    typed = season_ingest(raw)
    divisions = spark.createDataFrame([("E1", "First", "Aldoria", 2)], "div_code string, div_name string, country string, tier int")
    assert reports.team_count(typed).collect()[0][0] == 0
    assert reports.draw_count(typed).collect()[0][0] == 0
    assert reports.high_scoring_count(typed).collect()[0][0] == 0
    assert reports.home_goals_total(typed).collect()[0][0] is None
    assert reports.team_list(typed).count() == 0 and reports.goal_bands(typed).count() == 0
    profile = quality.column_quality_profile(raw, divisions).collect()
    assert len(profile) == 32 and all(r["rows"] == 0 and r["nulls"] == 0 for r in profile)
    assert approx.approx_distinct_teams(raw).collect()[0][0] == 0
