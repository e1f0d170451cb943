"""The season reports on a hand-written season with the awkward cases:
a team seen only away, a quoted referee with a comma, a postponed match
with no scores, and a line pasted twice."""

import pytest

from touchline.plans import reports
from touchline.sources.season import conform_season, season_ingest

HEADER = ["Div", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR", "HTHG", "HTAG", "HTR", "Referee", "HS", "AS"]
ROWS = [
    ("E1", "01/08/2022", "Burnley", "Reading", "2", "1", "H", "2", "1", "H", "A Ref", "12", "7"),
    ("E1", "02/08/2022", "Reading", "Burnley", "0", "4", "A", "0", "1", "A", 'B "Bo", Ref', "5", "15"),
    ("E1", "03/08/2022", "Alder", "Reading", "0", "1", "A", "0", "0", "D", "A Ref", "8", "9"),
    ("E1", "04/08/2022", "Burnley", "Alder", "1", "1", "D", "1", "0", "H", "A Ref", "10", "10"),
    ("E1", "05/08/2022", "Alder", "Birch", "0", "0", "D", "0", "0", "D", "A Ref", "3", "4"),
    ("E1", "06/08/2022", "Burnley", "Birch", "3", "2", "H", "1", "2", "A", "A Ref", "18", "11"),
    ("E1", "07/08/2022", "Reading", "Alder", None, None, None, None, None, None, None, None, None),
    ("E1", "05/08/2022", "Alder", "Birch", "0", "0", "D", "0", "0", "D", "A Ref", "3", "4"),
]


@pytest.fixture(scope="module")
def matches(spark):
    return season_ingest(conform_season(spark.createDataFrame(ROWS, HEADER)))


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_team_list_reads_home_column_only(matches):
    assert rows_of(reports.team_list(matches), "List_Team") == [("Alder",), ("Burnley",), ("Reading",)]
    assert reports.team_count(matches).collect()[0][0] == 3


def test_draws_keep_repeated_lines(matches):
    assert len(reports.draw_matches(matches).collect()) == 3
    assert reports.draw_count(matches).collect()[0][0] == 3


def test_home_goals_skip_nulls(matches):
    assert rows_of(reports.home_goals_by_team(matches), "HomeTeam", "Total") == [
        ("Alder", 0), ("Burnley", 6), ("Reading", 0)]
    assert reports.home_goals_total(matches).collect()[0][0] == 6


def test_high_scoring_is_strictly_above(matches):
    got = rows_of(reports.high_scoring_matches(matches), "HomeTeam", "AwayTeam", "TotalGoals")
    assert got == [("Burnley", "Birch", 5), ("Reading", "Burnley", 4)]
    assert reports.high_scoring_count(matches).collect()[0][0] == 2


def test_team_home_high_scoring_is_inclusive(matches):
    got = rows_of(reports.team_home_high_scoring(matches), "Date", "TotalGoals")
    assert got == [("01/08/2022", 3), ("06/08/2022", 5)]
    assert reports.team_home_high_scoring_count(matches).collect()[0][0] == 2


def test_team_losses_by_goals(matches):
    assert rows_of(reports.team_losses(matches), "Date") == [("01/08/2022",), ("02/08/2022",)]


def test_matches_won_by_visitor_keeps_away_wins(matches):
    assert rows_of(reports.team_matches_won_by_visitor(matches), "Date") == [("02/08/2022",), ("03/08/2022",)]


def test_result_pivots(matches):
    dense = rows_of(reports.result_pivot(matches), "HomeTeam", "A", "D", "H")
    assert dense == [("Alder", 1, 2, 0), ("Burnley", 0, 1, 2), ("Reading", 1, 0, 0)]
    sparse = rows_of(reports.result_pivot_sparse(matches), "HomeTeam", "A", "D", "H")
    assert sparse == [("Alder", 1, 2, None), ("Burnley", None, 1, 2), ("Reading", 1, None, None)]


def test_goal_bands(matches):
    got = {r["Date"] + r["HomeTeam"]: r["Status"] for r in reports.goal_bands(matches).collect()}
    assert got["03/08/2022Alder"] == "well"
    assert got["01/08/2022Burnley"] == "very good"
    assert got["04/08/2022Burnley"] == "very good"
    assert got["02/08/2022Reading"] == "amazing"
    assert got["07/08/2022Reading"] == "amazing"
    nulls = reports.goal_bands(matches, null_label=None).where("GoalsTotal IS NULL").collect()
    assert [r["Status"] for r in nulls] == [None]


def test_result_pivot_dynamic_adds_a_column_per_value(matches):
    df = reports.result_pivot_dynamic(matches)
    assert set(df.columns) >= {"HomeTeam", "A", "D", "H"}


def test_strict_ingest_fails_on_junk(spark):
    raw = conform_season(spark.createDataFrame([("E1", "x")], "Div string, FTHG string"))
    with pytest.raises(Exception):
        season_ingest(raw, strict=True).collect()
    assert season_ingest(raw).collect()[0]["FTHG"] is None


def test_run_season_reports_writes_every_report(matches, tmp_path):
    manifest = reports.run_season_reports(matches, str(tmp_path / "reports"))
    got = {r["report"]: r["rows"] for r in manifest.collect()}
    assert set(got) == set(reports.SEASON_REPORTS)
    assert got["team_list"] == 3 and got["draw_matches"] == 3 and got["goal_bands"] == 8


def test_unbeaten_run_chains_across_days(spark):
    from touchline.plans import teams

    # Made-up fixtures for team X: day 1 W, L, W, W (a pasted-twice line);
    # day 2 D, W (no defeat); day 3 W, L.  The longest run is the last two
    # sides of day 1, both of day 2 and the first of day 3: 5.
    lines = [
        ("E1", "01/08/2022", "X", "A", "1", "0"),
        ("E1", "01/08/2022", "X", "B", "0", "1"),
        ("E1", "01/08/2022", "X", "C", "2", "0"),
        ("E1", "01/08/2022", "X", "C", "2", "0"),
        ("E1", "02/08/2022", "X", "A", "1", "1"),
        ("E1", "02/08/2022", "X", "B", "3", "0"),
        ("E1", "03/08/2022", "X", "A", "1", "0"),
        ("E1", "03/08/2022", "X", "B", "0", "2"),
    ]
    raw = conform_season(spark.createDataFrame(lines, "Div string, Date string, HomeTeam string, AwayTeam string, FTHG string, FTAG string"))
    got = {r["team"]: (r["matches"], r["longest_unbeaten"]) for r in teams.longest_unbeaten_run(season_ingest(raw)).collect()}
    assert got["X"] == (8, 5)
    assert got["B"] == (3, 1)
