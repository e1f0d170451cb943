"""Score versions, postponed matches, match-day tables, the prediction backtest and
exported season files, on small made-up rows with results worked out by hand."""

import os
from datetime import date, datetime

import pytest

from touchline.plans import export, history, matchdays, teams
from touchline.schema import SEASON_COLUMNS

FEED = "Div string, Date string, HomeTeam string, AwayTeam string, FTHG string, FTAG string, source_file string, arrived_at timestamp_ntz"


def report(home, away, file, day, hour, date="01/09/2025"):
    return ("E0", date, "P", "Q", home, away, file, datetime(2025, 9, day, hour))


def test_score_versions(spark):
    timed = [report(None, None, "a", 1, 9), report("1", "0", "b", 1, 18), report("1", "0", "c", 2, 9), report("7", "7", "a", 2, 9)]
    untimed = [report("2", "0", "d", 2, 10), report("2", "0", "e", 4, 9), report("1", "0", "f", 5, 9), report("9", "9", "g", 6, 9, None)]
    for one, other in ((timed, untimed), (untimed[::-1], timed[::-1])):
        got = history.match_score_history(spark.createDataFrame(one, FEED), spark.createDataFrame(other, FEED)).orderBy("version").collect()
        stamps = [datetime(2025, 9, 1, 9), datetime(2025, 9, 1, 18), datetime(2025, 9, 2, 10), datetime(2025, 9, 5, 9), None]
        scores = [(None, None), (1, 0), (2, 0), (1, 0)]
        assert [(r.version, r.FTHG, r.FTAG, r.valid_from, r.valid_to) for r in got] == [
            (i + 1, *score, stamps[i], stamps[i + 1]) for i, score in enumerate(scores)
        ]


def test_postponed_matches(spark):
    rows = [("01/09/2024", "P", "Q", None, None), ("01/09/2024", "P", "Q", None, None), ("05/10/2024", "P", "Q", None, None),
            ("01/11/2024", "Q", "P", "1", "1"), ("01/12/2024", "P", "Q", "2", "1"), ("01/09/2024", "P", "R", None, None),
            ("01/09/2025", "P", "R", "0", "0"), ("02/09/2024", "R", "Q", "x", None)]
    season = spark.createDataFrame([("E0", *r) for r in rows], "Div string, Date string, HomeTeam string, AwayTeam string, FTHG string, FTAG string")
    got = history.postponed_match_followup(season).orderBy("AwayTeam", "match_date").collect()
    assert [(r.match_date, r.AwayTeam, r.played_on, r.days_waited) for r in got] == [
        (date(2024, 9, 1), "Q", date(2024, 12, 1), 91), (date(2024, 10, 5), "Q", date(2024, 12, 1), 57), (date(2024, 9, 1), "R", None, None),
    ]


MATCHES = "Div string, Date string, HomeTeam string, AwayTeam string, FTHG int, FTAG int, B365H string, B365D string, B365A string"


def test_idle_teams_stay_in_the_table(spark):
    rows = [("01/09/2024", "P", "Q", 1, 0), ("08/09/2024", "R", "Q", 3, 0), ("15/09/2024", "P", "R", 0, 0), ("22/09/2024", None, None, 1, 1)]
    matches = spark.createDataFrame([("E0", *r, None, None, None) for r in rows], MATCHES)
    table = matchdays.standings_by_matchday(matches)
    got = [(r.match_date.day, r.team, r.played, r.points) for r in table.orderBy("match_date", "position").collect()]
    last = [("R", 2, 4), ("P", 2, 4), ("Q", 2, 0)]
    assert got == [(1, "P", 1, 3), (1, "Q", 1, 0), (8, "R", 1, 3), (8, "P", 1, 3), (8, "Q", 2, 0), *((15, *r) for r in last), *((22, *r) for r in last)]
    final = {(r.team, r.points, r.position) for r in teams.league_table(matches).collect()}
    assert final == {(r.team, r.points, r.position) for r in table.where("match_date = '2024-09-22'").collect()}


def test_season_files_keep_text_as_it_is(spark, tmp_path):
    odd = ["", " outer ", 'say "so"', '"', '""', "a,b", "Köln", "\\", '\\"', "#", "tab\t", None, "a\nb", "''", "\\N", "null"]
    rows = [("E0", "01/09/2024", text, text) for text in odd] * 2 + [("E 1/é", "01/09/24", "P", None), (None, "01/09/2024", "P", "Q"), ("E0", None, "P", "Q"), ("", "01/03/2025", "P", "Q")]
    season = spark.createDataFrame([(*r, *[None] * 28) for r in rows], ", ".join(f"`{c}` string" for c in SEASON_COLUMNS))
    path = str(tmp_path / "files")
    export.write_season_files(season, path)
    got = export.read_season_files(spark, path)
    kept = [r for r in rows if r[0] is not None and r[1]]
    assert sorted(map(repr, ((*r[:4], r.season) for r in got.collect()))) == sorted(repr((*r, 2024)) for r in kept)
    files = [os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".csv")]
    assert len(files) == 3
    assert {open(f, encoding="utf-8").readline().rstrip("\n") for f in files} == {",".join(SEASON_COLUMNS)}
