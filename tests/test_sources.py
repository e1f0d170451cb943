"""Season CSV reading: header binding, quoting, spaces and missing columns."""

from touchline.schema import SEASON_COLUMNS
from touchline.sources.season import read_season_csv, season_ingest

# Made-up season lines for the test, with a quoted referee holding a comma
# and doubled quotes, a padded number, and a line with no scores.
CSV_TEXT = (
    "Div,Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR,HTHG,HTAG,HTR,Referee,HS,AS,Extra\n"
    'E1,02/08/2022,Reading,Burnley,0, 4 ,A,0,1,A,"B ""Bo"", Ref",5,15,x\n'
    "E1,07/08/2022,Reading,Alder,,,,,,,,,,\n"
)


def test_read_season_csv(spark, tmp_path):
    path = tmp_path / "season.csv"
    path.write_text(CSV_TEXT, encoding="utf-8")
    raw = read_season_csv(spark, str(path))
    assert raw.columns == SEASON_COLUMNS
    rows = sorted(raw.collect(), key=lambda r: r["Date"])
    assert rows[0]["Referee"] == 'B "Bo", Ref'
    assert rows[0]["FTAG"] == " 4 "
    assert rows[0]["B365H"] is None
    assert rows[1]["FTHG"] is None
    typed = sorted(season_ingest(raw).collect(), key=lambda r: r["Date"])
    assert typed[0]["FTAG"] == 4 and typed[0]["AS"] == 15


def test_files_bind_by_their_own_headers(spark, tmp_path):
    # Made-up lines: the second file has another order and no referee.
    (tmp_path / "a 1.csv").write_text("Div,HomeTeam,AwayTeam,Referee,HS\nE1,Reading,Burnley,A Ref,5\n", encoding="utf-8")
    (tmp_path / "b.csv").write_text("HomeTeam,Div,AwayTeam,HS\nAlder,E2,Birch,7\n", encoding="utf-8")
    (tmp_path / "c.csv").write_text("Div,HomeTeam,AwayTeam,Referee,HS\nE3,Cedar,Elm,B Ref,9\n", encoding="utf-8")
    for path in (tmp_path, tmp_path / "*.csv"):
        raw = read_season_csv(spark, str(path))
        assert raw.columns == SEASON_COLUMNS
        got = {tuple(r) for r in raw.select("Div", "HomeTeam", "AwayTeam", "Referee", "HS").collect()}
        assert got == {
            ("E1", "Reading", "Burnley", "A Ref", "5"), ("E2", "Alder", "Birch", None, "7"), ("E3", "Cedar", "Elm", "B Ref", "9")
        }
