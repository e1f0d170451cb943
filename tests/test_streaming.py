"""Feed streaming jobs on small hand-written feed files, including a
restart on the same checkpoint after more files land."""

import csv
import datetime
import os

import pytest

from touchline.plans import persist
from touchline.schema import SEASON_COLUMNS, TIMED_LAYOUT, UNTIMED_LAYOUT, text_schema
from touchline.streaming import dedup, disputes, pipelines, sinks, standings


def _row(layout, **values):
    return [values.get(c, "") for c in layout]


def _land(folder, name, layout, rows, arrived):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(",".join(layout) + "\n")
        for r in rows:
            fh.write(",".join(r) + "\n")
    stamp = arrived.replace(tzinfo=datetime.timezone.utc).timestamp()
    os.utime(path, (stamp, stamp))


# Made-up matches for the test.
def match(div, date, home, away, fthg, ftag, hthg, htag, hs="10"):
    return dict(Div=div, Date=date, HomeTeam=home, AwayTeam=away, FTHG=fthg, FTAG=ftag,
                HTHG=hthg, HTAG=htag, HS=hs, Time="15:00")


WAVE_1_TIMED = [
    match("E1", "01/08/2025", "Burnley", "Alder", "2", "1", "2", "1"),
    match("E1", "01/08/2025", "Birch", "Cedar", "0", "0", "0", "0"),
    match("E1", "01/08/2025", "Reading", "Elm", " 3 ", "1", "1", "1"),
]
WAVE_1_UNTIMED = [
    match("E1", "01/08/2025", "Burnley", "Alder", "2", "1", "2", "1"),
    match("E2", "02/08/2025", "Fir", "Oak", "", "", "", ""),
]
WAVE_2_TIMED = [
    match("E1", "09/08/2025", "Alder", "Burnley", "4", "0", "4", "0"),
    match("E1", "01/08/2025", "Birch", "Cedar", "0", "0", "0", "0"),
]


@pytest.fixture
def landing(tmp_path):
    root = tmp_path / "landing"
    _land(str(root / "timed"), "a.csv", TIMED_LAYOUT, [_row(TIMED_LAYOUT, **m) for m in WAVE_1_TIMED],
          datetime.datetime(2025, 8, 1, 18, 0))
    _land(str(root / "untimed"), "b.csv", UNTIMED_LAYOUT, [_row(UNTIMED_LAYOUT, **m) for m in WAVE_1_UNTIMED],
          datetime.datetime(2025, 8, 2, 18, 0))
    return root


def _second_wave(root):
    _land(str(root / "timed"), "c.csv", TIMED_LAYOUT, [_row(TIMED_LAYOUT, **m) for m in WAVE_2_TIMED],
          datetime.datetime(2025, 8, 20, 9, 30))


def test_goalless_second_half_survives_restart(spark, landing, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run = lambda: pipelines.start_goalless_second_half(
        spark, str(landing / "timed"), str(landing / "untimed"), out, ck, available_now=True
    ).awaitTermination(300)
    run()
    first = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert first == sorted([
        ("01/08/2025", "Burnley", "Alder", 2, 1, 2, 1, 3),
        ("01/08/2025", "Burnley", "Alder", 2, 1, 2, 1, 3),
        ("01/08/2025", "Birch", "Cedar", 0, 0, 0, 0, 0),
    ])
    run()
    assert spark.read.parquet(out).count() == 3
    _second_wave(landing)
    run()
    rows = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert len(rows) == 5
    assert ("09/08/2025", "Alder", "Burnley", 4, 0, 4, 0, 4) in rows


def test_running_counts_do_not_double_count(spark, landing, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run = lambda: pipelines.start_result_counts(
        spark, str(landing / "timed"), str(landing / "untimed"), out, ck, available_now=True
    ).awaitTermination(300)
    run()
    _second_wave(landing)
    run()
    run()
    got = sorted(tuple(r) for r in sinks.read_latest(spark, out, ["Div", "result"]).collect())
    # Scored rows: E1 H x3 (Burnley twice, Reading), D x2 (Birch twice), H (Alder).
    assert got == [("E1", "D", 2), ("E1", "H", 4)]


def test_first_arrival_dedup(spark, landing, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    run = lambda: pipelines.start_feed_dedup(
        spark, str(landing / "timed"), str(landing / "untimed"), out, ck, available_now=True
    ).awaitTermination(300)
    run()
    _second_wave(landing)
    run()
    rows = {(r["Div"], r["Date"], r["HomeTeam"], r["AwayTeam"]): r for r in dedup.read_first_arrivals(spark, out).collect()}
    assert len(rows) == dedup.read_first_arrivals(spark, out).count() == 5
    assert rows[("E1", "01/08/2025", "Burnley", "Alder")]["source_file"] == "timed/a.csv"
    assert rows[("E1", "01/08/2025", "Birch", "Cedar")]["source_file"] == "timed/a.csv"
    assert rows[("E1", "01/08/2025", "Reading", "Elm")]["FTHG"] == 3


def test_feed_ingest_keeps_provenance(spark, landing, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    pipelines.start_feed_ingest(
        spark, str(landing / "untimed"), UNTIMED_LAYOUT, out, ck, available_now=True
    ).awaitTermination(300)
    rows = sorted(spark.read.parquet(out).collect(), key=lambda r: r["HomeTeam"])
    assert [r["source_file"] for r in rows] == ["untimed/b.csv", "untimed/b.csv"]
    assert rows[0]["arrived_at"] == datetime.datetime(2025, 8, 2, 18, 0)
    assert rows[1]["FTHG"] is None and rows[1]["HS"] == 10


def test_late_rows_split(spark, landing, tmp_path):
    _second_wave(landing)
    late, table, ck = str(tmp_path / "late"), str(tmp_path / "matches"), str(tmp_path / "ck")
    season = spark.createDataFrame([], text_schema(SEASON_COLUMNS))
    pipelines.start_late_rows(
        spark, str(landing / "timed"), str(landing / "untimed"), late, table, ck, season, available_now=True
    ).awaitTermination(300)
    late_rows = sinks.read_batches(spark, late).collect()
    assert sorted((r["HomeTeam"], r["delay_hours"]) for r in late_rows) == [("Alder", 273), ("Birch", 465)]
    # Four matches were on time, one of them reported twice.
    merged = sorted((r["HomeTeam"], r["FTHG"]) for r in persist.read_match_table(spark, table).collect())
    assert merged == [("Birch", 0), ("Burnley", 2), ("Fir", None), ("Reading", 3)]


def test_live_table_takes_corrected_scores_back(spark, landing, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def table():
        pipelines.start_live_table(
            spark, str(landing / "timed"), str(landing / "untimed"), out, ck, available_now=True
        ).awaitTermination(300)
        rows = standings.read_live_table(spark, out).orderBy("position").collect()
        return [(r["team"], r["played"], r["points"], r["goal_diff"]) for r in rows]

    # Burnley's match came in both feeds and counts once; Fir against Oak has no score.
    first = [("Reading", 1, 3, 2), ("Burnley", 1, 3, 1), ("Birch", 1, 1, 0), ("Cedar", 1, 1, 0), ("Alder", 1, 0, -1), ("Elm", 1, 0, -2)]
    assert table() == first
    assert table() == first
    # Made-up corrections: Elm beat Reading, Birch against Cedar was annulled, and an older file comes late.
    fixed = [match("E1", "01/08/2025", "Reading", "Elm", "1", "4", "1", "1"), match("E1", "01/08/2025", "Birch", "Cedar", "", "", "", "")]
    _land(str(landing / "timed"), "fix.csv", TIMED_LAYOUT, [_row(TIMED_LAYOUT, **m) for m in fixed], datetime.datetime(2025, 8, 3, 9))
    old = [match("E1", "01/08/2025", "Burnley", "Alder", "0", "9", "0", "0")]
    _land(str(landing / "untimed"), "old.csv", UNTIMED_LAYOUT, [_row(UNTIMED_LAYOUT, **m) for m in old], datetime.datetime(2025, 8, 1, 9))
    assert table() == [("Elm", 1, 3, 3), ("Burnley", 1, 3, 1), ("Alder", 1, 0, -1), ("Reading", 1, 0, -3)]


def test_disputes_end_when_the_feeds_agree(spark, tmp_path):
    folders = {"timed": TIMED_LAYOUT, "untimed": UNTIMED_LAYOUT}

    def after(feed, file, day, *scores):
        # Made-up scores of matches between P and Q, R, ...
        rows = [_row(folders[feed], **match("E1", "01/08/2025", "P", away, *goals, "0", "0")) for away, goals in scores]
        _land(str(tmp_path / feed), file, folders[feed], rows, datetime.datetime(2025, 8, day, 9))
        os.makedirs(tmp_path / "untimed", exist_ok=True)
        for _ in range(2):
            pipelines.start_score_disputes(
                spark, *(str(tmp_path / f) for f in folders), str(tmp_path / "out"), str(tmp_path / "ck"), available_now=True
            ).awaitTermination(300)
        found = disputes.read_disputes(spark, str(tmp_path / "out")).orderBy("AwayTeam").collect()
        return [(r.AwayTeam, r.timed_FTHG, r.timed_FTAG, r.untimed_FTHG, r.untimed_FTAG, r.disputed_at.day) for r in found]

    assert after("timed", "a.csv", 3, ("Q", ("1", "0")), ("R", ("2", "2")), ("S", ("1", "1"))) == []
    assert after("untimed", "b.csv", 2, ("Q", ("1", "1")), ("R", ("2", "2")), ("S", ("x", "1"))) == [("Q", 1, 0, 1, 1, 3)]
    assert after("untimed", "c.csv", 1, ("Q", ("1", "0")), ("R", ("0", "0"))) == [("Q", 1, 0, 1, 1, 3)]
    assert after("untimed", "d.csv", 5, ("Q", ("1", "0")), ("R", ("2", "3"))) == [("R", 2, 2, 2, 3, 5)]


def test_rewritten_file_is_not_read_again(spark, landing, tmp_path):
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        pipelines.start_feeds_merged(
            spark, str(landing / "timed"), str(landing / "untimed"), out, ck, available_now=True
        ).awaitTermination(300)

    run()
    assert spark.read.parquet(out).count() == 5
    _land(str(landing / "timed"), "a.csv", TIMED_LAYOUT, [_row(TIMED_LAYOUT, **m) for m in WAVE_2_TIMED],
          datetime.datetime(2025, 8, 21, 9, 0))
    run()
    assert spark.read.parquet(out).count() == 5


def test_shifted_files_are_quarantined(spark, landing, tmp_path):
    # Made-up file written with a Referee column after HTR and bound to the
    # untimed layout: HS holds the referee's name.
    shifted = [dict(m, HS="A Ref", AS="10") for m in WAVE_2_TIMED]
    _land(str(landing / "untimed"), "d.csv", UNTIMED_LAYOUT, [_row(UNTIMED_LAYOUT, **m) for m in shifted],
          datetime.datetime(2025, 8, 21, 9, 0))
    passed, bad, ck = str(tmp_path / "passed"), str(tmp_path / "bad"), str(tmp_path / "ck")
    pipelines.start_feed_layout_check(
        spark, str(landing / "untimed"), UNTIMED_LAYOUT, passed, bad, ck, available_now=True
    ).awaitTermination(300)
    assert {r["source_file"] for r in sinks.read_batches(spark, bad).collect()} == {"untimed/d.csv"}
    ok = sinks.read_batches(spark, passed).collect()
    assert {r["source_file"] for r in ok} == {"untimed/b.csv"}
    assert len(ok) == 2


def test_first_arrivals_table_with_many_copies(spark):
    # Made-up feed rows: one match arriving 25,000 times, newest file first.
    base = datetime.datetime(2025, 8, 1)
    rows = [("E1", "01/08/2025", "A", "B", "1", " 0 ", f"f{i}", base + datetime.timedelta(minutes=25000 - i))
            for i in range(25000)]
    df = spark.createDataFrame(
        rows, "Div string, Date string, HomeTeam string, AwayTeam string, FTHG string, FTAG string, "
              "source_file string, arrived_at timestamp_ntz")
    out = dedup.first_arrivals_table(df).collect()
    assert len(out) == 1
    assert out[0]["source_file"] == "f24999" and out[0]["FTAG"] == 0


def test_stream_dedup_with_many_copies(spark, tmp_path):
    # Made-up feed: the same match in three files of 5,000 copies each.
    root = tmp_path / "landing"
    copies = [_row(UNTIMED_LAYOUT, **match("E1", "01/08/2025", "A", "B", "1", "0", "1", "0"))] * 5000
    for name, hour in (("x.csv", 12), ("y.csv", 9), ("z.csv", 15)):
        _land(str(root / "untimed"), name, UNTIMED_LAYOUT, copies, datetime.datetime(2025, 8, 1, hour, 0))
    _land(str(root / "timed"), "t.csv", TIMED_LAYOUT, [], datetime.datetime(2025, 8, 1, 8, 0))
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    pipelines.start_feed_dedup(
        spark, str(root / "timed"), str(root / "untimed"), out, ck, available_now=True
    ).awaitTermination(300)
    rows = dedup.read_first_arrivals(spark, out).collect()
    assert len(rows) == 1 and rows[0]["source_file"] == "untimed/y.csv"


def test_long_fields_arrive_whole(spark, tmp_path):
    # Made-up names, some longer than the parser's buffer.
    names = ["x" * n + ', "y" ' + "z" * n for n in (10, 32765, 32768, 200_000)]
    os.makedirs(tmp_path / "untimed")
    with open(tmp_path / "untimed" / "a.csv", "w", newline="", encoding="utf-8") as fh:
        out = csv.writer(fh, lineterminator="\n")
        out.writerow(UNTIMED_LAYOUT)
        out.writerows(["E0", "01/08/2025", name, "B", *["1"] * (len(UNTIMED_LAYOUT) - 4)] for name in names)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    pipelines.start_feed_ingest(spark, str(tmp_path / "untimed"), UNTIMED_LAYOUT, out, ck, available_now=True).awaitTermination(120)
    assert sorted(r[0] for r in spark.read.parquet(out).select("HomeTeam").collect()) == sorted(names)


def test_first_merge_settles_feed_rows_once(spark, landing, tmp_path, monkeypatch):
    settled, latest = [], persist.feeds.latest_match_rows
    monkeypatch.setattr(persist.feeds, "latest_match_rows", lambda rows: settled.append(rows) or latest(rows))
    season = spark.createDataFrame([], text_schema(SEASON_COLUMNS))
    feed = [spark.read.schema(text_schema(TIMED_LAYOUT)).csv(f"{landing}/timed", header=True).selectExpr(
        "*", "'timed/a.csv' as source_file", f"timestamp_ntz'2025-08-0{day} 12:00:00' as arrived_at") for day in (2, 1)]
    both = feed[0].unionByName(feed[1])
    table = f"{tmp_path}/table"
    assert persist.merge_into_match_table(spark, table, season, both) == 1
    assert len(settled) == 1
    rows = persist.read_match_table(spark, table)
    assert rows.count() == rows.select("Div", "match_date", "HomeTeam", "AwayTeam").distinct().count() > 0
    assert {r.updated_at.day for r in rows.collect()} == {2}
