"""Jobs that write tables: split pairs cover every row, and the versioned
match table merge is repeatable."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from tests.conftest import data_root
from touchline import jobs
from touchline.plans import feeds, persist


def folder():
    return os.path.join(data_root(), "odd")


def test_result_audit_tables_cover_every_row(spark, tmp_path):
    raw = jobs.season(spark, folder())
    persist.write_result_audit(raw, str(tmp_path / "clean"), str(tmp_path / "quarantine"))
    clean = spark.read.parquet(str(tmp_path / "clean"))
    bad = spark.read.parquet(str(tmp_path / "quarantine"))
    assert clean.count() + bad.count() == raw.count()
    assert bad.where(F.size("problems") == 0).count() == 0


def test_division_check_tables(spark, tmp_path):
    raw, div = jobs.season(spark, folder()), jobs.divisions(spark, folder())
    persist.write_division_check(raw, div, str(tmp_path / "ok"), str(tmp_path / "unknown"))
    unknown = spark.read.parquet(str(tmp_path / "unknown"))
    assert unknown.count() == jobs.unknown_division_rows(spark, folder()).count()
    assert spark.read.parquet(str(tmp_path / "ok")).count() + unknown.count() == raw.count()


def test_match_table_merge_is_repeatable(spark, tmp_path):
    season = jobs.season(spark, folder())
    cols = ["Div", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "HTHG", "HTAG", "FTR", "source_file", "arrived_at"]
    rows = feeds.both_feeds_table(jobs.feed_timed(spark, folder()), jobs.feed_untimed(spark, folder()), cols)
    table = str(tmp_path / "matches")
    assert persist.merge_into_match_table(spark, table, season, rows) == 1
    first = persist.read_match_table(spark, table)
    assert persist.merge_into_match_table(spark, table, season, rows) == 2
    second = persist.read_match_table(spark, table)
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    assert first.count() == jobs.match_upsert(spark, folder()).count()


FEED = "Div string, Date string, HomeTeam string, AwayTeam string, FTHG string, FTAG string, HTHG string, " \
    "HTAG string, FTR string, source_file string, arrived_at timestamp_ntz"


def score(date, goals, file, day):
    """A made-up feed row of one match."""
    return ("E1", date, "Reading", "Alder", goals, "0", "0", "0", "H", file, datetime(2025, 9, day))


def test_merges_ignore_row_order_and_unfinished_versions(spark, tmp_path):
    season = spark.createDataFrame(
        [("E1", "01/08/2024", "Reading", "Alder", "1", "1", "0", "0", "D"), ("E1", None, None, None, None, None, None, None, None)],
        ", ".join(FEED.split(", ")[:9]),
    )
    # Two files with other scores arrived at the same time.
    rows = [score("02/08/2025", "1", "a", 1), score("02/08/2025", "2", "b", 1), score("02/08/2025", "9", "c", 1)]
    tables = []
    for name, order in (("one", rows), ("two", rows[::-1])):
        path = str(tmp_path / name)
        persist.merge_into_match_table(spark, path, season, spark.createDataFrame(order, FEED).coalesce(1))
        tables.append(sorted(map(str, persist.read_match_table(spark, path).collect())))
    assert tables[0] == tables[1] and len(tables[0]) == 3

    path = str(tmp_path / "one")
    before = {r[0] for r in persist.read_match_table(spark, path).select("_metadata.file_path").collect()}
    # An interrupted merge leaves rows without a commit.
    persist.read_match_table(spark, path).write.parquet(f"{path}/rows/unfinished/season=2025")
    assert persist.read_match_table(spark, path).count() == 3
    assert persist.merge_into_match_table(spark, path, season, spark.createDataFrame([score("02/08/2025", "4", "d", 2)], FEED)) == 2
    table = persist.read_match_table(spark, path)
    assert {(r.match_date and r.match_date.year, r.FTHG) for r in table.collect()} == {(2024, 1), (2025, 4), (None, None)}
    after = {r[0] for r in table.select("_metadata.file_path").collect()}
    assert len(before & after) == 2 and len(after) == 3


def test_typed_season_table_round_trip(spark, tmp_path):
    raw = jobs.season(spark, folder())
    persist.write_typed_season(raw, str(tmp_path / "typed"), files=4)
    back = spark.read.parquet(str(tmp_path / "typed"))
    typed = jobs.typed_season(spark, folder())
    assert back.schema == typed.schema
    assert back.exceptAll(typed).count() == 0 and typed.exceptAll(back).count() == 0
