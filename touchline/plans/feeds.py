"""Batch jobs over landed feed rows: layout checks, reconciliation with the
season file, and merging feed rows into the match table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.parsing import match_date, num
from touchline.functions.sqltext import date_sql, num_sql
from touchline.operators.lineage import cut_lineage
from touchline.schema import PROVENANCE_COLUMNS, TIMED_LAYOUT, UNTIMED_LAYOUT
from touchline.sources.feeds import both_feeds_table

KEY = ["Div", "match_date", "HomeTeam", "AwayTeam"]


def _file_stats(rows: DataFrame):
    bad = F.col("HS").isNotNull() & num("HS").isNull()
    return {
        "rows": F.count(F.lit(1)),
        "hs_rows": F.count("HS"),
        "bad_rows": F.count_if(bad),
    }


def shifted_layout_quarantine(timed: DataFrame, untimed: DataFrame) -> DataFrame:
    """Feed files whose fields were bound to a layout without Referee.

    In such files ``HS`` holds a referee's name, so most present ``HS``
    values are not numbers.  A file is flagged when more than half of its
    present ``HS`` values are unreadable.
    """
    rows = both_feeds_table(timed, untimed, ["source_file", "HS"])
    stats = rows.groupBy("feed", "source_file").agg(
        *[v.alias(k) for k, v in _file_stats(rows).items()]
    )
    return stats.where(F.col("bad_rows") > F.col("hs_rows") / 2)


def split_shifted_files(feed: DataFrame):
    """(passed, quarantined) rows of one feed, by the per-file layout check.

    Files are judged from per-file counts (combined map-side, so one huge
    file costs no more shuffle than a small one); the verdicts, one row per
    file, are joined back to the rows.  The verdict table is known only at
    run time, so the join strategy is left to adaptive execution, which
    broadcasts it from its measured size when small and otherwise splits a
    skewed file's rows across tasks.
    """
    flagged = _with_file_verdict(feed)
    return (
        flagged.where("not _shifted").select(*feed.columns),
        flagged.where("_shifted").select(*feed.columns),
    )


def _with_file_verdict(feed: DataFrame) -> DataFrame:
    stats = feed.groupBy("source_file").agg(*[v.alias(k) for k, v in _file_stats(feed).items()])
    verdict = stats.select("source_file", (F.col("bad_rows") > F.col("hs_rows") / 2).alias("_verdict"))
    return feed.join(verdict, "source_file", "left").withColumn("_shifted", F.coalesce("_verdict", F.lit(False))).drop("_verdict")


# Fields behind the place where a shifted file has its Referee column.
SHIFTED_FIELDS = TIMED_LAYOUT[TIMED_LAYOUT.index("HS"):]
REPAIRED_COLUMNS = [*TIMED_LAYOUT[:TIMED_LAYOUT.index("HS")], "Referee", *SHIFTED_FIELDS, *PROVENANCE_COLUMNS]


def repair_layout(feed: DataFrame) -> DataFrame:
    """The rows of one feed with every field in its own column.

    In files written with a Referee column, fields from ``HS`` on hold the value of
    the column before them.  They move back by one; the last field was cut off
    and is NULL.  Other rows keep their values and have no referee.
    """
    came_from = dict(zip(["Referee", *SHIFTED_FIELDS], [*SHIFTED_FIELDS, None]))
    flagged = _with_file_verdict(feed)

    def field(c: str) -> Column:
        own = F.col(c) if c in feed.columns else F.lit(None).cast("string")
        if c not in came_from:
            return own.alias(c)
        moved = F.col(came_from[c]) if came_from[c] else F.lit(None).cast("string")
        return F.when(F.col("_shifted"), moved).otherwise(own).alias(c)

    return flagged.select(*map(field, REPAIRED_COLUMNS))


def feed_layout_repair(timed: DataFrame, untimed: DataFrame) -> DataFrame:
    """Both feeds in one table with correct columns; ``Time`` is NULL for the untimed one."""
    return repair_layout(timed).unionByName(repair_layout(untimed))


def _repair_sql() -> str:
    def part(table: str, layout: list) -> str:
        def field(c: str) -> str:
            if c == "Referee":
                return 'CASE WHEN bad THEN HS END AS Referee'
            own = f'"{c}"' if c in layout or c in PROVENANCE_COLUMNS else "NULL::VARCHAR"
            if c not in SHIFTED_FIELDS:
                return f'{own} AS "{c}"'
            at = SHIFTED_FIELDS.index(c) + 1
            moved = f'"{SHIFTED_FIELDS[at]}"' if at < len(SHIFTED_FIELDS) else "NULL"
            return f'CASE WHEN bad THEN {moved} ELSE {own} END AS "{c}"'

        verdict = f"count(*) FILTER (WHERE HS IS NOT NULL AND {num_sql('HS')} IS NULL) OVER f > count(HS) OVER f / 2 AS bad"
        return f"SELECT {', '.join(map(field, REPAIRED_COLUMNS))} FROM (SELECT *, {verdict} FROM {table} WINDOW f AS (PARTITION BY source_file)) t"

    return f"{part('feed_timed', TIMED_LAYOUT)} UNION ALL {part('feed_untimed', UNTIMED_LAYOUT)}"


FEED_LAYOUT_REPAIR_SQL = _repair_sql()


SHIFTED_LAYOUT_QUARANTINE_SQL = (
    "WITH r AS (SELECT 'timed' AS feed, source_file, HS FROM feed_timed "
    "UNION ALL SELECT 'untimed', source_file, HS FROM feed_untimed), "
    f"s AS (SELECT feed, source_file, count(*) AS rows, count(HS) AS hs_rows, "
    f"count(*) FILTER (WHERE HS IS NOT NULL AND {num_sql('HS')} IS NULL) AS bad_rows FROM r GROUP BY feed, source_file) "
    "SELECT * FROM s WHERE bad_rows > hs_rows / 2"
)


def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumn("match_date", match_date("Date")).where(
        F.col("Div").isNotNull() & F.col("match_date").isNotNull()
        & F.col("HomeTeam").isNotNull() & F.col("AwayTeam").isNotNull()
    )


def feed_season_reconcile(timed: DataFrame, untimed: DataFrame, season: DataFrame) -> DataFrame:
    """Match keys the live feeds reported that the season file lacks.

    Both sides are first reduced to one row per key (map-side combine), so
    the anti join shuffles keys, not rows.
    """
    cols = ["Div", "Date", "HomeTeam", "AwayTeam"]
    feed_keys = _keyed(both_feeds_table(timed, untimed, cols)).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("feed_rows")
    )
    season_keys = _keyed(season.select(*cols)).select(*KEY).distinct()
    return feed_keys.join(season_keys, KEY, "left_anti")


def _reconcile_sql() -> str:
    d = date_sql("Date")
    return (
        f"WITH f AS (SELECT Div, {d} AS match_date, HomeTeam, AwayTeam FROM feed_timed "
        f"UNION ALL SELECT Div, {d}, HomeTeam, AwayTeam FROM feed_untimed), "
        f"s AS (SELECT DISTINCT Div, {d} AS match_date, HomeTeam, AwayTeam FROM season_results) "
        "SELECT Div, match_date, HomeTeam, AwayTeam, count(*) AS feed_rows FROM f "
        "WHERE Div IS NOT NULL AND match_date IS NOT NULL AND HomeTeam IS NOT NULL AND AwayTeam IS NOT NULL "
        "AND NOT EXISTS (SELECT 1 FROM s WHERE s.Div = f.Div AND s.match_date = f.match_date "
        "AND s.HomeTeam = f.HomeTeam AND s.AwayTeam = f.AwayTeam) GROUP BY Div, match_date, HomeTeam, AwayTeam"
    )


FEED_SEASON_RECONCILE_SQL = _reconcile_sql()

MATCH_TABLE_COLUMNS = [
    "Div", "match_date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "HTHG", "HTAG", "FTR",
    "origin", "updated_at",
]
MATCH_TABLE_SCHEMA = (
    "Div string, match_date date, HomeTeam string, AwayTeam string, FTHG int, FTAG int, HTHG int, HTAG int, "
    "FTR string, origin string, updated_at timestamp_ntz"
)
# A match's rows are ordered by arrival, then by file name and values.
_LATEST = ["updated_at", "origin", "FTHG", "FTAG", "HTHG", "HTAG", "FTR"]


def season_match_table(season: DataFrame) -> DataFrame:
    """The season file in match-table form: origin 'season', no update time."""
    return season.select(
        "Div", match_date("Date").alias("match_date"), "HomeTeam", "AwayTeam",
        *[num(c).alias(c) for c in ("FTHG", "FTAG", "HTHG", "HTAG")], "FTR",
        F.lit("season").alias("origin"), F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    )


def feed_match_rows(feed_rows: DataFrame) -> DataFrame:
    """Feed rows in match-table form: origin is the file, update time its arrival."""
    return feed_rows.select(
        "Div", match_date("Date").alias("match_date"), "HomeTeam", "AwayTeam",
        *[num(c).alias(c) for c in ("FTHG", "FTAG", "HTHG", "HTAG")], "FTR",
        F.col("source_file").alias("origin"), F.col("arrived_at").alias("updated_at"),
    )


def latest_match_rows(rows: DataFrame) -> DataFrame:
    """One row per complete key: its latest update.  Equal update times are
    settled by file name and values, so the order of rows does not matter."""
    complete = F.col("updated_at").isNotNull()
    for c in KEY:
        complete = complete & F.col(c).isNotNull()
    latest = rows.where(complete).groupBy(*KEY).agg(F.max(F.struct(*_LATEST)).alias("v"))
    return latest.select(*KEY, "v.*").select(*MATCH_TABLE_COLUMNS)


def merge_match_rows(table: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge match-table rows by key: the latest update of each key wins.

    ``updates`` are rows in match-table form; those without a complete key or an
    ``updated_at`` are left out.  Rows of ``table`` whose key is incomplete or never
    updated pass unchanged, repeats included.  Earlier merged rows compete
    with the new ones on ``updated_at``, so a later arrival replaces an
    earlier one and never the reverse, and merging the same updates again
    changes nothing.

    The latest rows are written to the checkpoint folder once, since the
    result needs them twice: to replace rows and as rows.
    """
    rows = table.select(*MATCH_TABLE_COLUMNS)
    latest = cut_lineage(latest_match_rows(rows.unionByName(updates)), table.sparkSession, "latest-match-rows")
    return rows.join(latest.select(*KEY), KEY, "left_anti").select(*MATCH_TABLE_COLUMNS).unionByName(latest)


def feed_score_rows(timed: DataFrame, untimed: DataFrame) -> DataFrame:
    """The fields of both feeds that the match table keeps."""
    cols = ["Div", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "HTHG", "HTAG", "FTR",
            "source_file", "arrived_at"]
    return both_feeds_table(timed, untimed, cols)


def match_upsert(season: DataFrame, timed: DataFrame, untimed: DataFrame) -> DataFrame:
    """The season file with every fed match replaced by its latest feed arrival."""
    return merge_match_rows(season_match_table(season), feed_match_rows(feed_score_rows(timed, untimed)))
