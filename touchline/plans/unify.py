"""One spelling per team, and one trusted row per match from all sources.

Names and codes that differ only in case or outer spaces mean the same:
``folded`` is what they are compared by.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.parsing import match_date, num, result_by_goals
from touchline.functions.sqltext import date_sql, num_sql, result_sql
from touchline.operators.lineage import cut_lineage

KEY = ["Div", "match_date", "HomeTeam", "AwayTeam"]


def folded(c: Column | str) -> Column:
    """Without outer spaces, in upper case."""
    return F.upper(F.trim(c))


def team_name_unification(*tables: DataFrame) -> DataFrame:
    """``name``, ``canonical`` and ``uses`` for every spelling of a team in
    ``HomeTeam`` and ``AwayTeam`` of the tables.

    The spelling used most often stands for the team, the smallest of several.
    """
    names = None
    for table in tables:
        part = table.select(F.explode(F.array("HomeTeam", "AwayTeam")).alias("name"))
        names = part if names is None else names.unionByName(part)
    uses = names.where("name is not null").groupBy("name").agg(F.count("*").alias("uses"))
    by_team = Window.partitionBy(folded("name")).orderBy(F.desc("uses"), "name")
    return uses.select("name", F.first("name").over(by_team).alias("canonical"), "uses")


TEAM_NAME_UNIFICATION_SQL = (
    "WITH n AS (" + " UNION ALL ".join(
        f"SELECT {c} AS name FROM {t}" for t in ("season_results", "feed_timed", "feed_untimed") for c in ("HomeTeam", "AwayTeam")
    ) + "), u AS (SELECT name, count(*) AS uses FROM n WHERE name IS NOT NULL GROUP BY name) "
    "SELECT name, first_value(name) OVER (PARTITION BY upper(trim(name)) ORDER BY uses DESC, name) AS canonical, uses FROM u"
)


def with_canonical_names(table: DataFrame, names: DataFrame) -> DataFrame:
    """``table`` with every team under its canonical name, otherwise unchanged."""
    for c in ("HomeTeam", "AwayTeam"):
        usual = names.select(F.col("name").alias(c), F.col("canonical").alias("_usual"))
        table = table.join(usual, c, "left").select(*(F.col("_usual").alias(c) if x == c else F.col(x) for x in table.columns))
    return table


def write_unified_names(season: DataFrame, timed: DataFrame, untimed: DataFrame, path: str) -> DataFrame:
    """Write the three tables with canonical names to new folders below ``path``, and
    the mapping to ``names``; returns the mapping."""
    spark = season.sparkSession
    team_name_unification(season, timed, untimed).write.parquet(f"{path}/names")
    names = spark.read.parquet(f"{path}/names")
    for folder, table in (("season_results", season), ("feed_timed", timed), ("feed_untimed", untimed)):
        with_canonical_names(table, names).write.parquet(f"{path}/{folder}")
    return names


def match_reports(season: DataFrame, timed: DataFrame, untimed: DataFrame, divisions: DataFrame) -> DataFrame:
    """Every row of the three tables as text with its source, and ``problem``, the
    first reason why it can't be used: an unknown division, an unreadable date, a
    missing team, one team on both sides, or no score.  NULL means usable."""
    columns = ["Div", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR"]
    rows = season.select(*columns, F.lit("season").alias("source_file"), F.lit(None).cast("timestamp_ntz").alias("arrived_at"))
    for feed in (timed, untimed):
        rows = rows.unionByName(feed.select(*columns, "source_file", "arrived_at"))
    known = divisions.select(folded("div_code").alias("_code")).distinct().withColumn("_known", F.lit(True))
    rows = rows.withColumn("_code", folded("Div")).join(known, "_code", "left")
    home, away = folded("HomeTeam"), folded("AwayTeam")
    problem = (
        F.when(F.col("_known").isNull(), "division")
        .when(match_date("Date").isNull(), "date")
        .when(home.isNull() | away.isNull(), "team")
        .when(home == away, "same team")
        .when(~F.coalesce((num("FTHG") >= 0) & (num("FTAG") >= 0), F.lit(False)), "score")
    )
    return rows.select(*columns, "source_file", "arrived_at", problem.alias("problem"))


def trusted_matches(usable: DataFrame) -> DataFrame:
    """One row per match of usable reports: the score that arrived last, season
    rows counting as oldest, and how many rows reported it.

    The largest report is found by a plain aggregate that combines map-side, so
    a match with very many reports is no burden.
    """
    reports = usable.select(
        folded("Div").alias("Div"), match_date("Date").alias("match_date"), folded("HomeTeam").alias("HomeTeam"),
        folded("AwayTeam").alias("AwayTeam"), F.struct("arrived_at", num("FTHG").alias("FTHG"), num("FTAG").alias("FTAG")).alias("report"),
    )
    best = reports.groupBy(*KEY).agg(F.max("report").alias("best"), F.count("*").alias("reports"))
    return best.select(
        *KEY, "best.FTHG", "best.FTAG", result_by_goals("best.FTHG", "best.FTAG").alias("result"), "reports"
    )


def write_trusted_history(season: DataFrame, timed: DataFrame, untimed: DataFrame, divisions: DataFrame, path: str) -> DataFrame:
    """Write the trusted match table to ``<path>/matches`` and unusable rows, with
    their problem, to ``<path>/quarantine``, both new; returns the matches.

    The sources are read and judged once.
    """
    spark = season.sparkSession
    reports = cut_lineage(match_reports(season, timed, untimed, divisions), spark, "match-reports")
    reports.where("problem is not null").write.parquet(f"{path}/quarantine")
    trusted_matches(reports.where("problem is null")).write.parquet(f"{path}/matches")
    return spark.read.parquet(f"{path}/matches")


def _trusted_sql() -> str:
    columns = "Div, Date, HomeTeam, AwayTeam, FTHG, FTAG"
    return (
        f"WITH r AS (SELECT {columns}, NULL::TIMESTAMP AS arrived FROM season_results UNION ALL SELECT {columns}, arrived_at FROM feed_timed "
        f"UNION ALL SELECT {columns}, arrived_at FROM feed_untimed), "
        f"t AS (SELECT upper(trim(Div)) AS Div, {date_sql('Date')} AS match_date, upper(trim(HomeTeam)) AS HomeTeam, "
        f"upper(trim(AwayTeam)) AS AwayTeam, {num_sql('FTHG')} AS h, {num_sql('FTAG')} AS a, arrived FROM r), "
        "u AS (SELECT * FROM t WHERE Div IN (SELECT upper(trim(div_code)) FROM divisions) AND match_date IS NOT NULL "
        "AND HomeTeam <> AwayTeam AND h >= 0 AND a >= 0), "
        "n AS (SELECT *, row_number() OVER w AS place, count(*) OVER (PARTITION BY Div, match_date, HomeTeam, AwayTeam) AS reports FROM u "
        "WINDOW w AS (PARTITION BY Div, match_date, HomeTeam, AwayTeam ORDER BY arrived DESC NULLS LAST, h DESC, a DESC)) "
        f"SELECT Div, match_date, HomeTeam, AwayTeam, h AS FTHG, a AS FTAG, {result_sql('h', 'a')} AS result, reports FROM n WHERE place = 1"
    )


TRUSTED_MATCH_HISTORY_SQL = _trusted_sql()
