"""What became of a match: the versions of its score, and its new day when it
was postponed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.parsing import match_date, num, season_of
from touchline.functions.sqltext import date_sql, num_sql, season_sql
from touchline.sources.feeds import both_feeds_table

KEY = ["Div", "match_date", "HomeTeam", "AwayTeam"]


def _where_score_changes(reports: DataFrame, *group: str) -> DataFrame:
    """The first report of each group and every one that differs from the one before."""
    by_arrival = Window.partitionBy(*group).orderBy("arrived_at")
    score = F.struct("FTHG", "FTAG")
    before = F.lag(score).over(by_arrival)
    return reports.withColumn("_changed", before.isNull() | ~before.eqNullSafe(score)).where("_changed").drop("_changed")


def match_score_history(timed: DataFrame, untimed: DataFrame) -> DataFrame:
    """Every version of each match's score, with the time in which it was current.

    Of reports that arrived together one counts, the greatest by file name and
    score.  An unreadable or missing score is a version too.  ``valid_to`` is NULL
    for the newest version.

    Reports that repeat the score are first dropped within each day of arrival and
    then over all days, so a match that is reported without end is no burden.
    """
    rows = both_feeds_table(timed, untimed, ["Div", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "source_file", "arrived_at"])
    reports = rows.select(
        "Div", match_date("Date").alias("match_date"), "HomeTeam", "AwayTeam", "arrived_at",
        F.struct("source_file", num("FTHG").alias("FTHG"), num("FTAG").alias("FTAG")).alias("report"),
    ).dropna(subset=KEY)
    counted = reports.groupBy(*KEY, "arrived_at").agg(F.max("report").alias("report")).select(
        *KEY, "arrived_at", F.to_date("arrived_at").alias("day"), "report.FTHG", "report.FTAG"
    )
    versions = _where_score_changes(_where_score_changes(counted, *KEY, "day"), *KEY)
    by_arrival = Window.partitionBy(*KEY).orderBy("arrived_at")
    return versions.select(
        *KEY, F.row_number().over(by_arrival).cast("bigint").alias("version"), "FTHG", "FTAG",
        F.col("arrived_at").alias("valid_from"), F.lead("arrived_at").over(by_arrival).alias("valid_to"),
    )


_REPORTS_SQL = " UNION ALL ".join(
    f"SELECT Div, {date_sql('Date')} AS match_date, HomeTeam, AwayTeam, {num_sql('FTHG')} AS h, {num_sql('FTAG')} AS a, "
    f"source_file, arrived_at FROM {feed}" for feed in ("feed_timed", "feed_untimed")
)

MATCH_SCORE_HISTORY_SQL = (
    f"WITH r AS ({_REPORTS_SQL}), c AS (SELECT * FROM r WHERE Div IS NOT NULL AND match_date IS NOT NULL "
    "AND HomeTeam IS NOT NULL AND AwayTeam IS NOT NULL QUALIFY row_number() OVER (PARTITION BY Div, match_date, HomeTeam, AwayTeam, "
    "arrived_at ORDER BY source_file DESC, h DESC NULLS LAST, a DESC NULLS LAST) = 1), "
    "v AS (SELECT * FROM c WINDOW m AS (PARTITION BY Div, match_date, HomeTeam, AwayTeam ORDER BY arrived_at) "
    "QUALIFY row_number() OVER m = 1 OR h IS DISTINCT FROM lag(h) OVER m OR a IS DISTINCT FROM lag(a) OVER m) "
    "SELECT Div, match_date, HomeTeam, AwayTeam, row_number() OVER m AS version, h AS FTHG, a AS FTAG, arrived_at AS valid_from, "
    "lead(arrived_at) OVER m AS valid_to FROM v WINDOW m AS (PARTITION BY Div, match_date, HomeTeam, AwayTeam ORDER BY arrived_at)"
)


def postponed_match_followup(season: DataFrame) -> DataFrame:
    """Every postponed fixture with the day on which it was finally played.

    ``season`` is the raw season file: a fixture is postponed if none of its lines
    has anything in the goal fields.  It is played on the first later day of the
    season on which the same home team met the same visitors; ``played_on`` and
    ``days_waited`` are NULL while that is open.
    """
    home, away = num("FTHG"), num("FTAG")
    fixtures = season.select(
        "Div", match_date("Date").alias("match_date"), "HomeTeam", "AwayTeam",
        (home.isNotNull() & away.isNotNull()).alias("played"), (F.col("FTHG").isNull() & F.col("FTAG").isNull()).alias("empty"),
    ).dropna(subset=KEY).groupBy(*KEY).agg(F.bool_or("played").alias("played"), F.bool_and("empty").alias("postponed"))
    later = Window.partitionBy("Div", "season", "HomeTeam", "AwayTeam").orderBy("match_date").rowsBetween(1, Window.unboundedFollowing)
    followed = fixtures.withColumn("season", season_of("match_date")).withColumn(
        "played_on", F.min(F.when(F.col("played"), F.col("match_date"))).over(later)
    )
    return followed.where("postponed").select(
        "Div", "season", "match_date", "HomeTeam", "AwayTeam", "played_on", F.datediff("played_on", "match_date").alias("days_waited")
    )


POSTPONED_MATCH_FOLLOWUP_SQL = (
    f"WITH r AS (SELECT Div, {date_sql('Date')} AS match_date, HomeTeam, AwayTeam, FTHG, FTAG, {num_sql('FTHG')} AS h, {num_sql('FTAG')} AS a "
    "FROM season_results), f AS (SELECT Div, match_date, HomeTeam, AwayTeam, bool_or(h IS NOT NULL AND a IS NOT NULL) AS played, "
    f"bool_and(FTHG IS NULL AND FTAG IS NULL) AS postponed, {season_sql('match_date')} AS season FROM r WHERE Div IS NOT NULL "
    "AND match_date IS NOT NULL AND HomeTeam IS NOT NULL AND AwayTeam IS NOT NULL GROUP BY ALL), "
    "p AS (SELECT f.Div, f.season, f.match_date, f.HomeTeam, f.AwayTeam, min(g.match_date) AS played_on FROM f LEFT JOIN f g "
    "ON g.played AND g.Div = f.Div AND g.season = f.season AND g.HomeTeam = f.HomeTeam AND g.AwayTeam = f.AwayTeam "
    "AND g.match_date > f.match_date WHERE f.postponed GROUP BY ALL) "
    "SELECT *, CAST(played_on - match_date AS INTEGER) AS days_waited FROM p"
)
