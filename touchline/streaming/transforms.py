"""Row logic of the feed jobs.  Every function accepts a batch or a
streaming DataFrame of feed rows (text fields plus ``source_file`` and
``arrived_at``)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.parsing import match_date, num, result_by_goals
from touchline.operators.sides import team_sides
from touchline.schema import SHARED_SCORE_COLUMNS
from touchline.sources.feeds import type_feed


def score_stream(timed: DataFrame, untimed: DataFrame) -> DataFrame:
    """Both feeds reduced to the seven columns they share, aligned by name.

    Goals are typed with ``num``; a match in both feeds, or in a re-sent
    file, appears once per arrival.
    """
    def shared(feed):
        return type_feed(feed.select(*SHARED_SCORE_COLUMNS))

    return shared(timed).unionByName(shared(untimed))


def goalless_second_half(scores: DataFrame) -> DataFrame:
    """Rows whose full-time score equals the half-time score, with total goals.

    Plain equality: a NULL goal never matches, and 0-0 qualifies.
    """
    same = (F.col("FTHG") == F.col("HTHG")) & (F.col("FTAG") == F.col("HTAG"))
    return scores.where(same).withColumn("TotalGoals", F.try_add(F.col("FTHG"), F.col("FTAG")))


def high_scoring_alerts(feed_rows: DataFrame, above: int = 3) -> DataFrame:
    """An alert per arriving row with more than ``above`` goals in total."""
    total = F.try_add(num("FTHG"), num("FTAG"))
    return feed_rows.select(
        "Date", "HomeTeam", "AwayTeam", "source_file", "arrived_at", total.alias("TotalGoals")
    ).where(F.col("TotalGoals") > above)


def with_delay(feed_rows: DataFrame) -> DataFrame:
    """Adds ``delay_hours``: whole hours from the match day's midnight to arrival."""
    micros = F.expr("timestampdiff(MICROSECOND, CAST(_md AS TIMESTAMP_NTZ), arrived_at)")
    return (
        feed_rows.withColumn("_md", match_date("Date"))
        .withColumn("delay_hours", F.floor(micros / F.lit(3_600_000_000)).cast("bigint"))
        .drop("_md")
    )


def late_rows(feed_rows: DataFrame, late_after_hours: int = 48) -> DataFrame:
    """Rows whose file arrived more than ``late_after_hours`` after the match day."""
    return with_delay(feed_rows).where(F.col("delay_hours") > late_after_hours).select(
        "Div", "Date", "HomeTeam", "AwayTeam", "source_file", "arrived_at", "delay_hours"
    )


def on_time_rows(feed_rows: DataFrame, late_after_hours: int = 48) -> DataFrame:
    """The complement of ``late_rows``: rows passed on to the match table.

    Rows without a readable match date cannot be late and pass on.
    """
    delayed = with_delay(feed_rows)
    keep = F.col("delay_hours").isNull() | (F.col("delay_hours") <= late_after_hours)
    return delayed.where(keep).drop("delay_hours")


def result_counts(scored_rows: DataFrame) -> DataFrame:
    """Home wins, draws and away wins per division (a running aggregate on streams)."""
    rows = scored_rows.select(
        "Div", result_by_goals(num("FTHG"), num("FTAG")).alias("result")
    ).where(F.col("Div").isNotNull() & F.col("result").isNotNull())
    return rows.groupBy("Div", "result").agg(F.count(F.lit(1)).alias("matches"))


def team_goals(feed_rows: DataFrame) -> DataFrame:
    """Matches and goals per team over arrived rows (a running aggregate on streams)."""
    g_h, g_a = num("FTHG"), num("FTAG")
    scored = feed_rows.select("HomeTeam", "AwayTeam", g_h.alias("gh"), g_a.alias("ga")).where(
        F.col("gh").isNotNull() & F.col("ga").isNotNull()
    )
    sides = team_sides(
        scored, home={"team": "HomeTeam", "goals": "gh"}, away={"team": "AwayTeam", "goals": "ga"}
    ).where(F.col("team").isNotNull())
    return sides.groupBy("team").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("goals").cast("bigint").alias("goals")
    )


def file_stats(tagged_rows: DataFrame) -> DataFrame:
    """Manifest rows per (feed, source_file): arrival, rows, rows with a readable score."""
    scored = num("FTHG").isNotNull() & num("FTAG").isNotNull()
    return tagged_rows.groupBy("feed", "source_file").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(scored).alias("scored_rows"),
    )
