"""Cheap summaries: distinct-count and quantile sketches, frequent
scorelines and random samples.

Sketch aggregates merge partial states map-side, so per-division and
whole-file summaries shuffle one small state per task, however skewed
the divisions are.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.sides import team_sides


def approx_distinct_teams(matches: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated number of distinct team names, home or away.

    HyperLogLog++ with relative standard deviation ``rsd`` (default 2%, so a
    10% error is five standard deviations away).  No team gives exactly 0.
    """
    sides = team_sides(matches, home={"team": "HomeTeam"}, away={"team": "AwayTeam"})
    return sides.agg(F.approx_count_distinct("team", rsd).cast("bigint").alias("teams"))


def approx_goal_quantiles(matches: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per division: approximate median, 90th and 99th percentile of total goals.

    ``percentile_approx`` keeps a bounded quantile summary per group; its
    rank error is at most n / ``accuracy``.  A quantile beyond 32 bits is NULL.
    """
    total = F.col("FTHG").cast("bigint") + F.col("FTAG")
    rows = matches.where(F.col("Div").isNotNull()).select("Div", total.alias("t")).where(F.col("t").isNotNull())
    q = rows.groupBy("Div").agg(F.percentile_approx("t", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select(
        "Div",
        F.col("q")[0].try_cast("int").alias("p50"),
        F.col("q")[1].try_cast("int").alias("p90"),
        F.col("q")[2].try_cast("int").alias("p99"),
    )


def approx_top_scorelines(matches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent full-time scorelines with their counts.

    One pass: a hash aggregate per task holds one counter per distinct
    scoreline (combined map-side), and a top-k keeps only ``k`` rows per
    task, so memory is bounded by the number of distinct scorelines.  The
    counts are exact, which is within any approximation bound.
    """
    rows = matches.where(F.col("FTHG").isNotNull() & F.col("FTAG").isNotNull())
    counts = rows.groupBy(
        F.col("FTHG").alias("home_goals"), F.col("FTAG").alias("away_goals")
    ).agg(F.count(F.lit(1)).alias("matches"))
    return counts.orderBy(F.desc("matches"), "home_goals", "away_goals").limit(k)


def match_sample(raw: DataFrame, fraction: float = 0.01, seed: int = 20240801) -> DataFrame:
    """A Bernoulli sample keeping each row with probability ``fraction``.

    Every division (NULL included) is sampled at the same rate, so each
    stratum keeps about ``fraction`` of its rows.  A hash of ``seed`` and the
    row's place (file name and row number, so ``raw`` is read from Parquet)
    decides, so the same input gives the same sample however it is split.
    Values are returned as text.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 30))
    return raw.where(draw < int(fraction * (1 << 30))).select(
        "Div", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG"
    )
