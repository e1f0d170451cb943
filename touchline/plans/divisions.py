"""Division, season and match-level summaries of the season file.

Rows count only when the fields a summary needs are readable; results are
judged by goals.  Divisions are exact text, so ``'E1'`` and ``' E1'`` are
different groups.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.parsing import match_date, num, result_by_goals, season_of
from touchline.functions.sqltext import TYPED_SEASON_SQL, date_sql, num_sql, result_sql, season_sql
from touchline.operators.lookup import sized_broadcast

_TYPED = f"WITH typed AS ({TYPED_SEASON_SQL}) "
_SCORED = "FTHG IS NOT NULL AND FTAG IS NOT NULL"


def _scored(matches: DataFrame) -> DataFrame:
    return matches.where(F.col("FTHG").isNotNull() & F.col("FTAG").isNotNull())


def _dated(matches: DataFrame) -> DataFrame:
    md = match_date("Date")
    return matches.withColumns({"match_date": md, "season": season_of(md)}).where(
        F.col("match_date").isNotNull()
    )


def goals_by_division_season(matches: DataFrame) -> DataFrame:
    """Matches, home goals, away goals and goals per match per division and season."""
    rows = _dated(_scored(matches)).where(F.col("Div").isNotNull())
    return rows.groupBy("Div", "season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("FTHG").cast("bigint").alias("home_goals"),
        F.sum("FTAG").cast("bigint").alias("away_goals"),
    ).withColumn("goals_per_match", (F.col("home_goals") + F.col("away_goals")) / F.col("matches"))


GOALS_BY_DIVISION_SEASON_SQL = (
    f"{_TYPED}, d AS (SELECT *, {season_sql(date_sql('Date'))} AS season FROM typed WHERE {_SCORED} AND Div IS NOT NULL) "
    "SELECT Div, season, count(*) AS matches, CAST(sum(FTHG) AS BIGINT) AS home_goals, "
    "CAST(sum(FTAG) AS BIGINT) AS away_goals, (sum(FTHG) + sum(FTAG)) / count(*) AS goals_per_match "
    "FROM d WHERE season IS NOT NULL GROUP BY Div, season"
)


def home_advantage_by_season(matches: DataFrame) -> DataFrame:
    """Per season: home and away goals per match and the share of home wins."""
    rows = _dated(_scored(matches))
    return rows.groupBy("season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("FTHG").alias("home_goals_per_match"),
        F.avg("FTAG").alias("away_goals_per_match"),
        (F.count_if(F.col("FTHG") > F.col("FTAG")) / F.count(F.lit(1))).alias("home_win_share"),
    )


HOME_ADVANTAGE_BY_SEASON_SQL = (
    f"{_TYPED}, d AS (SELECT *, {season_sql(date_sql('Date'))} AS season FROM typed WHERE {_SCORED}) "
    "SELECT season, count(*) AS matches, avg(FTHG) AS home_goals_per_match, avg(FTAG) AS away_goals_per_match, "
    "(count(*) FILTER (WHERE FTHG > FTAG)) / count(*) AS home_win_share FROM d WHERE season IS NOT NULL GROUP BY season"
)


def both_teams_scored_by_division(matches: DataFrame) -> DataFrame:
    """Per division: matches, matches where both sides scored, and the share."""
    rows = _scored(matches).where(F.col("Div").isNotNull())
    return rows.groupBy("Div").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if((F.col("FTHG") > 0) & (F.col("FTAG") > 0)).alias("both_scored"),
    ).withColumn("both_scored_share", F.col("both_scored") / F.col("matches"))


BOTH_TEAMS_SCORED_BY_DIVISION_SQL = (
    f"{_TYPED} SELECT Div, count(*) AS matches, count(*) FILTER (WHERE FTHG > 0 AND FTAG > 0) AS both_scored, "
    "(count(*) FILTER (WHERE FTHG > 0 AND FTAG > 0)) / count(*) AS both_scored_share "
    f"FROM typed WHERE {_SCORED} AND Div IS NOT NULL GROUP BY Div"
)


def result_shares_by_division(matches: DataFrame) -> DataFrame:
    """Per division: shares of home wins, draws and away wins, by goals."""
    rows = _scored(matches).where(F.col("Div").isNotNull())
    n = F.count(F.lit(1))
    return rows.groupBy("Div").agg(
        n.alias("matches"),
        (F.count_if(F.col("FTHG") > F.col("FTAG")) / n).alias("home_win_share"),
        (F.count_if(F.col("FTHG") == F.col("FTAG")) / n).alias("draw_share"),
        (F.count_if(F.col("FTHG") < F.col("FTAG")) / n).alias("away_win_share"),
    )


RESULT_SHARES_BY_DIVISION_SQL = (
    f"{_TYPED} SELECT Div, count(*) AS matches, (count(*) FILTER (WHERE FTHG > FTAG)) / count(*) AS home_win_share, "
    "(count(*) FILTER (WHERE FTHG = FTAG)) / count(*) AS draw_share, "
    "(count(*) FILTER (WHERE FTHG < FTAG)) / count(*) AS away_win_share "
    f"FROM typed WHERE {_SCORED} AND Div IS NOT NULL GROUP BY Div"
)


def halftime_fulltime_matrix(matches: DataFrame) -> DataFrame:
    """How often each half-time state became each full-time result, by goals."""
    rows = _scored(matches).where(F.col("HTHG").isNotNull() & F.col("HTAG").isNotNull())
    return rows.groupBy(
        result_by_goals("HTHG", "HTAG").alias("ht_result"),
        result_by_goals("FTHG", "FTAG").alias("ft_result"),
    ).agg(F.count(F.lit(1)).alias("matches"))


HALFTIME_FULLTIME_MATRIX_SQL = (
    f"{_TYPED} SELECT {result_sql('HTHG', 'HTAG')} AS ht_result, {result_sql('FTHG', 'FTAG')} AS ft_result, "
    f"count(*) AS matches FROM typed WHERE {_SCORED} AND HTHG IS NOT NULL AND HTAG IS NOT NULL GROUP BY 1, 2"
)


def comebacks(matches: DataFrame) -> DataFrame:
    """Matches won by the side that trailed at half-time."""
    ht_h, ht_a, ft_h, ft_a = (F.col(c) for c in ("HTHG", "HTAG", "FTHG", "FTAG"))
    winner = F.when((ht_h < ht_a) & (ft_h > ft_a), "H").when((ht_h > ht_a) & (ft_h < ft_a), "A")
    return matches.select(
        "Div", "Date", "HomeTeam", "AwayTeam", "HTHG", "HTAG", "FTHG", "FTAG", winner.alias("winner")
    ).where(F.col("winner").isNotNull())


COMEBACKS_SQL = (
    f"{_TYPED} SELECT * FROM (SELECT Div, Date, HomeTeam, AwayTeam, HTHG, HTAG, FTHG, FTAG, "
    "CASE WHEN HTHG < HTAG AND FTHG > FTAG THEN 'H' WHEN HTHG > HTAG AND FTHG < FTAG THEN 'A' END AS winner "
    "FROM typed) t WHERE winner IS NOT NULL"
)


def scoreline_frequency(matches: DataFrame) -> DataFrame:
    """Each full-time scoreline with its count and share of readable scores.

    The total is a window over the aggregated scorelines (a handful of
    rows), not a second pass over the matches.
    """
    counts = _scored(matches).groupBy(
        F.col("FTHG").alias("home_goals"), F.col("FTAG").alias("away_goals")
    ).agg(F.count(F.lit(1)).alias("matches"))
    return counts.withColumn("share", F.col("matches") / F.sum("matches").over(Window.partitionBy()))


SCORELINE_FREQUENCY_SQL = (
    f"{_TYPED} SELECT FTHG AS home_goals, FTAG AS away_goals, count(*) AS matches, "
    f"count(*) / sum(count(*)) OVER () AS share FROM typed WHERE {_SCORED} GROUP BY 1, 2"
)


def biggest_wins(matches: DataFrame, k: int = 10) -> DataFrame:
    """Matches with the largest winning margins, keeping every tie of the k-th.

    The threshold is found on the margin histogram (one row per distinct
    margin) and applied to the matches as a scalar subquery, so the
    matches are never sorted.  A margin beyond 32 bits counts but shows as NULL.
    """
    rows = _scored(matches).select(
        "Div", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG",
        F.abs(F.col("FTHG").cast("bigint") - F.col("FTAG")).alias("margin"),
    )
    hist = rows.groupBy("margin").agg(F.count(F.lit(1)).alias("n"))
    above = F.sum("n").over(Window.orderBy(F.desc("margin")).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    qualifying = hist.withColumn("at_or_above", above)
    threshold = qualifying.agg(
        F.coalesce(F.max(F.when(F.col("at_or_above") >= k, F.col("margin"))), F.min("margin")).alias("m")
    )
    return rows.where(F.col("margin") >= threshold.scalar()).withColumn("margin", F.col("margin").try_cast("int"))


BIGGEST_WINS_SQL = (
    f"{_TYPED}, r AS (SELECT Div, Date, HomeTeam, AwayTeam, FTHG, FTAG, abs(FTHG::BIGINT - FTAG) AS margin "
    f"FROM typed WHERE {_SCORED}), t AS (SELECT margin FROM r ORDER BY margin DESC LIMIT 1 OFFSET 9), "
    "m AS (SELECT coalesce((SELECT margin FROM t), (SELECT min(margin) FROM r)) AS m) "
    "SELECT r.* REPLACE (TRY_CAST(margin AS INTEGER) AS margin) FROM r, m WHERE r.margin >= m.m"
)


def goals_by_country(matches: DataFrame, divisions: DataFrame) -> DataFrame:
    """Goals per country and tier, through the division lookup.

    Matches are first reduced to one row per division code (map-side
    combine), and only that small table meets the lookup.
    """
    per_div = _scored(matches).groupBy("Div").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.col("FTHG") + F.col("FTAG").cast("bigint")).alias("goals"),
    )
    lookup = sized_broadcast(divisions.select(F.col("div_code").alias("Div"), "country", "tier"))
    joined = per_div.join(lookup, "Div", "inner")
    return joined.groupBy("country", "tier").agg(
        F.sum("matches").cast("bigint").alias("matches"),
        F.sum("goals").cast("bigint").alias("goals"),
    ).withColumn("goals_per_match", F.col("goals") / F.col("matches"))


GOALS_BY_COUNTRY_SQL = (
    f"{_TYPED} SELECT d.country, d.tier, count(*) AS matches, CAST(sum(FTHG + FTAG) AS BIGINT) AS goals, "
    "sum(FTHG + FTAG) / count(*) AS goals_per_match FROM typed t JOIN divisions d ON t.Div = d.div_code "
    f"WHERE {_SCORED} GROUP BY d.country, d.tier"
)


def unknown_division_rows(matches: DataFrame, divisions: DataFrame) -> DataFrame:
    """Rows whose non-NULL division code is not in the division table."""
    known = sized_broadcast(divisions.select(F.col("div_code").alias("Div")))
    return (
        matches.where(F.col("Div").isNotNull())
        .join(known, "Div", "left_anti")
        .select("Div", "Date", "HomeTeam", "AwayTeam")
    )


def split_by_division(matches: DataFrame, divisions: DataFrame):
    """(known, unknown): rows with a listed division code, and the quarantine.

    Rows with a NULL code pass on with the known rows.
    """
    known = sized_broadcast(divisions.select(F.col("div_code").alias("Div")).distinct())
    flagged = matches.join(known.withColumn("_known", F.lit(True)), "Div", "left")
    bad = F.col("Div").isNotNull() & F.col("_known").isNull()
    cols = matches.columns
    return flagged.where(~bad).select(*cols), flagged.where(bad).select(*cols)


UNKNOWN_DIVISION_ROWS_SQL = (
    "SELECT Div, Date, HomeTeam, AwayTeam FROM season_results s WHERE Div IS NOT NULL "
    "AND NOT EXISTS (SELECT 1 FROM divisions d WHERE d.div_code = s.Div)"
)


def referee_discipline(matches: DataFrame) -> DataFrame:
    """Per referee: matches, cards shown, fouls called and cards per match."""

    def total(a, b):
        return F.coalesce(F.sum(num(a)), F.lit(0)) + F.coalesce(F.sum(num(b)), F.lit(0))

    out = matches.where(F.col("Referee").isNotNull()).groupBy("Referee").agg(
        F.count(F.lit(1)).alias("matches"),
        total("HY", "AY").cast("bigint").alias("yellow_cards"),
        total("HR", "AR").cast("bigint").alias("red_cards"),
        total("HF", "AF").cast("bigint").alias("fouls"),
    )
    return out.withColumn("cards_per_match", (F.col("yellow_cards") + F.col("red_cards")) / F.col("matches"))


def _num_sum(c):
    return f"coalesce(sum({num_sql(c)}), 0)"


REFEREE_DISCIPLINE_SQL = (
    f"SELECT Referee, count(*) AS matches, CAST({_num_sum('HY')} + {_num_sum('AY')} AS BIGINT) AS yellow_cards, "
    f"CAST({_num_sum('HR')} + {_num_sum('AR')} AS BIGINT) AS red_cards, "
    f"CAST({_num_sum('HF')} + {_num_sum('AF')} AS BIGINT) AS fouls, "
    f"({_num_sum('HY')} + {_num_sum('AY')} + {_num_sum('HR')} + {_num_sum('AR')}) / count(*) AS cards_per_match "
    "FROM season_results WHERE Referee IS NOT NULL GROUP BY Referee"
)


def referee_home_win_share(matches: DataFrame) -> DataFrame:
    """Per referee: matches with a readable score, the share won at home,
    and how far that share sits from the share over all such matches, those
    without a named referee included.

    The overall share is a window over the per-referee table (one row per
    referee), not a second pass over the matches.
    """
    per_ref = _scored(matches).groupBy("Referee").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("FTHG") > F.col("FTAG")).alias("home_wins"),
    )
    everyone = Window.partitionBy()
    overall = F.sum("home_wins").over(everyone) / F.sum("matches").over(everyone)
    share = F.col("home_wins") / F.col("matches")
    return per_ref.select(
        "Referee", "matches", share.alias("home_win_share"), (share - overall).alias("above_overall")
    ).where(F.col("Referee").isNotNull())


REFEREE_HOME_WIN_SHARE_SQL = (
    f"{_TYPED}, r AS (SELECT Referee, count(*) AS matches, count(*) FILTER (WHERE FTHG > FTAG) AS home_wins "
    f"FROM typed WHERE {_SCORED} GROUP BY Referee) "
    "SELECT * FROM (SELECT Referee, matches, home_wins / matches AS home_win_share, "
    "home_wins / matches - sum(home_wins) OVER () / sum(matches) OVER () AS above_overall FROM r) WHERE Referee IS NOT NULL"
)
