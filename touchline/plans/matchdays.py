"""League standings as they stood after every match day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.parsing import match_date, season_of
from touchline.functions.sqltext import TYPED_SEASON_SQL, date_sql, season_sql
from touchline.plans.teams import scored_sides

RECORD = ["played", "points", "goals_for", "goal_diff"]


def standings_by_matchday(matches: DataFrame) -> DataFrame:
    """The table of every division after each of its match days.

    A team stands in the table from its first match day on, also on days on which
    it is idle.  Matches are added up per team and day first.  A team's record then
    holds from that day until its next one, and is repeated for the match days in
    between; their list has at most as many entries as a season has days.
    """
    dated = matches.select(
        "Div", match_date("Date").alias("match_date"), "HomeTeam", "AwayTeam", "FTHG", "FTAG"
    ).where("Div is not null and match_date is not null and FTHG is not null and FTAG is not null").withColumn(
        "season", season_of("match_date")
    )
    calendar = dated.select("Div", "season", "match_date").distinct().groupBy("Div", "season").agg(F.collect_set("match_date").alias("days"))
    gf, ga = F.col("gf").cast("bigint"), F.col("ga").cast("bigint")
    per_day = scored_sides(dated, keep=["Div", "season", "match_date"]).groupBy("Div", "season", "team", "match_date").agg(
        F.count("*").alias("played"), F.sum(F.when(gf > ga, 3).when(gf == ga, 1).otherwise(0)).alias("points"),
        F.sum(gf).alias("goals_for"), F.sum(gf - ga).alias("goal_diff"),
    )
    in_order = Window.partitionBy("Div", "season", "team").orderBy("match_date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    records = per_day.select(
        "Div", "season", "team", F.col("match_date").alias("since"), F.lead("match_date").over(in_order).alias("until"),
        *(F.sum(c).over(so_far).alias(c) for c in RECORD),
    )
    holds = F.filter("days", lambda day: (day >= F.col("since")) & (F.col("until").isNull() | (day < F.col("until"))))
    daily = records.join(calendar, ["Div", "season"]).select("Div", "season", F.explode(holds).alias("match_date"), "team", *RECORD)
    order = Window.partitionBy("Div", "season", "match_date").orderBy(F.desc("points"), F.desc("goal_diff"), F.desc("goals_for"), "team")
    return daily.withColumn("position", F.row_number().over(order))


STANDINGS_BY_MATCHDAY_SQL = (
    f"WITH typed AS ({TYPED_SEASON_SQL}), dated AS (SELECT *, {date_sql('Date')} AS d FROM typed WHERE Div IS NOT NULL "
    f"AND FTHG IS NOT NULL AND FTAG IS NOT NULL), m AS (SELECT *, {season_sql('d')} AS season FROM dated WHERE d IS NOT NULL), "
    "s AS (SELECT Div, season, d, HomeTeam AS team, FTHG AS gf, FTAG AS ga FROM m UNION ALL SELECT Div, season, d, AwayTeam, FTAG, FTHG FROM m), "
    "g AS (SELECT Div, season, d, team, count(*) AS n, sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) AS p, sum(gf) AS f, "
    "sum(gf - ga) AS x FROM s WHERE team IS NOT NULL GROUP BY ALL), "
    "t AS (SELECT days.Div, days.season, days.d AS match_date, team, CAST(sum(n) AS BIGINT) AS played, CAST(sum(p) AS BIGINT) AS points, "
    "CAST(sum(f) AS BIGINT) AS goals_for, CAST(sum(x) AS BIGINT) AS goal_diff FROM (SELECT DISTINCT Div, season, d FROM m) days "
    "JOIN g ON g.Div = days.Div AND g.season = days.season AND g.d <= days.d GROUP BY ALL) "
    "SELECT *, row_number() OVER (PARTITION BY Div, season, match_date ORDER BY points DESC, goal_diff DESC, goals_for DESC, team) AS position FROM t"
)
