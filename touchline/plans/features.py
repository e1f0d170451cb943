"""What was known about both teams before each match."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.parsing import match_date, season_of
from touchline.functions.sqltext import TYPED_SEASON_SQL, date_sql, season_sql
from touchline.operators.sides import team_sides


def prematch_features(matches: DataFrame) -> DataFrame:
    """One row per match with both teams' season records as they stood before the
    match day: matches played and average points, goals scored and conceded.

    Matches are first added up per team and day.  Running totals over the days of
    a season, which stop before the day itself, are then joined to the matches;
    so no window holds more rows than a season has days, however busy the team.
    """
    dated = matches.select(
        "Div", match_date("Date").alias("match_date"), "HomeTeam", "AwayTeam", "FTHG", "FTAG"
    ).where("match_date is not null and HomeTeam != AwayTeam").withColumn("season", season_of("match_date"))

    def side(us, them):
        played = F.col("FTHG").isNotNull() & F.col("FTAG").isNotNull()
        points = F.when(F.col(us) > F.col(them), 3).when(F.col(us) == F.col(them), 1).otherwise(0)
        return {"played": F.when(played, 1), "points": F.when(played, points), "scored": F.when(played, F.col(us)),
                "conceded": F.when(played, F.col(them))}

    days = team_sides(
        dated, home={"team": "HomeTeam"} | side("FTHG", "FTAG"), away={"team": "AwayTeam"} | side("FTAG", "FTHG"),
        keep=["season", "match_date"],
    ).groupBy("season", "team", "match_date").agg(*(F.sum(c).alias(c) for c in ("played", "points", "scored", "conceded")))
    before = Window.partitionBy("season", "team").orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)
    played = F.sum("played").over(before)
    records = days.select(
        "team", "match_date", F.coalesce(played, F.lit(0)).alias("played"),
        *((F.sum(c).over(before) / played).alias(f"{c}_avg") for c in ("points", "scored", "conceded")),
    )

    def of(team: str, prefix: str) -> DataFrame:
        return records.select(
            F.col("team").alias(team), "match_date", *(F.col(c).alias(f"{prefix}_{c}") for c in records.columns[2:])
        )

    joined = dated.join(of("HomeTeam", "home"), ["HomeTeam", "match_date"]).join(of("AwayTeam", "away"), ["AwayTeam", "match_date"])
    return joined.select("Div", "match_date", "HomeTeam", "AwayTeam", *(
        f"{prefix}_{c}" for prefix in ("home", "away") for c in records.columns[2:]
    ))


def _record_sql(team: str, prefix: str) -> str:
    return (
        f"(SELECT struct_pack(n := count(*), p := avg(points), s := avg(gf), c := avg(ga)) FROM sides s "
        f"WHERE s.team = m.{team} AND s.season = m.season AND s.d < m.d) AS {prefix}"
    )


PREMATCH_FEATURES_SQL = (
    f"WITH typed AS ({TYPED_SEASON_SQL}), dated AS (SELECT *, {date_sql('Date')} AS d FROM typed), "
    f"m AS (SELECT *, {season_sql('d')} AS season FROM dated WHERE d IS NOT NULL AND HomeTeam <> AwayTeam), "
    "g AS (SELECT HomeTeam AS team, season, d, FTHG AS gf, FTAG AS ga FROM m UNION ALL SELECT AwayTeam, season, d, FTAG, FTHG FROM m), "
    "sides AS (SELECT *, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS points FROM g WHERE gf IS NOT NULL AND ga IS NOT NULL), "
    f"r AS (SELECT *, {_record_sql('HomeTeam', 'h')}, {_record_sql('AwayTeam', 'a')} FROM m) "
    "SELECT Div, d AS match_date, HomeTeam, AwayTeam, h.n AS home_played, h.p AS home_points_avg, h.s AS home_scored_avg, "
    "h.c AS home_conceded_avg, a.n AS away_played, a.p AS away_points_avg, a.s AS away_scored_avg, a.c AS away_conceded_avg FROM r"
)
