"""Per-team statistics over home and away matches together.

Each match row is split into its two sides (``team_sides``, a narrow
projection), then aggregated per team.  Aggregations combine map-side
before the shuffle, so one very busy team adds no more shuffle traffic than
any other.  Results are judged by goals; the recorded FTR is ignored.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.parsing import match_date, num, season_of
from touchline.functions.sqltext import TYPED_SEASON_SQL, date_sql, num_sql, season_sql
from touchline.operators.sides import team_sides

_TYPED = f"WITH typed AS ({TYPED_SEASON_SQL}) "

# Sides of rows whose two goal fields are readable, in DuckDB SQL.
_SCORED_SIDES_SQL = (
    _TYPED + ", sides AS ("
    "SELECT HomeTeam AS team, AwayTeam AS opponent, FTHG AS gf, FTAG AS ga FROM typed "
    "WHERE FTHG IS NOT NULL AND FTAG IS NOT NULL "
    "UNION ALL SELECT AwayTeam, HomeTeam, FTAG, FTHG FROM typed "
    "WHERE FTHG IS NOT NULL AND FTAG IS NOT NULL) "
)


def scored_sides(matches: DataFrame, keep: list | None = None) -> DataFrame:
    """Sides (team, opponent, gf, ga) of rows with both goals readable, NULL teams dropped."""
    scored = matches.where(F.col("FTHG").isNotNull() & F.col("FTAG").isNotNull())
    sides = team_sides(
        scored,
        home={"team": "HomeTeam", "opponent": "AwayTeam", "gf": "FTHG", "ga": "FTAG"},
        away={"team": "AwayTeam", "opponent": "HomeTeam", "gf": "FTAG", "ga": "FTHG"},
        keep=keep,
    )
    return sides.where(F.col("team").isNotNull())


def team_record(matches: DataFrame) -> DataFrame:
    """Played, won, drawn, lost, goals for and against per team, by goals."""
    s = scored_sides(matches)
    return s.groupBy("team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("gf") > F.col("ga")).alias("won"),
        F.count_if(F.col("gf") == F.col("ga")).alias("drawn"),
        F.count_if(F.col("gf") < F.col("ga")).alias("lost"),
        F.sum("gf").cast("bigint").alias("goals_for"),
        F.sum("ga").cast("bigint").alias("goals_against"),
    )


TEAM_RECORD_SQL = (
    _SCORED_SIDES_SQL + "SELECT team, count(*) AS played, count(*) FILTER (WHERE gf > ga) AS won, "
    "count(*) FILTER (WHERE gf = ga) AS drawn, count(*) FILTER (WHERE gf < ga) AS lost, "
    "CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against "
    "FROM sides WHERE team IS NOT NULL GROUP BY team"
)


def league_table(matches: DataFrame) -> DataFrame:
    """Standings per division and season: 3 points a win, 1 a draw.

    Positions order teams by points, goal difference and goals scored
    (all descending), then name.  The ranking window runs over the
    aggregated table (one row per team and season), not over matches.
    """
    dated = matches.select(
        "Div", "HomeTeam", "AwayTeam", "FTHG", "FTAG",
        season_of(match_date("Date")).alias("season"),
    ).where(F.col("Div").isNotNull() & F.col("season").isNotNull())
    s = scored_sides(dated, keep=["Div", "season"])
    table = s.groupBy("Div", "season", "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("gf") > F.col("ga")).alias("won"),
        F.count_if(F.col("gf") == F.col("ga")).alias("drawn"),
        F.count_if(F.col("gf") < F.col("ga")).alias("lost"),
        F.sum("gf").cast("bigint").alias("goals_for"),
        F.sum("ga").cast("bigint").alias("goals_against"),
    )
    return with_positions(table)


def with_positions(table: DataFrame) -> DataFrame:
    """Add goal difference, points and position to the records of a league's teams."""
    table = table.withColumns({
        "goal_diff": F.col("goals_for") - F.col("goals_against"),
        "points": (3 * F.col("won") + F.col("drawn")).cast("bigint"),
    })
    order = Window.partitionBy("Div", "season").orderBy(
        F.desc("points"), F.desc("goal_diff"), F.desc("goals_for"), F.asc("team")
    )
    return table.withColumn("position", F.row_number().over(order).cast("int"))


LEAGUE_TABLE_SQL = (
    f"WITH typed AS ({TYPED_SEASON_SQL}), dated AS (SELECT *, {season_sql(date_sql('Date'))} AS season FROM typed "
    "WHERE Div IS NOT NULL AND FTHG IS NOT NULL AND FTAG IS NOT NULL), "
    "sides AS (SELECT Div, season, HomeTeam AS team, FTHG AS gf, FTAG AS ga FROM dated WHERE season IS NOT NULL "
    "UNION ALL SELECT Div, season, AwayTeam, FTAG, FTHG FROM dated WHERE season IS NOT NULL), "
    "agg AS (SELECT Div, season, team, count(*) AS played, count(*) FILTER (WHERE gf > ga) AS won, "
    "count(*) FILTER (WHERE gf = ga) AS drawn, count(*) FILTER (WHERE gf < ga) AS lost, "
    "CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against "
    "FROM sides WHERE team IS NOT NULL GROUP BY Div, season, team) "
    "SELECT Div, season, team, played, won, drawn, lost, goals_for, goals_against, "
    "goals_for - goals_against AS goal_diff, CAST(3 * won + drawn AS BIGINT) AS points, "
    "CAST(row_number() OVER (PARTITION BY Div, season ORDER BY 3 * won + drawn DESC, "
    "goals_for - goals_against DESC, goals_for DESC, team ASC) AS INTEGER) AS position FROM agg"
)


def head_to_head(matches: DataFrame) -> DataFrame:
    """Per unordered pair of teams that met: wins of each and draws.

    ``team_a`` is the name that sorts first by code point.
    """
    h, a = F.col("HomeTeam"), F.col("AwayTeam")
    rows = matches.where(
        h.isNotNull() & a.isNotNull() & (h != a) & F.col("FTHG").isNotNull() & F.col("FTAG").isNotNull()
    ).select(
        F.least(h, a).alias("team_a"),
        F.greatest(h, a).alias("team_b"),
        F.when(F.col("FTHG") > F.col("FTAG"), h).when(F.col("FTHG") < F.col("FTAG"), a).alias("winner"),
    )
    return rows.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("winner") == F.col("team_a")).alias("team_a_wins"),
        F.count_if(F.col("winner").isNull()).alias("draws"),
        F.count_if(F.col("winner") == F.col("team_b")).alias("team_b_wins"),
    )


HEAD_TO_HEAD_SQL = (
    _TYPED + ", r AS (SELECT least(HomeTeam, AwayTeam) AS team_a, greatest(HomeTeam, AwayTeam) AS team_b, "
    "CASE WHEN FTHG > FTAG THEN HomeTeam WHEN FTHG < FTAG THEN AwayTeam END AS winner FROM typed "
    "WHERE HomeTeam IS NOT NULL AND AwayTeam IS NOT NULL AND HomeTeam <> AwayTeam "
    "AND FTHG IS NOT NULL AND FTAG IS NOT NULL) "
    "SELECT team_a, team_b, count(*) AS matches, count(*) FILTER (WHERE winner = team_a) AS team_a_wins, "
    "count(*) FILTER (WHERE winner IS NULL) AS draws, count(*) FILTER (WHERE winner = team_b) AS team_b_wins "
    "FROM r GROUP BY team_a, team_b"
)


def clean_sheets_by_team(matches: DataFrame) -> DataFrame:
    """Per team: sides counted, sides without conceding, sides without scoring."""
    s = scored_sides(matches)
    return s.groupBy("team").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("ga") == 0).alias("clean_sheets"),
        F.count_if(F.col("gf") == 0).alias("failed_to_score"),
    )


CLEAN_SHEETS_BY_TEAM_SQL = (
    _SCORED_SIDES_SQL + "SELECT team, count(*) AS matches, count(*) FILTER (WHERE ga = 0) AS clean_sheets, "
    "count(*) FILTER (WHERE gf = 0) AS failed_to_score FROM sides WHERE team IS NOT NULL GROUP BY team"
)


def over_2_5_by_team(matches: DataFrame) -> DataFrame:
    """Per team, the share of its matches with three or more goals in total."""
    s = scored_sides(matches)
    return s.groupBy("team").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("gf").cast("bigint") + F.col("ga") >= 3).alias("over_matches"),
    ).withColumn("over_share", F.col("over_matches") / F.col("matches"))


OVER_2_5_BY_TEAM_SQL = (
    _SCORED_SIDES_SQL + "SELECT team, count(*) AS matches, count(*) FILTER (WHERE gf + ga >= 3) AS over_matches, "
    "(count(*) FILTER (WHERE gf + ga >= 3)) / count(*) AS over_share FROM sides WHERE team IS NOT NULL GROUP BY team"
)


def shot_conversion_by_team(matches: DataFrame) -> DataFrame:
    """Per team: shots, goals from the sides with known shots, and goals per shot."""
    sides = team_sides(
        matches,
        home={"team": "HomeTeam", "shots": "HS", "goals": "FTHG"},
        away={"team": "AwayTeam", "shots": "AS", "goals": "FTAG"},
    ).where(F.col("team").isNotNull() & F.col("shots").isNotNull() & F.col("goals").isNotNull())
    agg = sides.groupBy("team").agg(
        F.sum("shots").cast("bigint").alias("shots"),
        F.sum("goals").cast("bigint").alias("goals"),
    )
    return agg.withColumn(
        "conversion", F.when(F.col("shots") != 0, F.col("goals") / F.col("shots"))
    )


SHOT_CONVERSION_BY_TEAM_SQL = (
    _TYPED + ", sides AS (SELECT HomeTeam AS team, HS AS shots, FTHG AS goals FROM typed "
    "UNION ALL SELECT AwayTeam, \"AS\", FTAG FROM typed) "
    "SELECT team, CAST(sum(shots) AS BIGINT) AS shots, CAST(sum(goals) AS BIGINT) AS goals, "
    "CASE WHEN sum(shots) <> 0 THEN sum(goals) / sum(shots) END AS conversion FROM sides "
    "WHERE team IS NOT NULL AND shots IS NOT NULL AND goals IS NOT NULL GROUP BY team"
)


def team_discipline(matches: DataFrame) -> DataFrame:
    """Per team: sides, yellow and red cards received, fouls committed."""
    sides = team_sides(
        matches,
        home={"team": "HomeTeam", "y": num("HY"), "r": num("HR"), "f": num("HF")},
        away={"team": "AwayTeam", "y": num("AY"), "r": num("AR"), "f": num("AF")},
    ).where(F.col("team").isNotNull())
    return sides.groupBy("team").agg(
        F.count(F.lit(1)).alias("matches"),
        F.coalesce(F.sum("y"), F.lit(0)).cast("bigint").alias("yellow_cards"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("red_cards"),
        F.coalesce(F.sum("f"), F.lit(0)).cast("bigint").alias("fouls"),
    )


TEAM_DISCIPLINE_SQL = (
    f"WITH sides AS (SELECT HomeTeam AS team, {num_sql('HY')} AS y, {num_sql('HR')} AS r, {num_sql('HF')} AS f "
    f"FROM season_results UNION ALL SELECT AwayTeam, {num_sql('AY')}, {num_sql('AR')}, {num_sql('AF')} "
    "FROM season_results) SELECT team, count(*) AS matches, CAST(coalesce(sum(y), 0) AS BIGINT) AS yellow_cards, "
    "CAST(coalesce(sum(r), 0) AS BIGINT) AS red_cards, CAST(coalesce(sum(f), 0) AS BIGINT) AS fouls "
    "FROM sides WHERE team IS NOT NULL GROUP BY team"
)


def team_goals(matches: DataFrame) -> DataFrame:
    """Goals per team, home and away together (0 when none readable)."""
    sides = team_sides(
        matches,
        home={"team": "HomeTeam", "goals": "FTHG"},
        away={"team": "AwayTeam", "goals": "FTAG"},
    ).where(F.col("team").isNotNull())
    return sides.groupBy("team").agg(F.coalesce(F.sum("goals"), F.lit(0)).cast("bigint").alias("goals"))


def top_scoring_teams(matches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` teams with most goals, ranked 1..k (name breaks ties).

    The ordering keeps only ``k`` rows per task (a top-k, not a full sort);
    the rank window then runs over those ``k`` rows.
    """
    top = team_goals(matches).orderBy(F.desc("goals"), F.asc("team")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("goals"), F.asc("team"))).cast("int")
    return top.select(rank.alias("rank"), "team", "goals")


TOP_SCORING_TEAMS_SQL = (
    _TYPED + ", g AS (SELECT team, CAST(coalesce(sum(goals), 0) AS BIGINT) AS goals FROM "
    "(SELECT HomeTeam AS team, FTHG AS goals FROM typed UNION ALL SELECT AwayTeam, FTAG FROM typed) s "
    "WHERE team IS NOT NULL GROUP BY team) "
    "SELECT CAST(row_number() OVER (ORDER BY goals DESC, team ASC) AS INTEGER) AS rank, team, goals "
    "FROM g ORDER BY goals DESC, team ASC LIMIT 10"
)


def team_list_all_sides(matches: DataFrame) -> DataFrame:
    """Every non-NULL team name seen at home or away."""
    sides = team_sides(matches, home={"team": "HomeTeam"}, away={"team": "AwayTeam"})
    return sides.where(F.col("team").isNotNull()).distinct()


TEAM_LIST_ALL_SIDES_SQL = (
    "SELECT HomeTeam AS team FROM season_results WHERE HomeTeam IS NOT NULL "
    "UNION SELECT AwayTeam FROM season_results WHERE AwayTeam IS NOT NULL"
)


def team_losses_all(matches: DataFrame) -> DataFrame:
    """For every team at once, the matches it lost by goals."""
    h, a = F.col("FTHG"), F.col("FTAG")
    loser = F.when(h < a, F.col("HomeTeam")).when(h > a, F.col("AwayTeam"))
    return (
        matches.where(h.isNotNull() & a.isNotNull() & (h != a))
        .select(loser.alias("team"), "Div", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG")
        .where(F.col("team").isNotNull())
    )


TEAM_LOSSES_ALL_SQL = (
    _TYPED + "SELECT * FROM (SELECT CASE WHEN FTHG < FTAG THEN HomeTeam ELSE AwayTeam END AS team, "
    "Div, Date, HomeTeam, AwayTeam, FTHG, FTAG FROM typed WHERE FTHG IS NOT NULL AND FTAG IS NOT NULL "
    "AND FTHG <> FTAG) t WHERE team IS NOT NULL"
)


def _dated_side_keys(matches: DataFrame) -> DataFrame:
    """Sides with a readable date, pre-aggregated to (team, date, opponent, gf, ga, n).

    Identical sides collapse map-side into one key with a count, so the
    per-team ordering below works on a table bounded by the calendar, the
    fixtures and the scorelines, however many rows the file holds.
    """
    dated = matches.select(
        "HomeTeam", "AwayTeam", "FTHG", "FTAG", match_date("Date").alias("match_date")
    ).where(F.col("match_date").isNotNull())
    sides = scored_sides(dated, keep=["match_date"])
    return sides.groupBy("team", "match_date", "opponent", "gf", "ga").agg(
        F.count(F.lit(1)).alias("n")
    )


def longest_unbeaten_run(matches: DataFrame) -> DataFrame:
    """Per team, the longest run of consecutive matches without a defeat.

    Sides are ordered by date, opponent (NULL last), goals for and against;
    runs cross season boundaries.  The work is split by day so that no
    ordering ever spans more than one team-day of side keys or one team's
    calendar:

    1. Within each (team, day), islands of unbeaten sides are found with a
       running count of defeats over the day's pre-aggregated keys, giving
       the day's leading run, trailing run and longest inner run.
    2. Over each team's days, a day without a defeat joins the runs around
       it: the trailing run of one day with a defeat, the sides of the
       defeat-free days after it, and the leading run of the next day with
       a defeat form one run.
    """
    keys = _dated_side_keys(matches).withColumn("beaten", (F.col("gf") < F.col("ga")).cast("int"))
    in_day = Window.partitionBy("team", "match_date").orderBy(
        F.asc_nulls_last("opponent"), "gf", "ga"
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    islands = keys.withColumn("island", F.sum("beaten").over(in_day))
    runs = islands.groupBy("team", "match_date", "island").agg(
        F.sum(F.when(F.col("beaten") == 0, F.col("n")).otherwise(0)).alias("run"),
        F.sum("n").alias("n"),
    )
    days = runs.groupBy("team", "match_date").agg(
        F.sum("n").alias("n"),
        F.max("island").alias("defeats"),
        F.max("run").alias("best"),
        F.max(F.when(F.col("island") == 0, F.col("run"))).alias("lead"),
        F.max_by("run", "island").alias("trail"),
    ).withColumn("clean", F.col("defeats") == 0)
    calendar = Window.partitionBy("team").orderBy("match_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    days = days.withColumn("stretch", F.sum(F.when(F.col("clean"), 0).otherwise(1)).over(calendar))
    stretches = days.groupBy("team", "stretch").agg(
        F.coalesce(F.max(F.when(~F.col("clean"), F.col("trail"))), F.lit(0)).alias("start"),
        F.coalesce(F.sum(F.when(F.col("clean"), F.col("n"))), F.lit(0)).alias("clean_sides"),
        F.max(F.when(~F.col("clean"), F.col("lead"))).alias("opening"),
        F.max("best").alias("best"),
        F.sum("n").alias("n"),
    )
    following = Window.partitionBy("team").orderBy("stretch")
    chained = stretches.withColumn(
        "chain",
        F.col("start") + F.col("clean_sides") + F.coalesce(F.lead("opening").over(following), F.lit(0)),
    )
    return chained.groupBy("team").agg(
        F.sum("n").cast("bigint").alias("matches"),
        F.greatest(F.max("best"), F.max("chain")).cast("bigint").alias("longest_unbeaten"),
    )


LONGEST_UNBEATEN_RUN_SQL = (
    f"WITH typed AS ({TYPED_SEASON_SQL}), d AS (SELECT *, {date_sql('Date')} AS md FROM typed), "
    "sides AS (SELECT HomeTeam AS team, AwayTeam AS opponent, FTHG AS gf, FTAG AS ga, md FROM d "
    "WHERE md IS NOT NULL AND FTHG IS NOT NULL AND FTAG IS NOT NULL "
    "UNION ALL SELECT AwayTeam, HomeTeam, FTAG, FTHG, md FROM d "
    "WHERE md IS NOT NULL AND FTHG IS NOT NULL AND FTAG IS NOT NULL), "
    "o AS (SELECT team, gf >= ga AS ok, sum(CASE WHEN gf < ga THEN 1 ELSE 0 END) OVER (PARTITION BY team "
    "ORDER BY md, opponent NULLS LAST, gf, ga ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS isl "
    "FROM sides WHERE team IS NOT NULL), "
    "r AS (SELECT team, isl, count(*) FILTER (WHERE ok) AS run, count(*) AS n FROM o GROUP BY team, isl) "
    "SELECT team, CAST(sum(n) AS BIGINT) AS matches, CAST(coalesce(max(run), 0) AS BIGINT) AS longest_unbeaten "
    "FROM r GROUP BY team"
)


def team_form_last5(matches: DataFrame) -> DataFrame:
    """Each team's last five results (W, D, L; newest first) and their points.

    Works on pre-aggregated side keys.  Each key stands for one match or more,
    so the newest five keys of a team hold its last five results; Spark drops
    the others before the shuffle.  A key counts as often as it fills, so the
    collected list per team has at most five entries.
    """
    order = Window.partitionBy("team").orderBy(
        F.desc("match_date"), F.asc_nulls_last("opponent"), "gf", "ga"
    )
    newest = _dated_side_keys(matches).withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= 5)
    ranked = newest.withColumns({
        "letter": F.when(F.col("gf") > F.col("ga"), "W").when(F.col("gf") == F.col("ga"), "D").otherwise("L"),
        "before": F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    })
    taken = ranked.where(F.col("before") < 5).withColumn(
        "take", F.least(F.col("n"), 5 - F.col("before"))
    )
    points = F.when(F.col("letter") == "W", 3).when(F.col("letter") == "D", 1).otherwise(0)
    out = taken.groupBy("team").agg(
        F.max("match_date").alias("last_match_date"),
        F.sort_array(F.collect_list(F.struct("pos", F.repeat("letter", F.col("take").cast("int")).alias("s")))).alias("parts"),
        F.sum(points * F.col("take")).cast("bigint").alias("points_last5"),
    )
    return out.select(
        "team", "last_match_date",
        F.array_join(F.transform("parts", lambda p: p["s"]), "").alias("form"),
        "points_last5",
    )


TEAM_FORM_LAST5_SQL = (
    f"WITH typed AS ({TYPED_SEASON_SQL}), d AS (SELECT *, {date_sql('Date')} AS md FROM typed), "
    "sides AS (SELECT HomeTeam AS team, AwayTeam AS opponent, FTHG AS gf, FTAG AS ga, md FROM d "
    "WHERE md IS NOT NULL AND FTHG IS NOT NULL AND FTAG IS NOT NULL "
    "UNION ALL SELECT AwayTeam, HomeTeam, FTAG, FTHG, md FROM d "
    "WHERE md IS NOT NULL AND FTHG IS NOT NULL AND FTAG IS NOT NULL), "
    "o AS (SELECT team, md, CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' ELSE 'L' END AS letter, "
    "row_number() OVER (PARTITION BY team ORDER BY md DESC, opponent ASC NULLS LAST, gf, ga) AS rn "
    "FROM sides WHERE team IS NOT NULL) "
    "SELECT team, max(md) AS last_match_date, string_agg(letter, '' ORDER BY rn) FILTER (WHERE rn <= 5) AS form, "
    "CAST(sum(CASE WHEN rn > 5 THEN 0 WHEN letter = 'W' THEN 3 WHEN letter = 'D' THEN 1 ELSE 0 END) AS BIGINT) "
    "AS points_last5 FROM o GROUP BY team"
)


def home_away_split(matches: DataFrame) -> DataFrame:
    """Per team: points per match at home and away (3 a win, 1 a draw, by
    goals), and the difference, to show how much each team relies on its
    home ground."""
    venue = team_sides(
        matches.where(F.col("FTHG").isNotNull() & F.col("FTAG").isNotNull()),
        home={"team": "HomeTeam", "gf": "FTHG", "ga": "FTAG", "at_home": F.lit(True)},
        away={"team": "AwayTeam", "gf": "FTAG", "ga": "FTHG", "at_home": F.lit(False)},
    ).where(F.col("team").isNotNull())
    points = F.when(F.col("gf") > F.col("ga"), 3).when(F.col("gf") == F.col("ga"), 1).otherwise(0)
    agg = venue.groupBy("team").agg(
        F.count_if(F.col("at_home")).alias("home_matches"),
        F.sum(F.when(F.col("at_home"), points)).alias("_hp"),
        F.count_if(~F.col("at_home")).alias("away_matches"),
        F.sum(F.when(~F.col("at_home"), points)).alias("_ap"),
    )
    return agg.select(
        "team", "home_matches",
        (F.col("_hp") / F.col("home_matches")).alias("home_points_per_match"),
        "away_matches",
        (F.col("_ap") / F.col("away_matches")).alias("away_points_per_match"),
    ).withColumn("home_edge", F.col("home_points_per_match") - F.col("away_points_per_match"))


HOME_AWAY_SPLIT_SQL = (
    _TYPED + ", v AS (SELECT HomeTeam AS team, true AS at_home, FTHG AS gf, FTAG AS ga FROM typed "
    "WHERE FTHG IS NOT NULL AND FTAG IS NOT NULL UNION ALL SELECT AwayTeam, false, FTAG, FTHG FROM typed "
    "WHERE FTHG IS NOT NULL AND FTAG IS NOT NULL), p AS (SELECT team, at_home, "
    "CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS pts FROM v WHERE team IS NOT NULL) "
    "SELECT team, count(*) FILTER (WHERE at_home) AS home_matches, "
    "sum(pts) FILTER (WHERE at_home) / count(*) FILTER (WHERE at_home) AS home_points_per_match, "
    "count(*) FILTER (WHERE NOT at_home) AS away_matches, "
    "sum(pts) FILTER (WHERE NOT at_home) / count(*) FILTER (WHERE NOT at_home) AS away_points_per_match, "
    "sum(pts) FILTER (WHERE at_home) / count(*) FILTER (WHERE at_home) - "
    "sum(pts) FILTER (WHERE NOT at_home) / count(*) FILTER (WHERE NOT at_home) AS home_edge "
    "FROM p GROUP BY team"
)


def season_champions(matches: DataFrame) -> DataFrame:
    """The team on top of each division's table in each season, with its
    points, goal difference and margin over the runner-up (0 on a tie at
    the top, NULL when the division had one team)."""
    by_position = Window.partitionBy("Div", "season").orderBy(
        F.desc("points"), F.desc("goal_diff"), F.desc("goals_for"), F.asc("team")
    )
    table = league_table(matches).withColumn("runner_up_points", F.lead("points").over(by_position))
    return table.where(F.col("position") == 1).select(
        "Div", "season", F.col("team").alias("champion"), "played", "points", "goal_diff",
        (F.col("points") - F.col("runner_up_points")).alias("margin"),
    )


SEASON_CHAMPIONS_SQL = (
    "WITH lt AS (" + LEAGUE_TABLE_SQL + ") "
    "SELECT a.Div, a.season, a.team AS champion, a.played, a.points, a.goal_diff, "
    "a.points - b.points AS margin FROM lt a LEFT JOIN lt b ON a.Div = b.Div AND a.season = b.season "
    "AND b.position = 2 WHERE a.position = 1"
)
