"""The eight season reports and the tables they are built from.

Every report takes the typed match table (``season_ingest``) and returns a
lazy DataFrame; the caller runs one action or writes it out.  Team names,
divisions and recorded results are compared as exact text: case, accents
and spaces count, and NULL forms its own group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.parsing import goal_band
from touchline.functions.sqltext import TYPED_SEASON_SQL

_TYPED = f"WITH typed AS ({TYPED_SEASON_SQL}) "


def _total():
    """Total goals of a match: NULL when either side is NULL or the sum overflows."""
    return F.try_add(F.col("FTHG"), F.col("FTAG"))


def team_list(matches: DataFrame) -> DataFrame:
    """Distinct home teams of the season, in column ``List_Team``.

    Only the home column is read, so a team seen only away is not listed.
    """
    return matches.select(F.col("HomeTeam").alias("List_Team")).distinct()


TEAM_LIST_SQL = "SELECT DISTINCT HomeTeam AS List_Team FROM season_results"


def team_count(matches: DataFrame) -> DataFrame:
    """Number of distinct home teams; a NULL team counts as one value."""
    return team_list(matches).agg(F.count(F.lit(1)).alias("team_count"))


TEAM_COUNT_SQL = (
    "SELECT count(*) AS team_count FROM (SELECT DISTINCT HomeTeam FROM season_results) t"
)


def draw_matches(matches: DataFrame) -> DataFrame:
    """Teams of every match whose recorded result is exactly 'D'."""
    return matches.where(F.col("FTR") == "D").select("HomeTeam", "AwayTeam")


DRAW_MATCHES_SQL = "SELECT HomeTeam, AwayTeam FROM season_results WHERE FTR = 'D'"


def draw_count(matches: DataFrame) -> DataFrame:
    """Number of matches whose recorded result is exactly 'D'."""
    return matches.agg(F.count_if(F.col("FTR") == "D").alias("match_count"))


DRAW_COUNT_SQL = "SELECT count(*) AS match_count FROM season_results WHERE FTR = 'D'"


def home_goals_by_team(matches: DataFrame) -> DataFrame:
    """Total full-time goals each team scored at home (NULL if none readable)."""
    return matches.groupBy("HomeTeam").agg(F.sum("FTHG").cast("bigint").alias("Total"))


HOME_GOALS_BY_TEAM_SQL = (
    _TYPED + "SELECT HomeTeam, CAST(sum(FTHG) AS BIGINT) AS Total FROM typed GROUP BY HomeTeam"
)


def home_goals_total(matches: DataFrame) -> DataFrame:
    """Total home goals over the whole file; NULL when none is readable."""
    return matches.agg(F.sum("FTHG").cast("bigint").alias("Total"))


HOME_GOALS_TOTAL_SQL = _TYPED + "SELECT CAST(sum(FTHG) AS BIGINT) AS Total FROM typed"


def high_scoring_matches(matches: DataFrame, above: int = 3) -> DataFrame:
    """Matches with strictly more than ``above`` goals in total."""
    return (
        matches.select("HomeTeam", "AwayTeam", _total().alias("TotalGoals"))
        .where(F.col("TotalGoals") > above)
    )


HIGH_SCORING_MATCHES_SQL = (
    _TYPED + "SELECT HomeTeam, AwayTeam, FTHG + FTAG AS TotalGoals FROM typed WHERE FTHG + FTAG > 3"
)


def high_scoring_count(matches: DataFrame, above: int = 3) -> DataFrame:
    """Number of matches with strictly more than ``above`` goals."""
    return matches.agg(F.count_if(_total() > above).alias("match_count"))


HIGH_SCORING_COUNT_SQL = (
    _TYPED + "SELECT count(*) AS match_count FROM typed WHERE FTHG + FTAG > 3"
)


def team_home_high_scoring(matches: DataFrame, team: str = "Burnley", at_least: int = 3) -> DataFrame:
    """A team's home matches where both sides together scored at least ``at_least``."""
    return (
        matches.where(F.col("HomeTeam") == team)
        .select("Div", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR",
                _total().alias("TotalGoals"))
        .where(F.col("TotalGoals") >= at_least)
    )


TEAM_HOME_HIGH_SCORING_SQL = (
    _TYPED + "SELECT Div, Date, HomeTeam, AwayTeam, FTHG, FTAG, FTR, FTHG + FTAG AS TotalGoals "
    "FROM typed WHERE HomeTeam = 'Burnley' AND FTHG + FTAG >= 3"
)


def team_home_high_scoring_count(matches: DataFrame, team: str = "Burnley", at_least: int = 3) -> DataFrame:
    """Number of rows of ``team_home_high_scoring``."""
    cond = (F.col("HomeTeam") == team) & (_total() >= at_least)
    return matches.agg(F.count_if(cond).alias("match_count"))


TEAM_HOME_HIGH_SCORING_COUNT_SQL = (
    _TYPED + "SELECT count(*) AS match_count FROM typed WHERE HomeTeam = 'Burnley' AND FTHG + FTAG >= 3"
)

_LOSS_COLUMNS = ["Div", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "HTHG", "HTAG", "HTR"]


def team_losses(matches: DataFrame, team: str = "Reading") -> DataFrame:
    """Matches ``team`` lost at home or away, judged by goals, not by FTR.

    One filter with a disjunction: a single scan, and a row shows at most once.
    The team test is also stated on its own so the Parquet scan can use it.
    """
    plays = (F.col("HomeTeam") == team) | (F.col("AwayTeam") == team)
    home_loss = (F.col("HomeTeam") == team) & (F.col("FTHG") < F.col("FTAG"))
    away_loss = (F.col("AwayTeam") == team) & (F.col("FTAG") < F.col("FTHG"))
    return matches.where(plays & (home_loss | away_loss)).select(*_LOSS_COLUMNS)


TEAM_LOSSES_SQL = (
    _TYPED + "SELECT Div, Date, HomeTeam, AwayTeam, FTHG, FTAG, HTHG, HTAG, HTR FROM typed "
    "WHERE (HomeTeam = 'Reading' AND FTHG < FTAG) OR (AwayTeam = 'Reading' AND FTAG < FTHG)"
)


def team_matches_won_by_visitor(matches: DataFrame, team: str = "Reading") -> DataFrame:
    """A team's matches the away side won: home losses plus away wins.

    This is the bag union of the two cases, so a row where the team is both
    home and away appears twice.  It is computed in one scan: each matching
    row is repeated once per side the team plays in it.
    """
    plays = [F.coalesce(F.col(side) == team, F.lit(False)).cast("int") for side in ("HomeTeam", "AwayTeam")]
    return (
        matches.where((F.col("FTHG") < F.col("FTAG")) & ((F.col("HomeTeam") == team) | (F.col("AwayTeam") == team)))
        .select(*_LOSS_COLUMNS, F.explode(F.array_repeat(F.lit(1), plays[0] + plays[1])).alias("_copy"))
        .drop("_copy")
    )


TEAM_MATCHES_WON_BY_VISITOR_SQL = (
    _TYPED + "SELECT Div, Date, HomeTeam, AwayTeam, FTHG, FTAG, HTHG, HTAG, HTR FROM typed "
    "WHERE HomeTeam = 'Reading' AND FTHG < FTAG "
    "UNION ALL SELECT Div, Date, HomeTeam, AwayTeam, FTHG, FTAG, HTHG, HTAG, HTR FROM typed "
    "WHERE AwayTeam = 'Reading' AND FTHG < FTAG"
)


def result_counts_by_team(matches: DataFrame) -> DataFrame:
    """Per (home team, recorded result) the number of rows with a non-NULL result."""
    return matches.groupBy("HomeTeam", "FTR").agg(F.count("FTR").alias("Count"))


RESULT_COUNTS_BY_TEAM_SQL = (
    'SELECT HomeTeam, FTR, count(FTR) AS "Count" FROM season_results GROUP BY HomeTeam, FTR'
)


def result_pivot(matches: DataFrame) -> DataFrame:
    """Per home team, its home matches recorded as A, D and H; 0 when absent.

    Always exactly these four columns.  Counting with ``count_if`` needs one
    shuffle and no job to discover the pivot values.
    """
    return matches.groupBy("HomeTeam").agg(
        *[F.count_if(F.col("FTR") == v).alias(v) for v in ("A", "D", "H")]
    )


RESULT_PIVOT_SQL = (
    "SELECT HomeTeam, count(*) FILTER (WHERE FTR = 'A') AS A, count(*) FILTER (WHERE FTR = 'D') AS D, "
    "count(*) FILTER (WHERE FTR = 'H') AS H FROM season_results GROUP BY HomeTeam"
)


def result_pivot_sparse(matches: DataFrame) -> DataFrame:
    """As ``result_pivot`` but a result the team never had is NULL."""
    return matches.groupBy("HomeTeam").agg(
        *[F.nullif(F.count_if(F.col("FTR") == v), F.lit(0)).alias(v) for v in ("A", "D", "H")]
    )


RESULT_PIVOT_SPARSE_SQL = (
    "SELECT HomeTeam, nullif(count(*) FILTER (WHERE FTR = 'A'), 0) AS A, "
    "nullif(count(*) FILTER (WHERE FTR = 'D'), 0) AS D, "
    "nullif(count(*) FILTER (WHERE FTR = 'H'), 0) AS H FROM season_results GROUP BY HomeTeam"
)


def result_pivot_dynamic(matches: DataFrame) -> DataFrame:
    """One column per recorded result value found in the data, per home team.

    The long form is aggregated first, so discovering the pivot values and
    pivoting both run over at most one row per (team, result) pair.  A NULL
    result gets the column ``null``, which counts its rows; absent cells are
    NULL.  Columns stand in order of their values.  Tables take no two column
    names that differ only in case, so a value whose name is taken already
    gets ``_2``, ``_3`` and so on behind it: ``A`` and ``a`` become ``A`` and
    ``a_2``.
    """
    counts = matches.groupBy("HomeTeam", "FTR").agg(F.count(F.lit(1)).alias("n"))
    wide = counts.groupBy("HomeTeam").pivot("FTR").agg(F.sum("n"))
    return wide.toDF(*_distinct_names(wide.columns))


def _distinct_names(names: list[str]) -> list[str]:
    taken, out = set(), []
    for name in names:
        unique, n = name, 1
        while unique.lower() in taken:
            n += 1
            unique = f"{name}_{n}"
        taken.add(unique.lower())
        out.append(unique)
    return out


def goal_bands(matches: DataFrame, null_label: str | None = "amazing") -> DataFrame:
    """Every match labelled by total goals: <2 'well', 2-3 'very good', else 'amazing'.

    A NULL total gets ``null_label``.
    """
    total = _total()
    return matches.select(
        "Div", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR",
        total.alias("GoalsTotal"), goal_band(total, null_label).alias("Status"),
    )


GOAL_BANDS_SQL = (
    _TYPED + "SELECT Div, Date, HomeTeam, AwayTeam, FTHG, FTAG, FTR, FTHG + FTAG AS GoalsTotal, "
    "CASE WHEN FTHG + FTAG IS NULL THEN 'amazing' WHEN FTHG + FTAG < 2 THEN 'well' "
    "WHEN FTHG + FTAG < 4 THEN 'very good' ELSE 'amazing' END AS Status FROM typed"
)


def goal_band_counts(matches: DataFrame) -> DataFrame:
    """Number of matches in each goal band (default NULL label)."""
    return goal_bands(matches).groupBy("Status").agg(F.count(F.lit(1)).alias("matches"))


GOAL_BAND_COUNTS_SQL = (
    _TYPED + "SELECT Status, count(*) AS matches FROM (SELECT CASE WHEN FTHG + FTAG IS NULL THEN 'amazing' "
    "WHEN FTHG + FTAG < 2 THEN 'well' WHEN FTHG + FTAG < 4 THEN 'very good' ELSE 'amazing' END AS Status "
    "FROM typed) t GROUP BY Status"
)


def preview_rows(matches: DataFrame, n: int = 20) -> DataFrame:
    """At most ``n`` rows of the typed match table, for a quick look."""
    return matches.select("Div", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR").limit(n)


# The eight reports of the season menu, by name.
SEASON_REPORTS = {
    "team_list": team_list,
    "draw_matches": draw_matches,
    "home_goals_by_team": home_goals_by_team,
    "high_scoring_matches": high_scoring_matches,
    "team_home_high_scoring": team_home_high_scoring,
    "team_losses": team_losses,
    "result_pivot": result_pivot,
    "goal_bands": goal_bands,
}


def run_season_reports(matches: DataFrame, out_dir: str, names: list | None = None, fmt: str = "parquet") -> DataFrame:
    """Run season reports and write each one, whole, to a new ``out_dir/<name>``.

    This replaces an interactive menu: ``names`` picks reports (all eight by
    default).  Every report is written by the executors; the returned
    manifest (``report``, ``path``, ``rows``) reads back the written tables.
    """
    chosen = names or list(SEASON_REPORTS)
    spark = matches.sparkSession
    manifest = None
    for name in chosen:
        path = f"{out_dir.rstrip('/')}/{name}"
        SEASON_REPORTS[name](matches).write.format(fmt).save(path)
        written = spark.read.format(fmt).load(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit(path).alias("path"), "rows"
        )
        manifest = written if manifest is None else manifest.unionByName(written)
    return manifest
