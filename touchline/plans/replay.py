"""Points against what the odds promised, and title chances from replayed seasons.

A replay draws every match of a league and season anew from its odds.  A task holds
the points of all replays for one slice of a league's matches at a time; large
leagues have several slices, whose points are added up before titles are given.
Slices grow both in number and in size, by the square root of a league's matches, so
the points they pass on grow more slowly than the matches.
"""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.parsing import match_date, season_of
from touchline.operators.lineage import cut_lineage
from touchline.operators.sides import team_sides
from touchline.plans.odds import with_implied_probabilities

PART = 1024
PARTS = 6
SLICE_MATCHES = 20_000


def title_shares(points: np.ndarray) -> np.ndarray:
    """Titles per team (row) over replays (columns); teams level on top share one."""
    first = points == points.max(axis=0)
    return (first / first.sum(axis=0)).sum(axis=1)


def _replay(matches: pd.DataFrame) -> pd.DataFrame:
    """Points per team, or its titles right away if the league has one slice."""
    matches = matches.sort_values(["home", "away", "p_home", "p_draw"])
    div, season, part, slices = (matches[c].iloc[0] for c in ("Div", "season", "slice", "slices"))
    rng = np.random.default_rng([zlib.crc32(f"{season} {div}".encode()), int(part)])
    names, number = np.unique(np.concatenate([matches["home"], matches["away"]]).astype(object), return_inverse=True)
    points = np.zeros((len(names), PARTS * PART), np.int32)
    to_home = np.round(matches["p_home"] * 65536).astype(int)
    to_draw = np.round((matches["p_home"] + matches["p_draw"]) * 65536).astype(int)
    for home, away, h, d in zip(number[: len(matches)], number[len(matches) :], to_home, to_draw):
        draw = rng.integers(0, 65536, points.shape[1], np.uint16)
        won, not_lost = draw < h, draw < d
        # Three points for a win, one each for a draw.
        points[home] += 2 * won.astype(np.int32) + not_lost
        points[away] += 3 - won - 2 * not_lost.astype(np.int32)
    found = {"Div": div, "season": season, "team": names, "titles": None, "part": None, "points": None}
    if slices == 1:
        return pd.DataFrame(found | {"titles": title_shares(points)})
    return pd.concat(
        pd.DataFrame(found | {"part": i, "points": [p.tobytes() for p in points[:, i * PART : (i + 1) * PART]]}) for i in range(PARTS)
    )


def _add_slices(rows: pd.DataFrame) -> pd.DataFrame:
    names, number = np.unique(rows["team"].to_numpy(object), return_inverse=True)
    points = np.zeros((len(names), PART), np.int64)
    for team, part in zip(number, rows["points"]):
        points[team] += np.frombuffer(part, np.int32)
    return pd.DataFrame({"Div": rows["Div"].iloc[0], "season": rows["season"].iloc[0], "team": names, "titles": title_shares(points)})


def season_replay(matches: DataFrame, slice_matches: int = SLICE_MATCHES) -> DataFrame:
    """Per division, season and team: ``points`` won, ``expected_points`` by the odds,
    and ``title_chance``, the share of replayed seasons that the team wins.

    With 6,144 replays the chance has a standard error of 0.0064 at most.  Draws
    follow from the league, the season and the matches, so reruns agree.  Rows
    count if division, date, teams and goals are readable, the teams differ and
    the three odds exceed 0; repeated lines count each time.
    """
    counted = with_implied_probabilities(matches).select(
        "Div", season_of(match_date("Date")).alias("season"), F.col("HomeTeam").alias("home"), F.col("AwayTeam").alias("away"),
        "FTHG", "FTAG", "p_home", "p_draw", "p_away",
    ).where("Div is not null and season is not null and home != away and FTHG is not null and FTAG is not null")

    def side(us, them, won, lost):
        goals = F.when(F.col(us) > F.col(them), 3).when(F.col(us) == F.col(them), 1).otherwise(0)
        return {"points": goals, "expected": 3 * F.col(won) + F.col("p_draw")}

    table = team_sides(
        counted, home={"team": "home"} | side("FTHG", "FTAG", "p_home", "p_away"),
        away={"team": "away"} | side("FTAG", "FTHG", "p_away", "p_home"), keep=["Div", "season"],
    ).groupBy("Div", "season", "team").agg(F.sum("points").alias("points"), F.sum("expected").alias("expected_points"))

    leagues = counted.groupBy("Div", "season").agg(F.ceil(F.sqrt(F.count("*") / slice_matches)).alias("slices"))
    sliced = counted.join(leagues, ["Div", "season"]).select(
        "Div", "season", "home", "away", "p_home", "p_draw", "slices",
        F.pmod(F.xxhash64("home", "away", "p_home", "p_draw", "FTHG", "FTAG"), "slices").alias("slice"),
    )
    replayed = sliced.groupBy("Div", "season", "slice").applyInPandas(
        _replay, "Div string, season int, team string, titles double, part int, points binary"
    )
    replayed = cut_lineage(replayed, matches.sparkSession, "season-replays")
    added = replayed.where("points is not null").groupBy("Div", "season", "part").applyInPandas(
        _add_slices, "Div string, season int, team string, titles double"
    )
    titles = replayed.where("titles is not null").select(added.columns).unionByName(added)
    chances = titles.groupBy("Div", "season", "team").agg((F.sum("titles") / (PART * PARTS)).alias("title_chance"))
    return table.join(chances, ["Div", "season", "team"])
