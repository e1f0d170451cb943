"""Attack and defence strengths of teams, fitted jointly to all scores of a season.

Side ``h`` at home is expected to score ``H * A(h) * D(v)`` goals against ``v``, and
``v`` to score ``V * A(v) * D(h)``.  The strengths are those under which expected
goals add up to the actual ones, per venue and per team; each team also gets
``PRIOR`` goals scored and conceded as if by an average team, so teams with few
matches stay near 1.

Spark adds up the matches of every fixture; the heavy part of the work ends there,
since a season has no more fixtures than pairs of teams that met, however often.
Every season is then fitted in a task of its own.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.parsing import match_date, season_of

PRIOR = 5.0


def fit(home, away, played, home_goals, away_goals, teams: int, max_steps: int = 100, imagined: float = PRIOR) -> tuple[np.ndarray, np.ndarray, float, float]:
    """``A`` and ``D`` per team, ``H`` and ``V``, by Newton's method on their logarithms.

    Arrays hold one entry per fixture; teams are numbers below ``teams``.  A
    Newton step is solved by conjugate gradients, whose products are sums over
    fixtures.  Raises an error if the fit does not converge.
    """
    total = np.array([home_goals.sum(), away_goals.sum()], float)
    scores = total > 0
    sides = ((0, home, away), (1, away, home))

    def by_team(attack_of, values):
        return np.bincount(attack_of, values, teams)

    def gather(of_home, of_away):
        """Sums per attack, defence and venue of one value per fixture and side."""
        attack = by_team(home, of_home) + by_team(away, of_away)
        defence = by_team(away, of_home) + by_team(home, of_away)
        return np.concatenate([attack, defence, [of_home.sum(), of_away.sum()]])

    actual = gather(home_goals.astype(float), away_goals.astype(float))
    prior = np.concatenate([np.full(2 * teams, imagined), [0.0, 0.0]])

    def along(x):
        return [x[2 * teams + venue] + x[a] + x[teams + d] for venue, a, d in sides]

    def expected(x):
        return [np.where(scores[venue], played * np.exp(line), 0.0) for venue, line in enumerate(along(x))]

    def loss(x):
        return sum(e.sum() for e in expected(x)) - actual @ x + prior @ (np.exp(x) - x)

    x = np.zeros(2 * teams + 2)
    x[2 * teams :] = np.log(np.maximum(total, 1) / played.sum())
    for _ in range(max_steps):
        goals = expected(x)
        pull = prior * np.exp(x)
        gradient = gather(*goals) - actual + pull - prior
        if np.abs(gradient).max() <= 1e-9 * (1 + actual.max()):
            return np.exp(x[:teams]), np.exp(x[teams : 2 * teams]), *(np.exp(x[2 * teams :]) * scores).tolist()
        scale = gather(*goals) + pull
        scale[scale == 0] = 1.0
        step, rest = np.zeros_like(x), -gradient
        ahead = direction = rest / scale
        size = start = rest @ ahead
        for _ in range(20 * len(x)):
            if size <= 1e-20 * start:
                break
            turned = gather(*(g * line for g, line in zip(goals, along(direction)))) + pull * direction
            length = size / (direction @ turned)
            step, rest = step + length * direction, rest - length * turned
            ahead = rest / scale
            size, before = rest @ ahead, size
            direction = ahead + size / before * direction
        share, now = 1.0, loss(x)
        while share > 1e-6 and not loss(x + share * step) <= now + 1e-12 * abs(now):
            share /= 2
        x = x + share * step
    raise RuntimeError(f"strengths did not converge in {max_steps} steps")


def _fit_season(fixtures: pd.DataFrame, imagined: float) -> pd.DataFrame:
    fixtures = fixtures.sort_values(["home", "away"])
    names, number = np.unique(np.concatenate([fixtures["home"], fixtures["away"]]).astype(object), return_inverse=True)
    home, away = number[: len(fixtures)], number[len(fixtures) :]
    played = fixtures["played"].to_numpy()
    attack, defence, home_rate, away_rate = fit(
        home, away, played, fixtures["home_goals"].to_numpy(), fixtures["away_goals"].to_numpy(), len(names), imagined=imagined
    )
    return pd.DataFrame({
        "season": fixtures["season"].iloc[0], "team": names,
        "matches": np.bincount(home, played, len(names)).astype("int64") + np.bincount(away, played, len(names)).astype("int64"),
        "attack": attack, "defence": defence, "home_rate": home_rate, "away_rate": away_rate,
    })


def season_strengths(matches: DataFrame, imagined: float = PRIOR) -> DataFrame:
    """``season``, ``team``, ``matches``, ``attack``, ``defence``, and the season's
    ``home_rate`` and ``away_rate``.

    Rows count if the date is readable, both goals are at least 0 and the teams
    are named and differ; repeated lines count each time.
    """
    counted = matches.select(
        season_of(match_date("Date")).alias("season"), F.col("HomeTeam").alias("home"), F.col("AwayTeam").alias("away"), "FTHG", "FTAG"
    ).where("season is not null and FTHG >= 0 and FTAG >= 0 and home != away")
    fixtures = counted.groupBy("season", "home", "away").agg(
        F.count("*").alias("played"), F.sum("FTHG").alias("home_goals"), F.sum("FTAG").alias("away_goals")
    )
    return fixtures.groupBy("season").applyInPandas(
        lambda fixtures: _fit_season(fixtures, imagined), "season int, team string, matches long, attack double, defence double, home_rate double, away_rate double"
    )


def team_strength_by_season(matches: DataFrame) -> DataFrame:
    """Attack, defence (lower is better) and their ratio for every team and season.
    Attack and defence each average 1 over the teams of a season."""
    return season_strengths(matches).select(
        "season", "team", "matches", "attack", "defence", (F.col("attack") / F.col("defence")).alias("rating")
    )


def poisson_team_strength(matches: DataFrame) -> DataFrame:
    """Attack and defence per team over all its seasons, and the home advantage.

    Every season is fitted by itself; a team's strengths are the geometric means
    over its seasons, weighted by matches.  ``attack`` above 1 scores more than
    average, ``defence`` above 1 concedes more.  ``base_log_rate`` is the logarithm
    of an average team's goals away, ``home_advantage`` what playing at home adds.
    """
    seasons = season_strengths(matches, imagined=0.1)
    n = F.col("matches")

    def mean_log(value):
        return F.sum(n * F.log(value)) / F.sum(n)

    rates = seasons.where("home_rate > 0 and away_rate > 0").agg(
        mean_log(F.col("away_rate")).alias("base"), mean_log(F.col("home_rate") / F.col("away_rate")).alias("home")
    )
    return seasons.groupBy("team").agg(F.exp(mean_log(F.col("attack"))).alias("attack"), F.exp(mean_log(F.col("defence"))).alias("defence")).select(
        "*", rates.select("base").scalar().alias("base_log_rate"), rates.select("home").scalar().alias("home_advantage")
    )
