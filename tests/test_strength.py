"""Season strengths: their defining equations, known strengths recovered, and a
fit that does not converge."""

import numpy as np
import pytest

from touchline.plans import strength

SCHEMA = "Date string, HomeTeam string, AwayTeam string, FTHG int, FTAG int"


def test_strengths_meet_their_equations(spark):
    """Made-up seasons: two leagues that never meet, one without any away goal."""
    rng = np.random.default_rng(4)
    rows = []
    for season, league, away_rate in ((2020, "ab", 1.1), (2020, "xyz", 1.1), (2021, "abc", 0.0)):
        teams = [f"{c}{i}" for c in league for i in range(4)]
        rows += [(f"01/09/{season}", h, v, int(rng.poisson(1.5)), int(rng.poisson(away_rate))) for h in teams for v in teams if h != v for _ in range(2)]
    rows += [("01/09/2020", "a0", "a0", 9, 9), ("no date", "a0", "a1", 9, 9), ("01/09/2020", "a0", None, 9, 9), ("01/09/2020", "a0", "b1", -1, 9)]
    got = strength.season_strengths(spark.createDataFrame(rows, SCHEMA)).toPandas()
    for season, part in got.groupby("season"):
        a, d = (part.set_index("team")[c] for c in ("attack", "defence"))
        home_rate, away_rate = part["home_rate"].iloc[0], part["away_rate"].iloc[0]
        assert a.mean() == pytest.approx(1) and d.mean() == pytest.approx(1)
        played = [r for r in rows[:-4] if r[0].endswith(str(season))]
        assert sum(home_rate * a[h] * d[v] for _, h, v, _, _ in played) == pytest.approx(sum(r[3] for r in played))
        assert sum(away_rate * a[v] * d[h] for _, h, v, _, _ in played) == pytest.approx(sum(r[4] for r in played), rel=1e-6, abs=1e-6)
        for team in a.index:
            scored = sum(r[3] for r in played if r[1] == team) + sum(r[4] for r in played if r[2] == team)
            chances = sum(home_rate * d[r[2]] for r in played if r[1] == team) + sum(away_rate * d[r[1]] for r in played if r[2] == team)
            assert a[team] == pytest.approx((scored + 5) / (chances + 5))


def test_known_strengths_are_recovered():
    rng = np.random.default_rng(5)
    attack, defence = rng.uniform(0.5, 1.5, (2, 12))
    attack, defence = attack / attack.mean(), defence / defence.mean()
    home, away = np.nonzero(~np.eye(12, dtype=bool))
    played = np.full(len(home), 3000)
    goals = rng.poisson(played * 1.5 * attack[home] * defence[away]), rng.poisson(played * 1.1 * attack[away] * defence[home])
    a, d, home_rate, away_rate = strength.fit(home, away, played, *goals, 12)
    assert np.allclose(a, attack, rtol=0.03) and np.allclose(d, defence, rtol=0.03)
    assert home_rate == pytest.approx(1.5, rel=0.03) and away_rate == pytest.approx(1.1, rel=0.03)
    with pytest.raises(RuntimeError):
        strength.fit(home, away, played, *goals, 12, max_steps=1)
