"""Season replays against title chances worked out over all outcomes."""

from itertools import product

import pytest

from touchline.plans.replay import season_replay

SCHEMA = ("Div string, Date string, HomeTeam string, AwayTeam string, FTHG int, FTAG int, B365H string, B365D string, B365A string")

# Made-up matches with odds.
MATCHES = [("a", "b", 2, 0, 1.5, 4.0, 6.0), ("b", "c", 1, 1, 2.0, 3.5, 3.5), ("c", "a", 0, 1, 3.0, 3.2, 2.4), ("b", "a", 3, 1, 2.2, 3.3, 3.1),
           ("a", "c", 0, 0, 1.8, 3.4, 4.5)]


def exact_chances():
    chance = dict.fromkeys("abc", 0.0)
    for outcome in product(range(3), repeat=len(MATCHES)):
        points, likely = dict.fromkeys("abc", 0), 1.0
        for o, (home, away, _, _, *odds) in zip(outcome, MATCHES):
            likely *= 1 / odds[o] / sum(1 / x for x in odds)
            points[home] += (3, 1, 0)[o]
            points[away] += (0, 1, 3)[o]
        first = [t for t, p in points.items() if p == max(points.values())]
        for team in first:
            chance[team] += likely / len(first)
    return chance


@pytest.mark.parametrize("slice_matches", [20_000, 2])
def test_title_chances(spark, slice_matches):
    rows = [("E1", "01/09/2020", h, v, g, a, *map(str, odds)) for h, v, g, a, *odds in MATCHES]
    rows += [(None, *rows[0][1:]), ("E1", "x", *rows[0][2:]), (*rows[0][:6], "x", "1", "1"), ("E2", *rows[0][1:])]
    got = season_replay(spark.createDataFrame(rows, SCHEMA), slice_matches).collect()
    e1 = {r.team: r for r in got if r.Div == "E1"}
    assert {t: r.points for t, r in e1.items()} == {"a": 7, "b": 4, "c": 2}
    for team, chance in exact_chances().items():
        assert e1[team].title_chance == pytest.approx(chance, abs=0.03)
    odds = {h + v: [1 / x / sum(1 / y for y in o) for x in o] for h, v, _, _, *o in MATCHES}
    expected = sum(3 * odds[m][0] + odds[m][1] for m in ("ab", "ac")) + sum(3 * odds[m][2] + odds[m][1] for m in ("ca", "ba"))
    assert e1["a"].expected_points == pytest.approx(expected)
    assert sum(r.title_chance for r in e1.values()) == pytest.approx(1) and len(got) == 5


def test_points_passed_on_grow_more_slowly_than_matches(spark, monkeypatch):
    # Made-up matches: one league of 400, replayed in slices that hold 4 at the start.
    rows = [("E1", "01/09/2020", "ab"[i % 2], "ba"[i % 2], 1, 0, f"{1.5 + i / 100}", "4", "6") for i in range(400)]
    written = []

    def kept(df, session, purpose):
        written.append(df.persist())
        return written[-1]

    monkeypatch.setattr("touchline.plans.replay.cut_lineage", kept)
    got = season_replay(spark.createDataFrame(rows, SCHEMA), 4).collect()
    assert sum(r.title_chance for r in got) == pytest.approx(1)
    slices, teams, parts = 10, 2, 6
    assert written[0].count() <= slices * teams * parts
    written[0].unpersist()
