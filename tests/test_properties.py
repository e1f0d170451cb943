"""Jobs whose result cannot be stated as one SQL statement, checked against
brute-force computations, stated error bounds and algebraic laws."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from touchline import jobs
from touchline.operators.graph import connected_components, pagerank
from touchline.plans import approx, feeds, quality


def folder(name="odd"):
    return os.path.join(data_root(), name)


def _num(x):
    if x is None:
        return None
    t = x.strip(" ")
    s = t[1:] if t[:1] in "+-" else t
    if not s or not all("0" <= ch <= "9" for ch in s):
        return None
    v = int(t)
    return v if -(2 ** 31) <= v < 2 ** 31 else None


@pytest.fixture(scope="module")
def season_rows(spark):
    return [r.asDict() for r in jobs.season(spark, folder()).collect()]


def test_approx_distinct_teams_within_ten_percent(spark, season_rows):
    exact = len({r[c] for r in season_rows for c in ("HomeTeam", "AwayTeam") if r[c] is not None})
    got = jobs.approx_distinct_teams(spark, folder()).collect()[0]["teams"]
    assert abs(got - exact) <= 0.1 * exact


def test_approx_distinct_teams_empty_is_zero(spark):
    empty = jobs.season(spark, folder()).limit(0)
    assert approx.approx_distinct_teams(empty).collect()[0]["teams"] == 0


def test_goal_quantiles_within_rank_bounds(spark, season_rows):
    totals = defaultdict(list)
    for r in season_rows:
        h, a = _num(r["FTHG"]), _num(r["FTAG"])
        if r["Div"] is not None and h is not None and a is not None:
            totals[r["Div"]].append(h + a)
    got = {r["Div"]: r for r in jobs.approx_goal_quantiles(spark, folder()).collect()}
    assert set(got) == set(totals)
    for div, values in totals.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[div][col]
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert v in values
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n


def test_top_scorelines_are_the_most_frequent(spark, season_rows):
    counts = Counter()
    for r in season_rows:
        h, a = _num(r["FTHG"]), _num(r["FTAG"])
        if h is not None and a is not None:
            counts[(h, a)] += 1
    n = sum(counts.values())
    got = jobs.approx_top_scorelines(spark, folder()).collect()
    assert len(got) <= 10
    for r in got:
        assert abs(r["matches"] - counts[(r["home_goals"], r["away_goals"])]) <= 0.001 * n
    kth = sorted(counts.values(), reverse=True)[9]
    listed = {(r["home_goals"], r["away_goals"]) for r in got}
    for s, c in counts.items():
        if c > kth + 0.002 * n:
            assert s in listed


def test_match_sample_bounds_and_subset(spark, season_rows):
    sample = jobs.match_sample(spark, folder()).collect()
    again = jobs.match_sample(spark, folder()).collect()
    assert sorted(map(tuple, sample), key=str) == sorted(map(tuple, again), key=str)
    cols = ["Div", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG"]
    source = Counter(tuple(r[c] for c in cols) for r in season_rows)
    picked = Counter(tuple(r) for r in sample)
    assert all(picked[k] <= source[k] for k in picked)
    per_div = Counter(r["Div"] for r in season_rows)
    kept = Counter(r["Div"] for r in sample)
    for div, m in per_div.items():
        f = 0.01
        assert abs(kept[div] - m * f) <= 5 * math.sqrt(m * f * (1 - f)) + 5


def test_season_dedup_is_idempotent(spark):
    raw = jobs.season(spark, folder())
    once = quality.season_dedup(raw)
    twice = quality.season_dedup(once)
    assert once.count() == twice.count() == once.distinct().count()


def test_match_upsert_laws(spark):
    f = folder()
    season = jobs.season(spark, f)
    timed, untimed = jobs.feed_timed(spark, f), jobs.feed_untimed(spark, f)
    merged = feeds.match_upsert(season, timed, untimed)
    key = ["Div", "match_date", "HomeTeam", "AwayTeam"]
    fed = merged.where(F.col("origin") != "season")
    assert fed.groupBy(*key).count().where("count > 1").count() == 0
    # The latest arrival of each key wins.
    both = feeds.both_feeds_table(timed, untimed, ["Div", "Date", "HomeTeam", "AwayTeam", "arrived_at"])
    latest = feeds._keyed(both).groupBy(*key).agg(F.max("arrived_at").alias("t"))
    joined = fed.join(latest, key)
    assert joined.count() == fed.count() == latest.count()
    assert joined.where(F.col("updated_at") != F.col("t")).count() == 0
    # Merging the same feed rows again changes nothing.
    cols = ["Div", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "HTHG", "HTAG", "FTR", "source_file", "arrived_at"]
    again = feeds.merge_match_rows(merged, feeds.feed_match_rows(feeds.both_feeds_table(timed, untimed, cols)))
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0
    # An older update never replaces a newer one.
    older = fed.limit(5).withColumn("updated_at", F.col("updated_at") - F.expr("INTERVAL 1 DAY")).withColumn("FTHG", F.lit(99))
    assert feeds.merge_match_rows(merged, older).where(F.col("FTHG") == 99).count() == 0


def test_connected_components_match_union_find(spark, season_rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in season_rows:
        if r["HomeTeam"] is not None and r["AwayTeam"] is not None:
            a, b = find(r["HomeTeam"]), find(r["AwayTeam"])
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for t in list(parent):
        members[find(t)].append(t)
    want = {t: (min(ms), len(ms)) for ms in members.values() for t in ms}
    got = {r["team"]: (r["component"], r["component_size"]) for r in jobs.team_components(spark, folder()).collect()}
    assert got == want


def test_pagerank_matches_dense_power_iteration(spark):
    # A small made-up defeat graph with a node that never lost.
    links = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "c", 1.0), ("e", "e", 0.0)]
    edges = spark.createDataFrame(links, "src string, dst string, weight double")
    got = {r["node"]: r["score"] for r in pagerank(spark, edges, tol=1e-10).collect()}
    names = sorted({x for s, d, _ in links for x in (s, d)})
    idx = {k: i for i, k in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for s, d, x in links:
        w[idx[s], idx[d]] += x
    out = w.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        flow = np.array([sum(s[u] * w[u, v] / out[u] for u in range(n) if out[u] > 0) for v in range(n)])
        dangling = sum(s[u] for u in range(n) if out[u] == 0)
        s = 0.15 / n + 0.85 * flow + 0.85 * dangling / n
    for k in names:
        assert got[k] == pytest.approx(s[idx[k]], abs=1e-8)
    assert sum(got.values()) == pytest.approx(1.0)


def test_connected_components_small_graph(spark):
    edges = spark.createDataFrame([("b", "a"), ("c", "b"), ("x", "y")], "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(spark, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x"}


def test_split_shifted_files_partitions_rows(spark):
    f = folder()
    timed = jobs.feed_timed(spark, f)
    passed, quarantined = feeds.split_shifted_files(timed)
    assert passed.count() + quarantined.count() == timed.count()
    flagged = {r["source_file"] for r in feeds.shifted_layout_quarantine(timed, timed.limit(0)).collect()}
    assert {r["source_file"] for r in quarantined.select("source_file").distinct().collect()} == flagged
