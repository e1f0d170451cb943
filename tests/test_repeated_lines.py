"""Repeated lines of the season file: exact results, and single lines stay where they are."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from touchline.plans import quality
from touchline.schema import SEASON_COLUMNS, text_schema


@pytest.fixture
def lines(spark):
    # Made-up lines: single ones, copies, empty lines, and values that only change places.
    rows = [("E0", "01/09/2020", f"team {i}", "x") + (None,) * 28 for i in range(500)]
    rows += rows[:20] + rows[:5] + [(None,) * 32] * 3
    rows += [(None, "a") + (None,) * 30, ("a",) + (None,) * 31, ("",) + (None,) * 31]
    return spark.createDataFrame(rows, text_schema(SEASON_COLUMNS)), Counter(rows)


def test_duplicate_lines_counts_copies(lines):
    table, counted = lines
    want = Counter((*r[:6], n) for r, n in counted.items() if n > 1)
    assert Counter(map(tuple, quality.duplicate_lines(table).collect())) == want


def test_only_repeated_lines_are_compared_in_full(lines):
    table, counted = lines
    marks = quality._with_repeat_mark(table).groupBy(*SEASON_COLUMNS).agg(F.min("_maybe_repeated").alias("mark")).collect()
    assert all(r["mark"] for r in marks if counted[tuple(r)[:-1]] > 1)
    assert sum(r["mark"] for r in marks) < 30


def test_season_dedup_keeps_one_copy(lines):
    table, counted = lines
    once = quality.season_dedup(table)
    assert Counter(map(tuple, once.collect())) == Counter(set(counted))
    assert Counter(map(tuple, quality.season_dedup(once).collect())) == Counter(set(counted))


def test_season_dedup_shuffles_no_single_line(lines, scratch):
    table, _ = lines
    table.write.parquet(f"{scratch}/lines")
    once = quality.season_dedup(table.sparkSession.read.parquet(f"{scratch}/lines"))
    plan = once._jdf.queryExecution().optimizedPlan()
    assert plan.nodeName() == "Union" and "Aggregate" not in plan.children().head().nodeName()
