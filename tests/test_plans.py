"""Plan shapes: reports scan once, read only their columns, combine
aggregates map-side and keep Python out of batch plans."""

import os
import re

import pytest

from tests.conftest import data_root
from touchline import jobs



def plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def nodes(text, name):
    """Number of plan nodes called ``name`` (one detail entry per node)."""
    return len(re.findall(rf"^\(\d+\) {name}", text, flags=re.M))


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def test_team_losses_scans_once_and_pushes_the_team_test(spark, folder, capsys):
    text = plan(jobs.team_losses(spark, folder), capsys)
    assert nodes(text, "Scan parquet") == 1
    assert "Or(EqualTo(HomeTeam,Reading),EqualTo(AwayTeam,Reading))" in text


def test_result_pivot_shuffles_once_after_a_partial_aggregate(spark, folder, capsys):
    text = plan(jobs.result_pivot(spark, folder), capsys)
    assert nodes(text, "Exchange") == 1
    assert "partial_count" in text


def test_team_list_reads_one_column(spark, folder, capsys):
    text = plan(jobs.team_list(spark, folder), capsys)
    assert "ReadSchema: struct<HomeTeam:string>" in text


@pytest.mark.parametrize("name", [
    "team_record", "league_table", "team_form_last5", "longest_unbeaten_run", "column_quality_profile",
    "result_audit", "goal_bands", "head_to_head", "match_upsert",
])
def test_batch_jobs_stay_in_the_jvm(spark, folder, capsys, name):
    text = plan(getattr(jobs, name)(spark, folder), capsys)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text


def test_per_team_aggregates_combine_before_the_shuffle(spark, folder, capsys):
    text = plan(jobs.team_record(spark, folder), capsys)
    assert "partial_count" in text and "partial_sum" in text
