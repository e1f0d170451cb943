"""Text readers on hand-made odd values."""

import datetime

import pytest
from pyspark.sql import functions as F

from touchline.functions.parsing import dec, goal_band, match_date, num, season_of


@pytest.mark.parametrize("text,value", [
    ("2", 2), (" 2 ", 2), ("+1", 1), ("-3", -3), ("007", 7), ("2147483647", 2147483647),
    ("2147483648", None), ("99999999999", None), ("2.0", None), ("1.5", None), ("x", None),
    ("NA", None), ("-", None), ("one", None), ("", None), (None, None), ("2\n", None), ("\t2", None),
    ("+", None), ("１", None),
])
def test_num(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(num("t")).collect()[0][0]
    assert got == value


@pytest.mark.parametrize("text,value", [
    ("2.1", 2.1), ("41", 41.0), (" 3.50 ", 3.5), ("-2.1", None), ("+2", None), (".5", None),
    ("5.", None), ("x", None), (None, None), ("1e3", None),
])
def test_dec(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(dec("t")).collect()[0][0]
    assert got == value


@pytest.mark.parametrize("text,value", [
    ("05/08/2022", datetime.date(2022, 8, 5)), ("09/03/09", datetime.date(2009, 3, 9)),
    ("31/02/2020", None), ("29/02/2024", datetime.date(2024, 2, 29)), ("29/02/23", None),
    ("1/2/2020", None), ("2020-01-01", None), (" 01/01/2020", None), (None, None),
])
def test_match_date(spark, text, value):
    got = spark.createDataFrame([(text,)], "t string").select(match_date("t")).collect()[0][0]
    assert got == value


def test_season_starts_in_july(spark):
    df = spark.createDataFrame(
        [(datetime.date(2024, 6, 30),), (datetime.date(2024, 7, 1),)], "d date"
    )
    assert [r[0] for r in df.select(season_of("d")).collect()] == [2023, 2024]


def test_goal_band_labels(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (3,), (4,), (None,)], "t int")
    got = [r[0] for r in df.select(goal_band("t")).collect()]
    assert got == ["well", "well", "very good", "very good", "amazing", "amazing"]
    got = [r[0] for r in df.select(goal_band(F.col("t"), None)).collect()]
    assert got[-1] is None
