"""The text readers agree with plain-Python statements of their rules on
many generated strings (including signs, spaces, tabs, dots, letters and
out-of-range numbers)."""

import datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from touchline.functions.parsing import dec, match_date, num

NUMBERISH = st.text(alphabet="0123456789+- .\tx", max_size=12) | st.integers(-(2 ** 40), 2 ** 40).map(str)
DATEISH = st.builds(
    lambda d, m, y: f"{d:02d}/{m:02d}/{y}",
    st.integers(0, 35), st.integers(0, 14), st.sampled_from(["09", "17", "99", "2017", "2024", "2023", "0000"]),
) | st.text(alphabet="0123456789/ ", max_size=11)


def py_num(x):
    t = x.strip(" ")
    body = t[1:] if t[:1] in ("+", "-") else t
    if not body or any(ch not in "0123456789" for ch in body):
        return None
    v = int(t)
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def py_dec(x):
    t = x.strip(" ")
    whole, dot, frac = t.partition(".")
    if not whole or any(ch not in "0123456789" for ch in whole):
        return None
    if dot and (not frac or any(ch not in "0123456789" for ch in frac)):
        return None
    return float(t)


def py_date(x):
    parts = x.split("/")
    if len(parts) != 3 or any(not p.isascii() or not p.isdigit() for p in parts):
        return None
    d, m, y = parts
    if len(d) != 2 or len(m) != 2 or len(y) not in (2, 4):
        return None
    year = 2000 + int(y) if len(y) == 2 else int(y)
    try:
        return datetime.date(year, int(m), int(d))
    except ValueError:
        return None


@settings(max_examples=25, deadline=None)
@given(st.lists(NUMBERISH, min_size=1, max_size=60))
def test_num_and_dec_follow_their_rules(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "t string").select("t", num("t"), dec("t")).collect()
    for t, n, d in rows:
        assert n == py_num(t), t
        assert d == py_dec(t), t


@settings(max_examples=25, deadline=None)
@given(st.lists(DATEISH, min_size=1, max_size=60))
def test_match_date_follows_its_rule(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "t string").select("t", match_date("t")).collect()
    for t, got in rows:
        assert got == py_date(t), t
