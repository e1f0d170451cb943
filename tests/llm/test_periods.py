"""Periodic runs against a search by every period."""

import random

import pytest

from touchline.llm.periods import find_runs, periodic_runs


def runs_by_period(words, exponent, min_words):
    n, found = len(words), []
    for q in range(1, n):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            length = end - start
            stretch = words[start:end]
            primitive = not any(q % d == 0 and stretch[d:] == stretch[:-d] for d in range(1, q))
            if length >= max(min_words, exponent * q) and end > start + q and primitive:
                found.append((start, length, q))
            start = end - q + 1
    return sorted(found)


@pytest.mark.parametrize("exponent,min_words", [(4, 6), (2, 2), (3, 9)])
def test_runs_equal_those_of_every_period(exponent, min_words):
    rng = random.Random(exponent)
    for _ in range(600):
        words = []
        for _ in range(rng.randrange(6)):
            words += [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(1, 6))] * rng.randrange(1, 8)
        assert find_runs(words, exponent, min_words) == runs_by_period(words, exponent, min_words)


def test_long_text_and_odd_rows(spark):
    """Made-up texts: a long one of 30 equal parts, nulls, blanks and a repeated row."""
    part = " ".join(f"w{i}" for i in range(700))
    rows = [(1, "\n".join([part] * 30), "x"), (2, None, "x"), (3, " \t\n", "x"), (4, "so so so so so so it is", "x"),
            (4, "so so so so so so it is", "x"), (None, "a b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(((r.doc_id or 0, [tuple(x) for x in r.runs], r.strongest and tuple(r.strongest), r.collapsed_text) for r in periodic_runs(docs).collect()))
    so = (4, [(0, 6, 1)], (0, 6, 1), "so it is")
    assert got == [(0, [], None, "a b"), (1, [(0, 21000, 700)], (0, 21000, 700), part), (2, [], None, ""), (3, [], None, ""), so, so]
    assert periodic_runs(docs.where("false")).count() == 0
