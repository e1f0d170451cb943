"""Sketches and the groups found with them, against full sets."""

import random

import numpy as np

from touchline.llm.setsketch import REGISTERS, may_reach, sketch, sketched_groups


def shingles(text, size=4):
    words = text.lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(texts):
    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_registers_merge_and_agree_like_the_sets():
    elements = np.random.default_rng(3).integers(0, 1 << 63, 6000, dtype=np.uint64)
    a, b = sketch(elements[:5000]), sketch(elements[1000:])
    assert (np.maximum(a, b) == sketch(elements)).all()
    assert (sketch(elements, at_once=512) == sketch(elements)).all()
    assert abs((a == b).mean() - 2 / 3) < 5 * (2 / 9 / REGISTERS) ** 0.5
    pair = [np.array([x]) for x in ((a > b).sum(), (a < b).sum(), 5000, 5000)]
    assert not may_reach(95, *pair)[0] and may_reach(65, *pair)[0]


def test_groups_equal_those_of_all_pairs(spark):
    """Made-up texts: a crowd of near copies, pairs close to the threshold on either
    side, and texts around common passages."""
    rng = random.Random(8)

    def words(n):
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    passages, base = [words(40) for _ in range(3)], words(120)
    texts = [" ".join(words(rng.randrange(10)) + rng.choice(passages) + words(rng.randrange(10))) for _ in range(150)]
    for original, copies, edits in [(base, 150, 2)] + [(words(rng.randrange(4, 200)), 4, 6) for _ in range(40)]:
        for _ in range(copies):
            copy = list(original)
            for _ in range(rng.randrange(edits + 1)):
                copy[rng.randrange(len(copy))] = "Edited"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.is_first) for r in sketched_groups(docs).collect()}
    assert got == {i: (len(shingles(t)), c, c == i) for i, (t, c) in enumerate(zip(texts, components(texts)))}


def test_odd_rows(spark):
    """Made-up rows: nulls, blanks, short texts, a repeated row and a very long text."""
    long_text = " ".join(f"w{i % 70001}" for i in range(90000))
    rows = [(5, None), (6, " \n"), (7, "Only three words"), (3, "only THREE words"), (3, "only THREE words"), (9, long_text), (8, long_text + " end"),
            (None, "one more text here")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, content string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in sketched_groups(docs).collect())
    assert got == [(0, 1, 0), (3, 1, 3), (3, 1, 3), (5, 0, 5), (6, 0, 6), (7, 1, 3), (8, 70002, 8), (9, 70001, 8)]
    assert sketched_groups(docs.where("false")).count() == 0
