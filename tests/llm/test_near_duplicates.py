"""Near duplicates against a comparison of all pairs."""

import random

from touchline.llm.similar import similar_groups


def shingles(text: str, size: int = 5) -> set[tuple[str, ...]]:
    words = text.split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(texts: list[str]) -> list[int]:
    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_groups_equal_those_of_all_pairs(spark):
    """Made-up texts of random words: short ones around a few common passages,
    most of them close to the threshold on either side, and edited copies."""
    rng = random.Random(5)

    def words(n):
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    passages = [words(50) for _ in range(3)]
    texts = [" ".join(words(rng.randrange(14)) + rng.choice(passages) + words(rng.randrange(14))) for _ in range(250)]
    for _ in range(40):
        base = words(rng.randrange(5, 200))
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs).collect()}
    wanted = {i: (len(shingles(t)), c) for i, (t, c) in enumerate(zip(texts, components(texts)))}
    assert got == wanted
    assert 20 < len(set(components(texts))) < len(texts)
