"""Repeated lines against a count over all documents, with texts that stay whole."""

from collections import Counter

from touchline.llm.lines import without_repeated_lines


def test_texts_equal_those_of_a_count(spark):
    """Made-up texts: a few common lines in different spellings, nulls and a repeated row."""
    texts = [f"own line {i}\n" + ("  Common LINE \nmore" if i % 3 else "common line") for i in range(30)] + [None, "", "all own\n\nwords"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x"), (None, "common line", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep string").repartition(4)
    found = Counter(key for key in (k for t in {(i, t) for i, t, _ in rows} for k in {x.strip().lower() for x in (t[1] or "").split("\n")}) if key)

    def kept(text):
        return text and "\n".join(x for x in text.split("\n") if found[x.strip().lower()] < 10)

    got = sorted(map(repr, (tuple(r) for r in without_repeated_lines(docs).collect())))
    assert got == sorted(repr((i, kept(t), k)) for i, t, k in rows)
    assert without_repeated_lines(docs.where("false")).count() == 0
