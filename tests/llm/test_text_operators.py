"""Operators over documents against brute-force versions on small rows.

All texts, credentials and personal data here are made up for the tests."""

import os
import random
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from touchline.llm import bpe, licenses, lines, mixing, passages, pii, quality, secrets, similar

SCHEMA = "doc_id long, text string, source string, row string, n int, text_key int, `group` string"
RNG = random.Random(5)


def prose(n, rng=RNG):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


SHARED = prose(70)
BASE = prose(200)
NEAR = BASE.split()
NEAR[100] = "changed"
TEXTS = {
    0: BASE, 1: " ".join(NEAR), 2: BASE, 3: prose(30) + "\n" + SHARED, 4: SHARED + " " + prose(40), 5: "", 6: None,
    7: "one two", 8: "One  TWO", 9: "a " * 3000, 10: "x" * 5000, 11: "\n\n  \n", 12: prose(3000),
    13: "é ü ß   中文字 🙂\r\n\tEnd.",
}


def rows(texts=TEXTS.items()):
    return [(i, t, None if (i or 0) % 5 == 4 else f"s{(i or 0) % 3}", "row", 1, 2, "g") for i, t in texts]


@pytest.fixture(scope="module")
def docs(spark):
    # The row of document 2 comes twice, and one row has no id.
    return spark.createDataFrame(rows([*TEXTS.items(), (2, BASE), (None, SHARED)]), SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def operators():
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return {
        "secrets": lambda d: secrets.find_secrets(d, "source", "doc_id"), "pii": pii.find_personal_data,
        "licenses": licenses.find_licenses, "quality": quality.judge_quality, "lines": lines.drop_repeated_lines,
        "passages": passages.drop_repeated_passages, "similar": similar.similar_groups, "mixing": mixing.mix_sources,
        "bpe": lambda d: bpe.encode_documents(d, ranks),
    }


@pytest.mark.parametrize("name", operators())
def test_one_result_per_row_and_none_for_an_empty_table(spark, docs, name):
    run = operators()[name]
    assert run(docs).count() == docs.count()
    assert run(docs.where("false")).count() == 0


def windows_seen_before(texts):
    """For each document, the words and where windows of earlier documents start."""
    earlier, found = set(), {}
    for i, text in sorted(texts.items()):
        w = (text or "").encode().split()
        windows = [tuple(w[k : k + 50]) for k in range(len(w) - 49)]
        found[i] = w, {k for k, x in enumerate(windows) if x in earlier}
        earlier |= set(windows)
    return found


def test_passages_match_brute_force(docs):
    got = by_id(passages.drop_repeated_passages(docs.where("doc_id is not null")))
    for i, (w, starts) in windows_seen_before(TEXTS).items():
        gone = {k + j for k in starts for j in range(50)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].kept_text.encode() == b" ".join(x for k, x in enumerate(w) if k not in gone)


@pytest.mark.parametrize("anchor_words", [0, 3000, 10**9])
def test_a_passage_in_many_documents_amid_other_text(spark, anchor_words):
    rng = random.Random(8)
    short, long = prose(30, rng), prose(60, rng)
    texts = {i: f"{prose(rng.randint(20, 50), rng)} {long if i % 4 == 0 else short} {prose(40, rng)}" for i in range(160)}
    texts |= {200 + i: texts[i] for i in range(0, 40, 3)} | {300: "a " * 400, 301: "a " * 90, 302: None}
    found = passages.repeated_passages(spark.createDataFrame(rows(texts.items()), SCHEMA).repartition(5), anchor_words=anchor_words)
    assert {i: set(r["at"]) for i, r in by_id(found).items()} == {i: at for i, (_, at) in windows_seen_before(texts).items() if at}


def test_near_duplicates_link_and_the_first_stays(docs):
    got = by_id(similar.similar_groups(docs))
    assert {i: got[i].component_id for i in TEXTS} == {i: {1: 0, 2: 0, 8: 7}.get(i, i) for i in TEXTS}
    assert (got[5].n_shingles, got[7].n_shingles, got[9].n_shingles) == (0, 1, 1)
    kept = similar.keep_first(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([*(set(TEXTS) - {1, 2, 8}), None])


def test_lines_shared_by_enough_documents_go(spark):
    texts = [(i, f"own {i}\n Shared LINE \nown {i}\n\nrare") for i in range(12)]
    texts += [(20 + i, "rare") for i in range(3)] + [(30, None)]
    d = spark.createDataFrame(rows(texts), SCHEMA)
    got = by_id(lines.drop_repeated_lines(d.where("doc_id < 12 or doc_id > 19"), min_docs=13))
    assert got[3].kept_text == "own 3\n Shared LINE \nown 3\n" and got[20].kept_text == "" and got[30].n_lines == 1
    got = by_id(lines.drop_repeated_lines(d, min_docs=12).repartition(3))
    assert got[3].kept_text == "own 3\nown 3\n" and got[3].n_dropped == 2


def test_a_line_on_many_partitions_is_counted_as_a_whole():
    run = lambda parts, least: [list(lines._repeats(least)(iter([_Batch(p)]))) for p in parts]
    key = [(b"k", i, i, 0, 1) for i in range(6)]
    parts = run([[(b"a", 0, 0, 0, 1), *key[:3]], key[3:5], [key[5], (b"z", 0, 0, 0, 1)]], 6)
    open_rows = [r for p in parts for r in p if r[5] and r[6] is None and r[0] == b"k"]
    assert len(open_rows) == 6 and sum(r[6] for p in parts for r in p if r[6] and r[0] == b"k") == 6


class _Batch:
    def __init__(self, rows):
        self.columns = [_Column(c) for c in zip(*rows)]


class _Column(tuple):
    def to_pylist(self):
        return list(self)


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    texts = [(i, prose(rng.randint(0, 60), rng)) for i in range(300)]
    got = mixing.mix_sources(spark.createDataFrame(rows(texts), SCHEMA)).collect()
    sizes, taken = Counter(), Counter()
    for r in got:
        assert 0 <= r.taken <= 3 * r["size"] and r.taken == r.copies * r["size"]
        sizes[r.source_size, r.target] += r["size"]
        taken[r.source_size, r.target] += r.taken
    assert sum(t for _, t in sizes) == pytest.approx(sum(sizes.values()))
    assert all(abs(taken[s] - s[1]) <= 5 for s in sizes)
    assert mixing.take_copies(spark.createDataFrame(rows(texts), SCHEMA), mixing.mix_sources(
        spark.createDataFrame(rows(texts), SCHEMA))).count() == sum(r.copies for r in got if r["size"])


def test_token_ids_equal_the_public_encoder():
    tiktoken = pytest.importorskip("tiktoken")
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    public = tiktoken.Encoding("public", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    own = bpe.ByteBPE(ranks)
    rng = random.Random(1)
    texts = [t or "" for t in TEXTS.values()] + ["".join(rng.choice("acgt") for _ in range(4000)), "ab" * 999 + "é" * 700]
    for text, ids in zip(texts, own.encode_batch(texts), strict=True):
        assert memoryview(ids).cast("I").tolist() == public.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_secrets_by_ownership(spark):
    live, example = "q7Rt9ZpLw2XcVb8NmK4s", "Ex4mpleT0kenF0rDocs9Aa"
    texts = [(0, f"é key {live} end"), (1, f'API_KEY = "abcd1234" {example}'), (2, example), (3, "token: short"), (4, "0" * 40)]
    got = by_id(secrets.find_secrets(spark.createDataFrame(rows(texts), SCHEMA), "source", "doc_id"))
    assert [tuple(s) for s in got[0].added_spans] == [(6, 3, 26)]
    assert [tuple(s) for s in got[1].rule_spans] == [(0, 0, 19)] and got[1].added_spans == [] and got[1].n_shared == 1
    assert got[3].rule_spans == [] and [s.kind for s in got[4].rule_spans] == [2]


def test_values_of_rules_are_counted_over_owners(spark):
    key, digits = "AKIA" + "Q7" * 8, "0f" * 16
    texts = [(0, "password=hunter2hunter2"), (1, "the Secret: 'hunter2hunter2'."), (2, f"token = onlyhere99. {key}"), (3, digits), (4, digits)]
    got = by_id(secrets.find_secrets(spark.createDataFrame(rows(texts), SCHEMA), "source", "doc_id"))
    assert [tuple(s) for s in got[0].shared] == [(0, 0, 23, 2, 2)] and got[0].specific == []
    assert [tuple(s) for s in got[1].shared] == [(4, 0, 27, 2, 2)]
    assert [tuple(s) for s in got[2].specific] == [(0, 0, 19, 1, 1), (20, 1, 40, 1, 1)] and got[2].shared == []
    assert [s.owners for s in got[3].shared] == [2] and len(got[3].rule_spans) == 1 and got[3].added_spans == []


def test_a_secret_repeated_by_its_owner_stays_specific(spark):
    live = "q7Rt9ZpLw2XcVb8NmK4s"
    texts = [(3 * i, f"key {live}" if i % 5 else f"token={live}") for i in range(9) if i not in (3, 8)]
    got = by_id(secrets.find_secrets(spark.createDataFrame(rows(texts), SCHEMA).withColumn("source", F.lit("one")), "source", "doc_id"))
    assert all([(s.owners, s.repositories) for s in r.specific] == [(1, 7)] and r.n_shared == 0 for r in got.values())
    assert [tuple(s) for s in got[3].added_spans] == [(4, 3, 24)]


def test_personal_data_by_patterns_and_contexts(spark):
    texts = [(i, f"é call tel +49 555 12{i:02d} 345 now") for i in range(12)]
    texts += [(20, "tel 0555 123 456"), (21, "ip 10.0.0.256 1.2.3.4 card 4111 1111 1111 1111 or 4111 1111 1111 1112"),
              (22, "a@b.c_d@e.f x@y " + "a" * 3000), (23, "1." * 4000)]
    got = by_id(pii.find_personal_data(spark.createDataFrame(rows(texts), SCHEMA)))
    assert [tuple(s) for s in got[3].pattern_spans] == [(11, 3, 27)]
    assert [tuple(s) for s in got[20].added_spans] == [(4, 4, 16)]
    assert [(s.kind, s.start) for s in got[21].pattern_spans] == [(1, 14), (2, 27)]
    assert [(s.start, s.end) for s in got[22].pattern_spans] == [(0, 5), (5, 11)]


def test_contexts_of_mostly_unseen_identifiers_count(spark):
    texts = [(i, f"tel +49 555 12{i:02d} 345") for i in range(50)] + [(100 + i, f"tel 0555 77{i:02d} 12") for i in range(150)]
    texts += [(300 + i, f"my passport number C{i:02d}X00T47 is new") for i in range(20)]
    texts += [(400 + i, f"my passport number +49 555 12{i:02d} 345 is new") for i in range(6)]
    texts += [(500, "pay DE89 3704 0044 0532 0130 00 now"), (501, "pay DE88 3704 0044 0532 0130 00 now"), (502, "tel 12.03.2020")]
    texts += [(600 + i, f"order 88{i:02d}123 " + ("+49 555 9999 123" if i < 2 else "")) for i in range(30)]
    got = by_id(pii.find_personal_data(spark.createDataFrame(rows(texts), SCHEMA)))
    assert all([s.kind for s in got[100 + i].added_spans] == [4] for i in range(150))
    assert all([tuple(s) for s in got[300 + i].added_spans] == [(19, 5, 28)] for i in range(20))
    assert [tuple(s) for s in got[500].added_spans] == [(4, 5, 31)] and got[501].added_spans == got[502].added_spans == []
    assert all(got[600 + i].added_spans == [] for i in range(30))


def test_licenses_as_whole_texts(spark):
    mit = dict(licenses.known_licenses()[::-1])
    full = next(t for i, t in licenses.known_licenses() if i == "MIT" and len(t) > 500)
    other = re.sub("Copyright.*", "COPYRIGHT 2020 Some Body", full.upper()).replace(",", " ;")
    texts = [(0, other), (1, "Words.\nreleased under the MIT licence\nmore"), (2, full[:400]), (3, None)]
    got = by_id(licenses.find_licenses(spark.createDataFrame(rows(texts), SCHEMA)))
    assert mit and got[0].document_license == "MIT" and got[1].notices == ["MIT"] and got[1].n_notice_lines == 1
    assert got[2].document_license is None and got[2].notices == [] and got[3].notices == []
    assert all(re.search(licenses.SIGNAL[4:], t, re.I) or "SPDX" in t for _, t in licenses.known_licenses())


def test_own_texts_are_found_whatever_they_say(spark):
    own = [("Own-1.0", "Do as you please,\nbut be kind."), ("Nothing", " ... ")]
    texts = [(0, "do AS you please but be kind"), (1, "x\nDo as you please, but be kind!\n"), (2, "..."), (3, ""), (4, None), (5, "MIT License")]
    got = by_id(licenses.find_licenses(spark.createDataFrame(rows(texts), SCHEMA), own))
    assert [got[i].document_license for i in range(6)] == ["Own-1.0", None, None, None, None, None]
    assert [got[i].notices for i in range(6)] == [["Own-1.0"], ["Own-1.0"], [], [], [], []]


def test_common_licence_files_are_known(spark):
    wanted = {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0", "BSD-3-Clause"}
    whole = [(i, t) for i, t in licenses.known_licenses() if len(t) > 500]
    assert wanted <= {i for i, _ in whole}
    # Other line breaks, where no copyright line is merged with others.
    wrap = lambda part: part if re.search(r"(?im)^\s*copyright ([(\[<]|the reg)", part) else textwrap.fill(" ".join(part.split()), 47)
    texts = [t for _, t in whole] + ["\n\n".join(map(wrap, re.split(r"\n\s*\n", t))) for _, t in whole]
    bsd = next(t for i, t in whole if i == "BSD-3-Clause" and "name of the copyright holder" in t)
    texts += [bsd.replace("name of the copyright holder", "name of Some Project"), bsd.replace("endorse", "praise")]
    got = by_id(licenses.find_licenses(spark.createDataFrame(rows(enumerate(texts)), SCHEMA)))
    assert [got[i].document_license for i in range(len(texts))] == [i for i, _ in whole] * 2 + ["BSD-3-Clause", None]


def test_quality_keeps_prose_and_rejects_noise(spark):
    good = prose(60) + ".\nHome | Login | Search\n" + prose(40) + "."
    noise = " ".join(w + "###" for w in prose(60).split())
    d = spark.createDataFrame(rows([(0, good), (1, noise), (2, "a b c d e f g " * 9), (3, None)]), SCHEMA)
    got = by_id(quality.judge_quality(d))
    assert got[0].kept and "Login" not in got[0].cleaned_text and got[0].n_lost_words == 5
    assert not got[1].kept and not got[1].base_failed and got[2].base_failed and got[3].n_words == 0
    kept = quality.clean_documents(d)
    assert kept.columns == d.columns and [r.doc_id for r in kept.collect()] == [0]


def test_lines_of_rows_with_clashing_columns(docs):
    got = lines.without_repeated_lines(docs, min_docs=2)
    assert got.columns == docs.columns and got.where(F.col("row") != "row").count() == 0


def test_menus_and_labels_go_in_any_language(spark):
    text = "\n".join([
        "Startseite | Über uns | Impressum", prose(20) + ".", "Kontakt", "Anmelden", "Hilfe", "Warenkorb", "", prose(20) + ".",
        "mehr lesen", prose(20) + ".", "mehr lesen", prose(20) + ".", "mehr lesen", "Kurz, aber gut.", "Überschrift", prose(20) + ".",
    ])
    got = by_id(quality.judge_quality(spark.createDataFrame(rows([(0, text)]), SCHEMA)))[0]
    left = [line for line in got.cleaned_text.split("\n") if len(line.split()) < 20]
    assert got.kept and left == ["", "Kurz, aber gut.", "Überschrift"] and got.n_lost_words == 16
