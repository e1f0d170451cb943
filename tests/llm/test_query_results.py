"""Registered results against plain versions of the same rules, over one small table.

All texts, credentials and personal data here are made up for the tests."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from touchline.llm import queries

SPACE = " \t\n\x0b\x0c\r"
PIECES = [
    'api_key = "abcd1234-x"', "Password: short", "token=aaaaaaaa.bbb", "AKIAQ7Q7Q7Q7Q7Q7Q7", "AKIA123", "0f" * 17, "0f" * 15,
    "mail a.b+c@d-e.example.org,", "x@y", "10.0.0.255", "10.0.0.256", "1.2.3.4.5.6.7.8", "4111 1111-1111 1111", "4111 1111 1111 1112",
    "+49 (555) 12.34-567", "+49 555", "é 🙂 ß", "#*$%&|<>", " ", "\n", "\n\n", " \n\t", "\r\n", "one two three four five",
    "\nA shared LINE \n", "\n a Shared line\n", "word", "Ende.", "{}", "\x0b\x0c",
]


def made_up_texts() -> dict[int, str | None]:
    rng = random.Random(11)
    texts = {i: " ".join(rng.choice(PIECES) for _ in range(rng.randrange(40))) for i in range(90)}
    return texts | {90: None, 91: "", 92: "\n", 93: "x" * 5000, 94: "same words here again now " * 30}


TEXTS = made_up_texts()
SOURCES = {i: [None, "b", "a", "ä", "Z"][min(i % 9, 4)] for i in TEXTS}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", SOURCES[i], len(t or "")) for i, t in TEXTS.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


def results(df):
    found = {r["doc_id"]: r for r in df.collect()}
    assert found.keys() == TEXTS.keys()
    return found


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def check_spans(row, kinds: dict[str, list[tuple[int, int]]]):
    spans = sorted((start, k, end) for k, found in enumerate(kinds.values()) for start, end in found)
    names = [f"{list(kinds)[k]}:{start}:{end}" for start, k, end in spans]
    assert [row[f"n_{kind}"] for kind in kinds] == [len(found) for found in kinds.values()]
    assert row["base_sha256"] == digest(",".join(names))
    assert not Counter(names) - Counter(row["spans"].split(","))


def test_secrets(spark, folder):
    assign = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for i, row in results(queries.secret_scan(spark, folder)).items():
        text = TEXTS[i] or ""
        check_spans(row, {
            "assign": [m.span() for m in re.finditer(assign, text) if len(m[1]) >= 8],
            "access": [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16],
            "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32],
        })


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def test_personal_data(spark, folder):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    for i, row in results(queries.personal_data(spark, folder)).items():
        text = TEXTS[i] or ""
        check_spans(row, {
            "email": [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)],
            "ip": [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) <= 255 for p in m[0].split("."))],
            "card": [m.span() for m in re.finditer(r"[0-9]([ -]?[0-9])+", text) if 14 <= len(digits(m)) <= 19 and passes_luhn(digits(m))],
            "phone": [m.span() for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15],
        })


def test_line_dedup(spark, folder):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))
    holders = Counter(k for t in TEXTS.values() for k in {key(line) for line in (t or "").split("\n")})
    for i, row in results(queries.line_dedup(spark, folder)).items():
        lines = (TEXTS[i] or "").split("\n")
        kept = [line for line in lines if not key(line) or holders[key(line)] < 10]
        assert (row.n_lines, row.n_dropped, row.kept_sha256) == (len(lines), len(lines) - len(kept), digest("\n".join(kept)))
    assert holders["a shared line"] >= 10


def test_quality(spark, folder):
    for i, row in results(queries.quality_verdicts(spark, folder)).items():
        text, own = TEXTS[i] or "", words(TEXTS[i])
        lines = [line for line in text.split("\n") if words(line)]
        windows = [tuple(own[k : k + 5]) for k in range(len(own) - 4)]
        times = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(5)})
        failed = len(own) < 10 or 100 * repeated > 20 * len(own)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed)
        assert not (failed and row.kept)


def wanted_shares(sizes: dict[str | None, int]) -> dict[str | None, float]:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + k % 3 for k, s in enumerate(order)}
    full: set[str | None] = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in order if s not in full)
        target = {s: 3 * sizes[s] if s in full else left * weight[s] / open_weight for s in order}
        above = {s for s in order if s not in full and target[s] > 3 * sizes[s]}
        if not above:
            return target
        full |= above


def test_source_mix(spark, folder):
    sizes, taken = Counter(), Counter()
    found = results(queries.source_mix(spark, folder))
    for i, row in found.items():
        sizes[SOURCES[i]] += len(words(TEXTS[i]))
        taken[SOURCES[i]] += row.taken
        assert row["size"] == len(words(TEXTS[i])) and 0 <= row.taken <= 3 * row["size"]
    target = wanted_shares(sizes)
    longest = max(r["size"] for r in found.values())
    for i, row in found.items():
        assert row.source_size == sizes[SOURCES[i]] and row.target == pytest.approx(target[SOURCES[i]])
        assert abs(taken[SOURCES[i]] - row.target) <= longest
