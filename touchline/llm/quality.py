"""Line-first quality cleaning.

Each line is judged by punctuation, navigation and boilerplate rules; lines
that fail are removed, and a document that loses too large a share of its
words is rejected.  Most rules look at how lines end, how they are divided and
whether they come back, which works in any language; word lists only add to
them for English.  Whole-text measures (length, repeated
five-word windows) reject documents beforehand.
"""

import re
from collections import Counter
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.text import map_rows, utf8

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"

# Words that make up menus and page controls.
NAVIGATION = frozenset(
    b"home menu login logout register search next previous back top share print sitemap help faq contact about "
    b"news blog shop cart prev more skip navigation sign in up out us".split()
)
# Lower-case phrases that mark a line as page furniture.
BOILERPLATE = (
    b"all rights reserved", b"terms of use", b"terms of service", b"privacy policy", b"cookie policy",
    b"we use cookies", b"enable javascript", b"click here", b"subscribe to our newsletter", b"powered by",
)

# What closes a sentence or a part of one, and what stands between the items of a menu.
CLOSING = tuple(x.encode() for x in ".!?:;,…\"')”’»。！？；：，、」")
DIVIDERS = re.compile("[|]|·|•|»|›".encode())


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules; shares are percentages of a line's or a text's words."""

    min_words: int = 10
    max_repeated: int = 20
    max_marks: int = 30
    few_marks: int = 2
    menu_words: int = 8
    boilerplate_words: int = 15
    item_words: int = 3
    list_lines: int = 4
    furniture_times: int = 3
    max_lost: int = 50


def line_fails(line: bytes, rules: QualityRules) -> bool:
    """Whether a line that has words is noise, a menu or boilerplate.

    Noise: more than ``few_marks`` symbols or exclamation marks, and more
    than ``max_marks`` of them per hundred words.  Menu: at least three items of
    up to ``item_words`` words between dividers, or at least two words, all of
    them navigation words.  Boilerplate: a short line holding one of
    the known phrases.
    """
    words = line.split()
    marks = len(line) - len(line.translate(None, SYMBOLS + b"!"))
    if marks > rules.few_marks and 100 * marks > rules.max_marks * len(words):
        return True
    if len(words) > rules.boilerplate_words:
        return False
    parts = [n for n in (len(x.split()) for x in DIVIDERS.split(line)) if n]
    if len(parts) >= 3 and max(parts) <= rules.item_words and not line.rstrip().endswith(CLOSING):
        return True
    low = line.lower()
    items = [w for w in (x.strip(b"|>.:-") for x in low.split()) if w]
    if 2 <= len(items) <= rules.menu_words and all(w in NAVIGATION for w in items):
        return True
    return any(p in low for p in BOILERPLATE)


def page_furniture(lines: list[bytes], rules: QualityRules) -> set[int]:
    """Places in ``lines``, which all have words, of menus written one item a
    line and of labels that come back all over a page.

    Both consist of lines of up to ``item_words`` words that close no sentence:
    ``list_lines`` or more different ones in a row, or one that occurs
    ``furniture_times`` or more.
    """
    short = [i for i, x in enumerate(lines) if len(x) < 200 and len(x.split()) <= rules.item_words and not x.rstrip().endswith(CLOSING)]
    if len(short) < min(rules.list_lines, rules.furniture_times):
        return set()
    times = Counter(lines[i].strip() for i in short)
    found = {i for i in short if times[lines[i].strip()] >= rules.furniture_times}
    for _, run in groupby(enumerate(short), key=lambda p: p[1] - p[0]):
        places = [i for _, i in run]
        if len({lines[i].strip() for i in places}) >= rules.list_lines:
            found.update(places)
    return found


def repeated_words(words: list[bytes], size: int = 5) -> int:
    """Words inside a window of ``size`` words that occurs twice or more."""
    windows = list(zip(*(words[i:] for i in range(size))))
    if len(set(windows)) == len(windows):
        return 0
    count = Counter(windows)
    covered = end = 0
    for i, window in enumerate(windows):
        if count[window] > 1:
            covered += i + size - max(i, end)
            end = i + size
    return covered


def measure(text: bytes, rules: QualityRules) -> tuple:
    """The columns of ``judge_quality`` after ``doc_id`` for one text."""
    words = text.split()
    n = len(words)
    packed = text.translate(None, SPACE)
    n_symbols = len(packed) - len(packed.translate(None, SYMBOLS))
    seen: set[bytes] = set()
    n_dup = lost = 0
    kept_lines = []
    lines = text.split(b"\n")
    furniture = page_furniture([x for x in lines if x.strip()], rules)
    place = -1
    for line in lines:
        size = len(line.split())
        if size:
            place += 1
            n_dup += line in seen
            seen.add(line)
            if place in furniture or line_fails(line, rules):
                lost += size
                continue
        kept_lines.append(line)
    repeated = repeated_words(words)
    failed = n < rules.min_words or 100 * repeated > rules.max_repeated * n
    kept = not failed and 100 * lost <= rules.max_lost * n
    cleaned = b"\n".join(kept_lines)
    return n, len(packed.decode()), n_symbols, n_dup, repeated, failed, kept, lost, cleaned.decode()


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``; others are ignored).

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words``,
    ``base_failed`` (too short or too repetitive), ``kept``, ``n_lost_words``
    (words in lines that fail) and ``cleaned_text``.  Null and empty texts
    have no words and fail.
    """
    return map_rows(
        docs.select("doc_id", "text"),
        lambda b: ((i, *measure(t, rules)) for i, t in zip(b.column(0).to_pylist(), utf8(b.column(1)))),
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, n_lost_words long, cleaned_text string",
        chunk=500,
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs`` that are kept, all columns as they were but for
    ``text``, which loses the lines that fail."""
    place = docs.columns.index("text")

    def clean(batches):
        for batch in batches:
            judged = [measure(t, rules) for t in utf8(batch.column(place))]
            texts = pa.array([j[-1] for j in judged], batch.schema.field(place).type)
            yield batch.set_column(place, batch.schema.field(place), texts).filter(pa.array([j[6] for j in judged], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)
