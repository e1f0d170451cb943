"""Secret scanning with corpus-wide ownership frequency.

Pattern rules find assignments, cloud access keys and long hex strings.
Their values are candidates, and so is every random-looking token beyond them.
What separates a live credential from an example is who has it: a value copied
through many owners is documentation, one that stays with a single owner is
likely real, in however many repositories that owner repeats it.  Candidate
digests are therefore counted over the distinct owners and repositories of the
whole corpus, and every finding is reported as specific to an owner or shared.
"""

import hashlib
import math
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.text import map_rows
from touchline.operators.lineage import cut_lineage

KINDS = ("assign", "access", "hex", "token")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of what the pattern rules find, sorted; ``kind``
    is an index into ``KINDS``.  An assigned value has 8 characters or more."""
    found = []
    low = text.lower()
    if any(w in low for w in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def looks_random(token: str, min_bits: float = 3.5) -> bool:
    """Upper case, lower case and digits, and many different characters."""
    if not (re.search("[0-9]", token) and re.search("[a-z]", token) and re.search("[A-Z]", token)):
        return False
    n = len(token)
    return -sum(c / n * math.log2(c / n) for c in Counter(token).values()) >= min_bits


def token_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Random-looking tokens that overlap nothing in ``taken``."""
    found, i, reach = [], 0, 0
    for m in TOKEN.finditer(text):
        while i < len(taken) and taken[i][0] < m.end():
            reach = max(reach, taken[i][2])
            i += 1
        if reach <= m.start() and looks_random(m[0]):
            found.append((m.start(), 3, m.end()))
    return found


def secret_value(text: str, start: int, kind: int, end: int) -> str:
    """The credential in a span: of an assignment the assigned value alone,
    without the full stop of a sentence."""
    return ASSIGN.match(text, start, end)[2].rstrip(".") if kind == 0 else text[start:end]


def find_secrets(docs: DataFrame, owner: str, repository: str, max_owners: int = 1) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text`` and the two columns
    that name a row's owner and repository).

    ``rule_spans`` and ``added_spans`` are arrays of ``start, kind, end`` in
    code points, by start and then kind, ``kind`` being an index into
    ``KINDS``.  ``specific`` and ``shared`` split all findings, those of the
    rules and random-looking tokens, by who has their value: it is specific
    with at most ``max_owners`` owners in the corpus.  Both add ``owners`` and ``repositories``, the numbers of those
    that have the value.  ``added_spans`` are the specific tokens, ``n_shared``
    counts the shared findings.  A null owner or repository counts as one of
    its own.  Null texts hold nothing.
    """

    def rows_of(batch):
        for doc_id, text, who, where in zip(*(c.to_pylist() for c in batch.columns)):
            text = text or ""
            rules = rule_spans(text)
            spans = rules + token_spans(text, rules)
            digests = [hashlib.blake2b(secret_value(text, *s).encode(), digest_size=16).digest() for s in spans]
            yield doc_id, who, where, rules, [(*s, d) for s, d in zip(spans, digests)]

    span = "start: int, kind: int, end: int"
    scanned = map_rows(
        docs.select(
            "doc_id", "text", F.col(owner).cast("string").alias("owner"), F.col(repository).cast("string").alias("repository")
        ), rows_of,
        f"doc_id long, owner string, repository string, rule_spans array<struct<{span}>>, "
        f"candidates array<struct<{span}, digest: binary>>",
    ).withColumn("row", F.monotonically_increasing_id())
    scanned = cut_lineage(scanned, docs.sparkSession, "secret-candidates")
    candidates = scanned.select("row", "owner", "repository", F.explode("candidates").alias("c")).select("*", "c.digest")
    # Distinct places first: a value that a third of the corpus holds is then one row per task and place.
    known = (
        candidates.select("digest", "owner", "repository").distinct()
        .groupBy("digest", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("digest").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    specific = F.col("owners") <= max_owners
    finding = F.struct("c.start", "c.kind", "c.end", "owners", "repositories")
    judged = candidates.join(known, "digest").groupBy("row").agg(
        F.sort_array(F.collect_list(F.when(specific, finding))).alias("specific"),
        F.sort_array(F.collect_list(F.when(~specific, finding))).alias("shared"),
    )
    none = F.expr(f"cast(array() as array<struct<{span}, owners: long, repositories: long>>)")
    tokens = F.filter("specific", lambda s: s["kind"] == KINDS.index("token"))
    return scanned.join(judged, "row", "left").select(
        "doc_id", "rule_spans", F.coalesce("specific", none).alias("specific"), F.coalesce("shared", none).alias("shared")
    ).withColumn(
        "added_spans", F.transform(tokens, lambda s: F.struct(*(s[x].alias(x) for x in ("start", "kind", "end")))),
    ).withColumn("n_shared", F.size("shared").cast("long"))
