"""Licence detection by canonical digest.

A licence text is recognised only as a whole: case, punctuation, copyright
lines and equivalent spellings are normalised away, and the digest of what is
left is joined to the digests of known texts.  Two kinds of whole texts are
looked up: a document itself (a licence file) and each of its lines (a notice
in a longer document).  Everything runs as built-in Spark expressions.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that mean the same in licence texts, and the one to use.
EQUIVALENT = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "organisation": "organization", "favour": "favor", "whilst": "while", "per cent": "percent",
    "noninfringement": "non infringement", "copyright owner": "copyright holder",
    "copyright owners": "copyright holders", "http": "https",
    # A licence may name its project here, and older copies have older addresses.
    r"neither the names? of (?:[\p{L}\p{N}]++ ){1,12}?nor the names of (?:its )?contributors":
        "neither the name of the copyright holder nor the names of its contributors",
    r"(?:51 franklin st(?:reet)?(?: fifth floor)?|59 temple place(?: suite 330)?|675 mass ave) (?:boston|cambridge) ma [0-9]{5}(?: [0-9]{4})?(?: usa)?":
        "foundation address",
}
# A line that only states who holds the copyright, and no sentence of a licence that breaks there.
COPYRIGHT_LINE = (
    r"(?im)^[^\S\n]*(?:copyright\b(?![^\S\n]*(?:$|[.,;:\"]|(?:holder|owner|notice|disclaimer|interest|law|licen[cs]e|permission|"
    r"statement|treaty|doctrine)|(?:and|are|if|of|on|or|resulting|the software|the library)\b))"
    r"|\(c\)(?![^\S\n]*(?:you|under|representations|the licen[cs]es)\b)|©)[^\n]*$"
)
# What follows in a licence's file explains how to apply it, and is often left out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
# Every text of ``known_licenses`` holds one of these, so other texts need no digest.
SIGNAL = r"(?i)licen[cs]|permission|warrant|rights reserved|public domain"


def canonical(text: Column) -> Column:
    """Lower-case words and numbers with single spaces and usual spellings,
    without copyright lines."""
    plain = F.lower(F.regexp_replace(text, COPYRIGHT_LINE, " "))
    plain = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]++", " "))
    for spelling, usual in EQUIVALENT.items():
        plain = F.regexp_replace(plain, rf"\b{spelling}\b", usual)
    return plain


def known_licenses() -> list[tuple[str, str]]:
    """SPDX identifiers and texts: one file per full text, and ``notices.txt``
    with an identifier, a tab and a one-line notice per line.

    What follows ``@`` in a file's name tells texts of one licence apart.  The
    text of a GNU licence can't say whether later versions are allowed; it
    counts as ``-only``."""
    folder = Path(__file__).with_name("license_texts")
    texts = [(p.stem.split("@")[0], p.read_text("utf-8")) for p in sorted(folder.glob("*.txt")) if p.stem != "notices"]
    texts += [(i, t[: t.index(END_OF_TERMS) + len(END_OF_TERMS)]) for i, t in texts if END_OF_TERMS in t]
    notices = (folder / "notices.txt").read_text().splitlines()
    return texts + [tuple(line.split("\t", 1)) for line in notices]


def known_digests(spark: SparkSession, known: list[tuple[str, str]]) -> DataFrame:
    """``digest`` and ``license``, one row per known canonical text.

    The digests are computed at once, so that plans don't carry the texts."""
    table = lambda names, found: spark.range(1).select(
        F.inline(F.array(*(F.struct(*(F.lit(x).alias(n) for n, x in zip(names, row))) for row in found)))
    )
    digests = (
        table(("license", "text"), known).withColumn("text", canonical(F.col("text"))).where("text != ''")
        .groupBy(F.sha2("text", 256).alias("digest")).agg(F.min("license").alias("license")).collect()
    )
    return table(("digest", "license"), digests)


def find_licenses(docs: DataFrame, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``).

    ``document_license`` is set when the whole text is a known licence;
    ``notices`` lists the licences named by whole lines, in order and without
    repeats; ``n_notice_lines`` counts those lines.  Null and empty texts, and
    texts that are known only in part, have none.  ``known`` replaces the texts of
    ``known_licenses``; any text with a letter or digit will do.
    """
    signal = F.lit(SIGNAL if known is None else r"[\p{L}\p{N}]")
    lookup = F.broadcast(known_digests(docs.sparkSession, known_licenses() if known is None else known))
    whole = F.struct(F.lit(-1).alias("line"), F.sha2(canonical(F.col("text")), 256).alias("digest"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.regexp_like(line, signal))
    notices = F.transform(lines, lambda line, i: F.struct(i.alias("line"), F.sha2(canonical(line), 256).alias("digest")))
    units = F.when(F.regexp_like("text", signal), F.concat(F.array(whole), notices))
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    found = numbered.select("row", "doc_id", F.explode_outer(units).alias("unit")).select(
        "row", "doc_id", "unit.line", "unit.digest"
    )
    named = F.sort_array(F.collect_list(F.when(F.col("line") >= 0, F.struct("line", "license"))))
    return found.join(lookup, "digest", "left").withColumn(
        "line", F.when(F.col("license").isNotNull(), F.col("line"))
    ).groupBy("row", "doc_id").agg(
        F.max(F.when(F.col("line") < 0, F.col("license"))).alias("document_license"),
        F.array_distinct(F.transform(named, lambda n: n["license"])).alias("notices"),
        F.count_if(F.col("line") >= 0).alias("n_notice_lines"),
    ).drop("row")
