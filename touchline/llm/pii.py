"""Personal data by patterns and bootstrapped contexts.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  These seeds, and account numbers whose check digits are right, then
teach the words around them ("tel _", "passport number _", "call _ now").
Contexts and values form a graph: contexts with enough known values are
trusted, what they introduce becomes known and vouches for further contexts,
until no context is added.  Trusted contexts mark numbers and identifiers that
no pattern knows.  Everything runs as built-in Spark expressions.

The patterns use possessive repeats and look-behinds: a long run of matching
characters is read once, not from each of its positions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.lineage import cut_lineage

KINDS = ("email", "ip", "card", "phone", "number", "identifier")
# Java patterns, each with a cheaper one that any text it matches contains.
PATTERNS = (
    (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]"),
    (r"[0-9](?:[\x20-]?[0-9])++", r"[0-9](?:[\x20-]?[0-9]){13}"),
    (r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
    (r"(?<![A-Za-z0-9.,+-])[0-9](?:[\x20./-]?[0-9]){5}(?:[\x20./-]?[0-9])*+(?![A-Za-z0-9])", "[0-9][0-9./ -]{4}"),
    (r"(?<![\p{L}\p{N}@._/+-])(?:[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]{4}(?:\x20?(?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){1,6}+"
     r"(?:\x20?(?=[A-Z]{0,2}[0-9])[A-Z0-9]{1,3})?+|(?=[0-9-]*+[A-Za-z])(?=(?:[A-Za-z-]*+[0-9]){4})"
     r"[A-Za-z0-9](?:-?[A-Za-z0-9]){5,33}+)(?![\p{L}\p{N}@_])", "[A-Za-z]-?[0-9]|[0-9]-?[A-Za-z]"),
)
NUMBER, IDENTIFIER = 4, 5
# Dates, spans of years and amounts look like numbers and speak against a context.
NO_IDENTIFIER = (
    r"^(?:(?:19|20)[0-9]{2}[./-][01]?[0-9][./-][0-3]?[0-9]|[0-3]?[0-9][./-][0-3]?[0-9][./-](?:19|20)[0-9]{2}"
    r"|(?:19|20)[0-9]{2}\x20?-\x20?(?:19|20)[0-9]{2}|[0-9]{1,3}(?:\.[0-9]{3})+)$"
)
OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
# What precedes a number that is the rest of an international phone number.
REST_OF_PHONE = r"\+[0-9][\x20().0-9-]*$"
IS_IP = rf"^{OCTET}(?:\.{OCTET}){{3}}$"


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a digit string is right."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (i % 2 + 1))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def is_account(item: Column) -> Column:
    """Whether an identifier is an international bank account number whose
    check digits are right."""
    moved = F.concat(F.substr(item, F.lit(5)), F.left(item, F.lit(4)))
    code = lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55)
    rest = F.aggregate(F.split(moved, ""), F.lit(0), lambda r, c: (r * F.when(code(c) > 9, 100).otherwise(10) + code(c)) % 97)
    return F.when(item.rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}$"), rest == 1).otherwise(False)


def contexts_of(before: Column, after: Column) -> Column:
    """The word and the two words in front, the words on both sides, and the
    two words behind, with ``_`` in the value's place."""
    words = lambda text: F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}++"), F.lit(0))
    word = lambda side, i: F.try_element_at(words(side), F.lit(i))
    last, first, gap = word(before, -1), word(after, 1), F.lit(" ")
    return F.array_compact(F.array(
        F.concat(last, F.lit(" _")), F.concat(word(before, -2), gap, last, F.lit(" _")),
        F.concat(last, F.lit(" _ "), first), F.concat(F.lit("_ "), first, gap, word(after, 2)),
    ))


def _matches(docs: DataFrame) -> DataFrame:
    """Every match with its place: ``row``, ``doc_id``, ``kind``, ``start``,
    ``end``, ``value``, and ``before`` and ``after``, up to 40 characters on its
    sides.

    A text is split by the pattern; the lengths of gaps and matches add up to
    the places.  A row without matches stays, once for each kind, with nulls.
    """
    gaps = lambda pattern: F.split("text", pattern, -1)
    per_kind = [
        F.struct(
            F.lit(k).alias("kind"),
            F.when(F.col("text").rlike(sign), F.arrays_zip(
                F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("value"),
                F.transform(gaps(pattern), lambda g: F.struct(F.length(g).alias("n"), F.right(g, F.lit(40)).alias("before"))).alias("gap"),
                F.transform(F.slice(gaps(pattern), 2, F.size(gaps(pattern))), lambda g: F.left(g, F.lit(40))).alias("after"),
            )).alias("found"),
        )
        for k, (pattern, sign) in enumerate(PATTERNS)
    ]
    found = (
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
        .select("row", "doc_id", F.inline(F.array(*per_kind)))
        .select("row", "doc_id", "kind", F.posexplode_outer("found").alias("i", "m"))
        .where(F.col("m.value").isNotNull() | ((F.col("kind") == 0) & (F.coalesce("i", F.lit(0)) == 0)))
    )
    length = F.length("m.value")
    end = F.sum(F.col("m.gap.n") + length).over(Window.partitionBy("row", "kind").orderBy("i"))
    return found.select(
        "row", "doc_id", "kind", (end - length).cast("int").alias("start"), end.cast("int").alias("end"),
        F.col("m.value").alias("value"), F.col("m.gap.before").alias("before"), F.col("m.after").alias("after"),
    )


def _is_valid() -> Column:
    digits = F.regexp_replace("value", "[^0-9]", "")
    n = F.length(digits)
    return (
        F.when(F.col("kind") == 0, F.lit(True))
        .when(F.col("kind") == 1, F.col("value").rlike(IS_IP))
        .when(F.col("kind") == 2, n.between(14, 19) & passes_luhn(digits))
        .when(F.col("kind") == 3, n.between(10, 15))
        .when(F.col("kind") == IDENTIFIER, F.lit(True))
        .otherwise(F.col("value").isNotNull() & ~F.col("before").rlike(REST_OF_PHONE))
    )


def trusted_contexts(matches: DataFrame, min_known: int = 5, min_score: float = 0.9, min_share: float = 0.1) -> DataFrame:
    """The ``context`` values that introduce personal data.

    ``matches`` has ``contexts``, ``item``, ``seed`` (a pattern knows the value)
    and ``against`` (it is no identifier).  Values that are neither don't count
    against a context.  It is trusted with ``min_known`` different known values
    that are ``min_score`` of the known and contradicting ones and ``min_share``
    of all.  Known values only become more, so trusted contexts do too, and the
    rounds end when none is added.
    """
    spark = matches.sparkSession
    edges = cut_lineage(
        matches.select("item", "seed", "against", F.explode("contexts").alias("context"))
        .groupBy("context", "item").agg(F.max("seed").alias("seed"), F.min("against").alias("against")),
        spark, "pii-edges",
    )
    known, n_trusted = edges.where("seed").select("item").distinct(), 0
    while True:
        trusted = cut_lineage(
            edges.join(known.withColumn("known", F.lit(1)), "item", "left").groupBy("context")
            .agg(F.count("known").alias("known"), F.count_if("against").alias("against"), F.count("*").alias("all"))
            .where((F.col("known") >= min_known) & (F.col("known") >= min_score * (F.col("known") + F.col("against"))))
            .where(F.col("known") >= min_share * F.col("all")).select("context"),
            spark, "pii-contexts",
        )
        before, n_trusted = n_trusted, trusted.count()
        if n_trusted == before:
            return trusted
        introduced = edges.where("not against").join(trusted, "context").select("item")
        known = cut_lineage(edges.where("seed").select("item").union(introduced).distinct(), spark, "pii-known")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``).

    ``pattern_spans`` and ``added_spans`` are arrays of ``start, kind, end``
    in code points, by start and then kind, ``kind`` being an index into
    ``KINDS``.  Added are bank accounts with right check digits, and numbers of
    six digits or more and identifiers of letters and digits in a trusted
    context.  They overlap no pattern's match, except that an identifier may
    hold one.  Null and empty texts hold none.
    """
    kind = F.col("kind")
    item = (
        F.when(kind == 0, F.lower("value")).when(kind == IDENTIFIER, F.upper(F.regexp_replace("value", "[^A-Za-z0-9]", "")))
        .otherwise(F.regexp_replace("value", "[^0-9]", ""))
    )
    matches = cut_lineage(
        _matches(docs).where(_is_valid()).select(
            "row", "doc_id", "kind", "start", "end", item.alias("item"), contexts_of(F.col("before"), F.col("after")).alias("contexts"),
            ((kind == NUMBER) & F.col("value").rlike(NO_IDENTIFIER)).alias("against"),
        ).withColumn("account", (kind == IDENTIFIER) & is_account(F.col("item"))),
        docs.sparkSession, "pii-matches",
    )
    trusted = trusted_contexts(matches.where("item is not null").withColumn("seed", (kind < NUMBER) | F.col("account")))
    span = F.struct("start", "kind", "end")
    further = matches.where((kind >= NUMBER) & ~F.col("against"))
    introduced = further.select("row", "doc_id", span.alias("more"), F.explode("contexts").alias("context")).join(trusted, "context")
    found = matches.select(
        "row", "doc_id", F.when((kind < NUMBER) & F.col("item").isNotNull(), span).alias("known"), F.when(F.col("account"), span).alias("more")
    ).unionByName(introduced.drop("context"), allowMissingColumns=True).groupBy("row", "doc_id").agg(
        F.sort_array(F.collect_list("known")).alias("pattern_spans"), F.sort_array(F.collect_set("more")).alias("more")
    )
    meet = lambda p, s: (p["start"] < s["end"]) & (s["start"] < p["end"])
    holds = lambda s, p: (s["kind"] == IDENTIFIER) & (s["start"] <= p["start"]) & (p["end"] <= s["end"])
    clear = lambda s: ~F.exists("pattern_spans", lambda p: meet(p, s) & ~holds(s, p)) & ~F.exists(
        "more", lambda o: (s["kind"] == NUMBER) & (o["kind"] == IDENTIFIER) & meet(o, s)
    )
    return found.select("doc_id", "pattern_spans", F.filter("more", clear).alias("added_spans"))
