"""Data-quality jobs over the season file: column profile, row audit with
quarantine, repeated lines, de-duplication and conflicting match reports.

All of them read raw text: they judge what the file holds, before typing.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.parsing import dec, match_date, num
from touchline.functions.sqltext import date_sql, dec_sql, num_sql
from touchline.operators.lookup import sized_broadcast
from touchline.schema import COUNT_COLUMNS, ODDS_COLUMNS, RESULT_COLUMNS, SEASON_COLUMNS

_RESULTS = ["H", "D", "A"]


def _q(c: str) -> str:
    return f'"{c}"'


def column_quality_profile(raw: DataFrame, divisions: DataFrame) -> DataFrame:
    """Per season column: rows, NULL values and present values that fail the
    column's reading.

    Counts, shots, fouls, corners and cards must be integers; odds plain
    decimals; FTR and HTR one of H, D, A; Date a real date; Div a listed
    division code.  Team and referee names cannot be unreadable.  One pass:
    a single global aggregate, unpivoted to one row per column, so the
    result has all 32 rows even on empty input.
    """
    codes = sized_broadcast(
        divisions.select(F.col("div_code").alias("Div")).distinct().withColumn("_listed", F.lit(True))
    )
    flagged = raw.join(codes, "Div", "left")

    def unreadable(c):
        x = F.col(c)
        if c in COUNT_COLUMNS:
            return x.isNotNull() & num(x).isNull()
        if c in ODDS_COLUMNS:
            return x.isNotNull() & dec(x).isNull()
        if c in RESULT_COLUMNS:
            return x.isNotNull() & ~x.isin(*_RESULTS)
        if c == "Date":
            return x.isNotNull() & match_date(x).isNull()
        if c == "Div":
            return x.isNotNull() & F.col("_listed").isNull()
        return F.lit(False)

    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(SEASON_COLUMNS):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        aggs.append(F.count_if(unreadable(c)).alias(f"u{i}"))
    one = flagged.agg(*aggs)
    per_column = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"), F.col(f"u{i}").alias("unreadable"))
        for i, c in enumerate(SEASON_COLUMNS)
    ])
    return one.select("rows", F.inline(per_column)).select("column_name", "rows", "nulls", "unreadable")


def _profile_sql() -> str:
    parts = []
    for c in SEASON_COLUMNS:
        q = _q(c)
        if c in COUNT_COLUMNS:
            bad = f"{q} IS NOT NULL AND {num_sql(q)} IS NULL"
        elif c in ODDS_COLUMNS:
            bad = f"{q} IS NOT NULL AND {dec_sql(q)} IS NULL"
        elif c in RESULT_COLUMNS:
            bad = f"{q} IS NOT NULL AND {q} NOT IN ('H', 'D', 'A')"
        elif c == "Date":
            bad = f"{q} IS NOT NULL AND {date_sql(q)} IS NULL"
        elif c == "Div":
            bad = f"{q} IS NOT NULL AND {q} NOT IN (SELECT div_code FROM divisions)"
        else:
            bad = "false"
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {q} IS NULL) AS nulls, "
            f"count(*) FILTER (WHERE {bad}) AS unreadable FROM season_results"
        )
    return " UNION ALL ".join(parts)


COLUMN_QUALITY_PROFILE_SQL = _profile_sql()

AUDIT_COLUMNS = ["Div", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR", "HTHG", "HTAG", "HTR"]


def with_problems(raw: DataFrame) -> DataFrame:
    """Every row with ``problems``: the sorted distinct codes of what is wrong.

    Codes: ``bad_number`` (a goal field present but unreadable),
    ``bad_result`` (FTR or HTR present but not H, D, A), ``ftr_mismatch`` and
    ``htr_mismatch`` (a valid result letter that disagrees with the goals),
    ``half_exceeds_full`` (more goals at half-time than at full time).
    """
    goals = ("FTHG", "FTAG", "HTHG", "HTAG")
    g = {c: F.col(f"_{c}") for c in goals}

    def letter(h, a):
        return F.when(h > a, "H").when(h < a, "A").when(h == a, "D")

    def mismatch(res, h, a):
        return F.col(res).isin(*_RESULTS) & h.isNotNull() & a.isNotNull() & (F.col(res) != letter(h, a))

    def any_of(conditions):
        return reduce(or_, conditions)

    checks = [
        ("bad_number", any_of(F.col(c).isNotNull() & g[c].isNull() for c in goals)),
        ("bad_result", any_of(F.col(c).isNotNull() & ~F.col(c).isin(*_RESULTS) for c in RESULT_COLUMNS)),
        ("ftr_mismatch", mismatch("FTR", g["FTHG"], g["FTAG"])),
        ("half_exceeds_full", any_of((g["HTHG"] > g["FTHG"], g["HTAG"] > g["FTAG"]))),
        ("htr_mismatch", mismatch("HTR", g["HTHG"], g["HTAG"])),
    ]
    # Codes are listed in ascending order, so the array is sorted.
    codes = F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in checks]))
    read = raw.withColumns({f"_{c}": num(c) for c in goals})
    return read.withColumn("problems", codes).drop(*(f"_{c}" for c in goals))


def result_audit(raw: DataFrame) -> DataFrame:
    """Rows with at least one problem, with their problem codes."""
    return (
        with_problems(raw)
        .where(F.size("problems") > 0)
        .select(*AUDIT_COLUMNS, "problems")
    )


def audit_split(raw: DataFrame):
    """(clean, quarantine): rows without problems, and failing rows with codes."""
    checked = with_problems(raw)
    clean = checked.where(F.size("problems") == 0).drop("problems")
    return clean, checked.where(F.size("problems") > 0)


def _audit_sql() -> str:
    n = {c: num_sql(c) for c in ("FTHG", "FTAG", "HTHG", "HTAG")}

    def letter(h, a):
        return f"(CASE WHEN {h} > {a} THEN 'H' WHEN {h} < {a} THEN 'A' WHEN {h} = {a} THEN 'D' END)"

    bad_number = " OR ".join(f"({c} IS NOT NULL AND {n[c]} IS NULL)" for c in n)
    bad_result = " OR ".join(f"({c} IS NOT NULL AND {c} NOT IN ('H','D','A'))" for c in RESULT_COLUMNS)
    ftr = f"FTR IN ('H','D','A') AND {n['FTHG']} IS NOT NULL AND {n['FTAG']} IS NOT NULL AND FTR <> {letter(n['FTHG'], n['FTAG'])}"
    htr = f"HTR IN ('H','D','A') AND {n['HTHG']} IS NOT NULL AND {n['HTAG']} IS NOT NULL AND HTR <> {letter(n['HTHG'], n['HTAG'])}"
    half = f"{n['HTHG']} > {n['FTHG']} OR {n['HTAG']} > {n['FTAG']}"
    codes = (
        f"list_filter([CASE WHEN {bad_number} THEN 'bad_number' END, CASE WHEN {bad_result} THEN 'bad_result' END, "
        f"CASE WHEN {ftr} THEN 'ftr_mismatch' END, CASE WHEN {half} THEN 'half_exceeds_full' END, "
        f"CASE WHEN {htr} THEN 'htr_mismatch' END], lambda x: x IS NOT NULL)"
    )
    return (
        f"SELECT * FROM (SELECT Div, Date, HomeTeam, AwayTeam, FTHG, FTAG, FTR, HTHG, HTAG, HTR, {codes} AS problems "
        "FROM season_results) t WHERE len(problems) > 0"
    )


RESULT_AUDIT_SQL = _audit_sql()


def _with_repeat_mark(raw: DataFrame) -> DataFrame:
    """Every line with ``_maybe_repeated``: true for all lines that occur more than
    once and for a few others.

    Only a hash of each line is shuffled.  The hashes that repeat become a bitmap
    of at most 64 million bits, whatever the size of the file, so that lines
    marked false are known to be single and the others can be compared in full.
    """
    line_hash = F.xxhash64(*SEASON_COLUMNS)
    repeated = raw.select(line_hash.alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    word = F.expr("shiftright(_hash, 6) & 1048575")
    bit = F.expr("shiftleft(1L, cast(_hash & 63 as int))")
    bitmap = repeated.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    hashed = raw.select(*SEASON_COLUMNS, line_hash.alias("_hash")).withColumn("_word", word)
    marked = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    return hashed.join(F.broadcast(bitmap), "_word", "left").select(*SEASON_COLUMNS, marked.alias("_maybe_repeated"))


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Lines occurring more than once (all 32 columns equal, NULL equal to NULL)."""
    candidates = _with_repeat_mark(raw).where("_maybe_repeated")
    groups = candidates.groupBy(*SEASON_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1).select(
        "Div", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "copies"
    )


DUPLICATE_LINES_SQL = (
    "SELECT Div, Date, HomeTeam, AwayTeam, FTHG, FTAG, copies FROM (SELECT "
    + ", ".join(_q(c) for c in SEASON_COLUMNS)
    + ", count(*) AS copies FROM season_results GROUP BY ALL) t WHERE copies > 1"
)


def season_dedup(raw: DataFrame) -> DataFrame:
    """One copy of each distinct line; values unchanged.

    Lines that occur once pass straight through, without a shuffle.
    """
    marked = _with_repeat_mark(raw)
    single = marked.where(~F.col("_maybe_repeated")).select(*SEASON_COLUMNS)
    return single.unionByName(marked.where("_maybe_repeated").select(*SEASON_COLUMNS).distinct())


SEASON_DEDUP_SQL = "SELECT DISTINCT " + ", ".join(_q(c) for c in SEASON_COLUMNS) + " FROM season_results"


def conflicting_match_reports(matches: DataFrame) -> DataFrame:
    """Match keys recorded with more than one different full-time score.

    Two aggregations, both combined map-side: first per (key, score), then
    per key, instead of a distinct count over the raw rows.
    """
    key = ["Div", "Date", "HomeTeam", "AwayTeam"]
    rows = matches.where(
        F.col("FTHG").isNotNull() & F.col("FTAG").isNotNull()
        & F.col("Div").isNotNull() & F.col("Date").isNotNull()
        & F.col("HomeTeam").isNotNull() & F.col("AwayTeam").isNotNull()
    )
    per_score = rows.groupBy(*key, "FTHG", "FTAG").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_score.groupBy(*key).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_scores"),
    )
    return per_key.where(F.col("distinct_scores") >= 2)


def _conflict_sql() -> str:
    h, a = num_sql("FTHG"), num_sql("FTAG")
    return (
        f"SELECT Div, Date, HomeTeam, AwayTeam, count(*) AS rows, count(DISTINCT ({h}, {a})) AS distinct_scores "
        f"FROM season_results WHERE {h} IS NOT NULL AND {a} IS NOT NULL AND Div IS NOT NULL AND Date IS NOT NULL "
        "AND HomeTeam IS NOT NULL AND AwayTeam IS NOT NULL GROUP BY Div, Date, HomeTeam, AwayTeam "
        f"HAVING count(DISTINCT ({h}, {a})) >= 2"
    )


CONFLICTING_MATCH_REPORTS_SQL = _conflict_sql()
