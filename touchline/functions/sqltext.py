"""The text rules of ``parsing`` written as DuckDB SQL.

These strings state what a query must return in plain SQL; the tests run
them in DuckDB over the same tables and compare with the Spark job.
"""


def num_sql(c: str) -> str:
    """SQL for ``num``: trimmed optional sign and digits fitting 32 bits."""
    return (
        f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') "
        f"THEN TRY_CAST(trim({c}) AS INTEGER) END)"
    )


def dec_sql(c: str) -> str:
    """SQL for ``dec``: trimmed digits with an optional fraction."""
    return (
        f"(CASE WHEN regexp_full_match(trim({c}), '[0-9]+([.][0-9]+)?') "
        f"THEN TRY_CAST(trim({c}) AS DOUBLE) END)"
    )


def date_sql(c: str) -> str:
    """SQL for ``match_date``: dd/MM/yyyy, or dd/MM/yy meaning 20yy."""
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) "
        f"WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{2}}') "
        f"THEN CAST(try_strptime(substr({c}, 1, 6) || '20' || substr({c}, 7, 2), '%d/%m/%Y') AS DATE) END)"
    )


def season_sql(d: str) -> str:
    """SQL for ``season_of`` over a date expression."""
    return f"(CAST(year({d}) AS INTEGER) - CASE WHEN month({d}) < 7 THEN 1 ELSE 0 END)"


def result_sql(h: str, a: str) -> str:
    """SQL for ``result_by_goals``."""
    return f"(CASE WHEN {h} > {a} THEN 'H' WHEN {h} < {a} THEN 'A' WHEN {h} = {a} THEN 'D' END)"


# The season table with the typed goal and shot columns, as a CTE body.
TYPED_SEASON_SQL = (
    "SELECT Div, Date, HomeTeam, AwayTeam, "
    f"{num_sql('FTHG')} AS FTHG, {num_sql('FTAG')} AS FTAG, FTR, "
    f"{num_sql('HTHG')} AS HTHG, {num_sql('HTAG')} AS HTAG, HTR, Referee, "
    f"{num_sql('HS')} AS HS, {num_sql('\"AS\"')} AS \"AS\", HST, AST, HF, AF, HC, AC, "
    "HY, AY, HR, AR, B365H, B365D, B365A, AvgH, AvgD, AvgA, MaxH, MaxD, MaxA "
    "FROM season_results"
)
