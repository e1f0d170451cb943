"""Column layouts of the season file and the two live feeds.

Every match field arrives as text.  The season file is bound by header
name; the feed files are bound by position to a declared layout, so the
order of the layouts below matters.
"""

from pyspark.sql import types as T

# Columns of the season file, in file order.
SEASON_COLUMNS = [
    "Div", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR",
    "HTHG", "HTAG", "HTR", "Referee", "HS", "AS", "HST", "AST",
    "HF", "AF", "HC", "AC", "HY", "AY", "HR", "AR",
    "B365H", "B365D", "B365A", "AvgH", "AvgD", "AvgA", "MaxH", "MaxD", "MaxA",
]

# Numeric fields the typed match table turns into integers.
TYPED_INT_COLUMNS = ["FTHG", "FTAG", "HTHG", "HTAG", "HS", "AS"]

# Count fields (goals, shots, fouls, corners, cards) that should hold integers.
COUNT_COLUMNS = [
    "FTHG", "FTAG", "HTHG", "HTAG", "HS", "AS", "HST", "AST",
    "HF", "AF", "HC", "AC", "HY", "AY", "HR", "AR",
]

# Odds fields that should hold plain decimal numbers.
ODDS_COLUMNS = ["B365H", "B365D", "B365A", "AvgH", "AvgD", "AvgA", "MaxH", "MaxD", "MaxA"]

# Result fields holding one of H, D, A.
RESULT_COLUMNS = ["FTR", "HTR"]

# Timed feed layout: 26 fields bound by position.
TIMED_LAYOUT = [
    "Div", "Date", "Time", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR",
    "HTHG", "HTAG", "HTR", "HS", "AS", "HST", "AST", "HF", "AF",
    "HC", "AC", "HY", "AY", "HR", "AR", "B365H", "B365D", "B365A",
]

# Untimed feed layout: the timed layout without Time (25 fields).
UNTIMED_LAYOUT = [c for c in TIMED_LAYOUT if c != "Time"]

# Columns both feed layouts share that the score stream carries.
SHARED_SCORE_COLUMNS = ["Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "HTHG", "HTAG"]

# Provenance columns added to every feed row.
PROVENANCE_COLUMNS = ["source_file", "arrived_at"]


def text_schema(columns):
    """A StructType of nullable string fields, one per column name."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
