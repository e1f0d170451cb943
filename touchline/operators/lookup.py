"""Size-checked broadcast of lookup tables.

A lookup side is broadcast only after a cheap bounded count proves it
small; otherwise it is returned unchanged and Spark plans a shuffle join
(adaptive execution may still switch strategy at run time).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 100_000


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even
    when the table turns out large.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
