"""Keep the first arrival of each match across both feeds.

A match is told by its exact-text key.  In the micro-batch where a key first
shows up, the row with the smallest ``arrived_at`` is kept; later copies
(re-sent files, the other feed) are dropped, because earlier micro-batches
have already written their key.  The written table is the memory: it is
partitioned by match month, so a micro-batch reads only the months it touches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.parsing import match_date, num

KEY = ["Div", "Date", "HomeTeam", "AwayTeam"]
_SCHEMA = (
    "Div string, Date string, HomeTeam string, AwayTeam string, FTHG int, FTAG int, "
    "source_file string, arrived_at timestamp_ntz"
)


def first_arrivals_table(feed_rows: DataFrame) -> DataFrame:
    """One row per match key (all four parts non-NULL): its first arrival;
    files that arrived together are settled by name.

    A plain aggregation that combines map-side, so a match with very many
    copies costs one partial row per task.
    """
    complete = F.lit(True)
    for c in KEY:
        complete = complete & F.col(c).isNotNull()
    first = feed_rows.where(complete).groupBy(*KEY).agg(
        F.min(F.struct("arrived_at", "source_file", "FTHG", "FTAG")).alias("v")
    )
    return first.select(
        *KEY, num("v.FTHG").alias("FTHG"), num("v.FTAG").alias("FTAG"), "v.source_file", "v.arrived_at"
    )


def new_arrivals(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """First arrivals of a micro-batch whose keys no earlier one wrote to
    ``path``, with ``month``, the match month (0 for an unreadable date)."""
    day = match_date("Date")
    month = F.coalesce(F.year(day) * 100 + F.month(day), F.lit(0)).alias("month")
    firsts = first_arrivals_table(batch).select("*", month)
    if batch_id == 0:
        return firsts
    months = [r[0] for r in batch.select(month).distinct().collect()]
    written = batch.sparkSession.read.schema(f"{_SCHEMA}, batch_id long, month int").parquet(path)
    earlier = written.where((F.col("batch_id") < batch_id) & F.col("month").isin(months))
    return firsts.join(earlier.select(*KEY), KEY, "left_anti").select(*firsts.columns)


def read_first_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """The first arrival of every match written so far."""
    return spark.read.schema(f"{_SCHEMA}, batch_id long, month int").parquet(path).drop("batch_id", "month")
