"""touchline: football match analytics on Apache Spark.

Batch reports over a season file of match results, data-quality jobs,
team statistics, rating and prediction models, and Structured Streaming
jobs over live match feeds.  Every job is a function from DataFrames to a
DataFrame, built from Spark's own expressions so Catalyst can prune,
push down and plan it.
"""

from touchline.schema import (
    SEASON_COLUMNS,
    TIMED_LAYOUT,
    UNTIMED_LAYOUT,
    SHARED_SCORE_COLUMNS,
)

__all__ = ["SEASON_COLUMNS", "TIMED_LAYOUT", "UNTIMED_LAYOUT", "SHARED_SCORE_COLUMNS"]
