"""Season files: the match table as one CSV file per division and season."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.parsing import match_date, season_of
from touchline.functions.sqltext import date_sql, season_sql
from touchline.schema import SEASON_COLUMNS
from touchline.sources.season import CSV_OPTIONS

# NULL is an empty field and empty text a quoted one.
_WRITE = CSV_OPTIONS | {"nullValue": "", "emptyValue": '""', "lineSep": "\n"}
# Text equal to ``nullValue`` is read as NULL, quoted or not, so it must be one that no field holds.
_READ = CSV_OPTIONS | {"nullValue": "\n\n", "emptyValue": "", "lineSep": "\n", "multiLine": "true", "maxCharsPerColumn": "-1"}


def write_season_files(season: DataFrame, path: str) -> None:
    """Write every row with a division and a date to the file of its division and
    season, ``<path>/division=<Div>/season=<year>/<one file>.csv``, with a header.

    Rows of one file meet in one task and are streamed to it, never held at once.
    """
    rows = season.select(
        *SEASON_COLUMNS, F.col("Div").alias("division"), season_of(match_date("Date")).alias("season")
    ).where("division is not null and season is not null")
    rows.repartition("division", "season").write.options(**_WRITE).partitionBy("division", "season").csv(path)


def read_season_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all files written by ``write_season_files``, with their file's season."""
    fields = ", ".join(f"`{c}` string" for c in [*SEASON_COLUMNS, "division"])
    return spark.read.schema(f"{fields}, season int").options(**_READ).csv(path).drop("division")


SEASON_FILES_EXPORT_SQL = (
    f"SELECT * FROM (SELECT *, {season_sql(date_sql('Date'))} AS season FROM season_results) WHERE Div IS NOT NULL AND season IS NOT NULL"
)
