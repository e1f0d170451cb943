"""The season file: raw text as received, and the typed match table.

The raw season file is read with a header and no type inference, so every
field stays text.  ``season_ingest`` turns goals and shots into integers
with ``num`` and keeps every other field, and every line, as it was.
"""

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.parsing import num
from touchline.functions.sqltext import TYPED_SEASON_SQL
from touchline.schema import SEASON_COLUMNS, TYPED_INT_COLUMNS

# One set of CSV options for batch and stream reads: a header row, and a
# doubled quote inside a quoted field is a literal quote.  Spaces around
# values are kept, so number readers see them as written.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files at ``path``, those with the same header line together.

    One pass over the text, without parsing it, finds every file's first line.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    ).where((F.col("start") == 0) & (F.trim("value") != ""))
    headers = lines.withColumn("place", F.monotonically_increasing_id()).groupBy("file").agg(
        F.min_by("value", "place").alias("header")
    )
    same = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"))
    return [r["files"] for r in same.orderBy("header").collect()]


def read_season_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read season CSV files (a file, folder or glob) as all-text columns.

    Every file is bound by the names in its own header, so files may have
    different columns or orders.  Columns missing from a file are NULL and
    unknown extra columns are dropped: the result always has the 32 season
    columns.
    """
    def read(files):
        return spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(files)

    together = read(path)
    if len(together.inputFiles()) < 2:
        return conform_season(together)
    parts = [conform_season(read([unquote(f) for f in files])) for files in _files_by_header(spark, path)]
    return reduce(DataFrame.unionByName, parts) if parts else conform_season(together)


def conform_season(raw: DataFrame) -> DataFrame:
    """Project any season-like table onto the 32 season columns, as text."""
    present = set(raw.columns)
    cols = [
        (F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
        for c in SEASON_COLUMNS
    ]
    return raw.select(*cols)


def _checked_num(c: str, strict: bool) -> Column:
    value = num(c)
    if not strict:
        return value
    bad = F.col(c).isNotNull() & value.isNull()
    message = F.concat(F.lit(f"unreadable number in {c}: '"), F.col(c), F.lit("'"))
    return F.when(bad, F.raise_error(message).cast("int")).otherwise(value)


def season_ingest(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Typed match table: goals and shots become integers, nothing else changes.

    One output row per input row, repeated and empty lines included.  With
    ``strict=True`` the job fails on the first unreadable non-NULL number
    instead of writing NULL.
    """
    cols = [
        (_checked_num(c, strict).alias(c) if c in TYPED_INT_COLUMNS else F.col(c))
        for c in SEASON_COLUMNS
    ]
    return raw.select(*cols)


# DuckDB statement of the typed match table, for tests.
SEASON_INGEST_SQL = TYPED_SEASON_SQL
