"""Live league standings that take a counted score back when a correction arrives.

A micro-batch finds the newest report of every match in it and compares it with
the one counted so far.  Where it is newer, the old score is taken off both teams'
records and the new one added.  The changes of each batch are written as one
small table, so standings are the sum over batches.

The tables written are the memory: no state is kept elsewhere.  Reports are
partitioned by match month, so a batch reads only the months it touches.  A batch
reads earlier batches only and overwrites its own folders, so one that is
replayed after a failure gives the same tables again.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.parsing import match_date, num, season_of
from touchline.operators.sides import team_sides
from touchline.plans.teams import with_positions

KEY = ["Div", "match_date", "HomeTeam", "AwayTeam"]
RECORD = ["played", "won", "drawn", "lost", "goals_for", "goals_against"]
_REPORT = "struct<arrived_at: timestamp_ntz, source_file: string, FTHG: int, FTAG: int>"
_REPORTS = f"Div string, match_date date, HomeTeam string, AwayTeam string, report {_REPORT}, counted {_REPORT}, batch_id long, month int"
_CHANGES = "Div string, season int, team string, " + ", ".join(f"{c} long" for c in RECORD) + ", batch_id long"


def newest_reports(feed_rows: DataFrame) -> DataFrame:
    """The newest report of every match with a complete key and two teams.  Reports
    that arrived together are settled by file name and score."""
    rows = feed_rows.select(
        "Div", match_date("Date").alias("match_date"), "HomeTeam", "AwayTeam",
        F.struct("arrived_at", "source_file", num("FTHG").alias("FTHG"), num("FTAG").alias("FTAG")).alias("report"),
    ).where("Div is not null and match_date is not null and HomeTeam != AwayTeam")
    return rows.groupBy(*KEY).agg(F.max("report").alias("report"))


def _changes(reports: DataFrame) -> DataFrame:
    """What replacing ``counted`` by ``report`` adds to the teams' records."""
    scores = reports.select(
        "Div", season_of("match_date").alias("season"), "HomeTeam", "AwayTeam",
        F.inline(F.array(*(F.struct(F.lit(sign).alias("sign"), f"{c}.FTHG", f"{c}.FTAG") for c, sign in (("report", 1), ("counted", -1))))),
    ).where("FTHG is not null and FTAG is not null")
    sides = team_sides(
        scores, home={"team": "HomeTeam", "gf": "FTHG", "ga": "FTAG"}, away={"team": "AwayTeam", "gf": "FTAG", "ga": "FTHG"},
        keep=["Div", "season", "sign"],
    )
    gf, ga, sign = F.col("gf"), F.col("ga"), F.col("sign")
    parts = [sign, *(F.when(c, sign).otherwise(0) for c in (gf > ga, gf == ga, gf < ga)), sign * gf.cast("long"), sign * ga.cast("long")]
    return sides.groupBy("Div", "season", "team").agg(*(F.sum(part).cast("long").alias(name) for name, part in zip(RECORD, parts)))


def count_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write what a micro-batch of feed rows changes to the tables below ``path``."""
    spark, path = batch.sparkSession, path.rstrip("/")
    month = (F.year("match_date") * 100 + F.month("match_date")).alias("month")
    fresh = newest_reports(batch).select("*", month)
    counted = spark.createDataFrame([], _REPORTS)
    if batch_id > 0:
        months = [r[0] for r in batch.select(match_date("Date").alias("match_date")).where("match_date is not null").select(month).distinct().collect()]
        counted = spark.read.schema(_REPORTS).parquet(f"{path}/reports").where((F.col("batch_id") < batch_id) & F.col("month").isin(months))
    counted = counted.groupBy(*KEY).agg(F.max("report").alias("counted"))
    newer = fresh.join(counted, KEY, "left").where(F.col("counted").isNull() | (F.col("report") > F.col("counted")))
    own = f"{path}/reports/batch_id={batch_id}"
    newer.write.mode("overwrite").partitionBy("month").parquet(own)
    written = spark.read.schema(_REPORTS).parquet(own)
    _changes(written).write.mode("overwrite").parquet(f"{path}/changes/batch_id={batch_id}")


def read_live_table(spark: SparkSession, path: str) -> DataFrame:
    """The standings after all batches written so far."""
    changes = spark.read.schema(_CHANGES).parquet(f"{path.rstrip('/')}/changes")
    records = changes.groupBy("Div", "season", "team").agg(*(F.sum(c).alias(c) for c in RECORD)).where("played > 0")
    return with_positions(records)
