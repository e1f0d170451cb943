"""Matches on whose full-time score the two live feeds disagree.

Each micro-batch takes the newest readable score of every match in it, per feed,
and adds what earlier batches knew of the same matches.  It writes one row per
match it touched, disputed or not, so the newest row of a match says how it stands.

As with the live standings, the table is the only memory: it is partitioned by
match month, and a replayed batch reads earlier batches only and overwrites its own
folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.parsing import match_date, num

KEY = ["Div", "match_date", "HomeTeam", "AwayTeam"]
_REPORT = "struct<arrived_at: timestamp_ntz, source_file: string, FTHG: int, FTAG: int>"
_SCHEMA = f"Div string, match_date date, HomeTeam string, AwayTeam string, timed {_REPORT}, untimed {_REPORT}, disputed boolean, batch_id long, month int"


def _newest(reports: DataFrame) -> DataFrame:
    return reports.groupBy(*KEY, "month").agg(F.max("timed").alias("timed"), F.max("untimed").alias("untimed"))


def compare_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write how the matches in a micro-batch of feed rows (tagged with ``feed``) stand now."""
    spark, path = batch.sparkSession, path.rstrip("/")
    report = F.struct("arrived_at", "source_file", num("FTHG").alias("FTHG"), num("FTAG").alias("FTAG"))
    rows = batch.select("feed", "Div", match_date("Date").alias("match_date"), "HomeTeam", "AwayTeam", report.alias("report")).dropna(subset=KEY)
    fresh = _newest(rows.where("report.FTHG is not null and report.FTAG is not null").select(
        *KEY, (F.year("match_date") * 100 + F.month("match_date")).alias("month"),
        *(F.when(F.col("feed") == feed, F.col("report")).alias(feed) for feed in ("timed", "untimed")),
    ))
    if batch_id > 0:
        months = [r[0] for r in fresh.select("month").distinct().collect()]
        known = spark.read.schema(_SCHEMA).parquet(path).where((F.col("batch_id") < batch_id) & F.col("month").isin(months))
        fresh = _newest(fresh.unionByName(known.join(fresh.select(*KEY), KEY, "left_semi").select(*fresh.columns)))
    differ = (F.col("timed.FTHG") != F.col("untimed.FTHG")) | (F.col("timed.FTAG") != F.col("untimed.FTAG"))
    fresh.withColumn("disputed", F.coalesce(differ, F.lit(False))).write.mode("overwrite").partitionBy("month").parquet(f"{path}/batch_id={batch_id}")


def read_disputes(spark: SparkSession, path: str) -> DataFrame:
    """The matches in dispute after all batches written so far."""
    state = F.struct("batch_id", "disputed", "timed", "untimed")
    newest = spark.read.schema(_SCHEMA).parquet(path).groupBy(*KEY).agg(F.max(state).alias("s")).where("s.disputed")
    goals = [F.col(f"s.{feed}.{c}").alias(f"{feed}_{c}") for feed in ("timed", "untimed") for c in ("FTHG", "FTAG")]
    return newest.select(*KEY, *goals, F.greatest("s.timed.arrived_at", "s.untimed.arrived_at").alias("disputed_at"))
