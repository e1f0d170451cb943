"""Checkpointed sinks for the feed jobs.

* Append jobs use the Parquet file sink: its metadata log commits each
  micro-batch once, so a restart on the same checkpoint neither loses nor
  repeats rows.
* Running aggregates run in update mode; each micro-batch's changed groups
  are written to ``<table>/batch_id=<n>``.  That folder belongs to the
  micro-batch: a batch replayed after a failure rewrites it, so the table
  holds each batch exactly once.  ``read_latest`` returns the newest
  version of every group.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_append(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append every new row of ``stream`` to the Parquet table at ``path``."""
    writer = stream.writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", checkpoint
    )
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, processing_time).start(path)


def _batch_writer(path: str, partition_by: tuple = ()):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def start_batches(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    output_mode: str = "update",
    available_now: bool = False,
    processing_time: str | None = None,
    transform=None,
    partition_by: tuple = (),
) -> StreamingQuery:
    """Write each micro-batch to its own batch folder, after ``transform`` if
    given, a function of the batch and its number.

    Re-running a batch after a failure overwrites the same folder, so the
    table is exactly-once at the level of batches.
    """
    write = _batch_writer(path, partition_by)
    if transform is not None:
        inner = write

        def write(batch, batch_id):
            inner(transform(batch, batch_id), batch_id)

    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, processing_time).start()


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All rows written by ``start_batches``, without the batch column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.drop("batch_id")


def read_latest(spark: SparkSession, path: str, keys: list) -> DataFrame:
    """Newest version of every group written by ``start_batches`` in update mode."""
    df = spark.read.parquet(path)
    values = [c for c in df.columns if c not in keys and c != "batch_id"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])
