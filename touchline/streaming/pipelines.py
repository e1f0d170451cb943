"""Runnable feed jobs: read both feed folders as streams, apply the row
logic, and start a checkpointed query.

Each ``start_*`` function returns the running ``StreamingQuery``.  Pass
``available_now=True`` to process every file present and stop (a bounded
run); otherwise the query keeps watching the folders.  Checkpoint and
output locations must be on storage the whole cluster shares.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from touchline.plans.feeds import split_shifted_files
from touchline.plans.persist import merge_into_match_table
from touchline.schema import TIMED_LAYOUT, UNTIMED_LAYOUT
from touchline.sources.feeds import both_feeds_stream, read_feed_stream, type_feed
from touchline.streaming import dedup, disputes, sinks, standings, transforms

_STATS_COLUMNS = ["source_file", "arrived_at", "FTHG", "FTAG"]
_MATCH_FIELDS = ["Div", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "HTHG", "HTAG", "FTR", "source_file", "arrived_at"]


def feed_streams(spark: SparkSession, timed_dir: str, untimed_dir: str, **options) -> tuple:
    """(timed, untimed) streams of raw feed rows with provenance."""
    return (
        read_feed_stream(spark, timed_dir, TIMED_LAYOUT, **options),
        read_feed_stream(spark, untimed_dir, UNTIMED_LAYOUT, **options),
    )


def feed_ingest_stream(spark, feed_dir, layout, **options) -> DataFrame:
    """Typed rows of one feed folder, as a stream."""
    return type_feed(read_feed_stream(spark, feed_dir, layout, **options))


def start_feed_ingest(spark, feed_dir, layout, out, checkpoint, available_now=False, **options) -> StreamingQuery:
    """Typed rows of one feed folder appended to the table at ``out``."""
    stream = feed_ingest_stream(spark, feed_dir, layout, **options)
    return sinks.start_append(stream, out, checkpoint, available_now=available_now)


def feeds_merged_stream(spark, timed_dir, untimed_dir, **options) -> DataFrame:
    """The seven-column score stream of both feeds."""
    timed, untimed = feed_streams(spark, timed_dir, untimed_dir, **options)
    return transforms.score_stream(timed, untimed)


def start_feeds_merged(spark, timed_dir, untimed_dir, out, checkpoint, available_now=False, **options):
    """The seven-column score stream of both feeds, appended to ``out``."""
    stream = feeds_merged_stream(spark, timed_dir, untimed_dir, **options)
    return sinks.start_append(stream, out, checkpoint, available_now=available_now)


def goalless_second_half_stream(spark, timed_dir, untimed_dir, **options) -> DataFrame:
    """Matches whose score did not change after half-time, as a stream."""
    return transforms.goalless_second_half(feeds_merged_stream(spark, timed_dir, untimed_dir, **options))


def start_goalless_second_half(spark, timed_dir, untimed_dir, out, checkpoint, available_now=False, **options):
    """Matches whose score did not change after half-time, appended to ``out``."""
    stream = goalless_second_half_stream(spark, timed_dir, untimed_dir, **options)
    return sinks.start_append(stream, out, checkpoint, available_now=available_now)


def _union_all(timed: DataFrame, untimed: DataFrame, columns: list) -> DataFrame:
    return both_feeds_stream(timed, untimed, columns)


def start_high_scoring_alerts(spark, timed_dir, untimed_dir, out, checkpoint, above=3, available_now=False, **options):
    """An alert row per arriving match with more than ``above`` goals."""
    timed, untimed = feed_streams(spark, timed_dir, untimed_dir, **options)
    rows = _union_all(timed, untimed, ["Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "source_file", "arrived_at"])
    return sinks.start_append(transforms.high_scoring_alerts(rows, above), out, checkpoint, available_now=available_now)


def start_late_rows(spark, timed_dir, untimed_dir, late_out, match_table, checkpoint, season,
                    late_after_hours=48, available_now=False, **options):
    """Split arriving rows: late rows to ``late_out``, the rest into the match table
    at ``match_table``, which starts from the ``season`` rows if it is new.

    Late rows are written per micro-batch into a batch folder that a replayed
    batch overwrites; merging the same rows again changes nothing.
    """
    timed, untimed = feed_streams(spark, timed_dir, untimed_dir, **options)
    rows = _union_all(timed, untimed, _MATCH_FIELDS)

    def split(batch, batch_id):
        batch.persist()
        try:
            transforms.late_rows(batch, late_after_hours).write.mode("overwrite").parquet(
                f"{late_out.rstrip('/')}/batch_id={batch_id}")
            merge_into_match_table(batch.sparkSession, match_table, season, transforms.on_time_rows(batch, late_after_hours))
        finally:
            batch.unpersist()

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(split)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_result_counts(spark, timed_dir, untimed_dir, out, checkpoint, available_now=False, **options):
    """Running home-win / draw / away-win counts per division (update mode)."""
    timed, untimed = feed_streams(spark, timed_dir, untimed_dir, **options)
    rows = _union_all(timed, untimed, ["Div", "FTHG", "FTAG"])
    return sinks.start_batches(transforms.result_counts(rows), out, checkpoint, available_now=available_now)


def start_team_goals(spark, timed_dir, untimed_dir, out, checkpoint, available_now=False, **options):
    """Running matches and goals per team (update mode)."""
    timed, untimed = feed_streams(spark, timed_dir, untimed_dir, **options)
    rows = _union_all(timed, untimed, ["HomeTeam", "AwayTeam", "FTHG", "FTAG"])
    return sinks.start_batches(transforms.team_goals(rows), out, checkpoint, available_now=available_now)


def start_file_stats(spark, timed_dir, untimed_dir, out, checkpoint, available_now=False, **options):
    """A manifest row per arrived file, written in the micro-batch that reads it.

    A file is always read whole within one micro-batch, so per-batch
    counts are final and no state is kept across batches.
    """
    timed, untimed = feed_streams(spark, timed_dir, untimed_dir, **options)
    rows = _union_all(timed, untimed, _STATS_COLUMNS)
    return sinks.start_batches(
        rows, out, checkpoint, output_mode="append", available_now=available_now,
        transform=lambda batch, _: transforms.file_stats(batch),
    )


def start_feed_dedup(spark, timed_dir, untimed_dir, out, checkpoint, available_now=False, **options):
    """First arrival of every match over both feeds, appended to ``out``;
    ``dedup.read_first_arrivals`` reads it."""
    timed, untimed = feed_streams(spark, timed_dir, untimed_dir, **options)
    rows = _union_all(timed, untimed, ["Div", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG",
                                       "source_file", "arrived_at"])
    return sinks.start_batches(
        rows, out, checkpoint, output_mode="append", available_now=available_now,
        transform=lambda batch, batch_id: dedup.new_arrivals(batch, batch_id, out), partition_by=("month",),
    )


def start_feed_layout_check(spark, feed_dir, layout, passed_out, quarantine_out, checkpoint,
                            available_now=False, **options):
    """Typed rows of well-bound files to ``passed_out``; rows of files bound
    to a layout without their Referee column to ``quarantine_out``.

    A file is always read whole within one micro-batch, so judging files
    per micro-batch is exact.  Both tables are written per batch into batch
    folders that a replayed batch overwrites.
    """
    rows = read_feed_stream(spark, feed_dir, layout, **options)

    def split(batch, batch_id):
        batch.persist()
        try:
            passed, quarantined = split_shifted_files(batch)
            type_feed(passed).write.mode("overwrite").parquet(f"{passed_out.rstrip('/')}/batch_id={batch_id}")
            quarantined.write.mode("overwrite").parquet(f"{quarantine_out.rstrip('/')}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(split)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_live_table(spark, timed_dir, untimed_dir, out, checkpoint, available_now=False, **options):
    """Standings over both feeds, kept in tables below ``out``;
    ``standings.read_live_table`` reads them."""
    timed, untimed = feed_streams(spark, timed_dir, untimed_dir, **options)
    rows = _union_all(timed, untimed, ["Div", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "source_file", "arrived_at"])
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: standings.count_batch(batch, batch_id, out)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_score_disputes(spark, timed_dir, untimed_dir, out, checkpoint, available_now=False, **options):
    """Matches whose full-time score differs between the feeds, kept in the table at
    ``out``; ``disputes.read_disputes`` reads it."""
    timed, untimed = feed_streams(spark, timed_dir, untimed_dir, **options)
    rows = _union_all(timed, untimed, ["Div", "Date", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "source_file", "arrived_at"])
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: disputes.compare_batch(batch, batch_id, out)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()
