"""Jobs that persist their results as tables: clean and quarantine tables
from the checks, the de-duplicated season file, and the versioned match
table that feed rows are merged into.

Every table is written by the executors.  Paths must be on shared storage;
a job never replaces data that already exists at a path it is given.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.parsing import season_of
from touchline.operators.lineage import cut_lineage
from touchline.plans import divisions as divs
from touchline.plans import feeds, quality
from touchline.sources.feeds import type_feed
from touchline.sources.season import season_ingest


def write_pair(pair, clean_path: str, quarantine_path: str, fmt: str = "parquet") -> None:
    """Write a (passed, quarantined) pair of DataFrames to two new tables.

    Existing data at either path is never replaced: the write fails instead.
    """
    passed, quarantined = pair
    passed.write.format(fmt).save(clean_path)
    quarantined.write.format(fmt).save(quarantine_path)


def write_result_audit(raw: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Rows without problems to the clean table; failing rows, with their
    problem codes, to the quarantine table."""
    write_pair(quality.audit_split(raw), clean_path, quarantine_path)


def write_division_check(raw: DataFrame, divisions: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Rows with a listed (or NULL) division code pass on; the rest are quarantined."""
    write_pair(divs.split_by_division(raw, divisions), clean_path, quarantine_path)


def write_feed_layout_check(feed: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Rows of files bound to the wrong layout are quarantined as text; the
    rest pass on to the typed feed table."""
    passed, quarantined = feeds.split_shifted_files(feed)
    write_pair((type_feed(passed), quarantined), clean_path, quarantine_path)


def write_season_dedup(raw: DataFrame, path: str) -> None:
    """The season file with one copy of each distinct line."""
    quality.season_dedup(raw).write.parquet(path)


_COMMITS = "version int, folders map<string, string>"


def _season_name() -> Column:
    return F.coalesce(season_of(F.col("match_date")).cast("string"), F.lit("none"))


def _committed(spark: SparkSession, table_path: str) -> tuple[int, dict[str, str]]:
    """The newest finished version (0 if none) and its folder for each season."""
    commits = f"{table_path}/commits"
    target = spark._jvm.org.apache.hadoop.fs.Path(commits)
    if not target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target):
        return 0, {}
    newest = spark.read.schema(_COMMITS).parquet(commits).orderBy(F.desc("version")).first()
    return (newest["version"], newest["folders"]) if newest else (0, {})


def _stored(spark: SparkSession, table_path: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], feeds.MATCH_TABLE_SCHEMA)
    return spark.read.schema(feeds.MATCH_TABLE_SCHEMA).parquet(*(f"{table_path}/{f}" for f in folders))


def merge_into_match_table(spark: SparkSession, table_path: str, season: DataFrame, feed_rows: DataFrame) -> int:
    """Merge feed rows into the match table kept at ``table_path``; returns the
    new version.

    The first merge starts from the season file.  Later ones rewrite only the
    seasons that the feed rows touch, into a new folder; a version is one row
    of the ``commits`` table, written last, that names the folder of every
    season.  Readers see finished versions only, and what an interrupted merge
    left behind is never read.  The same feed rows, in any order and however
    often, give the same table.  One merge may run at a time.
    """
    table_path = table_path.rstrip("/")
    version, folders = _committed(spark, table_path)
    updates = feeds.feed_match_rows(feed_rows)
    if version:
        # Read twice: for the seasons touched and for the merge.
        updates = cut_lineage(feeds.latest_match_rows(updates), spark, "feed-updates")
        touched = {r[0] for r in updates.select(_season_name()).distinct().collect()}
        current = _stored(spark, table_path, [folders[s] for s in sorted(touched & folders.keys())])
    else:
        current = feeds.season_match_table(season)
    merged = feeds.merge_match_rows(current, updates).withColumn("season", _season_name())
    fresh = f"rows/{uuid.uuid4().hex}"
    merged.hint("rebalance", F.col("season")).write.partitionBy("season").parquet(f"{table_path}/{fresh}")
    written = spark.read.schema(f"{feeds.MATCH_TABLE_SCHEMA}, season string").parquet(f"{table_path}/{fresh}")
    folders = folders | {r[0]: f"{fresh}/season={r[0]}" for r in written.select("season").distinct().collect()}
    commit = spark.createDataFrame([(version + 1, folders)], _COMMITS)
    commit.coalesce(1).write.mode("append").parquet(f"{table_path}/commits")
    return version + 1


def read_match_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest finished version of the match table."""
    table_path = table_path.rstrip("/")
    return _stored(spark, table_path, sorted(_committed(spark, table_path)[1].values()))


def write_typed_season(raw: DataFrame, path: str, files: int | None = None, strict: bool = False) -> None:
    """Write the typed match table once, for the reports to read.

    ``files`` spreads the rows evenly over that many files, so later scans
    split across the cluster even when the source arrived as a few large
    files; by default the source's own layout is kept.  With ``strict`` the
    write fails on the first unreadable number.
    """
    typed = season_ingest(raw, strict=strict)
    if files:
        typed = typed.repartition(files)
    typed.write.parquet(path)
