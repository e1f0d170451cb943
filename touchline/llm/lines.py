"""Corpus-wide line de-duplication.

Line keys are range-partitioned and sorted by key, document and position, so
that each task streams the occurrences of a key in order and holds only the
few it has not decided on.  Ranges split within a key: a line that a third of
all documents share is spread over many tasks.  The result is a compressed
bitmap of kept lines per document, not text.
"""

import hashlib
import zlib
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.bitmap import bitmap_of, may_hold
from touchline.llm.text import map_partition, map_rows, same_row, utf8, with_identity
from touchline.operators.lineage import cut_lineage


def line_key(line: bytes) -> bytes:
    """What lines are compared by: stripped at both ends, A-Z in lower case."""
    return line.strip().lower()


def _occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    def rows_of(batch):
        for doc_id, text_key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8(batch.column(2))):
            lines = text.split(b"\n")
            for position, key in enumerate(map(line_key, lines)):
                if len(key) >= min_chars and (min_chars < 2 or len(key.decode()) >= min_chars):
                    yield hashlib.blake2b(key, digest_size=16).digest(), doc_id, text_key, position, len(lines)

    return map_rows(
        with_identity(docs), rows_of, "line binary, doc_id long, text_key long, position int, n_lines int"
    )


def _repeats(min_docs: int):
    """Stream sorted occurrences and yield those of keys with ``min_docs`` documents.

    Fewer than ``min_docs`` documents are held at a time.  A key can go on in
    the neighbouring tasks only if it is the first or the last one here: its
    undecided rows are yielded as open, with one more row that tells how many
    documents this task saw, and the totals settle them.
    """

    def stream(batches):
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        runs = groupby(rows, key=itemgetter(0))
        run, at_edge = next(runs, None), True
        while run is not None:
            line, members = run
            held, n_docs = [], 0
            for _, one in groupby(members, key=itemgetter(1, 2)):
                n_docs += 1
                held.extend(one)
                if n_docs >= min_docs:
                    yield from ((*r, False, None) for r in held)
                    held = []
            run = next(runs, None)
            if at_edge or run is None:
                yield from ((*r, True, None) for r in held)
                yield line, None, None, None, None, True, n_docs
            at_edge = False

    return stream


def repeated_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """``doc_id``, ``text_key``, ``position`` and ``n_lines`` of every line
    whose key is found in at least ``min_docs`` documents."""
    order = ["line", "doc_id", "text_key"]
    found = map_partition(
        _occurrences(docs, min_chars).repartitionByRange(*order).sortWithinPartitions(*order, "position"),
        _repeats(min_docs),
        "line binary, doc_id long, text_key long, position int, n_lines int, open boolean, n_docs long",
    )
    found = cut_lineage(found, docs.sparkSession, "repeated-lines")
    totals = found.where("n_docs is not null").groupBy("line").agg(F.sum("n_docs").alias("total"))
    settled = found.where("open and n_docs is null").join(totals.where(F.col("total") >= min_docs), "line", "left_semi")
    columns = ["doc_id", "text_key", "position", "n_lines"]
    return found.where("not open").select(columns).unionByName(settled.select(columns))


def line_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_dropped`` and ``keep`` for each document
    that loses lines; ``keep`` is a zlib-compressed bitmap, a set bit for each
    line that stays.  All other documents stay whole."""

    def rows_of(batch):
        for doc_id, text_key, n_lines, gone in zip(*(c.to_pylist() for c in batch.columns)):
            keep = np.ones(n_lines, bool)
            keep[gone] = False
            yield doc_id, text_key, n_lines - int(keep.sum()), zlib.compress(np.packbits(keep).tobytes())

    dropped = repeated_lines(docs, min_docs, min_chars).groupBy("doc_id", "text_key").agg(
        F.first("n_lines").alias("n_lines"), F.collect_list("position").alias("gone")
    )
    return map_rows(dropped, rows_of, "doc_id long, text_key long, n_dropped long, keep binary")


def kept_text(text: str, keep: bytes | None) -> str:
    """The lines that a bitmap keeps, joined by line feeds."""
    if keep is None:
        return text
    lines = text.split("\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines))
    return "\n".join(line for line, bit in zip(lines, bits) if bit)


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Apply the bitmaps: one row per row of ``docs`` with ``doc_id``,
    ``text_key``, ``n_lines`` (before), ``n_dropped`` and ``kept_text``.

    Null and empty texts are one empty line, which has no key and stays.
    """

    def rows_of(batch):
        for doc_id, text_key, text, n_dropped, keep in zip(*(c.to_pylist() for c in batch.columns)):
            text = text or ""
            yield doc_id, text_key, text.count("\n") + 1, n_dropped or 0, kept_text(text, keep)

    whole, maps = with_identity(docs), line_bitmaps(docs, min_docs, min_chars)
    joined = whole.join(maps, same_row(whole, maps), "left").select(
        whole["doc_id"], whole["text_key"], "text", "n_dropped", "keep"
    )
    return map_rows(
        joined, rows_of, "doc_id long, text_key long, n_lines long, n_dropped long, kept_text string", chunk=500
    )


def without_repeated_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """``docs`` with all its columns and rows, the texts without repeated lines.

    Only documents that may lose lines are joined with the bitmaps; all other
    texts stay where they are.
    """
    spark = docs.sparkSession
    key = F.xxhash64("doc_id", F.xxhash64("text")).alias("key")
    maps = line_bitmaps(docs, min_docs, min_chars).select(F.xxhash64("doc_id", "text_key").alias("key"), "doc_id", "text_key", "keep")
    maps = cut_lineage(maps, spark, "line-bitmaps")
    changed = spark.sparkContext.broadcast(bitmap_of(maps.select("key"), 26))

    @F.pandas_udf("boolean")
    def may_change(keys: pd.Series) -> pd.Series:
        return pd.Series(may_hold(changed.value, keys.to_numpy()))

    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_key"), may_change(key).alias("may_change"))
    apply = F.udf(lambda text, keep: None if text is None else kept_text(text, keep), "string", useArrow=True)
    moved, maps = rows.where("may_change"), maps.drop("key")
    joined = moved.join(maps, same_row(moved, maps), "left")
    return rows.where("not may_change").select("row.*").unionByName(joined.select(
        *(apply("row.text", "keep").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns)
    ))
