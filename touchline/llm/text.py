"""Text conventions shared by the corpus operators.

* White space is ASCII only: space, tab, line feed, vertical tab, form feed
  and carriage return.  A word is a run of anything else.  ``bytes.split()``
  and ``bytes.strip()`` use exactly this set, so Python steps work on UTF-8
  bytes.
* A null text holds no words; operators that return text treat it as empty.
* A row is told apart by its id and a 64-bit hash of its text, so rows that
  share an id but not a text are different documents, exact repeats of a row
  are one document, and a null id is an id like any other.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def with_identity(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, ``text_key``, ``text`` and the named further columns."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text", *more)


def same_row(left: DataFrame, right: DataFrame) -> Column:
    """Join condition: both sides hold the same document."""
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_key"] == right["text_key"])


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as UTF-8 bytes; null becomes empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def map_rows(
    df: DataFrame, rows_of: Callable[[pa.RecordBatch], Iterable[tuple]], schema: str, chunk: int = 20_000
) -> DataFrame:
    """Apply ``rows_of`` to every Arrow batch and return the tuples it yields
    as rows, in batches of ``chunk`` so that output memory stays bounded."""
    return map_partition(df, lambda batches: (row for b in batches for row in rows_of(b)), schema, chunk)


def map_partition(
    df: DataFrame, rows_of: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]], schema: str, chunk: int = 20_000
) -> DataFrame:
    """As ``map_rows`` with a function over a partition's stream of batches."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for row in rows_of(batches):
            held.append(row)
            if len(held) >= chunk:
                yield _batch(held, arrow)
                held = []
        if held:
            yield _batch(held, arrow)

    return df.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
