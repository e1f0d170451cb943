"""Spans as text: ``kind:start:end``, comma-joined."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def spans_text(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Join sorted ``start, kind, end`` structs; ``kind`` is an index into ``kinds``."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def count_kind(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
