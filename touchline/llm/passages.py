"""Passages that repeat across documents, by full-text indexes.

A window of consecutive words repeats if an earlier document holds the same
words.  Equal windows hold the same anchor, the smallest hash among their
shorter word runs, so documents are cut into segments of windows with one
anchor and segments meet by anchor.  Each shard builds a compressed index of
its segments and looks up every window by backward search; the documents of
the suffixes found tell which one is first.

Only segments whose anchor is found in several documents are sent to shards.
A bitmap of fixed size says which those are; its false hits cost time and
change no result.

A short passage that very many documents hold amid different text gives one
anchor more segments than a task should hold.  The windows of such segments are
spread by a hash of all their words, and the first document is found per hash.
"""

from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.bitmap import bitmap_of, may_hold
from touchline.llm.fmindex import FMIndex
from touchline.llm.hashing import grams, word_hashes
from touchline.llm.text import map_partition, map_rows, same_row, utf8, with_identity
from touchline.operators.lineage import cut_lineage

NO_ID = (1 << 63) - 1


def segments(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first window and number of windows of each segment of a text."""
    run = window // 2
    if len(hashes) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    least, width, wanted = grams(hashes, run), 1, window - run + 1
    while 2 * width <= wanted:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < wanted:
        least = np.minimum(least[: len(least) - (wanted - width)], least[wanted - width :])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[first].astype(np.int64), first, np.diff(np.append(first, len(least)))


def _shared_anchors(docs: DataFrame, window: int, bits: int) -> np.ndarray:
    """Bitmap of the anchors that two documents or more hold."""

    def rows_of(batch):
        for order, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
            for anchor in np.unique(segments(word_hashes(text.split()), window)[0]).tolist():
                yield anchor, order

    held = map_rows(docs.select("order", "text"), rows_of, "anchor long, order long")
    shared = held.groupBy("anchor").agg(F.min("order").alias("first"), F.max("order").alias("last")).where("first < last")
    return bitmap_of(shared.select("anchor"), bits)


def _segment_rows(docs: DataFrame, window: int, bitmap: np.ndarray) -> DataFrame:
    """The segments of shared anchors.  ``words`` holds 32-bit word hashes and
    is left out where the task has met the same segment before."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def rows_of(batches):
        met = set()
        for batch in batches:
            for doc_id, text_key, order, text in zip(*(batch.column(i).to_pylist() for i in range(3)), utf8(batch.column(3))):
                hashes = word_hashes(text.split())
                anchors, first, count = segments(hashes, window)
                hits = np.flatnonzero(may_hold(shared.value, anchors))
                for anchor, at, n in zip(anchors[hits].tolist(), first[hits].tolist(), count[hits].tolist()):
                    part = hashes[at : at + n + window - 1]
                    content = int(grams(part, len(part))[0].astype(np.int64))
                    words = None if content in met else (part >> np.uint64(32)).astype("<u4").tobytes()
                    met.add(content)
                    yield doc_id, text_key, order, anchor, content, at, 0 if words is None else len(part), words

    return map_partition(
        docs.select("doc_id", "text_key", "order", "text"), rows_of,
        "doc_id long, text_key long, order long, anchor long, content long, at int, size int, words binary",
    )


def first_holders(parts: list[np.ndarray], orders: list[int], window: int) -> list[np.ndarray]:
    """For each window of each segment, the smallest order among all segments
    that hold its words."""
    sizes = np.array([len(p) for p in parts])
    gap = np.zeros(1, np.int64)
    _, symbols = np.unique(np.concatenate(parts), return_inverse=True)
    text = np.concatenate([x for p in np.split(symbols + 1, np.cumsum(sizes)[:-1]) for x in (p, gap)])
    starts = np.cumsum(sizes + 1) - sizes - 1
    counts = sizes - window + 1
    of_window = np.repeat(np.arange(len(parts)), counts)
    ends = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + starts[of_window] + window
    index = FMIndex(text, window)
    low, high = index.ranges(text, ends, window)
    holder = np.repeat(np.array(orders), sizes + 1)[index.suffixes]
    first = np.array(orders)[of_window]
    many = np.flatnonzero(high - low > 1)
    if len(many):
        spans, which = np.unique(np.stack([low[many], high[many]], axis=1), axis=0, return_inverse=True)
        least = np.minimum.reduceat(np.append(holder, NO_ID), spans.ravel())[::2]
        first[many] = least[which.ravel()]
    return np.split(first, np.cumsum(counts)[:-1])


def _search_shards(window: int, most_words: int):
    """Collect whole anchors up to ``most_words`` words, index and search them."""

    def search(held):
        if held:
            found = first_holders([np.frombuffer(h[3], "<u4") for h in held], [h[2] for h in held], window)
            for (anchor, content, order, _, alone), first in zip(held, found):
                if not alone or (first < order).any():
                    yield anchor, content, first.tolist()

    def stream(batches):
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        held, n_words = [], 0
        for anchor, members in groupby(rows, key=itemgetter(0)):
            group = []
            for content, copies in groupby(members, key=itemgetter(1)):
                order, words, n = NO_ID, None, 0
                for _, _, one, text in copies:
                    order, words, n = min(order, one), words or text, n + 1
                group.append((anchor, content, order, words, n == 1))
            if len(group) == 1 and group[0][4]:
                continue
            held += group
            n_words += sum(len(g[3]) // 4 for g in group)
            if n_words >= most_words:
                yield from search(held)
                held, n_words = [], 0
        yield from search(held)

    return stream


def _first_by_hash(rows: DataFrame, window: int) -> DataFrame:
    """As the search of shards, for segments of any number: ``hits`` of each
    segment text that holds windows of several documents."""

    def rows_of(batch):
        for anchor, content, first, last, words in zip(*(c.to_pylist() for c in batch.columns)):
            hashes = grams(np.frombuffer(words, "<u4").astype(np.uint64), window).astype(np.int64)
            for i, key in enumerate(hashes.tolist()):
                yield anchor, content, i, key, first, last

    texts = rows.groupBy("anchor", "content").agg(F.min("order").alias("first"), F.max("order").alias("last"), F.max("words").alias("words"))
    windows = cut_lineage(
        map_rows(texts, rows_of, "anchor long, content long, i int, key long, first long, last long"), rows.sparkSession, "passage-windows"
    )
    shared = windows.groupBy("anchor", "key").agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first < last")
    return windows.drop("first", "last").join(shared, ["anchor", "key"]).groupBy("anchor", "content").agg(
        F.collect_list(F.struct("i", "first")).alias("hits")
    )


def repeated_passages(
    docs: DataFrame, window: int = 50, bits: int = 26, shard_words: int = 500_000, anchor_words: int = 100_000
) -> DataFrame:
    """``doc_id``, ``text_key`` and ``at`` for each document that repeats
    ``window`` words or more of one with a smaller id.

    ``at`` holds the word offsets at which repeated windows start; offsets
    next to each other form one longer interval.  Null ids come last in order.

    Shards hold up to ``shard_words`` words; an anchor whose segments have more than
    ``anchor_words`` is not sent to one, and its windows are spread by hash.
    """
    spark = docs.sparkSession
    whole = with_identity(docs).withColumn("order", F.coalesce("doc_id", F.lit(NO_ID)))
    rows = cut_lineage(_segment_rows(whole, window, _shared_anchors(whole, window, bits)), spark, "passage-segments")
    crowded = cut_lineage(
        rows.groupBy("anchor").agg(F.sum("size").alias("size")).where(F.col("size") > anchor_words).select("anchor"), spark, "crowded-anchors"
    )
    texts = rows.select("anchor", "content", "order", "words")
    found = map_partition(
        texts.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor", "content"),
        _search_shards(window, shard_words), "anchor long, content long, first array<long>",
    ).select("anchor", "content", F.transform("first", lambda f, i: F.struct(i.alias("i"), f.alias("first"))).alias("hits"))
    if not crowded.isEmpty():
        found = found.unionByName(_first_by_hash(texts.join(crowded, "anchor", "left_semi"), window))
    repeated = F.transform(F.filter("hits", lambda h: h["first"] < F.col("order")), lambda h: F.col("at") + h["i"])
    return (
        rows.drop("size", "words").join(found, ["anchor", "content"])
        .select("doc_id", "text_key", repeated.alias("at")).where(F.size("at") > 0)
        .groupBy("doc_id", "text_key").agg(F.flatten(F.collect_set("at")).alias("at"))
    )


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``n_words``, ``n_removed`` and ``kept_text``, the words outside all
    repeated windows, joined by single spaces.

    Windows are judged on the input, not on what is left of it.  Texts of
    fewer than ``window`` words lose nothing; null texts have no words.
    """

    def rows_of(batch):
        for doc_id, text, at in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), batch.column(2).to_pylist()):
            words = text.split()
            edge = np.zeros(len(words) + 1, np.int64)
            starts = np.unique(np.array(at or [], np.int64))
            edge[starts] += 1
            edge[starts + window] -= 1
            keep = np.cumsum(edge)[:-1] == 0
            kept = b" ".join(words) if keep.all() else b" ".join(w for w, k in zip(words, keep.tolist()) if k)
            yield doc_id, len(words), len(words) - int(keep.sum()), kept.decode()

    whole, passages = with_identity(docs), repeated_passages(docs, window)
    joined = whole.join(passages, same_row(whole, passages), "left").select(whole["doc_id"], "text", "at")
    return map_rows(joined, rows_of, "doc_id long, n_words long, n_removed long, kept_text string", chunk=500)
