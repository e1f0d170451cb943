"""Near-duplicate documents by an exact Jaccard join on word shingles.

The join works on a matrix of tokens (shingles) and groups of similar
documents.  Two documents can only reach the threshold if they share one of
their rarest tokens, so the matrix holds only each document's leading tokens
in an order from rare to frequent.  Tokens that the same documents lead with,
such as those of a passage, are one column of it.

1. Documents that share many leading tokens with the first or the last
   holder of those tokens are compared with it; what links becomes a group.  A crowd of
   copies collapses into one group here, without comparing all its pairs.
2. The first column that a document has in common with a group's union bounds
   its overlap with any member.  Only groups that can still qualify are opened,
   and the document is compared with their members exactly.

Links found in both steps join documents into components.
"""

import zlib
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.bitmap import bitmap_of, may_hold
from touchline.llm.hashing import grams, word_hashes
from touchline.llm.text import map_partition, utf8, with_identity
from touchline.operators.graph import connected_components
from touchline.operators.lineage import cut_lineage, drop_scratch_table, scratch_table

CELLS = 1 << 22
RANK_BITS = 48


def shingle_set(text: bytes, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words, A-Z in lower case; a
    shorter text is one run."""
    words = word_hashes(text.lower().split())
    if 0 < len(words) < size:
        return grams(np.append(words, np.uint64(len(words))), len(words) + 1)
    return np.unique(grams(words, size))


def pack_tokens(tokens: np.ndarray) -> bytes:
    """Six bytes a token: the upper 48 bits tell tokens of two documents apart."""
    return np.ascontiguousarray((tokens >> np.uint64(16)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def unpack_tokens(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return wide.view("<u8").ravel()


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``content`` (a hash of the set; null when
    empty) and ``tokens``, left out where the task has met the set before."""

    def rows_of(batches):
        met = set()
        for batch in batches:
            for doc_id, text_key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8(batch.column(2))):
                tokens = shingle_set(text, size)
                if not len(tokens):
                    yield doc_id, text_key, 0, None, None
                    continue
                content = int(grams(tokens, len(tokens))[0].astype(np.int64))
                yield doc_id, text_key, len(tokens), content, None if content in met else pack_tokens(tokens)
                met.add(content)

    return map_partition(
        with_identity(docs), rows_of,
        "doc_id long, text_key long, n_shingles long, content long, tokens binary", chunk=1000,
    )


def token_ranks(sets: DataFrame) -> np.ndarray:
    """How frequent tokens are, by ``CELLS`` counters over all documents.

    Tokens share counters, which can only change the order in which tokens are
    tried, never the result.  Ranks are logarithms, 8 to an octave.
    """
    slices = 64

    def count(batches):
        cells = np.zeros(CELLS, np.int32)
        for batch in batches:
            for i in range(0, len(batch), 1000):
                tokens = unpack_tokens(b"".join(batch.column(0).slice(i, 1000).to_pylist()))
                held, times = np.unique(tokens % CELLS, return_counts=True)
                cells[held] += times.astype(np.int32)
        yield from ((i, zlib.compress(part.tobytes(), 1)) for i, part in enumerate(np.split(cells, slices)))

    def add(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals[i] = totals.get(i, 0) + np.frombuffer(zlib.decompress(part), np.int32).astype(np.int64)
        yield from ((i, np.minimum(8 * np.log2(part + 1.0), 255).astype(np.uint8).tobytes()) for i, part in totals.items())

    schema = "slice int, counts binary"
    ranks = np.zeros((slices, CELLS // slices), np.uint8)
    for part in map_partition(map_partition(sets, count, schema).repartition("slice"), add, schema).toLocalIterator():
        ranks[part["slice"]] = np.frombuffer(part["counts"], np.uint8)
    return ranks.ravel()


def _leading_tokens(sets: DataFrame, ranks: Broadcast, percent: int) -> DataFrame:
    """A row per document and leading token: ``token`` (rank and hash),
    ``content`` and ``place`` among the document's tokens.  Only the last
    leading token carries ``n``, the number of all its tokens."""

    def rows_of(batches):
        for batch in batches:
            for content, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens = unpack_tokens(packed)
                n = len(tokens)
                lead = n - -(-percent * n // 100) + 1
                tokens = tokens | ranks.value[tokens % CELLS].astype(np.uint64) << np.uint64(RANK_BITS)
                if lead < n:
                    tokens = np.partition(tokens, lead - 1)[:lead]
                tokens = np.sort(tokens).astype(np.int64).tolist()
                yield from ((t, content, i, None) for i, t in enumerate(tokens[:-1]))
                yield tokens[-1], content, lead - 1, n

    return map_partition(sets, rows_of, "token long, content long, place int, n int")


def _columns(leading: DataFrame, percent: int) -> DataFrame:
    """A row per document and matrix column: the leading tokens that the
    document shares with exactly the same others.

    ``holders`` names the column by sums over the hashes of its documents,
    ``tokens`` is how many tokens it stands for and ``until`` is the document's
    last leading token.  If this is the first column that two documents have
    in common, they share nothing in front of it.  That leaves room for a
    partner of ``slack / percent`` tokens at most.  A partner whose leading
    tokens end later would also lead with what they share up to ``until``, so
    tokens there that nobody else leads with don't count: ``later_slack``.
    """
    by_token, by_content = Window.partitionBy("token"), Window.partitionBy("content")
    halves = F.col("content").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("content", 32)
    is_shared = F.min("content").over(by_token) < F.max("content").over(by_token)
    holders = F.when(is_shared, F.xxhash64(*(F.sum(half).over(by_token) for half in halves)))
    # The last leading token comes along even if nobody else has it.
    held = leading.withColumn("holders", holders).where("holders is not null or n is not null").dropDuplicates(["token", "content"])
    placed = held.select(
        "content", "holders", "place", F.max("n").over(by_content).alias("n"), F.max("token").over(by_content).alias("until"),
        (F.count("holders").over(by_content) - F.row_number().over(by_content.orderBy("token")) + 1).alias("to_come"),
    ).where("holders is not null")

    def room(common: Column) -> Column:
        return (100 + percent) * common.cast("long") - percent * F.col("n")

    return placed.groupBy("content", "holders", "n", "until").agg(
        F.count("*").alias("tokens"),
        room(F.col("n") - F.min("place")).alias("slack"),
        room(F.max("to_come") + F.expr(f"ceil({percent} * n / 100) - 1")).alias("later_slack"),
    )


def _compare(percent: int):
    """Per group block, compare queries with all members and yield one link for
    each query that reaches the threshold with any."""

    def stream(batches):
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        for _, block in groupby(rows, key=itemgetter(0, 1)):
            names, members, tokens = [], [], None
            for _, _, is_query, content, packed in block:
                if not is_query:
                    names.append(content)
                    members.append(unpack_tokens(packed))
                    continue
                if not members:
                    break
                if tokens is None:
                    sizes = np.array([len(m) for m in members])
                    tokens = np.concatenate(members)
                    order = np.argsort(tokens, kind="stable")
                    tokens, owner = tokens[order], np.repeat(np.arange(len(members)), sizes)[order]
                query = np.sort(unpack_tokens(packed))
                at = np.minimum(np.searchsorted(query, tokens), len(query) - 1)
                common = np.bincount(owner[query[at] == tokens], minlength=len(members))
                linked = np.flatnonzero(100 * common >= percent * (len(query) + sizes - common))
                linked = [names[i] for i in linked.tolist() if names[i] != content]
                if linked:
                    yield content, linked[0]

    return stream


def _verified(sets: DataFrame, queries: DataFrame, members: DataFrame, percent: int, block: int = 256) -> DataFrame:
    """Links between ``queries`` (``content``, ``group``) and ``members`` of
    those groups (same columns).  Large groups are split into blocks."""
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / block).alias("blocks"))
    part = members.join(sizes, "group").select("group", F.pmod(F.xxhash64("content"), "blocks").alias("block"), F.lit(False).alias("is_query"), "content")
    asked = queries.join(sizes, "group").select(
        "group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("is_query"), "content"
    )
    wanted = cut_lineage(part.unionByName(asked), sets.sparkSession, "similar-wanted")
    spark = sets.sparkSession
    shared = spark.sparkContext.broadcast(bitmap_of(wanted.select("content"), 26))

    def needed(batches):
        # Most documents have no counterpart: their sets stay where they are.
        for batch in batches:
            yield batch.filter(pa.array(may_hold(shared.value, batch.column(0).to_numpy())))

    one_each = sets.mapInArrow(needed, sets.schema).dropDuplicates(["content"])
    rows = wanted.join(one_each, "content").select("group", "block", "is_query", "content", "tokens")
    links = cut_lineage(map_partition(
        rows.repartition("group", "block").sortWithinPartitions("group", "block", "is_query"), _compare(percent), "src long, dst long"
    ), spark, "similar-links")
    shared.destroy()
    return links


def similar_groups(docs: DataFrame, percent: int = 75, size: int = 5) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``text_key``, ``n_shingles``, ``component_id`` and ``is_first``, true for
    the document of a component that has the smallest id.

    Two documents link if ``percent`` of the union of their shingles is
    shared.  ``component_id`` is the smallest ``doc_id`` reachable by links.
    Null texts and texts without words have no shingles and link with nothing;
    null ids are passed over when the smallest is taken.
    """
    spark = docs.sparkSession
    whole, path = scratch_table(_sets(docs, size), spark, "similar-sets")
    found = cut_lineage(whole.drop("tokens"), spark, "similar-documents")
    sets = whole.where("tokens is not null").select("content", "tokens")
    ranks = spark.sparkContext.broadcast(token_ranks(sets.select("tokens")))
    shared = cut_lineage(_columns(_leading_tokens(sets, ranks, percent), percent), spark, "similar-shared")
    ranks.destroy()
    end = F.struct("content", "n", "slack")
    ends = shared.groupBy("holders").agg(F.array(F.min(end), F.max(end)).alias("ends"))
    # Sizes, and what either side has left at the first column in common, rule out most pairs that share a passage only.
    stars = (
        shared.join(ends, "holders").select("content", "n", "tokens", "slack", F.explode("ends").alias("end")).where("content != end.content")
        .groupBy(F.col("end.content").alias("group"), "content", "n", F.col("end.n").alias("group_n"))
        .agg(F.sum("tokens").alias("common"), F.max("slack").alias("slack"), F.max("end.slack").alias("group_slack"))
        .where(
            (6 * F.col("common") >= F.expr(f"n - ceil({percent} * n / 100) + 1"))
            & (F.col("slack") >= percent * F.col("group_n")) & (F.col("group_slack") >= percent * F.col("n"))
        ).select("content", "group")
    )
    stars = cut_lineage(stars, spark, "similar-stars")
    hubs = stars.select(F.col("group").alias("content"), "group").distinct()
    links = _verified(sets, stars, hubs, percent)
    groups = connected_components(spark, links).select(F.col("node").alias("content"), F.col("component").alias("group"))

    rows = shared.join(groups, "content", "left").withColumn("group", F.coalesce("group", "content"))
    rows = cut_lineage(rows, spark, "similar-rows")
    groups = cut_lineage(
        rows.groupBy("group").agg(
            F.min("until").alias("known_until"), F.min("n").alias("least_n"), F.max("n").alias("most_n"),
            F.count_distinct("content").alias("members"),
        ),
        spark, "similar-groups",
    )
    matrix = rows.groupBy("holders", "group").agg(F.max("slack").alias("group_slack")).join(groups, "group")
    asking = rows.withColumnRenamed("group", "own").join(
        groups.select(F.col("group").alias("own"), F.col("known_until").alias("own_until"), F.col("members").alias("own_members")), "own"
    )
    # The smaller of two groups asks the other; of equal ones, the one whose leading tokens end earlier.
    room = F.when(F.col("until") <= F.col("known_until"), F.col("later_slack")).otherwise(F.col("slack"))
    met = asking.join(matrix, "holders").where(
        (F.struct("own_members", "own_until", "own") < F.struct("members", "known_until", "group"))
        & (100 * F.col("most_n") >= percent * F.col("n")) & (100 * F.col("n") >= percent * F.col("least_n"))
        & (room >= percent * F.col("least_n")) & (F.col("group_slack") >= percent * F.col("n"))
    )
    queries = cut_lineage(met.select("content", "group").distinct(), spark, "similar-queries")
    members = rows.select("content", "group").distinct().join(queries.select("group").distinct(), "group", "left_semi")
    more = _verified(sets, queries, members, percent)

    drop_scratch_table(spark, path)
    return label_components(found, links.unionByName(more))


def label_components(found: DataFrame, links: DataFrame) -> DataFrame:
    """Give every document of ``found`` (``doc_id``, ``text_key``, ``n_shingles``,
    ``content``) the smallest ``doc_id`` that ``links`` between contents reach."""
    components = connected_components(found.sparkSession, links).withColumnRenamed("node", "content")
    placed = found.select("doc_id", "text_key", "n_shingles", "content").join(components, "content", "left").withColumn(
        "component", F.coalesce("component", "content")
    )
    me = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    smallest = placed.where("component is not null").groupBy("component").agg(F.min(me).alias("first"))
    alone = F.col("component").isNull()
    return placed.join(smallest, "component", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        (alone | (me == F.col("first"))).alias("is_first"),
    )


def keep_first(docs: DataFrame, percent: int = 75, size: int = 5) -> DataFrame:
    """The rows of ``docs``, all columns, that come first in their component;
    exact repeats of a row are one row."""
    key = F.xxhash64("doc_id", "text_key").alias("key")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_key")).select("*", key)
    first = similar_groups(docs, percent, size).where("is_first").select(key)
    # Join and de-duplication go by one key, so the texts move once.
    return rows.join(first, "key", "left_semi").dropDuplicates(["key", "doc_id", "text_key"]).select("row.*")
