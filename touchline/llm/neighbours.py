"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree halves space by random directions until its leaves are small.  A
query walks all trees through one priority queue, always opening the branch
whose boundary it is closest to, whichever tree that is in, until the leaves
it has reached should hold enough vectors.  Queries and vectors then meet leaf
by leaf, where every vector is scored exactly.
"""

import heapq
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.text import map_partition, map_rows
from touchline.operators.lineage import cut_lineage


@dataclass(frozen=True)
class Tree:
    """Inner node ``i`` sends ``v`` right if ``v @ normal[i] > offset[i]``; its
    children are ``2 * i + 1`` and ``2 * i + 2``."""

    normal: np.ndarray
    offset: np.ndarray
    depth: int

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        node = np.zeros(len(vectors), np.int64)
        for _ in range(self.depth):
            right = np.einsum("ij,ij->i", vectors, self.normal[node]) > self.offset[node]
            node = 2 * node + 1 + right
        return node


def grow(sample: np.ndarray, n_trees: int, depth: int, seed: int) -> list[Tree]:
    """Trees of equal depth, cut at the sample's median along each direction."""
    rng = np.random.default_rng(seed)
    trees = []
    for _ in range(n_trees):
        normal = rng.standard_normal(((1 << depth) - 1, sample.shape[1]))
        normal /= np.linalg.norm(normal, axis=1, keepdims=True)
        offset = np.zeros(len(normal))
        members = {0: np.arange(len(sample))}
        for node in range(len(normal)):
            rows = members.pop(node)
            along = sample[rows] @ normal[node]
            offset[node] = np.median(along) if len(rows) else 0.0
            members[2 * node + 1], members[2 * node + 2] = rows[along <= offset[node]], rows[along > offset[node]]
        trees.append(Tree(normal, offset, depth))
    return trees


def search(trees: list[Tree], query: np.ndarray, n_leaves: int) -> list[tuple[int, int]]:
    """The ``n_leaves`` best leaves as ``(tree, node)``, in the order in which
    one queue over all trees reaches them."""
    margins = [t.normal @ query - t.offset for t in trees]
    first = len(trees[0].normal)
    queue = [(0.0, t, 0) for t in range(len(trees))]
    found = []
    while queue and len(found) < n_leaves:
        far, t, node = heapq.heappop(queue)
        while node < first:
            margin = margins[t][node]
            near, other = (2 * node + 2, 2 * node + 1) if margin > 0 else (2 * node + 1, 2 * node + 2)
            heapq.heappush(queue, (max(far, abs(margin)), t, other))
            node = near
        found.append((t, node))
    return found


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector is not null or zero and has only finite components."""
    v = F.col("embedding")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select("vec_id", v.cast("array<double>").alias("embedding")).where(
        v.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(v, lambda x: x != 0)
    )


def _best(scores: np.ndarray, k: int) -> list[np.ndarray]:
    """Per row, the columns of its ``k`` highest finite scores and of any ties."""
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k]
    else:
        least = np.full(len(scores), -np.inf)
    return [np.flatnonzero((row >= low) & (row > -np.inf)) for row, low in zip(scores, least)]


def _score_blocks(k: int, at_once: int = 128):
    """Score queries against the leaves they open, one block of vectors at a
    time.  A block's vectors come first and are bounded in number; its queries
    stream past them."""

    def rows(batches):
        for b in batches:
            yield from zip(*(c.to_pylist() for c in b.columns))

    def answer(queries, vectors, ids, first, last):
        scores = np.full((len(queries), len(vectors)), -np.inf)
        asked: dict[int, list[int]] = {}
        for i, (_, _, leaves) in enumerate(queries):
            for leaf in leaves:
                asked.setdefault(leaf, []).append(i)
        points = np.array([q for _, q, _ in queries])
        for leaf, who in asked.items():
            if leaf in first:
                part = slice(first[leaf], last[leaf])
                scores[who, part] = points[who] @ vectors[part].T
        for (entry, _, _), row, columns in zip(queries, scores, _best(scores, k)):
            found = sorted(((-row[c], i) for c in columns for i in ids[c]))[:k]
            yield from ((entry, i, -score) for score, i in found)

    def stream(batches):
        for _, block in groupby(rows(batches), key=itemgetter(0, 1)):
            vectors, ids, first, last, held = [], [], {}, {}, []
            for _, _, is_query, leaf, entry, vector, more in block:
                if not is_query:
                    first.setdefault(leaf, len(vectors))
                    vectors.append(vector)
                    ids.append(more)
                    last[leaf] = len(vectors)
                    continue
                if isinstance(vectors, list):
                    vectors = np.array(vectors)
                if len(vectors):
                    held.append((entry, vector, more))
                if len(held) == at_once:
                    yield from answer(held, vectors, ids, first, last)
                    held = []
            if held:
                yield from answer(held, vectors, ids, first, last)

    return stream


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, n_trees: int = 4, share: float = 0.4,
    sample_rows: int = 20_000, leaf_rows: int = 32, block_rows: int = 20_000, few_rows: int = 1000, seed: int = 7,
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` by inner product for each row of
    ``queries``, leaving out the query's own id (both have ``vec_id`` and
    ``embedding``): ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``,
    ties to the smaller id.

    The forest is fitted on at most ``sample_rows`` vectors, down to leaves of
    ``leaf_rows`` sampled rows, and indexes every vector.  A query opens
    ``share`` of all leaves, and every leaf while there are at most ``few_rows``
    different vectors.  Vectors get one more coordinate that brings them to
    equal length, so that near in space means a large inner product; what nearly
    all have in common there is left out, since it would outweigh directions.
    The ``leaf_rows`` longest vectors are scored for every query.

    Equal vectors are one entry with their ``k + 1`` smallest ids, all that a
    result can hold, so copies never crowd a leaf; a crowded range of leaves
    is split into blocks of about ``block_rows`` entries.  Vectors that are
    null, zero, or hold a null or non-finite component take no part.  Vectors
    with different numbers of components have no inner product: each number has
    a forest of its own.  A query without candidates has no rows.
    """
    widths = [r[0] for r in usable(vectors).select(F.size("embedding").alias("width")).distinct().orderBy("width").collect()]
    if not widths:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionByName, (
        _nearest_of_width(vectors, queries, width, k, n_trees, share, sample_rows, leaf_rows, block_rows, few_rows, seed) for width in widths
    ))


def _nearest_of_width(
    vectors: DataFrame, queries: DataFrame, width: int, k: int, n_trees: int, share: float,
    sample_rows: int, leaf_rows: int, block_rows: int, few_rows: int, seed: int,
) -> DataFrame:
    """``nearest`` among the vectors and queries of ``width`` components."""
    spark = vectors.sparkSession
    good = usable(vectors)
    by_id = Window.partitionBy("embedding").orderBy("vec_id")
    copies = good.where(F.size("embedding") == width).withColumn("copy", F.row_number().over(by_id)).where(F.col("copy") <= k + 1)
    entries = cut_lineage(
        copies.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .withColumn("entry", F.xxhash64("embedding")), spark, "ann-entries",
    )
    squared = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    top = entries.orderBy(F.desc(squared), "entry").limit(leaf_rows + 1).select("embedding", "ids").collect()
    long_points, long_ids = np.array([t[0] for t in top[:leaf_rows]]), [t[1] for t in top[:leaf_rows]]
    longest = float(np.square(top[-1][0]).sum())
    sample = np.array([r[0] for r in entries.orderBy("entry").limit(sample_rows).select("embedding").collect()])
    depth = max(1, int(np.log2(max(2, len(sample) / leaf_rows))))
    if len(sample) <= min(few_rows, sample_rows - 1):
        n_trees, share = 1, 1.0
    common = float(np.quantile(_level(sample, longest)[:, -1], 0.05))
    forest = spark.sparkContext.broadcast(grow(_level(sample, longest, common), n_trees, depth, seed))
    n_leaves = max(1, round(share * n_trees * (1 << depth)))

    def place(batch):
        entry, ids, points = (batch.column(i).to_pylist() for i in range(3))
        leaves = np.stack([t.leaves(_level(np.array(points), longest, common)) for t in forest.value], axis=1)
        yield from zip(entry, ids, points, leaves.tolist())

    def open_leaves(batch):
        for entry, point in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            yield entry, point, search(forest.value, np.array([*point, 0.0]), n_leaves)

    def score_longest(batch):
        for entry, point in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            scores = long_points @ np.array(point)
            yield from ((entry, i, -s) for s, i in sorted((-s, i) for s, ids in zip(scores.tolist(), long_ids) for i in ids)[: k + 1])

    # Leaves next to each other in a tree form a range; crowded ranges have several blocks.
    ranges = 1 << min(depth, 3)
    range_of = f"leaf.tree * {ranges} + (leaf.node - {(1 << depth) - 1}) * {ranges} div {1 << depth}"
    placed = cut_lineage(
        map_rows(entries.select("entry", "ids", "embedding"), place, "entry long, ids array<long>, embedding array<double>, nodes array<int>"),
        spark, "ann-placed",
    ).withColumn("leaf", F.explode(F.transform("nodes", lambda n, t: F.struct(t.alias("tree"), n.alias("node"))))).withColumn("range", F.expr(range_of))
    blocks = F.broadcast(placed.groupBy("range").agg(F.ceil(F.count("*") / block_rows).alias("blocks")))
    points = usable(queries).where(F.size("embedding") == width).select(F.xxhash64("embedding").alias("entry"), "embedding").distinct()
    asked = map_rows(
        points, open_leaves, "entry long, embedding array<double>, leaves array<struct<tree: int, node: int>>",
    ).select("entry", "embedding", F.explode("leaves").alias("leaf")).withColumn("range", F.expr(range_of))
    asked = asked.groupBy("entry", "range").agg(
        F.first("embedding").alias("embedding"), F.collect_list(F.col("leaf.node").cast("long")).alias("more")
    )
    rows = placed.join(blocks, "range").select(
        "range", F.pmod("entry", "blocks").alias("block"), F.lit(False).alias("is_query"), F.col("leaf.node").alias("leaf"),
        "entry", "embedding", F.col("ids").alias("more"),
    ).unionByName(asked.join(blocks, "range").select(
        "range", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("is_query"),
        F.lit(0).alias("leaf"), "entry", "embedding", "more",
    ))
    found = map_partition(
        rows.repartition("range", "block").sortWithinPartitions("range", "block", "is_query", "leaf"),
        _score_blocks(k + 1), "entry long, vec_id long, score double",
    ).unionByName(map_rows(points, score_longest, "entry long, vec_id long, score double")).groupBy("entry", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("entry").orderBy(F.desc("score"), "vec_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1).drop("rank")
    who = usable(queries).select(F.col("vec_id").alias("query_id"), F.xxhash64("embedding").alias("entry"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        who.join(best, "entry").where(~F.col("vec_id").eqNullSafe(F.col("query_id")))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _level(points: np.ndarray, longest: float, common: float = 0.0) -> np.ndarray:
    """Add the coordinate that brings every vector to the greatest length, less
    ``common``."""
    rest = np.sqrt(np.maximum(0.0, longest - np.einsum("ij,ij->i", points, points)))
    return np.column_stack([points, rest - common])
