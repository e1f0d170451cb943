"""Iterative graph algorithms on DataFrames: connected components by
minimum-label propagation, and weighted PageRank by power iteration.

Each iteration is a join of the edge table with the current node table and
an aggregation per node.  The node table is written to the checkpoint
folder after every iteration, so plans stay one iteration deep and a lost
executor only costs the current iteration.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.lineage import cut_lineage


def connected_components(spark: SparkSession, edges: DataFrame, max_iter: int = 200) -> DataFrame:
    """Label every node with the smallest node in its component.

    ``edges`` has columns ``src`` and ``dst`` of one sortable type
    (undirected; NULLs are not allowed).  Returns ``node, component``.  An
    iteration takes the smallest label among a node's neighbours and then that
    label's own label, so long chains close in few iterations.  Raises an
    error if labels still change after ``max_iter`` iterations.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = cut_lineage(both.distinct(), spark, "cc-edges")
    labels = cut_lineage(
        links.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("least")).select(
            "node", F.least("node", "least").alias("component")
        ),
        spark, "cc-labels",
    )
    for _ in range(max_iter):
        offered = links.join(labels.select(F.col("node").alias("src"), "component"), "src").groupBy(
            F.col("dst").alias("node")
        ).agg(F.min("component").alias("offer"))
        nearer = labels.join(offered, "node").select("node", "component", F.least("component", "offer").alias("nearer"))
        jump = labels.select(F.col("node").alias("nearer"), F.col("component").alias("beyond"))
        step = cut_lineage(
            nearer.join(jump, "nearer").select(
                "node", F.least("nearer", "beyond").alias("component"),
                (F.least("nearer", "beyond") < F.col("component")).alias("changed"),
            ),
            spark, "cc-labels",
        )
        labels = step.select("node", "component")
        if step.where("changed").isEmpty():
            return labels
    raise RuntimeError(f"components still change after {max_iter} iterations")


def pagerank(
    spark: SparkSession,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-9,
    max_iter: int = 500,
    cut_every: int = 10,
) -> DataFrame:
    """Weighted PageRank over ``edges`` (``src``, ``dst``, ``weight``).

    Nodes are every ``src`` and ``dst``.  A node's score flows to its
    out-links in proportion to their weights; nodes without out-links
    (dangling nodes) spread their score over all nodes, as does the
    teleport share ``1 - damping``.  Scores sum to 1.  Iterates until the
    L1 change falls below ``tol`` and raises an error if that takes more than
    ``max_iter`` iterations.

    Every node has a marker self-link, so one join of the link table with
    the scores carries both the flow and each node's own row: an iteration
    reads the previous scores once and is one aggregation.  The uniform
    share of the next iteration needs only the total score of dangling
    nodes, which the same small action that checks convergence returns.
    Iterations are cached and cut to the checkpoint folder every
    ``cut_every`` iterations.
    """
    weights = edges.groupBy("src", "dst").agg(F.sum("weight").alias("w"))
    flowing = weights.where(F.col("w") > 0)
    out_w = flowing.groupBy("src").agg(F.sum("w").alias("out_w"))
    nodes = weights.select(F.col("src").alias("node")).unionByName(weights.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.join(out_w.withColumnRenamed("src", "node"), "node", "left").select(
        "node", F.col("out_w").isNull().alias("dangling")
    )
    # Each link carries the share of the sender's score it moves.
    shares = flowing.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("w"))
    links = shares.select("src", "dst", "w", F.lit(False).alias("own"), F.lit(False).alias("dangling")).unionByName(
        nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("w"),
                     F.lit(True).alias("own"), "dangling")
    )
    links = cut_lineage(links, spark, "pr-links").cache()
    counts = links.where(F.col("own")).agg(F.count(F.lit(1)), F.count_if(F.col("dangling"))).collect()[0]
    n, n_dangling = counts[0], counts[1]
    if n == 0:
        links.unpersist()
        return spark.createDataFrame([], "node string, score double")
    ranks = links.where(F.col("own")).select(F.col("src").alias("node"), F.lit(1.0 / n).alias("score"))
    ranks = cut_lineage(ranks, spark, "pr-ranks")
    dangling_mass = n_dangling / n
    cached = []
    for i in range(1, max_iter + 1):
        base = (1.0 - damping * (1.0 - dangling_mass)) / n
        moved = links.join(ranks.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"),
            F.when(F.col("own"), F.lit(0.0)).otherwise(F.col("score") * F.col("w")).alias("c"),
            F.when(F.col("own"), F.col("score")).alias("previous"),
            (F.col("own") & F.col("dangling")).alias("dangling"),
        )
        step = moved.groupBy("node").agg(
            (F.sum("c") * damping + base).alias("score"),
            F.max("previous").alias("previous"),
            F.max("dangling").alias("dangling"),
        )
        if i % cut_every == 0:
            step = cut_lineage(step, spark, "pr-ranks")
            for c in cached:
                c.unpersist()
            cached = []
        else:
            step = step.cache()
            cached.append(step)
        change, dangling_mass = step.agg(
            F.sum(F.abs(F.col("score") - F.col("previous"))),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("score"))), F.lit(0.0)),
        ).collect()[0]
        ranks = step.select("node", "score")
        if change is None or change < tol:
            break
    else:
        raise RuntimeError(f"scores still change after {max_iter} iterations")
    result = cut_lineage(ranks, spark, "pr-result")
    for c in cached:
        c.unpersist()
    links.unpersist()
    return result
