"""Team graphs: who played whom, and who lost to whom."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.graph import connected_components, pagerank


def team_components(spark: SparkSession, matches: DataFrame) -> DataFrame:
    """Connected components of the graph linking the two teams of each match.

    Matches are reduced to distinct team pairs before iterating, so the
    graph is as large as the fixture list, not the file.  ``component`` is
    the first name of the component by code point.
    """
    pairs = matches.where(F.col("HomeTeam").isNotNull() & F.col("AwayTeam").isNotNull()).select(
        F.col("HomeTeam").alias("src"), F.col("AwayTeam").alias("dst")
    ).distinct()
    labels = connected_components(spark, pairs)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("team"), "component", "component_size")


def team_rank_pagerank(spark: SparkSession, matches: DataFrame) -> DataFrame:
    """PageRank of teams where each defeat links the loser to the winner.

    Every team of a counted match is a node, including teams that only
    drew; repeated lines add weight again.
    """
    h, a = F.col("HomeTeam"), F.col("AwayTeam")
    counted = matches.where(
        h.isNotNull() & a.isNotNull() & (h != a) & F.col("FTHG").isNotNull() & F.col("FTAG").isNotNull()
    )
    losses = counted.where(F.col("FTHG") != F.col("FTAG")).select(
        F.when(F.col("FTHG") < F.col("FTAG"), h).otherwise(a).alias("src"),
        F.when(F.col("FTHG") < F.col("FTAG"), a).otherwise(h).alias("dst"),
        F.lit(1.0).alias("weight"),
    )
    # Teams that never lost or won still need to be nodes: a zero-weight
    # self-link adds the node without moving any score.
    teams = counted.select(h.alias("t")).unionByName(counted.select(a.alias("t"))).distinct()
    present = teams.select(F.col("t").alias("src"), F.col("t").alias("dst"), F.lit(0.0).alias("weight"))
    ranks = pagerank(spark, losses.unionByName(present).groupBy("src", "dst").agg(F.sum("weight").alias("weight")))
    return ranks.select(F.col("node").alias("team"), "score")
