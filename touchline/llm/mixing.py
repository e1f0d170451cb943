"""Mix sources to target weights by entropy balancing.

Every document gets a rate, the number of copies of it that the mix should
hold.  Among all rates that give each source its target number of words, the
ones wanted stay closest to 1 in relative entropy.  They are exponential
tilts, ``exp(strength * x)``, with one strength per source; ``x`` is
``size / (size + mean size)``, so long documents carry most of a change and
short ones are hardly lost or repeated.  Newton steps on the convex dual find
the strengths, each step one aggregation over the histogram of sizes.
"""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.text import same_row, with_identity, word_count
from touchline.operators.lineage import cut_lineage

SLICES = 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_copies: int) -> DataFrame:
    """``source``, ``source_size``, ``n_docs`` and ``target`` per source.

    Sources in code point order, null last, weigh ``weights``, repeating.
    They share the words of all sources by weight; none gets more than
    ``max_copies`` times its own, and what it can't take goes to the others by
    weight.  With the sources sorted by the level at which they are full, the
    common level is the first one that fills no further source.
    """
    all_sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("n_docs")
    )
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    full = F.col("source_size") * max_copies
    by_level = Window.orderBy("full_at", F.asc_nulls_last("source"))
    before, after = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(full).over(before), F.lit(0))) / F.sum(
        "weight"
    ).over(after)
    fills_no_more = F.col("level") <= F.col("full_at") * (1 + 1e-12)
    common = F.min(F.when(fills_no_more, F.struct("full_at", "level")))
    return (
        all_sources.withColumn("weight", weight)
        .withColumn("full_at", full / F.col("weight"))
        .withColumn("level", level)
        .withColumn("common", common.over(Window.partitionBy())["level"])
        .select("source", "source_size", "n_docs", F.least(full.cast("double"), F.col("common") * F.col("weight")).alias("target"))
    )


def _rate(max_copies: int):
    return F.least(F.lit(float(max_copies)), F.exp(F.col("strength") * F.col("x")))


def balance(histogram: DataFrame, targets: DataFrame, max_copies: int, tolerance: float = 1e-7, max_steps: int = 200) -> DataFrame:
    """``source``, ``mean_size`` and ``strength`` for every source with words.

    Newton steps are kept inside a bracket that halves whenever a step would
    leave it, so each source converges; failing that, an error is raised.
    """
    spark = histogram.sparkSession
    mean = F.col("source_size") / F.col("n_docs")
    # At the upper end even a one-word document has the highest rate.
    top = (1 + mean) * (F.log(F.lit(float(max_copies))) + 1)
    is_full = F.col("target") >= F.col("source_size") * max_copies * (1 - 1e-12)
    state = targets.where("source_size > 0").select(
        "source", "target", mean.alias("mean_size"),
        F.when(is_full, top).otherwise(0.0).alias("strength"), (-1000 * (1 + mean)).alias("low"), top.alias("high"),
    )
    for _ in range(max_steps):
        state = cut_lineage(state, spark, "mix-strengths")
        x = F.col("size") / (F.col("size") + F.col("mean_size"))
        cells = histogram.join(state, histogram["source"].eqNullSafe(state["source"])).select(
            state["source"], "target", "mean_size", "strength", "low", "high", "size", "n", x.alias("x")
        )
        words = F.col("n") * F.col("size") * _rate(max_copies)
        free = F.col("strength") * F.col("x") < F.log(F.lit(float(max_copies)))
        moved = cells.groupBy("source", "target", "mean_size", "strength", "low", "high").agg(
            (F.sum(words) - F.col("target")).alias("over"), F.sum(F.when(free, words * F.col("x")).otherwise(0.0)).alias("slope")
        )
        moved = cut_lineage(moved, spark, "mix-steps")
        worst = moved.agg(F.max(F.abs("over") / F.greatest("target", F.lit(1.0)))).first()[0]
        if worst is None or worst <= tolerance:
            return state.select("source", "mean_size", "strength")
        low = F.when(F.col("over") < 0, F.col("strength")).otherwise(F.col("low"))
        high = F.when(F.col("over") > 0, F.col("strength")).otherwise(F.col("high"))
        newton = F.when(F.col("slope") > 0, F.col("strength") - F.col("over") / F.col("slope"))
        state = moved.select(
            "source", "target", "mean_size",
            F.when(F.abs("over") <= tolerance * F.col("target"), F.col("strength"))
            .when((newton > low) & (newton < high), newton).otherwise((low + high) / 2).alias("strength"),
            low.alias("low"), high.alias("high"),
        )
    raise RuntimeError(f"source weights did not converge in {max_steps} steps")


def round_rates(sizes: pd.DataFrame, max_copies: int) -> pd.DataFrame:
    """Copies to take of all documents of each size in one source; there are no
    more rows than the longest document has words."""
    sizes = sizes.sort_values("size", ascending=False)
    owed, copies = 0.0, []
    for size, n, rate in zip(sizes["size"], sizes["all"], sizes["rate"]):
        owed += size * n * rate
        copies.append(min(max(round(owed / size), 0), max_copies * n))
        owed -= size * copies[-1]
    return sizes[["source", "size", "all"]].assign(copies=copies)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``, ``source``):
    ``doc_id``, ``text_key``, ``size`` (words), ``source_size``, ``target``,
    ``copies`` and ``taken`` (``copies * size``).

    Rates become copies from the longest documents to the shortest, each size
    making up for what rounding the longer ones left over, so a source's words
    end within about its shortest document of the target.  Among documents of
    one size a hash decides, so reruns agree.  Documents without words are
    never taken.
    """
    spark = docs.sparkSession
    whole = with_identity(docs, "source")
    sizes = cut_lineage(
        whole.select(
            "doc_id", "text_key", "source", word_count("text").alias("size"),
            F.xxhash64("doc_id", "text_key").alias("draw"),
        ).withColumn("slice", F.pmod("draw", F.lit(SLICES)).cast("int")),
        spark, "mix-sizes",
    )
    targets = cut_lineage(source_targets(sizes, weights, max_copies), spark, "mix-targets")
    cells = cut_lineage(
        sizes.where("size > 0").groupBy("source", "size", "slice").agg(F.count("*").alias("n")), spark, "mix-cells"
    )
    strengths = balance(cells.groupBy("source", "size").agg(F.sum("n").alias("n")), targets, max_copies)
    by_size = cells.groupBy("source", "size").agg(F.sum("n").alias("all"))
    rated = by_size.join(strengths, by_size["source"].eqNullSafe(strengths["source"])).select(
        by_size["source"], "size", "all", "strength", (F.col("size") / (F.col("size") + F.col("mean_size"))).alias("x")
    ).withColumn("rate", F.round(_rate(max_copies), 6))
    drawn = rated.select("source", "size", "all", "rate").groupBy("source").applyInPandas(
        lambda group: round_rates(group, max_copies), "source string, size long, all long, copies long"
    )
    # A size's copies are dealt to its slices in proportion to their documents.
    so_far = F.sum("n").over(Window.partitionBy("source", "size").orderBy("slice"))
    sliced = cells.withColumn("to", so_far)
    drawn = sliced.join(drawn, sliced["source"].eqNullSafe(drawn["source"]) & (sliced["size"] == drawn["size"])).select(
        sliced["source"], sliced["size"], "slice", "n",
        F.expr("copies * to div all - copies * (to - n) div all").alias("drawn"),
    )
    ranked = sizes.withColumn(
        "place", F.row_number().over(Window.partitionBy("source", "size", "slice").orderBy("draw", "doc_id"))
    )
    taken = ranked.join(
        drawn,
        ranked["source"].eqNullSafe(drawn["source"]) & (ranked["size"] == drawn["size"]) & (ranked["slice"] == drawn["slice"]),
        "left",
    ).select(
        "doc_id", "text_key", ranked["source"], ranked["size"],
        F.coalesce(F.expr("drawn div n + if(place <= drawn % n, 1, 0)"), F.lit(0)).alias("copies"),
    )
    return taken.join(targets, taken["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "text_key", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def take_copies(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as ``mix`` takes it.

    Repeated rows of one document follow the same number of copies.
    """
    keyed = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_key"))
    copies = mix.where("copies > 0").groupBy("doc_id", "text_key").agg(F.max("copies").alias("copies"))
    return keyed.join(copies, same_row(keyed, copies)).select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    ).select("row.*")
