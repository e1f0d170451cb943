"""Near-duplicate documents by SetSketch registers.

Every element of a set sends random arrivals, at a constant rate, to ``REGISTERS``
registers.  A register keeps the time of its first arrival, cut to a whole step on
an exponential scale.  The sketch of a union is the larger register of either
side, and two sets agree in a register about as often as their union's elements
are common to both.

1. Runs of registers, the bands, are the keys under which documents meet.
2. Of two sketches and the sizes of their sets, the likelihood of every
   similarity is known.  Pairs that are all but impossible end here.
3. The rest are compared by their full sets.

A crowd of copies meets under thousands of keys.  So each document first meets
only the few documents that lead most of its bands.  What links becomes a group,
and only documents of different groups still meet under a common band.
"""

from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.bitmap import bitmap_of, may_hold
from touchline.llm.hashing import grams
from touchline.llm.similar import label_components, pack_tokens, shingle_set, unpack_tokens
from touchline.llm.text import map_partition, utf8, with_identity
from touchline.operators.graph import connected_components
from touchline.operators.lineage import cut_lineage, drop_scratch_table, scratch_table

BANDS, BAND_SIZE = 32, 5
REGISTERS = BANDS * BAND_SIZE
LEADERS = 4
STEP = np.log(1.001)
# The latest arrival that still counts, as a power of e.
LATEST = 12
GOLDEN, MIX_1, MIX_2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _random_bits(numbers: np.ndarray) -> np.ndarray:
    numbers = (numbers ^ numbers >> np.uint64(30)) * MIX_1
    numbers = (numbers ^ numbers >> np.uint64(27)) * MIX_2
    return numbers ^ numbers >> np.uint64(31)


def sketch(elements: np.ndarray, at_once: int = 1 << 16) -> np.ndarray:
    """The registers of a set of 64-bit hashes; long sets are sketched in parts
    and merged.

    An element's arrivals are drawn in order, a few at a time, until none of the
    coming ones can be the first at any register.
    """
    if len(elements) > at_once:
        return np.maximum(sketch(elements[:at_once]), sketch(elements[at_once:], at_once))
    first = np.full(REGISTERS, np.inf)
    reached, drawn = np.zeros(len(elements)), 0
    while len(elements):
        more = -(-8 * REGISTERS // len(elements)) if drawn == 0 else 4
        steps = np.arange(drawn + 1, drawn + more + 1, dtype=np.uint64) * GOLDEN
        bits = _random_bits(elements[:, None] + steps)
        times = reached[:, None] + np.cumsum(-np.log(((bits >> np.uint64(11)) + 0.5) * 2.0**-53), axis=1)
        register = (_random_bits(bits) >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)
        np.minimum.at(first, register.ravel().astype(np.intp), times.ravel())
        drawn += more
        early = times[:, -1] < first.max()
        elements, reached = elements[early], times[early, -1]
    return np.clip(np.floor(1 + (LATEST - np.log(first)) / STEP), 0, 65535).astype("<u2")


def may_reach(
    percent: int, ahead: np.ndarray, behind: np.ndarray, n_ours: np.ndarray, n_others: np.ndarray, doubt: float = 14.0
) -> np.ndarray:
    """Which pairs of sketches may come from sets whose similarity is at least
    ``percent``, by the registers in which either side is ahead and the sizes.

    The likelihood has one peak; a pair is out if the peak lies below ``percent`` and
    is ``exp(doubt)`` times as likely.
    """
    u = n_ours / (n_ours + n_others)
    v = 1 - u
    grown = np.exp(STEP)

    def log_likelihood(similarity):
        p, q = (-np.log1p(-np.maximum(x, 1e-12) * (grown - 1) / grown) / STEP for x in (u - v * similarity, v - u * similarity))
        return ahead * np.log(p) + behind * np.log(q) + (REGISTERS - ahead - behind) * np.log(np.maximum(1 - p - q, 1e-12))

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(25):
        a, b = low + (high - low) / 3, high - (high - low) / 3
        rising = log_likelihood(a) < log_likelihood(b)
        low, high = np.where(rising, a, low), np.where(rising, high, b)
    in_reach = (low >= percent / 100) | (log_likelihood(low) - log_likelihood(percent / 100) <= doubt)
    return in_reach & (100 * np.minimum(n_ours, n_others) >= percent * np.maximum(n_ours, n_others))


@dataclass
class Block:
    """Documents that others ask: their contents, groups with the number of members,
    set sizes and data."""

    names: np.ndarray
    groups: np.ndarray
    members: np.ndarray
    sizes: np.ndarray
    data: np.ndarray

    def accept(self, name: int, own: tuple[int, int], accepted: np.ndarray):
        """``name`` with one accepted member of every group that is larger than its
        own, or as large and later in order."""
        members, group = own
        at = np.flatnonzero(accepted & ((self.members > members) | (self.members == members) & (self.groups > group)))
        others, first = np.unique(self.groups[at], return_index=True)
        yield from ((name, dst, other) for dst, other in zip(self.names[at[first]].tolist(), others.tolist()))


class BySketch:
    """Judges documents by their sketches, many pairs at a time.

    With ``by_band`` a key ends in the number of its band, and a pair counts only
    under the first band that it has in common.
    """

    data = "registers"

    def __init__(self, percent: int, by_band: bool, at_once: int = 1 << 15):
        self.percent, self.by_band, self.at_once = percent, by_band, at_once

    def unpack(self, packed: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(packed), "<u2").reshape(-1, REGISTERS)

    def links(self, asked):
        """``asked`` yields a key, a document's content, group, size and data, and a block."""
        held, pairs = [], 0
        for key, name, own, n, packed, block in asked:
            ours = np.frombuffer(packed, "<u2")
            held.append((key, name, own, ours, block, (ours > block.data).sum(1), (ours < block.data).sum(1), np.full(len(block.names), n), block.sizes))
            pairs += len(block.names)
            if pairs >= self.at_once:
                yield from self._decide(held)
                held, pairs = [], 0
        if held:
            yield from self._decide(held)

    def _decide(self, held):
        likely = may_reach(self.percent, *(np.concatenate(part) for part in list(zip(*held))[5:]))
        start = 0
        for key, name, own, ours, block, *_ in held:
            accepted = likely[start : start + len(block.names)]
            if self.by_band:
                at = np.flatnonzero(accepted)
                common = (block.data[at] == ours).reshape(-1, BANDS, BAND_SIZE).all(2).argmax(1)
                accepted[at] = common == key % BANDS
            yield from block.accept(name, own, accepted)
            start += len(block.names)


class BySet:
    """Judges documents by their full sets, exactly."""

    data = "tokens"

    def __init__(self, percent: int):
        self.percent = percent

    def unpack(self, packed: list[bytes]) -> np.ndarray:
        return unpack_tokens(b"".join(packed))

    def links(self, asked):
        for _, name, own, n, packed, block in asked:
            ours = np.sort(unpack_tokens(packed))
            hit = ours[np.minimum(np.searchsorted(ours, block.data), n - 1)] == block.data
            common = np.add.reduceat(hit, np.cumsum(block.sizes) - block.sizes, dtype=np.int64)
            yield from block.accept(name, own, 100 * common >= self.percent * (n + block.sizes - common))


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``content`` (a hash of the set; null when
    empty), ``registers`` and ``tokens``, both left out where the batch has met the
    set before."""

    def rows_of(batches):
        for batch in batches:
            met = set()
            for doc_id, text_key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8(batch.column(2))):
                tokens = shingle_set(text, size)
                content = int(grams(tokens, len(tokens))[0].astype(np.int64)) if len(tokens) else None
                if content is None or content in met:
                    yield doc_id, text_key, len(tokens), content, None, None
                else:
                    yield doc_id, text_key, len(tokens), content, sketch(tokens).tobytes(), pack_tokens(tokens)
                met.add(content)

    return map_partition(
        with_identity(docs), rows_of,
        "doc_id long, text_key long, n_shingles long, content long, registers binary, tokens binary", chunk=1000,
    )


def _meet(asking: DataFrame, members: DataFrame, sets: DataFrame, judge: BySketch | BySet, block: int) -> DataFrame:
    """``src``, ``dst`` and the group of ``dst`` for documents that ask the members with
    the same ``key``, and members that ``judge`` accepts: one of every larger group.

    Both tables hold ``key``, ``content``, ``group`` and its number of ``members``.  Members of one key are split
    into blocks, and a document asks each of them, so no task holds all of a
    crowd and no pair becomes a row before it is judged.
    """
    spark = sets.sparkSession
    sizes = members.groupBy("key").agg(F.ceil(F.count("*") / block).alias("blocks"))
    placed = members.join(sizes, "key").select(
        "key", F.pmod(F.xxhash64("content"), "blocks").alias("block"), F.lit(False).alias("asks"), "content", "group", "members"
    ).unionByName(asking.join(sizes, "key").select(
        "key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("asks"), "content", "group", "members"
    ))
    placed = cut_lineage(placed, spark, "sketch-meetings")
    wanted = spark.sparkContext.broadcast(bitmap_of(placed.select("content"), 26))

    def needed(batches):
        for batch in batches:
            yield batch.filter(pa.array(may_hold(wanted.value, batch.column(0).to_numpy())))

    one_each = sets.select("content", "n_shingles", judge.data)
    one_each = one_each.mapInArrow(needed, one_each.schema).dropDuplicates(["content"])

    def stream(batches):
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))

        def asked():
            for (key, _), met in groupby(rows, key=itemgetter(0, 1)):
                held, ready = [], None
                for _, _, asks, content, group, members_, n, packed in met:
                    if not asks:
                        held.append((content, group, members_, n, packed))
                    elif held:
                        if ready is None:
                            *columns, data = zip(*held)
                            ready = Block(*map(np.array, columns), judge.unpack(data))
                        yield key, content, (members_, group), n, packed, ready

        yield from judge.links(asked())

    rows = placed.join(one_each, "content").select("key", "block", "asks", "content", "group", "members", "n_shingles", judge.data)
    met = map_partition(
        rows.repartition("key", "block").sortWithinPartitions("key", "block", "asks"), stream, "src long, dst long, other long"
    )
    met = cut_lineage(met, spark, "sketch-met")
    wanted.destroy()
    return met


def sketched_groups(docs: DataFrame, percent: int = 80, size: int = 4) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``text_key``,
    ``n_shingles``, ``component_id`` and ``is_first``, true for the document of a
    component that has the smallest id.

    Two documents link if ``percent`` of the union of their shingles, runs of
    ``size`` words with A-Z in lower case, is shared.  Every link found is checked
    on the full sets.  A pair at 80 percent shares none of its bands, and so may be
    missed, with a probability of 3 in a million; more similar pairs with less.

    Null texts and texts without words have no shingles and link with nothing;
    null ids are passed over when the smallest is taken.
    """
    spark = docs.sparkSession
    whole, path = scratch_table(_sketches(docs, size), spark, "sketches")
    found = cut_lineage(whole.drop("registers", "tokens"), spark, "sketch-documents")
    sets = whole.where("tokens is not null").select("content", "n_shingles", "registers", "tokens")
    width = 2 * BAND_SIZE
    bands = sets.select("content", F.explode(F.array(*(
        F.xxhash64(F.substring("registers", 1 + width * i, width)).bitwiseAND(-BANDS).bitwiseOR(i) for i in range(BANDS)
    ))).alias("band"))
    ends = bands.groupBy("band").agg(F.min("content").alias("first"), F.max("content").alias("last")).where("first < last")
    shared = cut_lineage(bands.join(ends, "band").distinct(), spark, "sketch-bands")

    def links(asking: DataFrame, members: DataFrame, of_group: DataFrame, by_band: bool = False) -> DataFrame:
        """Links from documents to other groups that have likely members under a common
        key; ``of_group`` holds all members of every group, to check them exactly."""
        likely = _meet(asking, members, sets, BySketch(percent, by_band), block=2048)
        groups = asking.select(F.col("content").alias("src"), "group").distinct()
        asked = likely.select("src", F.col("other").alias("key")).distinct().join(groups, "src").select(
            "key", F.col("src").alias("content"), "group", F.lit(0).cast("long").alias("members")
        )
        asked = cut_lineage(asked, spark, "sketch-likely")
        opened = of_group.select("content", "group", F.col("group").alias("key"), F.lit(1).cast("long").alias("members")).join(asked.select("key").distinct(), "key", "left_semi")
        return _meet(asked, opened, sets, BySet(percent), block=128).select("src", "dst")

    def grouped(links_: DataFrame) -> DataFrame:
        groups = connected_components(spark, links_).select(F.col("node").alias("content"), F.col("component").alias("group"))
        rows = shared.join(groups, "content", "left").withColumn("group", F.coalesce("group", "content"))
        return cut_lineage(rows, spark, "sketch-rows")

    # A crowd of copies comes together here, each asking a few leaders of its bands.
    # A leader stands for itself only, under its own name as group.
    rows, known = shared.withColumn("group", F.col("content")), None
    for lead in ("first", "last"):
        of_lead = rows.select(F.col("content").alias(lead), F.col("group").alias("lead_group")).distinct()
        leaders = rows.where(F.col("content") != F.col(lead)).groupBy("content", "group", lead).count().join(of_lead, lead)
        leaders = leaders.where("group != lead_group").groupBy("content").agg(
            F.slice(F.sort_array(F.collect_list(F.struct("count", lead)), asc=False), 1, LEADERS).alias("leaders")
        ).select(F.explode(f"leaders.{lead}").alias("key"), "content", F.col("content").alias("group"), F.lit(0).cast("long").alias("members"))
        leaders = cut_lineage(leaders, spark, "sketch-leaders")
        asked = leaders.select("key", F.col("key").alias("content"), F.col("key").alias("group"), F.lit(1).cast("long").alias("members")).distinct()
        more = links(leaders, asked, asked.select("content", "group"))
        known = more if known is None else known.unionByName(more)
        rows = grouped(known)

    # Where a band holds several groups, the smaller ones ask the larger.
    of_group = rows.select("content", "group").distinct()
    sizes = of_group.groupBy("group").agg(F.count("*").alias("members"))
    rows = rows.select(F.col("band").alias("key"), "content", "group").join(sizes, "group")
    divided = rows.groupBy("key").agg(
        F.min("group").alias("least"), F.max("group").alias("most"), F.max(F.struct("members", "group")).alias("largest")
    ).where("least < most")
    apart = cut_lineage(rows.join(divided.select("key", "largest"), "key"), spark, "sketch-apart")
    asking = apart.where(F.struct("members", "group") < F.col("largest"))
    known = known.unionByName(links(asking.drop("largest"), apart.drop("largest"), of_group, by_band=True))
    drop_scratch_table(spark, path)
    return label_components(found, known)
