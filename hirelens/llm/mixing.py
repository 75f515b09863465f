"""Mixing sources to target token weights by repeating and leaving out documents."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.llm.tables import read_table, sized, stored

MAX_COPIES = 3
# Newton stops once every source is this near its target; rounding then settles the rest.
TOLERANCE = 1e-4
MAX_ROUNDS = 60
SETTLING_PASSES = 6
# Documents of one source and size that are ranked together at most (on average).
RANKED_TOGETHER = 20_000

# A source is a flag for "none" and a name, so that nulls group, join and sort last.
SOURCE = ["no_source", "source_name"]


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``target`` to one row per source: shares of all words by weight, at most ``MAX_COPIES`` times its words.

    What sources above that cap can't take goes to the others by weight. The
    common level of words per weight at which everything is placed is the
    largest of those that result if the sources with the least room per weight
    are capped first.
    """
    position = F.row_number().over(Window.orderBy(*SOURCE))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((position - 1) % len(weights) + 1).cast("int"))
    rows = totals.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(MAX_COPIES))
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), *SOURCE)
    everything = Window.partitionBy()
    capped = F.coalesce(F.sum("cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) - capped) / open_weight)
    return rows.withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight"))).drop("level")


def _rate() -> Column:
    """Copies of a document: tilted exponentially by its size, at most ``MAX_COPIES``."""
    return F.least(F.lit(float(MAX_COPIES)), F.exp(F.col("tilt") * F.col("size") / F.col("mean_size")))


def balance(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """The tilt of every source, by Newton's method on the dual of entropy balancing.

    Among all document rates that give a source its target of words, the ones
    nearest to one copy each (in relative entropy) are exponential in the
    document's size. The one multiplier per source is the root of an increasing
    function, whose value and slope each round sums over the table of distinct
    sizes. A bracket keeps steps that overshoot inside. Sums are of whole
    numbers, so their order doesn't matter and reruns agree.
    """
    low, high = F.log(F.col("target") / F.col("source_size")), F.lit(math.log(MAX_COPIES) * 1.01)
    per_size = F.col("mean_size") / F.col("least_size")
    down = F.col("target") < F.col("source_size")
    state = targets.where("target > 0").select(
        *SOURCE, "source_size", "target", "mean_size",
        F.when(F.col("target") >= F.col("cap"), high * per_size).otherwise(0.0).alias("tilt"),
        F.when(down, low * per_size * 1.01).otherwise(0.0).alias("low"),
        F.when(down, 0.0).otherwise(high * per_size).alias("high"),
        (F.col("target") >= F.col("cap")).alias("done"))
    words = F.col("n") * F.col("size") * _rate()
    slope = F.when(_rate() < MAX_COPIES, words * F.col("size") / F.col("mean_size")).otherwise(0)
    state = stored(state, "mix-tilts")
    for _ in range(MAX_ROUNDS):
        if not state.where("not done").limit(1).count():
            break
        sums = sizes.join(state.where("not done"), SOURCE).groupBy(SOURCE).agg(
            F.sum(F.round(words * 100).cast("long")).alias("got"), F.sum(F.round(slope * 100).cast("long")).alias("slope"))
        now = state.join(sums, SOURCE, "left").withColumn("got", F.col("got") / 100).withColumn("slope", F.col("slope") / 100)
        now = now.withColumn("done", F.col("done") | (F.abs(F.col("got") - F.col("target")) <= F.col("target") * TOLERANCE + 0.5))
        less = F.col("got") < F.col("target")
        now = now.withColumn("low", F.when(less, F.col("tilt")).otherwise(F.col("low"))).withColumn(
            "high", F.when(less, F.col("high")).otherwise(F.col("tilt")))
        step = F.col("tilt") - F.when(F.col("slope") > 0, F.col("got") * F.log(F.col("got") / F.col("target")) / F.col("slope"))
        inside = (step > F.col("low")) & (step < F.col("high"))
        state = stored(now.withColumn("tilt", F.when(F.col("done"), F.col("tilt")).when(inside, step).otherwise(
            (F.col("low") + F.col("high")) / 2)).select(*state.columns), "mix-tilts")
    return state.select(*SOURCE, "tilt", "mean_size", "target")


def _copies_by_size(sizes: DataFrame, tilts: DataFrame) -> DataFrame:
    """Whole copies for the documents of each source and size together, near the rates and the target.

    Rates are rounded along the sizes of a source, largest first, carrying the
    remainder. What then is missing from, or above, the target is settled by
    documents no larger than the gap; each pass at least halves it.
    """
    rows = sizes.join(tilts, SOURCE, "left").withColumn("wanted", F.col("n") * F.coalesce(_rate(), F.lit(1.0)))
    by_size = Window.partitionBy(*SOURCE).orderBy(F.desc("size"))
    before = by_size.rowsBetween(Window.unboundedPreceding, -1)
    source = Window.partitionBy(*SOURCE)
    carried = F.sum("wanted").over(by_size.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("carried", F.floor(carried + 0.5)).withColumn(
        "copies", F.least(F.col("n") * MAX_COPIES, F.greatest(F.lit(0), F.col("carried") - F.lag("carried", 1, 0).over(by_size))))
    for _ in range(SETTLING_PASSES):
        rows = rows.withColumn("gap", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source))
        room = F.when(F.col("gap") > 0, F.col("n") * MAX_COPIES - F.col("copies")).otherwise(F.col("copies"))
        rows = rows.withColumn("room", F.when((F.col("size") > 0) & (F.col("size") <= F.abs("gap")), room).otherwise(0))
        rows = rows.withColumn("used", F.coalesce(F.sum(F.col("room") * F.col("size")).over(before), F.lit(0)))
        moved = F.least(F.col("room"), F.greatest(F.lit(0), F.floor((F.abs("gap") - F.col("used")) / F.col("size"))))
        rows = rows.withColumn("copies", F.col("copies") + F.coalesce(F.when(F.col("room") > 0, F.signum("gap") * moved), F.lit(0)).cast("long"))
    return rows.select(*SOURCE, "size", "n", "copies")


def mixed(docs: DataFrame, weights: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies, taken)`` for every document.

    ``size`` is the document's words, ``target`` the words its source should
    give, ``copies`` (0 to 3) how often the mix takes the document and ``taken``
    the words that makes. Sources in code-point order, null last, weigh
    ``weights``, repeating. Reruns give the same copies.

    Null and empty texts have size 0 and one copy. If no text has a word, all
    targets are 0. Documents of equal source and size are told apart by a hash
    of their id. Repeated rows are documents of their own; an empty table gives
    an empty result; other columns are ignored.
    """
    docs = stored(docs.select("doc_id", "source", F.col("source").isNull().alias("no_source"),
                              F.coalesce("source", F.lit("")).alias("source_name"), word_count(F.col("text")).alias("size")),
                  "document-sizes")
    sizes = stored(docs.groupBy(*SOURCE, "size").agg(F.count("*").alias("n")), "source-sizes")
    filled = F.col("size") > 0
    totals = sizes.groupBy(*SOURCE).agg(
        F.sum(F.col("n") * F.col("size")).alias("source_size"), F.min(F.when(filled, F.col("size"))).alias("least_size"),
        (F.sum(F.col("n") * F.col("size")) / F.sum(F.when(filled, F.col("n")))).alias("mean_size"))
    targets = stored(source_targets(totals, weights), "mix-targets")
    shares = stored(_copies_by_size(sizes, balance(sizes, targets)), "mix-copies")

    # The documents of one source and size are dealt into slices by id; each slice gets its part of the odd copies.
    slices = math.ceil((sizes.agg(F.max("n")).first()[0] or 1) / RANKED_TOGETHER)
    order = F.xxhash64("doc_id")
    docs = docs.withColumn("slice", F.pmod(order, F.lit(slices)))
    key = [*SOURCE, "size"]
    ahead = Window.partitionBy(*key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    dealt = docs.groupBy(*key, "slice").agg(F.count("*").alias("held")).join(shares, key)
    dealt = dealt.withColumn("odd", F.col("copies") % F.col("n") - F.coalesce(F.sum("held").over(ahead), F.lit(0))).select(
        *key, "slice", "odd", F.floor(F.col("copies") / F.col("n")).alias("each"))
    dealt = dealt.join(targets.select(*SOURCE, "source_size", "target"), SOURCE)
    rank = F.row_number().over(Window.partitionBy(*key, "slice").orderBy(order, "doc_id"))
    copies = (F.col("each") + F.when(F.col("rank") <= F.col("odd"), 1).otherwise(0)).cast("int")
    return docs.withColumn("rank", rank).join(dealt, [*key, "slice"]).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"),
        (copies * F.col("size")).alias("taken"))


def mixed_documents(spark: SparkSession, location: str) -> DataFrame:
    """The mix of all ``documents``."""
    return mixed(read_table(spark, location, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def take_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """``docs`` with every row repeated as often as the mix takes it; rows without an id are taken once."""
    changed = mixed(docs, weights).where("copies != 1").groupBy("doc_id").agg(F.min("copies").alias("_copies"))
    rows = docs.join(sized(changed, "changed-copies"), "doc_id", "left")
    times = F.explode(F.array_repeat(F.lit(1), F.coalesce("_copies", F.lit(1))))
    return rows.select(*docs.columns, times.alias("_copy")).drop("_copy")
