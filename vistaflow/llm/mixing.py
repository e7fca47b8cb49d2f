"""Mix document sources to target weights by weighted fair queueing.

Each source is a queue of shuffled documents that may be passed through several times. A
document's virtual finish time is the number of its source's words up to and including it,
divided by the source's target. Served in that order, all queues progress at the rate of
their targets, and the mix ends where the total budget is used up.

A hash of the row gives the shuffled order, so the words queued before a document follow
from sums over hash ranges. Only the ranges in which a source's queue ends are looked at
document by document. What remains is one cut per source: how many full passes it makes and
up to which hash value the last pass goes. No document text is shuffled, and a source that
holds most of the corpus is summed in as many parts as there are tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vistaflow.llm.tables import free_name, stage, word_count
from vistaflow.plans.tables import table

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)

#: A source gives at most this many times its own words.
MAX_PASSES = 3

#: Bits of the shuffle hash that name a range; a source is summed in 2^16 ranges at most.
RANGE_BITS = 16


def source_targets(sums: DataFrame, weights: Sequence[float], max_passes: int) -> DataFrame:
    """Words that each source should give: ``source, source_size, target``.

    ``sums`` has one row per source. Sources share the words of all sources by weight, up to
    ``max_passes`` times their own size; what a full source leaves goes to the others by
    weight. With the sources in the order in which they fill up, the common rate is the
    largest that any number of full sources leaves to the rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    fills = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = (
        sums.withColumn("weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
        .withColumn("room", F.col("source_size") * float(max_passes))
        .withColumn("fills_at", F.col("room") / F.col("weight"))
    )
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        rows.withColumn("rate", left / weight_left)
        .withColumn("target", F.least("room", F.col("weight") * F.max("rate").over(everything)))
        .select("source", "source_size", "target")
    )


def queue_cuts(sized: DataFrame, weights: Sequence[float], max_passes: int) -> DataFrame:
    """Where each source's queue ends: ``source, source_size, target, passes, last_order``.

    ``sized`` has ``source, size, order``. A document is taken once for each full pass, and
    once more if its ``order`` is at most ``last_order``.
    """
    slot = F.shiftright("order", 63 - RANGE_BITS)
    ranges = sized.groupBy("source", slot.alias("slot")).agg(F.sum("size").alias("words"))
    ranges = stage(ranges, "mix-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_passes)
    targets = stage(
        targets.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")),
        "mix-targets",
    )
    queued = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)

    def same(a: DataFrame, b: DataFrame) -> Column:
        return a["source"].eqNullSafe(b["source"])

    ends = ranges.withColumn("before", F.coalesce(F.sum("words").over(queued), F.lit(0)))
    ends = ends.join(targets, same(ends, targets)).where(
        (F.col("passes") < max_passes) & (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words"))
    ).select(ranges["source"], "slot", "before", "passes", "source_size", "target")
    ends = stage(ends, "mix-ends")

    # Documents of the ranges in which a queue ends, by virtual finish time over all sources.
    tail = sized.withColumn("slot", slot)
    tail = tail.join(ends, same(tail, ends) & (tail["slot"] == ends["slot"])).select(
        tail["source"], "order", "size", "before", "passes", "source_size", "target"
    )
    inside = Window.partitionBy("source").orderBy("order").rangeBetween(Window.unboundedPreceding, 0)
    finish = (F.col("passes") * F.col("source_size") + F.col("before") + F.sum("size").over(inside)) / F.col("target")
    tail = tail.withColumn("finish", finish)
    sure = F.sum(F.col("passes") * F.col("source_size") + F.coalesce("before", F.lit(0)))
    budget = targets.join(ends.select(F.col("source").alias("end_source"), "before"), F.col("source").eqNullSafe(F.col("end_source")), "left")
    budget = budget.agg((F.sum("source_size") - sure).alias("budget"))
    served = Window.orderBy("finish").rangeBetween(Window.unboundedPreceding, 0)
    last = (
        tail.withColumn("served", F.sum("size").over(served))
        .join(F.broadcast(budget))
        .where(F.col("served") <= F.col("budget"))
        .groupBy("source")
        .agg(F.max("order").alias("taken_to"))
    )
    cut = targets.join(ends.select(F.col("source").alias("end_source"), "slot"), F.col("source").eqNullSafe(F.col("end_source")), "left")
    cut = cut.join(last.withColumnRenamed("source", "last_source"), F.col("source").eqNullSafe(F.col("last_source")), "left")
    below = F.shiftleft(F.col("slot"), 63 - RANGE_BITS) - 1
    return stage(
        cut.select("source", "source_size", "target", "passes", F.coalesce("taken_to", below, F.lit(-1)).alias("last_order")),
        "mix-cuts",
    )


def mix(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_passes: int = MAX_PASSES,
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Say how often the mix takes each document.

    Returns the rows of ``docs`` with one more column, ``mix``: a struct of ``size`` (words of
    the text), ``source_size``, ``target`` (words that the source should give) and ``copies``
    (0 if the mix leaves the document out). The budget is the number of words of ``docs``.
    Each source ends within one document of its target.

    Null and empty texts have size 0. A null source is a source of its own, the last by name.
    Rows equal in every column that can be compared share an order and so are taken together.
    The order is a hash of the row, so another run takes the same documents.
    """
    plain = [f.name for f in docs.schema.fields if "map" not in f.dataType.simpleString() and "variant" not in f.dataType.simpleString()]
    order = F.shiftrightunsigned(F.xxhash64(*[F.col(f"`{c}`") for c in plain]), 1)
    sized = docs.select(F.col(f"`{source}`").alias("source"), word_count(F.col(f"`{text}`")).alias("size"), order.alias("order"))
    cuts = queue_cuts(stage(sized, "mix-sizes"), weights, max_passes)
    mark = free_name(docs.columns, "mix")
    cuts = cuts.select(F.col("source").alias(f"{mark}_source"), F.struct("source_size", "target", "passes", "last_order").alias(f"{mark}_cut"))
    cut = F.col(f"{mark}_cut")
    copies = (cut["passes"] + F.when(order <= cut["last_order"], 1).otherwise(0)).cast("int")
    joined = docs.join(cuts, F.col(f"`{source}`").eqNullSafe(F.col(f"{mark}_source")), "left")
    return joined.select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.struct(word_count(F.col(f"`{text}`")).alias("size"), cut["source_size"].alias("source_size"), cut["target"].alias("target"), copies.alias("copies")).alias(mark),
    )


def take(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns of ``docs``."""
    mixed = mix(docs, **options)
    mark = mixed.columns[-1]
    repeated = mixed.where(F.col(f"{mark}.copies") > 0).withColumn(mark, F.explode(F.sequence(F.lit(1), F.col(f"{mark}.copies"))))
    return repeated.drop(mark)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each stored document go into the mix of all sources."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mix(docs)
    return mixed.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    )
