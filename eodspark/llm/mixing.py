"""Mixing sources to target weights along a curriculum.

Every source gets a share of all words by its weight, at most a fixed number
of passes over its own words. Its weight may change during training: a
schedule gives the relative weight at chosen moments between 0 (start) and 1
(end), linear in between. The integral of the schedule is the source's
cumulative demand for words. Inverting it turns a document's place in its
source into the moment at which training needs it, and sorting by that moment
gives the training order. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodspark.operators.merge import broadcast_if_small

MAX_PASSES = 3
# Documents per slice when places within a source are summed up.
SLICE_ROWS = 1_000
# Relative weights at equal steps from the start to the end of training, by
# rank of the source; sources take them in turn.
SCHEDULES = [[1.0, 1.0, 1.0], [1.5, 1.0, 0.5], [0.5, 1.0, 1.5]]


def word_count(text: Column) -> Column:
    """Words of a text, split at ASCII white space; a null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_passes: int = MAX_PASSES) -> DataFrame:
    """Target words per source from ``source``, ``source_size``.

    Sources in code-point order, null last, weigh 1, 2, 3 in turn and share
    all words. A target never exceeds ``max_passes`` times its source; what is
    over goes to the others by weight. That is the same as filling all sources
    at speeds equal to their weights: they fill up in order of limit over
    weight, so running sums in that order tell which are full. One row per
    source is all that meets in a task here.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranked = (sizes.withColumn("rank", F.row_number().over(order) - 1)
              .withColumn("weight", (F.col("rank") % 3 + 1).cast("double"))
              .withColumn("limit", F.col("source_size") * F.lit(float(max_passes))))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(filling), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filling), F.lit(0.0))))
    # The level is right for the first source that does not fill up; full
    # sources before it have lower limits, so the largest level is the final one.
    return (ranked.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("weight") * F.col("level") <= F.col("limit"), F.col("level")))
                        .over(everything))
            .withColumn("target", F.least("limit", F.coalesce(F.col("weight") * F.col("level"), F.col("limit"))))
            .select("source", "rank", "source_size", "target"))


def _moment(share: Column, schedule: list[float]) -> Column:
    """Time at which a source has had ``share`` (0 to 1) of its words.

    Between two scheduled weights a and b the demand grows with the integral
    a t + (b - a) t^2 / 2, so its inverse is the root of a quadratic.
    """
    steps = list(zip(schedule, schedule[1:]))
    demand = share * sum((a + b) / 2 for a, b in steps)
    moment, before = F.lit(1.0), sum((a + b) / 2 for a, b in steps)
    for i, (a, b) in reversed(list(enumerate(steps))):
        before -= (a + b) / 2
        left = F.greatest(demand - before, F.lit(0.0))
        inner = 2 * left / (a + F.sqrt(F.greatest(a * a + 2 * (b - a) * left, F.lit(0.0))))
        moment = F.when(demand < before + (a + b) / 2, (i + inner) / len(steps)).otherwise(moment)
    return moment


def mix(rows: DataFrame, size: Column, max_passes: int = MAX_PASSES, schedules: list = SCHEDULES) -> DataFrame:
    """The rows with a struct ``mix``: their ``size`` in words, the
    ``source_size`` and ``target`` of their source, the words ``taken``
    (repeats counted) and the ``moments`` at which copies enter training.

    Sources are drawn from in an order fixed by a hash of ``doc_id``, pass
    after pass, until the target is reached; a document is taken whole or not
    at all in each pass, so a source ends within half a document of its
    target. Places within a source are running sums over slices of the hash
    range, so a source that holds most rows is spread over many tasks. A
    column named ``mix`` in ``rows`` is replaced. A null source is a source of
    its own; documents without words take part without adding any.
    """
    packed = rows.select(F.struct(*(c for c in rows.columns if c != "mix")).alias("row"), "source",
                         size.alias("size"), F.xxhash64("doc_id").alias("draw"))
    sized = packed.select("source", "size", "draw").checkpoint()
    slices = max(1, -(-sized.count() // SLICE_ROWS))
    part = F.floor((F.col("draw") / 2.0 ** 64 + 0.5) * slices).alias("slice")
    sums = sized.groupBy("source", part).agg(F.sum("size").alias("slice_size")).checkpoint()
    sources = broadcast_if_small(source_targets(
        sums.groupBy("source").agg(F.sum("slice_size").alias("source_size")), max_passes).checkpoint())
    earlier = Window.partitionBy("rank").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (_with_source(sums, sources)
              .select("rank", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("start")))
    # One row per source and slice, broadcast after a size check, so that
    # documents are shuffled once, for the running sums.
    starts = broadcast_if_small(starts)
    within = Window.partitionBy("rank", "slice").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (_with_source(packed.select("*", part), sources).join(starts, ["rank", "slice"])
              .withColumn("place", F.col("start") + F.coalesce(F.sum("size").over(within), F.lit(0))))
    places = [F.col("source_size") * turn + F.col("place") for turn in range(max_passes)]
    moments = F.array_compact(F.array(*(
        F.when(place + F.col("size") / 2 < F.col("target"), _by_rank(place / F.col("target"), schedules))
        for place in places)))
    return (placed.withColumn("moments", moments)
            .select("row.*", F.struct("size", "source_size", "target",
                                      (F.col("size") * F.size("moments")).alias("taken"), "moments").alias("mix")))


def _by_rank(share: Column, schedules: list) -> Column:
    turn = F.col("rank") % len(schedules)
    return F.coalesce(*(F.when(turn == k, _moment(share, schedule)) for k, schedule in enumerate(schedules)))


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    named = sources.withColumnRenamed("source", "named")
    return rows.join(named, F.col("source").eqNullSafe(F.col("named"))).drop("source", "named")


def training_order(mixed: DataFrame) -> DataFrame:
    """One row per copy that ``mix`` takes, sorted by its moment."""
    return (mixed.select("*", F.explode("mix.moments").alias("_moment")).orderBy("_moment")
            .drop("_moment", "mix"))
