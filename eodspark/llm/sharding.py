"""Weighted shards by rendezvous hashing.

Every shard bids for every record with a hash of the two, scaled by the
shard's weight, and the highest bid wins. A record's shard depends on nothing
but its key and the list of shards. A shard that is added wins some records
and takes none to any other shard; one that is removed gives up its own only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eodspark.llm.ordering import numbered


def shard(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard, from 0, that holds ``key``.

    Shard k gets a share of keys equal to its share of ``weights``, none if
    its weight is 0. Null keys share a shard, as any other equal keys do.
    """
    if not weights or min(weights) < 0 or max(weights) == 0:
        raise ValueError("shards need weights of 0 or more, and one above 0")

    def bid(number: int, weight: float) -> Column:
        # Uniform in (0, 1), of which -ln is exponential: the least of several,
        # each over its weight, falls to a shard as often as its weight says.
        draw = (F.shiftrightunsigned(F.xxhash64(F.lit(number), key), 11).cast("double") + 0.5) / 2.0 ** 53
        return F.struct((F.log(draw) / weight).alias("bid"), F.lit(-number).alias("shard"))

    bids = F.array(*(bid(number, float(weight)) for number, weight in enumerate(weights) if weight))
    return -F.array_max(bids)["shard"]


def place(records: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """``records`` with their ``shard`` and their ``slot`` in it.

    Slots count from 0 without gaps, in an order drawn by the key's hash, so
    that a shard is shuffled and reruns agree. Records that repeat a key lie
    side by side in one shard; equal ones keep the order they are read in.
    All columns given are sorted by shard, so pass keys and sizes rather than
    texts where places are enough. Columns named ``shard`` or ``slot`` are
    replaced; no records give no places.
    """
    given = records.drop("shard", "slot")
    dealt = given.withColumn("shard", shard(F.col(key), weights))
    others = [name for name, kind in given.dtypes if name != key and "map<" not in kind and kind != "variant"]
    placed = numbered(dealt, F.col("shard"), F.xxhash64(key), F.col(key), *map(F.col, others), name="slot")
    starts = placed.groupBy("shard").agg(F.min("slot").alias("_start"))
    # One row per shard.
    return (placed.join(F.broadcast(starts), "shard")
            .select(*given.columns, "shard", (F.col("slot") - F.col("_start")).alias("slot")))
