"""Shards of near equal size that keep equal texts together.

Documents with equal texts form a group.  Groups are dealt by the rule of longest
processing time: the largest first, each to the shard that holds least so far,
which a heap yields.

The heap never sees single groups of a large corpus.  Groups of one size class go
through it together: it says how many of them each shard takes, and a group's
rank in its class decides which shard that is.  Classes differ by less than a
four-thousandth of a size, and by nothing below 8,192 bytes, so their number is bounded however
many documents there are.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obligo.session import checkpoint_dir

#: Leading binary digits of a size that tell its class.
CLASS_DIGITS = 13
#: Groups of one class that are ranked together.
CELL_GROUPS = 100_000
#: A group with a larger share of the rows is not shuffled by its text: one in so many.
HOT_SHARE = 1000


def level(loads: np.ndarray, size: float, count: int) -> np.ndarray:
    """How many of ``count`` equal pieces each shard surely takes when each goes to the least loaded one.

    All but about two pieces a shard are dealt this way, by filling the shards up to a common level.
    """
    spare = count - len(loads)
    if spare <= 0:
        return np.zeros(len(loads), np.int64)
    ordered = np.sort(loads)
    filled = np.arange(1, len(loads) + 1)
    # Level reached if only the first shards take pieces; the right number gives the lowest.
    height = ((np.cumsum(ordered) + spare * size) / filled).min()
    return np.maximum(0, (height - loads) // size).astype(np.int64)


def deal(cells: Iterable[tuple[float, int]], shards: int) -> list[tuple[list[int], list[int]]]:
    """For each cell of (size, number of groups), largest first: the shards that take some, and
    the ranks at which their parts end."""
    heap = [(0.0, shard) for shard in range(shards)]
    out = []
    for size, count in cells:
        taken = np.zeros(shards, np.int64)
        if count > 2 * shards:
            loads = np.zeros(shards)
            for load, shard in heap:
                loads[shard] = load
            taken = level(loads, size, count)
            heap = [(load, shard) for shard, load in enumerate((loads + taken * size).tolist())]
            heapq.heapify(heap)
        for _ in range(count - int(taken.sum())):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            taken[shard] += 1
        used = np.flatnonzero(taken)
        out.append((used.tolist(), np.cumsum(taken[used]).tolist()))
    return out


def assign_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every document.

    ``size`` is the text's UTF-8 length and one more, for the end of a text.  Equal texts, null
    counting as empty, share a shard; a group larger than an even share has one
    that takes little else.  ``slot`` numbers a shard's documents from 0 in ascending order of
    id, null ids first.  Repeated rows and ids have slots of their own, very long texts are a
    size like any other, and an empty table gives an empty result.  Other input
    columns are not read.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("key"),
                       F.monotonically_increasing_id().alias("row")).checkpoint()

    total = F.col("size") * F.col("copies")
    shift = F.greatest(F.lit(0), F.length(F.bin(total)) - CLASS_DIGITS)
    groups = (rows.groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.first("size").alias("size"))
              .select("key", "copies", total.alias("bytes"), F.call_function("shiftright", total, shift).alias("head"),
                      shift.alias("shift")).checkpoint())
    # At most 2 ** CLASS_DIGITS classes for each binary order of magnitude.
    classes = groups.groupBy("shift", "head").agg(F.ceil(F.count(F.lit(1)) / CELL_GROUPS).alias("cells"))
    placed = groups.join(F.broadcast(classes), ["shift", "head"]).withColumn(
        "cell", F.pmod(F.xxhash64("key"), "cells"))
    cell = ["shift", "head", "cell"]
    found = (placed.groupBy(*cell).agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("groups"))
             .orderBy(F.desc("shift"), F.desc("head"), "cell").toPandas())
    if found.empty:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    parts = deal(zip((found.bytes / found.groups).tolist(), found.groups.tolist(), strict=True), shards)
    found["shards"], found["ends"] = zip(*parts, strict=True)
    plan = spark.createDataFrame(found[[*cell, "shards", "ends"]],
                                 "shift int, head long, cell long, shards array<int>, ends array<long>")
    rank = F.row_number().over(Window.partitionBy(*cell).orderBy("key"))
    passed = F.size(F.filter("ends", lambda end: end < F.col("rank")))
    dealt = (placed.withColumn("rank", rank).join(F.broadcast(plan), cell)
             .select("key", "copies", F.element_at("shards", passed + 1).alias("shard")).checkpoint())

    # Fewer than HOT_SHARE groups can each hold more than that share of the rows.
    hot = F.col("copies") * HOT_SHARE > rows.count()
    often, seldom = dealt.where(hot).select("key", "shard"), dealt.where(~hot).select("key", "shard")
    sharded = rows.join(F.broadcast(often), "key").unionByName(
        rows.join(F.broadcast(often), "key", "left_anti").join(seldom, "key"))

    # Documents in order of id over all partitions; a slot is the place in a partition
    # and what the shard has in earlier ones.
    ordered = (sharded.drop("key").repartitionByRange(F.col("doc_id").asc_nulls_first(), "row").checkpoint()
               .withColumn("part", F.spark_partition_id()))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ordered.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"))
              .select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))
    inside = Window.partitionBy("shard", "part").orderBy(F.col("doc_id").asc_nulls_first(), "row")
    return (ordered.withColumn("place", F.row_number().over(inside)).join(F.broadcast(starts), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).alias("slot")))
