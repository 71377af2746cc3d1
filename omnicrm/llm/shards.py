"""Even shards of similar documents: a k-d tree over metadata.

The documents are split in two at the weighted median of the metadata dimension
in which they spread widest, and each part again, until every leaf holds its
target of bytes.  A shard then holds documents that resemble each other in all
dimensions.  Everything is a DataFrame operation on small metadata rows; texts
are read once, for their sizes.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omnicrm.operators.quantiles import global_rank
from omnicrm.storage import durable

#: A cut moves to the edge of a group of copies if that changes a side by at most this share.
SLACK = 0.005


def by_node(values: dict) -> Column:
    """The value that belongs to the row's node; null for other nodes."""
    return F.coalesce(*(F.when(F.col("node") == node, value if isinstance(value, Column) else F.lit(value)) for node, value in values.items()))


def weighted_medians(rows: DataFrame, goals: dict[int, float]) -> dict[int, tuple]:
    """For each node the last ``place`` on the left when its sizes, in order of ``place``, are cut at its goal.

    Rows are range-partitioned by node and place.  Sums per partition tell in
    which one a goal is reached, and only that one is summed row by row.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = durable(rows.repartitionByRange(partitions, "node", "place").withColumn("part", F.spark_partition_id()))
    before, crossed = dict.fromkeys(goals, 0), {}
    for node, part, size in ranged.groupBy("node", "part").agg(F.sum("size")).orderBy("node", "part").collect():
        if node not in crossed:
            if before[node] + size >= goals[node]:
                crossed[node] = part
            else:
                before[node] += size
    near = ranged.where(reduce(or_, ((F.col("node") == node) & (F.col("part") == part) for node, part in crossed.items())))
    running = F.sum("size").over(Window.partitionBy("node").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    # The first row, at least, goes to the left; others if more than half of them fits.
    left = near.withColumn("left", running - F.col("size") / 2 + by_node(before) <= by_node(goals))
    ends = left.groupBy("node").agg(F.coalesce(F.max(F.when(F.col("left"), F.col("place"))), F.min("place")))
    return dict(ends.collect())


def keep_copies_together(rows: DataFrame, cuts: dict[int, tuple], sizes: dict[int, int]) -> dict[int, Column]:
    """Whether a row lies right of its node's cut, with the cut moved to the edge
    of the copies it falls among if that changes the sides little."""
    cut_id = by_node({node: F.lit(cut["id"]) for node, cut in cuts.items()})
    group = lambda cut: (F.col("place.value") == F.lit(cut["value"])) & (F.col("place.copies") == F.lit(cut["copies"]))
    among = rows.where(by_node({node: group(cut) for node, cut in cuts.items()}))
    right_of_cut = F.col("place.id") > cut_id
    parts = {
        node: (left or 0, right or 0)
        for node, left, right in among.groupBy("node").agg(F.sum(F.when(~right_of_cut, F.col("size"))), F.sum(F.when(right_of_cut, F.col("size")))).collect()
    }
    sides = {}
    for node, cut in cuts.items():
        left, right = parts[node]
        outside = F.struct("place.value", "place.copies") > F.struct(F.lit(cut["value"]).alias("value"), F.lit(cut["copies"]).alias("copies"))
        if min(left, right) > SLACK * sizes[node]:
            sides[node] = outside | (group(cut) & (F.col("place.id") > F.lit(cut["id"])))
        else:
            sides[node] = outside if right <= left else outside | group(cut)
    return sides


def kd_shards(
    docs: DataFrame, dimensions: dict[str, Column], *, target_bytes: int | None = None, shards: int | None = None, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Deal documents into shards of nearly equal bytes.

    ``dimensions`` are numeric metadata; null counts as 0.  Give either the
    ``target_bytes`` of a shard or the number of ``shards``.  Returns ``id``,
    ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``shard`` and ``slot``, the
    place in the shard, from 0 without gaps.  Documents equal in the split
    dimension are ordered by their text, so that copies stay together if their
    metadata agree and they are no large part of a shard.  A null text counts as
    empty.  An empty table gives no rows.
    """
    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    columns = [f"dimension_{k}" for k in range(len(dimensions))]
    rows = durable(
        docs.select(
            F.col(id).alias("id"),
            (F.octet_length(content) + 1).cast("long").alias("size"),
            F.crc32(content).alias("text_crc32"),
            F.xxhash64(content).alias("copies"),
            F.lit(0).alias("node"),
            *(F.coalesce(value.cast("double"), F.lit(0.0)).alias(column) for column, value in zip(columns, dimensions.values())),
        )
    )
    total, *scales = rows.agg(F.sum("size"), *(F.stddev_pop(c) for c in columns)).first()
    leaves = {0: shards or max(1, math.ceil((total or 0) / target_bytes))}  # of each node, which is named by its first shard
    while total and max(leaves.values()) > 1:
        goals, sizes, widest = {}, {}, {}
        for node, size, *spreads in rows.groupBy("node").agg(F.sum("size"), *(F.stddev_pop(c) for c in columns)).collect():
            if leaves[node] > 1:
                goals[node], sizes[node] = size * (leaves[node] // 2) / leaves[node], size
                widths = [spread / scale if scale else 0.0 for spread, scale in zip(spreads, scales)]
                widest[node] = F.col(columns[widths.index(max(widths))])
        if not goals:
            break
        placed = rows.withColumn("place", F.struct(by_node(widest).alias("value"), "copies", "id"))
        cuts = weighted_medians(placed.where(F.col("node").isin(list(goals))).select("node", "size", "place"), goals)
        right = by_node(keep_copies_together(placed, cuts, sizes))
        moved = F.when(right, F.col("node") + by_node({node: leaves[node] // 2 for node in goals})).otherwise(F.col("node"))
        rows = durable(placed.withColumn("node", moved).drop("place"))
        leaves = {
            part: n
            for node, whole in leaves.items()
            for part, n in (((node, whole // 2), (node + whole // 2, whole - whole // 2)) if node in goals else ((node, whole if whole == 1 else 1),))
        }
    ranked = global_rank(rows.select("id", "size", "text_crc32", F.col("node").alias("shard")), [F.col("shard"), F.col("id")], out="slot")
    counts = sorted(rows.groupBy("node").count().collect())
    starts = {node: sum(n for _, n in counts[:k]) for k, (node, _) in enumerate(counts)}
    start = F.coalesce(*(F.when(F.col("shard") == node, F.lit(n)) for node, n in starts.items()), F.lit(0))
    return ranked.select(F.col("id").alias(id), "size", "text_crc32", "shard", (F.col("slot") - 1 - start).cast("long").alias("slot"))
