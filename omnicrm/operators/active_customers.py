"""How many different customers bought in any range of days, from stored daily summaries.

Every customer has a level: level ``j`` and above holds one customer in ``2^j``, chosen
by a hash of the id.  The summary of a day and channel keeps the hashes from the lowest
level on at which they are few enough.  Any summaries can be combined at their highest
level: the different hashes there, times ``2^j``, estimate the customers of all of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omnicrm.functions.channels import CHANNELS
from omnicrm.storage import durable

ALL = "All"
#: Hashes that a summary keeps at most.  At least half as many are left after it
#: has gone up a level, for a standard error below 0.8 %.
MOST_HASHES = 32_768


def _level(key):
    """Zero bits at the front of a hash."""
    return F.when(key == 0, 63).when(key < 0, 0).otherwise(F.lit(64) - F.length(F.bin(key))).cast("int")


def daily_summaries(completed: DataFrame, most_hashes: int = MOST_HASHES) -> DataFrame:
    """One row per order day and channel: its ``level`` and its customers' ``hashes`` from that level on."""
    buyers = completed.select("order_date", "order_channel", F.xxhash64("master_id").alias("hash")).distinct().withColumn("at", _level(F.col("hash")))
    above = F.sum("n").over(Window.partitionBy("order_date", "order_channel").orderBy(F.desc("at")))
    counts = buyers.groupBy("order_date", "order_channel", "at").agg(F.count("*").alias("n")).withColumn("above", above)
    # The lowest level that fits; all levels below the lowest one seen are equal to level 0.
    levels = counts.groupBy("order_date", "order_channel").agg(
        F.coalesce(F.max(F.when(F.col("above") > most_hashes, F.col("at") + 1)), F.lit(0)).alias("level")
    )
    kept = buyers.join(levels, ["order_date", "order_channel"]).where("at >= level")
    full = kept.groupBy("order_date", "order_channel", "level").agg(F.array_sort(F.collect_list("hash")).alias("hashes"))
    return full.select("order_date", "order_channel", "level", "hashes")


def customers_between(summaries: DataFrame, first: dt.date, last: dt.date, channels: Sequence[str] = CHANNELS) -> int:
    """Estimated number of different customers from ``first`` to ``last`` in the given channels."""
    chosen = summaries.where(F.col("order_date").between(F.lit(first), F.lit(last)) & F.col("order_channel").isin(list(channels)))
    level = chosen.agg(F.max("level")).first()[0] or 0
    hashes = chosen.select(F.explode("hashes").alias("hash")).where(_level(F.col("hash")) >= level)
    return hashes.distinct().count() << level


def rolling_active_customers(summaries: DataFrame, windows: Sequence[int] = (7, 30, 365)) -> DataFrame:
    """Estimated customers of the last so many days, for every day, channel and all channels together.

    A customer is active from an order day until the window has passed or it orders
    again.  Starts and ends are added up per day, so each stored hash is read once
    for a window however long that is.
    """
    days = summaries.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    spread = lambda column: F.explode(F.array(*map(F.lit, column)))
    both = summaries.withColumn("order_channel", F.explode(F.array("order_channel", F.lit(ALL))))
    hashes = both.select("order_channel", "order_date", F.explode("hashes").alias("hash")).distinct()
    after = F.lead("order_date").over(Window.partitionBy("order_channel", "hash").orderBy("order_date"))
    # A hash counts at each level up to its own, which is one more on average.
    active = hashes.withColumn("until", after).select(
        "order_channel", "order_date", "until", spread(windows).alias("window_days"), _level(F.col("hash")).alias("at")
    )
    ends = F.least(F.date_add("order_date", F.col("window_days")), "until")
    steps = active.select("order_channel", "window_days", F.inline(F.array(
        F.struct(F.col("order_date").alias("day"), F.lit(1).alias("step")), F.struct(ends.alias("day"), F.lit(-1).alias("step")),
    )), "at").groupBy("order_channel", "window_days", "day", "at").agg(F.sum("step").alias("step"))
    steps = steps.select("order_channel", "window_days", "day", "step", F.explode(F.sequence(F.lit(0), "at")).alias("level"))
    steps = steps.groupBy("order_channel", "window_days", "day", "level").agg(F.sum("step").alias("step"))

    # From here on there is a row for each day, channel, window and level.
    top = both.groupBy("order_channel", "order_date").agg(F.max("level").alias("level"))
    calendar = days.select(F.explode(F.sequence("first", "last")).alias("day")).select("day", spread([*CHANNELS, ALL]).alias("order_channel"))
    daily = calendar.join(top.withColumnRenamed("order_date", "day"), ["day", "order_channel"], "left")
    line = Window.partitionBy("order_channel").orderBy("day")
    highest = [F.struct(F.lit(w).alias("window_days"), F.coalesce(F.max("level").over(line.rowsBetween(1 - w, 0)), F.lit(0)).alias("level")) for w in windows]
    needed = durable(daily.select("day", "order_channel", F.array(*highest).alias("highest")).select("day", "order_channel", F.inline("highest")))
    running = F.sum("step").over(Window.partitionBy("order_channel", "window_days", "level").orderBy("day"))
    grid = needed.select("day", "order_channel", "window_days").crossJoin(F.broadcast(needed.select("level").distinct()))  # at most 64 levels
    keys = ["order_channel", "window_days", "day", "level"]
    filled = grid.select(*keys).join(steps, keys, "left").withColumn("active", F.coalesce(running, F.lit(0)))
    return needed.join(filled, keys).select(
        F.col("day").alias("as_of_date"), "window_days", "order_channel", F.expr("shiftleft(cast(active as bigint), level)").alias("n_customers_approx")
    )
