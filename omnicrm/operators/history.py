"""RFM segments as they stood at every month end, and moves between them.

All month ends are scored together rather than one job per month.  A customer's
order count, spend and last order only change in months in which it orders, so one
row for each of these months is kept, with the month ends for which it holds.  The
rows of all month ends are made from it whenever they are read.

The quintile edges of all months are found in the same passes.  Frequencies are
split by their rank, ties broken by customer id; to that end the kept rows are
numbered in the order of the ids, which gives every tie a number to compare.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omnicrm.operators.quantiles import _interpolate, _position_pair, global_rank, grouped_bin_positions, of_group
from omnicrm.operators.rfm import segment_of
from omnicrm.sources.snapshot import MONEY
from omnicrm.storage import durable


def monthly_metrics(completed: DataFrame) -> DataFrame:
    """Per customer and month end (from its first purchase month to the last
    month of the log): recency to the day after the month end, and running
    order count and spend.  ``frequency_order`` sorts by order count, then id."""
    monthly = durable(
        completed.where(F.col("order_date").isNotNull() & F.col("master_id").isNotNull())
        .groupBy("master_id", F.trunc("order_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("_n"), F.coalesce(F.sum("amount"), F.lit(0)).alias("_spend"), F.max("order_date").alias("_last"))
    )
    bounds = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi"), F.count("*").alias("n")).first()
    line = Window.partitionBy("master_id").orderBy("month")
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    index = lambda month: F.months_between(month, F.lit(bounds["lo"])).cast(T.IntegerType())
    spans = monthly.select(
        F.col("master_id").alias("customer_id"),
        index("month").alias("_from"),
        F.coalesce(index(F.lead("month").over(line)) - 1, index(F.lit(bounds["hi"]))).alias("_to"),
        "_last",
        F.sum("_n").over(so_far).cast(T.LongType()).alias("frequency"),
        F.sum("_spend").over(so_far).cast(MONEY).alias("monetary"),
    )
    spans = global_rank(spans, [F.col("customer_id").asc(), F.col("_from").asc()], out="_place")
    month_end = F.last_day(F.add_months(F.lit(bounds["lo"]), F.col("month_index")))
    return spans.select("*", F.explode(F.sequence("_from", "_to")).alias("month_index")).select(
        month_end.alias("month_end"),
        "month_index",
        "customer_id",
        F.datediff(F.date_add(month_end, 1), "_last").cast(T.IntegerType()).alias("recency"),
        "frequency",
        "monetary",
        (F.col("frequency") * F.lit(bounds["n"] + 1) + F.col("_place")).alias("frequency_order"),
    )


def _cuts(values: dict[int, object], n: int, k: int = 5) -> tuple[list, bool]:
    """The k-bin cut values of one month, and whether two edges coincide."""
    pairs = [_position_pair(Fraction(j, k), n) for j in range(k + 1)]
    edges = [_interpolate(values[i], values[i + 1] if frac else values[i], frac) for i, frac in pairs]
    return [values[i] for i, _ in pairs[1:-1]], any(a == b for a, b in zip(edges, edges[1:]))


def monthly_segment_history(completed: DataFrame) -> DataFrame:
    """Every customer's RFM scores and segment at every month end."""
    metrics = monthly_metrics(completed)
    measures = ("recency", "frequency_order", "monetary")
    counts, values = grouped_bin_positions(metrics, "month_index", measures, 5)
    if not counts:
        return metrics.select("month_end", "customer_id", "recency", "frequency", "monetary").withColumns(
            {"RFM_SCORE": F.lit(None).cast("string"), "segment": F.lit(None).cast("string")}
        )
    month = F.col("month_index")

    def score(column: str) -> Column:
        """1 + number of the month's cuts below the value; null where edges coincide."""
        split = {g: _cuts(values[column][g], n) for g, n in counts.items()}
        # Ranks never coincide; a single customer has the lowest one.
        void = [g for g, (_, same) in split.items() if same and column != "frequency_order"]
        cuts = of_group(month, {g: cut for g, (cut, _) in split.items()}, metrics.schema[column].dataType.simpleString())
        bin_ = F.lit(1) + F.size(F.filter(cuts, lambda cut: F.col(column) > cut))
        return F.when(~month.isin(void), bin_) if void else bin_

    r, f, m = (s.cast("string") for s in (F.lit(6) - score("recency"), score("frequency_order"), score("monetary")))
    return metrics.select(
        "month_end", "customer_id", "recency", "frequency", "monetary",
        F.concat(r, f, m).alias("RFM_SCORE"),
        F.when(F.concat(r, f, m).isNotNull(), segment_of(F.concat(r, f))).alias("segment"),
    )


def segment_migration(history: DataFrame, from_month=None, to_month=None) -> DataFrame:
    """Customers moving between segments from one month end to a later one
    (by default the last two).  Customers absent at ``from_month`` come from
    ``none``; null segments are ``unscored``."""
    if from_month is None or to_month is None:
        ends = [r["month_end"] for r in history.select("month_end").distinct().orderBy(F.col("month_end").desc()).limit(2).collect()]
        if len(ends) < 2:
            ends = ends * 2
        if not ends:
            return history.sparkSession.createDataFrame([], "from_segment string, to_segment string, n_customers bigint")
        to_month = to_month or ends[0]
        from_month = from_month or ends[1]
    after = history.where(F.col("month_end") == F.lit(to_month)).select("customer_id", F.col("segment").alias("_to"))
    before = history.where(F.col("month_end") == F.lit(from_month)).select(
        "customer_id", F.coalesce(F.col("segment"), F.lit("unscored")).alias("_from")
    )
    return (
        after.join(before, "customer_id", "left")
        .groupBy(
            F.coalesce(F.col("_from"), F.lit("none")).alias("from_segment"),
            F.coalesce(F.col("_to"), F.lit("unscored")).alias("to_segment"),
        )
        .agg(F.count(F.lit(1)).alias("n_customers"))
    )
