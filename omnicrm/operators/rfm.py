"""Recency, frequency and monetary (RFM) scoring and segments.

Recency and spend are split into quintiles at exact interpolated edges, ties
kept together.  Frequency is scored from its rank instead (ties broken by
customer id), so equal order counts may score differently -- this spreads the
many customers with one or two orders over the low scores.  The two-digit
recency-frequency code maps to ten named segments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omnicrm.operators.prepare import analysis_date
from omnicrm.operators.quantiles import global_rank, quantile_edges, quantile_edges_many
from omnicrm.sources.snapshot import MONEY
from omnicrm.storage import durable

# Segment of each two-digit recency-frequency code (first digit recency,
# second frequency), as regular expressions over the code.
SEGMENT_RULES = (
    (r"[1-2][1-2]", "hibernating"),
    (r"[1-2][3-4]", "at_Risk"),
    (r"[1-2]5", "cant_loose"),
    (r"3[1-2]", "about_to_sleep"),
    (r"33", "need_attention"),
    (r"[3-4][4-5]", "loyal_customers"),
    (r"41", "promising"),
    (r"51", "new_customers"),
    (r"[4-5][2-3]", "potential_loyalists"),
    (r"5[4-5]", "champions"),
)

RFM_COLUMNS = (
    "customer_id", "recency", "frequency", "monetary", "recency_score", "frequency_score",
    "monetary_score", "RF_SCORE", "RFM_SCORE", "segment",
)


def rfm_metrics(prepared: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Per customer: days since the latest order, total orders, total spend.

    All rows of a customer count, repeats included.  Spend stays exact money.
    """
    if as_of is None:
        as_of = analysis_date(prepared)
    grouped = prepared.where(F.col("master_id").isNotNull()).groupBy("master_id").agg(
        F.max("last_order_date").alias("_last"),
        F.sum(F.col("order_num_total_ever_online") + F.col("order_num_total_ever_offline")).alias("frequency"),
        F.sum(F.col("customer_value_total_ever_online") + F.col("customer_value_total_ever_offline")).alias("monetary"),
    )
    return grouped.select(
        F.col("master_id").alias("customer_id"),
        F.datediff(F.lit(as_of), F.col("_last")).cast(T.IntegerType()).alias("recency"),
        F.col("frequency").cast(T.LongType()).alias("frequency"),
        F.col("monetary").cast(MONEY).alias("monetary"),
    )


def segment_channel_mix(prepared: DataFrame, scored: DataFrame) -> DataFrame:
    """Per RFM segment: how its customers' orders and spend split between the
    online and offline channels, to choose where a segment's campaign runs.

    Channel sums cover the snapshot rows whose online and offline parts are
    both present -- the rows whose totals the segment scores count -- so each
    segment's online plus offline orders equal the sum of its frequencies.
    Both inputs are grouped by customer before the join, so the join is
    one-to-one and a customer exported many times costs one row.
    """
    both = F.col("order_num_total_ever_online").isNotNull() & F.col("order_num_total_ever_offline").isNotNull()
    money = F.col("customer_value_total_ever_online").isNotNull() & F.col("customer_value_total_ever_offline").isNotNull()
    per_customer = prepared.where(F.col("master_id").isNotNull()).groupBy(F.col("master_id").alias("customer_id")).agg(
        F.sum(F.when(both, F.col("order_num_total_ever_online"))).alias("_on_orders"),
        F.sum(F.when(both, F.col("order_num_total_ever_offline"))).alias("_off_orders"),
        F.sum(F.when(money, F.col("customer_value_total_ever_online"))).alias("_on_spend"),
        F.sum(F.when(money, F.col("customer_value_total_ever_offline"))).alias("_off_spend"),
    )
    joined = scored.where(F.col("segment").isNotNull()).select("customer_id", "segment").join(per_customer, "customer_id")
    on_orders = F.coalesce(F.sum("_on_orders"), F.lit(0)).cast(T.LongType())
    off_orders = F.coalesce(F.sum("_off_orders"), F.lit(0)).cast(T.LongType())
    # Segment totals keep the exact money scale with room for a whole base.
    on_spend = F.coalesce(F.sum("_on_spend"), F.lit(0)).cast(T.DecimalType(28, 2))
    off_spend = F.coalesce(F.sum("_off_spend"), F.lit(0)).cast(T.DecimalType(28, 2))
    per_segment = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_customers"),
        on_orders.alias("online_orders"),
        off_orders.alias("offline_orders"),
        on_spend.alias("online_spend"),
        off_spend.alias("offline_spend"),
    )
    return per_segment.select(
        "segment",
        "n_customers",
        "online_orders",
        "offline_orders",
        F.try_divide(
            F.col("online_orders").cast(T.DoubleType()), (F.col("online_orders") + F.col("offline_orders")).cast(T.DoubleType())
        ).alias("online_order_share"),
        "online_spend",
        "offline_spend",
        F.try_divide(
            F.col("online_spend").cast(T.DoubleType()), (F.col("online_spend") + F.col("offline_spend")).cast(T.DoubleType())
        ).alias("online_spend_share"),
    )


def _counts(metrics: DataFrame) -> dict[str, int]:
    row = metrics.agg(
        F.count("recency").alias("recency"), F.count("frequency").alias("frequency"), F.count("monetary").alias("monetary")
    ).first()
    return row.asDict()


def recency_score_column(metrics: DataFrame, *, n: int | None = None, strict: bool = True) -> Column | None:
    edges = quantile_edges(metrics, "recency", 5, n=n, strict=strict)
    if edges.duplicate:
        return None
    return F.lit(6) - edges.bin(F.col("recency"))


def monetary_score_column(metrics: DataFrame, *, n: int | None = None, strict: bool = True) -> Column | None:
    edges = quantile_edges(metrics, "monetary", 5, n=n, strict=strict)
    if edges.duplicate:
        return None
    return edges.bin(F.col("monetary"))


def rank_score(rank: Column, n: int, k: int = 5) -> Column:
    """Score 1..k of a 1-based rank among n: max(1, ceil(k(rank-1)/(n-1)))."""
    if n <= 1:
        return F.when(rank.isNotNull(), F.lit(1))
    ceil_div = F.floor((F.lit(k) * (rank - F.lit(1)) + F.lit(n - 2)) / F.lit(n - 1))
    return F.greatest(F.lit(1), ceil_div).cast(T.IntegerType())


def with_frequency_rank(metrics: DataFrame, *, column: str = "frequency", out: str = "_frequency_rank") -> DataFrame:
    """Add the 1-based rank by (frequency, customer_id); nulls get no rank."""
    ranked = global_rank(
        metrics.where(F.col(column).isNotNull()), [F.col(column).asc(), F.col("customer_id").asc()], out=out
    )
    unranked = metrics.where(F.col(column).isNull()).withColumn(out, F.lit(None).cast(T.LongType()))
    return ranked.unionByName(unranked)


def recency_score(metrics: DataFrame) -> DataFrame:
    """Quintile score of recency, 5 for the most recent."""
    return metrics.select("customer_id", "recency", recency_score_column(metrics).cast("int").alias("recency_score"))


def monetary_score(metrics: DataFrame) -> DataFrame:
    """Quintile score of spend, 5 for the highest spenders."""
    return metrics.select("customer_id", "monetary", monetary_score_column(metrics).cast("int").alias("monetary_score"))


def frequency_score(metrics: DataFrame) -> DataFrame:
    """Quintile score of the frequency rank."""
    n = metrics.where(F.col("frequency").isNotNull()).count()
    ranked = with_frequency_rank(metrics)
    return ranked.select("customer_id", "frequency", rank_score(F.col("_frequency_rank"), n).alias("frequency_score"))


def score_codes(scored: DataFrame) -> DataFrame:
    """Add ``RF_SCORE`` and ``RFM_SCORE``; null when a score they use is null."""
    r, f, m = (F.col(c).cast("string") for c in ("recency_score", "frequency_score", "monetary_score"))
    return scored.withColumns({"RF_SCORE": F.concat(r, f), "RFM_SCORE": F.concat(r, f, m)})


def segment_of(code: Column) -> Column:
    """Segment name of a two-digit code; an unknown code names itself."""
    out = code
    for pattern, name in reversed(SEGMENT_RULES):
        out = F.when(code.rlike(f"^{pattern}$"), F.lit(name)).otherwise(out)
    return out


def assign_segments(coded: DataFrame) -> DataFrame:
    return coded.withColumn("segment", segment_of(F.col("RF_SCORE")))


def rfm_scores(metrics: DataFrame, *, strict: bool = True) -> DataFrame:
    """Scores, codes and segment for every customer of an RFM metrics table.

    The metrics are cut from their lineage once, since the quantile edges and
    the frequency ranks each read them.  With ``strict`` equal recency or
    spend edges fail the job; otherwise the affected scores, codes and
    segments are null.
    """
    metrics = durable(metrics)
    counts = _counts(metrics)
    edges = quantile_edges_many(metrics, 5, ["recency", "monetary"], counts=counts, strict=strict)
    rec = None if edges["recency"].duplicate else F.lit(6) - edges["recency"].bin(F.col("recency"))
    mon = None if edges["monetary"].duplicate else edges["monetary"].bin(F.col("monetary"))
    ranked = with_frequency_rank(metrics)
    null_int = F.lit(None).cast(T.IntegerType())
    scored = ranked.select(
        "customer_id", "recency", "frequency", "monetary",
        (rec if rec is not None else null_int).cast(T.IntegerType()).alias("recency_score"),
        rank_score(F.col("_frequency_rank"), counts["frequency"]).cast(T.IntegerType()).alias("frequency_score"),
        (mon if mon is not None else null_int).cast(T.IntegerType()).alias("monetary_score"),
    )
    return assign_segments(score_codes(scored)).select(*RFM_COLUMNS)


def rfm_segmentation(prepared: DataFrame, as_of: dt.date | None = None, *, strict: bool = True) -> DataFrame:
    """Prepared snapshot to the scored RFM table, one row per customer."""
    return rfm_scores(rfm_metrics(prepared, as_of), strict=strict)


def segment_profile(rfm: DataFrame) -> DataFrame:
    """Per segment: mean and non-null count of recency, frequency and spend."""
    aggs = []
    for c in ("recency", "frequency", "monetary"):
        total = F.sum(F.col(c)).cast(T.DoubleType())
        aggs += [F.try_divide(total, F.count(c).cast(T.DoubleType())).alias(f"{c}_mean"), F.count(c).alias(f"{c}_count")]
    return rfm.where(F.col("segment").isNotNull()).groupBy("segment").agg(*aggs)


def rfm_score_counts(rfm: DataFrame) -> DataFrame:
    """Customers and their spend per three-digit RFM cell, with its segment."""
    return (
        rfm.where(F.col("RFM_SCORE").isNotNull())
        .groupBy("RFM_SCORE")
        .agg(
            F.any_value("segment").alias("segment"),
            F.count(F.lit(1)).alias("n_customers"),
            F.coalesce(F.sum("monetary"), F.lit(0)).cast(T.DecimalType(28, 2)).alias("total_monetary"),
        )
    )
