"""Customer lifetime value: model features, forecasts, value tiers and reports."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omnicrm.operators.models import (
    PurchaseModel,
    SpendModel,
    expected_order_value,
    expected_purchases_at,
    fit_purchase_model,
    fit_spend_model,
    lifetime_value,
    probability_alive,
    purchase_valid,
)
from omnicrm.operators.outliers import cap_outliers
from omnicrm.operators.prepare import analysis_date
from omnicrm.operators.quantiles import quantile_edges
from omnicrm.sources.snapshot import type_snapshot
from omnicrm.storage import durable

FEATURE_COLUMNS = ("customer_id", "frequency", "recency_cltv_weekly", "T_weekly", "monetary_cltv_avg")
FORECAST_COLUMNS = (
    "customer_id", "recency_cltv_weekly", "T_weekly", "frequency", "monetary_cltv_avg",
    "exp_sales_3_month", "exp_sales_6_month", "exp_average_value", "cltv", "cltv_segment",
)
# Value tiers from the lowest quartile of lifetime value to the highest.
TIER_LABELS = ("D", "C", "B", "A")
FORECAST_WEEKS = (12, 24)
CLTV_MONTHS = 6
DISCOUNT_RATE = 0.01


def _x(df: DataFrame) -> Column:
    return F.col("frequency")


def cltv_features(typed: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Per customer: order count, weekly recency (first to last order), weekly
    age (first order to the analysis date) and average order value.

    ``typed`` is a typed snapshot (usually capped first).  Frequency counts
    all orders, as the export gives them.
    """
    if as_of is None:
        as_of = analysis_date(typed)
    grouped = typed.where(F.col("master_id").isNotNull()).groupBy("master_id").agg(
        F.sum(F.col("order_num_total_ever_online") + F.col("order_num_total_ever_offline")).alias("frequency"),
        F.min("first_order_date").alias("_first"),
        F.max("last_order_date").alias("_last"),
        F.sum(F.col("customer_value_total_ever_online") + F.col("customer_value_total_ever_offline")).alias("_spend"),
    )
    freq = F.col("frequency").cast(T.LongType())
    return grouped.select(
        F.col("master_id").alias("customer_id"),
        freq.alias("frequency"),
        (F.datediff(F.col("_last"), F.col("_first")).cast("double") / F.lit(7.0)).alias("recency_cltv_weekly"),
        (F.datediff(F.lit(as_of), F.col("_first")).cast("double") / F.lit(7.0)).alias("T_weekly"),
        F.when(freq != 0, F.try_divide(F.col("_spend").cast("double"), freq.cast("double"))).alias("monetary_cltv_avg"),
    )


def capped_features(raw: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Cap the raw snapshot's counts and spends, then build the features."""
    return cltv_features(type_snapshot(cap_outliers(raw), strict_dates=True), as_of)


def score_customers(
    features: DataFrame,
    purchase: PurchaseModel | None,
    spend: SpendModel | None,
    *,
    with_alive: bool = False,
    months: int = CLTV_MONTHS,
    discount_rate: float = DISCOUNT_RATE,
) -> DataFrame:
    """Add expected purchases in 12 and 24 weeks, expected order value and
    discounted lifetime value; a missing model leaves its outputs null."""
    x, t, Tw, m = (F.col(c) for c in ("frequency", "recency_cltv_weekly", "T_weekly", "monetary_cltv_avg"))
    null = F.lit(None).cast(T.DoubleType())
    cols = {}
    if with_alive:
        cols["p_alive"] = probability_alive(purchase, x, t, Tw) if purchase else null
    purchases = expected_purchases_at(purchase, x, t, Tw, FORECAST_WEEKS) if purchase else [null] * len(FORECAST_WEEKS)
    cols.update(zip(("exp_sales_3_month", "exp_sales_6_month"), purchases))
    cols["exp_average_value"] = expected_order_value(spend, x, m) if spend else null
    cols["cltv"] = (
        lifetime_value(purchase, spend, x, t, Tw, m, months=months, discount_rate=discount_rate)
        if purchase and spend
        else null
    )
    return features.withColumns(cols)


def add_tiers(scored: DataFrame, column: str = "cltv", out: str = "cltv_segment") -> DataFrame:
    """Quartile tier D..A of lifetime value over customers that have one."""
    n = scored.where(F.col(column).isNotNull()).count()
    if n == 0:
        return scored.withColumn(out, F.lit(None).cast(T.StringType()))
    edges = quantile_edges(scored, column, len(TIER_LABELS), n=n)
    labels = F.array(*[F.lit(lb) for lb in TIER_LABELS])
    # element_at alone does not return null for a null place in an array without nulls.
    return scored.withColumn(out, F.when(F.col(column).isNotNull(), F.element_at(labels, edges.bin(F.col(column)))))


def cltv_tiers(scored: DataFrame) -> DataFrame:
    return add_tiers(scored).select("customer_id", "cltv", "cltv_segment")


@dataclass
class Forecast:
    """A lifetime-value forecast table and the parameters it was scored with."""

    table: DataFrame
    purchase: PurchaseModel | None
    spend: SpendModel | None

    def parameters(self) -> DataFrame:
        p, s = self.purchase, self.spend
        row = (
            p.r if p else None, p.alpha if p else None, p.a if p else None, p.b if p else None,
            p.n_customers if p else 0, s.p if s else None, s.q if s else None, s.v if s else None,
            s.n_customers if s else 0,
        )
        return self.table.sparkSession.createDataFrame(
            [row],
            "r double, alpha double, a double, b double, n_purchase bigint, p double, q double, v double, n_spend bigint",
        )


def fit_models(
    features: DataFrame, *, purchase: PurchaseModel | None = None, spend: SpendModel | None = None
) -> tuple[PurchaseModel, SpendModel]:
    """Fit whichever of the two models is not given.

    The fits are independent, so the spend fit is submitted from a second
    thread while the purchase fit runs: each fit's step is a small
    aggregation followed by driver-side arithmetic, and the two interleave on
    the cluster instead of waiting for each other.
    """
    if purchase is not None and spend is not None:
        return purchase, spend
    if purchase is not None:
        return purchase, fit_spend_model(features)
    if spend is not None:
        return fit_purchase_model(features), spend
    with ThreadPoolExecutor(max_workers=1) as pool:
        spend_fit = pool.submit(fit_spend_model, features)
        purchase = fit_purchase_model(features)
        return purchase, spend_fit.result()


def forecast_from_features(
    features: DataFrame,
    *,
    purchase: PurchaseModel | None = None,
    spend: SpendModel | None = None,
    fit: bool = True,
    with_alive: bool = False,
    columns=FORECAST_COLUMNS,
) -> Forecast:
    """Fit (unless given) both models on the features, score and tier.

    The features are cut from their lineage first: the fits, the tier edges
    and the final table all read them.
    """
    features = durable(features)
    if fit:
        purchase, spend = fit_models(features, purchase=purchase, spend=spend)
    scored = durable(score_customers(features, purchase, spend, with_alive=with_alive))
    table = add_tiers(scored).select(*columns)
    return Forecast(table, purchase, spend)


def cltv_forecast(raw: DataFrame, *, as_of: dt.date | None = None, purchase=None, spend=None) -> Forecast:
    """Raw snapshot to the full forecast: cap, features, fits, scores, tiers."""
    return forecast_from_features(capped_features(raw, as_of), purchase=purchase, spend=spend)


def top_by_cltv(forecast: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the highest lifetime value, ranked."""
    order = [F.col("cltv").desc(), F.col("customer_id").asc()]
    top = forecast.where(F.col("cltv").isNotNull()).orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()))
    return ranked.select(
        "rank", "customer_id", "frequency", "recency_cltv_weekly", "T_weekly", "monetary_cltv_avg",
        "exp_sales_3_month", "exp_sales_6_month", "exp_average_value", "cltv",
    )


TIER_PROFILE_COLUMNS = (
    "frequency", "recency_cltv_weekly", "T_weekly", "monetary_cltv_avg",
    "exp_sales_3_month", "exp_sales_6_month", "exp_average_value", "cltv",
)


def cltv_tier_profile(forecast: DataFrame) -> DataFrame:
    """Per tier: count, mean and sum of every numeric forecast column."""
    aggs = []
    for c in TIER_PROFILE_COLUMNS:
        total = F.sum(c)
        if c != "frequency":
            total = total.cast(T.DoubleType())
        aggs += [F.count(c).alias(f"{c}_count"), F.avg(F.col(c).cast("double")).alias(f"{c}_mean"), total.alias(f"{c}_sum")]
    return forecast.where(F.col("cltv_segment").isNotNull()).groupBy("cltv_segment").agg(*aggs)


def population_purchase_forecast(features: DataFrame, purchase: PurchaseModel, weeks: int = 26) -> DataFrame:
    """Total expected orders of the customer base for each of the next weeks:
    one aggregation summing every horizon's forecast."""
    x, t, Tw = (F.col(c) for c in ("frequency", "recency_cltv_weekly", "T_weekly"))
    valid = purchase_valid(x.cast("double"), t, Tw)
    purchases = expected_purchases_at(purchase, x, t, Tw, range(1, weeks + 1))
    sums = features.where(valid).agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(f"h{h}") for h, c in enumerate(purchases, start=1)])
    parts = []
    for h in range(1, weeks + 1):
        previous = F.col(f"h{h - 1}") if h > 1 else F.lit(0.0)
        parts.append(
            F.struct(
                F.lit(h).cast(T.IntegerType()).alias("week"),
                (F.col(f"h{h}") - previous).alias("expected_orders_week"),
                F.col(f"h{h}").alias("expected_orders_cum"),
            )
        )
    return sums.select(F.inline(F.array(*parts)))


# Win-back audience: the two highest value tiers.
WIN_BACK_TIERS = ("A", "B")
WIN_BACK_MAX_P_ALIVE = 0.5


def win_back_audience(
    forecast: DataFrame,
    purchase: PurchaseModel,
    tiers: tuple[str, ...] = WIN_BACK_TIERS,
    max_p_alive: float = WIN_BACK_MAX_P_ALIVE,
) -> DataFrame:
    """High-value customers the purchase model thinks are slipping away:
    those of the given tiers whose probability of still being an active buyer
    is strictly below ``max_p_alive``.  A row-wise filter over the forecast;
    customers the model cannot score (no probability) are left out."""
    x, t, Tw = (F.col(c) for c in ("frequency", "recency_cltv_weekly", "T_weekly"))
    scored = forecast.where(F.col("cltv_segment").isin(list(tiers))).select(
        "customer_id", "cltv_segment", "cltv", "exp_sales_6_month",
        probability_alive(purchase, x, t, Tw).alias("p_alive"),
    )
    return scored.where(F.col("p_alive") < F.lit(float(max_p_alive)))


def segment_value_forecast(scorecard: DataFrame) -> DataFrame:
    """Per RFM segment: customers and their share of the base, total
    six-month expected sales and lifetime value, and the segment's share of
    the total value.  Shares are taken over the aggregated segments (ten rows
    at most), never over customer rows."""
    per_segment = scorecard.where(F.col("segment").isNotNull()).groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("exp_sales_6_month").alias("total_exp_sales_6_month"),
        F.sum("cltv").alias("total_cltv"),
        F.avg("cltv").alias("mean_cltv"),
    )
    everyone = Window.partitionBy()
    return per_segment.select(
        "segment",
        "n_customers",
        (F.col("n_customers") / F.sum("n_customers").over(everyone)).alias("customer_share"),
        "total_exp_sales_6_month",
        "total_cltv",
        "mean_cltv",
        F.try_divide(F.col("total_cltv"), F.sum("total_cltv").over(everyone)).alias("value_share"),
    )
