"""Jobs over the customer snapshot export.

Each job takes a Spark session and the folder holding the tables, reads what
it needs, and returns its result as a DataFrame.  Jobs that publish outputs
(typed tables, quarantines, audience files, forecasts) write them below the
session's output root (see ``omnicrm.storage``) and return what they wrote,
read back.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omnicrm.operators import audiences as aud
from omnicrm.operators import cltv as cl
from omnicrm.operators import outliers as out
from omnicrm.operators import prepare as prep
from omnicrm.operators import profile as prof
from omnicrm.operators import reports as rep
from omnicrm.operators import rfm as rf
from omnicrm.operators.approx import approx_rfm_segmentation as _approx_rfm
from omnicrm.operators.models import (
    PurchaseModel,
    SpendModel,
    expected_order_value as _eov,
    fit_purchase_models,
    fit_spend_models,
    probability_alive as _alive,
)
from omnicrm.operators.quantiles import global_rank, quantile_edges
from omnicrm.sources import tables
from omnicrm.sources.csv_files import write_ids_csv
from omnicrm.sources.snapshot import load_shopper_snapshot as _load, snapshot_problems, type_snapshot
from omnicrm.storage import durable, output_path, path_exists, write_table


# ---------------------------------------------------------------------------
# Shared building blocks


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.snapshot(spark, data_dir)


def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.prepare_customers(_raw(spark, data_dir))


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return durable(rf.rfm_metrics(_prepared(spark, data_dir)))


def _rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return durable(rf.rfm_segmentation(_prepared(spark, data_dir)))


def valid_typed_rows(raw: DataFrame) -> DataFrame:
    """The rows the snapshot loader keeps, typed (without writing them)."""
    return type_snapshot(raw.where(snapshot_problems(raw).isNull()), strict_dates=False)


# ---------------------------------------------------------------------------
# Loading and profiling


def load_shopper_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and type the export; write the typed table, the quarantine and a report of their counts."""
    typed, report = _load(
        _raw(spark, data_dir),
        output_path(spark, "load_shopper_snapshot", "typed"),
        output_path(spark, "load_shopper_snapshot", "quarantine"),
    )
    write_table(spark.createDataFrame([report]).coalesce(1), output_path(spark, "load_shopper_snapshot", "report"))
    return typed


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.table_shape(_raw(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.column_profile(_raw(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.describe_numeric(_raw(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.null_counts(_raw(spark, data_dir))


def snapshot_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.snapshot_quality_report(_raw(spark, data_dir))


def deduplicate_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse repeated rows; write the conflicting ids to a review table."""
    deduped = durable(prof.deduplicate_snapshot(_raw(spark, data_dir)))
    write_table(prof.conflicting_ids(deduped), output_path(spark, "deduplicate_snapshot", "conflicting_ids"))
    return deduped


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.channel_summary(_raw(spark, data_dir))


def preview_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.preview(_raw(spark, data_dir), 10)


def top_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.top_by_revenue(_raw(spark, data_dir))


def top_by_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.top_by_orders(_raw(spark, data_dir))


# ---------------------------------------------------------------------------
# Preparation


def analysis_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.analysis_date_report(_prepared(spark, data_dir))


def channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.channel_totals(valid_typed_rows(_raw(spark, data_dir)), keep_all=False)


def convert_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    from omnicrm.sources.snapshot import convert_date_columns as convert

    return convert(_raw(spark, data_dir))


def prepare_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prepared(spark, data_dir)


def select_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.select_rename(_prepared(spark, data_dir))


# ---------------------------------------------------------------------------
# RFM


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf.rfm_metrics(_prepared(spark, data_dir))


def rfm_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf.rfm_segmentation(_prepared(spark, data_dir))


def recency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf.recency_score(_metrics(spark, data_dir))


def frequency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf.frequency_score(_metrics(spark, data_dir))


def monetary_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf.monetary_score(_metrics(spark, data_dir))


def score_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rfm(spark, data_dir).select(
        "customer_id", "recency_score", "frequency_score", "monetary_score", "RF_SCORE", "RFM_SCORE"
    )


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rfm(spark, data_dir).select("customer_id", "RF_SCORE", "segment")


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf.segment_profile(_rfm(spark, data_dir))


def rfm_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf.rfm_score_counts(_rfm(spark, data_dir))


def preview_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.preview(_rfm(spark, data_dir), 5, key="customer_id")


def ordinal_rank(spark: SparkSession, data_dir: str, measure: str = "frequency") -> DataFrame:
    """Global rank 1..n by a measure, ties by customer id, nulls last."""
    metrics = _metrics(spark, data_dir).select("customer_id", F.col(measure).cast(T.DoubleType()).alias("value"))
    return global_rank(metrics, [F.col("value").asc_nulls_last(), F.col("customer_id").asc()]).select(
        "customer_id", "value", "rank"
    )


def quantile_bin(spark: SparkSession, data_dir: str, measure: str = "monetary", labels=("1", "2", "3", "4", "5")) -> DataFrame:
    """Equal-probability bin of a measure with its label."""
    metrics = _metrics(spark, data_dir)
    edges = quantile_edges(metrics, measure, len(labels))
    label_array = F.array(*[F.lit(str(lb)) for lb in labels])
    b = edges.bin(F.col(measure)).cast(T.IntegerType())
    return metrics.select(
        "customer_id", F.col(measure).cast(T.DoubleType()).alias("value"), b.alias("bin"),
        F.when(b.isNotNull(), F.element_at(label_array, b)).alias("label"),
    )


def approx_rfm_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _approx_rfm(rf.rfm_metrics(_prepared(spark, data_dir)))


# ---------------------------------------------------------------------------
# Audiences


def filter_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.filter_segments(_rfm(spark, data_dir))


def filter_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.filter_categories(_raw(spark, data_dir))


def customers_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.customers_in(_raw(spark, data_dir), aud.filter_segments(_rfm(spark, data_dir)))


def _export(spark: SparkSession, ids: DataFrame, name: str, root: tuple[str, ...] = ()) -> DataFrame:
    path = output_path(spark, *root, name)
    write_ids_csv(ids, path)
    return spark.read.schema("master_id string").option("header", True).csv(path)


def new_brand_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the new-brand audience as a CSV id list and return it."""
    ids = aud.new_brand_audience(_raw(spark, data_dir), _rfm(spark, data_dir))
    return _export(spark, ids, "new_brand_audience")


def discount_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the discount audience as a CSV id list and return it."""
    ids = aud.discount_audience(_raw(spark, data_dir), _rfm(spark, data_dir))
    return _export(spark, ids, "discount_audience")


def audience_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return aud.audience_sizes(_raw(spark, data_dir), _rfm(spark, data_dir))


def campaign_export_run(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """The whole segmentation run for one run date.

    Validates the export, writes the typed rows and the quarantine, scores the
    valid rows, writes the scored table and both audience files under the run
    date (replacing that run's earlier output), and reports rows written.
    """
    if run_date is None:
        run_date = dt.date.today()
    root = ("campaign_export_run", f"run_date={run_date.isoformat()}")
    raw = _raw(spark, data_dir)
    typed, report = _load(raw, output_path(spark, *root, "typed_snapshot"), output_path(spark, *root, "quarantine"))
    prepared = prep.channel_totals(typed)
    scored = rf.rfm_segmentation(prepared)
    rfm_path = output_path(spark, *root, "rfm")
    write_table(scored, rfm_path)
    scored = spark.read.parquet(rfm_path)
    valid_raw = raw.where(snapshot_problems(raw).isNull())
    counts = {
        "typed_snapshot": report.rows_written,
        "quarantine": report.rows_quarantined,
        "rfm": scored.count(),
    }
    for name, build in (("new_brand_audience", aud.new_brand_audience), ("discount_audience", aud.discount_audience)):
        counts[name] = _export(spark, build(valid_raw, scored), name, root).count()
    rows = [(name, int(n)) for name, n in counts.items()]
    return spark.createDataFrame(rows, "output_name string, n_rows bigint")


# ---------------------------------------------------------------------------
# Outliers and lifetime value


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return out.outlier_fences(_raw(spark, data_dir))


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return out.approx_outlier_fences(_raw(spark, data_dir))


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return out.cap_outliers(_raw(spark, data_dir))


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return durable(cl.capped_features(_raw(spark, data_dir)))


def cltv_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.capped_features(_raw(spark, data_dir)).select(*cl.FEATURE_COLUMNS)


def fit_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    m = fit_purchase_models(_features(spark, data_dir))[None]
    return spark.createDataFrame(
        [(m.r, m.alpha, m.a, m.b, m.n_customers)], "r double, alpha double, a double, b double, n_customers bigint"
    )


def fit_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    m = fit_spend_models(_features(spark, data_dir))[None]
    return spark.createDataFrame([(m.p, m.q, m.v, m.n_customers)], "p double, q double, v double, n_customers bigint")


def _fitted(spark: SparkSession, data_dir: str):
    features = _features(spark, data_dir)
    return features, *cl.fit_models(features)


def expected_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """12- and 24-week forecasts with the parameters fitted on the same data."""
    features, purchase, _ = _fitted(spark, data_dir)
    return cl.score_customers(features, purchase, None).select("customer_id", "exp_sales_3_month", "exp_sales_6_month")


def expected_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    features = _features(spark, data_dir)
    spend = fit_spend_models(features)[None]
    return features.select("customer_id", _eov(spend, F.col("frequency"), F.col("monetary_cltv_avg")).alias("exp_average_value"))


def lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    features, purchase, spend = _fitted(spark, data_dir)
    return cl.score_customers(features, purchase, spend).select("customer_id", "exp_average_value", "cltv")


def probability_alive(spark: SparkSession, data_dir: str) -> DataFrame:
    features = _features(spark, data_dir)
    purchase = fit_purchase_models(features)[None]
    x, t, Tw = (F.col(c) for c in ("frequency", "recency_cltv_weekly", "T_weekly"))
    return features.select("customer_id", _alive(purchase, x, t, Tw).alias("p_alive"))


def cltv_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    features, purchase, spend = _fitted(spark, data_dir)
    return cl.cltv_tiers(durable(cl.score_customers(features, purchase, spend)))


def _forecast(spark: SparkSession, data_dir: str) -> cl.Forecast:
    return cl.cltv_forecast(_raw(spark, data_dir))


def cltv_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, forecast and tier; write the table with its parameters beside it."""
    result = _forecast(spark, data_dir)
    path = output_path(spark, "cltv_forecast", "table")
    write_table(result.table, path)
    write_table(result.parameters(), output_path(spark, "cltv_forecast", "parameters"))
    return spark.read.parquet(path)


def top_by_cltv(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.top_by_cltv(_forecast(spark, data_dir).table)


def cltv_tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.cltv_tier_profile(_forecast(spark, data_dir).table)


def population_purchase_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    features = _features(spark, data_dir)
    return cl.population_purchase_forecast(features, fit_purchase_models(features)[None])


def save_models(spark: SparkSession, path: str, purchase: PurchaseModel, spend: SpendModel) -> None:
    cl.Forecast(spark.range(0).toDF("customer_id"), purchase, spend).parameters().write.mode("overwrite").parquet(path)


def load_models(spark: SparkSession, path: str) -> tuple[PurchaseModel, SpendModel]:
    row = spark.read.parquet(path).first()
    return (
        PurchaseModel(row["r"], row["alpha"], row["a"], row["b"], row["n_purchase"]),
        SpendModel(row["p"], row["q"], row["v"], row["n_spend"]),
    )


def cltv_scoring_with_saved_models(spark: SparkSession, data_dir: str, parameters_path: str | None = None) -> DataFrame:
    """Score with a saved parameter set instead of refitting.

    Without a path the job's own saved set is used.  Only when there is none yet
    are the parameters fitted on this data, saved, and read back.
    """
    features = _features(spark, data_dir)
    if parameters_path is None:
        parameters_path = output_path(spark, "cltv_scoring_with_saved_models", "parameters")
        if not path_exists(spark, parameters_path):
            save_models(spark, parameters_path, *cl.fit_models(features))
    purchase, spend = load_models(spark, parameters_path)
    result = cl.forecast_from_features(features, purchase=purchase, spend=spend, fit=False)
    path = output_path(spark, "cltv_scoring_with_saved_models", "table")
    write_table(result.table.select(*cl.FEATURE_COLUMNS, *[c for c in cl.FORECAST_COLUMNS if c not in cl.FEATURE_COLUMNS]), path)
    return spark.read.parquet(path)


def fit_models_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models fitted separately per first-order channel.

    A customer belongs to a channel when all its rows carry that same non-null
    channel.  Fences are those of the whole table.  All channels are fitted in
    the same Spark jobs, and the spend fits run alongside the purchase fits.
    """
    raw = _raw(spark, data_dir)
    channel = raw.groupBy("master_id").agg(
        F.count_if(F.col("order_channel").isNull()).alias("_nulls"),
        F.min("order_channel").alias("_lo"),
        F.max("order_channel").alias("_hi"),
    ).where((F.col("_nulls") == 0) & (F.col("_lo") == F.col("_hi"))).select(
        F.col("master_id").alias("customer_id"), F.col("_lo").alias("order_channel")
    )
    features = durable(cl.capped_features(raw).join(channel, "customer_id"))
    with ThreadPoolExecutor(max_workers=1) as pool:
        spend_fits = pool.submit(fit_spend_models, features, by="order_channel")
        purchase = fit_purchase_models(features, by="order_channel")
        spend = spend_fits.result()
    rows = []
    for ch in sorted(set(purchase) | set(spend), key=lambda c: (c is None, c)):
        if ch is None:
            continue
        p, s = purchase.get(ch), spend.get(ch)
        rows.append(
            (
                ch, p.r if p else None, p.alpha if p else None, p.a if p else None, p.b if p else None,
                p.n_customers if p else 0, s.p if s else None, s.q if s else None, s.v if s else None,
                s.n_customers if s else 0,
            )
        )
    return spark.createDataFrame(
        rows,
        "order_channel string, r double, alpha double, a double, b double, n_purchase bigint, "
        "p double, q double, v double, n_spend bigint",
    )


def customer_scorecard_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    rfm = _rfm(spark, data_dir)
    forecast = _forecast(spark, data_dir).table
    return rfm.select("customer_id", "recency", "frequency", "monetary", "RFM_SCORE", "segment").join(
        forecast.select("customer_id", "exp_sales_6_month", "exp_average_value", "cltv", "cltv_segment"),
        "customer_id",
        "left",
    )


def customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments and forecasts side by side; written as the scorecard table."""
    path = output_path(spark, "customer_scorecard")
    write_table(customer_scorecard_frame(spark, data_dir), path)
    return spark.read.parquet(path)


def segment_value_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    card = customer_scorecard_frame(spark, data_dir)
    return card.groupBy("segment", "cltv_segment").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.avg("cltv").alias("mean_cltv"),
        (F.sum("monetary").cast(T.DoubleType()) / F.count(F.lit(1)).cast(T.DoubleType())).alias("mean_monetary"),
        F.avg("exp_sales_6_month").alias("mean_exp_sales_6_month"),
    )


def segment_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-month forecast value per RFM segment, for campaign budgets."""
    return cl.segment_value_forecast(customer_scorecard_frame(spark, data_dir))


def tier_retention_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the win-back audience (tier A and B customers unlikely to still
    be buying) as CSV with each customer's tier, value and probability of
    being alive, and return it."""
    result = _forecast(spark, data_dir)
    if result.purchase is None:
        rows = spark.createDataFrame([], "customer_id string, cltv_segment string, cltv double, exp_sales_6_month double, p_alive double")
    else:
        rows = cl.win_back_audience(result.table, result.purchase)
    path = output_path(spark, "tier_retention_audience")
    rows.write.mode("overwrite").option("header", True).csv(path)
    return (
        spark.read.schema("customer_id string, cltv_segment string, cltv double, exp_sales_6_month double, p_alive double")
        .option("header", True)
        .csv(path)
    )


def segment_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Online and offline split of orders and spend per RFM segment."""
    return rf.segment_channel_mix(_prepared(spark, data_dir), _rfm(spark, data_dir))
