"""Jobs over the raw order event log (and its dimensions).

Like the snapshot jobs, each takes a Spark session and the table folder and
returns a DataFrame; published outputs are written below the output root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omnicrm.operators import orders as od
from omnicrm.operators import rfm as rf
from omnicrm.operators.cltv import Forecast, FORECAST_COLUMNS, forecast_from_features
from omnicrm.operators.history import monthly_segment_history as _history, segment_migration as _migration
from omnicrm.operators.models import expected_purchases as _expected, fit_purchase_models
from omnicrm.operators.prepare import analysis_date
from omnicrm.sources import tables
from omnicrm.storage import durable, output_path, write_table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.order_log(spark, data_dir)


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.current_orders(_events(spark, data_dir))


def _completed(spark: SparkSession, data_dir: str) -> DataFrame:
    return durable(od.completed_orders(_current(spark, data_dir)))


def load_order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the log: write distinct valid events, the quarantine and a report of their counts."""
    clean, report = od.load_order_log(
        _events(spark, data_dir),
        tables.store_dim(spark, data_dir),
        output_path(spark, "load_order_log", "events"),
        output_path(spark, "load_order_log", "quarantine"),
    )
    write_table(spark.createDataFrame([report]).coalesce(1), output_path(spark, "load_order_log", "report"))
    return clean


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _current(spark, data_dir)


def daily_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.daily_channel_revenue(od.completed_orders(_current(spark, data_dir)))


def approx_daily_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.approx_daily_active_customers(od.completed_orders(_current(spark, data_dir)))


def store_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.store_sales_summary(od.completed_orders(_current(spark, data_dir)), tables.store_dim(spark, data_dir))


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.category_sales(od.completed_orders(_current(spark, data_dir)), tables.category_codes(spark, data_dir))


def category_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.category_pair_affinity(_completed(spark, data_dir))


def frequent_category_sets(spark: SparkSession, data_dir: str, min_support: float = 0.01) -> DataFrame:
    return od.frequent_category_sets(_completed(spark, data_dir), min_support)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.cohort_retention(_completed(spark, data_dir))


def store_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.store_cohort_retention(_completed(spark, data_dir), tables.store_dim(spark, data_dir))


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.return_rates(_current(spark, data_dir))


def inter_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.inter_purchase_gaps(od.completed_orders(_current(spark, data_dir)))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.late_arrival_report(_events(spark, data_dir))


def _snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.snapshot_from_orders(_completed(spark, data_dir))


def snapshot_from_order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer snapshot from the log and write it as a table."""
    path = output_path(spark, "snapshot_from_order_log")
    write_table(_snapshot(spark, data_dir), path)
    return spark.read.parquet(path)


def rfm_segmentation_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the customers of the log-built snapshot; write the scores."""
    snapshot = durable(_snapshot(spark, data_dir))
    scored = rf.rfm_segmentation(snapshot, analysis_date(snapshot))
    path = output_path(spark, "rfm_segmentation_from_orders")
    write_table(scored, path)
    return spark.read.parquet(path)


def reconcile_snapshot_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order counts and spend per customer: the export against the log."""
    from omnicrm.operators.prepare import prepare_customers

    exported = rf.rfm_metrics(prepare_customers(tables.snapshot(spark, data_dir))).select(
        F.col("customer_id").alias("master_id"),
        F.col("frequency").alias("snapshot_orders"),
        F.col("monetary").alias("snapshot_spend"),
    )
    rebuilt = _snapshot(spark, data_dir).select(
        "master_id",
        (F.col("order_num_total_ever_online") + F.col("order_num_total_ever_offline")).alias("log_orders"),
        (F.col("customer_value_total_ever_online") + F.col("customer_value_total_ever_offline")).cast("decimal(18,2)").alias("log_spend"),
    )
    joined = exported.withColumn("_s", F.lit(True)).join(rebuilt.withColumn("_o", F.lit(True)), "master_id", "full_outer")
    return joined.select(
        "master_id",
        F.coalesce(F.col("_s"), F.lit(False)).alias("in_snapshot"),
        F.coalesce(F.col("_o"), F.lit(False)).alias("in_orders"),
        F.col("snapshot_orders").cast(T.LongType()).alias("snapshot_orders"),
        F.col("log_orders").cast(T.LongType()).alias("log_orders"),
        "snapshot_spend",
        "log_spend",
        (F.col("snapshot_orders") - F.col("log_orders")).cast(T.LongType()).alias("order_diff"),
        (F.col("snapshot_spend") - F.col("log_spend")).cast("decimal(18,2)").alias("spend_diff"),
    )


def cltv_features_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.repeat_purchase_features(od.completed_orders(_current(spark, data_dir)))


def cltv_forecast_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both models on repeat purchases from the log, forecast, tier, and
    write the table with its parameters."""
    features = od.repeat_purchase_features(_completed(spark, data_dir))
    columns = (
        "customer_id", "frequency", "recency_cltv_weekly", "T_weekly", "monetary_cltv_avg", "p_alive",
        "exp_sales_3_month", "exp_sales_6_month", "exp_average_value", "cltv", "cltv_segment",
    )
    result: Forecast = forecast_from_features(features, with_alive=True, columns=columns)
    path = output_path(spark, "cltv_forecast_from_orders", "table")
    write_table(result.table, path)
    write_table(result.parameters(), output_path(spark, "cltv_forecast_from_orders", "parameters"))
    return spark.read.parquet(path)


def purchase_model_holdout_check(
    spark: SparkSession, data_dir: str, cutoff: dt.date | None = None, holdout_days: int = 182
) -> DataFrame:
    """Fit on orders up to a cutoff; compare predicted and actual repeat
    purchase days in the following holdout period, per calibration frequency."""
    completed = _completed(spark, data_dir)
    if cutoff is None:
        latest = completed.agg(F.max("order_date").alias("d")).first()["d"]
        cutoff = latest - dt.timedelta(days=holdout_days)
    end = cutoff + dt.timedelta(days=holdout_days)
    calibration = durable(od.repeat_purchase_features(completed.where(F.col("order_date") <= F.lit(cutoff)), as_of=cutoff))
    purchase = fit_purchase_models(calibration)[None]
    actual = (
        completed.where((F.col("order_date") > F.lit(cutoff)) & (F.col("order_date") <= F.lit(end)))
        .groupBy(F.col("master_id").alias("customer_id"))
        .agg(F.count_distinct("order_date").alias("actual"))
    )
    x, t, Tw = (F.col(c) for c in ("frequency", "recency_cltv_weekly", "T_weekly"))
    scored = calibration.select(
        "customer_id",
        F.least(F.col("frequency"), F.lit(7)).cast(T.IntegerType()).alias("calibration_frequency"),
        _expected(purchase, x, t, Tw, holdout_days / 7.0).alias("predicted"),
    ).join(actual, "customer_id", "left")
    return scored.groupBy("calibration_frequency").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.avg(F.coalesce(F.col("actual"), F.lit(0)).cast(T.DoubleType())).alias("mean_actual"),
        F.avg("predicted").alias("mean_predicted"),
    )


def monthly_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's segment at each month end; written partitioned by
    month end (rewriting a month replaces only that month)."""
    history = _history(od.completed_columns(_events(spark, data_dir), "master_id", "order_date", "amount"))
    path = output_path(spark, "monthly_segment_history")
    write_table(history, path, partition_by=["month_end"])
    return spark.read.parquet(path).select(
        "month_end", "customer_id", "recency", "frequency", "monetary", "RFM_SCORE", "segment"
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return _migration(_history(od.completed_columns(_events(spark, data_dir), "master_id", "order_date", "amount")))


def category_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each category's first-time buyers who buy it again within 90 days."""
    return od.category_repeat_rate(od.completed_columns(_events(spark, data_dir), "master_id", "order_date", "categories"))


def segment_follow_up_sales(spark: SparkSession, data_dir: str, cutoff: dt.date | None = None, days: int = 90) -> DataFrame:
    """What the customers of each segment bought in the ``days`` days after they were segmented.

    Segments are cut at ``cutoff``, by default so that the log still covers the
    days that follow.
    """
    completed = _completed(spark, data_dir)
    if cutoff is None:
        cutoff = completed.agg(F.date_sub(F.max("order_date"), days)).first()[0]
    snapshot = durable(od.snapshot_from_orders(completed.where(F.col("order_date") <= F.lit(cutoff))))
    scored = rf.rfm_segmentation(snapshot, analysis_date(snapshot)).select("customer_id", "segment")
    bought = (
        completed.where((F.col("order_date") > F.lit(cutoff)) & (F.col("order_date") <= F.date_add(F.lit(cutoff), days)))
        .groupBy(F.col("master_id").alias("customer_id"))
        .agg(F.count("*").alias("_orders"), F.sum("amount").alias("_spend"))
    )
    revenue = F.coalesce(F.sum("_spend"), F.lit(0)).cast(od.REVENUE)
    return (
        scored.join(bought, "customer_id", "left")
        .groupBy("segment")
        .agg(
            F.count("*").alias("n_customers"),
            F.count("_orders").alias("n_buyers"),
            (F.count("_orders") / F.count("*")).alias("repurchase_rate"),
            F.coalesce(F.sum("_orders"), F.lit(0)).alias("n_orders"),
            revenue.alias("revenue"),
            (revenue.cast("double") / F.count("*")).alias("revenue_per_customer"),
        )
    )
