"""Jobs on customers' behaviour: clusters, offers, propensity, campaign groups.

Each takes a Spark session and the table folder and returns a DataFrame; tables
and models that other runs need are written below the output root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnicrm.operators import active_customers as active
from omnicrm.operators import audiences, campaigns, journeys, propensity
from omnicrm.operators import orders as od
from omnicrm.operators.clusters import ClusterModel, fit_clusters
from omnicrm.operators.prepare import prepare_customers
from omnicrm.operators.rfm import rfm_metrics, rfm_segmentation
from omnicrm.sources import tables
from omnicrm.sources.csv_files import write_ids_csv
from omnicrm.storage import durable, output_path, write_table


def _completed(spark: SparkSession, data_dir: str) -> DataFrame:
    return durable(od.completed_orders(od.current_orders(tables.order_log(spark, data_dir))))


def _published(df: DataFrame, *name: str) -> DataFrame:
    """Write a table, replacing its earlier version, and read it back."""
    path = output_path(df.sparkSession, *name)
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def customer_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Group customers by similar recency, frequency and spend; keep the centres."""
    metrics = durable(rfm_metrics(prepare_customers(tables.snapshot(spark, data_dir))))
    model = fit_clusters(metrics, k)
    write_table(model.table(spark).coalesce(1), output_path(spark, "customer_clusters", "centres"))
    return _published(assign_clusters(metrics, model), "customer_clusters", "table")


def saved_cluster_model(spark: SparkSession) -> ClusterModel:
    """The centres and scaling that the last run of ``customer_clusters`` kept."""
    return ClusterModel.of_table(spark.read.parquet(output_path(spark, "customer_clusters", "centres")))


def assign_clusters(metrics: DataFrame, model: ClusterModel) -> DataFrame:
    """Put customers, also later ones, into the clusters of a model."""
    return metrics.select("customer_id", "recency", "frequency", "monetary", model.cluster().alias("cluster"))


def next_category_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three categories for each customer that buyers of its own ones have."""
    return _published(journeys.next_category_offers(_completed(spark, data_dir)), "next_category_offers")


def purchase_propensity(spark: SparkSession, data_dir: str, cutoff: dt.date | None = None, *, days: int = 90, refit: bool = True) -> DataFrame:
    """Each customer's chance to order within ``days`` days after ``cutoff``, and whether it did.

    By default the cutoff lies so far back that the outcome is known.  The fitted
    model is kept; with ``refit`` false the kept one scores.
    """
    events = tables.order_log(spark, data_dir)
    final = durable(od.completed_columns(events, "master_id", "order_date", "order_channel", "status"))
    latest = final.agg(F.max("order_date")).first()[0]
    if cutoff is None:
        cutoff = (latest or dt.date(1970, 1, 1)) - dt.timedelta(days=days)
    place = output_path(spark, "purchase_propensity", "model")
    rate = output_path(spark, "purchase_propensity", "rate")
    if refit:
        model = propensity.fit_propensity(events, cutoff, days=days)
        constant = model if isinstance(model, float) else None
        write_table(spark.createDataFrame([(constant,)], "rate double"), rate)
        if constant is None:
            model.write().overwrite().save(place)
    else:
        model = spark.read.parquet(rate).first()[0]
        model = PipelineModel.load(place) if model is None else model
    features = propensity.customer_features(propensity.known_orders(events, cutoff), cutoff, days)
    scored = propensity.marked(propensity.purchase_probability(features, model), propensity.buyers_after(final, cutoff, days))
    known = latest is not None and latest >= cutoff + dt.timedelta(days=days)
    outcome = F.col("bought") if known else F.lit(None).cast("boolean")
    return _published(scored.select("customer_id", "purchase_probability", outcome.alias("bought")), "purchase_propensity", "table")


def _audience_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """``audience``, ``master_id`` and ``segment`` of the members of both campaign audiences."""
    prepared = durable(prepare_customers(tables.snapshot(spark, data_dir)))
    scored = durable(rfm_segmentation(prepared))
    named = lambda name, ids: ids.select(F.lit(name).alias("audience"), "master_id")
    members = named("new_brand_audience", audiences.new_brand_audience(prepared, scored)).union(
        named("discount_audience", audiences.discount_audience(prepared, scored))
    )
    return members.join(scored.select(F.col("customer_id").alias("master_id"), "segment"), "master_id").select("audience", "master_id", "segment")


def campaign_control_groups(spark: SparkSession, data_dir: str, control_share: float = 0.1, seed: int = 1) -> DataFrame:
    """Set a random control group aside in both audiences and export the ids of all groups."""
    groups = durable(campaigns.control_groups(_audience_members(spark, data_dir), control_share=control_share, seed=seed))
    for audience in ("new_brand_audience", "discount_audience"):
        for group in (campaigns.CONTROL, campaigns.TREATMENT):
            ids = groups.where((F.col("audience") == audience) & (F.col("campaign_group") == group)).select("master_id")
            write_ids_csv(ids, output_path(spark, "campaign_control_groups", f"{audience}_{group}"))
    return groups


def campaign_effect(spark: SparkSession, data_dir: str, groups: DataFrame | None = None, start: dt.date | None = None, *, days: int = 90) -> DataFrame:
    """What a campaign changed, per audience and segment.

    Give the campaign's ``groups`` (as ``campaign_control_groups`` returns them) and
    its ``start``.  Without them the report shows what it would look like: for a start
    ``days`` days before the end of the log, with the members whose id ends in 0 or 1
    as control group.
    """
    completed = _completed(spark, data_dir)
    if start is None:
        start = (completed.agg(F.max("order_date")).first()[0] or dt.date(1970, 1, 1)) - dt.timedelta(days=days)
    if groups is None:
        control = F.substring("master_id", -1, 1).isin("0", "1")
        groups = _audience_members(spark, data_dir).withColumn("campaign_group", F.when(control, campaigns.CONTROL).otherwise(campaigns.TREATMENT))
    return campaigns.campaign_effect(groups, completed, start, days=days)


def cross_channel_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first channel later bought on the other side."""
    return journeys.cross_channel_adoption(od.completed_orders(od.current_orders(tables.order_log(spark, data_dir))))


def time_to_next_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of customers that has ordered again after any number of days."""
    return journeys.time_to_next_order(_completed(spark, data_dir))


def purchase_sequences(spark: SparkSession, data_dir: str, min_support: float = 0.2) -> DataFrame:
    """The orders in which at least a fifth of all customers buy categories."""
    completed = od.completed_columns(tables.order_log(spark, data_dir), "master_id", "order_date", "categories")
    return journeys.purchase_sequences(completed, min_support)


def promotion_first_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How customers won with promotional goods come back, against others."""
    return journeys.promotion_first_buyers(_completed(spark, data_dir), tables.category_codes(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of the last 7, 30 and 365 days; the daily summaries are kept for other ranges."""
    summaries = _published(active.daily_summaries(_completed(spark, data_dir)), "rolling_active_customers", "summaries")
    return active.rolling_active_customers(summaries)
