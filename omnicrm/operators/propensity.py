"""Who will buy soon: a classifier learnt from what customers did before a date.

The model is trained one period back: features as they were known then, outcomes as
they were known at the cutoff.  Nothing that arrives after the cutoff has any
influence on a score.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnicrm.functions.channels import OFFLINE
from omnicrm.operators import orders as od
from omnicrm.storage import durable

FEATURES = ("orders", "order_days", "recency", "age", "rate", "spend", "returned", "online_share", "categories", "recent_orders")


#: What features, and outcomes, are made of.
BEHAVIOUR = ("master_id", "order_channel", "order_ts", "amount", "categories", "status")
OUTCOME = ("master_id", "order_channel", "order_ts", "status")


def known_orders(events: DataFrame, cutoff: dt.date, fields: Sequence[str] = BEHAVIOUR) -> DataFrame:
    """The state of every order as the events up to the end of ``cutoff`` tell it."""
    return od.current_orders(events.where(F.to_date("ingest_ts") <= F.lit(cutoff)), fields)


def customer_features(known: DataFrame, cutoff: dt.date, days: int) -> DataFrame:
    """What is known at ``cutoff`` of every customer with a completed order.

    Days and categories are gathered as sets before anything is shuffled, so that a
    busy account stays small.
    """
    complete = (F.col("status") == od.COMPLETED) & F.col("order_channel").isNotNull()
    day = F.when(complete, F.col("order_date"))
    per = known.groupBy("master_id").agg(
        F.count_if(complete).alias("n"), F.size(F.collect_set(day)).alias("order_days"), F.min(day).alias("first"), F.max(day).alias("last"),
        F.count_if(F.col("status") != od.COMPLETED).alias("back"), F.count_if(complete & (F.col("order_channel") != OFFLINE)).alias("online"),
        F.coalesce(F.sum(F.when(complete, F.col("amount"))), F.lit(0)).cast("double").alias("spend"),
        F.size(F.array_distinct(F.flatten(F.collect_set(F.when(complete, F.col("categories")))))).alias("codes"),
        F.count_if(day > F.date_sub(F.lit(cutoff), days)).alias("recent"),
    ).where("n > 0")
    age = F.greatest(F.datediff(F.lit(cutoff), "first"), F.lit(0))
    return per.select(
        F.col("master_id").alias("customer_id"),
        F.log1p("n").alias("orders"), F.log1p("order_days").alias("order_days"),
        F.log1p(F.greatest(F.datediff(F.lit(cutoff), "last"), F.lit(0))).alias("recency"), F.log1p(age).alias("age"),
        F.log1p(F.col("order_days") * 365 / (age + 30)).alias("rate"), F.log1p(F.greatest("spend", F.lit(0.0))).alias("spend"),
        (F.col("back") / (F.col("n") + F.col("back"))).alias("returned"), (F.col("online") / F.col("n")).alias("online_share"),
        F.greatest("codes", F.lit(0)).cast("double").alias("categories"), F.log1p("recent").alias("recent_orders"),
    )


def buyers_after(orders: DataFrame, cutoff: dt.date, days: int) -> DataFrame:
    """Ids of customers with a completed order in the ``days`` days after ``cutoff``."""
    after = (F.col("order_date") > F.lit(cutoff)) & (F.col("order_date") <= F.date_add(F.lit(cutoff), days))
    return od.completed_orders(orders).where(after).select(F.col("master_id").alias("customer_id")).distinct()


def marked(customers: DataFrame, buyers: DataFrame) -> DataFrame:
    """Add whether each customer is among the buyers."""
    return customers.join(buyers.withColumn("_bought", F.lit(True)), "customer_id", "left").withColumn("bought", F.coalesce("_bought", F.lit(False))).drop("_bought")


def fit_propensity(events: DataFrame, cutoff: dt.date, *, days: int = 90) -> PipelineModel | float:
    """Learn who orders within ``days`` days, from events that arrived by ``cutoff``.

    The result is a probability alone where the period before the cutoff has no
    customers, or customers that all did the same.
    """
    then = cutoff - dt.timedelta(days=days)
    known = known_orders(events, cutoff, OUTCOME)
    training = durable(marked(customer_features(known_orders(events, then), then, days), buyers_after(known, then, days)))
    count, bought = training.agg(F.count("*"), F.count_if("bought")).first()
    if bought in (0, count):
        return (bought + 1) / (count + 2)
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="given"), StandardScaler(inputCol="given", outputCol="features", withMean=True),
        LogisticRegression(labelCol="label", regParam=1e-4, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(training.withColumn("label", F.col("bought").cast("double")))


def purchase_probability(features: DataFrame, model: PipelineModel | float) -> DataFrame:
    """``customer_id`` and ``purchase_probability`` by a fitted or loaded model."""
    if isinstance(model, float):
        return features.select("customer_id", F.lit(model).alias("purchase_probability"))
    return model.transform(features).select("customer_id", vector_to_array("probability")[1].alias("purchase_probability"))
