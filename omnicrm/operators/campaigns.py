"""Control groups of campaigns, and what a campaign changed."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnicrm.operators.quantiles import global_rank

CONTROL, TREATMENT = "control", "treatment"


def control_groups(members: DataFrame, *, control_share: float = 0.1, seed: int = 1) -> DataFrame:
    """Add ``campaign_group``: a random share of each audience and segment is control.

    ``members`` has ``audience``, ``master_id`` and ``segment``, each member once per
    audience.  The control group holds exactly ``control_share`` of an audience's
    segment, halves rounded up.  The draw depends on ``seed`` and the ids only, so it
    is the same however the rows are ordered or partitioned.  Members are ranked over
    the whole cluster, so that one segment may hold most of them.
    """
    lot = F.sha2(F.concat_ws("|", F.lit(seed).cast("string"), "audience", "master_id"), 256)
    ranked = global_rank(members.withColumn("_lot", lot), [F.col("audience"), F.col("segment"), F.col("_lot"), F.col("master_id")], out="_rank")
    wanted = F.floor(F.count("*") * F.lit(Decimal(str(control_share))) + F.lit(Decimal("0.5")))
    groups = ranked.groupBy("audience", "segment").agg((F.min("_rank") + wanted).alias("_upto"))
    drawn = F.when(F.col("_rank") < F.col("_upto"), CONTROL).otherwise(TREATMENT)
    return ranked.join(groups, ["audience", "segment"]).select("audience", "master_id", "segment", drawn.alias("campaign_group"))


def campaign_effect(groups: DataFrame, completed: DataFrame, start: dt.date, *, days: int = 90) -> DataFrame:
    """Compare what treated and control members bought in the ``days`` days after ``start``.

    ``groups`` is the table that :func:`control_groups` gives.  Per audience and
    segment: the members of both groups, the share of each that ordered, their
    difference with its 95 % margin, and the revenue that the campaign added.
    Figures that need a group without members are null.
    """
    bought = (
        completed.where((F.col("order_date") > F.lit(start)) & (F.col("order_date") <= F.date_add(F.lit(start), days)))
        .groupBy("master_id")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("_spend"))
    )
    sums = []
    for name in (TREATMENT, CONTROL):
        own = F.col("campaign_group") == name
        sums += [F.count_if(own).alias(f"n_{name}"), F.count(F.when(own, F.col("_spend"))).alias(f"_buyers_{name}"), F.sum(F.when(own, F.col("_spend"))).cast("double").alias(f"_spend_{name}")]
    per = groups.join(bought, "master_id", "left").groupBy("audience", "segment").agg(*sums)
    share = {name: F.try_divide(F.col(f"_buyers_{name}").cast("double"), F.col(f"n_{name}")) for name in (TREATMENT, CONTROL)}
    mean = {name: F.try_divide(F.coalesce(f"_spend_{name}", F.lit(0.0)), F.col(f"n_{name}")) for name in (TREATMENT, CONTROL)}
    spread = sum((s * (1 - s) / F.col(f"n_{name}") for name, s in share.items()), F.lit(0.0))
    per = per.withColumns({f"response_{name}": s for name, s in share.items()} | {"_spread": F.when((F.col("n_treatment") > 0) & (F.col("n_control") > 0), spread)})
    return per.select(
        "audience", "segment", "n_treatment", "n_control", "response_treatment", "response_control",
        (F.col("response_treatment") - F.col("response_control")).alias("uplift"),
        (1.96 * F.sqrt("_spread")).alias("uplift_margin"),
        (F.col("n_treatment") * (mean[TREATMENT] - mean[CONTROL])).alias("extra_revenue"),
    )
