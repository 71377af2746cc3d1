"""Per-channel model fits equal fits on each channel's customers alone."""

import pytest
from pyspark.sql import functions as F

from omnicrm.operators import cltv as cl
from omnicrm.operators.models import PurchaseModel, expected_purchases, fit_purchase_model, fit_spend_model
from omnicrm.plans import snapshot_jobs
from omnicrm.sources import tables


def test_channel_fits_match_separate_fits(spark, sf0001):
    fits = {r["order_channel"]: r for r in snapshot_jobs.fit_models_by_channel(spark, sf0001).collect()}
    raw = tables.snapshot(spark, sf0001)
    single = raw.groupBy("master_id").agg(
        F.count_if(F.col("order_channel").isNull()).alias("nulls"),
        F.min("order_channel").alias("lo"),
        F.max("order_channel").alias("hi"),
    ).where((F.col("nulls") == 0) & (F.col("lo") == F.col("hi")))
    features = cl.capped_features(raw).join(
        single.select(F.col("master_id").alias("customer_id"), F.col("lo").alias("order_channel")), "customer_id"
    ).cache()
    channels = sorted(r["order_channel"] for r in features.select("order_channel").distinct().collect())
    assert sorted(fits) == channels
    for ch in channels[:2]:
        subset = features.where(F.col("order_channel") == ch)
        p, s = fit_purchase_model(subset), fit_spend_model(subset)
        row = fits[ch]
        assert row["n_purchase"] == p.n_customers and row["n_spend"] == s.n_customers
        for name, value in (("r", p.r), ("alpha", p.alpha), ("a", p.a), ("p", s.p), ("q", s.q), ("v", s.v)):
            assert row[name] == pytest.approx(value, rel=1e-5), (ch, name)
        # b can sit close to zero, where the likelihood is nearly flat in it:
        # the two fits differ there only by summation order, so compare b by
        # what it predicts.
        assert row["b"] == pytest.approx(p.b, rel=5e-2), ch
        grouped = PurchaseModel(row["r"], row["alpha"], row["a"], row["b"], row["n_purchase"])
        x, t, Tw = (F.col(c) for c in ("frequency", "recency_cltv_weekly", "T_weekly"))
        totals = subset.agg(
            F.sum(expected_purchases(grouped, x, t, Tw, 24)).alias("g"), F.sum(expected_purchases(p, x, t, Tw, 24)).alias("s")
        ).first()
        assert totals["g"] == pytest.approx(totals["s"], rel=1e-4), ch
    features.unpersist()
