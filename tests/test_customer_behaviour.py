"""Clusters, sequences, propensity, control groups and active customers against brute force."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from omnicrm.operators import active_customers as active
from omnicrm.operators import campaigns, journeys, propensity
from omnicrm.operators import orders as od
from omnicrm.operators.clusters import ClusterModel, fit_clusters
from omnicrm.plans import customer_jobs
from omnicrm.sources import tables
from omnicrm.storage import durable

ORDER = "order_id long, master_id string, order_channel string, order_ts timestamp_ntz, order_date date, amount decimal(18,2), categories array<string>"
FIRST_DAY = dt.date(2021, 1, 1)


def made_orders(spark, rows):
    """Orders made up for the test, from (customer, day number, channel, categories)."""
    full = []
    for number, (customer, day, channel, codes) in enumerate(rows):
        date = FIRST_DAY + dt.timedelta(days=day)
        full.append((number, customer, channel, dt.datetime.combine(date, dt.time(12)), date, None, codes))
    return spark.createDataFrame(full, ORDER)


# ---------------------------------------------------------------------------
# Clusters


def scaled(rows):
    x = np.array([[r["recency"], math.log1p(max(r["frequency"], 0)), math.log1p(max(float(r["monetary"]), 0))] for r in rows])
    spread = x.std(axis=0, ddof=1)
    return (x - x.mean(axis=0)) / np.where(spread > 0, spread, 1)


def test_clusters_are_tight_and_kept(spark, sf001):
    table = customer_jobs.customer_clusters(spark, sf001)
    rows = table.collect()
    x, own = scaled(rows), np.array([r["cluster"] for r in rows]) - 1
    centres = np.stack([x[own == c].mean(axis=0) for c in range(5)])
    distances = ((x[:, None] - centres[None]) ** 2).sum(axis=2)
    assert (distances[np.arange(len(x)), own] <= distances.min(axis=1) + 1e-9).mean() >= 0.97
    spend = [np.mean([float(r["monetary"]) for r, c in zip(rows, own) if c == k]) for k in range(5)]
    assert spend == sorted(spend, reverse=True)
    # Many random starts on all rows give no division that is much better.
    least, rng = np.inf, np.random.default_rng(0)
    for _ in range(30):
        c = x[rng.choice(len(x), 5, replace=False)]
        for _ in range(40):
            near = ((x[:, None] - c[None]) ** 2).sum(axis=2).argmin(axis=1)
            c = np.stack([x[near == k].mean(axis=0) if (near == k).any() else c[k] for k in range(5)])
        least = min(least, ((x[:, None] - c[None]) ** 2).sum(axis=2).min(axis=1).sum())
    assert distances[np.arange(len(x)), own].sum() <= 1.02 * least
    again = customer_jobs.assign_clusters(table.drop("cluster"), customer_jobs.saved_cluster_model(spark))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_clusters_of_few_and_of_no_customers(spark):
    schema = "customer_id string, recency int, frequency long, monetary decimal(18,2)"
    metrics = spark.sql("select cast(id as string) customer_id, cast(id % 2 as int) recency, 3L frequency, cast(id % 2 as decimal(18,2)) monetary from range(9)")
    model = fit_clusters(metrics, 5)
    assert {(r.recency, r.cluster) for r in customer_jobs.assign_clusters(metrics, model).collect()} == {(1, 1), (0, 2)}
    nobody = spark.createDataFrame([], schema)
    assert customer_jobs.assign_clusters(nobody, fit_clusters(nobody)).count() == 0
    assert isinstance(ClusterModel.of_table(model.table(spark)), ClusterModel)


# ---------------------------------------------------------------------------
# Sequences


def test_purchase_sequences_equal_all_tried(spark):
    rng = random.Random(2)
    rows = [(f"c{rng.randrange(25)}", rng.randrange(12), "Offline", rng.sample(["A", "B", "C", None], rng.randint(0, 3))) for _ in range(160)]
    rows += [("busy", day, "iOS", ["A", "B"]) for day in range(12)] + [("none", 1, "iOS", None)]
    days = {}
    for customer, day, _, codes in rows:
        for code in codes or []:
            if code:
                days.setdefault(customer, {}).setdefault(code, set()).add(day)

    def follows(own, sequence):
        done = -1
        for code in sequence:
            later = [day for day in own.get(code, ()) if day > done]
            if not later:
                return False
            done = min(later)
        return True

    expected = {}
    for size in range(1, 9):
        for sequence in itertools.product("ABC", repeat=size):
            count = sum(follows(own, sequence) for own in days.values())
            if count >= 0.4 * len(days):
                expected[sequence] = count
    found = journeys.purchase_sequences(made_orders(spark, rows), 0.4).collect()
    assert max(map(len, expected)) < 8
    assert {tuple(r.categories): r.n_customers for r in found} == expected
    for r in found:
        before = expected.get(tuple(r.categories[:-1]), len(days))
        assert (r.n_steps, r.support, r.next_share) == (len(r.categories), r.n_customers / len(days), r.n_customers / before)
    assert journeys.purchase_sequences(made_orders(spark, [("x", 1, "iOS", None)])).count() == 0


def test_sequences_of_any_length_keep_one_table(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(journeys, "durable", lambda df: kept.append(df) or durable(df))
    rows = [(f"c{i}", day, "iOS", ["A"]) for i in range(4) for day in range(6)]
    found = {tuple(r.categories): r.n_customers for r in journeys.purchase_sequences(made_orders(spark, rows)).collect()}
    assert found == {("A",) * n: 4 for n in range(1, 7)}
    assert len(kept) == 1


def test_time_to_next_order_by_hand(spark):
    # a waits 10 and then 0 days more, b waits 4 and then 6, c is still waiting after 5.
    rows = [("a", 0, "iOS", None), ("a", 10, "iOS", None), ("b", 0, "iOS", None), ("b", 0, "iOS", None), ("b", 4, "iOS", None), ("c", 5, "iOS", None)]
    found = journeys.time_to_next_order(made_orders(spark, rows)).orderBy("days").collect()
    assert [tuple(r) for r in found] == [("first", 4, 3, 1, pytest.approx(1 / 3)), ("first", 10, 1, 1, 1.0)]


# ---------------------------------------------------------------------------
# Propensity


def auc(scores, bought):
    ranks = {s: i for i, s in enumerate(sorted(set(scores)))}
    pos, neg = ([ranks[s] for s, b in zip(scores, bought) if b is want] for want in (True, False))
    neg = np.sort(neg)
    return np.mean([(np.searchsorted(neg, p) + np.searchsorted(neg, p, "right")) / 2 for p in pos]) / len(neg)


def test_propensity_foretells_buyers(spark, sf001):
    rows = {r.customer_id: r for r in customer_jobs.purchase_propensity(spark, sf001).collect()}
    events = tables.order_log(spark, sf001)
    latest = od.completed_orders(od.current_orders(events)).agg(F.max("order_date")).first()[0]
    cutoff = latest - dt.timedelta(days=90)
    known = od.completed_orders(propensity.known_orders(events, cutoff)).groupBy("master_id").count().collect()
    assert {k for k, _ in known} == set(rows)
    bought = [rows[k].bought for k, _ in known]
    assert auc([rows[k].purchase_probability for k, _ in known], bought) >= auc([n for _, n in known], bought)
    assert abs(np.mean([rows[k].purchase_probability for k, _ in known]) - np.mean(bought)) < 0.1


def test_propensity_ignores_later_events_and_can_be_reused(spark, sf0001, tmp_path):
    cutoff = dt.date(2020, 10, 1)
    score = lambda folder, **more: {r.customer_id: r.purchase_probability for r in customer_jobs.purchase_propensity(spark, folder, cutoff, **more).collect()}
    whole = score(sf0001)
    assert score(sf0001, refit=False) == pytest.approx(whole, abs=1e-12)
    tables.order_log(spark, sf0001).where(F.to_date("ingest_ts") <= F.lit(cutoff)).write.parquet(f"{tmp_path}/order_log.parquet")
    table = customer_jobs.purchase_propensity(spark, str(tmp_path), cutoff).collect()
    assert {r.customer_id: r.purchase_probability for r in table} == pytest.approx(whole, abs=1e-9)
    assert {r.bought for r in table} == {None}


# ---------------------------------------------------------------------------
# Campaigns


def test_control_groups_have_exact_sizes_and_one_draw(spark):
    sizes = {("x", "champions"): 1000, ("x", "hibernating"): 15, ("y", "champions"): 4, ("y", "loyal"): 5}
    rows = [(a, f"{i:05}", s) for (a, s), n in sizes.items() for i in range(n)]
    members = spark.createDataFrame(rows, "audience string, master_id string, segment string")
    drawn = campaigns.control_groups(members.repartition(5)).collect()
    control = {(r.audience, r.master_id, r.segment) for r in drawn if r.campaign_group == "control"}
    counts = {key: sum((c[0], c[2]) == key for c in control) for key in sizes}
    assert len(drawn) == len(rows) and list(counts.values()) == [100, 2, 0, 1]
    again = campaigns.control_groups(members.orderBy(F.desc("master_id")).coalesce(1)).collect()
    assert sorted(drawn) == sorted(again)
    other = campaigns.control_groups(members, seed=2).where("campaign_group = 'control'").drop("campaign_group").collect()
    assert len(control & set(map(tuple, (r[:3] for r in other)))) < 50
    assert 300 < np.mean([int(c[1]) for c in control if c[:1] == ("x",)]) < 700
    assert campaigns.control_groups(members.limit(0)).count() == 0


def test_campaign_effect_by_hand(spark):
    groups = [("x", c, "s", g) for c, g in (("a", "treatment"), ("b", "treatment"), ("c", "control"), ("d", "control"))] + [("x", "a", "alone", "treatment")]
    groups = spark.createDataFrame(groups, "audience string, master_id string, segment string, campaign_group string")
    orders = made_orders(spark, [("a", 1, "iOS", None), ("a", 90, "iOS", None), ("b", 2, "iOS", None), ("c", 3, "iOS", None), ("d", 0, "iOS", None), ("d", 91, "iOS", None)])
    orders = orders.withColumn("amount", F.when(F.col("master_id") == "a", 10).otherwise(4).cast("decimal(18,2)"))
    alone, both = campaigns.campaign_effect(groups, orders, FIRST_DAY).orderBy("segment").collect()
    assert tuple(both)[2:7] == (2, 2, 1.0, 0.5, 0.5)
    assert both.uplift_margin == pytest.approx(1.96 * math.sqrt(0.125)) and both.extra_revenue == pytest.approx(2 * (12 - 2))
    assert tuple(alone)[2:] == (1, 0, 1.0, None, None, None, None)


def test_jobs_of_campaigns(spark, sf0001):
    groups = customer_jobs.campaign_control_groups(spark, sf0001)
    assert groups.groupBy("audience", "master_id").count().where("count > 1").count() == 0
    given = customer_jobs.campaign_effect(spark, sf0001, groups, dt.date(2021, 1, 1)).collect()
    assert sum(r.n_treatment + r.n_control for r in given) == groups.count()


# ---------------------------------------------------------------------------
# Active customers


@pytest.mark.parametrize("most, error", [(100_000, 0.0), (256, 0.35)])
def test_active_customers_of_any_range(spark, most, error):
    rng = random.Random(5)
    rows = [(f"c{int(rng.random() ** 2 * 3000)}", day, rng.choice(["iOS", "Offline"]), None) for day in (0, 1, 2, 5, 9, 30) for _ in range(900)]
    summaries = active.daily_summaries(made_orders(spark, rows), most).persist()
    assert summaries.agg(F.max(F.size("hashes"))).first()[0] <= most

    def exact(first, last, channels):
        return len({c for c, day, channel, _ in rows if first <= day <= last and channel in channels})

    day = lambda n: FIRST_DAY + dt.timedelta(days=n)
    close = lambda value, true: abs(value - true) <= error * true
    assert close(active.customers_between(summaries, day(1), day(5)), exact(1, 5, ["iOS", "Offline"]))
    found = active.rolling_active_customers(summaries, (1, 7)).collect()
    assert len(found) == 31 * 2 * 6
    for r in found:
        now = (r.as_of_date - FIRST_DAY).days
        channels = ["iOS", "Offline"] if r.order_channel == "All" else [r.order_channel]
        assert close(r.n_customers_approx, exact(now - r.window_days + 1, now, channels))


def test_features_shuffle_no_columns_they_do_not_use(spark, sf0001):
    cutoff = dt.date(2020, 10, 1)
    features = propensity.customer_features(propensity.known_orders(tables.order_log(spark, sf0001), cutoff), cutoff, 90)
    plan = features._jdf.queryExecution().executedPlan().toString()
    assert "store_id" not in plan and plan.count("Exchange hashpartitioning") == 2
