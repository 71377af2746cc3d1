"""Order-log operators on hand-made events (made up for the test) and basket
mining against brute-force counting."""

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from omnicrm.operators import orders as od
from omnicrm.sources import tables

T0 = dt.datetime(2021, 3, 1, 10, 0)
EVENTS = [
    # order 1: completed, re-sent verbatim
    (1, "u1", "android ", None, T0, T0 + dt.timedelta(minutes=5), 10.0, 1, ["KADIN"], "completed"),
    (1, "u1", "android ", None, T0, T0 + dt.timedelta(minutes=5), 10.0, 1, ["KADIN"], "completed"),
    # order 2: completed, later returned
    (2, "u1", "iOS", None, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=1, minutes=1), 20.0, 2, ["ERKEK"], "completed"),
    (2, "u1", "iOS", None, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=9), 20.0, 2, ["ERKEK"], "returned"),
    # order 3: offline with unknown channel spelling, null amount
    (3, "u2", "OFFLINE", 1001, T0 + dt.timedelta(days=2), T0 + dt.timedelta(days=2, hours=2), None, 1, None, "completed"),
    # order 4: channel nobody knows
    (4, "u2", "fax", None, T0, T0 + dt.timedelta(hours=1), 5.0, 1, [], "completed"),
    # order 5: offline, old categories outside the 365-day window of u2's last order
    (5, "u2", "Offline", 1002, T0 - dt.timedelta(days=400), T0 - dt.timedelta(days=399), 7.5, 1, ["SPOR", "SPOR"], "completed"),
]


def _baskets(spark, folder):
    completed = od.completed_orders(od.current_orders(tables.order_log(spark, folder)))
    return od.order_baskets(completed), [tuple(r["items"]) for r in od.order_baskets(completed).collect()]


def test_frequent_sets_match_brute_force(spark, sf0001):
    _, baskets = _baskets(spark, sf0001)
    completed = od.completed_orders(od.current_orders(tables.order_log(spark, sf0001)))
    n = len(baskets)
    counts = Counter()
    for b in baskets:
        for k in range(1, len(b) + 1):
            counts.update(combinations(b, k))
    need = 0.05 * n
    expected = {s: c for s, c in counts.items() if c >= need}
    got = {tuple(r["items"]): r["n_baskets"] for r in od.frequent_category_sets(completed, 0.05).collect()}
    assert got == expected


def test_pair_affinity_matches_brute_force(spark, sf0001):
    _, baskets = _baskets(spark, sf0001)
    completed = od.completed_orders(od.current_orders(tables.order_log(spark, sf0001)))
    pairs = Counter(p for b in baskets for p in combinations(b, 2))
    singles = Counter(i for b in baskets for i in b)
    got = {(r["item_a"], r["item_b"]): r for r in od.category_pair_affinity(completed).collect()}
    assert set(got) == set(pairs)
    n = len(baskets)
    for (a, b), c in pairs.items():
        row = got[(a, b)]
        assert row["n_both"] == c
        assert row["lift"] == pytest.approx(c * n / (singles[a] * singles[b]))


def test_approx_active_customers_within_five_percent(spark, sf001):
    completed = od.completed_orders(od.current_orders(tables.order_log(spark, sf001)))
    exact = {(r[0], r[1]): r[2] for r in od.daily_channel_revenue(completed).select("order_date", "order_channel", "n_customers").collect()}
    approx = {(r[0], r[1]): r[2] for r in od.approx_daily_active_customers(completed).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n


def test_only_needed_columns_of_orders_are_shuffled(spark, sf0001):
    log = tables.order_log(spark, sf0001)
    few = od.completed_columns(log, "master_id", "order_date")
    whole = od.completed_orders(od.current_orders(log)).select("master_id", "order_date")
    assert sorted(few.collect()) == sorted(whole.collect())
    plan = few._jdf.queryExecution().executedPlan().toString()
    assert "amount" not in plan and "categories" not in plan
