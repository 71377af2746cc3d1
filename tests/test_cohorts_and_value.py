"""Store cohort retention against brute-force counting, and the segment
value, channel mix and win-back reports against direct computation."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from omnicrm.operators import cltv as cl
from omnicrm.operators import orders as od
from omnicrm.operators import prepare, rfm
from omnicrm.operators.models import PurchaseModel, probability_alive
from omnicrm.sources import tables

STORE_SCHEMA = "store_id bigint, store_code string, city string, sales_region string, store_format string, floor_area_m2 double"
COMPLETED_SCHEMA = "order_id bigint, master_id string, order_channel string, store_id bigint, order_ts timestamp, order_date date"


def _month(d):
    return dt.date(d.year, d.month, 1)


def _months_between(a, b):
    return (b.year - a.year) * 12 + b.month - a.month


def brute_store_cohorts(rows):
    """(store, cohort month, offset) -> (cohort size, active customers)."""
    first = {}
    for r in rows:
        key = (r["order_ts"], r["order_id"])
        if r["master_id"] not in first or key < first[r["master_id"]][0]:
            first[r["master_id"]] = (key, r)
    cohort = {}
    for cust, (_, r) in first.items():
        if r["order_channel"] == "Offline" and r["store_id"] is not None:
            cohort[cust] = (r["store_id"], _month(r["order_date"]))
    last = max(_month(r["order_date"]) for r in rows)
    size = defaultdict(int)
    for c in cohort.values():
        size[c] += 1
    active = defaultdict(set)
    for r in rows:
        if r["master_id"] in cohort:
            store, start = cohort[r["master_id"]]
            active[(store, start, _months_between(start, _month(r["order_date"])))].add(r["master_id"])
    out = {}
    for (store, start), n in size.items():
        for k in range(_months_between(start, last) + 1):
            out[(store, start, k)] = (n, len(active.get((store, start, k), ())))
    return out


def _check(result, expected):
    got = {(r["first_store_id"], r["cohort_month"], r["month_offset"]): (r["cohort_size"], r["active_customers"]) for r in result}
    assert got == expected
    for r in result:
        assert r["retention"] == pytest.approx(r["active_customers"] / r["cohort_size"])


def test_store_cohorts_on_hand_made_orders(spark):
    # Orders made up for the test: a first-order tie broken by order id, an
    # online first purchase, an offline order without a store and a store
    # missing from the store list.
    t = dt.datetime(2020, 1, 5, 12, 0)
    rows = [
        (2, "a", "Offline", 10, t, t.date()),
        (1, "a", "Offline", 11, t, t.date()),
        (3, "a", "Android", None, t + dt.timedelta(days=40), (t + dt.timedelta(days=40)).date()),
        (4, "b", "iOS", None, t, t.date()),
        (5, "b", "Offline", 10, t + dt.timedelta(days=1), (t + dt.timedelta(days=1)).date()),
        (6, "c", "Offline", None, t, t.date()),
        (7, "d", "Offline", 99, t + dt.timedelta(days=31), (t + dt.timedelta(days=31)).date()),
        (8, "d", "Offline", 99, t + dt.timedelta(days=32), (t + dt.timedelta(days=32)).date()),
        (9, "e", "Offline", 10, t + dt.timedelta(days=70), (t + dt.timedelta(days=70)).date()),
    ]
    completed = spark.createDataFrame(rows, COMPLETED_SCHEMA)
    stores = spark.createDataFrame(
        [(10, "S10", "Izmir", "West", "mall", 500.0), (11, "S11", "Ankara", "Central", "street", 300.0)], STORE_SCHEMA
    )
    result = od.store_cohort_retention(completed, stores).collect()
    dicts = [dict(zip(("order_id", "master_id", "order_channel", "store_id", "order_ts", "order_date"), r)) for r in rows]
    expected = brute_store_cohorts(dicts)
    _check(result, expected)
    assert expected[(11, dt.date(2020, 1, 1), 1)] == (1, 1)
    unlisted = [r for r in result if r["first_store_id"] == 99]
    assert unlisted and all(r["store_code"] is None for r in unlisted)
    assert {r["first_store_id"] for r in result} == {11, 99, 10}


def test_store_cohorts_match_brute_force(spark, sf0001):
    completed = od.completed_orders(od.current_orders(tables.order_log(spark, sf0001)))
    result = od.store_cohort_retention(completed, tables.store_dim(spark, sf0001)).collect()
    rows = [r.asDict() for r in completed.select("order_id", "master_id", "order_channel", "store_id", "order_ts", "order_date").collect()]
    _check(result, brute_store_cohorts(rows))


def test_segment_value_forecast_shares(spark):
    card = spark.createDataFrame(
        [("a", "champions", 10.0, 100.0), ("b", "champions", None, None), ("c", "hibernating", 1.0, 20.0), ("d", None, 5.0, 5.0)],
        "customer_id string, segment string, exp_sales_6_month double, cltv double",
    )
    got = {r["segment"]: r for r in cl.segment_value_forecast(card).collect()}
    assert set(got) == {"champions", "hibernating"}
    assert got["champions"]["n_customers"] == 2
    assert got["champions"]["customer_share"] == pytest.approx(2 / 3)
    assert got["champions"]["total_cltv"] == pytest.approx(100.0)
    assert got["champions"]["value_share"] == pytest.approx(100 / 120)
    assert got["hibernating"]["value_share"] == pytest.approx(20 / 120)


def test_win_back_audience_is_threshold_filter(spark):
    model = PurchaseModel(0.8, 5.0, 0.4, 2.5, 4)
    # Customers made up for the test, with both tiers and borderline activity.
    forecast = spark.createDataFrame(
        [
            ("a", 5, 2.0, 60.0, "A", 300.0, 1.0),
            ("b", 5, 58.0, 60.0, "A", 300.0, 1.0),
            ("c", 2, 3.0, 40.0, "B", 150.0, 0.5),
            ("d", 2, 3.0, 40.0, "C", 50.0, 0.5),
            ("e", 1, 0.0, 40.0, "B", 80.0, 0.3),
        ],
        "customer_id string, frequency int, recency_cltv_weekly double, T_weekly double, "
        "cltv_segment string, cltv double, exp_sales_6_month double",
    )
    x, t, Tw = (F.col(c) for c in ("frequency", "recency_cltv_weekly", "T_weekly"))
    alive = {r["customer_id"]: r["p"] for r in forecast.select("customer_id", probability_alive(model, x, t, Tw).alias("p")).collect()}
    expected = {c for c, p in alive.items() if p is not None and p < 0.5 and c in {"a", "b", "c", "e"}}
    got = {r["customer_id"] for r in cl.win_back_audience(forecast, model).collect()}
    assert got == expected
    assert "a" in got and "b" not in got


def test_segment_channel_mix_adds_up_to_segment_totals(spark, sf0001):
    prepared = prepare.prepare_customers(tables.snapshot(spark, sf0001))
    scored = rfm.rfm_segmentation(prepared)
    mix = {r["segment"]: r for r in rfm.segment_channel_mix(prepared, scored).collect()}
    totals = {
        r["segment"]: r
        for r in scored.groupBy("segment").agg(
            F.count(F.lit(1)).alias("n"), F.sum("frequency").alias("orders"), F.sum("monetary").alias("spend")
        ).collect()
    }
    assert set(mix) == set(totals)
    for seg, row in mix.items():
        assert row["n_customers"] == totals[seg]["n"]
        assert row["online_orders"] + row["offline_orders"] == totals[seg]["orders"]
        assert row["online_spend"] + row["offline_spend"] == totals[seg]["spend"]
        assert 0.0 <= row["online_order_share"] <= 1.0


def test_segment_channel_mix_counts_repeated_customers_once(spark):
    # Snapshot rows made up for the test: customer "a" exported twice, one
    # row with a missing online count.
    prepared = spark.createDataFrame(
        [("a", 2, 1, 20.0, 10.0), ("a", 1, 0, 5.0, 0.0), ("b", None, 3, 1.0, 30.0)],
        "master_id string, order_num_total_ever_online long, order_num_total_ever_offline long, "
        "customer_value_total_ever_online double, customer_value_total_ever_offline double",
    ).selectExpr(
        "master_id", "order_num_total_ever_online", "order_num_total_ever_offline",
        "cast(customer_value_total_ever_online as decimal(18,2)) as customer_value_total_ever_online",
        "cast(customer_value_total_ever_offline as decimal(18,2)) as customer_value_total_ever_offline",
    )
    scored = spark.createDataFrame([("a", "champions"), ("b", "champions")], "customer_id string, segment string")
    (row,) = rfm.segment_channel_mix(prepared, scored).collect()
    assert row["n_customers"] == 2
    assert (row["online_orders"], row["offline_orders"]) == (3, 1)
    assert float(row["online_spend"]) == 26.0 and float(row["offline_spend"]) == 40.0
    assert row["online_order_share"] == pytest.approx(0.75)
