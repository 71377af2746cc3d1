"""Order statistics, approximate scores and order resolution on awkward made-up data."""

from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from omnicrm.operators import orders as od
from omnicrm.operators.approx import approx_rfm_segmentation
from omnicrm.operators.orders import approx_daily_active_customers, current_orders
from omnicrm.operators.quantiles import order_statistics
from omnicrm.plans import order_jobs, snapshot_jobs
from omnicrm.sources import tables
from omnicrm.storage import output_path, path_exists


def test_large_decimals_close_together_converge(spark):
    # Neighbouring values differ by far less than doubles of their size can tell.
    values = sorted(Decimal(28 * 10**17) + Decimal(i * 7 % 5003) / 100 for i in range(5000))
    table = spark.createDataFrame([(v,) for v in values], "v decimal(38,2)")
    found = order_statistics(table, "v", [0, 1234, 2500, 4999], band_limit=20)
    assert found == {p: values[p] for p in (0, 1234, 2500, 4999)}


def test_tied_customers_with_long_common_ids_are_split_evenly(spark):
    rows = spark.range(5000).select(
        F.format_string("CUSTOMER-%06d", "id").alias("customer_id"),
        (F.col("id") % 97).cast("int").alias("recency"),
        F.lit(3).cast("long").alias("frequency"),
        (F.col("id") % 89).cast("decimal(18,2)").alias("monetary"),
    )
    found = approx_rfm_segmentation(rows).select("customer_id", F.substring("RFM_SCORE", 2, 1).cast("int").alias("f")).collect()
    for r in found:
        place = int(r.customer_id[-6:])
        exact = max(1, -(-5 * place // 4999))
        near_edge = min(abs(place - 4999 * k / 5) for k in range(1, 5)) <= 6
        assert r.f == exact or (near_edge and abs(r.f - exact) == 1)


def test_current_orders_shuffle_events_once(spark):
    events = spark.createDataFrame(
        [(1, "a", "iOS", None, "2021-01-01 10:00:00", "2021-01-01 10:01:00", 5.0, 1, ["X"], "completed")],
        "order_id long, master_id string, order_channel string, store_id long, order_ts string, ingest_ts string, amount double, "
        "item_count int, categories array<string>, status string",
    ).withColumns({"order_ts": F.col("order_ts").cast("timestamp_ntz"), "ingest_ts": F.col("ingest_ts").cast("timestamp_ntz")})
    resolved = current_orders(events.union(events))
    assert resolved._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [r.n_events for r in resolved.collect()] == [1]


def test_active_customers_do_not_depend_on_partitioning(spark):
    orders = spark.range(40_000).select(
        F.concat(F.lit("c"), "id").alias("master_id"), F.lit("2021-01-01").cast("date").alias("order_date"), F.lit("iOS").alias("order_channel")
    )
    estimates = {approx_daily_active_customers(t).first()["n_customers_approx"] for t in (orders.coalesce(1), orders.repartition(7), orders.orderBy(F.desc("id")))}
    assert len(estimates) == 1 and abs(estimates.pop() - 40_000) < 2_000


def test_category_repeats_and_follow_up_equal_counting(spark, sf0001):
    completed = od.completed_orders(od.current_orders(tables.order_log(spark, sf0001)))
    orders = completed.select("master_id", "order_date", "amount", "categories").collect()
    last = max(o.order_date for o in orders)
    days = defaultdict(set)
    for o in orders:
        for c in set(o.categories or ()) - {None}:
            days[c, o.master_id].add(o.order_date)
    wanted = defaultdict(lambda: [0, 0, 0])
    for (category, _), bought in days.items():
        first = min(bought)
        followed = (last - first).days >= 90
        again = any(1 <= (d - first).days <= 90 for d in bought)
        wanted[category] = [a + b for a, b in zip(wanted[category], (1, followed, followed and again))]
    found = order_jobs.category_repeat_rate(spark, sf0001).collect()
    assert {r.category_code: [r.n_first_buyers, r.n_followed, r.n_repeat_buyers] for r in found} == dict(wanted)
    cutoff = last - timedelta(90)
    early = {o.master_id for o in orders if o.order_date <= cutoff}
    later = [o for o in orders if o.order_date > cutoff and o.master_id in early]
    sales = order_jobs.segment_follow_up_sales(spark, sf0001).collect()
    assert sum(r.n_customers for r in sales) == len(early)
    assert sum(r.n_buyers for r in sales) == len({o.master_id for o in later})
    assert sum(r.n_orders for r in sales) == len(later)
    assert sum(r.revenue for r in sales) == sum(o.amount for o in later if o.amount is not None)


def test_saved_models_are_used_and_left_alone(spark, sf0001):
    first = snapshot_jobs.cltv_scoring_with_saved_models(spark, sf0001).count()
    path = output_path(spark, "cltv_scoring_with_saved_models", "parameters")
    saved = sorted(map(str, spark.read.parquet(path).inputFiles())) if path_exists(spark, path) else None
    assert snapshot_jobs.cltv_scoring_with_saved_models(spark, sf0001).count() == first
    assert saved and sorted(map(str, spark.read.parquet(path).inputFiles())) == saved
