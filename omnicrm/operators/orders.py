"""Analytics over the raw order event log.

An order normally arrives once as ``completed``; a later event for the same
order carries its new status (``returned`` or ``cancelled``), and some events
are re-sent verbatim (same ``order_id`` and ``ingest_ts``).  ``current_orders``
resolves the log to one row per order -- the event with the greatest
``ingest_ts`` -- and every report below starts from it.

Skew: one walk-in guest account holds about a tenth of all events.  Nothing
here shuffles raw events by customer: per-customer results are built from
partial (map-side) aggregates, and events are only ever shuffled by order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omnicrm.functions.channels import OFFLINE, canonical_channel
from omnicrm.sources.snapshot import MONEY, SNAPSHOT_COLUMNS
from omnicrm.storage import durable, write_table

REVENUE = T.DecimalType(28, 2)
COMPLETED, RETURNED, CANCELLED = "completed", "returned", "cancelled"

#: What an event tells about its order.
ORDER_FIELDS = ("master_id", "order_channel", "store_id", "order_ts", "amount", "item_count", "categories", "status")

CLEAN_EVENT_COLUMNS = (
    "order_id", "master_id", "order_channel", "is_online", "store_id", "store_known", "order_ts",
    "ingest_ts", "amount", "item_count", "categories", "status",
)


# ---------------------------------------------------------------------------
# Landing: normalise, validate, deduplicate


def event_problems(events: DataFrame) -> Column:
    """Why an event is invalid (checks joined by '; '), or null when valid."""
    channel = canonical_channel(F.col("order_channel"))
    checks = [
        F.when(channel.isNull(), F.lit("channel missing or unknown")),
        F.when(F.col("amount").isNull(), F.lit("amount missing")),
        F.when(F.col("amount") < 0, F.lit("amount negative")),
        F.when(F.col("item_count") < 1, F.lit("item_count below 1")),
        F.when(F.col("ingest_ts") < F.col("order_ts"), F.lit("ingested before ordered")),
        F.when((channel == F.lit(OFFLINE)) & F.col("store_id").isNull(), F.lit("offline order without store")),
    ]
    reason = F.concat_ws("; ", *checks)
    return F.when(reason != F.lit(""), reason)


def clean_events(valid: DataFrame, stores: DataFrame) -> DataFrame:
    """Normalised columns of valid events; ``store_known`` says whether the
    store is listed.  The store list is a small dimension, so Spark's
    size-checked automatic broadcast applies to the lookup."""
    known = stores.select(F.col("store_id").alias("_sid")).where(F.col("_sid").isNotNull()).distinct()
    channel = canonical_channel(F.col("order_channel"))
    joined = valid.join(known, valid["store_id"] == known["_sid"], "left")
    return joined.select(
        "order_id",
        "master_id",
        channel.alias("order_channel"),
        (channel != F.lit(OFFLINE)).alias("is_online"),
        "store_id",
        F.when(F.col("store_id").isNotNull(), F.col("_sid").isNotNull()).alias("store_known"),
        "order_ts",
        "ingest_ts",
        F.col("amount").cast(MONEY).alias("amount"),
        "item_count",
        "categories",
        "status",
    )


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event: re-sends share ``order_id`` and ``ingest_ts``."""
    return events.dropDuplicates(["order_id", "ingest_ts"])


@dataclass(frozen=True)
class EventLoadReport:
    events_read: int
    events_written: int
    events_quarantined: int
    resends_dropped: int


def load_order_log(
    events: DataFrame, stores: DataFrame, clean_path: str, quarantine_path: str
) -> tuple[DataFrame, EventLoadReport]:
    """Write distinct valid events, normalised, and distinct invalid events
    with their reason; report the counts."""
    spark = events.sparkSession
    tagged = durable(distinct_events(events).withColumn("_reason", event_problems(events)))
    write_table(clean_events(tagged.where(F.col("_reason").isNull()).drop("_reason"), stores), clean_path)
    write_table(
        tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason"), quarantine_path
    )
    read = events.count()
    clean = spark.read.parquet(clean_path)
    written = clean.count()
    quarantined = spark.read.parquet(quarantine_path).count()
    return clean, EventLoadReport(read, written, quarantined, read - written - quarantined)


# ---------------------------------------------------------------------------
# Current state of every order


def current_orders(events: DataFrame, fields: Sequence[str] = ORDER_FIELDS) -> DataFrame:
    """One row per order: its latest event, its date, and how many distinct
    events it had.  One shuffle, by order id, that carries the given ``fields`` only."""
    latest = F.max_by(F.struct(*fields), F.col("ingest_ts"))
    per_order = events.groupBy("order_id").agg(
        latest.alias("_cur"),
        F.min("ingest_ts").alias("first_ingest_ts"),
        F.max("ingest_ts").alias("last_ingest_ts"),
        F.size(F.collect_set("ingest_ts")).cast(T.LongType()).alias("n_events"),  # an order has few; a distinct count would shuffle twice
    )
    shaped = {"order_channel": canonical_channel(F.col("_cur.order_channel")), "amount": F.col("_cur.amount").cast(MONEY)}
    columns = []
    for field in fields:
        columns.append(shaped.get(field, F.col(f"_cur.{field}")).alias(field))
        if field == "order_ts":
            columns.append(F.to_date(F.col("_cur.order_ts")).alias("order_date"))
    return per_order.select("order_id", *columns, "first_ingest_ts", "last_ingest_ts", "n_events")


def order_columns(events: DataFrame) -> DataFrame:
    """Events that each stand for an order of their own, with the columns that reports read."""
    return events.select(
        "order_id", "master_id", canonical_channel(F.col("order_channel")).alias("order_channel"), "store_id", "order_ts",
        F.to_date("order_ts").alias("order_date"), F.col("amount").cast(MONEY).alias("amount"), "item_count", "categories", "status",
    )


def completed_orders(current: DataFrame) -> DataFrame:
    """Orders whose current status is completed, with a recognised channel."""
    return current.where((F.col("status") == F.lit(COMPLETED)) & F.col("order_channel").isNotNull())


def completed_columns(events: DataFrame, *columns: str) -> DataFrame:
    """The given columns of the completed orders of a log; nothing else of them is shuffled."""
    needed = {"order_ts" if c == "order_date" else c for c in columns} | {"order_channel", "status"}
    return completed_orders(current_orders(events, [f for f in ORDER_FIELDS if f in needed])).select(*columns)


def _money_sum(c: str | Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(REVENUE)


# ---------------------------------------------------------------------------
# Revenue reports


def daily_channel_revenue(completed: DataFrame) -> DataFrame:
    """Orders, distinct buyers, items and revenue per order day and channel.
    Distinct buyers are deduplicated map-side, so the guest account costs one
    row per day and partition."""
    return completed.groupBy("order_date", "order_channel").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_distinct("master_id").alias("n_customers"),
        F.coalesce(F.sum("item_count"), F.lit(0)).cast(T.LongType()).alias("n_items"),
        _money_sum("amount").alias("revenue"),
    )


def approx_daily_active_customers(completed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per day and channel, with relative standard
    deviation ``rsd``, independent of row order and partitioning."""
    # A sketch is exact for few customers but depends on row order for many; registers are the other way round.
    few = F.hll_sketch_estimate(F.hll_sketch_agg("master_id", 14))
    many = F.approx_count_distinct("master_id", rsd)
    return completed.groupBy("order_date", "order_channel").agg(F.when(few <= 100, few).otherwise(many).alias("n_customers_approx"))


def store_sales_summary(completed: DataFrame, stores: DataFrame) -> DataFrame:
    """Completed offline orders, buyers and revenue per store, listed stores
    and unlisted store ids alike."""
    sales = (
        completed.where((F.col("order_channel") == F.lit(OFFLINE)) & F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_distinct("master_id").alias("_c"),
            F.sum("amount").alias("_rev"),
        )
    )
    dim = stores.select(
        F.col("store_id").alias("_sid"), "store_code", "city", "sales_region", "store_format", "floor_area_m2"
    )
    joined = dim.join(sales, dim["_sid"] == sales["store_id"], "full_outer")
    revenue = F.coalesce(F.col("_rev"), F.lit(0)).cast(REVENUE)
    return joined.select(
        F.coalesce(F.col("_sid"), F.col("store_id")).alias("store_id"),
        "store_code",
        "city",
        "sales_region",
        "store_format",
        F.col("_sid").isNotNull().alias("in_store_dim"),
        F.coalesce(F.col("_n"), F.lit(0)).cast(T.LongType()).alias("n_orders"),
        F.coalesce(F.col("_c"), F.lit(0)).cast(T.LongType()).alias("n_customers"),
        revenue.alias("revenue"),
        F.try_divide(revenue.cast(T.DoubleType()), F.col("floor_area_m2").cast(T.DoubleType())).alias("revenue_per_m2"),
    )


def order_baskets(completed: DataFrame, *, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct category texts of each completed order; orders without any
    category are left out."""
    items = F.array_distinct(F.filter(F.col("categories"), lambda c: c.isNotNull()))
    return (
        completed.select(*keep, "order_id", F.array_sort(items).alias("items"))
        .where(F.col("items").isNotNull() & (F.size("items") > 0))
    )


def category_sales(completed: DataFrame, codes: DataFrame) -> DataFrame:
    """Per category text: completed orders that include it, their distinct
    buyers and their full value, with the category's description."""
    baskets = order_baskets(completed, keep=("master_id", "amount"))
    per_cat = (
        baskets.select("master_id", "amount", F.explode("items").alias("category_code"))
        .groupBy("category_code")
        .agg(
            F.count(F.lit(1)).alias("n_orders"),
            F.count_distinct("master_id").alias("n_customers"),
            _money_sum("amount").alias("order_value"),
        )
    )
    dim = codes.select("category_code", "description", "parent_code", "is_promo")
    return per_cat.join(dim, "category_code", "left").select(
        "category_code", "description", "parent_code", "is_promo", "n_orders", "n_customers", "order_value"
    )


def _pairs(items: Column) -> Column:
    """All (a, b) with a before b in a sorted array."""
    return F.flatten(
        F.transform(
            items,
            lambda a, i: F.transform(
                F.slice(items, i + 2, F.greatest(F.size(items) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("item_a"), b.alias("item_b")),
            ),
        )
    )


def category_pair_affinity(completed: DataFrame) -> DataFrame:
    """Support, confidence both ways and lift of category pairs bought in the
    same order.  Pairs come from each basket on its own (a handful of
    categories), counted with map-side aggregation."""
    baskets = order_baskets(completed)
    n_baskets = baskets.count()
    if n_baskets == 0:
        return completed.sparkSession.createDataFrame(
            [], "item_a string, item_b string, n_both bigint, n_a bigint, n_b bigint, support double, "
            "confidence_ab double, confidence_ba double, lift double"
        )
    singles = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        baskets.select(F.explode(_pairs(F.col("items"))).alias("p"))
        .groupBy(F.col("p.item_a").alias("item_a"), F.col("p.item_b").alias("item_b"))
        .agg(F.count(F.lit(1)).alias("n_both"))
    )
    a = singles.select(F.col("item").alias("item_a"), F.col("n").alias("n_a"))
    b = singles.select(F.col("item").alias("item_b"), F.col("n").alias("n_b"))
    N = F.lit(float(n_baskets))
    both = F.col("n_both").cast(T.DoubleType())
    return pairs.join(a, "item_a").join(b, "item_b").select(
        "item_a", "item_b", "n_both", "n_a", "n_b",
        (both / N).alias("support"),
        (both / F.col("n_a")).alias("confidence_ab"),
        (both / F.col("n_b")).alias("confidence_ba"),
        (both * N / (F.col("n_a").cast(T.DoubleType()) * F.col("n_b").cast(T.DoubleType()))).alias("lift"),
    )


def frequent_category_sets(completed: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every category set contained in at least ``min_support`` of the baskets.

    Uses Spark's distributed FP-growth with a slightly lower threshold, then
    keeps exactly the sets whose count reaches ``min_support * N`` (computed in
    exact rational arithmetic, so no set is lost to rounding).
    """
    from pyspark.ml.fpm import FPGrowth

    baskets = order_baskets(completed)
    n_baskets = baskets.count()
    schema = "items array<string>, set_size int, n_baskets bigint, support double"
    if n_baskets == 0:
        return completed.sparkSession.createDataFrame([], schema)
    threshold = Fraction(str(min_support)) * n_baskets
    need = -((-threshold.numerator) // threshold.denominator)  # ceil
    need = max(need, 1)
    model = FPGrowth(itemsCol="items", minSupport=max((need - 0.5) / n_baskets, 0.0)).fit(baskets.select("items"))
    sets = model.freqItemsets.where(F.col("freq") >= F.lit(need))
    return sets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast(T.IntegerType()).alias("set_size"),
        F.col("freq").cast(T.LongType()).alias("n_baskets"),
        (F.col("freq").cast(T.DoubleType()) / F.lit(float(n_baskets))).alias("support"),
    )


# ---------------------------------------------------------------------------
# Customers over time


def cohort_retention(completed: DataFrame) -> DataFrame:
    """Customers of each first-purchase month active in each later month."""
    active = completed.select("master_id", F.trunc("order_date", "month").alias("month")).distinct()
    cohorts = active.groupBy("master_id").agg(F.min("month").alias("cohort_month"))
    return _retention_grid(completed, active, cohorts, [])


def store_cohort_retention(completed: DataFrame, stores: DataFrame) -> DataFrame:
    """Monthly cohort retention split by the store of each customer's first
    purchase, to compare how well stores bring first-time buyers back.

    A customer's first purchase is its earliest completed order (ties on the
    order time broken by order id); customers whose first purchase was online,
    or in an offline order without a store, belong to no store cohort.  Their
    later purchases count through any channel.  Store attributes come from the
    store list; stores missing from it keep their id with empty attributes.
    """
    first = completed.groupBy("master_id").agg(
        F.min_by(
            F.struct("order_channel", "store_id", "order_date"), F.struct("order_ts", "order_id")
        ).alias("_first"),
    )
    cohorts = first.where(
        (F.col("_first.order_channel") == F.lit(OFFLINE)) & F.col("_first.store_id").isNotNull()
    ).select(
        "master_id",
        F.col("_first.store_id").alias("first_store_id"),
        F.trunc(F.col("_first.order_date"), "month").alias("cohort_month"),
    )
    active = completed.select("master_id", F.trunc("order_date", "month").alias("month")).distinct()
    grid = _retention_grid(completed, active, cohorts, ["first_store_id"])
    dim = stores.select(F.col("store_id").alias("first_store_id"), "store_code", "city", "sales_region", "store_format")
    return grid.join(dim, "first_store_id", "left").select(
        "first_store_id", "store_code", "city", "sales_region", "store_format",
        "cohort_month", "month_offset", "cohort_size", "active_customers", "retention",
    )


def _retention_grid(completed: DataFrame, active: DataFrame, cohorts: DataFrame, keys: list[str]) -> DataFrame:
    """Every cohort (keys, cohort month) with every month offset up to the
    latest order month, the cohort's size and how many of its customers
    bought in that month."""
    last_month = completed.agg(F.trunc(F.max("order_date"), "month").alias("m")).first()["m"]
    key_schema = "".join(f"{k} bigint, " for k in keys)
    schema = key_schema + "cohort_month date, month_offset int, cohort_size bigint, active_customers bigint, retention double"
    if last_month is None:
        return completed.sparkSession.createDataFrame([], schema)
    sizes = cohorts.groupBy(*keys, "cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = F.months_between(F.col("month"), F.col("cohort_month")).cast(T.IntegerType())
    activity = (
        active.join(cohorts, "master_id")
        .groupBy(*keys, "cohort_month", offsets.alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    span = F.months_between(F.lit(last_month), F.col("cohort_month")).cast(T.IntegerType())
    grid = sizes.select(*keys, "cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), span)).alias("month_offset"))
    active_customers = F.coalesce(F.col("active_customers"), F.lit(0))
    return grid.join(activity, [*keys, "cohort_month", "month_offset"], "left").select(
        *keys,
        "cohort_month",
        F.col("month_offset").cast(T.IntegerType()).alias("month_offset"),
        "cohort_size",
        active_customers.cast(T.LongType()).alias("active_customers"),
        (active_customers.cast(T.DoubleType()) / F.col("cohort_size")).alias("retention"),
    )


def return_rates(current: DataFrame) -> DataFrame:
    """Orders by current status per order month and channel."""
    orders = current.where(F.col("order_channel").isNotNull())
    status = F.col("status")
    return orders.groupBy(F.trunc("order_date", "month").alias("order_month"), "order_channel").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_if(status == F.lit(COMPLETED)).alias("n_completed"),
        F.count_if(status == F.lit(RETURNED)).alias("n_returned"),
        F.count_if(status == F.lit(CANCELLED)).alias("n_cancelled"),
        (F.count_if(status == F.lit(RETURNED)).cast(T.DoubleType()) / F.count(F.lit(1))).alias("return_rate"),
        _money_sum(F.when(status == F.lit(RETURNED), F.col("amount"))).alias("returned_value"),
    )


def order_days(completed: DataFrame) -> DataFrame:
    """One row per customer and purchase day with the day's exact value
    (aggregated map-side, so heavy customers shrink before the shuffle)."""
    return completed.groupBy("master_id", "order_date").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(REVENUE).alias("day_value")
    )


def inter_purchase_gaps(completed: DataFrame) -> DataFrame:
    """Gaps in days between successive purchase days of repeat customers."""
    days = order_days(completed).select("master_id", "order_date")
    w = Window.partitionBy("master_id").orderBy("order_date")
    gaps = days.withColumn("gap", F.datediff(F.col("order_date"), F.lag("order_date").over(w)))
    return (
        gaps.groupBy("master_id")
        .agg(
            F.count(F.lit(1)).alias("n_order_days"),
            F.count("gap").alias("n_gaps"),
            F.min("gap").cast(T.IntegerType()).alias("min_gap_days"),
            F.avg("gap").alias("mean_gap_days"),
            F.percentile(F.col("gap"), 0.5).alias("median_gap_days"),
            F.max("gap").cast(T.IntegerType()).alias("max_gap_days"),
        )
        .where(F.col("n_order_days") >= 2)
    )


def late_arrival_report(events: DataFrame) -> DataFrame:
    """How late events arrive after the order, first arrivals and updates
    apart.  Re-sends collapse map-side first; the window then sees each
    order's few distinct events."""
    distinct = events.select("order_id", "order_ts", "ingest_ts").dropDuplicates(["order_id", "ingest_ts"])
    first = F.min("ingest_ts").over(Window.partitionBy("order_id"))
    lag_us = F.timestamp_diff("MICROSECOND", F.col("order_ts"), F.col("ingest_ts"))
    hour = 3600 * 1_000_000
    bucket = (
        F.when(F.col("_lag") < 0, F.lit("negative"))
        .when(F.col("_lag") < F.lit(hour), F.lit("under_1h"))
        .when(F.col("_lag") < F.lit(24 * hour), F.lit("1h_to_1d"))
        .when(F.col("_lag") < F.lit(7 * 24 * hour), F.lit("1d_to_7d"))
        .when(F.col("_lag") < F.lit(30 * 24 * hour), F.lit("7d_to_30d"))
        .otherwise(F.lit("30d_plus"))
    )
    tagged = distinct.select(
        F.when(F.col("ingest_ts") == first, F.lit("first")).otherwise(F.lit("update")).alias("event_kind"),
        lag_us.alias("_lag"),
    )
    return tagged.groupBy("event_kind", bucket.alias("lag_bucket")).agg(
        F.count(F.lit(1)).alias("n_events"),
        (F.max("_lag").cast(T.DoubleType()) / F.lit(float(hour))).alias("max_lag_hours"),
    )


# ---------------------------------------------------------------------------
# Customer snapshot and model features from the log


def format_categories(codes: Column) -> Column:
    """Sorted distinct codes written ``[A, B]``; ``[]`` when there are none."""
    return F.concat(F.lit("["), F.array_join(F.array_sort(codes), ", "), F.lit("]"))


def snapshot_from_orders(completed: DataFrame) -> DataFrame:
    """The twelve-column customer snapshot built from completed orders.

    Counts and spends per channel class, first and last order (by time, then
    order id) and their channels are partial aggregates.  Interests come from a
    second aggregation over (customer, category) -- orders without categories
    count under a null category, so the same pass also yields the customer's
    last order date -- and then one bounded list per customer (at most one
    entry per category) keeps the categories bought in the last 365 days.
    Both sides are grouped by customer, so they join without a further shuffle.
    """
    online = F.col("order_channel") != F.lit(OFFLINE)
    key = F.struct("order_ts", "order_id")
    per_customer = completed.groupBy("master_id").agg(
        F.min_by("order_channel", key).alias("order_channel"),
        F.max_by("order_channel", key).alias("last_order_channel"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.max(F.when(online, F.col("order_date"))).alias("last_order_date_online"),
        F.max(F.when(~online, F.col("order_date"))).alias("last_order_date_offline"),
        F.count_if(online).alias("order_num_total_ever_online"),
        F.count_if(~online).alias("order_num_total_ever_offline"),
        F.coalesce(F.sum(F.when(~online, F.col("amount"))), F.lit(0)).cast(MONEY).alias("customer_value_total_ever_offline"),
        F.coalesce(F.sum(F.when(online, F.col("amount"))), F.lit(0)).cast(MONEY).alias("customer_value_total_ever_online"),
    )
    codes = F.filter(F.array_distinct("categories"), lambda c: c.isNotNull())
    latest_per_code = (
        completed.select("master_id", "order_date", F.explode_outer(codes).alias("code"))
        .groupBy("master_id", "code")
        .agg(F.max("order_date").alias("latest"))
    )
    interests = latest_per_code.groupBy("master_id").agg(
        F.max("latest").alias("_last"),
        F.collect_list(F.when(F.col("code").isNotNull(), F.struct("latest", "code"))).alias("_codes"),
    )
    recent = F.transform(
        F.filter("_codes", lambda e: e["latest"] > F.date_sub(F.col("_last"), 365)), lambda e: e["code"]
    )
    return per_customer.join(interests.select("master_id", recent.alias("_recent")), "master_id", "left").select(
        *[c for c in SNAPSHOT_COLUMNS if c != "interested_in_categories_12"],
        format_categories(F.coalesce(F.col("_recent"), F.array().cast("array<string>"))).alias(
            "interested_in_categories_12"
        ),
    )


def repeat_purchase_features(completed: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Per customer: repeat purchase days, weekly recency and age, and the
    mean value of the purchase days after the first."""
    days = order_days(completed)
    if as_of is None:
        days = durable(days)
        latest = days.agg(F.max("order_date").alias("d")).first()["d"]
        if latest is None:
            return completed.sparkSession.createDataFrame(
                [], "customer_id string, frequency bigint, recency_cltv_weekly double, T_weekly double, monetary_cltv_avg double"
            )
        as_of = latest + dt.timedelta(days=2)
    per = days.groupBy("master_id").agg(
        F.count(F.lit(1)).alias("_days"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
        F.sum("day_value").alias("_value"),
        F.min_by("day_value", F.col("order_date")).alias("_first_value"),
    )
    freq = (F.col("_days") - F.lit(1)).cast(T.LongType())
    repeat_value = (F.col("_value") - F.col("_first_value")).cast(T.DoubleType())
    return per.select(
        F.col("master_id").alias("customer_id"),
        freq.alias("frequency"),
        (F.datediff(F.col("_last"), F.col("_first")).cast(T.DoubleType()) / F.lit(7.0)).alias("recency_cltv_weekly"),
        (F.datediff(F.lit(as_of), F.col("_first")).cast(T.DoubleType()) / F.lit(7.0)).alias("T_weekly"),
        F.when(freq > 0, repeat_value / freq.cast(T.DoubleType())).alias("monetary_cltv_avg"),
    )


def category_repeat_rate(completed: DataFrame, days: int = 90) -> DataFrame:
    """Per category, the share of its first-time buyers who buy it again within ``days`` days.

    Orders of the first day are no repeat.  Only customers whose ``days`` days
    lie within the log are followed.  The orders are read once: days are made
    distinct per customer and category, map-side, so a busy account does not weigh
    on one task, and the customers are then counted by their first day.
    """
    categories = F.array_distinct(F.filter("categories", lambda c: c.isNotNull()))
    bought = completed.select("master_id", "order_date", F.explode_outer(categories).alias("category_code"))
    per = bought.groupBy("master_id", "category_code").agg(F.array_sort(F.collect_set("order_date")).alias("_days"))
    first, second = F.get("_days", F.lit(0)), F.get("_days", F.lit(1))
    again = F.coalesce(second <= F.date_add(first, days), F.lit(False))
    by_day = durable(per.groupBy("category_code", first.alias("_first"), again.alias("_again")).agg(F.count("*").alias("_n"), F.max(F.array_max("_days")).alias("_latest")))
    last = by_day.agg(F.max("_latest").alias("_last"))  # orders without a category count here too
    followed = F.col("_first") <= F.date_sub("_last", days)
    customers = lambda which: F.coalesce(F.sum(F.when(which, F.col("_n"))), F.lit(0))
    return (
        by_day.where("category_code is not null")
        .crossJoin(F.broadcast(last))  # one row
        .groupBy("category_code")
        .agg(
            F.sum("_n").alias("n_first_buyers"),
            customers(followed).alias("n_followed"),
            customers(followed & F.col("_again")).alias("n_repeat_buyers"),
        )
        .withColumn("repeat_rate", F.try_divide(F.col("n_repeat_buyers").cast("double"), F.col("n_followed")))
    )
