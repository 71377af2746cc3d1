"""What customers do after an order: come back, change sides, buy other categories.

All functions take completed orders.  One walk-in account may hold a tenth of them,
so orders are first reduced to a customer's days, categories or sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omnicrm.functions.channels import OFFLINE
from omnicrm.storage import durable


def category_texts() -> Column:
    return F.array_distinct(F.filter("categories", lambda c: c.isNotNull()))


def cross_channel_adoption(completed: DataFrame) -> DataFrame:
    """Per channel of the first order: how many customers later bought on the other
    side (online or in a store), after how many days, and what both kinds spend."""
    offline = F.col("order_channel") == OFFLINE
    first = F.min_by(F.struct("order_channel", "order_date"), F.struct("order_ts", "order_id"))
    per = completed.groupBy("master_id").agg(
        first.alias("first"), F.min(F.when(offline, F.col("order_date"))).alias("store"), F.min(F.when(~offline, F.col("order_date"))).alias("online"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("spend"),
    )
    other = F.when(F.col("first.order_channel") == OFFLINE, F.col("online")).otherwise(F.col("store"))
    waits = per.select(F.col("first.order_channel").alias("first_channel"), F.datediff(other, F.col("first.order_date")).alias("wait"), "spend")
    adopted = F.col("wait").isNotNull()
    return waits.groupBy("first_channel").agg(
        F.count("*").alias("n_customers"),
        F.count("wait").alias("n_adopters"),
        (F.count("wait") / F.count("*")).alias("adoption_rate"),
        F.percentile("wait", F.lit(0.5)).alias("median_days_to_adopt"),  # there are no more different waits than days
        F.avg(F.when(adopted, F.col("spend"))).alias("mean_spend_adopters"),
        F.avg(F.when(~adopted, F.col("spend"))).alias("mean_spend_others"),
    )


def time_to_next_order(completed: DataFrame) -> DataFrame:
    """The share of customers that ordered again within any number of days, with
    those still waiting counted for as long as they are known to wait (a
    Kaplan-Meier curve), after a first order day and after later ones."""
    days = completed.select("master_id", "order_date").distinct()
    last = completed.agg(F.max("order_date").alias("last"))
    line = Window.partitionBy("master_id").orderBy("order_date")
    waits = days.select(
        F.when(F.lag("order_date").over(line).isNull(), "first").otherwise("repeat").alias("wait_after"), "order_date", F.lead("order_date").over(line).alias("next")
    ).crossJoin(F.broadcast(last))  # one row
    lengths = waits.groupBy("wait_after", F.datediff(F.coalesce("next", "last"), "order_date").alias("days")).agg(F.count("*").alias("n"), F.count("next").alias("n_returned"))
    # From here on there is a row for each number of days at most.
    longer = Window.partitionBy("wait_after").orderBy(F.desc("days"))
    shorter = Window.partitionBy("wait_after").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    rows = lengths.withColumn("n_waiting", F.sum("n").over(longer)).where("n_returned > 0")
    left = F.product(1 - F.col("n_returned") / F.col("n_waiting")).over(shorter)
    return rows.select("wait_after", "days", "n_waiting", "n_returned", (1 - left).alias("share_returned"))


def next_category_offers(completed: DataFrame, offers: int = 3) -> DataFrame:
    """For each customer the categories it lacks that buyers of its own ones most often have.

    A category scores the largest share, over the customer's categories, of their
    buyers that also have it.  Customers with the same categories get the same
    offers, so offers are worked out once for each set of categories.
    """
    owned = completed.select("master_id", F.explode(category_texts()).alias("code")).groupBy("master_id").agg(F.array_sort(F.collect_set("code")).alias("owned"))
    owned = durable(owned)
    sets = owned.groupBy("owned").agg(F.count("*").alias("n"))
    has = sets.select("n", "owned", F.explode("owned").alias("b"))
    pairs = has.select("b", "n", F.explode("owned").alias("c")).groupBy("b", "c").agg(F.sum("n").alias("both"))
    buyers = pairs.where("b = c").select("b", F.col("both").alias("buyers"))
    shares = pairs.where("b != c").join(buyers, "b").select("b", "c", (F.col("both") / F.col("buyers")).alias("share"))
    scores = has.select("owned", "b").join(shares, "b").where(~F.array_contains("owned", F.col("c"))).groupBy("owned", "c").agg(F.max("share").alias("score"))
    rank = F.row_number().over(Window.partitionBy("owned").orderBy(F.desc("score"), "c"))
    best = scores.withColumn("offer_rank", rank).where(F.col("offer_rank") <= offers)
    return owned.join(best, "owned").select(F.col("master_id").alias("customer_id"), "offer_rank", F.col("c").alias("category_code"), "score")


def purchase_sequences(completed: DataFrame, min_support: float = 0.2) -> DataFrame:
    """Every sequence of categories that enough customers buy in that order, each on a
    later day than the one before.

    Sequences grow by one category at a time.  Only each customer's days are kept; a
    pass over them counts the followers of all sequences of one length.  The frequent
    sequences, whose number depends on ``min_support`` and not on the number of
    customers, are sent to every task.
    """
    day = F.datediff("order_date", F.lit("1970-01-01").cast("date"))
    bought = completed.select("master_id", F.explode(category_texts()).alias("code"), day.alias("day"))
    purchases = bought.groupBy("master_id").agg(F.collect_set(F.struct("code", "day")).alias("p"))
    purchases = durable(purchases.select(F.col("p.code").alias("codes"), F.col("p.day").alias("days")))
    customers = purchases.count()
    least = Fraction(str(min_support)) * customers
    least = max(1, -(-least.numerator // least.denominator))
    buyers = purchases.select(F.explode(F.array_distinct("codes")).alias("code")).groupBy("code").count()
    frequent = {(r["code"],): r["count"] for r in buyers.where(F.col("count") >= least).collect()}
    found = {(): customers}
    while frequent:
        found.update(frequent)
        # A longer sequence can only be frequent if it also is without its first category.
        follow: dict[tuple, list] = {}
        for sequence in frequent:
            follow.setdefault(sequence[:-1], []).append(sequence[-1])
        longer = [(*sequence, code) for sequence in frequent for code in follow.get(sequence[1:], ())]
        if not longer:
            break
        counts = purchases.mapInArrow(partial(_count_followers, sequences=longer), "place int, n long").groupBy("place").agg(F.sum("n").alias("n"))
        frequent = {longer[r.place]: r.n for r in counts.where(F.col("n") >= least).collect()}
    rows = [(list(s), len(s), n, n / customers, n / found[s[:-1]]) for s, n in found.items() if s]
    return completed.sparkSession.createDataFrame(rows, "categories array<string>, n_steps int, n_customers bigint, support double, next_share double")


def _count_followers(batches: Iterator[pa.RecordBatch], sequences: list[tuple]) -> Iterator[pa.RecordBatch]:
    """How many customers follow each sequence, by its place in the list."""
    tree: dict = {}
    for place, sequence in enumerate(sequences):
        node = tree
        for code in sequence[:-1]:
            node = node.setdefault(code, ({}, []))[0]
        node.setdefault(sequence[-1], ({}, []))[1].append(place)
    counts = np.zeros(len(sequences), np.int64)

    def count(node: dict, followers: np.ndarray, done: np.ndarray) -> None:
        for code, (longer, places) in node.items():
            moments = bought.get(code)
            if moments is None:
                continue
            # The first purchase after the day on which the sequence so far was complete.
            following = moments[np.minimum(np.searchsorted(moments, done, "right"), len(moments) - 1)]
            on = (following > done) & (following >> 32 == followers)
            counts[places] += np.count_nonzero(on)
            if longer:
                count(longer, followers[on], following[on])

    for batch in batches:
        codes, days = batch.column(0), batch.column(1)
        customer = np.repeat(np.arange(len(codes)), np.diff(codes.offsets.to_numpy()))
        known = codes.flatten().dictionary_encode()
        day = days.flatten()
        dated = day.is_valid().to_numpy(zero_copy_only=False)
        # A customer's days, counted from far before 1970, fit into the lower half of a number.
        moment = (customer[dated] << 32) + day.drop_null().to_numpy().astype(np.int64) + 2**31
        kind = known.indices.to_numpy()[dated]
        bought = {code: np.sort(moment[kind == k]) for k, code in enumerate(known.dictionary.to_pylist())}
        bought = {code: moments for code, moments in bought.items() if len(moments)}
        everyone = np.arange(len(codes))
        count(tree, everyone, everyone << 32)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts)), pa.int32()), pa.array(counts)], ["place", "n"])


def promotion_first_buyers(completed: DataFrame, codes: DataFrame, days: int = 90) -> DataFrame:
    """Compare customers won with promotional goods with others: who returns within
    ``days`` days of the first order day, and who then buys goods at full price.

    Only customers whose ``days`` days lie within the log are followed.
    """
    listed = codes.select("category_code", "is_promo")
    kinds = (
        completed.select("master_id", "order_date", "order_id", "amount", F.explode_outer(category_texts()).alias("category_code"))
        .join(listed, "category_code", "left")
        .groupBy("order_id", "master_id", "order_date")
        .agg(F.first("amount").alias("amount"), F.max("is_promo").alias("promo"))
    )
    full = F.col("promo") == F.lit(False)
    by_day = durable(kinds.groupBy("master_id", "order_date").agg(F.max("promo").alias("promo"), F.max(full).alias("full"), F.coalesce(F.sum("amount"), F.lit(0)).alias("spend")))
    first = by_day.groupBy("master_id").agg(F.min("order_date").alias("first"), F.min_by("promo", "order_date").alias("won"))
    later = F.col("order_date").between(F.date_add("first", 1), F.date_add("first", days))
    per = by_day.join(first, "master_id").groupBy("master_id", "first", "won").agg(
        F.max(later).alias("returned"), F.max(later & F.coalesce("full", F.lit(False))).alias("paid_full"), F.sum(F.when(later, F.col("spend"))).alias("revenue")
    )
    last = by_day.agg(F.max("order_date").alias("last"))
    followed = F.col("first") <= F.date_sub("last", days)
    name = F.when(F.col("won"), "promotional").when(~F.col("won"), "full_price").otherwise("unknown")
    sums = per.crossJoin(F.broadcast(last)).groupBy(name.alias("first_purchase")).agg(  # one row
        F.count("*").alias("n_customers"), F.count_if(followed).alias("n_followed"), F.count_if(followed & F.col("returned")).alias("n_returned"),
        F.count_if(followed & F.col("paid_full")).alias("n_full_price"), F.coalesce(F.sum(F.when(followed, F.col("revenue"))), F.lit(0)).alias("revenue"),
    )
    rate = lambda c: F.try_divide(F.col(c).cast("double"), F.col("n_followed"))
    return sums.select(
        "first_purchase", "n_customers", "n_followed", "n_returned", "n_full_price",
        rate("n_returned").alias("return_rate"), rate("n_full_price").alias("full_price_rate"), rate("revenue").alias("revenue_per_customer"),
    )
