"""The all-months segment history equals scoring each month end on its own."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from omnicrm.operators import history, orders, rfm
from omnicrm.operators.quantiles import DuplicateEdgesError
from omnicrm.sources import tables
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def completed(spark, sf001):
    return orders.completed_orders(orders.current_orders(tables.order_log(spark, sf001))).cache()


@pytest.fixture(scope="module")
def table(completed):
    return history.monthly_segment_history(completed).cache()


def test_one_row_per_customer_and_month_end(table):
    assert table.count() == table.select("month_end", "customer_id").distinct().count()


@pytest.mark.parametrize("pick", ["first", "middle", "last"])
def test_month_matches_direct_scoring(table, completed, pick):
    ends = sorted(r["month_end"] for r in table.select("month_end").distinct().collect())
    end = {"first": ends[0], "middle": ends[len(ends) // 2], "last": ends[-1]}[pick]
    snapshot = orders.snapshot_from_orders(completed.where(F.col("order_date") <= F.lit(end)))
    try:
        direct = rfm.rfm_segmentation(snapshot, end + dt.timedelta(days=1))
        coded = direct.select("customer_id", "recency", "frequency", "monetary", "RFM_SCORE", "segment")
    except DuplicateEdgesError:
        coded = rfm.rfm_metrics(snapshot, end + dt.timedelta(days=1)).select(
            "customer_id", "recency", "frequency", "monetary",
            F.lit(None).cast("string").alias("RFM_SCORE"), F.lit(None).cast("string").alias("segment"),
        )
    got = table.where(F.col("month_end") == F.lit(end)).drop("month_end")
    assert_same_rows(got.collect(), coded.collect(), label=str(end))


def test_migration_counts_add_up(table):
    moves = history.segment_migration(table)
    last = table.agg(F.max("month_end")).first()[0]
    assert moves.agg(F.sum("n_customers")).first()[0] == table.where(F.col("month_end") == F.lit(last)).count()
