"""Row-level reports on the snapshot: channel summary, previews, top lists.

Top lists are ``orderBy(...).limit(n)``, which Spark runs as a per-partition
top-n followed by a merge of n rows per partition (``TakeOrderedAndProject``),
never a full sort.  Every order ends with the customer id so results do not
depend on file order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omnicrm.sources.snapshot import COUNT_COLUMNS, MONEY, SPEND_COLUMNS


def _row_totals() -> dict[str, Column]:
    orders = sum((F.col(c).cast(T.LongType()) for c in COUNT_COLUMNS[1:]), F.col(COUNT_COLUMNS[0]).cast(T.LongType()))
    spend = sum((F.col(c).cast(MONEY) for c in SPEND_COLUMNS[1:]), F.col(SPEND_COLUMNS[0]).cast(MONEY))
    return {"order_num_total": orders, "customer_value_total": spend}


def channel_summary(raw: DataFrame, by: str = "order_channel") -> DataFrame:
    """Per channel text (nulls left out): rows, total orders, total spend."""
    totals = _row_totals()
    return (
        raw.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.sum(totals["order_num_total"]).cast(T.LongType()).alias("order_num_total"),
            F.sum(totals["customer_value_total"]).cast(T.DecimalType(28, 2)).alias("customer_value_total"),
        )
    )


def preview(df: DataFrame, n: int = 10, key: str = "master_id") -> DataFrame:
    """The first ``n`` rows in key order."""
    return df.orderBy(F.col(key).asc()).limit(n)


_TOP_COLUMNS = (
    "master_id", "order_channel", "last_order_channel", "first_order_date", "last_order_date",
    "order_num_total", "customer_value_total", "interested_in_categories_12",
)


def _top_rows(raw: DataFrame, measure: str, n: int) -> DataFrame:
    order = [F.col(measure).desc_nulls_last(), F.col("master_id").asc()]
    top = raw.withColumns(_row_totals()).orderBy(*order).limit(n)
    # The window only ever sees the n rows that survived the limit.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()))
    return ranked.select("rank", *_TOP_COLUMNS)


def top_by_revenue(raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` snapshot rows with the highest total spend, ranked."""
    return _top_rows(raw, "customer_value_total", n)


def top_by_orders(raw: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` snapshot rows with the most orders, ranked."""
    return _top_rows(raw, "order_num_total", n)
