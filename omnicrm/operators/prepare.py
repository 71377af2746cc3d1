"""Preparing the snapshot for scoring: channel totals, typed columns, names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnicrm.sources.snapshot import type_snapshot

ANALYSIS_OFFSET_DAYS = 2


def channel_totals(df: DataFrame, *, keep_all: bool = True) -> DataFrame:
    """Add ``order_num_total`` and ``customer_value_total`` (online + offline).

    A null part gives a null total.  With ``keep_all`` every input column is
    kept; otherwise only ``master_id`` and the two totals.
    """
    totals = {
        "order_num_total": F.col("order_num_total_ever_online") + F.col("order_num_total_ever_offline"),
        "customer_value_total": F.col("customer_value_total_ever_online") + F.col("customer_value_total_ever_offline"),
    }
    if keep_all:
        return df.withColumns(totals)
    return df.select("master_id", *[v.alias(k) for k, v in totals.items()])


def prepare_customers(raw: DataFrame) -> DataFrame:
    """Type the raw snapshot (dates parsed, whole counts, two-decimal spends)
    and add the channel totals.  No row is dropped; a date text that cannot
    be parsed fails the job."""
    return channel_totals(type_snapshot(raw, strict_dates=True))


def select_rename(prepared: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Project and rename columns; by default to the scoring names."""
    if mapping is None:
        mapping = {
            "master_id": "customer_id",
            "order_num_total": "frequency",
            "customer_value_total": "monetary",
            "last_order_date": "last_order_date",
            "first_order_date": "first_order_date",
        }
    return prepared.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def latest_order_date(typed: DataFrame, column: str = "last_order_date") -> dt.date | None:
    """Greatest order date of the table (one aggregation)."""
    return typed.agg(F.max(column).alias("d")).first()["d"]


def analysis_date(typed: DataFrame, *, offset_days: int = ANALYSIS_OFFSET_DAYS, column: str = "last_order_date") -> dt.date:
    """The day recency and customer age are measured to: two days after the
    latest order of the table."""
    latest = latest_order_date(typed, column)
    if latest is None:
        raise ValueError("the table has no order date to derive the analysis date from")
    return latest + dt.timedelta(days=offset_days)


def analysis_date_report(typed: DataFrame, *, offset_days: int = ANALYSIS_OFFSET_DAYS) -> DataFrame:
    """One row: the latest order date and the analysis date."""
    latest = F.max("last_order_date")
    return typed.agg(latest.alias("latest_order_date"), F.date_add(latest, offset_days).alias("analysis_date"))
