"""The customer snapshot export: reading, typing and validating it.

The export lands as text dates and float counts.  ``type_snapshot`` gives it
its working types (dates, whole-number counts, two-decimal money, so that sums
never depend on partition order); ``snapshot_problems`` names what is wrong
with a row; ``load_shopper_snapshot`` writes the valid rows as a typed table
and the others, with their reason, to a quarantine table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omnicrm.functions.dates import is_bad_date, is_blank, parse_date_strict, try_parse_date
from omnicrm.storage import write_table

MONEY = T.DecimalType(18, 2)

ID = "master_id"
DATE_COLUMNS = ("first_order_date", "last_order_date", "last_order_date_online", "last_order_date_offline")
COUNT_COLUMNS = ("order_num_total_ever_online", "order_num_total_ever_offline")
SPEND_COLUMNS = ("customer_value_total_ever_offline", "customer_value_total_ever_online")
MEASURE_COLUMNS = COUNT_COLUMNS + SPEND_COLUMNS

# Column order of the export.
SNAPSHOT_COLUMNS = (
    "master_id",
    "order_channel",
    "last_order_channel",
    "first_order_date",
    "last_order_date",
    "last_order_date_online",
    "last_order_date_offline",
    "order_num_total_ever_online",
    "order_num_total_ever_offline",
    "customer_value_total_ever_offline",
    "customer_value_total_ever_online",
    "interested_in_categories_12",
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DoubleType() if c in MEASURE_COLUMNS else T.StringType(), True)
        for c in SNAPSHOT_COLUMNS
    ]
)


def _typed_field(name: str) -> T.DataType:
    if name in DATE_COLUMNS:
        return T.DateType()
    if name in COUNT_COLUMNS:
        return T.LongType()
    if name in SPEND_COLUMNS:
        return MONEY
    return T.StringType()


TYPED_SCHEMA = T.StructType([T.StructField(c, _typed_field(c), True) for c in SNAPSHOT_COLUMNS])


def read_shopper_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the export as stored (Parquet), in its column order."""
    return spark.read.parquet(path).select(*SNAPSHOT_COLUMNS)


def type_snapshot(raw: DataFrame, *, strict_dates: bool = True) -> DataFrame:
    """Give every column its working type without dropping any row.

    Blank date text becomes null.  With ``strict_dates`` any other text that is
    not a date fails the job; otherwise it becomes null.  Counts become whole
    numbers and spends two-decimal money.
    """
    cols = []
    for c in SNAPSHOT_COLUMNS:
        if c in DATE_COLUMNS:
            expr = parse_date_strict(F.col(c), c) if strict_dates else try_parse_date(F.col(c))
        elif c in COUNT_COLUMNS:
            expr = F.col(c).cast(T.LongType())
        elif c in SPEND_COLUMNS:
            expr = F.col(c).cast(MONEY)
        else:
            expr = F.col(c).cast(T.StringType())
        cols.append(expr.alias(c))
    return raw.select(*cols)


def _check(cond: Column, name: str) -> Column:
    return F.when(cond, F.lit(name))


def snapshot_problems(raw: DataFrame) -> Column:
    """Why a raw row is invalid (checks joined by '; '), or null when valid."""
    first, last = F.col("first_order_date"), F.col("last_order_date")
    first_d, last_d = try_parse_date(first), try_parse_date(last)
    checks = [
        _check(is_blank(first) | is_bad_date(first), "first_order_date missing or not a date"),
        _check(is_blank(last) | is_bad_date(last), "last_order_date missing or not a date"),
        _check(is_bad_date(F.col("last_order_date_online")), "last_order_date_online not a date"),
        _check(is_bad_date(F.col("last_order_date_offline")), "last_order_date_offline not a date"),
    ]
    for c in COUNT_COLUMNS:
        checks.append(_check(F.col(c) < 0, f"{c} negative"))
        checks.append(_check(F.col(c) != F.floor(F.col(c)), f"{c} not whole"))
    for c in SPEND_COLUMNS:
        checks.append(_check(F.col(c) < 0, f"{c} negative"))
    checks.append(_check(last_d < first_d, "last_order_date before first_order_date"))
    reason = F.concat_ws("; ", *checks)
    return F.when(reason != F.lit(""), reason)


@dataclass(frozen=True)
class LoadReport:
    rows_read: int
    rows_written: int
    rows_quarantined: int


def load_shopper_snapshot(raw: DataFrame, typed_path: str, quarantine_path: str) -> tuple[DataFrame, LoadReport]:
    """Validate the export, write valid rows typed and invalid rows with a
    reason, and report the row counts.  Nothing is deduplicated."""
    spark = raw.sparkSession
    tagged = raw.withColumn("_reason", snapshot_problems(raw))
    valid = type_snapshot(tagged.where(F.col("_reason").isNull()), strict_dates=False)
    write_table(valid, typed_path)
    quarantine = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    write_table(quarantine, quarantine_path)
    typed = spark.read.parquet(typed_path)
    written = typed.count()
    quarantined = spark.read.parquet(quarantine_path).count()
    return typed, LoadReport(raw.count(), written, quarantined)


def convert_date_columns(df: DataFrame, pattern: str = "date") -> DataFrame:
    """Turn every column whose name contains ``pattern`` from text into a date.

    Blank text gives null; any other text that is not a date fails the job
    with an error naming the column.  Other columns are unchanged.
    """
    return df.select(
        *[
            parse_date_strict(F.col(c), c).alias(c) if pattern in c else F.col(c)
            for c in df.columns
        ]
    )
