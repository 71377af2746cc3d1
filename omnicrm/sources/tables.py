"""Reading the retailer's tables from a folder of Parquet files.

Each reader selects only the columns its jobs use, so that Parquet column
pruning keeps wide text (such as the order events' device descriptions) off
the disk reads entirely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from omnicrm.sources.snapshot import read_shopper_snapshot

ORDER_LOG_COLUMNS = (
    "order_id", "master_id", "order_channel", "store_id", "order_ts", "ingest_ts",
    "amount", "item_count", "categories", "status",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_shopper_snapshot(spark, table_path(data_dir, "shopper_snapshot"))


def order_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw order events, without the client device descriptions."""
    return spark.read.parquet(table_path(data_dir, "order_log")).select(*ORDER_LOG_COLUMNS)


def store_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "store_dim"))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "category_codes"))
