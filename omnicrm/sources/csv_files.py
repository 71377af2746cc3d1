"""Comma-separated files: the snapshot as exported, and audience ID lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from omnicrm.sources.snapshot import RAW_SCHEMA, SNAPSHOT_COLUMNS


def read_customers_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot export written as CSV with a header.

    Columns are matched by name and get the same raw types as the Parquet
    export: text dates, and counts and spends as doubles (so ``4.0`` reads as
    4).  Missing columns are an error.
    """
    df = spark.read.csv(path, header=True, escape='"', inferSchema=False)
    missing = [c for c in SNAPSHOT_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"snapshot CSV lacks columns: {missing}")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def write_ids_csv(ids: DataFrame, path: str) -> None:
    """Write an ID list as CSV with a header, replacing earlier output.

    Executors write the parts of the output folder in parallel.
    """
    ids.write.mode("overwrite").option("header", True).csv(path)
