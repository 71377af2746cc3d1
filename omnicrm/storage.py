"""Where durable intermediates and job outputs live.

Intermediates that several Spark jobs read (the customer table that quantile
edges, ranks and model fits all scan) are cut from their lineage with a
reliable ``checkpoint()`` into the cluster's shared checkpoint folder, so that
losing an executor never forces a recomputation with different results.

Job outputs go below an output root: the ``omnicrm.output.dir`` setting when
the session has one, else an ``omnicrm`` folder in the session's warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "omnicrm.output.dir"


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    The cluster names it in ``spark.checkpoint.dir``.  Only when the session
    has none is a folder in the session's warehouse used instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = _join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def durable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint and return the cut plan.

    The plan runs once, while the checkpoint files are written.  Spark deletes
    the files when the result is no longer referenced if the session sets
    ``spark.cleaner.referenceTracking.cleanCheckpoints``.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "omnicrm")


def output_path(spark: SparkSession, *parts: str) -> str:
    """Path of a named output below the output root."""
    return _join(output_root(spark), *parts)


def write_table(df: DataFrame, path: str, *, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet, replacing what was there (or only the touched
    partitions when the table is partitioned)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)
