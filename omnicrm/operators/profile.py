"""Profiling the raw snapshot: shape, columns, numeric summaries, data quality.

Each report is one aggregation over the table (all columns at once), reshaped
into one row per column with ``stack``; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omnicrm.functions.dates import is_bad_date, is_blank, try_parse_date
from omnicrm.operators.quantiles import interpolated_quantiles_many
from omnicrm.sources.snapshot import COUNT_COLUMNS, MEASURE_COLUMNS, SNAPSHOT_COLUMNS


def _stack(agg: DataFrame, names: list[str], value_prefixes: list[str], out_names: list[str]) -> DataFrame:
    """Reshape a one-row aggregate with columns ``{prefix}{i}`` into one row per name."""
    parts = []
    for i, name in enumerate(names):
        parts.append(F.struct(F.lit(name).alias("column_name"), *[F.col(f"{p}{i}").alias(o) for p, o in zip(value_prefixes, out_names)]))
    return agg.select(F.inline(F.array(*parts)))


def table_shape(df: DataFrame) -> DataFrame:
    """One row: number of rows and of columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select("n_rows", F.lit(len(df.columns)).cast(T.IntegerType()).alias("n_columns"))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, stored type and non-null count."""
    names = df.columns
    agg = df.agg(*[F.count(F.col(c)).alias(f"nn{i}") for i, c in enumerate(names)])
    parts = [
        F.struct(
            F.lit(i + 1).cast(T.IntegerType()).alias("position"),
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"nn{i}").alias("non_null_count"),
        )
        for i, c in enumerate(names)
    ]
    return agg.select(F.inline(F.array(*parts)))


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: rows where the stored value is null."""
    names = df.columns
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"nc{i}") for i, c in enumerate(names)])
    return _stack(agg, names, ["nc"], ["null_count"])


def describe_numeric(df: DataFrame, columns=MEASURE_COLUMNS) -> DataFrame:
    """Per numeric column: count, mean, sample std, min, quartiles, max.

    Moments come from one aggregation; the quartiles are exact interpolated
    order statistics.
    """
    spark = df.sparkSession
    cols = list(columns)
    moments = df.agg(
        *[
            agg
            for i, c in enumerate(cols)
            for agg in (
                F.count(c).alias(f"n{i}"),
                F.avg(F.col(c).cast("double")).alias(f"mean{i}"),
                F.stddev_samp(F.col(c).cast("double")).alias(f"std{i}"),
                F.min(F.col(c).cast("double")).alias(f"min{i}"),
                F.max(F.col(c).cast("double")).alias(f"max{i}"),
            )
        ]
    ).first()
    quartiles = interpolated_quantiles_many(df, [0.25, 0.5, 0.75], cols, counts={c: moments[f"n{i}"] for i, c in enumerate(cols)})
    rows = []
    for i, c in enumerate(cols):
        n = moments[f"n{i}"]
        std = moments[f"std{i}"] if n >= 2 else None
        rows.append((c, n, moments[f"mean{i}"], std, moments[f"min{i}"], *quartiles[c], moments[f"max{i}"]))
    schema = (
        "column_name string, count bigint, mean double, std double, min double, p25 double, "
        "p50 double, p75 double, max double"
    )
    return spark.createDataFrame(rows, schema)


def _distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct rows with their copy count and the number of distinct rows of
    their customer.  Copies collapse map-side before any shuffle, so even one
    row repeated a third of the table costs one row per partition; the
    per-customer version count is a second partial aggregation joined back
    on the customer, where adaptive execution splits a hot customer."""
    cols = list(SNAPSHOT_COLUMNS)
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies"))
    versions = distinct.groupBy(F.col("master_id").alias("_mid")).agg(F.count(F.lit(1)).alias("_versions"))
    return distinct.join(versions, distinct["master_id"].eqNullSafe(versions["_mid"]), "left").drop("_mid")


def deduplicate_snapshot(df: DataFrame) -> DataFrame:
    """One row per distinct row (null equals null) with its number of copies,
    flagging customers exported more than once with different figures."""
    return _distinct_rows(df).select(*SNAPSHOT_COLUMNS, "n_copies", (F.col("_versions") > 1).alias("has_conflict"))


def conflicting_ids(deduplicated: DataFrame) -> DataFrame:
    """Customer ids exported with different figures, for review."""
    return deduplicated.where(F.col("has_conflict")).select("master_id").distinct()


QUALITY_CHECKS = (
    "repeat_row",
    "conflicting_id",
    "null_order_channel",
    "null_categories",
    "empty_categories",
    "blank_channel_date",
    "bad_date",
    "last_before_first",
    "negative_spend",
    "bad_count",
)


def _bad_count(c):
    return F.coalesce((c < 0) | (c != F.floor(c)), F.lit(False))


def _as_rows(one_row: DataFrame, names) -> DataFrame:
    parts = [F.struct(F.lit(c).alias("check_name"), F.col(c).cast(T.LongType()).alias("failing_rows")) for c in names]
    return one_row.select(F.inline(F.array(*parts)))


def snapshot_quality_report(df: DataFrame) -> DataFrame:
    """Rows failing each data-quality check; all checks present, 0 included.

    Row-level checks are one aggregation; repeat and conflict counts come from
    the distinct rows.  Both are reshaped to one row per check and unioned.
    """
    first, last = try_parse_date(F.col("first_order_date")), try_parse_date(F.col("last_order_date"))
    online, offline = F.col("last_order_date_online"), F.col("last_order_date_offline")
    row_checks = df.agg(
        F.count_if(F.col("order_channel").isNull()).alias("null_order_channel"),
        F.count_if(F.col("interested_in_categories_12").isNull()).alias("null_categories"),
        F.count_if(F.col("interested_in_categories_12") == F.lit("[]")).alias("empty_categories"),
        F.count_if((online.isNotNull() & is_blank(online)) | (offline.isNotNull() & is_blank(offline))).alias(
            "blank_channel_date"
        ),
        F.count_if(
            is_bad_date(F.col("first_order_date")) | is_bad_date(F.col("last_order_date"))
            | is_bad_date(online) | is_bad_date(offline)
        ).alias("bad_date"),
        F.count_if(first.isNotNull() & last.isNotNull() & (last < first)).alias("last_before_first"),
        F.count_if(
            (F.col("customer_value_total_ever_offline") < 0) | (F.col("customer_value_total_ever_online") < 0)
        ).alias("negative_spend"),
        F.count_if(_bad_count(F.col(COUNT_COLUMNS[0])) | _bad_count(F.col(COUNT_COLUMNS[1]))).alias("bad_count"),
    )
    dup_checks = _distinct_rows(df).agg(
        F.coalesce(F.sum(F.col("n_copies") - F.lit(1)), F.lit(0)).alias("repeat_row"),
        F.coalesce(F.sum(F.when(F.col("_versions") > 1, F.col("n_copies"))), F.lit(0)).alias("conflicting_id"),
    )
    return _as_rows(dup_checks, QUALITY_CHECKS[:2]).unionByName(_as_rows(row_checks, QUALITY_CHECKS[2:]))
