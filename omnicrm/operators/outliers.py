"""Outlier fences and capping of the order-count and spend columns.

The fences are the 1st and 99th percentiles widened by 1.5 times their
distance.  Capping replaces a value strictly outside its fences with the fence
rounded half to even to a whole number, so capped counts stay whole; no row is
dropped.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnicrm.operators.quantiles import APPROX_ACCURACY, interpolated_quantiles_many
from omnicrm.sources.snapshot import MEASURE_COLUMNS

LOW_PROB = 0.01
HIGH_PROB = 0.99
WIDTH = 1.5


@dataclass(frozen=True)
class Fence:
    column_name: str
    q_low: float | None
    q_high: float | None

    @property
    def width(self) -> float | None:
        return None if self.q_low is None else self.q_high - self.q_low

    @property
    def low_fence(self) -> float | None:
        return None if self.q_low is None else self.q_low - WIDTH * self.width

    @property
    def up_fence(self) -> float | None:
        return None if self.q_low is None else self.q_high + WIDTH * self.width


def compute_fences(
    df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS, *, low: float = LOW_PROB, high: float = HIGH_PROB
) -> list[Fence]:
    """Exact fences of each column over all rows, nulls skipped; all columns
    share the same Spark jobs."""
    qs = interpolated_quantiles_many(df, [low, high], list(columns))
    return [Fence(c, *qs[c]) for c in columns]


def approx_fences(
    df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS, *, low: float = LOW_PROB, high: float = HIGH_PROB,
    accuracy: int = APPROX_ACCURACY,
) -> list[Fence]:
    """Fences from approximate percentiles (rank error at most n/accuracy),
    all columns in one aggregation."""
    row = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), [low, high], accuracy).alias(c) for c in columns]
    ).first()
    return [Fence(c, *(row[c] if row[c] is not None else (None, None))) for c in columns]


def fences_frame(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    rows = [(f.column_name, f.q_low, f.q_high, f.low_fence, f.up_fence) for f in fences]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, q_low double, q_high double, low_fence double, up_fence double"
    )


def outlier_fences(df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS) -> DataFrame:
    """One row per column: q_low, q_high, low_fence, up_fence."""
    return fences_frame(df, compute_fences(df, columns))


def approx_outlier_fences(df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS) -> DataFrame:
    return fences_frame(df, approx_fences(df, columns))


def cap_outliers(df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS, fences: Sequence[Fence] | None = None) -> DataFrame:
    """Replace values outside their fences with the whole-number rounded fence."""
    if fences is None:
        fences = compute_fences(df, columns)
    capped = {}
    for f in fences:
        if f.q_low is None:
            continue
        c = F.col(f.column_name)
        lo, hi = float(round(f.low_fence)), float(round(f.up_fence))
        capped[f.column_name] = (
            F.when(c < F.lit(f.low_fence), F.lit(lo).cast(df.schema[f.column_name].dataType))
            .when(c > F.lit(f.up_fence), F.lit(hi).cast(df.schema[f.column_name].dataType))
            .otherwise(c)
        )
    return df.withColumns(capped)
