"""Customer clusters: k-means over recency, frequency and spend.

Starting centres come from a bounded sample, on which many random starts are tried
out.  The best one is then moved over all customers, one aggregation a step, until
no customer changes cluster.  Customers with equal figures are one weighted row, so
a step reads far less than the customer table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omnicrm.storage import durable

FEATURES = ("recency", "frequency", "monetary")
#: Distinct customer figures in the sample, and random starts tried on it.
SAMPLE_ROWS, STARTS = 20_000, 24


def _raw_features() -> dict[str, Column]:
    amount = lambda c: F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))
    return {"recency": F.coalesce(F.col("recency").cast("double"), F.lit(0.0)), "frequency": amount("frequency"), "monetary": amount("monetary")}


@dataclass(frozen=True)
class ClusterModel:
    """Cluster centres in scaled features, from cluster 1 on, and the scaling."""

    means: tuple[float, ...]
    deviations: tuple[float, ...]
    centres: tuple[tuple[float, ...], ...]

    def features(self) -> list[Column]:
        """Recency, and the logarithms of frequency and spend, scaled; a feature without spread is 0."""
        return [(c - m) / d if d else F.lit(0.0) for c, m, d in zip(_raw_features().values(), self.means, self.deviations)]

    def cluster(self) -> Column:
        """The number of the nearest centre, the first of equally near ones."""
        return nearest(self.features(), self.centres)

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(0, "mean", *self.means), (0, "deviation", *self.deviations), *((k + 1, "centre", *c) for k, c in enumerate(self.centres))]
        return spark.createDataFrame(rows, "cluster int, kind string, recency double, frequency double, monetary double")

    @classmethod
    def of_table(cls, table: DataFrame) -> ClusterModel:
        rows = table.orderBy("cluster").collect()
        of = lambda kind: tuple(tuple(r[f] for f in FEATURES) for r in rows if r["kind"] == kind)
        return cls(of("mean")[0], of("deviation")[0], of("centre"))


def nearest(features: list[Column], centres: tuple[tuple[float, ...], ...]) -> Column:
    distances = [reduce(lambda a, b: a + b, ((f - F.lit(c)) * (f - F.lit(c)) for f, c in zip(features, centre))) for centre in centres]
    return F.array_position(F.array(*distances), F.array_min(F.array(*distances))).cast("int")


def sample_centres(points: np.ndarray, weights: np.ndarray, k: int, seed: int) -> np.ndarray:
    """The best centres of several k-means runs over weighted points, each started
    from points drawn by their squared distance to the centres before."""
    rng, best, least = np.random.default_rng(seed), None, np.inf
    squares = lambda centres: ((points[:, None, :] - centres[None]) ** 2).sum(axis=2)
    for _ in range(STARTS):
        centres = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while len(centres) < k:
            chance = squares(centres).min(axis=1) * weights
            centres = np.vstack([centres, points[rng.choice(len(points), p=chance / chance.sum())]])
        for _ in range(100):
            own = squares(centres).argmin(axis=1)
            size = np.bincount(own, weights, k)
            sums = np.stack([np.bincount(own, weights * x, k) for x in points.T], axis=1)
            moved = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
            if np.allclose(moved, centres, atol=1e-9):
                break
            centres = moved
        cost = (squares(centres).min(axis=1) * weights).sum()
        if cost < least:
            best, least = centres, cost
    return best


def fit_clusters(metrics: DataFrame, k: int = 5, *, seed: int = 1, max_steps: int = 100) -> ClusterModel:
    """Fit ``k`` clusters to a table of ``recency``, ``frequency`` and ``monetary``.

    Clusters are numbered by mean spend from highest to lowest.  With fewer than
    ``k`` different customers there are fewer clusters.  Missing figures count as 0,
    and so do negative order counts and spends.
    """
    raw = durable(
        metrics.select(*(c.alias(f) for f, c in _raw_features().items()), F.coalesce(F.col("monetary").cast("double"), F.lit(0.0)).alias("spend"))
        .groupBy(*FEATURES).agg(F.count("*").alias("n"), F.sum("spend").alias("spend"))
    )
    # Sums over weighted rows; the spread is taken around the mean, so that it stays exact for large values.
    total = lambda c: F.sum(F.col("n") * c)
    count, *sums = raw.agg(F.sum("n"), *(total(F.col(f)) for f in FEATURES)).first()
    if not count:
        return ClusterModel((0.0,) * 3, (0.0,) * 3, ((0.0,) * 3,))
    means = tuple(s / count for s in sums)
    spreads = raw.agg(*(total((F.col(f) - m) * (F.col(f) - m)) for f, m in zip(FEATURES, means))).first()
    deviations = tuple((s / (count - 1)) ** 0.5 if count > 1 and s > 1e-18 * count else 0.0 for s in spreads)
    scaled = [((F.col(f) - m) / d if d else F.lit(0.0)).alias(f) for f, m, d in zip(FEATURES, means, deviations)]
    points = durable(raw.select(*scaled, "n", "spend"))

    sample = points.orderBy(F.xxhash64(F.lit(seed), *FEATURES)).limit(SAMPLE_ROWS).select(*FEATURES, "n").toPandas()
    k = min(k, len(sample.drop_duplicates(list(FEATURES))))
    centres = tuple(map(tuple, sample_centres(sample[list(FEATURES)].to_numpy(), sample["n"].to_numpy(float), k, seed).tolist()))
    columns = [F.col(f) for f in FEATURES]
    for _ in range(max_steps):
        parts = points.groupBy(nearest(columns, centres).alias("cluster")).agg(*((total(c) / F.sum("n")) for c in columns), (F.sum("spend") / F.sum("n")).alias("spend"))
        found = {r[0]: (tuple(r[1:4]), r[4]) for r in parts.collect()}
        moved = [found[c + 1][0] if c + 1 in found else None for c in range(k)]
        if None in moved:  # a centre that no customer is nearest to starts again at the customer farthest from all
            gap = F.array_min(F.array(*(reduce(lambda a, b: a + b, ((x - F.lit(y)) ** 2 for x, y in zip(columns, m))) for m in moved if m)))
            farthest = tuple(points.orderBy(gap.desc(), *FEATURES).select(*FEATURES).first())
            moved[moved.index(None)] = farthest
            moved = [m if m else c for m, c in zip(moved, centres)]
        still = np.allclose(moved, centres, rtol=0, atol=1e-9)
        centres = tuple(moved)
        if still:
            break
    order = sorted(range(k), key=lambda c: (-found[c + 1][1] if c + 1 in found else 0.0, c))
    return ClusterModel(means, deviations, tuple(centres[c] for c in order))
