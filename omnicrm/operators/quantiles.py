"""Exact quantiles, equal-probability bins and global ranks, distributed.

Spark's exact ``percentile`` aggregate keeps a count per distinct value and
merges them in one task: fine for day counts, not for money over a very large
customer base.  ``order_statistics`` instead finds the values at given sorted
positions by narrowing: approximate percentiles propose a band around each
wanted position, one aggregation counts how many rows fall below, inside and on
the band's ends, and once a band holds at most ``band_limit`` rows it is
sorted on its own.  Every step is an aggregation over the whole table; the
Spark driver only ever holds a few numbers per wanted position.  Heavy ties are
caught by the "on the end" counts, so a value shared by a third of all rows
costs nothing extra.

Quantiles interpolate linearly between order statistics: with sorted values
``v[0..n-1]``, ``Q(p) = v[i] + (h - i)(v[i+1] - v[i])`` for ``h = p(n-1)`` and
``i = floor(h)``.  A k-bin split puts a row in bin ``1 + #{j in 1..k-1 : x > Q(j/k)}``;
for values of the table itself that equals ``1 + #{j : x > v[floor(j(n-1)/k)]}``,
which is what ``QuantileEdges.bin`` evaluates -- exactly, with no rounding.

``global_rank`` numbers all rows 1..n in a total order with one range
repartition and no further shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omnicrm.storage import durable

DEFAULT_BAND_LIMIT = 200_000
APPROX_ACCURACY = 10_000
_MAX_ROUNDS = 12


def _lit(value) -> Column:
    return F.lit(value)


@dataclass
class _Band:
    column: str
    lo: object  # exclusive lower bound, None for unbounded
    hi: object  # exclusive upper bound, None for unbounded
    below: int  # rows with value <= lo
    size: int  # rows strictly between lo and hi

    def cond(self) -> Column:
        c = F.col(self.column)
        cond = c.isNotNull()
        if self.lo is not None:
            cond = cond & (c > _lit(self.lo))
        if self.hi is not None:
            cond = cond & (c < _lit(self.hi))
        return cond

    @property
    def key(self):
        return (self.column, self.lo, self.hi)


def order_statistics(
    df: DataFrame,
    value: str,
    positions: Sequence[int],
    *,
    n: int | None = None,
    band_limit: int = DEFAULT_BAND_LIMIT,
) -> dict[int, object]:
    """Values at 0-based sorted positions of the non-null ``value`` column.

    Exact.  Returns a dict from position to value, in the column's own type.
    """
    counts = None if n is None else {value: n}
    return order_statistics_many(df, {value: positions}, counts=counts, band_limit=band_limit)[value]


def order_statistics_many(
    df: DataFrame,
    positions: dict[str, Sequence[int]],
    *,
    counts: dict[str, int] | None = None,
    band_limit: int = DEFAULT_BAND_LIMIT,
) -> dict[str, dict[int, object]]:
    """Order statistics of several columns at once: every narrowing round and
    the final band sorts serve all columns in the same Spark jobs."""
    columns = list(positions)
    data = df.select(*columns)
    if counts is None or any(c not in counts for c in columns):
        row = data.agg(*[F.count(c).alias(c) for c in columns]).first()
        counts = {c: row[c] for c in columns}
    bands: dict[tuple, _Band] = {}
    for c in columns:
        for p in sorted(set(int(p) for p in positions[c])):
            if p < 0 or p >= counts[c]:
                raise ValueError(f"position {p} of {c} outside 0..{counts[c] - 1}")
            bands[(c, p)] = _Band(c, None, None, 0, counts[c])
    found: dict[tuple, object] = {}
    for _ in range(_MAX_ROUNDS):
        pending = [k for k in bands if k not in found]
        small = [k for k in pending if bands[k].size <= band_limit]
        if small:
            found.update(_pick_in_bands(data, {k: bands[k] for k in small}))
        large = [k for k in pending if k not in small]
        if not large:
            out: dict[str, dict[int, object]] = {c: {} for c in columns}
            for (c, p), v in found.items():
                out[c][p] = v
            return out
        bands.update(_narrow(data, {k: bands[k] for k in large}, found))
    raise RuntimeError(f"order statistics of {columns} did not converge")


def _narrow(data: DataFrame, bands: dict[tuple, _Band], found: dict[tuple, object]) -> dict[tuple, _Band]:
    """One narrowing round; records resolved positions in ``found`` and
    returns the narrower bands of the others."""
    delta = 3.0 / APPROX_ACCURACY
    probes, origins = [], []
    for (_, p), b in bands.items():
        rel = (p - b.below) / max(b.size - 1, 1)
        fr = [max(0.0, rel - delta), min(1.0, rel + delta)]
        # Percentiles are estimated in doubles, which can't tell large decimals
        # apart; distances from an end of the band become exact as it narrows.
        origin = b.lo if b.lo is not None else b.hi
        origins.append(origin if isinstance(origin, Decimal) else None)
        value = F.col(b.column) if origins[-1] is None else F.col(b.column) - _lit(origin)
        probes.append(F.percentile_approx(F.when(b.cond(), value), fr, APPROX_ACCURACY))
    approx = [got if origin is None else [origin + x for x in got] for got, origin in zip(data.agg(*probes).first(), origins)]
    cuts = {}
    counts = []
    for (key, b), got in zip(bands.items(), approx):
        lo, hi = got[0], got[1]
        cuts[key] = (lo, hi)
        c = F.col(b.column)
        counts += [
            F.count_if(c < _lit(lo)),
            F.count_if(c <= _lit(lo)),
            F.count_if(c < _lit(hi)),
            F.count_if(c <= _lit(hi)),
        ]
    got_counts = data.agg(*counts).first()
    for i, (key, b) in enumerate(bands.items()):
        p = key[1]
        lo, hi = cuts[key]
        lt_lo, le_lo, lt_hi, le_hi = got_counts[4 * i : 4 * i + 4]
        if lt_lo <= p < le_lo:
            found[key] = lo
        elif lt_hi <= p < le_hi:
            found[key] = hi
        elif p < lt_lo:
            bands[key] = _Band(b.column, b.lo, lo, b.below, lt_lo - b.below)
        elif le_lo <= p < lt_hi:
            bands[key] = _Band(b.column, lo, hi, le_lo, lt_hi - le_lo)
        else:
            bands[key] = _Band(b.column, hi, b.hi, le_hi, b.below + b.size - le_hi)
    return {k: b for k, b in bands.items() if k not in found}


def _pick_in_bands(data: DataFrame, bands: dict[tuple, _Band]) -> dict[tuple, object]:
    """Sort each small band on its own and read the wanted positions.

    Rows are tagged with every band they fall in; the sort key is a struct
    holding only the band's own column, so bands of different columns (and
    types) share one window."""
    distinct: dict[tuple, int] = {}
    band_list: list[_Band] = []
    for b in bands.values():
        if b.key not in distinct:
            distinct[b.key] = len(band_list)
            band_list.append(b)
    columns = list(dict.fromkeys(b.column for b in band_list))
    stride = max(b.size for b in band_list) + 1
    tags = F.array(*[F.when(b.cond(), F.lit(i)) for i, b in enumerate(band_list)])
    owner = F.array(*[F.lit(columns.index(b.column)) for b in band_list])
    tagged = data.select(*columns, F.explode(F.filter(tags, lambda t: t.isNotNull())).alias("_band"))
    own = F.element_at(owner, F.col("_band") + 1)
    sort_key = F.struct(*[F.when(own == F.lit(j), F.col(c)).alias(c) for j, c in enumerate(columns)])
    w = Window.partitionBy("_band").orderBy("_v")
    keys = {}
    for key, b in bands.items():
        i = distinct[b.key]
        keys[i * stride + (key[1] - b.below + 1)] = key
    rows = (
        tagged.select("_band", sort_key.alias("_v"))
        .withColumn("_key", F.col("_band") * F.lit(stride) + F.row_number().over(w))
        .where(F.col("_key").isin(list(keys)))
        .select("_key", "_v")
        .collect()
    )
    return {keys[r["_key"]]: r["_v"][keys[r["_key"]][0]] for r in rows}


#: Groups of at most so many rows are counted value by value without estimates.
SMALL_GROUP = 50_000


def of_group(group: Column, values: dict[int, Sequence], kind: str) -> Column:
    """The array that belongs to a row's group; groups are numbered from 0."""
    arrays = [F.array(*[F.lit(v).cast(kind) for v in values.get(g, ())]).cast(f"array<{kind}>") for g in range(max(values) + 1)]
    return F.element_at(F.array(*arrays), group + 1)


def grouped_bin_positions(
    df: DataFrame, group: str, columns: Sequence[str], k: int
) -> tuple[dict[int, int], dict[str, dict[int, dict[int, object]]]]:
    """The size of every group, and per column and group the values at the sorted
    positions that the edges of a k-bin split lie at or between.  Exact.

    ``group`` numbers the groups from 0; the columns hold no nulls.  One pass over the
    rows estimates for all groups where the edges lie.  One more for each column counts
    the values near them one by one, and the rows between only as a whole.
    """
    near = 3.0 / APPROX_ACCURACY
    probes = [min(1.0, max(0.0, j / k + side)) for j in range(k + 1) for side in (-near, near)]
    sketches = [F.percentile_approx(c, probes, APPROX_ACCURACY).alias(c) for c in columns]
    estimates = {row[group]: row for row in df.groupBy(group).agg(F.count("*").alias("_n"), *sketches).collect()}
    counts = {g: row["_n"] for g, row in estimates.items()}
    if not counts:
        return {}, {c: {} for c in columns}
    wanted = {g: sorted(_needed_positions(n, [Fraction(j, k) for j in range(k + 1)])[1]) for g, n in counts.items()}
    found = {}
    for c in columns:
        bands = {g: [*zip(row[c][::2], row[c][1::2])] if counts[g] > SMALL_GROUP else [] for g, row in estimates.items()}
        found[c] = _values_at(df, group, c, wanted, bands)
        missed = {g: [] for g in counts if len(found[c][g]) < len(wanted[g])}
        if missed:  # an estimate was too far off
            found[c].update(_values_at(df, group, c, {g: wanted[g] for g in missed}, missed))
    return counts, found


def _values_at(df: DataFrame, group: str, column: str, wanted: dict, bands: dict) -> dict[int, dict[int, object]]:
    """Values at sorted positions of each group, as far as they lie in its bands (none: anywhere)."""
    kind = df.schema[column].dataType.simpleString()
    value, g = F.col(column), F.col(group)
    lows, highs = ({k: [b[side] for b in of] for k, of in bands.items()} for side in (0, 1))
    below, above = of_group(g, lows, kind), of_group(g, highs, kind)
    # Bands may overlap.  Rows before, between and after them differ in how many begin below them.
    begun, ended = F.size(F.filter(below, lambda x: x <= value)), F.size(F.filter(above, lambda x: x < value))
    rows = df.where(g.isin(list(wanted))).select(group, value.alias("_v"), begun.alias("_begun"), ((begun > ended) | (F.size(below) == 0)).alias("_near"))
    tallies = rows.groupBy(group, "_near", F.when(F.col("_near"), F.col("_v")).alias("_value"), F.when(~F.col("_near"), F.col("_begun")).alias("_gap")).agg(
        F.count("*").alias("_rows"), F.min("_v").alias("_least")
    )
    upto = F.sum("_rows").over(Window.partitionBy(group).orderBy("_least").rowsBetween(Window.unboundedPreceding, 0))
    places = of_group(g, wanted, "bigint")
    hit = F.filter(places, lambda p: (p < F.col("_upto")) & (p >= F.col("_upto") - F.col("_rows")))
    found: dict[int, dict[int, object]] = {k: {} for k in wanted}
    for row in tallies.withColumn("_upto", upto).where("_near").select(group, "_value", hit.alias("_hit")).where(F.size("_hit") > 0).collect():
        found[row[group]].update(dict.fromkeys(row["_hit"], row["_value"]))
    return found


# ---------------------------------------------------------------------------
# Interpolated quantiles and bins


def _position_pair(p: Fraction, n: int) -> tuple[int, Fraction]:
    h = p * (n - 1)
    i = h.numerator // h.denominator
    return i, h - i


def _interpolate(lo, hi, frac: Fraction) -> Fraction:
    lo_f, hi_f = Fraction(lo), Fraction(hi)
    return lo_f + frac * (hi_f - lo_f)


def _needed_positions(n: int, fracs) -> tuple[list, set]:
    pairs = [_position_pair(p, n) for p in fracs]
    positions = set()
    for i, frac in pairs:
        positions.add(i)
        if frac and i + 1 < n:
            positions.add(i + 1)
    return pairs, positions


def _as_fraction(p) -> Fraction:
    return p if isinstance(p, Fraction) else Fraction(p).limit_denominator(10**9)


def interpolated_quantiles_many(
    df: DataFrame, probs: Sequence[float | Fraction], columns: Sequence[str], *, counts: dict[str, int] | None = None
) -> dict[str, list[float | None]]:
    """``Q(p)`` for each probability and column, all columns in the same jobs."""
    if counts is None:
        row = df.agg(*[F.count(c).alias(c) for c in columns]).first()
        counts = {c: row[c] for c in columns}
    fracs = [_as_fraction(p) for p in probs]
    plans, wanted = {}, {}
    for c in columns:
        if counts[c]:
            plans[c], wanted[c] = _needed_positions(counts[c], fracs)
    stats = order_statistics_many(df, wanted, counts=counts) if wanted else {}
    out = {}
    for c in columns:
        if not counts[c]:
            out[c] = [None for _ in probs]
            continue
        n = counts[c]
        values = []
        for i, frac in plans[c]:
            lo = stats[c][i]
            hi = stats[c][i + 1] if frac and i + 1 < n else lo
            values.append(float(_interpolate(lo, hi, frac)))
        out[c] = values
    return out


def interpolated_quantiles(
    df: DataFrame, value: str, probs: Sequence[float | Fraction], *, n: int | None = None
) -> tuple[int, list[float | None]]:
    """``Q(p)`` for each probability, over the non-null values; ``(n, qs)``."""
    if n is None:
        n = df.where(F.col(value).isNotNull()).count()
    return n, interpolated_quantiles_many(df, probs, [value], counts={value: n})[value]


class DuplicateEdgesError(ValueError):
    """Two quantile edges of a split are equal, so some bin would be empty."""


@dataclass(frozen=True)
class QuantileEdges:
    """Edges of a k-bin equal-probability split of one column."""

    column: str
    k: int
    n: int
    edges: tuple[float, ...]  # Q(0), Q(1/k), ..., Q(1)
    cuts: tuple[object, ...]  # v[floor(j(n-1)/k)] for j = 1..k-1, in the column's type
    duplicate: bool

    def bin(self, value: Column) -> Column:
        """1-based bin of each value; null stays null."""
        out = F.lit(1)
        for cut in self.cuts:
            out = out + (value > _lit(cut)).cast("int")
        return out


def quantile_edges_many(
    df: DataFrame, k: int, columns: Sequence[str], *, counts: dict[str, int] | None = None, strict: bool = True
) -> dict[str, QuantileEdges]:
    """Exact k-bin edges of several columns, all in the same Spark jobs.

    With ``strict`` two equal edges raise ``DuplicateEdgesError``.
    """
    if counts is None:
        row = df.agg(*[F.count(c).alias(c) for c in columns]).first()
        counts = {c: row[c] for c in columns}
    fracs = [Fraction(j, k) for j in range(k + 1)]
    plans, wanted = {}, {}
    for c in columns:
        if counts[c]:
            plans[c], wanted[c] = _needed_positions(counts[c], fracs)
    stats = order_statistics_many(df, wanted, counts=counts) if wanted else {}
    out = {}
    for c in columns:
        n = counts[c]
        if not n:
            out[c] = QuantileEdges(c, k, 0, (), (), False)
            continue
        pairs, st = plans[c], stats[c]
        exact = [_interpolate(st[i], st[i + 1] if frac else st[i], frac) for i, frac in pairs]
        duplicate = any(a == b for a, b in zip(exact, exact[1:]))
        if duplicate and strict:
            raise DuplicateEdgesError(f"{k}-bin quantile edges of {c} are not distinct: {[float(e) for e in exact]}")
        cuts = tuple(st[pairs[j][0]] for j in range(1, k))
        out[c] = QuantileEdges(c, k, n, tuple(float(e) for e in exact), cuts, duplicate)
    return out


def quantile_edges(df: DataFrame, value: str, k: int, *, n: int | None = None, strict: bool = True) -> QuantileEdges:
    """Exact k-bin edges of the non-null values of ``value``.

    With ``strict`` two equal edges raise ``DuplicateEdgesError``.
    """
    counts = None if n is None else {value: n}
    return quantile_edges_many(df, k, [value], counts=counts, strict=strict)[value]


def quantile_bin(df: DataFrame, value: str, labels: Sequence, *, out: str = "bin", label_out: str = "label") -> DataFrame:
    """Add the equal-probability bin of ``value`` (1..k) and its label."""
    edges = quantile_edges(df, value, len(labels))
    b = edges.bin(F.col(value))
    label_array = F.array(*[F.lit(lb) for lb in labels])
    return df.withColumn(out, b).withColumn(label_out, F.when(F.col(out).isNotNull(), F.element_at(label_array, F.col(out))))


# ---------------------------------------------------------------------------
# Global rank


def global_rank(df: DataFrame, order: Sequence[Column], *, out: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number every row 1..n in the given total order.

    Rows are range-partitioned on the full order (so ties on a leading column
    are split across partitions by the later ones) and sorted within each
    partition; the partitions are then cut from their lineage so that their
    contents cannot change.  A count per partition gives each partition's
    offset, and a row's rank is its offset plus its place in the partition.
    Only one count per partition reaches the Spark driver.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    ranged = durable(ranged)
    counts = {r["_part"]: r["n"] for r in ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, total = [], 0
    for part in range(max(counts, default=-1) + 1):
        offsets.append(total)
        total += counts.get(part, 0)
    if not offsets:
        return ranged.drop("_part", "_row").withColumn(out, F.lit(None).cast("long"))
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_part") + 1)
    within = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    return ranged.withColumn(out, offset + within + F.lit(1)).drop("_part", "_row")
