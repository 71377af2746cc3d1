"""Exact order statistics, quantile bins and global ranks against brute force."""

import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from omnicrm.operators import quantiles
from omnicrm.operators.history import monthly_segment_history
from omnicrm.operators.quantiles import (
    DuplicateEdgesError,
    global_rank,
    interpolated_quantiles,
    order_statistics,
    quantile_edges,
)
from omnicrm.operators.rfm import rank_score


def _frame(spark, values, kind="double"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"id int, v {kind}")


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_order_statistics_match_sorting_with_narrowing(spark, seed):
    rng = random.Random(seed)
    # A heavy tie holding a third of the rows, a spread, and some nulls.
    values = [0.0] * 700 + [round(rng.uniform(-50, 500), 2) for _ in range(1400)] + [None] * 30
    rng.shuffle(values)
    df = _frame(spark, values)
    data = sorted(v for v in values if v is not None)
    positions = [0, 1, 350, 699, 700, 701, 1000, len(data) // 2, len(data) - 2, len(data) - 1]
    got = order_statistics(df, "v", positions, band_limit=40)
    assert got == {p: data[p] for p in positions}


def test_order_statistics_on_money(spark):
    rng = random.Random(7)
    values = [Decimal(rng.randint(-500, 90000)) / 100 for _ in range(900)]
    df = _frame(spark, values, "decimal(18,2)")
    data = sorted(values)
    positions = [0, 5, 449, 450, 898, 899]
    assert order_statistics(df, "v", positions, band_limit=25) == {p: data[p] for p in positions}


def test_interpolated_quartiles(spark):
    _, qs = interpolated_quantiles(_frame(spark, [1.0, 2.0, 3.0, 4.0]), "v", [0.25, 0.5, 0.75])
    assert qs == [1.75, 2.5, 3.25]


def test_value_on_an_edge_takes_the_lower_bin(spark):
    df = _frame(spark, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0])
    edges = quantile_edges(df, "v", 5)
    bins = [r["b"] for r in df.orderBy("id").select(edges.bin(F.col("v")).alias("b")).collect()]
    assert bins == [1, 1, 2, 3, 4, 5]


def test_ties_share_a_bin_and_null_stays_null(spark):
    df = _frame(spark, [1.0, 2.0, 2.0, 2.0, 3.0, 4.0, None])
    edges = quantile_edges(df, "v", 2)
    bins = [r["b"] for r in df.orderBy("id").select(edges.bin(F.col("v")).alias("b")).collect()]
    assert bins == [1, 1, 1, 1, 2, 2, None]


def test_duplicate_edges_fail(spark):
    with pytest.raises(DuplicateEdgesError):
        quantile_edges(_frame(spark, [1.0, 1.0, 1.0, 1.0, 2.0]), "v", 5)


def test_bins_match_interpolated_edges_brute_force(spark):
    rng = random.Random(11)
    values = [float(rng.randint(0, 60)) for _ in range(300)]
    df = _frame(spark, values)
    edges = quantile_edges(df, "v", 5)
    data = sorted(values)
    n = len(data)

    def q(p):
        h = Fraction(p) * (n - 1)
        i = int(h)
        return Fraction(data[i]) + (h - i) * (Fraction(data[min(i + 1, n - 1)]) - Fraction(data[i]))

    cuts = [q(Fraction(j, 5)) for j in range(1, 5)]
    expected = [1 + sum(Fraction(v) > c for c in cuts) for v in values]
    got = [r["b"] for r in df.orderBy("id").select(edges.bin(F.col("v")).alias("b")).collect()]
    assert got == expected


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_global_rank_is_the_sorted_position(spark, partitions):
    rng = random.Random(partitions)
    rows = [(f"c{i:04d}", rng.choice([1, 1, 1, 2, 3, 5, 8])) for i in range(500)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "customer_id string, f long").repartition(5)
    ranked = global_rank(df, [F.col("f").asc(), F.col("customer_id").asc()], partitions=partitions)
    got = {r["customer_id"]: r["rank"] for r in ranked.collect()}
    expected = {cid: k + 1 for k, (cid, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert got == expected


def test_seven_equal_frequencies_score_by_rank(spark):
    df = spark.createDataFrame([(k,) for k in range(1, 8)], "k long")
    scores = [r["s"] for r in df.orderBy("k").select(rank_score(F.col("k"), 7).alias("s")).collect()]
    assert scores == [1, 1, 2, 3, 4, 5, 5]


@pytest.mark.parametrize("near", [10_000, 10])
def test_bin_edges_of_many_groups_equal_sorting(spark, monkeypatch, near):
    # With few steps the estimates miss some positions, which must be found all the same.
    monkeypatch.setattr(quantiles, "SMALL_GROUP", 40)
    monkeypatch.setattr(quantiles, "APPROX_ACCURACY", near)
    rng = random.Random(4)
    groups = {g: [rng.choice([7, rng.randrange(10**6)]) for _ in range(n)] for g, n in enumerate([1, 2, 39, 400, 3000])}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g int, v long")
    counts, found = quantiles.grouped_bin_positions(df, "g", ["v"], 5)
    assert counts == {g: len(values) for g, values in groups.items()}
    for g, values in groups.items():
        last = len(values) - 1
        assert set(found["v"][g]) >= {j * last // 5 for j in range(6)}
        assert found["v"][g] == {p: sorted(values)[p] for p in found["v"][g]}


def test_history_of_an_empty_log(spark):
    completed = spark.createDataFrame([], "master_id string, order_date date, amount decimal(18,2)")
    assert monthly_segment_history(completed).count() == 0
