"""Model scoring against published-form vectors, laws, and fits against a
brute-force objective evaluated with Python's own log-gamma."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from omnicrm.operators import models as M
from omnicrm.operators.cltv import FEATURE_COLUMNS, score_customers

PURCHASE = M.PurchaseModel(r=0.243, alpha=4.414, a=0.793, b=2.426)
SPEND = M.SpendModel(p=6.25, q=3.74, v=15.44)
VECTORS = [
    (2, 30.43, 38.86, 12, 0.424115794),
    (2, 30.43, 38.86, 24, 0.802290127),
    (2, 30.43, 38.86, 39, 1.226028175),
    (1, 0.0, 2 / 7, 26.07, 2.849580354),
    (200, 50.0, 52.0, 26.07, 12.338225666),
]


def _one(spark, x, t, T, m=None):
    return spark.createDataFrame([(float(x), float(t), float(T), None if m is None else float(m))], "x double, t double, age double, m double")


@pytest.mark.parametrize("x,t,T,h,expected", VECTORS)
def test_expected_purchases(spark, x, t, T, h, expected):
    got = _one(spark, x, t, T).select(M.expected_purchases(PURCHASE, F.col("x"), F.col("t"), F.col("age"), h)).first()[0]
    assert got == pytest.approx(expected, rel=1e-8)


@pytest.mark.parametrize("x,alpha,h", [(0, 0.001, 24.0), (3, 0.001, 24.0), (1, 0.0002, 12.0), (0, 0.6, 12.0)])
def test_new_customers_under_a_tiny_alpha(spark, x, alpha, h):
    model = M.PurchaseModel(r=0.3, alpha=alpha, a=0.8, b=2.4)
    z = h / (alpha + h)
    n = np.arange(int(60 / -math.log(z)) + 100, dtype=float)
    A, B, C = model.a + model.b - 1 - model.r, model.a - 1, model.a + model.b - 1 + x
    series = 1 + np.exp(np.cumsum(np.log(z * (A + n) / (C + n) / (n + 1)) + np.log(np.abs(B + n)))).sum() * np.sign(B)
    alive = 1 / (1 + model.a / (model.b + x - 1)) if x else 1
    got = _one(spark, x, 0, 0).select(M.expected_purchases(model, F.col("x"), F.col("t"), F.col("age"), h)).first()[0]
    assert got == pytest.approx(alive * C / B * (1 - (1 - z) ** B * series), rel=1e-8)


def test_large_frequency_stays_finite(spark):
    got = _one(spark, 500, 1, 2).select(M.expected_purchases(PURCHASE, F.col("x"), F.col("t"), F.col("age"), 26.07)).first()[0]
    assert math.isfinite(got) and 0 <= got < 1e-30


def test_order_value_and_lifetime_value(spark):
    row = _one(spark, 2, 30.43, 38.86, 22.35).select(
        M.expected_order_value(SPEND, F.col("x"), F.col("m")),
        M.lifetime_value(PURCHASE, SPEND, F.col("x"), F.col("t"), F.col("age"), F.col("m")),
    ).first()
    assert row[0] == pytest.approx(24.663713911, rel=1e-8)
    assert row[1] == pytest.approx(20.600636130, rel=1e-8)


def test_no_discount_value_is_order_value_times_total_purchases(spark):
    df = _one(spark, 3, 20.0, 40.0, 50.0)
    c = [F.col(n) for n in ("x", "t", "age", "m")]
    row = df.select(
        M.lifetime_value(PURCHASE, SPEND, *c, discount_rate=0.0),
        M.expected_order_value(SPEND, c[0], c[3]) * M.expected_purchases(PURCHASE, *c[:3], 6 * 4.345),
    ).first()
    assert row[0] == pytest.approx(row[1], rel=1e-10)


def test_purchases_grow_with_horizon_and_alive_is_a_probability(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(200):
        T = rng.uniform(1, 100)
        rows.append((float(rng.randint(0, 40)), rng.uniform(0, T), T))
    df = spark.createDataFrame(rows, "x double, t double, age double")
    c = [F.col("x"), F.col("t"), F.col("age")]
    out = df.select(
        M.expected_purchases(PURCHASE, *c, 12).alias("e12"),
        M.expected_purchases(PURCHASE, *c, 24).alias("e24"),
        M.probability_alive(PURCHASE, *c).alias("p"),
    ).collect()
    for r in out:
        assert 0 <= r["e12"] <= r["e24"]
        assert 0 < r["p"] <= 1


def test_invalid_rows_score_null(spark):
    df = spark.createDataFrame([(None, 1.0, 2.0), (1.0, 3.0, 2.0), (1.0, -1.0, 2.0)], "x double, t double, age double")
    out = df.select(M.expected_purchases(PURCHASE, F.col("x"), F.col("t"), F.col("age"), 12)).collect()
    assert all(r[0] is None for r in out)


def _bgnbd_objective(theta, rows, penalty):
    r, A, a, b = np.exp(theta)
    total = 0.0
    for x, t, T in rows:
        u = -(r + x) * math.log(A + T)
        ll = (math.lgamma(r + x) - math.lgamma(r) + r * math.log(A) + math.lgamma(a + b) + math.lgamma(b + x)
              - math.lgamma(b) - math.lgamma(a + b + x))
        if x > 0:
            w = math.log(a) - math.log(b + x - 1) - (r + x) * math.log(A + t)
            top = max(u, w)
            ll += top + math.log(math.exp(u - top) + math.exp(w - top))
        else:
            ll += u
        total += ll
    return -total / len(rows) + penalty * float(np.sum(np.exp(theta) ** 2))


def test_purchase_fit_is_the_penalised_optimum(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(300):
        T = float(rng.randint(5, 100))
        x = rng.choice([0, 0, 1, 2, 3, 5, 8])
        t = 0.0 if x == 0 else float(rng.randint(0, int(T)))
        rows.append((x, t, T))
    df = spark.createDataFrame([(int(x), t, T) for x, t, T in rows], "frequency long, recency_cltv_weekly double, T_weekly double")
    fit = M.fit_purchase_model(df)
    assert fit.n_customers == 300
    s = max(T for _, _, T in rows)
    scaled = [(x, t / s, T / s) for x, t, T in rows]
    best = np.log([fit.r, fit.alpha / s, fit.a, fit.b])
    f0 = _bgnbd_objective(best, scaled, M.PURCHASE_PENALTY)
    for j in range(4):
        for step in (1e-3, -1e-3):
            moved = best.copy()
            moved[j] += step
            assert _bgnbd_objective(moved, scaled, M.PURCHASE_PENALTY) >= f0 - 1e-12


def test_spend_fit_is_the_penalised_optimum(spark):
    rng = random.Random(8)
    rows = [(rng.randint(1, 9), round(rng.uniform(5, 80), 2)) for _ in range(300)]
    df = spark.createDataFrame([(x, m) for x, m in rows], "frequency long, monetary_cltv_avg double")
    fit = M.fit_spend_model(df)

    def objective(theta):
        p, q, v = np.exp(theta)
        total = 0.0
        for x, m in rows:
            total += (math.lgamma(p * x + q) - math.lgamma(p * x) - math.lgamma(q) + q * math.log(v)
                      + (p * x - 1) * math.log(m) + p * x * math.log(x) - (p * x + q) * math.log(x * m + v))
        return -total / len(rows) + M.SPEND_PENALTY * float(np.sum(np.exp(theta) ** 2))

    best = np.log([fit.p, fit.q, fit.v])
    f0 = objective(best)
    for j in range(3):
        for step in (1e-3, -1e-3):
            moved = best.copy()
            moved[j] += step
            assert objective(moved) >= f0 - 1e-12


def test_fit_without_valid_customers_fails_with_the_count(spark):
    df = spark.createDataFrame([(0, None), (2, -1.0)], "frequency long, monetary_cltv_avg double")
    with pytest.raises(M.NoValidCustomersError, match="2 rows are invalid"):
        M.fit_spend_model(df)


def test_grouped_fits_match_single_fits(spark):
    rng = random.Random(9)
    rows = [("g1" if i % 2 else "g2", rng.randint(1, 9), round(rng.uniform(5, 80), 2)) for i in range(200)]
    df = spark.createDataFrame(rows, "g string, frequency long, monetary_cltv_avg double")
    grouped = M.fit_spend_models(df, by="g")
    for g in ("g1", "g2"):
        single = M.fit_spend_model(df.where(F.col("g") == g))
        assert grouped[g].p == pytest.approx(single.p, rel=1e-6)
        assert grouped[g].v == pytest.approx(single.v, rel=1e-6)


def _assert_derivatives(evaluate, objective, theta):
    """Value against ``objective``; gradient and Hessian against differences of value and gradient."""
    f, g, H = evaluate({None: theta})[None]
    assert f == pytest.approx(objective(theta), rel=1e-11)
    for j in range(len(theta)):
        step = 1e-5 * np.eye(len(theta))[j]
        assert g[j] == pytest.approx((objective(theta + step) - objective(theta - step)) / 2e-5, abs=1e-7)
        up, down = (evaluate({None: theta + side * step})[None][1] for side in (1, -1))
        assert H[:, j] == pytest.approx((up - down) / 2e-5, abs=1e-7)


def test_one_pass_gives_value_gradient_and_hessian_of_the_purchase_fit(spark):
    rows = [(0.0, 0.0, 0.4), (1.0, 0.0, 0.9), (2.0, 0.3, 0.5), (7.0, 0.8, 1.0), (40.0, 0.1, 1.0)]
    df = spark.createDataFrame([(0, *row, 1.0) for row in rows], "_problem int, x double, tx double, age double, _w double")
    parts = [(df, M._purchase_time_terms()), (df, M._purchase_count_terms())]
    evaluate = M._likelihood(parts, ["r", "alpha", "a", "b"], 0.01, {None: 5.0})
    _assert_derivatives(evaluate, lambda theta: _bgnbd_objective(theta, rows, 0.01), np.array([-0.5, 0.3, -0.2, 0.6]))


def test_one_pass_gives_value_gradient_and_hessian_of_the_spend_fit(spark):
    rows = [(1.0, 12.5), (3.0, 40.0), (9.0, 7.25)]
    df = spark.createDataFrame([(0, x, m, math.log(m), 1.0) for x, m in rows], "_problem int, x double, m double, log_m double, _w double")

    def objective(theta):
        p, q, v = np.exp(theta)
        total = sum(math.lgamma(p * x + q) - math.lgamma(p * x) - math.lgamma(q) + q * math.log(v) + (p * x - 1) * math.log(m)
                    + p * x * math.log(x) - (p * x + q) * math.log(x * m + v) for x, m in rows)
        return -total / len(rows) + 0.01 * float(np.sum(np.exp(theta) ** 2))

    parts = [(df, M._spend_value_terms()), (df, M._spend_count_terms())]
    _assert_derivatives(M._likelihood(parts, ["p", "q", "v"], 0.01, {None: 3.0}), objective, np.array([0.4, 0.2, 0.7]))


def test_forecasts_of_a_batch_equal_those_of_each_customer_alone(spark):
    model = M.PurchaseModel(r=0.3, alpha=0.4, a=0.8, b=2.4)
    rows = [(3.0, 10.0, 50.0), (0.0, 0.0, 0.1), (1.0, 5.0, 2.0), (None, 1.0, 2.0), (2.0, 1.0, 4.0), (0.0, 0.0, 900.0), (5.0, 0.1, 0.2)]
    df = spark.createDataFrame(rows, "x double, t double, age double")
    c = [F.col(n) for n in ("x", "t", "age")]
    together = df.coalesce(1).select(*M.expected_purchases_at(model, *c, [0, 4, 26])).collect()
    for row, got in zip(rows, together):
        alone = spark.createDataFrame([row], df.schema)
        for h, value in zip((0, 4, 26), got):
            expected = alone.select(M.expected_purchases(model, *c, h)).first()[0]
            assert value == (None if expected is None else pytest.approx(expected, rel=1e-12))
    assert [row[1] is None for row in together] == [False, False, True, True, False, False, False]


def _forecast_calls(df) -> int:
    """How often a plan has the expected purchases of a customer computed."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return sum(line.split("], [")[0].count("if_alive(") for line in plan.splitlines() if "ArrowEvalPython" in line)


def test_lifetime_value_forecasts_all_months_in_one_call(spark):
    df = _one(spark, 2, 30.43, 38.86, 22.35)
    assert _forecast_calls(df.select(M.lifetime_value(PURCHASE, SPEND, *[F.col(n) for n in ("x", "t", "age", "m")]))) == 1


def test_scoring_forecasts_both_horizons_in_one_call(spark):
    features = spark.createDataFrame([("c1", 2, 30.43, 38.86, 22.35)], ", ".join(f"{c} {t}" for c, t in zip(FEATURE_COLUMNS, ("string", "long", *["double"] * 3))))
    assert _forecast_calls(score_customers(features, PURCHASE, None)) == 1
