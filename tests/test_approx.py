"""Approximate RFM scores and fences stay within their stated rank tolerance
of the exact ones."""

import pytest
from pyspark.sql import functions as F

from omnicrm.operators import approx, outliers, prepare, rfm
from omnicrm.sources import tables


@pytest.fixture(scope="module")
def metrics(spark, sf001):
    return rfm.rfm_metrics(prepare.prepare_customers(tables.snapshot(spark, sf001))).cache()


def test_approx_scores_differ_only_near_edges(metrics):
    exact = {r["customer_id"]: r for r in rfm.rfm_scores(metrics).collect()}
    rough = {r["customer_id"]: r for r in approx.approx_rfm_segmentation(metrics).collect()}
    assert set(exact) == set(rough)
    n = len(exact)
    tolerance = max(1, int(0.001 * n)) + 1
    for measure, score in (("recency", "recency_score"), ("monetary", "monetary_score")):
        ordered = sorted(r[measure] for r in exact.values())
        edges = [ordered[(j * (n - 1)) // 5] for j in range(1, 5)]
        for cid, e in exact.items():
            diff = abs(e[score] - rough[cid][score])
            assert diff <= 1
            if diff:
                v = e[measure]
                pos = ordered.index(v)
                assert min(abs(pos - ordered.index(x)) for x in edges) <= tolerance
    for cid, e in exact.items():
        assert abs(e["frequency_score"] - rough[cid]["frequency_score"]) <= 1
        assert rough[cid]["RF_SCORE"] == f"{rough[cid]['recency_score']}{rough[cid]['frequency_score']}"


def test_approx_fences_are_near_exact_positions(spark, sf001):
    raw = tables.snapshot(spark, sf001)
    for f in outliers.approx_fences(raw):
        values = sorted(r[0] for r in raw.select(f.column_name).where(F.col(f.column_name).isNotNull()).collect())
        n = len(values)
        for q, p in ((f.q_low, 0.01), (f.q_high, 0.99)):
            target = p * (n - 1)
            lo = sum(v < q for v in values)
            hi = sum(v <= q for v in values) - 1
            assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1
        assert f.low_fence == pytest.approx(f.q_low - 1.5 * (f.q_high - f.q_low))
