"""Profiles, value tiers and the value forecast on small tables with results worked out by hand."""

import pytest

from omnicrm.operators import cltv, profile, quantiles
from omnicrm.operators.models import PurchaseModel, SpendModel

FIGURES = "frequency bigint, recency_cltv_weekly double, T_weekly double, monetary_cltv_avg double"
FORECASTS = "exp_sales_3_month double, exp_sales_6_month double, exp_average_value double, cltv double"


@pytest.fixture(scope="module")
def forecast(spark):
    """Eight customers worth 10 to 80, one of them tied, and one without a value."""
    rows = [(f"c{i}", i, 1.0, 2.0, 5.0, 0.5, 1.0, 5.0, 10.0 * i) for i in range(1, 9)]
    rows += [("none", 1, None, None, None, None, None, None, None)]
    return cltv.add_tiers(spark.createDataFrame(rows, f"customer_id string, {FIGURES}, {FORECASTS}")).cache()


def test_tiers_are_quarters_of_those_with_a_value(forecast):
    tiers = {r.customer_id: r.cltv_segment for r in cltv.cltv_tiers(forecast.drop("cltv_segment")).collect()}
    assert tiers == {"c1": "D", "c2": "D", "c3": "C", "c4": "C", "c5": "B", "c6": "B", "c7": "A", "c8": "A", "none": None}


def test_tier_profile(forecast):
    found = {r.cltv_segment: r for r in cltv.cltv_tier_profile(forecast).collect()}
    assert set(found) == set("ABCD")
    assert (found["A"].cltv_count, found["A"].cltv_mean, found["A"].cltv_sum) == (2, 75.0, 150.0)
    assert (found["D"].frequency_count, found["D"].frequency_mean, found["D"].frequency_sum) == (2, 1.5, 3)
    assert (found["C"].exp_sales_3_month_mean, found["C"].exp_sales_6_month_sum) == (0.5, 2.0)


def test_top_by_value_breaks_ties_by_id(spark, forecast):
    tied = forecast.union(forecast.where("customer_id = 'c8'").replace({"c8": "a8"}, subset=["customer_id"]))
    top = cltv.top_by_cltv(tied, 3).orderBy("rank").collect()
    assert [(r["rank"], r.customer_id, r.cltv) for r in top] == [(1, "a8", 80.0), (2, "c8", 80.0), (3, "c7", 70.0)]
    assert cltv.top_by_cltv(forecast, 100).count() == 8  # the one without a value is left out


def test_column_profile(spark):
    table = spark.createDataFrame([(1, "a", None), (2, None, None), (None, None, None)], "n int, word string, nothing double")
    assert sorted(map(tuple, profile.column_profile(table).collect())) == [(1, "n", "int", 2), (2, "word", "string", 1), (3, "nothing", "double", 0)]


def test_describe_numeric(spark):
    table = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (9.0,), (None,)], "x double")
    found = [v for v in profile.describe_numeric(table, ["x"]).first() if v != "x"]
    # Count, mean, sample standard deviation ((9 + 4 + 0 + 25) / 3, rooted), least, quartiles, greatest.
    assert found == pytest.approx([4, 4.0, (38 / 3) ** 0.5, 1.0, 1.75, 3.0, 5.25, 9.0])


def test_forecast_with_given_models(spark):
    purchase, spend = PurchaseModel(r=1.0, alpha=10.0, a=1e-9, b=1.0), SpendModel(p=2.0, q=3.0, v=6.0)
    customers = [("one", 2, 10.0, 20.0, 12.0), ("two", 4, 30.0, 30.0, 30.0)]
    features = spark.createDataFrame(customers, f"customer_id string, {FIGURES}")
    found = {r.customer_id: r for r in cltv.forecast_from_features(features, purchase=purchase, spend=spend).table.collect()}
    for name, x, _, age, money in customers:
        # Hardly anyone leaves, so orders come at the rate (r + x) / (alpha + age) a week.
        rate = (1 + x) / (10 + age)
        assert found[name].exp_sales_3_month == pytest.approx(12 * rate, rel=1e-4)
        assert found[name].exp_sales_6_month == pytest.approx(24 * rate, rel=1e-4)
        # An order is worth p (v + x m) / (p x + q - 1).
        worth = 2 * (6 + x * money) / (2 * x + 2)
        assert found[name].exp_average_value == pytest.approx(worth)
        months = found[name].cltv / (rate * worth)  # weeks of orders left after discounting
        assert 24 < months < 26.1
    assert (found["one"].cltv_segment, found["two"].cltv_segment) == ("D", "A")


def test_missing_values_get_no_bin_label(spark):
    table = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    found = {r.x: (r.bin, r.label) for r in quantiles.quantile_bin(table, "x", ["low", "high"], out="bin", label_out="label").collect()}
    assert found == {1.0: (1, "low"), 2.0: (1, "low"), 3.0: (2, "high"), 4.0: (2, "high"), None: (None, None)}
