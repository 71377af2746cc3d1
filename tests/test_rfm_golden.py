"""Fifteen hand-made customers covering all ten segments, tied frequency
ranks at bin edges, substring category matches, empty and null interests.
All rows are made up for the test."""

import pytest

from omnicrm.operators import audiences, prepare, rfm
from omnicrm.sources.snapshot import RAW_SCHEMA

GOLDEN = [
    ("c01", "Android", "Offline", "2019-03-01", "2020-06-10", "2019-03-01", "2020-06-10", 1.0, 1.0, 40.00, 60.50, "[ERKEK]"),
    ("c02", "iOS", "iOS", "2018-07-12", "2020-07-15", "2020-07-15", "2019-09-09", 3.0, 1.0, 90.00, 330.00, "[ERKEK]"),
    ("c03", "Desktop", "Desktop", "2017-01-20", "2020-08-20", "2020-08-20", "2020-02-02", 7.0, 2.0, 210.00, 990.25, "[COCUK, KADIN]"),
    ("c04", "Mobile", "Offline", "2019-11-11", "2020-10-01", "2020-03-03", "2020-10-01", 2.0, 1.0, 75.00, 185.00, "[COCUK_PROMO]"),
    ("c05", "Android", "Android", "2018-02-14", "2020-11-05", "2020-11-05", "2019-12-24", 4.0, 2.0, 160.00, 540.00, "[KADIN]"),
    ("c06", "Offline", "Offline", "2016-05-05", "2020-12-10", "2020-06-06", "2020-12-10", 4.0, 8.0, 1100.00, 450.75, "[]"),
    ("c07", "iOS", "iOS", "2020-01-10", "2021-01-15", "2021-01-15", "2020-08-08", 2.0, 1.0, 110.00, 230.00, "[SPOR]"),
    ("c08", "Android", "Offline", "2019-06-18", "2021-02-01", "2020-10-10", "2021-02-01", 2.0, 2.0, 260.00, 220.00, "[KADIN]"),
    ("c09", "Desktop", "Desktop", "2018-09-30", "2021-02-20", "2021-02-20", "2020-04-04", 6.0, 1.0, 95.00, 785.00, "[KADIN, SPOR]"),
    ("c10", "Mobile", "Offline", "2020-12-01", "2021-03-15", "2020-12-01", "2021-03-15", 1.0, 1.0, 80.00, 70.00, "[COCUK]"),
    ("c11", "Android", "Android", "2019-10-08", "2021-04-01", "2021-04-01", "2020-11-11", 4.0, 1.0, 120.00, 490.00, "[ERKEK, KADIN]"),
    ("c12", "iOS", "iOS", "2019-04-22", "2021-04-20", "2021-04-20", "2021-01-01", 3.0, 2.0, 200.00, 350.00, None),
    ("c13", "Android", "Offline", "2021-04-25", "2021-05-10", "2021-04-25", "2021-05-10", 1.0, 1.0, 500.00, 450.00, "[ERKEK]"),
    ("c14", "Mobile", "Offline", "2021-02-02", "2021-05-20", "2021-02-02", "2021-05-20", 1.0, 1.0, 99.99, 100.00, "[ERKEK]"),
    ("c15", "Android", "Android", "2017-08-17", "2021-05-30", "2021-05-30", "2021-03-03", 16.0, 4.0, 600.00, 2400.00, "[ERKEK, KADIN]"),
]

EXPECTED = {
    "c01": (356, 2, "100.50", "111", "hibernating"),
    "c02": (321, 4, "420.00", "132", "at_Risk"),
    "c03": (285, 9, "1200.25", "155", "cant_loose"),
    "c04": (243, 3, "260.00", "222", "hibernating"),
    "c05": (208, 6, "700.00", "244", "at_Risk"),
    "c06": (173, 12, "1550.75", "255", "cant_loose"),
    "c07": (137, 3, "340.00", "322", "about_to_sleep"),
    "c08": (120, 4, "480.00", "333", "need_attention"),
    "c09": (101, 7, "880.00", "344", "loyal_customers"),
    "c10": (78, 2, "150.00", "411", "promising"),
    "c11": (61, 5, "610.00", "433", "potential_loyalists"),
    "c12": (42, 5, "550.00", "443", "loyal_customers"),
    "c13": (22, 2, "950.00", "514", "new_customers"),
    "c14": (12, 2, "199.99", "521", "potential_loyalists"),
    "c15": (2, 20, "3000.00", "555", "champions"),
}


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(GOLDEN, RAW_SCHEMA)


@pytest.fixture(scope="module")
def scored(raw):
    return rfm.rfm_segmentation(prepare.prepare_customers(raw)).collect()


def test_golden_scores_and_segments(scored):
    got = {
        r["customer_id"]: (r["recency"], r["frequency"], f"{r['monetary']:.2f}", r["RFM_SCORE"], r["segment"])
        for r in scored
    }
    assert got == EXPECTED


def test_analysis_date_is_two_days_after_latest_order(raw):
    assert str(prepare.analysis_date(prepare.prepare_customers(raw))) == "2021-06-01"


def test_audiences(spark, raw, scored):
    table = spark.createDataFrame(scored)
    new_brand = sorted(r["master_id"] for r in audiences.new_brand_audience(raw, table).collect())
    discount = sorted(r["master_id"] for r in audiences.discount_audience(raw, table).collect())
    assert new_brand == ["c09", "c15"]
    assert discount == ["c01", "c03", "c04", "c13"]


def test_all_25_codes_map_to_the_grid(spark):
    grid = {
        1: ["hibernating", "hibernating", "at_Risk", "at_Risk", "cant_loose"],
        2: ["hibernating", "hibernating", "at_Risk", "at_Risk", "cant_loose"],
        3: ["about_to_sleep", "about_to_sleep", "need_attention", "loyal_customers", "loyal_customers"],
        4: ["promising", "potential_loyalists", "potential_loyalists", "loyal_customers", "loyal_customers"],
        5: ["new_customers", "potential_loyalists", "potential_loyalists", "champions", "champions"],
    }
    codes = [(f"{r}{f}",) for r in range(1, 6) for f in range(1, 6)] + [("66",), (None,)]
    df = spark.createDataFrame(codes, "RF_SCORE string")
    got = {r["RF_SCORE"]: r["segment"] for r in rfm.assign_segments(df).collect()}
    for r in range(1, 6):
        for f in range(1, 6):
            assert got[f"{r}{f}"] == grid[r][f - 1]
    assert got["66"] == "66"
    assert got[None] is None


def test_repeated_customer_rows_are_summed(spark):
    rows = [GOLDEN[0], GOLDEN[0][:7] + (1.0, 2.0) + GOLDEN[0][9:], GOLDEN[1]]
    raw = spark.createDataFrame(rows, RAW_SCHEMA)
    metrics = {r["customer_id"]: r["frequency"] for r in rfm.rfm_metrics(prepare.prepare_customers(raw)).collect()}
    assert metrics["c01"] == 2 + 3
