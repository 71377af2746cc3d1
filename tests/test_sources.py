"""Typing, validation, quarantine and the CSV round trip of the snapshot export.
Rows are made up for the test."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from omnicrm.operators import prepare
from omnicrm.sources.csv_files import read_customers_csv, write_ids_csv
from omnicrm.sources.snapshot import RAW_SCHEMA, convert_date_columns, load_shopper_snapshot

GOOD = ("a1", "iOS", "iOS", "2020-01-01", "2021-01-01", "2021-01-01", "", 4.0, 0.0, 0.0, 120.5, "[KADIN]")
ROWS = [
    GOOD,
    GOOD,  # an exact repeat is kept
    ("a2", None, "Offline", "2020-02-02", "2020-01-01", None, "2020-01-01", 1.0, 2.0, 10.0, 0.0, None),
    ("a3", "Mobile", "Mobile", "2020-03-03", "2020-04-04", "2020-04-04", None, 1.5, 0.0, 0.0, 9.99, "[]"),
    ("a4", "Desktop", "Desktop", "2020-03-03", "2020-04-04", "not-a-date", None, 1.0, 0.0, -5.0, 9.99, "[]"),
    ("a5", "Android", "Android", "  ", "2020-04-04", None, None, 1.0, 0.0, 0.0, 1.0, "[]"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, RAW_SCHEMA)


def test_load_quarantines_invalid_rows_with_reasons(spark, raw):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    typed, report = load_shopper_snapshot(raw, os.path.join(folder, "typed"), os.path.join(folder, "q"))
    assert (report.rows_read, report.rows_written, report.rows_quarantined) == (6, 2, 4)
    kept = typed.collect()
    assert [r["master_id"] for r in kept] == ["a1", "a1"]
    assert kept[0]["order_num_total_ever_online"] == 4
    assert str(kept[0]["customer_value_total_ever_online"]) == "120.50"
    assert kept[0]["last_order_date_offline"] is None
    reasons = {r["master_id"]: r["reason"] for r in spark.read.parquet(os.path.join(folder, "q")).collect()}
    assert "before first_order_date" in reasons["a2"]
    assert "not whole" in reasons["a3"]
    assert "not a date" in reasons["a4"] and "negative" in reasons["a4"]
    assert "first_order_date missing" in reasons["a5"]


def test_convert_date_columns_fails_naming_the_column(raw):
    with pytest.raises(Exception, match="last_order_date_online"):
        convert_date_columns(raw).collect()


def test_blank_dates_become_null(spark):
    df = spark.createDataFrame([GOOD], RAW_SCHEMA)
    row = convert_date_columns(df).first()
    assert row["last_order_date_offline"] is None and str(row["first_order_date"]) == "2020-01-01"


def test_channel_totals_null_part_gives_null_total(spark):
    row = GOOD[:7] + (3.0, None) + GOOD[9:]
    totals = prepare.channel_totals(prepare.prepare_customers(spark.createDataFrame([row], RAW_SCHEMA))).first()
    assert totals["order_num_total"] is None and str(totals["customer_value_total"]) == "120.50"


def test_csv_round_trip_reads_float_counts_as_whole(spark, raw):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "export")
    raw.limit(1).write.option("header", True).csv(path)
    back = read_customers_csv(spark, path)
    assert back.schema == RAW_SCHEMA
    typed = prepare.prepare_customers(back).first()
    assert typed["order_num_total_ever_online"] == 4 and typed["order_num_total"] == 4


def test_id_export_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ids = spark.createDataFrame([("x1",), ("x2",)], "master_id string")
    write_ids_csv(ids, os.path.join(folder, "ids"))
    write_ids_csv(ids.limit(1), os.path.join(folder, "ids"))  # replaces earlier output
    back = spark.read.option("header", True).csv(os.path.join(folder, "ids"))
    assert back.columns == ["master_id"] and back.count() == 1
