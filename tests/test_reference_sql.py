"""Each job with reference SQL returns what the SQL returns (DuckDB), on the
sf0.01 tables and on the copy with nulls, repeated rows and repeated keys."""

import os

import duckdb
import pytest

from omnicrm.plans import customer_jobs, order_jobs, snapshot_jobs
from omnicrm.plans.sql import oracle_queries
from tests.compare import assert_same_rows

TABLES = ("shopper_snapshot", "order_log", "store_dim", "category_codes")
QUERIES = oracle_queries()


def _job(name):
    for module in (snapshot_jobs, order_jobs, customer_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(tables_dir):
    return _duck(tables_dir)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(name, spark, tables_dir, duck):
    df = _job(name)(spark, tables_dir)
    rel = duck.sql(QUERIES[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert_same_rows(df.collect(), rel.fetchall(), label=name)
