"""Every job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import decimal
import os

import duckdb
import pytest

from ledgerspark import jobs
from ledgerspark.operators.sql import names, reference_sql

TABLES = ["landed_pages", "category_groups", "pay_months", "ledger_settings", "spending_caps", "debts", "ledger_households"]


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.quantize(decimal.Decimal("0.01"))
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", names())
def test_job_matches_reference_sql(spark, tables_dir, duck, name, tmp_path):
    df = getattr(jobs, name)(spark, tables_dir)
    got = _rows(df.collect())
    result = duck.execute(reference_sql(name))
    expected = _rows(result.fetchall())
    assert df.columns == [c[0] for c in result.description]
    assert got == expected
