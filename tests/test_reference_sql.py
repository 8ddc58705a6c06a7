"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from compare import duckdb_rows, normalise_rows, spark_rows
from reelmart.plans import jobs
from reelmart.plans.reference_sql import reference_sql

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, name, folder):
    tables = str(data_root / folder)
    job = getattr(jobs, f"{name}_job")
    cols, rows = spark_rows(job(spark, tables))
    ref_cols, ref_rows = duckdb_rows(SQL[name], tables)
    assert cols == ref_cols
    assert normalise_rows(rows) == normalise_rows(ref_rows)
