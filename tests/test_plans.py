"""Physical plans: filters reach the scan, no cartesian products, no Python in batch plans."""

from __future__ import annotations

import contextlib
import io

import pytest

from reelmart.operators import analytics, carts, catalog, documents, ledger
from reelmart.sources import load_tables


@pytest.fixture(scope="module")
def db(spark, data_root):
    return load_tables(spark, str(data_root / "sf0.001"))


def plan_of(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_date_ranges_reach_the_scan(db):
    plan = plan_of(analytics.top_sales(db, 2018, 2019))
    assert "GreaterThanOrEqual(orderdate,2018-01-01)" in plan
    assert "LessThan(orderdate,2020-01-01)" in plan
    month = plan_of(analytics.distinct_cities(db, "201604", "VISA"))
    assert "GreaterThanOrEqual(orderdate,2016-04-01)" in month
    assert "EqualTo(creditcardtype,VISA)" in month


def test_scans_read_only_used_columns(db):
    plan = plan_of(analytics.count_by_status(db))
    assert "ReadSchema: struct<status:string>" in plan


def test_top_per_group_uses_window_group_limit(db):
    assert "WindowGroupLimit" in plan_of(analytics.top_sales(db, 2016, 2023))


@pytest.mark.parametrize("build", [
    lambda db: analytics.genre_sales_by_year(db),
    lambda db: catalog.movie_details(db),
    lambda db: documents.related_movies(db),
    lambda db: carts.order_history(db),
    lambda db: carts.cart_summary(db),
    lambda db: ledger.authorize_checkouts(db),
    lambda db: ledger.apply_promos(db),
])
def test_no_cartesian_product_or_python(db, build):
    plan = plan_of(build(db))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
