"""Repeat orders by cohort, the way of guest carts, and the restocking forecast."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

from helpers import event, line, make_db, order
from reelmart.operators.restock import plan_restocking
from reelmart.operators.retention import cohort_retention, guest_funnel


def test_cohorts_have_a_row_for_every_month(spark):
    db = make_db(spark, shop_orders=[
        order(1, 1, "2022-11-05", "Paid"), order(2, 1, "2023-01-31", "Paid"), order(3, 2, "2022-11-30", "Shipped"),
        order(4, None, "2023-01-01", "Paid"), order(5, 1, "2023-04-01", None)],
        orderdetail=[line(1, 1, "2.00", 1), line(1, 1, "2.00", 1), line(2, 1, None, 1), line(4, 9, "3.50", 1), line(5, 1, "9.00", 1)])
    assert sorted(tuple(r) for r in cohort_retention(db).collect()) == [
        ("202211", 0, 2, 2, Decimal("4.00")), ("202211", 1, 2, 0, Decimal("0.00")), ("202211", 2, 2, 1, Decimal("0.00")),
        ("202301", 0, 1, 1, Decimal("3.50"))]


def test_guest_carts_are_claimed_once_and_count_in_the_week_they_start(spark):
    def at(event_id, kind, day, hour=0, **fields):
        return event(event_id, kind, f"2023-11-{day:02d}T{hour:02d}:00:00+00:00", **fields)

    db = make_db(spark, shop_events=[
        at(1, "guest_set", 6, cart_id=1), at(2, "guest_set", 5, 23, cart_id=1),  # the late item starts the cart on Sunday
        at(3, "guest_merge", 5, 22, cart_id=1, customerid=7), at(4, "guest_merge", 6, 1, cart_id=1),
        at(5, "guest_merge", 6, 3, cart_id=1, customerid=8), at(6, "guest_merge", 7, cart_id=1, customerid=7),
        at(7, "checkout", 8, customerid=7), at(8, "guest_set", 6, cart_id=2), at(8, "guest_set", 6, cart_id=2),
        at(9, "guest_merge", 6, cart_id=2, customerid=9), at(10, "checkout", 6, customerid=9),
        at(11, "guest_set", 12, cart_id=3), at(12, "guest_set", 13, cart_id=4), at(13, "guest_set", 13, cart_id=None)])
    assert sorted(tuple(r) for r in guest_funnel(db).collect()) == [
        (dt.date(2023, 10, 30), 1, 1, 0, 4.0), (dt.date(2023, 11, 6), 2, 1, 1, 0.0), (dt.date(2023, 11, 13), 1, 0, 0, None)]


def _sales_db(spark, until):
    """Made-up shop: product p sells about p units in ten days, up to a number of days."""
    rnd = random.Random(3)
    days = [dt.date(2023, 1, 1) + dt.timedelta(d) for d in range(until)]
    sold = [(i, p, sum(rnd.random() < p / 20 for _ in range(2))) for i in range(100) for p in range(1, 10)]
    return make_db(spark, shop_orders=[order(i, 1, str(d), "Paid") for i, d in enumerate(days)],
                   orderdetail=[line(i, p, "1.00", n) for i, p, n in sold if n and i < until],
                   inventory=[dict(prod_id=p, stock=None if p == 9 else 2, sales=0) for p in range(1, 11)])


def test_restocking_forecast(spark):
    result = plan_restocking(_sales_db(spark, 100), days=10)
    plan = {r["prod_id"]: r for r in result.plan.collect()}
    for p, r in plan.items():
        assert r["reorder"] == (None if p == 9 else max(0, math.ceil(r["forecast"]) - 2))
    assert (plan[10]["backtest"], plan[10]["forecast"], plan[10]["reorder"]) == (0.0, 0.0, 0)
    assert plan[2]["forecast"] < plan[8]["forecast"]
    # The backtest is what the job forecast ten days earlier.
    earlier = {r["prod_id"]: r["forecast"] for r in plan_restocking(_sales_db(spark, 90), days=10).plan.collect()}
    assert earlier == {p: r["backtest"] for p, r in plan.items()}
    report = result.report.first()
    assert report["forecast_error"] < 0.9 * report["repeat_error"]


def test_restocking_without_orders(spark):
    db = make_db(spark, inventory=[dict(prod_id=1, stock=3, sales=0)])
    assert [tuple(r) for r in plan_restocking(db).plan.collect()] == [(1, 0.0, 0.0, 0)]
    assert cohort_retention(db).collect() == guest_funnel(db).collect() == []
