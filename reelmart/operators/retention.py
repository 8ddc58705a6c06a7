"""Where the shop keeps and loses its buyers: repeat orders by cohort, and guest carts on their way to checkout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.operators.analytics import closed_orders
from reelmart.operators.events import events_of
from reelmart.sources.tables import Tables


def _month_number(date: str) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def _month_text(number: Column) -> Column:
    return F.format_string("%04d%02d", F.floor(number / 12), number % 12 + 1)


def monthly_spending(db: Tables) -> DataFrame:
    """``customerid, month, revenue``: one row per customer and month with closed orders.

    ``month`` counts months from year 0.  Orders without a customer belong to
    one unknown customer, so that no revenue is lost.
    """
    paid = db.orderdetail.groupBy("orderid").agg(F.sum("price").alias("paid"))
    return (closed_orders(db).filter(F.col("orderdate").isNotNull())
            .select("orderid", "customerid", _month_number("orderdate").alias("month"))
            .join(paid, "orderid", "left").groupBy("customerid", "month")
            .agg(F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(28,2)").alias("revenue")))


def cohort_retention(db: Tables) -> DataFrame:
    """Customers who order again, and their spending, by first month and months since.

    A cohort is the customers whose first closed order falls in a month.  Every
    month up to that of the latest order has a row, also if nobody ordered.

    Returns ``cohort 'yyyyMM', months_later, customers, active, revenue``.
    """
    latest = closed_orders(db).agg(_month_number(F.max("orderdate")).alias("month")).first()["month"]
    since = F.min("month").over(Window.partitionBy("customerid"))
    seen = (monthly_spending(db).withColumn("first", since)
            .groupBy("first", (F.col("month") - F.col("first")).alias("months_later"))
            .agg(F.count(F.lit(1)).alias("active"), F.sum("revenue").alias("revenue")))
    months = F.explode(F.sequence(F.lit(0), F.lit(latest) - F.col("first")))
    every = (seen.filter("months_later = 0")
             .select("first", F.col("active").alias("customers"), months.alias("months_later")))
    return every.join(seen, ["first", "months_later"], "left").select(
        _month_text(F.col("first")).alias("cohort"), F.col("months_later").cast("int").alias("months_later"), "customers",
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"))


def guest_carts(db: Tables) -> DataFrame:
    """``cart_id, start, claim, checked_out`` per guest cart; times are in microseconds.

    A cart starts with its earliest item.  Its first log-in from then on claims
    it for a customer, whose last checkout tells whether one followed the claim.
    """
    at = F.unix_micros("ts")
    starts = (events_of(db.shop_events, "guest_set").filter("cart_id IS NOT NULL AND ts IS NOT NULL")
              .groupBy("cart_id").agg(F.min(at).alias("start")))
    claims = (events_of(db.shop_events, "guest_merge").filter("customerid IS NOT NULL")
              .select("cart_id", "customerid", "event_id", at.alias("claim")).join(starts, "cart_id")
              .filter("claim >= start").groupBy("cart_id")
              .agg(F.min(F.struct("claim", "event_id", "customerid")).alias("c"))
              .select("cart_id", "c.claim", "c.customerid"))
    last = events_of(db.shop_events, "checkout").groupBy("customerid").agg(F.max(at).alias("last"))
    return (starts.join(claims, "cart_id", "left").join(last, "customerid", "left")
            .select("cart_id", "start", "claim", F.coalesce(F.col("last") >= F.col("claim"), F.lit(False)).alias("checked_out")))


def guest_funnel(db: Tables) -> DataFrame:
    """How many of the guest carts started in each week were claimed and checked out.

    ``week`` is a Monday in UTC, whatever the session's time zone.  A cart
    counts in the week of its start, however late it is claimed.

    Returns ``week, carts, claimed, checked_out, hours_to_claim`` (mean).
    """
    day = F.floor(F.col("start") / F.lit(86_400_000_000)).cast("int")
    monday = F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))  # day 0 was a Thursday
    return (guest_carts(db).groupBy(monday.alias("week"))
            .agg(F.count(F.lit(1)).alias("carts"), F.count("claim").alias("claimed"), F.count_if("checked_out").alias("checked_out"),
                 (F.sum(F.col("claim") - F.col("start")) / F.count("claim") / 3.6e9).alias("hours_to_claim")))
