"""Requests and changes taken from the shop's event log.

The log may deliver an event twice (same ``event_id``, identical row) and
may deliver events late.  Every operator that reads requests goes through
:func:`events_of`, which keeps one row per ``event_id``; the order of
application is always ``event_id``, never arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CART_KINDS = ("cart_add", "cart_set")
LINE_CHANGE_KINDS = ("line_insert", "line_update", "line_delete")


def events_of(events: DataFrame, *kinds: str) -> DataFrame:
    """Events of the given kinds, one row per distinct ``event_id``."""
    return events.filter(F.col("kind").isin(*kinds)).dropDuplicates(["event_id"])


def signups(events: DataFrame) -> DataFrame:
    """Sign-up requests: ``event_id, username, email, address1, creditcard``."""
    return events_of(events, "signup").select(
        "event_id",
        F.col("profile.username").alias("username"),
        F.col("profile.email").alias("email"),
        F.col("profile.address1").alias("address1"),
        F.col("profile.creditcard").alias("creditcard"),
    )


def line_changes(events: DataFrame) -> DataFrame:
    """Order-line change feed: ``event_id, ts, op, orderid, prod_id, old_price, new_price, quantity``."""
    return events_of(events, *LINE_CHANGE_KINDS).select(
        "event_id", "ts",
        F.regexp_replace("kind", "^line_", "").alias("op"),
        "orderid", "prod_id", "old_price", "new_price", "quantity",
    )


def checkouts(events: DataFrame) -> DataFrame:
    """Checkout requests: ``event_id, customerid, method``."""
    return events_of(events, "checkout").select("event_id", "customerid", "method")


def status_changes(events: DataFrame) -> DataFrame:
    """Order status changes: ``event_id, orderid, status``."""
    return events_of(events, "status_change").select("event_id", "orderid", "status")


def topups(events: DataFrame) -> DataFrame:
    """Wallet top-ups: ``event_id, customerid, amount`` (cents)."""
    return events_of(events, "topup").select("event_id", "customerid", "amount")


def profile_updates(events: DataFrame) -> DataFrame:
    """Profile changes: ``event_id, customerid`` and the six profile fields."""
    return events_of(events, "profile_update").select(
        "event_id", "customerid",
        *[F.col(f"profile.{f}").alias(f) for f in
          ("address1", "email", "creditcard", "username", "balance", "loyalty")])


def promo_changes(events: DataFrame) -> DataFrame:
    """Promo changes: ``event_id, customerid, promo`` (percent)."""
    return events_of(events, "promo").select("event_id", "customerid", "promo")


def has_effect() -> Column:
    """False for a ``cart_set`` without a quantity, which changes nothing."""
    return (F.col("kind") == "cart_add") | F.col("quantity").isNotNull()


def cart_commands(events: DataFrame) -> DataFrame:
    """Stored-cart commands: ``event_id, cart_id, prod_id, op ('add'|'set'), quantity``."""
    return events_of(events.filter(has_effect()), *CART_KINDS).select(
        "event_id", "cart_id", "prod_id",
        F.regexp_replace("kind", "^cart_", "").alias("op"), "quantity")


def guest_commands(events: DataFrame) -> DataFrame:
    """Guest-cart set commands: ``event_id, cart_id, prod_id, quantity``."""
    return events_of(events, "guest_set").select("event_id", "cart_id", "prod_id", "quantity")


def guest_merges(events: DataFrame) -> DataFrame:
    """Guest-cart log-ins: ``event_id, cart_id, customerid``."""
    return events_of(events, "guest_merge").select("event_id", "cart_id", "customerid")
