"""Customer accounts: profiles, registration, profile updates and wallet top-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.expressions import seeded_uniform
from reelmart.operators.analytics import max_key
from reelmart.operators.events import profile_updates, topups
from reelmart.operators.quality import validate_signups
from reelmart.operators.sequence import number_rows
from reelmart.sources.tables import Tables

PROFILE_FIELDS = ("address1", "email", "creditcard", "username", "balance", "loyalty")

#: Opening balances of new accounts: 0 to 100 whole dollars, in cents.
OPENING_CENTS_MAX = 10_000


def customer_profiles(db: Tables, keys, by: str = "customerid") -> DataFrame:
    """Profiles of customers matching ``keys`` (a list or one-column DataFrame) on ``by``.

    Each matching customer appears once however often its key is listed.
    Wallet NULLs read as 0; no password is returned.
    """
    if by not in ("customerid", "username"):
        raise ValueError("by must be 'customerid' or 'username'")
    if isinstance(keys, DataFrame):
        wanted = keys.select(F.col(keys.columns[0]).alias(by))
        matched = db.customers.join(wanted, by, "left_semi")
    else:
        matched = db.customers.filter(F.col(by).isin(list(keys)))
    return matched.select(
        "customerid", "address1", "email", "creditcard", "username",
        F.coalesce("balance", F.lit(0)).cast("bigint").alias("balance"),
        F.coalesce("loyalty", F.lit(0)).cast("int").alias("loyalty"))


def new_customers(db: Tables, seed: int = 0) -> DataFrame:
    """Rows for the valid sign-ups: ids after the current maximum, in ``event_id`` order.

    Returns ``event_id, customerid, username, email, address1, creditcard,
    balance, loyalty``; the balance is 0 to 10,000 cents,
    reproducible from ``seed`` and the event id.
    """
    valid = validate_signups(db).filter(F.col("reason").isNull()).select("event_id")
    profiles = (db.shop_events.filter(F.col("kind") == "signup").dropDuplicates(["event_id"])
                .join(valid, "event_id", "left_semi")
                .select("event_id", F.col("profile.username").alias("username"),
                        F.col("profile.email").alias("email"),
                        F.col("profile.address1").alias("address1"),
                        F.col("profile.creditcard").alias("creditcard")))
    start = max_key(db.customers, "customerid") + 1
    numbered = number_rows(profiles, ["event_id"], "customerid", start,
                           chunk_by=(F.col("event_id"), True))
    return numbered.select(
        "event_id", "customerid", "username", "email", "address1", "creditcard",
        seeded_uniform(seed, F.col("event_id"), OPENING_CENTS_MAX).alias("balance"),
        F.lit(0).cast("int").alias("loyalty"))


def register_customers(db: Tables, seed: int = 0) -> DataFrame:
    """Existing customers plus the valid sign-ups as new accounts.

    Returns ``customerid, username, email, address1, creditcard, balance, loyalty``.
    """
    cols = ["customerid", "username", "email", "address1", "creditcard", "balance", "loyalty"]
    return db.customers.select(*cols).unionByName(new_customers(db, seed).select(*cols))


def update_customers(db: Tables) -> DataFrame:
    """Apply profile updates: per customer and field, the latest non-NULL value wins.

    ``max_by`` aggregates partially on each task, so a customer with very
    many updates costs one row per task in the shuffle.
    """
    changes = profile_updates(db.shop_events)
    latest = changes.groupBy("customerid").agg(*[
        F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("event_id"))).alias(f"_new_{f}")
        for f in PROFILE_FIELDS])
    out = db.customers.join(latest, "customerid", "left")
    return out.select("customerid", *[
        F.coalesce(F.col(f"_new_{f}"), F.col(f)).alias(f) for f in PROFILE_FIELDS])


def top_up_balances(db: Tables) -> DataFrame:
    """``customerid, balance``: stored balance (NULL as 0) plus top-ups, negatives counted as 0."""
    added = (topups(db.shop_events)
             .groupBy("customerid")
             .agg(F.sum(F.greatest(F.coalesce("amount", F.lit(0)), F.lit(0))).alias("_added")))
    return (db.customers.select("customerid", "balance").join(added, "customerid", "left")
            .select("customerid",
                    (F.coalesce("balance", F.lit(0)) + F.coalesce("_added", F.lit(0)))
                    .cast("bigint").alias("balance")))
