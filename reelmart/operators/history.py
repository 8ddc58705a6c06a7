"""Past states of customer accounts, rebuilt from the event log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.events import events_of
from reelmart.operators.sequence import running_aggregates
from reelmart.session import materialize
from reelmart.sources.tables import Tables

PROFILE_FIELDS = ("username", "email", "address1", "creditcard")
FIELDS = (*PROFILE_FIELDS, "promo")


def account_changes(events: DataFrame) -> DataFrame:
    """``customerid, ts, event_id, at`` (microseconds) and a ``new_`` value per field, NULL if not set."""
    promo = F.col("kind") == "promo"
    return events_of(events, "profile_update", "promo").select(
        "customerid", "ts", "event_id", F.unix_micros("ts").alias("at"),
        *[F.when(~promo, F.col(f"profile.{f}")).alias(f"new_{f}") for f in PROFILE_FIELDS],
        F.when(promo, F.col("promo")).alias("new_promo"))


def customer_history(db: Tables) -> DataFrame:
    """One row per version of each account, with the time from and until which it held.

    Version 1 is the stored state and has no ``valid_from``; the current
    version has no ``valid_to``.  Changes apply in order of ``ts``, then
    ``event_id``, so late events take their place.  A change that alters no
    field makes no version.  Running values are found with scans split by
    time, so one account may have any number of changes.
    """
    stored = db.customers.select("customerid", *FIELDS)
    changes = materialize(account_changes(db.shop_events).join(stored, "customerid"), "account_changes")
    span = changes.agg(F.min("at").alias("first"), F.max("at").alias("last")).first()
    first, last = span["first"] or 0, span["last"] or 0

    def set_at(field):
        return F.when(F.col(f"new_{field}").isNotNull(), F.struct("at", "event_id", F.col(f"new_{field}").alias("value")))

    traced = running_aggregates(changes, ["customerid"], ["at", "event_id"],
                                {f"old_{f}": (set_at(f), "max", False) for f in FIELDS},
                                chunk_by=(F.col("at"), True, first, last))
    before = {f: F.when(F.col(f"old_{f}").isNull(), F.col(f)).otherwise(F.col(f"old_{f}.value")) for f in FIELDS}
    altered = reduce(lambda a, b: a | b, [
        F.col(f"new_{f}").isNotNull() & ~F.col(f"new_{f}").eqNullSafe(before[f]) for f in FIELDS])
    versions = materialize(traced.filter(altered).select(
        "customerid", "ts", "event_id", "at",
        *[F.coalesce(F.col(f"new_{f}"), before[f]).alias(f) for f in FIELDS]), "account_versions")

    counted = running_aggregates(versions, ["customerid"], ["at", "event_id"],
                                 {"earlier": (F.lit(1), "sum", True)}, chunk_by=(F.col("at"), True, first, last))
    # Walking back in time, the smallest time seen so far is that of the next version.
    dated = running_aggregates(counted, ["customerid"], [F.col("at").desc(), F.col("event_id").desc()],
                               {"next": (-F.col("at"), "max", False)}, chunk_by=(F.col("at"), False, first, last))
    later = dated.select("customerid", (F.col("earlier") + 1).cast("int").alias("version"), *FIELDS,
                         F.col("ts").alias("valid_from"), F.timestamp_micros(-F.col("next")).alias("valid_to"))
    opening = (stored.join(versions.groupBy("customerid").agg(F.min("ts").alias("valid_to")), "customerid", "left")
               .select("customerid", F.lit(1).alias("version"), *FIELDS,
                       F.lit(None).cast("timestamp").alias("valid_from"), "valid_to"))
    return opening.unionByName(later)
