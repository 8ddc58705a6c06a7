"""The shop ledger kept current from the event stream, one micro-batch at a time.

Each micro-batch of sign-ups, checkouts, status changes and promo changes
is applied to the current state of the shop tables with the batch
operators:

1. valid sign-ups become customers (ids after the current maximum), each
   with an empty cart;
2. orders whose status changes are updated; orders that became Paid are
   settled on stock in event order, and accepted ones move stock to sales,
   raise sold-out alerts, debit the paying wallet, earn loyalty points and
   get a fresh cart;
3. promo changes reprice the customers' open carts.

A batch writes only the rows it changed, per table, under
``changes/<table>/batch=<id>``, and a one-row manifest last.  The current
state of a table is its base version with, for every key that was changed,
the rows of the latest batch that changed it (only batches with a manifest
count).  The work of a batch therefore grows with the shop's activity, not
with the size of the tables, and a batch replayed after a failure
overwrites its own change files.  ``compact`` folds the changes into a new
base when they have grown large.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.expressions import MONEY_TYPE
from reelmart.operators import customers as customer_ops
from reelmart.operators import ledger
from reelmart.operators.catalog import initial_alerts
from reelmart.session import materialize
from reelmart.sources.tables import Tables
from reelmart.streaming.upkeep import distinct_events, read_event_stream, run_batches

LEDGER_KINDS = ("signup", "checkout", "status_change", "promo")

#: The tables the ledger changes, with the key whose rows a change replaces.
STATE_KEYS = {
    "customers": ("customerid",),
    "shop_orders": ("orderid",),
    "orderdetail": ("orderid", "prod_id"),
    "inventory": ("prod_id",),
    "alerts": ("inventoryid",),
    "checkouts": ("event_id",),
}
MANIFEST_SCHEMA = ("batch bigint, events bigint, new_customers bigint, accepted bigint, "
                   "rejected bigint, deferred bigint, repriced_lines bigint")


def _missing(exc: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc)


def _committed(spark: SparkSession, state: str) -> DataFrame:
    try:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{state}/manifest/batch=*")
    except Exception as exc:
        if _missing(exc):
            return spark.createDataFrame([], MANIFEST_SCHEMA)
        raise


def _base(base: Tables) -> Tables:
    checkouts = base.shop_events.filter(F.col("kind") == "checkout").filter(F.lit(False))
    return base.replace(alerts=initial_alerts(base), checkouts=checkouts)


def current_state(spark: SparkSession, base: Tables, state: str, before_batch: int | None = None) -> Tables:
    """The base tables overlaid with the latest committed change of every changed key.

    With ``before_batch`` only earlier batches count, so a batch that runs again
    starts from the same state as before and reads none of what it writes.
    """
    start = _base(base)
    committed = _committed(spark, state).select("batch")
    frames = {}
    for table, keys in STATE_KEYS.items():
        original = start[table]
        try:
            changes = (spark.read.schema(original.schema).option("basePath", f"{state}/changes/{table}")
                       .parquet(f"{state}/changes/{table}/batch=*"))
        except Exception as exc:
            if not _missing(exc):
                raise
            frames[table] = original
            continue
        changes = changes.withColumn("batch", F.col("batch").cast("bigint")).join(
            committed, "batch", "left_semi")
        if before_batch is not None:
            changes = changes.filter(F.col("batch") < before_batch)
        latest = changes.groupBy(*keys).agg(F.max("batch").alias("_latest"))
        rows = (changes.join(latest, list(keys)).filter(F.col("batch") == F.col("_latest"))
                .select(*original.columns))
        frames[table] = (original.join(latest.select(*keys), list(keys), "left_anti")
                         .unionByName(rows))
    return base.replace(**frames)


def ledger_changes(db: Tables, events: DataFrame, as_of: dt.datetime, seed: int = 0
                   ) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """The rows one batch of ledger events changes, per table, and what happened.

    Returns ``(changes, counts)``: ``changes[table]`` holds the new version
    of every row the batch changed (all rows of a changed key); ``counts``
    holds DataFrames whose sizes summarise the batch.  Intermediate results
    that several tables need (new customers, settlement decisions, charges,
    new carts, repriced lines) are batch-sized and written once.
    """
    db_b = db.replace(shop_events=events)
    new_checkouts = events.filter(F.col("kind") == "checkout").select(*db.checkouts.columns)
    fresh = materialize(customer_ops.new_customers(db_b, seed), "ledger_new_customers")
    fresh_rows = (db.customers.limit(0).unionByName(fresh.drop("event_id"), allowMissingColumns=True)
                  .select(*db.customers.columns))
    customers = db.customers.unionByName(fresh_rows)

    decisions = materialize(ledger.settle(db_b).decisions, "ledger_decisions")
    accepted = decisions.filter(F.col("decision") == "accepted")
    accepted_lines = db.orderdetail.join(accepted.select("orderid"), "orderid", "left_semi")
    sold = accepted_lines.select("prod_id").distinct()
    inventory = ledger.apply_inventory_sales(db, accepted_lines).join(sold, "prod_id", "left_semi")
    new_alerts = ledger.raise_stock_alerts(db, accepted_lines, inventory, as_of, alerts=db.alerts) \
        .join(db.alerts.select("inventoryid"), "inventoryid", "left_anti")
    wallets = materialize(ledger.charge_and_reward(
        db_b.replace(shop_events=db.checkouts.unionByName(new_checkouts), customers=customers),
        decisions), "ledger_wallets")
    charged = (customers.join(wallets.select("customerid", F.col("balance").alias("_b"),
                                             F.col("loyalty").alias("_l")), "customerid")
               .withColumn("balance", F.col("_b")).withColumn("loyalty", F.col("_l"))
               .drop("_b", "_l"))
    customer_changes = fresh_rows.join(charged.select("customerid"), "customerid", "left_anti") \
        .unionByName(charged)

    changed_status = (ledger.set_order_status(db_b)
                      .join(ledger.latest_status_changes(db_b).select("orderid"), "orderid", "left_semi")
                      .join(decisions.filter(F.col("decision") != "accepted").select("orderid"), "orderid", "left_anti")
                      .select("orderid", F.col("status").alias("_s"), F.lit(True).alias("_set")))
    cart_requests = fresh.select(F.col("event_id").alias("seq"), "customerid").unionByName(
        accepted.select("seq", "customerid"))
    new_carts = materialize(ledger.open_new_carts(db_b, cart_requests, as_of.date()),
                            "ledger_new_carts")
    orders = (db.shop_orders.join(changed_status, "orderid", "left")
              .withColumn("_changed", F.coalesce("_set", F.lit(False)))
              .withColumn("status", F.when(F.col("_changed"), F.col("_s")).otherwise(F.col("status")))
              .drop("_s", "_set")
              .unionByName(new_carts.withColumn("_changed", F.lit(True))))

    repriced = materialize(ledger.repriced_lines(db_b.replace(shop_orders=orders.drop("_changed"))),
                           "ledger_repriced")
    line_changes = repriced.select("orderid", "prod_id", "price", "quantity").select(
        *db.orderdetail.columns)
    amounts = repriced.select("orderid", F.col("netamount").alias("_n"),
                              F.col("totalamount").alias("_t")).distinct()
    order_changes = (orders.join(amounts, "orderid", "left")
                     .filter(F.col("_changed") | F.col("_n").isNotNull())
                     .withColumn("netamount", F.coalesce("_n", "netamount").cast(MONEY_TYPE))
                     .withColumn("totalamount", F.coalesce("_t", "totalamount").cast(MONEY_TYPE))
                     .select(*db.shop_orders.columns))
    changes = {"customers": customer_changes, "shop_orders": order_changes,
               "orderdetail": line_changes, "inventory": inventory.select(*db.inventory.columns),
               "alerts": new_alerts.select(*db.alerts.columns), "checkouts": new_checkouts}
    counts = {"new_customers": fresh, "accepted": accepted,
              "rejected": decisions.filter(F.col("decision") == "rejected"),
              "deferred": decisions.filter(F.col("decision") == "deferred"),
              "repriced_lines": repriced}
    return changes, counts


def stream_ledger(spark: SparkSession, events_path: str, base: Tables, out: str, checkpoint: str,
                  seed: int = 0) -> DataFrame:
    """Run the ledger over the event stream; returns one summary row per micro-batch.

    The state lives under ``out/state``; read it with :func:`current_state`.
    Batches without events change nothing and write nothing.
    """
    state = f"{out}/state"
    events = distinct_events(read_event_stream(spark, events_path), LEDGER_KINDS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        size = batch.count()
        if size:
            current = current_state(spark, base, state, batch_id)
            as_of = batch.agg(F.max("ts").alias("t")).first()["t"]
            changes, counts = ledger_changes(current, batch, as_of, seed)
            for table, df in changes.items():
                df.write.mode("overwrite").parquet(f"{state}/changes/{table}/batch={batch_id}")
            row = {"batch": batch_id, "events": size}
            row.update({name: df.count() for name, df in counts.items()})
            names = [c.split()[0] for c in MANIFEST_SCHEMA.split(", ")]
            (spark.createDataFrame([tuple(row[n] for n in names)], MANIFEST_SCHEMA)
             .write.mode("overwrite").parquet(f"{state}/manifest/batch={batch_id}"))
        batch.unpersist()

    run_batches(events, handle, checkpoint)
    return _committed(spark, state)


def compact(spark: SparkSession, base: Tables, state: str, out: str) -> dict[str, str]:
    """Write the current state as new base tables under ``out``; returns table -> path.

    A stream restarted on the compacted tables (with a fresh state folder)
    reads no change files at all.
    """
    current = current_state(spark, base, state)
    paths = {}
    for table in STATE_KEYS:
        paths[table] = f"{out}/{table}"
        current[table].write.mode("errorifexists").parquet(paths[table])
    return paths
