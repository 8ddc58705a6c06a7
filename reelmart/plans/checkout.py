"""Checkout of a batch of requests, end to end.

1. authorise each request against the chosen wallet (``authorize_checkouts``);
2. each approved cart turns Paid, in the order of its first approved request;
3. settle the paid carts on stock, as a whole and in sequence;
4. for accepted carts: move stock to sales, raise sold-out alerts, debit
   the wallet once, add loyalty points and open a fresh cart;
5. mark the accepted carts Paid.

Every new table is written under one output folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.expressions import REWARD_RATE, money, with_tax
from reelmart.operators.ledger import (
    DEFAULT_MAX_ROUNDS,
    apply_inventory_sales,
    authorize_checkouts,
    open_new_carts,
    raise_stock_alerts,
    settle,
)
from reelmart.sources.sinks import write_table
from reelmart.sources.tables import Tables


def checkout_batch(db: Tables, out: str, as_of: dt.datetime,
                   max_rounds: int | None = DEFAULT_MAX_ROUNDS) -> DataFrame:
    """Run a checkout batch; returns one row per request with its outcome.

    Columns: ``event_id, customerid, orderid, verdict, decision, debit,
    points``.  ``decision`` is the settlement outcome of the
    cart (``accepted``, ``rejected``, ``deferred``) for the request that
    paid it, NULL for the others; ``debit`` and ``points`` are charged only
    for accepted carts.
    """
    spark = db.shop_orders.sparkSession
    verdicts = authorize_checkouts(db).join(
        db.shop_events.filter(F.col("kind") == "checkout").select("event_id", "method")
        .dropDuplicates(["event_id"]), "event_id")
    write_table(verdicts, f"{out}/verdicts")
    verdicts = spark.read.parquet(f"{out}/verdicts")
    payers = (verdicts.filter(F.col("verdict") == "approved")
              .groupBy("orderid").agg(F.min("event_id").alias("seq"))
              .join(db.shop_orders.select("orderid", "customerid"), "orderid"))
    result = settle(db, payers.select("orderid", "customerid", "seq"), max_rounds)
    write_table(result.decisions, f"{out}/decisions")
    decisions = spark.read.parquet(f"{out}/decisions")
    accepted_lines = db.orderdetail.join(
        decisions.filter(F.col("decision") == "accepted").select("orderid"), "orderid", "left_semi")
    inventory = apply_inventory_sales(db, accepted_lines)
    write_table(inventory, f"{out}/inventory")
    inventory = spark.read.parquet(f"{out}/inventory")
    write_table(raise_stock_alerts(db, accepted_lines, inventory, as_of), f"{out}/alerts")

    charged = (verdicts.join(decisions.select("orderid", F.col("seq").alias("event_id"), "decision"),
                             ["orderid", "event_id"], "left")
               .withColumn("_acc", F.col("decision") == "accepted"))
    charged = charged.withColumn(
        "debit", F.when(F.col("_acc"), F.col("debit")).otherwise(F.lit(0)).cast("bigint")
    ).withColumn(
        "points", F.when(F.col("_acc"), F.round(F.col("debit") * F.lit(REWARD_RATE)))
        .otherwise(F.lit(0)).cast("bigint"))
    wallet = charged.groupBy("customerid").agg(
        F.sum(F.when(F.col("method") == "use_points", F.lit(0)).otherwise(F.col("debit"))).alias("_m"),
        F.sum(F.when(F.col("method") == "use_points", F.col("debit")).otherwise(F.lit(0))).alias("_p"),
        F.sum("points").alias("_g"))
    customers = (db.customers.join(wallet, "customerid", "left")
                 .withColumn("balance", (F.coalesce("balance", F.lit(0))
                                         - F.coalesce("_m", F.lit(0))).cast("bigint"))
                 .withColumn("loyalty", (F.coalesce("loyalty", F.lit(0)) - F.coalesce("_p", F.lit(0))
                                         + F.coalesce("_g", F.lit(0))).cast("int"))
                 .drop("_m", "_p", "_g"))
    write_table(customers, f"{out}/customers")

    new_carts = open_new_carts(
        db, decisions.filter(F.col("decision") == "accepted").select("seq", "customerid"), as_of.date())
    write_table(new_carts, f"{out}/new_carts")
    new_carts = spark.read.parquet(f"{out}/new_carts")
    paid = accepted_lines.groupBy("orderid").agg(F.sum(F.coalesce("price", F.lit(0))).alias("_net"))
    accepted = F.col("_net").isNotNull()
    orders = (db.shop_orders.join(paid, "orderid", "left")
              .withColumns({
                  "status": F.when(accepted, F.lit("Paid")).otherwise(F.col("status")),
                  "netamount": F.when(accepted, money("_net")).otherwise(F.col("netamount")),
                  "totalamount": F.when(accepted, money(with_tax("_net", "tax"))).otherwise(F.col("totalamount"))})
              .drop("_net").unionByName(new_carts))
    write_table(orders, f"{out}/shop_orders")

    return charged.select("event_id", "customerid", "orderid", "verdict", "decision", "debit",
                          "points")
