"""Order ledger upkeep: checkout, status changes, settlement, stock, alerts,
wallets, new carts, promos and order-line change feeds.

What a row store does with triggers, one row at a time, is done here over a
table of requests at once.  Each operator returns new versions of the
affected tables (or the changed rows); nothing is updated in place.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.expressions import DEFAULT_TAX, MONEY_TYPE, REWARD_RATE, dec, with_tax
from reelmart.operators.analytics import max_key
from reelmart.operators.carts import first_carts
from reelmart.operators.events import checkouts, line_changes, promo_changes, status_changes
from reelmart.operators.sequence import number_rows, running_aggregates, running_total
from reelmart.session import materialize
from reelmart.sources.schemas import ORDER_COLUMNS
from reelmart.sources.tables import Tables

#: Settlement runs until every order is decided unless a caller limits the rounds.
DEFAULT_MAX_ROUNDS = None


def authorize_checkouts(db: Tables) -> DataFrame:
    """Approve each checkout request when the chosen wallet covers the cart.

    The cart is the customer's lowest open order; its cost in cents (or
    points) is ``round(sum(line prices) x (1 + tax/100), 2) x 100``.
    ``use_points`` draws on loyalty, anything else on the balance.
    Returns ``event_id, customerid, orderid, verdict, debit, remaining``.
    """
    requests = checkouts(db.shop_events)
    carts = first_carts(db).join(requests.select("customerid").distinct(), "customerid", "left_semi")
    lines = (db.orderdetail.join(carts.select("orderid"), "orderid", "left_semi")
             .groupBy("orderid").agg(F.count(F.lit(1)).alias("_lines"),
                                     F.sum(F.coalesce("price", dec("0.00"))).alias("_net")))
    carts = (carts.join(db.shop_orders.select("orderid", "tax"), "orderid")
             .join(lines, "orderid", "left")
             .withColumn("_cost", (with_tax(F.col("_net"), F.col("tax")) * 100).cast("bigint")))
    wallets = db.customers.select("customerid", "balance", "loyalty")
    req = (requests.join(carts, "customerid", "left")
           .join(wallets, "customerid", "left"))
    wallet = F.when(F.col("method") == "use_points", F.coalesce("loyalty", F.lit(0))) \
        .otherwise(F.coalesce("balance", F.lit(0))).cast("bigint")
    verdict = (F.when(F.col("orderid").isNull(), "no_cart")
               .when(F.coalesce("_lines", F.lit(0)) == 0, "empty")
               .when(wallet >= F.col("_cost"), "approved")
               .otherwise("refused"))
    out = req.withColumn("verdict", verdict).withColumn("_wallet", wallet)
    debit = F.when(F.col("verdict") == "approved", F.col("_cost")).otherwise(F.lit(0)).cast("bigint")
    return out.select("event_id", "customerid", "orderid", "verdict", debit.alias("debit"),
                      (F.col("_wallet") - debit).cast("bigint").alias("remaining"))


def latest_status_changes(db: Tables) -> DataFrame:
    """``orderid, new_status, pay_event``: the highest-``event_id`` change per order."""
    return (status_changes(db.shop_events).groupBy("orderid")
            .agg(F.max(F.struct("event_id", "status")).alias("_c"))
            .select("orderid", F.col("_c.status").alias("new_status"),
                    F.col("_c.event_id").alias("pay_event")))


def set_order_status(db: Tables) -> DataFrame:
    """Every order with its new status and whether it became ``Paid``.

    Returns ``orderid, status, became_paid``; unknown orders are ignored.
    """
    changes = latest_status_changes(db)
    joined = db.shop_orders.select("orderid", "status").join(changes, "orderid", "left")
    changed = F.col("pay_event").isNotNull()
    new_status = F.when(changed, F.col("new_status")).otherwise(F.col("status"))
    became = changed & F.coalesce(F.col("new_status") == "Paid", F.lit(False)) & \
        ~F.coalesce(F.col("status") == "Paid", F.lit(False))
    return joined.select("orderid", new_status.alias("status"), became.alias("became_paid"))


def orders_to_settle(db: Tables) -> DataFrame:
    """``orderid, customerid, seq``: orders that became Paid, ``seq`` being the paying event."""
    changes = latest_status_changes(db).filter(F.col("new_status") == "Paid")
    return (db.shop_orders.filter(~F.coalesce(F.col("status") == "Paid", F.lit(False)))
            .select("orderid", "customerid").join(changes, "orderid")
            .select("orderid", "customerid", F.col("pay_event").alias("seq")))


@dataclass
class Settlement:
    """Result of :func:`settle`: decisions and the lines of accepted orders."""

    decisions: DataFrame
    accepted_lines: DataFrame
    rounds: int


def settle(db: Tables, to_settle: DataFrame | None = None,
           max_rounds: int | None = DEFAULT_MAX_ROUNDS) -> Settlement:
    """Accept or reject orders as a whole on stock, in ``seq`` order, never overselling.

    The answer equals taking the orders one by one (an order passes when
    each line's quantity is at most the product's remaining non-NULL stock;
    passing orders consume stock).  Instead of one order per step, each
    round decides many orders at once:

    * an order is certainly accepted when every line fits even if *all*
      earlier pending orders were accepted (a running sum of demand per
      product, in ``seq`` order);
    * an order is certainly rejected when a line does not fit after the
      certainly accepted earlier orders alone.

    The earliest pending order is always decided, so rounds end.  Stock is
    reduced by the accepted orders and the rest goes to the next round.
    Each round writes one table - every pending line with its order's
    decision (or none yet) and the stock left for its product - which cuts
    the lineage; the next round reads the undecided lines from it.
    Lines of products whose stock covers all pending demand can block no
    order and are left out of the round and all later ones; an order without
    other lines is accepted.  Orders left after ``max_rounds`` are reported
    with ``decision = 'deferred'``.

    ``decisions`` has ``orderid, customerid, seq, decision`` (``accepted``,
    ``rejected`` or ``deferred``).
    """
    orders = orders_to_settle(db) if to_settle is None else to_settle
    lines = (db.orderdetail.join(orders.select("orderid", "seq"), "orderid")
             .groupBy("orderid", "seq", "prod_id").agg(F.sum("quantity").alias("q")))
    stock = db.inventory.filter(F.col("stock").isNotNull()).select("prod_id", "stock")
    pending = materialize(lines.join(stock, "prod_id"), "settlement_pending")
    bounds = pending.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    by_seq = (F.col("seq"), True, bounds["lo"] or 0, bounds["hi"] or 0)
    order = [F.col("seq"), F.col("orderid")]
    rounds = 0
    decided_parts = []
    while True:
        wanted = pending.groupBy("prod_id").agg(F.sum(F.greatest("q", F.lit(0))).alias("_all"), F.min("stock").alias("_has"))
        scarce = wanted.filter(F.col("_all") > F.col("_has")).select("prod_id")
        pending = materialize(pending.join(scarce, "prod_id", "left_semi"), "settlement_pending")
        if pending.isEmpty() or rounds == max_rounds:
            break
        rounds += 1
        demand = running_total(pending, ["prod_id"], order, F.col("q"), "cum", chunk_by=by_seq)
        fits = demand.groupBy("orderid").agg(F.bool_and(F.col("cum") <= F.col("stock")).alias("ok"))
        marked = (pending.join(fits, "orderid")
                  .withColumn("_acc", F.col("ok")).drop("ok"))
        consumed = running_total(marked, ["prod_id"], order,
                                 F.when(F.col("_acc"), F.col("q")).otherwise(F.lit(0)), "_before",
                                 chunk_by=by_seq)
        per_order = consumed.groupBy("orderid").agg(
            F.bool_and("_acc").alias("_a"),
            F.bool_or(F.col("q") > F.col("stock") - F.col("_before")).alias("_short"))
        verdict = per_order.select(
            "orderid", F.when(F.col("_a"), "accepted").when(F.col("_short"), "rejected").alias("_d"))
        annotated = pending.join(verdict, "orderid")
        used = (annotated.filter(F.col("_d") == "accepted")
                .groupBy("prod_id").agg(F.sum("q").alias("_used")))
        round_table = materialize(
            annotated.join(used, "prod_id", "left")
            .withColumn("stock", F.col("stock") - F.coalesce("_used", F.lit(0))).drop("_used"),
            "settlement_round")
        decided_parts.append(round_table.filter(F.col("_d").isNotNull())
                             .select("orderid", "_d").distinct())
        pending = round_table.filter(F.col("_d").isNull()).drop("_d")
    decided = orders.sparkSession.createDataFrame([], "orderid bigint, _d string")
    for part in decided_parts:
        decided = decided.unionByName(part)
    deferred = pending.select("orderid").distinct().withColumn("_d", F.lit("deferred"))
    decided = decided.unionByName(deferred)
    decisions = (orders.join(decided, "orderid", "left")
                 .select("orderid", "customerid", "seq",
                         F.coalesce("_d", F.lit("accepted")).alias("decision")))
    accepted_ids = decisions.filter(F.col("decision") == "accepted").select("orderid")
    accepted_lines = db.orderdetail.join(accepted_ids, "orderid", "left_semi")
    return Settlement(decisions, accepted_lines, rounds)


def settle_orders(db: Tables, max_rounds: int | None = DEFAULT_MAX_ROUNDS) -> DataFrame:
    """``orderid, customerid, accepted``; ``accepted`` is NULL for deferred orders."""
    decisions = settle(db, max_rounds=max_rounds).decisions
    return decisions.select(
        "orderid", "customerid",
        F.when(F.col("decision") == "deferred", F.lit(None).cast("boolean"))
        .otherwise(F.col("decision") == "accepted").alias("accepted"))


def apply_inventory_sales(db: Tables, accepted_lines: DataFrame) -> DataFrame:
    """Move the sold quantities of accepted orders from stock to sales: ``prod_id, stock, sales``."""
    sold = accepted_lines.groupBy("prod_id").agg(F.sum("quantity").alias("_sold"))
    return (db.inventory.join(sold, "prod_id", "left")
            .select("prod_id",
                    (F.col("stock") - F.coalesce("_sold", F.lit(0))).cast("int").alias("stock"),
                    (F.col("sales") + F.coalesce("_sold", F.lit(0))).cast("int").alias("sales")))


def raise_stock_alerts(db: Tables, accepted_lines: DataFrame, new_inventory: DataFrame,
                       as_of: dt.datetime, alerts: DataFrame | None = None) -> DataFrame:
    """Alerts after settlement: old ones kept, one new alert per sold-out product.

    A product of an accepted order whose stock is now exactly 0 and that
    has no alert gets ``empty_date = as_of``.  Returns ``inventoryid, empty_date``.
    """
    if alerts is None:
        alerts = db.inventory.filter(F.col("stock") == 0).select(
            F.col("prod_id").alias("inventoryid"),
            F.lit(None).cast("timestamp").alias("empty_date"))
    sold_out = (new_inventory.filter(F.col("stock") == 0).select("prod_id")
                .join(accepted_lines.select("prod_id"), "prod_id", "left_semi")
                .join(alerts.select(F.col("inventoryid").alias("prod_id")), "prod_id", "left_anti"))
    fresh = sold_out.select(F.col("prod_id").alias("inventoryid"),
                            F.lit(as_of).cast("timestamp").alias("empty_date"))
    return alerts.select("inventoryid", "empty_date").unionByName(fresh)


def charge_and_reward(db: Tables, decisions: DataFrame, as_written: bool = False) -> DataFrame:
    """Debit the paying wallet once per accepted order and add 5% loyalty points.

    The wallet is chosen by the customer's latest checkout method before
    the paying event (``use_points``: loyalty; otherwise balance).  Cost is
    ``totalamount x 100``, where a total that is missing or 0 is that of the
    order's lines with tax; points gained are ``round(cost x 0.05)`` per order.
    Returns ``customerid, balance, loyalty`` for customers with an
    accepted order.

    With ``as_written`` each accepted order also takes ``round(totalamount)``
    from the balance whichever wallet paid: the second debit of a checkout
    that charged the cents wallet once in cents and once in dollars.
    """
    accepted = decisions.filter(F.col("decision") == "accepted").select("orderid", "customerid", "seq")
    ids = accepted.select("orderid")
    nets = (db.orderdetail.join(ids, "orderid", "left_semi").groupBy("orderid")
            .agg(F.sum(F.coalesce("price", dec("0.00"))).alias("_net")))
    stored = F.when(F.col("totalamount") != 0, F.col("totalamount"))
    totals = (db.shop_orders.join(ids, "orderid", "left_semi").join(nets, "orderid", "left")
              .select("orderid", F.coalesce(stored, with_tax(F.col("_net"), F.col("tax"))).alias("totalamount")))
    # Payments and checkouts in one sequence per customer: each payment takes the last method before it.
    methods = (checkouts(db.shop_events).join(accepted.select("customerid").distinct(), "customerid", "left_semi")
               .select("customerid", F.col("event_id").alias("seq"), F.lit(None).cast("bigint").alias("orderid"),
                       F.struct(F.col("event_id"), "method").alias("_m")))
    both = methods.unionByName(accepted, allowMissingColumns=True)
    bounds = both.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    chosen = (running_aggregates(both, ["customerid"], [F.col("seq")], {"_last": (F.col("_m"), "max", False)},
                                 chunk_by=(F.col("seq"), True, bounds["lo"] or 0, bounds["hi"] or 0))
              .filter(F.col("orderid").isNotNull()).select("orderid", F.col("_last.method").alias("method")))
    per_order = (accepted.join(totals, "orderid", "left").join(chosen, "orderid", "left")
                 .withColumn("_cost", (F.coalesce("totalamount", dec("0.00")) * 100).cast("bigint"))
                 .withColumn("_points", F.col("method") == "use_points")
                 .withColumn("_gain", F.round(F.col("_cost") * F.lit(REWARD_RATE)).cast("bigint")))
    per_customer = per_order.groupBy("customerid").agg(
        F.sum(F.when(~F.coalesce("_points", F.lit(False)), F.col("_cost")).otherwise(0)).alias("_money"),
        F.sum(F.when(F.coalesce("_points", F.lit(False)), F.col("_cost")).otherwise(0)).alias("_spent"),
        F.sum("_gain").alias("_gain"),
        F.sum(F.round(F.coalesce("totalamount", dec("0.00"))).cast("bigint") if as_written
              else F.lit(0)).alias("_second"))
    return (per_customer.join(db.customers.select("customerid", "balance", "loyalty"),
                              "customerid", "left")
            .select("customerid",
                    (F.coalesce("balance", F.lit(0)) - F.col("_money") - F.col("_second"))
                    .cast("bigint").alias("balance"),
                    (F.coalesce("loyalty", F.lit(0)) - F.col("_spent") + F.col("_gain"))
                    .cast("int").alias("loyalty")))


def open_new_carts(db: Tables, requests: DataFrame, as_of: dt.date,
                   tax: str = str(DEFAULT_TAX)) -> DataFrame:
    """An empty cart per request (``seq, customerid``), numbered after the highest order id.

    Numbers follow ``seq``; the numbering is a parallel scan (see
    :mod:`reelmart.operators.sequence`).  Returns rows of ``shop_orders``.
    """
    start = max_key(db.shop_orders, "orderid") + 1
    numbered = number_rows(requests.select("seq", "customerid"), ["seq", "customerid"], "orderid",
                           start, chunk_by=(F.col("seq"), True))
    return numbered.select(
        "orderid", F.lit(as_of).cast("date").alias("orderdate"), "customerid",
        dec("0.00").cast(MONEY_TYPE).alias("netamount"), dec(tax).cast("decimal(5,2)").alias("tax"),
        dec("0.00").cast(MONEY_TYPE).alias("totalamount"),
        F.lit(None).cast("string").alias("status")).select(*ORDER_COLUMNS)


def apply_line_changes(db: Tables) -> dict[str, DataFrame]:
    """Apply order-line change events to order totals.

    An insert or update is rejected when the product's non-NULL stock is
    below the new quantity.  For accepted changes ``delta`` is the new
    price, new minus old, or minus the old price (NULL as 0); the net
    gains ``sum(delta)`` and the total gains ``sum(round(delta x (1 +
    tax/100), 2))``, rounded per change.  NULL amounts stay NULL.
    Returns ``orders`` (``orderid, netamount, totalamount`` for existing
    orders with accepted changes) and ``rejected``.
    """
    changes = line_changes(db.shop_events).join(
        db.inventory.select("prod_id", "stock"), "prod_id", "left")
    rejected_cond = (F.col("op").isin("insert", "update") & F.col("stock").isNotNull()
                     & (F.col("stock") < F.col("quantity")))
    rejected = changes.filter(F.coalesce(rejected_cond, F.lit(False)))
    accepted = changes.filter(~F.coalesce(rejected_cond, F.lit(False)))
    return {"orders": order_deltas(db.shop_orders, accepted), "rejected": rejected.drop("stock")}


def line_delta(op: str = "op") -> F.Column:
    """The net amount change of one line change."""
    new = F.coalesce(F.col("new_price"), dec("0.00"))
    old = F.coalesce(F.col("old_price"), dec("0.00"))
    return (F.when(F.col(op) == "insert", new)
            .when(F.col(op) == "update", new - old)
            .when(F.col(op) == "delete", -old))


def order_deltas(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Fold line changes (``orderid, op, old_price, new_price``) into order amounts.

    Each change's total delta is rounded on its own, so totals match a
    system that updates the order once per change.  Changes of unknown
    orders are dropped.
    """
    taxed = (changes.join(orders.select("orderid", "tax"), "orderid")
             .withColumn("_d", line_delta())
             .withColumn("_t", with_tax(F.col("_d"), F.col("tax"))))
    sums = taxed.groupBy("orderid").agg(F.sum("_d").alias("_dn"), F.sum("_t").alias("_dt"))
    return (orders.select("orderid", "netamount", "totalamount").join(sums, "orderid")
            .select("orderid",
                    (F.col("netamount") + F.col("_dn")).cast(MONEY_TYPE).alias("netamount"),
                    (F.col("totalamount") + F.col("_dt")).cast(MONEY_TYPE).alias("totalamount")))


def repriced_lines(db: Tables, as_written: bool = False) -> DataFrame:
    """Reprice open-cart lines from list price less the customer's promo percentage.

    The latest promo event per customer wins; a NULL promo changes
    nothing.  Each priced line becomes ``quantity x round(list x (1 -
    promo/100), 2)``, computed from the list price so promos never
    compound, and the cart's net and total are recomputed.  Returns
    ``orderid, prod_id, price, quantity, netamount, totalamount`` per
    repriced line (one row per stored line, repeats included).

    With ``as_written`` the promo is used as a fraction (``list x (1 -
    promo)``), the lines of all the customer's orders are repriced while
    only open carts get new amounts, and a NULL promo sets the prices to
    NULL; this reproduces figures that were computed that way.
    """
    promos = (promo_changes(db.shop_events).groupBy("customerid")
              .agg(F.max(F.struct("event_id", "promo")).alias("_p"))
              .select("customerid", F.col("_p.promo").alias("promo")))
    if not as_written:
        promos = promos.filter(F.col("promo").isNotNull())
    orders = db.shop_orders.select("orderid", "customerid", "tax", "status").join(promos, "customerid")
    if not as_written:
        orders = orders.filter(F.col("status").isNull())
    lines = (db.orderdetail.join(orders.select("orderid", "promo"), "orderid")
             .join(db.products.select("prod_id", F.col("price").alias("_list")), "prod_id", "left"))
    share = F.col("promo") if as_written else F.col("promo") * dec("0.01")
    unit = F.round(F.col("_list") * (F.lit(1) - share), 2)
    lines = lines.withColumn("_repriced", F.col("_list").isNotNull()).withColumn(
        "new_price", F.when(F.col("_repriced"), (F.col("quantity") * unit).cast(MONEY_TYPE))
        .otherwise(F.col("price")))
    nets = lines.groupBy("orderid").agg(
        F.sum(F.coalesce("new_price", dec("0.00"))).alias("_net"))
    carts = orders.filter(F.col("status").isNull())
    amounts = carts.join(nets, "orderid").select(
        "orderid", F.col("_net").cast(MONEY_TYPE).alias("netamount"),
        with_tax(F.col("_net"), F.col("tax")).cast(MONEY_TYPE).alias("totalamount"))
    return (lines.filter("_repriced").join(amounts, "orderid", "left")
            .select("orderid", "prod_id", F.col("new_price").alias("price"), "quantity",
                    "netamount", "totalamount"))


def apply_promos(db: Tables, as_written: bool = False) -> DataFrame:
    """:func:`repriced_lines` without the quantity: ``orderid, prod_id, price, netamount, totalamount``."""
    return repriced_lines(db, as_written).drop("quantity")
