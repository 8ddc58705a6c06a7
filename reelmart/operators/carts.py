"""Carts and order lines: views of carts and orders, and cart commands.

An order whose ``status`` is NULL is a customer's open cart; a customer's
cart is the open order with the lowest id.  Guest carts have no order: they
exist only as the result of guest commands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.expressions import DEFAULT_TAX, MONEY_TYPE, WIDE_MONEY_TYPE, dec, with_tax
from reelmart.operators.events import cart_commands, guest_commands, guest_merges
from reelmart.operators.migrate import merge_duplicate_lines
from reelmart.operators.sequence import rank_within, running_aggregates
from reelmart.session import materialize
from reelmart.sources.tables import Tables


def open_orders(db: Tables) -> DataFrame:
    """All open carts (NULL-status orders)."""
    return db.shop_orders.filter(F.col("status").isNull())


def first_carts(db: Tables) -> DataFrame:
    """``customerid, orderid``: each customer's open order with the lowest id."""
    return open_orders(db).groupBy("customerid").agg(F.min("orderid").alias("orderid"))


def order_lines(db: Tables, order_keys: DataFrame | None = None) -> DataFrame:
    """Lines of orders with title, current unit price, quantity and the stored line price.

    ``order_keys`` (``orderid, customerid``) selects the orders; a line counts
    only when the pair matches the order.  Lines whose product or film is
    missing are dropped.
    """
    orders = db.shop_orders.select("orderid", "customerid")
    if order_keys is not None:
        orders = orders.join(order_keys.select("orderid", "customerid"),
                             ["orderid", "customerid"], "left_semi")
    return (db.orderdetail.join(orders.select("orderid"), "orderid", "left_semi")
            .join(db.products.select("prod_id", "movieid", F.col("price").alias("unit_price")),
                  "prod_id")
            .join(db.imdb_movies.select("movieid", F.col("movietitle").alias("title")), "movieid")
            .select("orderid", "prod_id", "title", "unit_price", "quantity",
                    F.col("price").alias("paid_amount")))


def open_carts(db: Tables) -> DataFrame:
    """Each customer's cart with its visible lines (product with inventory row and film).

    A cart without visible lines gives one row with NULL line fields.
    """
    carts = first_carts(db)
    visible = (db.orderdetail.join(carts.select("orderid"), "orderid", "left_semi")
               .join(db.products.select("prod_id", "movieid", F.col("price").alias("unit_price"),
                                        "description"), "prod_id")
               .join(db.imdb_movies.select("movieid", F.col("movietitle").alias("title")), "movieid")
               .join(db.inventory.select("prod_id", "stock"), "prod_id")
               .select("orderid", "prod_id", "title", "quantity",
                       F.col("price").alias("line_price"), "unit_price", "description", "stock"))
    return carts.join(visible, "orderid", "left").select(
        "customerid", "orderid", "prod_id", "title", "quantity", "line_price", "unit_price",
        "description", "stock")


def stock_shortfalls(db: Tables) -> DataFrame:
    """Open-cart lines asking for more than the stock: ``orderid, prod_id, quantity, stock``.

    Equal passes, and so does a product without an inventory row or with NULL stock.
    """
    cart_lines = db.orderdetail.join(open_orders(db).select("orderid"), "orderid", "left_semi")
    return (cart_lines.join(db.inventory.filter(F.col("stock").isNotNull())
                            .select("prod_id", "stock"), "prod_id")
            .filter(F.col("stock") < F.col("quantity"))
            .select("orderid", "prod_id", "quantity", "stock"))


def short_carts(db: Tables) -> DataFrame:
    """``orderid, customerid, short_lines``: open carts holding at least one short line."""
    return (stock_shortfalls(db).groupBy("orderid").agg(F.count(F.lit(1)).alias("short_lines"))
            .join(open_orders(db).select("orderid", "customerid"), "orderid"))


def cart_summary(db: Tables) -> DataFrame:
    """Per open cart: line count, unit count, line total and whether it has lines."""
    carts = open_orders(db).select("orderid", "customerid")
    per_order = (db.orderdetail.join(carts.select("orderid"), "orderid", "left_semi")
                 .groupBy("orderid").agg(
                     F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                     F.sum(F.coalesce("price", dec("0.00"))).alias("amount")))
    return (carts.join(per_order, "orderid", "left")
            .select("orderid", "customerid",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
                    F.coalesce("amount", dec("0.00")).cast(WIDE_MONEY_TYPE).alias("amount"),
                    (F.coalesce("lines", F.lit(0)) > 0).alias("non_empty")))


def alerted_products(db: Tables) -> DataFrame:
    """``prod_id`` of products whose stock is 0 (the alert set)."""
    return db.inventory.filter(F.col("stock") == 0).select("prod_id")


def _last_by_event(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """The value of the highest ``event_id`` per key (NULL values included)."""
    return (df.groupBy(*keys).agg(F.max(F.struct("event_id", value)).alias("_last"))
            .select(*keys, F.col(f"_last.{value}").alias(value),
                    F.col("_last.event_id").alias("event_id")))


def guest_cart_lines(db: Tables, skip_alerted: bool = True) -> DataFrame:
    """Final guest-cart lines: ``cart_id, prod_id, quantity``.

    The last command per line wins: a positive quantity sets it, zero,
    negative or NULL removes it.  This is a grouped "latest value"
    aggregate, so a very busy cart is combined on each task first.
    With ``skip_alerted`` commands for unknown or alerted products are
    ignored.
    """
    cmds = guest_commands(db.shop_events)
    if skip_alerted:
        cmds = (cmds.join(db.products.select("prod_id"), "prod_id", "left_semi")
                .join(alerted_products(db), "prod_id", "left_anti"))
    last = _last_by_event(cmds, ["cart_id", "prod_id"], "quantity")
    return (last.filter(F.col("quantity").isNotNull() & (F.col("quantity") > 0))
            .select("cart_id", "prod_id", F.col("quantity").cast("int")))


def apply_guest_commands(db: Tables) -> DataFrame:
    """Guest carts after their set commands: ``cart_id, prod_id, quantity``."""
    return guest_cart_lines(db, skip_alerted=True)


def quote_guest_carts(db: Tables, tax: str = str(DEFAULT_TAX), as_written: bool = False) -> DataFrame:
    """Price guest carts: ``cart_id, lines, amount, total``.

    ``amount`` sums list price x quantity over lines of existing, priced,
    non-alerted products (alerted ones add 0); ``total`` adds the tax.
    With ``as_written`` the unit prices are first cut to whole dollars, as
    the shop's cart total once did (its displayed lines kept the cents).
    """
    lines = guest_cart_lines(db, skip_alerted=False)
    priced = (db.products.filter(F.col("price").isNotNull()).select("prod_id", "price")
              .join(alerted_products(db), "prod_id", "left_anti"))
    if as_written:
        priced = priced.withColumn("price", F.floor("price").cast(MONEY_TYPE))
    amounts = lines.join(priced, "prod_id", "left").withColumn(
        "_amount", F.coalesce(F.col("price") * F.col("quantity"), dec("0.00")))
    per_cart = amounts.groupBy("cart_id").agg(F.count(F.lit(1)).alias("lines"),
                                              F.sum("_amount").alias("amount"))
    return per_cart.select(
        "cart_id", F.col("lines").cast("bigint"),
        F.col("amount").cast(WIDE_MONEY_TYPE).alias("amount"),
        with_tax(F.col("amount"), dec(tax)).cast(WIDE_MONEY_TYPE).alias("total"))


def order_history(db: Tables, customer_ids=None) -> DataFrame:
    """Closed orders per customer, newest first, with nested lines.

    ``rank`` numbers a customer's orders by date then id, descending; the
    numbering is a parallel scan, so a customer with a huge history is
    split over several tasks.  ``lines`` is sorted by title, quantity and
    paid amount; ``amount`` uses today's list price and ``paid_amount`` the
    stored line price.
    """
    orders = db.shop_orders.filter(F.col("status").isNotNull())
    if customer_ids is not None:
        if isinstance(customer_ids, DataFrame):
            orders = orders.join(customer_ids.select(
                F.col(customer_ids.columns[0]).alias("customerid")), "customerid", "left_semi")
        else:
            orders = orders.filter(F.col("customerid").isin(list(customer_ids)))
    orders = orders.select("customerid", "orderid", "orderdate", "totalamount")
    lines = (order_lines(db.replace(shop_orders=orders))
             .groupBy("orderid").agg(F.sort_array(F.collect_list(F.struct(
                 "title", "quantity", "paid_amount",
                 (F.col("unit_price") * F.col("quantity")).cast(WIDE_MONEY_TYPE).alias("amount"))))
                 .alias("_lines")))
    ranked = rank_within(orders, ["customerid"],
                         [F.col("orderdate").desc(), F.col("orderid").desc()], "rank",
                         chunk_by=(F.unix_date("orderdate"), False))
    empty = F.array().cast(
        "array<struct<title:string,quantity:int,amount:decimal(28,2),paid_amount:decimal(18,2)>>")
    return (ranked.join(lines, "orderid", "left")
            .select("customerid", "rank", "orderid", "orderdate", "totalamount",
                    F.coalesce(F.transform("_lines", lambda x: F.struct(
                        x["title"].alias("title"), x["quantity"].alias("quantity"),
                        x["amount"].alias("amount"), x["paid_amount"].alias("paid_amount"))),
                        empty).alias("lines")))


def fold_cart_commands(commands: DataFrame, initial: DataFrame) -> DataFrame:
    """Apply ordered add/set commands to cart lines with a stock cap.

    ``commands``: ``event_id, orderid, prod_id, op, quantity, stock`` (stock
    NULL means no cap).  A ``set`` without a quantity changes nothing.
    ``initial``: ``orderid, prod_id, quantity`` of the lines before the
    commands.  Returns every command with
    ``present_after``, ``quantity_after`` and ``refused``.

    The sequential rules are evaluated with running aggregates instead of
    collecting each line's commands:

    1. whether a line exists only changes on deletes (``set`` to 0 or less)
       and on adds, so the latest of each, before and after every command,
       gives it;
    2. adds to an existing line are counted as they come;
    3. the quantity is the last "anchor" (an add that creates the line, or
       an accepted ``set``) plus the adds since, capped at the stock.

    All three are parallel scans split into ``event_id`` ranges, so a cart
    line with a very long command history is spread over several tasks.
    """
    k = ["orderid", "prod_id"]
    df = (commands.join(initial.select(*k, F.col("quantity").alias("q0")), k, "left")
          .withColumn("present0", F.col("q0").isNotNull()))
    bounds = commands.agg(F.min("event_id").alias("lo"), F.max("event_id").alias("hi")).first()
    by_event = (F.col("event_id"), True, bounds["lo"] or 0, bounds["hi"] or 0)
    order = [F.col("event_id")]
    is_add = F.col("op") == "add"
    is_del = F.coalesce((F.col("op") == "set") & (F.col("quantity") <= 0), F.lit(False))
    is_set = F.coalesce((F.col("op") == "set") & (F.col("quantity") > 0), F.lit(False))
    can_create = F.col("stock").isNull() | (F.col("stock") >= 1)
    del_id = F.when(is_del, F.col("event_id"))
    add_id = F.when(is_add & can_create, F.col("event_id"))
    df = running_aggregates(df, k, order, {
        "_del_upto": (del_id, "max", True), "_del_before": (del_id, "max", False),
        "_add_upto": (add_id, "max", True), "_add_before": (add_id, "max", False)},
        chunk_by=by_event)

    def presence(last_del, last_add):
        return (F.when(F.col(last_del).isNull() & F.col(last_add).isNull(), F.col("present0"))
                .otherwise(F.coalesce(F.col(last_add), F.lit(-1)) > F.coalesce(F.col(last_del), F.lit(-1))))

    df = (df.withColumn("present_before", presence("_del_before", "_add_before"))
          .withColumn("present_after", presence("_del_upto", "_add_upto"))
          .drop("_del_upto", "_del_before", "_add_upto", "_add_before"))
    grows = is_add & F.col("present_before")
    df = running_aggregates(df, k, order, {
        "_grow_n": (F.when(grows, 1).otherwise(0), "sum", True)}, chunk_by=by_event)
    creates = is_add & ~F.col("present_before") & can_create
    accepted_set = is_set & F.col("present_before") & (
        F.col("stock").isNull() | (F.col("quantity") <= F.col("stock")))
    anchor_value = F.when(creates, F.lit(1)).when(accepted_set, F.col("quantity"))
    anchor = F.when(creates | accepted_set, F.struct(
        F.col("event_id"), anchor_value.alias("v"), F.col("_grow_n").alias("g")))
    df = running_aggregates(df, k, order, {"_anchor": (anchor, "max", True)}, chunk_by=by_event)
    base = F.coalesce(F.col("_anchor.v"), F.col("q0"))
    grown = F.col("_grow_n") - F.coalesce(F.col("_anchor.g"), F.lit(0))
    capped = (F.when(F.col("stock").isNull(), base + grown)
              .when(base >= F.col("stock"), base)
              .otherwise(F.least(base + grown, F.col("stock"))))
    grown_before = grown - F.when(grows, 1).otherwise(0)
    value_before_grow = (F.when(F.col("stock").isNull(), base + grown_before)
                         .when(base >= F.col("stock"), base)
                         .otherwise(F.least(base + grown_before, F.col("stock"))))
    refused = ((is_add & ~F.col("present_before") & ~can_create)
               | (grows & F.col("stock").isNotNull() & (value_before_grow + 1 > F.col("stock")))
               | (is_set & F.col("present_before") & F.col("stock").isNotNull()
                  & (F.col("quantity") > F.col("stock"))))
    return df.select("event_id", *k, "op", "quantity", "stock", "q0", "present0",
                     "present_after",
                     F.when(F.col("present_after"), capped).cast("int").alias("quantity_after"),
                     refused.alias("refused"))


def apply_cart_commands(db: Tables) -> dict[str, DataFrame]:
    """Apply stored-cart add/set commands in ``event_id`` order.

    Commands for carts that are not open orders, or for products that do
    not exist or have no price, are ignored.  Returns ``lines`` (the final
    lines of every touched cart line still present, priced at quantity x
    list price), ``refused`` (refused commands) and ``changes`` (the net
    line-change feed: insert, update or delete per touched line).  The
    fold is written once, since all three outputs read it.
    """
    cmds = (cart_commands(db.shop_events)
            .withColumnRenamed("cart_id", "orderid")
            .join(open_orders(db).select("orderid"), "orderid", "left_semi")
            .join(db.products.filter(F.col("price").isNotNull())
                  .select("prod_id", F.col("price").alias("list_price")), "prod_id")
            .join(db.inventory.select("prod_id", "stock"), "prod_id", "left"))
    cmds = materialize(cmds.drop("list_price"), "cart_commands")
    touched = cmds.select("orderid", "prod_id").distinct()
    initial = merge_duplicate_lines(db.orderdetail.join(touched, ["orderid", "prod_id"], "left_semi"))
    folded = materialize(fold_cart_commands(cmds, initial), "cart_fold")
    k = ["orderid", "prod_id"]
    last = (folded.groupBy(*k).agg(F.max(F.struct(
        "event_id", "present_after", "quantity_after", "present0", "q0")).alias("s"))
        .select(*k, "s.*")
        .join(db.products.select("prod_id", F.col("price").alias("list_price")), "prod_id")
        .join(initial.select(*k, F.col("price").alias("old_price")), k, "left"))
    new_price = (F.col("quantity_after") * F.col("list_price")).cast(MONEY_TYPE)
    lines = last.filter("present_after").select(
        *k, F.col("quantity_after").alias("quantity"), new_price.alias("price"))
    op = (F.when(~F.col("present0") & F.col("present_after"), "insert")
          .when(F.col("present0") & ~F.col("present_after"), "delete")
          .when(F.col("present0") & F.col("present_after")
                & (F.col("quantity_after") != F.col("q0")), "update"))
    changes = (last.withColumn("op", op).filter(F.col("op").isNotNull())
               .select("op", *k, "old_price",
                       F.when(F.col("present_after"), new_price).alias("new_price"),
                       F.col("q0").alias("old_quantity"),
                       F.col("quantity_after").alias("new_quantity")))
    refused = folded.filter("refused").select("event_id", *k, "op", "quantity", "stock")
    return {"lines": lines, "refused": refused, "changes": changes}


def merge_guest_carts(db: Tables) -> DataFrame:
    """Merge guest carts into the customers' stored carts at log-in.

    The last log-in event per guest cart names the customer; the target is
    that customer's lowest open order.  A guest line replaces the stored
    quantity when the stock allows (no stock row or NULL stock allows);
    otherwise the stored line stays.  Of several guest carts of a customer, the
    latest whose quantity fits counts.  Returns all lines of the target
    carts: ``orderid, prod_id, quantity, price``.
    """
    merges = _last_by_event(guest_merges(db.shop_events), ["cart_id"], "customerid")
    targets = merges.join(first_carts(db), "customerid").select(
        "cart_id", "orderid", F.col("event_id").alias("merge_id"))
    stock = db.inventory.select("prod_id", "stock")
    guest = (apply_guest_commands(db).join(targets, "cart_id").join(stock, "prod_id", "left")
             .filter(F.col("stock").isNull() | (F.col("quantity") <= F.col("stock"))))
    guest = (guest.groupBy("orderid", "prod_id")
             .agg(F.max(F.struct("merge_id", "quantity")).alias("_g"))
             .select("orderid", "prod_id", F.col("_g.quantity").alias("guest_quantity")))
    allowed = (guest.join(db.products.select("prod_id", "price"), "prod_id")
               .select("orderid", "prod_id", F.col("guest_quantity").alias("quantity"),
                       (F.col("guest_quantity") * F.col("price")).cast(MONEY_TYPE).alias("price")))
    stored = merge_duplicate_lines(
        db.orderdetail.join(targets.select("orderid").distinct(), "orderid", "left_semi"))
    kept = stored.join(allowed.select("orderid", "prod_id"), ["orderid", "prod_id"], "left_anti")
    return kept.select("orderid", "prod_id", "quantity", "price").unionByName(allowed)


def cart_demand_by_product(db: Tables) -> DataFrame:
    """Units asked for in open carts per product, against its stock.

    ``short`` is true when the product has a non-NULL stock below the
    summed demand, i.e. not every open cart holding it could be paid.
    Lines are summed per product map-side before the inventory join.

    Returns ``prod_id bigint, carts bigint, units bigint, stock int, short boolean``.
    """
    demand = (db.orderdetail.join(open_orders(db).select("orderid"), "orderid", "left_semi")
              .groupBy("prod_id").agg(F.count_distinct("orderid").alias("carts"),
                                      F.sum("quantity").alias("units")))
    return (demand.join(db.inventory.select("prod_id", "stock"), "prod_id", "left")
            .select("prod_id", F.col("carts").cast("bigint"), F.col("units").cast("bigint"), "stock",
                    F.coalesce(F.col("stock") < F.col("units"), F.lit(False)).alias("short")))
