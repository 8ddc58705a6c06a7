"""Schema clean-up: duplicate lines, new columns, year ranges, balances,
attribute normalisation, price deflation and order-total backfill.

Every operator returns a new DataFrame; nothing is updated in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.expressions import (
    MONEY_TYPE,
    dec,
    first_year,
    last_year,
    money,
    seeded_uniform,
    with_tax,
)
from reelmart.sources.schemas import DROPPED_CUSTOMER_COLUMNS, ORDER_COLUMNS
from reelmart.sources.tables import Tables

#: Yearly deflation of list prices applied to old order lines.
DEFAULT_DEFLATION = "0.02"


def merge_duplicate_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(orderid, prod_id)``: unweighted average price (cents) and summed quantity.

    A pair seen once keeps its row; running it twice changes nothing.  Few pairs
    repeat, so lines are brought together before they are added up: sums per
    scan task would hold nearly every line of a file in memory.
    """
    return (lines.repartition("orderid", "prod_id").groupBy("orderid", "prod_id")
            .agg(money(F.avg("price")).alias("price"),
                 F.sum("quantity").cast("int").alias("quantity")))


def evolve_customers(customers: DataFrame) -> DataFrame:
    """Wallet columns (0 where NULL) and promo; the fourteen personal columns are dropped."""
    kept = [c for c in customers.columns if c not in DROPPED_CUSTOMER_COLUMNS]
    out = customers.select(*kept)
    if "promo" not in out.columns:
        out = out.withColumn("promo", F.lit(None).cast("smallint"))
    return out.select(
        "customerid", "address1", "email", "creditcard", "username", "password",
        F.coalesce("balance", F.lit(0)).cast("bigint").alias("balance"),
        F.coalesce("loyalty", F.lit(0)).cast("int").alias("loyalty"),
        F.col("promo").cast("smallint"))


def split_year_range(movies: DataFrame) -> DataFrame:
    """Add ``start_year`` and ``end_year`` (smallint) from the year text; bad parts give NULL."""
    return movies.withColumn("start_year", first_year("year")).withColumn("end_year", last_year("year"))


def unique_credits(credits: DataFrame) -> DataFrame:
    """One row per person, film and role; of repeated ones, the smallest by its other columns stays."""
    key = ["personid", "movieid", "role"]
    rest = [c for c in credits.columns if c not in key]
    if not rest:
        return credits.distinct()
    return (credits.groupBy(key).agg(F.min(F.struct(*rest)).alias("_rest"))
            .select(*(F.col(c) if c in key else F.col(f"_rest.{c}").alias(c) for c in credits.columns)))


def seed_balances(customers: DataFrame, max_balance: int = 100, seed: int = 0) -> DataFrame:
    """``customerid, balance``: a reproducible uniform integer in ``[0, max_balance]`` per customer."""
    return customers.select("customerid",
                            seeded_uniform(seed, F.col("customerid"), max_balance).alias("balance"))


def normalize_attribute(df: DataFrame, value: str, id_name: str,
                        carry: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Split a repeated text attribute into a dimension and a bridge.

    Returns ``(dimension, bridge)``: the dimension has ``id_name, value``
    with one positive id per distinct text; the bridge has ``movieid,
    id_name`` and the ``carry`` columns, one row per distinct input row.
    Ids come from ``monotonically_increasing_id`` (unique without moving
    rows to one task); the caller should materialise the dimension before
    using it twice, since the ids depend on the partitioning of one run.
    """
    dimension = (df.select(value).distinct()
                 .withColumn(id_name, F.monotonically_increasing_id() + F.lit(1))
                 .select(id_name, value))
    return dimension, _bridge(df, dimension, value, id_name, carry)


def _bridge(df: DataFrame, dimension: DataFrame, value: str, id_name: str,
            carry: Sequence[str]) -> DataFrame:
    rows = df.select("movieid", value, *carry).distinct()
    return rows.join(dimension, value).select("movieid", id_name, *carry)


def bridge_for(df: DataFrame, dimension: DataFrame, value: str, id_name: str,
               carry: Sequence[str] = ()) -> DataFrame:
    """The bridge of ``df`` against an already materialised dimension."""
    return _bridge(df, dimension, value, id_name, carry)


def deflate_line_prices(db: Tables, as_of_year: int, rate: str | float = DEFAULT_DEFLATION,
                        lines: DataFrame | None = None) -> DataFrame:
    """Reprice lines from the list price, deflated ``rate`` per year before ``as_of_year``.

    ``unit = round(list / (1 + rate)^(as_of_year - order year), 2)`` and
    the line price becomes ``quantity x unit``.  Lines whose order or
    product is missing, or whose list price is NULL, keep their price.
    """
    lines = db.orderdetail if lines is None else lines
    years = db.shop_orders.select("orderid", F.year("orderdate").alias("_oyear"))
    prices = db.products.select("prod_id", F.col("price").alias("_list"))
    joined = lines.join(years, "orderid", "left").join(prices, "prod_id", "left")
    factor = F.pow(F.lit(1.0) + F.lit(float(rate)), F.lit(int(as_of_year)) - F.col("_oyear"))
    unit = F.round(F.col("_list").cast("double") / factor, 2).cast(MONEY_TYPE)
    new_price = (F.col("quantity") * unit).cast(MONEY_TYPE)
    return joined.select(
        "orderid", "prod_id",
        F.when(F.col("_oyear").isNotNull() & F.col("_list").isNotNull(), new_price)
        .otherwise(F.col("price")).alias("price"),
        "quantity")


def backfill_order_totals(db: Tables, lines: DataFrame | None = None) -> DataFrame:
    """Fill NULL net or total amounts of orders that have lines.

    ``netamount = sum(line prices, NULL as 0)`` and ``totalamount =
    round(netamount x (1 + tax/100), 2)``; both are set when either is
    NULL.  Orders without lines, or with both amounts, keep theirs.
    """
    lines = db.orderdetail if lines is None else lines
    sums = lines.groupBy("orderid").agg(
        F.sum(F.coalesce("price", dec("0.00"))).alias("_net"))
    joined = db.shop_orders.join(sums, "orderid", "left")
    fill = (F.col("netamount").isNull() | F.col("totalamount").isNull()) & F.col("_net").isNotNull()
    return joined.select(
        "orderid", "orderdate", "customerid",
        F.when(fill, F.col("_net").cast(MONEY_TYPE)).otherwise(F.col("netamount")).alias("netamount"),
        "tax",
        F.when(fill, with_tax(F.col("_net"), F.col("tax")).cast(MONEY_TYPE))
        .otherwise(F.col("totalamount")).alias("totalamount"),
        "status").select(*ORDER_COLUMNS)
