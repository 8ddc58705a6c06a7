"""The analysts' sales table, stored by month.

A mart is a folder that only ever gains files.  Each load writes its sales to
a folder of its own, laid out by month, and then lists the months it covers.
Readers take each month from the newest load that lists it, so reloading a
month touches no other file, and a load that fails half-way changes nothing.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions.expressions import WIDE_MONEY_TYPE, month_bounds, month_text
from reelmart.operators.analytics import closed_orders
from reelmart.sources.sinks import write_clustered, write_table
from reelmart.sources.tables import Tables

SALES_SCHEMA = ("orderid bigint, orderdate date, customerid bigint, country string, prod_id bigint, movieid bigint, "
                "film string, quantity int, price decimal(18,2), lacks array<string>, "
                "load string, set_aside boolean, month string")
LOADS_SCHEMA = "month string, load string, number int"


def joined_sales(db: Tables, month: str | None = None) -> DataFrame:
    """Each line of a closed order with its film and customer; of one ``yyyyMM`` month if given.

    ``lacks`` names what is missing: ``product``, ``film`` (of a product that
    exists) or ``customer``.  Sales that lack something are ``set_aside``.
    """
    orders = closed_orders(db).select("orderid", "orderdate", "customerid")
    if month is not None:
        first, end = month_bounds(month)
        orders = orders.filter((F.col("orderdate") >= F.lit(first).cast("date")) & (F.col("orderdate") < F.lit(end).cast("date")))
    here = F.lit(True)
    # Films go to products and customers to orders first: these are few, so the many lines move less often.
    products = (db.products.select("prod_id", "movieid", here.alias("has_product"))
                .join(db.imdb_movies.select("movieid", F.col("movietitle").alias("film"), here.alias("has_film")), "movieid", "left"))
    orders = orders.join(db.customers.select("customerid", "country", here.alias("has_customer")), "customerid", "left")
    sales = db.orderdetail.join(orders, "orderid").join(products, "prod_id", "left")
    lacks = F.array_compact(F.array(
        F.when(F.col("has_product").isNull(), "product"),
        F.when(F.col("has_product") & F.col("has_film").isNull(), "film"),
        F.when(F.col("has_customer").isNull(), "customer")))
    return sales.select("orderid", "orderdate", "customerid", "country", "prod_id", "movieid", "film", "quantity", "price",
                        lacks.alias("lacks"), (F.size(lacks) > 0).alias("set_aside"), month_text("orderdate").alias("month"))


def _add_load(sales: DataFrame, mart: str, number: int, months: DataFrame | None = None) -> None:
    load = uuid.uuid4().hex
    path = write_clustered(sales, f"{mart}/sales/load={load}", ["set_aside", "month"], ["movieid", "orderid"])
    if months is None:
        months = sales.sparkSession.read.schema("month string").parquet(path).distinct()
    write_table(months.select("month", F.lit(load).alias("load")), f"{mart}/loads/number={number}")


def build_mart(db: Tables, mart: str) -> None:
    """Write the sales of all months to the new folder ``mart``."""
    _add_load(joined_sales(db), mart, 0)


def reload_month(db: Tables, mart: str, month: str) -> None:
    """Replace one ``yyyyMM`` month by what the tables hold now; only its orders are read."""
    spark = db.shop_orders.sparkSession
    newest = spark.read.schema(LOADS_SCHEMA).parquet(f"{mart}/loads").agg(F.max("number")).first()[0]
    _add_load(joined_sales(db, month), mart, (-1 if newest is None else newest) + 1,
              spark.createDataFrame([(month,)], "month string"))


def read_mart(spark: SparkSession, mart: str) -> DataFrame:
    """The current sales of a mart, those set aside included.

    The list of months is short, so it becomes a filter on folders and
    replaced months are never opened.
    """
    current = (spark.read.schema(LOADS_SCHEMA).parquet(f"{mart}/loads")
               .groupBy("month").agg(F.max_by("load", "number").alias("load"))
               .groupBy("load").agg(F.collect_list("month").alias("months")).collect())
    chosen = [(F.col("load") == r["load"]) & F.col("month").isin(r["months"]) for r in current]
    sales = spark.read.schema(SALES_SCHEMA).parquet(f"{mart}/sales")
    return sales.filter(reduce(lambda a, b: a | b, chosen, F.lit(False))).drop("load")


def sum_sales(sales: DataFrame) -> DataFrame:
    """Orders, customers, units and revenue by month, film and customer country, without sales set aside.

    Each sale moves once, to its month, film and country; there the first line of
    each order and customer counts it.
    """
    keys = ["month", "movieid", "country"]

    def once(col: str) -> Column:
        return F.when(F.row_number().over(Window.partitionBy(*keys, col).orderBy(col)) == 1, F.col(col))

    dealt = sales.filter(~F.col("set_aside")).select(*keys, "orderid", "customerid", "quantity", "price").repartition(*keys)
    return (dealt.withColumn("_order", once("orderid")).withColumn("_customer", once("customerid")).groupBy(*keys)
            .agg(F.count("_order").alias("orders"), F.count("_customer").alias("customers"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
                 F.coalesce(F.sum("price"), F.lit(0)).cast(WIDE_MONEY_TYPE).alias("revenue")))
