"""Deleting customers with everything that depends on them.

A delete is two joins per foreign-key step: a semi join finds the victims
and an anti join keeps the survivors.  All counts are taken from the same
input snapshot, so a report can never describe half a purge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.quality import FOREIGN_KEYS, ForeignKey
from reelmart.sources.tables import Tables


def _wanted_cities(spark, cities: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(c,) for c in dict.fromkeys(cities)], "city string")


def purge_impact(db: Tables, cities: Sequence[str]) -> DataFrame:
    """Per requested city: its customers, their orders and those orders' lines (0 when none).

    Lines are counted per order and orders per customer before the city
    totals, so each join carries one row per key instead of one per line.
    """
    spark = db.customers.sparkSession
    wanted = _wanted_cities(spark, cities)
    cust = db.customers.filter(F.col("city").isin(list(dict.fromkeys(cities)))) \
        .select("customerid", "city")
    owned = (db.shop_orders.select("orderid", "customerid")
             .join(cust.select("customerid"), "customerid", "left_semi"))
    lines_per_order = (db.orderdetail.join(owned.select("orderid"), "orderid", "left_semi")
                       .groupBy("orderid").agg(F.count(F.lit(1)).alias("_lines")))
    per_customer = (owned.join(lines_per_order, "orderid", "left")
                    .groupBy("customerid").agg(F.count(F.lit(1)).alias("_orders"),
                                               F.sum(F.coalesce("_lines", F.lit(0))).alias("_lines")))
    per_city = (cust.join(per_customer, "customerid", "left").groupBy("city")
                .agg(F.count(F.lit(1)).alias("customers"),
                     F.sum(F.coalesce("_orders", F.lit(0))).alias("orders"),
                     F.sum(F.coalesce("_lines", F.lit(0))).alias("lines")))
    return wanted.join(per_city, "city", "left").select(
        "city", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                  for c in ("customers", "orders", "lines")])


class DeleteBlocked(RuntimeError):
    """An alert still refers to an inventory row that the delete would remove."""


#: The key column that other tables refer to, per table.
REFERENCED_KEYS = {
    "customers": "customerid", "shop_orders": "orderid", "products": "prod_id",
    "imdb_movies": "movieid", "imdb_people": "personid", "inventory": "prod_id",
}


def cascade_delete_rows(db: Tables, table: str, keys: DataFrame,
                        fks: Sequence[ForeignKey] = FOREIGN_KEYS,
                        alerts: DataFrame | None = None) -> dict[str, DataFrame]:
    """Delete the rows of ``table`` whose key is in ``keys`` and everything that depends on them.

    The foreign keys are walked from the table down, each table after all
    of its parents: a child row goes when any of its foreign keys points at
    a deleted parent row.  Each step joins the child with the distinct
    deleted keys of each parent and flags the hits; the flag splits the
    child into victims and survivors in one pass.  NULL keys never match.
    An alert on a deleted inventory row blocks the whole delete
    (:class:`DeleteBlocked`), as alerts do not cascade.  Returns, for every
    table touched, its survivors under the table's name and its removed
    rows under ``deleted_<table>``.
    """
    key = REFERENCED_KEYS[table]
    wanted = keys.select(F.col(keys.columns[0]).alias(key)).distinct()
    result = {table: db[table].join(wanted, key, "left_anti"),
              f"deleted_{table}": db[table].join(wanted, key, "left_semi")}
    reach = _reachable(table, fks)
    remaining = [t for t in dict.fromkeys(fk.child for fk in fks) if t in reach and t != table]
    while remaining:
        for child in remaining:
            links = [fk for fk in fks if fk.child == child and fk.parent in reach]
            if all(f"deleted_{fk.parent}" in result for fk in links):
                break
        else:
            raise RuntimeError("the foreign keys form a cycle")
        flagged = db[child].withColumn("_gone", F.lit(False))
        for i, fk in enumerate(links):
            gone = (result[f"deleted_{fk.parent}"].select(F.col(fk.parent_column).alias(fk.column))
                    .distinct().withColumn(f"_hit{i}", F.lit(True)))
            flagged = (flagged.join(gone, fk.column, "left")
                       .withColumn("_gone", F.col("_gone") | F.coalesce(f"_hit{i}", F.lit(False)))
                       .drop(f"_hit{i}"))
        columns = db[child].columns
        result[f"deleted_{child}"] = flagged.filter("_gone").select(*columns)
        result[child] = flagged.filter(~F.col("_gone")).select(*columns)
        remaining.remove(child)
    if "deleted_inventory" in result:
        if alerts is None:
            alerts = db.inventory.filter(F.col("stock") == 0).select(
                F.col("prod_id").alias("inventoryid"))
        gone = result["deleted_inventory"].select(F.col("prod_id").alias("inventoryid"))
        if not alerts.join(gone, "inventoryid", "left_semi").isEmpty():
            raise DeleteBlocked("alerts refer to inventory rows the delete would remove")
    return result


def _reachable(table: str, fks: Sequence[ForeignKey]) -> set[str]:
    """Tables that depend on ``table`` through the foreign keys, the table included."""
    seen, frontier = {table}, [table]
    while frontier:
        parent = frontier.pop()
        for fk in fks:
            if fk.parent == parent and fk.child not in seen:
                seen.add(fk.child)
                frontier.append(fk.child)
    return seen


def cascade_delete(db: Tables, victims: DataFrame) -> dict[str, DataFrame]:
    """Remove customers (``victims`` has ``customerid``), their orders and those orders' lines.

    Returns the surviving ``customers``, ``shop_orders`` and ``orderdetail``
    and the removed rows of each under ``deleted_*``.
    """
    return cascade_delete_rows(db, "customers", victims.select("customerid"))


def delete_counts(result: dict[str, DataFrame]) -> DataFrame:
    """``table, remaining, deleted`` for the three tables of a :func:`cascade_delete` result."""
    parts = []
    for name in ("customers", "shop_orders", "orderdetail"):
        parts.append(result[name].select(F.lit(name).alias("table"), F.lit(1).alias("_r"),
                                         F.lit(0).alias("_d")))
        parts.append(result[f"deleted_{name}"].select(F.lit(name).alias("table"),
                                                      F.lit(0).alias("_r"), F.lit(1).alias("_d")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    counted = rows.groupBy("table").agg(F.sum("_r").alias("remaining"), F.sum("_d").alias("deleted"))
    names = result["customers"].sparkSession.createDataFrame(
        [("customers",), ("shop_orders",), ("orderdetail",)], "table string")
    return names.join(counted, "table", "left").select(
        "table", F.coalesce("remaining", F.lit(0)).cast("bigint").alias("remaining"),
        F.coalesce("deleted", F.lit(0)).cast("bigint").alias("deleted"))


def purge_cities(db: Tables, cities: Sequence[str]) -> dict[str, DataFrame]:
    """Delete every customer of the cities with their orders and lines.

    Returns the surviving tables (``customers``, ``shop_orders``,
    ``orderdetail``) and ``report``: per requested city, the rows removed
    from each table (0 for a city with no match).
    """
    victims = db.customers.filter(F.col("city").isin(list(dict.fromkeys(cities))))
    result = cascade_delete(db, victims.select("customerid"))
    result["report"] = purge_impact(db, cities)
    return result
