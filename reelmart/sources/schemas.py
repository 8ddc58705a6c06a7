"""Declared schemas of the raw shop and catalogue tables.

Ids are ``bigint`` and money is ``decimal(18,2)`` in dollars, except the
wallet ``balance`` (cents, ``bigint``) and ``loyalty`` (points, 100 = $1).
"""

from __future__ import annotations

from pyspark.sql.types import StructType

MONEY = "decimal(18,2)"

RAW_SCHEMAS_DDL = {
    "imdb_movies": "movieid bigint, movietitle string, year string",
    "imdb_moviegenres": "movieid bigint, genre string",
    "imdb_moviecountries": "movieid bigint, country string",
    "imdb_movielanguages": "movieid bigint, language string, extrainformation string",
    "imdb_people": "personid bigint, name string",
    "imdb_credits": "personid bigint, movieid bigint, role string, character string",
    "products": "prod_id bigint, movieid bigint, price decimal(18,2), description string",
    "inventory": "prod_id bigint, stock int, sales int",
    "customers": (
        "customerid bigint, firstname string, lastname string, address1 string, "
        "address2 string, city string, state string, zip string, country string, "
        "region string, email string, phone string, creditcardtype string, "
        "creditcard string, creditcardexpiration string, username string, "
        "password string, age smallint, income int, gender string, balance bigint, "
        "loyalty int, promo smallint"),
    "shop_orders": (
        "orderid bigint, orderdate date, customerid bigint, netamount decimal(18,2), "
        "tax decimal(5,2), totalamount decimal(18,2), status string"),
    "orderdetail": "orderid bigint, prod_id bigint, price decimal(18,2), quantity int",
    "shop_events": (
        "event_id bigint, ts timestamp, kind string, customerid bigint, cart_id bigint, "
        "orderid bigint, prod_id bigint, quantity int, old_price decimal(18,2), "
        "new_price decimal(18,2), amount bigint, status string, promo smallint, "
        "method string, profile struct<username:string, email:string, address1:string, "
        "creditcard:string, balance:bigint, loyalty:int>"),
}

#: Table names in load order.
RAW_TABLES = tuple(RAW_SCHEMAS_DDL)

#: The fourteen personal columns the shop stops keeping when customers are evolved.
DROPPED_CUSTOMER_COLUMNS = (
    "firstname", "lastname", "address2", "city", "state", "zip", "country",
    "region", "phone", "creditcardtype", "creditcardexpiration", "age",
    "income", "gender",
)

ORDER_COLUMNS = ("orderid", "orderdate", "customerid", "netamount", "tax",
                 "totalamount", "status")


def schema_of(table: str) -> StructType:
    """The declared schema of a raw table as a ``StructType``."""
    return StructType.fromDDL(RAW_SCHEMAS_DDL[table])
