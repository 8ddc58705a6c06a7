"""Small hand-built tables for operator tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from reelmart.sources.schemas import RAW_TABLES, schema_of
from reelmart.sources.tables import Tables

D = Decimal


def make_db(spark, **rows) -> Tables:
    """A bundle of all raw tables; tables not given are empty.

    Rows are dicts with a subset of the table's columns (the rest NULL).
    """
    frames = {}
    for name in RAW_TABLES:
        schema = schema_of(name)
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        frames[name] = spark.createDataFrame(data, schema)
    return Tables(frames)


def order(orderid, customerid, date, status=None, tax="15", net=None, total=None):
    return dict(orderid=orderid, customerid=customerid, orderdate=dt.date.fromisoformat(date),
                status=status, tax=D(tax), netamount=None if net is None else D(net),
                totalamount=None if total is None else D(total))


def line(orderid, prod_id, price, quantity):
    return dict(orderid=orderid, prod_id=prod_id, price=None if price is None else D(price),
                quantity=quantity)


def event(event_id, kind, ts="2023-11-01T00:00:00", **fields):
    out = dict(event_id=event_id, kind=kind, ts=dt.datetime.fromisoformat(ts))
    for k, v in fields.items():
        out[k] = D(v) if k in ("old_price", "new_price") and v is not None else v
    return out
