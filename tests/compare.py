"""Row comparison between Spark results and DuckDB results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

from reelmart.sources.schemas import RAW_TABLES


def normalise(value):
    """A hashable, engine-neutral form of a cell."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return ("dec", format(value.normalize(), "f"))
    if isinstance(value, float):
        return ("f", round(value, 9))
    if isinstance(value, int):
        return ("dec", str(value))
    if isinstance(value, dt.datetime):
        return ("ts", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("d", value.isoformat())
    if isinstance(value, dict):
        return ("s",) + tuple(normalise(v) for v in value.values())
    if hasattr(value, "asDict"):
        return ("s",) + tuple(normalise(v) for v in value)
    if isinstance(value, (list, tuple)):
        return ("l",) + tuple(normalise(v) for v in value)
    return value


def normalise_rows(rows) -> list:
    out = [tuple(normalise(v) for v in row) for row in rows]
    return sorted(out, key=repr)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def spark_rows(df) -> tuple[list[str], list]:
    return df.columns, [tuple(r) for r in df.collect()]
