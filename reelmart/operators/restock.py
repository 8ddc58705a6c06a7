"""How many units of each product to reorder, from a forecast that is measured on past sales."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.analytics import closed_orders
from reelmart.session import materialize
from reelmart.sources.tables import Tables

#: How much a period weighs against the one after it; the best of them is learned.
DECAYS = (1.0, 0.95, 0.85, 0.7, 0.5)
#: Weights and errors are whole multiples of one millionth, so that sums do not depend on their order.
SCALE = 1_000_000


@dataclass
class Restocking:
    """The plan, and how far the forecast and a plain repeat were off in the last period."""

    plan: DataFrame
    report: DataFrame


def period_units(db: Tables, days: int) -> DataFrame:
    """``prod_id, age, units`` of closed orders; age 0 is the ``days`` up to the latest order."""
    dated = closed_orders(db).filter(F.col("orderdate").isNotNull()).select("orderid", "orderdate")
    latest = dated.agg(F.max("orderdate").alias("d")).first()["d"]
    age = F.floor(F.datediff(F.lit(latest), "orderdate") / F.lit(days)).cast("int")
    return (db.orderdetail.select("orderid", "prod_id", "quantity").join(dated, "orderid")
            .groupBy("prod_id", age.alias("age")).agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("units")))


def _weight(decay: float, steps: int) -> int:
    return round(decay ** steps * SCALE)


def _level(decay: float, start: int, periods: int) -> Column:
    """Weighted mean of a product's units per period, over periods of age ``start`` and more."""
    total = sum(_weight(decay, k) for k in range(periods - start))
    if total <= 0:
        return F.lit(0.0)
    weight = F.round(F.pow(F.lit(decay), F.col("age") - start) * SCALE).cast("bigint")
    units = F.sum(F.when(F.col("age") >= start, F.col("units") * weight))
    return F.greatest(F.coalesce(units / F.lit(total), F.lit(0.0)), F.lit(0.0))


def _error(forecast: str, actual: str) -> Column:
    return F.coalesce(F.sum(F.round(F.abs(F.col(forecast) - F.col(actual)) * SCALE).cast("decimal(38,0)")), F.lit(0))


def plan_restocking(db: Tables, days: int = 91) -> Restocking:
    """Forecast each product's sales of the next ``days`` days and what to reorder.

    The forecast is a mean of all earlier periods in which older ones may weigh
    less.  How much less is learned: the decay that would have forecast the
    latest known period best.  ``backtest`` forecasts the last period in the
    same way from earlier orders alone.  A first period that is not
    complete counts as a whole one, unless it is the only one.

    ``plan`` has ``prod_id, backtest, forecast, reorder`` for every inventory
    row; ``reorder`` is NULL where the stock is unknown.  ``report`` has one
    row: ``forecast_error, repeat_error``, the summed absolute errors of
    the backtest and of repeating the period before.
    """
    units = materialize(period_units(db, days), "period_units")
    periods = (units.agg(F.max("age").alias("age")).first()["age"] or 0) + 1
    levels = {f"level_{start}_{i}": _level(d, start, periods) for start in (0, 1, 2) for i, d in enumerate(DECAYS)}
    sold = {f"sold_{age}": F.sum(F.when(F.col("age") == age, F.col("units"))) for age in (0, 1)}
    known = units.groupBy("prod_id").agg(*[c.alias(n) for n, c in (levels | sold).items()])
    products = materialize(db.inventory.select("prod_id", "stock").join(known, "prod_id", "left").fillna(0, [*levels, *sold]),
                           "restocking")

    errors = products.agg(*[_error(f"level_{start}_{i}", f"sold_{start - 1}").alias(f"error_{start}_{i}")
                            for start in (1, 2) for i in range(len(DECAYS))]).first()
    # The decay is judged on the latest period that the forecast may know.
    ahead, back = (min(range(len(DECAYS)), key=lambda i: errors[f"error_{start}_{i}"]) for start in (1, 2))
    forecast, backtest = f"level_0_{ahead}", f"level_1_{back}"
    short = F.ceil(F.col(forecast)) - F.col("stock")
    plan = products.select("prod_id", F.col(backtest).alias("backtest"), F.col(forecast).alias("forecast"),
                           F.when(F.col("stock").isNotNull(), F.greatest(short, F.lit(0))).cast("bigint").alias("reorder"))
    report = products.agg((_error(backtest, "sold_0") / SCALE).cast("double").alias("forecast_error"),
                          (_error("sold_1", "sold_0") / SCALE).cast("double").alias("repeat_error"))
    return Restocking(plan, report)
