"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
WIDE_MONEY_TYPE = "decimal(28,2)"

#: Tax on new carts, in percent.
DEFAULT_TAX = Decimal("15")

#: Loyalty points earned per order, as a share of its value in cents.
REWARD_RATE = Decimal("0.05")

# Sign-up rules: the whole field must match; one newline may follow it.
USERNAME_PATTERN = r"\A[A-Za-z0-9]{6,}\n?\z"
EMAIL_PATTERN = r"\A\w+@\w+[.][a-z]+\n?\z"
ADDRESS_PATTERN = r"\A[^\n]{1,50}\n?\z"
CARD_PATTERN = r"\A\d{16}\n?\z"

# A film title ends in a bracketed tag such as "(1998)", "(1998/I)" or
# "(TV)": letters, digits or '/'.  Only the last such tag is stripped.
TITLE_TAG_PATTERN = r"(?s)^(.*) \([A-Za-z0-9/]+\)\z"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec(value: str | int) -> Column:
    """An exact decimal literal (a plain Python float would become a double)."""
    return F.lit(Decimal(str(value)))


def money(c) -> Column:
    """Round half away from zero to cents, typed as money."""
    return F.round(col_(c), 2).cast(MONEY_TYPE)


def with_tax(amount, tax) -> Column:
    """``round(amount x (1 + tax/100), 2)``: the order total for a net amount and a tax percentage."""
    return F.round(col_(amount) * (F.lit(1) + col_(tax) * dec("0.01")), 2)


def first_year(year) -> Column:
    """The number before the first '-' of a year text (``1998-2003`` gives 1998), NULL if none."""
    return F.expr("try_cast(split_part({0}, '-', 1) AS SMALLINT)".format(_sql(year)))


def last_year(year) -> Column:
    """The number after the first '-' of a year text; the first year when there is no '-'."""
    y = _sql(year)
    return F.expr(
        f"CASE WHEN instr({y}, '-') = 0 THEN try_cast({y} AS SMALLINT) "
        f"ELSE try_cast(substr({y}, instr({y}, '-') + 1) AS SMALLINT) END")


def strip_title_tag(title) -> Column:
    """A title without its last ``' (tag)'``; NULL when it has none."""
    t = col_(title)
    return F.when(t.rlike(TITLE_TAG_PATTERN), F.regexp_extract(t, TITLE_TAG_PATTERN, 1))


def month_text(date) -> Column:
    """``yyyyMM`` of a date."""
    return F.date_format(col_(date), "yyyyMM")


def month_bounds(month: str) -> tuple[str, str]:
    """The half-open date range ``[first day, first day of next month)`` of a ``yyyyMM`` month.

    Filtering on a range (instead of on ``month_text``) lets Parquet skip
    row groups and partitions.
    """
    year, mon = int(month[:4]), int(month[4:6])
    nxt_year, nxt_mon = (year + 1, 1) if mon == 12 else (year, mon + 1)
    return f"{year:04d}-{mon:02d}-01", f"{nxt_year:04d}-{nxt_mon:02d}-01"


def seeded_uniform(seed: int, key, high: int) -> Column:
    """A reproducible integer in ``[0, high]`` per key.

    It depends only on the seed and the key, never on partitioning or
    task order (unlike ``rand``).
    """
    return F.pmod(F.xxhash64(F.lit(int(seed)), col_(key)), F.lit(int(high) + 1)).cast("bigint")


def _sql(c) -> str:
    if isinstance(c, str):
        return f"`{c}`"
    raise TypeError("pass a column name")
