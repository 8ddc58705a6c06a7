"""Column expressions: money rounding, year and title parsing, validation patterns."""

from reelmart.functions.expressions import (
    ADDRESS_PATTERN,
    CARD_PATTERN,
    EMAIL_PATTERN,
    MONEY_TYPE,
    USERNAME_PATTERN,
    WIDE_MONEY_TYPE,
    dec,
    first_year,
    last_year,
    money,
    month_bounds,
    month_text,
    seeded_uniform,
    strip_title_tag,
    with_tax,
)

__all__ = [
    "ADDRESS_PATTERN", "CARD_PATTERN", "EMAIL_PATTERN", "MONEY_TYPE",
    "USERNAME_PATTERN", "WIDE_MONEY_TYPE", "dec", "first_year", "last_year",
    "money", "month_bounds", "month_text", "seeded_uniform", "strip_title_tag",
    "with_tax",
]
