"""Column expressions shared by the table operators."""

from martforge.functions.dates import (
    date_literal,
    iso_day_of_week,
    month_start,
    ts_literal,
    whole_months_between,
)
from martforge.functions.money import (
    MONEY,
    cents_to_dollars,
    divide_half_away,
    safe_divide,
)
from martforge.functions.text import clean_lower, clean_upper, mask_email, trim_spaces

__all__ = [
    "MONEY",
    "cents_to_dollars",
    "date_literal",
    "clean_lower",
    "clean_upper",
    "divide_half_away",
    "iso_day_of_week",
    "mask_email",
    "month_start",
    "safe_divide",
    "trim_spaces",
    "ts_literal",
    "whole_months_between",
]
