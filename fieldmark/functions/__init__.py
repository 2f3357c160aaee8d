"""Column expressions (pure functions from Columns to a Column)."""

from fieldmark.functions.dates import day_of_year, parse_month_day_year, utc_date
from fieldmark.functions.text import (
    blank_to_null,
    composite_label,
    is_blank,
    recode,
    trim_whitespace,
    whole_number,
)
from fieldmark.functions.logic import code_group, code_sets_containing, in_codes, not_in

__all__ = [
    "blank_to_null",
    "code_group",
    "code_sets_containing",
    "composite_label",
    "day_of_year",
    "in_codes",
    "is_blank",
    "not_in",
    "parse_month_day_year",
    "recode",
    "trim_whitespace",
    "utc_date",
    "whole_number",
]
