"""Scalar column functions: posting times, business-day dates, delimited fields."""
from tillroll.functions.timestamps import parse_posting_time, replace_date_time_separator

__all__ = [
    "parse_posting_time",
    "replace_date_time_separator",
]
