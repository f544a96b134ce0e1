"""Column expressions shared by the analyses."""

from reelframe.functions.columns import (
    exact_mean,
    is_int64_text,
    profit_pct,
    register_sql_functions,
    release_year,
    text_length,
    to_numeric,
    utc_day,
    utc_month,
    year_bucket,
)

__all__ = [
    "exact_mean",
    "is_int64_text",
    "profit_pct",
    "register_sql_functions",
    "release_year",
    "text_length",
    "to_numeric",
    "utc_day",
    "utc_month",
    "year_bucket",
]
