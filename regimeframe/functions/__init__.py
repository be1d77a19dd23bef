"""Column expressions shared by the operators. All of them stay inside Spark's generated code."""

from regimeframe.functions.dates import days_between, month_name_year, utc_day, utc_month_start, utc_timestamp
from regimeframe.functions.numeric import number_text, round_half_even, safe_number
from regimeframe.functions.text import count_char, decimal_text, json_field, strip_whitespace

__all__ = [
    "count_char",
    "days_between",
    "decimal_text",
    "json_field",
    "month_name_year",
    "number_text",
    "round_half_even",
    "safe_number",
    "strip_whitespace",
    "utc_day",
    "utc_month_start",
    "utc_timestamp",
]
