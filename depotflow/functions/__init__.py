"""Column expressions used by the jobs; all are native Spark expressions."""

from depotflow.functions.text import (
    car_key,
    digits_only_number,
    drop_initials,
    first_digit_run_number,
    format_amount,
    is_vin,
    slice_chars,
    split_name,
    strip_ws,
    zero_pad,
)
from depotflow.functions.dates import month_start, parse_hours, parse_timestamp, parse_work_date, year_of

__all__ = [
    "car_key", "digits_only_number", "drop_initials", "first_digit_run_number", "format_amount",
    "is_vin", "slice_chars", "split_name", "strip_ws", "zero_pad",
    "month_start", "parse_hours", "parse_timestamp", "parse_work_date", "year_of",
]
