"""Built-in column expressions: time parsing, slots, durations, flag counts."""

from starloom.functions.columns import (
    TIMESTAMP_TEXT,
    all_null,
    any_null,
    day_slot,
    duration_minutes,
    flag_count,
    null_safe_equal_all,
    parse_timestamp,
    second_of_day,
    to_float,
    whole_seconds_between,
)

__all__ = [
    "TIMESTAMP_TEXT",
    "all_null",
    "any_null",
    "day_slot",
    "duration_minutes",
    "flag_count",
    "null_safe_equal_all",
    "parse_timestamp",
    "second_of_day",
    "to_float",
    "whole_seconds_between",
]
