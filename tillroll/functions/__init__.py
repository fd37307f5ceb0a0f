"""Column-in, column-out expressions shared by the analyses."""

from tillroll.functions.exprs import (
    MISSING_SPELLINGS, is_missing, clean_text, parse_id_list, round_half_up,
    round_ratio, safe_ratio, sunday_week_number, parse_dmy, month_start,
    weekday_name, minutes_crossed, leading_number, hour_of, parse_timestamp_ntz,
)

__all__ = [
    "MISSING_SPELLINGS", "is_missing", "clean_text", "parse_id_list", "round_half_up",
    "round_ratio", "safe_ratio", "sunday_week_number", "parse_dmy", "month_start",
    "weekday_name", "minutes_crossed", "leading_number", "hour_of", "parse_timestamp_ntz",
]
