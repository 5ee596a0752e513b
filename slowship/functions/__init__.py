"""Scalar column functions: durations, flags, calendar parts, strict time parsing."""

from slowship.functions.scalar import (
    calendar_features,
    duration_days,
    equality_flag,
    format_id,
    parse_feed_time,
    weekday_monday0,
    weekend_flag,
)

__all__ = [
    "calendar_features", "duration_days", "equality_flag", "format_id",
    "parse_feed_time", "weekday_monday0", "weekend_flag",
]
