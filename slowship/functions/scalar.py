"""Scalar column expressions.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of a purchase time in the feed's text column.
FEED_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

MICROS_PER_DAY = 86_400_000_000.0


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_feed_time(text: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text strictly to ``TIMESTAMP_NTZ``.

    Anything else -- another layout, padding, an impossible date or time, an
    empty string or null -- gives null.  The regular expression fixes the
    layout; ``try_cast`` rejects impossible calendar values.
    """
    t = _col(text)
    return F.when(t.rlike(FEED_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def nan_as_null(c: str | Column) -> Column:
    """A floating value with NaN replaced by null (missing is missing)."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def duration_days(start: str | Column, end: str | Column) -> Column:
    """Fractional days from ``start`` to ``end``; null when either is null."""
    micros = F.timestamp_diff("MICROSECOND", _col(start), _col(end))
    return micros.cast("double") / F.lit(MICROS_PER_DAY)


def equality_flag(a: str | Column, b: str | Column) -> Column:
    """1 when both values are non-null and equal, else 0 (null never matches)."""
    return F.coalesce((_col(a) == _col(b)).cast("int"), F.lit(0))


def weekday_monday0(ts: str | Column) -> Column:
    """Day of week with Monday = 0 .. Sunday = 6."""
    return F.weekday(_col(ts))


def weekend_flag(ts: str | Column) -> Column:
    """1 for Saturday or Sunday, else 0 (also for a null time)."""
    return F.when(F.weekday(_col(ts)).isin(5, 6), 1).otherwise(0)


def calendar_features(ts: str | Column) -> dict[str, Column]:
    """Month (1-12), weekday (Monday = 0), hour (0-23) and weekend flag."""
    t = _col(ts)
    return {
        "purchase_month": F.month(t),
        "purchase_dayofweek": weekday_monday0(t),
        "purchase_hour": F.hour(t),
        "is_weekend": weekend_flag(t),
    }


def format_id(prefix: str, n: str | Column, width: int) -> Column:
    """``prefix`` followed by ``n`` zero-padded to at least ``width`` digits."""
    return F.format_string(f"{prefix}%0{width}d", _col(n).cast("long"))
