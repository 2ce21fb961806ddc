"""Date and timestamp expressions. Results are independent of the session time zone unless noted."""

from datetime import date, datetime
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAINS = ("day", "month")

# Spark's casts accept many more formats than these, so strings are validated by regex before casting.
_YEAR = r"(?!0000)\d{4}"
_DATE = rf"{_YEAR}-\d\d?-\d\d?"
_TIME = r"(?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"


def time_literal(value: date | datetime) -> Column:
    """Build a date or ``timestamp_ntz`` literal. Plain ``lit`` adds a zone to datetimes and rejects early years."""
    return F.lit(value.isoformat()).cast(
        "timestamp_ntz" if isinstance(value, datetime) else "date"
    )


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-M-d H:m:s`` as ``timestamp_ntz``, returning null for other formats and invalid values.

    The date is validated separately because a failed cast builds an error message, which is slow even when caught.
    """
    is_valid = text.rlike(rf"\A{_DATE} {_TIME}\z") & F.try_to_date(text).isNotNull()
    return F.when(is_valid, text.try_cast("timestamp_ntz"))


def normalize_date(text: Column) -> Column:
    """Parse ``yyyy-M-d H:m:s``, ``yyyy-M-d``, ``yyyy/M/d`` or ``M/d/yyyy`` as a date, returning null if invalid."""
    month_first_pattern = rf"\A(\d\d?)/(\d\d?)/({_YEAR})\z"
    normalized = (
        F.when(text.rlike(rf"\A{_DATE}(?: {_TIME})?\z"), text)
        .when(text.rlike(rf"\A{_YEAR}/\d\d?/\d\d?\z"), F.translate(text, "/", "-"))
        .when(
            text.rlike(month_first_pattern),
            F.regexp_replace(text, month_first_pattern, "$3-$1-$2"),
        )
    )
    return F.try_to_date(normalized)


def strip_timezone(timestamp: Column) -> Column:
    """Cast ``timestamp`` to ``timestamp_ntz``, keeping its local time in the session time zone."""
    return timestamp.cast("timestamp_ntz")


def to_utc(wall_clock: Column, source_zone: str) -> Column:
    """Convert a local timestamp from ``source_zone`` to UTC.

    Ambiguous or nonexistent times, such as at DST transitions, use the offset in effect before the transition.
    """
    try:
        ZoneInfo(source_zone)
    except (ZoneInfoNotFoundError, ValueError, OSError) as error:
        raise ValueError(f"unknown time zone {source_zone!r}") from error
    return F.convert_timezone(F.lit(source_zone), F.lit("UTC"), wall_clock)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return time_literal(datetime(1970, 1, 1)) + F.expr(
        "INTERVAL 1 MICROSECOND"
    ) * F.unix_micros(timestamp)


def start_of_hour(wall_clock: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would convert it through the session time zone."""
    return wall_clock.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(wall_clock)
    )


def validate_grain(grain: str) -> str:
    """Check that ``grain`` is ``day`` or ``month`` (case-insensitive) and return it in lowercase."""
    if grain.lower() not in GRAINS:
        raise ValueError(
            f"unknown partition grain {grain!r}; use one of {', '.join(GRAINS)}"
        )
    return grain.lower()


def time_partition(timestamp: Column, grain: str) -> Column:
    """Return the partition date for a date or timestamp, truncated to the day or month."""
    day = timestamp.cast("date")
    return day if validate_grain(grain) == "day" else F.trunc(day, "month")


def date_series(start_date: Column, end_date: Column) -> Column:
    """Explode an inclusive date range into one row per day, or no rows if ``start_date`` is after ``end_date``."""
    return F.explode(F.when(start_date <= end_date, F.sequence(start_date, end_date)))


def format_date(day: Column, separator: str = "-") -> Column:
    """Format a date as zero-padded year, month and day joined by ``separator``."""
    return F.replace(day.cast("string"), F.lit("-"), F.lit(separator))
