"""Timestamp parsing, UTC calendar fields and time-of-day buckets, all independent of the session time zone."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from statustide.functions.columns import ColumnOrName, as_column

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

# Maps each time-of-day bucket to its last hour (inclusive).
PARTS_OF_DAY = {
    "midnight": 6,
    "morning": 12,
    "afternoon": 15,
    "evening": 18,
    "night": 23,
}
PART_BY_HOUR = [
    next(part for part, last_hour in PARTS_OF_DAY.items() if hour <= last_hour)
    for hour in range(24)
]

# Timestamp format used by producers, e.g. 2020-08-31T21:38:22.000+0800. The offset may be Z.
OFFSET_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXX"
OFFSET_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}([+-]\d{4}|Z)\z"

# Valid epoch millisecond strings have up to 38 digits and fit in 64 bits once converted to seconds.
EPOCH_TEXT_PATTERN = r"\A[+-]?[0-9]{1,38}\z"
EPOCH_TEXT_RANGE = (-(2**63) * 1000 - 999, (2**63 - 1) * 1000 + 999)

# Timestamps are stored as 64-bit microseconds. This limit leaves headroom for window bounds at the extremes.
_MAX_TIMESTAMP_MILLIS = 9 * 10**15

# Minimum and maximum plausible lag between when a status was posted and when it was observed.
_VALID_LAG_RANGE_MILLIS = (-1000 * DAY_SECONDS, 1000 * 3650 * DAY_SECONDS)


def truncating_div_1000(number: ColumnOrName) -> Column:
    """Divide by 1000 and truncate toward zero: milliseconds to seconds, microseconds to milliseconds."""
    return F.call_function("div", as_column(number), F.lit(1000))


def event_time(epoch_millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp, truncating toward zero to whole seconds.

    Out-of-range values are treated as nanoseconds, so every status gets an event time and is counted in all outputs.
    """
    epoch_value = as_column(epoch_millis)
    is_millis = epoch_value.between(-_MAX_TIMESTAMP_MILLIS, _MAX_TIMESTAMP_MILLIS)
    return F.timestamp_seconds(
        F.call_function("div", epoch_value, F.when(is_millis, 10**3).otherwise(10**9))
    )


def is_misdated(epoch_millis: ColumnOrName, seen_at: ColumnOrName) -> Column:
    """Return whether the event time is more than ten years before, or more than one day after, ``seen_at``."""
    min_lag, max_lag = _VALID_LAG_RANGE_MILLIS
    return ~as_column(epoch_millis).between(
        F.unix_millis(seen_at) - max_lag, F.unix_millis(seen_at) - min_lag
    )


def corrected_epoch_millis(epoch_millis: ColumnOrName, seen_at: ColumnOrName) -> Column:
    """Return the event time in epoch milliseconds, falling back to ``seen_at`` for misdated statuses."""
    return F.when(is_misdated(epoch_millis, seen_at), F.unix_millis(seen_at)).otherwise(
        as_column(epoch_millis)
    )


def seconds_from_epoch_text(text: ColumnOrName) -> Column:
    """Parse an epoch millisecond string into whole seconds, returning null on invalid input or overflow."""
    text = as_column(text)
    millis = F.when(text.rlike(EPOCH_TEXT_PATTERN), text).try_cast("decimal(38,0)")
    min_millis, max_millis = map(Decimal, EPOCH_TEXT_RANGE)
    return truncating_div_1000(F.when(millis.between(min_millis, max_millis), millis))


def parse_offset_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp string in ``OFFSET_TIMESTAMP_FORMAT``, returning null for any other input."""
    text = as_column(text)
    matched_text = F.when(text.rlike(OFFSET_TIMESTAMP_PATTERN), text)
    return F.try_to_timestamp(matched_text, F.lit(OFFSET_TIMESTAMP_FORMAT))


def period_index(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    """Return the index, from the Unix epoch, of the period of length ``seconds`` containing ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def period_start(
    timestamp: ColumnOrName, seconds: Column | int = HOUR_SECONDS
) -> Column:
    """Round ``timestamp`` down to the start of its period (the UTC hour by default)."""
    return F.timestamp_seconds(period_index(timestamp, seconds) * seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(period_index(timestamp, DAY_SECONDS).cast("int"))


def hour_of_day(timestamp: ColumnOrName, zone: str = "UTC") -> Column:
    """Return the local hour (0-23) of ``timestamp`` in ``zone``."""
    local_timestamp = (
        timestamp if zone == "UTC" else F.from_utc_timestamp(timestamp, zone)
    )
    return F.pmod(period_index(local_timestamp, HOUR_SECONDS), F.lit(24)).cast("int")


def part_of_day(timestamp: ColumnOrName, zone: str = "UTC") -> Column:
    """Return the time-of-day bucket name in ``zone``, or null for a null timestamp."""
    return F.get(F.lit(PART_BY_HOUR), hour_of_day(timestamp, zone))
