"""Wall-clock arithmetic on TIMESTAMP_NTZ columns.

Trip timestamps are local times without a time zone. `date_trunc`, `date_format` and `timestampdiff`
convert them through the session time zone, giving incorrect results around DST transitions. These
helpers avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, hour, make_dt_interval, trunc, unix_date

MICROS_PER_SECOND = 1_000_000


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return `end_col - start_col` in seconds, truncated toward zero, or null if either is null."""
    return (col(end_col) - col(start_col)).cast("long")


def wait_seconds() -> Column:
    """Return the seconds from request to pickup."""
    return seconds_between("request_datetime", "pickup_datetime")


def ride_seconds() -> Column:
    """Return the seconds from pickup to drop-off."""
    return seconds_between("pickup_datetime", "dropoff_datetime")


def epoch_micros(ts_col: str) -> Column:
    """Return the wall-clock microseconds since 1970-01-01."""
    elapsed = col(ts_col) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    # Casting an interval truncates to whole seconds, so scale and cast the fraction separately.
    seconds = elapsed.cast("long")
    fraction = elapsed - seconds.cast("interval second")
    return seconds * MICROS_PER_SECOND + (fraction * MICROS_PER_SECOND).cast("long")


def to_local_date(ts_col: str) -> Column:
    """Return the timestamp's local date."""
    return col(ts_col).cast("date")


def epoch_hour(ts_col: str) -> Column:
    """Return the wall-clock hours since 1970-01-01, rounded down."""
    return unix_date(to_local_date(ts_col)).cast("long") * 24 + hour(ts_col)


def truncate_to_hour(ts_col: str) -> Column:
    """Truncate the timestamp to its wall-clock hour."""
    return to_local_date(ts_col).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(ts_col)
    )


def truncate_to_month(ts_col: str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(to_local_date(ts_col), "month")
