"""Convert local trip timestamps to UTC.

Source files store local times without an offset. Subtracting them across a DST transition gives a
duration that is off by an hour, and a time in the repeated fall-back hour maps to two instants. The
reported `trip_time` usually disambiguates them. Rows are resolved independently, with no shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    expr,
    least,
    lit,
    struct,
    when,
    year,
)

from tripstrata.functions.clock import seconds_between
from tripstrata.sources.dataset import read_table

CITY_TIME_ZONE = "America/New_York"
DST_INTERPRETATIONS = ("early", "late")


def with_utc_times(trips: DataFrame, time_zone: str = CITY_TIME_ZONE) -> DataFrame:
    """Add `pickup_utc`, `dropoff_utc`, the `ride_seconds` between them, and a `clock_status`.

    Candidate UTC pairs are ranked by non-negative duration first, then by closeness to
    `trip_time` (null counts as 0), then by earliest timestamp. The status is

    - `plain` if each timestamp maps to a single instant;
    - `resolved` if a timestamp falls in a DST overlap and the ranking disambiguates it;
    - `ambiguous` if the whole ride fits either occurrence of the repeated hour; the first is used;
    - `skipped` if a timestamp falls in a DST gap; the offset before the transition is used;
    - `missing` if a timestamp is null or outside the years 2 to 9998; its UTC value is null.
    """
    reported_seconds = coalesce(col("trip_time").cast("double"), lit(0.0))

    def build_candidate(start: str, end: str) -> Column:
        seconds = seconds_between(start, end)
        return struct(
            (seconds < 0).alias("runs_backwards"),
            F.abs(seconds - reported_seconds).alias("error"),
            col(start).alias("pickup_utc"),
            col(end).alias("dropoff_utc"),
            seconds.alias("ride_seconds"),
        )

    best = least(
        *[
            build_candidate(f"_from.{a}", f"_to.{b}")
            for a in DST_INTERPRETATIONS
            for b in DST_INTERPRETATIONS
        ]
    )
    status = expr("""CASE WHEN _best.ride_seconds IS NULL THEN 'missing'
                WHEN NOT (_from.was_shown AND _to.was_shown) THEN 'skipped'
                WHEN _from.early = _from.late AND _to.early = _to.late THEN 'plain'
                WHEN _best.pickup_utc < _from.late AND _best.dropoff_utc < _to.late THEN 'ambiguous'
                ELSE 'resolved' END""")
    endpoints = {"_from": "pickup_datetime", "_to": "dropoff_datetime"}
    utc_columns = {
        name: col("_best")[name]
        for name in ("pickup_utc", "dropoff_utc", "ride_seconds")
    }
    return (
        trips.withColumns(
            {
                name: _utc_candidates(column, time_zone)
                for name, column in endpoints.items()
            }
        )
        .withColumn("_best", best)
        .withColumns(utc_columns | {"clock_status": status})
        .drop("_best", *endpoints)
    )


def _utc_candidates(column: str, time_zone: str) -> Column:
    """Return a local time's `early` and `late` UTC instants; `was_shown` is false in a DST gap."""
    zone = lit(time_zone)
    utc = lit("UTC")
    day = expr("INTERVAL 24 HOURS")
    local_ts = when(year(column).between(2, 9998), col(column))
    early = convert_timezone(zone, utc, local_ts)
    next_offset_utc = convert_timezone(zone, utc, local_ts + day) - day

    def round_trips(instant: Column) -> Column:
        return convert_timezone(utc, zone, instant) == local_ts

    late = when(round_trips(next_offset_utc), next_offset_utc).otherwise(early)
    return struct(
        early.alias("early"), late.alias("late"), round_trips(early).alias("was_shown")
    )


def utc_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged trip's UTC pickup and drop-off times and elapsed ride duration."""
    utc_df = with_utc_times(read_table(spark, data_dir, "trips"))
    return utc_df.select(
        "record_id", "pickup_utc", "dropoff_utc", "ride_seconds", "clock_status"
    )
