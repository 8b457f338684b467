"""Trip schemas, key columns and the mapping of source columns to raw tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ContextMap = Mapping[str, Sequence[str]]

# Maps each of the four raw tables to its source columns.
CONTEXTS: ContextMap = {
    "raw_dispatch_base": (
        "hvfhs_license_num",
        "dispatching_base_num",
        "originating_base_num",
    ),
    "raw_trip_time_location": (
        "request_datetime",
        "on_scene_datetime",
        "pickup_datetime",
        "dropoff_datetime",
        "pulocationid",
        "dolocationid",
        "trip_miles",
        "trip_time",
    ),
    "raw_fare_payment": (
        "base_passenger_fare",
        "tolls",
        "bcf",
        "sales_tax",
        "congestion_surcharge",
        "airport_fee",
        "tips",
        "driver_pay",
        "cbd_congestion_fee",
    ),
    "raw_request_flags": (
        "shared_request_flag",
        "shared_match_flag",
        "access_a_ride_flag",
        "wav_request_flag",
        "wav_match_flag",
    ),
}

TRIP_COLUMNS = tuple(column for columns in CONTEXTS.values() for column in columns)
CODE_COLUMNS = CONTEXTS["raw_dispatch_base"]
AMOUNT_COLUMNS = CONTEXTS["raw_fare_payment"]
FLAG_COLUMNS = CONTEXTS["raw_request_flags"]

# Row lineage in multi-month tables. record_id increases with the row's position in its source file.
LINEAGE_COLUMNS = ("record_id", "source_month")
# Identifies a single load of a month.
RUN_KEY = ("source_month", "processed_date")
# Row key for raw tables built from a single file.
FILE_ROW_KEY = ("trip_id", "processed_date")
# Row key for multi-month raw tables, where trip_id restarts at 0 each month.
ROW_KEY = (*FILE_ROW_KEY, "source_month")
# Natural key that identifies a trip across deliveries, where row positions are not stable.
TRIP_KEY = (
    "dispatching_base_num",
    "request_datetime",
    "pickup_datetime",
    "dropoff_datetime",
)
ROUTE_COLUMNS = ("pulocationid", "dolocationid")

_COLUMN_TYPES = {
    **dict.fromkeys((*CODE_COLUMNS, *FLAG_COLUMNS, *RUN_KEY), StringType()),
    **dict.fromkeys((*ROUTE_COLUMNS, "trip_time", "trip_id", "record_id"), LongType()),
    **dict.fromkeys((*AMOUNT_COLUMNS, "trip_miles"), DoubleType()),
    **dict.fromkeys(("issued_at", "finished_at"), TimestampNTZType()),
    **{
        column: TimestampNTZType()
        for column in TRIP_COLUMNS
        if column.endswith("_datetime")
    },
}


def build_schema(*columns: str) -> StructType:
    """Build a schema with the standard types of the given trip, key or ledger columns, in order."""
    return StructType(
        [StructField(column, _COLUMN_TYPES[column]) for column in columns]
    )


TRIP_SCHEMA = build_schema(*TRIP_COLUMNS)
RECORD_SCHEMA = build_schema(*LINEAGE_COLUMNS, *TRIP_COLUMNS)
REISSUE_SCHEMA = build_schema(*LINEAGE_COLUMNS, "issued_at", *TRIP_COLUMNS)
