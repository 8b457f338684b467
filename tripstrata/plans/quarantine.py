"""Load months into the raw layer, routing invalid trips to a quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from tripstrata.functions.months import resolve_run_date
from tripstrata.functions.values import finite_or_null
from tripstrata.layout import ROW_KEY, TRIP_COLUMNS, build_schema
from tripstrata.operators.zones import with_zone_columns
from tripstrata.plans.ingest import assign_output_keys
from tripstrata.plans.keys import count_rows_by_month
from tripstrata.runtime.workspace import create_workspace
from tripstrata.sources.dataset import RUN_DATE, read_tables
from tripstrata.sources.raw_layer import MonthlyTable, RawLayer

QUARANTINE_SCHEMA = build_schema(*ROW_KEY, *TRIP_COLUMNS).add("reasons", "string")


def quarantine_table(layer: RawLayer) -> MonthlyTable:
    """Return the layer's quarantine table, which stores keys, all trip columns and `reasons`."""
    return MonthlyTable(layer.folder, "quarantine", QUARANTINE_SCHEMA)


def with_quarantine_reasons(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add `reasons`: a comma-separated list of failed checks, or null for a valid trip."""
    has_valid_measures = (finite_or_null("trip_miles") >= 0) & (
        finite_or_null("trip_time") >= 0
    )
    violations = {
        "missing_time": isnull("pickup_datetime") | isnull("dropoff_datetime"),
        "time_order": col("dropoff_datetime") < col("pickup_datetime"),
        "unknown_zone": isnull("pickup_location_id") | isnull("dropoff_location_id"),
        "bad_measure": ~coalesce(has_valid_measures, lit(False)),
    }
    reasons = concat_ws(
        ",", *[when(condition, name) for name, condition in violations.items()]
    )
    return with_zone_columns(trips, zones, "location_id").select(
        *trips.columns, nullif(reasons, lit("")).alias("reasons")
    )


def load_with_quarantine(
    records: DataFrame, zones: DataFrame, layer: RawLayer, run_date: str | None = None
) -> None:
    """Load every month, writing valid trips to the raw tables and invalid trips to quarantine.

    Keys are assigned before the split, so a corrected trip can be reloaded under its original key.
    """
    run_date = resolve_run_date(run_date)
    counts = count_rows_by_month(records)
    if not counts:
        return
    # The quarantine write only needs the trip columns of invalid rows. Nulling them for valid
    # rows up front avoids sending that data through the row-numbering shuffle a second time.
    flagged_df = with_quarantine_reasons(records, zones).withColumn(
        "_faulty_trip", when(isnotnull("reasons"), struct(*TRIP_COLUMNS))
    )
    keyed_df = assign_output_keys(flagged_df, sum(counts.values()), run_date)
    valid_df = keyed_df.filter("reasons IS NULL").drop("reasons", "_faulty_trip")
    invalid_df = keyed_df.filter("reasons IS NOT NULL").select(
        *ROW_KEY, "_faulty_trip.*", "reasons"
    )
    layer.load(valid_df, counts, run_date, beside={quarantine_table(layer): invalid_df})


def report_trip_routing(layer: RawLayer) -> DataFrame:
    """Return each loaded trip's destination (`raw` or `quarantine`) and any quarantine reasons."""
    key = ("source_month", "trip_id")
    raw_df = (
        next(iter(layer.tables.values()))
        .read()
        .select(*key, lit("raw").alias("destination"))
    )
    quarantined_df = quarantine_table(layer).read()
    return raw_df.unionByName(
        quarantined_df.select(*key, lit("quarantine").alias("destination"), "reasons"),
        allowMissingColumns=True,
    )


def quarantine_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all staged months, quarantining invalid trips, and return each trip's destination."""
    layer = RawLayer(spark, create_workspace(spark, "raw"))
    trips, zones = read_tables(spark, data_dir, "trips", "zones")
    load_with_quarantine(trips, zones, layer, RUN_DATE)
    return report_trip_routing(layer)
