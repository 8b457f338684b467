"""A star schema over the raw layer: a trip fact table with four dimensions.

A dimension member's surrogate key is a hash of its natural key. Keys are therefore stable, loads
can be rerun or run in any order, and facts get their foreign keys without joining the dimensions.
A load that would cause a key collision fails before it is committed.
"""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, isnull, to_json, when, xxhash64
from pyspark.sql.types import StructType

from tripstrata.functions.values import normalize_code
from tripstrata.layout import (
    CODE_COLUMNS,
    FLAG_COLUMNS,
    ROUTE_COLUMNS,
    ROW_KEY,
    RUN_KEY,
    TRIP_COLUMNS,
    build_schema,
)
from tripstrata.operators.contexts import rejoin_contexts
from tripstrata.operators.copies import filter_unique_keys
from tripstrata.operators.joins import broadcast_if_small, null_safe_join, union_all
from tripstrata.operators.zones import with_zone_columns
from tripstrata.quality.layer_audit import audit_runs
from tripstrata.runtime.session import run_concurrently
from tripstrata.runtime.workspace import checkpoint, create_workspace, materialize
from tripstrata.sources.commits import PendingCommit, TableFolder
from tripstrata.sources.dataset import read_stored_tables, read_tables
from tripstrata.sources.raw_layer import MonthlyTable, filter_by_runs, get_latest_runs

UNKNOWN_KEY = 0
ZONE_ATTRIBUTES = ("location_id", "zone_name", "borough")


class Dimension(NamedTuple):
    """A dimension's attributes and roles. The first `n_identifying` attributes are its natural key.

    Each role maps a foreign key in the fact table to the attribute column names for that role.
    """

    attributes: str
    n_identifying: int
    roles: Mapping[str, tuple[str, ...]]

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(f"member_key bigint, {self.attributes}")

    def key(self, columns: tuple[str, ...]) -> Column:
        """Hash the natural key columns to a surrogate key; return `UNKNOWN_KEY` if all are null."""
        natural_key = to_json(array(*columns[: self.n_identifying]))
        is_unknown = isnull(coalesce(*columns[: self.n_identifying]))
        return when(is_unknown, UNKNOWN_KEY).otherwise(xxhash64(natural_key))


DIMENSIONS = {
    "dim_license": Dimension(
        "license_num string", 1, {"license_key": ("hvfhs_license_num",)}
    ),
    "dim_base": Dimension(
        "base_num string",
        1,
        {
            "dispatching_base_key": ("dispatching_base_num",),
            "originating_base_key": ("originating_base_num",),
        },
    ),
    "dim_zone": Dimension(
        "location_id bigint, zone_name string, borough string",
        1,
        {
            "pickup_zone_key": ("pulocationid", "pickup_zone_name", "pickup_borough"),
            "dropoff_zone_key": (
                "dolocationid",
                "dropoff_zone_name",
                "dropoff_borough",
            ),
        },
    ),
    "dim_flags": Dimension(
        ", ".join(f"{flag} boolean" for flag in FLAG_COLUMNS),
        5,
        {"flags_key": FLAG_COLUMNS},
    ),
}
KEY_COLUMNS = [key for dimension in DIMENSIONS.values() for key in dimension.roles]
MEASURE_COLUMNS = [
    name
    for name in TRIP_COLUMNS
    if name not in (*CODE_COLUMNS, *ROUTE_COLUMNS, *FLAG_COLUMNS)
]


class TripStarSchema:
    """The `fact_trip`, `left_out` and `DIMENSIONS` tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.folder = TableFolder(spark, root)
        key_fields = StructType.fromDDL(
            ", ".join(f"{key} bigint" for key in KEY_COLUMNS)
        )
        fact_schema = StructType(
            [*build_schema(*ROW_KEY), *key_fields, *build_schema(*MEASURE_COLUMNS)]
        )
        self.facts = MonthlyTable(self.folder, "fact_trip", fact_schema)
        audit_schema = (
            build_schema(*RUN_KEY).add("n_incomplete", "long").add("n_repeated", "long")
        )
        self.left_out = MonthlyTable(self.folder, "left_out", audit_schema)

    def dimension(self, name: str) -> DataFrame:
        """Read a dimension table, including its surrogate key `member_key`."""
        return self.folder.read(name, DIMENSIONS[name].schema)

    def load(
        self, tables: Mapping[str, DataFrame], ledger: DataFrame, zones: DataFrame
    ) -> None:
        """Overwrite each ledger month's facts with its latest run and insert new dimension members.

        Only ids that appear exactly once in every raw table are loaded. Excluded ids are counted
        per run in `left_out`.
        """
        runs = get_latest_runs(ledger)
        months = [run.source_month for run in runs.collect()]
        latest_tables = {
            name: filter_by_runs(table, runs) for name, table in tables.items()
        }
        valid_trips = rejoin_contexts(
            {n: filter_unique_keys(t, ROW_KEY) for n, t in latest_tables.items()},
            ROW_KEY,
        )
        trips = materialize(_with_dimension_keys(valid_trips, zones), "described-trips")
        with self.folder.commit() as commit:
            writes = [
                partial(self.facts.stage, commit, trips, months),
                partial(
                    self.left_out.stage, commit, audit_runs(latest_tables, runs), months
                ),
                *[
                    partial(self._add_members, commit, name, trips, zones)
                    for name in DIMENSIONS
                ],
            ]
            run_concurrently(self.folder.spark, writes)

    def trips(self) -> DataFrame:
        """Return the facts with their foreign keys and all dimension attributes."""
        df = self.facts.read()
        for name, dimension in DIMENSIONS.items():
            members = broadcast_if_small(self.dimension(name))
            for key, columns in dimension.roles.items():
                df = df.join(members.toDF(key, *columns), key)
        zone_columns = [
            name
            for _, *names in DIMENSIONS["dim_zone"].roles.values()
            for name in names
        ]
        return df.select(
            "source_month", "trip_id", *KEY_COLUMNS, *TRIP_COLUMNS, *zone_columns
        )

    def _add_members(
        self, commit: PendingCommit, name: str, trips: DataFrame, zones: DataFrame
    ) -> None:
        dimension = DIMENSIONS[name]
        existing = self.dimension(name)
        if name == "dim_zone":
            sources = [zones.select(dimension.key(ZONE_ATTRIBUTES), *ZONE_ATTRIBUTES)]
        else:
            sources = [
                trips.select(key, *columns) for key, columns in dimension.roles.items()
            ]
        unknown_member = self.folder.spark.range(
            UNKNOWN_KEY, UNKNOWN_KEY + 1, 1, 1
        ).toDF("member_key")
        incoming = union_all(
            [*[source.toDF(*existing.columns) for source in sources], unknown_member]
        ).distinct()
        join_keys = existing.columns[: 1 + dimension.n_identifying]
        new_members = checkpoint(
            null_safe_join(incoming, existing.select(join_keys), join_keys, "left_anti")
        )
        if (
            not new_members.union(existing)
            .groupBy("member_key")
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            raise ValueError(f"two members of {name} would share a key")
        if not new_members.isEmpty():
            commit.write(name, new_members)


def _with_dimension_keys(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Normalize codes and flags, look up zones, and add a foreign key for each dimension role."""
    codes = {name: normalize_code(name) for name in CODE_COLUMNS}
    flags = {
        name: when(normalize_code(name).isin("Y", "N"), normalize_code(name) == "Y")
        for name in FLAG_COLUMNS
    }
    matched_zone_ids = dict(
        zip(ROUTE_COLUMNS, map(col, ["pickup_location_id", "dropoff_location_id"]))
    )
    foreign_keys = {
        key: dimension.key(columns)
        for dimension in DIMENSIONS.values()
        for key, columns in dimension.roles.items()
    }
    enriched_trips = with_zone_columns(trips, zones, *ZONE_ATTRIBUTES)
    return enriched_trips.withColumns(codes | flags | matched_zone_ids).withColumns(
        foreign_keys
    )


def trip_star_schema(
    spark: SparkSession, data_dir: str, split_month: str = "2025-11"
) -> DataFrame:
    """Load the stored raw tables into a star schema in two batches; return denormalized facts."""
    tables = read_stored_tables(spark, data_dir)
    ledger, zones = read_tables(spark, data_dir, "loaded_months", "zones")
    star = TripStarSchema(spark, create_workspace(spark, "star"))
    star.load(tables, ledger.filter(col("source_month") < split_month), zones)
    star.load(tables, ledger.filter(col("source_month") >= split_month), zones)
    return star.trips()
