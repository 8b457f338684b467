"""Load source files through the raw layer into one table of valid, deduplicated trips.

Duplicates have the same pickup time, so the clean table is partitioned by pickup month (a period)
and each period is deduplicated independently. A small `coverage` table records the periods each
load has rows in. When a file arrives or is republished, only the periods of its old and new
versions are rebuilt, reading only the source months that overlap them.

Most trips are shuffled only once, for the rejoin. A trip with a unique hash cannot be a duplicate
and is written directly to its period. The rest are deduplicated on their column values.
"""

import operator
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tripstrata.layout import ROW_KEY, TRIP_COLUMNS, build_schema
from tripstrata.operators.contexts import rejoin_contexts
from tripstrata.operators.copies import order_timestamps_first
from tripstrata.operators.id_sets import build_id_bitmaps, filter_by_id_bitmaps
from tripstrata.operators.joins import (
    broadcast_if_small,
    repartition_by_key,
    is_broadcastable,
    union_all,
)
from tripstrata.plans import file_ingest
from tripstrata.plans.inspection import MonthCheckResult, check_file
from tripstrata.plans.quarantine import QUARANTINE_SCHEMA, with_quarantine_reasons
from tripstrata.runtime.session import run_concurrently, task_count
from tripstrata.runtime.workspace import checkpoint, materialize
from tripstrata.sources.commits import PendingCommit
from tripstrata.sources.keyed_table import KeyedTable, month_period
from tripstrata.sources.raw_layer import MonthlyTable, RawLayer
from tripstrata.sources.staging import StagingFolder
from tripstrata.sources.tables import create_metadata_df

COVERAGE_SCHEMA = "source_month string, processed_date string, finished_at timestamp_ntz, periods array<int>"
TIME_TABLE = "raw_trip_time_location"
# A period is written by a dedicated job if it has at least this many trips and its duplicate
# hashes are few enough to broadcast. The other periods share one shuffle.
MIN_PERIOD_ROWS = 10_000
MAX_REPEATED_HASHES = 1_000_000
ROWS_PER_FILE = 500_000
# Every file of rejoined trips contains rows from every period, and a scan reads whole pages. With
# Parquet's default of 20,000 rows per page, it would also decode much of the adjacent periods.
ROWS_PER_PAGE = 5_000


class CleanLayer:
    """Tables of clean `trips`, invalid trips (`quarantine`) and processed loads (`coverage`)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        schema = build_schema(*ROW_KEY, *TRIP_COLUMNS).add("n_copies", "long")
        self.trips = KeyedTable(
            spark, root, schema, month_period("pickup_datetime"), "trips"
        )
        self.folder = self.trips.folder
        self.quarantine = MonthlyTable(self.folder, "quarantine", QUARANTINE_SCHEMA)
        self.coverage = MonthlyTable(
            self.folder, "coverage", StructType.fromDDL(COVERAGE_SCHEMA)
        )

    def update(self, raw: RawLayer, zones: DataFrame) -> list[str]:
        """Apply new and replaced raw layer loads in one commit, and return the changed months."""
        processed = {row.source_month: row for row in self.coverage.read().collect()}
        stale = {
            month: load
            for month, load in raw.ledger.current().items()
            if month not in processed
            or processed[month].finished_at != load.finished_at
        }
        if not stale:
            return []
        tables = raw.read_finished()
        period_counts = self._periods_by_month(tables[TIME_TABLE], list(stale))
        periods = {
            p
            for m in stale
            for p in (
                *period_counts[m],
                *(processed[m].periods if m in processed else ()),
            )
        }
        overlapping = {
            m for m, row in processed.items() if periods.intersection(row.periods)
        }

        affected, n_rows = self._trips_in(
            tables, periods, period_counts, list(overlapping - stale.keys())
        )
        period_if_valid = when(isnull("reasons"), self.trips.period)
        derived_columns = {"period": period_if_valid, "hash": xxhash64(*TRIP_COLUMNS)}
        annotated = with_quarantine_reasons(affected, zones).withColumns(
            derived_columns
        )
        # Sort so that a scan for one period, or for invalid trips, can skip other Parquet pages.
        ordered = annotated.sortWithinPartitions("period", "source_month", "trip_id")
        classified = materialize(ordered, "judged", ROWS_PER_PAGE)
        valid = classified.filter("reasons IS NULL")
        invalid = classified.filter(
            isnotnull("reasons") & col("source_month").isin(*stale)
        )
        coverage_rows = [
            (month, run.processed_date, run.finished_at, sorted(period_counts[month]))
            for month, run in stale.items()
        ]
        coverage = create_metadata_df(self.spark, coverage_rows, COVERAGE_SCHEMA)
        with self.folder.commit() as commit:
            writes = [
                partial(self._stage_trips, commit, valid, periods, n_rows),
                partial(self.quarantine.stage, commit, invalid, stale),
                partial(self.coverage.stage, commit, coverage, stale),
            ]
            run_concurrently(self.spark, writes)
        return sorted(stale)

    def _trips_in(
        self,
        tables: Mapping[str, DataFrame],
        periods: Collection[int],
        period_counts: Mapping[str, Counter[int]],
        partial_months: list[str],
    ) -> tuple[DataFrame, Counter[int]]:
        """Return the rejoined trips in `periods` and the row count per period.

        The months in `period_counts` fall entirely within those periods and are already counted.
        `partial_months` overlap them in part, and are counted while their id bitmaps are built.
        """
        month = col("source_month")
        full_months = list(period_counts)
        n_rows = sum(period_counts.values(), Counter())
        tables = {
            name: table.filter(month.isin(full_months + partial_months))
            for name, table in tables.items()
        }
        times = tables.pop(TIME_TABLE).filter(self.trips.period.isin(*periods))
        if partial_months:
            # A trip's period is only available in the time table. Prefilter the other tables by
            # its ids to avoid shuffling a whole month for a few late-arriving rows.
            with_period = times.filter(month.isin(partial_months)).withColumn(
                "period", self.trips.period
            )
            period_bitmaps = checkpoint(
                build_id_bitmaps(with_period, "trip_id", ["source_month", "period"])
            )
            n_rows.update(
                dict(period_bitmaps.groupBy("period").sum("_n_rows").collect())
            )
            bitmaps = period_bitmaps.groupBy("source_month", "_word").agg(
                bit_or("_bits").alias("_bits")
            )
            if is_broadcastable(bitmaps):
                for name, table in tables.items():
                    candidates = table.filter(month.isin(partial_months))
                    matched = filter_by_id_bitmaps(
                        candidates, broadcast(bitmaps), "trip_id", ["source_month"]
                    )
                    tables[name] = table.filter(month.isin(full_months)).union(matched)
        n_tasks = task_count(self.spark, n_rows.total())
        contexts = {TIME_TABLE: times, **tables}
        repartitioned = {
            name: df.repartition(n_tasks, *ROW_KEY) for name, df in contexts.items()
        }
        return rejoin_contexts(repartitioned, ROW_KEY), n_rows

    def _stage_trips(
        self,
        commit: PendingCommit,
        valid: DataFrame,
        periods: Collection[int],
        n_rows: Counter[int],
    ) -> None:
        """Deduplicate the valid trips and stage them in `commit`, overwriting `periods`.

        `n_rows` is the trip count per period, including invalid ones, used to size tasks and files.
        """
        duplicate_hashes = materialize(
            _find_duplicate_hashes(valid, n_rows.total()), "repeated"
        )
        n_duplicate_hashes = dict(duplicate_hashes.groupBy("period").count().collect())
        large_periods = [
            period
            for period, count in n_rows.items()
            if count >= MIN_PERIOD_ROWS
            and n_duplicate_hashes.get(period, 0) <= MAX_REPEATED_HASHES
        ]

        def stage_unique_trips(period: int) -> None:
            in_period = col("period") == period
            unique = valid.filter(in_period).join(
                broadcast(duplicate_hashes.filter(in_period)), "hash", "anti"
            )
            n_files = -(-n_rows[period] // ROWS_PER_FILE)
            self.trips.stage_period(
                commit, _normalize_unique_trips(unique).coalesce(n_files), period
            )

        in_large_period = col("period").isin(large_periods)
        candidate_hashes = broadcast_if_small(
            duplicate_hashes.filter(in_large_period).select("hash")
        )
        other_trips = valid.filter(_in_periods_except(n_rows, large_periods))
        candidates = [
            other_trips,
            valid.filter(in_large_period).join(candidate_hashes, "hash", "semi"),
        ]
        self.trips.stage(
            commit, _deduplicate_valid_trips(union_all(candidates)), periods
        )
        run_concurrently(
            self.spark,
            [partial(stage_unique_trips, period) for period in large_periods],
        )

    def _periods_by_month(
        self, times: DataFrame, months: list[str]
    ) -> dict[str, Counter[int]]:
        """Return the trip count per period for each source month."""
        filtered = times.filter(col("source_month").isin(months))
        counts = filtered.groupBy("source_month", self.trips.period).count()
        period_counts = {month: Counter() for month in months}
        for month, period, count in counts.collect():
            period_counts[month][period] = count
        return period_counts


@dataclass(frozen=True)
class RefreshResult:
    """The result of `refresh_clean_layer`.

    Attributes:
        report: each staged month's status: `loaded`, `skipped` (unchanged), `rejected` or `failed`.
        checks: the size, columns and first trips of each loaded file, with durations as intervals.
        trips, quarantine: the two tables as stored after the refresh.
    """

    report: DataFrame
    checks: dict[str, MonthCheckResult]
    trips: DataFrame
    quarantine: DataFrame


def refresh_clean_layer(
    staging_dir: str, zones: DataFrame, output_dir: str, run_date: str | None = None
) -> RefreshResult:
    """Load new and replaced files into `<output_dir>/raw`, and update `<output_dir>/clean`.

    A file that is corrupt or has mismatched columns is reported, and its month is left unchanged.
    A run over unchanged files writes nothing, and an interrupted run is completed by the next.
    """
    spark = zones.sparkSession
    staging = StagingFolder(spark, staging_dir)
    raw = RawLayer(spark, f"{output_dir}/raw")
    months = staging.months()
    changed_months = file_ingest.find_changed_months(staging, months, raw)
    validated, errors = file_ingest.validate_staged_months(staging, changed_months)
    file_ingest.load_validated_months(validated, raw, run_date)
    clean = CleanLayer(spark, f"{output_dir}/clean")
    clean.update(raw, zones)
    return RefreshResult(
        file_ingest.build_ingest_report(
            raw, dict.fromkeys(months, "skipped"), validated, errors
        ),
        {
            month: check_file(staged.file, as_intervals=True)
            for month, staged in validated.items()
        },
        clean.trips.read(),
        clean.quarantine.read(),
    )


def _in_periods_except(periods: Collection[int], excluded: Collection[int]) -> Column:
    """Return a predicate for `periods` not in `excluded`, as ranges for Parquet page skipping."""
    groups = groupby(sorted(periods), key=lambda period: period in excluded)
    included = [list(group) for is_excluded, group in groups if not is_excluded]
    ranges = [col("period").between(group[0], group[-1]) for group in included]
    return reduce(operator.or_, ranges, lit(False))


def _find_duplicate_hashes(valid: DataFrame, n_rows: int) -> DataFrame:
    """Return each `hash` duplicated within a `period`. `valid` has at most `n_rows` rows."""
    parts, hot_parts = repartition_by_key(
        [valid.select("period", "hash")], ["hash"], [n_rows]
    )
    counts = union_all(
        part.groupBy("period", "hash").count() for part in parts + hot_parts
    )
    return counts.filter("count > 1").drop("count")


def _normalize_unique_trips(valid: DataFrame) -> DataFrame:
    """Set `n_copies` to 1 and normalize -0.0 to 0.0, as `_deduplicate_valid_trips` would."""
    normalized = {
        name: col(name) + 0.0 for name, dtype in valid.dtypes if dtype == "double"
    }
    return valid.withColumns({**normalized, "n_copies": lit(1).cast("long")})


def _deduplicate_valid_trips(valid: DataFrame) -> DataFrame:
    """Deduplicate valid trips, keeping the first published row and its count in `n_copies`."""
    first_key = F.min(struct("source_month", "trip_id", "processed_date")).alias(
        "first"
    )
    return (
        valid.groupBy(*order_timestamps_first(valid, TRIP_COLUMNS))
        .agg(first_key, F.count("*").alias("n_copies"))
        .select("first.*", *TRIP_COLUMNS, "n_copies")
    )
