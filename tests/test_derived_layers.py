"""Tests for the clean layer, raw layer repairs, the star schema and the version history."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from math import nan

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.builders import (
    make_arrow_table,
    seconds_after_noon,
    get_parquet_mtimes,
    make_dataframe,
    read_rows,
    records,
    trip,
    write_parquet_file,
)
from tests.compare import assert_same_rows, counting_rows
from tripstrata.functions.months import file_name
from tripstrata.layout import (
    CODE_COLUMNS,
    FLAG_COLUMNS,
    REISSUE_SCHEMA,
    ROW_KEY,
    TRIP_COLUMNS,
    TRIP_SCHEMA,
    build_schema,
)
from tripstrata.models.trip_models import predict_ride_times
from tripstrata.operators.contexts import split_contexts
from tripstrata.plans import history, repair, star
from tripstrata.plans.cleaning import CleanLayer, refresh_clean_layer
from tripstrata.plans.compaction import removed_rows_table
from tripstrata.plans.file_ingest import load_staged_months
from tripstrata.plans.quarantine import load_with_quarantine, report_trip_routing
from tripstrata.plans.reissues import restate_months
from tripstrata.quality.duplicates import drop_exact_duplicates
from tripstrata.sources.dataset import (
    STORED_TABLES,
    read_stored_tables,
    read_table,
    read_tables,
)
from tripstrata.sources.raw_layer import RawLayer
from tripstrata.sources.staging import StagingFolder

JUNE = {
    "pickup_datetime": datetime(2025, 6, 1),
    "dropoff_datetime": datetime(2025, 6, 2),
}


@pytest.fixture
def zones(spark, awkward_dir):
    return read_table(spark, awkward_dir, "zones")


@pytest.fixture
def publish(tmp_path):
    def write_month(month: str, trips: list[dict], schema=TRIP_SCHEMA) -> None:
        write_parquet_file(
            tmp_path / "staging" / file_name(month), make_arrow_table(trips, schema)
        )

    return write_month


def test_clean_layer_refresh_picks_up_republished_files(tmp_path, publish, zones):
    def refresh(run_date: str):
        return refresh_clean_layer(
            str(tmp_path / "staging"), zones, str(tmp_path / "out"), run_date
        )

    def collect_clean_rows(result) -> list[tuple]:
        return sorted(
            result.trips.select("source_month", "trip_id", "n_copies").collect()
        )

    publish("2025-01", [trip(trip_miles=-1.0), trip()])
    publish("2025-02", [trip(), trip()])
    publish("2025-06", [trip(**JUNE)])
    first = refresh("20260307")
    assert collect_clean_rows(first) == [("2025-01", 1, 3), ("2025-06", 0, 1)]
    assert first.quarantine.select("trip_id", "reasons").collect() == [
        (0, "bad_measure")
    ]
    assert first.checks["2025-02"].durations.first().time_to_pickup == timedelta(
        minutes=5
    )

    mtimes_before = get_parquet_mtimes(tmp_path / "out")
    assert (
        not refresh("20260308").checks
        and get_parquet_mtimes(tmp_path / "out") == mtimes_before
    )

    publish("2025-01", [])
    publish("2025-06", [trip()], build_schema(*TRIP_COLUMNS[1:]))
    second = refresh("20260309")
    statuses = [row.status for row in sorted(second.report.collect())]
    assert statuses == ["loaded", "skipped", "rejected"]
    assert (
        collect_clean_rows(second) == [("2025-02", 0, 2), ("2025-06", 0, 1)]
        and second.quarantine.isEmpty()
    )
    june_mtimes = {
        file: mtime for file, mtime in mtimes_before.items() if "period=202506" in file
    }
    assert (
        june_mtimes
        and june_mtimes.items() <= get_parquet_mtimes(tmp_path / "out").items()
    )


def test_clean_layer_shuffles_only_rebuilt_trips_once(spark, tmp_path, publish, zones):
    def count_shuffled_rows(run_date: str, expected_count: int) -> int:
        with counting_rows(spark) as counts:
            result = refresh_clean_layer(
                str(tmp_path / "staging"), zones, str(tmp_path / "out"), run_date
            )
        assert result.trips.count() == expected_count
        return counts["shuffled"]

    n_june = 12_000
    publish("2025-01", [trip()])
    publish("2025-06", [trip(), *[trip(**JUNE, trip_time=n) for n in range(n_june)]])
    # Five shuffled rows per trip: one from each of the four raw tables, plus its hash.
    assert count_shuffled_rows("20260307", n_june + 1) < 5.1 * n_june
    publish("2025-01", [trip(trip_time=1), trip(trip_time=2)])
    assert count_shuffled_rows("20260308", n_june + 3) < 500


def test_clean_layer_counts_trips_once_and_avoids_full_scans_for_rare_rows(
    spark, tmp_path, publish, zones
):
    n_june = 60_000
    rare_trips = [trip(), trip(**JUNE, trip_miles=-1.0)]
    june_trips = [trip(**JUNE, trip_time=n) for n in range(n_june)]
    publish("2025-06", [*rare_trips, *june_trips, *rare_trips])
    raw = RawLayer(spark, str(tmp_path / "raw"))
    clean = CleanLayer(spark, str(tmp_path / "clean"))
    load_staged_months(str(tmp_path / "staging"), "2025-06", "2025-06", raw, "20260307")
    with counting_rows(spark) as counts:
        clean.update(raw, zones)
    assert (
        clean.trips.read().count() == n_june + 1
        and clean.quarantine.read().count() == 2
    )
    # Nine scans: periods, four raw tables, hashes (twice), duplicate candidates and unique rows.
    assert counts["read"] < 9.5 * n_june


@pytest.mark.parametrize("min_period_rows", [1, 3, 10_000])
def test_edge_case_cleaning_is_independent_of_period_size(
    tmp_path, publish, zones, monkeypatch, min_period_rows
):
    def refresh_and_collect(run_date: str) -> tuple[list, list]:
        result = refresh_clean_layer(
            str(tmp_path / "staging"), zones, str(tmp_path / "out"), run_date
        )
        clean_df = result.trips.select("source_month", "trip_id", "n_copies")
        quarantined_df = result.quarantine.select("source_month", "trip_id")
        return sorted(clean_df.collect()), sorted(quarantined_df.collect())

    monkeypatch.setattr("tripstrata.plans.cleaning.MIN_PERIOD_ROWS", min_period_rows)
    all_null = dict.fromkeys(TRIP_COLUMNS)
    null_base = trip(dispatching_base_num=None)
    pre_epoch = trip(pickup_datetime=datetime(1969, 12, 31))
    publish("2025-01", [all_null, all_null, all_null, null_base, null_base, pre_epoch])
    publish("2025-02", [null_base, trip(pulocationid=None), trip(**JUNE), pre_epoch])
    publish("2025-03", [])
    clean_rows, quarantined_rows = refresh_and_collect("20260307")
    assert clean_rows == [("2025-01", 3, 3), ("2025-01", 5, 2), ("2025-02", 2, 1)]
    assert quarantined_rows == [
        ("2025-01", 0),
        ("2025-01", 1),
        ("2025-01", 2),
        ("2025-02", 1),
    ]
    publish("2025-01", [])
    assert refresh_and_collect("20260308") == (
        [("2025-02", n, 1) for n in (0, 2, 3)],
        [("2025-02", 1)],
    )


@pytest.mark.parametrize("hashes", ["sound", "colliding", "too many to broadcast"])
def test_deduplicates_by_value_regardless_of_hashes(
    tmp_path, publish, zones, monkeypatch, hashes
):
    def refresh_and_collect(run_date: str) -> list[tuple]:
        result = refresh_clean_layer(
            str(tmp_path / "staging"), zones, str(tmp_path / "out"), run_date
        )
        return sorted(
            result.trips.select("source_month", "trip_id", "n_copies").collect()
        )

    monkeypatch.setattr("tripstrata.plans.cleaning.MIN_PERIOD_ROWS", 2)
    if hashes == "colliding":
        monkeypatch.setattr(F, "xxhash64", lambda *columns: lit(0).cast("long"))
    if hashes == "too many to broadcast":
        monkeypatch.setattr("tripstrata.plans.cleaning.MAX_REPEATED_HASHES", 0)
    swapped_null_trips = [trip(tolls=None, bcf=1.0), trip(tolls=1.0, bcf=None)]
    publish(
        "2025-01",
        [*[trip(tips=tips) for tips in (0.0, nan, None, 7.0)], *swapped_null_trips],
    )
    publish(
        "2025-02",
        [*[trip(tips=tips) for tips in (-0.0, -nan, None, 8.0)], trip(**JUNE)],
    )
    expected_january = [
        ("2025-01", trip_id, n) for trip_id, n in enumerate([2, 2, 2, 1, 1, 1])
    ]
    assert refresh_and_collect("20260307") == [
        *expected_january,
        ("2025-02", 3, 1),
        ("2025-02", 4, 1),
    ]
    publish("2025-01", [trip(tips=8.0)])
    assert refresh_and_collect("20260308") == [
        ("2025-01", 0, 2),
        *[("2025-02", n, 1) for n in (0, 1, 2, 4)],
    ]


def test_multi_month_jobs_need_only_published_files(spark, tmp_path, publish, zones):
    publish("2025-01", [trip(), trip(pulocationid=99), trip(), trip(trip_time=600)])
    publish("2025-06", [trip(**JUNE)])
    folder = StagingFolder(spark, str(tmp_path / "staging"))
    layer = RawLayer(spark, str(tmp_path / "raw"))
    load_with_quarantine(folder.records("2025-01", "2025-06"), zones, layer, "20260307")
    quarantined_df = report_trip_routing(layer).filter("destination = 'quarantine'")
    assert quarantined_df.collect() == [("2025-01", 1, "quarantine", "unknown_zone")]

    publish("2025-06", [trip(**JUNE), trip()])
    issued_at = lit("2026-03-08").cast("timestamp_ntz")
    reissued_df = folder.records("2025-06", "2025-06").withColumn(
        "issued_at", issued_at
    )
    assert restate_months(reissued_df, layer, "20260308").keys() == {"2025-06"}
    deduplicated_rows = drop_exact_duplicates(layer.records()).collect()
    assert sorted(row.n_copies for row in deduplicated_rows) == [1, 1, 3]
    predictions_df = predict_ride_times(layer.records(), zones).select("record_id")
    assert_same_rows(predictions_df, reissued_df.select("record_id"))


def test_repair_accounts_for_every_row_and_is_idempotent(spark, tmp_path):
    def make_raw_tables(trip_ids: list[int]):
        rows = [
            trip(trip_id=i, processed_date="20260301", source_month="2025-01")
            for i in trip_ids
        ]
        return split_contexts(
            make_dataframe(spark, rows, build_schema(*ROW_KEY, *TRIP_COLUMNS)), ROW_KEY
        )

    tables = make_raw_tables(list(range(7))) | {
        "raw_fare_payment": make_raw_tables([0, 2, 2, 5, 5, 6])["raw_fare_payment"]
    }
    source_df = records(spark, [trip(tips=9.0)] * 3)
    layer = repair.repair_raw_layer(tables, source_df, str(tmp_path / "first"))
    fares_df = layer.read()["raw_fare_payment"].select("trip_id", "tips")
    assert sorted(fares_df.collect()) == [
        (0, 1),
        (1, 9),
        (2, 9),
        (5, 1),
        (5, 1),
        (6, 1),
    ]
    removed_df = removed_rows_table(layer).read().select("raw_table", "trip_id")
    assert removed_df.collect() == [("raw_fare_payment", 2)] * 2
    unrepaired_df = (
        repair.unrepaired_table(layer).read().select("fault", "first_id", "last_id")
    )
    assert sorted(unrepaired_df.collect()) == [("gap", 3, 4), ("repeated", 5, 5)]

    rerun_layer = repair.repair_raw_layer(
        layer.read(), source_df, str(tmp_path / "second")
    )
    assert repair.repairs_table(rerun_layer).read().isEmpty()
    for name, df in rerun_layer.read().items():
        assert_same_rows(df, layer.read()[name])


def expected_star_trips(data_dir: str) -> list[dict]:
    """Return the valid trips from each month's latest run, normalized as in the star schema."""
    ledger = sorted(
        read_rows(data_dir, "loaded_months"), key=lambda row: row["processed_date"]
    )
    latest_runs = {row["source_month"]: row["processed_date"] for row in ledger}
    zones = {row["location_id"]: row for row in read_rows(data_dir, "zones")}
    parts_by_trip, trips = defaultdict(list), []
    for name in STORED_TABLES.values():
        for row in read_rows(data_dir, name):
            if latest_runs.get(row["source_month"]) == row["processed_date"]:
                parts_by_trip[row["source_month"], row["trip_id"]].append((name, row))
    for trip_parts in parts_by_trip.values():
        if [name for name, _ in trip_parts] == list(STORED_TABLES.values()):
            row = {
                name: value for _, part in trip_parts for name, value in part.items()
            }
            for name in (*CODE_COLUMNS, *FLAG_COLUMNS):
                code = (row[name] or "").strip(" ").upper() or None
                row[name] = (
                    code if name in CODE_COLUMNS else {"Y": True, "N": False}.get(code)
                )
            for columns in star.DIMENSIONS["dim_zone"].roles.values():
                row |= zip(
                    columns,
                    map(zones.get(row[columns[0]], {}).get, star.ZONE_ATTRIBUTES),
                )
            trips.append(row)
    return trips


def test_star_schema_returns_valid_trips_with_one_key_per_dimension_member(
    spark, data_dir
):
    result_df = star.trip_star_schema(spark, data_dir)
    attributes_df = result_df.drop(*star.KEY_COLUMNS)
    assert_same_rows(
        attributes_df,
        make_arrow_table(expected_star_trips(data_dir), attributes_df.schema),
    )
    rows = result_df.collect()
    for dimension in star.DIMENSIONS.values():
        members = {
            (row[key], tuple(row[name] for name in columns))
            for row in rows
            for key, columns in dimension.roles.items()
        }
        assert (
            len(members) == len(dict(members)) == len({member for _, member in members})
        )


def test_star_schema_load_is_idempotent(spark, awkward_dir, tmp_path):
    tables = read_stored_tables(spark, awkward_dir)
    ledger_df, zones_df = read_tables(spark, awkward_dir, "loaded_months", "zones")
    warehouse = star.TripStarSchema(spark, str(tmp_path))
    snapshots = []
    for _ in range(2):
        warehouse.load(tables, ledger_df, zones_df)
        small_tables = [
            *map(warehouse.dimension, star.DIMENSIONS),
            warehouse.left_out.read(),
        ]
        snapshots.append(
            [
                warehouse.facts.read().count(),
                *[Counter(df.collect()) for df in small_tables],
            ]
        )
    assert snapshots[0] == snapshots[1]
    assert any(row.n_incomplete and row.n_repeated for row in snapshots[0][-1])


def test_history_supports_point_in_time_reads(spark, tmp_path):
    def make_reissue(day: int, *trips: dict) -> list[dict]:
        return [row | {"issued_at": datetime(2026, 3, day)} for row in trips]

    unchanged = trip(pickup_datetime=seconds_after_noon(1), tips=0.0)
    corrected = trip(tips=2.0)
    reissued_rows = (
        make_reissue(2, unchanged, corrected)
        + make_reissue(4, unchanged)
        + make_reissue(6, unchanged, corrected)
    )
    original_df = records(spark, [unchanged, trip()])
    history.write_history(
        original_df, records(spark, reissued_rows, REISSUE_SCHEMA), str(tmp_path)
    )
    for day, expected_versions in {
        1: [(1, 1)],
        2: [(2, 2)],
        4: [],
        5: [],
        6: [(2, 3)],
    }.items():
        as_of_df = history.read_trips_as_of(
            spark, str(tmp_path), "2025-01", datetime(2026, 3, day)
        )
        assert sorted(as_of_df.select("tips", "version_no").collect()) == [
            (0, 1),
            *expected_versions,
        ]
