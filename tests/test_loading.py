"""Tests for staging and loading months: reruns, interruptions, corrupt files and reissues."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from tests.builders import (
    make_arrow_table,
    seconds_after_noon,
    get_parquet_mtimes,
    records,
    trip,
    write_parquet_file,
)
from tests.compare import assert_same_rows
from tripstrata.functions.months import file_name
from tripstrata.layout import (
    CONTEXTS,
    REISSUE_SCHEMA,
    ROW_KEY,
    TRIP_COLUMNS,
    TRIP_SCHEMA,
)
from tripstrata.operators.conform import SchemaMismatchError
from tripstrata.operators.contexts import ContextMapError
from tripstrata.plans import compaction, partitioning, quarantine
from tripstrata.plans.file_ingest import load_staged_months
from tripstrata.plans.ingest import load_all_months, load_mixed_schemas, load_new_months
from tripstrata.plans.reissues import TripTable, restate_months
from tripstrata.plans.staging import stage_months
from tripstrata.sources.dataset import read_stored_tables, read_table, read_tables
from tripstrata.sources.monthly_file import MonthlyFile, input_faults
from tripstrata.sources.raw_layer import RawLayer, filter_by_runs, get_latest_runs
from tripstrata.sources.staging import StagingFolder


@pytest.fixture
def three_months(spark):
    months = ["2024-12", "2025-01", "2025-03"] * 20
    return records(
        spark, [trip(source_month=m, trip_time=i) for i, m in enumerate(months)]
    )


@pytest.fixture
def layer(spark, tmp_path):
    return RawLayer(spark, str(tmp_path / "raw"))


def collect_statuses(report_df) -> list[tuple[str, int]]:
    return [(row.status, row.n_rows) for row in sorted(report_df.collect())]


def list_run_partitions(layer: RawLayer) -> list[str]:
    """Return the layer's partitions as month/run date, asserting they match across all tables."""
    first, *others = (
        sorted({str(Path(file).parent) for file in get_parquet_mtimes(table.path)})
        for table in layer.tables.values()
    )
    assert all(partitions == first for partitions in others)
    return [
        partition.replace("source_month=", "").replace("processed_date=", "")
        for partition in first
    ]


def test_staging_skips_existing_files_and_preserves_row_order(
    spark, tmp_path, three_months
):
    staging_dir = tmp_path / "new" / "staging"
    stage_months(three_months.repartition(5), "2025-01", "2025-01", str(staging_dir))
    mtimes_before = get_parquet_mtimes(staging_dir)
    report_df = stage_months(
        three_months.repartition(5), "2024-12", "2025-03", str(staging_dir)
    )
    assert collect_statuses(report_df) == [
        ("saved", 20),
        ("skipped", 20),
        ("missing", 0),
        ("saved", 20),
    ]
    assert mtimes_before.items() < get_parquet_mtimes(staging_dir).items()
    for offset, month in enumerate(["2024-12", "2025-01", "2025-03"]):
        staged_df = MonthlyFile(
            spark, str(staging_dir / file_name(month))
        ).with_trip_id()
        assert staged_df.columns == ["trip_id", *TRIP_COLUMNS]
        assert [row.trip_time for row in sorted(staged_df.collect())] == list(
            range(offset, 60, 3)
        )


def test_staging_skips_and_reports_existing_corrupt_file(tmp_path, three_months):
    (tmp_path / file_name("2024-12")).write_text("made up for the test: not Parquet")
    report_df = stage_months(three_months, "2024-12", "2025-01", str(tmp_path))
    assert collect_statuses(report_df) == [("skipped", None), ("saved", 20)]


def test_errors_unrelated_to_input_files_propagate(spark):
    with pytest.raises(PySparkException, match="out of order"), input_faults():
        spark.range(1).select(raise_error("out of order")).collect()


def test_failed_staging_run_leaves_no_partial_output(
    tmp_path, three_months, monkeypatch
):
    def raise_storage_error(*args):
        raise OSError("storage is down")

    monkeypatch.setattr("tripstrata.runtime.storage.publish", raise_storage_error)
    with pytest.raises(OSError, match="storage is down"):
        stage_months(three_months, "2024-12", "2025-03", str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_range_scan_reads_only_files_in_range(spark, tmp_path):
    write_parquet_file(
        tmp_path / file_name("2024-12"), make_arrow_table([trip()], TRIP_SCHEMA)
    )
    write_parquet_file(
        tmp_path / file_name("2025-02") / "part.parquet",
        make_arrow_table([trip()] * 2, TRIP_SCHEMA),
    )
    for ignored_file in (
        file_name("2025-03"),
        file_name("2025-1"),
        file_name("2025-01") + ".part",
    ):
        (tmp_path / ignored_file).write_text("made up for the test: not Parquet")
    folder = StagingFolder(spark, str(tmp_path))
    months = sorted(
        row.source_month for row in folder.scan("2024-11", "2025-02").collect()
    )
    assert months == ["2024-12", "2025-02", "2025-02"]
    assert folder.scan("2020-01", "2020-02").collect() == []


def test_range_scan_rejects_schema_mismatch_unless_drift_is_allowed(spark, tmp_path):
    drifted_table = make_arrow_table([trip()], TRIP_SCHEMA).rename_columns(
        {"tips": "gratuity"}
    )
    write_parquet_file(tmp_path / file_name("2025-01"), drifted_table)
    folder = StagingFolder(spark, str(tmp_path))
    with pytest.raises(
        SchemaMismatchError, match="01.parquet: tips is absent; gratuity is unassigned"
    ):
        folder.scan("2025-01", "2025-01")
    assert folder.scan("2025-01", "2025-01", allow_drift=True).first().tips is None


def test_load_replaces_orphaned_partition_from_uncommitted_run(three_months, layer):
    orphaned_partition = (
        Path(layer.root)
        / "raw_fare_payment/source_month=2025-01/processed_date=20260301"
    )
    write_parquet_file(orphaned_partition / "part.parquet", pa.table({"trip_id": [0]}))
    load_new_months(three_months, "2025-01", "2025-01", layer, "20260308")
    assert list_run_partitions(layer) == ["2025-01/20260308"]


def test_rerun_loads_only_new_months(three_months, layer):
    load_new_months(three_months, "2025-01", "2025-01", layer, "20260307")
    report_df = load_new_months(three_months, "2024-12", "2025-03", layer, "20260308")
    assert collect_statuses(report_df) == [
        ("loaded", 20),
        ("skipped", 0),
        ("missing", 0),
        ("loaded", 20),
    ]
    mtimes_before = get_parquet_mtimes(layer.root)
    load_new_months(three_months, "2024-12", "2025-03", layer, "20260309")
    assert get_parquet_mtimes(layer.root) == mtimes_before
    assert list_run_partitions(layer) == [
        "2024-12/20260308",
        "2025-01/20260307",
        "2025-03/20260308",
    ]


def test_load_rejects_records_with_unassigned_column(three_months, layer):
    with pytest.raises(ContextMapError, match="surge is unassigned"):
        load_new_months(
            three_months.withColumn("surge", lit(1)), "2025-01", "2025-03", layer
        )
    assert not Path(layer.root).exists()


def test_interrupted_load_is_hidden_from_readers_and_retried(
    spark, three_months, layer, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    load_new_months(three_months, "2024-12", "2024-12", layer, "20260307")
    committed_mtimes = get_parquet_mtimes(layer.root)
    monkeypatch.setattr(layer.tables["raw_fare_payment"], "stage", raise_interrupted)
    with pytest.raises(InterruptedError):
        load_new_months(
            three_months, "2024-12", "2025-03", layer, "20260307", months_per_commit=1
        )
    assert get_parquet_mtimes(layer.root) == committed_mtimes
    assert layer.read_finished()["raw_dispatch_base"].count() == 20

    load_new_months(
        three_months, "2024-12", "2025-03", RawLayer(spark, layer.root), "20260308"
    )
    assert list_run_partitions(layer) == [
        "2024-12/20260307",
        "2025-01/20260308",
        "2025-03/20260308",
    ]
    assert committed_mtimes.items() < get_parquet_mtimes(layer.root).items()
    assert layer.rejoined(finished_only=True).count() == layer.rejoined().count() == 60


def test_invalid_monthly_files_are_reported_and_retried(spark, tmp_path, layer):
    valid_table = make_arrow_table(
        [trip(trip_time=seconds) for seconds in range(50)], TRIP_SCHEMA
    )
    without_tips = valid_table.drop_columns("tips")
    paths = {n: tmp_path / "staging" / file_name(f"2025-{n:02d}") for n in range(1, 12)}
    # The file corruption and schema drift below are synthetic.
    write_parquet_file(
        paths[1], valid_table.rename_columns({"pulocationid": "PULocationID"})
    )
    valid_bytes = paths[1].read_bytes()
    paths[2].write_bytes(valid_bytes[: len(valid_bytes) // 2])
    paths[3].write_bytes(valid_bytes[:4] + b"\xff" * 200 + valid_bytes[204:])
    write_parquet_file(paths[4], without_tips)
    write_parquet_file(
        paths[6], without_tips.append_column("tips", pa.array(["1"] * 50))
    )
    write_parquet_file(
        paths[7], without_tips.append_column("tips", pa.array([1] * 50, pa.int32()))
    )
    paths[8].write_bytes(b"")
    write_parquet_file(paths[9] / "a.parquet", valid_table)
    (paths[9] / "b.parquet").write_bytes(b"")
    write_parquet_file(paths[10] / "a.parquet", valid_table)
    write_parquet_file(paths[10] / "b.parquet", without_tips)
    unsupported_column = pa.array([1] * 50, pa.timestamp("ns"))
    write_parquet_file(
        paths[11], without_tips.append_column("tips", unsupported_column)
    )

    staging_dir = str(tmp_path / "staging")
    report_df = load_staged_months(staging_dir, "2025-01", "2025-11", layer, "20260307")
    assert [status for status, _ in collect_statuses(report_df)] == [
        *["loaded", "failed", "failed", "rejected", "missing"],
        *["rejected", "loaded", "failed", "failed", "rejected", "rejected"],
    ]
    assert list_run_partitions(layer) == ["2025-01/20260307", "2025-07/20260307"]
    loaded_df = layer.rejoined().filter(
        "trip_id = trip_time AND tips = 1 AND pulocationid = 1"
    )
    assert loaded_df.count() == 100

    write_parquet_file(paths[2], valid_table)
    report_df = load_staged_months(
        staging_dir, "2025-01", "2025-04", layer, "20260308", allow_drift=True
    )
    assert collect_statuses(report_df) == [
        ("skipped", 0),
        ("loaded", 50),
        ("failed", 0),
        ("loaded", 50),
    ]
    assert layer.rejoined().filter("tips IS NULL").count() == 50


def test_schema_differences_are_reported(spark, empty_dir, layer):
    legacy_df, current_df = read_tables(spark, empty_dir, "legacy_trips", "trips")
    changes = load_mixed_schemas({"old": legacy_df, "new": current_df}, layer)
    assert changes["new"] == []
    assert [change[:2] for change in changes["old"]] == [
        ("trip_time", "widened"),
        ("airport_fee", "widened"),
        ("cbd_congestion_fee", "absent"),
        ("dispatch_note", "unassigned"),
    ]


def test_every_trip_is_loaded_or_quarantined_intact(spark, awkward_dir, layer):
    trips_df, zones_df = read_tables(spark, awkward_dir, "trips", "zones")
    quarantine.load_with_quarantine(trips_df, zones_df, layer)
    quarantined_df = quarantine.quarantine_table(layer).read().drop("reasons")
    stored_df = (
        layer.rejoined()
        .unionByName(quarantined_df)
        .select("source_month", *TRIP_COLUMNS)
    )
    assert_same_rows(stored_df, trips_df.drop("record_id"))


def test_empty_snapshot_overwrites_its_date_partition(spark, tmp_path, three_months):
    for df, run_date in ((three_months, "20260307"), (three_months, "20260308")):
        partitioning.write_dated_snapshot(df, str(tmp_path), run_date)
    partitioning.write_dated_snapshot(three_months.limit(0), str(tmp_path), "20260308")
    for table in CONTEXTS:
        stored_df = partitioning.read_dated_snapshots(spark, str(tmp_path), table)
        assert stored_df.groupBy("processed_date").count().collect() == [
            ("20260307", 60)
        ]


def test_late_arriving_rows_load_idempotently_into_pickup_date_partition(
    spark, tmp_path
):
    pickup_times = [seconds_after_noon(0), seconds_after_noon(30 * 86400), None]
    february_trips = [
        trip(source_month="2025-02", pickup_datetime=ts) for ts in pickup_times
    ]
    trips_df = records(spark, [trip(), *february_trips])
    for month in ("2025-01", "2025-02", "2025-02"):
        partitioning.write_by_pickup_date(
            trips_df.filter(col("source_month") == month), str(tmp_path)
        )
    stored_df = partitioning.read_by_pickup_date(spark, str(tmp_path))
    assert_same_rows(stored_df.drop("pickup_date"), trips_df)
    assert stored_df.filter("pickup_date = '2025-01-15'").count() == 2


def test_restatement_rewrites_one_month_idempotently_and_ignores_stale_reissues(
    spark, three_months, layer
):
    def make_reissue(day: int, n_rows: int):
        return records(
            spark, [trip(issued_at=datetime(2026, 3, day))] * n_rows, REISSUE_SCHEMA
        )

    load_all_months(three_months, layer, "20260307")
    other_month_mtimes = {
        file: mtime
        for file, mtime in get_parquet_mtimes(layer.root).items()
        if "2025-01" not in file
    }
    assert restate_months(make_reissue(5, 3), layer, "20260308") == {
        "2025-01": datetime(2026, 3, 5)
    }
    restated_mtimes = get_parquet_mtimes(layer.root)
    assert other_month_mtimes.items() < restated_mtimes.items()
    assert list_run_partitions(layer) == [
        "2024-12/20260307",
        "2025-01/20260308",
        "2025-03/20260307",
    ]
    assert restate_months(make_reissue(5, 3), layer, "20260309") == {}
    assert restate_months(make_reissue(4, 9), layer, "20260309") == {}
    assert get_parquet_mtimes(layer.root) == restated_mtimes

    load_all_months(three_months, layer, "20260310")
    assert restate_months(make_reissue(5, 3), layer, "20260311").keys() == {"2025-01"}


def test_upsert_rewrites_only_affected_pickup_month_partitions(spark, tmp_path):
    table = TripTable(spark, str(tmp_path))
    table.create(records(spark, [trip(), trip(pickup_datetime=datetime(2024, 6, 1))]))
    june_mtimes = get_parquet_mtimes(tmp_path / "period=202406")
    table.upsert(
        records(
            spark, [trip(issued_at=seconds_after_noon(0), tips=None)], REISSUE_SCHEMA
        )
    )
    assert june_mtimes and get_parquet_mtimes(tmp_path / "period=202406") == june_mtimes
    merged_df = table.read().select("action", "tips")
    assert sorted(merged_df.collect()) == [("kept", 1), ("updated", None)]


def test_compaction_keeps_or_quarantines_every_distinct_row(
    spark, awkward_dir, tmp_path
):
    stored_tables = read_stored_tables(spark, awkward_dir)
    ledger_df = read_table(spark, awkward_dir, "loaded_months")
    layer = compaction.compact(stored_tables, ledger_df, str(tmp_path))
    removed_df = compaction.removed_rows_table(layer).read()
    for name, compacted_df in layer.read_finished().items():
        table_removed_df = removed_df.filter(col("raw_table") == name).select(
            *compacted_df.columns
        )
        assert_same_rows(
            compacted_df.union(table_removed_df),
            filter_by_runs(stored_tables[name], get_latest_runs(ledger_df)).distinct(),
        )
        assert compacted_df.join(removed_df, list(ROW_KEY)).isEmpty()
    with pytest.raises(FileExistsError):
        compaction.compact(layer.read(), ledger_df, str(tmp_path))
