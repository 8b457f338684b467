"""Tests for inspecting a single monthly file and building raw tables from it."""

from collections import Counter
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from tests.builders import (
    make_arrow_table,
    seconds_after_noon,
    get_parquet_mtimes,
    make_dataframe,
    trip,
    write_parquet_file,
)
from tests.compare import (
    assert_same_rows,
    sorted_rows,
    counting_rows,
    get_physical_plan,
)
from tripstrata.layout import CONTEXTS, TRIP_COLUMNS, TRIP_SCHEMA
from tripstrata.operators.contexts import ContextMapError
from tripstrata.operators.profile import profile_nulls
from tripstrata.plans import build
from tripstrata.plans.inspection import check_month, select_durations
from tripstrata.sources.dataset import read_table, table_path
from tripstrata.sources.monthly_file import MonthlyFile


def make_trips_with_times(times: range) -> pa.Table:
    return make_arrow_table([trip(trip_time=time) for time in times], TRIP_SCHEMA)


@pytest.fixture
def month(tmp_path) -> str:
    return write_parquet_file(
        tmp_path / "month.parquet", make_trips_with_times(range(30))
    )


def test_trip_ids_follow_row_order_across_file_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "8192"})
    path = write_parquet_file(
        tmp_path / "month.parquet", make_trips_with_times(range(600)), row_group_size=50
    )
    trips = MonthlyFile(spark, path).with_trip_id()
    rows = trips.selectExpr(
        "trip_id", "trip_time", "spark_partition_id() AS task"
    ).collect()
    assert len({row.task for row in rows}) > 2
    assert sorted(row[:2] for row in rows) == [(i, i) for i in range(600)]


def test_preview_avoids_full_scan_of_file_with_many_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "32768"})
    path = write_parquet_file(
        tmp_path / "m.parquet", make_trips_with_times(range(20_000)), row_group_size=500
    )
    preview = check_month(spark, path).preview
    with counting_rows(spark) as counts:
        preview.write.parquet(str(tmp_path / "preview"))
    assert counts["written"] == 10 and counts["read"] <= 500


def test_trip_ids_follow_file_path_order(spark, tmp_path):
    times_by_file = {
        "z": range(9, 40),
        "a!": range(4, 9),
        "a b": range(4),
        "m": range(0),
    }
    for name, times in times_by_file.items():
        write_parquet_file(tmp_path / f"{name}.parquet", make_trips_with_times(times))
    monthly_file = MonthlyFile(spark, str(tmp_path))
    for df, n_rows in (
        (monthly_file.with_trip_id(), 40),
        (monthly_file.head(10), 10),
        (monthly_file.head(99), 40),
    ):
        actual = sorted(df.select("trip_id", "trip_time").collect())
        assert actual == [(i, i) for i in range(n_rows)]


def test_trip_id_assignment_uses_join_only_for_many_files(spark, tmp_path):
    for n_files in (3, 40):
        input_dir = tmp_path / str(n_files)
        for n in range(n_files):
            write_parquet_file(
                input_dir / f"{n:02d}.parquet",
                make_trips_with_times(range(2 * n, 2 * n + 2)),
            )
        trips = (
            MonthlyFile(spark, str(input_dir))
            .with_trip_id()
            .select("trip_id", "trip_time")
        )
        assert sorted(trips.collect()) == [(i, i) for i in range(2 * n_files)]
        assert ("Join" in get_physical_plan(trips)) == (n_files == 40)


def test_trip_id_assignment_handles_empty_files(spark, tmp_path):
    for name in "ab":
        write_parquet_file(
            tmp_path / f"{name}.parquet", make_trips_with_times(range(0))
        )
    trips = MonthlyFile(spark, str(tmp_path)).with_trip_id()
    assert trips.dtypes[0] == ("trip_id", "bigint") and trips.collect() == []


def test_describe_reports_nullability_from_parquet_schema(spark, tmp_path):
    schema = pa.schema(
        [pa.field("Id", pa.int32(), nullable=False), pa.field("x", pa.string())]
    )
    path = write_parquet_file(
        tmp_path / "a b.parquet", pa.table([[1], ["x"]], schema=schema)
    )
    schema_rows = MonthlyFile(spark, path).describe().collect()
    assert schema_rows == [(1, "Id", "int", False), (2, "x", "string", True)]


def test_check_month_returns_row_count_columns_and_previews(spark, month):
    result = check_month(spark, month)
    assert (result.n_rows, result.columns) == (30, list(TRIP_COLUMNS))
    assert result.preview.columns == ["trip_id", *TRIP_COLUMNS]
    durations = result.durations.select("time_to_pickup", "time_to_arrival")
    assert durations.collect() == [(300, 900)] * 10


def test_select_durations_supports_exact_intervals(spark):
    trips = make_dataframe(spark, [trip(request_datetime=seconds_after_noon(1.5))])
    row = select_durations(trips, as_intervals=True).first()
    assert row.time_to_pickup == timedelta(seconds=-1.5)
    assert row.time_to_arrival == timedelta(minutes=15)


def test_build_accepts_source_column_order_casing_and_types(spark, tmp_path):
    table = (
        make_trips_with_times(range(2))
        .select(TRIP_COLUMNS[::-1])
        .drop_columns("pulocationid")
    )
    table = table.append_column("PULocationID", pa.array([7, 8], pa.int32()))
    path = write_parquet_file(tmp_path / "month.parquet", table)
    zones = build.build_raw_tables(spark, path, str(tmp_path / "raw")).rejoined.select(
        "trip_id", "pulocationid"
    )
    assert zones.dtypes[1] == ("pulocationid", "int")
    assert sorted(zones.collect()) == [(0, 7), (1, 8)]


def test_build_reports_shapes_and_overwrites_existing_output(spark, tmp_path, month):
    output_dir = str(tmp_path / "new" / "raw")
    larger_file = write_parquet_file(
        tmp_path / "longer.parquet", make_trips_with_times(range(50))
    )
    build.build_raw_tables(spark, larger_file, output_dir, "20260307")
    result = build.build_raw_tables(spark, month, output_dir, "20260308")
    assert result.shapes == dict(zip(CONTEXTS, [(30, 5), (30, 10), (30, 11), (30, 7)]))
    assert result.rejoined.select("processed_date").distinct().collect() == [
        ("20260308",)
    ]


@pytest.mark.parametrize("job", [build.build_raw_tables, build.explore_month])
def test_writes_nothing_for_missing_file_or_invalid_context_map(
    spark, tmp_path, month, job
):
    output_dir = tmp_path / "raw"
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        job(spark, str(tmp_path / "absent.parquet"), str(output_dir))
    with pytest.raises(ContextMapError, match="tips is duplicate"):
        job(spark, month, str(output_dir), contexts={**CONTEXTS, "raw_tips": ["tips"]})
    assert not output_dir.exists()


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_table_name_validation_prevents_path_traversal(spark, tmp_path, month, name):
    with pytest.raises(ValueError, match="cannot name a table"):
        build.build_raw_tables(
            spark, month, str(tmp_path / "raw"), contexts={name: TRIP_COLUMNS}
        )


def test_build_rejects_source_column_that_collides_with_key(spark, tmp_path):
    table = make_trips_with_times(range(1)).append_column(
        "processed_date", pa.array(["theirs"])
    )
    path = write_parquet_file(tmp_path / "month.parquet", table)
    with pytest.raises(ContextMapError, match="processed_date is unassigned"):
        build.build_raw_tables(spark, path, str(tmp_path / "raw"))


@pytest.mark.parametrize(
    ("damage", "finding"),
    [
        (lambda df: df.where("trip_id <> 3"), "29 join back"),
        (lambda df: df.replace(3, 4, "trip_id"), "29 join back"),
        (lambda df: df.union(df.limit(1)), "the tables hold .* 31"),
    ],
    ids=["lost", "mislabelled", "doubled"],
)
def test_build_fails_when_table_is_corrupted(
    spark, tmp_path, month, monkeypatch, damage, finding
):
    original_write_tables = build.write_tables

    def write_corrupted_tables(spark, tables, output_dir):
        corrupted_tables = {"raw_fare_payment": damage(tables["raw_fare_payment"])}
        return original_write_tables(spark, tables | corrupted_tables, output_dir)

    monkeypatch.setattr(build, "write_tables", write_corrupted_tables)
    with pytest.raises(build.RejoinError, match=f"30 rows were split, but {finding}"):
        build.build_raw_tables(spark, month, str(tmp_path / "raw"))


def test_export_does_not_modify_other_tables(spark, tmp_path, month):
    output_dir = tmp_path / "raw"
    build.export_context(spark, month, "raw_fare_payment", str(output_dir))
    mtimes_before = get_parquet_mtimes(output_dir)
    build.export_context(spark, month, "raw_dispatch_base", str(output_dir))
    assert mtimes_before.items() < get_parquet_mtimes(output_dir).items()
    with pytest.raises(ValueError, match="raw_other"):
        build.export_context(spark, month, "raw_other", str(output_dir))


def test_profile_and_tables_use_same_sample(spark, tmp_path, awkward_dir):
    path = table_path(awkward_dir, "month_trips")
    result = build.explore_month(spark, path, str(tmp_path), size=100)
    assert (result.n_rows, result.schema.count()) == (800, 25)
    assert [folder.name for folder in tmp_path.iterdir()] == ["sample"]
    assert_same_rows(
        result.sample_profile, profile_nulls(result.sample_build.rejoined, TRIP_COLUMNS)
    )
    for head in result.sample_build.heads().values():
        assert [row.trip_id for row in head.collect()] == [0, 1, 2, 3, 4]


def test_sampled_raw_layer_contains_50k_unmodified_source_rows(spark, large_dir):
    sample = build.sample_raw_layer_build(spark, large_dir).toArrow()
    source = read_table(spark, large_dir, "month_trips").toArrow()
    assert sorted(sample["trip_id"].to_pylist()) == list(range(50_000))
    assert Counter(sorted_rows(sample.select(TRIP_COLUMNS))) <= Counter(
        sorted_rows(source)
    )
    sample_distribution, source_distribution = (
        table["pickup_datetime"].to_pandas().dt.date.value_counts(normalize=True)
        for table in (sample, source)
    )
    assert sample_distribution.sub(source_distribution, fill_value=0).abs().max() < 0.01
