"""Tests for the query plan properties that determine whether jobs scale on a cluster."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, explode, expr, spark_partition_id

from tests.builders import seconds_after_noon, get_parquet_mtimes, records, trip
from tests.compare import assert_same_rows, counting_rows, get_physical_plan
from tripstrata.layout import REISSUE_SCHEMA, ROW_KEY, TRIP_COLUMNS
from tripstrata.operators.contexts import split_contexts, with_processed_date
from tripstrata.operators.proximity import group_nearby
from tripstrata.plans import (
    bucketing,
    build,
    compaction,
    history,
    inspection,
    partitioning,
)
from tripstrata.plans.ingest import load_all_months
from tripstrata.plans.keys import with_trip_id, with_trip_key
from tripstrata.plans.reissues import compare_revisions
from tripstrata.quality import distributions, duplicates, nulls
from tripstrata.quality.layer_audit import check_rejoin
from tripstrata.quality.reconciliation import reconcile_runs
from tripstrata.reports import demand, fares, routes, waits
from tripstrata.runtime.workspace import create_workspace, shared_folder, materialize
from tripstrata.sources.dataset import read_tables
from tripstrata.sources.raw_layer import RawLayer

SHUFFLE_OPERATORS = (
    "Exchange hashpartitioning",
    "Exchange rangepartitioning",
    "Exchange SinglePartition",
)


@pytest.mark.parametrize(
    "query",
    [build.dispatch_base_context, inspection.trip_durations, bucketing.bucketed_rejoin],
    ids=lambda query: query.__name__,
)
def test_runs_without_a_shuffle(spark, awkward_dir, spread_out, query):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert not any(shuffle in plan for shuffle in SHUFFLE_OPERATORS)


@pytest.mark.parametrize(
    "query",
    [build.raw_layer_build, compaction.context_rejoin],
    ids=lambda query: query.__name__,
)
def test_raw_tables_are_not_broadcast_even_when_small_on_disk(
    spark, typical_dir, query
):
    assert "Broadcast" not in get_physical_plan(query(spark, typical_dir))


def test_context_scan_prunes_unused_columns(spark, typical_dir):
    plan = get_physical_plan(build.dispatch_base_context(spark, typical_dir))
    assert "originating_base_num" in plan and "pickup_datetime" not in plan


@pytest.mark.parametrize(
    "query",
    [
        nulls.null_profile,
        nulls.monthly_null_drift,
        distributions.code_value_counts,
        duplicates.candidate_key_audit,
        fares.fare_rollup,
        waits.wait_time_percentiles,
        waits.request_fulfilment,
        demand.peak_concurrent_trips,
        routes.borough_flows,
        routes.top_routes,
    ],
    ids=lambda query: query.__name__,
)
def test_scans_trips_table_once(spark, awkward_dir, configure, query):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    assert get_physical_plan(query(spark, awkward_dir)).count("trips.parquet") == 1


def test_month_filter_prunes_partitions_in_all_raw_tables(spark, tmp_path, spread_out):
    layer = RawLayer(spark, str(tmp_path))
    load_all_months(records(spark, [trip(), trip(source_month="2025-02")]), layer)
    for file in tmp_path.glob("*/source_month=2025-02/*/*.parquet"):
        file.write_text("made up for the test: unreadable")
    assert len(layer.rejoined().filter("source_month = '2025-01'").collect()) == 1


def test_row_numbering_of_large_month_is_distributed_across_tasks(spark, spread_out):
    month_df = spark.range(600_000).selectExpr(
        "id * 7 AS record_id", "'2025-01' AS source_month"
    )
    partition_stats = (
        with_trip_id(month_df)
        .groupBy(spark_partition_id())
        .agg(count("*"), F.max("trip_id"))
    )
    _, partition_sizes, max_ids = zip(*partition_stats.collect())
    assert max(max_ids) == 599_999
    assert max(partition_sizes) < 600_000 / 5


def test_large_pickup_date_partition_is_written_by_multiple_tasks(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    day_df = spark.range(0, 200_000, numPartitions=8).selectExpr(
        "id AS record_id",
        "'2025-01' AS source_month",
        "TIMESTAMP_NTZ '2025-01-15 12:00:00' AS pickup_datetime",
    )
    partitioning.write_by_pickup_date(day_df, str(tmp_path))
    assert len(get_parquet_mtimes(tmp_path)) == 8


def test_groups_many_near_duplicates_without_pairwise_join(spark):
    near_duplicates = spark.range(100_000).selectExpr(
        "id", "'B1' AS base", "id div 10 AS x", "0L AS y"
    )
    groups = (
        group_nearby(near_duplicates, ["base"], reach=1000)
        .groupBy("group_id", "group_size")
        .count()
    )
    assert groups.collect() == [(0, 100_000, 100_000)]


@pytest.mark.parametrize("job", [with_trip_key, duplicates.group_near_duplicates])
def test_skewed_key_is_salted_when_lookup_exceeds_broadcast_limit(
    spark, spread_out, monkeypatch, job
):
    trips = records(
        spark,
        [
            trip(pickup_datetime=seconds_after_noon(600 * max(n // 2, 500)))
            for n in range(3000)
        ],
    )
    expected = job(trips).toArrow()
    monkeypatch.setattr("tripstrata.operators.joins.MAX_BROADCAST_BYTES", 1000)
    monkeypatch.setattr("tripstrata.operators.joins.ROWS_PER_SLICE", 25)
    result = job(trips)
    assert_same_rows(result, expected)
    assert (
        max(size for _, size in result.groupBy(spark_partition_id()).count().collect())
        < 500
    )


def test_workspace_uses_configured_checkpoint_dir(spark, tmp_path, configure):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    shared_folder(spark)
    configure({"spark.checkpoint.dir": str(tmp_path)})
    assert create_workspace(spark, "trial").startswith(f"{tmp_path}/trial-")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def make_distinct_trips(spark, n_rows: int):
    """Build synthetic trips for one month, with request times decreasing by one second per row."""
    template_df = records(spark, [trip()]).drop("record_id")
    trips = spark.range(n_rows).toDF("record_id").crossJoin(broadcast(template_df))
    request_time = expr("request_datetime - make_dt_interval(0, 0, 0, record_id)")
    return trips.withColumn("request_datetime", request_time)


def add_run_metadata(trips):
    return with_processed_date(
        trips.withColumnRenamed("record_id", "trip_id"), "20260308"
    )


def duplicate_first_trip(trips, n_copies: int):
    copy_index = explode(expr(f"sequence(1, if(record_id = 0, {n_copies}, 1))"))
    return trips.withColumn("copy", copy_index).drop("copy")


@pytest.mark.parametrize("n_copies", [1, 300_000])
def test_run_reconciliation_has_bounded_task_size(spark, rows_per_task, n_copies):
    trips = make_distinct_trips(spark, 5000)
    loaded_trips = duplicate_first_trip(trips, n_copies).filter("record_id <> 1")
    loaded_trips = loaded_trips.withColumn("tips", expr("if(record_id = 2, -1, tips)"))
    fares_df = split_contexts(add_run_metadata(loaded_trips), ROW_KEY)[
        "raw_fare_payment"
    ]
    with counting_rows(spark) as counts:
        (run,) = reconcile_runs({"fares": fares_df}, trips).collect()
    assert run[3:] == (5000, 4998 + n_copies, 4998, 1, 1, n_copies - 1, "differs")
    assert counts["per_task"] <= 2 * rows_per_task and counts["shuffled"] < 20_000


@pytest.mark.parametrize("n_copies", [2, 300_000])
def test_revision_comparison_has_bounded_task_size(spark, rows_per_task, n_copies):
    base_num_expr = expr("if(record_id = 0, NULL, dispatching_base_num)")
    trips = make_distinct_trips(spark, 5000).withColumn(
        "dispatching_base_num", base_num_expr
    )
    reissued = duplicate_first_trip(trips, n_copies).withColumn(
        "issued_at", trips.pickup_datetime
    )
    with counting_rows(spark) as counts:
        (change,) = compare_revisions(trips, reissued).collect()
    assert change.dispatching_base_num is None and change[-3:] == (
        "changed",
        1,
        n_copies,
    )
    assert counts["per_task"] <= 2 * rows_per_task and counts["shuffled"] < 20_000


def test_version_history_uses_single_shuffle_and_sort(spark, awkward_dir, spread_out):
    tables = read_tables(spark, awkward_dir, "trips", "reissued_trips")
    plan = get_physical_plan(history.build_version_history(*tables))
    assert sum(map(plan.count, SHUFFLE_OPERATORS)) == plan.count("Sort [") == 1


def test_version_history_deduplicates_hot_key_before_shuffle(spark, spread_out):
    base_num_expr = expr("if(record_id = 0, NULL, dispatching_base_num)")
    trips = make_distinct_trips(spark, 5000).withColumn(
        "dispatching_base_num", base_num_expr
    )
    reissued = duplicate_first_trip(trips, 300_000).withColumns(
        {"issued_at": trips.pickup_datetime, "tips": expr("if(record_id = 0, 2, tips)")}
    )
    with counting_rows(spark) as counts:
        versions = history.build_version_history(trips, reissued).collect()
    hot_key_versions = [
        (v.version_no, v.tips, v.ended_by)
        for v in versions
        if v.dispatching_base_num is None
    ]
    assert len(versions) == 5001 and sorted(hot_key_versions) == [
        (1, 1, "corrected"),
        (2, 2, None),
    ]
    assert counts["per_task"] < 1000 and counts["shuffled"] < 11_000


@pytest.mark.parametrize("rows_per_slice", [2, 100_000])
def test_version_history_edge_cases_are_unaffected_by_skew_handling(
    spark, monkeypatch, rows_per_slice
):
    monkeypatch.setattr("tripstrata.operators.joins.ROWS_PER_SLICE", rows_per_slice)
    null_trip = dict.fromkeys(TRIP_COLUMNS)
    duplicate_id_trips = [trip(record_id=9, tips=tips) for tips in (3.0, 5.0, 3.0)]
    original = records(
        spark, [null_trip, null_trip, *duplicate_id_trips, trip(source_month="")]
    )
    reissued = records(
        spark, [null_trip | {"issued_at": seconds_after_noon(0)}], REISSUE_SCHEMA
    )
    for revisions, expected_ended_by in (
        (reissued, "withdrawn"),
        (reissued.limit(0), None),
    ):
        versions = history.build_version_history(original, revisions).orderBy("tips")
        assert versions.select(
            "source_month", "version_no", "tips", "ended_by"
        ).collect() == [
            ("2025-01", 1, None, None),
            ("", 1, 1, None),
            ("2025-01", 1, 5, expected_ended_by),
        ]


def test_rejoin_check_has_bounded_task_size(spark, rows_per_task):
    original = materialize(
        add_run_metadata(make_distinct_trips(spark, 5000)), "original"
    )
    with counting_rows(spark) as counts:
        report = check_rejoin(
            original, split_contexts(original, ROW_KEY), ROW_KEY, []
        ).collect()
    assert report == [(5000, 5000, 0, 0, True, True)]
    assert counts["per_task"] <= 5 * rows_per_task


def test_buckets_are_task_sized_and_checked_with_minimal_shuffle(spark, rows_per_task):
    tables = {
        "run": materialize(add_run_metadata(make_distinct_trips(spark, 5000)), "run")
    }
    original = bucketing.materialize_bucketed(spark, tables, ROW_KEY)["run"]
    assert len(original.inputFiles()) == 5000 // rows_per_task
    with counting_rows(spark) as counts:
        report = check_rejoin(
            original, split_contexts(original, ROW_KEY), ROW_KEY, []
        ).collect()
    assert report == [(5000, 5000, 0, 0, True, True)] and counts["shuffled"] < 500
