"""Tests that samples and approximate profiles stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.builders import get_parquet_mtimes, read_rows, records, trip
from tests.compare import assert_same_rows
from tripstrata.layout import ROUTE_COLUMNS, TRIP_COLUMNS
from tripstrata.plans.keys import with_trip_id
from tripstrata.plans.samples import monthly_sample, random_sample
from tripstrata.quality.distributions import approx_distinct_profile
from tripstrata.quality.nulls import sample_null_profile
from tripstrata.reports import route_coverage
from tripstrata.reports.waits import approx_duration_quantiles
from tripstrata.sources.dataset import read_table


def get_non_missing_values(rows: list[dict], column: str) -> list:
    return [
        row[column]
        for row in rows
        if row[column] is not None and row[column] == row[column]
    ]


def test_random_sample_is_uniform_and_preserves_raw_layer_keys(spark, large_dir):
    trips_pdf = (
        read_table(spark, large_dir, "trips")
        .toArrow()
        .to_pandas()
        .set_index("record_id")
    )
    trips_pdf["trip_id"] = trips_pdf.sort_index().groupby("source_month").cumcount()
    sample_pdf = (
        random_sample(spark, large_dir).toArrow().to_pandas().set_index("record_id")
    )
    assert len(sample_pdf) == 50_000 and sample_pdf.index.is_unique
    assert sample_pdf.equals(trips_pdf.loc[sample_pdf.index, sample_pdf.columns])
    for name in ("source_month", "pulocationid"):
        sample_freq, population_freq = (
            pdf[name].value_counts(normalize=True) for pdf in (sample_pdf, trips_pdf)
        )
        assert sample_freq.sub(population_freq, fill_value=0).abs().max() < 0.01


def test_random_sample_of_small_table_returns_all_rows(spark, data_dir):
    sample_df = random_sample(spark, data_dir)
    keyed_df = with_trip_id(read_table(spark, data_dir, "trips"))
    assert_same_rows(
        sample_df,
        keyed_df.select("record_id", "source_month", "trip_id", *TRIP_COLUMNS),
    )


def test_monthly_samples_have_exact_sizes_and_weights(spark, data_dir):
    ids_by_month = defaultdict(list)
    samples_by_month = defaultdict(list)
    for row in read_rows(data_dir, "trips"):
        ids_by_month[row["source_month"]].append(row["record_id"])
    for row in monthly_sample(spark, data_dir).collect():
        samples_by_month[row.source_month].append(row)
    assert samples_by_month.keys() == ids_by_month.keys()
    for month, rows in samples_by_month.items():
        sampled_ids = {row.record_id for row in rows}
        population = sorted(ids_by_month[month])
        assert (
            len(rows) == len(sampled_ids & set(population)) == min(500, len(population))
        )
        assert {row.weight for row in rows} == {len(population) / len(rows)}
        if len(population) > 500:
            assert (
                190 <= len(sampled_ids & set(population[: len(population) // 2])) <= 310
            )


def test_sampled_null_profile_is_exact_for_small_table(spark, data_dir):
    rows = read_rows(data_dir, "trips")
    profile_df = sample_null_profile(spark, data_dir).drop("dtype", "null_pct")
    expected = [
        (name, len(rows), len(rows) - len(get_non_missing_values(rows, name)))
        for name in TRIP_COLUMNS
    ]
    assert profile_df.collect() == expected


def test_sampled_null_profile_is_within_tolerance_for_large_table(spark, large_dir):
    exact_null_pct = (
        read_table(spark, large_dir, "trips").toArrow().to_pandas().isna().mean() * 100
    )
    for row in sample_null_profile(spark, large_dir).collect():
        assert row.sample_rows == 50_000
        assert row.null_pct == pytest.approx(exact_null_pct[row.column_name], abs=1.2)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    rows = read_rows(data_dir, "trips")
    profile = approx_distinct_profile(spark, data_dir).collect()
    assert [row.column_name for row in profile] == list(TRIP_COLUMNS)
    for row in profile:
        values = get_non_missing_values(rows, row.column_name)
        assert row.n_present == len(values)
        assert row.approx_distinct == pytest.approx(len(set(values)), rel=0.05)


def test_duration_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    duration_columns = {
        "time_to_pickup": ("request_datetime", "pickup_datetime"),
        "time_to_arrival": ("pickup_datetime", "dropoff_datetime"),
    }
    groups = defaultdict(list)
    for row in read_rows(data_dir, "trips"):
        for measure, (start, end) in duration_columns.items():
            if row[start] and row[end]:
                seconds = int((row[end] - row[start]) / timedelta(seconds=1))
                groups[row["source_month"], measure].append(seconds)
    quantiles = approx_duration_quantiles(spark, data_dir).collect()
    assert Counter(row[:2] for row in quantiles) == dict.fromkeys(groups, 6)
    for month, measure, pct, n_values, seconds in quantiles:
        values = sorted(groups[month, measure])
        assert n_values == len(values) and seconds in values
        assert bisect_left(values, seconds) <= (pct + 0.5) / 100 * n_values
        assert bisect_right(values, seconds) >= (pct - 0.5) / 100 * n_values


def test_route_counts_are_within_five_percent(spark, data_dir):
    routes_by_group = defaultdict(list)
    for row in read_rows(data_dir, "trips"):
        route = tuple(row[name] for name in ROUTE_COLUMNS)
        if None not in route:
            routes_by_group[row["hvfhs_license_num"], row["source_month"]].append(route)
    report = route_coverage.running_distinct_routes(spark, data_dir).collect()
    assert {row[:2]: row.n_trips for row in report} == {
        k: len(v) for k, v in routes_by_group.items()
    }
    for company, month, _, month_routes, routes_to_date in report:
        route_lists = [
            routes
            for (c, m), routes in routes_by_group.items()
            if c == company and m <= month
        ]
        cumulative_routes = set().union(*route_lists)
        assert month_routes == pytest.approx(
            len(set(routes_by_group[company, month])), rel=0.05
        )
        assert routes_to_date == pytest.approx(len(cumulative_routes), rel=0.05)


def test_route_sketches_are_updated_incrementally_by_month(spark, tmp_path):
    def add_month(month: str, destinations: range) -> None:
        trips = [trip(source_month=month, dolocationid=zone) for zone in destinations]
        route_coverage.write_route_sketches(records(spark, trips), str(tmp_path))

    add_month("2025-01", range(10))
    january_mtimes = get_parquet_mtimes(tmp_path)
    add_month("2025-02", range(5, 12))
    assert january_mtimes.items() < get_parquet_mtimes(tmp_path).items()
    report = route_coverage.report_route_coverage(spark, str(tmp_path)).collect()
    assert sorted(report) == [
        ("HV1", "2025-01", 10, 10, 10),
        ("HV1", "2025-02", 7, 7, 12),
    ]
