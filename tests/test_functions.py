"""Tests for month ranges, run dates, wall-clock arithmetic and dirty value handling."""

from datetime import date, datetime
from math import inf, nan

import pytest

from tests.builders import seconds_after_noon, make_dataframe, trip
from tripstrata.functions import clock, values
from tripstrata.functions.months import parse_month_start, month_range, resolve_run_date
from tripstrata.sources.tables import create_metadata_df


def evaluate_expression(spark, data, data_type, expression) -> list:
    df = create_metadata_df(spark, [(value,) for value in data], f"x {data_type}")
    return [value for (value,) in df.select(expression).collect()]


def test_month_range_is_inclusive_and_spans_years():
    assert month_range("2024-11", "2025-02") == [
        "2024-11",
        "2024-12",
        "2025-01",
        "2025-02",
    ]
    assert month_range("2025-1", "2025-01") == ["2025-01"]


@pytest.mark.parametrize(
    "start", ["2025-07", "2024-13", "2024-00", "24-01", "2024-01-01", ""]
)
def test_invalid_or_reversed_month_range_is_rejected(start):
    with pytest.raises(ValueError):
        month_range(start, "2025-06")


def test_run_date_defaults_to_today():
    before = date.today()
    resolved = resolve_run_date()
    after = date.today()
    assert resolved in (f"{before:%Y%m%d}", f"{after:%Y%m%d}")


@pytest.mark.parametrize("run_date", ["2026-03-08", "20260230", "2026038", "../../x"])
def test_malformed_run_date_is_rejected(run_date):
    with pytest.raises(ValueError):
        resolve_run_date(run_date)


def test_parse_month_start_requires_exact_format(spark):
    labels = ["2025-03", "2025-3", "2025-13", " 2025-03", "2025-03\n", "2025-03-01"]
    assert (
        evaluate_expression(spark, labels, "string", parse_month_start("x"))
        == [date(2025, 3, 1)] + [None] * 5
    )


def test_wait_seconds_truncates_toward_zero_and_ignores_dst(spark):
    trips = [
        trip(request_datetime=seconds_after_noon(-1.2)),
        trip(request_datetime=seconds_after_noon(1.8)),
        trip(request_datetime=None),
        trip(
            request_datetime=datetime(2025, 3, 9, 1, 50),
            pickup_datetime=datetime(2025, 3, 9, 3, 10),
        ),
    ]
    waits = make_dataframe(spark, trips).select(clock.wait_seconds()).collect()
    assert [wait for (wait,) in waits] == [1, -1, None, 4800]


def test_hour_in_session_time_zone_dst_gap_is_preserved(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    hours = evaluate_expression(
        spark, timestamps, "timestamp_ntz", clock.truncate_to_hour("x")
    )
    assert hours == [datetime(2025, 3, 9, 2), datetime(1969, 12, 31, 23)]
    assert evaluate_expression(
        spark, timestamps, "timestamp_ntz", clock.epoch_hour("x")
    ) == [483_746, -1]
    micros = evaluate_expression(
        spark, timestamps, "timestamp_ntz", clock.epoch_micros("x")
    )
    assert micros == [1_741_487_400_000_000, -1]


def test_finite_or_null_replaces_nan_and_infinity_with_null(spark):
    numbers = [-1.5, 1.7e308, nan, inf, -inf, None]
    assert (
        evaluate_expression(spark, numbers, "double", values.finite_or_null("x"))
        == [-1.5, 1.7e308] + [None] * 4
    )


def test_flags_and_codes_normalize_only_case_and_spaces(spark):
    raw_values = ["Y", " y ", "\tY", "yes", " ", None]
    assert (
        evaluate_expression(spark, raw_values, "string", values.is_flag_set("x"))
        == [True, True] + [False] * 4
    )
    codes = evaluate_expression(spark, raw_values, "string", values.normalize_code("x"))
    assert codes == ["Y", "Y", "\tY", "YES", None, None]
