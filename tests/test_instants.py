"""Tests for converting local trip times to UTC across both DST transitions."""

from datetime import UTC, datetime
from zoneinfo import ZoneInfo

from tests.builders import read_rows, records, trip
from tests.compare import get_physical_plan
from tripstrata.plans.instants import CITY_TIME_ZONE, utc_trip_times, with_utc_times

CITY_TZ = ZoneInfo(CITY_TIME_ZONE)


def fall_back_time(hour: int, minute: int) -> datetime:
    return datetime(2024, 11, 3, hour, minute)


def spring_forward_time(hour: int, minute: int) -> datetime:
    return datetime(2025, 3, 9, hour, minute)


def expected_utc_instants(local_ts: datetime) -> list[datetime]:
    candidates = [
        local_ts.replace(tzinfo=CITY_TZ, fold=fold).astimezone(UTC) for fold in (0, 1)
    ]
    valid_candidates = [
        ts
        for ts in candidates
        if ts.astimezone(CITY_TZ).replace(tzinfo=None) == local_ts
    ]
    return [ts.replace(tzinfo=None) for ts in valid_candidates or candidates[:1]]


def test_utc_conversion_across_dst_transitions(spark):
    cases = [
        (
            fall_back_time(0, 10),
            fall_back_time(0, 30),
            1200,
            fall_back_time(4, 10),
            1200,
            "plain",
        ),
        (
            fall_back_time(1, 50),
            fall_back_time(1, 10),
            1200,
            fall_back_time(5, 50),
            1200,
            "resolved",
        ),
        (
            fall_back_time(1, 50),
            fall_back_time(2, 10),
            None,
            fall_back_time(6, 50),
            1200,
            "resolved",
        ),
        (
            fall_back_time(1, 50),
            fall_back_time(2, 10),
            4790,
            fall_back_time(5, 50),
            4800,
            "resolved",
        ),
        (
            fall_back_time(1, 10),
            fall_back_time(1, 30),
            -(2**63),
            fall_back_time(5, 10),
            1200,
            "ambiguous",
        ),
        (
            spring_forward_time(1, 50),
            spring_forward_time(3, 10),
            1200,
            spring_forward_time(6, 50),
            1200,
            "plain",
        ),
        (
            spring_forward_time(2, 10),
            spring_forward_time(2, 30),
            1200,
            spring_forward_time(7, 10),
            1200,
            "skipped",
        ),
        (
            spring_forward_time(9, 0),
            None,
            1200,
            spring_forward_time(13, 0),
            None,
            "missing",
        ),
        (datetime.max, spring_forward_time(9, 0), 1200, None, None, "missing"),
    ]
    trips = [
        trip(pickup_datetime=c[0], dropoff_datetime=c[1], trip_time=c[2]) for c in cases
    ]
    utc_df = with_utc_times(records(spark, trips)).orderBy("record_id")
    actual = utc_df.select("pickup_utc", "ride_seconds", "clock_status").collect()
    assert actual == [case[3:] for case in cases]


def test_utc_conversion_selects_best_candidate_without_shuffle(spark, data_dir):
    expected = {}
    for row in read_rows(data_dir, "trips"):
        if row["pickup_datetime"] and row["dropoff_datetime"]:
            candidates = [
                (start, end, int((end - start).total_seconds()))
                for start in expected_utc_instants(row["pickup_datetime"])
                for end in expected_utc_instants(row["dropoff_datetime"])
            ]
            ranked = [
                (c[2] < 0, abs(c[2] - (row["trip_time"] or 0)), c) for c in candidates
            ]
            expected[row["record_id"]] = min(ranked)[2]
    result_df = utc_trip_times(spark, data_dir)
    assert {
        r[0]: r[1:4] for r in result_df.collect() if r.clock_status != "missing"
    } == expected
    assert "Exchange" not in get_physical_plan(result_df)
