"""Tests for streaming jobs with restarts, late-arriving data and replayed micro-batches."""

from datetime import datetime
from functools import partial
from math import nan

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, explode, expr, floor, lit

from tests.builders import (
    NOON,
    make_arrow_table,
    seconds_after_noon,
    make_trip_records,
    records,
    trip,
    write_parquet_file,
)
from tests.compare import counting_rows
from tripstrata.functions.months import file_name
from tripstrata.layout import CONTEXTS, ROW_KEY, TRIP_COLUMNS, TRIP_SCHEMA, build_schema
from tripstrata.operators.contexts import ContextMapError
from tripstrata.sources.staging import StagingFolder
from tripstrata.sources.tables import create_metadata_df
from tripstrata.streaming.aggregates import (
    BaseActivityStream,
    HourlyDemandStream,
    NullProfileStream,
)
from tripstrata.streaming.ingest import RawIngestStream
from tripstrata.streaming.rejoin import ContextRejoinStream
from tripstrata.streaming.versions import DedupeStream, LatestRevisionStream

SECONDS_PER_HOUR = 3600


class StreamingJobHarness:
    """Writes input files to a landing directory and restarts the job after each delivery."""

    def __init__(self, spark, base_dir, make_job):
        self.landing = base_dir / "landing"
        self.commits = base_dir / "job" / "checkpoint" / "commits"
        self.make_job = partial(
            make_job, spark, str(self.landing), str(base_dir / "job")
        )
        self.n_files = 0

    def land(self, rows, schema, subfolder=""):
        self.n_files += 1
        write_parquet_file(
            self.landing / subfolder / f"{self.n_files}.parquet",
            make_arrow_table(rows, schema),
        )

    def run(self):
        job = self.make_job()
        job.catch_up()
        return job.read().collect()

    def deliver(self, trips):
        self.land(
            make_trip_records(trips, first_id=100 * self.n_files),
            self.make_job().schema,
        )
        return self.run()

    def replay(self):
        """Rerun the last batch, simulating a crash between its write and its checkpoint commit."""
        last_batch_id = max(
            int(path.name) for path in self.commits.iterdir() if path.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (self.commits / name).unlink(missing_ok=True)
        return self.run()


@pytest.fixture
def feed_for(spark, tmp_path):
    return partial(StreamingJobHarness, spark, tmp_path)


def test_ingest_loads_each_staged_month_exactly_once(spark, feed_for):
    harness = feed_for(RawIngestStream)
    months = ["2025-03", "2025-03", "2025-01", "2025-02"]
    source_df = records(spark, [trip(source_month=month) for month in months])
    staging = StagingFolder(spark, str(harness.landing))
    staging.add(source_df, ["2025-03"])
    assert len(harness.run()) == 2
    staging.add(source_df, ["2025-01", "2025-02"])
    (harness.landing / "notes.txt").write_text("not a month")
    harness.run()
    keys = sorted((row.source_month, row.trip_id) for row in harness.replay())
    assert keys == [("2025-01", 0), ("2025-02", 0), ("2025-03", 0), ("2025-03", 1)]


def test_ingest_loads_month_split_across_batches(feed_for):
    harness = feed_for(RawIngestStream)
    for trip_times in ([0, 1], [2]):
        harness.land(
            [trip(trip_time=time) for time in trip_times],
            TRIP_SCHEMA,
            file_name("2025-01"),
        )
        rows = harness.run()
    assert sorted((row.trip_id, row.trip_time) for row in rows) == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]


def test_ingest_batch_lists_each_file_once_and_loads_all_rows(feed_for, configure):
    files_per_batch = []

    class RecordingIngest(RawIngestStream):
        def apply(self, batch_df, batch_id):
            files_per_batch.append(batch_df.count())
            super().apply(batch_df, batch_id)

    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    harness = feed_for(RecordingIngest)
    month_dir = file_name("2025-01")
    duplicate_trips = make_arrow_table([trip()] * 8, TRIP_SCHEMA)
    write_parquet_file(
        harness.landing / month_dir / "0.parquet", duplicate_trips, row_group_size=2
    )
    harness.land([], TRIP_SCHEMA, month_dir)
    harness.land([dict.fromkeys(TRIP_COLUMNS)] * 2, TRIP_SCHEMA, month_dir)
    harness.land([], TRIP_SCHEMA, file_name("2025-02"))
    rows = sorted((row.trip_id, row.trip_time) for row in harness.run())
    assert rows == list(enumerate([900] * 8 + [None] * 2))
    assert harness.make_job().layer.ledger.months() == {"2025-01"}
    assert files_per_batch == [2]


@pytest.mark.parametrize(
    ("subfolder", "schema", "complaint"),
    [
        ("", TRIP_SCHEMA, "does not belong to a month"),
        (file_name("2025-13"), TRIP_SCHEMA, "does not belong to a month"),
        (
            file_name("2025-01"),
            build_schema(*TRIP_COLUMNS[1:]),
            "hvfhs_license_num is absent",
        ),
    ],
)
def test_ingest_fails_on_invalid_month_or_missing_column(
    feed_for, subfolder, schema, complaint
):
    harness = feed_for(RawIngestStream)
    harness.land([trip()], schema, subfolder)
    with pytest.raises(StreamingQueryException, match=complaint):
        harness.run()


def test_ingest_rejects_invalid_context_map_on_init(spark, tmp_path):
    with pytest.raises(ContextMapError):
        RawIngestStream(
            spark, str(tmp_path), str(tmp_path), contexts={"only": ["tips"]}
        )


def test_null_profile_accumulates_across_batches(feed_for):
    def get_tips_stats(profile):
        return {row[0]: row[2:] for row in profile if row.column_name == "tips"}

    harness = feed_for(NullProfileStream)
    assert get_tips_stats(harness.deliver([trip(tips=nan), trip()])) == {
        "HV1": (2, 1, 0.5)
    }
    harness.deliver([trip(), trip(), trip(hvfhs_license_num=None, tips=None)])
    profile = harness.replay()
    assert get_tips_stats(profile) == {"HV1": (4, 1, 0.25), None: (1, 1, 1.0)}
    assert len(profile) == 2 * len(TRIP_COLUMNS)


def test_late_rows_update_existing_hourly_aggregate(spark, feed_for):
    zones_df = create_metadata_df(
        spark, [(1, "North")], "location_id bigint, borough string"
    )
    harness = feed_for(partial(HourlyDemandStream, zones=zones_df))
    dst_gap_hour = datetime(2030, 3, 10, 2)
    future_trip = trip(pickup_datetime=dst_gap_hour, request_datetime=None)
    assert (NOON, "North", 1, 300.0) in harness.deliver(
        [trip(), trip(pulocationid=9), future_trip]
    )
    late_trips = [
        trip(request_datetime=seconds_after_noon(-100)),
        trip(request_datetime=seconds_after_noon(5)),
        trip(pulocationid=None),
    ]
    harness.deliver([*late_trips, trip(pickup_datetime=None)])
    hourly_rows = harness.replay()
    assert len(hourly_rows) == 3
    assert set(hourly_rows) == {
        (NOON, "North", 3, 200.0),
        (NOON, None, 2, 300.0),
        (dst_gap_hour, "North", 1, None),
    }


def test_late_pickup_merges_two_sessions(feed_for):
    def make_pickups(*offsets):
        return [trip(pickup_datetime=seconds_after_noon(offset)) for offset in offsets]

    harness = feed_for(BaseActivityStream)
    offset_past_gap = 18 * SECONDS_PER_HOUR + 0.000001
    null_base_trip = trip(dispatching_base_num=None)
    initial_sessions = harness.deliver(
        [*make_pickups(0, 0, 12 * SECONDS_PER_HOUR, offset_past_gap), null_base_trip]
    )
    assert len(initial_sessions) == 3
    harness.deliver(make_pickups(6 * SECONDS_PER_HOUR, 60))
    assert sorted(harness.replay()) == [
        ("B1", NOON, seconds_after_noon(12 * SECONDS_PER_HOUR), 5),
        (
            "B1",
            seconds_after_noon(offset_past_gap),
            seconds_after_noon(offset_past_gap),
            1,
        ),
    ]


def test_dedupe_keeps_first_occurrence_across_batches(feed_for):
    harness = feed_for(DedupeStream)
    null_key_trip = trip(pickup_datetime=None, dispatching_base_num=None)
    initial_rows = harness.deliver([trip(), trip(), null_key_trip])
    assert len(initial_rows) == 2
    harness.deliver([trip(tips=9.0), null_key_trip, trip(dispatching_base_num="b1")])
    deduplicated_rows = sorted(harness.replay())
    assert deduplicated_rows[:2] == sorted(initial_rows)
    assert [row.record_id for row in deduplicated_rows[2:]] == [102]


def test_stale_revision_is_counted_but_does_not_overwrite_latest(feed_for):
    harness = feed_for(LatestRevisionStream)
    make_null_base_trip = partial(trip, dispatching_base_num=None)
    harness.deliver(
        [
            trip(issued_at=seconds_after_noon(2), tips=2.0),
            make_null_base_trip(issued_at=seconds_after_noon(1)),
        ]
    )
    harness.deliver(
        [
            trip(issued_at=seconds_after_noon(1)),
            make_null_base_trip(issued_at=seconds_after_noon(3)),
            make_null_base_trip(issued_at=seconds_after_noon(3), tips=None),
        ]
    )
    versions = sorted(
        (row.record_id, row.n_versions, row.tips) for row in harness.replay()
    )
    assert versions == [(0, 2, 2.0), (102, 3, None)]


def test_rejoin_matches_in_any_arrival_order_and_fans_out_duplicates(feed_for):
    harness = feed_for(ContextRejoinStream)

    def deliver(*ids_per_context):
        for context, ids in zip(ContextRejoinStream.contexts, ids_per_context):
            rows = [
                trip(trip_id=i, processed_date="20260308", source_month="2025-01")
                for i in ids
            ]
            harness.land(rows, build_schema(*ROW_KEY, *CONTEXTS[context]), context)
        return sorted(row.trip_id for row in harness.run())

    assert deliver([8]) == []
    assert deliver([0, 1], [0, 2]) == [0]
    assert deliver([2, 0], [1, 0, 9]) == [0, 0, 0, 0, 1, 2]
    assert len(harness.replay()) == 6


def test_compaction_drops_old_versions_and_preserves_results(feed_for, monkeypatch):
    monkeypatch.setattr("tripstrata.sources.keyed_table.COMPACT_EVERY", 2)
    harness = feed_for(LatestRevisionStream)
    for revision in range(3):
        rows = harness.deliver([trip(issued_at=seconds_after_noon(revision))])
    assert [(row.issued_at, row.n_versions) for row in rows] == [
        (seconds_after_noon(2), 3)
    ]
    assert harness.make_job().table.read().count() == 2


@pytest.mark.parametrize(
    "make_job", [DedupeStream, LatestRevisionStream, ContextRejoinStream]
)
def test_write_and_shuffle_volume_scales_with_batch_not_state(
    spark, tmp_path, spread_out, make_job
):
    def make_batch(ids):
        """Build trips three minutes apart (about seven months), alternating time and fare contexts."""
        record_id = col("record_id")
        trips_df = records(spark, [trip()]).withColumn("record_id", explode(ids))
        return trips_df.withColumns(
            {
                "pickup_datetime": expr(
                    "pickup_datetime + INTERVAL 3 MINUTES * record_id"
                ),
                "issued_at": col("request_datetime"),
                "trip_id": floor(record_id / 2),
                "processed_date": lit("20260308"),
                "context": lit(list(ContextRejoinStream.contexts))[record_id % 2],
            }
        )

    job = make_job(spark, str(tmp_path / "landing"), str(tmp_path / "job"))
    job.apply(make_batch(expr("sequence(0L, 99999L)")), 0)
    with counting_rows(spark) as row_counts:
        job.apply(make_batch(expr("sequence(7L, 110000L, 1101L)")), 1)
    assert 0 < row_counts["written"] <= 300 and 0 < row_counts["shuffled"] <= 1500
    n_expected = 50_000 + 91 if make_job is ContextRejoinStream else 100_000 + 9
    assert job.read().count() == n_expected
