"""Test commit atomicity: after any writer failure, readers see the complete old or new state."""

from datetime import datetime
from functools import partial
from itertools import count

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import explode, expr, lit
from pyspark.sql.types import StructType

from tests.builders import seconds_after_noon, get_parquet_mtimes, records, trip
from tripstrata.layout import CONTEXTS, REISSUE_SCHEMA
from tripstrata.plans.ingest import load_all_months
from tripstrata.plans.partitioning import read_dated_snapshots, write_dated_snapshot
from tripstrata.plans.reissues import TripTable, restate_months
from tripstrata.runtime import storage
from tripstrata.sources.commits import TableFolder
from tripstrata.sources.raw_layer import RawLayer
from tripstrata.streaming.versions import LatestRevisionStream


def run_with_rename_failure(n_renames: int, action) -> bool:
    """Run `action` with a failure injected after `n_renames` renames. Return whether it failed."""
    original_publish = storage.publish
    call_counter = count()

    def failing_publish(*args):
        if next(call_counter) >= n_renames:
            raise InterruptedError
        original_publish(*args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(storage, "publish", failing_publish)
        try:
            action()
        except InterruptedError:
            return True
    return False


def inject_tips_failure(df):
    """Raise an error on positive tips, so that only the task writing the fares fails."""
    return df.repartition(2).withColumn(
        "tips", expr("if(tips > 0, raise_error('lost'), 0D)")
    )


def make_reissue_df(spark, n_rows: int):
    rows = [
        trip(issued_at=datetime(2026, 3, 5), pickup_datetime=seconds_after_noon(n))
        for n in range(n_rows)
    ]
    return records(spark, rows, REISSUE_SCHEMA)


def test_commit_is_atomic_when_any_rename_fails(spark, tmp_path):
    schema = StructType.fromDDL("edition string, part int")

    def write(
        folder: TableFolder, version: str, partitions: list[int], to_replace: list[str]
    ) -> None:
        df = (
            spark.range(1)
            .select(lit(version), explode(lit(partitions)))
            .toDF(*schema.names)
        )
        with folder.commit() as transaction:
            transaction.write("table", df, "part")
            transaction.replace("table", to_replace)

    expected = [("new", 1), ("new", 3), ("new", 4), ("old", 0), ("old", 3)]
    for n_renames in count():
        folder = TableFolder(spark, str(tmp_path / str(n_renames)))
        write(folder, "old", [0, 1, 2, 3], [])
        write_update = partial(write, folder, "new", [1, 3, 4], ["part=1", "part=2"])
        failed = run_with_rename_failure(n_renames, write_update)
        assert sorted(folder.read("table", schema).collect()) == expected
        folder.recover()
        assert sorted(spark.read.parquet(f"{folder.root}/table").collect()) == expected
        assert len(get_parquet_mtimes(f"{folder.root}/_superseded")) == 2
        if not failed:
            break
    assert n_renames == 6


def test_failed_restatement_does_not_lose_data(spark, tmp_path):
    def get_run_counts() -> set[tuple]:
        tables = [*layer.read().values(), layer.rejoined(finished_only=True)]
        return {tuple(df.groupBy("processed_date").count().collect()) for df in tables}

    layer = RawLayer(spark, str(tmp_path))
    load_all_months(records(spark, [trip()] * 5), layer, "20260307")
    mtimes_before = get_parquet_mtimes(tmp_path)
    with pytest.raises(PySparkException, match="lost"):
        restate_months(
            inject_tips_failure(make_reissue_df(spark, 3)), layer, "20260308"
        )
    with pytest.raises(
        ValueError, match="2025-01 was loaded on 20260307, after 20260301"
    ):
        restate_months(make_reissue_df(spark, 3), layer, "20260301")
    assert get_parquet_mtimes(tmp_path) == mtimes_before and get_run_counts() == {
        (("20260307", 5),)
    }

    assert run_with_rename_failure(
        4, lambda: restate_months(make_reissue_df(spark, 3), layer, "20260308")
    )
    assert get_run_counts() == {(("20260308", 3),)}
    assert restate_months(make_reissue_df(spark, 3), layer, "20260309") == {}


def test_snapshot_write_is_atomic_across_tables(spark, tmp_path):
    def get_row_counts() -> set[int]:
        return {
            read_dated_snapshots(spark, str(tmp_path), name).count()
            for name in CONTEXTS
        }

    rerun_df = records(spark, [trip()] * 3)
    write_dated_snapshot(records(spark, [trip()] * 5), str(tmp_path), "20260308")
    with pytest.raises(PySparkException, match="lost"):
        write_dated_snapshot(inject_tips_failure(rerun_df), str(tmp_path), "20260308")
    assert get_row_counts() == {5}
    assert run_with_rename_failure(
        3, lambda: write_dated_snapshot(rerun_df, str(tmp_path), "20260308")
    )
    assert get_row_counts() == {3}


def test_failed_upsert_does_not_lose_existing_rows(spark, tmp_path):
    table = TripTable(spark, str(tmp_path))
    table.create(records(spark, [trip(), trip(pickup_datetime=seconds_after_noon(-1))]))
    with pytest.raises(PySparkException, match="lost"):
        table.upsert(inject_tips_failure(make_reissue_df(spark, 2)))
    assert [row.action for row in table.read().collect()] == ["kept", "kept"]
    assert run_with_rename_failure(1, lambda: table.upsert(make_reissue_df(spark, 2)))
    assert sorted(row.action for row in table.read().collect()) == [
        "inserted",
        "kept",
        "updated",
    ]


@pytest.mark.parametrize("n_renames", [0, 1])
def test_stream_applies_batch_exactly_once_after_commit_failure(
    spark, tmp_path, n_renames
):
    job = LatestRevisionStream(spark, str(tmp_path / "landing"), str(tmp_path / "job"))
    job.apply(make_reissue_df(spark, 2), 0)
    assert run_with_rename_failure(
        n_renames, lambda: job.apply(make_reissue_df(spark, 1), 1)
    )
    job.apply(make_reissue_df(spark, 1), 1)
    assert sorted(row.n_versions for row in job.read().collect()) == [1, 2]
