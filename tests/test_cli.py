"""End-to-end tests for the CLI commands, from staging to audit."""

import pytest

from tests.builders import make_arrow_table, trip, write_parquet_file
from tripstrata.cli import main
from tripstrata.functions.months import file_name
from tripstrata.layout import TRIP_SCHEMA
from tripstrata.sources.dataset import table_path

pytestmark = pytest.mark.usefixtures("spark")


def test_single_file_commands(typical_dir, tmp_path, capsys):
    input_path = table_path(typical_dir, "month_trips")
    output_dir = str(tmp_path)
    assert main(["check", input_path]) == 0
    assert "time_to_pickup" in capsys.readouterr().out
    assert main(["check", input_path, "--intervals"]) == 0
    assert "INTERVAL" in capsys.readouterr().out
    assert main(["explore", input_path, output_dir, "--size", "40"]) == 0
    assert "raw_fare_payment: 40 rows, 11 columns" in capsys.readouterr().out
    assert main(["build", input_path, output_dir, "--run-date", "20260308"]) == 0
    assert main(["export", input_path, "raw_request_flags", output_dir]) == 0
    assert len(list(tmp_path.iterdir())) == 5


def test_staging_load_and_maintenance_commands(typical_dir, tmp_path, capsys):
    staging_dir, raw_dir, compacted_dir = (
        str(tmp_path / name) for name in ("staging", "raw", "compacted")
    )
    assert (
        main(
            [
                "stage",
                table_path(typical_dir, "trips"),
                "2025-2",
                "2025-03",
                staging_dir,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "load",
                staging_dir,
                "2025-02",
                "2025-04",
                raw_dir,
                "--months-per-commit",
                "1",
            ]
        )
        == 1
    )
    assert "missing" in capsys.readouterr().out
    assert main(["reconcile", staging_dir, "2025-02", "2025-03", raw_dir]) == 0
    assert (
        main(
            [
                "repair",
                staging_dir,
                "2025-02",
                "2025-03",
                raw_dir,
                str(tmp_path / "repaired"),
            ]
        )
        == 0
    )
    assert (
        main(["clean", staging_dir, table_path(typical_dir, "zones"), str(tmp_path)])
        == 0
    )
    assert main(["restate", table_path(typical_dir, "reissued_trips"), raw_dir]) == 0
    assert main(["compact", raw_dir, compacted_dir]) == 0
    assert main(["audit", compacted_dir]) == 0


def test_truncated_report_shows_failures_first_and_is_saved_in_full(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr("tripstrata.cli.SHOWN_ROWS", 1)
    write_parquet_file(
        tmp_path / "staging" / file_name("2025-01"),
        make_arrow_table([trip()], TRIP_SCHEMA),
    )
    staging_dir, raw_dir, report_dir = (
        str(tmp_path / name) for name in ("staging", "raw", "report")
    )
    assert (
        main(
            ["load", staging_dir, "2025-01", "2025-02", raw_dir, "--output", report_dir]
        )
        == 1
    )
    stdout = capsys.readouterr().out
    assert "missing" in stdout and "loaded" not in stdout and "1 of 2 rows" in stdout
    assert spark.read.parquet(report_dir).count() == 2


def test_query_result_can_be_saved(spark, typical_dir, tmp_path):
    output_dir = str(tmp_path / "profile")
    assert (
        main(
            ["query", "quality.nulls.null_profile", typical_dir, "--output", output_dir]
        )
        == 0
    )
    assert spark.read.parquet(output_dir).count() == 25


def test_invalid_month_is_usage_error(tmp_path):
    with pytest.raises(SystemExit, match="2"):
        main(["load", str(tmp_path), "2025-13", "2026-01", str(tmp_path)])
