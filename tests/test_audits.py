"""Test that audits detect injected data errors without false positives."""

from collections import defaultdict
from itertools import product
from math import nan

import pytest
from pyspark.sql.functions import col, desc, explode, expr

from tests.builders import make_dataframe, read_rows, records, trip
from tests.compare import get_physical_plan
from tests.conftest import get_dataset_path
from tripstrata.layout import CONTEXTS, ROW_KEY, TRIP_COLUMNS, build_schema
from tripstrata.operators.contexts import split_contexts, with_processed_date
from tripstrata.plans.keys import with_trip_id
from tripstrata.quality import reconciliation
from tripstrata.quality.layer_audit import audit_runs, check_rejoin, summarise_runs
from tripstrata.quality.validity import audit_timestamps
from tripstrata.sources.dataset import STORED_TABLES, read_table


def make_keyed_trips_df(spark, months):
    rows = [
        trip(
            trip_id=i,
            processed_date="20260308",
            source_month=month,
            tolls=None,
            tips=nan,
        )
        for month in months
        for i in range(3)
    ]
    return make_dataframe(spark, rows, build_schema(*ROW_KEY, *TRIP_COLUMNS))


def test_rejoin_check_distinguishes_missing_duplicate_and_modified_rows(spark):
    source_df = make_keyed_trips_df(spark, ["altered", "doubled", "lost", "sound"])
    tables = split_contexts(source_df, ROW_KEY)
    fares_df = tables["raw_fare_payment"]
    tables["raw_fare_payment"] = (
        fares_df.filter("source_month <> 'lost'")
        .union(fares_df.filter("source_month = 'doubled' AND trip_id = 0"))
        .withColumn(
            "tips", expr("if(source_month = 'altered' AND trip_id = 0, NULL, tips)")
        )
    )
    assert sorted(
        check_rejoin(source_df, tables, ROW_KEY, ["source_month"]).collect()
    ) == [
        ("altered", 3, 3, 1, 1, True, False),
        ("doubled", 3, 4, 0, 1, True, False),
        ("lost", 3, 0, 3, 0, True, False),
        ("sound", 3, 3, 0, 0, True, True),
    ]


def test_rejoin_check_detects_missing_column(spark):
    source_df = make_keyed_trips_df(spark, ["2025-01"])
    tables = split_contexts(source_df, ROW_KEY)
    tables["raw_fare_payment"] = tables["raw_fare_payment"].drop("tips")
    assert check_rejoin(source_df, tables, ROW_KEY, []).collect() == [
        (3, 3, 0, 0, False, False)
    ]


def test_run_summaries_count_rows_and_ids_separately(spark):
    trips_df = make_keyed_trips_df(spark, ["2025-01"])
    summary_df = summarise_runs({"doubled": trips_df.union(trips_df)})
    assert summary_df.collect() == [("doubled", "2025-01", "20260308", 6, 3, 2)]


def test_duplicate_key_is_reported_when_join_cardinality_overflows(spark):
    duplicates_df = spark.range(70_000).selectExpr(
        "0L AS trip_id", "'20260308' AS processed_date", "'2025-01' AS source_month"
    )
    run = audit_runs(
        dict.fromkeys("abcd", duplicates_df), ledger=duplicates_df.limit(1)
    ).first()
    assert (run.in_ledger, run.n_repeated, run.n_rejoined) == (True, 1, 2**63 - 1)


def test_checksums_ignore_order_but_detect_swapped_column_values(spark):
    trips_df = make_keyed_trips_df(spark, ["2025-01"])
    stored_dfs = {
        "doubled": trips_df.union(trips_df),
        "reordered": trips_df.orderBy(desc("trip_id")).select(
            *reversed(trips_df.columns)
        ),
        "slipped": trips_df.withColumns({"tolls": col("bcf"), "bcf": col("tolls")}),
    }
    assert sorted(
        reconciliation.reconcile(
            dict.fromkeys(stored_dfs, trips_df), stored_dfs
        ).collect()
    ) == [
        ("doubled", 3, 6, False),
        ("reordered", 3, 3, True),
        ("slipped", 3, 3, False),
    ]


def test_written_tables_reconcile_with_source_file(spark, data_dir):
    n_rows = read_table(spark, data_dir, "month_trips").count()
    report = reconciliation.raw_table_checksums(spark, data_dir).collect()
    assert sorted(report) == [(name, n_rows, n_rows, True) for name in sorted(CONTEXTS)]


def test_pairing_audit_flags_misaligned_trip_ids(spark, large_dir):
    keyed_df = with_processed_date(
        with_trip_id(read_table(spark, large_dir, "trips"))
    ).drop("record_id")
    tables = split_contexts(keyed_df, ROW_KEY)
    misaligned_months = dict(
        zip(
            reconciliation.PAIRING_CORRELATION_CHECKS, ["2025-01", "2025-03", "2025-04"]
        )
    )
    for name, month in misaligned_months.items():
        shifted_id = col("trip_id") + (col("source_month") == month).cast("long") * 100
        tables[name] = tables[name].withColumn("trip_id", shifted_id)
    flagged_df = reconciliation.audit_pairing(tables).filter("is_suspect")
    assert sorted(flagged_df.select("raw_table", "source_month").collect()) == list(
        misaligned_months.items()
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_run_with_ids_assigned_from_sample_never_passes_pairing_audit(spark, scale):
    report = reconciliation.context_pairing_audit(
        spark, get_dataset_path(scale)
    ).collect()
    run_results = {
        (row.source_month, row.processed_date): row.is_run_sound for row in report
    }
    assert len(report) == 3 * len(run_results)
    assert run_results.pop(("2025-09", "20260306")) is (
        None if scale == "sf0.001" else False
    )
    assert False not in run_results.values() and (
        scale != "sf0.1" or True in run_results.values()
    )


def test_run_reconciliation_matches_row_by_row_comparison(spark, data_dir):
    def get_values(row: dict, context: str) -> list:
        return [
            "NaN" if row[name] != row[name] else row[name] for name in CONTEXTS[context]
        ]

    rows_by_month = defaultdict(list)
    runs = defaultdict(lambda: defaultdict(list))
    expected = []
    for row in sorted(
        read_rows(data_dir, "restaged_trips"), key=lambda row: row["record_id"]
    ):
        rows_by_month[row["source_month"]].append(row)
    for context, name in STORED_TABLES.items():
        for row in read_rows(data_dir, name):
            run = runs[row["source_month"], row["processed_date"]]
            run[name, row["trip_id"]].append(get_values(row, context))
    for (run, stored_rows), (context, name) in product(
        runs.items(), STORED_TABLES.items()
    ):
        n_stored = sum(
            len(rows) for (table, _), rows in stored_rows.items() if table == name
        )
        source_rows = rows_by_month[run[0]]
        n_matched = sum(
            get_values(row, context) in stored_rows[name, i]
            for i, row in enumerate(source_rows)
        )
        n_missing = sum(not stored_rows[name, i] for i in range(len(source_rows)))
        n_altered = len(source_rows) - n_matched - n_missing
        status = "equal" if n_matched == len(source_rows) == n_stored else "differs"
        outcome = (
            n_matched,
            n_missing,
            n_altered,
            n_stored - n_matched - n_altered,
            status,
        )
        outcome = outcome if source_rows else (None, None, None, None, "no_source")
        expected.append((*run, name, len(source_rows), n_stored, *outcome))
    assert sorted(
        reconciliation.raw_layer_reconcile(spark, data_dir).collect()
    ) == sorted(expected)


def test_rejoin_check_salts_skewed_join_key(spark, spread_out, monkeypatch):
    monkeypatch.setattr("tripstrata.operators.joins.ROWS_PER_SLICE", 10)
    source_df = make_keyed_trips_df(spark, ["2025-01"])
    tables = split_contexts(source_df, ROW_KEY)
    copy_index = explode(expr("sequence(1, if(trip_id = 0, 50, 1))"))
    tables["raw_fare_payment"] = (
        tables["raw_fare_payment"].withColumn("n", copy_index).drop("n")
    )
    report_df = check_rejoin(source_df, tables, ROW_KEY, [])
    assert "_slice" in get_physical_plan(report_df)
    assert report_df.collect() == [(3, 52, 0, 49, True, False)]


def test_pairing_audit_correlations_are_null_or_in_range(spark, data_dir):
    for row in reconciliation.context_pairing_audit(spark, data_dir).collect():
        assert row.correlation is None or -1 <= row.correlation <= 1


def test_min_int64_trip_time_is_reported_as_mismatch(spark):
    audit = audit_timestamps(records(spark, [trip(trip_time=-(2**63))])).first()
    assert (audit.n_time_mismatch, audit.max_mismatch_seconds) == (1, 2**63 - 1)
