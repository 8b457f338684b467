"""Build and check a raw layer from monthly trip files."""

import argparse
import logging
import pkgutil
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, desc, expr

from tripstrata.functions.months import month_label, resolve_run_date
from tripstrata.layout import CONTEXTS
from tripstrata.operators.sampling import DEFAULT_SAMPLE_SIZE, DEFAULT_SEED
from tripstrata.plans.build import (
    BuildResult,
    build_raw_tables,
    explore_month,
    export_context,
)
from tripstrata.plans.cleaning import refresh_clean_layer
from tripstrata.plans.compaction import compact
from tripstrata.plans.file_ingest import load_staged_months
from tripstrata.plans.ingest import MONTHS_PER_COMMIT
from tripstrata.plans.inspection import check_month
from tripstrata.plans.reissues import restate_months
from tripstrata.plans.repair import repair_raw_layer, unrepaired_table
from tripstrata.plans.staging import stage_months
from tripstrata.quality.layer_audit import audit_runs
from tripstrata.quality.reconciliation import reconcile_runs
from tripstrata.runtime.session import build_session
from tripstrata.runtime.workspace import checkpoint
from tripstrata.sources.raw_layer import RawLayer
from tripstrata.sources.staging import StagingFolder

SHOWN_ROWS = 200


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return 1 if it completes but reports problems, otherwise 0."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tripstrata").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    return int(bool(args.command(build_session(args.cores), args)))


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a monthly file's row count and columns, and preview its first trips."""
    result = check_month(spark, args.file, as_intervals=args.intervals)
    print(f"{result.n_rows} rows of {', '.join(result.columns)}")
    _show(result.preview)
    _show(result.durations)


def _explore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile a random sample of a monthly file and write it as raw tables."""
    result = explore_month(
        spark, args.file, args.output_dir, args.run_date, args.size, args.seed
    )
    print(f"{result.n_rows} rows")
    _show(result.schema)
    _show(result.sample_profile)
    _show_shapes(result.sample_build)
    for preview_df in result.sample_build.heads().values():
        _show(preview_df)


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the four raw tables from a full monthly file."""
    _show_shapes(build_raw_tables(spark, args.file, args.output_dir, args.run_date))


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one raw table from a full monthly file."""
    context_df = export_context(
        spark, args.file, args.context, args.output_dir, args.run_date
    )
    print(f"{args.context}: {context_df.count()} rows")


def _stage(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Copy a range of months from a table of published records into the staging folder."""
    report_df = stage_months(
        spark.read.parquet(args.records), args.start, args.end, args.staging_dir
    )
    return _show_report(report_df, "status = 'missing' OR n_rows IS NULL", args.output)


def _load(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load a range of staged months into the raw layer, skipping those already loaded."""
    layer = RawLayer(spark, args.raw_dir)
    options = (args.run_date, args.allow_drift, args.months_per_commit)
    report_df = load_staged_months(
        args.staging_dir, args.start, args.end, layer, *options
    )
    return _show_report(report_df, "status NOT IN ('loaded', 'skipped')", args.output)


def _clean(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load new and republished files into the raw layer and refresh the clean trips table."""
    zones_df = spark.read.parquet(args.zones)
    result = refresh_clean_layer(
        args.staging_dir, zones_df, args.output_dir, args.run_date
    )
    return _show_report(
        result.report, "status NOT IN ('loaded', 'skipped')", args.output
    )


def _restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace months in the raw layer with their latest revisions."""
    revisions_df = spark.read.parquet(args.records)
    issued_at_by_month = restate_months(
        revisions_df, RawLayer(spark, args.raw_dir), args.run_date
    )
    for month, issued_at in sorted(issued_at_by_month.items()):
        print(f"{month}: now the issue of {issued_at}")


def _audit(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Check that every run of the raw layer is in the ledger and joins one to one."""
    layer = RawLayer(spark, args.raw_dir)
    report_df = audit_runs(layer.read(), layer.ledger.read())
    return _show_report(report_df, "NOT (in_ledger AND is_one_to_one)", args.output)


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Reconcile raw layer runs against their staged files for a range of months."""
    in_range = col("source_month").between(args.start, args.end)
    tables = {
        name: df.filter(in_range)
        for name, df in RawLayer(spark, args.raw_dir).read().items()
    }
    staged_df = StagingFolder(spark, args.staging_dir).records(
        args.start, args.end, args.allow_drift
    )
    return _show_report(
        reconcile_runs(tables, staged_df), "status != 'equal'", args.output
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Copy the raw layer, repairing missing and duplicate keys from the staged files."""
    layer = RawLayer(spark, args.raw_dir)
    staged_df = StagingFolder(spark, args.staging_dir).records(
        args.start, args.end, args.allow_drift
    )
    repaired_layer = repair_raw_layer(
        layer.read(), staged_df, args.output_dir, layer.ledger.read()
    )
    return _show_report(unrepaired_table(repaired_layer).read(), "true", args.output)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the valid trips from each month's latest completed run into a new raw layer."""
    layer = RawLayer(spark, args.raw_dir)
    _show(compact(layer.read(), layer.ledger.read(), args.output_dir).ledger.read())


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query, such as reports.fares.fare_rollup, on a dataset folder."""
    result_df = pkgutil.resolve_name(f"tripstrata.{args.name}")(spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df)


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "file": {"help": "a month's Parquet file, or folder of files"},
        "records": {"help": "a Parquet table of trips with record_id and source_month"},
        "zones": {"help": "a Parquet table of the known zones"},
        "context": {"choices": list(CONTEXTS)},
        "start": {"type": month_label, "help": "the first month, as yyyy-MM"},
        "end": {"type": month_label, "help": "the last month, as yyyy-MM"},
        "staging_dir": {"help": "the folder of monthly files"},
        "raw_dir": {"help": "the root of the raw layer"},
        "output_dir": {"help": "the folder to write the tables to"},
        "name": {"help": "package.module.function"},
        "data_dir": {"help": "a folder with one <table>.parquet per table"},
        "--run-date": {"type": resolve_run_date, "help": "yyyyMMdd; today by default"},
        "--size": {
            "type": int,
            "default": DEFAULT_SAMPLE_SIZE,
            "help": "rows in the sample",
        },
        "--seed": {"type": int, "default": DEFAULT_SEED},
        "--allow-drift": {
            "action": "store_true",
            "help": "accept absent and extra columns",
        },
        "--intervals": {
            "action": "store_true",
            "help": "show exact durations, not whole seconds",
        },
        "--months-per-commit": {
            "type": int,
            "default": MONTHS_PER_COMMIT,
            "help": "fewer lose less work when the load is stopped",
        },
        "--output": {"help": f"a new folder for all rows; only {SHOWN_ROWS} are shown"},
    }
    staging_args = "staging_dir start end raw_dir --allow-drift --output"
    commands = {
        "check": (_check, "file --intervals"),
        "explore": (_explore, "file output_dir --run-date --size --seed"),
        "build": (_build, "file output_dir --run-date"),
        "export": (_export, "file context output_dir --run-date"),
        "stage": (_stage, "records start end staging_dir --output"),
        "load": (_load, f"{staging_args} --run-date --months-per-commit"),
        "clean": (_clean, "staging_dir zones output_dir --run-date --output"),
        "restate": (_restate, "records raw_dir --run-date"),
        "audit": (_audit, "raw_dir --output"),
        "reconcile": (_reconcile, staging_args),
        "repair": (_repair, f"{staging_args} output_dir"),
        "compact": (_compact, "raw_dir output_dir"),
        "query": (_query, "name data_dir --output"),
    }
    parser = argparse.ArgumentParser(prog="tripstrata", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine with so many threads"
    )
    parser.add_argument("--verbose", action="store_true", help="log each step")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arg_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser


def _show(df: DataFrame) -> None:
    df.show(SHOWN_ROWS, truncate=40)


def _show_shapes(result: BuildResult) -> None:
    for name, (n_rows, n_columns) in result.shapes.items():
        print(f"{name}: {n_rows} rows, {n_columns} columns")


def _show_report(
    report_df: DataFrame, failure_condition: str, output_path: str | None
) -> bool:
    """Show a report with failures first, optionally save it in full, and return True if any row fails."""
    report_df = checkpoint(
        report_df.withColumn("needs_attention", expr(failure_condition))
    )
    if output_path:
        report_df.write.parquet(output_path)
    _show(report_df.orderBy(desc("needs_attention"), "source_month"))
    n_failed, n_rows = report_df.agg(count_if("needs_attention"), count("*")).first()
    print(f"{n_failed} of {n_rows} rows need attention")
    return n_failed > 0
