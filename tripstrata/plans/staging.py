"""Stage a range of months and report which are ready to load."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from tripstrata.functions.months import file_name, month_range
from tripstrata.runtime.session import run_concurrently
from tripstrata.runtime.workspace import create_workspace
from tripstrata.sources.dataset import read_table, read_tables
from tripstrata.sources.staging import StagingFolder
from tripstrata.sources.tables import create_metadata_df


def stage_months(
    source_df: DataFrame, start: str, end: str, staging_dir: str
) -> DataFrame:
    """Stage the published records for each month in a range, skipping months already staged.

    Returns one row per month with status `skipped`, `saved`, or `missing` if the source has no
    rows for it. `n_rows` is the staged row count, or null if the existing data cannot be counted.
    A missing or corrupt month does not block the others.
    """
    spark = source_df.sparkSession
    months = month_range(start, end)
    folder = StagingFolder(spark, staging_dir)
    skipped = folder.staged(months)
    saved = folder.add(source_df, [month for month in months if month not in skipped])
    statuses = dict.fromkeys(skipped, "skipped") | dict.fromkeys(saved, "saved")
    counts = dict(
        zip(
            statuses,
            run_concurrently(spark, [partial(folder.count, m) for m in statuses]),
        )
    )
    return create_metadata_df(
        spark,
        [
            (m, file_name(m), statuses.get(m, "missing"), counts.get(m, 0))
            for m in months
        ],
        "source_month string, file_name string, status string, n_rows bigint",
    )


def report_coverage(
    file_listing: DataFrame, ledger: DataFrame, records: DataFrame, start: str, end: str
) -> DataFrame:
    """Report the load status of each month in a range as a dry run.

    A month is `skipped` if it is in the ledger, `missing` if its file is not in the listing,
    `failed` if the file is smaller than its expected size, and otherwise `ready`.
    """
    months = month_range(start, end)
    loaded_months = ledger.select(
        "source_month", lit(True).alias("is_loaded")
    ).distinct()
    status = (
        when(col("is_loaded"), "skipped")
        .when(isnull("is_listed"), "missing")
        .when(col("size_bytes") < col("expected_bytes"), "failed")
        .otherwise("ready")
    )
    counts = (
        records.filter(col("source_month").isin(months)).groupBy("source_month").count()
    )
    expected_files = [(month, file_name(month)) for month in months]
    return (
        create_metadata_df(
            records.sparkSession,
            expected_files,
            "source_month string, file_name string",
        )
        .join(loaded_months, "source_month", "left")
        .join(file_listing.withColumn("is_listed", lit(True)), "file_name", "left")
        .join(counts, "source_month", "left")
        .withColumns({"status": status, "n_rows": coalesce("count", lit(0))})
        .select("source_month", "file_name", "status", "n_rows")
    )


def stage_month_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage two months, then a wider range around them, and return the second run's report."""
    source_df = read_table(spark, data_dir, "trips")
    staging_dir = create_workspace(spark, "staging")
    stage_months(source_df, "2025-01", "2025-02", staging_dir)
    return stage_months(source_df, "2024-11", "2025-06", staging_dir)


def month_coverage(
    spark: SparkSession, data_dir: str, start: str = "2024-09", end: str = "2026-02"
) -> DataFrame:
    """Report whether each month in a range is loaded, missing, truncated or ready to load."""
    tables = read_tables(spark, data_dir, "staging_files", "loaded_months", "trips")
    return report_coverage(*tables, start, end)
