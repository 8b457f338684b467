"""Value-level checks on the raw tables, covering errors that key audits cannot detect."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atanh,
    col,
    collect_list,
    explode,
    forall,
    inline,
    isnull,
    lit,
    log,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    tanh,
    try_divide,
    when,
)

from tripstrata.functions.values import normalize_code, finite_or_null, quoted
from tripstrata.layout import ROW_KEY, RUN_KEY
from tripstrata.operators.copies import compare_row_counts
from tripstrata.operators.joins import repartition_by_key, union_all
from tripstrata.plans.build import split_month, write_tables
from tripstrata.plans.keys import with_trip_id
from tripstrata.quality.layer_audit import stored_runs
from tripstrata.runtime.session import task_count
from tripstrata.runtime.workspace import create_workspace, materialize
from tripstrata.sources.dataset import (
    RUN_DATE,
    STORED_TABLES,
    read_stored_tables,
    read_table,
    table_path,
)
from tripstrata.sources.monthly_file import MonthlyFile

# Table name -> (feature from that table, correlated feature from the time table, minimum
# correlation expected in a valid run).
PAIRING_CORRELATION_CHECKS = {
    "raw_dispatch_base": ("no_origin", "no_arrival", 0.8),
    "raw_fare_payment": ("log_fare", "log_miles", 0.5),
    "raw_request_flags": ("has_transit_flag", "no_arrival", 0.15),
}
# Z-score for a 99% confidence interval on a correlation.
CONFIDENCE_Z_SCORE = 2.576


def reconcile(
    expected: Mapping[str, DataFrame], stored: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare expected and stored row counts and checksums for each table.

    The checksum is an order-independent sum of full-row hashes, keys included. Each side is scanned
    once without shuffling its rows, so this is cheap enough to run on every load. It only reports
    whether a table differs; use `check_rejoin` for details.
    """
    checksums = union_all(
        _checksum(tables[name].select(*table.columns)).select(
            lit(name).alias("raw_table"), struct("*").alias(side)
        )
        for name, table in expected.items()
        for side, tables in (("expected", expected), ("stored", stored))
    )
    return (
        checksums.groupBy("raw_table")
        .agg(F.max("expected").alias("expected"), F.max("stored").alias("stored"))
        .selectExpr(
            "raw_table",
            "expected.n_rows AS n_expected",
            "stored.n_rows AS n_stored",
            "expected = stored AS checksums_agree",
        )
    )


def reconcile_runs(tables: Mapping[str, DataFrame], records: DataFrame) -> DataFrame:
    """Reconcile each table of each stored run against the source `records` for its month.

    Each source row is counted in `n_matched`, `n_missing` or `n_altered`. Stored rows in excess of
    one per source ID are counted in `n_surplus`. `status` is `equal`, `differs` or `no_source`.
    Each task compares a bounded number of IDs from one table. Rows with a hot key are aggregated
    before the shuffle, and the comparison needs no row-level join.
    """
    runs = stored_runs(tables)
    run_records = records.join(runs, "source_month", "left_semi")
    n_tasks = task_count(records.sparkSession, run_records.count())
    expected = materialize(with_trip_id(run_records, n_tasks=n_tasks), "files").join(
        runs, "source_month"
    )
    id_comparisons = union_all(
        _compare_ids(source, table).withColumn("table_name", lit(name))
        for source, *stored in filter(
            None, repartition_by_key([expected, *tables.values()], ROW_KEY)
        )
        for name, table in zip(tables, stored)
    )
    run_tables = runs.withColumn("table_name", explode(lit(list(tables))))
    metrics = {
        "n_matched": "count_if(is_matched)",
        "n_missing": "count_if(n_stored = 0)",
        "n_altered": "count_if(n_source > 0 AND n_stored > 0 AND NOT is_matched)",
        "n_surplus": "sum(greatest(n_stored - n_source, 0))",
    }
    has_source = F.sum("n_source") > 0
    status = (
        when(col("n_source") == 0, "no_source")
        .when(F.expr("n_matched = n_source AND n_matched = n_stored"), "equal")
        .otherwise("differs")
    )
    return (
        union_all([id_comparisons, run_tables])
        .groupBy(*RUN_KEY, "table_name")
        .agg(
            *[
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("n_source", "n_stored")
            ],
            *[
                when(has_source, F.expr(expr)).alias(name)
                for name, expr in metrics.items()
            ],
        )
        .withColumn("status", status)
    )


def _compare_ids(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Count source and stored rows per run and trip ID, and flag whether any stored row matches."""
    return (
        compare_row_counts(source.select(stored.columns), stored)
        .groupBy(*ROW_KEY)
        .agg(
            F.sum("n_old").alias("n_source"),
            F.sum("n_new").alias("n_stored"),
            F.expr("some(n_old > 0 AND n_new > 0) AS is_matched"),
        )
        .drop("trip_id")
    )


def _checksum(df: DataFrame) -> DataFrame:
    # Spark's hashes skip nulls, so add null flags to detect values shifted into an adjacent column.
    hash_args = ", ".join(f"{name}, isnull({name})" for name in map(quoted, df.columns))
    return df.selectExpr(
        "count(*) AS n_rows",
        f"sum(CAST(xxhash64({hash_args}) AS DECIMAL(28, 0))) AS checksum",
    )


def audit_pairing(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check, for each run, that rows sharing a `trip_id` describe the same trip.

    Tables whose IDs were assigned separately, e.g. one from a file and one from a sample of it,
    still join cleanly, but lose the expected correlations between trip features: a company that
    omits the arrival time also omits the originating base but always populates the transit flag,
    and longer trips cost more.

    Each table is compared with the time table. `is_suspect` is true if the confidence interval of
    the correlation is entirely below the threshold. Otherwise it is false if the interval is
    entirely above zero, and null if there are too few rows to decide. `is_run_sound` summarises
    each run using the same three-valued logic.
    """
    features = {
        "raw_dispatch_base": {
            "no_origin": isnull("originating_base_num").cast("double")
        },
        "raw_trip_time_location": {
            "no_arrival": isnull("on_scene_datetime").cast("double"),
            "log_miles": log(finite_or_null("trip_miles")),
        },
        "raw_fare_payment": {"log_fare": log(finite_or_null("base_passenger_fare"))},
        "raw_request_flags": {
            "has_transit_flag": normalize_code("access_a_ride_flag")
            .isNotNull()
            .cast("double")
        },
    }
    feature_rows = union_all(
        tables[name].withColumns(exprs).select(*ROW_KEY, *exprs)
        for name, exprs in features.items()
    )
    feature_names = feature_rows.drop(*ROW_KEY).columns
    trips = feature_rows.groupBy(*ROW_KEY).agg(
        *[F.max(name).alias(name) for name in feature_names]
    )

    correlation_stats = [
        struct(
            lit(table).alias("raw_table"),
            regr_count(*feature_pair).alias("n_pairs"),
            _correlation(*feature_pair).alias("correlation"),
            lit(threshold).alias("threshold"),
        )
        for table, (*feature_pair, threshold) in PAIRING_CORRELATION_CHECKS.items()
    ]
    # Fisher z-transform. Shrink by n / (n + 1) so a perfect small-sample correlation stays uncertain.
    fisher_z = atanh(col("correlation") * col("n_pairs") / (col("n_pairs") + 1))
    margin = when(col("n_pairs") > 3, CONFIDENCE_Z_SCORE / sqrt(col("n_pairs") - 3))
    is_suspect = F.expr(
        "CASE WHEN high < threshold THEN true WHEN low > 0 THEN false END"
    )
    run_results = collect_list(struct("is_suspect")).over(Window.partitionBy(*RUN_KEY))
    return (
        trips.groupBy(*RUN_KEY)
        .agg(array(*correlation_stats).alias("findings"))
        .select(*RUN_KEY, inline("findings"))
        .withColumns({"low": tanh(fisher_z - margin), "high": tanh(fisher_z + margin)})
        .withColumn("is_suspect", is_suspect)
        .withColumn(
            "is_run_sound", forall(run_results, lambda result: ~result["is_suspect"])
        )
    )


def _correlation(x: str, y: str) -> Column:
    """Compute Pearson correlation like `corr`, but return null instead of failing on a constant."""
    return try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))


def raw_table_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest month's raw tables and reconcile them against the source file."""
    tables = split_month(
        MonthlyFile(spark, table_path(data_dir, "month_trips")), RUN_DATE
    )
    return reconcile(
        tables, write_tables(spark, tables, create_workspace(spark, "build"))
    )


def context_pairing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stored run's dispatch, fare and flag rows join to the correct time rows."""
    return audit_pairing(read_stored_tables(spark, data_dir))


def raw_layer_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched, missing, altered and surplus rows per table and run against the source."""
    tables = dict(
        zip(STORED_TABLES.values(), read_stored_tables(spark, data_dir).values())
    )
    return reconcile_runs(tables, read_table(spark, data_dir, "restaged_trips"))
