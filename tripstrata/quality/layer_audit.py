"""Audit stored raw tables. A run is identified by `source_month` and `processed_date`."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lag,
    lit,
    try_multiply,
    try_sum,
    when,
)

from tripstrata.functions.values import saturate_on_overflow
from tripstrata.layout import AMOUNT_COLUMNS, ROW_KEY, RUN_KEY
from tripstrata.operators.copies import compare_row_counts
from tripstrata.operators.id_sets import find_gaps, find_id_ranges
from tripstrata.operators.joins import (
    prepare_lookup,
    broadcast_if_small,
    repartition_by_key,
    join_with_hot_keys,
    merge_join,
    union_all,
)
from tripstrata.runtime.workspace import checkpoint
from tripstrata.sources.dataset import STORED_TABLES, read_stored_tables, read_table


def summarise_runs(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, distinct id count and maximum id per table and run."""
    return (
        union_keys(tables, "raw_table")
        .groupBy("raw_table", *RUN_KEY)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("trip_id").alias("n_ids"),
            F.max("trip_id").alias("max_trip_id"),
        )
    )


def audit_runs(tables: Mapping[str, DataFrame], ledger: DataFrame) -> DataFrame:
    """Check whether each run is in the ledger and whether its tables join one-to-one.

    Row counts are named `n_<table>`. Only keys are read and counted; the join is never executed,
    so even a key that would cause a join explosion is cheap to report.
    """
    count_columns = [f"n_{name}" for name in tables]
    n_joined = reduce(
        lambda acc, x: saturate_on_overflow(try_multiply(acc, x)),
        map(col, count_columns),
    )
    counts_per_id = (
        union_keys(tables, "table")
        .groupBy(*ROW_KEY)
        .agg(*[count_if(col("table") == name).alias(f"n_{name}") for name in tables])
        .withColumn("n_joined", n_joined)
    )
    metrics = {
        **{name: F.sum(name) for name in count_columns},
        "n_ids": count("trip_id"),
        "n_incomplete": count_if(array_min(array(*count_columns)) == 0),
        "n_repeated": count_if(array_max(array(*count_columns)) > 1),
        "n_rejoined": when(
            count("trip_id") > 0, saturate_on_overflow(try_sum("n_joined"))
        ),
    }
    return (
        union_all([counts_per_id, ledger.select(*RUN_KEY, lit(True).alias("listed"))])
        .groupBy(*RUN_KEY)
        .agg(
            (count("listed") > 0).alias("in_ledger"),
            *[coalesce(metric, lit(0)).alias(name) for name, metric in metrics.items()],
        )
        .withColumn(
            "is_one_to_one", expr("n_ids > 0 AND n_incomplete = 0 AND n_repeated = 0")
        )
    )


def find_missing_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the missing id ranges per table and run, up to the run's maximum id in any table."""
    group_keys = ["table_name", *RUN_KEY]
    id_ranges = checkpoint(
        find_id_ranges(union_keys(tables, "table_name"), "trip_id", group_keys)
    )
    expected_max_ids = (
        id_ranges.groupBy(*RUN_KEY)
        .agg(F.max("last_id").alias("max_id"))
        .withColumn("table_name", explode(lit(list(tables))))
    )
    return find_gaps(id_ranges, expected_max_ids, group_keys)


def check_rejoin(
    original: DataFrame,
    tables: Mapping[str, DataFrame],
    join_keys: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Rejoin `tables` and reconcile the result with `original`, value by value, per `by` group.

    Rows are matched one-to-one, so a duplicated row counts as one extra, and a modified row as one
    lost and one extra. If column names differ, only the common columns are compared. Pass
    materialized tables: each is first counted to size the tasks, then scanned for hot keys that
    must be split.
    """
    (partitioned_original, *partitioned_tables), hot_dfs = repartition_by_key(
        [original, *tables.values()], join_keys
    )
    rejoined = merge_join(partitioned_tables, join_keys)
    columns_match = sorted(rejoined.columns) == sorted(original.columns)
    common_columns = [
        name for name in original.columns if rejoined.columns.count(name) == 1
    ]
    # The original is co-partitioned with the join output, so comparing them needs no extra shuffle.
    comparison_pairs = [(partitioned_original, rejoined)]
    if hot_dfs:
        comparison_pairs.append(
            (hot_dfs[0], join_with_hot_keys(hot_dfs[1:], join_keys))
        )
    return (
        union_all(
            compare_row_counts(old.select(common_columns), new.select(common_columns))
            for old, new in comparison_pairs
        )
        .groupBy(*by)
        .agg(
            F.sum("n_old").alias("n_original"),
            F.sum("n_new").alias("n_rejoined"),
            expr("sum(greatest(n_old - n_new, 0))").alias("n_lost"),
            expr("sum(greatest(n_new - n_old, 0))").alias("n_extra"),
            lit(columns_match).alias("columns_match"),
        )
        .withColumn("is_lossless", expr("columns_match AND n_lost = 0 AND n_extra = 0"))
    )


def compare_reruns(
    fares: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS
) -> DataFrame:
    """Count each amount column's values filled, nulled or changed since the month's previous run.

    Only ids that have exactly one row in each of the two runs can be compared.
    """
    run_window = Window.partitionBy("source_month").orderBy("processed_date")
    previous_date = lag("processed_date").over(run_window)
    run_pairs = checkpoint(
        fares.select(*RUN_KEY)
        .distinct()
        .withColumn("previous_date", previous_date)
        .dropna()
    )
    # An intermediate run of a month is the new side of one pair and the old side of the next.
    run_sides = run_pairs.selectExpr(
        "source_month",
        "processed_date AS rerun_date",
        "stack(2, processed_date, true, previous_date, false) AS (processed_date, is_new)",
    )

    def pivot_amount(name: str, side: str, condition: str) -> Column:
        return expr(f"max(if({condition}, nanvl({name}, NULL), NULL))").alias(
            f"{side}_{name}"
        )

    paired_amounts = (
        fares.join(broadcast_if_small(run_sides), list(RUN_KEY))
        .groupBy("trip_id", "source_month", col("rerun_date").alias("processed_date"))
        .agg(
            expr("count(*) = 2 AND count_if(is_new) = 1").alias("is_comparable"),
            *[pivot_amount(name, "old", "NOT is_new") for name in columns],
            *[pivot_amount(name, "new", "is_new") for name in columns],
        )
        .filter("is_comparable")
    )
    change_counts = [
        expr(
            f"struct('{name}' AS column_name, count(trip_id) AS n_compared,"
            f" count_if(old_{name} IS NULL AND new_{name} IS NOT NULL) AS n_filled,"
            f" count_if(old_{name} IS NOT NULL AND new_{name} IS NULL) AS n_emptied,"
            f" count_if(old_{name} <> new_{name}) AS n_changed)"
        )
        for name in columns
    ]
    # Union with the run pairs so those without any comparable id still appear, with counts of 0.
    return (
        union_all([paired_amounts, run_pairs])
        .groupBy(*RUN_KEY)
        .agg(array(*change_counts).alias("changes"))
        .join(run_pairs, list(RUN_KEY))
        .select(*RUN_KEY, "previous_date", inline("changes"))
    )


def union_keys(tables: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union the row keys of all tables, tagging each with its table name in `label_column`."""
    return union_all(
        table.select(lit(name).alias(label_column), *ROW_KEY)
        for name, table in tables.items()
    )


def stored_runs(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct runs across all tables as a lookup for joining to large tables."""
    return prepare_lookup(
        union_all(table.select(*RUN_KEY) for table in tables.values()).distinct()
    )


def _read_stored(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    stored_tables = read_stored_tables(spark, data_dir)
    return {STORED_TABLES[context]: table for context, table in stored_tables.items()}


def raw_layer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run in the stored tables or ledger is complete and joins one-to-one."""
    stored_tables = _read_stored(spark, data_dir)
    tables = {
        name.removeprefix("stored_"): table for name, table in stored_tables.items()
    }
    return audit_runs(tables, read_table(spark, data_dir, "loaded_months"))


def trip_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id ranges missing from each stored table, so that they can be reloaded."""
    return find_missing_ids(_read_stored(spark, data_dir))


def rerun_fare_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes in the stored amounts between successive runs of the same month."""
    return compare_reruns(read_table(spark, data_dir, "stored_fare"))
