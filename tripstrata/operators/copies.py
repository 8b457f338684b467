"""Deduplication and comparison of duplicate rows.

These operators use aggregations rather than windows or joins. Partial aggregation combines
duplicates before the shuffle, so a hot key with a third of the rows costs no more than any other.
As in any `groupBy`, null equals null and NaN equals NaN.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, first, lit, struct


def order_timestamps_first(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the grouping columns with timestamps first, to speed up sorting.

    Spark uses sort-based aggregation for strings and structs. With a nearly unique timestamp as
    the leading sort key, it rarely has to compare any other column.
    """
    dtypes = dict(df.dtypes)
    return sorted(
        columns, key=lambda name: not dtypes.get(name, "").startswith("timestamp")
    )


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    in_key_order: bool = False,
    **aggregates: Column,
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key, ranking nulls lowest.

    `aggregates` are computed over all rows for the key, and add or replace columns. With
    `in_key_order`, rows are sorted by `keys` as given, so downstream steps can reuse the sort.
    """
    value_cols = [
        name for name in df.columns if name not in (*keys, *order_by, *aggregates)
    ]
    group_cols = keys if in_key_order else order_timestamps_first(df, keys)
    latest = df.groupBy(*group_cols).agg(
        F.max(struct(*order_by, *value_cols)).alias("_winner"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    output_cols = dict.fromkeys([*df.columns, *aggregates])
    return latest.select(*keys, "_winner.*", *aggregates).select(*output_cols)


def filter_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs exactly once."""
    first_values = [first(name).alias(name) for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("_n"), *first_values)
        .filter("_n = 1")
        .drop("_n")
    )


def deduplicate_consistent_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key whose rows are identical, dropping keys with conflicting rows."""
    values = struct(*[name for name in df.columns if name not in keys])
    return (
        df.groupBy(*keys)
        .agg(F.min(values).alias("_least"), F.max(values).alias("_greatest"))
        .filter("_least = _greatest")
        .select(*keys, "_least.*")
    )


def compare_row_counts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return every distinct row of either table with its count in each: `n_old` and `n_new`.

    A task holds all its distinct rows in memory. Prepare large tables with
    `joins.repartition_by_key`, which bounds the partition size and avoids a further shuffle.
    """
    combined = old_df.withColumn("_is_new", lit(False)).unionByName(
        new_df.withColumn("_is_new", lit(True))
    )
    return combined.groupBy(*old_df.columns).agg(
        count_if(~col("_is_new")).alias("n_old"), count_if("_is_new").alias("n_new")
    )
