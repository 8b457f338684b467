"""Exact quantiles per group, for groups too large for one task.

Spark's `percentile` and `median` collect all distinct values of a group in one task's memory.
This module counts equal values before the shuffle, sums the counts in blocks of similar
magnitude, and sorts only the blocks that contain a requested rank.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    posexplode,
    shiftright,
    struct,
    when,
)

from tripstrata.operators.running import magnitude_block

# Maps the number of values in a group to the 1-based target rank.
Rank = Callable[[Column], Column]


def percentile_rank(percent: int) -> Rank:
    """Return the `Rank` of the smallest value with at least `percent`% of values at or below it."""
    return lambda n: greatest(call_function("div", n * percent + 99, lit(100)), lit(1))


lower_median_rank = percentile_rank(50)


def upper_middle(n: Column) -> Column:
    """Return the rank of the upper median of `n` values."""
    return shiftright(n, 1) + 1


def build_histogram(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct combination of `columns` with its `frequency`."""
    return df.groupBy(*columns).agg(count("*").alias("frequency"))


def build_column_histograms(
    df: DataFrame, values: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Build histograms of several columns in one scan: `column_name`, `value`, `frequency`."""
    unpivoted = df.select(
        *by, posexplode(array(*values.values())).alias("position", "value")
    )
    # Grouping by position is cheaper than by name. The coalesce marks the name as non-nullable,
    # so joins on it add no null filter that would prevent Spark from reusing the histogram.
    column_name = coalesce(lit(list(values))[col("position")], lit(""))
    return build_histogram(unpivoted, unpivoted.columns).select(
        *by, column_name.alias("column_name"), "value", "frequency"
    )


def values_at_ranks(
    histogram: DataFrame,
    column: str,
    ranks: Mapping[str, Rank],
    *,
    within: Sequence[str],
    tallies: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per group of a `build_histogram` result, with the value at each of `ranks`.

    Values must be finite or null. `n_rows` counts a group's rows and `n_values` its non-null
    values; an all-null group is retained, with null at each rank. Each of `tallies`, a condition
    on the histogram's columns, adds a count of matching rows without an extra pass over the input.
    """
    frequency = col("frequency")
    conditions = {"n_rows": lit(True), "n_values": isnotnull(column), **(tallies or {})}
    # A struct join key is never null, so no null filter is pushed down to either side of the
    # join below, and Spark computes the histogram once for both.
    keyed = histogram.withColumn(
        "_key",
        struct(struct(*within).alias("group"), magnitude_block(column).alias("block")),
    )
    group_window = Window.partitionBy("_key.group")
    block_counts = (
        keyed.groupBy("_key")
        .agg(
            *[
                F.sum(when(c, frequency).otherwise(0)).alias(n)
                for n, c in conditions.items()
            ]
        )
        .select(
            "_key",
            col("n_values").alias("_in_block"),
            F.sum("n_values")
            .over(group_window.orderBy("_key.block"))
            .alias("_through_block"),
            *[F.sum(name).over(group_window).alias(name) for name in conditions],
        )
    )

    target_ranks = {name: rank(col("n_values")) for name, rank in ranks.items()}
    block_offset = col("_through_block") - col("_in_block")
    first_rank = block_offset + 1
    last_rank = col("_through_block")
    contains_rank = [
        rank.between(first_rank, last_rank) for rank in target_ranks.values()
    ]
    target_blocks = block_counts.filter(
        reduce(or_, contains_rank, col("n_values") == 0)
    )

    running_count = block_offset + F.sum(frequency).over(
        Window.partitionBy("_key").orderBy(column)
    )
    return (
        keyed.join(target_blocks, "_key")
        .withColumn("_through_value", running_count)
        .groupBy(*within)
        .agg(
            *[F.max(name).alias(name) for name in conditions],
            *[
                F.min(when(col("_through_value") >= rank, col(column))).alias(name)
                for name, rank in target_ranks.items()
            ],
        )
    )


def medians(
    histogram: DataFrame,
    column: str,
    *,
    within: Sequence[str],
    tallies: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Like `values_at_ranks`, but return `median`: the mean of the lower and upper medians."""
    ranks = {"_low": lower_median_rank, "_high": upper_middle}
    middle_values = values_at_ranks(
        histogram, column, ranks, within=within, tallies=tallies
    )
    return middle_values.withColumn("median", col("_low") / 2 + col("_high") / 2).drop(
        *ranks
    )
