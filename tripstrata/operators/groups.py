"""Salted joins that add per-group aggregates or values to every row, regardless of group size.

Rows are salted and joined on the group keys plus the salt. Consecutive salts form a bucket that is
partially aggregated before the shuffle, so a task that processes a whole group sees only one row
per bucket. Nothing is broadcast, and the plan is the same for small and heavily skewed groups.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence, xxhash64

from tripstrata.operators.joins import null_safe_join
from tripstrata.runtime.session import shuffle_partitions

# There is one bucket per shuffle partition. Salts are hash partitioned, so using many balances load.
SALTS_PER_BUCKET = 16

Aggregate = tuple[Callable[[Column], Column], Column]


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Aggregate],
    spread_by: Sequence[str],
) -> DataFrame:
    """Add per-group aggregates to each row without shuffling a whole group to one partition.

    Args:
        df: read twice, so it should be a scan, a checkpoint or cheap to recompute.
        keys: the grouping columns; null is treated as a regular value.
        aggregates: output column name -> (sum, min or max; the value to aggregate).
        spread_by: columns hashed into the salt; they should vary within a large group.
    """
    salted = _with_salt(df, spread_by)
    partial_aggs = [
        agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items()
    ]
    window = Window.partitionBy(*keys)
    final_aggs = {
        name: agg_func(col(name)).over(window)
        for name, (agg_func, _) in aggregates.items()
    }
    return _salted_join(
        salted,
        _aggregate_salt_buckets(salted, keys, *partial_aggs).withColumns(final_aggs),
        keys,
    )


def with_group_values(
    df: DataFrame, values: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Join `df` to `values`, which has one row per key, using a salted inner join."""
    salted = _with_salt(df, spread_by)
    buckets = _aggregate_salt_buckets(salted, keys).join(
        values.hint("merge"), list(keys)
    )
    return _salted_join(salted, buckets, keys)


def _with_salt(df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    n_salts = SALTS_PER_BUCKET * shuffle_partitions(df.sparkSession)
    return df.withColumn("_slice", pmod(xxhash64(*spread_by), lit(n_salts)))


def _aggregate_salt_buckets(
    salted: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    bucket = expr(f"_slice div {SALTS_PER_BUCKET} AS _bundle")
    salt_range = sequence(F.min("_slice"), F.max("_slice")).alias("_slice")
    return salted.groupBy(*keys, bucket).agg(salt_range, *aggregates).drop("_bundle")


def _salted_join(
    salted: DataFrame, buckets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    replicated = buckets.withColumn("_slice", explode("_slice"))
    return null_safe_join(salted, replicated.hint("merge"), [*keys, "_slice"]).drop(
        "_slice"
    )
