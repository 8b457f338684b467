"""Join helpers: size-checked broadcasts, null-safe joins and hot key salting."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from tripstrata.functions.values import quoted
from tripstrata.runtime.session import run_concurrently, task_count
from tripstrata.runtime.workspace import checkpoint

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
ROWS_PER_SLICE = 100_000


def is_broadcastable(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Whether a join side fits in `max_bytes`, or `MAX_BROADCAST_BYTES`. This runs its plan."""
    # Nested values are sized as JSON, in which even a one-digit number takes two bytes.
    variable_size_exprs = [
        (
            f"coalesce(4L * octet_length(to_json({quoted(name)})), 0)"
            if "<" in data_type
            else f"coalesce(octet_length({quoted(name)}), 0)"
        )
        for name, data_type in df.dtypes
        if data_type in ("string", "binary") or "<" in data_type
    ]
    row_size_sql = " + ".join([f"{8 * (len(df.columns) + 1)}L", *variable_size_exprs])
    (size_bytes,) = df.selectExpr(f"coalesce(sum({row_size_sql}), 0)").first()
    return size_bytes <= (max_bytes or MAX_BROADCAST_BYTES)


def broadcast_if_small(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Measure `df` and add a broadcast hint if it fits; otherwise leave it to be shuffled."""
    return broadcast(df) if is_broadcastable(df, max_bytes) else df


def prepare_lookup(summary: DataFrame) -> DataFrame:
    """Prepare a per-key summary for joining back to its source rows.

    The summary is checkpointed and broadcast if it fits, so the source rows are not shuffled. If
    it does not fit, Spark applies its skew join optimization, which it cannot do while the
    summary's aggregation is part of the same stage.
    """
    return broadcast_if_small(checkpoint(summary))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    n_rows: str,
    spread_by: Sequence[str],
    rows_per_slice: int | None = None,
) -> DataFrame:
    """Join a summary with one row per key back to its source rows, using null-safe equality.

    The summary is broadcast if it fits. Otherwise its `n_rows` column identifies the hot keys.
    Their rows are salted by hashing the `spread_by` columns, and the summary row is replicated for
    each salt. The summary is read several times, so it should be a checkpoint or a scan.
    """
    if is_broadcastable(summary):
        return null_safe_join(df, broadcast(summary), keys, how)
    n_salts = greatest(ceil(col(n_rows) / (rows_per_slice or ROWS_PER_SLICE)), lit(1))
    hot_keys = summary.select(*keys, n_salts.alias("_n_slices")).filter("_n_slices > 1")
    salted = null_safe_join(df, broadcast_if_small(hot_keys), keys, "left").withColumn(
        "_slice", pmod(xxhash64(*spread_by), coalesce("_n_slices", lit(1)))
    )
    replicated = summary.withColumn("_slice", explode(sequence(lit(0), n_salts - 1)))
    joined = null_safe_join(salted, replicated.hint("merge"), [*keys, "_slice"], how)
    return joined.drop("_slice", "_n_slices")


def merge_join(
    tables: Iterable[DataFrame], keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join large tables, shuffling each once and broadcasting none.

    Spark estimates table size from bytes on disk, where a month of ids and flags takes a few
    megabytes. Without the merge hint, it would broadcast those millions of rows.
    """
    return reduce(
        lambda acc, table: acc.join(table.hint("merge"), list(keys), how), tables
    )


def join_with_hot_keys(
    tables: Sequence[DataFrame], keys: Sequence[str], rows_per_slice: int | None = None
) -> DataFrame:
    """Inner join file scans whose join keys may be arbitrarily skewed.

    Spark's skew join optimization only handles two tables. Here a key is salted in each table
    where it is hot, and every combination of salts is joined separately. The number of salts is
    estimated from a small sample of the keys, which affects performance but not the result.
    """
    keys = list(keys)
    hot_keys = _find_hot_keys(tables, keys, rows_per_slice or ROWS_PER_SLICE)
    salt_cols = hot_keys.drop(*keys).columns
    if not hot_keys.isEmpty():
        hot_keys = broadcast_if_small(hot_keys)
        tables = [
            _salt_and_replicate(table, hot_keys, keys, salt_col)
            for salt_col, table in zip(salt_cols, tables)
        ]
        keys += salt_cols
    return merge_join(tables, keys).drop(*salt_cols)


def repartition_by_key(
    tables: Sequence[DataFrame],
    keys: Sequence[str],
    row_counts: Sequence[int] | None = None,
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Co-partition tables for joins and aggregations in which most keys have only a row or two.

    Such tasks hold all their rows in memory. Spark sizes them by the shuffle partition setting or
    by compressed bytes, and neither bounds memory use. Here the partition count scales with the
    row count.

    Returns two lists: each table's rows with non-hot keys, co-partitioned, and each table's rows
    with hot keys, not repartitioned so they can be partially aggregated or salted before a shuffle.
    The second list is empty if no key is hot. The tables are read several times, so pass file
    scans. Passing `row_counts`, either exact or upper bounds, saves one of those reads.
    """
    tables, hot_tables = split_off_hot_keys(tables, keys)
    spark = tables[0].sparkSession
    row_counts = row_counts or run_concurrently(
        spark, [table.count for table in tables]
    )
    # Preserve the first table's bucketing when another table is only slightly larger.
    n_tasks = task_count(spark, max(row_counts[0], max(row_counts) // 2))
    # Spark does not detect that the inputs of a union are co-partitioned while their columns are
    # still qualified with a catalog table name.
    return [
        table.toDF(*table.columns).repartition(n_tasks, *keys) for table in tables
    ], hot_tables


def split_off_hot_keys(
    tables: Sequence[DataFrame], keys: Sequence[str]
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Return each table's rows with non-hot keys, and its rows with hot keys, as two lists.

    The second list is empty if no key is hot. Detecting hot keys takes one scan of the key columns.
    """
    hot_keys = _find_hot_keys(tables, keys, ROWS_PER_SLICE).select(*keys)
    if hot_keys.isEmpty():
        return list(tables), []
    hot_keys = broadcast_if_small(hot_keys)
    non_hot_tables = [
        null_safe_join(table, hot_keys, keys, "left_anti") for table in tables
    ]
    return non_hot_tables, [
        null_safe_join(table, hot_keys, keys, "left_semi") for table in tables
    ]


def _find_hot_keys(
    tables: Sequence[DataFrame], keys: Sequence[str], rows_per_slice: int
) -> DataFrame:
    """Return keys estimated to exceed `rows_per_slice` in any table, with a salt count per table."""
    salt_cols = [f"_slice{index}" for index in range(len(tables))]
    fraction = min(100 / rows_per_slice, 1.0)
    sampled = union_all(
        table.select(*keys, lit(1).alias(name)).sample(fraction, seed=0)
        for name, table in zip(salt_cols, tables)
    )
    return checkpoint(
        sampled.groupBy(*keys)
        .agg(
            *[
                ceil(count(name) / (fraction * rows_per_slice)).alias(name)
                for name in salt_cols
            ]
        )
        .filter(" OR ".join(f"{name} > 1" for name in salt_cols))
    )


def _salt_and_replicate(
    table: DataFrame, hot_keys: DataFrame, keys: list[str], salt_col: str
) -> DataFrame:
    """Assign each row one salt in `salt_col`, and replicate it for every salt of the other tables."""
    # Identical rows must also be distributed, so the salt is derived from the row's position in
    # the scan, which is stable across task retries.
    salted = table.withColumn("_place", monotonically_increasing_id()).join(
        hot_keys, keys, "left"
    )
    for name in hot_keys.drop(*keys).columns:
        n_salts_sql = f"greatest({name}, 1)"
        salt_sql = (
            f"pmod(_place, {n_salts_sql})"
            if name == salt_col
            else f"explode(sequence(0, {n_salts_sql} - 1))"
        )
        salted = salted.withColumn(name, expr(salt_sql))
    return salted.drop("_place")


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(
        lambda acc, table: acc.unionByName(table, allowMissingColumns=True), tables
    )
