"""Column profiling for any flat table, with each profile computed in a single scan."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField

from tripstrata.functions.values import is_missing, percentage, quoted

# 2 ** 14 HyperLogLog registers keep the standard error of a distinct count under one percent.
SKETCH_BITS = 14


def missing_counts(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and column with `column_name`, `dtype`, `n_rows` and `null_count`.

    NaN counts as missing. The input may be a streaming DataFrame.
    """
    return _aggregate_per_column(
        df, columns, by, lambda field: [count_if(is_missing(field)).alias("null_count")]
    )


def missing_rates(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return `missing_counts` with an unrounded `null_rate` in place of `dtype`."""
    null_rate = try_divide("null_count", "n_rows").alias("null_rate")
    counts = missing_counts(df, columns, by)
    return counts.select(*by, "column_name", "n_rows", "null_count", null_rate)


def profile_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return `missing_counts` for the whole table, plus `null_pct` (null for an empty table)."""
    null_pct = percentage("null_count", "n_rows").alias("null_pct")
    counts = missing_counts(df, columns)
    return counts.select("column_name", "dtype", "n_rows", "null_count", null_pct)


def profile_distinct(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return each column's exact non-missing count (`n_present`) and approximate distinct count."""

    def build_metrics(field: StructField) -> list[Column]:
        is_present = ~is_missing(field)
        # Hash the values because HLL sketches reject doubles and timestamps and skip empty strings.
        sketch = hll_sketch_agg(
            when(is_present, xxhash64(quoted(field.name))), SKETCH_BITS
        )
        return [
            count_if(is_present).alias("n_present"),
            hll_sketch_estimate(sketch).alias("approx_distinct"),
        ]

    return _aggregate_per_column(df, columns, (), build_metrics).drop("n_rows", "dtype")


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str] | None,
    by: Sequence[str],
    build_metrics: Callable[[StructField], list[Column]],
) -> DataFrame:
    """Aggregate all columns in one pass, then unpivot to one row per group and column."""
    fields = [df.schema[name] for name in columns or df.columns]
    summaries = [
        struct(
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("dtype"),
            *build_metrics(field),
        )
        for field in fields
    ]
    return (
        df.groupBy(*by)
        .agg(count("*").alias("n_rows"), array(*summaries).alias("_summaries"))
        .select(*by, "n_rows", inline("_summaries"))
    )
