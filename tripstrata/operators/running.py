"""Running aggregates over groups of any size.

A plain window sorts each group in one task, which fails under skew, such as a month or company
with a third of the data. Here the caller splits the sort order into nested blocks. Each block is
aggregated before the shuffle, the totals are accumulated one level up, and the result is prepended
to each block as one extra *carry* row. No window partition ever spans more than one block.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    floor,
    lit,
    log2,
    signum,
)

from tripstrata.runtime.workspace import checkpoint


def with_running_aggregates(
    df: DataFrame,
    measures: Mapping[str, str],
    *,
    within: Sequence[str],
    blocks: Sequence[str],
    order_by: str,
    combine: Callable[[str], Column] = F.sum,
    reused: bool = False,
    only_blocks: DataFrame | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, excluding the current row.

    Args:
        measures: output column name -> column to aggregate. A group's first row gets null.
        within: the grouping columns; null is treated as a regular value.
        blocks: columns, coarsest first, whose combined sort order is consistent with `order_by`.
        order_by: the sort column; must be non-null and unique within a block.
        combine: an aggregate that can merge its own partial results: sum, min or max.
        reused: eagerly checkpoint the carry rows, for a result used by several actions.
        only_blocks: return only rows in these blocks; the others still count in the aggregates.
        n_tasks: the number of shuffle partitions; defaults to the session's setting.
    """
    partition_keys = [*within, *blocks]
    flagged = df.withColumn("_is_carry", lit(False))
    if blocks:
        *coarser, finest = blocks
        totals = df.groupBy(*partition_keys).agg(
            *[combine(c).alias(c) for c in measures.values()]
        )
        preceding_totals = with_running_aggregates(
            totals,
            measures,
            within=within,
            blocks=coarser,
            order_by=finest,
            combine=combine,
        )
        carry_rows = preceding_totals.select(
            *partition_keys,
            *[col(name).alias(source) for name, source in measures.items()],
            lit(True).alias("_is_carry"),
        )
        if reused:
            carry_rows = checkpoint(carry_rows)
        flagged = flagged.unionByName(carry_rows, allowMissingColumns=True)
    if only_blocks is not None:
        flagged = flagged.join(only_blocks, only_blocks.columns, "left_semi")
    if n_tasks:
        flagged = flagged.repartition(n_tasks, *partition_keys)
    preceding_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(asc_nulls_first(order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    aggregates = {
        name: combine(source).over(preceding_window)
        for name, source in measures.items()
    }
    return flagged.withColumns(aggregates).filter("NOT _is_carry").drop("_is_carry")


def magnitude_block(column: str, blocks_per_doubling: int = 128) -> Column:
    """Map finite values to monotonic block numbers, for `with_running_aggregates` and quantiles.

    The scale is logarithmic, so values in a block differ by about half a percent regardless of
    their unit, and the full range of doubles maps to a bounded number of blocks.
    """
    value = col(column).cast("double")
    # The smallest positive double is 2 ** -1074, so this is positive for every non-zero value.
    biased_exponent = coalesce(log2(F.abs(value)) + 1075, lit(0.0))
    return floor(signum(value) * biased_exponent * blocks_per_doubling)
