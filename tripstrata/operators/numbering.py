"""Consecutive row numbers from a unique, sparse integer id, without sorting a group in one task.

Ids with the same high bits form a block. Because ids are unique, the number of low bits bounds a
block's row count, regardless of the id distribution. Row numbers depend only on the ids, so they
are unaffected by sampling, partitioning and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, shiftright, struct

from tripstrata.operators.joins import broadcast_if_small
from tripstrata.operators.running import with_running_aggregates

MIN_BLOCK_BITS = 14
DEFAULT_BLOCK_BITS = 16
MAX_BLOCK_BITS = 23


def with_row_number(
    rows: DataFrame,
    name: str,
    *,
    id_column: str,
    within: Sequence[str] = (),
    sections: Sequence[str] = (),
    block_bits: int = DEFAULT_BLOCK_BITS,
    reused: bool = False,
    only: DataFrame | None = None,
    n_tasks: int | None = None,
) -> DataFrame:
    """Add column `name`: the 0-based row number in each `within` group, ordered by ascending id.

    Args:
        sections: low-cardinality columns that precede the id in the sort order. The id then
            needs to be unique only within a section.
        block_bits: a block spans 2 ** block_bits ids.
        reused: materialize the block counts eagerly, for a result used by several actions.
        only: return only the rows whose id is in this table. Blocks with no matching row are
            counted but not shuffled.
        n_tasks: number of partitions for the blocks; defaults to the session's shuffle setting.
    """
    long_id = col(id_column).cast("long")
    block = shiftright(long_id, block_bits)
    span = shiftright(long_id, (64 + block_bits) // 2)
    temp_cols = {
        "_span": struct(*sections, span.alias("_ids")) if sections else span,
        "_block": block,
        "_one": lit(1).cast("long"),
    }
    selected_ids = None if only is None else broadcast_if_small(only.select(id_column))
    running_counts = with_running_aggregates(
        rows.withColumns(temp_cols),
        {name: "_one"},
        within=within,
        blocks=["_span", "_block"],
        order_by=id_column,
        reused=reused,
        only_blocks=(
            None if selected_ids is None else selected_ids.select(block.alias("_block"))
        ),
        n_tasks=n_tasks,
    )
    numbered = running_counts.withColumn(name, coalesce(name, lit(0))).drop(*temp_cols)
    return (
        numbered
        if selected_ids is None
        else numbered.join(selected_ids, id_column, "left_semi")
    )


def block_bits_for_writing(n_rows: int, parallelism: int) -> int:
    """Return the largest `block_bits` that still gives every core several blocks.

    Each block is written contiguously to one file, so larger blocks produce fewer, larger files.
    """
    rows_per_block = n_rows // (4 * parallelism)
    return min(max(rows_per_block.bit_length(), MIN_BLOCK_BITS), MAX_BLOCK_BITS)
