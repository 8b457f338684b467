"""Bitmap operations on dense integer ids: intersection across tables and gap detection.

Ids are packed into 64-bit words before the shuffle, which also deduplicates them. Missing ids are
never enumerated, so a gap of a billion ids costs no more than a gap of one.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_and,
    bit_count,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    shiftright,
    when,
)

from tripstrata.operators.joins import union_all
from tripstrata.operators.running import with_running_aggregates


def build_id_bitmaps(df: DataFrame, id_column: str, within: Sequence[str]) -> DataFrame:
    """Pack each group's ids into bitmaps: word index `_word`, mask `_bits` and row count `_n_rows`."""
    return df.groupBy(*within, shiftright(id_column, 6).alias("_word")).agg(
        expr(f"bit_or(shiftleft(1L, int({id_column} & 63)))").alias("_bits"),
        count("*").alias("_n_rows"),
    )


def filter_by_id_bitmaps(
    df: DataFrame, bitmaps: DataFrame, id_column: str, within: Sequence[str]
) -> DataFrame:
    """Return the rows whose id is set in their group's bitmaps from `build_id_bitmaps`."""
    return (
        df.withColumn("_word", shiftright(id_column, 6))
        .join(bitmaps, [*within, "_word"])
        .filter(f"bit_get(_bits, int({id_column} & 63)) = 1")
        .select(df.columns)
    )


def count_shared_keys(
    tables: Mapping[str, DataFrame], id_column: str, within: Sequence[str]
) -> tuple[int, dict[str, int]]:
    """Return the number of keys present in all tables, and each table's row count.

    If all these counts are equal, the tables join one-to-one into that many rows.
    """
    bitmaps = union_all(
        build_id_bitmaps(table, id_column, within).withColumnRenamed("_n_rows", name)
        for name, table in tables.items()
    )
    n_shared = when(count("*") == len(tables), bit_count(bit_and("_bits")))
    counts_per_word = bitmaps.groupBy(*within, "_word").agg(
        n_shared.alias("_n_shared"), *[F.sum(name).alias(name) for name in tables]
    )
    total_shared, *row_counts = (
        counts_per_word.groupBy().sum("_n_shared", *tables).fillna(0).first()
    )
    return total_shared, dict(zip(tables, row_counts))


def find_id_ranges(df: DataFrame, id_column: str, within: Sequence[str]) -> DataFrame:
    """Return each group's ids as non-overlapping ranges from `first_id` to `last_id`.

    Adjacent ranges are not merged across bitmap words. Negative ids are ignored.
    """
    bitmaps = build_id_bitmaps(df.filter(col(id_column) >= 0), id_column, within)

    def build_boundary_ids_sql(mask_sql: str, full_word_position: int) -> str:
        positions_sql = f"filter(sequence(0, 63), bit -> getbit({mask_sql}, bit) = 1)"
        positions_sql = f"if(_bits = -1, array({full_word_position}), {positions_sql})"
        return f"transform({positions_sql}, bit -> _word * 64L + bit)"

    range_starts = expr(
        build_boundary_ids_sql("_bits & ~shiftleft(_bits, 1)", 0)
    ).alias("first_id")
    range_ends = expr(
        build_boundary_ids_sql("_bits & ~shiftrightunsigned(_bits, 1)", 63)
    ).alias("last_id")
    return bitmaps.select(*within, inline(arrays_zip(range_starts, range_ends)))


def find_gaps(
    id_ranges: DataFrame, expected: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Return the maximal ranges from 0 to each group's `max_id` that `id_ranges` does not cover.

    `expected` has one row per group. A group with no id ranges is reported as a single gap.
    """
    # A gap can end just before the start of an id range, or at the group's `max_id`.
    gap_ends = id_ranges.select(
        *within, (col("first_id") - 1).alias("_gap_end"), "last_id"
    ).unionByName(
        expected.select(*within, col("max_id").alias("_gap_end")),
        allowMissingColumns=True,
    )
    block_cols = {
        "_span": shiftright("_gap_end", 42),
        "_block": shiftright("_gap_end", 21),
    }
    return (
        with_running_aggregates(
            gap_ends.withColumns(block_cols),
            {"_previous_id": "last_id"},
            within=within,
            blocks=list(block_cols),
            order_by="_gap_end",
            combine=F.max,
        )
        .withColumn("_previous_id", coalesce("_previous_id", lit(-1)))
        .filter("_previous_id < _gap_end")
        .selectExpr(
            *within,
            "_previous_id + 1 AS first_id",
            "_gap_end AS last_id",
            "try_subtract(_gap_end, _previous_id) AS n_missing",
        )
    )
