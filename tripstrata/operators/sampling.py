"""Exact-size uniform sampling that is independent of partitioning and row order.

The sample consists of the rows with the lowest seeded hashes of their ids. Sorting by hash and
taking the first n would send n rows from every input partition to a single task. Instead, one
pass over the ids counts the hashes in bands that widen geometrically. Only the rows in the bands
needed to reach n, a few percent more than n, are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, log2, row_number, xxhash64

from tripstrata.operators.joins import prepare_lookup, null_safe_join

DEFAULT_SAMPLE_SIZE = 50_000
DEFAULT_SEED = 42

_BANDS_PER_DOUBLING = 16


def draw_sample(
    df: DataFrame,
    size: int = DEFAULT_SAMPLE_SIZE,
    *,
    id_column: str,
    within: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample `size` rows (all, if there are fewer) from each group, without replacement.

    `id_column` must be a unique integer. Adds two columns: `sample_position`, the row's 0-based
    index in its group's sample, and `population`, the group's row count before sampling.
    """
    if size < 0:
        raise ValueError(f"cannot draw {size} rows")
    # For a fixed seed this hash permutes the 64-bit integers, so there are no collisions.
    id_hash = xxhash64(lit(seed), col(id_column).cast("long"))
    band = floor(log2(id_hash.cast("double") + 2.0**63 + 1) * _BANDS_PER_DOUBLING)
    hashed = df.withColumns({"_ticket": id_hash, "_band": band})

    group_window = Window.partitionBy(*within)
    selected_bands = (
        hashed.groupBy(*within, "_band")
        .agg(count("*").alias("_n"))
        .select(
            *within,
            "_band",
            (F.sum("_n").over(group_window.orderBy("_band")) - col("_n")).alias(
                "_lower"
            ),
            F.sum("_n").over(group_window).alias("population"),
        )
        .filter(col("_lower") < size)
    )
    candidates = null_safe_join(
        hashed, prepare_lookup(selected_bands), [*within, "_band"]
    )
    rank = row_number().over(Window.partitionBy(*within, "_band").orderBy("_ticket"))
    return (
        candidates.withColumn("sample_position", col("_lower") + rank - 1)
        .filter(col("sample_position") < size)
        .drop("_ticket", "_band", "_lower")
    )
