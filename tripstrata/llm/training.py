"""Distributed training of linear models by iterative parameter mixing (McDonald et al., 2010)."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

from tripstrata.operators.joins import prepare_lookup, null_safe_join

N_SHARDS = 8

Learner = Callable[[np.ndarray, pa.Table, np.random.Generator], None]


def sample_ids(
    labelled_df: DataFrame, max_ids: int, within: Sequence[str] = ()
) -> DataFrame:
    """Sample up to `max_ids` distinct rows per `within` group, using a hash of `doc_id`.

    A hash threshold pre-filters each group to about twice the limit before the shuffle.
    """
    if within:
        counted_df = null_safe_join(
            labelled_df, prepare_lookup(labelled_df.groupBy(*within).count()), within
        )
    else:
        counted_df = labelled_df.withColumn("count", lit(max(labelled_df.count(), 1)))
    hash_bucket = pmod(xxhash64("doc_id"), col("count"))
    rank = row_number().over(
        Window.partitionBy(*within).orderBy(hash_bucket, *labelled_df.columns)
    )
    return (
        counted_df.filter(hash_bucket < 2 * max_ids)
        .distinct()
        .withColumn("_rank", rank)
        .filter(col("_rank") <= max_ids)
        .select(labelled_df.columns)
    )


def train(
    examples_df: DataFrame, state: np.ndarray, learner: Learner, epochs: int
) -> np.ndarray:
    """Train a copy of `state` on each shard and average the copies after every epoch.

    The `doc_id` and `text` columns determine each example's shard and order, so the result is
    independent of the input partitioning. `learner` updates its state in place. Only aggregated
    deltas are collected, so the data sent to the driver is bounded by the size of `state`.
    """
    shard_id = pmod(xxhash64("doc_id", "text"), lit(N_SHARDS)).cast("int")
    shards = (
        examples_df.withColumn("shard", shard_id)
        .repartitionById(N_SHARDS, "shard")
        .groupBy("shard")
    )
    for epoch in range(epochs):
        deltas_df = shards.applyInArrow(
            _make_epoch_trainer(state, learner, epoch), "index bigint, change double"
        )
        sparse_sums = deltas_df.groupBy("index").sum("change").toArrow()
        dense_sums = np.bincount(
            sparse_sums[0].to_numpy(), sparse_sums[1].to_numpy(), len(state) + 1
        )
        state = state + (dense_sums[:-1] / max(dense_sums[-1], 1)).astype(state.dtype)
    return state


def _make_epoch_trainer(
    state: np.ndarray, learner: Learner, epoch: int
) -> Callable[[pa.Table], pa.Table]:
    def train_shard(shard: pa.Table) -> pa.Table:
        local_state = state.copy()
        sorted_shard = shard.sort_by(
            [(name, "ascending") for name in shard.column_names]
        )
        learner(
            local_state,
            sorted_shard,
            np.random.default_rng([epoch, shard["shard"][0].as_py()]),
        )
        # Weight the deltas by shard size, and append that size as the last entry for averaging.
        weighted_deltas = len(shard) * np.append(local_state - state, 1).astype(
            np.float64
        )
        nonzero_indices = np.flatnonzero(weighted_deltas)
        return pa.table(
            {"index": nonzero_indices, "change": weighted_deltas[nonzero_indices]}
        )

    return train_shard
