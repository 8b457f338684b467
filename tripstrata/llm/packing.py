"""Pack documents into training sequences by best-fit decreasing, with optimality certificates.

Pieces are hashed into partitions of bounded size and each partition is packed independently. A
lower bound from dual-feasible functions (Fekete and Schepers, 2001) then either certifies its bin
count as optimal or shows a gap. Partitions with a gap release all their underfilled bins for
repacking; optimal ones release only their emptiest bin, the remainder left by rounding. Released
bins are repartitioned and repacked, and a new packing is accepted only if it needs no more bins
than the one it replaces.

Repacking shuffles only piece ids and lengths, never their tokens.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from tripstrata.operators.joins import union_all
from tripstrata.runtime.session import group_count
from tripstrata.runtime.workspace import materialize

SEQUENCE_TOKENS = 2048
MIN_PARTITION_PIECES = 2_000
MAX_PARTITION_PIECES = 200_000
MAX_EXCHANGES = 3
PLACEMENT_SCHEMA = (
    "item bigint, length bigint, sequence_id bigint, offset bigint, part bigint, "
    "n_bins bigint, lower_bound bigint, bins_saved bigint, given_up boolean"
)


class PackingResult(NamedTuple):
    """Sequence assignments and their per-partition optimality certificates.

    Attributes:
        placements: the pieces, with `sequence_id` and their `offset` in that sequence.
        certificates: one row per `attempt` (0 is the initial packing) and `part`, with `n_pieces`,
            `n_bins`, its `lower_bound`, `bins_saved` by the attempt, and `n_given_up`, the number
            of pieces released for repacking.
    """

    placements: DataFrame
    certificates: DataFrame


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    max_partition_pieces: int = MAX_PARTITION_PIECES,
    max_exchanges: int = MAX_EXCHANGES,
) -> PackingResult:
    """Bin-pack rows by `length` into sequences of at most `capacity` tokens.

    Offsets in a sequence start at 0 and leave no gaps. Duplicate rows are placed separately, and a
    null length is treated as 0. Other columns are preserved, except that `sequence_id` and `offset`
    are overwritten. A length above the capacity is an error.
    """
    indexed = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("piece"),
        monotonically_increasing_id().alias("item"),
        coalesce(col("length").cast("long"), lit(0)).alias("length"),
    )
    items = materialize(indexed, "pieces")
    singletons = items.selectExpr(
        "item", "length", "item AS sequence_id", "0L AS offset"
    )
    finalized = [singletons.filter(col("length") == capacity)]
    certificates = []
    pending = singletons.filter(col("length") != capacity)
    spark = items.sparkSession
    n_pending = pending.count()

    for attempt in range(max_exchanges + 1):
        n_partitions = group_count(
            spark, n_pending, MIN_PARTITION_PIECES, max_partition_pieces
        )
        packed = materialize(
            _pack_partitions(pending, capacity, n_partitions, attempt), "placements"
        )
        certificates.append(
            _build_certificates(packed).withColumn("attempt", lit(attempt))
        )
        finalized.append(packed.filter("NOT given_up").select(singletons.columns))
        pending = packed.filter("given_up").select(singletons.columns)
        if n_partitions == 1 or attempt == max_exchanges:
            break
        n_pending, bins_saved = (
            certificates[-1].selectExpr("sum(n_given_up)", "sum(bins_saved)").first()
        )
        if not n_pending or (attempt and not bins_saved):
            break

    assignments = union_all([*finalized, pending]).drop("length")
    placements = items.join(assignments.hint("merge"), "item").select(
        "piece.*", "sequence_id", "offset"
    )
    return PackingResult(placements, union_all(certificates))


def assemble_sequences(placements: DataFrame) -> DataFrame:
    """Return one row per sequence with its `length`, token `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = placements.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    return sequences.selectExpr(
        "sequence_id",
        "length",
        "aggregate(pieces.ids, X'', (joined, next) -> concat(joined, next)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, longest first, to the fullest bin it fits; return the bins and offsets."""
    bins = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    residuals = []
    bins_by_residual = defaultdict(list)
    n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for index, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit = bisect_left(residuals, length)
        if best_fit == len(residuals):
            bin_id = n_bins
            residual = capacity
            n_bins = n_bins + 1
        else:
            residual = residuals[best_fit]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[best_fit]
        bins[index], offsets[index] = bin_id, capacity - residual
        if not bins_by_residual[residual - length]:
            insort(residuals, residual - length)
        bins_by_residual[residual - length].append(bin_id)
    return bins, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack `lengths`.

    A dual-feasible function maps lengths that fit a bin to values that sum to at most 1, so the
    sum of all values is a bound. Two families are composed. The first counts lengths under a
    threshold as zero and those that leave less free space than the threshold as a whole bin. The
    second rounds to steps of 1/k. All arithmetic is in integers.
    """
    sizes, counts = np.unique(lengths, return_counts=True)
    thresholds = np.arange(capacity // 2 + 1)
    starts = np.searchsorted(sizes, thresholds)
    ends = np.searchsorted(sizes, capacity - thresholds, side="right")
    whole_bins = counts.sum() - np.append(0, np.cumsum(counts))[ends]

    scales = [(sizes, capacity)]
    for k in range(1, 21):
        steps, remainder = np.divmod(sizes * (k + 1), capacity)
        scales.append(
            (np.where(remainder == 0, sizes * k, steps * capacity), k * capacity)
        )
    bound = min(len(lengths), 1)
    for values, unit in scales:
        prefix_sums = np.append(0, np.cumsum(values * counts))
        bound = max(
            bound,
            (whole_bins - (prefix_sums[starts] - prefix_sums[ends]) // unit).max(),
        )
    return int(bound)


def _pack_partitions(
    items: DataFrame, capacity: int, n_partitions: int, attempt: int
) -> DataFrame:
    """Hash-partition items by bin and repack each partition, unless that would use more bins."""

    def repack(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("item")
        item_ids = partition["item"].to_numpy()
        lengths = partition["length"].to_numpy()
        sequence_ids = partition["sequence_id"].to_numpy()
        offsets = partition["offset"].to_numpy()
        if lengths.min() < 0 or lengths.max() > capacity:
            raise ValueError(f"lengths must lie between 0 and {capacity}")
        n_bins_before = len(np.unique(sequence_ids))
        bins, new_offsets = best_fit_decreasing(lengths, capacity)
        if bins.max() < n_bins_before:
            # Use each bin's first item id as its sequence id, which is unique across partitions.
            sequence_ids = item_ids[np.unique(bins, return_index=True)[1]][bins]
            offsets = new_offsets
        bins = np.unique(sequence_ids, return_inverse=True)[1]
        bin_loads = np.bincount(bins, lengths)
        bound = lower_bound(lengths, capacity)
        needs_repack = (bin_loads[bins] < capacity) & (
            (len(bin_loads) > bound) | (bins == bin_loads.argmin())
        )
        return pa.table(
            {
                "item": item_ids,
                "length": lengths,
                "sequence_id": sequence_ids,
                "offset": offsets,
                "part": partition["part"],
                "n_bins": np.full(len(item_ids), len(bin_loads)),
                "lower_bound": np.full(len(item_ids), bound),
                "bins_saved": np.full(len(item_ids), n_bins_before - len(bin_loads)),
                "given_up": needs_repack,
            }
        )

    partition_id = pmod(xxhash64("sequence_id", lit(attempt)), lit(n_partitions))
    return (
        items.withColumn("part", partition_id)
        .groupBy("part")
        .applyInArrow(repack, PLACEMENT_SCHEMA)
    )


def _build_certificates(packed: DataFrame) -> DataFrame:
    return packed.groupBy("part", "n_bins", "lower_bound", "bins_saved").agg(
        count("*").alias("n_pieces"), count_if("given_up").alias("n_given_up")
    )
