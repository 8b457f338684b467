"""Cross-document substring deduplication using fixed-size blocks as anchors.

Every document is split into non-overlapping blocks of half the minimum match length, so any
duplicate of that length covers a full block of its source. The search has three steps:

1. **Probe.** The blocks form a hash-partitioned index, which is probed with every rolling window of
   the block length. A block that also occurs in another document is an *anchor*.
2. **Extend.** Each hit is extended to every minimum-length window that contains it. These
   extensions are grouped by a 96-bit hash to find the earliest occurrence of each.
3. **Cut.** Consecutive extensions are merged into maximal duplicate spans and removed.

Documents are shuffled once, into shards of bounded size. A shard emits each distinct hash once, so
even a passage found in a third of all documents costs one entry per shard, and hits are never
joined pairwise. Entries are shuffled as one array per shard and bucket, so a probe takes four
bytes. Such a short hash yields a few false positives, which the extension step filters out.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from tripstrata.llm.words import extend_hash, hash_strings, split_words
from tripstrata.runtime.session import group_count

MIN_WORDS = 13
MIN_SHARD_BYTES = 256 << 10
MAX_SHARD_BYTES = 8 << 20
ROW_BYTES = 64
NULL_ID_SENTINEL = np.iinfo(np.int64).max

# Flags in a probe's low bits: the window is a block; it occurs in multiple documents in the shard.
IS_BLOCK, IN_SEVERAL, FLAG_BITS = 1, 2, 2

HASHES_SCHEMA = "bucket bigint, shard bigint, hashes array<int>"
EXTENSIONS_SCHEMA = (
    "bucket bigint, shard bigint, high array<bigint>, low array<int>, doc_id array<bigint>, "
    "origin array<int>, place array<int>, in_several array<boolean>"
)
SOURCES_SCHEMA = "bucket bigint, shard bigint, place array<int>, doc_id array<bigint>, start array<int>"
RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, copies bigint, repeats "
    "array<struct<start: bigint, length: bigint, source_id: bigint, source_start: bigint>>"
)


def deduplicate_substrings(
    docs: DataFrame, min_words: int = MIN_WORDS, max_shard_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Remove every span of `min_words` words also found in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly. Spans are matched against the original
    input, not the deduplicated text, and never within a document or between rows with the same id.
    Null ids sort last, and null text is treated as empty. Other columns are ignored.

    Returns:
        One row per input row: `doc_id`, the remaining `text` with its original whitespace,
        `n_words`, `n_removed`, and `repeats`. Each repeat is a maximal span that is contiguous in a
        single earliest source, given as `start`, `length`, `source_id` and `source_start`, with
        offsets and lengths in words. Repeats may overlap.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    texts = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    (n_bytes,) = texts.select(F.sum(octet_length("text") + ROW_BYTES)).first()
    n_shards = group_count(
        docs.sparkSession, n_bytes or 0, MIN_SHARD_BYTES, max_shard_bytes
    )
    search = _DuplicateSearch(min_words, n_shards)
    shards = (
        texts.withColumn("copies", lit(1).cast("long"))
        .mapInArrow(_merge_in_batches, "doc_id bigint, text string, copies bigint")
        .withColumn("shard", pmod(xxhash64("doc_id", "text"), lit(n_shards)))
        .groupBy("shard")
    )
    probes = shards.applyInArrow(lambda rows: search.probes(rows), HASHES_SCHEMA)
    anchors = probes.groupBy("bucket").applyInArrow(_find_anchors, HASHES_SCHEMA)
    extensions = shards.cogroup(anchors.groupBy("shard")).applyInArrow(
        lambda rows, shard_anchors: search.extensions(rows, shard_anchors),
        EXTENSIONS_SCHEMA,
    )
    sources = extensions.groupBy("bucket").applyInArrow(_find_sources, SOURCES_SCHEMA)
    results = shards.cogroup(sources.groupBy("shard")).applyInArrow(
        lambda rows, shard_sources: search.cut(rows, shard_sources), RESULT_SCHEMA
    )
    return results.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )


class _Shard:
    """The words of a shard's documents in id order. A position (`place`) indexes those words."""

    def __init__(self, rows: pa.Table):
        # Sort so that every step computes the same positions, regardless of row order or batching.
        self.rows = _merge_duplicate_rows(rows).sort_by(
            [("doc_id", "ascending"), ("text", "ascending")]
        )
        self.number = rows["shard"][0].as_py()
        self.ids = self.rows["doc_id"].fill_null(NULL_ID_SENTINEL).to_numpy()
        self.words = split_words(self.rows["text"])
        self.owners = self.words.owners
        self.word_hashes = hash_strings(self.words.vocabulary)

    def starts(self, positions: np.ndarray) -> np.ndarray:
        """Convert shard positions to word offsets within their documents."""
        return positions - self.words.offsets[self.owners[positions]]

    def windows(self, length: int) -> np.ndarray:
        """Return the start positions of all `length`-word windows that fit within a document."""
        n_starts = max(len(self.owners) - length + 1, 0)
        return np.flatnonzero(self.owners[:n_starts] == self.owners[length - 1 :])

    def hashes(self, positions: np.ndarray, length: int, half: int = 0) -> np.ndarray:
        """Compute one half of the 128-bit hash of the `length`-word window at each position."""
        word_hashes = self.word_hashes[half][self.words.codes]
        hashes = np.zeros(len(positions), np.uint64)
        for shift in range(length):
            hashes = extend_hash(hashes, word_hashes[shift:][positions])
        return hashes

    def distinct(
        self, positions: np.ndarray, *keys: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Group positions by their keys.

        Returns the sort order and group starts from `_group_by_key`, the index of each group's
        first position, and whether each group spans multiple document ids.
        """
        order, group_starts = _group_by_key(*keys)
        first = np.minimum.reduceat(order, group_starts)
        last = np.maximum.reduceat(order, group_starts)
        ids = self.ids[self.owners[positions]]
        return order, group_starts, first, ids[first] != ids[last]


@dataclass(frozen=True)
class _DuplicateSearch:
    """Per-shard implementation of the probe, extend and cut steps."""

    min_words: int
    n_buckets: int

    @property
    def block_words(self) -> int:
        return (self.min_words + 1) // 2

    def probes(self, rows: pa.Table) -> pa.Table:
        """Return the shard's distinct rolling window hashes, flagging those that are blocks."""
        shard = _Shard(rows)
        positions, keys = self._probe_keys(shard)
        order, group_starts, first, in_multiple_docs = shard.distinct(positions, keys)
        is_aligned = shard.starts(positions) % self.block_words == 0
        flags = (
            IS_BLOCK * np.logical_or.reduceat(is_aligned[order], group_starts)
            + IN_SEVERAL * in_multiple_docs
        )
        hashes = (keys[first] + flags).astype(np.int32)
        return _build_shuffle_rows(
            "bucket", keys[first] >> 32, "shard", shard.number, hashes=hashes
        )

    def extensions(self, rows: pa.Table, anchors: pa.Table) -> pa.Table:
        """Return the first occurrence of each distinct `min_words` window that contains a hit."""
        shard = _Shard(rows)
        positions, keys = self._probe_keys(shard)
        buckets, hashes = _entries(anchors, "bucket", "hashes")
        hits = positions[
            _lookup_indices(keys, (buckets << 32) + hashes.view(np.uint32)) >= 0
        ]
        is_candidate = np.zeros(len(shard.owners), bool)
        for left_offset in range(self.min_words - self.block_words + 1):
            is_candidate[np.maximum(hits - left_offset, 0)] = True

        positions = shard.windows(self.min_words)
        positions = positions[is_candidate[positions]]
        high, low = (
            shard.hashes(positions, self.min_words, half).view(np.int64)
            for half in (0, 1)
        )
        *_, first, in_multiple_docs = shard.distinct(positions, high, low)
        # Sort by position so that document ids and origins form runs that compress well.
        text_order = np.argsort(first)
        first = first[text_order]
        in_multiple_docs = in_multiple_docs[text_order]
        row_indices = shard.owners[positions[first]]
        return _build_shuffle_rows(
            "bucket",
            (low[first] >> 32) % self.n_buckets,
            "shard",
            shard.number,
            high=high[first],
            low=low[first].astype(np.int32),
            doc_id=shard.ids[row_indices],
            origin=shard.words.offsets[row_indices].astype(np.int32),
            place=positions[first].astype(np.int32),
            in_several=in_multiple_docs,
        )

    def cut(self, rows: pa.Table, sources: pa.Table) -> pa.Table:
        """Merge windows that have an earlier source into spans and remove them from the texts."""
        shard = _Shard(rows)
        positions, source_ids, source_starts = self._repeated_runs(shard, sources)
        row_indices = shard.owners[positions]
        ordinals = np.arange(len(positions))
        span_starts = _find_group_starts(
            row_indices, positions - ordinals, source_ids, source_starts - ordinals
        )
        lengths = np.diff(span_starts, append=len(positions)) + self.min_words - 1
        repeats = pa.StructArray.from_arrays(
            [
                shard.starts(positions[span_starts]),
                lengths,
                source_ids[span_starts],
                source_starts[span_starts],
            ],
            ["start", "length", "source_id", "source_start"],
        )
        repeat_offsets = np.searchsorted(
            row_indices[span_starts], np.arange(len(shard.ids) + 1)
        ).astype(np.int32)

        remove_mask = np.zeros(len(shard.owners), bool)
        for shift in range(self.min_words):
            remove_mask[positions + shift] = True
        n_removed = np.bincount(shard.owners[remove_mask], minlength=len(shard.ids))
        texts = shard.rows["text"].cast(pa.binary()).to_pylist()
        offsets = shard.words.offsets
        for row in np.flatnonzero(n_removed):
            texts[row] = _remove_words(
                texts[row], remove_mask[offsets[row] : offsets[row + 1]]
            )
        return pa.table(
            {
                "doc_id": shard.rows["doc_id"],
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_words": shard.words.counts,
                "n_removed": n_removed,
                "copies": shard.rows["copies"],
                "repeats": pa.ListArray.from_arrays(repeat_offsets, repeats),
            }
        )

    def _probe_keys(self, shard: _Shard) -> tuple[np.ndarray, np.ndarray]:
        """Return each rolling window's position and key (bucket, 30-bit hash, zeroed flag bits)."""
        positions = shard.windows(self.block_words)
        hashes = shard.hashes(positions, self.block_words).view(np.int64)
        short_hashes = (hashes & 0xFFFFFFFF) >> FLAG_BITS << FLAG_BITS
        return positions, (((hashes >> 32) % self.n_buckets) << 32) + short_hashes

    def _repeated_runs(
        self, shard: _Shard, sources: pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Return the position, source id and source start of each window seen at a smaller id."""
        _, lookup_positions, ids, starts = _entries(
            sources, "bucket", "place", "doc_id", "start"
        )
        positions = shard.windows(self.min_words)
        high, lookup_high = (
            shard.hashes(pos, self.min_words) for pos in (positions, lookup_positions)
        )
        is_candidate = _lookup_indices(high, lookup_high) >= 0
        positions, high = positions[is_candidate], high[is_candidate]
        low, lookup_low = (
            shard.hashes(pos, self.min_words, half=1)
            for pos in (positions, lookup_positions)
        )
        match_indices = _lookup_indices(
            _to_binary128(high, low), _to_binary128(lookup_high, lookup_low)
        )
        is_duplicate = (match_indices >= 0) & (
            ids[match_indices] < shard.ids[shard.owners[positions]]
        )
        match_indices = match_indices[is_duplicate]
        return (
            positions[is_duplicate],
            ids[match_indices],
            starts[match_indices].astype(np.int64),
        )


def _merge_duplicate_rows(rows: pa.Table) -> pa.Table:
    """Merge rows with the same id and text, summing `copies`. They all hash to the same shard."""
    if pc.count_distinct(rows["doc_id"], mode="all").as_py() == len(rows):
        return rows
    merged = rows.group_by(["doc_id", "text"]).aggregate([("copies", "sum")])
    return merged.rename_columns({"copies_sum": "copies"})


def _merge_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _merge_duplicate_rows(pa.table(batch)).to_batches()


def _find_anchors(bucket: pa.Table) -> pa.Table:
    """Probe one bucket of the block index and return the matching hashes for each shard."""
    shards, entries = _entries(bucket, "shard", "hashes")
    hashes = entries >> FLAG_BITS << FLAG_BITS
    block_hashes = hashes[entries & IS_BLOCK > 0]
    block_indices = _lookup_indices(hashes, block_hashes)
    hits = np.flatnonzero(block_indices >= 0)
    doc_counts = np.bincount(
        block_indices[hits], 1 + (entries[hits] & IN_SEVERAL > 0), len(block_hashes)
    )
    hits = hits[doc_counts[block_indices[hits]] > 1]
    bucket_id = bucket["bucket"][0].as_py()
    return _build_shuffle_rows(
        "shard", shards[hits], "bucket", bucket_id, hashes=hashes[hits]
    )


def _find_sources(bucket: pa.Table) -> pa.Table:
    """Return the earliest occurrence of each duplicated extension, grouped by shard."""
    shards, high, low, ids, doc_starts, positions, in_multiple_docs = _entries(
        bucket, "shard", "high", "low", "doc_id", "origin", "place", "in_several"
    )
    order, group_starts = _group_by_key(high, low)
    group_ids = np.empty_like(order)
    group_ids[order] = np.repeat(
        np.arange(len(group_starts)), np.diff(group_starts, append=len(order))
    )
    first_id = np.minimum.reduceat(ids[order], group_starts)[group_ids]
    candidate_starts = np.where(
        ids == first_id, positions - doc_starts, np.iinfo(np.int32).max
    )
    first_start = np.minimum.reduceat(candidate_starts[order], group_starts)[group_ids]
    is_duplicate = (first_id < ids) | in_multiple_docs
    return _build_shuffle_rows(
        "shard",
        shards[is_duplicate],
        "bucket",
        bucket["bucket"][0].as_py(),
        place=positions[is_duplicate],
        doc_id=first_id[is_duplicate],
        start=first_start[is_duplicate],
    )


def _remove_words(text: bytes, remove_mask: np.ndarray) -> bytes:
    """Remove the words flagged in `remove_mask`, along with their trailing whitespace."""
    data = np.frombuffer(text, np.uint8)
    in_word = (data != 32) & ((data < 9) | (data > 13))
    word_starts = np.flatnonzero(np.diff(in_word, prepend=False))[::2]
    byte_mask = np.repeat(
        np.append(False, remove_mask), np.diff(word_starts, prepend=0, append=len(data))
    )
    return data[~byte_mask].tobytes()


def _build_shuffle_rows(
    target_col: str,
    targets: np.ndarray,
    sender_col: str,
    sender_id: int,
    **columns: np.ndarray
) -> pa.Table:
    """Build one row per target shard or bucket, with its entries collected into arrays."""
    order = np.argsort(targets, kind="stable")
    group_starts = _find_group_starts(targets[order])
    offsets = np.append(group_starts, len(order)).astype(np.int32)
    arrays = {
        name: pa.ListArray.from_arrays(offsets, pa.array(values[order]))
        for name, values in columns.items()
    }
    return pa.table(
        {
            target_col: targets[order[group_starts]],
            sender_col: np.full(len(group_starts), sender_id),
            **arrays,
        }
    )


def _entries(
    shuffle_rows: pa.Table, sender_col: str, *array_cols: str
) -> list[np.ndarray]:
    """Flatten shuffle rows into each entry's sender id, followed by the given array columns."""
    sizes = pc.list_value_length(shuffle_rows[array_cols[0]]).to_numpy()
    columns = [pc.list_flatten(shuffle_rows[name]).to_numpy() for name in array_cols]
    return [np.repeat(shuffle_rows[sender_col].to_numpy(), sizes), *columns]


def _group_by_key(
    key: np.ndarray, *extra_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sort order that groups equal keys, and each group's start index in that order."""
    order = np.argsort(key)
    group_starts = _find_group_starts(key[order])
    if extra_keys and len(
        _find_group_starts(key[order], *[k[order] for k in extra_keys])
    ) > len(group_starts):
        order = np.lexsort([key, *extra_keys])
        group_starts = _find_group_starts(key[order], *[k[order] for k in extra_keys])
    return order, group_starts


def _find_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index where any column differs from the previous row."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def _lookup_indices(
    values: np.ndarray | pa.Array, lookup: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the first index of each value in `lookup`, or -1 if it is missing."""
    return pc.index_in(values, value_set=pa.array(lookup)).fill_null(-1).to_numpy()


def _to_binary128(high: np.ndarray, low: np.ndarray) -> pa.Array:
    data = pa.py_buffer(np.column_stack([high, low]))
    return pa.Array.from_buffers(pa.binary(16), len(high), [None, data])
