"""Tokenisation of Arrow strings into NumPy arrays, for operators that process batches in tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

CHUNK_BYTES = 4 << 20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class Words(NamedTuple):
    """Dictionary-encoded words of a text batch. String operations run once, on `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def only(self, vocabulary_mask: np.ndarray) -> "Words":
        """Filter to the words whose vocabulary entry is selected by `vocabulary_mask`."""
        word_mask = vocabulary_mask[self.codes]
        offsets = self.offsets - np.searchsorted(
            np.flatnonzero(~word_mask), self.offsets
        )
        return Words(self.vocabulary, self.codes[word_mask], offsets)


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    words = Words(encoded.dictionary, encoded.indices.to_numpy(), offsets - offsets[0])
    return words.only(pc.binary_length(words.vocabulary).to_numpy() > 0)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to chunks of a DataFrame with a `text` column, limiting off-heap memory use.

    Python workers are reused across tasks, and memory they hold is unavailable to later stages, so
    unused memory is released after each chunk. If the session has no Arrow batch byte limit, this
    also sets it to the chunk size, because Spark's default suits narrow rows, not documents.
    """
    conf = df.sparkSession.conf
    if conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(ARROW_BATCH_BYTES_CONF, CHUNK_BYTES)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield func(chunk)
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches to about `CHUNK_BYTES` of `text` to bound memory. Texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // CHUNK_BYTES
        boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(chunk_ids)]
        yield from (
            batch.slice(start, end - start) for start, end in pairwise(boundaries)
        )


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their boundary offsets."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return the 128-bit hash of each string, as a (2, n) uint64 array."""
    digests = b"".join(map(xxhash.xxh3_128_digest, _to_byte_strings(values)))
    return np.ascontiguousarray(np.frombuffer(digests, "<u8").reshape(-1, 2).T)


def extend_hash(prefix_hashes: np.ndarray, next_values: np.ndarray | int) -> np.ndarray:
    """Combine each prefix hash with the next element to hash the extended sequence."""
    mixed = (prefix_hashes + next_values) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(32))


def _to_byte_strings(values: pa.Array) -> np.ndarray:
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
