"""Tokenise documents and split them into pieces that fit in a training sequence."""

import os
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tripstrata.llm.words import map_texts, split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
ID_BYTES = 4
MAX_KNOWN_WORDS = 1_500_000
WORDS_PER_CALL = 64
WORD_SEPARATOR = " ~ "


def tokenize_into_pieces(
    docs: DataFrame, max_tokens: int, tokenizer_file: str | None = None, eos_id: int = 0
) -> DataFrame:
    """Tokenise each row's full `text`, append `eos_id`, and split it every `max_tokens` tokens.

    Null or empty text yields one piece containing only `eos_id`. Duplicate rows are tokenised
    separately, a null `doc_id` is passed through, and other columns are ignored.

    Args:
        tokenizer_file: path to a `tokenizers` JSON file on the driver. Defaults to
            `DEFAULT_TOKENIZER` in the directory set by the `TOKENIZER_DIR` environment variable.

    Returns:
        `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and `ids`
        as little-endian unsigned 32-bit integers.
    """
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenize_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        # Workers reuse the broadcast value across tasks, which preserves the encoder's word cache.
        if "encoder" not in (worker_state := broadcast_state.value):
            # Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = Encoder(
                Tokenizer.from_str(worker_state["definition"])
            )
        ids, offsets = worker_state["encoder"].encode(chunk["text"])
        ids_with_eos = np.insert(ids, offsets[1:], eos_id)
        return _split_into_pieces(
            chunk["doc_id"], ids_with_eos, np.diff(offsets) + 1, max_tokens
        )

    return map_texts(
        docs.select(col("doc_id").cast("long"), "text"), tokenize_chunk, PIECE_SCHEMA
    )


class Encoder:
    """A text encoder that caches token ids per word if the tokenizer discards whitespace."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self.known_words = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.list_(pa.uint32()))
        self.separator = self._ids(WORD_SEPARATOR)
        sample_text = " It's  one,\ttwo .\n\n3 4\r\n\x0bé\x0c(x) "
        per_word_ids = [
            token for word in sample_text.split() for token in self._ids(word)
        ]
        self.by_word = (
            self._ids(sample_text) == per_word_ids and len(self.separator) == 1
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of the text boundaries."""
        if not self.by_word:
            id_lists = pa.array(
                map(self._ids, texts.fill_null("").to_pylist()), self.known_ids.type
            )
            return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()
        words = split_words(texts)
        id_lists = self._look_up(words.vocabulary.cast(pa.string())).take(words.codes)
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()[words.offsets]

    def _look_up(self, vocabulary: pa.Array) -> pa.Array:
        if len(self.known_words) > MAX_KNOWN_WORDS:
            # Evict the newest entries, since words seen first tend to be the most frequent.
            self.known_words = self.known_words[: MAX_KNOWN_WORDS // 2]
            self.known_ids = self.known_ids[: MAX_KNOWN_WORDS // 2]
        vocab_indices = (
            pc.index_in(self.known_words, vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        new_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known_words) + np.arange(
            len(new_words)
        )
        self.known_words, self.known_ids = (
            pa.concat_arrays([self.known_words, new_words]),
            pa.concat_arrays([self.known_ids, self._encode_words(new_words)]),
        )
        return self.known_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in delimited batches, as per-call overhead rivals the cost of one word."""
        ids, lengths = [np.empty(0, np.uint32)], [[0]]
        for batch in batched(words.to_numpy(zero_copy_only=False), WORDS_PER_CALL):
            batch_ids = np.array(
                self._ids(WORD_SEPARATOR.join([*batch, ""])), np.uint32
            )
            word_ends = np.flatnonzero(batch_ids == self.separator[0])
            if len(word_ends) == len(batch):
                ids.append(batch_ids[batch_ids != self.separator[0]])
                lengths.append(word_ends - np.append(0, word_ends[:-1] + 1))
            else:
                per_word_ids = [np.array(self._ids(word), np.uint32) for word in batch]
                ids += per_word_ids
                lengths.append([len(token_ids) for token_ids in per_word_ids])
        offsets = np.cumsum(np.concatenate(lengths), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids))

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-lengths // max_tokens)
    row_indices = np.repeat(np.arange(len(lengths)), n_pieces)
    piece_indices = (
        np.arange(len(row_indices)) - (np.cumsum(n_pieces) - n_pieces)[row_indices]
    )
    sizes = np.minimum(lengths[row_indices] - piece_indices * max_tokens, max_tokens)
    offsets = (ID_BYTES * np.cumsum(np.append(0, sizes))).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": sizes,
            "ids": pa.Array.from_buffers(pa.binary(), len(sizes), buffers),
        }
    )
