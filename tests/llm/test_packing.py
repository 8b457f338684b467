"""Tests for tokenisation, best-fit bin packing and lower bounds on the bin count."""

import os
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import read_rows
from tests.llm.corpus import (
    count_gapless_sequences,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tripstrata.llm import queries
from tripstrata.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    lower_bound,
    pack,
)
from tripstrata.llm.tokens import DEFAULT_TOKENIZER, Encoder, tokenize_into_pieces
from tripstrata.sources.tables import create_metadata_df


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(
    rows: list[tuple], max_tokens: int, name: str = DEFAULT_TOKENIZER
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            piece_tokens = token_ids[start : start + max_tokens]
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return pieces


@cache
def fewest_bins(
    lengths: tuple[int, ...], capacity: int, rooms: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(rooms)
    states = [
        (*rooms[:i], free_space - lengths[0], *rooms[i + 1 :])
        for i, free_space in enumerate(rooms)
    ]
    states = [state for state in states if min(state) >= 0] + [
        (*rooms, capacity - lengths[0])
    ]
    return min(
        fewest_bins(lengths[1:], capacity, tuple(sorted(state))) for state in states
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 20), min_size=1, max_size=8), st.integers(20, 23))
def test_optimum_is_between_lower_bound_and_best_fit(lengths, capacity):
    bin_ids, _ = best_fit_decreasing(np.array(lengths), capacity)
    bound = lower_bound(np.array(lengths), capacity)
    optimum = fewest_bins(tuple(lengths), capacity)
    assert sum(lengths) / capacity <= bound <= optimum <= max(bin_ids) + 1


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.array([51] * 10), 100) == 10
    assert lower_bound(np.array([34] * 10), 100) == 5
    assert lower_bound(np.array([70] * 6 + [35] * 6), 100) == 9


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenisation(spark, name):
    rows = [
        *make_edge_case_rows(),
        (1, "é ́x ΟΔΟΣ it's<|endoftext|>A  b\x85c 's ~ a~b"),
    ]
    pieces = tokenize_into_pieces(
        documents(spark, rows), 500, get_tokenizer_path(name)
    ).collect()
    assert Counter(map(tuple, pieces)) == Counter(expected_pieces(rows, 500, name))


def test_encoding_is_consistent_after_cache_eviction(monkeypatch):
    monkeypatch.setattr("tripstrata.llm.tokens.MAX_KNOWN_WORDS", 50)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encoder = Encoder(tokenizer)
    for text in (generate_text(seed, 80) for seed in range(5)):
        token_ids, _ = encoder.encode(pa.array([text]))
        assert encoder.by_word and list(token_ids) == tokenizer.encode(text).ids


def test_query_packs_all_pieces_near_optimally(spark, typical_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(typical_dir, "documents")]
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows, 2048)
    ]
    result = queries.packed_pieces(spark, typical_dir).collect()
    assert sorted(row[:5] for row in result) == sorted(expected)
    bound = lower_bound(np.array([row.length for row in result]), 2048)
    assert count_gapless_sequences(result, 2048) <= bound + 1


def test_repacking_across_small_partitions_reduces_bin_count(spark):
    rng = random.Random(2)
    rows = [(rng.randint(1, 100), "x", "y") for _ in range(1500)] + [(None, "x", "y")]
    pieces_df = create_metadata_df(
        spark, rows, "length int, item string, offset string"
    )
    packing = pack(pieces_df, capacity=100, max_partition_pieces=60)
    placements = packing.placements.collect()
    certificates = packing.certificates.collect()
    assert Counter(row[:2] for row in placements) == Counter(row[:2] for row in rows)
    assert all(
        row.lower_bound <= row.n_bins and row.bins_saved >= 0 for row in certificates
    )
    n_initial_bins = sum(row.n_bins for row in certificates if row.attempt == 0)
    n_saved = sum(row.bins_saved for row in certificates if row.attempt > 0)
    n_full = sum(row[0] == 100 for row in rows)
    assert (
        n_saved > 0
        and count_gapless_sequences(placements, 100)
        == n_full + n_initial_bins - n_saved
    )


def test_sequences_contain_pieces_at_assigned_offsets(spark):
    rows = [row for row in make_edge_case_rows() if len(row[1] or "") < 1000]
    placements_df = pack(
        tokenize_into_pieces(documents(spark, rows), 64), capacity=64
    ).placements
    sequences = {
        row.sequence_id: row for row in assemble_sequences(placements_df).collect()
    }
    for piece in placements_df.collect():
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )


def test_empty_input_returns_empty_result(spark):
    assert pack(
        tokenize_into_pieces(documents(spark, []), 64), capacity=64
    ).placements.isEmpty()
