"""Test SimHash fingerprints, vantage-point search and duplicate grouping against brute force."""

import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.builders import read_rows
from tests.llm.corpus import (
    documents,
    id_sort_key,
    make_edge_case_rows,
    generate_text,
    split,
)
from tests.test_graphs import brute_force_components
from tripstrata.llm import queries, vantage
from tripstrata.llm.simhash import drop_near_duplicates, group_near_duplicates
from tripstrata.sources.tables import create_metadata_df


def fingerprint(text: str | None) -> int:
    words = split(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_close_pairs(points, max_distance: int) -> set[tuple[int, int]]:
    points = np.array(sorted(points), np.uint64)
    left, right = np.nonzero(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    )
    return set(zip(points[left].tolist(), points[right].tolist()))


def expected_groups(rows: list[tuple]) -> Counter:
    fingerprints = [fingerprint(text) for _, text in rows]
    roots = brute_force_components(
        set(fingerprints), brute_force_close_pairs(set(fingerprints), 4)
    )
    component_ids = {}
    for (doc_id, _), fp in sorted(
        zip(rows, fingerprints), key=lambda pair: id_sort_key(pair[0][0])
    ):
        component_ids.setdefault(roots[fp], doc_id)
    return Counter(
        (row[0], fp, component_ids[roots[fp]]) for row, fp in zip(rows, fingerprints)
    )


def make_clustered_points() -> np.ndarray:
    """Generate random points, neighbours at Hamming distances 1 to 6, and one dense cluster."""
    rng = np.random.default_rng(3)
    base_points = rng.integers(2**64, size=2500, dtype=np.uint64)

    def flip_bits(point, bits) -> int:
        return int(point) ^ sum(1 << int(bit) for bit in bits)

    neighbours = [
        flip_bits(p, rng.choice(64, n % 6 + 1, False))
        for n, p in enumerate(base_points[:1200])
    ]
    cluster = [flip_bits(base_points[0], rng.choice(24, 6, False)) for _ in range(900)]
    return np.unique(
        np.array(
            [*base_points.tolist(), *neighbours, *cluster, 0, 2**64 - 1], np.uint64
        )
    )


@pytest.mark.parametrize("max_distance", [1, 3, 4, 6])
def test_vp_tree_search_matches_brute_force(max_distance):
    points = make_clustered_points()
    full_metric = vantage.HammingMetric(vantage.ALL_BITS, max_distance)
    actual = {
        tuple(pair)
        for band in vantage.build_bands(max_distance)
        for pairs in vantage.find_close_pairs(points, (band, full_metric), max_distance)
        for pair in pairs.T.tolist()
    }
    assert actual == brute_force_close_pairs(points, max_distance)


def test_small_overlapping_shards_preserve_connected_components(spark):
    points = make_clustered_points()
    points_df = create_metadata_df(
        spark, [(p,) for p in points.view(np.int64).tolist()], "fingerprint bigint"
    )
    result = vantage.find_near_duplicate_edges(
        points_df, 4, max_shard_points=150
    ).collect()
    result = [[point % 2**64 for point in row] for row in result]
    edges = {tuple(sorted(endpoints)) for *endpoints, _ in result}
    star_edges = {
        (endpoint, hub) for *endpoints, hub in result for endpoint in endpoints
    }
    pairs = brute_force_close_pairs(points, 4)
    nodes = points.tolist()
    assert edges <= pairs
    assert brute_force_components(nodes, edges) == brute_force_components(nodes, pairs)
    assert brute_force_components(nodes, star_edges) == brute_force_components(
        nodes, pairs
    )


def test_query_matches_brute_force(spark, typical_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(typical_dir, "documents")]
    result = queries.simhash_components(spark, typical_dir).collect()
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in result)
    actual = Counter(
        (row.doc_id, int(row.fingerprint, 16), row.component_id) for row in result
    )
    assert actual == expected_groups(rows)


def test_handles_edge_case_rows_and_many_near_duplicates(spark):
    original = generate_text(1, 600)
    rows = [
        *make_edge_case_rows(),
        (0, original.upper()),
        *[(n, f"{original} w{n}") for n in range(1, 40)],
    ]
    docs_df = documents(spark, rows)
    expected = expected_groups(rows)
    result = group_near_duplicates(docs_df).collect()
    assert (
        Counter((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in result)
        == expected
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = Counter([0, 900, 903, 904, 905, 906, 907, 908, 908, None, -5])
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == expected_ids


def test_empty_input_returns_empty_result(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
