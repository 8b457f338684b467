"""Tests comparing connected components, near-duplicate groups and PageRank with brute force."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest

from tests.builders import (
    seconds_after_noon,
    make_dataframe,
    make_trip_records,
    read_rows,
    records,
    trip,
)
from tests.compare import get_physical_plan
from tripstrata.layout import RECORD_SCHEMA, ROUTE_COLUMNS
from tripstrata.operators.components import with_connected_component
from tripstrata.operators.pagerank import page_rank
from tripstrata.quality.duplicates import group_near_duplicates, near_duplicate_groups
from tripstrata.reports.networks import find_base_networks, zone_flow_rank
from tripstrata.runtime.workspace import checkpoint
from tripstrata.sources.tables import create_metadata_df


def brute_force_components(nodes, edges) -> dict:
    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    labels = {}
    for start in sorted(nodes):
        frontier = {start} - labels.keys()
        while frontier:
            labels.update(dict.fromkeys(frontier, start))
            frontier = {
                n for node in frontier for n in neighbours[node] if n not in labels
            }
    return labels


def brute_force_groups(rows: list[dict]) -> list[tuple]:
    key_columns = ("dispatching_base_num", *ROUTE_COLUMNS)
    time_columns = ("pickup_datetime", "dropoff_datetime")
    trips_by_key = defaultdict(list)
    for row in rows:
        if all(row[name] is not None for name in key_columns + time_columns):
            trips_by_key[tuple(row[name] for name in key_columns)].append(row)
    edges = [
        (a["record_id"], b["record_id"])
        for candidates in trips_by_key.values()
        for a, b in combinations(candidates, 2)
        if all(abs(a[name] - b[name]) <= timedelta(seconds=30) for name in time_columns)
    ]
    labels = brute_force_components({node for edge in edges for node in edge}, edges)
    sizes = Counter(labels.values())
    return sorted((node, label, sizes[label]) for node, label in labels.items())


def solve_page_rank(weights: dict[tuple, int]) -> dict:
    nodes = sorted({node for edge in weights for node in edge})
    node_index = {node: index for index, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        transitions[node_index[target], node_index[source]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * transitions / transitions.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15) / len(nodes))
        )
    )


def test_connected_components_handle_long_chain_hub_and_isolated_nodes(
    spark, spread_out
):
    chain = random.Random(5).sample(range(1000), 150)
    edges = [*zip(chain, chain[1:]), *[(5000, leaf) for leaf in range(2000, 2200)]]
    edges += [(7000, 7000), (7001, 7002), (7002, 7001)]
    nodes = {node for edge in edges for node in edge} | {-1}
    components_df = with_connected_component(
        create_metadata_df(spark, [(node,) for node in nodes], "node bigint"),
        "node",
        create_metadata_df(spark, [*edges, (7000, None)], "a bigint, b bigint"),
        "label",
    )
    assert sorted(components_df.collect()) == sorted(
        brute_force_components(nodes, edges).items()
    )


def test_base_networks_normalize_codes_and_order_by_code_point(spark):
    pairs = [
        (" b2 ", "B1"),
        ("B2", "b3"),
        ("B4", " "),
        (None, "B5"),
        ("😀", "～"),
        ("", None),
    ]
    trips = [trip(dispatching_base_num=a, originating_base_num=b) for a, b in pairs]
    assert sorted(find_base_networks(make_dataframe(spark, trips)).collect()) == [
        ("B1", "B1", 3),
        ("B2", "B1", 3),
        ("B3", "B1", 3),
        ("B4", "B4", 1),
        ("B5", "B5", 1),
        ("～", "～", 2),
        ("😀", "～", 2),
    ]


def test_near_duplicates_match_pairwise_comparison(spark, data_dir):
    expected = brute_force_groups(read_rows(data_dir, "trips"))
    assert sorted(near_duplicate_groups(spark, data_dir).collect()) == expected


def test_near_duplicates_with_densely_clustered_timestamps(spark, spread_out):
    rng = random.Random(6)
    trips = make_trip_records(
        [
            trip(
                pickup_datetime=seconds_after_noon(rng.randrange(900)),
                dropoff_datetime=seconds_after_noon(rng.randrange(900)),
            )
            for _ in range(700)
        ]
    )
    groups_df = group_near_duplicates(make_dataframe(spark, trips, RECORD_SCHEMA))
    assert sorted(groups_df.collect()) == brute_force_groups(trips)


def test_near_duplicate_threshold_is_thirty_seconds_inclusive(spark):
    offsets = [(0, 0), (30, -30), (60, 0), (90.000001, 0), (0, 30.000001)]
    trips = [
        trip(
            pickup_datetime=seconds_after_noon(x),
            dropoff_datetime=seconds_after_noon(900 + y),
        )
        for x, y in offsets
    ]
    groups_df = group_near_duplicates(
        records(spark, trips + [trip(pulocationid=None)] * 2)
    )
    assert sorted(groups_df.collect()) == [(0, 0, 3), (1, 0, 3), (2, 0, 3)]


def test_zone_ranks_match_linear_system_solution(spark, data_dir):
    routes = [
        tuple(row[name] for name in ROUTE_COLUMNS)
        for row in read_rows(data_dir, "trips")
    ]
    routes = [route for route in routes if None not in route]
    pickups = Counter(a for a, _ in routes)
    dropoffs = Counter(b for _, b in routes)
    ranked = zone_flow_rank(spark, data_dir).collect()
    expected = solve_page_rank(Counter(routes))
    assert {r.location_id: r.score for r in ranked} == pytest.approx(
        expected, abs=1e-12
    )
    assert all((r.n_out, r.n_in) == (pickups[r[0]], dropoffs[r[0]]) for r in ranked)


def test_page_rank_converges_on_slowly_mixing_graph(spark):
    # The graph includes an absorbing self-loop, a dangling node and a node with no incoming edges.
    weights = {
        (1, 2): 1,
        (2, 3): 1,
        (3, 1): 1,
        (2, 4): 30,
        (4, 4): 1,
        (3, 5): 50,
        (6, 1): 2,
    }
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = create_metadata_df(
        spark, rows, "source bigint, target bigint, weight bigint"
    )
    scores_df = page_rank(edges_df, tolerance=1e-6)
    assert dict(scores_df.collect()) == pytest.approx(
        solve_page_rank(weights), abs=1e-6
    )


def test_graph_iterations_use_distributed_joins_and_aggregations(
    spark, spread_out, monkeypatch
):
    plans = []

    def record_plan_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return checkpoint(df)

    for module in ("components", "pagerank"):
        monkeypatch.setattr(
            f"tripstrata.operators.{module}.checkpoint", record_plan_and_checkpoint
        )
    edges_df = spark.range(3).selectExpr(
        "id AS source", "id + 1 AS target", "1L AS weight"
    )
    with_connected_component(
        edges_df.select("source"), "source", edges_df.drop("weight"), "label"
    )
    n_component_steps = len(plans)
    page_rank(edges_df, tolerance=0.1)
    for plan in (plans[n_component_steps - 1], plans[-1]):
        assert "Join" in plan and "HashAggregate" in plan and "hashpartitioning" in plan
    for single_task_marker in ("Arrow", "Python", "Coalesce", "SinglePartition"):
        assert not any(single_task_marker in plan for plan in plans)
