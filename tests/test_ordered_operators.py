"""Tests for row numbering, running totals, quantiles, gaps and sampling against plain Python."""

import random
import statistics
from collections import Counter
from itertools import groupby
from math import ceil

import pytest
from pyspark.sql.functions import expr, lit, xxhash64

from tripstrata.operators.id_sets import find_gaps, find_id_ranges
from tripstrata.operators.numbering import (
    MAX_BLOCK_BITS,
    MIN_BLOCK_BITS,
    block_bits_for_writing,
    with_row_number,
)
from tripstrata.operators.quantiles import (
    build_histogram,
    medians,
    percentile_rank,
    values_at_ranks,
)
from tripstrata.operators.running import magnitude_block, with_running_aggregates
from tripstrata.operators.sampling import draw_sample
from tripstrata.sources.tables import create_metadata_df

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def scattered_ids() -> list[tuple[str | None, int]]:
    rng = random.Random(1)
    ids = {
        -(2**63),
        2**63 - 1,
        *range(-300, 900, 2),
        *(rng.getrandbits(63) for _ in range(300)),
    }
    return [(rng.choice(["hot", "hot", "cold", None]), record_id) for record_id in ids]


def expected_positions(rows) -> dict[int, int]:
    ids_by_group = {
        group: sorted(i for g, i in rows if g == group)
        for group in {g for g, _ in rows}
    }
    return {
        record_id: position
        for ids in ids_by_group.values()
        for position, record_id in enumerate(ids)
    }


@pytest.mark.parametrize("block_bits", [3, 16])
def test_row_numbers_are_consecutive_within_each_group(
    spark, scattered_ids, block_bits
):
    df = create_metadata_df(spark, scattered_ids, "g string, id bigint").repartition(5)
    numbered_df = with_row_number(
        df, "n", id_column="id", within=["g"], block_bits=block_bits
    )
    assert sorted(numbered_df.select("id", "n").collect()) == sorted(
        expected_positions(scattered_ids).items()
    )


def test_subset_gets_row_numbers_from_full_table(spark, scattered_ids):
    df = create_metadata_df(spark, scattered_ids, "g string, id bigint")
    subset_df = create_metadata_df(spark, scattered_ids[::50], "g string, id bigint")
    numbered_df = with_row_number(
        df, "n", id_column="id", within=["g"], block_bits=3, only=subset_df
    )
    expected = expected_positions(scattered_ids)
    assert sorted((r.id, r.n) for r in numbered_df.collect()) == sorted(
        (record_id, expected[record_id]) for _, record_id in scattered_ids[::50]
    )


def test_row_numbers_are_ordered_by_section_then_id(spark):
    df = create_metadata_df(
        spark, [(1, 5), (0, 2**60), (1, -3), (0, 5)], "section int, id bigint"
    )
    numbered_df = with_row_number(
        df, "n", id_column="id", sections=["section"], reused=True
    )
    assert sorted(numbered_df.collect()) == [
        (0, 5, 0),
        (0, 2**60, 1),
        (1, -3, 2),
        (1, 5, 3),
    ]


def test_block_size_scales_with_row_count_within_bounds():
    assert block_bits_for_writing(0, 8) == MIN_BLOCK_BITS
    assert MIN_BLOCK_BITS < block_bits_for_writing(20_000_000, 8) < MAX_BLOCK_BITS
    assert block_bits_for_writing(10**12, 4000) == MAX_BLOCK_BITS


def test_running_totals_accumulate_across_magnitude_blocks(spark):
    rng = random.Random(2)
    values = {
        0.0,
        5e-324,
        -5e-324,
        1.7e308,
        -1.7e308,
        *(1 + step * 1e-15 for step in range(50)),
    }
    values |= {rng.uniform(-1, 1) * 10 ** rng.randint(-20, 20) for _ in range(300)}
    rows = [(value, rng.randint(1, 9)) for value in values]
    df = create_metadata_df(spark, rows, "x double, n bigint").withColumn(
        "block", magnitude_block("x")
    )
    totals = with_running_aggregates(
        df, {"below": "n"}, within=[], blocks=["block"], order_by="x"
    )
    assert sorted((r.x, r.below or 0) for r in totals.collect()) == [
        (value, sum(n for x, n in rows if x < value)) for value in sorted(values)
    ]


def test_quantiles_are_exact(spark):
    rng = random.Random(3)
    groups = {
        "spread": [rng.gauss(0, 100) for _ in range(1000)],
        "tied": [7.0] * 500 + [rng.choice([1.0, 7.001, 9.0]) for _ in range(101)],
        "far apart": [-1e300, 1e300],
        None: [4.0],
    }
    rows = [(name, x) for name, values in groups.items() for x in [*values, None]]
    rows.append(("void", None))
    histogram = build_histogram(
        create_metadata_df(spark, rows, "g string, x double"), ["g", "x"]
    )

    actual = {
        r.g: (r.n_rows, r.median)
        for r in medians(histogram, "x", within=["g"]).collect()
    }
    expected = {
        name: (len(xs) + 1, statistics.median(xs)) for name, xs in groups.items()
    }
    assert actual == expected | {"void": (1, None)}

    ranks = {f"p{percent}": percentile_rank(percent) for percent in (0, 1, 90, 100)}
    for row in (
        values_at_ranks(histogram, "x", ranks, within=["g"])
        .filter("n_values > 0")
        .collect()
    ):
        sorted_values = sorted(groups[row.g])
        for percent in (0, 1, 90, 100):
            assert (
                row[f"p{percent}"]
                == sorted_values[max(ceil(len(sorted_values) * percent / 100), 1) - 1]
            )


def test_find_gaps_returns_missing_id_ranges(spark):
    rng = random.Random(4)
    ids_by_group = {
        "complete": set(range(400)),
        "word edges": set(range(400)) - {0, 63, 64, 127, 192, 399},
        "alternating": set(range(0, 400, 2)),
        "random": set(rng.sample(range(400), 120)),
        "absent": set(),
    }
    rows = [(name, i) for name, ids in ids_by_group.items() for i in [*ids, *ids, -1]]
    id_ranges = find_id_ranges(
        create_metadata_df(spark, rows, "g string, id bigint"), "id", ["g"]
    )
    max_ids = create_metadata_df(
        spark, [(name, 399) for name in ids_by_group], "g string, max_id bigint"
    )

    expected = []
    for name, ids in ids_by_group.items():
        gaps = [
            list(run)
            for is_present, run in groupby(range(400), ids.__contains__)
            if not is_present
        ]
        expected += [(name, gap[0], gap[-1], len(gap)) for gap in gaps]
    assert sorted(find_gaps(id_ranges, max_ids, ["g"]).collect()) == sorted(expected)


def test_find_gaps_handles_max_bigint_id(spark):
    max_id = 2**63 - 1
    id_ranges = find_id_ranges(
        create_metadata_df(spark, [(0,), (max_id,)], "id bigint"), "id", []
    )
    gaps = find_gaps(
        id_ranges, create_metadata_df(spark, [(max_id,)], "max_id bigint"), []
    )
    assert gaps.collect() == [(1, max_id - 1, max_id - 1)]


@pytest.mark.parametrize("size", [0, 1, 700, 5000, 9000])
def test_sample_selects_rows_with_lowest_hashes(spark, size):
    df = spark.range(5000)
    ids_in_hash_order = [r.id for r in df.orderBy(xxhash64(lit(9), "id")).collect()]
    sample = draw_sample(df.repartition(7), size, id_column="id", seed=9).collect()
    assert sorted((r.sample_position, r.id) for r in sample) == list(
        enumerate(ids_in_hash_order[:size])
    )


def test_sample_is_uniform_and_varies_with_seed(spark):
    first_sample, second_sample = (
        {
            r.id
            for r in draw_sample(
                spark.range(100_000), 10_000, id_column="id", seed=seed
            ).collect()
        }
        for seed in (1, 2)
    )
    assert all(
        880 < n < 1120 for n in Counter(i // 10_000 for i in first_sample).values()
    )
    assert 880 < len(first_sample & second_sample) < 1120


def test_stratified_sample_draws_each_group_independently(spark):
    group_expr = expr("CASE WHEN id < 20 THEN 'few' WHEN id >= 900 THEN 'many' END")
    df = spark.range(3000).withColumn("g", group_expr)
    sample = draw_sample(df, 50, id_column="id", within=["g"]).collect()
    assert Counter((r.g, r.population) for r in sample) == {
        ("few", 20): 20,
        (None, 880): 50,
        ("many", 2100): 50,
    }
    single_group_sample = draw_sample(
        df.filter("g = 'many'"), 50, id_column="id"
    ).collect()
    assert {r.id for r in single_group_sample} == {
        r.id for r in sample if r.g == "many"
    }
