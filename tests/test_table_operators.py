"""Tests for table splitting, schema conformance, joins, profiling and deduplication."""

from collections import Counter
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id
from pyspark.sql.types import StructType

from tests.compare import assert_same_rows, get_physical_plan
from tripstrata.layout import CONTEXTS, TRIP_COLUMNS
from tripstrata.operators.conform import (
    SchemaMismatchError,
    compare_schemas,
    conform_to_schema,
)
from tripstrata.operators.contexts import (
    ContextMapError,
    rejoin_contexts,
    require_valid_contexts,
    split_contexts,
)
from tripstrata.operators.copies import (
    deduplicate_consistent_keys,
    latest_per_key,
    filter_unique_keys,
)
from tripstrata.operators.groups import with_group_aggregates, with_group_values
from tripstrata.operators.joins import broadcast_if_small, join_with_hot_keys
from tripstrata.operators.profile import profile_nulls
from tripstrata.sources.dataset import read_table
from tripstrata.sources.tables import create_metadata_df


@settings(max_examples=5, deadline=None, derandomize=True)
@given(columns=st.permutations(TRIP_COLUMNS), n_tables=st.integers(1, 5))
def test_split_and_rejoin_round_trips_for_any_valid_context_map(
    spark, awkward_dir, columns, n_tables
):
    trips_df = read_table(spark, awkward_dir, "trips")
    join_keys = ["record_id", "source_month"]
    contexts = {f"table{index}": columns[index::n_tables] for index in range(n_tables)}
    rejoined_df = rejoin_contexts(
        split_contexts(trips_df, join_keys, contexts), join_keys
    )
    assert_same_rows(rejoined_df.select(*trips_df.columns), trips_df)


def test_context_map_error_lists_all_invalid_columns():
    with pytest.raises(
        ContextMapError, match="a is duplicate; z is missing; b is unassigned"
    ):
        require_valid_contexts(["a", "b"], {"one": ["a", "z"], "two": ["a"]})


def test_context_validation_is_case_insensitive():
    source_columns = [name.replace("locationid", "LocationID") for name in TRIP_COLUMNS]
    require_valid_contexts(source_columns, CONTEXTS)


def test_conform_to_schema_matches_columns_by_name(spark):
    source_df = create_metadata_df(spark, [("x", 7, 2)], "note string, B int, a int")
    target_schema = StructType.fromDDL("a double, b bigint, c string")
    assert compare_schemas(source_df.schema, target_schema) == [
        ("a", "widened", "int", "double"),
        ("b", "widened", "int", "bigint"),
        ("c", "absent", None, "string"),
        ("note", "unassigned", "string", None),
    ]
    assert_same_rows(
        conform_to_schema(source_df, target_schema),
        create_metadata_df(spark, [(2.0, 7, None)], target_schema.toDDL()),
    )


def test_conform_to_schema_rejects_lossy_cast(spark):
    with pytest.raises(SchemaMismatchError, match="a is bigint, not double"):
        conform_to_schema(
            create_metadata_df(spark, [(2**60 + 1,)], "a bigint"),
            StructType.fromDDL("a double"),
        )


def test_broadcast_if_small_respects_size_threshold(spark, spread_out):
    lookup_df = spark.range(10).selectExpr("id", "repeat('x', 1000) AS text")
    for max_bytes, expect_broadcast in ((20_000, True), (5_000, False)):
        joined_df = spark.range(100).join(
            broadcast_if_small(lookup_df, max_bytes), "id"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == expect_broadcast
        assert joined_df.count() == 10


def test_hot_key_join_spreads_skewed_keys_and_matches_inner_join(spark, spread_out):
    key_counts_per_table = [
        {1: 900, 2: 1, 3: 40, 4: 1},
        {1: 1, 2: 2, 3: 30, 4: 1, 5: 99},
        {1: 1, 2: 450, 3: 1, 4: 1},
    ]
    tables = [
        create_metadata_df(
            spark,
            [(k, i // 3) for k, n in key_counts.items() for i in range(n)],
            f"k int, v{t} int",
        )
        for t, key_counts in enumerate(key_counts_per_table)
    ]
    joined_df = join_with_hot_keys(tables, ["k"], rows_per_slice=10)
    assert_same_rows(joined_df, tables[0].join(tables[1], "k").join(tables[2], "k"))
    key_partition_counts = Counter(
        joined_df.select("k", spark_partition_id()).collect()
    )
    assert max(key_partition_counts.values()) < 450


def test_null_profile_counts_nan_but_not_blanks_or_infinity(spark):
    rows = [(None, nan, "", None), (0, inf, " ", None)] + [(0, 0.0, "x", None)] * 798
    df = create_metadata_df(
        spark, rows, "`a.b` bigint, x double, text string, void string"
    )
    assert profile_nulls(df).collect() == [
        ("a.b", "bigint", 800, 1, 0.12),
        ("x", "double", 800, 1, 0.12),
        ("text", "string", 800, 0, 0.0),
        ("void", "string", 800, 800, 100.0),
    ]


def test_deduplication_strategies(spark):
    rows = [
        ("once", 1, 1.0),
        ("same", 1, nan),
        ("same", 1, nan),
        (None, 1, 5.0),
        (None, 2, None),
    ]
    schema = "k string, version int, x double"
    df = create_metadata_df(spark, rows, schema)
    assert filter_unique_keys(df, ["k"]).collect() == [rows[0]]
    assert_same_rows(
        deduplicate_consistent_keys(df, ["k"]),
        create_metadata_df(spark, rows[:2], schema),
    )
    latest_df = latest_per_key(df, ["k"], ["version"])
    assert_same_rows(latest_df, create_metadata_df(spark, [*rows[:2], rows[4]], schema))


def test_group_operators_spread_skewed_group_across_partitions(spark, spread_out):
    skewed_df = spark.range(3000).selectExpr("id", "if(id < 1500, 0, id) AS k")
    totals_df = with_group_aggregates(
        skewed_df, ["k"], {"n": (F.sum, lit(1))}, spread_by=["id"]
    )
    counts_df = skewed_df.groupBy("k").agg(count("*").alias("n"))
    for result_df in (
        totals_df,
        with_group_values(skewed_df, counts_df, ["k"], spread_by=["id"]),
    ):
        result_rows = result_df.select(
            "id", "n", spark_partition_id().alias("task")
        ).collect()
        assert [row.n for row in sorted(result_rows)] == [1500] * 1500 + [1] * 1500
        assert max(Counter(row.task for row in result_rows).values()) < 400
