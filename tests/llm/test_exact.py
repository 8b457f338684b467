"""Tests for exact deduplication and its persistent digest index."""

from collections import Counter

import pytest

from tests.builders import get_parquet_mtimes
from tests.compare import assert_matches_sql, get_physical_plan
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tripstrata.llm import queries
from tripstrata.llm.exact import DigestIndex, filter_unindexed
from tripstrata.sql import load_sql


def collect_dedup_decisions(decisions_df) -> Counter:
    return Counter(
        map(
            tuple,
            decisions_df.select("doc_id", "keep_id", "group_size", "kept").collect(),
        )
    )


def test_query_matches_reference_sql(spark, typical_dir):
    sql = load_sql(queries, "exact_copies")
    assert_matches_sql(queries.exact_copies(spark, typical_dir), sql, typical_dir)


def test_keeps_longest_duplicate_and_breaks_ties_by_id(spark, tmp_path):
    rows = [
        (1, "ab"),
        (2, "a b"),
        (3, "a\tb"),
        (4, "a b"),
        (5, "AB"),
        *make_edge_case_rows(),
    ]
    decisions_df = DigestIndex(spark, str(tmp_path)).add(
        documents(spark, rows), "first"
    )
    unique = [(n, n, 1, True) for n in (4, 5, 903, 904, 905, 906, 908, 908, None, -5)]
    blank = [(n, 902, 4, n == 902) for n in (900, 901, 902, None)]
    duplicates = [(907, 907, 3, True), (907, 907, 3, False), (None, 907, 3, False)]
    whitespace_variants = [(n, 2, 3, n == 2) for n in (1, 2, 3)]
    assert collect_dedup_decisions(decisions_df) == Counter(
        unique + blank + duplicates + whitespace_variants
    )
    assert "Python" not in get_physical_plan(decisions_df)


def test_deduplicate_preserves_columns_and_removes_duplicates(spark, tmp_path):
    docs = documents(spark, make_edge_case_rows())
    deduplicated_df = DigestIndex(spark, str(tmp_path)).deduplicate(docs, "first")
    assert deduplicated_df.columns == docs.columns
    expected = [902, 903, 904, 905, 906, 907, 908, 908, None, -5]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)


def test_later_batches_deduplicate_against_index_idempotently(spark, tmp_path):
    first_batch = documents(spark, [(10, "old"), (11, "other")])
    second_batch = documents(spark, [(1, "o l d"), (2, "old"), (3, "new"), (4, "new")])
    DigestIndex(spark, str(tmp_path), n_buckets=3).add(first_batch, "monday")
    reopened_index = DigestIndex(spark, str(tmp_path), n_buckets=99)
    expected = Counter(
        [(1, 10, 2, False), (2, 10, 2, False), (3, 3, 2, True), (4, 3, 2, False)]
    )
    assert reopened_index.n_buckets == 3
    assert (
        collect_dedup_decisions(reopened_index.add(second_batch, "tuesday")) == expected
    )
    assert (
        collect_dedup_decisions(reopened_index.add(second_batch, "tuesday")) == expected
    )
    assert spark.read.parquet(reopened_index.folder).count() == 3
    assert not [
        t for t in spark.catalog.listTables() if t.name.startswith("digest_index")
    ]


def test_compaction_writes_one_file_per_bucket_and_preserves_dedup_decisions(
    spark, tmp_path
):
    index = DigestIndex(spark, str(tmp_path / "old"), n_buckets=2)
    for first_id in (0, 30):
        rows = [(n, generate_text(n, 5)) for n in range(first_id, first_id + 30)]
        index.add(documents(spark, rows), f"from {first_id}")
    original_mtimes = get_parquet_mtimes(index.folder)
    compacted_index = index.compacted(str(tmp_path / "new"), n_buckets=3)
    assert (
        len(original_mtimes),
        len(get_parquet_mtimes(compacted_index.folder)),
        compacted_index.n_buckets,
    ) == (4, 3, 3)
    assert get_parquet_mtimes(index.folder) == original_mtimes
    next_batch = documents(spark, [(100 + n, generate_text(n, 5)) for n in range(61)])
    expected = [(100 + n, n, 1, False) for n in range(60)] + [(160, 160, 1, True)]
    assert collect_dedup_decisions(compacted_index.add(next_batch, "later")) == Counter(
        expected
    )
    with pytest.raises(FileExistsError):
        index.compacted(str(tmp_path / "new"))


def test_sort_merge_join_does_not_shuffle_bucketed_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    decisions_df = index.add(
        documents(spark, [(n, generate_text(n, 5)) for n in range(50)]), "first"
    )
    probe_df = spark.range(20).selectExpr("unhex(sha2(string(id), 256)) AS digest")
    with index.table() as table_name:
        plan = get_physical_plan(filter_unindexed(probe_df, spark.table(table_name)))
        assert filter_unindexed(decisions_df, spark.table(table_name)).isEmpty()
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        DigestIndex(spark, str(tmp_path))
        .deduplicate(documents(spark, []), "none")
        .isEmpty()
    )
