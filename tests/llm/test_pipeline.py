"""End-to-end tests of the five-stage pipeline on a synthetic corpus with injected bad records."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    SYLLABLES,
    make_benchmark_df,
    count_gapless_sequences,
    documents,
    generate_text,
)
from tripstrata.runtime.workspace import materialize


def test_each_stage_removes_only_its_target_rows(spark, tmp_path):
    benchmark_text = generate_text(800, 30)
    make_benchmark_df(spark, [(1, benchmark_text)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    clean_rows = [
        (n, generate_text(n, 120, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 30)
    ]
    clean_rows += [
        (100, generate_text(100, 3000), None),
        (None, generate_text(101, 50), "en"),
    ]
    bad_rows_by_stage = [
        [(200, None, "en"), (201, "", None), (202, "1 2 3", "de")],
        [clean_rows[0], (210, clean_rows[1][1].replace(" ", "\n"), "de")],
        [(220, generate_text(100, 3001), "en")],
        [(230, f"{generate_text(230, 40)} {benchmark_text}", "en")],
    ]
    rows = clean_rows + [row for bad_rows in bad_rows_by_stage for row in bad_rows]
    docs_df = documents(spark, rows, ", lang string")
    columns = docs_df.columns
    remaining = Counter(rows)
    for (name, stage), bad_rows in zip(corpus_pipeline.STAGES, bad_rows_by_stage):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        remaining -= Counter(bad_rows)
        assert docs_df.columns == columns
        assert Counter(row[:3] for row in docs_df.collect()) == remaining, name
    pieces = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path)).collect()
    assert {row.doc_id for row in pieces} == {row[0] for row in clean_rows}
    assert count_gapless_sequences(pieces, 2048) < len(clean_rows) / 2


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    calls, output_dir = [], tmp_path / "output"

    def make_stage(name: str, condition: str) -> tuple:
        def apply(spark, docs_df, sf_dir):
            calls.append(name)
            return docs_df.filter(condition)

        return name, apply

    def run_pipeline(condition: str) -> list[int]:
        stages = [make_stage("first", "doc_id > 0"), make_stage("second", condition)]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        result_df = corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
        return sorted(row.doc_id for row in result_df.collect())

    docs_df = documents(spark, [(n, "text") for n in range(5)])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(Exception, match="stopped"):
        run_pipeline("isnull(assert_true(doc_id < 4, 'stopped'))")
    assert [path.name for path in output_dir.iterdir()] == ["first"]
    assert run_pipeline("doc_id < 4") == run_pipeline("doc_id < 4") == [1, 2, 3]
    assert calls == ["first", "second", "second"]


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    make_benchmark_df(spark, []).write.parquet(str(tmp_path / "benchmark.parquet"))
    documents(spark, [], ", lang string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
