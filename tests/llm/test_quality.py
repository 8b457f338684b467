"""Tests for the quality classifier, including its accuracy on held-out documents."""

import numpy as np

from tests.builders import read_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tripstrata.llm import queries
from tripstrata.llm.quality import fit_quality_model
from tripstrata.llm.training import sample_ids
from tripstrata.sources.tables import create_metadata_df


def make_labels_df(spark, rows):
    return add_conflicting_columns(
        create_metadata_df(spark, rows, "doc_id bigint, quality int")
    )


def generate_spam_text(seed: int) -> str:
    """Generate deliberately corrupted text to use as a low-quality example."""
    return generate_text(seed, 40).upper().replace(" ", "!!! ")


def test_query_is_accurate_on_held_out_documents_for_both_labels(spark, large_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(large_dir, "labels")
    }
    result = queries.quality_scores(spark, large_dir).collect()
    assert len(result) == len(read_rows(large_dir, "documents"))
    for label in (0, 1):
        predictions = [
            r.predicted
            for r in result
            if r.held_out and true_labels.get(r.doc_id) == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0


def test_training_and_scoring_handle_edge_case_rows(spark):
    rows = [
        (n, generate_text(n, 40) if n % 2 else generate_spam_text(n))
        for n in range(160)
    ] + make_edge_case_rows()
    labels = [(n, n % 2) for n in range(120)]
    labels += [
        (1, 1),
        (900, 1),
        (903, None),
        (None, 0),
        (907, 0),
        (907, 1),
        (908, 1),
        (5000, 0),
    ]
    docs_df = documents(spark, rows)
    model = fit_quality_model(docs_df, make_labels_df(spark, labels))
    scored_rows = model.score(docs_df).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert all((scores[n] >= 0.5) == n % 2 for n in range(120, 160))
    assert scores[900] == scores[901] == scores[902]

    retrained_model = fit_quality_model(
        docs_df.repartition(5), make_labels_df(spark, labels[::-1])
    )
    np.testing.assert_allclose(retrained_model.weights, model.weights, atol=1e-5)


def test_empty_training_set_gives_neutral_scores(spark):
    model = fit_quality_model(documents(spark, []), make_labels_df(spark, []))
    assert model.score(documents(spark, [(1, "word")])).collect() == [(1, 0.5)]
    assert model.score(documents(spark, [])).isEmpty()


def test_training_sample_size_is_capped_per_group(spark):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id < 5, 'rare', 'common') AS lang"
    )
    counts_df = sample_ids(docs_df, 40, within=["lang"]).groupBy("lang").count()
    assert dict(counts_df.collect()) == {"rare": 5, "common": 40}
