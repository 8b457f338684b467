"""Test forward-backward against brute force, and language identification on held-out documents."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tests.builders import read_rows
from tests.llm.corpus import SYLLABLES, documents, make_edge_case_rows, generate_text
from tripstrata.llm import crf, queries
from tripstrata.llm.language import fit_language_model, filter_by_language


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 80, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 50)
    ]
    rows += [
        (None, generate_text(0, 9), "en"),
        (500, None, "de"),
        (501, "hello", None),
        (502, "12", "xx"),
    ]
    return fit_language_model(documents(spark, rows + rows[:3], ", lang string"))


def test_forward_backward_matches_brute_force_enumeration(monkeypatch):
    monkeypatch.setattr(crf, "LANE_WORDS", 2)
    rng = np.random.default_rng(1)
    emissions = rng.normal(size=(3, 12))
    transitions = 3 * rng.normal(size=(3, 3))
    doc_offsets = [0, 7, 8, 12]
    marginals = np.zeros((3, 12))
    transition_counts = np.zeros((3, 3))
    for positions in (np.arange(*bounds) for bounds in pairwise(doc_offsets)):
        paths = np.array(list(product(range(3), repeat=len(positions))))
        scores = emissions[paths, positions].sum(1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        for path, probability in zip(paths, np.exp(scores) / np.exp(scores).sum()):
            marginals[path, positions] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    is_doc_start = np.isin(np.arange(12), doc_offsets)
    posterior = crf.forward_backward(emissions, transitions, is_doc_start)
    np.testing.assert_allclose(posterior.marginals(), marginals, atol=1e-5)
    np.testing.assert_allclose(
        posterior.expected_transitions(is_doc_start), transition_counts, atol=1e-4
    )


def test_query_is_accurate_on_held_out_documents(spark, typical_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(typical_dir, "documents")
    }
    result = queries.predicted_languages(spark, typical_dir).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in result if row.held_out
    ]
    assert len(result) == len(true_labels) and all(
        0 <= row.score <= 1 for row in result
    )
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_code_switched_text_is_labelled_per_span(spark, model):
    text = " ".join(
        [
            generate_text(700, 30, "de"),
            generate_text(701, 12, "fr"),
            "42",
            generate_text(702, 18, "en"),
        ]
    )
    result = model.identify(documents(spark, [(1, text)])).first()
    assert result.spans == [("de", 0, 30), ("fr", 30, 12), ("en", 42, 18)]
    assert result.lang == "de" and result.score == pytest.approx(0.5, abs=0.02)
    transitions = model.weights[:, -3:]
    assert list(transitions.argmax(axis=1)) == [0, 1, 2]


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    rows = [
        *make_edge_case_rows(),
        (1, "12 + 3 = 15 😀"),
        (2, generate_text(3, 30, "fr")),
    ]
    docs_df = documents(spark, rows)
    result = model.identify(docs_df).collect()
    undetermined = [row for row in result if row.lang == "und"]
    assert len(result) == len(rows) and {row.score for row in undetermined} == {0}
    assert Counter(row.doc_id for row in undetermined) == Counter(
        [1, 900, 901, 902, None]
    )

    filtered_df = filter_by_language(docs_df, model)
    retained_ids = Counter(row.doc_id for row in filtered_df.collect())
    assert filtered_df.columns == docs_df.columns and not {1, 900, 901, 902} & set(
        retained_ids
    )
    assert retained_ids >= Counter([2, 905, 907, 907, 908, 908, None, None, -5])
    french_df = filter_by_language(docs_df, model, min_certainty=0.95, languages=["fr"])
    assert [row.doc_id for row in french_df.collect()] == [2]


def test_handles_empty_training_set(spark):
    untrained_model = fit_language_model(documents(spark, [], ", lang string"))
    assert untrained_model.identify(documents(spark, [])).isEmpty()
    docs_df = documents(spark, [(1, "word")])
    assert untrained_model.identify(docs_df).select("lang", "score").collect() == [
        ("und", 0)
    ]
    assert filter_by_language(docs_df, untrained_model).count() == 1
    assert untrained_model.identify(documents(spark, [(1, None)])).first().lang == "und"
