"""Test licence detection against a brute-force search."""

import random

import pytest

from tests.builders import read_rows
from tests.compare import get_physical_plan
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, words
from tripstrata.llm import licenses, queries
from tripstrata.llm.license_texts import LICENSE_TEXTS

TEMPLATES = licenses.parse_templates(LICENSE_TEXTS, licenses.SHINGLE_WORDS)


def containment(template: licenses.LicenseTemplate, text: str) -> float:
    tokens = words(text)
    shingle_size = template.shingle_words
    text_shingles = {" ".join(tokens[i : i + shingle_size]) for i in range(len(tokens))}
    return len(text_shingles.intersection(template.shingles)) / len(template.shingles)


@pytest.mark.parametrize("rows_per_band", [1, 2])
def test_lsh_bands_meet_target_recall(rows_per_band):
    plans = licenses.plan_bands(TEMPLATES, 0.8, rows_per_band, 0.9999)
    for template in TEMPLATES:
        similarity = template.least_similarity(0.8)
        n_bands = plans[template.cut].n_bands
        assert (1 - similarity**rows_per_band) ** n_bands <= 0.0001 + 1e-12


def test_query_matches_brute_force(spark, typical_dir):
    expected = {}
    for row in read_rows(typical_dir, "documents"):
        text = f" {' '.join(words(row['text']))} "
        license_ids = {t.license for t in TEMPLATES if f" {' '.join(t.words)} " in text}
        expected[row["doc_id"]] = sorted(license_ids)
    result_df = queries.license_notices(spark, typical_dir)
    assert any(expected.values())
    assert {row.doc_id: row.licenses for row in result_df.collect()} == expected
    assert "Python" not in get_physical_plan(result_df)


def test_each_template_matches_at_every_offset_and_outranks_similar_templates(spark):
    rows, expected = make_edge_case_rows(), {}
    for template in TEMPLATES:
        for offset in range(5):
            doc_id = len(expected)
            rows.append(
                (
                    doc_id,
                    f"{generate_text(1, offset)} {' '.join(template.words)} {generate_text(2, offset)}",
                )
            )
            expected[doc_id] = [
                (offset, offset + len(template.words), template.license, 1.0)
            ]
    rows += [(None, f"{generate_text(3, 60_000)}\nALL RIGHTS RESERVED!")] * 2
    result = licenses.scan_licenses(documents(spark, rows)).collect()
    expected[None] = [(60_000, 60_003, "LicenseRef-All-Rights-Reserved", 1.0)]
    assert len(result) == len(rows)
    assert {row.doc_id: row.matches for row in result if row.matches} == expected


def test_edited_text_matches_exactly_when_containment_meets_threshold(spark):
    rng = random.Random(7)
    license_texts = {"made-up": [generate_text(50, 70, "fr")]}
    rows = []
    for doc_id in range(150):
        edited_words = license_texts["made-up"][0].split()
        for i in rng.sample(range(70), doc_id % 6):
            edited_words[i] = "changed"
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, doc_id)} {' '.join(edited_words)} {generate_text(0, 30)}",
            )
        )
    (template,) = licenses.parse_templates(license_texts, 5)
    scores = {doc_id: containment(template, text) for doc_id, text in rows}
    result = licenses.scan_licenses(
        documents(spark, rows), license_texts, rows_per_band=2
    ).collect()
    actual = {
        row.doc_id: [m.containment for m in row.matches]
        for row in result
        if row.matches
    }
    assert actual == {
        doc_id: [score] for doc_id, score in scores.items() if score >= 0.8
    }
    assert 50 < len(actual) < 150


def test_reports_every_occurrence_of_repeated_notice(spark):
    text = f"Released under the MIT License. {generate_text(1, 30)} " * 3000
    (row,) = licenses.scan_licenses(documents(spark, [(1, text)])).collect()
    assert row.licenses == ["MIT"] and [m.start for m in row.matches] == list(
        range(0, 105_000, 35)
    )


def test_empty_input_returns_empty_result(spark):
    assert licenses.scan_licenses(documents(spark, [])).isEmpty()
