"""Licence scanning tests. The notices are synthetic test data and do not grant any licence."""

import random
import re

import pytest

from riskmill.llm import queries
from riskmill.llm.licence_scan import LicenceCatalogue, compute_idf, scan_licences
from riskmill.llm.licence_templates import NOTICE_TEMPLATES, Template
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted_by_id,
    documents,
    uses_python_udf,
)
from tests.support import assert_same_rows, create_df, records

LICENCE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]


def scan_licences_brute_force(doc_id: int, text: str | None) -> tuple:
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", ascii_lower(text))
    matches = [
        (pos, label)
        for pos in range(len(words))
        for phrase, label in LICENCE_PHRASES.items()
        if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_finds_all_base_phrase_occurrences(spark):
    rng = random.Random(5)
    fragments = [
        *LICENCE_PHRASES,
        "CC",
        "BY",
        "cc-by",
        "General",
        "PUBLIC\nLicense",
        "all",
        "rights",
        "réservé",
        "ccby",
        "x_",
    ]
    texts = [
        rng.choice(" -.").join(rng.choices(fragments, k=rng.randrange(60)))
        for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "word " * 100_000 + "All rights reserved.",
        "cc by " * 3_000,
    ]
    result_df = scan_licences(documents(spark, texts))
    rows = collect_sorted_by_id(result_df)
    assert [row[:6] for row in rows] == [
        scan_licences_brute_force(*entry) for entry in enumerate(texts)
    ]
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows
    )
    assert all(row.score == bool(row.n_base) for row in rows) and not uses_python_udf(
        result_df
    )


def test_matches_each_notice_template_at_correct_offset(spark):
    rows = collect_sorted_by_id(
        scan_licences(
            documents(
                spark, [f"Two words. {tmpl.notice}. More" for tmpl in NOTICE_TEMPLATES]
            )
        )
    )
    for template, row in zip(NOTICE_TEMPLATES, rows, strict=True):
        assert (2, template.label, 1.0) in [
            (match.start, match.label, match.score) for match in row.matches
        ]


def test_fuzzy_match_requires_key_phrases_in_position(spark):
    texts = [
        "Distributed under the Apache License 2.0",
        "Licensed under the Apache License, Version 1.1",
        "Licensed under the Apache helicopter License, Version 2.0",
        "The Apache License was read to us and much later we moved to 2.0",
    ]
    rows = collect_sorted_by_id(scan_licences(documents(spark, texts)))
    assert [row.labels for row in rows] == ["apache-2.0", "", "", ""] and 0.6 <= rows[
        0
    ].score < 1


def test_rarer_words_have_higher_idf(spark):
    words_df = create_df(
        spark, zip([["the", "the", "mit"], ["the"], []]), "words array<string>"
    )
    idf = compute_idf(words_df, ["the", "mit", "gnu"])
    assert 0 < idf["the"] < idf["mit"] < idf["gnu"]


def test_handles_duplicates_null_ids_empty_input_and_invalid_template(spark):
    rows = [(1, "cc by"), (1, "cc by"), (None, "x cc by")]
    result_df = scan_licences(create_df(spark, rows, DOCUMENTS_SCHEMA))
    assert_same_rows(
        result_df.select(BASE_COLUMNS),
        [scan_licences_brute_force(*row) for row in rows[1:]],
    )
    assert scan_licences(create_df(spark, [], DOCUMENTS_SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="key phrase"):
        scan_licences(
            create_df(spark, rows, DOCUMENTS_SCHEMA),
            LicenceCatalogue(notices=(Template("x", "a b", ("c",)),)),
        )


def test_licence_labels_match_brute_force_on_sample_data(spark, sample_dir):
    expected = [
        scan_licences_brute_force(**row)
        for row in records("SELECT doc_id, text FROM documents", sample_dir)
    ]
    assert_same_rows(
        queries.licence_labels(spark, sample_dir).select(BASE_COLUMNS), expected
    )
