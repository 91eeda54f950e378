import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskmill.llm import queries
from riskmill.llm.forest import Forest
from riskmill.llm.quality_classifier import (
    BoostingParams,
    fit_boosted_trees,
    fit_quality_model,
    score_quality,
)
from riskmill.llm.quality_rules import apply_quality_rules, calibrate_threshold
from riskmill.llm.text_statistics import compute_batch_counts
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    junk,
    prose,
    split_words,
)
from tests.support import create_df, pairwise_auc, records


def compute_expected_counts(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                pos + offset
                for pos, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
    }


@pytest.fixture(scope="module")
def corpus():
    """Return synthetic texts and their quality labels. Every eighth text is low quality."""
    rng = random.Random(1)
    labels = [int(i % 8 > 0) for i in range(800)]
    return [
        (prose if label else junk)(rng, rng.randint(60, 300)) for label in labels
    ], labels


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "a ", "b ", "é#", "\n", "\r", "\x1c", "\u00a0", "😀"])
        ).map("".join)
    )
)
def test_batch_counts_match_reference_implementation(texts):
    for text, counts in zip(
        texts,
        compute_batch_counts(pa.array(texts, pa.string())).to_pylist(),
        strict=True,
    ):
        assert compute_expected_counts(text).items() <= counts.items()
        assert counts["n_distinct_words"] == len(set(split_words(text)))


def test_forest_takes_right_branch_only_above_threshold():
    forest = Forest(
        np.array([[0, 1, 0]]),
        np.array([[1.0, 5.0, np.inf]]),
        np.array([[10.0, 20.0, 30.0, 40.0]]),
    )
    assert forest.total(np.array([[1.0, 5.0], [1.0, 6.0], [2.0, 9.0]])).tolist() == [
        10,
        20,
        30,
    ]


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 3))
    labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    model = fit_boosted_trees(features[:3000], labels[:3000], BoostingParams())
    assert np.mean((model.chances(features[3000:]) > 0.5) == labels[3000:]) > 0.95


def test_classifier_predicts_held_out_labels(spark, corpus):
    texts, labels = corpus
    docs = documents(spark, [*texts, *EDGE_CASE_TEXTS])
    edge_case_labels = [(None, 1), (5, None), (6, 7), (1, 1), (9999, 0)]
    labels_df = create_df(
        spark, [*enumerate(labels[:500]), *edge_case_labels], LABELS_SCHEMA
    )
    model = fit_quality_model(docs.union(docs), labels_df, BoostingParams(max_rows=300))
    rows = collect_sorted_by_id(score_quality(docs, model))
    assert [row.predicted for row in rows[500:800]] == labels[500:]
    assert (
        all(0 <= row.score <= 1 and row.label == "label" for row in rows)
        and rows[800].score == rows[801].score
    )
    refitted_model = fit_quality_model(
        docs.repartition(5), labels_df, BoostingParams(max_rows=300)
    )
    assert np.array_equal(refitted_model.forest.leaf, model.forest.leaf)


def test_classifier_handles_no_labels_single_class_and_empty_input(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    empty_df = create_df(spark, [], DOCUMENTS_SCHEMA)
    assert {
        row.score
        for row in collect_sorted_by_id(
            score_quality(
                docs, fit_quality_model(docs, create_df(spark, [], LABELS_SCHEMA))
            )
        )
    } == {0.5}
    negative_labels_df = create_df(
        spark, [(doc_id, 0) for doc_id in range(5)], LABELS_SCHEMA
    )
    assert {
        row.predicted
        for row in collect_sorted_by_id(
            score_quality(docs, fit_quality_model(docs, negative_labels_df))
        )
    } == {0}
    assert score_quality(
        empty_df, fit_quality_model(empty_df, negative_labels_df)
    ).isEmpty()


def test_held_out_auc_on_sample_data(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in records("FROM labels", sample_dir)
    }
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        pairwise_auc(
            [row.score for row in held_out_rows],
            [labels[row.doc_id] for row in held_out_rows],
        )
        > 0.97
    )


def test_forest_rejects_low_quality_documents_that_pass_base_rules(spark, corpus):
    texts, labels = corpus
    labels_df = create_df(spark, enumerate(labels[:500]), LABELS_SCHEMA)
    rows = collect_sorted_by_id(
        apply_quality_rules(documents(spark, [*texts, *EDGE_CASE_TEXTS]), labels_df)
    )
    assert not any(row.base_failed for row in rows[:800])
    assert all(row.base_failed and not row.kept for row in rows[800:])
    assert (
        np.mean([row.kept == label for row, label in zip(rows[500:], labels[500:])])
        > 0.97
    )
    assert all(
        compute_expected_counts(text).items() <= row.asDict().items()
        for text, row in zip([*texts, *EDGE_CASE_TEXTS], rows)
    )


def test_base_rule_boundaries_without_labels(spark):
    def make_text(n_distinct: int, n_repeated: int) -> str:
        return " ".join([*map(str, range(n_distinct)), *["again"] * n_repeated])

    rows = [
        (0, make_text(49, 0)),
        (1, make_text(50, 0)),
        (2, make_text(25, 25)),
        (3, make_text(25, 26)),
        (None, make_text(50, 0)),
    ]
    verdicts = collect_sorted_by_id(
        apply_quality_rules(
            create_df(spark, [*rows, rows[-1]], DOCUMENTS_SCHEMA),
            create_df(spark, [], LABELS_SCHEMA),
        )
    )
    assert [row.kept for row in verdicts] == [False, True, True, False, True, True]
    assert apply_quality_rules(
        create_df(spark, [], DOCUMENTS_SCHEMA),
        create_df(spark, [(1, 0)], LABELS_SCHEMA),
    ).isEmpty()


def test_calibrated_threshold_respects_max_good_loss(spark):
    scores_df = create_df(
        spark,
        [*[(0.4, 1)] * 8, *[(0.6, 0)] * 5, (0.7, 1), (0.7, 1), (0.9, 0)],
        "anomaly double, label int",
    )
    assert 0.4 <= calibrate_threshold(scores_df, max_good_loss=0.2) < 0.6
    assert 0.7 <= calibrate_threshold(scores_df, max_good_loss=0.1) < 0.9


def test_quality_rules_on_sample_data(spark, sample_dir):
    docs_by_id = {
        row["doc_id"]: row
        for row in records("FROM documents LEFT JOIN labels USING (doc_id)", sample_dir)
    }
    rows = queries.quality_verdicts(spark, sample_dir).collect()
    assert len(rows) == len(docs_by_id)
    assert all(
        compute_expected_counts(docs_by_id[row.doc_id]["text"]).items()
        <= row.asDict().items()
        for row in rows
    )
    labelled_verdicts = [
        (row.kept, docs_by_id[row.doc_id]["quality"])
        for row in rows
        if not row.base_failed
    ]
    assert (
        np.mean([is_kept for is_kept, label in labelled_verdicts if label == 1]) >= 0.99
    )
    assert (
        np.mean([is_kept for is_kept, label in labelled_verdicts if label == 0]) < 0.5
    )
