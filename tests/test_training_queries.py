"""Trained tree models have no reference SQL, so they are validated by their performance on held-out months."""

from pathlib import Path

import numpy as np
import pytest

from riskmill.queries import training
from riskmill.queries.data_sql import LOAN_OUTCOMES
from riskmill.queries.features_sql import GOLD_FEATURE_STORE
from riskmill.queries.splits_sql import LAGGED_TRAINING_SET, ROLLING_SPLIT_STATS
from tests.support import assert_matches_sql, day, pairwise_auc, records, values

MIN_USEFUL_AUC = 0.62


def compute_auc(rows) -> float:
    return pairwise_auc(
        [row.prediction_score for row in rows], [row.label for row in rows]
    )


def test_boosted_trees_meet_holdout_auc_and_are_calibrated_on_train(spark, sample_dir):
    scored_df = training.train_boosted_trees(spark, sample_dir)
    expected_keys_sql = f"SELECT customer_id, loan_start_date, split, label FROM ({LAGGED_TRAINING_SET})"
    assert_matches_sql(
        scored_df.drop("prediction_score"), expected_keys_sql, sample_dir
    )
    rows = scored_df.collect()
    assert all(0 < row.prediction_score < 1 for row in rows)
    assert (
        abs(
            np.mean(
                [
                    row.prediction_score - row.label
                    for row in rows
                    if row.split == "train"
                ]
            )
        )
        < 0.05
    )
    assert compute_auc([row for row in rows if row.split != "train"]) > MIN_USEFUL_AUC


def test_boosted_trees_meet_target_auc_and_identify_key_features_on_larger_sample(
    spark, sample_dir
):
    larger_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    rows = training.train_boosted_trees(spark, larger_sample_dir).collect()
    assert sum(row.split == "train" for row in rows) >= 5_000
    assert compute_auc([row for row in rows if row.split != "train"]) >= 0.74
    top_features = set(
        values(
            training.feature_importance(spark, larger_sample_dir).filter(
                "feature_rank <= 10"
            ),
            "feature",
        )
    )
    assert (
        len({"outstanding_debt", "interest_rate", "delay_from_due_date"} & top_features)
        >= 2
    )


def test_feature_importances_are_ranked_and_normalized(spark, sample_dir):
    rows = (
        training.feature_importance(spark, sample_dir).orderBy("feature_rank").collect()
    )
    assert [row.feature_rank for row in rows] == list(range(1, 21))
    assert rows == sorted(rows, key=lambda row: (-row.importance, row.feature))
    assert 0 < sum(row.importance for row in rows) <= 1
    assert all(row.feature.startswith(row.source_column) for row in rows)
    assert {"outstanding_debt", "interest_rate", "delay_from_due_date"} & {
        row.feature for row in rows[:10]
    }


def test_retrained_candidate_matches_best_random_search_trial(spark, sample_dir):
    trials = training.random_search_cv(spark, sample_dir).collect()
    (best_trial,) = [trial for trial in trials if trial.is_best]
    assert [trial.trial_no for trial in trials] == list(range(1, 11)) and len(
        {trial[1:7] for trial in trials}
    ) == 10
    assert best_trial.cv_auc == max(trial.cv_auc for trial in trials) > MIN_USEFUL_AUC

    results_df = training.retrain_candidate(spark, sample_dir)
    expected_stats_sql = f"SELECT split, row_count, positive_rate FROM ({ROLLING_SPLIT_STATS}) WHERE cutoff = '2024-05-01'"
    assert_matches_sql(
        results_df.select("split", "row_count", "positive_rate"),
        expected_stats_sql,
        sample_dir,
    )
    rows = results_df.collect()
    assert {row[1:4] for row in rows} == {
        ("credit_model_2024-01-01", day("2023-05"), day("2024-01"))
    }
    assert [row.cv_auc for row in rows] == pytest.approx([best_trial.cv_auc] * 4)
    assert np.mean([row.auc for row in rows if row.split != "train"]) > MIN_USEFUL_AUC


def test_model_save_load_round_trip_preserves_scores(spark, sample_dir):
    scored_df = training.saved_model_scores(spark, sample_dir)
    expected_keys_sql = f"SELECT customer_id, loan_start_date FROM ({GOLD_FEATURE_STORE}) WHERE snapshot_date >= '2024-06-01'"
    assert_matches_sql(
        scored_df.select("customer_id", "loan_start_date"),
        expected_keys_sql,
        sample_dir,
    )
    rows = scored_df.collect()
    assert all(row.prediction_score == row.score_before_save for row in rows)
    labels = {
        (row["customer_id"], row["loan_start_date"]): row["label"]
        for row in records(LOAN_OUTCOMES, sample_dir)
    }
    mature_rows = [row for row in rows if row[:2] in labels]
    assert (
        pairwise_auc(
            [row.prediction_score for row in mature_rows],
            [labels[row[:2]] for row in mature_rows],
        )
        > MIN_USEFUL_AUC
    )


def test_backtest_scores_out_of_time_month_for_each_cutoff(spark, sample_dir):
    scored_df = training.walk_forward_backtest(spark, sample_dir)
    expected_counts_sql = f"""
        SELECT cutoff, 'credit_model_' || last_month AS model_version, last_month AS loan_start_date, row_count AS count
        FROM ({ROLLING_SPLIT_STATS}) WHERE split = 'oot' AND cutoff BETWEEN '2024-04-01' AND '2024-12-01'
    """
    assert_matches_sql(
        scored_df.groupBy("cutoff", "model_version", "loan_start_date").count(),
        expected_counts_sql,
        sample_dir,
    )
    rows = scored_df.collect()
    reported_aucs = {row.cutoff: row.oot_auc for row in rows}
    assert reported_aucs == pytest.approx(
        {
            cutoff: compute_auc([row for row in rows if row.cutoff == cutoff])
            for cutoff in reported_aucs
        }
    )
    assert np.mean(list(reported_aucs.values())) > MIN_USEFUL_AUC


@pytest.mark.parametrize(
    "query",
    [
        training.train_boosted_trees,
        training.feature_importance,
        training.random_search_cv,
        training.retrain_candidate,
        training.saved_model_scores,
        training.walk_forward_backtest,
    ],
)
def test_training_query_returns_no_rows_without_mature_months(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
