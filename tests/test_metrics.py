import numpy as np
import pytest

from riskmill.operators.metrics import (
    add_breach_flags,
    compute_all_metrics,
    approximate_rank_metrics,
    confusion_metrics,
    rank_metrics,
)
from riskmill.settings import PerformanceFloors
from tests.support import create_df, pairwise_auc, values

SCORED_SCHEMA = "prediction_score double, label int"


def test_all_metrics_match_known_values(spark):
    rows = [
        (0.1, 0),
        (0.5, 0),
        (0.5, 1),
        (0.9, 1),
        (None, 1),
        (float("nan"), 0),
        (0.7, None),
    ]
    assert compute_all_metrics(
        create_df(spark, rows, SCORED_SCHEMA)
    ).first().asDict() == {
        **{"row_count": 4, "positive_count": 2, "auc": 0.875, "gini": 0.75, "ks": 0.5},
        **{
            "tp": 1,
            "fp": 0,
            "fn": 1,
            "tn": 2,
            "accuracy": 0.75,
            "precision": 1,
            "recall": 0.5,
            "f1": 2 / 3,
        },
    }


def test_metrics_for_known_confusion_matrix(spark):
    rows = [(0.9, 1)] * 43 + [(0.9, 0)] * 15 + [(0.1, 1)] * 82 + [(0.1, 0)] * 358
    metrics = (
        confusion_metrics(create_df(spark, rows, SCORED_SCHEMA))
        .select("f1", "accuracy", "precision", "recall")
        .first()
    )
    assert tuple(metrics) == pytest.approx(
        (0.469945, 0.805221, 0.741379, 0.344), abs=1e-6
    )


def test_single_class_gives_null_rank_metrics_and_zero_precision_and_recall(spark):
    metrics = compute_all_metrics(
        create_df(spark, [(0.1, 0), (0.2, 0)], SCORED_SCHEMA)
    ).first()
    assert (
        metrics.auc,
        metrics.gini,
        metrics.ks,
        metrics.precision,
        metrics.recall,
    ) == (None, None, None, 0, 0)


def test_exact_and_approximate_rank_metrics_match_brute_force(spark):
    rng = np.random.default_rng(5)
    labels = (rng.random(4000) < 0.2).astype(int)
    signal = rng.normal(size=4000) + labels
    groups = {
        "plain": signal,
        "tied": np.round(signal),
        "crowded": 0.5 + signal * 1e-12,
        None: -np.exp(signal * 30),
    }
    rows = [
        (name, float(s), int(y))
        for name, scores in groups.items()
        for s, y in zip(scores, labels)
    ]
    scored_df = create_df(spark, rows, f"g string, {SCORED_SCHEMA}").repartition(7)
    for metrics_fn, tolerance in (
        (rank_metrics, 1e-12),
        (approximate_rank_metrics, 0.002),
    ):
        metric_rows = metrics_fn(scored_df, ["g"]).collect()
        assert len(metric_rows) == len(groups)
        for row in metric_rows:
            scores = groups[row.g]
            ks = max(
                abs(
                    np.mean(scores[labels == 1] <= s)
                    - np.mean(scores[labels == 0] <= s)
                )
                for s in set(scores)
            )
            assert (row.row_count, row.positive_count) == (4000, labels.sum())
            assert (row.auc, row.ks) == pytest.approx(
                (pairwise_auc(scores, labels), ks), abs=tolerance
            )


def test_metric_equal_to_threshold_is_not_a_breach(spark):
    rows = [(0.9, 1)] * 7 + [(0.1, 1)] * 3 + [(0.9, 0)] * 3 + [(0.1, 0)] * 7
    metrics = add_breach_flags(
        rank_metrics(create_df(spark, rows, SCORED_SCHEMA)),
        "row_count",
        PerformanceFloors(),
    ).first()
    assert (metrics.auc, metrics.ks) == (0.7, 0.4)
    assert (metrics.auc_breached, metrics.gini_breached, metrics.ks_breached) == (
        False,
        True,
        False,
    )


def test_ks_sets_breach_flag_only_after_two_consecutive_breaches(spark):
    rows = [
        (month, 0.8, 0.6, ks)
        for month, ks in enumerate([0.3, 0.3, 0.5, 0.3, None, 0.3])
    ]
    metrics_df = create_df(spark, rows, "m int, auc double, gini double, ks double")
    flagged_df = add_breach_flags(metrics_df, "m", PerformanceFloors())
    assert values(flagged_df.orderBy("m"), "breach_flag") == [
        False,
        True,
        False,
        False,
        False,
        False,
    ]
