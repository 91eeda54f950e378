"""Click features of loans that are too many to broadcast."""

import pytest
from pyspark.sql import functions as F

from riskmill.operators import joins
from riskmill.operators.clicks import ClickWindow
from riskmill.operators.key_filter import key_filter
from riskmill.queries import scoring, scoring_sql, splits, splits_sql
from riskmill.runtime import materialize
from tests.support import assert_matches_sql, assert_same_rows, physical_plan
from tests.test_scale import AUTO_BROADCAST_DISABLED_CONF, configured


@pytest.fixture
def many_loans(spark, monkeypatch):
    """Takes any loans for too many to broadcast, and fails if click rows are then shuffled."""
    original_add_features = ClickWindow.add_features
    plans = []

    def add_features_spy(*args):
        features_df = original_add_features(*args)
        plans.append(physical_plan(features_df))
        return features_df

    monkeypatch.setattr(ClickWindow, "_are_few", lambda *_: False)
    monkeypatch.setattr(ClickWindow, "add_features", add_features_spy)
    with configured(spark, AUTO_BROADCAST_DISABLED_CONF):
        yield
    assert plans and not any(map(shuffles_clicks, plans))


def shuffles_clicks(plan: str) -> bool:
    return any(") Exchange" in node and " fe_1#" in node for node in plan.split("\n\n"))


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr("string(id) as k", "id < 20000 as is_key")
    match_counts = dict(
        key_filter(df.filter("is_key").select("k"))
        .sift(df)
        .groupBy("is_key")
        .count()
        .collect()
    )
    assert match_counts[True] == 20_000 and 0 < match_counts[False] < 1_600


def test_features_for_arbitrary_start_dates_do_not_shuffle_clicks(spark, monkeypatch):
    loans_df = spark.range(6_000).selectExpr(
        "string(id div 2) as customer_id",
        "date'2024-03-01' + int(id % 61) as loan_start_date",
    )
    clicks_df = spark.range(40_000).selectExpr(
        "if(id % 10 = 0, '7', nullif(string(pmod(hash(id), 4000)), '8')) as customer_id",
        "date'2023-11-01' + pmod(hash(id, 1), 200) as snapshot_date",
        "float(nullif(id % 9, 0)) as fe_1",
    )
    window = ClickWindow(["fe_1"], 3)
    clicks_df = materialize(clicks_df, "clicks")
    expected_df = window.add_features(loans_df, clicks_df)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 30_000)
    with configured(spark, AUTO_BROADCAST_DISABLED_CONF):
        features_df = window.add_features(loans_df, clicks_df)
        assert not shuffles_clicks(physical_plan(features_df))
        assert_same_rows(features_df, expected_df)
    assert not expected_df.filter(F.col("fe_1_lm") > 0).isEmpty()


def test_splits_keep_all_loans_without_shuffling_clicks(spark, awkward_dir, many_loans):
    splits_df = splits.model_ready_splits(spark, awkward_dir)
    loans_df = splits_df.select(
        "customer_id", "loan_start_date", "split", "default_flag"
    )
    assert_matches_sql(loans_df, splits_sql.CALENDAR_SPLIT, awkward_dir)


def test_model_input_audit_matches_sql_without_shuffling_clicks(
    spark, awkward_dir, many_loans
):
    assert_matches_sql(
        scoring.model_input_audit(spark, awkward_dir),
        scoring_sql.MODEL_INPUT_AUDIT,
        awkward_dir,
    )


def test_candidate_shadow_metrics_match_sql_without_shuffling_clicks(
    spark, awkward_dir, many_loans
):
    metrics_df = scoring.candidate_shadow_metrics(spark, awkward_dir)
    assert_matches_sql(metrics_df, scoring_sql.CANDIDATE_SHADOW_METRICS, awkward_dir)


def test_materialized_splits_join_labels_without_sorting(spark, awkward_dir):
    with configured(spark, AUTO_BROADCAST_DISABLED_CONF):
        plan = physical_plan(splits.model_ready_splits(spark, awkward_dir))
    assert "ShuffledHashJoin Inner BuildLeft" in plan and "Sort" not in plan
