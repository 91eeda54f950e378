"""Tests for joining features to a labels table that is small on disk."""

from riskmill.operators.labels import add_lagged_labels
from riskmill.runtime import materialize
from tests.support import physical_plan


def test_small_file_size_does_not_trigger_label_broadcast(spark):
    key_exprs = "string(id) as customer_id", "date'2024-01-01' as loan_start_date"
    features_df = spark.range(10**9).selectExpr(
        *key_exprs, "loan_start_date as snapshot_date"
    )
    labels_df = spark.range(200_000).selectExpr(
        *key_exprs, "date'2024-05-01' as snapshot_date", "int(id % 2) as label"
    )
    assert "Broadcast" not in physical_plan(
        add_lagged_labels(features_df, materialize(labels_df, "labels"), 4)
    )
