"""Tests that deduplicating large application tables sorts only the rows with duplicate keys."""

import pytest

from riskmill.operators import features, joins
from riskmill.operators.features import deduplicate_by_key, smallest_row_per_key
from riskmill.queries import scoring, scoring_sql
from riskmill.runtime import materialize
from tests.support import assert_matches_sql, assert_same_rows, create_df, physical_plan
from tests.test_scale import AUTO_BROADCAST_DISABLED_CONF, configured


@pytest.fixture
def sorted_rows(monkeypatch) -> list:
    """Treat every table as large and record the DataFrames passed to `smallest_row_per_key`."""
    captured_dfs = []

    def smallest_row_per_key_spy(df, *args):
        captured_dfs.append(df)
        return smallest_row_per_key(df, *args)

    monkeypatch.setattr(features, "MAX_SORTED_ROWS", 0)
    monkeypatch.setattr(features, "smallest_row_per_key", smallest_row_per_key_spy)
    return captured_dfs


@pytest.mark.parametrize(
    "room, compared", [(2**20, 6), (0, 8)], ids=["few repeats", "too many to broadcast"]
)
def test_sorts_only_duplicate_keys_and_keeps_smallest_row(
    spark, monkeypatch, sorted_rows, room, compared
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", room)
    expected = [
        ("once", 1, 1),
        ("Once", None, None),
        ("copied", 5, 5),
        ("differs", 2, None),
        (None, 9, 1),
    ]
    df = create_df(
        spark,
        [("copied", 5, 5), ("differs", 1, 3), (None, 1, 2), *expected],
        "k string, b int, a int",
    )
    assert_same_rows(
        deduplicate_by_key(materialize(df, "applications"), ["k"], ["a"]).select(
            "k", "b", "a"
        ),
        expected,
    )
    assert [captured_df.count() for captured_df in sorted_rows] == [compared]


def test_selects_duplicates_with_broadcast_semi_join_before_cleaning(
    spark, sorted_rows
):
    raw_df = materialize(
        spark.range(9).selectExpr("id % 8 as k", "string(id) as text"), "applications"
    )
    with configured(spark, AUTO_BROADCAST_DISABLED_CONF):
        assert (
            deduplicate_by_key(
                raw_df.selectExpr("k", "sha1(text) as cleaned"), ["k"]
            ).count()
            == 8
        )
        plan = physical_plan(sorted_rows[0])
    assert "BroadcastHashJoin" in plan and plan.index(
        "Join type: LeftSemi"
    ) < plan.index("AS cleaned")


def test_model_input_audit_matches_sql_when_sorting_only_duplicates(
    spark, awkward_dir, sorted_rows
):
    assert_matches_sql(
        scoring.model_input_audit(spark, awkward_dir),
        scoring_sql.MODEL_INPUT_AUDIT,
        awkward_dir,
    )
    key_count_dfs = [
        df.groupBy("customer_id", "snapshot_date").count() for df in sorted_rows
    ]
    assert len(key_count_dfs) == 2 and all(
        df.filter("count = 1").isEmpty() for df in key_count_dfs
    )


def test_candidate_shadow_metrics_match_sql_when_sorting_only_duplicates(
    spark, awkward_dir, sorted_rows
):
    metrics_df = scoring.candidate_shadow_metrics(spark, awkward_dir)
    assert_matches_sql(metrics_df, scoring_sql.CANDIDATE_SHADOW_METRICS, awkward_dir)
    assert len(sorted_rows) == 2
