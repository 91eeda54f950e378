"""Tests that approximate queries stay within their documented error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from riskmill.queries import drift, performance, preprocessing, splits
from riskmill.queries.data import BASELINE_MONTH
from riskmill.queries.data_sql import FINANCIALS, LOAN_OUTCOMES
from riskmill.queries.drift_sql import CLICK_VALUES
from riskmill.queries.features_sql import (
    LOAN_CLICK_FEATURES,
    LOAN_STATIC_FEATURES,
    LOAN_TYPES,
)
from riskmill.queries.loading_sql import SILVER_FINANCIALS
from riskmill.queries.performance_sql import MODEL_LIFETIME_METRICS
from riskmill.queries.splits_sql import CALENDAR_SPLIT
from riskmill.settings import DEFAULTS
from tests.support import assert_matches_sql, assert_same_rows, records


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(value, observed, probability):
    observed = np.array(observed)
    assert value in observed
    assert np.sum(observed < value) <= (probability + 0.01) * len(observed) + 1
    assert np.sum(observed <= value) >= (probability - 0.01) * len(observed) - 1


def test_monthly_deciles(spark, data_dir):
    groups_sql = f"SELECT variable, period, list(x) AS xs FROM ({CLICK_VALUES}) WHERE x NOT NULL GROUP BY ALL"
    observed = {
        (group["variable"], group["period"]): group["xs"]
        for group in records(groups_sql, data_dir)
    }
    deciles = drift.approx_monthly_deciles(spark, data_dir).collect()
    assert len(deciles) == 9 * len(observed)
    for row in deciles:
        assert row.value_count == len(observed[row.variable, row.snapshot_month])
        assert_near_rank(
            row.decile_value,
            observed[row.variable, row.snapshot_month],
            row.decile / 10,
        )


def test_psi_is_exact_given_approximate_bin_edges(spark, data_dir):
    records_by_date = defaultdict(list)
    for record in records(f"{FINANCIALS} AND snapshot_date NOT NULL", data_dir):
        records_by_date[record["snapshot_date"]].append(record)
    psi_rows = drift.approx_psi(spark, data_dir).collect()
    assert len(psi_rows) == 4 * len(records_by_date)
    for row in psi_rows:
        baseline, current = (
            np.array(
                [record[row.variable] for record in records_by_date[snapshot_date]],
                dtype=float,
            )
            for snapshot_date in (BASELINE_MONTH, row.snapshot_date)
        )
        for decile, edge in enumerate(row.edges, 1):
            assert_near_rank(edge, baseline[~np.isnan(baseline)], decile / 10)
        e, a = (
            np.bincount(np.searchsorted(row.edges, sample), minlength=10) / len(sample)
            for sample in (baseline, current)
        )
        assert row.row_count == len(current)
        assert row.psi == pytest.approx(
            np.sum((a - e) * np.log((a + 1e-6) / (e + 1e-6)))
        )


def test_ranking_metrics(spark, data_dir):
    exact_metrics = {
        row["model_version"]: row for row in records(MODEL_LIFETIME_METRICS, data_dir)
    }
    approx_metrics = performance.approx_ranking_metrics(spark, data_dir).collect()
    assert len(approx_metrics) == len(exact_metrics)
    for row in approx_metrics:
        for metric in ("row_count", "positive_count", "auc", "ks"):
            assert row[metric] == pytest.approx(
                exact_metrics[row.model_version][metric], abs=0.002
            )


def test_imputation_by_rules(spark, data_dir):
    imputed_df = preprocessing.impute_by_rules(spark, data_dir)
    fill_values = {
        row.num_bank_accounts for row in imputed_df.filter("accounts_missing").collect()
    }
    assert len(fill_values) <= 1
    start, end = preprocessing.TRAIN_MONTHS
    train_sql = f"""
        FROM ({SILVER_FINANCIALS}) WHERE num_bank_accounts NOT NULL AND snapshot_date BETWEEN '{start}' AND '{end}'
    """
    for fill_value in fill_values:
        assert_near_rank(
            fill_value,
            [row["num_bank_accounts"] for row in records(train_sql, data_dir)],
            0.5,
        )
    expected_sql = f"""
        SELECT customer_id, snapshot_date, coalesce(s.num_bank_accounts, {max(fill_values, default=0)}) AS num_bank_accounts,
            s.num_bank_accounts IS NULL AS accounts_missing, coalesce(changed_credit_limit, 0) AS changed_credit_limit,
            coalesce(monthly_balance, 0) AS monthly_balance, coalesce(credit_mix, 'Unknown') AS credit_mix,
            coalesce(payment_behaviour, 'Unknown') AS payment_behaviour
        FROM ({SILVER_FINANCIALS}) s
    """
    assert_matches_sql(imputed_df, expected_sql, data_dir)


def test_model_ready_splits(spark, data_dir):
    using_clause = "USING (customer_id, loan_start_date)"
    unimputed_sql = f"FROM ({CALENDAR_SPLIT}) JOIN ({LOAN_STATIC_FEATURES}) {using_clause} JOIN ({LOAN_CLICK_FEATURES}) {using_clause}"
    loans = records(unimputed_sql, data_dir)
    splits_df = splits.model_ready_splits(spark, data_dir)
    actual_by_key = {
        (row.customer_id, row.loan_start_date): row for row in splits_df.collect()
    }
    train_loans = [loan for loan in loans if loan["split"] == "train"]

    fill_values = dict(DEFAULTS.history.fill.constants) | {
        "changed_credit_limit": 0.0,
        "monthly_balance": 0.0,
    }
    for name in ("age", "num_bank_accounts"):
        if loan_with_null := next((loan for loan in loans if loan[name] is None), None):
            fill_values[name] = actual_by_key[
                loan_with_null["customer_id"], loan_with_null["loan_start_date"]
            ][name]
            assert_near_rank(
                fill_values[name],
                [loan[name] for loan in train_loans if loan[name] is not None],
                0.5,
            )
    for loan in loans:
        loan |= {
            name: fill_value
            for name, fill_value in fill_values.items()
            if loan[name] is None
        }
    train_categories = {
        name: {loan[name] for loan in train_loans} - {None}
        for name in DEFAULTS.features.categorical
    }
    for loan in loans:
        one_hot_columns = [
            f"{name}_{loan[name]}"
            for name, categories in train_categories.items()
            if loan[name] in categories
        ]
        loan["hot_columns"] = [
            name.translate(str.maketrans(" /-", "___")) for name in one_hot_columns
        ]
        loan |= {
            flag: int(loan_type in (loan["type_of_loan_list"] or ["No_Loan"]))
            for loan_type, flag in LOAN_TYPES.items()
        }
    assert_same_rows(
        splits_df, [[loan[name] for name in splits_df.columns] for loan in loans]
    )


def test_stratified_folds(spark, data_dir):
    folds_df = splits.stratified_folds(spark, data_dir)
    assert_matches_sql(folds_df.drop("fold"), LOAN_OUTCOMES, data_dir)
    rows = folds_df.collect()
    fold_sizes = Counter((row.label, row.fold) for row in rows)
    assert all(
        abs(fold_sizes[label, 0] - fold_sizes[label, 1]) <= 1 for label in (0, 1)
    )
    for start_date, count in Counter(row.loan_start_date for row in rows).items():
        assert (
            count < 100
            or 0.25
            <= np.mean([row.fold for row in rows if row.loan_start_date == start_date])
            <= 0.75
        )
