"""Two small synthetic lending datasets with hand-calculated expected results."""

import json
from datetime import datetime
from math import log

import pytest

from riskmill.feeds import ATTRIBUTES, CLICKSTREAM, FINANCIALS, LEDGER
from riskmill.months import month_range, add_months
from riskmill.operators.drift import information_value, saved_decile_psi
from riskmill.operators.metrics import compute_confusion_by_cutoff
from riskmill.queries.performance import CUTOFFS
from tests.support import assert_same_rows, day, create_df

JAN, FEB, MAR, APR, MAY, JUN = month_range(day("2024-01"), day("2024-06"))
EARLY = datetime(2024, 8, 1)
LATE = datetime(2024, 9, 1)


def row(customer, snapshot_date, **fields) -> dict:
    return {"customer_id": customer, "snapshot_date": snapshot_date, **fields}


def make_installment(customer, installment_num, overdue_amt, start_date=JAN) -> dict:
    snapshot_date = (
        None if installment_num is None else add_months(start_date, installment_num)
    )
    return row(
        customer,
        snapshot_date,
        loan_start_date=start_date,
        installment_num=installment_num,
        overdue_amt=overdue_amt,
    )


def loan(customer, overdue_amounts, start_date=JAN) -> list[dict]:
    return [
        make_installment(customer, i, amount, start_date)
        for i, amount in enumerate(overdue_amounts)
    ]


def psi(*bin_proportions: tuple[float, float]) -> float:
    return sum(
        (current - baseline) * log((current + 1e-6) / (baseline + 1e-6))
        for current, baseline in bin_proportions
    )


def make_feature_importance_card(*entries) -> dict:
    return {"monitoring": {"feature_importance_gain": entries}}


# A is overdue only at installment 4, B at 5, C at 1, and D at 4 after an earlier null amount. E is not yet mature.
HISTORY_TABLES = {
    LEDGER: [
        *loan("A", [0, 0, 0, 0, 10, 0]),
        make_installment("A", 4, 10),
        *loan("B", [0, 0, 0, 0, 0, 7]),
        *loan("C", [0, 5, 0, 0, 0]),
        *loan("D", [None, 0, 0, 0, 3]),
        *loan("E", [0, 0], FEB),
        make_installment("E", None, 9, FEB),
        *loan("F", [0, 0, 0, 0, 0]),
        make_installment(None, 4, 9),
    ],
    "lms_loan_late": [
        make_installment("B", 4, 1) | {"received_at": EARLY},
        make_installment("B", 4, 1) | {"received_at": LATE},
        make_installment("A", 4, 0) | {"received_at": LATE},
        make_installment("E", 4, None, FEB) | {"received_at": EARLY},
        make_installment("F", 5, 8) | {"received_at": LATE},
    ],
    CLICKSTREAM: [
        *[row("A", day("2023-10"), fe_1=2)] * 2,
        row("A", day("2023-12"), fe_1=8),
        *[
            row("A", out_of_window_date, fe_1=100)
            for out_of_window_date in (day("2023-09-30"), JAN)
        ],
        row("B", day("2023-11-15")),
        *[
            row(None, snapshot_date)
            for snapshot_date in (FEB, MAR, APR, day("2024-07"), None)
        ],
    ],
    ATTRIBUTES: [
        *[
            row("A", JAN, age="12_0"),
            row("A", JAN, age="120.5"),
            row("B", JAN, age="-1"),
        ],
        *[row("C", FEB), row("D", FEB, age="_")],
    ],
    FINANCIALS: [
        row("A", JAN, credit_mix="Weak", delay_from_due_date=10),
        row("A", JAN, credit_mix="Fair", delay_from_due_date=30),
        row("B", JAN, credit_mix="Fair", delay_from_due_date=60),
        row("C", JAN, credit_mix="_"),
        *[row(customer, FEB, delay_from_due_date=10) for customer in "AB"],
    ],
    "model_predictions": [
        *[
            (customer, score, "v", JAN)
            for customer, score in zip("AABCDF", [0.75, 0.75, 0.25, 0.25, 0.25, None])
        ],
        *[("A", 0.75, "v", FEB), ("B", 0.25, "v", FEB)],
    ],
    "model_cards": [
        (folder, json.dumps(card))
        for folder, card in {
            "deployed_model": {"training_window": ["x", "2024_02_01"], "cv_auc": 0.9}
            | make_feature_importance_card({"feature": "a", "gain": 1}),
            "b": {
                "training_window": ["x", "2024_02_01"],
                "results": {"oot": {"auc": 0}, "test": {"auc": 0.6}},
            },
            "a": {"model_version": "m_2024-02-01", "cv_auc": 0.7}
            | make_feature_importance_card(3, {"feature": "z", "gain": 0}, None),
            "2024_01_01": {"results": {"oot": {"auc": 0.8}}}
            | make_feature_importance_card(
                {"feature": "z", "gain": 2},
                {"feature": "a", "gain": 2},
                {"feature": "b"},
            ),
            "undated": {"cv_auc": 0.5},
            "2024-03-01": {"cv_auc": None},
        }.items()
    ],
}

# P and Q are the baseline. In June, P's loan is still active, and R, S and T are new; T has no application.
APPLICATIONS = list(
    zip(
        "PQRS",
        [JAN, JAN, JUN, JUN],
        ["Fair", "Fair", "Weak", "Fair"],
        ["100", "300", "900", "100"],
    )
)
SERVING_TABLES = {
    LEDGER: [
        *loan("P", [0] * 6),
        *loan("Q", [0]),
        *loan("R", [0, 0, 0, 0, 5], JUN) * 2,
        *loan("S", [0] * 5, JUN),
        *loan("T", [0, 0, 0, 0, None], JUN),
    ],
    CLICKSTREAM: [row("nobody", month) for month in month_range(day("2023-10"), MAY)],
    ATTRIBUTES: [
        row(customer, snapshot_date) for customer, snapshot_date, _, _ in APPLICATIONS
    ],
    FINANCIALS: [
        row(customer, snapshot_date, credit_mix=mix, outstanding_debt=debt)
        for customer, snapshot_date, mix, debt in APPLICATIONS
    ],
    "model_predictions": [
        (customer, score, "v", JUN)
        for customer, score in zip("RRSTT", [0.2, 0.4, 0.4, 0.6, None])
    ],
    "model_cards": [
        (
            "deployed_model",
            json.dumps({"model_version": "v", "training_window": ["x", "2024_01_01"]}),
        )
    ],
    "model_inputs": [
        (0, "outstanding_debt", "plain"),
        (1, "credit_mix", "indicator", None, "Fair"),
        (2, "gone", "imputed"),
    ],
    "model_trees": [
        (0, 0, 0, 1, 2, 0, 900.0, True),
        (1, 0, 1, -1, -1, 0, -1.0, True),
        (2, 0, 2, -1, -1, 0, 1.0, True),
    ],
}

OVERDUE_BY_INSTALLMENT = list(enumerate([0, 1, 1, 1, 3, 4]))
DEBT_PSI = psi((0.25, 0.5), (0.75, 0.5))
CREDIT_MIX_PSI = -0.5 * log(0.5) + 0.5 * log(0.5 / 1e-6)
SERVING_TEST_CASES = {
    "champion_challenger": (
        "true",
        [(JUN, "stored", 3, 1, 1.0, 1.0, 1.0), (JUN, "issued", 3, 1, 0.25, -0.5, 0.5)],
    ),
    "model_input_audit": (
        "true",
        [
            ("outstanding_debt", JUN, 3, True, 1, 0),
            ("credit_mix", JUN, 3, True, 1, 1),
            ("gone", JUN, 3, False, 3, 0),
        ],
    ),
    "active_book_stability": (
        "variable in ('credit_mix', 'outstanding_debt')",
        [
            (
                "credit_mix",
                JUN,
                "categorical",
                JAN,
                CREDIT_MIX_PSI,
                CREDIT_MIX_PSI,
                *["Significant"] * 2,
            ),
            (
                "outstanding_debt",
                JUN,
                "numeric",
                JAN,
                DEBT_PSI,
                300 / 100.000001,
                *["Significant"] * 2,
            ),
        ],
    ),
}


def test_perfect_predictors_have_equal_high_information_value(spark):
    df = spark.range(400).selectExpr(
        "int(id < 20) as label",
        "label as flag",
        "1 - label as mirrored",
        "if(label = 1, null, 9) as null_if_bad",
        "if(label = 1, id, 999) as tied_at_the_top",
        "id % 2 as useless",
    )
    perfect_predictor_iv = psi((1, 0), (0, 1))
    expected = [
        *[(name, perfect_predictor_iv) for name in df.columns[1:-1]],
        ("useless", 0.0),
    ]
    assert_same_rows(information_value(df, df.columns[1:]), expected)


def test_float_score_equal_to_cutoff_is_classified_negative(spark):
    scored_df = create_df(
        spark, [(cutoff, 0) for cutoff in CUTOFFS], "prediction_score float, label int"
    )
    true_negatives_df = compute_confusion_by_cutoff(scored_df, CUTOFFS).select(
        "cutoff", "tn"
    )
    assert_same_rows(
        true_negatives_df,
        [(cutoff, expected_tn) for expected_tn, cutoff in enumerate(CUTOFFS, 1)],
    )


def test_values_tied_with_saved_deciles_can_span_multiple_bins(spark):
    values_by_month = {
        JAN: [0.1] * 5 + [7.0] * 5,
        FEB: [7.0, 7.0, None, float("nan")],
        MAR: [None],
    }
    df = create_df(
        spark,
        [(month, x) for month, values in values_by_month.items() for x in values],
        "month date, x float",
    )
    saved_deciles = [("m", feature, [7.0] * 4 + [0.1] * 5) for feature in ("x", "X")]
    drift_df = saved_decile_psi(
        df,
        create_df(
            spark, saved_deciles, "folder string, feature string, deciles array<double>"
        ),
        "month",
    )
    expected_feb_psi = psi(*[(0, 0.1)] * 5, (0.6, 0.1))
    assert_same_rows(
        drift_df,
        [
            ("m", "x", JAN, 10, 0.0),
            ("m", "x", FEB, 2, expected_feb_psi),
            ("m", "x", MAR, 0, None),
        ],
    )
