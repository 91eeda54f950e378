import pytest

from riskmill.feeds import ATTRIBUTES, FEEDS, FINANCIALS, LEDGER
from riskmill.operators.cleaning import cast_to_declared_types, clean
from tests.support import clean_feed, day, create_df, values


@pytest.mark.parametrize(
    "feed, source, result, cases",
    [
        (
            ATTRIBUTES,
            "age",
            "age",
            {"23_": 23, "2_3": 23, "-500": None, "8000": 120, "_": None},
        ),
        (ATTRIBUTES, "age", "age", {"31.7": 31, "-0.5": None, "30.999999999": 30}),
        (
            ATTRIBUTES,
            "age",
            "age",
            {
                " 24 ": 24,
                "2e1": 20,
                "NaN": None,
                "Infinity": None,
                "3f": None,
                None: None,
            },
        ),
        (
            ATTRIBUTES,
            "age",
            "age_valid",
            {"8000": 1, "0": 1, "abc": 0, "-1": 0, None: 0},
        ),
        # These SSNs are synthetic test data.
        (
            ATTRIBUTES,
            "ssn",
            "ssn",
            {"000-12-3456": "000-12-3456", "000123456": None, "000-12-3456\n": None},
        ),
        (
            ATTRIBUTES,
            "occupation",
            "occupation",
            {"_______": None, "___": "___", "Cook ": "Cook "},
        ),
        (
            FINANCIALS,
            "num_bank_accounts",
            "num_bank_accounts",
            {"-1": None, "99_": 11, None: None},
        ),
        (
            FINANCIALS,
            "num_of_delayed_payment",
            "num_of_delayed_payment",
            {"-2": -2, "29": 28},
        ),
        (
            FINANCIALS,
            "changed_credit_limit",
            "changed_credit_limit",
            {"_": None, "1.5_": None, "0.125": 0.13},
        ),
        (
            FINANCIALS,
            "amount_invested_monthly",
            "amount_invested_monthly",
            {"__10000__": 10000.0, "1_0": None},
        ),
        (
            FINANCIALS,
            "monthly_balance",
            "monthly_balance",
            {"__-333333333333333333333333333__": None, "-2.5": -2.5},
        ),
        (
            FINANCIALS,
            "credit_history_age",
            "credit_history_age_months",
            {
                "10 Years and 9 Months": 129,
                "10 Years": None,
                "NA": None,
                "999999999 Years and 1 Months": None,
            },
        ),
        (
            FINANCIALS,
            "type_of_loan",
            "num_of_loan",
            {
                "Auto Loan, Auto Loan, and Payday Loan": 3,
                "Auto Loan and Payday Loan": 1,
                "A,,B": 3,
                None: 0,
            },
        ),
        (LEDGER, "overdue_amt", "dpd_flag", {0.01: 1, 0.0: 0, -3.0: 0, None: 0}),
    ],
)
def test_cleaning_rule(spark, feed, source, result, cases):
    cleaned_df = clean_feed(
        spark, feed, [{"customer_id": "A", source: raw_value} for raw_value in cases]
    )
    assert values(cleaned_df, result) == pytest.approx(list(cases.values()))


def test_drops_only_rows_with_null_customer_id(spark):
    cleaned_df = clean_feed(
        spark, LEDGER, [{"customer_id": "A"}, {"customer_id": "A"}, {"loan_id": "L"}]
    )
    assert values(cleaned_df, "customer_id") == ["A", "A"]


def test_skips_missing_columns_and_preserves_undeclared_columns(spark):
    raw_df = create_df(
        spark,
        [("A", "40_", "north")],
        "customer_id string, interest_rate string, `branch.name` string",
    )
    cleaned_df = clean(raw_df, FEEDS[FINANCIALS].cleaning)
    assert cleaned_df.first().asDict() == {
        "customer_id": "A",
        "interest_rate": 34,
        "branch.name": "north",
    }


def test_invalid_casts_return_null(spark):
    raw_df = create_df(
        spark,
        [("3.9", "2024-06-01"), ("many", "soon"), ("1e30", None)],
        "n string, d string",
    )
    rows = cast_to_declared_types(raw_df, {"n": "int", "d": "date"}).collect()
    assert rows == [(3, day("2024-06")), (None, None), (None, None)]
