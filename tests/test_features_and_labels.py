from dataclasses import replace

from pyspark.sql import functions as F

from riskmill.feeds import LEDGER
from riskmill.operators.clicks import ClickWindow
from riskmill.operators.features import (
    add_loan_type_flags,
    feature_columns,
    new_loan_features,
    smallest_row_per_key,
)
from riskmill.operators.labels import build_ever_overdue_labels, build_snapshot_labels
from riskmill.operators.readiness import ready_months
from riskmill.queries.data import LendingData
from riskmill.settings import DEFAULTS
from tests.support import assert_same_rows, clean_feed, day, create_df

CLICKS_SCHEMA = "customer_id string, snapshot_date date, fe_1 float, fe_2 float"
LOANS_SCHEMA = "customer_id string, loan_start_date date"


def compute_click_features(spark, start_date: str, clicks: list[tuple]) -> tuple:
    loans_df = create_df(spark, [("A", day(start_date))], LOANS_SCHEMA)
    clicks_df = create_df(
        spark,
        [("A", day(click_date), *measures) for click_date, *measures in clicks],
        CLICKS_SCHEMA,
    )
    (features,) = (
        ClickWindow(["fe_1", "fe_2"], 3).add_features(loans_df, clicks_df).collect()
    )
    return (
        features.avg_fe_1_l3m,
        features.sum_fe_1_l3m,
        features.fe_1_lm,
        features.fe_2_lm,
    )


def test_lookback_window_covers_three_months_before_loan_start(spark):
    clicks = [
        ("2024-01", 100),
        ("2024-02", 1),
        ("2024-03", 2),
        ("2024-04", 6),
        ("2024-05", 100),
    ]
    assert compute_click_features(spark, "2024-05", clicks) == (3, 9, 6, 0)


def test_last_month_features_do_not_fall_back_to_older_rows(spark):
    assert compute_click_features(
        spark, "2024-05", [("2024-02", 1), ("2024-03", 2)]
    ) == (1.5, 3, 0, 0)


def test_mid_month_start_uses_exact_date_window_bounds(spark):
    clicks = [
        ("2024-02-14", 100),
        ("2024-02-15", 1),
        ("2024-04-15", 2),
        ("2024-05-14", 3),
        ("2024-05-15", 100),
    ]
    assert compute_click_features(spark, "2024-05-15", clicks) == (2, 6, 2, 0)


def test_last_month_features_use_lexicographically_smallest_row(spark):
    same_date_clicks = [("2024-04", 1, 9), ("2024-04", 2, 1), ("2024-04", 1, 9)]
    assert compute_click_features(spark, "2024-05", same_date_clicks) == (
        4 / 3,
        4,
        1,
        9,
    )
    assert compute_click_features(
        spark, "2024-05", [("2024-04", 1, 1), ("2024-04", None, 7)]
    ) == (1, 1, 0, 7)


def test_deduplication_uses_precedence_instead_of_column_order(spark):
    df = create_df(spark, [("A", 1, 9), ("A", 2, None)], "k string, b int, a int")
    assert smallest_row_per_key(df, ["k"], ["a", "b"]).select("b", "a").collect() == [
        (2, None)
    ]


def test_loan_type_flags(spark):
    rows = [
        ([],),
        (None,),
        (["Boat Loan"],),
        (["Auto Loan", "Auto Loan", "Credit-Builder Loan"],),
    ]
    flagged_df = add_loan_type_flags(
        create_df(spark, rows, "type_of_loan_list array<string>"), DEFAULTS.features
    )
    assert [
        [name for name, flag in row.asDict().items() if flag]
        for row in flagged_df.collect()
    ] == [
        ["loantype_no_loan"],
        ["loantype_no_loan"],
        [],
        ["loantype_auto_loan", "loantype_credit_builder_loan"],
    ]


def test_features_ignore_future_clicks_and_duplicate_rows(spark, awkward_dir):
    feeds = LendingData(spark, awkward_dir).feeds
    month = day("2024-03")
    future_clicks_df = feeds.clicks.filter(F.col("snapshot_date") >= month).withColumn(
        "fe_1", F.lit(1e6).cast("float")
    )
    modified_feeds = replace(
        feeds,
        clicks=feeds.clicks.union(future_clicks_df),
        ledger=feeds.ledger.union(feeds.ledger).repartition(3),
        financials=feeds.financials.union(feeds.financials),
    )
    features_df = new_loan_features(feeds, [month], DEFAULTS.features)
    assert len(feature_columns(features_df)) == 91 and not features_df.isEmpty()
    assert_same_rows(
        new_loan_features(modified_feeds, [month], DEFAULTS.features), features_df
    )


def test_ready_months_require_contiguous_click_history(spark):
    dates = ["2024-01", "2024-02", "2024-03-15", "2024-05", "2024-06"]
    clicks_df = create_df(
        spark,
        [(day(click_date),) for click_date in dates] + [(None,)],
        "snapshot_date date",
    )
    assert ready_months(clicks_df, 3) == [day("2024-04")]
    assert ready_months(clicks_df, 2, among=[day("2024-06"), day("2024-07")]) == [
        day("2024-07")
    ]


def test_horizon_label_uses_one_snapshot_and_ever_overdue_label_uses_all(spark):
    overdue_by_customer = {"cured": {2}, "at horizon": {4}, "later": {5, 6}}
    rows = [
        {
            "customer_id": customer_id,
            "loan_start_date": day("2024-01"),
            "snapshot_date": day(f"2024-0{1 + installment}"),
            "installment_num": installment,
            "overdue_amt": 10.0 * (installment in overdue_installments),
        }
        for customer_id, overdue_installments in overdue_by_customer.items()
        for installment in range(7)
    ]
    ledger_df = clean_feed(spark, LEDGER, rows)
    horizon_labels_df = build_snapshot_labels(ledger_df, 4).select(
        "customer_id", "label"
    )
    assert_same_rows(horizon_labels_df, [("cured", 0), ("at horizon", 1), ("later", 0)])
    assert [
        row.default_flag
        for row in build_ever_overdue_labels(ledger_df, day("2023-12")).collect()
    ] == [1, 1, 1]
    assert build_ever_overdue_labels(ledger_df, day("2024-01")).isEmpty()
