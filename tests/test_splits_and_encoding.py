import pytest

from riskmill.months import month_range, add_months
from riskmill.operators.encoding import (
    Indicator,
    fit_frequent_indicators,
    fit_sorted_indicators,
    indicator_columns,
)
from riskmill.operators.imputation import (
    ScalerParams,
    fit_medians,
    fit_modes,
    fit_scales,
    standardize,
)
from riskmill.operators.splits import (
    add_stratified_folds,
    rolling_windows,
    split_by_calendar,
    get_window_as_of,
    collect_windows_by_cutoff,
)
from riskmill.plans.model_ready import impute_and_encode
from riskmill.settings import DEFAULTS, SplitMonths
from tests.support import assert_same_rows, day, create_df


def test_calendar_splits_are_disjoint_and_count_empty_months(spark):
    start_dates = [
        "2024-12-15",
        "2024-11",
        "2024-10-31",
        "2024-08",
        "2024-07",
        "2024-06-30",
    ]
    split_df = split_by_calendar(
        create_df(spark, [(day(start),) for start in start_dates], "d date"),
        "d",
        SplitMonths(2, 1, 1, 2),
    )
    assert_same_rows(
        split_df, zip(map(day, start_dates), ["oot", "oot", "test", "train", "train"])
    )


def test_rolling_window_uses_latest_nine_mature_months_and_allows_gaps(spark):
    feature_months = month_range(day("2023-03"), day("2024-08"))
    label_months = [
        add_months(month, 4) for month in feature_months if month != day("2023-09")
    ]
    features_df, labels_df = (
        create_df(spark, zip(months), "snapshot_date date")
        for months in (feature_months, label_months)
    )
    windows = collect_windows_by_cutoff(
        rolling_windows(features_df, labels_df, 4, DEFAULTS.training.splits), 4
    )
    window = get_window_as_of(windows, day("2024-05-20"))
    assert (window.first, window.last) == (day("2023-04"), day("2024-01"))
    assert [window.splits[month] for month in window.months] == ["train"] * 6 + [
        "val",
        "test",
        "oot",
    ]
    assert get_window_as_of(windows, day("2024-03")) is None


def test_stratified_folds_are_balanced_and_depend_only_on_rows_and_seed(spark):
    df = spark.range(20_001).selectExpr("string(id) as k", "int(id % 5 = 0) as label")
    folds_df = add_stratified_folds(df, ["k"], 3, seed=1)
    for label in (0, 1):
        fold_sizes = [
            row["count"]
            for row in folds_df.filter(f"label = {label}")
            .groupBy("fold")
            .count()
            .collect()
        ]
        assert len(fold_sizes) == 3 and max(fold_sizes) - min(fold_sizes) <= 1
    assert folds_df.exceptAll(
        add_stratified_folds(df.repartition(5), ["k"], 3, seed=1)
    ).isEmpty()
    assert not folds_df.exceptAll(add_stratified_folds(df, ["k"], 3, seed=2)).isEmpty()


def test_fits_medians_modes_and_scaler_params(spark):
    df = create_df(
        spark,
        [(1, 5, None, "b"), (2, 5, None, "a"), (None, 5, None, None)],
        "x int, c int, e int, t string",
    )
    assert fit_medians(df, ["x", "e"]) == {"x": 1.5}
    assert fit_modes(df, ["t"]) == {"t": "a"}
    assert fit_scales(df, ["x", "c"]) == {
        "x": ScalerParams(1.5, 0.5),
        "c": ScalerParams(5, 1),
    }


def test_standardize_returns_null_when_training_column_is_all_null(spark):
    scaler_params = fit_scales(create_df(spark, [(None,)], "x double"), ["x"])
    assert standardize(
        create_df(spark, [(3.0,)], "x double"), scaler_params
    ).collect() == [(None,)]


def test_imputation_and_encoding_are_fit_on_train_split_only(spark):
    rows = [
        ("train", 30, "Cook"),
        ("train", None, None),
        *[("oot", 99, "Pilot")] * 5,
        ("oot", None, "Cook"),
    ]
    encoded_df = impute_and_encode(
        create_df(spark, rows, "split string, age int, occupation string")
    )
    assert encoded_df.columns == [
        "split",
        "age",
        "occupation_Cook",
        "occupation_Unknown",
    ]
    assert set(encoded_df.collect()) == {
        ("train", 30, 1, 0),
        ("train", 30, 0, 1),
        ("oot", 99, 0, 0),
        ("oot", 30, 1, 0),
    }


def test_categories_are_ordered_by_value_or_frequency(spark):
    df = create_df(spark, zip(["b", "b", "a", "B", None, "😀", "Ｚ"]), "t string")
    assert [indicator.category for indicator in fit_sorted_indicators(df, ["t"])] == [
        "B",
        "a",
        "b",
        "Ｚ",
        "😀",
        None,
    ]
    assert [indicator.category for indicator in fit_frequent_indicators(df, ["t"])] == [
        "b",
        "B",
        "a",
        "Ｚ",
        "😀",
    ]


def test_colliding_indicator_column_names_get_unique_suffixes():
    indicators = [
        Indicator("job", category)
        for category in ("Shop Clerk", "Shop-Clerk", "shop/clerk", "id")
    ]
    assert list(indicator_columns(indicators, ["job_id"])) == [
        "job_Shop_Clerk",
        "job_Shop_Clerk-2",
        "job_shop_clerk-3",
        "job_id-2",
    ]


def test_exceeding_max_categories_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 5 categories"):
        fit_sorted_indicators(
            spark.range(6).selectExpr("string(id) as t"), ["t"], max_categories=5
        )
