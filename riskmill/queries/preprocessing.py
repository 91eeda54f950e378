"""Imputation, encoding and scaling queries. All parameters are fitted on the training months only."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmill.feeds import ATTRIBUTES, FEEDS, FINANCIALS, LOAN_KEY, SNAPSHOT_KEY
from riskmill.models.inputs import ModelInput, fit_inputs, build_input_vector
from riskmill.operators.encoding import (
    fit_frequent_indicators,
    fit_sorted_indicators,
    indicator_array,
)
from riskmill.operators.features import feature_columns
from riskmill.operators.imputation import (
    fill_nulls,
    fit_fill_rules,
    fit_medians,
    fit_modes,
    fit_scales,
    missing_counts,
    nan_as_null,
    standardize,
)
from riskmill.operators.ordering import exact_quantiles
from riskmill.plans.training import train_split
from riskmill.queries.data import LendingData
from riskmill.runtime import materialize, run_concurrently
from riskmill.settings import DEFAULTS

TRAIN_MONTHS = (date(2023, 5, 1), date(2023, 10, 1))
NUMERIC = (
    "monthly_inhand_salary",
    "delay_from_due_date",
    "num_credit_inquiries",
    "credit_utilization_ratio",
)
CATEGORICAL = ("credit_mix", "payment_of_min_amount", "payment_behaviour")


def impute_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute financials using each column's rule: an approximate training median, or a numeric or string constant."""
    df = LendingData(spark, data_dir).clean(FINANCIALS)
    df = df.select(
        *SNAPSHOT_KEY,
        "num_bank_accounts",
        F.isnull("num_bank_accounts").alias("accounts_missing"),
        "changed_credit_limit",
        "monthly_balance",
        "credit_mix",
        "payment_behaviour",
    )
    return fill_nulls(
        df, fit_fill_rules(_filter_training_rows(df), DEFAULTS.history.fill)
    )


def impute_median_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric financials with the exact training median and categorical financials with the training mode."""
    df = nan_as_null(_load_financials(spark, data_dir, *NUMERIC, *CATEGORICAL), NUMERIC)
    train_df = _filter_training_rows(df)
    medians, modes = run_concurrently(
        spark,
        lambda: fit_medians(train_df, NUMERIC),
        lambda: fit_modes(train_df, CATEGORICAL),
    )
    return fill_nulls(df, medians | modes)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize median-imputed financials using the training mean and population standard deviation."""
    df = nan_as_null(_load_financials(spark, data_dir, *NUMERIC), NUMERIC)
    imputed_df = fill_nulls(df, fit_medians(_filter_training_rows(df), NUMERIC))
    return standardize(
        imputed_df, fit_scales(_filter_training_rows(imputed_df), NUMERIC)
    )


def one_hot_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode occupations in training frequency order. Unseen categories get all zeros and a null ``slot``."""
    df = (
        LendingData(spark, data_dir)
        .clean(ATTRIBUTES)
        .select(*SNAPSHOT_KEY, "occupation")
    )
    imputed_df = fill_nulls(
        df, fit_fill_rules(_filter_training_rows(df), DEFAULTS.history.fill)
    )
    indicators = fit_frequent_indicators(
        _filter_training_rows(imputed_df), ["occupation"]
    )
    indicator_names = F.lit([indicator.name for indicator in indicators]).cast(
        "array<string>"
    )
    return (
        imputed_df.withColumn("indicators", indicator_array(indicators, "double"))
        .withColumn(
            "slot", F.expr("int(nullif(array_position(indicators, 1d), 0)) - 1")
        )
        .select(
            *df.columns,
            "slot",
            F.get(indicator_names, "slot").alias("indicator_name"),
            "indicators",
        )
    )


def one_hot_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode categorical financials in sorted order, treating null as a separate category."""
    df = _load_financials(spark, data_dir, *CATEGORICAL)
    return df.withColumn(
        "indicators",
        indicator_array(
            fit_sorted_indicators(_filter_training_rows(df), CATEGORICAL), "int"
        ),
    )


def baseline_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact training deciles of the main financial features, which a model stores as its drift baseline."""
    debt_col = "outstanding_debt"
    variables = [*NUMERIC, "total_emi_per_month", debt_col]
    train_df = _filter_training_rows(_load_financials(spark, data_dir, *variables))
    train_df = train_df.withColumn(
        debt_col,
        FEEDS[FINANCIALS].cleaning.numbers[debt_col].read(F.col(debt_col), "double"),
    )
    return exact_quantiles(train_df, variables, parts=10).selectExpr(
        "variable", "cut_no as decile", "quantile as decile_value", "value_count"
    )


def null_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count training nulls per model input and flag inputs that are imputed automatically without a configured rule."""
    train_df = train_split(LendingData(spark, data_dir).training_set())
    is_configured = F.col("column_name").isin(
        [*DEFAULTS.training.imputed, *DEFAULTS.features.categorical]
    )
    return (
        missing_counts(train_df, feature_columns(train_df))
        .withColumnRenamed("row_count", "train_rows")
        .withColumns(
            {
                "configured": is_configured,
                "auto_handled": (F.col("null_count") > 0) & ~is_configured,
            }
        )
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a feature vector for each training set row. The column metadata lists ``input_names`` in order."""
    df = materialize(LendingData(spark, data_dir).training_set(), "training-set")
    return _assemble_vectors(df, fit_inputs(train_split(df), DEFAULTS))


def scaled_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``design_matrix`` with imputed inputs standardized, using saved and reloaded preprocessing parameters."""
    data = LendingData(spark, data_dir)
    df = materialize(data.training_set(), "training-set")
    scaling_settings = replace(
        DEFAULTS, training=replace(DEFAULTS.training, scale=True)
    )
    data.models.save_inputs("scaled", fit_inputs(train_split(df), scaling_settings))
    return _assemble_vectors(df, data.models.load_inputs("scaled"))


def _assemble_vectors(df: DataFrame, inputs: Sequence[ModelInput]) -> DataFrame:
    vector = build_input_vector(inputs, df).alias(
        "features", metadata={"input_names": [spec.name for spec in inputs]}
    )
    return df.select(*LOAN_KEY, "split", "label", vector)


def _load_financials(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return (
        LendingData(spark, data_dir).financial_figures().select(*SNAPSHOT_KEY, *columns)
    )


def _filter_training_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("snapshot_date").between(*TRAIN_MONTHS))
