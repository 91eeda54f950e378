"""Build loan default labels from the cleaned ledger and join them to features and scores.

``horizon`` is the number of months on book required before a loan is labeled. Each label is a simple aggregate of the
ledger, so duplicate rows have no effect and hot keys are partially aggregated before the shuffle.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmill.feeds import LOAN_KEY, SNAPSHOT_KEY
from riskmill.functions.numbers import is_not_null_or_nan
from riskmill.operators.features import is_new_loan
from riskmill.operators.joins import skew_safe_join, union_by_name

LABEL_KEY = [*LOAN_KEY, "snapshot_date"]


def is_label_row(horizon: int) -> Column:
    """Return a predicate for ledger rows that yield a label: the loan is mature and ``mob`` is at most ``horizon``."""
    return (F.col("mob") <= horizon) & (
        F.col("snapshot_date") >= F.add_months("loan_start_date", horizon)
    )


def is_horizon_row(horizon: int) -> Column:
    """Return a predicate for label rows dated exactly ``horizon`` months after the loan's start."""
    return (F.col("mob") <= horizon) & (
        F.col("snapshot_date") == F.add_months("loan_start_date", horizon)
    )


def build_snapshot_labels(ledger: DataFrame, horizon: int) -> DataFrame:
    """Build a ``label`` per loan and eligible snapshot: 1 if the loan is overdue in that snapshot.

    A previously overdue loan that has cured gets 0. A loan whose installments lag is labeled in multiple snapshots.
    """
    return (
        ledger.filter(is_label_row(horizon))
        .groupBy(*LABEL_KEY)
        .agg(F.max("dpd_flag").alias("label"))
        .withColumn("label_def", F.lit(f"30dpd_{horizon}mob"))
    )


def get_loan_outcomes(ledger: DataFrame, horizon: int) -> DataFrame:
    """Return one ``label`` per mature loan, from the snapshot exactly ``horizon`` months after its start."""
    return (
        ledger.filter(is_horizon_row(horizon))
        .groupBy(*LOAN_KEY)
        .agg(F.max("dpd_flag").alias("label"))
    )


def summarize_overdue_history(ledger: DataFrame, started_after: date) -> DataFrame:
    """Return each loan's ever-overdue flag, first overdue date and last snapshot date, even if it is not yet mature."""
    return (
        ledger.filter(F.col("loan_start_date") > started_after)
        .groupBy(*LOAN_KEY)
        .agg(
            F.max("dpd_flag").alias("default_flag"),
            F.min(F.when(F.col("dpd_flag") == 1, F.col("snapshot_date"))).alias(
                "first_overdue_date"
            ),
            F.max("snapshot_date").alias("last_snapshot_date"),
        )
    )


def build_ever_overdue_labels(ledger: DataFrame, started_after: date) -> DataFrame:
    """Build a ``default_flag`` per loan: 1 if it was ever overdue, even if it later cured."""
    return summarize_overdue_history(ledger, started_after).select(
        *LOAN_KEY, "default_flag"
    )


def get_restated_labels(
    ledger: DataFrame, late_df: DataFrame, horizon: int
) -> DataFrame:
    """Return the snapshot labels added or flipped by late-arriving ledger rows, with the latest arrival time."""
    on_time_df = ledger.withColumn("old_flag", F.col("dpd_flag"))
    return (
        union_by_name([on_time_df, late_df])
        .filter(is_label_row(horizon))
        .groupBy(*LABEL_KEY)
        .agg(
            F.max("old_flag").alias("old_label"),
            F.max("dpd_flag").alias("new_label"),
            F.when(F.max("old_flag").isNull(), "added")
            .otherwise("flipped")
            .alias("change"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(~F.col("old_label").eqNullSafe(F.col("new_label")))
    )


def add_lagged_labels(
    features: DataFrame, labels: DataFrame, horizon: int
) -> DataFrame:
    """Inner-join the feature rows of new loans to their snapshot labels exactly ``horizon`` months later.

    Stored labels take only a few bytes each, so without the merge hint Spark would broadcast millions of them.
    """
    horizon_labels = labels.filter(
        F.col("snapshot_date") == F.add_months("loan_start_date", horizon)
    )
    return features.filter(is_new_loan()).join(
        horizon_labels.select(*LOAN_KEY, "label").hint("merge"), LOAN_KEY
    )


def add_outcomes(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Inner-join non-null, non-NaN scores to their loan's outcome ``label``. Loans are scored in their start month."""
    labels = outcomes.select(
        "customer_id", F.col("loan_start_date").alias("snapshot_date"), "label"
    )
    return skew_safe_join(
        predictions.filter(is_not_null_or_nan(F.col("prediction_score"))),
        labels,
        SNAPSHOT_KEY,
    )
