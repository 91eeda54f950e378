"""Binary classification metrics for loan default scores.

Every operator takes rows with a score and a 0/1 label, and returns one row per ``by`` group. Null and NaN scores are
ignored. AUC is the fraction of (default, non-default) pairs in which the default scores higher, with ties counting as
half. Gini is ``2 * auc - 1``. KS is the maximum distance between the two classes' CDFs. All three are null if a group
is missing a class. Cutoffs are cast to the score's data type, so a float score of 0.1 does not exceed a cutoff of 0.1.
"""

import logging
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmill.functions.numbers import is_not_null_or_nan
from riskmill.operators.ordering import (
    add_running_totals,
    add_small_group_running_totals,
)
from riskmill.settings import PerformanceFloors

logger = logging.getLogger(__name__)

RANKING_METRICS = ("auc", "gini", "ks")
THRESHOLD_METRICS = ("accuracy", "precision", "recall", "f1")
METRICS = RANKING_METRICS + THRESHOLD_METRICS
BREACH_FLAGS = ("auc_breached", "gini_breached", "ks_breached", "breach_flag")
DEFAULT_CUTOFF = 0.5
PROBABILITY_EPSILON = 1e-15
# SQL expressions for the threshold metrics over the confusion matrix counts. A zero denominator gives 0.
THRESHOLD_METRIC_EXPRS = (
    "coalesce(try_divide(tp + tn, tp + fp + fn + tn), 0d) as accuracy",
    "coalesce(try_divide(tp, tp + fp), 0d) as precision",
    "coalesce(try_divide(tp, tp + fn), 0d) as recall",
    "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0d) as f1",
)


def rank_metrics(
    df: DataFrame,
    by: Sequence[str] = (),
    score: str = "prediction_score",
    label: str = "label",
) -> DataFrame:
    """Compute ``row_count, positive_count`` and the exact ``auc, gini, ks`` for groups of any size."""
    return (
        _cumulative_class_counts(df, by, score, label)
        .groupBy(*by)
        .agg(*_ranking_aggregates())
    )


def compute_auc_intervals(
    df: DataFrame,
    by: Sequence[str] = (),
    score: str = "prediction_score",
    label: str = "label",
    confidence: float = 0.95,
) -> DataFrame:
    """Compute the exact ``auc``, its ``standard_error`` and the confidence interval ``auc_low, auc_high``.

    The standard error (DeLong et al., 1988) comes from the within-class variance of each row's fraction of concordant
    pairs, and reuses the AUC's running totals. It is null unless each class has at least two rows. The interval is
    clipped to [0, 1].
    """

    def build_variance_sql(this_class: str, other_class: str) -> str:
        placement = f"double(2 * {other_class}_below + {other_class})"
        n = f"double(sum({this_class}))"
        numerator = f"greatest({n} * sum({this_class} * pow({placement}, 2)) - pow(sum({this_class} * {placement}), 2), 0)"
        return (
            f"try_divide({numerator}, pow(2 * {n} * sum({other_class}), 2) * ({n} - 1))"
        )

    std_error = F.expr(
        f"sqrt({build_variance_sql('positives', 'negatives')} + {build_variance_sql('negatives', 'positives')})"
    )
    metrics_df = (
        _cumulative_class_counts(df, by, score, label)
        .groupBy(*by)
        .agg(*_ranking_aggregates(), std_error.alias("standard_error"))
    )
    margin = NormalDist().inv_cdf((1 + confidence) / 2) * F.col("standard_error")
    lower = F.greatest(F.col("auc") - margin, F.lit(0.0))
    upper = F.least(F.col("auc") + margin, F.lit(1.0))
    bounds = {
        "auc_low": F.when(margin.isNotNull(), lower),
        "auc_high": F.when(margin.isNotNull(), upper),
    }
    return metrics_df.drop("gini", "ks").withColumns(bounds)


def compute_calibration(
    df: DataFrame,
    by: Sequence[str] = (),
    score: str = "prediction_score",
    label: str = "label",
) -> DataFrame:
    """Compute calibration metrics: ``row_count, mean_score, default_rate, brier, log_loss, excess_z``.

    ``excess_z`` is the z-score of observed minus expected defaults, and is null if every score is 0 or 1. For log loss,
    the probability of the observed outcome is floored at ``PROBABILITY_EPSILON``.
    """
    probability = F.col("score").cast("double")
    outcome = F.col("positives")
    likelihood = F.greatest(
        F.when(outcome == 1, probability).otherwise(1 - probability),
        F.lit(PROBABILITY_EPSILON),
    )
    return (
        _select_class_indicators(df, by, score, label)
        .groupBy(*by)
        .agg(
            F.count("*").alias("row_count"),
            F.avg(probability).alias("mean_score"),
            F.avg(outcome).alias("default_rate"),
            F.avg((outcome - probability) ** 2).alias("brier"),
            F.avg(-F.ln(likelihood)).alias("log_loss"),
            F.try_divide(
                F.sum(outcome - probability),
                F.sqrt(F.sum(probability * (1 - probability))),
            ).alias("excess_z"),
        )
    )


def confusion_metrics(
    df: DataFrame,
    by: Sequence[str] = (),
    score: str = "prediction_score",
    label: str = "label",
    cutoff: float = DEFAULT_CUTOFF,
) -> DataFrame:
    """Compute ``tp, fp, fn, tn`` and the threshold metrics. A score strictly above ``cutoff`` predicts a default."""
    aggregates = _confusion_aggregates(_cast_to_score_type(cutoff, df, score))
    return _add_threshold_metrics(
        _select_class_indicators(df, by, score, label).groupBy(*by).agg(*aggregates)
    )


def compute_confusion_by_cutoff(
    df: DataFrame,
    cutoffs: Sequence[float],
    by: Sequence[str] = (),
    score: str = "prediction_score",
    label: str = "label",
) -> DataFrame:
    """Compute ``confusion_metrics`` for each ``cutoff`` in one pass by binning scores between adjacent cutoffs."""
    band_index = sum(
        (F.col("score") > _cast_to_score_type(cutoff, df, score)).cast("int")
        for cutoff in cutoffs
    )
    bands = _select_class_indicators(df, by, score, label).groupBy(
        *by, band_index.alias("band")
    )
    counts = bands.agg(
        F.max("score").alias("score"),
        *[F.sum(name).alias(name) for name in ("positives", "negatives")],
    )
    counts_by_cutoff = counts.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
    aggregates = _confusion_aggregates(_cast_to_score_type(F.col("cutoff"), df, score))
    return _add_threshold_metrics(
        counts_by_cutoff.groupBy(*by, "cutoff").agg(*aggregates)
    )


def compute_all_metrics(
    df: DataFrame,
    by: Sequence[str] = (),
    score: str = "prediction_score",
    label: str = "label",
    cutoff: float = DEFAULT_CUTOFF,
) -> DataFrame:
    """Compute the columns of both ``rank_metrics`` and ``confusion_metrics`` in one pass."""
    aggregates = [
        *_ranking_aggregates(),
        *_confusion_aggregates(_cast_to_score_type(cutoff, df, score)),
    ]
    return _add_threshold_metrics(
        _cumulative_class_counts(df, by, score, label).groupBy(*by).agg(*aggregates)
    )


def filter_supported_metrics(names: Sequence[str]) -> list[str]:
    """Return the distinct names that are in ``METRICS``. Unknown names are skipped with a warning."""
    for unknown in sorted(set(names) - set(METRICS)):
        logger.warning(
            "Skipping the unknown metric %s; there are %s.", unknown, ", ".join(METRICS)
        )
    return [name for name in dict.fromkeys(names) if name in METRICS]


def compute_selected_metrics(
    df: DataFrame, metrics: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count, positive_count`` and the requested metrics. Scores are sorted only for ranking metrics."""
    if set(metrics) & set(RANKING_METRICS):
        metrics_df = compute_all_metrics(df, by)
    else:
        count_exprs = "tp + fp + fn + tn as row_count", "tp + fn as positive_count"
        metrics_df = confusion_metrics(df, by).selectExpr("*", *count_exprs)
    return metrics_df.select(*by, "row_count", "positive_count", *metrics)


def approximate_rank_metrics(
    df: DataFrame,
    by: Sequence[str] = (),
    score: str = "prediction_score",
    label: str = "label",
    tolerance: float = 0.002,
) -> DataFrame:
    """Approximate ``rank_metrics`` without shuffling scores. AUC and KS are within ``tolerance`` for any distribution.

    Each class is represented by evenly spaced quantiles from a sketch. The spacing and the sketch each add at most a
    quarter of the tolerance to the error in that class's CDF, and the errors of the two classes add up.
    """
    quantile_count = int(2 / tolerance)
    percentiles_sql = ", ".join(
        f"{(i + 0.5) / quantile_count!r}d" for i in range(quantile_count)
    )
    sketches = (
        _select_class_indicators(df, by, score, label)
        .groupBy(*by, (F.col("positives") == 1).alias("is_positive"))
        .agg(
            F.percentile_approx(
                "score", F.expr(f"array({percentiles_sql})"), 4 * quantile_count
            ).alias("scores"),
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
        )
    )
    # Weight each quantile by its full class count so that the weights stay integers and the counts stay exact.
    counts = _count_classes_by_score(
        sketches.withColumn("score", F.explode("scores")), by
    )
    return (
        add_small_group_running_totals(counts, by, "score", ["positives", "negatives"])
        .groupBy(*by)
        .agg(*_ranking_aggregates())
        .withColumns(
            {
                name: F.expr(f"{name} div {quantile_count}")
                for name in ("row_count", "positive_count")
            }
        )
    )


def add_breach_flags(
    metrics_df: DataFrame,
    period_column: str,
    thresholds: PerformanceFloors,
    by: Sequence[str] = (),
) -> DataFrame:
    """Flag metrics that fall below their thresholds, given one row of metrics per period.

    A null metric is not a breach. An AUC or Gini breach sets ``breach_flag`` immediately. KS is noisier, so it sets
    the flag only if it was also breached in the previous period.
    """
    breach_flags = {
        f"{metric}_breached": F.coalesce(
            F.col(metric) < getattr(thresholds, metric), F.lit(False)
        )
        for metric in RANKING_METRICS
    }
    previous_ks_breached = F.lag("ks_breached", 1, False).over(
        Window.partitionBy(*by).orderBy(period_column)
    )
    return metrics_df.withColumns(breach_flags).withColumn(
        "breach_flag",
        F.col("auc_breached")
        | F.col("gini_breached")
        | (F.col("ks_breached") & previous_ks_breached),
    )


def _select_class_indicators(
    df: DataFrame, by: Sequence[str], score: str, label: str
) -> DataFrame:
    is_positive = (F.col(label) == 1).cast("bigint")
    return df.filter(
        is_not_null_or_nan(F.col(score)) & F.col(label).isNotNull()
    ).select(
        *by,
        F.col(score).alias("score"),
        is_positive.alias("positives"),
        (1 - is_positive).alias("negatives"),
    )


def _count_classes_by_score(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.groupBy(*by, "score").agg(
        F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
    )


def _cumulative_class_counts(
    df: DataFrame, by: Sequence[str], score: str, label: str
) -> DataFrame:
    counts = _count_classes_by_score(_select_class_indicators(df, by, score, label), by)
    return add_running_totals(counts, by, "score", ["positives", "negatives"])


def _ranking_aggregates() -> list[Column]:
    """Build the aggregate expressions for the row counts and ranking metrics.

    Pairs are counted as doubles to avoid overflow, and divided only once so that rounding does not move a metric that
    is exactly at its threshold.
    """
    pair_count = "max(double(positives_total) * negatives_total)"
    auc = f"try_divide(sum(double(positives) * (negatives_below + negatives / 2)), {pair_count})"
    scaled_cdf_diff = (
        "double(positives_below + positives) * negatives_total"
        " - double(negatives_below + negatives) * positives_total"
    )
    return [
        F.expr("coalesce(sum(positives + negatives), 0) as row_count"),
        F.expr("coalesce(sum(positives), 0) as positive_count"),
        F.expr(f"{auc} as auc"),
        F.expr(f"2 * {auc} - 1 as gini"),
        F.expr(f"try_divide(max(abs({scaled_cdf_diff})), {pair_count}) as ks"),
    ]


def _cast_to_score_type(cutoff: float | Column, df: DataFrame, score: str) -> Column:
    return F.lit(cutoff).cast(
        "float" if dict(df.dtypes)[score] == "float" else "double"
    )


def _confusion_aggregates(cutoff: Column) -> list[Column]:
    predicted_positive = F.col("score") > cutoff
    confusion_cells = {
        "tp": F.when(predicted_positive, F.col("positives")),
        "fp": F.when(predicted_positive, F.col("negatives")),
        "fn": F.when(~predicted_positive, F.col("positives")),
        "tn": F.when(~predicted_positive, F.col("negatives")),
    }
    return [
        F.coalesce(F.sum(count_expr), F.lit(0)).alias(name)
        for name, count_expr in confusion_cells.items()
    ]


def _add_threshold_metrics(confusion_df: DataFrame) -> DataFrame:
    return confusion_df.selectExpr("*", *THRESHOLD_METRIC_EXPRS)
