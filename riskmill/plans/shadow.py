"""Shadow scoring: backtest every stored candidate model on the months after its training period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmill.models.store import ModelStore
from riskmill.operators.joins import union_by_name
from riskmill.operators.metrics import (
    compute_selected_metrics,
    filter_supported_metrics,
)
from riskmill.runtime import map_concurrently, create_empty_df, materialize
from riskmill.settings import DEFAULTS, Settings

SCORE_SCHEMA = "folder string, snapshot_date date, label int, prediction_score double"


def evaluate_candidates(
    labelled_df: DataFrame, models: ModelStore, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per dated candidate, post-training ``snapshot_date`` and configured metric.

    ``labelled_df`` holds feature rows and their labels. Each candidate scans it for the months and columns it needs,
    so it should be a persisted table. Candidates are scored with their own saved preprocessing.

    Columns: ``folder, snapshot_date, metric, row_count, positive_count, metric_value``.
    """
    spark = labelled_df.sparkSession
    candidates = models.dated_candidates()

    def score_candidate(folder: str) -> DataFrame:
        training_end, model = candidates[folder]
        scored = model.add_score(
            labelled_df.filter(F.col("snapshot_date") > training_end)
        )
        return scored.select(
            F.lit(folder).alias("folder"), "snapshot_date", "label", "prediction_score"
        )

    scored = union_by_name(
        [
            create_empty_df(spark, SCORE_SCHEMA),
            *map_concurrently(spark, score_candidate, candidates),
        ]
    )
    metrics = filter_supported_metrics(settings.training.metrics)
    metrics_df = compute_selected_metrics(
        materialize(scored, "shadow-scores"), metrics, ["folder", "snapshot_date"]
    )
    metric_map = F.map_from_arrays(
        F.lit(metrics).cast("array<string>"), F.array(*metrics).cast("array<double>")
    )
    metrics_df = metrics_df.select(
        "*", F.explode(metric_map).alias("metric", "metric_value")
    )
    return metrics_df.select(
        "folder",
        "snapshot_date",
        "metric",
        "row_count",
        "positive_count",
        "metric_value",
    )
