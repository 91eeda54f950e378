"""Model promotion decisions and the model registry."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmill.operators.cards import DEPLOYED_FOLDER, filter_candidates, get_card_field
from riskmill.operators.joins import union_by_name

# Out-of-time metrics stored in the registry, in column order.
REGISTRY_METRICS = ("auc", "gini", "ks", "f1", "accuracy", "precision", "recall")
REGISTRY_SCHEMA = (
    "model_version string, snapshot_date date, "
    + "".join(f"oot_{metric} double, " for metric in REGISTRY_METRICS)
    + "training_window array<string>, trained_at string, currently_deployed string"
)


@dataclass(frozen=True)
class LiveModel:
    """The deployed candidate and the out-of-time AUC it was selected on."""

    folder: str | None = None
    oot_auc: float | None = None


def decide_promotions(
    runs: DataFrame,
    cards: DataFrame,
    reports: DataFrame,
    deployment_date: date,
    horizon: int,
    initial_model: LiveModel = LiveModel(),
) -> DataFrame:
    """Return the ``action`` for each ``run_month``, the report it was based on and the resulting live model.

    The best candidate is deployed on the deployment date ("deploy") and whenever the latest report shows a breach
    ("promote"). Runs before that date "skip" and all others "keep". The best candidate has the highest out-of-time
    AUC, with ties going to the oldest.

    A month's candidate and report both need labels from ``horizon`` months later, and a run decides before it trains
    and monitors. Both therefore become available after ``horizon + 1`` months, which prevents look-ahead bias. Runs,
    candidates and reports are merged into one row per date, and the best candidate and latest report are carried
    forward.
    """
    lag_months = horizon + 1
    auc = F.col("results.oot.auc")
    available_candidates = (
        filter_candidates(cards)
        .filter(auc.isNotNull() & F.col("folder_date").isNotNull())
        .select(
            F.add_months("folder_date", lag_months).alias("run_month"),
            F.struct(
                (-auc).alias("rank"), "folder_date", "folder", auc.alias("oot_auc")
            ).alias("best"),
        )
    )
    available_reports = reports.select(
        F.add_months("prediction_snapshot", lag_months).alias("run_month"),
        F.struct("prediction_snapshot", "breach_flag").alias("report"),
    )
    running_window = Window.orderBy("run_month")
    action = (
        F.when(F.col("run_month") < deployment_date, "skip")
        .when(F.col("best").isNull(), "keep")
        .when(F.col("run_month") == deployment_date, "deploy")
        .when(F.col("report.breach_flag"), "promote")
        .otherwise("keep")
    )
    deployed_model = F.when(F.col("action").isin("deploy", "promote"), F.col("best"))
    return (
        union_by_name(
            [
                runs.withColumn("is_run", F.lit(True)),
                available_candidates,
                available_reports,
            ]
        )
        .groupBy("run_month")
        .agg(
            F.bool_or("is_run").alias("is_run"),
            F.min("best").alias("best"),
            F.max("report").alias("report"),
        )
        .withColumns(
            {
                "best": F.min("best").over(running_window),
                "report": F.max("report").over(running_window),
            }
        )
        .filter("is_run")
        .withColumn("action", action)
        .withColumn(
            "live", F.last(deployed_model, ignorenulls=True).over(running_window)
        )
        .select(
            "run_month",
            "action",
            F.col("report.prediction_snapshot").alias("report_month"),
            F.coalesce("live.folder", F.lit(initial_model.folder)).alias(
                "deployed_folder"
            ),
            F.coalesce("live.oot_auc", F.lit(initial_model.oot_auc)).alias("oot_auc"),
        )
    )


def build_promotion_records(decisions: DataFrame) -> DataFrame:
    """Build an audit record for each deployment or promotion, even if the selected model was already live."""
    is_promotion = F.col("action") == "promote"
    return decisions.filter(F.col("action").isin("deploy", "promote")).select(
        "run_month",
        F.col("deployed_folder").alias("promoted_model"),
        "oot_auc",
        F.when(is_promotion, F.col("report_month")).alias("triggered_by"),
        F.when(is_promotion, "monitoring_breach")
        .otherwise("initial_deployment")
        .alias("reason"),
        F.current_timestamp().alias("promoted_at"),
    )


def merge_registry(
    registry: DataFrame, cards: DataFrame, live_folder: str = DEPLOYED_FOLDER
) -> DataFrame:
    """Upsert candidates into the registry by model version. Rows whose candidate no longer exists are unchanged.

    A model card without a version uses its folder name. If folders share a version, the one that sorts last is kept.
    """
    is_live = F.col("model_version") == get_card_field(
        cards, live_folder, "model_version"
    )
    updates = filter_candidates(cards).select(
        "folder",
        F.coalesce("model_version", "folder").alias("model_version"),
        F.col("folder_date").alias("snapshot_date"),
        *[
            F.col(f"results.oot.{metric}").alias(f"oot_{metric}")
            for metric in REGISTRY_METRICS
        ],
        F.coalesce("training_window", F.array().cast("array<string>")).alias(
            "training_window"
        ),
        F.coalesce(
            "timestamp", F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss")
        ).alias("trained_at"),
        F.when(is_live, "Yes").otherwise("No").alias("currently_deployed"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("model_version").orderBy(F.desc_nulls_last("folder"))
    )
    return (
        union_by_name([updates, registry])
        .withColumn("place", row_number)
        .filter("place = 1")
        .drop("folder", "place")
    )
