"""Parse and summarize model cards, the JSON documents that describe each model in the store.

The input has columns ``folder, card_json``. Every folder contains a candidate model except ``deployed_model``, which
is an optional copy of the deployed model.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmill.functions.dates import parse_date_tag
from riskmill.operators.metrics import METRICS
from riskmill.settings import SPLITS

DEPLOYED_FOLDER = "deployed_model"
DECILES = 9

_METRICS_TYPE = "struct<" + ", ".join(f"{metric}: double" for metric in METRICS) + ">"
_RESULTS = ", ".join(f"{split}: {_METRICS_TYPE}" for split in SPLITS)
_DATA_STATS = ", ".join(
    f"rows_{split}: bigint, y_rate_{split}: double" for split in SPLITS
)
CARD_SCHEMA = f"""
    model_version string,
    timestamp string,
    training_window array<string>,
    hp_params struct<n_estimators: double, max_depth: double, learning_rate: double>,
    cv_auc double,
    results struct<{_RESULTS}>,
    monitoring struct<feature_importance_gain: variant, baseline_feature_stats: variant, top_features_for_PSI: variant>,
    data_stats struct<{_DATA_STATS}>
"""


def is_complete_json(document: Column) -> Column:
    """Check that the text is exactly one complete JSON object. Parsing alone would accept a truncated document."""
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), document, F.lit("]"))) == 1
    )
    return F.coalesce(
        F.json_object_keys(document).isNotNull() & is_single_value, F.lit(False)
    )


def parse_cards(documents: DataFrame) -> DataFrame:
    """Parse complete documents into columns and add the dates ``folder_date``, ``window_start`` and ``window_end``.

    Fields that are missing or have the wrong type are null.
    """
    return (
        documents.filter(is_complete_json(F.col("card_json")))
        .select("folder", F.inline(F.array(F.from_json("card_json", CARD_SCHEMA))))
        .withColumns(
            {
                "folder_date": parse_date_tag(F.col("folder")),
                "window_start": parse_date_tag(F.get("training_window", 0)),
                "window_end": parse_date_tag(F.get("training_window", 1)),
            }
        )
    )


def filter_candidates(cards: DataFrame) -> DataFrame:
    """Return the parsed cards, excluding the copy of the deployed model."""
    return cards.filter(F.col("folder") != DEPLOYED_FOLDER)


def get_card_field(cards: DataFrame, folder: str, field: str) -> Column:
    """Return a field of the card in ``folder`` as a scalar subquery, which is null if the card does not exist."""
    return cards.filter(F.col("folder") == folder).select(field).scalar()


def metrics_by_split(cards: DataFrame) -> DataFrame:
    """Return one row per card and split with the training window, hyperparameters, split size and metrics."""
    split_structs = [
        f"struct('{split}' as split, data_stats.rows_{split} as row_count,"
        f" data_stats.y_rate_{split} as positive_rate, results.{split} as metrics)"
        for split in SPLITS
    ]
    return cards.selectExpr(
        "*", f"inline(array({', '.join(split_structs)}))"
    ).selectExpr(
        "folder",
        "split",
        "model_version",
        "window_start",
        "window_end",
        "try_cast(hp_params.n_estimators as int) as n_estimators",
        "try_cast(hp_params.max_depth as int) as max_depth",
        "hp_params.learning_rate",
        "row_count",
        "positive_rate",
        "cv_auc",
        "metrics.*",
    )


def auc_trend(cards: DataFrame, deployed_folder: str = DEPLOYED_FOLDER) -> DataFrame:
    """Return each candidate's AUC, numbered by training end date, and flag the deployed model.

    Uses the first non-null, non-zero AUC among out-of-time, validation, test and cross-validation. If a card has no
    training window, its date falls back to the model version, then to the folder name. There is only about one model
    per month, so an unpartitioned window is acceptable.
    """
    auc_fields = {
        "oot": "results.oot.auc",
        "val": "results.val.auc",
        "test": "results.test.auc",
        "cv": "cv_auc",
    }
    auc_structs = [
        F.when(
            F.col(field) != 0,
            F.struct(F.col(field).alias("auc"), F.lit(source).alias("auc_source")),
        )
        for source, field in auc_fields.items()
    ]
    end_tag = F.coalesce(
        F.get("training_window", 1),
        F.substring_index("model_version", "_", -1),
        "folder",
    )
    return (
        filter_candidates(cards)
        .select(
            "folder",
            parse_date_tag(end_tag).alias("training_end"),
            F.coalesce(*auc_structs).alias("best"),
        )
        .dropna()
        .withColumn(
            "trend_no", F.row_number().over(Window.orderBy("training_end", "folder"))
        )
        .select("folder", "trend_no", "training_end", "best.*")
        .withColumn(
            "is_deployed",
            F.col("training_end").eqNullSafe(
                get_card_field(cards, deployed_folder, "window_end")
            ),
        )
    )


def top_features(cards: DataFrame, top_n: int) -> DataFrame:
    """Return each card's ``top_n`` features by gain, with the number of cards that have each one as a top feature.

    Entries that are not objects or are missing a feature or gain are skipped.
    """
    gain_window = Window.partitionBy("folder").orderBy(F.desc("gain"), "feature")
    ranked = (
        cards.select(
            "folder",
            F.explode(
                _extract_as("monitoring.feature_importance_gain", "array<variant>")
            ).alias("entry"),
        )
        .withColumns(
            {
                "feature": _extract_as("entry", "string", "$.feature"),
                "gain": _extract_as("entry", "double", "$.gain"),
            }
        )
        .drop("entry")
        .dropna()
        .withColumn("feature_rank", F.row_number().over(gain_window))
        .filter(F.col("feature_rank") <= top_n)
    )
    card_counts = ranked.groupBy("feature").agg(
        F.count_distinct("folder").alias("candidate_count")
    )
    return ranked.join(card_counts, "feature").select(
        "folder", "feature_rank", "feature", "gain", "candidate_count"
    )


def extract_baselines(cards: DataFrame) -> DataFrame:
    """Extract each card's training deciles as ``folder, model_version, feature, feature_rank, deciles``.

    A feature is included only if its ``quantiles`` are exactly nine JSON numbers, which are returned as stored.
    ``feature_rank`` is the position of its first occurrence in the card's top features, or null if it is not listed.
    """
    top_feature_names = F.transform(
        _extract_as("monitoring.top_features_for_PSI", "array<variant>"),
        lambda name: F.when(
            F.schema_of_variant(name) == "STRING", _extract_as(name, "string")
        ),
    )
    stats = F.explode(
        _extract_as("monitoring.baseline_feature_stats", "map<string, variant>")
    ).alias("feature", "entry")
    deciles = F.transform(
        _extract_as("entry", "array<variant>", "$.quantiles"),
        lambda value: F.when(
            F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
            _extract_as(value, "double"),
        ),
    )
    rank = F.nullif(F.array_position("listed", F.col("feature")), F.lit(0)).cast("int")
    return (
        cards.select(
            "folder", "model_version", top_feature_names.alias("listed"), stats
        )
        .select(
            "folder",
            "model_version",
            "feature",
            rank.alias("feature_rank"),
            deciles.alias("deciles"),
        )
        .filter(
            (F.size("deciles") == DECILES)
            & F.forall("deciles", lambda value: value.isNotNull())
        )
    )


def _extract_as(value: Column | str, data_type: str, path: str = "$") -> Column:
    """Extract ``path`` from a variant as ``data_type``, returning null if it is missing or the cast fails."""
    return F.try_variant_get(value, path, data_type)
