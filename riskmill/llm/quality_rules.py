"""Quality filtering with two fixed thresholds, followed by an isolation forest on text statistics.

Random splits isolate outliers in few steps, so a short mean path length indicates an anomaly. The anomaly threshold is
calibrated on the labelled documents without sampling.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmill.llm.forest import Forest
from riskmill.llm.frames import hash_sample, sanitize_text
from riskmill.llm.quality_classifier import clean_binary_labels
from riskmill.llm.text_statistics import build_measure_matrix, text_counts
from riskmill.runtime import materialize

SCORE_BINS = 10_000


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds and isolation forest hyperparameters.

    Each tree is fitted on ``2 ** depth`` documents, so at most ``trees * 2 ** depth`` rows of statistics are collected.
    Small samples reduce masking, where many similar low-quality documents make each other look normal.
    ``max_good_loss`` is the maximum fraction of documents labelled good that the calibrated threshold may reject.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    measures: tuple[str, ...] = (
        "word_length",
        "symbol_share",
        "non_letter_share",
        "upper_share",
        "letterless_share",
        "short_word_share",
        "sentence_end_share",
        "top_word_share",
        "repeat_share",
    )
    trees: int = 256
    depth: int = 6
    max_good_loss: float = 0.01
    seed: int = 0


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """Return each input row's id, ``text_counts`` fields, ``base_failed``, ``anomaly`` score (0 to 1) and ``kept``.

    A text fails the base rules if it is too short (including null or empty) or too repetitive. Other texts are kept
    unless their anomaly score is strictly above the calibrated threshold. Identical texts get the same result. If no
    documents are labelled bad (see ``clean_binary_labels``), anomalies are not rejected and only the base rules apply.
    """
    counts = F.col("counts")
    too_repetitive = (
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * counts["n_words"]
    )
    doc_stats = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            text_counts(sanitize_text(text_col)).alias("counts"),
        ),
        "text-counts",
    ).withColumn("base_failed", (counts["n_words"] < rules.min_words) | too_repetitive)

    forest = fit_isolation_forest(doc_stats.filter(~F.col("base_failed")), rules)
    scored = doc_stats.withColumn("anomaly", _anomaly_score(forest, rules, counts))
    labelled = scored.filter(~F.col("base_failed")).join(
        clean_binary_labels(labels, id_col, label_col), "id"
    )
    is_kept = ~F.col("base_failed") & (
        F.col("anomaly") <= calibrate_threshold(labelled, rules.max_good_loss)
    )
    return scored.select(
        F.col("id").alias(id_col),
        "counts.*",
        "base_failed",
        "anomaly",
        is_kept.alias("kept"),
    )


def fit_isolation_forest(doc_stats: DataFrame, rules: QualityRules) -> Forest:
    """Fit an isolation forest on uniform samples of ``doc_stats``, which must have ``id`` and ``counts`` columns.

    Leaf values are scaled so that their sum is a row's mean path length divided by the expected path length.
    """
    forest = Forest.unsplit(rules.trees, rules.depth)
    sample = hash_sample(
        doc_stats, rules.trees * 2**rules.depth, "id", "counts", seed=rules.seed
    ).toArrow()
    if sample.num_rows < 2:
        return forest._replace(leaf=forest.leaf + 1 / rules.trees)
    features = build_measure_matrix(sample["counts"].combine_chunks(), rules.measures)
    rng = np.random.default_rng(rules.seed)
    subsample_size = min(len(features), 2**rules.depth)
    for tree in range(rules.trees):
        _grow_tree(
            forest,
            tree,
            features[rng.choice(len(features), subsample_size, replace=False)],
            rules.depth,
            rng,
        )
    return forest._replace(
        leaf=forest.leaf / (rules.trees * _average_path_length(subsample_size))
    )


def calibrate_threshold(labelled: DataFrame, max_good_loss: float) -> float:
    """Return the most accurate anomaly threshold that rejects at most ``max_good_loss`` of the good documents.

    All (``anomaly``, ``label``) rows are aggregated into a histogram. Ties are broken by taking the middle threshold.
    Returns 1, which rejects nothing, if no threshold is more accurate than keeping every document.
    """
    histogram = np.zeros((2, SCORE_BINS + 1))
    for label, score_bin, n_rows in (
        labelled.groupBy("label", F.ceil(F.col("anomaly") * SCORE_BINS))
        .count()
        .collect()
    ):
        histogram[label, score_bin] = n_rows
    bad_above, good_above = histogram.sum(axis=1, keepdims=True) - histogram.cumsum(
        axis=1
    )
    gain = np.where(
        good_above <= max_good_loss * histogram[1].sum(), bad_above - good_above, 0
    )
    best_bins = np.flatnonzero(gain == gain.max())
    return float(best_bins[len(best_bins) // 2] / SCORE_BINS) if gain.max() > 0 else 1.0


def _anomaly_score(forest: Forest, rules: QualityRules, counts: Column) -> Column:
    @F.arrow_udf("double")
    def score_anomalies(batch: pa.Array) -> pa.Array:
        return pa.array(
            2.0 ** -forest.total(build_measure_matrix(batch, rules.measures))
        )

    return score_anomalies(counts)


def _grow_tree(
    forest: Forest,
    tree: int,
    sample: np.ndarray,
    max_depth: int,
    rng: np.random.Generator,
) -> None:
    stack = [(0, 0, sample)]
    while stack:
        depth, level_pos, rows = stack.pop()
        low = rows.min(axis=0, initial=np.inf)
        high = rows.max(axis=0, initial=-np.inf)
        splittable_features = np.flatnonzero(low < high)
        if depth == max_depth or not len(splittable_features):
            forest.leaf[tree, level_pos << (max_depth - depth)] = (
                depth + _average_path_length(len(rows))
            )
            continue
        node = 2**depth - 1 + level_pos
        feature = splittable_features[rng.integers(len(splittable_features))]
        forest.feature[tree, node] = feature
        forest.threshold[tree, node] = rng.uniform(low[feature], high[feature])
        right_mask = rows[:, feature] > forest.threshold[tree, node]
        stack += [
            (depth + 1, 2 * level_pos, rows[~right_mask]),
            (depth + 1, 2 * level_pos + 1, rows[right_mask]),
        ]


def _average_path_length(n_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_rows`` rows."""
    return float(2 * (1 / np.arange(2, n_rows + 1)).sum())
