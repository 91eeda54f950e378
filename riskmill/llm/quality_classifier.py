"""A quality classifier using histogram-based gradient-boosted trees on document-level text statistics.

The model is trained on a bounded sample of the labelled documents. Scoring takes a single pass with no shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmill.llm.forest import Forest
from riskmill.llm.frames import hash_sample, sanitize_text
from riskmill.llm.text_statistics import (
    MEASURES,
    compute_batch_counts,
    build_measure_matrix,
    text_counts,
)

FEATURES = tuple(MEASURES)
SCORE_THRESHOLD = 0.3


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. Statistics for at most ``max_rows`` labelled documents are collected to the driver.

    Each tree uses a random fraction (``feature_share``) of the features so predictions do not rely on a single one.
    """

    max_rows: int = 50_000
    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.1
    feature_share: float = 0.4
    l2: float = 1.0
    min_leaf_weight: float = 0.25
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Models the log-odds that a document is good as ``prior`` plus the sum of its leaf values in ``forest``."""

    prior: float
    forest: Forest

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row of features."""
        return _sigmoid(self.prior + self.forest.total(features))

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that each text is good. Null texts are scored as empty strings."""

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.chances(
                    build_measure_matrix(compute_batch_counts(texts), FEATURES)
                )
            )

        return quality_score(sanitize_text(text_col))


def clean_binary_labels(labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Drop null ids and labels other than 0 or 1, then deduplicate by ``id``, keeping the lowest ``label``."""
    valid_labels = labels.filter(
        F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)
    )
    return valid_labels.groupBy(F.col(id_col).alias("id")).agg(
        F.min(label_col).cast("int").alias("label")
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    params: BoostingParams = BoostingParams(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Train a model to predict ``label_col`` (see ``clean_binary_labels``) from the text alone.

    Training examples are deduplicated by id. If there are no labelled documents, every text scores 0.5; if only one
    class is present, every text scores close to that class.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labelled = clean_binary_labels(labels, id_col, label_col).join(
        texts.select("id"), "id", "left_semi"
    )
    sampled_labels = hash_sample(labelled, params.max_rows, "id", seed=params.seed)
    examples = (
        texts.join(F.broadcast(sampled_labels), "id")
        .select("id", "label", text_counts(sanitize_text("text")).alias("counts"))
        .groupBy("id", "label")
        .agg(F.max("counts").alias("counts"))
        .toArrow()
        .sort_by("id")
    )
    if not examples.num_rows:
        return QualityModel(0.0, Forest.unsplit(0, params.depth))
    features = build_measure_matrix(examples["counts"].combine_chunks(), FEATURES)
    return fit_boosted_trees(features, examples["label"].to_numpy(), params)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = SCORE_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= threshold``, else 0). Identical texts get the same score."""
    scored = docs.withColumn("score", model.score(text_col))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_boosted_trees(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams
) -> QualityModel:
    """Fit trees by Newton boosting on the logistic loss. Features are quantile-binned once, before training."""
    bin_edges = np.quantile(features, np.arange(1, params.bins) / params.bins, axis=0).T
    binned = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    forest = Forest.unsplit(params.trees, params.depth)
    margins = np.full(len(labels), prior)
    row_idx = np.arange(len(labels))
    rng = np.random.default_rng(params.seed)
    for tree in range(params.trees):
        feature_subset = rng.permutation(len(binned))[
            : math.ceil(len(binned) * params.feature_share)
        ]
        probs = _sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        node_idx = np.zeros(len(labels), np.int64)
        for n_nodes in 2 ** np.arange(params.depth):
            best_idx, split_bin, should_split = _find_best_splits(
                binned[feature_subset], node_idx, n_nodes, residuals, hessians, params
            )
            feature = feature_subset[best_idx]
            level = slice(n_nodes - 1, 2 * n_nodes - 1)
            forest.feature[tree, level] = feature
            forest.threshold[tree, level] = np.where(
                should_split, bin_edges[feature, split_bin], np.inf
            )
            node_idx = 2 * node_idx + (
                should_split[node_idx]
                & (binned[feature[node_idx], row_idx] > split_bin[node_idx])
            )
        residual_sum, hessian_sum = (
            np.bincount(node_idx, values, 2**params.depth)
            for values in (residuals, hessians)
        )
        forest.leaf[tree] = (
            params.learning_rate * residual_sum / (hessian_sum + params.l2)
        )
        margins += forest.leaf[tree, node_idx]
    return QualityModel(prior, forest)


def _find_best_splits(
    binned: np.ndarray,
    node_idx: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each node in a level, return the best feature, the left child's last bin and whether the gain is positive."""
    histogram_idx = binned + node_idx * params.bins

    def compute_split_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        histograms = [
            np.bincount(row, values, n_nodes * params.bins).reshape(n_nodes, -1)
            for row in histogram_idx
        ]
        cumulative = np.stack(histograms, axis=1).cumsum(axis=2)
        return cumulative[..., :-1], cumulative[..., -1:] - cumulative[..., :-1]

    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + params.l2)

    (left_resid, right_resid), (left_hess, right_hess) = compute_split_sums(
        residuals
    ), compute_split_sums(hessians)
    gain = (
        score_leaf(left_resid, left_hess)
        + score_leaf(right_resid, right_hess)
        - score_leaf(left_resid + right_resid, left_hess + right_hess)
    )
    gain = np.where(
        np.minimum(left_hess, right_hess) >= params.min_leaf_weight, gain, 0
    ).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), params.bins - 1)
    return feature, split_bin, gain.max(axis=1) > 1e-9


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
