"""Random forest for binary classification, with trees trained in parallel in Spark tasks."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfload.llm.tasks import with_row_udf_columns

MAX_DEPTH = 20
# Both child indices of a leaf point to the leaf itself. ``share`` is the fraction of positive examples at the node.
NODE_DTYPE = np.dtype(
    [
        ("feature", "<i4"),
        ("threshold", "<f4"),
        ("low", "<i4"),
        ("high", "<i4"),
        ("share", "<f4"),
    ]
)


@dataclass(frozen=True)
class RandomForest:
    trees: tuple[np.ndarray, ...]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability, averaged over all trees."""
        row_indices = np.arange(len(features))
        score_sum = np.zeros(len(features))
        for tree in self.trees:
            nodes = tree[np.zeros_like(row_indices)]
            while (nodes["low"] != nodes["high"]).any():
                is_low = features[row_indices, nodes["feature"]] <= nodes["threshold"]
                nodes = tree[np.where(is_low, nodes["low"], nodes["high"])]
            score_sum += nodes["share"]
        return score_sum / len(self.trees)


def _find_best_split(features: np.ndarray, labels: np.ndarray) -> tuple[int, float]:
    """Return the column index and threshold that minimise Gini impurity. All columns must be non-constant."""
    order = features.argsort(axis=0)
    sorted_values = np.take_along_axis(features, order, axis=0)
    n_low = np.arange(1, len(labels))[:, None]
    n_pos_low = labels[order].cumsum(axis=0)[:-1]
    n_high = len(labels) - n_low
    n_pos_high = labels.sum() - n_pos_low
    impurity = n_pos_low * (1 - n_pos_low / n_low) + n_pos_high * (
        1 - n_pos_high / n_high
    )
    row, column = np.unravel_index(
        np.where(sorted_values[1:] > sorted_values[:-1], impurity, np.inf).argmin(),
        impurity.shape,
    )
    lower, upper = sorted_values[row : row + 2, column]
    midpoint = (lower + upper) / 2
    return column, midpoint if midpoint < upper else lower


def _fit_tree(
    features: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    max_features = math.ceil(math.sqrt(features.shape[1]))
    nodes = []

    def build_subtree(row_indices: np.ndarray, depth: int) -> int:
        node_id = len(nodes)
        positive_rate = labels[row_indices].mean()
        nodes.append((0, 0, node_id, node_id, positive_rate))
        if (
            depth < MAX_DEPTH
            and 0 < positive_rate < 1
            and (
                non_constant := np.flatnonzero(np.ptp(features[row_indices], axis=0))
            ).size
        ):
            feature_subset = rng.permutation(non_constant)[:max_features]
            column, threshold = _find_best_split(
                features[np.ix_(row_indices, feature_subset)], labels[row_indices]
            )
            is_low = features[row_indices, feature_subset[column]] <= threshold
            low = build_subtree(row_indices[is_low], depth + 1)
            high = build_subtree(row_indices[~is_low], depth + 1)
            nodes[node_id] = (
                feature_subset[column],
                threshold,
                low,
                high,
                positive_rate,
            )
        return node_id

    build_subtree(rng.integers(len(labels), size=len(labels)), 0)
    return np.array(nodes, NODE_DTYPE)


def train_random_forest(
    spark: SparkSession,
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    seed: int,
) -> RandomForest:
    """Train each tree on its own bootstrap sample. The caller must limit the size of the training set."""
    training_broadcast = spark.sparkContext.broadcast(
        (features.astype(np.float32), labels)
    )

    def fit_and_serialize_tree(seeds: list[int]) -> tuple[bytes]:
        return (
            _fit_tree(
                *training_broadcast.value, np.random.default_rng(seeds)
            ).tobytes(),
        )

    trees_df = with_row_udf_columns(
        spark.range(n_trees),
        fit_and_serialize_tree,
        "tree binary",
        F.array(F.lit(seed), "id"),
    )
    return RandomForest(
        tuple(np.frombuffer(row.tree, NODE_DTYPE) for row in trees_df.collect())
    )
