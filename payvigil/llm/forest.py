"""A random forest trained with MLlib and scored with native SQL expressions."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    from_json,
    lit,
    sequence,
    transform,
    when,
)

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
_NODES_TYPE = (
    "array<struct<feature int, threshold double, left int, right int, share double>>"
)


@dataclass(frozen=True)
class Forest:
    """A forest stored as a flat node list. Leaves point to themselves, so extra steps are no-ops."""

    nodes: list[dict[str, float]]
    roots: list[int]
    depth: int

    @classmethod
    def fit(cls, training_df: DataFrame, trees: int, depth: int, seed: int) -> Forest:
        """Fit the probability that ``label`` is 1 from all other columns of a bounded sample.

        On 0/1 labels, regression trees choose the same splits as Gini impurity, and their leaves
        hold probabilities.
        """
        feature_cols = [name for name in training_df.columns if name != "label"]
        features_df = VectorAssembler(
            inputCols=feature_cols, outputCol="features"
        ).transform(training_df)
        regressor = RandomForestRegressor(numTrees=trees, maxDepth=depth, seed=seed)
        # A single sorted partition makes bootstrap sampling deterministic across clusters.
        model = regressor.fit(
            features_df.repartition(1).sortWithinPartitions(*training_df.columns)
        )
        nodes: list[dict[str, float]] = []
        roots = [
            _parse_tree(_NODE_PATTERN.finditer(tree.toDebugString), nodes)
            for tree in model.trees
        ]
        return cls(nodes, roots, depth)

    @classmethod
    def constant(cls, probability: float) -> Forest:
        """Return a single-leaf forest that always predicts ``probability``."""
        return cls([_make_leaf(0, probability)], [0], 1)

    def probability(self, features: Column) -> Column:
        """Return the mean prediction of all trees for an array of features."""
        nodes = from_json(lit(json.dumps(self.nodes)), _NODES_TYPE)
        levels = sequence(lit(1), lit(self.depth))

        def predict(values: Column) -> Column:
            def descend(node_index: Column, _: Column) -> Column:
                node = nodes[node_index]
                goes_left = values[node.feature] <= node.threshold
                return when(goes_left, node.left).otherwise(node.right)

            def add_tree_prediction(acc: Column, root: Column) -> Column:
                return acc + nodes[aggregate(levels, root, descend)].share

            return aggregate(lit(self.roots), lit(0.0), add_tree_prediction) / len(
                self.roots
            )

        # Bind the features to a lambda variable so they are evaluated once, not at every node.
        return transform(array(features), predict)[0]


def _make_leaf(node_index: int, probability: float) -> dict[str, float]:
    return {
        "feature": 0,
        "threshold": 0.0,
        "left": node_index,
        "right": node_index,
        "share": probability,
    }


def _parse_tree(matches: Iterator[re.Match[str]], nodes: list[dict[str, float]]) -> int:
    """Parse a tree listed in preorder, append it to ``nodes`` and return the index of its root."""
    (feature, threshold, prediction), node_index = next(matches).groups(), len(nodes)
    nodes.append(node := _make_leaf(node_index, float(prediction or 0)))
    if not prediction:
        node.update(feature=int(feature), threshold=float(threshold))
        node.update(left=_parse_tree(matches, nodes), right=_parse_tree(matches, nodes))
    return node_index
