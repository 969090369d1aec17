"""A random forest trained with Spark ML and evaluated as a plain SQL expression."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

# Matches the split and leaf lines of a tree's debug string, which lists nodes in preorder.
_NODE_PATTERN = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<bound>\S+)\)|Predict: (?P<vote>[01])"
)


def _tree_to_sql(nodes: Iterator[re.Match]) -> str:
    node = next(nodes)
    if node["vote"]:
        return node["vote"]
    condition = f"features[{node['feature']}] <= {node['bound']}D"
    return f"IF({condition}, {_tree_to_sql(nodes)}, {_tree_to_sql(nodes)})"


@dataclass(frozen=True)
class Forest:
    """A forest stored as easily serialized SQL strings, each mapping ``features`` to 0 or 1.

    Unlike a fitted model's ``transform``, an expression can score array elements in place, which
    avoids exploding and regrouping rows.
    """

    trees: Sequence[str]

    @classmethod
    def fit(cls, train_df: DataFrame, trees: int, depth: int, seed: int) -> Forest:
        """Train on rows with a ``features`` array and a ``label`` of 0 or 1."""
        classifier = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed)
        model = classifier.fit(
            train_df.withColumn("features", array_to_vector("features"))
        )
        return cls(
            tuple(
                _tree_to_sql(_NODE_PATTERN.finditer(tree.toDebugString))
                for tree in model.trees
            )
        )

    @property
    def vote_share(self) -> str:
        """SQL expression for the fraction of trees that predict 1."""
        return f"({' + '.join(self.trees)}) / {len(self.trees)}D"
