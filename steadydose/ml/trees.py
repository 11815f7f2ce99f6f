"""Regression trees as they are grown, and how they become an MLlib model.

Nodes are numbered from 1, and the children of node n are 2n and 2n + 1.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import TypeVar

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import SparkSession

from steadydose.ml.leaves import TreeRules
from steadydose.operators.frames import create_report_df
from steadydose.sources.folder import Folder
from steadydose.sources.scratch import new_scratch_path

Ensemble = TypeVar("Ensemble", GBTRegressionModel, RandomForestRegressionModel)

_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double,"
    " impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int,"
    " rightChild: int, split: struct<featureIndex: int,"
    " leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)

# Per inner node, parents first: its feature, and the last bin that goes to the left.
Splits = dict[int, tuple[int, int]]


@dataclass
class Tree:
    """``totals`` holds each node's number of rows and the sum of their targets."""

    weight: float
    splits: Splits = field(default_factory=dict)
    gains: dict[int, float] = field(default_factory=dict)
    totals: dict[int, np.ndarray] = field(default_factory=dict)

    def steps(self) -> dict[int, float]:
        """What each leaf adds to the prediction."""
        means = {node: total / rows for node, (rows, total) in self.totals.items()}
        return {
            node: self.weight * mean
            for node, mean in means.items()
            if node not in self.splits
        }

    def rules(self) -> TreeRules:
        """All that predictions need of the tree."""
        splits = [(node, *split) for node, split in self.splits.items()]
        return TreeRules(splits, list(self.steps().items()))


def to_mllib_model(
    spark: SparkSession,
    family: type[Ensemble],
    learner: Estimator,
    trees: list[Tree],
    feature_count: int,
) -> Ensemble:
    """Hand the trees to MLlib as a saved model, the one way in which it takes given trees."""

    def metadata(kind: str, settings: dict, **more) -> str:
        name = f"org.apache.spark.ml.regression.{kind}"
        origin = {
            "class": name,
            "uid": learner.uid,
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {**origin, "paramMap": settings, "defaultParamMap": {}, **more}
        )

    folder = Folder(spark, new_scratch_path(spark, "trees"))
    nodes = [
        (number, node)
        for number, tree in enumerate(trees)
        for node in _serialize_nodes(tree)
    ]
    create_report_df(spark, nodes, _NODE_SCHEMA).coalesce(1).write.parquet(
        (folder / "data").path
    )
    of_a_tree = metadata("DecisionTreeRegressionModel", {})
    about = [(number, of_a_tree, tree.weight) for number, tree in enumerate(trees)]
    weights = create_report_df(
        spark, about, "treeID int, metadata string, weights double"
    )
    weights.coalesce(1).write.parquet((folder / "treesMetadata").path)
    settings = {param.name: value for param, value in learner.extractParamMap().items()}
    sizes = {"numFeatures": feature_count, "numTrees": len(trees)}
    folder.write_note("metadata", metadata(family.__name__, settings, **sizes))
    return family.load(folder.path)


def _serialize_nodes(tree: Tree) -> Iterator[tuple]:
    """The nodes depth first. Neither predictions nor importances need their variance: it is NaN."""
    ids = {node: place for place, node in enumerate(sorted(tree.totals, key=bin))}
    for node, place in ids.items():
        rows, total = tree.totals[node].tolist()
        branches = -1.0, -1, -1, (-1, [], -1)
        if node in tree.splits:
            feature, last_bin = tree.splits[node]
            split = feature, [last_bin + 0.5], -1
            branches = tree.gains[node], ids[2 * node], ids[2 * node + 1], split
        yield place, total / (rows or 1), math.nan, [rows, total, math.nan], int(
            rows
        ), *branches
