"""A random forest trained with Spark ML and evaluated as a SQL expression, so it can score array elements."""

import json
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.columns import let
from chatterlake.sources.scratch import new_scratch_folder

_TREES_SCHEMA = "array<array<struct<feature int, threshold double, left int, right int, share double>>>"


@dataclass(frozen=True)
class Forest:
    """A serialized forest. `trees` is JSON with one node list per tree, root first. Leaves point to themselves."""

    trees: str
    depth: int

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for a `features` array, averaged over all trees."""
        trees = F.from_json(F.lit(self.trees), _TREES_SCHEMA)

        def score_tree(values: Column, tree: Column) -> Column:
            def select_child(node: Column, _: Column) -> Column:
                goes_left = F.get(values, node["feature"]) <= node["threshold"]
                return F.get(
                    tree, F.when(goes_left, node["left"]).otherwise(node["right"])
                )

            return F.aggregate(
                F.array_repeat(F.lit(0), self.depth), F.get(tree, 0), select_child
            )["share"]

        def sum_tree_scores(values: Column) -> Column:
            return F.aggregate(
                trees, F.lit(0.0), lambda acc, tree: acc + score_tree(values, tree)
            )

        return let(features, sum_tree_scores) / F.size(trees)


def train_forest(examples: DataFrame, trees: int, depth: int) -> Forest:
    """Train a forest to predict the boolean `label` from the numeric `features` array. Requires at least one row."""
    spark = examples.sparkSession
    train_df = examples.select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("label").cast("double"),
    )
    model_path = new_scratch_folder(spark)
    RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=0).fit(train_df).save(
        model_path
    )

    nodes_by_tree = [[] for _ in range(trees)]
    node_rows = (
        spark.read.parquet(f"{model_path}/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    for node in sorted(node_rows, key=lambda row: row.id):
        is_leaf = node.leftChild < 0
        nodes_by_tree[node.treeID].append(
            {
                "feature": 0 if is_leaf else node.split.featureIndex,
                "threshold": (
                    0.0 if is_leaf else node.split.leftCategoriesOrThreshold[0]
                ),
                "left": node.id if is_leaf else node.leftChild,
                "right": node.id if is_leaf else node.rightChild,
                "share": sum(node.impurityStats[1:]) / max(sum(node.impurityStats), 1),
            }
        )
    return Forest(json.dumps(nodes_by_tree, separators=(",", ":")), depth)
