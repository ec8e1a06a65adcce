"""A random forest trained with Spark ML and scored with built-in Spark SQL functions."""

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array_repeat, col, lit, when

from ledgerloom.llm.frames import nested_literal, let, materialise, total
from ledgerloom.plans.lineage import create_scratch_folder

_TREES_SCHEMA = "array<array<struct<feature: int, limit: double, left: int, right: int, share: double>>>"


@dataclass(frozen=True)
class Forest:
    """Trees stored as node lists, root first. A leaf's ``share`` is its positive-class fraction."""

    trees: list[list[dict]]
    depth: int

    @classmethod
    def fit(
        cls, examples: DataFrame, n_trees: int, depth: int, seed: int = 0
    ) -> "Forest":
        """Train on ``features``, an array of doubles, and the boolean label ``positive``.

        Single-class input yields a forest that always predicts that class. Empty input yields one
        that always predicts positive.
        """
        examples = materialise(examples, "forest-examples")
        classes = [
            row.positive for row in examples.select("positive").distinct().collect()
        ]
        if len(classes) < 2:
            return cls([[{"left": -1, "share": float(all(classes))}]], 0)
        training_df = examples.select(
            array_to_vector(col("features")).alias("features"),
            col("positive").cast("double").alias("label"),
        )
        model = RandomForestClassifier(numTrees=n_trees, maxDepth=depth, seed=seed).fit(
            training_df
        )
        # The Python API does not expose tree nodes, so read them from the saved model.
        spark = examples.sparkSession
        path = f"{create_scratch_folder(spark, 'forest')}/model"
        model.save(path)
        nodes = (
            spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
        )
        trees = [[] for _ in range(n_trees)]
        for node in sorted(nodes, key=lambda node: node.id):
            trees[node.treeID].append(
                {
                    "feature": node.split.featureIndex,
                    "limit": next(iter(node.split.leftCategoriesOrThreshold), None),
                    "left": node.leftChild,
                    "right": node.rightChild,
                    "share": node.impurityStats[1] / (sum(node.impurityStats) or 1),
                }
            )
        return cls(trees, depth)

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for ``features``, averaged over all trees."""

        def predict_tree(values: Column, tree: Column) -> Column:
            def descend(node: Column, _level: Column) -> Column:
                goes_left = values[node["feature"]] <= node["limit"]
                child = when(goes_left, node["left"]).otherwise(node["right"])
                return when(node["left"] < 0, node).otherwise(tree[child])

            return aggregate(array_repeat(lit(0), self.depth), tree[0], descend)[
                "share"
            ]

        trees = nested_literal(self.trees, _TREES_SCHEMA)
        probability_sum = let(
            features,
            lambda values: total(trees, lambda tree: predict_tree(values, tree)),
        )
        return probability_sum / len(self.trees)
