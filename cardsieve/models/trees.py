"""Boosted trees as plain Python values, with conversion to MLlib models for scoring and persistence."""

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from math import nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve.cluster import get_shared_dir
from cardsieve.models import blocks
from cardsieve.sources import files

# Serialize the helper module with each task's closure, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(blocks)

NODE_SCHEMA = """
    treeID int, nodeData struct<
        id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, gain double,
        leftChild int, rightChild int,
        split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""

# (node index, feature index, threshold). Split k creates child nodes 2k + 1 and 2k + 2.
Split = tuple[int, int, float]

# A tree's splits and each node's contribution to the raw prediction.
BoostingStep = tuple[list[Split], np.ndarray]


@dataclass(frozen=True)
class Tree:
    """A regression tree: ``splits`` with their variance reductions, and each node's weight and mean residual.

    The tree adds ``rate`` times a leaf's mean to the model's raw prediction.
    """

    splits: list[Split]
    gains: list[float]
    weights: list[float]
    means: list[float]
    rate: float

    @property
    def step(self) -> BoostingStep:
        return self.splits, self.rate * np.array(self.means)

    def saved_nodes(self) -> list[dict]:
        """Return MLlib node records, depth first. Impurities are NaN because squared residuals are not summed."""
        split_index_by_node = {
            split[0]: index for index, split in enumerate(self.splits)
        }
        nodes = []

        def visit(node_index: int) -> int:
            weight = self.weights[node_index]
            mean = self.means[node_index]
            record = {
                "id": len(nodes),
                "prediction": mean,
                "impurity": nan,
                "rawCount": int(weight),
            }
            record |= {"impurityStats": [weight, weight * mean, nan], "gain": -1.0}
            record |= {"leftChild": -1, "rightChild": -1, "split": (-1, [], -1)}
            nodes.append(record)
            if (split_index := split_index_by_node.get(node_index)) is not None:
                _, feature, threshold = self.splits[split_index]
                record |= {
                    "gain": self.gains[split_index],
                    "split": (feature, [threshold], -1),
                }
                record |= {
                    "leftChild": visit(2 * split_index + 1),
                    "rightChild": visit(2 * split_index + 2),
                }
            return record["id"]

        visit(0)
        return nodes


def to_mllib_model(
    spark: SparkSession, trees: Sequence[Tree], num_features: int
) -> GBTClassificationModel:
    """Write the trees in MLlib's format and load them as a model, since MLlib has no public node constructor."""
    uid = f"trees-{uuid.uuid4().hex}"
    path = f"{get_shared_dir(spark)}/{uid}"

    def build_metadata(class_name: str, **extra: int) -> str:
        base = {
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": uid,
            "defaultParamMap": {},
        }
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.{class_name}",
                "paramMap": {"impurity": "variance"},
                **base,
                **extra,
            }
        )

    def write_parquet(folder: str, records: list[dict], schema: str) -> None:
        buffer = pa.BufferOutputStream()
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(schema))),
            buffer,
        )
        files.publish_bytes(
            spark, f"{path}/{folder}/part-00000.parquet", buffer.getvalue().to_pybytes()
        )

    metadata = build_metadata(
        "classification.GBTClassificationModel",
        numFeatures=num_features,
        numTrees=len(trees),
    )
    files.publish_text(spark, f"{path}/metadata/part-00000", metadata)
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel")
    tree_records = [
        {"_1": tree_id, "_2": tree_metadata, "_3": tree.rate}
        for tree_id, tree in enumerate(trees)
    ]
    write_parquet("treesMetadata", tree_records, "_1 int, _2 string, _3 double")
    nodes = [
        {"treeID": tree_id, "nodeData": node}
        for tree_id, tree in enumerate(trees)
        for node in tree.saved_nodes()
    ]
    write_parquet("data", nodes, NODE_SCHEMA)
    return GBTClassificationModel.load(path)


def read_steps(
    spark: SparkSession, model: GBTClassificationModel
) -> list[BoostingStep]:
    """Extract the boosting steps from an MLlib model by saving it and reading its node table."""
    path = f"{get_shared_dir(spark)}/trees-{uuid.uuid4().hex}"
    model.save(path)
    node_data = {
        (row.treeID, row.nodeData.id): row.nodeData
        for row in spark.read.parquet(f"{path}/data").collect()
    }
    steps = []
    for tree_id, tree_weight in enumerate(model.treeWeights):
        nodes, splits = [node_data[tree_id, 0]], []
        for node_index, node in enumerate(nodes):
            if node.leftChild >= 0:
                splits.append(
                    (
                        node_index,
                        node.split.featureIndex,
                        node.split.leftCategoriesOrThreshold[0],
                    )
                )
                nodes += [
                    node_data[tree_id, node.leftChild],
                    node_data[tree_id, node.rightChild],
                ]
        steps.append(
            (splits, tree_weight * np.array([node.prediction for node in nodes]))
        )
    return steps
