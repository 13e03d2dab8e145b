"""Shared storage for job outputs."""

import re
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cardsieve.cluster import get_shared_dir
from cardsieve.models.model import FraudModel
from cardsieve.models.registry import ModelRegistry, ModelVersion
from cardsieve.models.runs import Run, RunLog
from cardsieve.sources.catalog import create_database
from cardsieve.sources.feature_store import FeatureStore
from cardsieve.sources.versioned import VersionedTable


class Workspace:
    """A shared directory for tables, feature tables, models and the run log, with an associated catalog database."""

    def __init__(self, spark: SparkSession, root: str, database: str = "cardsieve"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.features = FeatureStore(spark, self.path("features"), self.catalog_name)
        self.models = ModelRegistry(spark, self.path("models"))
        self.runs = RunLog(spark, self.path("runs"))

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty workspace under the cluster's checkpoint directory for a one-off run."""
        name = f"cardsieve_{uuid.uuid4().hex[:16]}"
        return cls(spark, f"{get_shared_dir(spark)}/{name}", name)

    def path(self, name: str) -> str:
        if not re.fullmatch(r"[\w-]+(/[\w-]+)*", name):
            raise ValueError(f"not a name within the workspace: {name!r}")
        return f"{self.root}/{name}"

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self.path(f"tables/{name}"))

    def catalog_name(self, name: str) -> str:
        """Qualify ``name`` with the workspace database, creating the database on first use."""
        create_database(self.spark, self.database, self.path("database"))
        return f"{self.database}.{name}"

    def register_model(
        self,
        name: str,
        model: FraudModel,
        run: Run,
        *related_runs: Run,
        **notes: object,
    ) -> ModelVersion:
        """Register a new model version, logging its run (with tree structure parameters) and any related runs."""
        self.runs.append(
            replace(run, params={**run.params, **model.shape()}), *related_runs
        )
        return self.models.register(name, model, run.run_id, **notes)

    def model_history(self, name: str) -> DataFrame:
        """Return a model's versions, newest first, each with the parameters and metrics of its run."""
        versions = [
            (metadata.version, metadata.kind, metadata.run_id)
            for metadata in self.models.versions(name)
        ]
        return (
            self.spark.createDataFrame(
                versions, "version int, kind string, run_id string"
            )
            .join(self.runs.read(), "run_id", "left")
            .select("version", "kind", "recorded_at", "metrics", "params", "run_id")
            .orderBy("version", ascending=False)
        )
