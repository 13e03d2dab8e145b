"""Model registry: trained models by name and version, with stages such as 'production' that point to a version."""

import time
import uuid
from dataclasses import asdict, dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession

from cardsieve.models.model import FraudModel, Inputs
from cardsieve.sources.journal import Journal

MODEL_CLASSES = {
    "boosted": GBTClassificationModel,
    "forest": RandomForestRegressionModel,
}

# A version number, a stage name, or None for the latest version.
VersionSelector = int | str | None


@dataclass(frozen=True)
class ModelVersion:
    """Metadata for a registered model version, including the run that produced it."""

    name: str
    version: int
    kind: str
    inputs: dict
    files: str
    run_id: str | None
    notes: dict


@dataclass(frozen=True)
class StageTransition:
    """The assignment of ``version`` to a stage. ``earlier`` is the rollback stack, most recent version last."""

    stage: str
    action: str
    version: int
    earlier: list[int]
    changed_micros: int


class ModelRegistry:
    """Store of immutable model versions, numbered from 1. A version becomes visible only once it is fully saved."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _journal(self, name: str) -> Journal:
        return Journal(self.spark, f"{self.folder}/{name}/history")

    def _stage_journal(self, name: str) -> Journal:
        return Journal(self.spark, f"{self.folder}/{name}/stage_changes")

    def _stage_changes(self, name: str) -> list[StageTransition]:
        return [
            StageTransition(**record) for record in self._stage_journal(name).read_all()
        ]

    def _holders(self, name: str, stage: str) -> list[int]:
        """Return the versions promoted to a stage and not rolled back, with the current version last."""
        if not stage.isidentifier():
            raise ValueError(f"not the name of a stage: {stage!r}")
        transitions = [
            transition
            for transition in self._stage_changes(name)
            if transition.stage == stage
        ]
        return (
            [*transitions[-1].earlier, transitions[-1].version] if transitions else []
        )

    def _change_stage(
        self, name: str, stage: str, action: str, stage_versions: list[int]
    ) -> None:
        journal = self._stage_journal(name)
        transition = StageTransition(
            stage,
            action,
            stage_versions[-1],
            stage_versions[:-1],
            time.time_ns() // 1000,
        )
        journal.write(len(journal), asdict(transition))

    def register(
        self, name: str, model: FraudModel, run_id: str | None = None, **notes: object
    ) -> ModelVersion:
        artifact_path, inputs = f"{name}/trees/{uuid.uuid4().hex}", dict(
            vars(model.inputs)
        )
        model.trees.save(f"{self.folder}/{artifact_path}")
        if (rates := inputs.pop("rates")) is not None:
            rates.write.parquet(f"{self.folder}/{artifact_path}/category_rates")
        journal = self._journal(name)
        model_version = ModelVersion(
            name, len(journal) + 1, model.kind, inputs, artifact_path, run_id, notes
        )
        journal.write(model_version.version - 1, asdict(model_version))
        return model_version

    def versions(self, name: str) -> list[ModelVersion]:
        return [ModelVersion(**record) for record in self._journal(name).read_all()]

    def promote(
        self, name: str, stage: str, version: VersionSelector = None
    ) -> ModelVersion:
        """Assign a version to a stage. Promoting the stage's current version is a no-op."""
        model_version = self.describe(name, version)
        stage_versions = self._holders(name, stage)
        if stage_versions[-1:] != [model_version.version]:
            self._change_stage(
                name, stage, "promote", [*stage_versions, model_version.version]
            )
        return model_version

    def roll_back(self, name: str, stage: str) -> ModelVersion:
        """Revert a stage to its previous version. Each further rollback goes back one more promotion."""
        stage_versions = self._holders(name, stage)[:-1]
        if not stage_versions:
            raise LookupError(f"stage {stage} of model {name} has no previous holder")
        self._change_stage(name, stage, "roll back", stage_versions)
        return self.describe(name, stage_versions[-1])

    def stage_history(self, name: str) -> DataFrame:
        """Return every promotion and rollback of a model, numbered from 1."""
        transitions = enumerate(self._stage_changes(name), 1)
        rows = [
            (change_no, t.stage, t.action, t.version, t.changed_micros)
            for change_no, t in transitions
        ]
        df = self.spark.createDataFrame(
            rows, "change_no int, stage string, action string, version int, at bigint"
        )
        return df.selectExpr("* EXCEPT (at)", "timestamp_micros(at) AS changed_at")

    def describe(self, name: str, version: VersionSelector = None) -> ModelVersion:
        """Return metadata for the selected version, or raise ``LookupError`` if it does not exist."""
        if isinstance(version, str):
            stage_versions = self._holders(name, version)
            if not stage_versions:
                raise LookupError(f"model {name} has no version in stage {version}")
            version = stage_versions[-1]
        journal = self._journal(name)
        num_versions = len(journal)
        requested_version = num_versions if version is None else version
        if not 1 <= requested_version <= num_versions:
            raise LookupError(
                f"model {name} has {num_versions} versions, and no version {max(requested_version, 1)}"
            )
        return ModelVersion(**journal.read(requested_version - 1))

    def load(self, name: str, version: VersionSelector = None) -> FraudModel:
        metadata = self.describe(name, version)
        folder = f"{self.folder}/{metadata.files}"
        rates = (
            self.spark.read.parquet(f"{folder}/category_rates")
            if metadata.inputs["categorical"]
            else None
        )
        return FraudModel(
            Inputs(**metadata.inputs, rates=rates),
            MODEL_CLASSES[metadata.kind].load(folder),
        )
