"""Experiment tracking: log the parameters and metrics of training runs and read them as a table."""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardsieve.sources import files
from cardsieve.sources.text import write_jsonl

RUN_SCHEMA = """
    run_id string, parent_id string, name string, recorded_at timestamp,
    params map<string, string>, metrics map<string, double>"""


@dataclass(frozen=True)
class Run:
    """A training run. Search trials and learning curve rounds reference their parent run through ``parent_id``."""

    name: str
    params: Mapping[str, object]
    metrics: Mapping[str, float | None]
    parent_id: str | None = None
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)


class RunLog:
    """A run log stored as a directory of JSON Lines. Each append writes its own file, so jobs can log concurrently."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def append(self, *runs: Run) -> None:
        """Append the runs atomically: readers see all of them or none."""
        now = datetime.now(timezone.utc).isoformat()
        records = [
            vars(run)
            | {
                "recorded_at": now,
                "params": {name: str(value) for name, value in run.params.items()},
            }
            for run in runs
        ]
        files.publish_text(
            self.spark,
            f"{self.folder}/{uuid.uuid4().hex}.json",
            "\n".join(map(json.dumps, records)),
        )

    def append_table(self, runs: DataFrame) -> None:
        """Append a DataFrame of runs, such as a log imported from another tool."""
        target_path = f"{self.folder}/{uuid.uuid4().hex}"
        staging_path = files.staging_path(target_path)
        write_jsonl(runs.to(StructType.fromDDL(RUN_SCHEMA)), staging_path)
        files.publish(self.spark, staging_path, target_path)

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.folder):
            return self.spark.createDataFrame([], RUN_SCHEMA)
        return self.spark.read.schema(RUN_SCHEMA).json(
            self.folder, recursiveFileLookup=True
        )
