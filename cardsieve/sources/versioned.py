"""Versioned tables with time travel, stored as plain Parquet directories.

A write stores a full snapshot in a new directory. A merge stores only a change set, which is applied at read time
(merge-on-read), so merging a day's label reports into years of payments does not rewrite the payments.
"""

import json
import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cardsieve.functions.columns import Names, as_names
from cardsieve.operators.joins import require_primary_key, union_tables
from cardsieve.operators.ordering import latest_per_key
from cardsieve.operators.updates import apply_updates, upsert
from cardsieve.sources.catalog import register_table
from cardsieve.sources.journal import Journal

# Compact pending change sets once there are this many, to limit the directories a reader has to open.
MAX_PENDING_MERGES = 32

ROW_VERSION = "_row_version"

# A writer ID and an increasing sequence number, such as a streaming query ID and batch ID.
Step = tuple[str, int]


@dataclass(frozen=True)
class MergeRule:
    """Settings for applying change sets with the given ``schema``; see ``VersionedTable.merge``."""

    keys: list[str]
    columns: list[str]
    newer_by: list[str]
    insert: bool
    schema: str


@dataclass(frozen=True)
class Version:
    """Version metadata: a ``snapshot`` directory and the change set directories (``merges``) to apply using ``rule``.

    ``changes`` is the directory containing the updates passed to the merge that created this version.
    """

    version: int
    operation: str
    schema: str
    snapshot: str
    last_write: int
    merges: list[str] = field(default_factory=list)
    rule: MergeRule | None = None
    changes: str | None = None
    notes: dict = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)
    committed_micros: int = 0

    @classmethod
    def from_record(cls, record: dict) -> "Version":
        return cls(**record | {"rule": record["rule"] and MergeRule(**record["rule"])})


class VersionedTable:
    """A single-writer, multi-reader table with versions numbered from 0.

    A commit with a ``step`` is skipped if the writer has already committed that step or a later one.
    This makes job restarts and batch replays idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._journal = Journal(spark, f"{folder}/history")

    def latest(self) -> Version | None:
        record = self._journal.last()
        return Version.from_record(record) if record else None

    def describe(self, version: int | None = None) -> Version:
        """Return metadata for ``version`` (default: latest). Raise ``LookupError`` if it does not exist."""
        return Version.from_record(
            self._journal.read(
                max(len(self._journal) - 1, 0) if version is None else version
            )
        )

    def has_committed(self, step: Step | None) -> bool:
        if step is None or (latest := self.latest()) is None:
            return False
        writer_id, sequence_number = step
        return (
            writer_id in latest.progress
            and sequence_number <= latest.progress[writer_id]
        )

    def write(
        self,
        rows: DataFrame,
        step: Step | None = None,
        keys: Names = (),
        notes: Mapping | None = None,
    ) -> Version:
        """Overwrite the table's data and schema. ``keys``, if given, must be a primary key."""
        if self.has_committed(step):
            return self.describe()
        previous = self.latest()
        next_version = previous.version + 1 if previous else 0
        pending = Version(
            next_version,
            "WRITE",
            rows.schema.json(),
            self._store(rows, keys),
            next_version,
            notes=dict(notes or {}),
        )
        return self._commit(pending, previous, step)

    def merge(
        self,
        updates_df: DataFrame,
        keys: Names,
        step: Step | None = None,
        columns: Sequence[str] | None = None,
        newer_by: Sequence[str] = (),
        insert: bool = False,
        check_keys: bool = True,
        rewrite: bool = False,
    ) -> Version:
        """Update ``columns`` (default: all columns of ``updates_df``) in rows that match ``updates_df`` on ``keys``.

        Unmatched keys are ignored unless ``insert`` is set, which upserts and requires complete rows. With
        ``newer_by``, the update with the highest values in those columns takes precedence, regardless of merge
        order. Columns of ``updates_df`` not listed in ``columns`` are stored for ``changes`` but not applied.
        ``check_keys`` can be disabled for updates that come directly from an aggregation by key.

        ``rewrite`` materializes a full snapshot of the merged table, for readers that need plain files. Otherwise
        the snapshot is rewritten only if the previous merge used a different rule.
        """
        if self.has_committed(step):
            return self.describe()
        previous, keys = self.describe(), as_names(keys)
        columns = [name for name in columns or updates_df.columns if name not in keys]
        target_types = {
            column.name: column.dataType.simpleString()
            for column in _parse_schema(previous.schema)
        }
        source_types = dict(updates_df.select(*keys, *columns).dtypes)
        if not source_types.items() <= target_types.items() or (
            insert and (source_types != target_types or newer_by)
        ):
            raise ValueError(
                f"cannot merge columns {source_types} into {target_types} in this way"
            )

        next_version = previous.version + 1
        rule = MergeRule(
            keys, columns, list(newer_by), insert, updates_df.schema.toNullable().json()
        )
        changes_path = self._store(
            updates_df.withColumn(ROW_VERSION, lit(next_version)),
            keys if check_keys else (),
        )
        base = self._ready_for(previous, rule)
        merges = [*base.merges, changes_path]
        merged = replace(
            base,
            version=next_version,
            operation="MERGE",
            merges=merges,
            rule=rule,
            changes=changes_path,
        )
        return self._commit(
            self._rewritten(merged) if rewrite else merged, previous, step
        )

    def read(
        self, version: int | None = None, changed_in: str | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (default: latest).

        If ``changed_in`` is set, add a column of that name with the version that last wrote or matched each row.
        """
        df = self._rows(self.describe(version))
        return (
            df.withColumnRenamed(ROW_VERSION, changed_in)
            if changed_in
            else df.drop(ROW_VERSION)
        )

    def changes(self, versions: Sequence[int]) -> DataFrame:
        """Return the updates passed to the given merges, with a ``version`` column."""
        commits = [self.describe(version) for version in versions]
        if not commits or any(commit.operation != "MERGE" for commit in commits):
            raise ValueError(f"versions {list(versions)} are not a series of merges")
        changes_by_version = {
            commit.version: self._scan([commit.changes], commit.rule.schema)
            for commit in commits
        }
        return union_tables(changes_by_version, "version").drop(ROW_VERSION)

    def history(self) -> DataFrame:
        """Return the commit history with ``version``, ``operation`` and ``committed_at`` columns."""
        reader = self.spark.read.schema(
            "version int, operation string, committed_micros bigint"
        )
        return reader.json(self._journal.folder).selectExpr(
            "version", "operation", "timestamp_micros(committed_micros) AS committed_at"
        )

    def register(
        self,
        name: str,
        description: str = "",
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Register the latest version in the catalog. It must be a full snapshot with no pending merges."""
        latest = self.describe()
        if latest.merges:
            raise ValueError(
                "a catalog name needs plain files: merge with rewrite=True"
            )
        location = f"{self.folder}/{latest.snapshot}"
        register_table(
            self.spark,
            name,
            location,
            _parse_schema(latest.schema),
            description,
            properties,
        )

    def _scan(self, parts: Sequence[str], schema: str) -> DataFrame:
        """Read the given data directories, including ``ROW_VERSION``, which is null for rows from a full write."""
        reader = self.spark.read.schema(
            _parse_schema(schema).add(ROW_VERSION, "integer")
        )
        return reader.parquet(*[f"{self.folder}/{part}" for part in parts])

    def _winning_changes(self, version: Version) -> DataFrame:
        rule = version.rule
        changes_df = self._scan(version.merges, version.rule.schema)
        return (
            latest_per_key(changes_df, rule.keys, [*rule.newer_by, ROW_VERSION])
            if len(version.merges) > 1
            else changes_df
        )

    def _rows(self, version: Version) -> DataFrame:
        snapshot_df = self._scan([version.snapshot], version.schema).fillna(
            {ROW_VERSION: version.last_write}
        )
        if not version.merges:
            return snapshot_df
        rule = version.rule
        updates_df = self._winning_changes(version).select(
            *rule.keys, *rule.columns, ROW_VERSION
        )
        if rule.insert:
            return upsert(snapshot_df, updates_df, rule.keys)
        return apply_updates(snapshot_df, updates_df, rule.keys, rule.newer_by)

    def _rewritten(self, version: Version) -> Version:
        return replace(version, snapshot=self._store(self._rows(version)), merges=[])

    def _ready_for(self, version: Version, rule: MergeRule) -> Version:
        """Rewrite or compact ``version`` if needed to accept another merge using ``rule``. The data is unchanged."""
        if version.merges and version.rule != rule:
            return self._rewritten(version)
        if len(version.merges) >= MAX_PENDING_MERGES:
            return replace(
                version, merges=[self._store(self._winning_changes(version))]
            )
        return version

    def _store(self, rows: DataFrame, keys: Names = ()) -> str:
        relative_path = f"data/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.folder}/{relative_path}")
        if keys:
            require_primary_key(
                self.spark.read.schema(rows.schema).parquet(
                    f"{self.folder}/{relative_path}"
                ),
                keys,
            )
        return relative_path

    def _commit(
        self, pending: Version, previous: Version | None, step: Step | None
    ) -> Version:
        version = replace(
            pending,
            progress=(previous.progress if previous else {})
            | dict([step] if step else []),
            committed_micros=max(
                time.time_ns() // 1000, previous.committed_micros if previous else 0
            ),
        )
        self._journal.write(version.version, asdict(version))
        return version


def _parse_schema(schema_json: str) -> StructType:
    return StructType.fromJson(json.loads(schema_json))
