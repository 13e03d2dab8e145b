"""Feature store for publishing tables with a primary key, description and tags, and looking up features by key."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from cardsieve.cluster import materialize
from cardsieve.functions.columns import Names, as_names
from cardsieve.operators.joins import (
    lookup_join,
    require_distinct_names,
    require_primary_key,
)
from cardsieve.operators.updates import upsert
from cardsieve.sources.versioned import Step, VersionedTable


@dataclass(frozen=True)
class FeatureTable:
    """Metadata for one version of a published feature table."""

    name: str
    version: int
    keys: list[str]
    description: str
    tags: dict[str, str]


class FeatureStore:
    """Feature tables under one directory. Publishing adds a version, so a failed run leaves the previous one intact.

    ``catalog_name`` maps a feature table name to the catalog table that exposes its latest version to SQL.
    """

    def __init__(
        self, spark: SparkSession, folder: str, catalog_name: Callable[[str], str] = str
    ):
        self.spark = spark
        self.folder = folder
        self.catalog_name = catalog_name

    def _table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}")

    def publish(
        self,
        name: str,
        features_df: DataFrame,
        keys: Names,
        description: str,
        tags: Mapping[str, str] | None = None,
        step: Step | None = None,
    ) -> FeatureTable:
        """Replace the table. Repeated column names and null or repeated keys are refused."""
        keys, tags = as_names(keys), dict(tags or {})
        if not keys:
            raise ValueError("a feature table needs a primary key")
        require_distinct_names(features_df.columns)
        self._table(name).write(
            features_df,
            step,
            keys,
            {"keys": keys, "description": description, "tags": tags},
        )
        return self._register(name)

    def _register(self, name: str) -> FeatureTable:
        metadata = self.describe(name)
        # Prefix tags because Spark reserves property names such as "owner".
        tags = {f"tag.{tag}": value for tag, value in metadata.tags.items()}
        properties = {"primary_keys": ",".join(metadata.keys), **tags}
        self._table(name).register(
            self.catalog_name(name), metadata.description, properties
        )
        return metadata

    def upsert(
        self,
        name: str,
        updates_df: DataFrame,
        outcome: str | None = None,
        step: Step | None = None,
    ) -> FeatureTable:
        """Upsert ``updates_df`` by primary key, preserving the table's description and tags.

        If ``step`` or a later step is already committed, the table is unchanged, including its ``outcome`` column.
        Without a step, detecting a replay costs a comparison to check whether the table already has every input row.
        """
        if self._table(name).has_committed(step):
            return self._register(name)
        metadata = self.describe(name)
        updates_df = materialize(updates_df)
        require_primary_key(updates_df, metadata.keys)
        existing_df = self.read(name, metadata.version)
        merged_df = upsert(existing_df, updates_df, metadata.keys, outcome)
        if (
            step is None
            and not updates_df.isEmpty()
            and updates_df.exceptAll(existing_df.select(*updates_df.columns)).isEmpty()
        ):
            return self._register(name)
        return self.publish(
            name, merged_df, metadata.keys, metadata.description, metadata.tags, step
        )

    def exists(self, name: str) -> bool:
        return self._table(name).latest() is not None

    def read(self, name: str, version: int | None = None) -> DataFrame:
        return self._table(name).read(version)

    def describe(self, name: str, version: int | None = None) -> FeatureTable:
        version_info = self._table(name).describe(version)
        return FeatureTable(name, version_info.version, **version_info.notes)

    def list_features(self, name: str) -> DataFrame:
        """Return one row per feature with its data type, non-null count and the table's metadata."""
        metadata = self.describe(name)
        features_df = self.read(name, metadata.version)
        feature_stats = [
            struct(
                lit(feature).alias("feature"),
                lit(dtype).alias("type"),
                count(feature).alias("filled_rows"),
            )
            for feature, dtype in features_df.drop(*metadata.keys).dtypes
        ]
        return features_df.agg(
            array(*feature_stats).alias("features"), count("*").alias("row_count")
        ).select(
            lit(name).alias("table_name"),
            inline("features"),
            "row_count",
            lit(",".join(metadata.keys)).alias("primary_key"),
            lit(metadata.description).alias("description"),
            lit(json.dumps(metadata.tags)).alias("tags"),
        )

    def select(self, name: str, features: Sequence[str]) -> tuple[list[str], DataFrame]:
        """Return the primary key names and the latest version's key and requested feature columns."""
        metadata = self.describe(name)
        features_df = self.read(name, metadata.version)
        missing = [
            feature for feature in features if feature not in features_df.columns
        ]
        if missing:
            raise ValueError(f"feature table {name} lacks {', '.join(missing)}")
        return metadata.keys, features_df.select(*metadata.keys, *features)

    def attach(self, df: DataFrame, lookups: Mapping[str, Sequence[str]]) -> DataFrame:
        """Left join the requested features from each table on its primary key. Unmatched keys get null features."""
        feature_cols = [
            feature for features in lookups.values() for feature in features
        ]
        require_distinct_names([*df.columns, *feature_cols])
        enriched_df = df
        for name, features in lookups.items():
            keys, features_df = self.select(name, features)
            enriched_df = lookup_join(enriched_df, features_df, keys, key_source=df)
        return enriched_df.select(*df.columns, *feature_cols)
