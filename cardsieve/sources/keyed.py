"""Hash-partitioned tables that use partition pruning to limit the files read by key lookups."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, pmod

from cardsieve.operators.joins import lookup_join, prefilter_by_keys
from cardsieve.operators.skew import key_hash_sql

ROWS_PER_BUCKET = 200_000
MAX_BUCKETS = 1 << 16


def _bucket(table: DataFrame, key: str, buckets: int) -> Column:
    return pmod(expr(key_hash_sql(table, key)), buckets).cast("int").alias("bucket")


@dataclass(frozen=True)
class KeyedTable:
    """A stored table partitioned by a hash of ``key``, since random IDs do not allow range-based file skipping."""

    rows: DataFrame
    key: str
    buckets: int

    @classmethod
    def write(
        cls, table: DataFrame, key: str, path: str, row_count: int
    ) -> "KeyedTable":
        """Write a table with unique keys to a new directory. The approximate ``row_count`` sets the bucket count."""
        buckets = min(row_count // ROWS_PER_BUCKET + 1, MAX_BUCKETS)
        bucketed_df = table.select("*", _bucket(table, key, buckets))
        bucketed_df.repartition("bucket").write.partitionBy("bucket").parquet(path)
        return cls(
            table.sparkSession.read.schema(bucketed_df.schema).parquet(path),
            key,
            buckets,
        )

    def files_for(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows in the buckets that the keys in ``keys_df`` hash to."""
        bucket_ids = [
            row.bucket
            for row in keys_df.select(_bucket(self.rows, self.key, self.buckets))
            .distinct()
            .collect()
        ]
        return self.rows.filter(col("bucket").isin(bucket_ids)).drop("bucket")

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join this table's columns onto ``df``. Unmatched keys get nulls."""
        return lookup_join(
            df, prefilter_by_keys(self.files_for(df), df, self.key), self.key
        )
