"""An LSM-style index of the lines seen so far: sorted runs of line hashes, organized in levels.

A run is a Parquet table, bucketed and sorted by hash, so a batch is merge-joined with it bucket by bucket
without shuffling the run. Each batch adds a run at level 0. A level with ``fanout`` runs is compacted into one
run at the next level, which keeps the run count and write amplification logarithmic in the number of batches.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cardsieve.cluster import cached, get_shuffle_partitions
from cardsieve.sources.files import qualify_path
from cardsieve.sources.journal import Journal


class LineIndex:
    """A line hash index persisted under ``folder``, which later applications can reopen. Assumes a single writer.

    ``buckets`` is fixed by the first batch, so choose it for the eventual size of the index.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fanout: int = 3,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("a compaction merges at least two runs")
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self.fanout = fanout
        self.journal = Journal(spark, f"{self.folder}/journal")
        self.state = self.journal.last() or {
            "buckets": buckets or get_shuffle_partitions(spark),
            "levels": [],
        }

    @property
    def levels(self) -> list[list[str]]:
        """The run names at each level, newest level first."""
        return self.state["levels"]

    def _write(self, run: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        buckets = self.state["buckets"]
        writer = (
            run.repartition(buckets, "line_hash")
            .write.bucketBy(buckets, "line_hash")
            .sortBy("line_hash")
        )
        writer.saveAsTable(name, format="parquet", path=f"{self.folder}/{name}")
        self.spark.sql(f"DROP TABLE {name}")
        return name

    def _read(self, name: str) -> DataFrame:
        """Read a run through a temporary catalog entry, since Spark only gets bucketing metadata from the catalog."""
        table_name = f"line_run_{uuid.uuid4().hex}"
        bucket_spec = f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self.state['buckets']} BUCKETS"
        ddl = f"CREATE TABLE {table_name} ({self.state['schema']}) USING parquet {bucket_spec} LOCATION {{path}}"
        self.spark.sql(ddl, path=f"{self.folder}/{name}")
        try:
            return self.spark.table(table_name)
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def _merged(self, names: list[str]) -> DataFrame:
        """Merge runs, read as plain files: Spark 4.1 wrongly treats a union of bucketed scans as already clustered."""
        rows = self.spark.read.schema(self.state["schema"]).parquet(
            *[f"{self.folder}/{name}" for name in names]
        )
        partitioned = rows.repartition(self.state["buckets"], "line_hash")
        return partitioned.groupBy("line_hash").agg(
            F.sum("n_docs").alias("n_docs"), F.max("owner").alias("owner")
        )

    def runs(self) -> list[DataFrame]:
        return [self._read(name) for level in self.levels for name in level]

    def unseen(self, lines: DataFrame) -> DataFrame:
        """Return the rows of ``lines`` whose ``line_hash`` is not yet indexed."""
        for run in self.runs():
            lines = lines.join(
                run.select("line_hash").hint("merge"), "line_hash", "left_anti"
            )
        return lines

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Index a batch of ``doc_id`` and ``line_hash`` rows. Batch ids are sequential and start at 0.

        The new run stores the document count for each hash. Only previously unseen hashes get an ``owner``, the
        highest ``doc_id`` containing them, so a line kept by an earlier batch is never reassigned. All lines of a
        document must be in the same batch. A batch is committed once its journal entry is written, after which
        adding it again is a no-op.
        """
        next_batch_id = len(self.journal)
        if batch_id < next_batch_id:
            return
        if batch_id > next_batch_id:
            raise ValueError(
                f"batch {next_batch_id} must be added before batch {batch_id}"
            )
        line_doc_pairs = lines.select("line_hash", "doc_id").distinct()
        line_stats = line_doc_pairs.groupBy("line_hash").agg(
            count("*").alias("n_docs"), F.max("doc_id").alias("owner")
        )
        with cached(
            line_stats.repartition(self.state["buckets"], "line_hash")
        ) as line_stats:
            new_line_owners = self.unseen(line_stats.select("line_hash", "owner"))
            run = line_stats.drop("owner").join(
                new_line_owners.hint("merge"), "line_hash", "left"
            )
            self.state["schema"] = ", ".join(
                f"{name} {dtype}" for name, dtype in run.dtypes
            )
            levels = self._compacted(self._write(run))
        self.journal.write(batch_id, self.state | {"levels": levels})
        self.state["levels"] = levels

    def _compacted(self, new_run_name: str) -> list[list[str]]:
        levels, incoming_runs = [], [new_run_name]
        for level in self.levels:
            level, incoming_runs = level + incoming_runs, []
            if len(level) >= self.fanout:
                level, incoming_runs = [], [self._write(self._merged(level))]
            levels.append(level)
        return [*levels, incoming_runs] if incoming_runs else levels

    def totals(self) -> DataFrame:
        """Return each indexed ``line_hash`` with its total ``n_docs`` and its ``owner``."""
        if not self.levels:
            raise LookupError(f"{self.folder} has no batch yet")
        return self._merged([name for level in self.levels for name in level])
