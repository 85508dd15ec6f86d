"""Output folders updated through atomic commits.

Spark writes a commit's tables to new subfolders, and an empty marker file then makes them all
visible at once. Nothing is overwritten or deleted, so if a job fails at any point, readers still
see the last committed state. Each folder supports one writer at a time.
"""

import logging
import uuid
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from perivox.concurrency import run_concurrently
from perivox.sources.filesystem import FileSystemPath
from perivox.sources.parquet_files import compact_writer

logger = logging.getLogger(__name__)


class NothingStored(LookupError):
    """Raised when no published commit contains the requested table."""


class MicroBatchId(NamedTuple):
    """A micro-batch's stream id, which is stable across restarts, and its batch number."""

    stream: str
    number: int


class Commit:
    """A set of staged table writes, invisible to readers until `publish` is called."""

    def __init__(
        self, spark: SparkSession, folder: str, number: int, batch: MicroBatchId | None
    ):
        self._spark, self._folder = spark, folder
        self.number = number
        # The random suffix avoids collisions with failed attempts that used the same number.
        self.name = f"{number:09d}_{uuid.uuid4().hex[:12]}"
        if batch:
            self.name += f"_{batch.stream}_{batch.number}"

    def path(self, table: str) -> str:
        return f"{self._folder}/{table}/commit={self.name}"

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` as Parquet and return a DataFrame backed by the written files."""
        compact_writer(df).partitionBy(*partition_by).parquet(self.path(table))
        return self._spark.read.schema(df.schema).parquet(self.path(table))

    def publish(self) -> None:
        FileSystemPath(
            self._spark, f"{self._folder}/_commits/{self.name}"
        ).make_marker()
        logger.info("published commit %s in %s", self.name, self._folder)


class CommitLog:
    """The published commits of a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def names(self, table: str | None = None) -> list[str]:
        """List published commits, oldest first, optionally only those that contain `table`."""
        published = FileSystemPath(self.spark, f"{self.folder}/_commits").children()
        if table is None:
            return published
        partitions = set(
            FileSystemPath(self.spark, f"{self.folder}/{table}").children()
        )
        return [name for name in published if f"commit={name}" in partitions]

    def begin(self, batch: MicroBatchId | None = None) -> Commit:
        """Start the next commit, tagged with the streaming `batch` if given."""
        names = self.names()
        number = int(names[-1].split("_")[0]) + 1 if names else 1
        return Commit(self.spark, self.folder, number, batch)

    def holds(self, batch: MicroBatchId) -> bool:
        """Return whether `batch` is already committed. Raise if another stream committed here."""
        batch_ids = [
            parts[2:] for name in self.names() if len(parts := name.split("_")) > 2
        ]
        if any(stream != batch.stream for stream, _ in batch_ids):
            raise FileExistsError(f"{self.folder} holds the output of another stream")
        return [batch.stream, str(batch.number)] in batch_ids

    def read(
        self,
        table: str,
        names: Sequence[str] | None = None,
        reader: DataFrameReader | None = None,
    ) -> DataFrame:
        """Read `table` from the named commits (all by default), with a `commit` column."""
        names = self.names(table) if names is None else names
        if not names:
            raise NothingStored(f"{self.folder} holds no {table}")
        base = f"{self.folder}/{table}"
        reader = reader or self.spark.read.format("parquet")
        return reader.option("basePath", base).load(
            [f"{base}/commit={name}" for name in names]
        )

    def store(self, **tables: DataFrame) -> list[DataFrame]:
        """Commit `tables` atomically and return DataFrames backed by the written files."""
        commit = self.begin()
        writes = [partial(commit.write, name, df) for name, df in tables.items()]
        written_dfs = run_concurrently(self.spark, *writes)
        commit.publish()
        return written_dfs
