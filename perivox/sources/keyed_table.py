"""A Parquet table that supports upserts and deletes by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from perivox.operators.ranking import top_k
from perivox.scratch import materialise
from perivox.sources.commits import MicroBatchId, CommitLog, NothingStored

# Compact the table into a new snapshot after this many change sets to keep reads cheap.
CHANGES_PER_SNAPSHOT = 16


class KeyedTable:
    """A merge-on-read table: a snapshot plus later changes. A merge writes only changed rows."""

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]):
        self.log = CommitLog(spark, folder)
        self.keys = list(keys)

    def exists(self) -> bool:
        return bool(self.log.names("snapshot"))

    def read(self) -> DataFrame:
        snapshots = self.log.names("snapshot")
        if not snapshots:
            raise NothingStored(f"{self.log.folder} holds no table")
        snapshot_df = self.log.read("snapshot", snapshots[-1:]).drop("commit")
        commits = self._changes_since(snapshots[-1])
        if not commits:
            return snapshot_df
        latest_changes = top_k(
            self.log.read("changes", commits), self.keys, [desc("commit")], 1
        )
        return self._changed(snapshot_df, latest_changes)

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys appear in `keys_df`."""
        return self.read().join(keys_df.select(*self.keys), self.keys, "left_semi")

    def merge(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        batch: MicroBatchId | None = None,
        **side_tables: DataFrame,
    ) -> None:
        """Apply `upserts` and delete the keys in `deletes`. Each key may appear at most once.

        `side_tables`, such as rejected input, are written in the same commit.
        """
        changes = upserts.withColumn("_deleted", lit(False))
        if deletes is not None:
            tombstones = deletes.select(*self.keys, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        snapshots = self.log.names("snapshot")
        commit = self.log.begin(batch)
        if not snapshots:
            commit.write("snapshot", upserts)
        elif len(self._changes_since(snapshots[-1])) >= CHANGES_PER_SNAPSHOT:
            commit.write("snapshot", self._changed(self.read(), materialise(changes)))
        else:
            commit.write("changes", changes)
        for name, df in side_tables.items():
            commit.write(name, df)
        commit.publish()

    def _changes_since(self, snapshot: str) -> list[str]:
        return [name for name in self.log.names("changes") if name > snapshot]

    def _changed(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = base_df.join(changes, self.keys, "left_anti").select(
            *base_df.columns
        )
        return unchanged.union(changes.filter("NOT _deleted").select(*base_df.columns))
