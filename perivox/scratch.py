"""Intermediate tables in the cluster's shared checkpoint folder.

A materialised table survives executor loss, truncates lineage and allows column pruning downstream.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from perivox.sources.filesystem import ManagedFolder
from perivox.sources.parquet_files import compact_writer

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="perivox-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if given, otherwise a unique output path in the shared folder."""
    return out_dir or _unique_path(spark, "output")


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a folder that is deleted when its `scratch_scope`, if any, or the application ends."""
    folder = ManagedFolder(spark, _unique_path(spark, "scratch"))
    scope_folders = _scoped_folders.get()
    if scope_folders is not None:
        scope_folders.append(folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a nonexistent path inside a new scratch folder, as Spark's writers require."""
    return f"{create_scratch_folder(spark).path}/rows"


def materialise(df: DataFrame) -> DataFrame:
    """Compute `df` once and return it as a scratch table."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession))


def materialise_compressed(df: DataFrame) -> DataFrame:
    """Materialise a large, wide DataFrame with stronger but slower compression."""
    path = new_scratch_path(df.sparkSession)
    compact_writer(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of `compute` and delete its intermediate scratch tables."""
    return ScratchTable(spark, compute).rows


def materialise_with_metrics(df: DataFrame, *aggregates: str) -> tuple[DataFrame, list]:
    """Materialise `df` and evaluate the SQL `aggregates` over its rows in the same pass."""
    observation = Observation()
    metric_cols = [
        expr(aggregate).alias(str(i)) for i, aggregate in enumerate(aggregates)
    ]
    table = materialise(df.observe(observation, *metric_cols))
    metrics = observation.get
    return table, [metrics[str(i)] for i in range(len(aggregates))]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables materialised in the block on exit. Required for long-running jobs."""
    folders: list[ManagedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


class ScratchTable:
    """The result of `compute`, materialised as `rows`, with its intermediate tables deleted."""

    def __init__(self, spark: SparkSession, compute: Callable[[], DataFrame]):
        self._folder = create_scratch_folder(spark)
        with scratch_scope():
            self.rows = _write_and_reload(compute(), f"{self._folder.path}/rows")

    @cached_property
    def n_rows(self) -> int:
        return self.rows.count()

    def free(self) -> None:
        self._folder.remove()


class IterationCheckpoints:
    """Scratch tables for a loop where each iteration reads only the previous iteration's tables."""

    def __init__(self) -> None:
        self._previous: list[ManagedFolder] = []

    @contextmanager
    def next(self) -> Iterator[None]:
        """Run one iteration, then delete the previous iteration's tables."""
        outer_folders = _scoped_folders.get()
        new_folders = []
        token = _scoped_folders.set(new_folders)
        try:
            yield
        finally:
            _scoped_folders.reset(token)
            if outer_folders is not None:
                outer_folders.extend(new_folders)
        for folder in self._previous:
            folder.remove()
        self._previous = new_folders


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    # Dictionary encoding costs more than it saves on a table that is read only a few times.
    df.write.option("parquet.enable.dictionary", False).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _unique_path(spark: SparkSession, purpose: str) -> str:
    return f"{shared_folder(spark).rstrip('/')}/perivox-{purpose}-{uuid.uuid4().hex}"
