"""Direct file I/O on executors, for formats and file names that Spark does not support."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from perivox.functions.batched import map_entries
from perivox.scratch import materialise_with_metrics
from perivox.sources.filesystem import FileSystemPath
from perivox.sources.small_tables import create_local_df

LISTING_SCHEMA = (
    "file_path string, modified_at timestamp, n_bytes bigint, is_folder boolean"
)
# Target bytes per read task, and the estimated cost in bytes of opening each file.
TASK_BYTES, OPENING_BYTES = 128 << 20, 1 << 20


def create_empty_folder(spark: SparkSession, folder: str) -> str:
    """Create the folder and return its URI. Raise `FileExistsError` if it is not empty."""
    location = FileSystemPath(spark, folder)
    if location.has_children():
        raise FileExistsError(f"{folder} is not empty")
    location.make_folder()
    return location.uri


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextmanager
def new_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temporary file, renamed on success so tasks can fail or retry safely."""
    if {"", ".", ".."} & set(name.split("/")):
        raise OSError(f"{name} is no path inside a folder")
    fs, folder = resolve_filesystem(folder_uri)
    if "/" in name:
        fs.create_dir(f"{folder}/{name.rpartition('/')[0]}")
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 16
    ) as stream:
        yield stream
    fs.move(temp_path, f"{folder}/{name}")


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    fs, folder = resolve_filesystem(folder_uri)
    return fs.open_input_file(f"{folder}/{name}")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively, returning their relative `file_path`, `modified_at` and `n_bytes`.

    Spark's built-in listing skips empty files and names starting with `_` or `.`, so this runs a
    breadth-first listing on the executors. The result is repartitioned to balance file reads.
    """
    location = FileSystemPath(spark, folder)
    if not location.exists():
        raise FileNotFoundError(f"there is no folder {folder}")
    uri = location.uri

    def list_children(file_path: str) -> Iterator[pa.RecordBatch]:
        fs, base = resolve_filesystem(uri)
        infos = fs.get_file_info(FileSelector(f"{base}/{file_path}".rstrip("/")))
        if infos:
            columns = {
                "file_path": [info.path.removeprefix(f"{base}/") for info in infos],
                "modified_at": pa.array(
                    [info.mtime for info in infos], pa.timestamp("us", "UTC")
                ),
                "n_bytes": [info.size or 0 for info in infos],
                "is_folder": [info.type == FileType.Directory for info in infos],
            }
            yield pa.record_batch(columns)

    folders = create_local_df(spark, [[""]], "file_path string")
    file_dfs = []
    n_folders = 1
    cost = 0
    while n_folders:
        repartitioned = folders.repartition(
            min(n_folders, spark.sparkContext.defaultParallelism)
        )
        listing, (n_folders, n_bytes) = materialise_with_metrics(
            map_entries(repartitioned, list_children, LISTING_SCHEMA),
            "count_if(is_folder)",
            f"ifnull(sum(n_bytes + {OPENING_BYTES}), 0)",
        )
        folders = listing.filter("is_folder").select("file_path")
        cost = cost + n_bytes
        file_dfs.append(listing.filter("NOT is_folder").drop("is_folder"))
    return reduce(DataFrame.union, file_dfs).repartition(cost // TASK_BYTES + 1)
