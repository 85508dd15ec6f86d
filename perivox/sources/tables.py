"""Input table schemas and readers pinned to a data version."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from perivox.concurrency import run_concurrently
from perivox.functions.geometry import has_position
from perivox.functions.vectors import is_valid_vector
from perivox.settings import DEFAULTS, Settings
from perivox.sources.filesystem import FileSystemPath
from perivox.sources.models import Classifier, load_classifier, open_model_table
from perivox.sources.uploads import read_inbox_folder

SCHEMAS = {
    "boxes": (
        "box_id bigint, box_name string, x_min double, y_min double, z_min double,"
        " x_max double, y_max double, z_max double"
    ),
    "box_targets": "line_no bigint, root_id bigint, box_id bigint",
    "embedding_points": (
        "point_id bigint, version int, root_id bigint, x double, y double, z double,"
        " embedding array<float>"
    ),
    "level2_nodes": (
        "level2_id bigint, version int, root_id bigint, x double, y double, z double,"
        " size_nm3 bigint, area_nm2 bigint"
    ),
    "node_ancestors": "level2_id bigint, level4_id bigint, level6_id bigint",
    "classifiers": (
        "model_name string, class_idx int, label string, intercept double, weights array<double>"
    ),
    "hidden_units": "model_name string, unit_idx int, bias double, weights array<double>",
    "box_requests": "request_id bigint, box_id bigint, sent_at timestamp, received_at timestamp",
    "point_labels": (
        "annotation_id bigint, point_id bigint, label string, annotator string,"
        " labelled_at timestamp"
    ),
    "root_edits": (
        "edit_id bigint, old_root_id bigint, new_root_id bigint, edit_kind string,"
        " edited_at timestamp"
    ),
    "inbox_files": "file_path string, modified_at timestamp, file_text string",
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a stored table or has the wrong type."""


def filter_by_version(df: DataFrame, version: int) -> DataFrame:
    """Return one snapshot of a versioned table. The filter is pushed down to the scan."""
    return df.filter(f"version = {int(version)}").drop("version")


def read_table_stream(
    spark: SparkSession, table_name: str, path: str, files_per_batch: int | None
) -> DataFrame:
    """Stream Parquet files with a table's schema. Files over the limit go into later batches."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


@dataclass(frozen=True)
class Tables:
    """Reader for a folder of input tables, each a Parquet file or folder named `<name>.parquet`."""

    spark: SparkSession
    folder: str
    settings: Settings = DEFAULTS
    # DataFrames that override stored tables, keyed by table name.
    instead: Mapping[str, DataFrame] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        if name in self.instead:
            return self.instead[name].select(*StructType.fromDDL(SCHEMAS[name]).names)
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a streaming file source."""
        # Use a glob so the path can match either a single file or a folder.
        return read_table_stream(
            self.spark, name, self.path(f"{{{name}}}"), files_per_batch
        )

    def check_schemas(self, names: Iterable[str]) -> None:
        """Raise `SchemaError` on schema mismatches that would cause misread or all-null columns."""

        def validate_schema(name: str) -> None:
            dtypes = dict(self.spark.read.parquet(self.path(name)).dtypes)
            for column in StructType.fromDDL(SCHEMAS[name]):
                expected = column.dataType.simpleString()
                found = dtypes.get(column.name, "missing")
                if found != expected:
                    raise SchemaError(
                        f"{name}.{column.name} should be {expected} but is {found}"
                    )

        run_concurrently(
            self.spark, *[partial(validate_schema, name) for name in names]
        )

    def points(self) -> DataFrame:
        """Return all points for the pinned embedding version."""
        return filter_by_version(
            self.read("embedding_points"), self.settings.embedding_version
        )

    def located_points(self) -> DataFrame:
        """Return points with a valid position, without the embedding column."""
        return self.points().filter(has_position()).drop("embedding")

    def embedded_points(self) -> DataFrame:
        """Return points with a valid embedding."""
        return self.points().filter(
            is_valid_vector("embedding", self.settings.embedding_width)
        )

    def node_rows(self) -> DataFrame:
        """Return all node rows for the pinned segmentation version, including duplicates."""
        return filter_by_version(
            self.read("level2_nodes"), self.settings.segmentation_version
        )

    def nodes(self) -> DataFrame:
        """Return nodes deduplicated by `level2_id`."""
        return self.node_rows().dropDuplicates(["level2_id"])

    def located_node_rows(self) -> DataFrame:
        """Return node rows with a valid position, for operations unaffected by duplicates."""
        return self.node_rows().filter(has_position())

    def located_nodes(self) -> DataFrame:
        """Return nodes with a valid position, deduplicated by `level2_id`."""
        return self.located_node_rows().dropDuplicates(["level2_id"])

    def inbox(self) -> DataFrame:
        """Read uploads from the `inbox_files` table, falling back to the `inbox` folder."""
        if self._holds("inbox_files"):
            return self.read("inbox_files")
        return read_inbox_folder(self.spark, f"{self.folder}/inbox")

    def classifier(self, name: str | None = None) -> Classifier:
        """Load the named model, defaulting to `settings.model_name`."""
        classes = self.read("classifiers")
        if self.settings.model_dir:
            classes = classes.union(
                open_model_table(self.spark, self.settings.model_dir).read()
            )
        return load_classifier(
            classes,
            self.read("hidden_units") if self._holds("hidden_units") else None,
            name or self.settings.model_name,
            self.settings.embedding_width,
        )

    def _holds(self, name: str) -> bool:
        return FileSystemPath(self.spark, self.path(name)).exists()
