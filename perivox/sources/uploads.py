"""Parse uploaded CSV files, isolating malformed files and lines so valid rows still load.

Spark's CSV reader is too permissive here (it accepts stray quotes and padded numbers) and does not
report line numbers, so lines are split and validated with Spark's string functions instead.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    concat_ws,
    expr,
    get,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

from perivox.functions.batched import map_entries
from perivox.functions.geometry import AXES, BOUNDS
from perivox.sources.filesystem import FileSystemPath
from perivox.sources.task_files import list_files, open_file

LINE_END = r"\r?\n"
# Matches a quoted or unquoted field and its trailing comma, anchored to the previous match.
FIELD = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'
INTEGER = r"-?[0-9]++"
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


@dataclass(frozen=True)
class UploadSpec:
    """An upload format: its folder, column types and number of trailing embedding fields."""

    folder: str
    columns: Mapping[str, str]
    embedding_width: int = 0

    @property
    def header(self) -> list[str]:
        return [*self.columns, *map(str, range(self.embedding_width))]

    @property
    def values(self) -> list[str]:
        """Names of the data columns in a parsed row."""
        return [*self.columns, "embedding"] if self.embedding_width else [*self.columns]

    def holds_file(self) -> Column:
        return col("file_path").startswith(self.folder)

    def file_status(self) -> Column:
        has_header = col("file_text").rlike(
            rf"\A{','.join(self.header)}(?:{LINE_END}|\z)"
        )
        return (
            when(col("file_text").isNull(), "unreadable")
            .when(has_header, "loaded")
            .otherwise("bad_header")
        )


BOX_UPLOAD = UploadSpec(
    "box_params/",
    {"box_id": "bigint", "box_name": "string", **dict.fromkeys(BOUNDS, "double")},
)
TARGET_UPLOAD = UploadSpec("targets/", {"root_id": "bigint", "box_id": "bigint"})


def embedding_upload_spec(width: int) -> UploadSpec:
    return UploadSpec(
        "embeddings/", {"root_id": "bigint", **dict.fromkeys(AXES, "double")}, width
    )


def all_upload_specs(embedding_width: int) -> list[UploadSpec]:
    return [BOX_UPLOAD, TARGET_UPLOAD, embedding_upload_spec(embedding_width)]


def read_inbox_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read files as plain text, regardless of name or extension, using the `inbox_files` schema.

    Returns one row per file, with paths relative to `folder`. `file_text` is null for files that
    are unreadable or not valid UTF-8.
    """
    uri = FileSystemPath(spark, folder).uri

    def read_file(file_path: str, modified_at: datetime) -> Iterator[pa.RecordBatch]:
        try:
            with open_file(uri, file_path) as stream:
                text = stream.read().decode()
        except (OSError, UnicodeDecodeError):
            text = None
        times = pa.array([modified_at], pa.timestamp("us", "UTC"))
        texts = pa.array([text], pa.string())
        yield pa.record_batch(
            {"file_path": [file_path], "modified_at": times, "file_text": texts}
        )

    files = list_files(spark, folder).drop("n_bytes")
    return map_entries(
        files, read_file, "file_path string, modified_at timestamp, file_text string"
    )


def parse_lines(files: DataFrame, spec: UploadSpec) -> DataFrame:
    """Parse the non-empty data lines of files that match the spec's folder and header.

    Accepted lines have parsed values and a null `reason`. Rejected lines have a `reason` and
    their raw text in `rejected_line`.
    """
    lines = (
        files.filter(spec.holds_file() & (spec.file_status() == "loaded"))
        .select("file_path", "modified_at", posexplode(split("file_text", LINE_END)))
        .filter("pos > 0 AND col <> ''")
        .selectExpr("file_path", "modified_at", "pos + 1L AS line_no", "col AS line")
        # Avoid skew from one large file. Validating a line costs far more than shuffling it.
        .repartition("file_path", "line_no")
        .withColumn("fields", regexp_extract_all(concat("line", lit(",")), lit(FIELD)))
    )
    parsed_columns = {
        name: _parse_field(get("fields", index), data_type)
        for index, (name, data_type) in enumerate(spec.columns.items())
    }
    null_checks = [
        f"{name} IS NULL" for name, dtype in spec.columns.items() if dtype != "string"
    ]
    if spec.embedding_width:
        fields = F.slice("fields", len(spec.columns) + 1, spec.embedding_width)
        parsed_columns["embedding"] = transform(
            fields, lambda field: _parse_field(field, "float")
        )
        null_checks.append("exists(embedding, value -> value IS NULL)")
    reason = (
        when(concat_ws(",", "fields") != col("line"), "bad_quoting")
        .when(size("fields") != len(spec.header), "wrong_field_count")
        .when(expr(" OR ".join(null_checks)), "bad_number")
    )
    return (
        lines.withColumns(parsed_columns)
        .withColumn("reason", reason)
        .selectExpr(
            "file_path",
            "modified_at",
            "line_no",
            *[f"if(reason IS NULL, {name}, NULL) AS {name}" for name in spec.values],
            "reason",
            "if(reason IS NULL, NULL, line) AS rejected_line",
        )
    )


def get_accepted_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NULL").drop("reason", "rejected_line")


def get_rejected_input(
    files: DataFrame, parsed: DataFrame, spec: UploadSpec
) -> DataFrame:
    """Return rejected lines and skipped files (null `line_no`), each with its `reason`."""
    skipped_files = (
        files.filter(spec.holds_file())
        .select("file_path", spec.file_status().alias("reason"))
        .filter("reason <> 'loaded'")
    )
    lines = parsed.select("file_path", "line_no", "reason", "rejected_line")
    return lines.filter("reason IS NOT NULL").unionByName(
        skipped_files, allowMissingColumns=True
    )


def _parse_field(field: Column, data_type: str) -> Column:
    """Parse a CSV field as `data_type`, returning null if it is empty or invalid."""
    if data_type == "string":
        unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))
    pattern = INTEGER if data_type == "bigint" else DECIMAL
    number = btrim(field, lit('"')).try_cast(data_type)
    return when(
        field.rlike(rf'\A"?{pattern}"?\z') & (F.abs(number * 1.0) < float("inf")),
        number,
    )
