"""Review files for displaying a box's labels in a 3-D viewer: property documents and records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from perivox.functions.geometry import corner_columns
from perivox.functions.labels import label_color
from perivox.operators.review import (
    LABEL_KEY,
    describe_segments,
    labelled_segments,
    sample_segments,
    with_list_rank,
    filter_top_segments,
)
from perivox.settings import Settings
from perivox.sources.box_store import BoxStore
from perivox.sources.commits import Commit
from perivox.sources.named_files import write_named_files

REVIEW = "review"
DOCUMENTS = "documents"
FAILED_DOCUMENTS = "failed_documents"

# One JSON line per box. IDs are stored as strings to avoid precision loss in JSON readers.
RECORD_SCHEMA = (
    "box_id string, box_name string, corner_min array<double>, corner_max array<double>,"
    " labels array<struct<label: string, color: string, n_segments: bigint, n_listed: bigint,"
    " document: string, sample_ids: array<string>>>"
)


def write_review(
    commit: Commit,
    summary: DataFrame,
    boxes: DataFrame,
    labels: Sequence[str],
    settings: Settings,
) -> None:
    """Write one property document per box and label, and one review record per box.

    Each `document` in a record is a path relative to the store's folder. If a document fails to
    write, its path is null and the failure is recorded in the `failed_documents` table.
    """
    file_name = expr(
        "concat(box_id, '_', regexp_replace(label, '[^0-9A-Za-z]', '_'), '.json')"
    )
    top_segments = filter_top_segments(summary, settings.list_size, settings.levels)
    properties = describe_segments(
        with_list_rank(top_segments, settings.levels), labels
    )
    documents = properties.select(
        file_name.alias("file_name"), col("document").alias("text")
    )
    failures = write_named_files(
        documents, commit.path(DOCUMENTS), commit.path(FAILED_DOCUMENTS)
    )

    samples = (
        sample_segments(
            summary, settings.sample_size, settings.seed, settings.sample_level
        )
        .groupBy(*LABEL_KEY)
        .agg(sort_array(collect_list("node_id")).alias("sample_ids"))
    )
    path_prefix = lit(f"{DOCUMENTS}/commit={commit.name}/")
    label_struct = struct(
        "label",
        label_color("label").alias("color"),
        col("count").alias("n_segments"),
        least("count", lit(settings.list_size)).alias("n_listed"),
        when(col("error").isNull(), concat(path_prefix, "file_name")).alias("document"),
        coalesce("sample_ids", array()).cast("array<string>").alias("sample_ids"),
    )
    labels_per_box = (
        labelled_segments(summary)
        .groupBy(*LABEL_KEY)
        .count()
        .join(samples, LABEL_KEY, "left")
        .withColumn("file_name", file_name)
        .join(failures, "file_name", "left")
        .groupBy("box_id")
        .agg(sort_array(collect_list(label_struct)).alias("labels"))
    )
    boxes.join(labels_per_box, "box_id", "left").select(
        col("box_id").cast("string"),
        "box_name",
        *corner_columns(),
        coalesce("labels", array()).alias("labels"),
    ).write.json(commit.path(REVIEW))


def read_review(store: BoxStore) -> DataFrame:
    """Read the current review records, flattened to one row per box and label."""
    reader = (
        store.log.spark.read.format("json")
        .schema(RECORD_SCHEMA)
        .option("mode", "FAILFAST")
    )
    box_labels = store.read(REVIEW, reader).selectExpr("*", "inline(labels)")
    return box_labels.selectExpr(
        *LABEL_KEY,
        "n_segments",
        "n_listed",
        "CAST(size(sample_ids) AS bigint) AS n_sampled",
        "CAST(sample_ids AS array<bigint>) AS sample_ids",
        "color",
        "corner_min",
        "corner_max",
        "document",
    )
