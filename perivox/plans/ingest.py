"""Load and merge uploaded boxes, targets and points, and reprocess the affected boxes."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from perivox.concurrency import run_concurrently
from perivox.functions.geometry import AXES, BOUNDS
from perivox.operators.node_labels import (
    within_max_distance_sql,
    prefilter_nodes_by_root,
)
from perivox.operators.ranking import top_k
from perivox.operators.skew import Lookup, lookup_join
from perivox.plans.box_job import NODE_KEY, ROOT_KEY, BoxJob, get_distinct_targets
from perivox.plans.runs import (
    NODES,
    reprocess_boxes,
    store_boxes,
    find_unfinished_boxes,
)
from perivox.scratch import materialise, resolve_output_folder
from perivox.settings import DEFAULTS, Settings
from perivox.sources.box_store import BoxStore
from perivox.sources.commits import CommitLog
from perivox.sources.keyed_table import KeyedTable
from perivox.sources.tables import Tables
from perivox.sources.uploads import (
    BOX_UPLOAD,
    TARGET_UPLOAD,
    UploadSpec,
    get_accepted_rows,
    all_upload_specs,
    embedding_upload_spec,
    parse_lines,
    get_rejected_input,
)

# Ordering columns for deduplicating uploads: the row with the greatest values is kept per key.
UPLOAD_ORDER = ["modified_at", "file_path", "line_no"]


def load_box_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load uploaded box definitions into a typed table, writing rejected input separately."""
    accepted, _ = _store_uploads(Tables(spark, data_dir), BOX_UPLOAD, out_dir)
    return accepted.drop("modified_at")


def load_target_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write accepted and rejected target lines separately, and return each line with its status."""
    accepted, rejected = _store_uploads(Tables(spark, data_dir), TARGET_UPLOAD, out_dir)
    lines = accepted.unionByName(
        rejected.filter("line_no IS NOT NULL"), allowMissingColumns=True
    )
    return lines.selectExpr(
        "file_path",
        "line_no",
        "reason IS NULL AS accepted",
        "root_id",
        "box_id",
        "rejected_line",
    )


def load_embedding_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load uploaded points with one embedding vector each, writing rejected input separately."""
    spec = embedding_upload_spec(settings.embedding_width)
    accepted, _ = _store_uploads(Tables(spark, data_dir), spec, out_dir)
    return accepted.drop("modified_at")


def inbox_load_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each uploaded file's status, size and line counts, so nothing is silently dropped."""
    files = Tables(spark, data_dir).inbox()
    specs = all_upload_specs(settings.embedding_width)
    statuses = [when(spec.holds_file(), spec.file_status()) for spec in specs]
    lines = [parse_lines(files, spec).select("file_path", "reason") for spec in specs]
    counts = (
        reduce(DataFrame.union, lines)
        .groupBy("file_path")
        .agg(
            count_if(isnull("reason")).alias("n_accepted"),
            count("reason").alias("n_rejected"),
        )
    )
    file_metadata = files.select(
        "file_path",
        coalesce(*statuses, lit("ignored")).alias("status"),
        octet_length("file_text").cast("bigint").alias("n_bytes"),
    )
    return file_metadata.join(counts, "file_path", "left").fillna(
        0, ["n_accepted", "n_rejected"]
    )


def rejected_uploads(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every rejected file and line with its reason, so the uploader can correct it."""
    files = Tables(spark, data_dir).inbox()
    specs = all_upload_specs(settings.embedding_width)
    rejected = [
        get_rejected_input(files, parse_lines(files, spec), spec) for spec in specs
    ]
    return reduce(DataFrame.union, rejected)


def upsert_boxes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert uploaded boxes into the stored box table and return each box with its merge action.

    Rows record their source upload, so the latest one wins regardless of file processing order.
    """
    tables = Tables(spark, data_dir)
    original = tables.read("boxes")
    table = KeyedTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/boxes", ["box_id"]
    )
    uploaded, rejected = _split_uploads(tables, BOX_UPLOAD)
    if not table.exists():
        table.merge(original.unionByName(uploaded.limit(0), allowMissingColumns=True))

    latest = top_k(uploaded, ["box_id"], [desc(name) for name in UPLOAD_ORDER], 1)
    applied = table.read().select("box_id", struct(*UPLOAD_ORDER).alias("applied"))
    updates = latest.join(applied, "box_id", "left").filter(
        isnull("applied") | (struct(*UPLOAD_ORDER) > col("applied"))
    )
    table.merge(updates.drop("applied"), rejected=rejected)

    definition = struct("box_name", *BOUNDS)
    action = (
        when(isnull("before"), "inserted")
        .when(definition == col("before"), "unchanged")
        .otherwise("updated")
    )
    before = original.select("box_id", definition.alias("before"))
    merged = table.read().join(before, "box_id", "left")
    return merged.select(*original.columns, action.alias("action"))


def merge_targets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert new uploaded targets into the stored target table, deduplicated by box and root."""
    tables = Tables(spark, data_dir)
    table = KeyedTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/targets", ROOT_KEY
    )
    if not table.exists():
        original = tables.read("box_targets")
        table.merge(
            get_distinct_targets(original).selectExpr(
                "*", "string(NULL) AS first_file"
            ),
            null_id_targets=original.filter("box_id IS NULL OR root_id IS NULL"),
        )
    uploaded, rejected = _split_uploads(tables, TARGET_UPLOAD)
    deduplicated = uploaded.groupBy(*ROOT_KEY).agg(
        F.min("file_path").alias("first_file")
    )
    table.merge(
        deduplicated.join(table.read(), ROOT_KEY, "left_anti"), rejected=rejected
    )
    return table.read().selectExpr(
        *ROOT_KEY, "first_file IS NOT NULL AS is_new", "first_file"
    )


def rerun_changed_boxes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge the uploads, reprocess only the changed boxes, and return all stored nodes.

    A box has changed if its name, bounds or targets differ from its stored run. It is reprocessed
    with its stored settings and set of outputs. An empty store is first populated from the input
    tables, before the uploads are applied.
    """
    tables = Tables(spark, data_dir, settings)
    folder = resolve_output_folder(spark, out_dir)
    store = BoxStore(spark, folder)
    if store.is_empty():
        store_boxes(BoxJob(tables), store, [NODES])
    boxes, targets = run_concurrently(
        spark,
        lambda: materialise(upsert_boxes(spark, data_dir, folder).drop("action")),
        lambda: materialise(merge_targets(spark, data_dir, folder).select(*ROOT_KEY)),
    )
    merged = replace(
        tables, instead={"box_targets": targets.withColumn("line_no", lit(0))}
    )
    affected = materialise(
        find_unfinished_boxes(BoxJob(merged, boxes), store, outputs=[])
    )
    reprocess_boxes(merged, store, affected)
    rerun_flags = affected.selectExpr("box_id", "true AS rerun")
    return lookup_join(store.read(NODES), rerun_flags, ["box_id"], "left").fillna(
        {"rerun": False}
    )


def merge_uploaded_points(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert uploaded points, reprocess the affected boxes, and return all stored nodes.

    An uploaded point replaces all points with the same root and position. Points record their
    source upload, so the latest one wins regardless of file processing order. `n_uploaded` counts
    a node's uploaded points within the distance threshold. A missing table or store is first
    initialised from the input tables.
    """
    tables = Tables(spark, data_dir, settings)
    folder = resolve_output_folder(spark, out_dir)
    store = BoxStore(spark, folder)
    table = KeyedTable(spark, f"{folder}/points", ["point_id"])
    uploaded, rejected = _split_uploads(
        tables, embedding_upload_spec(settings.embedding_width)
    )
    uploaded = uploaded.withColumn("version", lit(settings.embedding_version))
    if not table.exists():
        table.merge(
            tables.read("embedding_points").unionByName(uploaded.limit(0), True)
        )
    if store.is_empty():
        store_boxes(BoxJob(tables), store, [NODES])

    existing = table.read()
    merge_key = ["version", "root_id", *AXES]
    latest = top_k(uploaded, merge_key, [desc(name) for name in UPLOAD_ORDER], 1)
    applied = existing.filter("file_path IS NOT NULL").select(
        *merge_key, struct(*UPLOAD_ORDER)
    )
    updates = latest.join(
        applied.toDF(*merge_key, "applied"), merge_key, "left"
    ).filter(isnull("applied") | (struct(*UPLOAD_ORDER) > col("applied")))
    inserts = _assign_point_ids(updates, existing).select(*existing.columns)
    keys = Lookup.measured(inserts.select(*merge_key))
    deletes = Lookup.computed(
        keys.join_sparsely(existing, merge_key, "left_semi").select("point_id")
    )
    points = deletes.join_sparsely(existing, ["point_id"], "left_anti").unionByName(
        inserts
    )
    all_uploaded = points.filter("file_path IS NOT NULL").select(
        "point_id", "root_id", *AXES
    )

    # Reprocess before merging: if the job fails in between, a retry still sees the uploads as new.
    job = BoxJob(replace(tables, instead={"embedding_points": points}))
    affected = job.index.place(inserts.select(*merge_key)).select("box_id").distinct()
    # Include earlier uploads, as a box may have been run from the input tables since then.
    changed = materialise(job.index.place(all_uploaded).select(*ROOT_KEY).distinct())
    reprocess_boxes(
        job.tables, store, job.boxes.join(affected, "box_id", "left_semi"), changed
    )
    table.merge(inserts, deletes=deletes.table, rejected=rejected)

    candidates = materialise(
        job.index.place(prefilter_nodes_by_root(tables.node_rows(), changed))
    )
    matches = job.match(all_uploaded, candidates)
    in_range = matches.filter(within_max_distance_sql(settings.max_distance_nm))
    counts = Lookup.computed(
        in_range.groupBy(*NODE_KEY).agg(count("*").alias("n_uploaded"))
    )
    nodes = store.read(NODES)
    return counts.join_sparsely(nodes, NODE_KEY, "left").selectExpr(
        *nodes.columns, "ifnull(n_uploaded, 0) AS n_uploaded"
    )


def _assign_point_ids(new_points: DataFrame, existing: DataFrame) -> DataFrame:
    """Assign each new point a unique hash-based `point_id`, rehashing on collision."""
    with_ids = new_points.withColumn("point_id", xxhash64(*UPLOAD_ORDER))
    while True:
        with_ids = materialise(with_ids)
        ids = with_ids.select("point_id")
        used_ids = lookup_join(
            existing.select("point_id"), ids, ["point_id"], "left_semi"
        )
        collisions = materialise(
            ids.union(used_ids).groupBy("point_id").count().filter("count > 1")
        )
        if collisions.isEmpty():
            return with_ids
        next_id = when(isnull("count"), col("point_id")).otherwise(
            xxhash64("point_id", *UPLOAD_ORDER)
        )
        flagged = with_ids.join(collisions, "point_id", "left")
        with_ids = flagged.withColumn("point_id", next_id).select(*with_ids.columns)


def _split_uploads(tables: Tables, spec: UploadSpec) -> tuple[DataFrame, DataFrame]:
    files = tables.inbox()
    parsed = materialise(parse_lines(files, spec))
    return get_accepted_rows(parsed), get_rejected_input(files, parsed, spec)


def _store_uploads(
    tables: Tables, spec: UploadSpec, out_dir: str | None
) -> list[DataFrame]:
    accepted, rejected = _split_uploads(tables, spec)
    log = CommitLog(tables.spark, resolve_output_folder(tables.spark, out_dir))
    return log.store(accepted=accepted, rejected=rejected)
