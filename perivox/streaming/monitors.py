"""Streaming aggregations that monitor the work queue and the proofreading log.

There is no watermark because late data must always be counted. Spark's state store holds the running
totals and emits those updated by each batch. Upserting a total is idempotent, so replaying a batch
is safe.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, sort_array, window

from perivox.operators.faults import with_known_box_flag
from perivox.operators.skew import Lookup
from perivox.plans.box_job import ROOT_KEY, get_distinct_targets
from perivox.scratch import materialise
from perivox.sources.commits import MicroBatchId
from perivox.sources.keyed_table import KeyedTable
from perivox.sources.tables import Tables
from perivox.streaming.batches import FILES_PER_BATCH, run_stream, stream_folder

# Visibility timeout: how long a worker has to process a request before the queue redelivers it.
LEASE = "INTERVAL 3 HOURS"


def stream_request_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_seconds: int | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track requests and redeliveries per box to find boxes that keep exceeding their lease."""
    tables = Tables(spark, data_dir)
    ledger = KeyedTable(
        spark, stream_folder(spark, out_dir, "request_ledger"), ["box_id"]
    )
    # A stream allows only one aggregation, but totals are needed per box and per request. Explode
    # each delivery into extra rows: null `received_at` to count requests, and null `request_id`
    # to roll up by box.
    totals = (
        tables.stream("box_requests", files_per_batch)
        .filter("box_id IS NOT NULL")
        .withColumn("received_at", F.expr("explode(array(received_at, NULL))"))
        .dropDuplicates(["box_id", "request_id", "received_at"])
        .withColumn("request_id", F.expr("explode(array(request_id, NULL))"))
        .groupBy("box_id", "request_id")
        .agg(
            F.expr("count_if(received_at IS NULL) AS n_requests"),
            F.expr("count(received_at) AS n_deliveries"),
            F.expr("min(sent_at) AS first_sent_at"),
            F.expr("max(received_at) AS last_received_at"),
        )
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: MicroBatchId) -> None:
        entries = materialise(
            batch_df.withColumn(
                "max_deliveries", F.expr("if(request_id IS NULL, 0, n_deliveries)")
            )
        )
        if ledger.exists():
            existing_entries = ledger.rows_for(entries.filter("request_id IS NULL"))
            entries = entries.unionByName(existing_entries, allowMissingColumns=True)
        per_box = entries.groupBy("box_id").agg(
            *[
                F.max(name).alias(name)
                for name in ("n_requests", "n_deliveries", "max_deliveries")
            ],
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_received_at").alias("last_received_at"),
        )
        updates = with_known_box_flag(per_box, tables.read("boxes"))
        ledger.merge(updates.select("box_id", "is_known", *per_box.columns[1:]))

    run_stream(totals, upsert_batch, ledger.log.folder, poll_seconds, "update")
    return ledger.read()


def stream_request_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_seconds: int | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count distinct requests, boxes and overdue requests by the UTC hour of `sent_at`."""
    sink = KeyedTable(
        spark, stream_folder(spark, out_dir, "request_windows"), ["hour_start"]
    )
    # Streaming does not support distinct counts, so deduplicate first and then count.
    metric_exprs = {
        "n_requests": "request_id",
        "n_boxes": "box_id",
        "n_overdue": f"if(received_at > sent_at + {LEASE}, request_id, NULL)",
    }
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in metric_exprs.items())
    totals = (
        Tables(spark, data_dir)
        .stream("box_requests", files_per_batch)
        .select(
            window("sent_at", "1 hour").start.alias("hour_start"),
            F.expr(f"stack({len(metric_exprs)}, {stack_args}) AS (counter, id)"),
        )
        .filter("id IS NOT NULL")
        .dropDuplicates()
        .groupBy("hour_start")
        .agg(
            *[
                F.expr(f"count_if(counter = '{name}') AS {name}")
                for name in metric_exprs
            ]
        )
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: MicroBatchId) -> None:
        sink.merge(batch_df)

    run_stream(totals, upsert_batch, sink.log.folder, poll_seconds, "update")
    return sink.read()


def stream_retired_targets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    poll_seconds: int | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track box targets with a retired root, along with its retirement time and direct successors."""
    tables = Tables(spark, data_dir)
    sink = KeyedTable(spark, stream_folder(spark, out_dir, "retired_targets"), ROOT_KEY)
    retirements = (
        tables.stream("root_edits", files_per_batch)
        .groupBy(col("old_root_id").alias("root_id"))
        .agg(
            F.min("edited_at").alias("retired_at"),
            sort_array(collect_set("new_root_id")).alias("successors"),
        )
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: MicroBatchId) -> None:
        updates = Lookup.computed(batch_df).join(
            get_distinct_targets(tables.read("box_targets")), ["root_id"]
        )
        sink.merge(updates.select(*ROOT_KEY, "retired_at", "successors"))

    run_stream(retirements, upsert_batch, sink.log.folder, poll_seconds, "update")
    return sink.read()
