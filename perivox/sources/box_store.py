"""Job results, stored by box so that any set of boxes can be replaced atomically.

Each run is one commit containing some outputs for its boxes and one ledger entry per box. A box's
latest entry maps each output to the run that currently holds it, which may have no rows for it.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    desc,
    explode,
    isnull,
    lit,
    map_from_arrays,
    struct,
    transform,
)

from perivox.operators.ranking import top_k
from perivox.operators.skew import Lookup, fixed_row_bytes, lookup_join
from perivox.scratch import materialise_with_metrics
from perivox.settings import task_rows
from perivox.sources.commits import Commit, CommitLog

LEDGER, WHOLE_LEDGER = "ledger", "whole_ledger"
# After this many runs, also snapshot the latest entry of every box so that reads can start there.
RUNS_PER_WHOLE_LEDGER = 16
# An output may include rejected rows. They are non-null in this column and filtered out on read.
REASON = "reason"
REGION_NM = 200_000
# Number of wide rows sorted per task, as a multiple of `task_rows`.
SORT_ROWS_MULTIPLIER = 10


def cluster_by_box(df: DataFrame) -> DataFrame:
    """Cluster rows so that a filter on `box_id` skips other boxes' files and pages.

    Small boxes share files. A large box is split across several: by region if its rows have
    positions, and by Spark's rebalancing wherever a partition is still too large.
    """
    has_positions = {"x", "y"} <= set(df.columns)
    region = (
        f"hash(floor(x / {REGION_NM}), floor(y / {REGION_NM}))"
        if has_positions
        else "0"
    )
    balanced = df.selectExpr("*", f"{region} AS _region").hint(
        "rebalance", "box_id", "_region"
    )
    return balanced.drop("_region").sortWithinPartitions("box_id")


def aggregate_by_box(
    df: DataFrame, aggregate: Callable[[DataFrame], DataFrame], plan_by: DataFrame
) -> DataFrame:
    """Compute `cluster_by_box(aggregate(df))` for an aggregation whose keys include `box_id`.

    A small box is aggregated in the task that writes it, which saves a shuffle. Box sizes are
    estimated from `plan_by`, which must be cheap to read and have at least as many rows per box
    as `df`.
    """
    max_rows = task_rows(df.sparkSession)
    box_sizes = plan_by.groupBy("box_id").agg(count("*").alias("_n_rows"))
    hot_boxes = Lookup.computed(box_sizes.filter(f"_n_rows > {max_rows}"))

    def aggregate_small_boxes(small_df: DataFrame) -> DataFrame:
        return aggregate(small_df.repartition("box_id")).sortWithinPartitions("box_id")

    if not hot_boxes.n_bytes:
        return aggregate_small_boxes(df)
    # Spark would infer this filter on only one branch, preventing reuse of upstream shuffles.
    tagged = hot_boxes.join_as_hot_list(
        df.filter("box_id IS NOT NULL"), ["box_id"], max_rows
    )
    hot_result = cluster_by_box(
        aggregate(tagged.filter("_n_rows IS NOT NULL").drop("_n_rows"))
    )
    return aggregate_small_boxes(
        tagged.filter("_n_rows IS NULL").drop("_n_rows")
    ).union(hot_result)


def join_by_box(
    wide: DataFrame, narrow: DataFrame, keys_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join and cluster by box in a single shuffle, so that `wide` is shuffled only once.

    Performs an inner or left join on all common columns. `keys_df` holds two of those columns for
    each result row: a group key, which is `box_id` or a region containing few boxes, and an id that
    is unique per group in `wide`. The number of tasks and of salt buckets per group is chosen so
    that each task can sort in memory.

    Boxes in a region are co-located, so rows shared by overlapping boxes compress well.
    """
    spark, (group_col, id_col) = keys_df.sparkSession, keys_df.columns
    group_sizes, (n_groups, n_rows) = materialise_with_metrics(
        keys_df.groupBy(group_col).count(), "count(1)", "ifnull(sum(count), 0)"
    )
    max_sort_rows = SORT_ROWS_MULTIPLIER * task_rows(spark)
    n_tasks = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / max_sort_rows)
    )
    rows_per_salt = max(task_rows(spark), n_rows // n_tasks // 2)
    salts = group_sizes.selectExpr(
        group_col, f"ceil(count / {rows_per_salt}) AS _n_parts"
    )
    if (group_lookup := Lookup(salts, n_groups * fixed_row_bytes(salts))).is_small:
        wide = group_lookup.join(wide, [group_col], "left_semi")
    hot_keys = Lookup(
        salts.filter("_n_parts > 1"), n_rows // rows_per_salt * fixed_row_bytes(salts)
    )
    salt_expr = f"pmod(xxhash64({id_col}), ifnull(_n_parts, 1))"

    def partition(df: DataFrame) -> DataFrame:
        tagged = hot_keys.join_as_hot_list(df, [group_col], rows_per_salt)
        task_expr = f"int(pmod(hash({group_col}) + {salt_expr}, {n_tasks})) AS _task"
        return tagged.selectExpr(*df.columns, task_expr).repartitionById(
            n_tasks, "_task"
        )

    key_cols = [name for name in wide.columns if name in narrow.columns]
    joined = partition(wide).join(
        partition(narrow).hint("shuffle_hash"), [*key_cols, "_task"], how
    )
    return joined.drop("_task").sortWithinPartitions(
        *dict.fromkeys([group_col, "box_id", id_col])
    )


class BoxStore:
    """A folder of committed runs, with a ledger that tracks each box's current outputs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.log = CommitLog(spark, folder)

    def is_empty(self) -> bool:
        return not self.log.names(LEDGER)

    def begin(self) -> Commit:
        return self.log.begin()

    def finish(
        self,
        run: Commit,
        boxes: DataFrame,
        outputs: Sequence[str],
        bases: Mapping[str, str] | None = None,
        **extra: str,
    ) -> None:
        """Publish the run's `outputs` as current for `boxes`, with `extra` as ledger metadata.

        `bases` maps each output to the settings it would be computed with now. A box retains its
        other outputs if they were computed with those settings and its `fingerprint` is unchanged.
        """
        bases = bases or dict.fromkeys(outputs, "")
        basis_map = map_from_arrays(lit(list(bases)), lit(list(bases.values())))
        current_outputs = transform(
            lit(list(outputs)),
            lambda name: struct(
                name.alias("name"),
                lit(run.name).alias("run"),
                basis_map[name].alias("basis"),
            ),
        )
        entries = boxes
        previous_ledger = None if self.is_empty() else self.ledger()
        if previous_ledger is not None:
            join_keys = ["box_id", "fingerprint"]
            entries = boxes.join(
                previous_ledger.select(*join_keys, "outputs"), join_keys, "left"
            )
            unchanged = F.filter(
                "outputs", lambda output: ~output["name"].isin(*outputs)
            )
            valid = F.filter(
                unchanged, lambda output: output["basis"] == basis_map[output["name"]]
            )
            current_outputs = concat(coalesce(valid, array()), current_outputs)
        metadata = {
            **extra,
            "finished_in": run.number,
            "finished_at": current_timestamp(),
        }
        metadata_cols = [lit(value).alias(name) for name, value in metadata.items()]
        entries = entries.select(
            *boxes.columns, current_outputs.alias("outputs"), *metadata_cols
        )
        entries = run.write(LEDGER, entries)
        if (
            previous_ledger is not None
            and len(self._ledger_runs()[1]) >= RUNS_PER_WHOLE_LEDGER
        ):
            unchanged = previous_ledger.join(entries, "box_id", "left_anti")
            run.write(WHOLE_LEDGER, entries.unionByName(unchanged))
        run.publish()

    def ledger(self) -> DataFrame:
        """Return the latest entry per finished box. `outputs` holds `name`, `run` and `basis`."""
        snapshot_runs, later_runs = self._ledger_runs()
        if snapshot_runs and not later_runs:
            return self.log.read(WHOLE_LEDGER, snapshot_runs).drop("commit")
        entries = self.log.read(LEDGER, later_runs)
        if snapshot_runs:
            entries = entries.unionByName(self.log.read(WHOLE_LEDGER, snapshot_runs))
        if len(snapshot_runs + later_runs) > 1:
            entries = top_k(entries, ["box_id"], [desc("commit")], 1)
        return entries.drop("commit")

    def runs_of(self, output: str) -> DataFrame:
        """Return each `box_id` that has `output`, with the `commit` that holds it."""
        box_outputs = self.ledger().selectExpr("box_id", "inline(outputs)")
        return box_outputs.filter(col("name") == output).selectExpr(
            "box_id", "run AS commit"
        )

    def read(self, output: str, reader: DataFrameReader | None = None) -> DataFrame:
        """Read the current rows of `output`, as Parquet unless `reader` specifies another format.

        Fully superseded runs are skipped. A join is needed only if a run is partially superseded.
        """
        finished_runs = set(self.log.names(LEDGER))
        runs = [name for name in self.log.names(output) if name in finished_runs]
        if len(finished_runs) <= 1:
            return self._rows(output, runs, reader).drop("commit")
        boxes_per_run = dict(self.runs_of(output).groupBy("commit").count().collect())
        if not boxes_per_run:
            return self._rows(output, runs[-1:], reader).drop("commit").filter("false")
        df = current_df = self._rows(output, sorted(boxes_per_run), reader)
        if (
            sum(boxes_per_run.values())
            < self.log.read(LEDGER, sorted(boxes_per_run)).count()
        ):
            current_df = lookup_join(
                df, self.runs_of(output), ["box_id", "commit"], "left_semi"
            )
        return current_df.select(
            *[f"`{name}`" for name in df.columns if name != "commit"]
        )

    def superseded_runs(self) -> list[str]:
        """Return the runs no longer used by any box, whose folders an administrator may delete."""
        referenced = self.ledger().select(explode("outputs.run")).distinct().collect()
        active_runs = {row[0] for row in referenced}.union(self._ledger_runs()[0])
        return [name for name in self.log.names(LEDGER) if name not in active_runs]

    def _rows(
        self, output: str, runs: list[str], reader: DataFrameReader | None
    ) -> DataFrame:
        df = self.log.read(output, runs, reader)
        if REASON in df.columns:
            df = df.filter(isnull(REASON)).drop(REASON)
        return df.withColumn("box_id", col("box_id").cast("bigint"))

    def _ledger_runs(self) -> tuple[list[str], list[str]]:
        """Return the latest run with a ledger snapshot, if any, and the runs after it."""
        snapshot_runs = self.log.names(WHOLE_LEDGER)[-1:]
        return snapshot_runs, [
            name for name in self.log.names(LEDGER) if [name] > snapshot_runs
        ]
