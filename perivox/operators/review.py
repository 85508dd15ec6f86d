"""Select segments from a label summary for manual review and serialise them as JSON."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    to_json,
)

from perivox.functions.labels import posterior_columns
from perivox.functions.numbers import uniform
from perivox.operators.hierarchy import SEGMENT_KEY, level_order
from perivox.operators.ranking import top_k
from perivox.operators.skew import Lookup
from perivox.settings import DEFAULTS

LABEL_KEY = ["box_id", "label"]


def labelled_segments(summary: DataFrame, level: str | None = None) -> DataFrame:
    """Return the segments with a non-null label, optionally filtered to one level."""
    labelled = summary.filter("label IS NOT NULL")
    return labelled.filter(col("level") == level) if level else labelled


def get_top_segments(
    summary: DataFrame, list_size: int, levels: Sequence[str] = DEFAULTS.levels
) -> DataFrame:
    """Return the top segments per box and label, ranked by level then size in `list_rank`."""
    return top_k(
        labelled_segments(summary),
        LABEL_KEY,
        _list_order(levels),
        list_size,
        "list_rank",
    )


def filter_top_segments(
    summary: DataFrame, list_size: int, levels: Sequence[str]
) -> DataFrame:
    """Filter a stored summary to the rows `get_top_segments` would return, without their rank.

    Only groups larger than `list_size` are ranked, and only their ids and sizes are shuffled.
    """
    segments = labelled_segments(summary)
    oversized = Lookup.computed(
        segments.groupBy(*LABEL_KEY).count().filter(f"count > {list_size}")
    )
    if not oversized.n_bytes:
        return segments
    candidates = oversized.join(segments, LABEL_KEY, "left_semi")
    top = get_top_segments(
        candidates.select(*SEGMENT_KEY, "label", "size_nm3"), list_size, levels
    )
    selected = Lookup.computed(top.select(*SEGMENT_KEY)).join(
        candidates, SEGMENT_KEY, "left_semi"
    )
    return oversized.join(segments, LABEL_KEY, "left_anti").unionByName(selected)


def with_list_rank(top_segments: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Add `list_rank` to segments already limited to the list size, in a single shuffle."""
    window = Window.partitionBy(*LABEL_KEY).orderBy(*_list_order(levels))
    return top_segments.withColumn("list_rank", row_number().over(window))


def sample_segments(
    summary: DataFrame, sample_size: int, seed: int, level: str = DEFAULTS.sample_level
) -> DataFrame:
    """Sample segments uniformly without replacement per box and label, numbered by `draw_no`."""
    population = labelled_segments(summary, level).select(
        *LABEL_KEY, "node_id", uniform("sample", seed, SEGMENT_KEY).alias("_draw")
    )
    return top_k(
        population, LABEL_KEY, ["_draw", "node_id"], sample_size, "draw_no"
    ).drop("_draw")


def describe_segments(ranked_segments: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Build one JSON `document` per box and label, listing its segments in rank order.

    Ids are written as strings because many JSON parsers read numbers as doubles and lose precision.
    """
    metrics = [
        "random",
        "size_nm3",
        "area_nm2",
        "n_points",
        "n_level2",
        *posterior_columns(labels),
    ]
    node_id = col("node_id").cast("string")
    segment = struct(
        node_id.alias("id"),
        node_id.alias("display_label"),
        struct("level", "label").alias("tags"),
        struct(*metrics).alias("numbers"),
    )
    document = struct(
        col("box_id").cast("string").alias("box_id"),
        "label",
        _collect_sorted(segment, "list_rank").alias("segments"),
    )
    return ranked_segments.groupBy(*LABEL_KEY).agg(
        count("*").alias("n_listed"),
        min_by("node_id", "list_rank").alias("first_id"),
        max_by("node_id", "list_rank").alias("last_id"),
        to_json(document).alias("document"),
    )


def _list_order(levels: Sequence[str]) -> list[Column | str]:
    return [level_order(levels), desc("size_nm3"), "node_id"]


def _collect_sorted(value: Column, rank_col: str) -> Column:
    return sort_array(collect_list(struct(rank_col, value.alias("value"))))["value"]
