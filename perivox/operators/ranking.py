"""Top-k, ranks and exact quantiles per group, without sorting a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from perivox.scratch import materialise

SortOrder = Sequence[Column | str]


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    k: int,
    rank: str | None = None,
) -> DataFrame:
    """Return each group's first `k` rows in a total `order`, numbered from 1 in `rank` if given."""

    def limit_per_group(input_df: DataFrame, *group_keys: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_keys).orderBy(*order)
        )
        return input_df.withColumn("_rank", row_number).filter(f"_rank <= {k}")

    conf = df.sparkSession.conf
    # Up to this threshold, Spark limits each input partition to k rows per group before shuffling.
    if k > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        n_salts = int(conf.get("spark.sql.shuffle.partitions"))
        df = limit_per_group(
            df, *keys, pmod(xxhash64(*_salt_columns(df)), lit(n_salts))
        )
    ranked_df = limit_per_group(df, *keys)
    return (
        ranked_df.withColumnRenamed("_rank", rank) if rank else ranked_df.drop("_rank")
    )


def _salt_columns(df: DataFrame) -> list[str]:
    """Return the columns to salt by, excluding floats, whose last digits may change on a retry."""
    return [
        name
        for name, dtype in df.dtypes
        if "double" not in dtype and "float" not in dtype
    ]


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order: SortOrder, value_column: str
) -> DataFrame:
    """Number each group's rows in `order` and compute a running sum of a non-null `value_column`.

    Adds `rank` (from 1), `running_total`, `group_rows` and `group_total`. Range partitioning splits
    large groups, and each partition is offset by the group's totals in the preceding partitions.
    """
    keys = list(keys)
    # Range boundaries are resampled in every job, so materialise to keep the partition ids stable.
    partitioned_df = materialise(
        df.repartitionByRange(*keys, *order).withColumn("_slice", spark_partition_id())
    )
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(count("*").alias("_rows"), F.sum(value_column).alias("_total"))
        .select(
            *keys,
            "_slice",
            coalesce(F.sum("_rows").over(preceding_window), lit(0)).alias(
                "_rows_before"
            ),
            coalesce(F.sum("_total").over(preceding_window), lit(0)).alias(
                "_total_before"
            ),
            F.sum("_rows").over(group_window).alias("group_rows"),
            F.sum("_total").over(group_window).alias("group_total"),
        )
    )
    partition_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return partitioned_df.join(offsets, [*keys, "_slice"]).select(
        *df.columns,
        (col("_rows_before") + F.row_number().over(partition_window)).alias("rank"),
        (col("_total_before") + F.sum(value_column).over(running_window)).alias(
            "running_total"
        ),
        "group_rows",
        "group_total",
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute the named quantiles of each group's non-null values, using linear interpolation."""
    value_counts = (
        df.filter(col(value_column).isNotNull()).groupBy(*keys, value_column).count()
    )
    cumulative_counts = with_running_totals(value_counts, keys, [value_column], "count")

    def value_at_sql(index: str) -> str:
        return f"min(if(running_total > {index}, {value_column}, NULL))"

    def quantile(q: float) -> Column:
        index = f"{float(q)}D * (group_total - 1)"
        lower = value_at_sql(f"floor({index})")
        upper = value_at_sql(f"ceil({index})")
        return expr(f"{lower} + ({upper} - {lower}) * min({index} - floor({index}))")

    return cumulative_counts.groupBy(*keys).agg(
        *[quantile(q).alias(name) for name, q in quantiles.items()]
    )
