"""Tests for joins and ranking on skewed data, where a third of the rows share one hot key."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number, spark_partition_id

from perivox.operators import skew
from perivox.operators.ranking import exact_quantiles, top_k, with_running_totals
from perivox.operators.skew import Lookup, lookup_join
from tests.compare import assert_results_equal


@pytest.fixture
def rows(spark):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 500 = 1 THEN NULL ELSE id % 700 END"
    )
    return spark.range(9_000).selectExpr(
        "id", f"{key_expr} AS key", "pmod(hash(id), 50) AS value"
    )


@pytest.fixture
def uncoalesced(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, crowded, rows, how):
    lookup_df = spark.range(800).selectExpr("id % 600 AS key", "id AS other")
    assert_results_equal(
        lookup_join(rows, lookup_df, ["key"], how), rows.join(lookup_df, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(
    spark, crowded, uncoalesced, rows
):
    joined_df = lookup_join(rows, spark.range(700).toDF("key"), ["key"])
    partition_sizes = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 1.5 * 9_000 / 8


def test_salts_all_hot_keys_when_key_list_is_too_large_to_broadcast(
    spark, crowded, uncoalesced, rows, monkeypatch
):
    monkeypatch.setattr(skew, "KEY_LIST_BYTES", 100)
    rows = rows.withColumn("key", col("key") % 40)
    joined_df = lookup_join(rows, spark.range(35).toDF("key"), ["key"])
    assert_results_equal(joined_df, rows.where("key < 35").select(*joined_df.columns))
    partitions_per_key_df = (
        joined_df.select("key", spark_partition_id()).distinct().groupBy("key").count()
    )
    assert min(row["count"] for row in partitions_per_key_df.collect()) > 1


def test_lookup_size_accounts_for_long_strings(spark):
    lookup_df = spark.range(10).selectExpr("id", "repeat('x', 100000) AS name")
    assert (
        Lookup.measured(lookup_df).n_bytes == Lookup.computed(lookup_df).n_bytes > 10**6
    )


@pytest.mark.parametrize("k", [3, 2_000])
def test_top_k_matches_row_number_window(rows, k):
    order_by = [desc("value"), "id"]
    window = Window.partitionBy("key").orderBy(*order_by)
    ranked_df = rows.withColumn("place", row_number().over(window))
    assert_results_equal(
        top_k(rows, ["key"], order_by, k, "place"), ranked_df.where(col("place") <= k)
    )


def test_running_totals_continue_across_partitions(uncoalesced, rows):
    rows = rows.dropna()
    order_by = [desc("value"), "id"]
    window = Window.partitionBy("key")
    expected_df = rows.select(
        "*",
        row_number().over(window.orderBy(*order_by)).alias("rank"),
        F.sum("value").over(window.orderBy(*order_by)).alias("running_total"),
        count("*").over(window).alias("group_rows"),
        F.sum("value").over(window).alias("group_total"),
    )
    assert_results_equal(
        with_running_totals(rows, ["key"], order_by, "value"), expected_df
    )


def test_exact_quantiles_match_numpy(uncoalesced, rows):
    quantiles = {"least": 0.0, "median": 0.5, "high": 0.95, "most": 1.0}
    actual = exact_quantiles(rows.dropna(), ["key"], "value", quantiles).collect()
    groups = rows.dropna().toPandas().groupby("key")["value"]
    assert {row.key: list(row[1:]) for row in actual} == {
        key: pytest.approx(np.quantile(values, list(quantiles.values())))
        for key, values in groups
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_plain_join(spark, crowded, rows, how):
    rows = rows.withColumn("zero", lit(-0.0))
    key_expr = "int(if(id = 7, NULL, id % 20 * 40)) AS key"
    lookup_df = spark.range(30).selectExpr(key_expr, "0D AS zero", "id AS fact")
    joined_df = Lookup.measured(lookup_df).join_sparsely(rows, ["key", "zero"], how)
    assert_results_equal(joined_df, rows.join(lookup_df, ["key", "zero"], how))


def test_saturated_bloom_filter_has_no_false_negatives(
    spark, crowded, rows, monkeypatch
):
    monkeypatch.setattr(skew, "KEY_LIST_BYTES", 100)
    candidates_df, unmatched_df = skew.split_by_bloom_filter(
        rows, spark.range(0, 9_000, 50), 180
    )
    assert candidates_df.where("id % 50 = 0").count() == 180
    assert candidates_df.count() + unmatched_df.count() == 9_000
