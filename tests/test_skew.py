"""Test that hot keys are detected and distributed across partitions without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    lag,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from fareledger.operators import skew
from fareledger.operators.groups import apply_per_group, with_row_number, with_totals
from fareledger.operators.joins import null_safe_join
from fareledger.operators.skew import find_hot_keys, repeat_rows, salted_join
from fareledger.session import settings
from tests.support import to_multiset, get_physical_plan, tuples

pytestmark = pytest.mark.usefixtures("split_keys")


@pytest.fixture
def rows(spark):
    """Return skewed data: keys 1 and null each have a third of the rows; key 1 rows are identical."""
    row_id = col("id")
    key = (
        when(row_id % 3 == 0, 1)
        .when(row_id % 3 == 1, 100 + row_id % 500)
        .cast("bigint")
    )
    value = when(key == 1, 0).otherwise((row_id * 7919) % 3000)
    return spark.range(0, 3000, 1, 12).select(key.alias("key"), value.alias("value"))


def get_max_partition_size(df):
    partition_sizes_df = (
        df.withColumn("task", spark_partition_id()).groupBy("task").count()
    )
    return max(size for _, size in tuples(partition_sizes_df))


def test_detects_only_frequent_keys_including_null(rows):
    hot_keys = find_hot_keys(rows, ["key"])
    assert set(tuples(rows.filter(hot_keys.is_hot).select("key"))) == {(1,), (None,)}


def test_default_sampling_detects_hot_keys_relative_to_partition_count(spark):
    row_id = col("id")
    key = when(row_id % 3 == 0, -1).when(row_id % 15 == 1, -2).otherwise(row_id)
    skewed_df = spark.range(3_000_000).select(key.alias("key"))
    spark.conf.unset(skew.HOT_KEY_ROWS_SETTING)
    assert list(find_hot_keys(skewed_df, ["key"]).shares.values()) == [
        pytest.approx(1 / 3, abs=0.04)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "20"}):
        assert len(find_hot_keys(skewed_df, ["key"]).shares) == 2


def test_keys_beyond_max_hot_keys_are_still_processed(rows, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    hot_keys = find_hot_keys(rows, ["key"])
    expected_df = rows.withColumn("size", count("*").over(Window.partitionBy("key")))
    assert len(hot_keys.shares) == 1
    assert to_multiset(with_totals(rows, hot_keys, size=count("*"))) == to_multiset(
        expected_df
    )


@pytest.mark.parametrize("direction", [asc, desc])
def test_skew_aware_row_number_matches_standard_window(rows, direction):
    sort_order = direction("value")
    expected_df = rows.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy(sort_order))
    )
    assert to_multiset(
        with_row_number(rows, find_hot_keys(rows, ["key"]), "n", [sort_order])
    ) == to_multiset(expected_df)


def test_lag_crosses_hot_key_splits_and_preserves_nulls(rows):
    rows = rows.withColumn("label", when(col("value") % 2 == 0, col("value")))
    lagged_df = apply_per_group(
        rows,
        find_hot_keys(rows, ["key"]),
        lambda df, groups: groups.with_previous(df, "before", "label", ["value"]),
    )
    window_spec = Window.partitionBy("key").orderBy("value")
    assert to_multiset(lagged_df) == to_multiset(
        rows.withColumn("before", lag("label").over(window_spec))
    )


def test_row_number_distributes_duplicates_across_partitions(rows):
    duplicates_df = rows.filter("key = 1")
    numbered_df = with_row_number(
        duplicates_df, find_hot_keys(duplicates_df, ["key"]), "n", ["value"]
    )
    assert get_max_partition_size(numbered_df) <= 600


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_standard_join_with_mixed_key_types(spark, rows, how):
    lookup_df = spark.range(300).select(
        (col("id") % 200).cast("int").alias("key"), "id"
    )
    joined_df = salted_join(rows, lookup_df, find_hot_keys(rows, ["key"]), how)
    assert to_multiset(joined_df) == to_multiset(rows.join(lookup_df, "key", how))


def test_salted_join_distributes_duplicates_across_partitions(spark, rows):
    duplicates_df = rows.filter("key = 1")
    lookup_df = spark.range(3).withColumnRenamed("id", "key")
    assert (
        get_max_partition_size(
            salted_join(duplicates_df, lookup_df, find_hot_keys(duplicates_df, ["key"]))
        )
        <= 600
    )


def test_repeat_rows_distributes_large_counts_across_partitions(spark):
    counts_df = spark.range(3).withColumn(
        "copies", lit([1, 10_000, 200_001])[col("id")]
    )
    repeated_df = repeat_rows(counts_df, "copies")
    assert dict(tuples(repeated_df.groupBy("id").count())) == {
        0: 1,
        1: 10_000,
        2: 200_001,
    }
    assert get_max_partition_size(repeated_df) <= 70_001


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_aqe_skew_optimization_applies_to_null_safe_join_with_aggregate(spark, how):
    row_id = col("id")
    skewed_df = spark.range(0, 30_000, 1, 12).withColumn(
        "key", when(row_id % 10 == 0, row_id)
    )
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, low_threshold_conf):
        joined_df = null_safe_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"], how
        )
        joined_df.collect()
        assert "skew=true" in get_physical_plan(joined_df)
