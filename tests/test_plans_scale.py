"""Tests for physical plan properties that determine scalability on a cluster."""

import re

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from lapwise.catalog import discover_queries
from lapwise.operators.crowding import colocate
from lapwise.operators.joins import join_group
from tests.support import settings

QUERIES = discover_queries()
LAZY_QUERY_NAMES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("plans", "analytics", "quality")
]

# Simulate cluster-scale data, where no table is small enough to broadcast.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield


@pytest.mark.parametrize("name", LAZY_QUERY_NAMES)
def test_plan_avoids_single_partition_cartesian_broadcast_and_python_udfs(
    spark, small_data, name
):
    plan = get_physical_plan(QUERIES[name](spark, small_data))
    assert not re.search(
        "SinglePartition|Cartesian|Broadcast|Python|InPandas|InArrow", plan
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = get_physical_plan(QUERIES["driver_consistency"](spark, small_data))
    assert "EqualTo(kind,R)" in plan
    assert "IsNotNull(position_no)" in plan
    assert "LessThan(session1_utc" in plan
    assert "full_name" not in plan


@pytest.mark.parametrize("name", ["pit_time_loss", "tyre_degradation", "ideal_laps"])
def test_per_car_reports_shuffle_laps_once(spark, small_data, name):
    assert get_physical_plan(QUERIES[name](spark, small_data)).count("Exchange") == 1


def test_feed_lap_table_shuffles_laps_once(spark, small_data):
    plan = get_physical_plan(QUERIES["feed_lap_table"](spark, small_data))
    plan_above_scan, _, lap_scan = plan.partition("FileScan")
    assert "feed_laps" in lap_scan.splitlines()[0]
    assert plan_above_scan.count("Exchange") == 1


@pytest.mark.parametrize(
    "name, table",
    [
        ("feed_lap_table", "feed_stints"),
        ("feed_pit_stops", "feed_stints"),
        ("feed_fastest_laps", "feed_stints"),
        ("constructor_momentum", "session_results"),
    ],
)
def test_table_referenced_twice_is_scanned_once(spark, small_data, name, table):
    df = QUERIES[name](spark, small_data)
    df.collect()
    final_plan, _, _ = get_physical_plan(df).partition("== Initial Plan ==")
    assert final_plan.count(f"{table}.parquet") == 1


def test_key_audit_counts_keys_across_tables_in_one_shuffle(spark, small_data):
    df = QUERIES["reporting_key_audit"](spark, small_data)
    df.collect()
    final_plan, _, _ = get_physical_plan(df).partition("== Initial Plan ==")
    shuffles = re.findall(r"- Exchange hashpartitioning.*", final_plan)
    assert sum("is_whole" in shuffle for shuffle in shuffles) == 1
    assert len(shuffles) <= 36


def test_colocate_skips_repartition_for_skewed_key(spark, crowded_at_ten_rows):
    df = spark.range(100).withColumn("hot", lit(0))
    assert "Exchange" in get_physical_plan(colocate(df, ["id"]))
    assert "Exchange" not in get_physical_plan(colocate(df, ["hot"]))


def test_join_to_own_aggregate_splits_skewed_partition(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    df = spark.range(0, 300_000, numPartitions=8).select(key.alias("k"), xxhash64("id"))
    low_threshold_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, low_threshold_conf):
        joined = join_group(df, df.groupBy("k").count(), ["k"]).groupBy("k").max()
        assert len(joined.collect()) == 1000
    assert "skew=true" in get_physical_plan(joined)
