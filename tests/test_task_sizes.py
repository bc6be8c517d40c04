"""Tests that the row count per task stays bounded as the table grows."""

from pyspark.sql.functions import col, spark_partition_id

from lapwise.operators.crowding import colocate


def test_colocate_scales_partition_count_with_input_size(spark):
    row_count = 500_000 * max(spark.sparkContext.defaultParallelism, 8)
    df = spark.range(row_count).select((col("id") % 50_000).alias("car"))
    by_partition = (
        colocate(df, ["car"]).select(spark_partition_id().alias("task")).groupBy("task")
    )
    assert max(size for _, size in by_partition.count().collect()) < 300_000
