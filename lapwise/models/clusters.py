"""Cluster races by weather so that races run in similar conditions can be compared."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from lapwise.keys import RACE
from lapwise.operators.picks import drop_null_rows
from lapwise.plans.core_timing import deduplicate_readings
from lapwise.session import run_concurrently
from lapwise.storage import materialize

WEATHER_FEATURES = ("air_temp", "track_temp", "humidity", "wind_speed")

# K-means can converge to a poor local minimum, so fit with several seeds and keep the best.
_SEEDS = (1, 2, 3)
# Means of equal readings can differ by rounding error, so treat a smaller stddev as zero.
_MIN_STDDEV = 1e-9


def race_condition_clusters(
    weather: DataFrame, num_clusters: int = 4, num_partitions: int = 32
) -> DataFrame:
    """Return each race's mean weather and its `cluster_no` from k-means on the standardised means.

    Races are hash-partitioned by key into `num_partitions`, regardless of the input's size or
    partitioning. Changing that number changes the initial centroids.
    """
    means = deduplicate_readings(weather, *WEATHER_FEATURES).groupBy(*RACE)
    means = means.agg(*(avg(name).alias(name) for name in WEATHER_FEATURES))
    races = materialize(drop_null_rows(means, *WEATHER_FEATURES), "race-conditions")
    race_count, *feature_stats = races.agg(
        count("*"), *(array(avg(name), stddev_pop(name)) for name in WEATHER_FEATURES)
    ).first()
    if not race_count or all(stddev <= _MIN_STDDEV for _, stddev in feature_stats):
        return races.withColumn("cluster_no", lit(0))

    standardised = [
        (col(name) - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        for name, (mean, stddev) in zip(WEATHER_FEATURES, feature_stats)
    ]
    features_df = races.withColumn("features", array_to_vector(array(standardised)))
    # Initial centroids are sampled per partition, so fix partitioning and order for reproducibility.
    training_df = features_df.repartition(num_partitions, *RACE)
    training_df = training_df.sortWithinPartitions(*RACE).select("features").persist()
    try:
        estimators = [
            KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-2) for seed in _SEEDS
        ]
        models = run_concurrently(
            weather.sparkSession, lambda kmeans: kmeans.fit(training_df), estimators
        )
    finally:
        training_df.unpersist()
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / race_count, 9)
    )
    return best_model.transform(features_df).select(
        *races.columns, col("prediction").alias("cluster_no")
    )
