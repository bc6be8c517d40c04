"""Tests for a rounds table with a large number of partition directories."""

from pyspark.sql.functions import col, when

from lapwise.sinks.folders import publish_rounds, read_published_rounds
from tests.support import collect_sorted


def test_counts_rounds_across_many_seasons_without_full_scan(spark, tmp_path):
    season = col("id") % 300 - 1
    round_no = when(col("id") < 600, 1)
    df = spark.range(900).select(
        season.alias("season_id"), round_no.alias("round_no"), "id"
    )
    publish_rounds(df, str(tmp_path), 1)
    publish_rounds(df.where("id = 5"), str(tmp_path), 2)
    rounds_df = read_published_rounds(spark, str(tmp_path))
    assert not any("season_id=" in path for path in rounds_df.inputFiles())
    assert collect_sorted(rounds_df) == [
        row
        for season in range(-1, 299)
        for row in [
            (season, None, 1, 1),
            (season, 1, 1, 2) if season == 4 else (season, 1, 2, 1),
        ]
    ]
