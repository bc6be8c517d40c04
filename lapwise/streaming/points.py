"""Season points totals, updated incrementally as results land."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from lapwise.functions.numbers import sum_or_zero
from lapwise.functions.racing import is_win
from lapwise.keys import SEASON_KEY, SessionKind
from lapwise.plans.results import filter_by_session_kind
from lapwise.streaming.base import DerivingStream


class ChampionshipPoints(DerivingStream):
    """Race and sprint points per car and season. Each result counts once, however late it arrives."""

    schema = """
        season_id bigint, driver_number bigint, race_points double, sprint_points double,
        races bigint, wins bigint, last_round int"""
    fact_schema = """
        season_id bigint, driver_number bigint, round_no int, kind string, position_no int,
        points double"""
    key = group = (*SEASON_KEY, "driver_number")

    def _changes(self) -> DataFrame:
        return filter_by_session_kind(
            self._landed("session_results"), SessionKind.RACE, SessionKind.SPRINT
        )

    def _update(self, facts_df: DataFrame) -> None:
        is_race = col("kind") == SessionKind.RACE
        points = col("points")
        self.table.write(
            facts_df.distinct()
            .groupBy(*self.key)
            .agg(
                sum_or_zero(when(is_race, points)).alias("race_points"),
                sum_or_zero(when(~is_race, points)).alias("sprint_points"),
                count_if(is_race).alias("races"),
                count_if(is_race & is_win(col("position_no"))).alias("wins"),
                F.max("round_no").alias("last_round"),
            )
        )
