"""Daily alerts on the live feed for car pairs on a watchlist."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cotravel.defaults import MAX_DELAY_S, WINDOW_S
from cotravel.functions.clock import epoch_day
from cotravel.keys import PAIR_KEY
from cotravel.operators.encounters import nearby, orient_by_rarer_car, sorted_pair
from cotravel.operators.frames import union_all
from cotravel.scratch import materialize
from cotravel.sources.batches import BatchLog, KeyedTable
from cotravel.streaming.base import FeedJob
from cotravel.streaming.first_deliveries import FirstDeliveries

_PAIR_DAY_KEY = [*PAIR_KEY, "day_no"]
_PAIR_SCHEMA = "car_id1 BIGINT, car_id2 BIGINT"
_ALERT_SCHEMA = f"{_PAIR_SCHEMA}, day_no BIGINT, alert_ts BIGINT, road_id BIGINT"
_DAY_SCHEMA = f"{_PAIR_SCHEMA}, day_no BIGINT, n_encounters BIGINT, alert_ts BIGINT, road_id BIGINT"


class WatchlistAlerts(FeedJob):
    """Count each watched pair's daily encounters and alert on the first one of each day.

    ``alerts`` is append-only: a row is written in the batch that completes the pair's first
    encounter of the day. The result holds the day's ``n_encounters``, the earliest arrival time
    that completed an encounter (``alert_ts``), and that encounter's ``road_id`` (lowest on ties).
    Redelivered sightings are deduplicated. Only watched pairs are looked up, so incidental
    encounters on a busy road add no cost.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_s: int = WINDOW_S,
        max_delay_s: int = MAX_DELAY_S,
    ) -> None:
        super().__init__(spark, folder, max_delay_s)
        self._window_s = window_s
        self.watched = BatchLog(spark, f"{folder}/watched", _PAIR_SCHEMA)
        self.alerts = BatchLog(spark, f"{folder}/alerts", _ALERT_SCHEMA)
        self._sightings = FirstDeliveries(spark, f"{folder}/sightings")
        self._days = KeyedTable(spark, f"{folder}/days", _DAY_SCHEMA, _PAIR_DAY_KEY)

    def watch(self, pairs_df: DataFrame) -> None:
        """Store the watchlist, accepting either car order. It can be set only once per folder."""
        if self.watched.has(0):
            raise FileExistsError(f"{self.folder} has a watch list already")
        valid_pairs_df = pairs_df.filter(F.col("car_id1") != F.col("car_id2"))
        self.watched.write(0, valid_pairs_df.select(*sorted_pair()).distinct())

    def result(self) -> DataFrame:
        return self._days.read()

    def _sink(self, valid_df: DataFrame) -> DataStreamWriter:
        if not self.watched.has(0):
            raise ValueError(f"{self.folder} has no watch list yet")
        return self._each_batch(valid_df, self._take_in)

    def _take_in(self, batch_no: int, batch_df: DataFrame) -> None:
        cars_df = (
            self.watched.read()
            .select(F.explode(F.array(*PAIR_KEY)).alias("car_id"))
            .distinct()
        )
        if not self._sightings.add(
            batch_no, batch_df.join(cars_df, "car_id", "left_semi")
        ):
            return
        increments_df = materialize(
            _aggregate_by_pair_day(self._encounters_completed_by(batch_no))
        )
        existing_df = materialize(
            self._days.read(
                before=batch_no, matching=increments_df.select(*_PAIR_DAY_KEY)
            )
        )
        self.alerts.write(
            batch_no,
            increments_df.join(existing_df, _PAIR_DAY_KEY, "left_anti").drop(
                "n_encounters"
            ),
        )
        self._days.upsert(
            batch_no, _aggregate_by_pair_day(existing_df.unionByName(increments_df))
        )

    def _encounters_completed_by(self, batch_no: int) -> DataFrame:
        new_df = self._sightings.read([batch_no]).withColumn("is_new", F.lit(True))
        sightings_df = union_all(
            [new_df, self._sightings.earlier_near(batch_no, self._window_s)]
        )
        probe_df = orient_by_rarer_car(self.watched.read(), sightings_df).join(
            sightings_df, "car_id"
        )
        matches_df = nearby(
            probe_df, sightings_df, self._window_s, matching=["other_car_id"]
        )
        return matches_df.filter(F.col("is_new") | F.col("other_is_new")).select(
            *sorted_pair("car_id", "other_car_id"),
            epoch_day(F.least("ts", "other_ts")).alias("day_no"),
            F.lit(1).alias("n_encounters"),
            F.greatest("first_received_ts", "other_first_received_ts").alias(
                "alert_ts"
            ),
            "road_id",
        )


def _aggregate_by_pair_day(encounters_df: DataFrame) -> DataFrame:
    first_alert = F.min(F.struct("alert_ts", "road_id")).alias("first")
    daily_df = encounters_df.groupBy(*_PAIR_DAY_KEY).agg(
        F.sum("n_encounters").alias("n_encounters"), first_alert
    )
    return daily_df.select(*_PAIR_DAY_KEY, "n_encounters", "first.*")
