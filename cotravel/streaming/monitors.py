"""Streaming aggregations over the feed: delays, distinct sightings and busiest roads.

Each batch is aggregated on integer keys and merged into a stored table. Unlike watermarking, this
handles any 64-bit timestamp and any file arrival order, so no delivery is dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cotravel.defaults import TOP_N_ROADS, MAX_DELAY_S
from cotravel.functions.clock import HOUR_S
from cotravel.operators.pruning import ROAD_DAY_KEYS, road_daily_counts, top_roads
from cotravel.operators.sightings import is_complete, with_day
from cotravel.scratch import materialize
from cotravel.sources.batches import KeyedTable
from cotravel.sources.feed import ON_TIME, delivery_status
from cotravel.streaming.base import MIN_TIMESTAMP, FeedJob, StreamJob
from cotravel.streaming.first_deliveries import FirstDeliveries

_STATUSES = ("incomplete", "early", ON_TIME, "late")


class DelayMonitor(StreamJob):
    """Track delivery counts by status and the maximum delay for each arrival hour."""

    def __init__(
        self, spark: SparkSession, folder: str, max_delay_s: int = MAX_DELAY_S
    ) -> None:
        super().__init__(spark, folder)
        self._max_delay_s = max_delay_s
        count_fields = ", ".join(f"n_{status} BIGINT" for status in _STATUSES)
        schema = f"hour_ts BIGINT, {count_fields}, max_delay_s BIGINT"
        self._hours = KeyedTable(spark, f"{folder}/hours", schema, ["hour_ts"])

    def result(self) -> DataFrame:
        return self._hours.read()

    def _sinks(self, source_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"main": self._each_batch(source_df, self._add)}

    def _add(self, batch_no: int, batch_df: DataFrame) -> None:
        status = delivery_status(self._max_delay_s)
        delay = F.when(is_complete(), F.try_subtract("received_ts", "ts"))
        hour_start = F.try_subtract("received_ts", F.pmod("received_ts", HOUR_S))
        hour_ts = F.coalesce(hour_start, F.lit(MIN_TIMESTAMP)).alias("hour_ts")
        increments_df = materialize(
            batch_df.groupBy(hour_ts).agg(
                *(F.count_if(status == name).alias(f"n_{name}") for name in _STATUSES),
                F.max(delay).alias("max_delay_s"),
            )
        )
        existing_df = self._hours.read(
            before=batch_no, matching=increments_df.select("hour_ts")
        )
        sum_exprs = (F.sum(f"n_{name}").alias(f"n_{name}") for name in _STATUSES)
        by_hour = existing_df.unionByName(increments_df).groupBy("hour_ts")
        self._hours.upsert(
            batch_no, by_hour.agg(*sum_exprs, F.max("max_delay_s").alias("max_delay_s"))
        )


class DistinctSightings(FeedJob):
    """Deduplicate sightings, emitting each in the batch that first delivers it."""

    def __init__(
        self, spark: SparkSession, folder: str, max_delay_s: int = MAX_DELAY_S
    ) -> None:
        super().__init__(spark, folder, max_delay_s)
        self.sightings = FirstDeliveries(spark, f"{folder}/sightings")

    def result(self) -> DataFrame:
        return self.sightings.read()

    def _sink(self, valid_df: DataFrame) -> DataStreamWriter:
        return self._each_batch(valid_df, self.sightings.add)


class BusiestRoads(FeedJob):
    """Incrementally maintain a daily ranking of the busiest roads."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n_roads: int = TOP_N_ROADS,
        max_delay_s: int = MAX_DELAY_S,
    ) -> None:
        super().__init__(spark, folder, max_delay_s)
        self._n_roads = n_roads
        schema = "day_no BIGINT, road_id BIGINT, n_sightings BIGINT"
        self._counts = KeyedTable(spark, f"{folder}/counts", schema, ROAD_DAY_KEYS)
        schema = "day_no BIGINT, pos BIGINT, road_id BIGINT, n_sightings BIGINT"
        self._ranking = KeyedTable(
            spark, f"{folder}/ranking", schema, ["day_no", "pos"]
        )

    def result(self) -> DataFrame:
        return self._ranking.read()

    def _sink(self, valid_df: DataFrame) -> DataStreamWriter:
        return self._each_batch(valid_df, self._add)

    def _add(self, batch_no: int, batch_df: DataFrame) -> None:
        increments_df = materialize(road_daily_counts(with_day(batch_df)))
        existing_df = self._counts.read(
            before=batch_no, matching=increments_df.select(*ROAD_DAY_KEYS)
        )
        by_road = existing_df.unionByName(increments_df).groupBy(*ROAD_DAY_KEYS)
        self._counts.upsert(
            batch_no, by_road.agg(F.sum("n_sightings").alias("n_sightings"))
        )
        self._rerank(
            batch_no,
            self._counts.changes.read([batch_no]).select(*increments_df.columns),
        )

    def _rerank(self, batch_no: int, updated_df: DataFrame) -> None:
        """Rerank only the previous top roads and the updated roads, since counts never decrease."""
        days_df = updated_df.select("day_no").distinct()
        previous_top_df = self._ranking.read(before=batch_no, matching=days_df).drop(
            "pos"
        )
        counts = previous_top_df.unionByName(updated_df).groupBy(*ROAD_DAY_KEYS)
        counts = counts.agg(F.max("n_sightings").alias("n_sightings"))
        self._ranking.upsert(batch_no, top_roads(counts, self._n_roads))
