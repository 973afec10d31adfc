"""Streaming sessionization and basket counts, where a delayed sighting can merge two sessions."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cotravel.defaults import GAP_S, MAX_DELAY_S, MIN_BASKETS
from cotravel.functions.clock import follows_within
from cotravel.keys import SESSION_KEY, SIGHTING_KEY
from cotravel.operators.frames import join_on_key_hash
from cotravel.operators.groups import find_frequent_cars
from cotravel.operators.sessions import (
    join_slots,
    build_session_slots,
    summarize_sessions,
)
from cotravel.scratch import materialize
from cotravel.sources.batches import BatchLog, KeyedTable
from cotravel.streaming.base import MAX_TIMESTAMP, BufferedWindowJob

_SLOTS_SCHEMA = (
    "road_id BIGINT, slot BIGINT, first_ts BIGINT, last_ts BIGINT, start_ts BIGINT, "
    "is_final BOOLEAN"
)


class SessionJob(BufferedWindowJob):
    """Emit each session once, when no future valid delivery can extend it.

    Only the time slots of open sessions are kept as state between batches. A session's sightings
    are read once, when it closes, no matter how long it stays open on a busy road.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_s: int, max_delay_s: int
    ) -> None:
        super().__init__(spark, folder, max_delay_s)
        self._gap_s = gap_s
        self._slots = BatchLog(spark, f"{folder}/slots", _SLOTS_SCHEMA)

    @abstractmethod
    def _write_closed(self, batch_no: int, sessionized_df: DataFrame) -> None:
        """Process the distinct sightings of newly closed sessions, labeled with ``start_ts``."""

    def _close(self, batch_no: int, previous_watermark: int, watermark: int) -> None:
        previous_slots_df = self._slots.read(
            self._slots.batch_nos(before=batch_no)[-1:]
        )
        event_times_df = (
            previous_slots_df.filter(~F.col("is_final"))
            .select("road_id", F.explode(F.array("first_ts", "last_ts")).alias("ts"))
            .unionByName(self._usable_in([batch_no]).select("road_id", "ts"))
        )
        window_spec = Window.partitionBy("road_id").orderBy("start_ts")
        is_open = follows_within(
            F.lit(watermark), F.max("last_ts").over(window_spec), self._gap_s
        )
        is_final = ~is_open | F.lit(watermark == MAX_TIMESTAMP)
        slots_df = build_session_slots(
            event_times_df, ["road_id"], self._gap_s
        ).withColumn("is_final", is_final)
        min_closed_ts = F.min(F.when(F.col("is_final"), F.col("start_ts")))
        metrics = self._slots.write(
            batch_no, slots_df.select(*previous_slots_df.columns), since=min_closed_ts
        )
        if metrics["since"] is None:
            return
        closed_slots_df = self._slots.read([batch_no]).filter("is_final")
        sessionized_df = join_slots(
            self._usable_since(metrics["since"]),
            closed_slots_df,
            ["road_id"],
            self._gap_s,
        )
        self._write_closed(
            batch_no, sessionized_df.select(*SIGHTING_KEY, "start_ts").distinct()
        )


class RoadSessions(SessionJob):
    """Write the time range and counts of each session with at least two sightings."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_s: int = GAP_S,
        max_delay_s: int = MAX_DELAY_S,
    ) -> None:
        super().__init__(spark, folder, gap_s, max_delay_s)
        schema = "road_id BIGINT, start_ts BIGINT, end_ts BIGINT, n_sightings BIGINT, n_cars BIGINT"
        self._sessions = BatchLog(spark, f"{folder}/sessions", schema)

    def result(self) -> DataFrame:
        return self._sessions.read()

    def _write_closed(self, batch_no: int, sessionized_df: DataFrame) -> None:
        self._sessions.write(
            batch_no,
            summarize_sessions(sessionized_df).filter(F.col("n_sightings") >= 2),
        )


class FrequentCars(SessionJob):
    """Maintain each car's support (closed basket count) and report cars meeting ``min_count``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_count: int = MIN_BASKETS,
        gap_s: int = GAP_S,
        max_delay_s: int = MAX_DELAY_S,
    ) -> None:
        super().__init__(spark, folder, gap_s, max_delay_s)
        self._min_count = min_count
        schema = "car_id BIGINT, support BIGINT"
        self.supports = KeyedTable(spark, f"{folder}/supports", schema, ["car_id"])

    def result(self) -> DataFrame:
        return self.supports.read().filter(F.col("support") >= self._min_count)

    def _write_closed(self, batch_no: int, sessionized_df: DataFrame) -> None:
        members_df = sessionized_df.groupBy(*SESSION_KEY, "car_id").count()
        baskets_df = (
            members_df.groupBy(*SESSION_KEY)
            .agg(F.sum("count").alias("n"))
            .filter(F.col("n") >= 2)
        )
        increments_df = materialize(
            find_frequent_cars(
                join_on_key_hash(members_df, baskets_df, SESSION_KEY), min_count=1
            )
        )
        existing_df = self.supports.read(
            before=batch_no, matching=increments_df.select("car_id")
        )
        totals_df = (
            existing_df.unionByName(increments_df)
            .groupBy("car_id")
            .agg(F.sum("support").alias("support"))
        )
        self.supports.upsert(batch_no, totals_df)
