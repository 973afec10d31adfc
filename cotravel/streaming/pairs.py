"""Streaming pair alerts and convoy detection, both derived from the running pair totals."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cotravel.defaults import MAX_DELAY_S, PAIR_THRESHOLD, WINDOW_S
from cotravel.graph.convoys import convoys
from cotravel.jobs.pair_totals import PairTotals
from cotravel.keys import CONVOY_KEY, PAIR_KEY
from cotravel.operators.encounters import find_incremental_encounters
from cotravel.operators.frames import join_on_key_hash
from cotravel.operators.sightings import deduplicate_with_counts
from cotravel.scratch import materialize, materialize_with_count
from cotravel.sources.batches import BatchLog, KeyedTable
from cotravel.streaming.base import FeedJob


class PairJob(FeedJob):
    """Merge each batch into the pair totals, then process the totals that increased."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: int = PAIR_THRESHOLD,
        window_s: int = WINDOW_S,
        max_delay_s: int = MAX_DELAY_S,
    ) -> None:
        super().__init__(spark, folder, max_delay_s)
        self.threshold = threshold
        self.window_s = window_s
        self.totals = PairTotals(spark, folder, threshold, window_s)

    @abstractmethod
    def _follow_totals(self, batch_no: int, batch_df: DataFrame) -> None:
        """Update the job's output table after ``batch_df`` has been applied to the totals."""

    def _sink(self, valid_df: DataFrame) -> DataStreamWriter:
        return self._each_batch(valid_df, self._take_in)

    def _take_in(self, batch_no: int, batch_df: DataFrame) -> None:
        self.totals.apply(batch_no, batch_df)
        self._follow_totals(batch_no, batch_df)


class PairAlerts(PairJob):
    """Emit one alert per pair, with the arrival time at which its total exceeded the threshold."""

    @property
    def alerts(self) -> BatchLog:
        """The alert log, with each alert stored in the batch that triggered it."""
        schema = "car_id1 BIGINT, car_id2 BIGINT, alert_ts BIGINT"
        return BatchLog(self.spark, f"{self.folder}/alerts", schema)

    def result(self) -> DataFrame:
        return (
            self.totals.companions()
            .select(*PAIR_KEY, "repeat_num")
            .join(self.alerts.read(), PAIR_KEY)
        )

    def _follow_totals(self, batch_no: int, batch_df: DataFrame) -> None:
        """Write alerts for newly qualified pairs by replaying their cars' rows in arrival order."""
        qualified_df = self.totals.raised_by(batch_no).filter(
            F.col("qualified_batch") == batch_no
        )
        cars_df = materialize(
            qualified_df.select(
                F.explode(F.array(*PAIR_KEY)).alias("car_id")
            ).distinct()
        )
        new_df = deduplicate_with_counts(
            join_on_key_hash(cars_df, batch_df, ["car_id"]), "received_ts"
        )
        existing_df = self.totals.reads_within_reach(batch_no).join(cars_df, "car_id")
        arrival_ts = F.greatest("received_ts", "other_received_ts").alias("known_ts")
        running_count = F.sum("n").over(
            Window.partitionBy(*PAIR_KEY).orderBy("known_ts")
        )
        alerts_df = (
            join_on_key_hash(
                find_incremental_encounters(
                    new_df, existing_df, self.window_s, arrival_ts
                ),
                qualified_df,
                PAIR_KEY,
            )
            .groupBy(*PAIR_KEY, "previous_num", "known_ts")
            .agg(F.sum("weight").alias("n"))
            .withColumn("total", F.col("previous_num") + running_count)
            .filter(F.col("total") > self.threshold)
            .groupBy(*PAIR_KEY)
            .agg(F.min("known_ts").alias("alert_ts"))
        )
        self.alerts.write(batch_no, alerts_df)


class LiveConvoys(PairJob):
    """Maintain the convoy table, recomputing it only for updated pairs' old and new counts."""

    @property
    def table(self) -> KeyedTable:
        """The convoy table; its ``changes`` log holds each batch's inserts, updates and deletes."""
        schema = "repeat_num BIGINT, convoy_id BIGINT, cars ARRAY<BIGINT>"
        return KeyedTable(self.spark, f"{self.folder}/convoys", schema, CONVOY_KEY)

    def result(self) -> DataFrame:
        return self.table.read()

    def _follow_totals(self, batch_no: int, batch_df: DataFrame) -> None:
        affected_counts_df, n_affected = materialize_with_count(
            self.totals.raised_by(batch_no)
            .select(
                F.explode(F.array("previous_num", "repeat_num")).alias("repeat_num")
            )
            .filter(F.col("repeat_num") > self.threshold)
            .distinct()
        )
        if n_affected == 0 or self.table.changes.has(batch_no):
            return
        new_df = materialize(
            convoys(
                join_on_key_hash(
                    self.totals.companions(), affected_counts_df, ["repeat_num"]
                )
            )
        )
        existing_df = self.table.read(matching=affected_counts_df)
        changed_df = new_df.join(existing_df, [*CONVOY_KEY, "cars"], "left_anti")
        self.table.upsert(
            batch_no,
            changed_df,
            deleted=existing_df.join(new_df, CONVOY_KEY, "left_anti"),
        )
