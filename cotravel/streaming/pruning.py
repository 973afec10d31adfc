"""Prune the live feed one complete day at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotravel.defaults import TOP_N_ROADS, MAX_DELAY_S, MIN_DAILY
from cotravel.functions.clock import DAY_S
from cotravel.keys import SIGHTING_KEY
from cotravel.operators.pruning import prune
from cotravel.sources.batches import BatchLog
from cotravel.sources.tables import SIGHTING_SCHEMA
from cotravel.streaming.base import MIN_TIMESTAMP, BufferedWindowJob


class DailyPrune(BufferedWindowJob):
    """Write a day's retained deliveries in the batch whose watermark passes the end of that day."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n_roads: int = TOP_N_ROADS,
        min_daily: int = MIN_DAILY,
        max_delay_s: int = MAX_DELAY_S,
    ) -> None:
        super().__init__(spark, folder, max_delay_s)
        self._n_roads = n_roads
        self._min_daily = min_daily
        schema = f"delivery_id BIGINT, day_no BIGINT, {SIGHTING_SCHEMA}"
        self._survivors = BatchLog(spark, f"{folder}/survivors", schema)

    def result(self) -> DataFrame:
        return self._survivors.read()

    def _close(self, batch_no: int, previous_watermark: int, watermark: int) -> None:
        from_ts = _start_of_day(previous_watermark)
        until_ts = _start_of_day(watermark)
        if from_ts == until_ts or self._survivors.has(batch_no):
            return
        complete_days_df = self._usable_since(from_ts).filter(F.col("ts") < until_ts)
        retained_df = prune(complete_days_df, self._n_roads, self._min_daily)
        self._survivors.write(
            batch_no, retained_df.select("delivery_id", "day_no", *SIGHTING_KEY)
        )


def _start_of_day(ts: int) -> int:
    return max(ts - ts % DAY_S, MIN_TIMESTAMP)
