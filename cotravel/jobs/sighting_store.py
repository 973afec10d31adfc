"""A day-partitioned sighting store with incremental ingestion, and a pruned log derived from it."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotravel.defaults import TOP_N_ROADS, MIN_DAILY
from cotravel.folders import exists, write_marker
from cotravel.keys import SIGHTING_KEY
from cotravel.operators.frames import join_on_key_hash, union_all
from cotravel.operators.pruning import CAR_DAY_KEYS, prune
from cotravel.operators.sightings import (
    deduplicate_with_counts,
    distinct,
    is_complete,
    with_day,
)
from cotravel.scratch import materialize, scratch_scope
from cotravel.sources.batches import BatchLog
from cotravel.sources.day_folders import (
    DAILY_SCHEMA,
    collect_distinct_days,
    read_day_partitions,
    overwrite_day_partitions,
    write_day_partitions,
)
from cotravel.sources.tables import FEED_SCHEMA

_FIRST_LOAD = "first"


class SightingStore:
    """Store sightings under ``days/day_no=N``, with a subpartition for each batch that changes a day.

    Existing files are never rewritten. Retrying an interrupted batch overwrites only its own
    subpartitions, and must happen before the next batch is merged.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._days_path = f"{path}/days"
        self._loaded_marker = f"{path}/_loaded"
        self.quarantine = BatchLog(spark, f"{path}/quarantine", FEED_SCHEMA)
        self.merges = BatchLog(
            spark,
            f"{path}/merges",
            "day_no BIGINT, n_delivered BIGINT, n_inserted BIGINT",
        )

    def load(self, sightings: DataFrame) -> None:
        """Initialize the store with a log's complete rows. Does nothing if already initialized."""
        if not exists(self._spark, self._loaded_marker):
            self._write(with_day(sightings), _FIRST_LOAD)
            write_marker(self._spark, self._loaded_marker, {})

    def merge(self, batch_no: int, batch_df: DataFrame) -> None:
        """Deduplicate a batch and insert the sightings that are not already stored."""
        if self.merges.has(batch_no):
            return
        if unfinished := set(self.quarantine.batch_nos()) - {
            *self.merges.batch_nos(),
            batch_no,
        }:
            raise ValueError(
                f"batch {min(unfinished)} was stopped and has to be merged first"
            )
        self.quarantine.write(batch_no, batch_df.filter(~is_complete()))
        with scratch_scope(self._spark):
            stored = self._read(collect_distinct_days(with_day(batch_df)))
            stored = stored.filter(F.col("batch") != str(batch_no))
            incoming = with_day(deduplicate_with_counts(batch_df))
            existing = distinct(
                join_on_key_hash(stored, incoming.select(*SIGHTING_KEY), SIGHTING_KEY)
            )
            flagged = materialize(
                incoming.join(
                    existing.withColumn("is_known", F.lit(True)), SIGHTING_KEY, "left"
                )
            )
            is_new = F.isnull("is_known")
            self._write(flagged.filter(is_new), str(batch_no))
            merge_counts = flagged.groupBy("day_no").agg(
                F.sum("n_copies").alias("n_delivered"),
                F.count_if(is_new).alias("n_inserted"),
            )
            self.merges.write(batch_no, merge_counts)

    def read(self, day_nos: Collection[int] | None = None) -> DataFrame:
        """Read sightings with their ``day_no``, optionally limited to ``day_nos``."""
        return self._read(day_nos).drop("batch")

    def days_changed_by(self, batch_no: int) -> list[int]:
        """Return the days into which a merged batch inserted rows."""
        return collect_distinct_days(
            self.merges.read([batch_no]).filter(F.col("n_inserted") > 0)
        )

    def balance(self) -> DataFrame:
        """Return initial, inserted, skipped and current row counts per day for reconciliation."""
        sightings = self._read(None)
        merge_log = self.merges.read()
        stored_counts = sightings.groupBy("day_no").agg(
            F.count_if(F.col("batch") == _FIRST_LOAD).alias("n_before"),
            F.count("*").alias("n_after"),
        )
        merge_counts = merge_log.groupBy("day_no").agg(
            F.sum("n_inserted").alias("n_inserted"),
            (F.sum("n_delivered") - F.sum("n_inserted")).alias("n_skipped"),
        )
        daily_counts = stored_counts.join(merge_counts, "day_no", "left").fillna(0)
        return daily_counts.select(
            "day_no", "n_before", "n_inserted", "n_skipped", "n_after"
        )

    def _read(self, day_nos: Collection[int] | None) -> DataFrame:
        return read_day_partitions(
            self._spark, self._days_path, day_nos, f"{DAILY_SCHEMA}, batch STRING"
        )

    def _write(self, sightings: DataFrame, batch: str) -> None:
        """Write a batch, rebalancing to avoid small files while splitting skewed days across tasks."""
        rebalanced = sightings.select(*SIGHTING_KEY, "day_no").hint(
            "rebalance", "day_no"
        )
        writer = rebalanced.withColumn("batch", F.lit(batch)).write.partitionBy(
            "day_no", "batch"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._days_path, "overwrite"
        )


class PrunedLog:
    """A pruned copy of a ``SightingStore``, stored in its own day partitions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        store: SightingStore,
        n_roads: int = TOP_N_ROADS,
        min_daily: int = MIN_DAILY,
    ) -> None:
        self._spark = spark
        self._days_path = f"{path}/days"
        self._store = store
        self._n_roads = n_roads
        self._min_daily = min_daily
        self.changes = BatchLog(
            spark,
            f"{path}/changes",
            "day_no BIGINT, car_id BIGINT, n_before BIGINT, n_after BIGINT",
        )

    def rebuild(self) -> None:
        """Rebuild the pruned log from every day in the store."""
        with scratch_scope(self._spark):
            write_day_partitions(self._prune(None), self._days_path)

    def refresh(self, batch_no: int, batch_df: DataFrame) -> DataFrame:
        """Merge a batch into the store and recompute only the days that received new rows.

        Returns the days and cars whose row counts after pruning changed. These are recorded before
        any partition is overwritten, so retrying an interrupted refresh returns the same result.
        """
        self._store.merge(batch_no, batch_df)
        day_nos = self._store.days_changed_by(batch_no)
        with scratch_scope(self._spark):
            pruned = self._prune(day_nos)
            self.changes.write(batch_no, _count_changes(self.read(day_nos), pruned))
            overwrite_day_partitions(pruned, self._days_path, day_nos)
        return self.changes.read([batch_no])

    def read(self, day_nos: Collection[int] | None = None) -> DataFrame:
        """Read the retained sightings with their ``day_no``, optionally limited to ``day_nos``."""
        return read_day_partitions(self._spark, self._days_path, day_nos)

    def _prune(self, day_nos: Collection[int] | None) -> DataFrame:
        return prune(self._store.read(day_nos), self._n_roads, self._min_daily)


def _count_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    return (
        union_all(
            [before.withColumn("before", F.lit(1)), after.withColumn("after", F.lit(1))]
        )
        .groupBy(*CAR_DAY_KEYS)
        .agg(F.count("before").alias("n_before"), F.count("after").alias("n_after"))
        .filter(F.col("n_before") != F.col("n_after"))
    )
