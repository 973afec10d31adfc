"""Running encounter totals per pair, updated incrementally."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cotravel.defaults import PAIR_THRESHOLD, WINDOW_S
from cotravel.functions.clock import DAY_S, epoch_day
from cotravel.keys import PAIR_KEY
from cotravel.operators.density import find_dense_slots
from cotravel.operators.encounters import find_incremental_encounters, count_pairs
from cotravel.operators.sightings import deduplicate_with_counts
from cotravel.scratch import materialize, scratch_scope
from cotravel.sources.batches import BatchLog, KeyedTable
from cotravel.sources.tables import SIGHTING_SCHEMA

_READS_SCHEMA = f"{SIGHTING_SCHEMA}, n_copies BIGINT"
_TOTALS_SCHEMA = (
    "car_id1 BIGINT, car_id2 BIGINT, repeat_num BIGINT, previous_num BIGINT, "
    "first_batch BIGINT, last_batch BIGINT, qualified_batch BIGINT"
)

# Batch markers store days modulo this value, so bad timestamps cannot inflate their size.
_DAY_CYCLE = 1_024


class PairTotals:
    """Maintain encounter totals for all pairs, including those below the threshold, batch by batch.

    An encounter is counted in the later of its two sightings' batches, so the totals always match a
    full recomputation. Batches must be applied in ascending order, and applying one is idempotent.

    Totals are split into ``n_buckets``, and a batch reads only the buckets that contain its pairs.
    Pairs above the threshold are also stored in a small separate table that serves all reports.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        threshold: int = PAIR_THRESHOLD,
        window_s: int = WINDOW_S,
        n_buckets: int = 32,
    ) -> None:
        self._spark = spark
        self._threshold = threshold
        self._window_s = window_s
        self._reads = BatchLog(spark, f"{path}/reads", _READS_SCHEMA)
        self.table = KeyedTable(
            spark, f"{path}/totals", _TOTALS_SCHEMA, PAIR_KEY, n_buckets=n_buckets
        )
        self._qualified = KeyedTable(
            spark, f"{path}/qualified", _TOTALS_SCHEMA, PAIR_KEY
        )

    def applied_batches(self) -> list[int]:
        """Return the batch numbers included in the totals."""
        return self._qualified.changes.batch_nos()

    def apply(self, batch_no: int, batch_df: DataFrame) -> None:
        """Add a batch's encounters to the totals, both within the batch and with earlier batches."""
        applied = self.applied_batches()
        if batch_no in applied:
            return
        started = self._reads.batch_nos()
        if (
            started
            and started[-1] != batch_no
            and (started[-1] > batch_no or started != applied)
        ):
            raise ValueError(
                f"batch {batch_no} is out of order: the last begun is {started[-1]}"
            )
        cycle_days = F.collect_set(F.pmod(epoch_day("ts"), _DAY_CYCLE))
        self._reads.write(
            batch_no, deduplicate_with_counts(batch_df), cycle_days=cycle_days
        )

        incoming = self._reads.read([batch_no])
        history = self.reads_within_reach(batch_no)
        with scratch_scope(self._spark):
            dense_slots = find_dense_slots(
                incoming.unionByName(history), self._window_s
            )
            new_encounters = find_incremental_encounters(
                incoming, history, self._window_s, crowds=dense_slots
            )
            increments = materialize(
                count_pairs(new_encounters).toDF(*PAIR_KEY, "gain")
            )
            self.table.upsert(batch_no, self._new_totals(increments, batch_no))
        updated = self._changed_by(self.table, batch_no)
        self._qualified.upsert(batch_no, updated.filter(F.isnotnull("qualified_batch")))

    def companions(self) -> DataFrame:
        """Return the pairs above the threshold, with their first, last and qualifying batch."""
        return self._qualified.read().drop("previous_num")

    def raised_by(self, batch_no: int) -> DataFrame:
        """Return the totals above the threshold that a batch increased, with their ``previous_num``."""
        return self._changed_by(self._qualified, batch_no)

    def reads_within_reach(self, batch_no: int) -> DataFrame:
        """Return earlier batches' sightings on or adjacent to this batch's days, modulo ``_DAY_CYCLE``.

        Batches with no matching days are not scanned.
        """
        margin_days = math.ceil(self._window_s / DAY_S)
        cycle_days = {
            (day + offset) % _DAY_CYCLE
            for day in self._reads.facts(batch_no)["cycle_days"]
            for offset in range(-margin_days, margin_days + 1)
        }
        history = self._reads.read(
            prior_batch_no
            for prior_batch_no in self._reads.batch_nos(before=batch_no)
            if not cycle_days.isdisjoint(
                self._reads.facts(prior_batch_no)["cycle_days"]
            )
        )
        return history.filter(F.pmod(epoch_day("ts"), _DAY_CYCLE).isin(cycle_days))

    @staticmethod
    def _changed_by(table: KeyedTable, batch_no: int) -> DataFrame:
        changes = table.changes.read([batch_no]).drop("version", "is_deleted", "bucket")
        return changes.filter(F.col("last_batch") == batch_no)

    def _new_totals(self, increments: DataFrame, batch_no: int) -> DataFrame:
        current_batch = F.lit(batch_no).cast("long")
        previous_total = F.coalesce("repeat_num", F.lit(0))
        total = previous_total + F.col("gain")
        qualifying_batch = F.when(total > self._threshold, current_batch)
        stored = self.table.read(matching=increments.select(*PAIR_KEY))
        return increments.join(stored, PAIR_KEY, "left").select(
            *PAIR_KEY,
            total.alias("repeat_num"),
            previous_total.alias("previous_num"),
            F.coalesce("first_batch", current_batch).alias("first_batch"),
            current_batch.alias("last_batch"),
            F.coalesce("qualified_batch", qualifying_batch).alias("qualified_batch"),
        )
