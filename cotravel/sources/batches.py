"""Incremental Parquet tables with exactly-once batch writes.

Each batch is written to its own directory and is committed only once its marker file exists. After
a restart, retrying a batch overwrites its uncommitted output, or is a no-op if it was already
committed. Each table supports only one writer at a time.
"""

import json
import math
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cotravel.folders import list_child_names, read_marker, write_marker
from cotravel.operators.frames import union_all


class BatchLog:
    """An append-only table of numbered batches, each optionally partitioned by column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition_by = partition_by

    def batch_nos(self, before: int | None = None) -> list[int]:
        """List committed batch numbers in ascending order, optionally only below ``before``."""
        committed = sorted(
            map(int, list_child_names(self._spark, f"{self._path}/_finished"))
        )
        return [
            batch_no for batch_no in committed if before is None or batch_no < before
        ]

    def facts(self, batch_no: int) -> dict[str, Any] | None:
        """Return a batch's commit metadata, or ``None`` if it is not committed."""
        return read_marker(self._spark, self._marker(batch_no))

    def has(self, batch_no: int) -> bool:
        """Return whether a batch is committed."""
        return self.facts(batch_no) is not None

    def write(self, batch_no: int, df: DataFrame, **metrics: Column) -> dict[str, Any]:
        """Write a batch idempotently and return its ``n_rows`` and aggregate ``metrics``."""
        if (metadata := self.facts(batch_no)) is not None:
            return metadata
        observation = Observation()
        metric_cols = (metric.alias(name) for name, metric in metrics.items())
        observed = df.observe(observation, F.count("*").alias("n_rows"), *metric_cols)
        writer = observed.write.mode("overwrite").partitionBy(*self._partition_by)
        writer.option("partitionOverwriteMode", "static").parquet(
            self._folder(batch_no)
        )
        write_marker(self._spark, self._marker(batch_no), observation.get)
        return observation.get

    def read(self, batch_nos: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        paths = [
            *map(self._folder, self.batch_nos() if batch_nos is None else batch_nos)
        ]
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        reader = self._spark.read.schema(self._schema)
        if self._partition_by:
            return union_all(map(reader.parquet, paths))
        return reader.parquet(*paths)

    def _folder(self, batch_no: int) -> str:
        return f"{self._path}/batch-{batch_no}"

    def _marker(self, batch_no: int) -> str:
        return f"{self._path}/_finished/{batch_no}"


class KeyedTable:
    """A merge-on-read table with upserts and deletes, applied in ascending batch order.

    Keys are hashed into ``n_buckets`` buckets, and that count must never change for a table. A
    batch writes only changed rows, reads resolve the latest row per key, and lookups scan only the
    buckets containing their keys. A bucket that reaches ``snapshot_every`` versions is compacted
    into a full snapshot. Only a few buckets are compacted per batch, so neither read cost nor batch
    size grows with the table's history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 20,
        n_buckets: int = 1,
    ) -> None:
        changelog_schema = f"{schema}, version BIGINT, is_deleted BOOLEAN, bucket INT"
        self.changes = BatchLog(spark, path, changelog_schema, partition_by=["bucket"])
        self._keys = list(keys)
        self._snapshot_every = snapshot_every
        self._n_buckets = n_buckets

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table's current state, or its state just prior to batch ``before``.

        ``matching`` contains some or all key columns and filters the result to those values.
        """
        buckets = range(self._n_buckets)
        if (
            matching is not None
            and set(matching.columns) == set(self._keys)
            and len(buckets) > 1
        ):
            buckets = [
                bucket
                for (bucket,) in matching.select(self._bucket()).distinct().collect()
            ]
        return self._read(self._versions(before), buckets, matching)

    def upsert(
        self, batch_no: int, df: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete the keys in ``deleted``. No-op if the batch is committed."""
        committed = self.changes.batch_nos()
        if batch_no in committed:
            return
        if committed and committed[-1] > batch_no:
            raise ValueError(
                f"batch {batch_no} cannot be applied after batch {committed[-1]}"
            )

        changes = df.withColumn("is_deleted", F.lit(False))
        if deleted is not None:
            tombstones = deleted.select(*self._keys, F.lit(True).alias("is_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        versions = self._versions(batch_no)
        if to_compact := self._due_for_snapshot(versions):
            unchanged = self._read(versions, to_compact).join(
                changes, self._keys, "left_anti"
            )
            changes = changes.unionByName(
                unchanged.withColumn("is_deleted", F.lit(False))
            )

        version = F.lit(batch_no).cast("long")
        bucketed = changes.withColumns({"version": version, "bucket": self._bucket()})
        prior_versions = [
            [] if bucket in to_compact else batch_nos
            for bucket, batch_nos in enumerate(versions)
        ]
        metadata = {
            "buckets": F.collect_set("bucket"),
            "older": F.lit(json.dumps(prior_versions)),
        }
        self.changes.write(batch_no, bucketed.hint("rebalance", "bucket"), **metadata)

    def _bucket(self) -> Column:
        return F.pmod(F.hash(*self._keys), self._n_buckets)

    def _versions(self, before: int | None) -> list[list[int]]:
        """Return the batch numbers to read for each bucket, from the latest commit marker."""
        if not (committed := self.changes.batch_nos(before)):
            return [[] for _ in range(self._n_buckets)]
        metadata = self.changes.facts(committed[-1])
        versions = json.loads(metadata["older"])
        if len(versions) != self._n_buckets:
            raise ValueError(
                f"the table has {len(versions)} buckets, not {self._n_buckets}"
            )
        for bucket in metadata["buckets"]:
            versions[bucket].append(committed[-1])
        return versions

    def _due_for_snapshot(self, versions: list[list[int]]) -> list[int]:
        ranked_buckets = sorted(
            range(self._n_buckets), key=lambda bucket: -len(versions[bucket])
        )
        candidates = ranked_buckets[
            : math.ceil(2 * self._n_buckets / self._snapshot_every)
        ]
        return [
            bucket
            for bucket in candidates
            if len(versions[bucket]) >= self._snapshot_every
        ]

    def _read(
        self,
        versions: list[list[int]],
        buckets: Sequence[int],
        matching: DataFrame | None = None,
    ) -> DataFrame:
        def read_batch(batch_no: int) -> DataFrame:
            bucket_ids = ", ".join(
                str(bucket) for bucket in buckets if batch_no in versions[bucket]
            )
            return self.changes.read([batch_no]).filter(f"bucket IN ({bucket_ids})")

        batch_nos = sorted(
            {batch_no for bucket in buckets for batch_no in versions[bucket]}
        )
        changes = union_all(
            [*map(read_batch, batch_nos)] or [self.changes.read([])]
        ).drop("bucket")
        value_cols = [
            name for name in changes.columns if name not in (*self._keys, "version")
        ]
        if matching is not None:
            changes = changes.join(matching, matching.columns, "left_semi")
        latest = changes.groupBy(*self._keys).agg(
            *(F.max_by(name, "version").alias(name) for name in value_cols)
        )
        return latest.filter(~F.col("is_deleted")).drop("is_deleted")
