"""Incrementally updated Parquet tables with idempotent batch writes.

Batch N writes only to its own directory and builds on the directories of earlier batches. Retrying a failed batch
therefore reads the same state and overwrites its own partial output. Batch 0 is the initial load.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from lapsewise.sources.storage import (
    join_path,
    create_dir_with_cleanup,
    is_complete,
    list_dir,
    create_small_df,
    write_table,
)

_PARTITION_DIR_PATTERN = re.compile(r"(batch|snapshot)=(\d+)")
_BATCH_FIELD = StructField("batch", LongType())
_TOMBSTONE_FIELD = StructField("cleared", BooleanType())


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet table partitioned by ``batch``."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` to the batch's partition and return the persisted rows."""
        return write_table(
            df.selectExpr(*self.schema.names), join_path(self.path, f"batch={batch_id}")
        )

    def read(self, up_to: int | None = None) -> DataFrame:
        """Read all batches, or only those up to and including ``up_to``."""
        if not list_dir(self.spark, self.path):
            return create_small_df(self.spark, [], self.schema)
        df = self.spark.read.schema(
            StructType([*self.schema.fields, _BATCH_FIELD])
        ).parquet(self.path)
        return (df if up_to is None else df.filter(f"batch <= {up_to}")).drop("batch")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which each batch replaces or deletes all rows for a set of non-null keys.

    Parquet cannot be updated in place, so each batch writes only a delta, and reads merge the deltas into the
    latest full snapshot. After ``max_pending`` batches, the deltas are compacted into a new snapshot.

    Directories older than the second-latest snapshot are not needed for retries. With ``expiring``, the instance
    deletes those it created, so a long-running stream does not accumulate them. Output from previous runs is kept.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    max_pending: int = 20
    expiring: bool = True
    _own_folders: list[tuple[int, Callable]] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or ``None`` if the table has never been written."""
        snapshot_id, pending_ids = self._live_batches(None)
        return pending_ids[0] if pending_ids else snapshot_id

    def read(self, up_to: int | None = None) -> DataFrame:
        """Read the current state of the table, or its state as of batch ``up_to``."""
        return self._merged(*self._live_batches(up_to))

    def overwrite(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` as a new full snapshot and return the persisted rows."""
        persisted_df = self._write(
            df.selectExpr(*self.schema.names), "snapshot", batch_id
        )
        previous_snapshot_id, _ = self._live_batches(batch_id - 1)
        while (
            self.expiring
            and previous_snapshot_id is not None
            and self._own_folders[0][0] < previous_snapshot_id
        ):
            _, delete_dir = self._own_folders.pop(0)
            delete_dir()
        return persisted_df

    def replace(
        self, df: DataFrame, batch_id: int, cleared: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``df``, replacing all existing rows for its keys, and delete existing rows for the ``cleared`` keys.

        Returns the persisted rows of ``df``.
        """
        changes_df = df.selectExpr(*self.schema.names, "false AS cleared")
        if cleared is not None:
            tombstones_df = cleared.selectExpr(*self.keys, "true AS cleared")
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        persisted_df = self._write(changes_df, "batch", batch_id)

        snapshot_id, pending_ids = self._live_batches(batch_id - 1)
        if len(pending_ids) >= self.max_pending:
            self.overwrite(
                self._merged(snapshot_id, [batch_id, *pending_ids]), batch_id
            )
        return persisted_df.filter("NOT cleared").drop("cleared")

    def _write(self, df: DataFrame, dir_prefix: str, batch_id: int) -> DataFrame:
        path = join_path(self.path, f"{dir_prefix}={batch_id}")
        self._own_folders.append((batch_id, create_dir_with_cleanup(self.spark, path)))
        return write_table(df, path)

    def _live_batches(self, up_to: int | None) -> tuple[int | None, list[int]]:
        """Return the latest committed snapshot ID and the IDs of the committed batches after it, newest first."""
        matches = filter(
            None, map(_PARTITION_DIR_PATTERN.fullmatch, list_dir(self.spark, self.path))
        )
        partition_dirs = [
            (int(match[2]), match[1] == "snapshot", match[0]) for match in matches
        ]
        pending_ids = []
        for batch_id, is_snapshot, dir_name in sorted(partition_dirs, reverse=True):
            if (up_to is None or batch_id <= up_to) and is_complete(
                self.spark, join_path(self.path, dir_name)
            ):
                if is_snapshot:
                    return batch_id, pending_ids
                pending_ids.append(batch_id)
        return None, pending_ids

    def _merged(self, snapshot_id: int | None, pending_ids: list[int]) -> DataFrame:
        if snapshot_id is None:
            snapshot_df = create_small_df(self.spark, [], self.schema)
        else:
            snapshot_df = self.spark.read.schema(self.schema).parquet(
                join_path(self.path, f"snapshot={snapshot_id}")
            )
        if not pending_ids:
            return snapshot_df

        reader = self.spark.read.schema(
            StructType([*self.schema.fields, _TOMBSTONE_FIELD, _BATCH_FIELD])
        )
        changes_df = reader.option("basePath", self.path).parquet(
            *(join_path(self.path, f"batch={n}") for n in pending_ids)
        )
        # Neither join reuses an aggregate's partitioning, so AQE can still split the partition of a skewed key.
        changed_keys_df = changes_df.select(*self.keys, "batch").distinct()
        if len(pending_ids) > 1:
            latest_batch_df = changed_keys_df.groupBy(*self.keys).agg(
                F.max("batch").alias("batch")
            )
            changes_df = changes_df.join(latest_batch_df, [*self.keys, "batch"], "semi")
        unchanged_df = snapshot_df.join(changed_keys_df, list(self.keys), "anti")
        return unchanged_df.selectExpr(*self.schema.names).union(
            changes_df.filter("NOT cleared").selectExpr(*self.schema.names)
        )
