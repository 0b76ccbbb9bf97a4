"""A date-partitioned Parquet table whose partitions can be overwritten individually."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions.columns import array_literal
from lapsewise.sources.storage import join_path, exists, list_dir, touch, write_table


@dataclass(frozen=True)
class DatePartitionedTable:
    """A Parquet table partitioned by the date ``column``.

    Each partition can have a marker file recording the input version it was built from. The marker is stored in the
    partition directory, so overwriting the partition also removes it.
    """

    spark: SparkSession
    path: str
    column: str

    def replace(self, df: DataFrame, dates: Sequence[date]) -> None:
        """Overwrite the partitions for ``dates`` with ``df``, leaving all other partitions unchanged."""
        if len(dates) == 1:
            # Writing directly to the partition directory overwrites it even when the date no longer has any rows.
            write_table(df.drop(self.column), self._folder(dates[0]))
        else:
            # Rebalance to split large partitions and avoid every task writing a small file to each partition.
            writer = df.hint("rebalance", self.column).write.option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(self.path, mode="overwrite", partitionBy=self.column)

    def mark(self, day: date, version: str) -> None:
        """Write a marker file recording that the partition for ``day`` is complete for this input ``version``."""
        touch(self.spark, self._mark(day, version))

    def outdated(self, versions: Mapping[date, str]) -> list[date]:
        """Return the dates that have no marker for their expected input version, oldest first."""
        return sorted(
            day
            for day, version in versions.items()
            if not exists(self.spark, self._mark(day, version))
        )

    def stored_dates(self) -> set[date]:
        """Return the dates that have a partition directory."""
        dir_name_parts = (
            name.partition("=") for name in list_dir(self.spark, self.path)
        )
        return {
            date.fromisoformat(day)
            for column, _, day in dir_name_parts
            if column == self.column
        }

    def read(self, dates: Iterable[date]) -> DataFrame:
        """Read the partitions for ``dates``."""
        partition_filter = F.array_contains(
            array_literal(dates, "date"), F.col(self.column)
        )
        return self.spark.read.parquet(self.path).filter(partition_filter)

    def _folder(self, day: date) -> str:
        return join_path(self.path, f"{self.column}={day}")

    def _mark(self, day: date, version: str) -> str:
        return join_path(self._folder(day), f"_input_{version}")
