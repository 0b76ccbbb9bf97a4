"""Run a micro-batch job on a stream with ``foreachBatch``."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lapsewise.sources.storage import join_path, intermediates_scope


class BatchJob(Protocol):
    """A micro-batch job that stores its tables in ``folder``. Batch processing must be idempotent."""

    folder: str

    def process(self, batch_df: DataFrame, batch_number: int) -> None:
        """Process one micro-batch. Batch numbers start at 1; 0 is the initial load."""

    def result(self) -> DataFrame:
        """Return the current state of the job's main table."""


def start(stream: DataFrame, job: BatchJob, every: str | None = None) -> StreamingQuery:
    """Start ``job``, or resume it from its checkpoint.

    ``every`` is a trigger interval such as ``"5 minutes"``. If omitted, process all available data and stop.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with intermediates_scope():
            job.process(batch_df, batch_id + 1)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", join_path(job.folder, "stream_progress"))
        .trigger(**trigger)
        .start()
    )


def run(stream: DataFrame, job: BatchJob, every: str | None = None) -> DataFrame:
    """Run ``job`` until the streaming query terminates and return its main table."""
    start(stream, job, every).awaitTermination()
    return job.result()
