"""Helpers for running NumPy and Arrow code on size-bounded blocks inside Spark tasks."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewise.llm import arrays
from lapsewise.session import get_shuffle_partitions
from lapsewise.sources.storage import write_shared_file

# Small enough for a block's working arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 19

# Cap the batch size: several off-heap copies of each batch exist during transfer from the JVM to Python.
BATCH_BYTES = 8 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]

_ship_lock = threading.Lock()
_shipped_contexts = weakref.WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless it is already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_lock:
        # A package imported from an archive was submitted with --py-files, so the executors already have it.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        spark.sparkContext.addPyFile(
            write_shared_file(
                spark, f"{package_dir.name}-tasks.zip", zip_buffer.getvalue()
            )
        )
        _shipped_contexts.add(spark.sparkContext)


def sanitize_text(column: str = "text") -> Column:
    """Return ``column`` as ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        "text"
    )


def uniform_hash(*seeds: Column | str) -> Column:
    """Hash ``seeds`` to a uniform value in [0, 1). The result is deterministic, so task retries reproduce it."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(1 << 53)


def map_partitions(
    frame: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package available on the executors.

    Python workers are reused across tasks, so Arrow is switched to the system allocator that NumPy uses and
    unused memory is released after each task.
    """

    def run_and_release_memory(batches: Batches) -> Batches:
        pa.set_memory_pool(pa.system_memory_pool())
        yield from func(batches)
        pa.system_memory_pool().release_unused()

    prepare_session(frame.sparkSession)
    return frame.mapInArrow(run_and_release_memory, schema)


def split_batches(
    batches: Batches, column: str, size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into blocks of at most ``size`` bytes or array elements in ``column``."""
    for batch in batches:
        for row_slice in arrays.iter_batch_slices(_size_offsets(batch[column]), size):
            yield batch[row_slice]


def map_column(
    frame: DataFrame,
    column: str,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    size: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``compute`` to each block of ``column`` and replace that column with the results, typed by ``schema``."""
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def process_partition(batches: Batches) -> Batches:
        for block in split_batches(batches, column, size):
            passthrough = block.drop_columns(column)
            computed = [
                pa.array(cells, field.type)
                for cells, field in zip(compute(block[column]), arrow_schema)
            ]
            yield pa.record_batch(
                passthrough.columns + computed,
                passthrough.column_names + arrow_schema.names,
            )

    return map_partitions(
        frame,
        process_partition,
        StructType(frame.drop(column).schema.fields + result_schema.fields),
    )


def map_groups(
    frame: DataFrame,
    keys: Sequence[str],
    order: str,
    compute: Callable[[pa.RecordBatch, np.ndarray], Sequence],
    schema: str,
    sized_by: str,
) -> DataFrame:
    """Call ``compute`` with each block of complete groups and its group offsets, and return the resulting columns.

    Rows are grouped by the numeric ``keys`` and sorted by ``order``; the caller must bound the group size. Small
    groups are packed into blocks by the byte size of ``sized_by``, so millions of groups need few calls.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for batch, offsets in _iter_complete_groups(batches, keys):
            for group_slice in arrays.iter_batch_slices(
                _size_offsets(batch[sized_by])[offsets], BLOCK_BYTES
            ):
                bounds = offsets[group_slice.start : group_slice.stop + 1]
                yield pa.record_batch(
                    list(compute(batch[bounds[0] : bounds[-1]], bounds - bounds[0])),
                    schema=arrow_schema,
                )

    partitioned_df = frame.repartition(
        get_shuffle_partitions(frame.sparkSession), *keys
    ).sortWithinPartitions(*keys, order)
    return map_partitions(partitioned_df, process_partition, schema)


def _iter_complete_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        group_starts = np.flatnonzero(
            np.append(True, (key_values[1:] != key_values[:-1]).any(axis=1))
        )
        yield batch, group_starts
        pending = [batch[group_starts[-1] :]]
    for batch in pending:
        yield batch, np.array([0, len(batch)])


def _size_offsets(cells: pa.Array) -> np.ndarray:
    if pa.types.is_struct(cells.type):
        return sum(map(_size_offsets, cells.flatten()))
    length_func = (
        pc.list_value_length if pa.types.is_list(cells.type) else pc.binary_length
    )
    return arrays.lengths_to_offsets(length_func(cells).fill_null(0).to_numpy())


def sum_over_partitions(
    frame: DataFrame,
    compute_terms: Callable[[Batches], Iterable[np.ndarray]],
    shape: Sequence[int],
) -> np.ndarray:
    """Return the element-wise sum of the fixed-``shape`` arrays that ``compute_terms`` yields for each partition.

    Each task computes a partial sum and a shuffle on array index combines them, so the driver collects only
    one array regardless of the number of partitions.
    """

    def sum_partition(batches: Batches) -> Batches:
        partial_sum = sum(compute_terms(batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(partial_sum)
        yield pa.record_batch(
            {"slot": nonzero_indices, "term": partial_sum[nonzero_indices]}
        )

    partial_sums = map_partitions(frame, sum_partition, "slot long, term double")
    sums_by_index = (
        partial_sums.groupBy("slot").agg(F.sum("term").alias("total")).toArrow()
    )
    total = np.zeros(shape)
    total.flat[sums_by_index["slot"].to_numpy()] = sums_by_index["total"].to_numpy()
    return total
