"""Utilities for Parquet tables and working directories on storage shared by all executors."""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SUCCESS_MARKER_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_SPARK_OUTPUT_GLOB = "{part-*,.part-*,_*,._*}"

_intermediates_scope: ContextVar[ExitStack | None] = ContextVar(
    "intermediates_scope", default=None
)


def join_path(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``, which may be a URI."""
    return posixpath.join(str(folder), *parts)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="lapsewise-"))
    return context.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, folder: str | None, prefix: str) -> str:
    """Return ``folder`` if given, otherwise a unique path under the checkpoint directory."""
    return (
        str(folder)
        if folder
        else join_path(
            get_checkpoint_dir(spark), "lapsewise", f"{prefix}-{uuid.uuid4().hex}"
        )
    )


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything but Spark output, so a typo cannot cause data loss."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        _, output_glob = _get_fs_and_path(spark, join_path(path, _SPARK_OUTPUT_GLOB))
        if len(fs.listStatus(hadoop_path)) > len(fs.globStatus(output_glob) or ()):
            raise FileExistsError(
                f"{path} holds files that are not an earlier output; choose another folder"
            )


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    require_replaceable(frame.sparkSession, path)
    frame.write.option(_SUCCESS_MARKER_CONF, "true").parquet(path, mode="overwrite")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed :func:`write_table`."""
    return exists(spark, join_path(path, "_SUCCESS"))


def write_table_if_absent(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` to ``path`` unless a completed table already exists there, and return the stored table."""
    if is_complete(frame.sparkSession, path):
        return frame.sparkSession.read.schema(frame.schema).parquet(path)
    return write_table(frame, path)


def write_partitioned_table(
    frame: DataFrame, path: str, partition_col: str, sort_cols: Sequence[Column]
) -> DataFrame:
    """Overwrite a table partitioned by a string column, with rows sorted within each file.

    Partitioning directly on the column would conflate nulls with empty strings and fail on long values. Instead,
    the column stays in the data files and the partition key is a short slug of the value plus its hash.
    """
    slug_sql = f"left(regexp_replace(coalesce({partition_col}, 'unknown'), '[^A-Za-z0-9]+', '_'), 40)"
    keyed_df = frame.selectExpr(
        "*", f"concat({slug_sql}, '-', hex(xxhash64({partition_col}))) AS list"
    )
    keyed_df.sortWithinPartitions("list", *sort_cols).write.parquet(
        path, mode="overwrite", partitionBy="list"
    )
    return frame.sparkSession.read.schema(keyed_df.schema).parquet(path).drop("list")


def materialize(frame: DataFrame) -> DataFrame:
    """Write an intermediate result to a temporary Parquet table so it is computed once and can be reused.

    The table is stored under the checkpoint directory, so it survives executor loss, supports column pruning
    and gives Spark accurate size statistics for broadcast joins. Only this table is deleted when the
    application exits or the enclosing :func:`intermediates_scope` ends.
    """
    path = resolve_output_dir(frame.sparkSession, None, "intermediate")
    scope = _intermediates_scope.get()
    if scope is not None:
        scope.callback(create_dir_with_cleanup(frame.sparkSession, path))
    materialized_df = write_table(frame, path)
    if scope is None:
        fs, hadoop_path = _get_fs_and_path(frame.sparkSession, path)
        fs.deleteOnExit(hadoop_path)
    return materialized_df


def create_dir_with_cleanup(spark: SparkSession, path: str) -> Callable[[], object]:
    """Create a directory and return a callback that deletes it. The callback is a no-op if it already existed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        return lambda: None
    fs.mkdirs(hadoop_path)
    return lambda: fs.delete(hadoop_path, True)


@contextmanager
def intermediates_scope() -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` created in this block or decorated function.

    DataFrames used after the scope ends must not depend on those tables.
    """
    with ExitStack() as scope:
        scope.callback(_intermediates_scope.reset, _intermediates_scope.set(scope))
        yield


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows (e.g. fitted parameters) via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in ``folder`` non-recursively, or return an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    write_file(spark, path, b"")


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. ``new_path`` must not already exist."""
    (fs, source), (_, target) = _get_fs_and_path(spark, path), _get_fs_and_path(
        spark, new_path
    )
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Cannot move {path} to {new_path}")


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_shared_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a small file to a new shared directory, deleted on application exit, and return its qualified path."""
    path = join_path(resolve_output_dir(spark, None, "file"), name)
    write_file(spark, path, content)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path.getParent())
    return fs.makeQualified(hadoop_path).toString()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
