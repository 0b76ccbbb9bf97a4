"""Access tables and views by name in the Spark catalog or an external JDBC database."""

import os
import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

_TABLE_NAME_PATTERN = re.compile(r"[^\W\d][\w$]*(\.[^\W\d][\w$]*){0,2}")


class UnreadableRelation(LookupError):
    """Raised when the named table or view cannot be read."""


@dataclass(frozen=True)
class Database:
    """JDBC connection settings.

    If ``split_column`` names a numeric or date column, reads are partitioned on it across ``connections`` parallel
    connections. Otherwise a single connection is used, which is only suitable for small tables.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_column: str | None = None
    connections: int = 16

    @classmethod
    def from_environment(
        cls, environ: Mapping[str, str] = os.environ, **settings
    ) -> "Database":
        """Build PostgreSQL settings from the standard ``PG*`` environment variables. Credentials have no defaults."""
        if "PGDATABASE" not in environ:
            raise ValueError(
                "Set PGDATABASE, and PGHOST, PGPORT, PGUSER and PGPASSWORD as needed"
            )
        server = f"{environ.get('PGHOST', 'localhost')}:{environ.get('PGPORT', '5432')}"
        credentials = {
            "user": environ.get("PGUSER"),
            "password": environ.get("PGPASSWORD"),
        }
        options = {
            name: value for name, value in credentials.items() if value is not None
        }
        return cls(
            f"jdbc:postgresql://{server}/{environ['PGDATABASE']}", options, **settings
        )


def read_relation(
    spark: SparkSession, name: str, database: Database | None = None
) -> DataFrame:
    """Read the table or view ``name`` from the Spark catalog, or from ``database`` if given."""
    if database is None:
        try:
            return spark.table(name)
        except AnalysisException as error:
            raise UnreadableRelation(f"Cannot read table or view {name}") from error

    # Both identifiers are interpolated into the database query, so validate them to prevent SQL injection.
    for identifier in filter(None, (name, database.split_column)):
        if not _TABLE_NAME_PATTERN.fullmatch(identifier):
            raise ValueError(f"{identifier!r} is not a plain SQL name")
    try:
        return _read_jdbc(spark, name, database)
    except (Py4JJavaError, PySparkException) as error:
        raise UnreadableRelation(
            f"Cannot read table or view {name} from the database"
        ) from error


def has_static_file_listing(spark: SparkSession, name: str) -> bool:
    """Return whether a catalog relation's file listing is fixed at load time, so every scan sees the same snapshot."""
    is_table = spark.catalog.getTable(name).tableType in ("MANAGED", "EXTERNAL")
    return is_table and not any(
        column.isPartition for column in spark.catalog.listColumns(name)
    )


def _read_jdbc(spark: SparkSession, name: str, database: Database) -> DataFrame:
    def load(**options) -> DataFrame:
        return spark.read.load(
            format="jdbc",
            url=database.url,
            **{"fetchsize": 10_000, **database.options, **options},
        )

    partition_column = database.split_column
    if partition_column:
        low, high = load(
            query=f"SELECT min({partition_column}) AS low, max({partition_column}) AS high FROM {name}"
        ).first()
        if low is not None:
            bounds = {"lowerBound": str(low), "upperBound": str(high)}
            return load(
                dbtable=name,
                partitionColumn=partition_column,
                numPartitions=database.connections,
                **bounds,
            )
    return load(dbtable=name)


def publish_table(df: DataFrame, name: str, path: str) -> None:
    """Write ``df`` as Parquet to ``path`` and register it in the catalog as ``name``, replacing any existing table."""
    df.write.saveAsTable(name, format="parquet", mode="overwrite", path=path)
