"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.sources.storage import create_small_df

SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {"aa": "ka ri mo tu ne sha".split(), "bb": "bel vog dux wyp zé qof".split()}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row digest keep_id group_size place locator node copies rate copy identity position first score "
    "rejected prediction token_ids carried signals word count shard dimensions content odd.name"
).split()


def generate_text(seed: int, num_words: int = 120, lang: str = "aa") -> str:
    """Generate sentences of synthetic words. The output is deterministic for the given arguments."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, duplicate texts and a duplicate row."""
    return [
        (1, None, "aa", "web"),
        (2, "", None, None),
        (3, " \t\n", "aa", "web"),
        (4, "12 34 -- !", "bb", "web"),
        (5, generate_text(5, 30_000), "aa", "books"),
        (6, "x" * 20_000, None, "web"),
        (7, generate_text(7), "aa", "web"),
        (7, generate_text(7), "aa", "web"),
        (8, generate_text(7), "aa", None),
        (None, generate_text(9, lang="bb"), "bb", "web"),
        (10, "Ünï 漢字 😀\u0000 İ", None, "web"),
    ]


def table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with ``SCHEMA``, padding omitted ``lang`` and ``source`` values with nulls."""
    return create_small_df(spark, [(*row, None, None)[:4] for row in rows], SCHEMA)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with internal ones. Operators must neither read them nor fail on them."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def write_data_dir(data_dir: Path, **tables: DataFrame) -> str:
    """Write one Parquet file per table to ``data_dir`` and return the directory path."""
    for table_name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{table_name}.parquet")
    return str(data_dir)


def read_arrow_table(data_dir: str, table_name: str = "documents") -> pa.Table:
    """Read a table from ``data_dir`` with PyArrow, bypassing Spark."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet")


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Tokenize ``text`` with the reference implementation: lowercase ASCII letters, then find all ``pattern`` matches."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def sort_rows(rows: Iterable) -> list[tuple]:
    """Convert rows to tuples and sort them in a null-safe order."""
    return sorted(map(tuple, rows), key=repr)
