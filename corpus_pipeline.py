"""Pipeline that turns raw documents into a mixed and tokenised training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return rows of ``docs`` unchanged, so extra columns pass through regardless of their names, and empty input gives
empty output. Texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from lapsewise.llm.exact_dedup import drop_exact_duplicates
from lapsewise.llm.jaccard_join import JaccardJoin
from lapsewise.llm.language_id import drop_unidentified, train_language_identifier
from lapsewise.llm.mixing import mix_sources
from lapsewise.llm.queries import tokenize_with_round_trip_check, read
from lapsewise.sources.storage import materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the corpus's ``lang`` labels and drop the documents it cannot classify.

    Null and empty texts are dropped, as are texts with no letters. Unlabelled documents are classified like any
    other, and duplicate rows are kept or dropped together. If no row has a label, all rows are dropped.
    """
    return drop_unidentified(docs, train_language_identifier(docs))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null text is treated as empty, and null ids rank last."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Null text is treated as empty, and null ids rank last."""
    return JaccardJoin(docs).deduplicated()


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample one shuffled epoch, weighting each source (including null) by the square root of its size.

    Upsampled copies of a document keep its id.
    """
    return mix_sources(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row, including duplicates, as SentencePiece ids with a round-trip check. Null texts get no ids."""
    return tokenize_with_round_trip_check(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a data directory.

    Each stage's output is materialized as Parquet on shared storage, so losing an executor only reruns its tasks.
    """
    docs = read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
