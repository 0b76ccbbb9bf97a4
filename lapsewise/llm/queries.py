"""Jobs that run the corpus operators on a data directory with ``documents``, ``labels`` and ``embeddings`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm.exact_dedup import mark_exact_duplicates
from lapsewise.llm.jaccard_join import JaccardJoin
from lapsewise.llm.language_id import identify_languages, train_language_identifier
from lapsewise.llm.language_model import score_texts, train_language_model
from lapsewise.llm.license_scan import scan_licenses
from lapsewise.llm.license_templates import (
    LICENSE_NAME_TEMPLATES,
    LICENSE_NOTICE_TEMPLATES,
)
from lapsewise.llm.mixing import mix_sources
from lapsewise.llm.neighbours import nearest_neighbours
from lapsewise.llm.pieces import encode, load_piece_model
from lapsewise.llm.quality import fit_quality_model, score_quality, compute_text_signals
from lapsewise.llm.secret_scan import CREDENTIAL_KIND, SECRET_FORMATS, scan_secrets
from lapsewise.llm.tasks import sanitize_text
from lapsewise.sources.storage import materialize
from lapsewise.sources.tables import table_path

# DuckDB reference query equivalent to :func:`exact_duplicates`.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def read(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def held_out(num_folds: int, fold: int) -> Column:
    """Flag documents in the holdout fold. Folds are assigned by CRC32 of ``doc_id``, so the split is deterministic."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on two thirds of the corpus with those labelled good as positives."""
    signals_df = materialize(compute_text_signals(read(spark, data_dir)))
    unlabelled_df = signals_df.filter(~held_out(3, 1))
    positive_df = unlabelled_df.join(
        read(spark, data_dir, "labels").filter("quality = 1"), "doc_id", "left_semi"
    )
    return _with_holdout_flag(
        score_quality(signals_df, fit_quality_model(positive_df, unlabelled_df)),
        held_out(3, 1),
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under hidden Markov and unigram models trained on 80% of the corpus."""
    documents_df = read(spark, data_dir)
    model = train_language_model(documents_df.filter(~held_out(5, 1)))
    return _with_holdout_flag(score_texts(documents_df, model), held_out(5, 1))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the ``lang`` labels of 75% of the corpus."""
    documents_df = read(spark, data_dir)
    model = train_language_identifier(documents_df.filter(~held_out(4, 2)))
    return _with_holdout_flag(identify_languages(documents_df, model), held_out(4, 2))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, for five-word shingles and Jaccard index >= 0.8."""
    return JaccardJoin(read(spark, data_dir)).classes()


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its document count."""
    return mix_sources(read(spark, data_dir), copy_column="copy")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors_df = read(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors_df, vectors_df.filter(F.col("vec_id") % 50 == 0), k=5
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return counts and a digest of its fixed-format secrets, and the spans of all its secrets."""

    def format_spans(findings_expr: str) -> str:
        return f"array_join(transform({findings_expr}, found -> concat_ws(':', found.kind, found.start, found.end)), ',')"

    fixed_format_expr = f"filter(findings, found -> found.kind != '{CREDENTIAL_KIND}')"
    return scan_secrets(read(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(findings, found -> found.kind = '{kind}'))) AS n_{kind}"
            for kind, _, _ in SECRET_FORMATS
        ),
        f"sha2({format_spans(fixed_format_expr)}, 256) AS base_sha256",
        f"{format_spans('findings')} AS spans",
        "array_max(findings.guess_cost) AS highest_guess_cost",
    )


def piece_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    return tokenize_with_round_trip_check(read(spark, data_dir), model_path)


def tokenize_with_round_trip_check(
    documents_df: DataFrame, model_path: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trip``, which is true if decoding restores the text."""
    model = load_piece_model(documents_df.sparkSession, model_path)
    passthrough_cols = ["doc_id", F.xxhash64(sanitize_text()).alias("text_hash")]
    return encode(documents_df, model, passthrough_cols, and_decode=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "xxhash64(text) = text_hash AS round_trip",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the id retained from its exact-duplicate group and the size of that group."""
    return mark_exact_duplicates(read(spark, data_dir))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return where it names one of four license families, all labels, and the top containment."""
    name_matches_expr = f"filter(matches, hit -> hit.template < {len(LICENSE_NAME_TEMPLATES)} AND size(hit.verbatim_starts) > 0)"
    scanned_df = scan_licenses(
        read(spark, data_dir), (*LICENSE_NAME_TEMPLATES, *LICENSE_NOTICE_TEMPLATES)
    ).selectExpr("*", f"{name_matches_expr} AS named")
    # Deduplicate positions reported twice by overlapping blocks. This is safe because no two license names start
    # with the same word.
    return scanned_df.selectExpr(
        "*", "array_distinct(flatten(named.verbatim_starts)) AS places"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "array_min(places) AS first_word",
        "array_max(places) AS last_word",
        "array_join(array_sort(array_distinct(named.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.containment), 0D) AS score",
    )


def _with_holdout_flag(result_df: DataFrame, is_held_out: Column) -> DataFrame:
    return result_df.select("doc_id", is_held_out, *result_df.drop("doc_id").columns)
