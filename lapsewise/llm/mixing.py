"""Mixing sources to target weights by Poisson replication.

A source's repetition rate is the amount it should contribute over the amount it has. Each document draws its
number of copies from a Poisson distribution with that mean, by inverting the distribution at a hash of the
document. No document is ranked within its source, so a dominant source costs nothing extra, and a retried
task draws the same numbers. Only built-in functions are used.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.tasks import uniform_hash
from lapsewise.operators.skew import find_heavy_keys, lookup_join
from lapsewise.session import get_shuffle_partitions
from lapsewise.sources.storage import materialize, create_small_df

# A document with more copies than this is dealt to several tasks before it is multiplied.
COPIES_PER_CHUNK = 64

# Counts further from the mean are far less likely than the 2^-53 steps of the uniform number.
_MIN_COPIES_SQL = "bigint(greatest(0, floor(rate - 10 * sqrt(rate))))"
_MAX_COPIES_SQL = "bigint(ceil(rate + 10 * sqrt(rate) + 12))"

# Walks over the likely counts, each with its probability relative to the first, and adds these up.
_POISSON_INVERSE_CDF_SQL = f"""aggregate(
    sequence({_MIN_COPIES_SQL} + 1, {_MAX_COPIES_SQL}),
    named_struct('term', 1D, 'mass', 1D, 'copies', {_MIN_COPIES_SQL}),
    (so_far, k) -> named_struct(
        'term', so_far.term * rate / k,
        'mass', so_far.mass + so_far.term * rate / k,
        'copies', if(so_far.mass <= {{quantile}}, k, so_far.copies)))"""


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
    copy_column: str | None = None,
) -> DataFrame:
    """Repeat and thin out ``documents`` (``doc_id``, ``text``, ``source``), and return them in random order.

    In expectation each source gets its share of :func:`repetition_rates`. Rows and their order depend only on
    the data and ``seed``. All columns are returned unchanged, whatever their names or lengths; ``copy_column``
    adds, or replaces, a column that numbers a document's copies from 0.

    Null is a source of its own. Null ids and null or empty texts are drawn like any others. Each of several
    identical rows gets the same number of copies. An empty table gives an empty one.
    """
    rates = repetition_rates(
        documents, weights, temperature=temperature, epochs=epochs, size=size
    )
    keyed_rates = rates.withColumn("source_key", F.xxhash64("source"))
    distributions = keyed_rates.selectExpr(
        "source_key",
        "rate",
        _POISSON_INVERSE_CDF_SQL.format(quantile=0) + ".mass AS mass",
    )
    rows = documents.select(
        F.xxhash64(F.col("source").cast("string")).alias("source_key"),
        F.xxhash64(F.lit(seed), "doc_id", "source", "text").alias("identity"),
        F.struct("*").alias("row"),
    )
    heavy = find_heavy_keys(keyed_rates, ["source_key"], "documents")
    rated = lookup_join(
        rows, distributions, "source_key", ["identity"], heavy
    ).withColumn("draw", uniform_hash("identity"))
    drawn = rated.selectExpr(
        "identity",
        "row",
        _POISSON_INVERSE_CDF_SQL.format(quantile="draw * mass") + ".copies AS copies",
    )

    copies = _replicate(
        drawn, spread=not rates.filter(F.col("rate") > COPIES_PER_CHUNK).isEmpty()
    )
    shuffled = _sort_by_hash(
        copies.withColumn("position", uniform_hash("identity", "copy"))
    )
    if copy_column is None:
        return shuffled.select("row.*")
    return shuffled.select(
        F.col("row").withField(copy_column, F.col("copy")).alias("row")
    ).select("row.*")


def repetition_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Each ``source`` with its ``documents``, ``amount``, ``target_share`` and mean number of copies, ``rate``.

    Amounts count documents, or add up ``size`` (such as tokens; null or negative is 0). The mixture is ``epochs``
    times the whole amount. ``weights`` are relative, and a source that they do not name gets none. Without them
    a source weighs ``amount ** (1 / temperature)``. Absent sources, and those of amount 0, get no share.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in [epochs, *(weights or {}).values()]
    ):
        raise ValueError(
            "The temperature must be positive, and epochs and weights finite and not negative"
        )
    amount = F.lit(1.0) if size is None else F.greatest(size.cast("double"), F.lit(0.0))
    by_source = documents.select(
        F.col("source").cast("string"), amount.alias("amount")
    ).groupBy("source")
    sources = by_source.agg(
        F.count("*").alias("documents"), F.sum("amount").alias("amount")
    )
    if weights is None:
        sources = sources.withColumn("weight", F.pow("amount", 1 / temperature))
    else:
        stated = [(source, float(weight)) for source, weight in weights.items()]
        targets = create_small_df(
            documents.sparkSession, stated, "target string, weight double"
        )
        sources = sources.join(
            targets, F.expr("source <=> target AND amount > 0"), "left"
        ).fillna({"weight": 0.0})
    sources = materialize(sources)
    whole_amount, whole_weight = sources.agg(F.sum("amount"), F.sum("weight")).first()
    share = F.col("weight") / (whole_weight or 1.0)
    rate = F.coalesce(
        F.try_divide(share * epochs * (whole_amount or 0.0), "amount"), F.lit(0.0)
    )
    return sources.select(
        "source", "documents", "amount", share.alias("target_share"), rate.alias("rate")
    )


def _replicate(drawn: DataFrame, spread: bool) -> DataFrame:
    runs = drawn.selectExpr(
        "*",
        f"explode(if(copies > 0, sequence(0L, copies - 1, {COPIES_PER_CHUNK}), NULL)) AS first",
    )
    if spread:
        runs = runs.repartition(
            get_shuffle_partitions(drawn.sparkSession), "identity", "first"
        )
    last = f"least(first + {COPIES_PER_CHUNK}, copies) - 1"
    return runs.selectExpr(
        "identity", "row", f"explode(sequence(first, {last})) AS copy"
    )


def _sort_by_hash(rows: DataFrame) -> DataFrame:
    """Sort globally by ``position``. It is uniform, so the range bounds are known without a sampling pass."""
    width = get_shuffle_partitions(rows.sparkSession)
    return rows.repartitionById(
        width, (F.col("position") * width).cast("int")
    ).sortWithinPartitions("position")
