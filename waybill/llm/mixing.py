"""Mix data sources by temperature sampling within a token budget.

A source with fraction ``p`` of all tokens gets a weight proportional to ``p ** exponent``: an exponent of 1
keeps the natural distribution, and 0 weights all sources equally. Each source's documents are hashed into
blocks, the block order is reshuffled every epoch, and sampling stops when the source's budget is reached.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.lines import unused_column_name
from waybill.llm.documents import with_struct_fields
from waybill.operators.dedup import deduplicate_keep_min
from waybill.operators.joins import null_safe_join
from waybill.operators.ranking import with_preceding_totals
from waybill.sources.scratch import Scratch, stage

BLOCK_DOCUMENTS = 256
_BISECTIONS = 50


@dataclass(frozen=True)
class Mixture:
    """Sampling weights as a function of a source's token count, and the total token budget."""

    exponent: float
    normaliser: float
    budget: float

    def weight(self, tokens: Column | np.ndarray) -> Column | np.ndarray:
        return tokens**self.exponent / self.normaliser


def fit_mixture(
    tokens: np.ndarray,
    source_counts: np.ndarray,
    budget: float,
    target_entropy: float,
    max_epochs: float,
) -> Mixture:
    """Fit a mixture to a histogram in which ``source_counts[i]`` sources have ``tokens[i]`` tokens each.

    The exponent is lowered from 1 until the entropy of the weights reaches ``target_entropy`` times its
    maximum, or until a source would be read more than ``max_epochs`` times, whichever comes first.
    """

    def build_mixture(exponent: float) -> Mixture:
        return Mixture(exponent, float(source_counts @ tokens**exponent) or 1.0, budget)

    def can_lower_exponent(exponent: float) -> bool:
        weights = build_mixture(exponent).weight(tokens)
        entropy = -source_counts @ (weights * np.log(weights))
        return (
            entropy < target_entropy * math.log(source_counts.sum())
            and (budget * weights / tokens).max() < max_epochs
        )

    return build_mixture(
        _bisect_threshold(can_lower_exponent) if len(tokens) > 1 else 1.0
    )


def mix_sources(
    docs: DataFrame,
    budget_share: float = 0.9,
    target_entropy: float = 0.95,
    max_epochs: float = 4.0,
    seed: int = 0,
    token_column: str | None = None,
) -> DataFrame:
    """Sample ``budget_share`` times the corpus's tokens, returning one row each time a document is sampled.

    ``target_entropy`` ranges from 0 (natural distribution) to 1 (uniform weights); ``max_epochs`` takes
    precedence over it. Tokens are counted as words unless ``token_column`` holds a tokenizer's counts. Adds
    ``source_weight``, ``source_budget``, ``mix_tokens``, ``epoch`` and ``token_offset``, the number of preceding
    tokens from the same source. Sorting by ``token_offset / source_budget`` interleaves the sources evenly.
    Texts are never truncated, so a source can exceed its budget, by less than the length of its last document.

    Null sources and ids are treated as ordinary values. Null and empty texts have no tokens, and sources with
    no tokens are not sampled. Rows are deduplicated on id, source and text, keeping the minimum row. Empty
    input produces empty output. The result is deterministic for the given rows and ``seed``.
    """
    if not 0 < budget_share <= max_epochs:
        raise ValueError("budget_share must be positive and at most max_epochs")
    tokens = (
        F.col(token_column)
        if token_column
        else F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    )
    doc_hash = F.md5(
        F.to_json(F.struct("doc_id", "source", F.xxhash64("text").alias("version")))
    )
    doc_sizes = docs.select(
        doc_hash, "source", F.greatest(tokens.cast("long"), F.lit(0))
    )
    with Scratch(docs.sparkSession, "mixing") as scratch:
        doc_sizes = scratch.stage(
            doc_sizes.toDF("identity", "source", "mix_tokens").distinct()
        )
        source_budgets = scratch.stage(
            _compute_source_budgets(doc_sizes, budget_share, target_entropy, max_epochs)
        )
        samples = stage(_sample_documents(doc_sizes, source_budgets, seed), "draws")

    key = unused_column_name(docs, "_identity")
    sample_col = unused_column_name(docs, "_draw")
    unique_docs = deduplicate_keep_min(docs.withColumn(key, doc_hash), [key])
    return with_struct_fields(
        unique_docs.join(samples.toDF(key, sample_col), key), F.col(sample_col)
    ).drop(key, sample_col)


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Bisect [0, 1] for the threshold above which ``predicate`` is true. Return 1 if it is never true."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTIONS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _compute_source_budgets(
    doc_sizes: DataFrame, budget_share: float, target_entropy: float, max_epochs: float
) -> DataFrame:
    """Compute each source's weight, token budget, block count and epoch count.

    Only the distinct token totals are collected to the driver. A corpus of n tokens has fewer than sqrt(2n)
    of them, regardless of the number of sources.
    """
    tokens = F.col("tokens")
    totals = doc_sizes.groupBy("source").agg(
        F.sum("mix_tokens").alias("tokens"), F.count("*").alias("documents")
    )
    totals = totals.where(tokens > 0)
    histogram = totals.groupBy("tokens").count().toArrow().sort_by("tokens")
    token_counts, source_counts = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    mixture = fit_mixture(
        token_counts,
        source_counts,
        budget_share * float(token_counts @ source_counts),
        target_entropy,
        max_epochs,
    )
    budget = F.least(
        F.round(mixture.weight(tokens) * mixture.budget).cast("long"),
        F.floor(tokens * max_epochs),
    )
    return totals.where(budget > 0).select(
        "source",
        mixture.weight(tokens).alias("source_weight"),
        budget.alias("source_budget"),
        F.ceil(F.col("documents") / BLOCK_DOCUMENTS).alias("blocks"),
        F.ceil(budget / tokens).cast("int").alias("epochs"),
    )


def _sample_documents(
    doc_sizes: DataFrame, source_budgets: DataFrame, seed: int
) -> DataFrame:
    """Return each sampled document's ``identity`` and a struct with its position in the source's token stream.

    Each window partition covers one block of documents or one range of blocks, never an entire source.
    """
    bucketed = null_safe_join(doc_sizes, source_budgets, ["source"]).withColumn(
        "block", F.pmod(F.xxhash64(F.lit(seed), "identity"), F.col("blocks"))
    )
    epoch_blocks = (
        bucketed.groupBy("source", "block", "epochs")
        .agg(F.sum("mix_tokens").alias("tokens"))
        .select(
            "source",
            "block",
            "tokens",
            F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)).alias("epoch"),
        )
    )
    block_order = [
        F.col("epoch"),
        F.xxhash64(F.lit(seed), "source", "epoch", "block"),
        F.col("block"),
    ]
    epoch_blocks = with_preceding_totals(
        epoch_blocks, block_order, {"block_offset": F.col("tokens")}, ["source"]
    )

    block_window = Window.partitionBy("source", "block").orderBy(
        F.hash(F.lit(seed), "identity"), "identity"
    )
    doc_offsets = bucketed.withColumn(
        "token_offset", F.sum("mix_tokens").over(block_window) - F.col("mix_tokens")
    )
    sample_metadata = F.struct(
        "source_weight", "source_budget", "mix_tokens", "epoch", "token_offset"
    )
    return (
        null_safe_join(doc_offsets, epoch_blocks, ["source", "block"])
        .withColumn("token_offset", F.col("block_offset") + F.col("token_offset"))
        .where(F.col("token_offset") < F.col("source_budget"))
        .select("identity", sample_metadata.alias("draw"))
    )
