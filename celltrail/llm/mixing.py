"""Temperature sampling: build a training mix in which each source has its target weight.

A source's weight is its share of all tokens raised to an exponent, then normalised. The exponent is found
by bisection to satisfy an entropy target and a repetition limit. Each source's token budget is then filled
from blocks of its documents, reshuffled deterministically in every epoch.

Sampling is planned on token counts with built-in Spark functions, so text is shuffled only in the final join.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    try_divide,
    xxhash64,
)

from celltrail.llm.columns import (
    document_key,
    pack_keyed_rows,
    unpack_with_fields,
    words,
)
from celltrail.operators.sequence import running_sum, with_running_aggregates
from celltrail.operators.skew import join_lookup, join_lookup_to_table
from celltrail.scratch import materialize_to_parquet

BISECTION_STEPS = 50
# Number of leading bits of a block's sort hash used to partition the running token count into slices.
_SLICE_BITS = 10


@dataclass(frozen=True)
class MixSettings:
    """Constraints and sampling settings for a training mix.

    ``min_entropy`` is a fraction of the entropy of uniform weights, and ``max_epochs`` limits how often a source
    is repeated. Weights are flattened only as much as ``min_entropy`` requires, and ``max_epochs`` takes
    precedence if they conflict. ``budget`` is the total token count of the mix and defaults to the corpus size.
    """

    min_entropy: float = 0.95
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 2**16
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.min_entropy <= 1:
            raise ValueError(
                f"min_entropy is a share from 0 to 1, not {self.min_entropy}"
            )
        if self.block_tokens < 1 or (self.budget or 0) < 0:
            raise ValueError(
                "a block needs at least one token, and the budget cannot be negative"
            )


DEFAULT_SETTINGS = MixSettings()


def source_weights(
    docs: DataFrame,
    settings: MixSettings = DEFAULT_SETTINGS,
    tokens: Column | None = None,
) -> DataFrame:
    """Return ``source_tokens``, ``exponent``, ``weight`` and token ``budget`` for each ``source`` with tokens."""
    return _compute_source_weights(_count_document_tokens(docs, tokens), settings)


def mix_sources(
    docs: DataFrame,
    settings: MixSettings = DEFAULT_SETTINGS,
    tokens: Column | None = None,
) -> DataFrame:
    """Return each row once per ``epoch`` that samples it, adding ``n_tokens``, ``weight`` and ``position``.

    ``position`` runs from 0 to 1 across each source's budget, so sorting by it interleaves sources at their
    target weights. Each source's total is within half a document of its budget. ``tokens`` gives a row's
    token count and defaults to its word count. The result is deterministic for a given input and seed.

    Null is treated as a separate source. Rows without tokens, such as null and empty texts, are dropped, and
    an empty corpus gives an empty mix. Duplicate rows (same source, id and text) all count towards the budget
    and are sampled together. Existing columns with the same names as the added ones are replaced.
    """
    token_counts = materialize_to_parquet(
        _count_document_tokens(docs, tokens), "token-counts"
    )
    sources = materialize_to_parquet(
        _compute_source_weights(token_counts, settings), "source-weights"
    )
    doc_blocks = materialize_to_parquet(
        _assign_blocks(token_counts, sources, settings), "blocks"
    )

    midpoint = col("block_start") + col("start") + col("tokens") / 2
    sample_fields = struct(
        "n_tokens",
        "epoch",
        "weight",
        try_divide(midpoint, col("budget")).alias("position"),
    )
    samples = (
        join_lookup(
            doc_blocks,
            _schedule_blocks(doc_blocks, sources, settings.seed),
            ["source", "block"],
            "inner",
        )
        .filter(midpoint < col("budget"))
        .select("key", sample_fields.alias("draw"))
    )
    return unpack_with_fields(
        pack_keyed_rows(docs, _key()).join(samples, "key"), col("draw")
    )


def choose_exponent(
    size_histogram: Mapping[int, int],
    budget: int,
    min_entropy: float,
    max_epochs: float,
) -> float:
    """Find the exponent in [0, 1] described by ``MixSettings``, given the number of sources per token count."""
    min_size = min(size_histogram)
    target_entropy = min_entropy * math.log(sum(size_histogram.values()))

    def meets_entropy_target(exponent: float) -> bool:
        weight = _weight_function(size_histogram, exponent)
        return (
            -sum(
                count * weight(size) * math.log(weight(size))
                for size, count in size_histogram.items()
            )
            >= target_entropy
        )

    def is_within_epoch_limit(exponent: float) -> bool:
        return (
            _weight_function(size_histogram, exponent)(min_size) * budget
            <= max_epochs * min_size
        )

    if budget > max_epochs * sum(
        size * count for size, count in size_histogram.items()
    ):
        raise ValueError(
            f"{budget} tokens take more than {max_epochs} epochs of the corpus"
        )
    exponent = _bisect(meets_entropy_target, wanted=1.0, safe=0.0)
    return _bisect(is_within_epoch_limit, wanted=exponent, safe=1.0)


def _bisect(predicate: Callable[[float], bool], wanted: float, safe: float) -> float:
    """Return the value closest to ``wanted`` that satisfies a monotonic predicate. ``safe`` must satisfy it."""
    if predicate(wanted):
        return wanted
    for _ in range(BISECTION_STEPS):
        midpoint = (wanted + safe) / 2
        wanted, safe = (wanted, midpoint) if predicate(midpoint) else (midpoint, safe)
    return safe


def _weight_function[Size: (float, Column)](
    size_histogram: Mapping[int, int], exponent: float
) -> Callable[[Size], Size]:
    norm = math.fsum(count * size**exponent for size, count in size_histogram.items())
    return lambda size: size**exponent / norm


def _key() -> Column:
    return document_key().withField("source", col("source"))


def _count_document_tokens(docs: DataFrame, tokens: Column | None) -> DataFrame:
    """Count tokens per document ``key``: ``n_tokens`` is the maximum over its rows and ``tokens`` is their sum."""
    row_tokens = docs.select(
        _key().alias("key"),
        (F.size(words(col("text"))) if tokens is None else tokens).alias("n"),
    )
    token_counts = row_tokens.groupBy("key").agg(
        F.max("n").cast("long").alias("n_tokens"), F.sum("n").alias("tokens")
    )
    return token_counts.filter(col("tokens") > 0).withColumn(
        "source", col("key.source")
    )


def _compute_source_weights(
    token_counts: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's weight and token budget.

    Only distinct source sizes are collected to the driver; a corpus of T tokens has at most sqrt(2T) of them.
    """
    sources = token_counts.groupBy("source").agg(F.sum("tokens").alias("source_tokens"))
    size_histogram = dict(sorted(sources.groupBy("source_tokens").count().collect()))
    if not size_histogram:
        return sources.withColumns(
            {"exponent": lit(1.0), "weight": lit(0.0), "budget": col("source_tokens")}
        )
    budget = (
        sum(size * count for size, count in size_histogram.items())
        if settings.budget is None
        else settings.budget
    )
    exponent = choose_exponent(
        size_histogram, budget, settings.min_entropy, settings.max_epochs
    )
    weight = _weight_function(size_histogram, exponent)(col("source_tokens"))
    source_budget = F.round(weight * budget).cast("long")
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "budget": source_budget}
    )


def _assign_blocks(
    token_counts: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Hash-partition each source's documents into blocks and add each document's token offset within its block."""
    doc_hash = xxhash64(lit(settings.seed), "key")
    preceding_rows = (
        Window.partitionBy("source", "block")
        .orderBy(doc_hash, "key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        join_lookup_to_table(
            token_counts, sources.select("source", "source_tokens"), ["source"], "inner"
        )
        .withColumn(
            "block", pmod(doc_hash, ceil(col("source_tokens") / settings.block_tokens))
        )
        .withColumn("start", coalesce(F.sum("tokens").over(preceding_rows), lit(0)))
        .drop("source_tokens")
    )


def _schedule_blocks(doc_blocks: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Permute blocks per epoch and return those that start within their source's budget, with token offsets."""
    blocks = doc_blocks.groupBy("source", "block").agg(
        F.sum("tokens").alias("block_tokens")
    )
    last_epoch = floor(greatest(col("budget") - 1, lit(0)) / col("source_tokens")).cast(
        "int"
    )
    permuted = (
        join_lookup(blocks, sources, ["source"], "inner")
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("place", xxhash64(lit(seed), "source", "epoch", "block"))
    )
    slice_id = shiftright("place", 64 - _SLICE_BITS)
    end_offsets = with_running_aggregates(
        permuted,
        ["source", "epoch"],
        ["place"],
        slice_id,
        end=running_sum(col("block_tokens")),
    )
    start_offset = (
        col("epoch") * col("source_tokens") + col("end") - col("block_tokens")
    )
    within_budget = end_offsets.filter(start_offset < col("budget"))
    return within_budget.select(
        "source",
        "block",
        "epoch",
        "weight",
        "budget",
        start_offset.alias("block_start"),
    )
