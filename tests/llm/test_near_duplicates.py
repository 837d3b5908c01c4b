"""Tests comparing near-duplicate detection with brute-force pairwise weighted Jaccard similarity."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, concat_ws, lit, when

from celltrail.llm import near_duplicates, parcels
from celltrail.llm.near_duplicates import (
    MinHashSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from celltrail.llm.shingles import map_shingle_vectors
from celltrail.llm.weighted_minhash import WeightedMinHashSampler
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    documents,
    make_unique_words,
    with_clashing_columns,
)


def brute_force(texts):
    """Return each text's near-duplicate class ID, which is the lowest list index in its class."""
    shingle_counts = {}
    for text in texts:
        words = text.lower().split()
        shingle_counts[text] = Counter(
            zip(*(words[i:] for i in range(min(5, len(words)))), strict=False)
        )
    doc_frequency = Counter(
        shingle for shingles in shingle_counts.values() for shingle in shingles
    )

    def sum_weights(shingles):
        return sum(
            count * (2 - math.log(doc_frequency[shingle], len(shingle_counts)))
            for shingle, count in shingles.items()
        )

    class_ids = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(texts), 2):
        if sum_weights(
            shingle_counts[left] & shingle_counts[right]
        ) >= 0.8 * sum_weights(shingle_counts[left] | shingle_counts[right]):
            min_id, max_id = sorted([class_ids[i], class_ids[j]])
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return class_ids


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for pos in rng.sample(range(len(words)), n_edits):
        (words[pos],) = make_unique_words(rng, 1)
    return words


@pytest.mark.parametrize("size", [3, 40, 700])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    elements = rng.integers(2**64, size=size, dtype=np.uint64)
    left = rng.gamma(2, 2, size)
    right = left * rng.uniform(0.4, 2, size)
    right[-(size // 3) :] = 0
    sampler = WeightedMinHashSampler(6000, seed=0)
    samples = [
        np.array(sampler.sample(elements[weights > 0], weights[weights > 0]))
        for weights in (left, right)
    ]
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    assert (samples[0] == samples[1]).all(axis=0).mean() == pytest.approx(
        similarity, abs=0.025
    )


@pytest.mark.parametrize("hops", [1, 2, 3])
def test_document_frequencies_are_exact_for_any_hop_count(spark, hops):
    rng = random.Random(0)
    vocabulary = make_unique_words(rng, 300)
    word_sets = [{"everywhere", *rng.sample(vocabulary, 20)} for _ in range(100)] + [
        set()
    ]
    doc_frequency = Counter(word for words in word_sets for word in words)
    frequencies_df = map_shingle_vectors(
        documents(spark, enumerate(map(" ".join, word_sets))),
        len(word_sets),
        parcels.ShufflePlan(fan_out=3, hops=hops),
        size=1,
        function=lambda vectors: [
            (vector.doc_id, sorted(vector.frequencies.tolist())) for vector in vectors
        ],
        schema="doc_id long, frequencies array<long>",
    )
    assert_same_rows(
        frequencies_df,
        enumerate(sorted(map(doc_frequency.get, words)) for words in word_sets),
    )


def test_classes_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PIVOT_GROWTH", 4)
    rng = random.Random(0)
    base_words = make_unique_words(rng, 200)
    boilerplate = make_unique_words(rng, 100)
    chain_words = make_unique_words(rng, 400)
    groups = [
        [
            apply_random_edits(rng, base_words, n_edits)
            for n_edits in (0, 0, 1, 2, 3, 4, 4, 5, 6, 9) * 3
        ],
        [
            boilerplate + body
            for body in (make_unique_words(rng, 25) for _ in range(12))
            for body in (body, [*body, "more"])
        ],
        # Each sliding window is similar only to its neighbours, so every edge is needed to connect the class.
        [chain_words[start : start + 150] for start in range(0, 250, 12)],
        [
            ["ha"] * 60,
            ["ha"] * 64,
            ["HA"] * 200,
            ["one", "two"],
            ["One", "TWO"],
            ["two", "one"],
        ],
    ]
    texts = [" ".join(words) for group in groups for words in group]
    rng.shuffle(texts)
    class_ids = brute_force(texts)
    expected = [
        (doc_id, class_id, class_ids.count(class_id), doc_id == class_id)
        for doc_id, class_id in enumerate(class_ids)
    ]
    classes_df = near_duplicate_classes(
        documents(spark, enumerate(texts)), MinHashSettings(block_bytes=9000)
    )
    assert_same_rows(classes_df, expected)


def test_large_duplicate_groups_need_about_one_comparison_per_text(spark, monkeypatch):
    link_dfs = []
    original_verify = near_duplicates._verified_links
    monkeypatch.setattr(
        near_duplicates,
        "_verified_links",
        lambda *args: link_dfs.append(original_verify(*args)) or link_dfs[-1],
    )
    text = " ".join(make_unique_words(random.Random(0), 60))
    suffix = when(col("id") % 2 == 0, col("id").cast("string"))
    docs_df = spark.range(6000).select(
        col("id").alias("doc_id"), concat_ws(" ", lit(text), suffix).alias("text")
    )
    assert_same_rows(
        near_duplicate_classes(docs_df).groupBy("class_id").count(), [(0, 6000)]
    )
    assert sum(df.count() for df in link_dfs) < 2 * 3000


def test_handles_edge_case_rows(spark):
    long_text = " ".join(make_unique_words(random.Random(0), 30_000))
    expected = [
        (1, None),
        (3, " "),
        (4, "twice"),
        (5, long_text),
        (None, "no id"),
        (7, "one id"),
        (7, "for two texts"),
    ]
    duplicates = [
        (2, ""),
        (4, "twice"),
        (None, "twice"),
        (6, long_text + " more"),
        (None, "no id"),
    ]
    rows = drop_near_duplicates(
        with_clashing_columns(documents(spark, expected + duplicates))
    ).collect()
    assert_same_rows([row[:2] for row in rows], expected)
    assert_clashing_columns_survive(rows)


def test_empty_corpus_returns_no_classes(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()
