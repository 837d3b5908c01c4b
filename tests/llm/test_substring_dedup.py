"""Test substring deduplication against a brute-force index of all word windows."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from celltrail.llm import parcels, recurring, substring_dedup
from celltrail.llm.substring_dedup import remove_repeated_passages
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_unique_words,
    with_clashing_columns,
)


def brute_force(rows, window):
    """Yield the document ID, word count, removed word count and remaining words for each row."""
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
    for doc_id, words in tokenized:
        starts = [] if doc_id is None else range(len(words) - window + 1)
        removed = {
            n + k
            for n in starts
            if first_doc_ids[tuple(words[n : n + window])] < doc_id
            for k in range(window)
        }
        yield doc_id, len(words), len(removed), [
            word for index, word in enumerate(words) if index not in removed
        ]


def run_deduplication(docs, **options):
    rows = remove_repeated_passages(docs, **options).collect()
    return [
        (row.doc_id, row.n_words, row.n_removed, (row.text or "").encode().split())
        for row in rows
    ]


@pytest.mark.parametrize(("window", "shard_bytes"), [(6, 500), (1, 10**6), (7, 10**6)])
def test_matches_brute_force_on_small_vocabulary(
    spark, monkeypatch, window, shard_bytes
):
    monkeypatch.setattr(substring_dedup, "AUTOMATON_CHARACTERS", 100)
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 4)
    rng = random.Random(window)
    texts = [
        rng.choice(" \n\t").join(
            rng.choices(["a", "aa", "A", "é"], k=rng.randint(0, 60))
        )
        for _ in range(120)
    ]
    rows = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts, strict=True))
    assert_same_rows(
        run_deduplication(
            documents(spark, rows), window=window, shard_bytes=shard_bytes
        ),
        brute_force(rows, window),
    )


def test_handles_edge_cases_long_duplicates_and_frequent_passages(spark):
    rng = random.Random(0)
    long_text = " ".join(make_unique_words(rng, 20_000))
    boilerplate = " ".join(make_unique_words(rng, 60))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"x {long_text} y",
        "ha " * 3000,
        "ha " * 13,
        "ha " * 12,
    ]
    texts += [
        " ".join(
            [*make_unique_words(rng, n % 7), boilerplate, *make_unique_words(rng, 3)]
        )
        for n in range(300)
    ]
    rows = [
        *enumerate(texts),
        (None, long_text),
        (7, long_text),
        (7, "another text under one id"),
        (20, texts[20]),
    ]
    docs = with_clashing_columns(documents(spark, rows), "n_words", "origin")
    assert_same_rows(run_deduplication(docs, shard_bytes=40_000), brute_force(rows, 13))


def test_preserves_whitespace_in_remaining_text(spark):
    docs = documents(spark, [(1, "a b c"), (2, " x\ta  b\nc y\n\na b c"), (3, None)])
    expected = [
        (1, "a b c", 3, 0, []),
        (2, " x\ty\n\n", 8, 6, [(1, 4), (5, 8)]),
        (3, None, 0, 0, []),
    ]
    assert_same_rows(remove_repeated_passages(docs, window=3), expected)


def test_invalid_utf8_bytes_are_replaced_and_still_match(spark):
    # Deliberately corrupted for the test.
    docs = spark.sql(
        "SELECT id AS doc_id, CAST(X'FF2061' AS STRING) || id AS text FROM range(2)"
    )
    assert_same_rows(
        remove_repeated_passages(docs, window=1).select("text"),
        [("\ufffd a0",), ("a1",)],
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", max_size=16), min_size=1, max_size=8),
    st.integers(1, 4),
    st.integers(1, 60),
)
def test_recurring_passages_cover_all_duplicate_windows_for_any_block_size(
    texts, window, block_bytes
):
    rows = [(doc_id * 5 % 8, " ".join(text)) for doc_id, text in enumerate(texts)]
    batch = pa.record_batch(list(zip(*rows, strict=True)), ["doc_id", "text"])
    blocks = recurring._iter_occurrence_blocks([batch], window, block_bytes)
    repeats = recurring._repeats(
        np.concatenate(list(map(recurring._salt_later_documents, blocks)))
    )
    covered = {
        (repeat.doc_id, repeat.start + n) for repeat in repeats for n in range(window)
    }
    expected = Counter(
        {doc_id: n_removed for doc_id, _, n_removed, _ in brute_force(rows, window)}
    )
    assert Counter(doc_id for doc_id, _ in covered) == expected


def test_salting_distributes_hot_window_across_shards():
    batch = pa.record_batch({"doc_id": range(10_000), "text": ["a b"] * 10_000})
    blocks = recurring._iter_occurrence_blocks([batch], window=2, block_bytes=300)
    salted = np.concatenate(list(map(recurring._salt_later_documents, blocks)))
    shard_sizes = np.bincount(parcels.hash_to_shard(salted["fingerprint"], 16))
    assert max(shard_sizes) < 0.15 * sum(shard_sizes)


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
