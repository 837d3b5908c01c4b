"""Tests comparing benchmark decontamination with a brute-force n-gram search."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from celltrail.llm.decontamination import (
    NgramMatcher,
    decontaminate,
    find_contamination,
)
from celltrail.llm.suffix_automaton import SuffixAutomaton
from celltrail.operators.frames import literal_frame
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    documents,
    make_unique_words,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, text string"
LETTERS_STRATEGY = st.text("abc", max_size=14)


def brute_force(text, items, ngram_size):
    """Return the word count, the matched word positions, and the IDs of the matching benchmark items."""

    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    doc_words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        size = min(ngram_size, len(item))
        ngrams = {
            tuple(item[i : i + size]) for i in range(len(item) - size + 1) if size
        }
        for start in range(len(doc_words) - size + 1):
            if tuple(doc_words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        matched_positions,
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@settings(deadline=None)
@given(st.lists(LETTERS_STRATEGY, max_size=4), LETTERS_STRATEGY)
def test_suffix_automaton_finds_longest_matches(sequences, text):
    longest_by_end = {
        end: length
        for end, length, _ in SuffixAutomaton(sequences).longest_matches(text, 1)
    }
    for end in range(1, len(text) + 1):
        match_lengths = [
            end - start
            for start in range(end)
            if any(text[start:end] in sequence for sequence in sequences)
        ]
        assert longest_by_end.get(end, 0) == max(match_lengths, default=0)


@settings(deadline=None, max_examples=300)
@given(st.lists(LETTERS_STRATEGY, max_size=5), LETTERS_STRATEGY, st.integers(1, 5))
def test_matcher_finds_all_ngram_occurrences(items, text, ngram_size):
    items, text = [(str(i), " ".join(item)) for i, item in enumerate(items)], " ".join(
        text
    )
    n_words, spans, matched_ids = NgramMatcher(
        [(item_id, item.encode()) for item_id, item in items], ngram_size
    ).overlap(text.encode())
    matched_positions = {pos for start, end, _, _ in spans for pos in range(start, end)}
    assert (n_words, matched_positions, sorted(matched_ids)) == brute_force(
        text, items, ngram_size
    )


@pytest.mark.parametrize(
    "automaton_bytes", [200, 10**6], ids=["several automata", "one automaton"]
)
def test_counts_and_item_ids_match_brute_force(spark, automaton_bytes):
    rng = random.Random(0)
    passage = make_unique_words(rng, 30)
    filler = make_unique_words(rng, 248)
    items = [
        (9, passage[:20]),
        (10, passage[5:]),
        (11, ["É", "x"]),
        (None, ["lone"]),
        (11, ["É", "x"]),
        (12, []),
    ]
    items = [(item_id, " ".join(words)) for item_id, words in items] + [(13, None)]
    texts = [
        ", ".join(passage).upper(),
        " ".join(passage[:12]),
        " ".join(passage[:13] + filler[:247]),
        " ".join(passage[:13] + filler),
        "é x, but É-X and LONE",
        " ".join(filler * 400 + passage),
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (None, texts[0])]
    expected = [
        (
            doc_id,
            n_words,
            len(matched_positions),
            matched_ids,
            bool(matched_positions) and 20 * len(matched_positions) >= n_words,
        )
        for doc_id, text in rows
        for n_words, matched_positions, matched_ids in [brute_force(text, items, 13)]
    ]
    assert [row[-1] for row in expected[:6]] == [True, False, True, False, True, False]
    docs_df = with_clashing_columns(documents(spark, rows + rows[:2]), "n_hit")
    contamination_df = find_contamination(
        docs_df,
        literal_frame(spark, items, ITEM_SCHEMA),
        automaton_bytes=automaton_bytes,
    )
    assert_same_rows(contamination_df.drop("spans"), expected)


def test_drops_contaminated_documents_and_removes_remaining_matched_spans(spark):
    rng = random.Random(1)
    item = " ".join(make_unique_words(rng, 14))
    filler = "é " + " ".join(make_unique_words(rng, 400))
    clean_rows = [
        (3, filler),
        (3, filler),
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS, 4),
    ]
    matched_rows = [
        (1, f"{item}!"),
        (2, f"{filler} ({item.upper()}) {filler}\n{item}"),
        (None, item),
    ]
    docs_df = documents(spark, matched_rows + clean_rows)
    actual = decontaminate(
        with_clashing_columns(docs_df), literal_frame(spark, [(0, item)], ITEM_SCHEMA)
    ).collect()
    assert_same_rows(
        [row[:2] for row in actual], [(2, f"{filler} () {filler}\n"), *clean_rows]
    )
    assert_clashing_columns_survive(actual)


def test_handles_empty_tables(spark):
    docs_df = documents(spark, [(1, "a b")])
    items_df = literal_frame(spark, [(1, "a b")], ITEM_SCHEMA)
    assert_same_rows(decontaminate(docs_df, items_df.limit(0)), [(1, "a b")])
    assert decontaminate(docs_df.limit(0), items_df).isEmpty()
