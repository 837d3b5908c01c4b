"""Tests comparing quality rules with a pure-Python reference. The low-quality texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from celltrail.llm.quality_rules import Rule, apply_rules, filter_by_quality
from tests.helpers import assert_same_rows, executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    documents,
    make_unique_words,
    make_prose,
    with_clashing_columns,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "😀# ", "a\n", "a\r\n", "\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "a " * 9,
        f"{make_prose(rng, 40_000)}\n" * 2,
    ]
    result_df = apply_rules(
        with_clashing_columns(
            documents(spark, [(None, text) for text in texts]), "n_words", "Kept"
        )
    )
    assert_same_rows(
        result_df.select("text", *COUNT_COLUMNS),
        [(text, *brute_force(text or "")) for text in texts],
    )


def test_each_rule_rejects_violating_text(spark):
    rng = random.Random(0)
    repeated = make_prose(rng, 15)
    cases = [
        (make_prose(rng, 20), []),
        (make_prose(rng, 19), ["words"]),
        (None, ["words"]),
        ("", ["words"]),
        (
            " ".join(word * 2 for word in make_unique_words(rng, 30)),
            ["mean_word_length"],
        ),
        (make_prose(rng, 30) + "####", ["symbols_per_word"]),
        (make_prose(rng, 60).upper(), ["capital_share"]),
        (" ".join(make_unique_words(rng, 50)), ["stop_word_share"]),
        (f"{repeated} x {make_prose(rng, 68)} y {repeated}", []),
        (f"{repeated} x {make_prose(rng, 67)} y {repeated}", ["repeated_word_share"]),
        (make_prose(rng, 40) + "\nhome" * 4, ["duplicate_line_share"]),
        (
            "\n".join(f"- {make_prose(rng, 10)}" for _ in range(4)),
            ["bullet_line_share"],
        ),
        (
            "\n".join(f"{make_prose(rng, 10)}..." for _ in range(4)),
            ["ellipsis_line_share"],
        ),
    ]
    result_df = apply_rules(documents(spark, enumerate(text for text, _ in cases)))
    assert_same_rows(
        result_df.select("text", "failed_rules", "kept"),
        [(*case, not case[1]) for case in cases],
    )


def test_custom_rules_filter_without_shuffle_or_python_udf(spark):
    docs_df = with_clashing_columns(
        documents(spark, [(1, "Och x"), (1, "Och x"), (2, "x y"), (3, None)]), "kept"
    )
    filtered_df = filter_by_quality(
        docs_df, [Rule("stop_word_share", at_least=0.5)], stop_words=["och"]
    )
    assert not re.search("Exchange|Python", executed_plan(filtered_df))
    assert_same_rows(
        filtered_df.select("doc_id", "kept"), [(1, "kept"), (1, "kept"), (3, "kept")]
    )
    assert_clashing_columns_survive(filtered_df.collect())
    assert filter_by_quality(docs_df, rules=[]).count() == 4
    assert filter_by_quality(docs_df.limit(0)).isEmpty()


def test_unknown_signal_raises():
    with pytest.raises(ValueError, match="unknown signal"):
        Rule("beauty", at_least=1)
