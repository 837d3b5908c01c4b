"""Tests for temperature mixing: exponent selection, source weights, and token budgets."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from celltrail.llm.mixing import (
    MixSettings,
    choose_exponent,
    mix_sources,
    source_weights,
)
from celltrail.operators.frames import literal_frame
from tests.helpers import assert_same_rows, executed_plan
from tests.llm.corpus import assert_clashing_columns_survive, with_clashing_columns

SCHEMA = "doc_id long, source string, text string"
SOURCES_BY_SIZE = {9000: 1, 400: 2, 200: 1}


def expected_weights(exponent):
    powers = [size**exponent for size in Counter(SOURCES_BY_SIZE).elements()]
    return [power / sum(powers) for power in powers]


def test_exponent_meets_entropy_target():
    weights = expected_weights(
        choose_exponent(SOURCES_BY_SIZE, 10_000, min_entropy=0.8, max_epochs=100)
    )
    assert -sum(
        weight * math.log(weight, len(weights)) for weight in weights
    ) == pytest.approx(0.8)
    assert (
        choose_exponent(SOURCES_BY_SIZE, 10_000, min_entropy=0.1, max_epochs=100) == 1
    )
    assert choose_exponent(
        SOURCES_BY_SIZE, 10_000, min_entropy=1, max_epochs=100
    ) == pytest.approx(0, abs=1e-6)


def test_max_epochs_overrides_entropy_target():
    weights = expected_weights(
        choose_exponent(SOURCES_BY_SIZE, 10_000, min_entropy=1, max_epochs=3)
    )
    assert weights[-1] * 10_000 == pytest.approx(3 * 200)
    with pytest.raises(ValueError, match="more than 3 epochs"):
        choose_exponent(SOURCES_BY_SIZE, 30_001, min_entropy=1, max_epochs=3)


def test_each_source_fills_token_budget_across_epochs(spark):
    rng = random.Random(0)
    sources = rng.choices(["web", "books", None], [30, 4, 1], k=2000)
    docs_df = literal_frame(
        spark,
        [(i, source, "w " * rng.randint(1, 20)) for i, source in enumerate(sources)],
        SCHEMA,
    )
    settings = MixSettings(min_entropy=0.99, max_epochs=3.5, block_tokens=100)
    budgets = {
        row.source: row.budget for row in source_weights(docs_df, settings).collect()
    }
    mixed_df = mix_sources(docs_df, settings)
    assert "Python" not in executed_plan(mixed_df)
    rows = sorted(mixed_df.collect(), key=lambda row: row.position)

    for source, budget in budgets.items():
        source_rows, sampled_tokens = [row for row in rows if row.source == source], 0
        for row in source_rows:
            assert row.position == pytest.approx(
                (sampled_tokens + row.n_tokens / 2) / budget
            )
            sampled_tokens += row.n_tokens
        assert abs(sampled_tokens - budget) <= 10
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)
    assert set(Counter(row.doc_id for row in rows if row.source is None).values()) == {
        3,
        4,
    }
    epoch0_ids, epoch1_ids = (
        [row.doc_id for row in rows if row.source is None and row.epoch == epoch]
        for epoch in (0, 1)
    )
    assert epoch0_ids != epoch1_ids and sorted(epoch0_ids) == sorted(epoch1_ids)
    assert_same_rows(mix_sources(docs_df.repartition(3), settings), rows)


def test_handles_edge_case_rows_in_balanced_sources(spark):
    long_text = "w " * 100_000
    nonempty_rows = [
        (1, "a", long_text),
        (1, "a", long_text),
        (None, None, long_text),
        (None, None, "v " * 100_000),
    ]
    docs_df = with_clashing_columns(
        literal_frame(spark, [*nonempty_rows, (2, "a", None), (3, "b", " ")], SCHEMA),
        "Epoch",
    )
    rows = mix_sources(docs_df).collect()
    assert_same_rows(
        [(*row[:3], row.epoch, row.weight) for row in rows],
        [(*row, 0, 0.5) for row in nonempty_rows],
    )
    assert_clashing_columns_survive(rows)


def test_corpus_without_tokens_returns_empty_mix(spark):
    assert mix_sources(
        literal_frame(spark, [(1, "a", "text")], SCHEMA), tokens=lit(0)
    ).isEmpty()
