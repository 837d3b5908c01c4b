"""Tests for the quality classifier's gradients and its accuracy on held-out documents."""

import random

import numpy as np
import pytest

from celltrail.llm import attention
from celltrail.llm.passages import PASSAGE_WORDS
from celltrail.llm.quality_model import score_quality, train_quality_model
from celltrail.operators.frames import literal_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    documents,
    make_prose,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def make_corrupted_prose(rng, n_passages, at):
    """Generate prose with the passage at index ``at`` corrupted, or clean prose if ``at`` is None."""
    passages = [make_prose(rng, PASSAGE_WORDS) for _ in range(n_passages)]
    return " ".join(
        passage.upper().replace(" ", "$$ ") if i == at else passage
        for i, passage in enumerate(passages)
    )


def make_labelled_texts(rng, count):
    sizes = [rng.randint(1, 12) for _ in range(count)]
    return [
        (i % 2, make_corrupted_prose(rng, size, None if i % 2 else rng.randrange(size)))
        for i, size in enumerate(sizes)
    ]


@pytest.fixture(scope="module")
def model(spark):
    examples = make_labelled_texts(random.Random(0), 200)
    docs = [(doc_id, text) for doc_id, (_, text) in enumerate(examples)]
    labels = [(doc_id, label) for doc_id, (label, _) in enumerate(examples)]
    edge_case_docs = [docs[0], (None, "no id"), (500, None)]
    edge_case_labels = [labels[0], (1, None), (None, 1), (500, 0), (999, 1)]
    return train_quality_model(
        documents(spark, docs + edge_case_docs),
        literal_frame(spark, labels + edge_case_labels, LABEL_SCHEMA),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = attention.AttentionNetwork(
        *(
            rng.normal(0, 0.5, weights.shape)
            for weights in attention.init_network(5, rng)
        )
    )
    instances = rng.normal(size=(9, 5))
    sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])

    def compute_loss():
        scores = attention.forward(network, instances, sizes).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for weights, gradient in zip(
        network, attention.gradients(network, instances, sizes, labels), strict=True
    ):
        baseline_loss = compute_loss()
        perturbation = rng.normal(0, 1e-7, weights.shape)
        weights += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=1e-14
        )
        weights -= perturbation


def test_classifies_held_out_documents(model):
    held_out = make_labelled_texts(random.Random(1), 200)
    assert (
        np.mean([model.score(text.encode())[1] == label for label, text in held_out])
        >= 0.97
    )


def test_attention_finds_corrupted_passage_at_end_of_long_document(model):
    _, predicted, n_passages, top_passage, _ = model.score(
        make_corrupted_prose(random.Random(2), 30, at=29).encode()
    )
    assert (predicted, n_passages, top_passage) == (0, 30, 29)


def test_scores_edge_case_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, "one", make_prose(random.Random(3), 64_000)]
    docs_df = with_clashing_columns(
        documents(spark, [(None, text) for text in texts]), "Score"
    )
    rows = score_quality(docs_df, model).collect()
    assert [row.n_passages for row in rows] == [1] * (len(texts) - 1) + [1000]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert rows[0].score == rows[1].score
    assert_clashing_columns_survive(rows)


@pytest.mark.parametrize("bound", [{"max_documents": 0}, {"max_passages": 1}])
def test_empty_training_set_yields_neutral_score(spark, bound):
    docs_df = documents(spark, [(1, make_prose(random.Random(0), 100))])
    untrained_model = train_quality_model(
        docs_df, literal_frame(spark, [(1, 0)], LABEL_SCHEMA), **bound
    )
    assert score_quality(docs_df, untrained_model).first().score == 0.5
    assert score_quality(docs_df.limit(0), untrained_model).isEmpty()
