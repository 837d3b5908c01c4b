"""Document quality classification using attention-based multiple-instance learning.

Each document is a bag of passages, with labels only at the document level. The model encodes every passage
(``passages``), learns attention weights (``attention``), and scores the weighted mean. A single low-quality
passage can therefore determine a long document's score, and the model can identify that passage.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, isnotnull, length, lit, xxhash64

from celltrail.llm import attention
from celltrail.llm.columns import with_fields
from celltrail.llm.passages import NUM_FEATURES, NUM_SURFACE_FEATURES, encode_passages
from celltrail.llm.sampling import sample_by_hash
from celltrail.llm.texts import map_texts
from celltrail.operators.frames import literal_frame
from celltrail.scratch import materialize_to_parquet

MAX_TRAINING_DOCUMENTS = 5000
MAX_TRAINING_PASSAGES = 100_000

# Prevents scaling from inflating features with near-zero variance in the training data.
_MIN_FEATURE_SCALE = 0.02
_SCORE_SCHEMA = (
    "score double, predicted int, n_passages int, top_passage int, top_attention double"
)


@dataclass(frozen=True)
class QualityModel:
    """An attention network and its feature scaling parameters."""

    centre: np.ndarray
    spread: np.ndarray
    network: attention.AttentionNetwork

    def scaled(self, passages: np.ndarray) -> np.ndarray:
        """Standardise passage features for input to the network."""
        return (passages - self.centre) / self.spread

    def score(self, text: bytes) -> tuple[float, int, int, int, float]:
        """Return the score, predicted class, passage count, and index and weight of the highest-attention passage."""
        passages = self.scaled(encode_passages(text))
        result = attention.forward(self.network, passages, np.array([len(passages)]))
        score = float(result.scores[0])
        return (
            score,
            int(score >= 0.5),
            len(passages),
            int(result.attention.argmax()),
            float(result.attention.max()),
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_passages: int = MAX_TRAINING_PASSAGES,
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict ``quality`` (0 or 1) from text alone, using ``labels`` joined on ``doc_id``.

    The model is fitted on whole documents sampled by hash, limited to ``max_documents`` documents and
    ``max_passages`` passages in total. Null labels and null or unknown ids are ignored, and conflicting labels
    are averaged. Without training data, the model scores every text 0.5.
    """
    bags, targets = _training_sample(docs, labels, max_documents, max_passages, seed)
    rng = np.random.default_rng(seed)
    mean = np.zeros(NUM_FEATURES, np.float32)
    scale = np.ones(NUM_FEATURES, np.float32)
    model = QualityModel(mean, scale, attention.init_network(NUM_FEATURES, rng))
    if bags:
        surface_features = np.concatenate(
            [bag[:, :NUM_SURFACE_FEATURES] for bag in bags]
        )
        mean[:NUM_SURFACE_FEATURES], scale[:NUM_SURFACE_FEATURES] = (
            surface_features.mean(axis=0),
            surface_features.std(axis=0) + _MIN_FEATURE_SCALE,
        )
        attention.train(
            model.network, [model.scaled(bag) for bag in bags], targets, rng
        )
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5), ``n_passages``, ``top_passage`` and ``top_attention``.

    Each row is scored independently from all passages of its text. Null or empty text counts as one empty passage.
    Existing columns with these names are replaced.
    """
    return with_fields(docs, map_texts(model.score, col("text"), _SCORE_SCHEMA))


def _training_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_passages: int, seed: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each sampled document's encoded passages and label. Ids are sampled first to avoid shuffling text."""
    doc_labels = (
        labels.filter(isnotnull("quality"))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .withColumn("lot", xxhash64(lit(seed), "doc_id"))
    )
    sampled_labels = sample_by_hash(doc_labels, col("lot"), max_documents)
    features = map_texts(
        lambda text: encode_passages(text).tobytes(), col("text"), "binary"
    )
    texts = docs.select("doc_id", "text").join(
        broadcast(materialize_to_parquet(sampled_labels, "labels")), "doc_id"
    )
    deduplicated = (
        texts.withColumn("bag", features)
        .groupBy("lot", "label")
        .agg(F.max("bag").alias("bag"))
    )
    encoded = materialize_to_parquet(deduplicated, "bags")

    selected_hashes = []
    remaining_bytes = max_passages * NUM_FEATURES * np.float32().itemsize
    for sample_hash, bag_bytes in sorted(
        encoded.select("lot", length("bag")).collect()
    ):
        if bag_bytes <= remaining_bytes:
            selected_hashes.append((sample_hash,))
            remaining_bytes -= bag_bytes
    selected_df = literal_frame(docs.sparkSession, selected_hashes, "lot long")
    sample = encoded.join(broadcast(selected_df), "lot").toArrow().sort_by("lot")
    bags = [
        np.frombuffer(bag.as_buffer(), np.float32).reshape(-1, NUM_FEATURES)
        for bag in sample["bag"]
    ]
    return bags, sample["label"].to_numpy()
