"""Nearest-centroid language identification.

Each text is an L2-normalised TF-IDF vector of hashed character n-grams. Each language has several
centroids, fitted by spherical k-means, to cover different scripts and styles. A text is assigned the
language of the centroid with the highest cosine similarity, and is *rejected* if that similarity is too low.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from celltrail.llm.columns import with_fields
from celltrail.llm.texts import map_texts, utf8_texts
from celltrail.operators.frames import literal_frame

UNDETERMINED = "und"
LONGEST_NGRAM = 4
DIMENSION_BITS = 14
DIMENSIONS = 2**DIMENSION_BITS
CENTROIDS_PER_LANGUAGE = 6
SAMPLE_PER_LANGUAGE = 1000
KMEANS_ITERATIONS = 12
# Limits the size of the model, which is serialized with every task.
MAX_LANGUAGES = 512
# Reject a text whose cosine similarity is below this fraction of the median for its language and size.
MIN_MEDIAN_COSINE_RATIO = 0.7

_SIZE_BUCKETS = 8
_SAMPLING_HASH_RANGE = 2**40
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PREDICTION_SCHEMA = "lang_pred string, score double, margin double, rejected boolean"


class Language(NamedTuple):
    """A language's name and the median cosine similarity of its texts by distinct n-gram count."""

    name: str
    sizes: list[float]
    usual_cosines: list[float]


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid language classifier.

    ``centroids`` has one row per dimension and an equal number of columns per language, in ``languages`` order.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[Language]

    def predict(self, text: bytes) -> tuple[str, float, float, bool]:
        """Return the predicted language, cosine similarity, margin over the runner-up and rejection flag."""
        indices, weights = _tfidf_unit_vector(text, self.idf)
        if not len(indices) or not self.languages:
            return UNDETERMINED, 0.0, 0.0, True
        cosines = (
            (weights @ self.centroids.take(indices, axis=0))
            .reshape(len(self.languages), -1)
            .max(axis=1)
        )
        language = self.languages[cosines.argmax()]
        *_, second_best, best = 0.0, *np.sort(cosines).clip(0, 1).tolist()
        median_cosine = np.interp(len(indices), language.sizes, language.usual_cosines)
        return (
            language.name,
            best,
            best - second_best,
            bool(best < MIN_MEDIAN_COSINE_RATIO * median_cosine),
        )


def train_language_model(
    labelled_docs: DataFrame,
    num_centroids: int = CENTROIDS_PER_LANGUAGE,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with a null ``lang`` or no letters.

    Document frequencies are computed over all labelled texts. Each language's centroids are fitted in a
    single task on at most ``sample_per_language`` distinct texts, sampled by hash.
    """
    labelled_docs = labelled_docs.filter(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    ).select("lang", "text")
    sample_hash = pmod(xxhash64(lit(seed), "text"), lit(_SAMPLING_HASH_RANGE))
    counts = (
        labelled_docs.groupBy("lang")
        .agg(count("*"), count_distinct(sample_hash))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    idf = _compute_idf(labelled_docs, sum(num_rows for _, num_rows, _ in counts))

    def fit_group(sample: pa.Table) -> pa.Table:
        texts = sample.sort_by("lot")["text"][:sample_per_language]
        params = _fit_language(texts, idf, num_centroids, np.random.default_rng(seed))
        return pa.table(
            [sample["lang"][:1], *([param] for param in params)],
            ["lang", "centroids", "sizes", "cosines"],
        )

    cutoffs = [
        (lang, sample_per_language / num_texts * _SAMPLING_HASH_RANGE)
        for lang, _, num_texts in counts
    ]
    fitted = (
        labelled_docs.join(
            broadcast(
                literal_frame(
                    labelled_docs.sparkSession, cutoffs, "lang string, cut double"
                )
            ),
            "lang",
        )
        .filter(sample_hash < col("cut"))
        .select("lang", "text", sample_hash.alias("lot"))
        .distinct()
        .groupBy("lang")
        .applyInArrow(
            fit_group,
            "lang string, centroids array<float>, sizes array<double>, cosines array<double>",
        )
        .toArrow()
        .sort_by("lang")
    )
    centroids = (
        fitted["centroids"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, DIMENSIONS)
    )
    languages = [
        Language(*row.values()) for row in fitted.drop_columns("centroids").to_pylist()
    ]
    return LanguageModel(idf, np.ascontiguousarray(centroids.T), languages)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity), ``margin`` over the runner-up, and ``rejected``.

    Rejected texts still get their nearest language, with ties broken alphabetically. Null texts, texts with
    no letters, and all texts scored by an empty model are labelled ``und`` with score 0 and rejected.
    Each row is classified independently from its full text. Existing columns with these names are replaced.
    """
    return with_fields(docs, map_texts(model.predict, col("text"), _PREDICTION_SCHEMA))


def _ngram_counts(text: bytes) -> np.ndarray:
    """Count hashed n-grams after lowercasing the text and collapsing each run of non-letters to one space."""
    code_points = np.frombuffer(
        f" {text.decode(errors='replace').lower()} ".encode("utf-32-le"), np.uint32
    )
    is_letter = (code_points >= ord("a")) & (code_points <= ord("z"))
    non_ascii_indices = np.flatnonzero(code_points > 127)
    is_letter[non_ascii_indices] = np.char.isalpha(
        code_points[non_ascii_indices].view("U1")
    )
    if not is_letter.any():
        return np.zeros(DIMENSIONS, np.int64)
    characters = np.where(is_letter, code_points, ord(" "))[
        is_letter | np.append(True, is_letter[:-1])
    ]
    ngram_hashes = [characters * _HASH_MULTIPLIER]
    for offset in range(1, LONGEST_NGRAM):
        ngram_hashes.append(
            (ngram_hashes[-1][:-1] + characters[offset:]) * _HASH_MULTIPLIER
        )
    return np.bincount(
        np.concatenate(ngram_hashes) >> (32 - DIMENSION_BITS), minlength=DIMENSIONS
    )


def _tfidf_unit_vector(text: bytes, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts = _ngram_counts(text)
    indices = np.flatnonzero(counts > 0)
    weights = (1 + np.log(counts[indices].astype(np.float32))) * idf[indices]
    return indices, weights / np.sqrt(weights @ weights)


def _compute_idf(labelled_docs: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(DIMENSIONS, np.int32)
        for batch in batches:
            for text in utf8_texts(batch["text"]):
                frequencies += _ngram_counts(text) > 0
        yield pa.record_batch(
            {
                "dimension": np.flatnonzero(frequencies),
                "texts": frequencies[frequencies > 0],
            }
        )

    totals = (
        labelled_docs.select("text")
        .mapInArrow(count_doc_frequencies, "dimension long, texts int")
        .groupBy("dimension")
        .sum("texts")
    )
    indices, doc_counts = (column.to_numpy() for column in totals.toArrow().columns)
    frequencies = np.bincount(indices, doc_counts, DIMENSIONS)
    return (1 + np.log((1 + num_docs) / (1 + frequencies))).astype(np.float32)


def _fit_language(
    texts: pa.ChunkedArray,
    idf: np.ndarray,
    num_centroids: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, list[float], list[float]]:
    """Fit spherical k-means from a random initial assignment.

    Return the flattened centroids, and the median size and cosine similarity of each size bucket.
    """
    vectors = np.zeros((len(texts), DIMENSIONS), np.float32)
    for vector, text in zip(vectors, utf8_texts(texts), strict=True):
        indices, weights = _tfidf_unit_vector(text, idf)
        vector[indices] = weights

    assignments = rng.permutation(len(vectors)) % num_centroids
    for _ in range(KMEANS_ITERATIONS):
        membership = assignments == np.arange(num_centroids)[:, None]
        # An empty cluster falls back to the centroid of the whole language.
        membership[~membership.any(axis=1)] = True
        sums = membership.astype(np.float32) @ vectors
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        assignments = (vectors @ centroids.T).argmax(axis=1)

    # Use leave-one-out similarity as the baseline, since a text's similarity to its own centroid is inflated.
    vector_sum = vectors.sum(axis=0)
    dot_products = vectors @ vector_sum
    cosines = (dot_products - 1) / np.sqrt(
        np.maximum(vector_sum @ vector_sum - 2 * dot_products + 1, 1)
    )
    sizes = np.count_nonzero(vectors, axis=1)
    buckets = np.array_split(np.argsort(sizes), min(_SIZE_BUCKETS, len(sizes)))
    medians = (
        [0.0, *(float(np.median(values[bucket])) for bucket in buckets)]
        for values in (sizes, cosines)
    )
    return centroids.ravel(), *medians
