"""Split a text into passages and encode each as a fixed-length feature vector."""

import math
import string

import numpy as np

from celltrail.llm.texts import hash_windows, hash_words

PASSAGE_WORDS = 64

_PUNCTUATION = (".", ",;:", "!?", "'\"()-", "#*$%&|<>=@_/")
# Bytes are counted by class. Unlisted bytes, including those of non-ASCII letters, form one extra class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *_PUNCTUATION,
)
_MAX_WORD_LENGTH = 16
_REPEAT_WINDOWS = (2, 8)
_WORD_BUCKETS = 64

# Surface features come first and need scaling. The rest are relative frequencies of hashed words.
NUM_SURFACE_FEATURES = (
    len(_BYTE_CLASSES) + 1 + _MAX_WORD_LENGTH + len(_REPEAT_WINDOWS) + 3
)
NUM_FEATURES = NUM_SURFACE_FEATURES + _WORD_BUCKETS

_CLASS_OF_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_BYTE_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ]
)


def encode_passages(text: bytes) -> np.ndarray:
    """Split a text evenly into passages and return a feature row for each, or one zero row if it has no words."""
    lines = [line.split() for line in text.split(b"\n")]
    words = [word for line in lines for word in line]
    if not words:
        return np.zeros((1, NUM_FEATURES), np.float32)
    num_passages = math.ceil(len(words) / PASSAGE_WORDS)
    passage_ids = np.arange(len(words)) * num_passages // len(words)
    passage_sizes = np.bincount(passage_ids)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    hashes = hash_words(words)

    def normalised_histograms(
        row_ids: np.ndarray, bin_ids: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_ids * num_bins + bin_ids, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)
        return counts / counts.sum(axis=1, keepdims=True)

    def word_fractions(word_indices: np.ndarray) -> np.ndarray:
        return (
            np.bincount(passage_ids[word_indices], minlength=num_passages)
            / passage_sizes
        )

    byte_classes = _CLASS_OF_BYTE.take(np.frombuffer(b"".join(words), np.uint8))
    features = [
        normalised_histograms(
            np.repeat(passage_ids, word_lengths), byte_classes, len(_BYTE_CLASSES) + 1
        ),
        normalised_histograms(
            passage_ids,
            np.minimum(word_lengths, _MAX_WORD_LENGTH) - 1,
            _MAX_WORD_LENGTH,
        ),
        *(
            word_fractions(_find_duplicate_indices(hash_windows(hashes, size)))
            for size in _REPEAT_WINDOWS
        ),
        word_fractions(_find_duplicate_indices(hashes + passage_ids.astype(np.uint64))),
        word_fractions(np.cumsum([len(line) for line in lines if line]) - 1),
        np.log(passage_sizes),
        normalised_histograms(
            passage_ids, (hashes % _WORD_BUCKETS).astype(np.int64), _WORD_BUCKETS
        ),
    ]
    return np.column_stack(features).astype(np.float32)


def _find_duplicate_indices(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of all hashes that occur more than once."""
    order = np.argsort(hashes)
    is_duplicate = np.zeros(len(hashes), bool)
    equals_next = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_duplicate[equals_next] = is_duplicate[equals_next + 1] = True
    return order[is_duplicate]
