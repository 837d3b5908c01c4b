"""Executor-side helpers for reading and hashing text."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_TEXTS_PER_BATCH = 128
_BYTES_PER_BATCH = 2**17
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

MAX_WINDOW = 1024
_WINDOW_MULTIPLIERS = np.array(
    [xxhash.xxh3_64_intdigest(b"", seed) | 1 for seed in range(MAX_WINDOW)], np.uint64
)


def utf8_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes (empty for null), copying from the Arrow batch in small chunks."""
    encoded = texts.cast(pa.large_binary())
    for start in range(0, len(encoded), _TEXTS_PER_BATCH):
        for text in encoded.slice(start, _TEXTS_PER_BATCH).to_pylist():
            yield text or b""


def map_texts(
    func: Callable[[bytes], object], text_col: Column, result_type: str
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each value in ``text_col`` using an Arrow UDF."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text) for text in utf8_texts(texts)], arrow_type)

    return arrow_udf(map_batch, spark_type)(text_col)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_words_of_texts(texts: Iterable[bytes]) -> Iterator[np.ndarray]:
    """Yield the 64-bit word hashes of each text. Batches are vectorised to avoid a Python object per word."""
    batch, batch_bytes = [], 0
    for text in texts:
        batch.append(text)
        batch_bytes += len(text)
        if batch_bytes >= _BYTES_PER_BATCH:
            yield from _hash_group(batch)
            batch, batch_bytes = [], 0
    yield from _hash_group(batch)


def hash_windows(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash per sliding window of ``size`` words, or an empty array if there are too few words."""
    if not 0 < size <= len(word_hashes):
        return word_hashes[:0]
    return np.correlate(word_hashes, _WINDOW_MULTIPLIERS[:size])


def validate_window_size(size: int) -> None:
    """Raise ``ValueError`` if ``size`` is outside the range that ``hash_windows`` supports."""
    if not 0 < size <= MAX_WINDOW:
        raise ValueError(f"a window has 1 to {MAX_WINDOW} words, not {size}")


def _hash_group(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Hash the words in a batch of texts.

    Words of up to 16 bytes are fully identified by their length and their first and last eight bytes.
    """
    joined = b" ".join([b" " * 7, *texts, b" " * 7])
    byte_values = np.frombuffer(joined, np.uint8)
    is_space = (byte_values == ord(" ")) | (
        (byte_values >= ord("\t")) & (byte_values <= ord("\r"))
    )
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    lengths = ends - starts
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)
    prefixes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    suffixes = uint64_view[ends - 8] * (lengths > 8)
    hashes = _splitmix64_finalise(
        _splitmix64_finalise(prefixes) ^ suffixes
    ) ^ _splitmix64_finalise(lengths.astype(np.uint64))
    long_indices = np.flatnonzero(lengths > 16)
    hashes[long_indices] = hash_words(
        [
            joined[start:end]
            for start, end in boundaries.reshape(-1, 2)[long_indices].tolist()
        ]
    )
    return np.split(
        hashes,
        np.searchsorted(starts, 8 + np.cumsum([len(text) + 1 for text in texts])),
    )[:-1]


def _splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to each value."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
