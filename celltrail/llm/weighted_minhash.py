"""Improved consistent weighted sampling (Ioffe, 2010) for estimating weighted Jaccard similarity."""

import numpy as np

_ELEMENTS_PER_BATCH = 128
_FRACTION_BITS = 23
_BITS_OF_ONE = np.float32(1).view(np.uint32)


class WeightedMinHashSampler:
    """Samples weighted sets so that the collision probability equals their weighted Jaccard similarity."""

    def __init__(self, num_samples: int, seed: int):
        # Each sample needs four uniform variates per element, generated by multiply-shift hashing the element.
        self._multipliers = (
            np.random.default_rng(seed).integers(
                2**32, size=(4, 1, num_samples), dtype=np.uint32
            )
            | 1
        )
        self._samples = np.arange(num_samples)

    def sample(
        self, elements: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each sample's selected index into the 64-bit ``elements`` and its quantised log weight."""
        min_log_a = np.full(len(self._samples), np.inf, np.float32)
        indices, levels = np.zeros((2, len(self._samples)), np.int64)
        log_weights = np.log(weights).astype(np.float32)
        for start in range(0, len(elements), _ELEMENTS_PER_BATCH):
            batch = slice(start, start + _ELEMENTS_PER_BATCH)
            r, c, beta = self._draws(elements[batch])
            batch_levels = np.floor(log_weights[batch, None] / r + beta)
            log_a = np.log(c) - r * (batch_levels - beta + 1)
            argmin = (log_a.argmin(axis=0), self._samples)
            is_new_min = log_a[argmin] < min_log_a
            min_log_a[is_new_min] = log_a[argmin][is_new_min]
            indices[is_new_min] = start + argmin[0][is_new_min]
            levels[is_new_min] = batch_levels[argmin][is_new_min]
        return indices, levels

    def _draws(self, elements: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Generate the paper's Gamma(2, 1) variates ``r`` and ``c`` and uniform ``beta`` per element and sample.

        For i.i.d. exponential X and Y, X / (X + Y) is uniform and independent of X + Y.
        """
        bits = (
            self._multipliers * (elements ^ elements >> 32).astype(np.uint32)[:, None]
        )
        # Convert in place: map the top bits to a float in [1, 2), shift it into (0, 1), then take -log.
        bits >>= 32 - _FRACTION_BITS
        bits |= _BITS_OF_ONE
        exponential = bits.view(np.float32)
        exponential -= 1 - 2.0 ** -(_FRACTION_BITS + 1)
        np.negative(np.log(exponential, out=exponential), out=exponential)
        r = exponential[0] + exponential[1]
        return r, exponential[2] + exponential[3], exponential[0] / r


def intersection_weight(
    left: np.ndarray,
    left_weights: np.ndarray,
    right: np.ndarray,
    right_weights: np.ndarray,
) -> float:
    """Return the weighted Jaccard numerator: the sum of the minimum weight of each shared element."""
    _, left_indices, right_indices = np.intersect1d(
        left, right, assume_unique=True, return_indices=True
    )
    return float(
        np.minimum(left_weights[left_indices], right_weights[right_indices]).sum()
    )
