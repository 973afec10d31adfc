"""Binary quantization of unit vectors, with unbiased inner product estimates and error bounds.

Implements RaBitQ (Gao and Long, SIGMOD 2024). A vector is zero-padded and randomly rotated. Its
*code* holds the sign bits of the result, and its correction *factor* is the inner product of the
vector with its own code. The inner product of a code with a query vector, divided by that factor,
is an unbiased estimate of the true inner product. Queries are quantized to four bits by stochastic
rounding, so the estimate needs only popcounts.
"""

import math
from typing import NamedTuple

import numpy as np

WORD_BITS = 64
MIN_WORDS = 8

_LEVEL_BITS = 4


class Rounded(NamedTuple):
    """Rotated vectors quantized as ``low + step * level``, with the levels stored as bit planes."""

    planes: np.ndarray
    low: np.ndarray
    step: np.ndarray
    total: np.ndarray

    def take(self, indices: np.ndarray) -> "Rounded":
        return Rounded(*(field[indices] for field in self))


class Quantizer:
    """RaBitQ quantizer for vectors of dimension ``size``. Size and seed determine the rotation."""

    def __init__(self, size: int, seed: int):
        self.n_bits = WORD_BITS * max(MIN_WORDS, math.ceil(size / WORD_BITS))
        rng = np.random.default_rng([seed, size])
        q, r = np.linalg.qr(rng.standard_normal((self.n_bits, size)))
        self._rotation = (q * np.sign(np.diag(r))).T
        self._dither = rng.random(self.n_bits)

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the binary codes, as rows of 64-bit words, and their correction factors."""
        rotated = unit_vectors @ self._rotation
        return _pack_bits(rotated > 0), np.abs(rotated).sum(axis=1) / math.sqrt(
            self.n_bits
        )

    def round(self, unit_vectors: np.ndarray) -> Rounded:
        """Rotate and scalar-quantize query vectors for comparison with binary codes."""
        rotated = unit_vectors @ self._rotation
        low = rotated.min(axis=1)
        step = (rotated.max(axis=1) - low) / (2**_LEVEL_BITS - 1)
        levels = ((rotated - low[:, None]) / step[:, None] + self._dither).astype(
            np.uint8
        )
        planes = np.stack(
            [_pack_bits(levels >> bit & 1) for bit in range(_LEVEL_BITS)], axis=1
        )
        return Rounded(planes, low, step, self.n_bits * low + step * levels.sum(axis=1))

    def estimate(
        self, codes: np.ndarray, factors: np.ndarray, queries: Rounded
    ) -> np.ndarray:
        """Estimate the inner product of each encoded vector with the query in the same row."""
        popcounts = np.bitwise_count(codes[:, None] & queries.planes).sum(axis=2)
        level_sums = popcounts @ 2.0 ** np.arange(_LEVEL_BITS)
        masked_sums = (
            queries.low * np.bitwise_count(codes).sum(axis=1)
            + queries.step * level_sums
        )
        return (2 * masked_sums - queries.total) / math.sqrt(self.n_bits) / factors

    def deviation(
        self, factors: np.ndarray, queries: Rounded, min_cosine: float
    ) -> np.ndarray:
        """Bound the standard error of ``estimate`` for pairs with similarity >= ``min_cosine``."""
        code_variance = (
            (1 - max(min_cosine, 0) ** 2) * (1 - factors**2) / (self.n_bits - 1)
        )
        return np.sqrt(code_variance + queries.step**2 / 4) / factors


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)
