"""Binary quantization for unbiased cosine similarity estimation (RaBitQ; Gao and Long, SIGMOD 2024).

A unit vector is randomly rotated and encoded as the sign of each coordinate. The stored correction factor is
the inner product of the vector with its own code; dividing by it makes the code's inner product with any query
vector an unbiased estimate of their cosine similarity. For use as a query, each vector is also quantized to four
bits per coordinate by stochastic rounding, which is unbiased too. Both errors have known sub-Gaussian tail bounds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Low-dimensional vectors are rotated into a larger space, because the error decreases with code length.
MIN_CODE_BITS = 128
MAX_QUANTIZATION_LEVEL = 15


def code_bits(dimensions: int) -> int:
    """Return the code length in bits for vectors of the given dimensionality."""
    return max(-(-dimensions // 64) * 64, MIN_CODE_BITS)


def record_dtype(dimensions: int) -> np.dtype:
    """Return the dtype of a code: sign bits, correction factor, and quantized levels with their offset and step."""
    bits = code_bits(dimensions)
    scalars = [(name, "<f4") for name in ("factor", "low", "step")]
    return np.dtype([("signs", "u1", bits // 8), ("levels", "u1", bits // 2), *scalars])


class Quantizer:
    """Encodes unit vectors of a fixed dimensionality. The same seed gives the same rotation in every task."""

    def __init__(self, dimensions: int, seed: int):
        rng = np.random.default_rng([seed, dimensions])
        q, r = np.linalg.qr(rng.standard_normal((code_bits(dimensions), dimensions)))
        self._rotation = (q * np.sign(np.diag(r))).T
        self._dither = rng.random(code_bits(dimensions))

    def __call__(self, unit_vectors: np.ndarray) -> np.ndarray:
        rotated = unit_vectors @ self._rotation
        low = rotated.min(axis=1, keepdims=True)
        step = np.maximum(
            np.ptp(rotated, axis=1, keepdims=True) / MAX_QUANTIZATION_LEVEL, 1e-12
        )
        levels = np.minimum(
            (rotated - low) / step + self._dither, MAX_QUANTIZATION_LEVEL
        ).astype(np.uint8)
        records = np.empty(len(unit_vectors), record_dtype(unit_vectors.shape[1]))
        records["signs"] = np.packbits(rotated >= 0, axis=1)
        records["factor"] = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
        records["levels"] = levels[:, 0::2] << 4 | levels[:, 1::2]
        records["low"], records["step"] = low[:, 0], step[:, 0]
        return records


def estimate_cosines(codes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Estimate the cosine similarity between each stored code and each query code."""
    signs = np.unpackbits(codes["signs"], axis=1).astype(np.float32) * 2 - 1
    levels = np.stack(
        [queries["levels"] >> 4, queries["levels"] & MAX_QUANTIZATION_LEVEL], axis=2
    ).reshape(-1, signs.shape[1])
    dequantized = queries["low"][:, None] + queries["step"][:, None] * levels
    return (
        signs / (codes["factor"][:, None] * math.sqrt(signs.shape[1])) @ dequantized.T
    )


def error_bounds(
    codes: np.ndarray, queries: np.ndarray, cosine: float, sigmas: float
) -> np.ndarray:
    """Return each stored code's bound on underestimation for a query at the given cosine similarity.

    The bound fails with probability at most about exp(-sigmas^2 / 2), and is tighter at higher similarities.
    """
    bits = 8 * codes["signs"].shape[1]
    factor = codes["factor"]
    sign_variance = (1 - cosine**2) * np.maximum(1 - factor**2, 0) / (bits - 1)
    rounding_variance = (queries["step"].max(initial=0) / 2) ** 2
    return sigmas * np.sqrt(sign_variance + rounding_variance) / factor


@dataclass(frozen=True)
class LshBanding:
    """LSH banding: two vectors are a candidate pair only if their codes match on all sampled bits of some band."""

    bits: int
    bands: int
    seed: int

    @classmethod
    def for_recall(
        cls, bits: int, cosine: float, recall: float, seed: int
    ) -> LshBanding:
        """Choose the fewest bands that reach the target recall for pairs at the given cosine similarity."""
        flip_prob = math.acos(cosine) / math.pi
        length = MIN_CODE_BITS
        hamming_pmf = np.array(
            [
                math.comb(length, n) * flip_prob**n * (1 - flip_prob) ** (length - n)
                for n in range(length + 1)
            ]
        )
        miss_probs = np.array(
            [
                1 - math.comb(length - n, bits) / math.comb(length, bits)
                for n in range(length + 1)
            ]
        )
        bands = 1
        while hamming_pmf @ miss_probs**bands > 1 - recall:
            bands += 1
        return cls(bits, bands, seed)

    def keys(self, records: np.ndarray) -> np.ndarray:
        """Return the bucket key of each code in each band."""
        signs = np.unpackbits(records["signs"], axis=1)
        bit_indices = (
            np.random.default_rng(self.seed)
            .random((self.bands, signs.shape[1]))
            .argsort(axis=1)[:, : self.bits]
        )
        return signs[:, bit_indices] @ (1 << np.arange(self.bits))
