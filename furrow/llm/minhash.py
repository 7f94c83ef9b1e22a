"""Word shingling, MinHash signatures and document comparison within a tile."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, cached_property

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from furrow.llm.forests import union_sets

# Odd multipliers for bit mixing (Fibonacci hashing): 2^64 and 2^32 divided by the golden ratio.
_HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_32 = np.uint32(0x9E3779B1)
_SHINGLE_BATCH_SIZE = 512
# Prune a pair on estimated similarity only if it is over this many standard deviations below the threshold.
_DEVIATIONS = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and matching logic for near-duplicate detection.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text's shingle set contains its
    distinct sequences of ``shingle_words`` words, or all its words as one shingle if it has fewer. Two
    sets match if their Jaccard similarity is at least ``threshold``. With the default ``bands`` and
    ``band_rows``, the false negative rate is 6 in a million at a similarity of exactly 0.8, and less
    than 1 in a hundred million at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_rows: int = 6
    seed: int = 0

    @property
    def band_bytes(self) -> int:
        return 2 * self.band_rows

    def shingles(self, text: str) -> np.ndarray:
        """Return the text's distinct shingles as sorted 64-bit hashes."""
        words = text.encode().lower().split()
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        shingles = hashes
        for offset in range(1, min(self.shingle_words, len(words))):
            shingles = shingles[:-1] * _HASH_MULTIPLIER_64
            shingles ^= shingles >> np.uint64(32)
            shingles += hashes[offset:]
        shingles.sort()
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum of ``a * x + b`` modulo 2^32 for each hash function, rehashed to 16 bits."""
        multipliers, offsets = self._hash_functions
        keys = (shingles >> np.uint64(32)).astype(np.uint32)
        min_hashes = np.full_like(multipliers, np.iinfo(np.uint32).max)
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            values = np.multiply.outer(
                keys[start : start + _SHINGLE_BATCH_SIZE], multipliers
            )
            values += offsets
            np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
        return (min_hashes * _HASH_MULTIPLIER_32 >> 16).astype("<u2")

    def sketch(self, texts: list[str]) -> list[Sequence]:
        """Return the size, 128-bit digest and MinHash signature of each text's shingle set."""
        shingle_sets = [self.shingles(text) for text in texts]
        return [
            [len(shingles) for shingles in shingle_sets],
            [xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
            [self.signature(shingles).tobytes() for shingles in shingle_sets],
        ]

    def link(
        self,
        texts: list[str],
        signatures: list[bytes],
        left: np.ndarray,
        right: np.ndarray,
        roots: np.ndarray,
    ) -> None:
        """Union each row in ``left`` with the later rows in ``right`` that it matches, updating ``roots`` in place.

        Rows that are already connected are skipped. The rest are prefiltered by signature before
        their full shingle sets are built and compared.
        """
        min_hashes = np.frombuffer(b"".join(signatures), "<u2").reshape(
            len(signatures), -1
        )
        get_shingles = cache(lambda row: self.shingles(texts[row]))
        for row in left.tolist():
            candidates = right[(right > row) & (roots[right] != roots[row])]
            if len(candidates):
                candidates = candidates[
                    self._promising(min_hashes[candidates] == min_hashes[row])
                ]
            if len(candidates):
                candidates = candidates[
                    self._similar(
                        get_shingles(row), list(map(get_shingles, candidates.tolist()))
                    )
                ]
                union_sets(roots, np.full_like(candidates, row), candidates)

    def _promising(self, hash_matches: np.ndarray) -> np.ndarray:
        """Return a mask of rows with a fully matching band and an estimated similarity near or above the threshold."""
        n_hashes = hash_matches.shape[1]
        std_dev = (n_hashes * self.threshold * (1 - self.threshold)) ** 0.5
        mask = (
            np.count_nonzero(hash_matches, axis=1)
            >= n_hashes * self.threshold - _DEVIATIONS * std_dev
        )
        mask[mask] = (
            hash_matches[mask]
            .reshape(-1, self.bands, self.band_rows)
            .all(axis=2)
            .any(axis=1)
        )
        return mask

    def _similar(
        self, shingles: np.ndarray, candidates: list[np.ndarray]
    ) -> np.ndarray:
        """Return a mask of candidates that meet the Jaccard threshold with ``shingles``, using integer arithmetic."""
        sizes = np.fromiter(map(len, candidates), np.int64)
        candidate_shingles = np.concatenate(candidates)
        is_shared = (
            shingles.take(np.searchsorted(shingles, candidate_shingles), mode="clip")
            == candidate_shingles
        )
        n_shared = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
        return self._ratio.denominator * n_shared >= self._ratio.numerator * (
            len(shingles) + sizes - n_shared
        )

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    @cached_property
    def _hash_functions(self) -> tuple[np.ndarray, np.ndarray]:
        shape = (2, self.bands * self.band_rows)
        multipliers, offsets = np.random.default_rng(self.seed).integers(
            1 << 32, size=shape, dtype=np.uint32
        )
        return multipliers | 1, offsets
