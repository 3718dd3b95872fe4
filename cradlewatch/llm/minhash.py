"""Compute MinHash signatures and compare a size-bounded block of documents within one task.

Candidates are verified sequentially, as in BayesLSH-Lite (Satuluri and Parthasarathy, 2012).
Signatures are compared one batch of hashes at a time, and a pair is pruned as soon as the posterior
probability that it meets the threshold falls below the miss probability. Pairs that pass every
batch are verified by exact Jaccard similarity on their unhashed shingles.
"""

import math
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import numpy as np
import xxhash

# Each band is four 16-bit hashes packed into one 64-bit integer.
_HASHES_PER_BAND = 4
_HASH_BATCH_SIZE = 32
_SHINGLE_BATCH_SIZE = 512
# The 64-bit golden ratio constant, an odd multiplier with good bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Documents match if their Jaccard similarity reaches ``percent``.

    ``miss_probability`` is the false negative rate allowed at each step that prunes a pair without
    an exact comparison. It applies to pairs exactly at the threshold; more similar pairs are far
    less likely to be missed.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 64
    miss_probability: float = 1e-6
    seed: int = 0

    def shared_bands(self) -> int:
        """Return the minimum number of bands a pair must share to be a candidate."""
        min_bands = self._quantile(self.bands, (self.percent / 100) ** _HASHES_PER_BAND)
        if not min_bands:
            raise ValueError(
                "These bands are too few for this threshold and miss probability"
            )
        return min_bands

    def matches_needed(self, n_hashes: int) -> int:
        """Return the minimum matches in ``n_hashes`` that keep a pair from being pruned.

        Under a uniform prior the similarity has a Beta(m + 1, n - m + 1) posterior, whose mass
        above the threshold t equals P(Binomial(n + 1, t) <= m). That mass must be at least
        ``miss_probability``.
        """
        return min(self._quantile(n_hashes + 1, self.percent / 100), n_hashes)

    def _quantile(self, n_trials: int, p: float) -> int:
        pmf = (
            math.comb(n_trials, k) * p**k * (1 - p) ** (n_trials - k)
            for k in range(n_trials)
        )
        return bisect_left(list(accumulate(pmf)), self.miss_probability)


def shingles(text: bytes, size: int) -> set[bytes]:
    """Return the distinct ``size``-word shingles. Shorter non-empty text yields one shingle."""
    words = text.lower().split()
    shifted = (words[i:] for i in range(min(size, len(words))))
    return set(map(b" ".join, zip(*shifted, strict=False)))


def hash_shingles(text: bytes, size: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of the text's distinct ``shingles``."""
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    size = min(size, len(words))
    hashes = np.zeros(len(words) - size + bool(words), np.uint64)
    for offset in range(size):
        hashes = (
            hashes + word_hashes[offset : offset + len(hashes)]
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    hashes.sort()
    return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))


def make_signature_fn(
    similarity: SimilarityConfig,
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that maps shingle hashes to a MinHash signature, one integer per band."""
    hash_indices = range(similarity.bands * _HASHES_PER_BAND)
    odd_multipliers = [
        xxhash.xxh32_intdigest(b"%d" % i, similarity.seed) | 1 for i in hash_indices
    ]
    permutations = np.array(odd_multipliers, np.uint32)

    def compute_signature(hashes: np.ndarray) -> np.ndarray:
        min_hashes = np.full(len(permutations), 2**32 - 1, np.uint32)
        column = hashes.astype(np.uint32)[:, None] | 1
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            min_hashes = np.minimum(
                min_hashes,
                (column[start : start + _SHINGLE_BATCH_SIZE] * permutations).min(0),
            )
        return (min_hashes * _HASH_MULTIPLIER >> 48).astype("<u2").view("<i8")

    return compute_signature


class Verifier:
    def __init__(self, similarity: SimilarityConfig):
        self._similarity = similarity
        self._shared_bands = similarity.shared_bands()
        batch_ends = range(
            _HASH_BATCH_SIZE, similarity.bands * _HASHES_PER_BAND + 1, _HASH_BATCH_SIZE
        )
        self._batches = [
            (end - _HASH_BATCH_SIZE, end, similarity.matches_needed(end))
            for end in batch_ends
        ]

    def survivors(
        self, signature: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Return indices of rows that pass the band check and all batches, best match first."""
        candidates = np.flatnonzero(
            (other_signatures == signature).sum(1) >= self._shared_bands
        )
        query_hashes = signature.view(np.uint16)
        other_hashes = other_signatures.view(np.uint16)
        n_matches = np.zeros(len(candidates), np.int64)
        for start, end, min_matches in self._batches:
            if not len(candidates):
                break
            n_matches += (
                other_hashes[candidates, start:end] == query_hashes[start:end]
            ).sum(1)
            candidates = candidates[n_matches >= min_matches]
            n_matches = n_matches[n_matches >= min_matches]
        return candidates[np.argsort(-n_matches, kind="stable")]

    def merge(
        self,
        labels: np.ndarray,
        sides: np.ndarray,
        signatures: np.ndarray,
        texts: Sequence[bytes],
    ) -> np.ndarray:
        """Return new labels, merging the components of each matching pair under the smaller label.

        Documents on side 0 are compared with each other, and those on side -1 with those on side 1.
        Pairs that already share a label are skipped, so n near-duplicates cost n exact comparisons.
        """
        size = self._similarity.shingle_words
        percent = self._similarity.percent
        get_shingles = cache(lambda row: shingles(texts[row], size))
        labels, pending = labels.copy(), sides >= 0
        for row in np.flatnonzero(sides <= 0):
            pending[row] = False
            candidates = np.flatnonzero(pending & (labels != labels[row]))
            for other in candidates[
                self.survivors(signatures[row], signatures[candidates])
            ]:
                min_label, max_label = sorted((labels[row], labels[other]))
                if min_label == max_label:
                    continue
                overlap = len(get_shingles(row) & get_shingles(other))
                if 100 * overlap >= percent * (
                    len(get_shingles(row)) + len(get_shingles(other)) - overlap
                ):
                    labels[labels == max_label] = min_label
        return labels
