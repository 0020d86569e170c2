"""MinHash signatures, LSH banding and sequential Bayesian pruning of candidate pairs.

Follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity
Search" (2012), using the variant that only prunes and then verifies the remaining pairs exactly.
"""

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash

from dwellmap.llm.arrays import GOLDEN_GAMMA, Lists, list_array, mix64
from dwellmap.llm.batches import struct_array
from dwellmap.llm.words import shingle_sets

SKETCH_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "set_digest": pa.binary(),
        "signature": pa.binary(),
        "buckets": pa.list_(pa.int64()),
    }
)

# Signatures store one byte per MinHash value, so different values collide with this probability.
_COLLISION_PROBABILITY = 1 / 256
_POSTERIOR_GRID = 20_000


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and false negative rate for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their ``shingle_words``-word shingle
    sets is at least ``min_percent``. ``miss_probability`` is the false negative rate at that
    threshold, split evenly between banding and pruning. It is much lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_probability: float = 1e-6
    band_hashes: int = 5
    batch_hashes: int = 32

    def __post_init__(self) -> None:
        if not (0 < self.min_percent < 100 and 0 < self.miss_probability < 1):
            raise ValueError(
                "min_percent must be 1 to 99, and miss_probability between 0 and 1"
            )

    @property
    def bands(self) -> int:
        """The minimum number of LSH bands needed to meet the false negative rate."""
        band_match_prob = (self.min_percent / 100) ** self.band_hashes
        return math.ceil(
            math.log(self.miss_probability / 2) / math.log1p(-band_match_prob)
        )

    @property
    def batches(self) -> int:
        """The number of hash batches used to compare two signatures."""
        return math.ceil(self.bands * self.band_hashes / self.batch_hashes)

    @cache
    def fewest_agreements(self) -> tuple[int, ...]:
        """Return the minimum cumulative hash matches needed after each batch to avoid pruning.

        Below that count, the posterior probability (under a uniform prior) that the similarity
        meets the threshold is less than the per-batch false negative budget.
        """
        similarity = (np.arange(_POSTERIOR_GRID) + 0.5) / _POSTERIOR_GRID
        match_prob = similarity + (1 - similarity) * _COLLISION_PROBABILITY
        log_match = np.log(match_prob)
        log_mismatch = np.log1p(-match_prob)

        def compute_tail_probability(n_matches: int, n_compared: int) -> float:
            log_likelihood = (
                n_matches * log_match + (n_compared - n_matches) * log_mismatch
            )
            posterior = np.exp(log_likelihood - log_likelihood.max())
            return (
                posterior[similarity >= self.min_percent / 100].sum() / posterior.sum()
            )

        thresholds, n_matches, miss_budget = (
            [],
            0,
            self.miss_probability / 2 / self.batches,
        )
        for batch in range(1, self.batches + 1):
            n_compared = batch * self.batch_hashes
            while (
                n_matches < n_compared
                and compute_tail_probability(n_matches, n_compared) < miss_budget
            ):
                n_matches += 1
            thresholds.append(n_matches)
        return tuple(thresholds)

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return a ``SKETCH_TYPE`` struct per text. Hashes are meaningless if it has no words."""
        shingles = shingle_sets(texts, self.shingle_words)
        minhashes = self._minima(shingles)
        bands = minhashes[:, : self.bands * self.band_hashes].reshape(
            len(shingles), self.bands, -1
        )
        buckets = np.arange(self.bands, dtype=np.uint64)
        for i in range(self.band_hashes):
            buckets = mix64(buckets * GOLDEN_GAMMA + bands[:, :, i])
        bucket_bounds = np.arange(len(shingles) + 1) * self.bands
        return struct_array(
            n_shingles=shingles.sizes,
            set_digest=pa.array(
                [xxhash.xxh3_128_digest(shingles[row]) for row in range(len(shingles))]
            ),
            signature=pa.array(
                [row.tobytes() for row in mix64(minhashes).astype(np.uint8)]
            ),
            buckets=list_array(bucket_bounds, buckets.ravel().view(np.int64)),
        )

    def _minima(self, shingles: Lists) -> np.ndarray:
        """Compute a row of MinHash values per set, using odd multipliers as 32-bit permutations."""
        seeds = np.arange(1, self.batches * self.batch_hashes + 1, dtype=np.uint64)
        multipliers = mix64(seeds * GOLDEN_GAMMA).astype(np.uint32) | 1
        hashes = shingles.values.astype(np.uint32) | 1
        nonempty_rows = np.flatnonzero(shingles.sizes)
        starts = shingles.bounds[nonempty_rows]
        permuted = np.empty_like(hashes)
        minhashes = np.zeros((len(shingles), len(multipliers)), np.uint64)
        for i, multiplier in enumerate(multipliers):
            np.multiply(hashes, multiplier, out=permuted)
            minhashes[nonempty_rows, i] = np.minimum.reduceat(permuted, starts)
        return minhashes

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the signature row pairs that pass the sequential test."""
        candidates = np.arange(len(left))
        n_matches = np.zeros(len(left), np.int64)
        for batch, min_matches in enumerate(self.fewest_agreements()):
            hashes = signatures[
                :, batch * self.batch_hashes : (batch + 1) * self.batch_hashes
            ]
            n_matches += np.count_nonzero(
                hashes[left[candidates]] == hashes[right[candidates]], axis=1
            )
            candidates = candidates[n_matches >= min_matches]
            n_matches = n_matches[n_matches >= min_matches]
        return candidates

    def links(
        self, n_shared: np.ndarray, n_left: np.ndarray, n_right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of pairs that meet the Jaccard threshold, given overlap and set sizes."""
        return 100 * n_shared >= self.min_percent * (n_left + n_right - n_shared)

    def may_be_linked(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Return whether each pair of signatures passes the sequential test."""
        rows = np.arange(len(left))
        signatures = signature_matrix(pa.concat_arrays([left, right]))
        return pa.array(
            np.isin(rows, self.survivors(signatures, rows, rows + len(left)))
        )

    def are_linked(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Verify each pair of texts by exact Jaccard similarity. Texts must contain words."""
        left_sets, right_sets = (
            shingle_sets(texts, self.shingle_words) for texts in (left, right)
        )
        n_shared = [
            len(np.intersect1d(left_sets[row], right_sets[row], True))
            for row in range(len(left_sets))
        ]
        return pa.array(
            self.links(np.array(n_shared), left_sets.sizes, right_sets.sizes)
        )


def signature_matrix(signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert binary signatures to a uint8 matrix with one row per signature."""
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
        len(signatures), -1
    )
