"""Compute word shingle sets and their min-max hash signatures for batches of texts.

Min-max hashing (Ji et al., 2013) keeps both the minimum and the maximum of a set under each permutation. Each matches
between two sets with probability equal to their Jaccard similarity, so it needs half as many permutations as MinHash
for the same signature length. The variance is also slightly lower, since one shingle can't be both extremes.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from flowtally.llm.batches import sizes_to_offsets, split_words

# Odd constant with well-distributed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(
    texts: pa.Array, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes in one flat array, and the offsets of the sets.

    ASCII letters are lowercased. A text with too few words yields one shingle, and a text with no words yields none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    # Zero-pad each text so that short texts fill one shingle and no shingle extends into the next text.
    padding = words_per_shingle - 1
    padded = np.insert(
        vocab_hashes[encoded.indices.to_numpy()], np.repeat(offsets[1:], padding), 0
    )
    hashes = _chain_hash(
        [
            padded[shift : len(padded) - padding + shift]
            for shift in range(words_per_shingle)
        ]
    )

    shingle_sets = []
    for i, (word_start, word_end) in enumerate(pairwise(offsets.tolist())):
        start = word_start + i * padding
        count = min(word_end - word_start, max(1, word_end - word_start - padding))
        sorted_hashes = np.sort(hashes[start : start + count])
        shingle_sets.append(
            np.append(
                sorted_hashes[:1],
                sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
            )
        )
    return np.concatenate(shingle_sets), sizes_to_offsets(
        [len(shingles) for shingles in shingle_sets]
    )


def compute_min_max_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Return one row per set: its minimum under each permutation, then its maximum under each. Empty sets get zeros."""
    nonempty_idx = np.flatnonzero(np.diff(offsets))
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    starts = offsets[nonempty_idx]
    permuted = np.empty_like(values)
    signatures = np.zeros((2, num_permutations, len(offsets) - 1), np.uint32)
    for i in range(num_permutations):
        # An affine map with an odd multiplier is a permutation of the 32-bit integers.
        multiplier, increment = divmod(xxhash.xxh3_64_intdigest(b"", seed=i), 2**32)
        np.multiply(values, np.uint32(multiplier | 1), out=permuted)
        permuted += np.uint32(increment)
        signatures[0, i, nonempty_idx] = np.minimum.reduceat(permuted, starts)
        signatures[1, i, nonempty_idx] = np.maximum.reduceat(permuted, starts)
    return signatures.reshape(2 * num_permutations, -1).T


def compute_band_buckets(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and return one row of band hashes per signature."""
    bands = signatures.reshape(len(signatures), num_bands, -1).astype(np.uint64)
    band_ids = np.broadcast_to(np.arange(num_bands, dtype=np.uint64), bands.shape[:2])
    return _chain_hash([band_ids, *np.moveaxis(bands, 2, 0)]).astype(np.int64)


def _chain_hash(arrays: list[np.ndarray]) -> np.ndarray:
    """Combine ``arrays`` element-wise into an order-dependent hash."""
    state = np.zeros(arrays[0].shape, np.uint64)
    for values in arrays:
        state += values
        state *= HASH_MULTIPLIER
        state ^= state >> np.uint64(29)
    return state
