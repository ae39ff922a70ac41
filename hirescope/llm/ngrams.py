"""Feature hashing for n-grams of integer codes, such as the code points or word hashes of a text."""

import numpy as np

# Odd multipliers with well-mixed bits: one combines successive codes, the other distributes hashes across buckets.
_CHAIN = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def hash_ngrams(
    codes: np.ndarray, max_length: int, bits: int, seed: int = 1
) -> np.ndarray:
    """Hash every n-gram of up to ``max_length`` uint32 ``codes`` to a bucket below ``2 ** bits``, keeping duplicates."""
    hashes = [(codes + np.uint32(seed << 24)) * _CHAIN]
    for length in range(1, max_length):
        hashes.append((hashes[-1][:-1] ^ codes[length:]) * _CHAIN)
    return (np.concatenate(hashes) * _SPREAD) >> np.uint32(32 - bits)


def count_buckets(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct buckets and the count of each."""
    distinct, counts = np.unique(buckets, return_counts=True)
    return distinct.astype(np.int32), counts
