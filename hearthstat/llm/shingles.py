"""Word shingling into sets of 64-bit hashes, and MinHash signatures of those sets."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hearthstat.llm.batches import lengths_to_offsets, random_uint64, splitmix64

SIGNATURE_TYPE = np.dtype("<u2")
PARITY_BITS = 4096

_WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_CHUNK = 1024


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles (n-grams of ``shingle_size`` words).

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_size`` words yields a
    single shingle of all its words, and a text with no words yields none.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().dictionary_encode()
    distinct_words = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    codes = words.indices.to_numpy()
    is_word = pc.binary_length(words.dictionary).to_numpy()[codes] > 0
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )[codes[is_word]]
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(word_lists.value_lengths().to_numpy())
    ]

    shingles = _shingle_hashes(word_hashes, shingle_size)
    return [
        (
            _sorted_distinct(shingles[start : stop - shingle_size + 1])
            if stop - start >= shingle_size
            else _shingle_hashes(word_hashes[start:stop], max(stop - start, 1))
        )
        for start, stop in pairwise(offsets.tolist())
    ]


def minhash_signatures(
    sets: list[np.ndarray], num_hashes: int, seed: int
) -> np.ndarray:
    """Return a MinHash signature of ``num_hashes`` values for each set.

    The fraction of positions where two signatures agree estimates the Jaccard similarity of their sets.
    """
    multipliers = (random_uint64(num_hashes, seed).astype(np.uint32) | 1)[:, None]
    min_hashes = np.full((len(sets), num_hashes), np.iinfo(np.uint32).max, np.uint32)
    for signature, shingles in zip(min_hashes, sets):
        for start in range(0, len(shingles), _SHINGLES_PER_CHUNK):
            permuted = multipliers * shingles[
                start : start + _SHINGLES_PER_CHUNK
            ].astype(np.uint32)
            np.minimum(signature, permuted.min(axis=1), out=signature)
    return (min_hashes ^ min_hashes >> 16).astype(SIGNATURE_TYPE)


def parity_bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Return a bitmap per set, where each bit is the parity of the number of shingles that hash to it.

    Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the size of their sets'
    symmetric difference (Sandes, Teodoro and Melo, 2020).
    """
    is_odd = [
        np.bincount(shingles.view(np.int64) % PARITY_BITS, minlength=PARITY_BITS) % 2
        == 1
        for shingles in sets
    ]
    return np.packbits(is_odd, axis=1).view(np.uint64)


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    combined = np.concatenate([left, right])
    return len(combined) - len(_sorted_distinct(combined))


def _shingle_hashes(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    num_shingles = max(len(word_hashes) - shingle_size + 1, 0)
    hashes = np.full(num_shingles, shingle_size, np.uint64)
    for offset in range(shingle_size):
        hashes = (
            hashes ^ hashes >> np.uint64(29)
        ) * _WORD_HASH_MULTIPLIER + word_hashes[offset : offset + num_shingles]
    return splitmix64(hashes)


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]
