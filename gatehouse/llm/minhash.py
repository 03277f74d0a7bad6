"""Word shingling, circulant MinHash signatures, and exact shingle overlap counts for small batches of texts.

Signatures follow Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant Permutation" (ICML 2022). An initial
permutation of the 2^32 positions breaks up any structure in a set. A second permutation, circularly shifted by one
more position for each signature element, replaces the many independent permutations of classic MinHash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from gatehouse.llm.words import (
    TokenizedTexts,
    enumerate_groups,
    hash_ngrams,
    hash_tuples,
    gather_windows,
)

# Odd multipliers that define the two permutations.
_INITIAL_MULTIPLIERS = (0x85EBCA6B, 0xC2B2AE35)
_CIRCULANT_MULTIPLIERS = (0x9E3779B1, 0x7FEB352D, 0x846CA68B)

# Counts up to this size are exact in float32.
_MAX_CELLS_PER_BATCH = 1 << 22


def hash_shingles(tokens: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 64-bit hash of each shingle, in order and including duplicates.

    A non-empty text with fewer than `width` words produces a single shingle.
    """
    text_indices, padded, starts = _pad_and_locate_shingles(
        tokens, tokens.hashes(), width
    )
    return text_indices, hash_ngrams(padded, width)[starts]


def encode_distinct_shingles(
    tokens: TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and shingle ID of each text's distinct shingles. IDs are equal iff the shingles are."""
    text_indices, padded, starts = _pad_and_locate_shingles(
        tokens, tokens.ids + 1, width
    )
    windows = gather_windows(padded, starts, width)
    shingle_bytes = pa.Array.from_buffers(
        pa.binary(width * windows.itemsize),
        len(windows),
        [None, pa.py_buffer(windows.ravel())],
    )
    pairs = np.sort(
        text_indices << 32 | shingle_bytes.dictionary_encode().indices.to_numpy()
    )
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def compute_signatures(
    shingles: np.ndarray, set_offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return a column of `num_hashes` MinHash values per set. Sets start at `set_offsets` and must be non-empty."""
    positions = _permute(shingles.astype(np.uint32), _INITIAL_MULTIPLIERS)
    permutations = (
        _permute(positions - np.uint32(shift), _CIRCULANT_MULTIPLIERS)
        for shift in range(num_hashes)
    )
    return np.stack([np.minimum.reduceat(ranks, set_offsets) for ranks in permutations])


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one row per signature, containing the hash of each LSH band."""
    keys = [
        hash_tuples(*band, seed=band_index)
        for band_index, band in enumerate(np.split(signatures, num_bands))
    ]
    return np.stack(keys, axis=1).view(np.int64)


def overlaps(
    text_indices: np.ndarray, shingles: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count the shingles shared by each pair of texts in a small batch, given `encode_distinct_shingles` output."""
    _, shingle_indices, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_indices] > 1
    rows = text_indices[is_shared]
    columns = (np.cumsum(doc_freqs > 1) - 1)[shingle_indices[is_shared]]
    overlap_counts = np.zeros((num_texts, num_texts), np.int64)
    num_shared = np.count_nonzero(doc_freqs > 1)
    batch_size = max(_MAX_CELLS_PER_BATCH // num_texts, 1)
    for start in range(0, num_shared, batch_size):
        in_batch = (columns >= start) & (columns < start + batch_size)
        incidence = np.zeros(
            (num_texts, min(batch_size, num_shared - start)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlap_counts += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlap_counts, np.bincount(text_indices, minlength=num_texts))
    return overlap_counts


def _permute(positions: np.ndarray, multipliers: tuple[int, ...]) -> np.ndarray:
    """Apply a bijection on 32-bit integers in place. Odd multiplication and xorshift are both invertible."""
    positions *= np.uint32(multipliers[0])
    for multiplier in multipliers[1:]:
        positions ^= positions >> 15
        positions *= np.uint32(multiplier)
    return positions


def _pad_and_locate_shingles(
    tokens: TokenizedTexts, values: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-pad short, non-empty texts to `width`; return shingle text indices, padded values and shingle offsets."""
    pad_lengths = np.where(tokens.counts > 0, np.maximum(width - tokens.counts, 0), 0)
    padded_counts = tokens.counts + pad_lengths
    text_indices, offsets = enumerate_groups(np.maximum(padded_counts - width + 1, 0))
    padded = np.insert(values, np.repeat(tokens.first[1:], pad_lengths), 0)
    return (
        text_indices,
        padded,
        (np.cumsum(padded_counts) - padded_counts)[text_indices] + offsets,
    )
