"""Write sorted, compressed runs of (pair, document) records, merge their counts, and read back the totals.

A run consists of four Zstandard frames. `pairs` holds the distinct pairs in ascending order, and `holders` the number
of documents in the run that contain each pair. `slots` lists those documents for each pair, and `links` the pair's link
count in each of them. Merging reads and outputs only the first two frames.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import zstandard

from gatehouse.llm.token_groups import ID_BITS, Links, split_pairs, sum_by_group

SpillRun = dict[str, bytes]

RADIX_BITS = 6
SLOT_BITS = 16

_RADIX_SHIFT = 2 * ID_BITS + SLOT_BITS


class SpillBuffer:
    """In-memory buffer for a task's records, spilled as one run per radix partition.

    The radix is the low bits of the A id, which keeps all pairs of an id in one partition and spreads frequent ids
    across partitions.
    """

    def __init__(self) -> None:
        self.documents = self.records = 0
        self._keys: list[np.ndarray] = []
        self._links: list[np.ndarray] = []

    def has_room_for(self, num_docs: int) -> bool:
        """Return whether there are enough free slots for `num_docs` more documents."""
        return self.documents + num_docs <= 1 << SLOT_BITS

    def add(self, links: Links, num_docs: int) -> np.ndarray:
        """Buffer one record per (pair, document) and return the slots assigned to the `num_docs` documents."""
        radix = split_pairs(links.pairs)[0] & ((1 << RADIX_BITS) - 1)
        keys = (
            radix << _RADIX_SHIFT
            | links.pairs << SLOT_BITS
            | links.rows + self.documents
        )
        order = np.argsort(keys)
        keys = keys[order]
        group_starts = _find_group_starts(keys)
        self._keys.append(keys[group_starts])
        self._links.append(np.add.reduceat(links.counts[order], group_starts))
        self.documents, self.records = self.documents + num_docs, self.records + len(
            group_starts
        )
        return np.arange(self.documents - num_docs, self.documents)

    def runs(self) -> dict[int, SpillRun]:
        """Return one encoded run per non-empty radix partition."""
        boundaries = np.arange((1 << RADIX_BITS) + 1) << _RADIX_SHIFT
        slices_by_batch = [
            [slice(*bounds) for bounds in pairwise(np.searchsorted(keys, boundaries))]
            for keys in self._keys
        ]
        runs_by_radix = {}
        for radix, radix_slices in enumerate(zip(*slices_by_batch, strict=True)):
            keys, links = (
                np.concatenate(
                    [
                        values[batch_slice]
                        for values, batch_slice in zip(
                            column, radix_slices, strict=True
                        )
                    ]
                )
                for column in (self._keys, self._links)
            )
            if len(keys):
                order = np.argsort(keys, kind="stable")
                runs_by_radix[radix] = _encode_run(
                    keys[order] - (radix << _RADIX_SHIFT), links[order]
                )
        return runs_by_radix


class PairTotals(NamedTuple):
    """The pairs of a radix partition, their document counts, and whether each count is the maximum for its A id."""

    pairs: np.ndarray
    holders: np.ndarray
    is_best: np.ndarray

    @classmethod
    def read(cls, merged_run: SpillRun) -> PairTotals:
        """Decode a fully merged run. Pairs with the same A id are contiguous, so one pass finds their maximum count."""
        pairs, doc_counts = _decode_counts(merged_run)
        group_starts = _find_group_starts(split_pairs(pairs)[0])
        max_counts = np.repeat(
            np.maximum.reduceat(doc_counts, group_starts),
            np.diff(group_starts, append=len(pairs)),
        )
        return cls(pairs, doc_counts, doc_counts == max_counts)

    def contributions(self, run: SpillRun) -> dict[str, bytes]:
        """Return one run's partial sums of `n_best` and `count_sum` as compressed arrays indexed by slot."""
        pairs, doc_counts = _decode_counts(run)
        pair_indices = np.repeat(np.searchsorted(self.pairs, pairs), doc_counts)
        slots = np.cumsum(decompress_ints(run["slots"])) % (1 << SLOT_BITS)
        links = decompress_ints(run["links"])
        weights = {"n_best": self.is_best, "count_sum": self.holders}
        return {
            name: compress_ints(
                sum_by_group(slots, links * weight[pair_indices], slots.max() + 1)
            )
            for name, weight in weights.items()
        }


def merge_counts(runs: Iterable[SpillRun]) -> SpillRun:
    """Combine runs with a heap-based k-way merge, summing the document counts of equal pairs."""
    merged = heapq.merge(
        *[zip(*map(memoryview, _decode_counts(run)), strict=True) for run in runs]
    )
    summed = (
        (pair, sum(doc_count for _, doc_count in group))
        for pair, group in groupby(merged, itemgetter(0))
    )
    return _encode_counts(*np.fromiter(summed, (np.int64, 2)).T)


def compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers into a Zstandard frame, split into byte planes as high bytes are mostly zero."""
    downcast = values.astype(np.min_scalar_type(values.max()).newbyteorder("<"))
    planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return zstandard.compress(bytes([downcast.itemsize]) + planes.tobytes(), 1)


def decompress_ints(frame: bytes) -> np.ndarray:
    """Decompress a frame produced by `compress_ints`."""
    raw = zstandard.decompress(frame)
    planes = np.frombuffer(raw, np.uint8, offset=1).reshape(raw[0], -1)
    return np.ascontiguousarray(planes.T).view(f"<u{raw[0]}").ravel().astype(np.int64)


def _encode_run(keys: np.ndarray, links: np.ndarray) -> SpillRun:
    pairs = keys >> SLOT_BITS
    group_starts = _find_group_starts(pairs)
    slot_deltas = np.diff(keys, prepend=0) & ((1 << SLOT_BITS) - 1)
    return {
        **_encode_counts(pairs[group_starts], np.diff(group_starts, append=len(keys))),
        "slots": compress_ints(slot_deltas),
        "links": compress_ints(links),
    }


def _encode_counts(pairs: np.ndarray, doc_counts: np.ndarray) -> SpillRun:
    return {
        "pairs": compress_ints(np.diff(pairs, prepend=0)),
        "holders": compress_ints(doc_counts),
    }


def _decode_counts(run: SpillRun) -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum(decompress_ints(run["pairs"])), decompress_ints(run["holders"])


def _find_group_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))
