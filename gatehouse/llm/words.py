"""Vectorized word tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = 0x20

_WHITE_SPACE = b" \t\n\v\f\r"
_ASCII_SYMBOLS = bytes(code for code in range(0x80) if not chr(code).isalnum())
_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()

# Byte translation tables that normalize text for tokenization. Each maps every separator to a space.
CASE_SENSITIVE_TABLE = bytes.maketrans(_WHITE_SPACE, b" " * len(_WHITE_SPACE))
LOWERCASE_TABLE = bytes.maketrans(
    _UPPER + _WHITE_SPACE, _LOWER + b" " * len(_WHITE_SPACE)
)
STRIP_PUNCTUATION_TABLE = bytes.maketrans(
    _UPPER + _ASCII_SYMBOLS, _LOWER + b" " * len(_ASCII_SYMBOLS)
)

# The constants of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, indexed consecutively across the batch."""

    units: np.ndarray  # the concatenated bytes or code points of all texts
    bounds: np.ndarray  # text i is units[bounds[i]:bounds[i + 1]]
    starts: np.ndarray  # word j is units[starts[j]:ends[j]]
    ends: np.ndarray
    first: np.ndarray  # text i has the word indices [first[i], first[i + 1])

    @classmethod
    def split(cls, texts: pa.BinaryArray, translation_table: bytes) -> TokenizedTexts:
        """Normalize UTF-8 `texts` with one of this module's translation tables and split them into words."""
        data, bounds = get_bytes_and_offsets(texts)
        units = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
        return cls.from_runs(units, bounds, units != SPACE)

    @classmethod
    def from_runs(
        cls, units: np.ndarray, bounds: np.ndarray, categories: np.ndarray
    ) -> TokenizedTexts:
        """Treat each run of same-category units within a text as a word. Category 0 marks separators."""
        is_boundary = np.ones(len(units) + 1, bool)
        is_boundary[1:-1] = categories[1:] != categories[:-1]
        is_boundary[bounds] = True
        run_offsets = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(categories[run_offsets[:-1]])
        starts = run_offsets[word_runs]
        return cls(
            units,
            bounds,
            starts,
            run_offsets[word_runs + 1],
            np.searchsorted(starts, bounds),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.first)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def spelled(self) -> pa.LargeBinaryArray:
        """The bytes of each word."""
        offsets = np.zeros(2 * len(self) + 1, np.int64)
        offsets[1::2], offsets[2::2] = self.starts, self.ends
        buffers = [
            None,
            pa.py_buffer(offsets * self.units.itemsize),
            pa.py_buffer(self.units),
        ]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_binary(), 2 * len(self), buffers
        )
        return gaps_and_words.take(np.arange(1, 2 * len(self), 2))

    @cached_property
    def encoded(self) -> pa.DictionaryArray:
        """The words as a dictionary-encoded array."""
        return self.spelled.dictionary_encode()

    @property
    def ids(self) -> np.ndarray:
        """The dictionary index of each word. Ids are equal only for equal words, and valid only within this batch."""
        return self.encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across machines."""
        return hash_values(self.encoded.dictionary)[self.ids]

    def joined(self) -> list[bytes]:
        """Return each text as its words joined by single spaces."""
        words_per_text = pa.LargeListArray.from_arrays(self.first, self.spelled)
        return pc.binary_join(
            words_per_text, pa.scalar(b" ", pa.large_binary())
        ).to_pylist()

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of `width` words within a text."""
        text_indices, offsets = enumerate_groups(np.maximum(self.counts - width + 1, 0))
        return text_indices, self.first[text_indices] + offsets

    def merge_ranges(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge half-open word ranges into sorted, disjoint ranges that each lie within one text."""
        depth_deltas = np.bincount(starts, minlength=len(self) + 1) - np.bincount(
            stops, minlength=len(self) + 1
        )
        is_covered = np.cumsum(depth_deltas[:-1]) > 0
        merged = TokenizedTexts.from_runs(is_covered, self.first, is_covered)
        return merged.starts, merged.ends

    def spans(
        self, starts: np.ndarray, stops: np.ndarray, **extra_fields: np.ndarray | list
    ) -> pa.ListArray:
        """Convert sorted word ranges to per-text lists of [`start`, `end`) code point spans with `extra_fields`."""
        text_indices = self.owners[starts]
        offsets = np.stack(
            [self.bounds[text_indices], self.starts[starts], self.ends[stops - 1]]
        )
        if self.units.itemsize == 1:
            continuation_bytes = np.flatnonzero(self.units & 0xC0 == 0x80)
            offsets -= np.searchsorted(continuation_bytes, offsets)
        fields = {
            "start": offsets[1] - offsets[0],
            "end": offsets[2] - offsets[0],
            **extra_fields,
        }
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, self.first),
            pa.record_batch(fields).to_struct_array(),
        )

    def covered(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Count the words of each text that the given ranges cover. The ranges must not overlap."""
        return np.bincount(
            self.owners[starts], stops - starts, len(self.counts)
        ).astype(np.int64)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array without nulls, and each value's start offset plus the end."""
    bounds = np.concatenate(
        [[0], np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)]
    )
    if not bounds[-1]:
        return np.zeros(0, np.uint8), bounds
    _, offsets, data = texts.buffers()
    start = np.frombuffer(
        offsets,
        np.int64 if texts.type == pa.large_binary() else np.int32,
        texts.offset + 1,
    )[-1]
    return np.frombuffer(data, np.uint8, bounds[-1], start), bounds


def enumerate_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, for consecutive groups of the given sizes."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - (np.cumsum(sizes) - sizes)[group_ids]


def flatten(lists: pa.ListArray, *fields: str) -> list[np.ndarray]:
    """Explode lists of structs into an array of parent row indices, followed by one array for each of `fields`."""
    rows, _ = enumerate_groups(pc.list_value_length(lists).fill_null(0).to_numpy())
    structs = lists.flatten()
    return [
        rows,
        *(structs.field(name).to_numpy(zero_copy_only=False) for name in fields),
    ]


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def hash_tuples(*columns: np.ndarray, seed: int = 0) -> np.ndarray:
    """Combine equal-length unsigned arrays into one 64-bit hash per position. The hash depends on column order."""
    hashes = np.full(len(columns[0]), seed, np.uint64)
    for column in columns:
        hashes *= _GOLDEN
        hashes += column
    hashes = (hashes ^ (hashes >> 30)) * _MIX_1
    hashes = (hashes ^ (hashes >> 27)) * _MIX_2
    return hashes ^ (hashes >> 31)


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of `width` values. The result is indexed by window start."""
    count = max(len(hashes) - width + 1, 0)
    return hash_tuples(*(hashes[offset : offset + count] for offset in range(width)))


def gather_windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a matrix whose rows are the windows of `width` values that begin at each of `starts`."""
    if not len(starts):
        return np.zeros((0, width), values.dtype)
    return np.ascontiguousarray(
        np.lib.stride_tricks.sliding_window_view(values, width)[starts]
    )
