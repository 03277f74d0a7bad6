"""Encode texts with two tokenizers and align the tokens into groups at their shared token boundaries.

Neither a byte-level BPE nor a SentencePiece model lets a token span a word and the space after it. Texts are
therefore split at those spaces, and each distinct word is encoded and aligned once.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gatehouse.llm.pieces import ColumnBatch
from gatehouse.llm.words import (
    SPACE,
    TokenizedTexts,
    get_bytes_and_offsets,
    enumerate_groups,
)

ID_BITS = 20

_ID_MASK = (1 << ID_BITS) - 1
_SENTENCEPIECE_SPACE = "▁"
_MAX_WHITE_SPACE_CODE_POINT = 0x3000
_WORD_CACHE_SIZE = 1 << 18
_MAX_CACHED_WORD_LENGTH = 48


class Links(NamedTuple):
    """Packed token id `pairs`, the `rows` they occur in, and their link `counts` in those rows."""

    pairs: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


def split_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack pairs into A ids and B ids. The A id is in the high bits, so pairs sort by A id first."""
    return pairs >> ID_BITS, pairs & _ID_MASK


@dataclass(frozen=True)
class TokenizerPair:
    """Serialized tokenizers: A is a byte-level BPE, and B is a SentencePiece model that prepends a space to a text."""

    byte_bpe: str
    piece_model: bytes

    @classmethod
    def load(
        cls, byte_bpe_file: str | Path, piece_model_file: str | Path
    ) -> TokenizerPair:
        """Load both files, which only this process needs access to. Reject tokenizers whose tokens could span words."""
        pair = cls(
            Path(byte_bpe_file).read_text("utf-8"), Path(piece_model_file).read_bytes()
        )
        config = json.loads(pair.byte_bpe)
        encoder = _WordEncoder(pair)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError(f"{byte_bpe_file} is no plain byte-level BPE")
        if any(b" " in piece.lstrip(b" ") for piece in encoder.b_bytes):
            raise ValueError(f"{piece_model_file} has pieces of several words")
        if max(len(encoder.a_bytes), len(encoder.b_bytes)) > 1 << ID_BITS:
            raise ValueError(f"A vocabulary may have at most {1 << ID_BITS} entries")
        return pair

    def align(self, texts: pa.BinaryArray) -> tuple[ColumnBatch, Links]:
        """Return `n_a`, `n_b`, `n_groups`, `n_links` and `groups` per UTF-8 text, and the links (not deduplicated)."""
        words = _split_space_prefixed_words(texts)
        aligned = self._encoder.align(words.encoded.dictionary.to_pylist())
        is_invalid_text = (
            np.bincount(
                words.owners[aligned.sizes["n_a"][words.ids] == 0], minlength=len(texts)
            )
            > 0
        )
        in_valid_text = ~is_invalid_text[words.owners]
        text_indices = words.owners[in_valid_text]
        word_ids = words.ids[in_valid_text]

        text_word_keys, counts = np.unique(
            text_indices << 32 | word_ids, return_counts=True
        )
        rows = text_word_keys >> 32
        row_word_ids = text_word_keys & 0xFFFFFFFF
        columns = {
            name: sum_by_group(rows, sizes[row_word_ids] * counts, len(texts))
            for name, sizes in aligned.sizes.items()
        }
        columns["groups"] = _join_by_group(
            aligned.groups.take(word_ids), text_indices, len(texts), ";"
        )
        key_idx, link_idx = _matches(
            row_word_ids, aligned.links.rows, len(aligned.groups)
        )
        return columns, Links(
            aligned.links.pairs[link_idx],
            rows[key_idx],
            aligned.links.counts[link_idx] * counts[key_idx],
        )

    @cached_property
    def _encoder(self) -> _WordEncoder:
        return _WordEncoder(self)


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum `values` per group in int64, so totals stay exact where a double would lose precision."""
    totals = np.zeros(num_groups, np.int64)
    np.add.at(totals, group_ids, values)
    return totals


class _AlignedWords(NamedTuple):
    sizes: dict[str, np.ndarray]
    groups: pa.StringArray
    links: Links


class _WordEncoder:
    """Both tokenizers initialized on a worker, with token-to-bytes lookups and an LRU cache of encoded words."""

    def __init__(self, pair: TokenizerPair) -> None:
        self._a = Tokenizer.from_str(pair.byte_bpe)
        self._b = SentencePieceProcessor(model_proto=pair.piece_model)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self.a_bytes = [
            _vocab_entry_to_bytes(self._a.id_to_token(token_id) or "")
            for token_id in range(self._a.get_vocab_size())
        ]
        self.b_bytes = [
            self._piece_bytes(token_id) for token_id in range(self._b.get_piece_size())
        ]
        self._a_lengths, self._b_lengths = (
            np.array([*map(len, vocab)]) for vocab in (self.a_bytes, self.b_bytes)
        )
        self._remembered: Callable[[bytes], bytes] = lru_cache(_WORD_CACHE_SIZE)(
            self._encode
        )

    def align(self, words: list[bytes]) -> _AlignedWords:
        """Return each word's groups and links. A word that does not round-trip through both tokenizers has none."""
        packed = [
            (
                self._remembered
                if len(word) <= _MAX_CACHED_WORD_LENGTH
                else self._encode
            )(word)
            for word in words
        ]
        token_ids = np.frombuffer(b"".join(packed), np.int32).astype(np.int64)
        word_indices = np.repeat(
            np.arange(len(words)),
            np.fromiter(map(len, packed), np.int64, len(words)) // 4,
        )
        is_a = token_ids >= 0
        a_ids, b_ids = token_ids[is_a], ~token_ids[~is_a]

        a_ends = np.cumsum(self._a_lengths[a_ids])
        b_ends = np.cumsum(self._b_lengths[b_ids])
        is_boundary = np.bincount(np.append(a_ends, b_ends)) == 2
        a_groups, b_groups = (
            np.cumsum(is_boundary[ends]) - is_boundary[ends]
            for ends in (a_ends, b_ends)
        )
        group_to_word = word_indices[is_a][is_boundary[a_ends]]
        id_strings = [
            _join_by_group(pa.array(a_ids), a_groups, len(group_to_word), ","),
            _join_by_group(pa.array(b_ids), b_groups, len(group_to_word), ","),
        ]
        groups = _join_by_group(
            pc.binary_join_element_wise(*id_strings, "|"),
            group_to_word,
            len(words),
            ";",
        )

        pairs, link_groups, counts = _links(
            a_ids, a_groups, b_ids, b_groups, len(group_to_word)
        )
        indices_by_column = {
            "n_a": word_indices[is_a],
            "n_b": word_indices[~is_a],
            "n_groups": group_to_word,
        }
        sizes = {
            name: np.bincount(indices, minlength=len(words))
            for name, indices in indices_by_column.items()
        }
        sizes["n_links"] = sum_by_group(group_to_word[link_groups], counts, len(words))
        return _AlignedWords(
            sizes, groups, Links(pairs, group_to_word[link_groups], counts)
        )

    def _encode(self, word: bytes) -> bytes:
        """Encode a space-prefixed word as packed int32s: its A ids, then the bitwise complements of its B ids."""
        text = word.decode(errors="replace")
        a_ids = self._a.encode(text, add_special_tokens=False).ids
        b_ids = self._b.encode(text[1:])
        if (
            b"".join([self.a_bytes[token] for token in a_ids])
            == word
            == b"".join([self.b_bytes[token] for token in b_ids])
        ):
            return array("i", a_ids + [~token for token in b_ids]).tobytes()
        return b""

    def _piece_bytes(self, token_id: int) -> bytes:
        piece = self._b.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:-1])
            if self._b.is_byte(token_id)
            else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
        )


def _split_space_prefixed_words(texts: pa.BinaryArray) -> TokenizedTexts:
    """Prepend a space to each text, then split before every space that follows a word and is not the last byte."""
    data, bounds = get_bytes_and_offsets(texts)
    units = np.insert(data, bounds[:-1], SPACE)
    bounds = bounds + np.arange(len(bounds))
    spaces = np.flatnonzero(units[2:] == SPACE) + 2
    is_start = np.zeros(len(units), bool)
    is_start[spaces] = ~_build_white_space_suffix_table()[
        units[spaces - 2], units[spaces - 1]
    ]
    is_start[bounds[1:] - 1] = False
    is_start[bounds[:-1]] = True
    starts = np.flatnonzero(is_start)
    return TokenizedTexts(
        units,
        bounds,
        starts,
        np.append(starts[1:], len(units)),
        np.searchsorted(starts, bounds),
    )


def _links(
    a_ids: np.ndarray,
    a_groups: np.ndarray,
    b_ids: np.ndarray,
    b_groups: np.ndarray,
    num_groups: int,
) -> Links:
    """Cross join A and B ids per group. Ids are pre-aggregated, so a long run of one letter yields few records."""
    a_keys, a_counts = np.unique(a_groups << ID_BITS | a_ids, return_counts=True)
    b_keys, b_counts = np.unique(b_groups << ID_BITS | b_ids, return_counts=True)
    (a_groups, a_ids), (b_groups, b_ids) = split_pairs(a_keys), split_pairs(b_keys)
    left, right = _matches(a_groups, b_groups, num_groups)
    return Links(
        a_ids[left] << ID_BITS | b_ids[right],
        a_groups[left],
        a_counts[left] * b_counts[right],
    )


def _matches(
    keys: np.ndarray, sorted_keys: np.ndarray, num_keys: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of an inner join of `keys` and `sorted_keys`. All keys must be less than `num_keys`."""
    sizes = np.bincount(sorted_keys, minlength=num_keys)
    left, offsets = enumerate_groups(sizes[keys])
    return left, (np.cumsum(sizes) - sizes)[keys][left] + offsets


def _join_by_group(
    values: pa.Array, group_ids: np.ndarray, num_groups: int, separator: str
) -> pa.StringArray:
    """Concatenate the values of each group into one string. `group_ids` must be sorted in ascending order."""
    offsets = np.append(0, np.cumsum(np.bincount(group_ids, minlength=num_groups)))
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, values.cast(pa.string())), separator
    )


def _vocab_entry_to_bytes(entry: str) -> bytes:
    return entry.translate(_build_unicode_to_byte_map()).encode("latin-1", "replace")


@cache
def _build_unicode_to_byte_map() -> dict[int, int]:
    """Invert the byte-level BPE mapping, which assigns space and non-printable bytes to U+0100 onwards, in order."""
    return dict(
        enumerate(
            (
                byte
                for byte in range(256)
                if byte == SPACE or not chr(byte).isprintable()
            ),
            0x100,
        )
    )


@cache
def _build_white_space_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that could end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for encoded in (
        chr(code).encode()
        for code in range(_MAX_WHITE_SPACE_CODE_POINT + 1)
        if chr(code).isspace()
    ):
        table[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return table
