"""Unicode script detection by code point range, and tokenization into runs of letters from the same script."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from gatehouse.llm.words import TokenizedTexts

# The main Unicode blocks of each script, as inclusive code point ranges. All other letters map to `OTHER_SCRIPT`.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02AF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "Arabic": [
        (0x0600, 0x06FF),
        (0x0750, 0x077F),
        (0x08A0, 0x08FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# Script ids start at 1; 0 is reserved for non-letters.
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
_COMBINING_MARK = OTHER_SCRIPT + 1
_BASIC_PLANES = 0x20000


def tokenize_by_script(texts: pa.BinaryArray) -> tuple[TokenizedTexts, np.ndarray]:
    """Return the lowercased words of UTF-8 `texts` as code points, and each word's script id. Invalid bytes are non-letters."""
    script_table, lowercase_table = _build_code_point_tables()
    decoded = [text.decode(errors="replace") + " " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    script_ids = script_table.take(code_points)
    # A combining mark inherits the preceding character's script. The space after each text prevents this across texts.
    marks = np.flatnonzero(script_ids == _COMBINING_MARK)
    script_ids[marks] = script_ids[
        np.maximum.accumulate(np.where(np.diff(marks, prepend=-2) > 1, marks, 0)) - 1
    ]
    words = TokenizedTexts.from_runs(
        lowercase_table.take(code_points),
        np.cumsum([0, *map(len, decoded)]),
        script_ids,
    )
    return words, script_ids[words.starts]


@cache
def _build_code_point_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for the script id and lowercase form of every code point."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    script_table = np.full(len(code_points), OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            script_table[first : last + 1] = script_id
    script_table[~np.char.isalpha(code_points.view("U1"))] = 0

    basic_chars = [chr(code_point) for code_point in range(_BASIC_PLANES)]
    script_table[
        [ord(char) for char in basic_chars if unicodedata.category(char)[0] == "M"]
    ] = _COMBINING_MARK
    code_points[:_BASIC_PLANES] = [ord(char.lower()[0]) for char in basic_chars]
    return script_table, code_points
