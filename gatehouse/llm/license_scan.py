"""Detect license notices using conditional compression.

The words around each trigger word, such as "license" or "reserved", form a candidate block. The block is compressed
without a dictionary and then with each template as a raw Zstandard dictionary. If the block contains a template, even
partly reworded, the bytes saved are a substantial fraction of those saved on the template's own text. The templates
with the highest savings are aligned with the block word by word, and the differences are checked: a changed version
number, license name or negation indicates a different license. Finally, each notice is checked against the original
text, where punctuation delimits its clause and the value of a tag.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from gatehouse.llm.license_tags import LicenseTag, parse_license_tag
from gatehouse.llm.license_templates import (
    CATEGORIES,
    ALL_RIGHTS_RESERVED,
    SHORT_NAMES,
    TEMPLATES,
    LicenseTemplate,
)
from gatehouse.llm.pieces import ColumnBatch, annotate
from gatehouse.llm.words import STRIP_PUNCTUATION_TABLE, TokenizedTexts

WordSequence = tuple[bytes, ...]

TRIGGER_WORDS = (
    "license",
    "licensed",
    "permission",
    "redistribution",
    "reserved",
    "unencumbered",
    "unlicense",
)
TRIGGER_WORDS += tuple(name.lower().partition(".")[0] for name in SHORT_NAMES)

_NEGATION = re.compile(
    r"(?i)\b(?:not|cannot|never|neither|nor|none|nothing|no\W+longer|formerly)\b|n['’]t\b"
)
# Punctuation, a conjunction, a blank line, or a line that starts with a capital.
_CLAUSE_BREAK = re.compile(
    r"[.,;:!?()]|\b(?i:and|but|which|unless)\b|\n\s*\n|\n\W*(?=[A-Z][a-z])"
)
_MAX_CLAUSE_LENGTH = 80
# "All rights reserved" within this many code points of a license grant is treated as that grant's copyright line.
_MAX_COPYRIGHT_DISTANCE = 300
# A full stop or hyphen followed by a digit, which means the name refers to a different version or license.
_VERSION_CONTINUATION = re.compile(r"-\d|\.[1-9]")
# Words that change what a notice grants, in addition to those in the templates' license identifiers.
_DISCRIMINATIVE_WORDS = frozenset(
    b"not never nor all no non neither only except without lesser affero mozilla commercial noncommercial "
    b"noderivatives noderivs sharealike sell modify distribute".split()
)
_COMPRESSION_LEVEL = 13
# Short blocks would be stored uncompressed, with or without a dictionary. This padding makes them worth compressing.
_TRAILING_PADDING = b" " * 64
_RESULT_SCHEMA = (
    "licenses array<string>, license_category string, license_notices array<struct<start: bigint, end: bigint, "
    "license: string, saving: double, confirmed: boolean, differences: array<struct<expected: string, found: string>>>>"
)


class _NoticeMatch(NamedTuple):
    start: int
    stop: int
    template: LicenseTemplate
    saving: float
    differences: list[tuple[bytes, bytes]]
    agreement: int
    confirmed: bool


class _LicenseMention(NamedTuple):
    """A license named by a notice, with its code point range. It is confirmed if `category` is set."""

    start: int
    end: int
    license: str
    category: str | None
    notice: _NoticeMatch

    def report(self) -> dict:
        differences = [
            tuple(word.decode(errors="replace") for word in pair)
            for pair in self.notice.differences
        ]
        details = {
            "saving": self.notice.saving,
            "confirmed": self.category is not None,
            "differences": differences,
        }
        return {
            "start": self.start,
            "end": self.end,
            "license": self.license,
            **details,
        }


@dataclass(frozen=True)
class LicenseScanner:
    """Matches texts against license `templates`, ignoring case, punctuation and line breaks.

    Each template must contain one of the trigger words in `cues`. A template is shortlisted if its compression saving
    is at least `least_saving` of the saving on its own text, and matches if the fraction of words changed, added or
    missing is at most `most_differences`. `least_saving` is low because a one-line template saves only a few bytes,
    which the surrounding words can almost cancel out.
    """

    templates: tuple[LicenseTemplate, ...] = TEMPLATES
    cues: tuple[str, ...] = TRIGGER_WORDS
    least_saving: float = 0.1
    most_differences: float = 0.25

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add the sorted confirmed `licenses`, their most restrictive `license_category`, and all `license_notices`.

        Each notice has a code point range, the relative `saving`, and its `differences` from the template. It is not
        `confirmed` if a difference changes the meaning or its clause is negated; such notices need manual review.
        A tag produces one notice per license in its expression. "All rights reserved" next to a license grant is
        listed, but the grant determines the category.

        Texts without confirmed notices, including null and empty texts, get no licenses and a null category. Only the
        text is read, so ids may be null or duplicated, and there is no shuffle.
        """
        trigger_words = {word.encode() for word in self.cues}
        for template in self.templates:
            if template.category not in CATEGORIES or trigger_words.isdisjoint(
                _tokenize(template.text)
            ):
                raise ValueError(
                    f"The template for {template.license} needs a known category and a cue word"
                )
        return annotate(
            docs,
            lambda batch: _compile_scanner(self).scan(batch["text"]),
            _RESULT_SCHEMA,
        )


@lru_cache(maxsize=4)
def _compile_scanner(scanner: LicenseScanner) -> _CompiledScanner:
    return _CompiledScanner(scanner)


class _CompiledScanner:
    """Worker-side scanner state, with templates grouped by their search radius in words around a trigger word."""

    def __init__(self, scanner: LicenseScanner) -> None:
        self._scanner = scanner
        self._cues = {word.encode() for word in scanner.cues}
        self._plain = zstandard.ZstdCompressor(_COMPRESSION_LEVEL)
        self._names = {
            word
            for template in scanner.templates
            for word in _tokenize(template.license)
        }
        self._names |= {word for name in SHORT_NAMES for word in _tokenize(name)}
        self._known = {
            template.license.lower(): template for template in scanner.templates
        }
        aliases = {
            name.lower(): self._known.get(license_id.lower())
            for name, license_id in SHORT_NAMES.items()
        }
        self._known |= {
            name: template for name, template in aliases.items() if template
        }
        self._by_reach: dict[
            int, list[tuple[LicenseTemplate, zstandard.ZstdCompressor, int]]
        ] = {}
        for template in scanner.templates:
            template_words = _tokenize(template.text)
            dictionary = zstandard.ZstdCompressionDict(
                _join_with_padding(template_words), zstandard.DICT_TYPE_RAWCONTENT
            )
            compressor = zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary)
            reference_saving = len(
                self._plain.compress(_join_with_padding(template_words))
            ) - len(compressor.compress(_join_with_padding(template_words)))
            radius = max(
                16,
                1
                << int(
                    len(template_words) * (1 + scanner.most_differences)
                ).bit_length(),
            )
            self._by_reach.setdefault(radius, []).append(
                (template, compressor, max(reference_saving, 1))
            )
        self._notices_in = lru_cache(maxsize=1024)(self._judge)

    def scan(self, texts: pa.BinaryArray) -> ColumnBatch:
        """Compute the output columns of `LicenseScanner.scan` for a batch of UTF-8 texts."""
        licenses = [[]] * len(texts)
        categories = [None] * len(texts)
        reports = [[]] * len(texts)
        has_trigger = pc.match_substring_regex(
            texts, "|".join([*self._scanner.cues, "licence"]), ignore_case=True
        )
        for row in np.flatnonzero(has_trigger):
            words = TokenizedTexts.split(texts.slice(row, 1), STRIP_PUNCTUATION_TABLE)
            notices = _resolve_overlaps(
                self._candidates(_split_and_normalize_spelling(words.units.tobytes())),
                len(words),
            )
            mentions = list(
                self._statements(
                    notices, words, texts[row].as_py().decode(errors="replace")
                )
            )
            confirmed = [mention for mention in mentions if mention.category]
            licenses[row], categories[row] = sorted(
                {mention.license for mention in confirmed}
            ), _get_strictest_category(confirmed)
            reports[row] = [mention.report() for mention in mentions]
        return {
            "licenses": licenses,
            "license_category": categories,
            "license_notices": reports,
        }

    def _statements(
        self, notices: list[_NoticeMatch], words: TokenizedTexts, text: str
    ) -> Iterator[_LicenseMention]:
        """Yield the license mentions for sorted `notices`, checking each against its context in the original `text`."""
        starts, stops = (
            np.array([notice[:2] for notice in notices], np.int64).reshape(-1, 2).T
        )
        for span, notice in zip(
            words.spans(starts, stops)[0].as_py(), notices, strict=True
        ):
            start, end, template = span["start"], span["end"], notice.template
            if not template.is_tag:
                is_confirmed = (
                    notice.confirmed
                    and not _is_negated(text, start)
                    and not _VERSION_CONTINUATION.match(text, end)
                )
                yield _LicenseMention(
                    start,
                    end,
                    template.license,
                    template.category if is_confirmed else None,
                    notice,
                )
            elif tag := parse_license_tag(text, start, self._known):
                if tag.end < end and notice.confirmed:
                    # The name is spelled with spaces, as in "License: Apache 2.0".
                    tag = LicenseTag([template.license], template.category, end)
                exact_match = notice._replace(differences=[])
                yield from (
                    _LicenseMention(start, tag.end, name, tag.category, exact_match)
                    for name in tag.licenses
                )

    def _candidates(self, words: WordSequence) -> Iterator[_NoticeMatch]:
        exact_match_end = 0
        for position, word in enumerate(words):
            if word not in self._cues or position < exact_match_end:
                continue
            for radius in self._by_reach:
                offset = max(position - radius, 0)
                for notice in self._notices_in(
                    words[offset : position + radius], position - offset, radius
                ):
                    exact_match_end = max(
                        exact_match_end,
                        offset + notice.stop if not notice.differences else 0,
                    )
                    yield notice._replace(
                        start=offset + notice.start, stop=offset + notice.stop
                    )

    def _judge(
        self, block: WordSequence, trigger_index: int, radius: int
    ) -> list[_NoticeMatch]:
        """Return the notices in `block` that include the word at `trigger_index`, in descending order of saving."""
        notices = []
        for saving, template in self._winners(_join_with_padding(block), radius):
            template_words = _tokenize(template.text)
            max_edits = int(len(template_words) * self._scanner.most_differences)
            offset = max(trigger_index - len(template_words) - max_edits, 0)
            context_words = block[
                offset : trigger_index + len(template_words) + max_edits
            ]
            if sum(word not in context_words for word in template_words) > max_edits:
                continue
            start, stop, differences = align(
                template_words, context_words, trigger_index - offset
            )
            if len(differences) <= max_edits:
                start, stop = offset + start, offset + stop
                confirmed = not any(self._matters(*pair) for pair in differences)
                agreement = len(template_words) - 2 * len(differences)
                notices.append(
                    _NoticeMatch(
                        start, stop, template, saving, differences, agreement, confirmed
                    )
                )
        return notices

    def _winners(
        self, block: bytes, radius: int
    ) -> list[tuple[float, LicenseTemplate]]:
        """Return (relative saving, template) pairs for the templates that reach `least_saving` on `block`, best first."""
        baseline_size = len(self._plain.compress(block))
        candidates = self._by_reach[radius]
        savings = [
            (
                (baseline_size - len(compressor.compress(block))) / reference_saving,
                template,
            )
            for template, compressor, reference_saving in candidates
        ]
        return sorted(
            (entry for entry in savings if entry[0] >= self._scanner.least_saving),
            reverse=True,
        )

    def _matters(self, expected: bytes, found: bytes) -> bool:
        """Return whether a difference changes the license. Inserted numbers are ignored as clause numbers or years."""
        changed_words = {expected, found} if expected or not found.isdigit() else set()
        return expected.isdigit() or bool(
            changed_words & self._names or changed_words & _DISCRIMINATIVE_WORDS
        )


def align(
    template: WordSequence, block: WordSequence, anchor: int
) -> tuple[int, int, list[tuple[bytes, bytes]]]:
    """Find the range of `block` that includes index `anchor` and has the lowest word edit distance to `template`.

    Returns its start and stop, and the edits as (expected, found) word pairs, where either word may be empty.
    """
    block_words = np.array(block, object)
    positions = np.arange(len(block) + 1)
    costs = np.empty((len(template) + 1, len(block) + 1), np.int64)
    costs[0] = np.maximum(positions - anchor, 0)
    for row, word in enumerate(template, 1):
        costs[row] = costs[row - 1] + 1
        np.minimum(
            costs[row, 1:],
            costs[row - 1, :-1] + (block_words != word),
            out=costs[row, 1:],
        )
        costs[row] = np.minimum.accumulate(costs[row] - positions) + positions

    row, edits = len(template), []
    stop = column = anchor + 1 + int(costs[row, anchor + 1 :].argmin())
    while row or column > anchor:
        expected = template[row - 1] if row else b""
        found = block[column - 1] if column else b""
        if (
            row
            and column
            and costs[row, column] == costs[row - 1, column - 1] + (expected != found)
        ):
            row, column = row - 1, column - 1
        elif row and costs[row, column] == costs[row - 1, column] + 1:
            row, found = row - 1, b""
        else:
            column, expected = column - 1, b""
        if expected != found:
            edits.append((expected, found))
    return column, stop, edits[::-1]


def _resolve_overlaps(
    notices: Iterator[_NoticeMatch], num_words: int
) -> list[_NoticeMatch]:
    """Return non-overlapping notices in text order, preferring those that best match their template."""
    is_covered = np.zeros(num_words, bool)
    selected = []
    for notice in sorted(
        notices,
        key=lambda match: (match.agreement, match.confirmed, match.saving),
        reverse=True,
    ):
        if not is_covered[notice.start : notice.stop].any():
            is_covered[notice.start : notice.stop] = True
            selected.append(notice)
    return sorted(selected)


def _is_negated(text: str, start: int) -> bool:
    """Return whether the clause leading up to a notice, or the notice's first word, contains a negation."""
    leading_text = (
        text[max(start - _MAX_CLAUSE_LENGTH, 0) : start]
        + re.match(r"\w*", text[start : start + _MAX_CLAUSE_LENGTH])[0]
    )
    return bool(_NEGATION.search(_CLAUSE_BREAK.split(leading_text)[-1]))


def _get_strictest_category(confirmed: list[_LicenseMention]) -> str | None:
    """Return the strictest category. Nearby mentions form one header, where any grant overrides "All rights reserved"."""
    headers: list[list[_LicenseMention]] = []
    for mention in confirmed:
        if not headers or mention.start - headers[-1][-1].end > _MAX_COPYRIGHT_DISTANCE:
            headers.append([])
        headers[-1].append(mention)
    filtered_headers = (
        [
            mention
            for mention in header
            if mention.license != ALL_RIGHTS_RESERVED.license
        ]
        or header
        for header in headers
    )
    return max(
        (mention.category for header in filtered_headers for mention in header),
        key=CATEGORIES.index,
        default=None,
    )


@lru_cache(maxsize=4096)
def _tokenize(text: str) -> WordSequence:
    return _split_and_normalize_spelling(
        text.encode().translate(STRIP_PUNCTUATION_TABLE)
    )


def _split_and_normalize_spelling(normalized_text: bytes) -> WordSequence:
    return tuple(normalized_text.replace(b"licence", b"license").split())


def _join_with_padding(words: WordSequence) -> bytes:
    return b" " + b" ".join(words) + _TRAILING_PADDING
