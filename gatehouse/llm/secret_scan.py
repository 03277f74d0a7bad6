"""Detect leaked credentials by linking their parts.

A credential is a secret together with an identifier or an endpoint. Some parts have a distinctive format, but most look
like any name, host or random string and would flood a report with false positives. These *weak* candidates are reported
only if a complementary part is nearby and in the same *scope*: one paragraph, configuration section, code block or
object in a list.

Linking is an interval join between roles. Scopes never span documents, so the join runs in the task that reads each
text, using binary search over the sorted parts of a scope. It needs no shuffle and never enumerates all pairs, even for
a text with a million keys.
"""

from __future__ import annotations

import hmac
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.frames import get_unused_column_prefix
from gatehouse.llm.pieces import ColumnBatch, annotate
from gatehouse.llm.secret_detectors import (
    DETECTORS,
    ENDPOINT,
    IDENTIFIER,
    SECRET,
    Detector,
)

# Matches a blank line, a section header, a horizontal rule, a code fence, or the separator between two objects.
SCOPE_BREAK = (
    r"\n[ \t\r]*\n|^[ \t]*(?:\[[^\]\n{:=]{1,80}\]|-{3,}|```\w*)[ \t\r]*$|\}\s*+,?\s*+\{"
)

_SPAN_SCHEMA = "struct<kind: string, role: string, start: bigint, end: bigint, is_weak: boolean, match_start: bigint>"
_RESULT_SCHEMA = (
    f"secret_spans array<{_SPAN_SCHEMA}>, "
    f"credentials array<struct<{SECRET}: {_SPAN_SCHEMA}, {IDENTIFIER}: {_SPAN_SCHEMA}, {ENDPOINT}: {_SPAN_SCHEMA}>>"
)
_LEAKS_SCHEMA = "leaks array<struct<fingerprint: string, kinds: array<string>, places: bigint, linked: array<string>>>"
_START = attrgetter("start")
_END = attrgetter("end")


class _Candidate(NamedTuple):
    """A candidate credential part. Candidates sort by start offset, then by the `rank` of their detector."""

    start: int
    rank: int
    end: int
    scope: int
    detector: Detector
    match_start: int

    def span(self) -> tuple:
        return (
            self.detector.kind,
            self.detector.role,
            self.start,
            self.end,
            bool(self.detector.needs),
            self.match_start,
        )


@dataclass(frozen=True)
class SecretScanner:
    """Scanner that links parts at most `reach` code points apart with no `scope_break` match between them."""

    detectors: tuple[Detector, ...] = DETECTORS
    reach: int = 300
    scope_break: str = SCOPE_BREAK

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add `secret_spans` (the reported parts) and `credentials` (each secret with its nearest linked parts).

        Spans are half-open code point ranges, sorted by start and then by detector, and may overlap. Matched values are
        never copied into the result. A weak secret requires any complementary candidate, while a weak identifier or
        endpoint requires a reported secret. Overlapping parts are never linked, and distance ties go to the earlier
        part. A weak candidate contained in a strong part with the same role is redundant and is dropped. A span covers
        only the value; `match_start` is the start of the full regex match, such as the key of an assignment.

        Null and empty texts have no spans. Only the text is read, so ids may be null or duplicated.
        """

        def scan_batch(batch: pa.RecordBatch) -> ColumnBatch:
            spans = [[]] * batch.num_rows
            credentials = [[]] * batch.num_rows
            for row, _, parts in self._findings(batch["text"]):
                spans[row], credentials[row] = [part.span() for part in parts], list(
                    self._credentials(parts)
                )
            return {"secret_spans": spans, "credentials": credentials}

        return annotate(docs, scan_batch, _RESULT_SCHEMA)

    def redact(
        self,
        docs: DataFrame,
        mask: str = "[REDACTED]",
        roles: Iterable[str] = (SECRET, IDENTIFIER),
    ) -> DataFrame:
        """Replace reported parts in `roles` with `mask`. Overlapping parts share one mask, and null texts stay null."""
        redacted_roles = frozenset(roles)
        masked_col = f"{get_unused_column_prefix(docs)}masked"

        def redact_batch(batch: pa.RecordBatch) -> ColumnBatch:
            texts = [None] * batch.num_rows
            for row, text, parts in self._findings(batch["text"]):
                texts[row] = mask.join(
                    _iter_unmatched_text(
                        text,
                        [
                            part
                            for part in parts
                            if part.detector.role in redacted_roles
                        ],
                    )
                )
            return {masked_col: texts}

        return (
            annotate(docs, redact_batch, f"{masked_col} string")
            .withColumn("text", F.coalesce(masked_col, "text"))
            .drop(masked_col)
        )

    def inventory(self, docs: DataFrame, key: bytes) -> DataFrame:
        """Return one row per distinct reported secret in the corpus, for use as a revocation list.

        `fingerprint` is the HMAC-SHA256 of the value under `key`, so owners who have the key can look up their secrets
        and nobody else can run a dictionary attack on the list. The other columns are `kinds` (the detector kinds that
        matched), `documents` (the number of rows containing the secret), `first_doc_id`, `places` (total occurrences)
        and `linked` (the roles it is linked to in any document). Duplicate rows and rows with a null id are counted;
        null and empty texts are ignored.

        Secret values never leave the task that reads them. Partial aggregation before the shuffle prevents skew,
        however frequent a secret is.
        """
        if not key:
            raise ValueError(
                "Without a key, short secrets could be guessed from their fingerprints"
            )

        def fingerprint_batch(batch: pa.RecordBatch) -> ColumnBatch:
            leaks = [[]] * batch.num_rows
            for row, text, parts in self._findings(batch["text"]):
                leaks[row] = list(self._leaks(text, parts, key))
            return {"leaks": leaks}

        def union_arrays(name: str) -> Column:
            return F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))).alias(
                name
            )

        leaks_df = annotate(
            docs.select("doc_id", "text"), fingerprint_batch, _LEAKS_SCHEMA
        ).select("doc_id", F.inline("leaks"))
        return leaks_df.groupBy("fingerprint").agg(
            union_arrays("kinds"),
            F.count("*").alias("documents"),
            F.min("doc_id").alias("first_doc_id"),
            F.sum("places").alias("places"),
            union_arrays("linked"),
        )

    def _leaks(self, text: str, parts: list[_Candidate], key: bytes) -> Iterator[tuple]:
        index = _IntervalIndex(parts, self.reach)
        secrets_by_value = defaultdict(list)
        for secret in (part for part in parts if part.detector.role == SECRET):
            secrets_by_value[text[secret.start : secret.end]].append(secret)
        for value, occurrences in secrets_by_value.items():
            kinds = {part.detector.kind for part in occurrences}
            offsets = {part.start for part in occurrences}
            linked_roles = [
                role
                for role in (IDENTIFIER, ENDPOINT)
                if any(index.nearest(part, role) for part in occurrences)
            ]
            yield hmac.digest(key, value.encode(), "sha256").hex(), sorted(kinds), len(
                offsets
            ), linked_roles

    def _findings(
        self, texts: pa.BinaryArray
    ) -> Iterator[tuple[int, str, list[_Candidate]]]:
        """Yield the row index, decoded text and reported parts for each text with at least one reported part."""
        # Prefilter with one combined regex, since nearly all texts contain neither a secret nor a strong part.
        prefilter_patterns = [
            detector.pattern
            for detector in self.detectors
            if detector.role == SECRET or not detector.needs
        ]
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, "|".join(prefilter_patterns))
        ):
            text = texts[row].as_py().decode(errors="replace")
            if parts := self._reported(self._candidates(text)):
                yield row, text, parts

    def _candidates(self, text: str) -> list[_Candidate]:
        scope_breaks = [
            match.start()
            for match in re.finditer(self.scope_break, text, re.ASCII | re.MULTILINE)
        ]
        parts = []
        for rank, detector in enumerate(self.detectors):
            for match in re.finditer(detector.pattern, text, re.ASCII):
                start, end = match.span(match.lastindex or 0)
                if detector.plausible(text[start:end]):
                    parts.append(
                        _Candidate(
                            start,
                            rank,
                            end,
                            bisect_right(scope_breaks, start),
                            detector,
                            match.start(),
                        )
                    )
        return _drop_covered_weak_matches(parts)

    def _reported(self, parts: list[_Candidate]) -> list[_Candidate]:
        candidate_index = _IntervalIndex(parts, self.reach)
        secrets = [
            part
            for part in parts
            if part.detector.role == SECRET and candidate_index.support(part)
        ]
        secret_index = _IntervalIndex(secrets, self.reach)
        return sorted(
            secrets
            + [
                part
                for part in parts
                if part.detector.role != SECRET and secret_index.support(part)
            ]
        )

    def _credentials(self, parts: list[_Candidate]) -> Iterator[tuple]:
        index = _IntervalIndex(parts, self.reach)
        for secret in (part for part in parts if part.detector.role == SECRET):
            linked_parts = [
                index.nearest(secret, role) for role in (IDENTIFIER, ENDPOINT)
            ]
            if any(linked_parts):
                yield tuple(part and part.span() for part in (secret, *linked_parts))


class _IntervalIndex:
    """Lookup side of the interval join: parts grouped by scope and role, sorted both by start and by end."""

    def __init__(self, parts: list[_Candidate], reach: int) -> None:
        self._reach = reach
        self._by_start: dict[tuple[int, str], list[_Candidate]] = defaultdict(list)
        for part in sorted(parts):
            self._by_start[part.scope, part.detector.role].append(part)
        self._by_end = {
            key: sorted(group, key=_END) for key, group in self._by_start.items()
        }

    def nearest(self, part: _Candidate, role: str) -> _Candidate | None:
        """Return the closest non-overlapping part with `role` in the same scope, or None if none is within `reach`."""
        by_start, by_end = (
            index.get((part.scope, role), [])
            for index in (self._by_start, self._by_end)
        )
        before = bisect_right(by_end, part.start, key=_END)
        after = bisect_left(by_start, part.end, key=_START)
        gaps = [
            (part.start - other.end, other)
            for other in by_end[max(before - 1, 0) : before]
        ]
        gaps += [
            (other.start - part.end, other) for other in by_start[after : after + 1]
        ]
        return next((other for gap, other in sorted(gaps) if gap <= self._reach), None)

    def support(self, part: _Candidate) -> bool:
        """Return whether `part` is strong or has a nearby complementary part in this index."""
        return not part.detector.needs or any(
            self.nearest(part, role) for role in part.detector.needs
        )


def _drop_covered_weak_matches(parts: list[_Candidate]) -> list[_Candidate]:
    """Drop weak parts that are contained in a strong part with the same role."""
    retained, max_strong_end = [], defaultdict(int)
    for part in sorted(parts, key=lambda part: (part.start, bool(part.detector.needs))):
        role = part.detector.role
        if not part.detector.needs:
            max_strong_end[role] = max(max_strong_end[role], part.end)
        if not part.detector.needs or part.end > max_strong_end[role]:
            retained.append(part)
    return retained


def _iter_unmatched_text(text: str, parts: list[_Candidate]) -> Iterator[str]:
    """Yield the substrings of `text` before, between and after `parts`, which must be sorted by start."""
    cursor = 0
    for part in parts:
        if part.start >= cursor:
            yield text[cursor : part.start]
        cursor = max(cursor, part.end)
    yield text[cursor:]
