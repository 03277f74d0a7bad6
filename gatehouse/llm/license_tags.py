"""Parse SPDX expressions in tags such as `SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-3.0-only`."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import NamedTuple

from gatehouse.llm.license_templates import CATEGORIES, LicenseTemplate

_LICENSE_ID_PATTERN = r"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?\+?"
_TERM_PATTERN = (
    rf"(?:\( *)*{_LICENSE_ID_PATTERN}(?: +WITH +{_LICENSE_ID_PATTERN})?(?: *\))*"
)
_TAG_PATTERN = re.compile(
    rf"""[\w\s*#/-]*["']? *[:=][\s*#/]*["']?({_TERM_PATTERN}(?: +(?:AND|OR) +{_TERM_PATTERN})*)"""
)
_VERSION_SUFFIX_PATTERN = re.compile(r"(?:\+|-only|-or-later)$", re.IGNORECASE)
_UNKNOWN_RANK = len(CATEGORIES)


class LicenseTag(NamedTuple):
    """A parsed tag: its licenses, the category of the whole expression, and its end offset in code points."""

    licenses: list[str]
    category: str | None
    end: int


def parse_license_tag(
    text: str, start: int, templates_by_name: Mapping[str, LicenseTemplate]
) -> LicenseTag | None:
    """Parse the tag whose key begins at `start`, or return None if the key has no value.

    `templates_by_name` is keyed by lowercase license name. `AND` resolves to the most restrictive category, since all
    terms apply; `OR` resolves to the least restrictive, since any term may be chosen. Unknown licenses are reported as
    written. If every alternative requires an unknown license, the category is None.
    """
    match = _TAG_PATTERN.match(text, start)
    if match is None:
        return None
    licenses, rank_stack = [], [
        [0]
    ]  # Per nesting level, the restrictiveness rank of each OR alternative so far
    for token in re.findall(
        rf"WITH +{_LICENSE_ID_PATTERN}|[()]|{_LICENSE_ID_PATTERN}",
        match[1] + ")" * match[1].count("("),
    ):
        rank = 0
        if token == "(":
            rank_stack.append([0])
        elif token == "OR":
            rank_stack[-1].append(0)
        elif token == ")":
            rank = min(rank_stack.pop()) if len(rank_stack) > 1 else 0
        elif token != "AND" and not token.startswith("WITH "):
            template = templates_by_name.get(
                _VERSION_SUFFIX_PATTERN.sub("", token).lower()
            )
            licenses.append(template.license if template else token)
            rank = CATEGORIES.index(template.category) if template else _UNKNOWN_RANK
        rank_stack[-1][-1] = max(rank_stack[-1][-1], rank)
    return LicenseTag(licenses, (*CATEGORIES, None)[min(rank_stack[0])], match.end())
