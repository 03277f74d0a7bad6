"""Text clean-up and search predicates."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatehouse.functions.columns import ColumnOrName, all_of, any_of

# The Unicode White_Space characters and the separators U+001C to U+001F, in code point order.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_PHRASE_OR_WORD = re.compile(r'"([^"]*)"(?!\S)|(\S+)')


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace from `text`."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def parse_search_terms(query: str) -> list[str]:
    """Split a search query on whitespace. A double-quoted phrase becomes a single term, without the quotes."""
    return [
        phrase or word
        for phrase, word in _PHRASE_OR_WORD.findall(query)
        if phrase or word
    ]


def matches_search(query: str, columns: Sequence[str]) -> Column:
    """Return true if every term in `query` occurs in at least one of `columns`.

    Matching is case-insensitive (per-character Unicode case folding), accent-sensitive and literal, with no wildcards.
    An empty query matches every row.
    """
    patterns = [f"(?iu){re.escape(term)}" for term in parse_search_terms(query)]
    return all_of(
        any_of(F.col(name).rlike(pattern) for name in columns) for pattern in patterns
    )
