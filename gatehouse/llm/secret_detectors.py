"""Regex detectors for the parts of a credential: access identifiers, secrets and endpoints."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

_MIN_ENTROPY_BITS_PER_CHAR = 4.0
# Placeholders used instead of a real value: variables, template fields, masked values and empty values.
_PLACEHOLDER = re.compile(
    r"[$%<{\[(].*|[*x.]+|null|none|nil|true|false|your[_-].*", re.IGNORECASE
)


class Detector(NamedTuple):
    """Detects one `kind` of credential part, whose `role` is identifier, secret or endpoint.

    `pattern` must be valid in both Python and RE2; character classes and case folding are ASCII-only. Each leftmost
    non-overlapping match yields its capture group, or the full match if it has none, and is then filtered by `plausible`.
    A detector with non-empty `needs` is *weak*: its parts are only reported alongside a part with one of those roles.
    """

    kind: str
    role: str
    pattern: str
    plausible: Callable[[str], bool] = bool
    needs: tuple[str, ...] = ()


def _meets_min_length(value: str) -> bool:
    return len(value) >= 6


def _is_not_placeholder(value: str) -> bool:
    return not _PLACEHOLDER.fullmatch(value)


def _has_high_entropy(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    has_all_char_classes = all(
        any(map(predicate, value))
        for predicate in (str.isupper, str.islower, str.isdigit)
    )
    return (
        has_all_char_classes
        and -sum(p * math.log2(p) for p in probabilities) >= _MIN_ENTROPY_BITS_PER_CHAR
    )


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?"
_URL_PART = r"[^\x00-\x20/:@]+"
_SECRET_KEYS = r"password|passwd|secret|token|api_?key"
_USER_KEYS = r"user(?:[_ ]?(?:name|id))?|\buid|login|(?:client|app|key)_?id|account_?(?:name|sid)"
_PASSWORD_KEYS = (
    r"pass(?:word|wd|phrase)?|pwd|secret|(?:secret|access|account|private)_?key"
)

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i:{_SECRET_KEYS}){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        _meets_min_length,
    ),
    Detector("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", SECRET, r"[0-9a-f]{24,}"),
    # Values that `assign` misses: too short, with unusual characters, or under a key that also has non-secret uses.
    Detector(
        "password",
        SECRET,
        rf"""(?i:{_PASSWORD_KEYS}){_ASSIGNMENT}([^\x00-\x20"',;]{{3,}})""",
        _is_not_placeholder,
        needs=(IDENTIFIER, ENDPOINT),
    ),
    Detector(
        "url_password",
        SECRET,
        rf"://{_URL_PART}:({_URL_PART})@",
        _is_not_placeholder,
        needs=(IDENTIFIER,),
    ),
    # URLs often contain random strings, so an endpoint is not evidence that such a string is a secret.
    Detector(
        "key",
        SECRET,
        r"[A-Za-z0-9+/_-]{32,}={0,2}",
        _has_high_entropy,
        needs=(IDENTIFIER,),
    ),
    Detector(
        "user",
        IDENTIFIER,
        rf"(?i:{_USER_KEYS}){_ASSIGNMENT}([A-Za-z0-9@_.+-]{{2,}})",
        _is_not_placeholder,
        (SECRET,),
    ),
    Detector(
        "url_user",
        IDENTIFIER,
        rf"://({_URL_PART}):{_URL_PART}@",
        _is_not_placeholder,
        needs=(SECRET,),
    ),
    Detector(
        "url_host",
        ENDPOINT,
        rf"[A-Za-z0-9]://(?:[^\x00-\x20/@]*@)?({_HOST})",
        needs=(SECRET,),
    ),
    Detector(
        "host",
        ENDPOINT,
        rf"""(?i:host(?:name)?|server|endpoint){_ASSIGNMENT}({_HOST})(?:[\x00-\x20"',;]|$)""",
        _is_not_placeholder,
        needs=(SECRET,),
    ),
)
