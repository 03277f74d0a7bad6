"""Strict, type-aware parsing of untrusted JSON using Spark's built-in parser.

Login bodies, broker payloads and seed documents share three requirements: trailing text is an error, duplicate keys
resolve to the last value, and `"1"`, `1`, `null` and a missing key remain distinguishable. `try_parse_json` rejects
duplicate keys, `from_json` coerces every value to a string, and both ignore trailing text. The input is therefore
preprocessed before it is passed to `from_json`:

* every string is prefixed with a quote as a type marker, and a `null` member becomes the unmarked string `null`;
* the document is wrapped in an array and followed by an unmarked sentinel. The input cannot forge the sentinel, and it
  is parsed as the second element only if exactly one value precedes it.

Each field is then a *token*: a marked string, the JSON text of any other value, or SQL null if the key is missing. The
`as_*` functions convert tokens to typed columns.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.columns import evaluate_once, is_true

_STRING_MARKER = '"'
_PLAIN_VALUE = r'(?:("[^"\\\x00-\x1f]*+)"|(0|[1-9]\d{0,17}))'
_STRING_LITERAL = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_NULL_MEMBER = r'(?<!\\)("\s*+:\s*+)null'
_OBJECT_START = r"\A\s*\{"
_INTEGER = r"\A-?\d+\z"
_FALSE_OR_EMPTY = (
    rf"\A(false|null|{_STRING_MARKER}|-?0(\.0+)?([eE][+-]?\d+)?|\[\s*\]|\{{\s*\}})\z"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def with_json_object(
    df: DataFrame, output_col: str, text: Column, fields: Sequence[str]
) -> DataFrame:
    """Add the struct column `output_col` with one token per field, or null if `text` is not a strict JSON object.

    Producers almost always send exactly `fields`, in order and with simple values. Those payloads take a fast path
    that uses a single regex, which is much cheaper than the JSON parser.
    """
    members_pattern = ",".join(
        f'"{re.escape(field)}":{_PLAIN_VALUE}' for field in fields
    )
    fast_path_pattern = rf"\A\{{{members_pattern}\}}\z"
    is_fast_path = F.col("_is_usual")
    group_refs = "\n".join(
        f"${2 * index + 1}${2 * index + 2}" for index in range(len(fields))
    )
    full_parse = _parse(
        text, '{"end":"end"}', f"struct<{_build_token_ddl(fields)}, end: string>"
    )
    parse_results = F.struct(
        F.when(
            is_fast_path,
            F.split(F.regexp_replace(text, fast_path_pattern, group_refs), "\n"),
        ).alias("tokens"),
        F.when(~is_fast_path, full_parse).alias("parsed"),
    )

    tokens = F.col(output_col)["tokens"]
    parsed = F.col(output_col)["parsed"]
    document = F.get(parsed["items"], 0)
    sentinel = F.get(parsed["items"], 1)["end"]
    is_valid = parsed["damage"].isNull() & document.isNotNull() & sentinel.isNotNull()
    value = F.when(
        is_fast_path,
        F.struct(*[tokens[index].alias(field) for index, field in enumerate(fields)]),
    )
    return (
        df.withColumn("_is_usual", text.rlike(fast_path_pattern))
        .withColumn(output_col, evaluate_once(parse_results))
        .withColumn(
            output_col,
            evaluate_once(value.when(is_valid, _unmark_fields(document, fields))),
        )
        .drop("_is_usual")
    )


def is_non_object_json(text: Column) -> Column:
    """Return true if `text` is strict JSON but not an object."""
    parsed = _parse(text, '"end"', "string")
    return is_true(
        ~text.rlike(_OBJECT_START)
        & parsed["damage"].isNull()
        & (F.get(parsed["items"], 1) == "end")
    )


def as_string(token: Column) -> Column:
    """Return the token's value if it is a string, otherwise null."""
    return F.when(
        token.startswith(_STRING_MARKER),
        F.substr(token, F.lit(len(_STRING_MARKER) + 1)),
    )


def as_int(token: Column) -> Column:
    """Return the token's value if it is an integer that fits in 32 bits, otherwise null."""
    return F.when(token.rlike(_INTEGER), token.try_cast("int"))


def as_boolean(token: Column) -> Column:
    """Return false for `false`, `null`, zero or an empty string, array or object; null if missing; otherwise true."""
    return ~token.rlike(_FALSE_OR_EMPTY)


def as_text(token: Column) -> Column:
    """Render any value as text: `None`, `True` and `False` for JSON literals, digits for numbers, null if missing.

    Arrays and objects are replaced with placeholders so that nested content is never passed downstream.
    """
    return F.coalesce(
        as_string(token),
        F.when(token == "null", "None")
        .when(token == "true", "True")
        .when(token == "false", "False")
        .when(token.startswith("["), "[...]")
        .when(token.startswith("{"), "{...}")
        .otherwise(token),
    )


def as_string_array(token: Column) -> Column:
    """Return the token's value if it is an array containing only strings, otherwise null."""
    items = F.from_json(F.when(token.startswith("["), token), "array<string>")
    return F.when(
        F.forall(items, lambda item: is_true(item.startswith(_STRING_MARKER))),
        F.transform(items, as_string),
    )


def as_object(token: Column, fields: Sequence[str]) -> Column:
    """Return a struct with one token per field if the value is an object, otherwise null."""
    return F.when(
        token.startswith("{"),
        _unmark_fields(
            F.from_json(token, f"struct<{_build_token_ddl(fields)}>"), fields
        ),
    )


def _parse(text: Column, sentinel: str, element_type: str) -> Column:
    marked = F.regexp_replace(text, _STRING_LITERAL, rf'"\\{_STRING_MARKER}$1')
    marked = F.when(
        text.contains("null"), F.regexp_replace(marked, _NULL_MEMBER, '$1"null"')
    ).otherwise(marked)
    wrapped = F.concat(F.lit('{"items":['), marked, F.lit(f",{sentinel}]}}"))
    return F.from_json(
        wrapped, f"items array<{element_type}>, damage string", _STRICT_JSON_OPTIONS
    )


def _build_token_ddl(fields: Sequence[str]) -> str:
    return ", ".join(f"`{_STRING_MARKER}{field}`: string" for field in fields)


def _unmark_fields(document: Column, fields: Sequence[str]) -> Column:
    return F.struct(
        *[document[_STRING_MARKER + field].alias(field) for field in fields]
    )
