"""Tests for column expressions, using Python's string, JSON and date handling as the reference."""

from __future__ import annotations

import json
import sys
from datetime import UTC, date, datetime
from random import Random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gatehouse.functions import strict_json
from gatehouse.functions.clock import (
    END_OF_TIME,
    HOUR,
    TimeRange,
    time_bucket_index,
    to_local_date,
    elapsed_micros,
    floor_time,
    start_of_day,
    parse_iso_timestamp,
)
from gatehouse.functions.text import (
    WHITE_SPACE,
    matches_search,
    parse_search_terms,
    strip,
)
from tests.support.rows import at, collect_as_map, records

_TRICKY_TEXT = st.text('"\\:,{}[] nul\n\t\x00é嵐😀end', max_size=6) | st.sampled_from(
    ["null", '":null', "true"]
)
_JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.sampled_from([0, 0.0, 1.5, 2**31, 10**45])
    | _TRICKY_TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.sampled_from(["a", "b", "end", '"a']), children),
    max_leaves=5,
)
_DOCUMENTS = (
    st.fixed_dictionaries({}, optional={"a": _JSON_VALUES, "b": _JSON_VALUES})
    | _JSON_VALUES
)


def make_text_df(spark, values):
    return spark.createDataFrame(
        pa.table({"text": pa.array(list(values), pa.string())})
    )


def parse_with_python(text):
    result = dict.fromkeys(["string", "int", "flag", "strings"]) | {
        "is_object": False,
        "is_other": False,
    }
    try:
        document = json.loads(text, parse_constant=int)
    except (ValueError, TypeError):
        return result
    result |= {
        "is_object": isinstance(document, dict),
        "is_other": not isinstance(document, dict),
    }
    if isinstance(document, dict) and "a" in document:
        value = document["a"]
        result["string"] = value if isinstance(value, str) else None
        result["int"] = (
            value if type(value) is int and -(2**31) <= value < 2**31 else None
        )
        result["flag"] = bool(value)
        result["strings"] = (
            value
            if isinstance(value, list) and all(type(item) is str for item in value)
            else None
        )
    return result


def assert_matches_python_parser(spark, documents):
    token = F.col("document.a")
    parsed_df = strict_json.with_json_object(
        make_text_df(spark, documents), "document", F.col("text"), ["a", "b"]
    ).select(
        "text",
        strict_json.as_string(token).alias("string"),
        strict_json.as_int(token).alias("int"),
        strict_json.as_boolean(token).alias("flag"),
        strict_json.as_string_array(token).alias("strings"),
        F.col("document").isNotNull().alias("is_object"),
        strict_json.is_non_object_json(F.col("text")).alias("is_other"),
    )
    for row in records(parsed_df):
        assert row == {"text": row["text"], **parse_with_python(row["text"])}


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(_DOCUMENTS, min_size=10, max_size=25))
def test_strict_json_matches_python_on_valid_and_mutated_documents(spark, values):
    rng = Random(0)
    valid_docs = [
        json.dumps(value, separators=(",", ":"), ensure_ascii=False) for value in values
    ]
    valid_docs += [json.dumps(value, indent=1) for value in values]
    # Fuzz the documents by inserting, replacing or deleting one character.
    mutated_docs = [
        text[:position]
        + rng.choice(["", *'"\\,:{}[]0 x'])
        + text[position + rng.randrange(2) :]
        for text in valid_docs
        if "\\ud" not in text
        for position in rng.choices(range(len(text) + 1), k=20)
    ]
    assert_matches_python_parser(spark, valid_docs + mutated_docs)


def test_strict_json_matches_python_on_edge_cases(spark):
    # Synthetic documents designed to bypass strict parsing; lenient parsers mishandle them.
    documents = [
        None,
        "",
        " ",
        "1 2",
        '"end"',
        '1,"end"',
        "{'a':1}",
        '{"a":1,}',
        '{"a":01,"b":1}',
        '{"a":NaN}',
        '{"a":"\t","b":1}',
        '{"a":"\t}',
        "{null:1}",
        '{"a":nullx}',
        '{"a":1} x',
        '{"a":1}]',
        '{"a":1},{"end":"end"}',
        '{"a":1},{"end":"end"}]}',
        '{"a":1}],"items":[{"a":2}',
        '\ufeff{"a":1}',
        '{"a":1,"b":2}\n',
        '{"a":"first","a":"last"}',
        '{"a":"first","a":null}',
        '{"a":{"x":1,"x":2},"b":[{"y":1,"y":2}]}',
        '{"\\u0061":null}',
        '{"a":"\\":null"}',
        '{"a":-0}',
        '{"a":0e5}',
        '{"a":[ ]}',
        '{"a":"' + '\\"' * 20_000 + '"}',
        '{"a":"' + '\\"' * 20_000,
    ]
    assert_matches_python_parser(spark, documents)


def test_strip_matches_python_strip(spark):
    assert WHITE_SPACE == "".join(filter(str.isspace, map(chr, range(sys.maxunicode))))
    samples = [
        f"{space}a{space}b{space * 2}" for space in WHITE_SPACE + "\u200b\ufeff\x00"
    ] + [WHITE_SPACE, ""]
    stripped_df = make_text_df(spark, samples).withColumn("stripped", strip("text"))
    assert collect_as_map(stripped_df, "text", "stripped") == {
        text: text.strip() for text in samples
    }


def test_parse_search_terms_splits_words_and_quoted_phrases():
    assert parse_search_terms('  one "two  three" fo"ur "open ""') == [
        "one",
        "two  three",
        'fo"ur',
        '"open',
    ]
    assert parse_search_terms("") == []


def test_search_ignores_case_but_not_accents_and_has_no_wildcards(spark):
    df = make_text_df(
        spark, ["Émile", "emile", "a.b", "axb", "100%", "a_b", "x\\Ey", "ΟΔΟΣ"]
    )

    def find_matches(query):
        return {
            row["text"] for row in records(df.where(matches_search(query, ["text"])))
        }

    assert find_matches("éM") == {"Émile"}
    assert find_matches("EM") == {"emile"}
    assert find_matches("οδος") == {"ΟΔΟΣ"}
    assert [find_matches(query) for query in (".", "%", "_", "\\E")] == [
        {"a.b"},
        {"100%"},
        {"a_b"},
        {"x\\Ey"},
    ]


def test_parse_iso_timestamp_accepts_only_valid_timestamps_with_offset(strained):
    expected = {
        "2025-03-01T08:00:00Z": at("1 08:00"),
        "2025-03-01T08:00:00.000001Z": at("1 08:00:00.000001"),
        "2025-03-01T08:00:00,1234569Z": at("1 08:00:00.123456"),
        "2025-03-01T16:00+08": at("1 08:00"),
        "2025-03-01T02:30:00-05:30": at("1 08:00"),
        "2025-03-01T09:00:00+0100": at("1 08:00"),
        "20250301T080000Z": at("1 08:00"),
        "20250301T133000.25+0530": at("1 08:00:00.25"),
        "2025-03-01T08Z": at("1 08:00"),
        "2025-03-01T08.5Z": at("1 08:30"),
        "2025-03-01T08:00,5Z": at("1 08:00:30"),
        "2025-060T08:00Z": at("1 08:00"),
        "2025W096T07-01": at("1 08:00"),
        "2025-W01-1T00Z": datetime(2024, 12, 30, tzinfo=UTC),
        "0001-01-01T00:00:00Z": datetime(1, 1, 1, tzinfo=UTC),
    } | dict.fromkeys(
        [
            "2025-02-30T08:00:00Z",
            "2025-03-01T25:00:00Z",
            "2025-03-01T08:00:00+25:00",
            "2025-03-01T08:00:00",
            "2025-03-01 08:00:00Z",
            "2025-03-01T08:00:00Z\n",
            "2025-03-01",
            "20250230T080000Z",
            "2025-366T08Z",
            "2025-W53-1T08Z",
            "2025-0301T08Z",
            "2025-03-01T08:60Z",
            "",
            "now",
        ]
    )
    parsed_df = make_text_df(strained, expected).withColumn(
        "ts", parse_iso_timestamp(F.col("text"))
    )
    assert collect_as_map(parsed_df, "text", "ts") == expected


def test_pre_epoch_timestamps_round_down(strained):
    ts = F.timestamp_micros(F.lit(-1))
    (row,) = records(
        strained.range(1).select(
            time_bucket_index(ts, HOUR), to_local_date(ts), floor_time(ts, HOUR)
        )
    )
    assert list(row.values()) == [
        -1,
        date(1969, 12, 31),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]


def test_dst_transition_days_last_23_or_25_hours(strained):
    days_df = make_text_df(
        strained, ["2025-03-09", "2025-03-10", "2025-11-02"]
    ).withColumn("day", F.col("text").cast("date"))
    day_hours = (
        elapsed_micros(
            start_of_day("day", "America/Chicago"),
            start_of_day(F.date_add("day", 1), "America/Chicago"),
        )
        / HOUR
    )
    assert list(
        collect_as_map(days_df.withColumn("hours", day_hours), "text", "hours").values()
    ) == [23, 24, 25]


def test_time_range_bounds_are_inclusive():
    assert TimeRange(1, 5).overlaps(TimeRange(5, 9))
    assert not TimeRange(1, 5).overlaps(TimeRange(6, 9))
    assert TimeRange(1, 5).widened(1).overlaps(TimeRange(6, 9))
    assert TimeRange(1, END_OF_TIME).overlaps(TimeRange(10**15, 10**15))
