"""Helpers for building small test corpora. All texts are synthetic, generated from numbered placeholder words."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.rows import Record, records

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score predicted size target taken copies kept component_id n_shingles n_words n_hit item_ids hit_spans "
    "contaminated removed_spans shard slot lang_pred licenses text_hash label weight words count bucket _spare_"
).split()


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from `rows`, coalesced to three partitions. Missing trailing values are null."""
    schema = StructType.fromDDL(ddl)
    row_dicts = [dict(zip(schema.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    ).coalesce(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from `rows`, adding the `CONFLICTING_COLUMNS` and a column with a dotted name."""
    return table(spark, DOCUMENTS_DDL, rows).withColumns(
        {name: F.lit("own") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def collect_checked_records(result_df: DataFrame, *added_columns: str) -> list[Record]:
    """Collect `result_df`, asserting that all conflicting columns except `added_columns` are unchanged."""
    rows = records(result_df)
    passthrough_columns = [
        name for name in [*CONFLICTING_COLUMNS, "odd.name"] if name not in added_columns
    ]
    assert all(row[name] == "own" for row in rows for name in passthrough_columns)
    assert len(set(result_df.columns)) == len(result_df.columns)
    return rows


def random_words(seed: object, length: int, vocabulary: int = 5_000) -> list[str]:
    """Generate `length` random words."""
    rng = random.Random(str(seed))
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def replace_random_words(words: list[str], seed: object, num_edits: int) -> list[str]:
    """Return `words` with `num_edits` of them replaced by words that occur nowhere else."""
    positions = set(random.Random(str(seed)).sample(range(len(words)), num_edits))
    return [
        f"new{seed}x{i}" if i in positions else word for i, word in enumerate(words)
    ]


def edge_case_rows(first_id: int) -> list[tuple]:
    """Return rows with null, blank, non-alphabetic, non-BMP and very long texts, a duplicate row and two null IDs."""
    texts = [
        None,
        "",
        " \t\r\n",
        "42 !?",
        "\U0001f600 é 中\x00 z",
        " ".join(random_words("long", 250_000)),
    ]
    rows = list(enumerate(texts, first_id))
    return [*rows, rows[3], (None, "no id here"), (None, None)]
