"""Align the tokens of two tokenizers and count the aligned pairs across a corpus with an external merge sort.

A text is split into *groups* wherever tokens from both tokenizers end at the same byte. Every A token is *linked* to
every B token in its group, and a pair of ids is counted once per document in which it is linked. This produces about
one record per three bytes of text, far too many to shuffle as rows, so counting takes three steps:

1. Each task sorts its records in a bounded buffer and spills them as compressed runs, one per radix partition.
2. The runs of each partition are heap-merged with a bounded fan-in until a single run holds the partition's totals.
3. Each run is scored against those totals, and the partial scores are joined back to the documents of its spill.

No task receives more than about `fan_in` runs, so frequent pairs or texts do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gatehouse.functions.rows import deduplicate_by_key
from gatehouse.llm.frames import (
    ROW_KEY,
    join_annotations,
    alias_columns,
    row_key_columns,
    text_bytes,
    working_tables,
)
from gatehouse.llm.pieces import ColumnBatch, map_partitions, prepare_arrow_udf
from gatehouse.llm.spill_runs import (
    SpillBuffer,
    PairTotals,
    merge_counts,
    decompress_ints,
)
from gatehouse.llm.token_groups import TokenizerPair, split_pairs
from gatehouse.sources.scratch import materialize

_FRAME_COLUMNS = ["pairs", "holders", "slots", "links"]
_SIZE_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
_SCORE_COLUMNS = ["n_best", "count_sum"]
# A single pass over the texts emits two row types: one per document (`slot` is set) and one per run (`radix` is set).
_SPILL_SCHEMA = ", ".join(
    [
        *(
            f"{name} bigint"
            for name in ("spill", "slot", "radix", *ROW_KEY, *_SIZE_COLUMNS)
        ),
        *(f"{name} binary" for name in _FRAME_COLUMNS),
        "groups string",
    ]
)


class Alignment(NamedTuple):
    """Result of `TokenAligner.align`.

    `pairs` has the columns `a_id`, `b_id`, `documents` (the pair's document count) and `is_best` (whether that count is
    the maximum for the A id).
    """

    documents: DataFrame
    pairs: DataFrame


@dataclass(frozen=True)
class TokenAligner:
    """Corpus-wide token aligner.

    Each task spills after `spill_records` records, and each merge reads about `fan_in` runs. Both settings affect only
    performance.
    """

    spill_records: int = 1 << 22
    fan_in: int = 128

    def align(
        self,
        docs: DataFrame,
        tokenizers: TokenizerPair,
        store_groups: Callable[[Column], Column] | None = None,
    ) -> Alignment:
        """Align each text's tokens under A and B. A space is prepended for tokenizer A; B adds that space itself.

        Adds to every row the token counts `n_a` and `n_b`, `n_groups`, `n_links`, `count_sum` (the sum of the
        corpus-wide counts of its links) and `n_best` (the number of its links with the highest count for their A id,
        including ties). `groups` holds the token ids in the format `a1,a2|b1;a3|b2,b3`. It is several times larger than
        the text, so `store_groups` can be used to shrink it before it is written.

        Special token strings are treated as plain text. A text that is null, empty, or does not round-trip byte for
        byte through either tokenizer has no tokens, so it gets zero counts and empty `groups`. Every row counts as a
        document, including duplicates and rows with a null id.
        """
        if self.fan_in < 2:
            raise ValueError("A merge must take at least two runs")
        spark = docs.sparkSession
        column_names = StructType.fromDDL(_SPILL_SCHEMA).names
        broadcast_tokenizers = spark.sparkContext.broadcast(tokenizers)

        def spill_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
            for columns in self._spill(batches, broadcast_tokenizers.value):
                yield dict.fromkeys(
                    column_names, [None] * len(columns["spill"])
                ) | columns

        with working_tables(spark) as checkpoint:
            spilled_df = map_partitions(
                docs.select(*alias_columns(row_key_columns()), text_bytes()),
                spill_partition,
                _SPILL_SCHEMA,
            )
            groups = store_groups(F.col("groups")) if store_groups else F.col("groups")
            spilled_df = checkpoint(spilled_df.withColumn("groups", groups), "spilled")
            runs = spilled_df.where(F.col("radix").isNotNull()).select(
                "spill", "radix", *_FRAME_COLUMNS
            )
            num_stripes = max(
                1, math.ceil(runs.select("spill").distinct().count() / self.fan_in)
            )
            runs = runs.withColumn(
                "stripe", F.pmod(F.xxhash64("spill"), F.lit(num_stripes))
            )

            totals = materialize(self._totals(runs, num_stripes), "pair_totals")
            doc_stats_df = spilled_df.where(F.col("slot").isNotNull())
            scored_df = doc_stats_df.join(
                _compute_scores(runs, totals, num_stripes), ["spill", "slot"], "left"
            ).fillna(0, _SCORE_COLUMNS)
            annotations_df = deduplicate_by_key(
                scored_df.select(*ROW_KEY, *_SIZE_COLUMNS, *_SCORE_COLUMNS, "groups"),
                *ROW_KEY,
            )
            annotations_df = materialize(annotations_df, "alignments")
        return Alignment(
            join_annotations(docs, annotations_df, row_key_columns()), _pairs(totals)
        )

    def _spill(
        self, batches: Iterator[pa.RecordBatch], tokenizers: TokenizerPair
    ) -> Iterator[ColumnBatch]:
        spill_id = TaskContext.get().partitionId() << 32
        buffer = SpillBuffer()
        for batch in batches:
            if buffer.records >= self.spill_records or not buffer.has_room_for(
                batch.num_rows
            ):
                yield _spill_to_rows(spill_id, buffer)
                spill_id, buffer = spill_id + 1, SpillBuffer()
            columns, links = tokenizers.align(batch["text"])
            slots = buffer.add(links, batch.num_rows)
            key_columns = {name: batch[name] for name in ROW_KEY}
            yield {
                "spill": np.full(len(slots), spill_id),
                "slot": slots,
                **key_columns,
                **columns,
            }
        yield _spill_to_rows(spill_id, buffer)

    def _totals(self, runs: DataFrame, num_stripes: int) -> DataFrame:
        """Merge runs in as many passes as needed to leave one run of counts per radix partition."""
        counts = runs.select("radix", "stripe", "pairs", "holders")

        def merge_stripe(group: pa.Table) -> pa.Table:
            rows = group.to_pylist()
            merged = {
                "radix": rows[0]["radix"],
                "stripe": rows[0]["stripe"] // self.fan_in,
                **merge_counts(rows),
            }
            return pa.Table.from_pylist([merged], group.schema)

        while True:
            counts = counts.groupBy("radix", "stripe").applyInArrow(
                merge_stripe, counts.schema
            )
            if num_stripes == 1:
                return counts.drop("stripe")
            num_stripes = math.ceil(num_stripes / self.fan_in)


def _spill_to_rows(spill_id: int, buffer: SpillBuffer) -> ColumnBatch:
    runs = buffer.runs()
    frames = {name: [run[name] for run in runs.values()] for name in _FRAME_COLUMNS}
    return {"spill": [spill_id] * len(runs), "radix": list(runs), **frames}


def _compute_scores(runs: DataFrame, totals: DataFrame, num_stripes: int) -> DataFrame:
    """Compute `_SCORE_COLUMNS` for each `spill` and `slot`, up to the last slot that has a link."""

    def compute_partial_scores(
        stripe_runs: pa.Table, totals_table: pa.Table
    ) -> pa.Table:
        pair_totals = PairTotals.read(totals_table.to_pylist()[0])
        rows = [
            {"spill": run["spill"], **pair_totals.contributions(run)}
            for run in stripe_runs.to_pylist()
        ]
        return pa.Table.from_pylist(rows, arrow_schema)

    def sum_partial_scores(group: pa.Table) -> pa.Table:
        sums = {
            name: _padded_sum(
                [decompress_ints(frame) for frame in group[name].to_pylist()]
            )
            for name in _SCORE_COLUMNS
        }
        slots = np.arange(len(sums["n_best"]))
        return pa.table(
            {
                "spill": np.full(len(slots), group["spill"][0].as_py()),
                "slot": slots,
                **sums,
            }
        )

    partial_schema = "spill bigint, n_best binary, count_sum binary"
    arrow_schema = prepare_arrow_udf(runs.sparkSession, partial_schema)
    replicated_totals = totals.withColumn(
        "stripe", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_stripes - 1)))
    )
    cogrouped = runs.groupBy("radix", "stripe").cogroup(
        replicated_totals.groupBy("radix", "stripe")
    )
    partial_scores = cogrouped.applyInArrow(compute_partial_scores, partial_schema)
    return partial_scores.groupBy("spill").applyInArrow(
        sum_partial_scores, "spill bigint, slot bigint, n_best bigint, count_sum bigint"
    )


def _padded_sum(vectors: list[np.ndarray]) -> np.ndarray:
    total = np.zeros(max(map(len, vectors)), np.int64)
    for vector in vectors:
        total[: len(vector)] += vector
    return total


def _pairs(totals: DataFrame) -> DataFrame:
    def decode_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for merged_run in (row for batch in batches for row in batch.to_pylist()):
            pairs, doc_counts, is_best = PairTotals.read(merged_run)
            yield pa.record_batch(
                [*split_pairs(pairs), doc_counts, is_best],
                ["a_id", "b_id", "documents", "is_best"],
            )

    return totals.mapInArrow(
        decode_totals, "a_id bigint, b_id bigint, documents bigint, is_best boolean"
    )
