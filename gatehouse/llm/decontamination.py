"""Detect benchmark questions and answers in a corpus with an Aho-Corasick automaton.

Texts and benchmark items use the same normalisation: A-Z is lowercased, and all non-alphanumeric ASCII characters are
separators. Every word n-gram of an item is added to the automaton, which matches each text in a single pass regardless
of the number of items. The corpus is scanned once, without a shuffle.

The automaton is built once and distributed to the executors as a file, which their workers share by memory-mapping it.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.columns import coalesce_zero
from gatehouse.llm.automaton import UNKNOWN, AhoCorasickAutomaton
from gatehouse.llm.frames import text_bytes
from gatehouse.llm.pieces import ColumnBatch, annotate
from gatehouse.llm.words import (
    STRIP_PUNCTUATION_TABLE,
    TokenizedTexts,
    enumerate_groups,
)

_RESULT_SCHEMA = (
    "n_words bigint, n_hit bigint, item_ids array<string>, "
    "hit_spans array<struct<start: bigint, end: bigint, first_word: bigint, words: bigint>>"
)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = 128 << 20,
) -> DataFrame:
    """Flag passages in `docs` that match `window` consecutive words of a benchmark item, or all of a shorter item.

    `benchmark` has an `item_id` and the text `fields`, such as a question and an answer. Adds `n_words`, `n_hit`,
    `contaminated`, the sorted `item_ids` as strings, and `hit_spans`: code point ranges of the original text, each
    with the range of words that it covers.

    Matching uses only the text, so ids may be null or duplicated. Fields without words match nothing and duplicate
    items count once. An item with a null id still flags words but is omitted from `item_ids`.

    Per byte of benchmark text, the automaton uses about 25 bytes on each executor, and three times that on the driver
    during the build. `automaton_bytes` limits driver memory: a larger benchmark is built in shards, all of which are
    matched in the same scan.
    """
    texts = F.explode(F.array(*[F.col(name).cast("string") for name in fields])).alias(
        "text"
    )
    items_df = (
        benchmark.select(F.col("item_id").cast("string"), texts)
        .select("item_id", text_bytes())
        .distinct()
    )
    num_shards = max(
        1,
        math.ceil(
            items_df.agg(coalesce_zero(F.sum(F.length("text")))).first()[0]
            / automaton_bytes
        ),
    )
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards))
    index_files = [
        _BenchmarkIndex.send_out(items_df.where(shard_id == shard), window)
        for shard in range(num_shards)
    ]
    scanned_df = annotate(
        docs,
        lambda batch: _scan(batch["text"], [*map(_BenchmarkIndex, index_files)]),
        _RESULT_SCHEMA,
    )
    return scanned_df.withColumn("contaminated", F.col("n_hit") > 0)


def _scan(texts: pa.BinaryArray, shards: list[_BenchmarkIndex]) -> ColumnBatch:
    words = TokenizedTexts.split(texts, STRIP_PUNCTUATION_TABLE)
    ranges = []
    item_ids = [set() for _ in range(len(texts))]
    for shard in shards:
        starts, stops, states = shard.occurrences(words)
        ranges.append([starts, stops])
        for row, state in set(
            zip(words.owners[starts].tolist(), states.tolist(), strict=True)
        ):
            item_ids[row].update(shard.item_ids(state))

    starts, stops = words.merge_ranges(*np.hstack(ranges))
    first_word = starts - words.first[words.owners[starts]]
    return {
        "n_words": words.counts,
        "n_hit": words.covered(starts, stops),
        "item_ids": [sorted(matched_ids - {None}) for matched_ids in item_ids],
        "hit_spans": words.spans(
            starts, stops, first_word=first_word, words=stops - starts
        ),
    }


class _BenchmarkIndex:
    """An n-gram index of one benchmark shard: the automaton, its vocabulary, and the items for each accepting state."""

    @staticmethod
    def send_out(items_df: DataFrame, window: int) -> str:
        """Build the index file for `items_df`, distribute it with `addFile`, and return its `SparkFiles` name."""
        items_table = items_df.toArrow()
        words = TokenizedTexts.split(
            items_table["text"].combine_chunks(), STRIP_PUNCTUATION_TABLE
        )
        lengths = np.minimum(words.counts, window)
        item_indices, offsets = enumerate_groups(
            np.where(lengths > 0, words.counts - lengths + 1, 0)
        )
        automaton, end_states = AhoCorasickAutomaton.build(
            words.ids, words.first[item_indices] + offsets, lengths[item_indices]
        )

        arrays = {
            name: pa.array(values) for name, values in automaton._asdict().items()
        }
        arrays["holders"] = pa.array(np.sort(end_states << 32 | item_indices))
        arrays |= {
            "vocabulary": words.encoded.dictionary,
            "ids": items_table["item_id"].combine_chunks(),
        }
        columns = [
            pa.LargeListArray.from_arrays([0, len(values)], values)
            for values in arrays.values()
        ]
        batch = pa.record_batch(columns, list(arrays))
        path = Path(
            SparkFiles.getRootDirectory(),
            "automata",
            f"benchmark-{uuid.uuid4().hex}.arrow",
        )
        path.parent.mkdir(exist_ok=True)
        with pa.ipc.new_file(path, batch.schema) as writer:
            writer.write(batch)
        items_df.sparkSession.sparkContext.addFile(str(path))
        return path.name

    def __init__(self, name: str) -> None:
        batch = pa.ipc.open_file(pa.memory_map(SparkFiles.get(name))).get_batch(0)
        self._automaton = AhoCorasickAutomaton(
            *(batch[field].values.to_numpy() for field in AhoCorasickAutomaton._fields)
        )
        self._holders = batch["holders"].values.to_numpy()
        self._vocabulary = batch["vocabulary"].values
        self._ids = batch["ids"].values

    def occurrences(self, words: TokenizedTexts) -> np.ndarray:
        """Return a 3 x N array of each match's start word, exclusive stop word and state. Matches never span texts."""
        batch_word_ids = (
            pc.index_in(self._vocabulary, words.encoded.dictionary)
            .fill_null(UNKNOWN)
            .to_numpy()
        )
        vocabulary_ids = np.full(len(words.encoded.dictionary), UNKNOWN)
        vocabulary_ids[batch_word_ids[batch_word_ids != UNKNOWN]] = np.flatnonzero(
            batch_word_ids != UNKNOWN
        )
        matches = [np.zeros((3, 0), np.int64)]
        for last_words, states in self._automaton.matches(vocabulary_ids[words.ids]):
            starts = last_words + 1 - self._automaton.depths[states]
            matches.append(
                np.stack([starts, last_words + 1, states])[
                    :, words.owners[starts] == words.owners[last_words]
                ]
            )
        return np.hstack(matches)

    def item_ids(self, state: int) -> list[str | None]:
        """Return the ids of the items that contain the n-gram ending in `state`."""
        state_slice = slice(
            *np.searchsorted(self._holders, [state << 32, state + 1 << 32])
        )
        return self._ids.take(self._holders[state_slice] & 0xFFFFFFFF).to_pylist()
