"""Mix sources to target weights using weighted fair queueing, implemented entirely in Spark SQL.

Each source is a queue of documents, reshuffled on every pass. A document's *virtual finish time* is the cumulative
word count of its queue, including the document itself, divided by the source's weight. Sorting by finish time
interleaves the queues so that every contiguous range has the target proportions, and the mix is the prefix that fits
the budget. When a source is exhausted, its remaining share goes to the other sources.

As in worst-case fair queueing (Bennett and Zhang, INFOCOM 1996), a document is only eligible if its source has not
reached its fair share when the document starts. A long document must also end within that share. Otherwise it is
skipped in favor of later documents, so that no single document prevents a source from reaching its target.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.columns import coalesce_zero
from gatehouse.llm.frames import (
    join_annotations,
    alias_columns,
    hash_range_bucket,
    with_running_total,
    with_global_running_total,
    get_unused_column_prefix,
    working_tables,
)
from gatehouse.llm.repeats import add_disambiguation_key
from gatehouse.operators.skew import null_safe_left_join
from gatehouse.sources.scratch import Materializer, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_DOC_KEY = ["doc_id", "variant"]
# Targets are doubles. Avoid losing a word when floating-point error leaves a target just below an integer.
_ROUNDING_EPSILON = 1e-12


def word_count(text_col: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace. Returns 0 for null."""
    return coalesce_zero(F.regexp_count(text_col, F.lit(WORD_PATTERN))).cast("bigint")


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `pattern`, with sources in code point order and null last."""
    sources = docs.select(F.col("source").cast("string")).distinct()
    numbered = with_global_running_total(
        sources, "source_no", F.lit(1), [F.asc_nulls_last("source")], materialize
    )
    weight = F.lit([float(value) for value in pattern])[
        ((F.col("source_no") - 1) % len(pattern)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compute how many times each document is sampled into a mix of `share` times the total word count of `docs`.

    `weights` has `source` and `weight` columns. The budget is allocated by weight, with each source capped at
    `max_passes` times its word count; any shortfall is redistributed to the other sources. Adds these columns:

    - `size`, the document's word count, and `source_size` and `target`, its source's total and target word counts;
    - `copies`, the number of times it is sampled, and `taken`, which is `copies` times `size`;
    - `mix_offsets`, the word offset of each copy in the mix.

    Documents are never split. Each source ends within a relative `tolerance` of its target, unless none of its
    remaining documents fit. The result is deterministic for a given `seed` on any cluster. Null is treated as a regular
    source. Sources without a positive weight and documents without words are never sampled; multiple weights for one
    source are summed. IDs may be null or duplicated: each row is queued separately, even if it is an exact duplicate.
    """
    variant_col = get_unused_column_prefix(docs)
    docs = add_disambiguation_key(docs, variant_col)
    join_keys = {"doc_id": F.col("doc_id"), "variant": F.col(variant_col)}
    with working_tables(docs.sparkSession) as checkpoint:
        doc_sizes = checkpoint(
            docs.select(
                *alias_columns(join_keys),
                F.col("source").cast("string"),
                word_count().alias("size"),
            ),
            "sizes",
        )
        sources = checkpoint(_join_source_weights(doc_sizes, weights), "sources")
        budget = share * sources.agg(coalesce_zero(F.sum("source_size"))).first()[0]
        doc_sizes = null_safe_left_join(
            doc_sizes, _with_targets(sources, budget, max_passes), ["source"]
        )

        queued = _compute_finish_times(
            doc_sizes, max_passes, seed, tolerance, checkpoint
        )
        scheduled = with_global_running_total(
            queued,
            "served",
            F.col("size"),
            ["finish", "shuffled", *_DOC_KEY],
            checkpoint,
        )
        offsets = F.sort_array(F.collect_list(F.col("served") - F.col("size"))).alias(
            "mix_offsets"
        )
        sampled = (
            scheduled.where(F.col("served") <= budget).groupBy(*_DOC_KEY).agg(offsets)
        )
        mix_plan = null_safe_left_join(doc_sizes, sampled, _DOC_KEY).select(
            *_DOC_KEY, "size", "source_size", "target", "mix_offsets"
        )
        annotations = materialize(mix_plan, "mix")

    mixed = (
        join_annotations(docs, annotations, join_keys)
        .drop(variant_col)
        .withColumn("mix_offsets", F.coalesce("mix_offsets", F.array()))
    )
    return mixed.withColumns(
        {
            "copies": F.size("mix_offsets"),
            "taken": F.size("mix_offsets") * F.col("size"),
        }
    )


def expand_mix(mix_plan: DataFrame) -> DataFrame:
    """Explode the output of `mix_sources` into one row per copy. Sort by `mix_offset` to get the mix order."""
    return mix_plan.withColumn("mix_offset", F.explode("mix_offsets")).drop(
        "mix_offsets"
    )


def _join_source_weights(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(F.col("source").cast("string")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return null_safe_left_join(source_sizes, source_weights, ["source"]).withColumn(
        "weight", F.greatest("weight", F.lit(0.0))
    )


def _with_targets(sources: DataFrame, budget: float, max_passes: int) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit of weight until no additional source is exhausted."""
    weight = F.col("weight")
    capacity = F.col("source_size") * max_passes
    level = 0.0
    while True:
        is_exhausted = capacity < weight * level
        exhausted_words, active_weight = sources.agg(
            F.sum(F.when(is_exhausted, capacity)), F.sum(F.when(~is_exhausted, weight))
        ).first()
        next_level = (
            (budget - (exhausted_words or 0)) / active_weight
            if active_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", F.least(capacity.cast("double"), weight * level)
            )
        level = next_level


def _compute_finish_times(
    doc_sizes: DataFrame,
    max_passes: int,
    seed: int,
    tolerance: float,
    checkpoint: Materializer,
) -> DataFrame:
    """Return one row per scheduled document and pass, with its virtual `finish` time.

    Running totals are computed for all queues at once. A queue is *stalled* when it reaches a long document that does
    not fit. The rest of that queue is then recomputed without the documents that are too long for its remaining quota.
    The remaining quota roughly halves with each iteration, and in a large source no document counts as long.
    """
    size, target, running_total, start_offset = map(
        F.col, ("size", "target", "sent", "before")
    )
    quota = F.floor(target * (1 + _ROUNDING_EPSILON))
    passes_needed = F.ceil(target / F.col("source_size"))
    is_short = size <= target * tolerance
    starts_within_quota = running_total - size < quota
    bucket = F.shiftleft("pass_no", 32) + hash_range_bucket(
        doc_sizes.sparkSession, F.col("shuffled")
    )

    def explode_passes(start: Column, stop: Column) -> DataFrame:
        candidates = doc_sizes.where((size > 0) & (target > 0)).withColumn(
            "pass_no", F.explode(F.sequence(start, stop))
        )
        shuffle_key = F.xxhash64(F.lit(seed), "pass_no", *_DOC_KEY).alias("shuffled")
        queue_key = F.struct("source").alias("queue")
        return candidates.where(F.col("pass_no") < stop).select(
            queue_key, "pass_no", shuffle_key, *_DOC_KEY, size, target, "weight"
        )

    pending = explode_passes(F.lit(0), passes_needed).withColumn("before", F.lit(0))
    scheduled_dfs = []
    for iteration in count():
        with_totals = with_running_total(
            pending, "sent", size, ["queue"], bucket, ["pass_no", "shuffled", *_DOC_KEY]
        )
        with_totals = checkpoint(
            with_totals.withColumn("sent", start_offset + running_total).drop("before"),
            f"queues-{iteration}",
        )
        fits_quota = is_short | (running_total <= quota)
        scheduled_dfs.append(with_totals.where(starts_within_quota & fits_quota))
        stalled = with_totals.where(starts_within_quota & ~fits_quota).select(
            "queue", (running_total - size).alias("before")
        )
        if stalled.isEmpty():
            finish_time = (running_total / F.col("weight")).alias("finish")
            return reduce(DataFrame.union, scheduled_dfs).select(
                *_DOC_KEY, size, "shuffled", finish_time
            )
        remaining = with_totals.where(~starts_within_quota).drop("sent")
        remaining = (
            remaining
            if iteration
            else remaining.unionByName(explode_passes(passes_needed, F.lit(max_passes)))
        )
        pending = remaining.join(stalled, "queue").where(
            is_short | (start_offset + size <= quota)
        )
