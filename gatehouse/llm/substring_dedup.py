"""Remove passages that also occur in an earlier document, using super-k-mer partitioning.

A *window* is a fixed number of consecutive words, and its *minimiser* is the minimum hash of the shorter word n-grams
inside it. Equal windows have equal minimisers, and adjacent windows usually share one. A run of consecutive windows
with the same minimiser, a *super-k-mer*, is therefore shuffled as a single string to that minimiser's bucket, where
sorting groups equal windows. Hashes are used only for bucketing; windows are compared word by word. The method follows
the k-mer counter in Deorowicz et al., "KMC 2" (Bioinformatics, 2015).

Minimisers are counted before any text is shuffled. A minimiser that occurs in only one document cannot be part of a
duplicate, so its super-k-mers are not shuffled. A very frequent minimiser is salted across several buckets. Runs of
windows that survive deduplication in a salted bucket remain single strings and are processed again with a longer
minimiser, which separates texts that only share a phrase.
"""

from __future__ import annotations

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.frames import (
    ROW_KEY,
    join_annotations,
    alias_columns,
    row_key_columns,
    text_bytes,
    working_tables,
)
from gatehouse.llm.pieces import ColumnBatch, annotate, map_groups, map_chunks
from gatehouse.llm.words import (
    CASE_SENSITIVE_TABLE,
    TokenizedTexts,
    get_bytes_and_offsets,
    flatten,
    hash_ngrams,
    gather_windows,
)
from gatehouse.operators.skew import null_safe_left_join
from gatehouse.sources.scratch import materialize

# A run of `windows` consecutive windows, starting at word index `first` in the document.
_RUN_SCHEMA = "doc_id bigint, text_hash bigint, first int, windows int"
# A run with its text and the bucket it is shuffled to.
_SHUFFLE_RECORD_SCHEMA = f"{_RUN_SCHEMA}, bucket bigint, salted boolean, text binary"
# Identifies a document segment still to be checked, starting at word `offset`. Initially this is the whole document.
_SEGMENT_KEY = [*ROW_KEY, "offset"]
_RESULT_SCHEMA = "text binary, n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>"
_MAX_RUN_LENGTH = 1024
_SECOND_MINIMISER_SHARE = 0.86
_LATER_BUCKET_SHARE = 1 / 16


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, minimiser: int = 12, bucket_rows: int = 256
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the original input, not the
    text left after removal. Adds `n_words`, `n_removed` and `removed_spans` (code point ranges in the original text).

    Duplicates within a document, or between rows with the same id, are kept. Rows with a null id are left unchanged and
    cause no removals from other rows, and null texts stay null. `minimiser` (the minimiser length in words) and
    `bucket_rows` (the size above which a bucket is salted) affect only performance.
    """
    if not 1 <= minimiser <= window:
        raise ValueError("A minimiser must have at least one word and fit in a window")
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        *alias_columns(row_key_columns()), text_bytes()
    )
    segments = texts.withColumn("offset", F.lit(0))
    level_results = []
    longer_minimisers = sorted(
        {max(minimiser, round(window * _SECOND_MINIMISER_SHARE)), window} - {minimiser}
    )
    # Far fewer runs remain after salting, so later levels need smaller buckets to distribute the work as evenly.
    later_levels = [
        (length, math.ceil(bucket_rows * _LATER_BUCKET_SHARE))
        for length in longer_minimisers
    ]
    with working_tables(docs.sparkSession) as checkpoint:
        for level, (length, max_bucket_rows) in enumerate(
            [(minimiser, bucket_rows), *later_levels, (window, None)]
        ):
            find_runs = partial(_find_super_kmers, window=window, minimiser=length)
            runs = checkpoint(
                map_chunks(
                    segments, find_runs, f"{_RUN_SCHEMA}, offset int, minimiser bigint"
                ),
                f"super_kmers-{level}",
            )
            routes = checkpoint(
                _assign_buckets(runs, max_bucket_rows), f"routes-{level}"
            )
            shuffle_records = map_chunks(
                segments.join(routes, _SEGMENT_KEY),
                partial(_build_shuffle_records, window=window),
                _SHUFFLE_RECORD_SCHEMA,
            )
            classified_runs = map_groups(
                shuffle_records,
                "bucket",
                partial(_judge, window=window),
                f"{_RUN_SCHEMA}, text binary",
            )
            level_results.append(checkpoint(classified_runs, f"judged-{level}"))
            segments = (
                level_results[-1]
                .where(F.col("text").isNotNull())
                .withColumnRenamed("first", "offset")
                .drop("windows")
            )
            if segments.isEmpty():
                break
        duplicate_runs = reduce(DataFrame.union, level_results).where(
            F.col("text").isNull()
        )
        duplicates_by_row = duplicate_runs.groupBy(*ROW_KEY).agg(
            F.collect_set(F.struct("first", "windows")).alias("removed_spans")
        )
        annotations_df = materialize(duplicates_by_row, "repeats")

    remove_passages = partial(_cut, window=window)
    inputs = {"runs": F.col("removed_spans"), "is_null": F.col("text").isNull()}
    result = annotate(
        join_annotations(docs, annotations_df, row_key_columns()),
        remove_passages,
        _RESULT_SCHEMA,
        **inputs,
    )
    return result.withColumn("text", F.col("text").cast("string"))


def _assign_buckets(runs: DataFrame, bucket_rows: int | None) -> DataFrame:
    """Assign a bucket to each super-k-mer whose minimiser occurs in multiple documents, and group them by segment."""
    count = F.count("*")
    # Cap the salts at sqrt(count). At the cap, each salted bucket and the next-level bucket that combines their
    # survivors both stay around that size.
    num_salts = (
        F.ceil(F.least(count / bucket_rows, F.sqrt(count))) if bucket_rows else F.lit(1)
    )
    salts_df = runs.groupBy("minimiser").agg(
        F.when(F.min("doc_id") < F.max("doc_id"), num_salts).alias("salts")
    )
    is_shared = F.col("salts").isNotNull()
    bucket = F.xxhash64(
        "minimiser", F.pmod(F.xxhash64("doc_id", "offset", "first"), "salts")
    )
    route = F.struct(
        "first", "windows", bucket.alias("bucket"), (F.col("salts") > 1).alias("salted")
    )
    candidate_runs = null_safe_left_join(
        runs, salts_df.where(is_shared), ["minimiser"]
    ).where(is_shared)
    return candidate_runs.groupBy(*_SEGMENT_KEY).agg(
        F.collect_set(route).alias("routes")
    )


def _find_super_kmers(
    piece: pa.RecordBatch, window: int, minimiser: int
) -> ColumnBatch:
    words = TokenizedTexts.split(piece["text"], CASE_SENSITIVE_TABLE)
    rows, starts = words.windows(window)
    min_hashes = _sliding_minimum(
        hash_ngrams(words.hashes(), minimiser), window - minimiser + 1
    )[starts]
    positions = starts - words.first[rows]
    is_run_start = positions % _MAX_RUN_LENGTH == 0
    is_run_start[1:] |= min_hashes[1:] != min_hashes[:-1]
    run_starts = np.flatnonzero(is_run_start)
    windows = np.diff(run_starts, append=len(starts))
    extra_columns = {
        "offset": piece["offset"].take(rows[run_starts]),
        "minimiser": min_hashes[run_starts].view(np.int64),
    }
    return (
        _runs(piece, rows[run_starts], positions[run_starts], windows) | extra_columns
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _build_shuffle_records(piece: pa.RecordBatch, window: int) -> ColumnBatch:
    words = TokenizedTexts.split(piece["text"], CASE_SENSITIVE_TABLE)
    rows, first, windows, bucket, salted = flatten(
        piece["routes"], "first", "windows", "bucket", "salted"
    )
    texts = _extract_passages(words, words.first[rows] + first, windows + window - 1)
    first = first + piece["offset"].to_numpy()[rows]
    return _runs(piece, rows, first, windows) | {
        "bucket": bucket,
        "salted": salted,
        "text": texts,
    }


def _judge(parcels: pa.RecordBatch, window: int) -> ColumnBatch:
    """Find the runs of duplicate windows in a batch of complete buckets.

    Duplicate runs are returned with null text. The remaining runs of salted buckets are returned with their text so
    that the next level can check them.
    """
    words = TokenizedTexts.split(parcels["text"], CASE_SENSITIVE_TABLE)
    rows, starts = words.windows(window)
    doc_ids = parcels["doc_id"].to_numpy()[rows]
    positions = parcels["first"].to_numpy()[rows] + starts - words.first[rows]
    is_duplicate = doc_ids > _min_doc_id_per_window(
        gather_windows(words.ids, starts, window), doc_ids
    )
    is_unresolved = (
        ~is_duplicate & parcels["salted"].to_numpy(zero_copy_only=False)[rows]
    )

    runs = TokenizedTexts.from_runs(
        is_duplicate,
        np.searchsorted(starts, words.first),
        is_duplicate + 2 * is_unresolved,
    )
    windows = runs.ends - runs.starts
    needs_recheck = is_unresolved[runs.starts]
    passages = iter(
        _extract_passages(
            words,
            starts[runs.starts[needs_recheck]],
            windows[needs_recheck] + window - 1,
        )
    )
    texts = [
        next(passages) if has_text else None for has_text in needs_recheck.tolist()
    ]
    return _runs(parcels, rows[runs.starts], positions[runs.starts], windows) | {
        "text": texts
    }


def _min_doc_id_per_window(windows: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """For each window (a row of word ids), return the minimum document id among identical windows."""
    if not len(windows):
        return doc_ids
    order = np.argsort(windows.view(f"V{windows.strides[0]}").ravel(), kind="stable")
    sorted_windows = windows[order]
    is_group_start = np.concatenate(
        [[True], (sorted_windows[1:] != sorted_windows[:-1]).any(axis=1)]
    )
    min_doc_ids = np.empty_like(doc_ids)
    min_doc_ids[order] = np.minimum.reduceat(
        doc_ids[order], np.flatnonzero(is_group_start)
    )[np.cumsum(is_group_start) - 1]
    return min_doc_ids


def _cut(piece: pa.RecordBatch, window: int) -> ColumnBatch:
    words = TokenizedTexts.split(piece["text"], CASE_SENSITIVE_TABLE)
    rows, first, windows = flatten(piece["runs"], "first", "windows")
    starts, stops = words.merge_ranges(
        words.first[rows] + first, words.first[rows] + first + windows + window - 1
    )

    # Remove each passage together with its trailing whitespace.
    data, offsets = get_bytes_and_offsets(piece["text"])
    removal_ends = np.minimum(
        np.append(words.starts, len(data))[stops], offsets[words.owners[starts] + 1]
    )
    keep_mask = np.ones(len(data), bool)
    for start, stop in zip(words.starts[starts], removal_ends, strict=True):
        keep_mask[start:stop] = False
    texts = [
        None if is_null else data[start:stop][keep_mask[start:stop]].tobytes()
        for start, stop, is_null in zip(
            offsets[:-1], offsets[1:], piece["is_null"].to_pylist(), strict=True
        )
    ]
    removal_columns = {
        "n_removed": words.covered(starts, stops),
        "removed_spans": words.spans(starts, stops),
    }
    return {"text": texts, "n_words": words.counts, **removal_columns}


def _runs(
    piece: pa.RecordBatch, rows: np.ndarray, first: np.ndarray, windows: np.ndarray
) -> dict:
    return {name: piece[name].take(rows) for name in ROW_KEY} | {
        "first": first,
        "windows": windows,
    }


def _extract_passages(
    words: TokenizedTexts, starts: np.ndarray, lengths: np.ndarray | int
) -> list[bytes]:
    data = words.units.tobytes()
    byte_ranges = zip(
        words.starts[starts].tolist(),
        words.ends[starts + lengths - 1].tolist(),
        strict=True,
    )
    return [data[start:end] for start, end in byte_ranges]
