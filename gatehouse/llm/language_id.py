"""Span-level language identification.

A word's candidate languages are those seen in its script during training. Each candidate is scored with naive Bayes
over the word and its character n-grams. The Viterbi algorithm then finds the best language sequence with a penalty for
every switch, so that a loan word does not split a sentence but a quoted paragraph gets its own span.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.frames import text_bytes
from gatehouse.llm.pieces import ColumnBatch, annotate, map_partitions
from gatehouse.llm.scripts import OTHER_SCRIPT, tokenize_by_script
from gatehouse.llm.words import (
    TokenizedTexts,
    get_bytes_and_offsets,
    hash_values,
    hash_ngrams,
)

UNDETERMINED = "und"

_RESULT_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: bigint, end: bigint, lang: string>>"
_MAX_NGRAM_LENGTH = 4
_HASH_BITS = 18
# Counter layout per language: one counter per feature hash, then the document count, then one word count per script.
_DOC_COUNT_INDEX = 1 << _HASH_BITS
_NUM_COUNTERS = _DOC_COUNT_INDEX + 1 + OTHER_SCRIPT
# Scores are fixed-point integers, so that sums are exact and ties break deterministically.
_UNITS_PER_NAT = 256
_EXCLUDED_SCORE = -(1 << 30)
_MIN_SCRIPT_SHARE = 0.02
_BACKGROUND_SHARE = 0.02
_LANGUAGE_BATCH_SIZE = 32
_MAX_SWEEPS = 12


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model holding each language's observed `features`, their `weights`, its prior and its scripts.

    Weights are relative to a language that lacks the feature, so only observed features need to be stored.
    """

    languages: list[str]
    features: list[np.ndarray]
    weights: list[np.ndarray]
    priors: np.ndarray
    scripts: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> LanguageModel:
        """Train on every `text` with a non-null `lang`. Duplicate rows each count, and ids are ignored.

        Counts are pre-aggregated within each task, and the number of languages is unlimited. Regardless of how much
        text it has, a language takes at most 3 MB to collect and half of that in the broadcast model.
        """
        labelled_df = docs.where(F.col("lang").isNotNull()).select(
            F.col("lang").cast("string"), text_bytes()
        )
        languages = sorted(
            row.lang for row in labelled_df.select("lang").distinct().collect()
        )
        partial_counts_df = map_partitions(
            labelled_df,
            partial(_count_features, languages),
            "language int, counter int, total bigint",
        )
        counts_table = (
            partial_counts_df.groupBy("language", "counter")
            .agg(F.sum("total").cast("float"))
            .toArrow()
            .sort_by("language")
        )
        return cls._from_counts(
            languages, *(column.to_numpy() for column in counts_table.columns)
        )

    @classmethod
    def _from_counts(
        cls,
        languages: list[str],
        language_ids: np.ndarray,
        counter_ids: np.ndarray,
        counts: np.ndarray,
    ) -> LanguageModel:
        is_feature = counter_ids < _DOC_COUNT_INDEX
        language_stats = np.zeros((len(languages), _NUM_COUNTERS - _DOC_COUNT_INDEX))
        language_stats[
            language_ids[~is_feature], counter_ids[~is_feature] - _DOC_COUNT_INDEX
        ] = counts[~is_feature]
        doc_counts = language_stats[:, 0]
        script_counts = language_stats[:, 1:]
        priors = (
            np.log(doc_counts / doc_counts.max(initial=1)) * _UNITS_PER_NAT
        ).astype(np.int64)
        uses_script = script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(
            axis=1, keepdims=True
        )

        language_ids = language_ids[is_feature]
        feature_ids = counter_ids[is_feature]
        counts = counts[is_feature]
        frequencies = counts / np.bincount(language_ids, counts)[language_ids]
        ratios = (
            frequencies
            * len(languages)
            / np.bincount(feature_ids, frequencies)[feature_ids]
        )
        # Each letter appears in many features, which are highly correlated, so their weights are scaled down.
        weights = (
            (
                np.log1p(ratios / _BACKGROUND_SHARE)
                * _UNITS_PER_NAT
                / (_MAX_NGRAM_LENGTH + 1)
            )
            .round()
            .astype(np.int16)
        )
        split_indices = np.searchsorted(language_ids, np.arange(1, len(languages)))
        return cls(
            languages,
            np.split(feature_ids, split_indices),
            np.split(weights, split_indices),
            priors,
            uses_script | ~uses_script.any(axis=0),
        )

    def label(self, docs: DataFrame, switch_penalty: float = 12.0) -> DataFrame:
        """Add `lang_spans` (code point ranges), `lang_pred` (the language covering the most letters) and `score`.

        `score` is the predicted language's share of the letters times the probability that they are in that language.
        `switch_penalty` is in nats. Null texts and texts without letters get `und`, score 0 and no spans, as do all
        texts if the model has no languages. Only the text is read, so ids may be null or duplicated.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        penalty = round(switch_penalty * _UNITS_PER_NAT)
        return annotate(
            docs,
            lambda batch: broadcast_model.value.label_texts(batch["text"], penalty),
            _RESULT_SCHEMA,
        )

    def label_texts(self, texts: pa.BinaryArray, penalty: int) -> ColumnBatch:
        """Compute the output columns of `label` for a batch of UTF-8 texts. `penalty` is in fixed-point score units."""
        predictions = [UNDETERMINED] * len(texts)
        confidence = np.zeros(len(texts))
        if not self.languages:
            return {
                "lang_pred": predictions,
                "score": confidence,
                "lang_spans": [[]] * len(texts),
            }
        words, scripts = tokenize_by_script(texts)
        vocabulary_scores = self._score_spellings(words, scripts)
        word_ids = words.ids
        word_lengths = words.ends - words.starts
        labels = np.zeros(len(words), np.int64)
        for row in np.flatnonzero(words.counts):
            row_slice = slice(words.first[row], words.first[row + 1])
            scores = vocabulary_scores.take(word_ids[row_slice], axis=1)
            labels[row_slice] = path = viterbi_decode(scores, self.priors, penalty)
            letter_counts = np.bincount(path, word_lengths[row_slice])
            top_language = letter_counts.argmax()
            logits = (scores @ (path == top_language) + self.priors) / _UNITS_PER_NAT
            odds = np.exp(logits - logits.max())
            predictions[row] = self.languages[top_language]
            confidence[row] = (
                letter_counts[top_language]
                / letter_counts.sum()
                * odds[top_language]
                / odds.sum()
            )

        runs = TokenizedTexts.from_runs(labels, words.first, labels + 1)
        spans = words.spans(
            runs.starts,
            runs.ends,
            lang=pa.array(self.languages).take(labels[runs.starts]),
        )
        return {"lang_pred": predictions, "score": confidence, "lang_spans": spans}

    def _score_spellings(
        self, words: TokenizedTexts, scripts: np.ndarray
    ) -> np.ndarray:
        """Return a score matrix with one row per language and one column per distinct word."""
        script_by_word = np.zeros(len(words.encoded.dictionary), np.int64)
        script_by_word[words.ids] = scripts - 1
        scores = np.where(self.scripts[:, script_by_word], 0, _EXCLUDED_SCORE)
        occurrences = list(_extract_features(words))
        for language_id, known_features in enumerate(self.features):
            weights = np.zeros(1 << _HASH_BITS, np.int16)
            weights[known_features] = self.weights[language_id]
            for word_ids, feature_ids in occurrences:
                scores[language_id] += np.bincount(
                    word_ids, weights.take(feature_ids), len(script_by_word)
                ).astype(np.int64)
        return scores


def viterbi_decode(
    scores: np.ndarray, initial_scores: np.ndarray, penalty: int, block_size: int = 2048
) -> np.ndarray:
    """Return the state (row) for each step (column) that maximises the sum of `scores` minus `penalty` per switch."""
    trellis = np.empty_like(scores)
    for offset in range(0, scores.shape[1], block_size):
        trellis[:, offset : offset + block_size] = _viterbi_forward(
            scores[:, offset : offset + block_size],
            trellis[:, offset - 1] if offset else initial_scores,
            penalty,
        )

    # Backtrack: where a state trails the best by more than the penalty, its next step is best reached by a switch.
    num_steps = scores.shape[1]
    switch_points = np.flatnonzero(trellis < trellis.max(axis=0) - penalty)
    path = np.empty(num_steps, np.int64)
    end = num_steps
    while end:
        state = trellis[:, end - 1].argmax()
        switch_index = np.searchsorted(switch_points, state * num_steps + end - 1)
        start = (
            max(switch_points[switch_index - 1] - state * num_steps + 1, 0)
            if switch_index
            else 0
        )
        path[start:end], end = state, start
    return path


def _viterbi_forward(
    scores: np.ndarray, prev_scores: np.ndarray, penalty: int
) -> np.ndarray:
    """Return the best path score for each state and step, given `prev_scores` for the step before the first.

    The recurrence is vectorised over all steps and iterated until it converges. Each sweep allows one more switch per
    path, so a monolingual text needs one or two. Texts that do not converge in `_MAX_SWEEPS` fall back to a sequential loop.
    """
    cumulative_scores = np.cumsum(scores, axis=1)
    best = (cumulative_scores + prev_scores[:, None]).max(axis=0)
    for _ in range(_MAX_SWEEPS):
        switch_scores = (
            np.append(prev_scores.max(), best[:-1])
            - penalty
            - (cumulative_scores - scores)
        )
        trellis = cumulative_scores + np.maximum(
            np.maximum.accumulate(switch_scores, axis=1), prev_scores[:, None]
        )
        best, prev_best = trellis.max(axis=0), best
        if np.array_equal(best, prev_best):
            return trellis
    for step, step_scores in enumerate(scores.T):
        trellis[:, step] = prev_scores = (
            np.maximum(prev_scores, prev_scores.max() - penalty) + step_scores
        )
    return trellis


def _extract_features(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of word ids and feature counter indices, for whole words and then each n-gram length."""
    data, offsets = get_bytes_and_offsets(words.encoded.dictionary)
    code_points = data.view(np.uint32)
    offsets = offsets // 4
    word_ids = np.arange(len(offsets) - 1)
    yield word_ids, _hash_to_counter_index(hash_values(words.encoded.dictionary))

    padded = np.insert(code_points, np.repeat(offsets, 2)[1:-1], 0)
    char_word_ids = np.repeat(word_ids, np.diff(offsets) + 2)
    yield char_word_ids[padded > 0], _hash_to_counter_index(hash_ngrams(code_points, 1))
    for length in range(2, _MAX_NGRAM_LENGTH + 1):
        starts = np.flatnonzero(
            char_word_ids[: 1 - length] == char_word_ids[length - 1 :]
        )
        yield char_word_ids[starts], _hash_to_counter_index(
            hash_ngrams(padded + length, length)[starts]
        )


def _hash_to_counter_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _HASH_BITS)).view(np.int64)


def _count_features(
    names: list[str], parts: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    totals: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(_NUM_COUNTERS))
    for batch in parts:
        words, scripts = tokenize_by_script(batch["text"])
        word_ids, feature_ids = map(
            np.concatenate, zip(*_extract_features(words), strict=True)
        )
        language_ids = pc.index_in(batch["lang"], pa.array(names)).to_numpy()
        for language_id, doc_count in zip(
            *np.unique(language_ids, return_counts=True), strict=True
        ):
            language_mask = (language_ids == language_id)[words.owners]
            word_counts = np.bincount(
                words.ids[language_mask], minlength=len(words.encoded.dictionary)
            ).astype(np.float64)
            totals[language_id] += np.bincount(
                feature_ids, word_counts.take(word_ids), _NUM_COUNTERS
            )
            totals[language_id][_DOC_COUNT_INDEX:] += np.bincount(
                scripts[language_mask], minlength=1 + OTHER_SCRIPT
            )
            totals[language_id][_DOC_COUNT_INDEX] += doc_count
            if len(totals) > _LANGUAGE_BATCH_SIZE:
                yield _counted(language_id, totals.pop(language_id))
    yield from (_counted(language_id, counts) for language_id, counts in totals.items())


def _counted(language_id: int, counts: np.ndarray) -> ColumnBatch:
    nonzero_indices = np.flatnonzero(counts)
    return {
        "language": np.full(len(nonzero_indices), language_id),
        "counter": nonzero_indices,
        "total": counts[nonzero_indices].astype(np.int64),
    }
