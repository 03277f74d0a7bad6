"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

The optimizer follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (KDD 2013). Each feature has its
own learning rate, so weights converge as fast for rare insults as for common words, and the L1 penalty leaves most
weights at exactly zero. The sparse model is small enough to broadcast, so scoring needs no shuffle.

- Word prefixes are added as stem features, so that an unseen inflection or compound of an insult is recognized.
- Counts are log-scaled but not normalized by length, so a long text does not dilute an insult.
- During training, features are scaled using their log-count ratio between classes, following Wang and Manning,
  "Baselines and Bigrams" (ACL 2012). With few examples, the penalty then favors discriminative over frequent words.
- Hashes keep all 64 bits: in a smaller hash space, a long clean text would collide with a toxic feature.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gatehouse.llm.frames import text_bytes
from gatehouse.llm.pieces import ColumnBatch, annotate, map_partitions
from gatehouse.llm.words import (
    STRIP_PUNCTUATION_TABLE,
    TokenizedTexts,
    hash_values,
    hash_tuples,
)
from gatehouse.sources.scratch import short_lived_scratch

# Word offsets for each feature type: unigrams, bigrams, and bigrams that skip one or two words.
_SKIP_GRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))
_STEM_BYTES = (4, 5, 6, 7, 8)
_SMOOTHING_DOCUMENTS = 3
_FILTER_BITS = 18
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# A text counts as at least one word per this many bytes, so the word budget also bounds its size in bytes.
_MAX_BYTES_PER_WORD = 32


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: sorted hashes of `features`, their nonzero `weights`, and the `bias` in log-odds."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `score`, the probability that the text is toxic, and `predicted`: 1 if `score >= threshold`, else 0.

        Only the text is read, so ids may be null or duplicated. A text without words is scored by the bias alone.
        """
        model = docs.sparkSession.sparkContext.broadcast(self)
        scored_df = annotate(
            docs,
            lambda batch: {"score": model.value.probabilities(batch["text"])},
            "score double",
        )
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )

    def probabilities(self, texts: pa.BinaryArray) -> np.ndarray:
        """Return the toxicity probability of each UTF-8 text."""
        logits = np.full(len(texts), self.bias)
        for text_indices, features in _extract_features(
            TokenizedTexts.split(texts, STRIP_PUNCTUATION_TABLE)
        ):
            candidates = np.flatnonzero(self._filter[_leading_bits(features)])
            indices, is_known = _search_sorted(self.features, features[candidates])
            keys, counts = np.unique(
                text_indices[candidates[is_known]] << 32 | indices[is_known],
                return_counts=True,
            )
            logits += np.bincount(
                keys >> 32,
                self.weights[keys & 0xFFFFFFFF] * _log_scale_counts(counts),
                len(texts),
            )
        return _sigmoid(logits)

    @cached_property
    def _filter(self) -> np.ndarray:
        """Prefilter on the leading bits of feature hashes. It fits in the CPU cache and avoids most binary searches."""
        return (
            np.bincount(_leading_bits(self.features), minlength=1 << _FILTER_BITS) > 0
        )


class _TrainingExample(NamedTuple):
    features: np.ndarray
    values: np.ndarray
    label: int


@dataclass(frozen=True)
class ToxicityTrainer:
    """Fits a `ToxicityModel` on a bounded sample of the labeled documents.

    FTRL is sequential, so training runs in a single task. At most `rows_per_class` documents per class are sampled by
    id hash, and of those, whole documents are taken up to the class's budget of half of `max_words`. Documents that
    would use more than `largest_share` of that budget are skipped, so that no single one dominates the sample. The
    bias is then corrected to match the class prior of all labeled documents.

    `alpha` and `beta` set the learning rates, and `l1` and `l2` are the penalties per epoch. Training runs enough
    epochs to reach `steps` updates. Features that occur in only one document are dropped.
    """

    rows_per_class: int = 2_500
    max_words: int = 2_000_000
    largest_share: float = 0.05
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.01
    steps: int = 12_000
    seed: int = 0

    def fit(
        self, docs: DataFrame, labels: DataFrame, label_col: str = "toxic"
    ) -> ToxicityModel:
        """Train on the texts in `docs` whose `doc_id` has a `label_col` value of 0 or 1 in `labels`.

        Null ids and other labels are ignored, and a document with conflicting labels is toxic. Without examples of both
        classes the model is bias-only: every text gets the same score, which is below 0.5 unless all are toxic.
        """
        valid_labels_df = labels.select(
            "doc_id", F.col(label_col).cast("int").alias("label")
        ).where(F.col("label").isin(0, 1))
        labeled_df = valid_labels_df.groupBy("doc_id").agg(
            F.max("label").alias("label")
        )
        labeled_df = labeled_df.join(docs.select("doc_id"), "doc_id", "left_semi")
        toxic_count, total_count = labeled_df.agg(
            F.count_if(F.col("label") == 1), F.count("*")
        ).first()
        prior_model = ToxicityModel(
            np.zeros(0, np.uint64), np.zeros(0), _log_odds(toxic_count, total_count)
        )
        if toxic_count in (0, total_count):
            return prior_model

        sort_keys = [F.xxhash64(F.lit(self.seed), "doc_id"), "doc_id"]
        budget = self.max_words / 2
        word_count = F.col("words")
        class_dfs = [
            labeled_df.where(F.col("label") == value)
            .orderBy(*sort_keys)
            .limit(self.rows_per_class)
            for value in (0, 1)
        ]
        sample_df = docs.select("doc_id", text_bytes()).join(
            F.broadcast(class_dfs[0].union(class_dfs[1])), "doc_id"
        )
        sample_df = sample_df.groupBy("doc_id", "label").agg(
            F.min("text").alias("text")
        )
        match_count = F.regexp_count(F.col("text").cast("string"), F.lit(_WORD_PATTERN))
        sample_df = sample_df.withColumn(
            "words", F.greatest(match_count, F.length("text") / _MAX_BYTES_PER_WORD)
        )
        with short_lived_scratch(docs.sparkSession) as materializer:
            sample_df = materializer(sample_df, "sample").where(
                word_count <= budget * self.largest_share
            )
            running_total = F.sum(word_count).over(
                W.partitionBy("label").orderBy(*sort_keys)
            )
            selected_df = sample_df.select(
                "doc_id", running_total.alias("spent")
            ).where(F.col("spent") <= budget)
            train_df = sample_df.join(F.broadcast(selected_df), "doc_id", "left_semi")
            sorted_df = train_df.repartition(1).sortWithinPartitions(
                F.xxhash64(*sort_keys), "doc_id"
            )
            schema = "features array<bigint>, weights array<double>, offset double"
            model_rows = map_partitions(sorted_df, self._fit, schema).collect()
        if not model_rows:
            return prior_model
        [(features, weights, offset)] = model_rows
        return ToxicityModel(
            np.array(features, np.int64).view(np.uint64),
            np.array(weights),
            offset + prior_model.bias,
        )

    def _fit(self, batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        """Yield one row with the weights and the bias minus the sample's log-odds, or none if a class is missing."""
        examples = [
            _build_example(batch.slice(row, 1))
            for batch in batches
            for row in range(batch.num_rows)
        ]
        if {example.label for example in examples} != {0, 1}:
            return
        vocabulary = _find_shared_features(examples)
        for i, (features, values, label) in enumerate(examples):
            indices, is_known = _search_sorted(vocabulary, features)
            examples[i] = _TrainingExample(
                indices[is_known].astype(np.int32), values[is_known], label
            )

        weights, bias = self._follow_the_leader(
            examples, _compute_feature_relevance(examples, len(vocabulary))
        )
        nonzero = np.flatnonzero(weights)
        offset = bias - _log_odds(
            sum(example.label for example in examples), len(examples)
        )
        yield {
            "features": [vocabulary[nonzero].view(np.int64)],
            "weights": [weights[nonzero]],
            "offset": [offset],
        }

    def _follow_the_leader(
        self, examples: list[_TrainingExample], scales: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Run FTRL and return the weights for unscaled features and the bias (the last coordinate, unregularized)."""
        scales = np.append(scales, 1)
        z_sums = np.zeros(len(scales))
        n_sums = np.zeros(len(scales))

        def compute_weights(
            z: np.ndarray, sqrt_n: np.ndarray, epoch: int
        ) -> np.ndarray:
            penalty = np.append(np.full(len(z) - 1, float(epoch)), 0)
            thresholded = np.copysign(np.maximum(np.abs(z) - self.l1 * penalty, 0), -z)
            return thresholded / ((self.beta + sqrt_n) / self.alpha + self.l2 * penalty)

        rng = np.random.default_rng(self.seed)
        num_epochs = math.ceil(self.steps / len(examples))
        for epoch in range(1, num_epochs + 1):
            for features, values, label in (
                examples[i] for i in rng.permutation(len(examples))
            ):
                active = np.append(features, len(scales) - 1)
                z, old_n = z_sums[active], n_sums[active]
                weights = compute_weights(z, np.sqrt(old_n), epoch)
                inputs = np.append(values, 1.0) * scales[active]
                gradient = (_sigmoid(weights @ inputs) - label) * inputs
                n_sums[active] = new_n = old_n + gradient**2
                z_sums[active] = (
                    z
                    + gradient
                    - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
                )
        final_weights = compute_weights(z_sums, np.sqrt(n_sums), num_epochs) * scales
        return final_weights[:-1], float(final_weights[-1])


def _extract_features(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the text index and the hash of every occurrence."""
    hashes = words.hashes()
    for feature_type, offsets in enumerate(_SKIP_GRAM_OFFSETS):
        count = max(len(words) - offsets[-1], 0)
        within_text = words.owners[:count] == words.owners[offsets[-1] :]
        features = hash_tuples(
            *(hashes[offset : offset + count] for offset in offsets), seed=feature_type
        )
        yield words.owners[:count][within_text], features[within_text]
    for length in _STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > length)
        yield words.owners[long_words], hash_values(
            pc.binary_slice(words.encoded.dictionary, 0, length)
        )[words.ids[long_words]]


def _build_example(row: pa.RecordBatch) -> _TrainingExample:
    hashes = np.concatenate(
        [
            features
            for _, features in _extract_features(
                TokenizedTexts.split(row["text"], STRIP_PUNCTUATION_TABLE)
            )
        ]
    )
    features, counts = np.unique(hashes, return_counts=True)
    return _TrainingExample(
        features, _log_scale_counts(counts).astype(np.float16), row["label"][0].as_py()
    )


def _find_shared_features(examples: list[_TrainingExample]) -> np.ndarray:
    """Return the sorted features that occur in more than one example, using eight hash buckets to limit memory."""
    shared = []
    for bucket in range(8):
        hashes = np.sort(
            np.concatenate(
                [features[features >> 61 == bucket] for features, _, _ in examples]
            )
        )
        duplicates = hashes[1:][hashes[1:] == hashes[:-1]]
        shared.append(
            np.delete(duplicates, np.flatnonzero(duplicates[1:] == duplicates[:-1]))
        )
    return np.concatenate(shared)


def _compute_feature_relevance(
    examples: list[_TrainingExample], num_features: int
) -> np.ndarray:
    """Return half the squared log-ratio of each feature's smoothed frequency in toxic versus clean documents."""
    doc_freqs = np.zeros((2, num_features))
    for features, _, label in examples:
        doc_freqs[label, features] += 1
    class_shares = (doc_freqs.sum(axis=1, keepdims=True) + 1) / (doc_freqs.sum() + 2)
    log_clean, log_toxic = np.log(doc_freqs / class_shares + _SMOOTHING_DOCUMENTS)
    return (log_toxic - log_clean) ** 2 / 2


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the insertion index of each key in `sorted_values`, and a mask of the keys that were found."""
    indices = np.searchsorted(sorted_values, keys)
    return indices, (
        sorted_values.take(indices, mode="clip") == keys
        if len(sorted_values)
        else np.zeros(len(keys), bool)
    )


def _leading_bits(features: np.ndarray) -> np.ndarray:
    return (features >> (64 - _FILTER_BITS)).view(np.int64)


def _log_scale_counts(counts: np.ndarray) -> np.ndarray:
    return np.log2(1 + counts)


def _log_odds(toxic_count: int, total_count: int) -> float:
    return math.log((toxic_count + 0.5) / (total_count - toxic_count + 1))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
