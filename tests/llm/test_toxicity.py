"""Tests for training the toxicity classifier and scoring held-out texts. All insults are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from gatehouse.llm.toxicity import ToxicityTrainer, _TrainingExample
from gatehouse.llm.words import hash_tuples
from tests.llm.corpus import (
    documents,
    collect_checked_records,
    edge_case_rows,
    random_words,
    table,
)
from tests.support.rows import sorted_tuples

LABELS_DDL = "doc_id bigint, toxic int"
INSULTS = ["blorgish", "blorger", "blorgful", "snarf", "go away", "eat {} dirt"]
HARMLESS_PHRASES = ["go home", "far away", "eat well", "garden dirt"]


def make_labelled_document(doc_id):
    rng = random.Random(doc_id)
    toxic = int(doc_id % 4 == 0)
    words = random_words(doc_id, rng.randrange(10, 150), 400) + rng.sample(
        HARMLESS_PHRASES, 2
    )
    words += [
        insult.format(words[0])
        for insult in rng.sample(INSULTS, toxic * rng.randint(1, 2))
    ]
    rng.shuffle(words)
    return doc_id, " ".join(words), toxic


def fit(spark, rows, extra_labels=(), **hyperparams):
    docs_df = documents(spark, [row[:2] for row in rows] + edge_case_rows(-10))
    labels_df = table(
        spark,
        LABELS_DDL,
        [(doc_id, toxic) for doc_id, _, toxic in rows] + list(extra_labels),
    )
    return ToxicityTrainer(**hyperparams).fit(docs_df, labels_df)


@pytest.fixture(scope="module")
def model(spark):
    return fit(
        spark,
        [make_labelled_document(doc_id) for doc_id in range(800)],
        [(None, 1), (-10, 0), (-9, None), (4, 0), (-99, 1)],
    )


def test_sparse_model_classifies_held_out_texts(spark, model):
    rows = [make_labelled_document(doc_id) for doc_id in range(1_000, 1_400)]
    predictions = dict(
        sorted_tuples(
            model.score(documents(spark, [row[:2] for row in rows])),
            "doc_id",
            "predicted",
        )
    )
    assert sum(predictions[doc_id] == toxic for doc_id, _, toxic in rows) >= 396
    assert len(model.weights) < 100


def test_scores_edge_case_rows_and_detects_toxicity_in_long_text(spark, model):
    long_text = " ".join(random_words("long", 250_000))
    rows = [
        *edge_case_rows(0),
        (20, f"{long_text} SNARF! Go away."),
        (21, "Such a blorgling, blorgy."),
    ]
    result = collect_checked_records(
        model.score(documents(spark, rows)), "score", "predicted"
    )
    assert len(result) == len(rows) and all(0 <= row["score"] <= 1 for row in result)
    assert {row["doc_id"] for row in result if row["predicted"]} == {20, 21}
    assert model.score(documents(spark, [])).isEmpty()


def test_sampling_and_training_are_independent_of_row_order(spark):
    rows = [make_labelled_document(doc_id) for doc_id in range(300)]
    forward_model, reversed_model = (
        fit(spark, ordered_rows, rows_per_class=50, max_words=6_000, steps=500)
        for ordered_rows in (rows, rows[::-1])
    )
    assert (
        len(forward_model.weights)
        and np.array_equal(forward_model.weights, reversed_model.weights)
        and forward_model.bias == reversed_model.bias
    )


@pytest.mark.parametrize(
    "rows, predicted", [([], 0), ([(1, "a", 0)], 0), ([(1, "a", 1)], 1)]
)
def test_score_is_constant_when_training_data_lacks_a_class(spark, rows, predicted):
    scored_df = fit(spark, rows).score(documents(spark, [(1, "a"), (2, None)]))
    assert [
        label for _, label in set(sorted_tuples(scored_df, "score", "predicted"))
    ] == [predicted]


def test_oversized_training_texts_do_not_affect_weights(spark):
    rows = [make_labelled_document(doc_id) for doc_id in range(300)]
    oversized_rows = [
        (1_000 + i, ("word " if i % 4 else "x") * 200_000, i % 2) for i in range(16)
    ]
    baseline_model, model_with_oversized = (
        fit(spark, corpus, max_words=100_000, steps=900)
        for corpus in (rows, rows + oversized_rows)
    )
    assert len(baseline_model.weights) and np.array_equal(
        baseline_model.weights, model_with_oversized.weights
    )
    assert not len(fit(spark, oversized_rows, max_words=100_000).weights)


def test_scores_match_reference_implementation(model):
    def reference_score(text):
        words = text.encode().split()
        hashes = [
            np.array([xxhash.xxh3_64_intdigest(word)], np.uint64) for word in words
        ]
        feature_counts = Counter(
            xxhash.xxh3_64_intdigest(word[:prefix_length])
            for word in words
            for prefix_length in range(4, min(len(word), 9))
        )
        for gap in range(4):
            for start in range(len(words) - gap):
                feature_counts[
                    int(
                        hash_tuples(
                            *(hashes[i] for i in sorted({start, start + gap})), seed=gap
                        )[0]
                    )
                ] += 1
        weights = dict(zip(model.features.tolist(), model.weights, strict=True))
        logit = model.bias + sum(
            weights.get(feature, 0) * math.log2(1 + count)
            for feature, count in feature_counts.items()
        )
        return 1 / (1 + math.exp(-logit))

    texts = [
        "",
        "snarf snarf",
        *(make_labelled_document(doc_id)[1] for doc_id in range(2_000, 2_020)),
    ]
    assert model.probabilities(pa.array([*map(str.encode, texts)])) == pytest.approx(
        [*map(reference_score, texts)]
    )


def test_optimiser_matches_per_coordinate_ftrl_proximal_update():
    rng = random.Random(1)
    trainer = ToxicityTrainer(l1=0.4, steps=120)
    rows = [
        {feature: rng.choice([1.0, 2.0]) for feature in rng.sample(range(8), 3)}
        for _ in range(40)
    ]
    z = Counter()
    squared_grads = Counter()
    shuffle_rng = np.random.default_rng(trainer.seed)

    def compute_weight(feature, epoch):
        l1, l2 = (
            (0, 0) if feature == "bias" else (trainer.l1 * epoch, trainer.l2 * epoch)
        )
        denominator = (
            trainer.beta + math.sqrt(squared_grads[feature])
        ) / trainer.alpha + l2
        return (
            0
            if abs(z[feature]) <= l1
            else -(z[feature] - math.copysign(l1, z[feature])) / denominator
        )

    for epoch in (1, 2, 3):
        for inputs in (
            rows[i] | {"bias": 1} for i in shuffle_rng.permutation(len(rows))
        ):
            weights = {feature: compute_weight(feature, epoch) for feature in inputs}
            error = 1 / (
                1
                + math.exp(
                    -sum(weights[feature] * value for feature, value in inputs.items())
                )
            ) - (0 in inputs)
            for feature, value in inputs.items():
                previous_norm, squared_grads[feature] = (
                    math.sqrt(squared_grads[feature]),
                    squared_grads[feature] + (error * value) ** 2,
                )
                z[feature] += (
                    error * value
                    - (math.sqrt(squared_grads[feature]) - previous_norm)
                    / trainer.alpha
                    * weights[feature]
                )

    examples = [
        _TrainingExample(np.array([*row]), np.array([*row.values()]), int(0 in row))
        for row in rows
    ]
    actual_weights, bias = trainer._follow_the_leader(examples, np.ones(8))
    assert [*actual_weights, bias] == pytest.approx(
        [compute_weight(feature, 3) for feature in [*range(8), "bias"]]
    ) and 0 in actual_weights
