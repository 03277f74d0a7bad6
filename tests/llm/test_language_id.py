"""Tests for language identification on held-out and mixed-language texts, using synthetic syllable-based languages."""

from __future__ import annotations

import math
import random
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from gatehouse.llm.language_id import LanguageModel, viterbi_decode
from gatehouse.llm.scripts import tokenize_by_script
from tests.llm.corpus import documents, collect_checked_records, edge_case_rows
from tests.support.rows import sorted_tuples

SYLLABLES = {
    "aa": "ka ti mo na la su en".split(),
    "bb": "sch ber ung ein tz la en".split(),
    "cc": "ми ра до ст".split(),
}


def generate_text(language, seed, length):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(length)
    )


def make_corpus(ids, length):
    languages = [list(SYLLABLES)[doc_id % 3] for doc_id in ids]
    return [
        (doc_id, generate_text(lang, doc_id, length), lang)
        for doc_id, lang in zip(ids, languages, strict=True)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        documents(
            spark,
            [*make_corpus(range(60), 40), *edge_case_rows(100), (None, None, "aa")],
        )
    )


def predict_languages(spark, model, rows):
    return {
        row["doc_id"]: row
        for row in collect_checked_records(
            model.label(documents(spark, rows)), "lang_pred", "score"
        )
    }


def test_predicts_language_of_held_out_texts(spark, model):
    predictions = predict_languages(spark, model, make_corpus(range(1_000, 1_300), 6))
    assert all(
        row["lang_pred"] == row["lang"] and 0.5 < row["score"] <= 1
        for row in predictions.values()
    )


def test_emits_spans_for_passages_but_not_loanwords(spark, model):
    passages = [
        f"{generate_text('aa', 1, 30)} ber {generate_text('aa', 2, 30)}",
        generate_text("bb", 3, 20).upper(),
        generate_text("cc", 4, 1),
    ]
    row = predict_languages(spark, model, [(1, "\U0001f600 " + ".\n".join(passages))])[
        1
    ]
    spans = [
        (span["lang"], row["text"][span["start"] : span["end"]])
        for span in row["lang_spans"]
    ]
    assert spans == list(zip(SYLLABLES, passages, strict=True))
    assert row["lang_pred"] == "aa" and 0.5 < row["score"] < 0.9


def test_only_texts_without_letters_are_undetermined(spark, model):
    late_switch_text = (
        generate_text("aa", 5, 5_000) + " " + generate_text("bb", 6, 50_000)
    )
    predictions = predict_languages(
        spark,
        model,
        [*edge_case_rows(0), (10, "αβ"), (11, late_switch_text), (12, "́²€")],
    )
    assert [
        doc_id
        for doc_id in (*range(6), 10, 11, 12)
        if predictions[doc_id]["lang_pred"] == "und"
    ] == [0, 1, 2, 3, 12]
    assert (
        predictions[11]["lang_pred"] == "bb"
        and predictions[0]["score"] == 0
        and predictions[0]["lang_spans"] == []
    )


def test_handles_empty_input_and_training_data_without_letters(spark, model):
    assert model.label(documents(spark, [])).isEmpty()
    untrained_model = LanguageModel.fit(documents(spark, []))
    assert sorted_tuples(
        untrained_model.label(documents(spark, [(1, "a")])), "lang_pred"
    ) == [("und",)]
    digits_only_model = LanguageModel.fit(documents(spark, [(1, "12", "aa")]))
    assert sorted_tuples(
        digits_only_model.label(documents(spark, [(1, "a"), (2, "")])), "lang_pred"
    ) == [("aa",), ("und",)]


def test_small_model_distinguishes_hundreds_of_languages(spark):
    def make_text(language, seed):
        syllables = [
            "".join(random.Random(language * 9 + i).choices(ascii_lowercase, k=3))
            for i in range(9)
        ]
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(syllables, k=2)) for _ in range(30))

    multilingual_model = LanguageModel.fit(
        documents(spark, [(i, make_text(i, 0), f"l{i}") for i in range(200)])
    )
    predictions = predict_languages(
        spark, multilingual_model, [(i, make_text(i, 1), f"l{i}") for i in range(200)]
    )
    assert all(row["lang_pred"] == row["lang"] for row in predictions.values())
    assert sum(map(len, multilingual_model.weights)) < 200 * 400


def test_alternating_scripts_yield_one_span_per_word_in_bounded_iterations(
    model, monkeypatch
):
    iterations = []
    original_array_equal = np.array_equal
    monkeypatch.setattr(
        np,
        "array_equal",
        lambda *args: iterations.append(1) or original_array_equal(*args),
    )
    [spans] = model.label_texts(
        pa.array(["kati мира ".encode() * 10_000]), penalty=3_000
    )["lang_spans"].to_pylist()
    assert spans == [
        {"start": 5 * i, "end": 5 * i + 4, "lang": ("aa", "cc")[i % 2]}
        for i in range(20_000)
    ]
    assert len(iterations) < 200


def test_word_scores_match_reference_naive_bayes(spark):
    def extract_features(word):
        padded = f" {word} "
        return [
            (word,),
            *word,
            *(padded[i : i + n] for n in (2, 3, 4) for i in range(len(padded) - n + 1)),
        ]

    texts = {"aa": "kati mo kati la", "bb": "sch la ber", "cc": "мира до"}
    counts = {
        lang: Counter(
            feature for word in text.split() for feature in extract_features(word)
        )
        for lang, text in texts.items()
    }

    def reference_score(word, lang):
        frequencies = [
            {
                candidate: counter[feature] / counter.total()
                for candidate, counter in counts.items()
            }
            for feature in extract_features(word)
        ]
        ratios = [
            3 * freq_by_lang[lang] / sum(freq_by_lang.values())
            for freq_by_lang in frequencies
            if freq_by_lang[lang]
        ]
        return sum(round(math.log1p(ratio / 0.02) * 256 / 5) for ratio in ratios)

    fitted_model = LanguageModel.fit(
        documents(spark, [(1, text, lang) for lang, text in texts.items()])
    )
    query_words = ["kati", "laber", "xyz", "дора"]
    scores = fitted_model._score_spellings(
        *tokenize_by_script(pa.array([" ".join(query_words).upper().encode()]))
    )
    for lang_scores, lang in zip(scores.tolist(), texts, strict=True):
        script_mask = [word.isascii() == texts[lang].isascii() for word in query_words]
        expected = [
            reference_score(word, lang) if in_script else None
            for word, in_script in zip(query_words, script_mask, strict=True)
        ]
        assert [score if score >= 0 else None for score in lang_scores] == expected


@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 4), st.integers(2, 45)),
        elements=st.integers(-9, 9),
        fill=st.nothing(),
    ),
    st.integers(0, 12),
    st.integers(1, 40),
)
def test_decoded_path_score_matches_sequential_viterbi(
    score_matrix, penalty, block_size
):
    best_scores = score_matrix[:, 0]
    scores = score_matrix[:, 1:]
    for step_scores in scores.T:
        best_scores = np.maximum(best_scores, best_scores.max() - penalty) + step_scores
    path = viterbi_decode(scores, score_matrix[:, 0], penalty, block_size)
    initial_score = max(score_matrix[path[0], 0], score_matrix[:, 0].max() - penalty)
    assert (
        initial_score
        + scores[path, range(len(path))].sum()
        - penalty * np.count_nonzero(np.diff(path))
        == best_scores.max()
    )
