"""Tests for language identification using hyperdimensional profiles."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from nearvote.llm import jobs
from nearvote.llm.language_id import LanguageModel, VectorSpace
from nearvote.workspace import create_small_df
from tests.llm.brute_force import windows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    create_corpus,
    read_input_rows,
    generate_text,
)


def fit(spark, examples, **options):
    return LanguageModel.fit(
        create_small_df(spark, examples, "text string, lang string"), **options
    )


def test_profile_is_weighted_sum_of_ngram_vectors():
    space = VectorSpace(dimensions=64)

    def encode_ngram(ngram):
        letter_vectors = [
            1 - 2 * space.letter_bits(ord(letter)).astype(int) for letter in ngram
        ]
        return np.prod(
            [
                np.roll(vector, position)
                for position, vector in enumerate(letter_vectors)
            ],
            axis=0,
        )

    expected = sum(
        np.sqrt(n) * encode_ngram(ngram)
        for ngram, n in Counter(windows("\0abé\0abé\0ba\0", 3)).items()
    )
    profiles = space.bundle(
        *space.count_grams(pa.array(["x", "ABÉ, abé 12 ba", "?"]), np.arange(3)), 3
    )
    assert profiles[1] == pytest.approx(expected, abs=1e-5) and not profiles[2].any()


def test_short_unseen_texts_and_edge_cases(spark):
    examples = [
        (generate_text(seed, 50, language), language)
        for language in SYLLABLES
        for seed in range(5)
    ]
    model = fit(
        spark, [*examples, (generate_text(1, 5000, "east"), None), (None, "south")]
    )
    texts = [
        generate_text(seed, 4, language)
        for language in SYLLABLES
        for seed in range(100, 120)
    ]
    assert [
        row.lang_pred
        for row in collect_sorted_by_id(model.predict(create_corpus(spark, texts)))
    ] == list(np.repeat(list(SYLLABLES), 20))

    rows = collect_sorted_by_id(
        model.predict(
            create_corpus(spark, [*EDGE_CASE_TEXTS, (None, "шако"), (None, "шако")])
        )
    )
    assert [row.text for row in rows[:-2]] == EDGE_CASE_TEXTS and all(
        0 <= row.score <= 1 for row in rows
    )
    assert [(row.doc_id, row.score) for row in rows if row.lang_pred == "und"] == [
        (0, 0),
        (1, 0),
        (2, 0),
        (4, 0),
    ]
    assert [row.lang_pred for row in rows[-3:]] == ["north", "east", "east"] and rows[
        0
    ].row == "row"
    assert model.predict(create_corpus(spark, [])).isEmpty()


def test_ties_and_too_few_or_too_many_languages(spark):
    tied_examples = [("hello", "b"), ("hello", "a")]
    docs = create_corpus(spark, ["hello"])
    assert fit(spark, tied_examples).predict(docs).first().lang_pred == "a"
    assert fit(spark, []).predict(docs).select("lang_pred", "score").collect() == [
        ("und", 0)
    ]
    with pytest.raises(ValueError, match="more than 1"):
        fit(spark, tied_examples, max_languages=1)


def test_held_out_accuracy(spark, medium_data):
    language_by_id = {
        row["doc_id"]: row["lang"] for row in read_input_rows(medium_data, "documents")
    }
    rows = jobs.language_predictions(spark, medium_data).collect()
    assert len(rows) == len(language_by_id)
    assert (
        np.mean(
            [
                row.lang_pred == language_by_id[row.doc_id]
                for row in rows
                if row.held_out
            ]
        )
        >= 0.98
    )
