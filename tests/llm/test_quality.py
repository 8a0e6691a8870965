"""Tests for line-level cleaning and document quality filtering. All low-quality samples are synthetic."""

import numpy as np

from nearvote.llm import jobs
from nearvote.llm.quality import QualityRules, clean_documents
from tests.llm.brute_force import compute_quality_metrics
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_corpus,
    read_input_rows,
    read_input_texts,
    generate_text,
)

JUNK_LINES = [
    "Home | News | Shop.",
    "« Back to top",
    "© 2020. ALL RIGHTS RESERVED.",
    "BUY!! NOW!!",
    "a### b$$$.",
    "no stop",
]


def test_metrics_match_brute_force(spark):
    # "plumless" and "buckeroo" have the same CRC-32, so the windows that end in them also collide.
    colliding_text = "x y plumless x y buckeroo x y plumless"
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c d a b c\nx\n\n \nx\nx\r\n \nx",
        "#*$%&|<>@",
        colliding_text,
    ]
    rows = collect_sorted_by_id(
        clean_documents(
            create_corpus(spark, [*texts, (None, "a a a a"), (None, "a a a a")])
        )
    )
    for row, text in zip(rows, [*texts, "a a a a", "a a a a"], strict=True):
        assert compute_quality_metrics(text).items() <= row.asDict().items()
    assert [row.doc_id for row in rows if row.kept] == [7]


def test_removes_failing_lines_and_rejects_documents_that_lose_too_much_text(spark):
    valid_lines = [
        generate_text(1, 60),
        "",
        f"{generate_text(2, 40)} It is licensed under a charter.",
    ]
    texts = [
        "\n".join([*JUNK_LINES[:3], *valid_lines, *JUNK_LINES[3:]]),
        f"{generate_text(1, 60)}\n{generate_text(3, 60).replace(' ', ' | ')}",
    ]
    cleaned, rejected = collect_sorted_by_id(
        clean_documents(create_corpus(spark, texts))
    )
    assert cleaned.kept and cleaned.text == "\n".join(valid_lines)
    assert (
        cleaned.n_navigation_lines,
        cleaned.n_boilerplate_lines,
        cleaned.n_punctuation_lines,
    ) == (2, 1, 3)
    assert not rejected.kept and not rejected.base_failed


def test_thresholds_are_inclusive(spark):
    rules = QualityRules(
        max_lost_share=0.5, min_words=2, menu_labels=(), boilerplate_phrases=()
    )
    rows = collect_sorted_by_id(
        clean_documents(
            create_corpus(spark, ["abc.\nabcd", "abc.\nabcde", "abc."]), rules
        )
    )
    assert [row.kept for row in rows] == [True, False, False]
    assert clean_documents(create_corpus(spark, [])).isEmpty()


def test_job_matches_brute_force_and_quality_labels(spark, medium_data):
    rows = collect_sorted_by_id(jobs.quality_verdicts(spark, medium_data))
    for row, text in zip(rows, read_input_texts(medium_data), strict=True):
        assert compute_quality_metrics(text).items() <= row.asDict().items()
    label_by_id = {
        row["doc_id"]: row["quality"] for row in read_input_rows(medium_data, "labels")
    }
    is_correct = [
        row.kept == label_by_id[row.doc_id]
        for row in rows
        if row.doc_id in label_by_id and not row.base_failed
    ]
    assert np.mean(is_correct) >= 0.99
