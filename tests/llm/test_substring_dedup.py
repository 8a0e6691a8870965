"""Tests for substring deduplication with a count-min sketch prefilter."""

import hashlib
import random

import duckdb
import numpy as np
import pytest

from nearvote.llm import jobs
from nearvote.llm.__main__ import main
from nearvote.llm.jobs_sql import REPEATED_PASSAGES
from nearvote.llm.substring_dedup import count_min_estimates, remove_repeated_substrings
from tests.llm.brute_force import remove_repeated_spans, words
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_corpus,
    read_input_texts,
    generate_text,
)


def test_sketch_never_underestimates_and_is_exact_for_most_unique_keys():
    keys = np.random.default_rng(0).integers(2**32, size=50_000, dtype=np.uint32)
    keys = np.append(keys, keys[:5000])
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    estimates = count_min_estimates(keys, np.ones(len(keys), np.uint32))
    assert (estimates >= counts[inverse]).all() and (
        estimates[counts[inverse] == 1] == 1
    ).mean() > 0.95


@pytest.mark.parametrize(
    "window, block_bytes", [(1, 1 << 22), (5, 40_000), (20, 40_000)]
)
def test_matches_brute_force_across_blocks_and_shards(spark, window, block_bytes):
    rng = random.Random(window)
    passage = generate_text(0, 25)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(rng.choices(["a", "A", "b"], k=rng.randrange(40)))
            for _ in range(60)
        ),
    ]
    texts += [
        f"{generate_text(seed, seed % 7)}\t{passage}\n{generate_text(-seed, 5)}"
        for seed in range(1, 40)
    ]
    rows = collect_sorted_by_id(
        remove_repeated_substrings(
            create_corpus(spark, texts), window, block_bytes, shard_blocks=2
        )
    )
    for row, text, expected_words in zip(
        rows, texts, remove_repeated_spans(texts, window), strict=True
    ):
        assert row.text == " ".join(expected_words) and row.n_words == len(
            words(text)
        ) == row.n_removed + len(expected_words)


def test_duplicate_rows_null_ids_and_empty_input(spark):
    rows = remove_repeated_substrings(
        create_corpus(
            spark, [(None, "a b c"), (5, "a b c"), (5, "a b c"), (-3, "b c d")]
        ),
        2,
    ).collect()
    assert sorted([(row.doc_id, row.text) for row in rows], key=str) == [
        (-3, "b c d"),
        (5, ""),
        (5, "a"),
        (None, ""),
    ]
    assert remove_repeated_substrings(create_corpus(spark, [None])).collect() == [
        (0, 0, 0, "")
    ]
    assert remove_repeated_substrings(create_corpus(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, medium_data):
    digests = [
        hashlib.sha256(" ".join(expected_words).encode())
        for expected_words in remove_repeated_spans(read_input_texts(medium_data), 20)
    ]
    rows = collect_sorted_by_id(jobs.repeated_passages(spark, medium_data))
    assert [row.kept_sha256 for row in rows] == [
        digest.hexdigest() for digest in digests
    ]


def test_cli_output_matches_reference_sql(spark, small_data, tmp_path):
    main(
        ["repeated_passages", "--input", small_data, "--output", str(tmp_path / "out")]
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_data}/documents.parquet").create_view(
            "documents"
        )
        assert collect_sorted_by_id(
            spark.read.parquet(str(tmp_path / "out"))
        ) == sorted(connection.sql(REPEATED_PASSAGES).fetchall())
