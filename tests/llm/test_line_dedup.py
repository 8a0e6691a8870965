"""Tests for fuzzy line deduplication."""

import random
from itertools import combinations

from nearvote.llm import jobs
from nearvote.llm.line_dedup import dedup_lines
from nearvote.llm.minhash import MinHash
from nearvote.workspace import create_small_df
from tests.llm.brute_force import shingles, remove_near_duplicate_lines, words
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_corpus,
    replace_words,
    read_input_texts,
    generate_text,
)


def test_jaccard_verification_is_exact_with_repeated_shingles(spark):
    line = generate_text(0, 30)
    lines = [
        line,
        line * 2,
        line * 5,
        "ab " * 5,
        "ab " * 90,
        "ab",
        *(line[:-n_trimmed] for n_trimmed in range(5, 60, 3)),
    ]
    pairs = list(enumerate(combinations(lines, 2)))
    similar_df = MinHash().alike(
        create_small_df(
            spark, [(n, a, b) for n, (a, b) in pairs], "n int, a string, b string"
        )
    )
    shingle_sets = {text: set(shingles(text, 8)) for text in lines}
    expected = [
        n
        for n, (a, b) in pairs
        if len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        >= 0.8
    ]
    assert sorted(row.n for row in similar_df.collect()) == expected


def test_large_sparse_cluster_and_chain_match_brute_force(spark):
    rng = random.Random(0)
    original = generate_text(0, 40)
    variants = [
        replace_words(original, *rng.sample(range(0, 40, 3), rng.randint(2, 4)))
        for _ in range(400)
    ]
    chain = [generate_text(1, 200)[start : start + 300] for start in range(0, 300, 25)]
    lines = [
        *variants,
        *chain,
        *[generate_text(2, 5)] * 200,
        *(generate_text(seed, 12) for seed in range(10, 100)),
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start::100]) for start in range(100)]
    rows = collect_sorted_by_id(
        dedup_lines(create_corpus(spark, texts), MinHash(bands=12, rows_per_band=1))
    )
    assert [row.text for row in rows] == remove_near_duplicate_lines(texts, 8, 0.8)


def test_recall_at_threshold_and_no_matches_just_below(spark):
    lines = [
        line
        for seed in range(1200)
        if len(shingles(line := generate_text(seed, 30)[:107], 8)) == 100
    ][:600]
    assert len(lines) == 600
    texts = [f"{line}\n{line[: 87 - i % 2]}" for i, line in enumerate(lines)]
    removed_counts = [
        row.n_lines_removed
        for row in collect_sorted_by_id(
            dedup_lines(create_corpus(spark, texts), MinHash())
        )
    ]
    assert sum(removed_counts[::2]) / 300 >= MinHash().recall(
        0.8
    ) - 0.02 > 0.96 and not any(removed_counts[1::2])


def test_deduplicates_short_lines_differing_by_one_character(spark):
    lines = [generate_text(seed, 30)[: 79 + seed % 20] for seed in range(300)]
    lines = [line for line in lines if len(shingles(line, 8)) == len(line) - 7][:200]
    pairs = [(line, f"{line[:40]}#{line[41:]}") for line in lines]
    assert (
        MinHash().alike(create_small_df(spark, pairs, "a string, b string")).count()
        == 200
    )
    rows = dedup_lines(create_corpus(spark, map("\n".join, pairs))).collect()
    assert sum(row.text in lines for row in rows) / 200 >= MinHash().recall(0.8) - 0.02


def test_edge_cases(spark):
    extra_rows = [
        (20, "x\n\nx\n \ny"),
        (20, "x\n\nx\n \ny"),
        (21, "z\nw"),
        (21, "x\nv"),
        (None, "y\none\n🚀"),
    ]
    rows = collect_sorted_by_id(
        dedup_lines(
            create_corpus(spark, [*EDGE_CASE_TEXTS, "ab " * 10, *extra_rows]), MinHash()
        )
    )
    assert [row.text for row in rows[:11]] == [
        *EDGE_CASE_TEXTS,
        "",
        "x\n\n \ny",
        "x\n\n \ny",
    ]
    assert sorted(
        (row.text, row.n_lines, row.n_lines_removed) for row in rows[11:]
    ) == [
        ("v", 2, 1),
        ("z\nw", 2, 0),
        ("🚀", 3, 2),
    ]
    assert [
        rows[0][name] for name in CONFLICTING_COLUMNS
    ] == CONFLICTING_COLUMNS and rows[0].n_lines == 0
    assert dedup_lines(create_corpus(spark, []), MinHash()).isEmpty()


def test_job_matches_brute_force(spark, small_data):
    texts = read_input_texts(small_data)
    rows = collect_sorted_by_id(jobs.deduplicated_lines(spark, small_data))
    assert [row.text for row in rows] == remove_near_duplicate_lines(texts, 8, 0.8)
    assert [row.n_lines for row in rows] == [
        sum(bool(words(line)) for line in text.split("\n")) for text in texts
    ]
