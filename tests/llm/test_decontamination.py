"""Tests for benchmark decontamination using spaced seeds."""

from itertools import combinations

import pytest

from nearvote.llm import jobs
from nearvote.llm.decontamination import (
    OverlapConfig,
    decontaminate,
    find_contamination,
)
from nearvote.workspace import create_small_df
from tests.llm.brute_force import has_window_overlap
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_corpus,
    replace_words,
    read_input_rows,
    generate_text,
)

BENCHMARK_ITEM = generate_text(1, 40)


def benchmark(spark, *items):
    return create_small_df(spark, items, "item_id bigint, text string")


def test_matches_brute_force_for_all_placements_of_up_to_three_substitutions(spark):
    passage = " ".join(BENCHMARK_ITEM.split()[5:18])
    substitutions = [
        positions for n in range(4) for positions in combinations(range(13), n)
    ]
    texts = [
        f"{generate_text(2, 3)} {replace_words(passage, *positions)} {generate_text(3, 3)}"
        for positions in substitutions
    ]
    texts += [
        " ".join(BENCHMARK_ITEM.split()[span])
        for span in (slice(10), slice(11), slice(-10, None), slice(-11, None))
    ]
    rows = collect_sorted_by_id(
        find_contamination(
            create_corpus(spark, texts), benchmark(spark, (7, BENCHMARK_ITEM))
        )
    )
    assert [row.contaminated for row in rows] == [
        has_window_overlap(text, BENCHMARK_ITEM) for text in texts
    ]
    assert [row.contaminated for row in rows[: len(substitutions)]] == [
        len(positions) <= 2 for positions in substitutions
    ]


def test_spans_short_items_and_edge_cases(spark):
    short_item = generate_text(4, 9)
    items = benchmark(
        spark,
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, BENCHMARK_ITEM),
        (3, None),
        (4, "one"),
        (None, short_item),
        (5, "ab " * 30),
    )
    contaminated_text = f"{generate_text(5, 4)}\n{replace_words(BENCHMARK_ITEM, 20).upper().replace(' ', ' ,')} {generate_text(6, 20)} {BENCHMARK_ITEM}"
    docs = create_corpus(
        spark,
        [
            *EDGE_CASE_TEXTS,
            (20, contaminated_text),
            (20, contaminated_text),
            (21, replace_words(short_item, 2)),
            (None, short_item),
        ],
    )
    rows = collect_sorted_by_id(find_contamination(docs, items))
    assert [
        (row.doc_id, row.item_ids, row.n_overlap_tokens, row.spans)
        for row in rows
        if row.contaminated
    ] == [
        (3, [4], 1, [(0, 1)]),
        (6, [5], 20_000, [(0, 20_000)]),
        *[(20, [1, 2], 80, [(4, 44), (64, 104)])] * 2,
        (None, [], 9, [(0, 9)]),
    ]
    assert collect_sorted_by_id(decontaminate(docs, items)) == [
        doc
        for doc, row in zip(collect_sorted_by_id(docs), rows)
        if not row.contaminated
    ]


def test_short_items_of_every_length_require_full_exact_match(spark):
    short_items = {
        size: " ".join(f"item{size}word{position}" for position in range(size))
        for size in range(1, 11)
    }
    cases = [("?!", [], [])]
    for size, item in short_items.items():
        cases += [
            (item, [size], [(0, size)]),
            (
                f"{generate_text(2, 3)} {item.upper().replace(' ', ', ')}? {generate_text(3, 20)}",
                [size],
                [(3, 3 + size)],
            ),
            (
                f"{item} {generate_text(2, 2)} {item}",
                [size],
                [(0, size), (size + 2, 2 * size + 2)],
            ),
            (
                f"{generate_text(2, 3)} {replace_words(item, size // 2)} {generate_text(3, 20)}",
                [],
                [],
            ),
            (f"{generate_text(2, 20)} {item.rpartition(' ')[0]}", [], []),
        ]
    docs = create_corpus(spark, [text for text, _, _ in cases])
    items = benchmark(spark, *short_items.items(), (0, "?!"))
    rows = collect_sorted_by_id(find_contamination(docs, items))
    assert [(row.item_ids, row.spans) for row in rows] == [case[1:] for case in cases]
    assert [row.text for row in collect_sorted_by_id(decontaminate(docs, items))] == [
        text for text, ids, _ in cases if not ids
    ]


def test_empty_tables(spark):
    assert find_contamination(
        create_corpus(spark, []), benchmark(spark, (1, BENCHMARK_ITEM))
    ).isEmpty()
    assert find_contamination(
        create_corpus(spark, [BENCHMARK_ITEM]), benchmark(spark)
    ).collect() == [(0, False, [], 0, [])]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapConfig(masks=("111111",))


def test_job_flags_exactly_the_contaminated_documents(spark, medium_data):
    excerpts = [
        item["text"][10:70] for item in read_input_rows(medium_data, "benchmark")
    ]
    expected_ids = {
        doc["doc_id"]
        for doc in read_input_rows(medium_data, "documents")
        if any(excerpt in doc["text"] for excerpt in excerpts)
    }
    assert {
        row.doc_id
        for row in jobs.benchmark_overlaps(spark, medium_data).collect()
        if row.contaminated
    } == expected_ids
    assert expected_ids
