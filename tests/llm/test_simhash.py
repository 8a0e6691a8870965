"""Tests for SimHash fingerprints and the generalised pigeonhole join."""

import random
from itertools import product

import numpy as np
import pytest

from nearvote.llm import jobs
from nearvote.llm.pigeonhole import (
    allocate_thresholds,
    group_bits,
    build_bitmask,
    plan_bit_partitions,
)
from nearvote.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicates,
)
from nearvote.workspace import create_small_df
from tests.llm.brute_force import hamming_components, simhash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_corpus,
    replace_words,
    read_input_texts,
    generate_text,
)


def points(spark, fingerprints):
    return create_small_df(
        spark, list(enumerate(fingerprints)), "first_id long, fingerprint long"
    )


def test_thresholds_minimize_cost_without_false_negatives():
    costs = np.random.default_rng(0).random((3, 6)).cumsum(axis=1) ** 3
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 5), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]
    expected = min(
        valid_allocations,
        key=lambda allocation: costs[range(3), np.add(allocation, 1)].sum(),
    )
    assert allocate_thresholds(costs.tolist(), 4)[1] == expected


def test_correlated_bits_share_partition_with_lowest_threshold(spark):
    rng = random.Random(0)
    correlated_mask = build_bitmask(range(0, 64, 3))
    fingerprints = [
        rng.getrandbits(63) & ~correlated_mask | rng.choice([0, correlated_mask])
        for _ in range(20_000)
    ]
    partitions = plan_bit_partitions(points(spark, fingerprints), 4)
    assert sorted(
        (partition.threshold, build_bitmask(partition.bits) & correlated_mask)
        for partition in partitions
    ) == [(0, correlated_mask), (1, 0), (1, 0)]
    assert sorted(
        bit for partition in group_bits(np.eye(64), 3) for bit in partition
    ) == list(range(64))


@pytest.mark.parametrize("distance, shard_rows", [(4, 65_536), (2, 100)])
def test_components_match_brute_force_with_skewed_bucket(
    spark, limits, distance, shard_rows
):
    limits(shard_rows=shard_rows)
    rng = random.Random(distance)
    centers = [rng.getrandbits(64) - 2**63 for _ in range(200)]
    neighbors = [
        center
        ^ build_bitmask(rng.sample(range(64), rng.randint(distance - 1, distance + 1)))
        for center in centers
    ]
    dense_cluster = [
        centers[0] ^ build_bitmask(rng.sample(range(64), rng.randint(1, 3)))
        for _ in range(500)
    ]
    fingerprints = list({*centers, *neighbors, *dense_cluster})
    expected = hamming_components(dict(enumerate(fingerprints)), distance)
    actual_df = cluster_fingerprints(points(spark, fingerprints), distance).select(
        "fingerprint", "component.first_id"
    )
    assert sorted(actual_df.collect()) == sorted(zip(fingerprints, expected.values()))


def test_edge_cases(spark):
    long_text = generate_text(1, 2000)
    docs = create_corpus(
        spark,
        [
            *EDGE_CASE_TEXTS,
            "ONE",
            (20, long_text),
            (20, long_text),
            (21, replace_words(long_text, 7)),
            (None, long_text.upper()),
        ],
    )
    rows = collect_sorted_by_id(find_near_duplicates(docs))
    assert [row.fingerprint % 2**64 for row in rows] == [
        simhash(doc.text) for doc in collect_sorted_by_id(docs)
    ]
    assert [row.component_id for row in rows] == [
        0,
        0,
        0,
        3,
        4,
        5,
        6,
        7,
        3,
        20,
        20,
        20,
        20,
    ]
    assert collect_sorted_by_id(drop_near_duplicates(docs)) == [
        collect_sorted_by_id(docs)[i] for i in (0, 3, 4, 5, 6, 7, 9)
    ]
    assert find_near_duplicates(create_corpus(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, small_data):
    rows = collect_sorted_by_id(jobs.simhash_components(spark, small_data))
    fingerprints = {
        row.doc_id: simhash(text)
        for row, text in zip(rows, read_input_texts(small_data), strict=True)
    }
    components = hamming_components(fingerprints, 4)
    assert rows == [
        (doc_id, f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
