"""Plan a Hamming-distance join using the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into m partitions, with thresholds of at least -1 that sum to `max_distance - (m - 1)`. Any two
fingerprints within `max_distance` are then within the threshold of at least one partition. Every such plan finds
all pairs, so the statistics collected here only affect the number of probes and candidates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate, batched, combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINGERPRINT_BITS = 64
# Fewer partitions mean more probes but fewer candidates, which pays off with billions of fingerprints.
PART_COUNTS = (2, 3)
# Cost of shuffling one probe, relative to verifying one candidate.
PROBE_COST = 20
# Distances within a partition are estimated from exact histograms over chunks of this many bits.
HISTOGRAM_BITS = 8


class BitPartition(NamedTuple):
    bits: tuple[int, ...]
    threshold: int

    def flips(self) -> list[int]:
        """Return every XOR mask that flips at most `threshold` of the partition's bits."""
        return [
            build_bitmask(flipped)
            for n in range(self.threshold + 1)
            for flipped in combinations(self.bits, n)
        ]


def build_bitmask(bits: Sequence[int]) -> int:
    """Return the signed 64-bit integer with only the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def to_bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of zeros and ones, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def plan_bit_partitions(points: DataFrame, max_distance: int) -> list[BitPartition]:
    """Return the cheapest self-join plan for the distinct `fingerprint`s in `points`, using full-table statistics."""
    correlation = _compute_bit_correlation(points)
    groupings = [group_bits(correlation, count) for count in PART_COUNTS]
    candidate_counts = _estimate_candidate_counts(
        points, [bits for grouping in groupings for bits in grouping], max_distance
    )

    def estimate_costs(bits: tuple[int, ...]) -> list[float]:
        probe_counts = accumulate(
            comb(len(bits), n_flipped) for n_flipped in range(max_distance + 1)
        )
        return [
            0.0,
            *(
                PROBE_COST * n_probes + n_candidates
                for n_probes, n_candidates in zip(probe_counts, candidate_counts[bits])
            ),
        ]

    plans = [
        (
            *allocate_thresholds(list(map(estimate_costs, grouping)), max_distance),
            grouping,
        )
        for grouping in groupings
    ]
    _, thresholds, grouping = min(plans)
    return [
        BitPartition(bits, threshold)
        for bits, threshold in zip(grouping, thresholds)
        if threshold >= 0
    ]


def group_bits(correlation: np.ndarray, count: int) -> list[tuple[int, ...]]:
    """Split the bits into `count` evenly sized partitions, greedily adding the most correlated bit to each.

    This concentrates redundant bits in a few partitions, where low thresholds limit the candidates they generate.
    """
    abs_correlation = np.abs(correlation) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for size in map(len, np.array_split(range(FINGERPRINT_BITS), count)):
        partition: list[int] = []
        while len(partition) < size:
            partition.append(
                max(
                    unassigned,
                    key=lambda bit: abs_correlation[bit, partition or unassigned].sum(),
                )
            )
            unassigned.remove(partition[-1])
        partitions.append(tuple(partition))
    return partitions


def allocate_thresholds(
    costs: Sequence[Sequence[float]], max_distance: int
) -> tuple[float, tuple[int, ...]]:
    """Return the minimum total cost and its thresholds. `costs[i][t + 1]` is the cost of threshold t in partition i."""
    budget = max_distance + 1
    best: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
    for partition_costs in costs:
        best = {
            allocated: min(
                (
                    cost + partition_costs[allocated - prev_allocated],
                    (*thresholds, allocated - prev_allocated - 1),
                )
                for prev_allocated, (cost, thresholds) in best.items()
                if prev_allocated <= allocated
            )
            for allocated in range(budget + 1)
        }
    return best[budget]


def _compute_bit_correlation(points: DataFrame) -> np.ndarray:
    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram_matrix = np.zeros((FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1))
        for batch in batches:
            bits = np.column_stack(
                [to_bit_matrix(batch["fingerprint"].to_numpy()), np.ones(len(batch))]
            )
            gram_matrix += bits.T @ bits
        cells = np.flatnonzero(gram_matrix)
        yield pa.record_batch({"cell": cells, "n": gram_matrix.flat[cells]})

    sums = (
        points.select("fingerprint")
        .mapInArrow(accumulate_moments, "cell bigint, n double")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    moments = np.zeros((FINGERPRINT_BITS + 1, FINGERPRINT_BITS + 1))
    moments.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    moments /= max(moments[FINGERPRINT_BITS, FINGERPRINT_BITS], 1)
    covariance = moments[:FINGERPRINT_BITS, :FINGERPRINT_BITS] - np.outer(
        moments[FINGERPRINT_BITS, :FINGERPRINT_BITS],
        moments[FINGERPRINT_BITS, :FINGERPRINT_BITS],
    )
    stddev = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    return covariance / np.outer(stddev, stddev)


def _estimate_candidate_counts(
    points: DataFrame, partitions: list[tuple[int, ...]], max_distance: int
) -> dict:
    """For each bit partition, estimate the mean number of fingerprints within Hamming distance 0, 1, ... of a point."""
    masks = {
        build_bitmask(chunk)
        for bits in partitions
        for chunk in batched(bits, HISTOGRAM_BITS)
    }
    exploded = points.select(
        "fingerprint",
        F.explode(F.lit(sorted(masks)).cast("array<bigint>")).alias("mask"),
    )
    histograms = (
        exploded.groupBy("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
        .count()
        .toArrow()
    )
    mask, value, count = (column.to_numpy() for column in histograms.columns)
    n_points = count.sum() / len(masks)

    def distance_distribution(chunk: tuple[int, ...]) -> np.ndarray:
        values = value[mask == build_bitmask(chunk)].view(np.uint64)
        frequencies = count[mask == build_bitmask(chunk)] / max(n_points, 1)
        distances = np.bitwise_count(values[:, None] ^ values)
        return np.bincount(
            distances.ravel(),
            np.outer(frequencies, frequencies).ravel(),
            max_distance + 1,
        )

    return {
        bits: n_points
        * np.cumsum(
            reduce(
                np.convolve, map(distance_distribution, batched(bits, HISTOGRAM_BITS))
            )
        )
        for bits in partitions
    }
