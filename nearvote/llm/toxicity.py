"""Toxicity scoring with non-negative positive-unlabelled (PU) learning (Kiryo et al., 2017).

Unlabelled text is a mixture of toxic and clean text with a known class prior, so the risk on clean text is
estimated as the unlabelled risk minus the prior-weighted risk on confirmed toxic text. The estimate turns
negative when the model overfits its toxic examples, in which case training takes a gradient ascent step on it.

Features are hashed words and word prefixes, so that a slur is recognized with any suffix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearvote.llm.batches import extract_letter_code_points, offsets, iter_text_chunks
from nearvote.llm.corpus import text_digest, select_texts, text_or_empty
from nearvote.llm.shuffles import store

FEATURE_BITS = 20
PREFIX_LENGTHS = (3, 4, 5, 6)
# Odd multipliers: one per letter position for the polynomial hash, and one to mix that hash over the feature space.
POSITION_MULTIPLIERS = np.cumprod(np.full(64, 0xD6E8FEB86659FD93, np.uint64))
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A feature value is the square root of its count per this many words. Text lengths are smoothed by the same amount.
LENGTH_NORM_WORDS = 100
# Matrix entries multiplied per block, so that working memory does not grow with the sample size.
BLOCK_ENTRIES = 1 << 18
# Approximate maximum number of rows per collect, so that the JVM never holds the whole sample.
FETCH_ROWS = 4096


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Feature selection uses all distinct texts; the weights are fitted on a bounded sample."""

    max_positives: int = 10_000
    max_unlabelled: int = 30_000
    min_evidence: float = 10.0
    """Minimum log-likelihood ratio statistic for a feature to count as more frequent in toxic texts."""

    steps: int = 400
    learning_rate: float = 0.2
    weight_decay: float = 1e-5


class SparseFeatureMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per text and one column per selected feature."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        """Return the logistic score of each row. The last weight is the bias."""
        margins = np.full(self.n_rows, weights[-1])
        for rows, columns, values in self._blocks():
            margins += np.bincount(rows, values * weights.take(columns), self.n_rows)
        return 0.5 + 0.5 * np.tanh(margins / 2)

    def mean_gradient(self, probabilities: np.ndarray, n_features: int) -> np.ndarray:
        """Return the gradient of the mean of `probabilities` with respect to the weights."""
        derivatives = probabilities * (1 - probabilities)
        feature_gradient = np.zeros(n_features)
        for rows, columns, values in self._blocks():
            feature_gradient += np.bincount(
                columns, values * derivatives.take(rows), n_features
            )
        return np.append(feature_gradient, derivatives.sum()) / self.n_rows

    def _blocks(self) -> Iterator[list[np.ndarray]]:
        for start in range(0, len(self.rows), BLOCK_ENTRIES):
            yield [
                array[start : start + BLOCK_ENTRIES]
                for array in (self.rows, self.columns, self.values)
            ]


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over the hashed `features`. The last element of `weights` is the bias."""

    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        positives: DataFrame,
        unlabelled: DataFrame,
        prior: float,
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Fit a model on two corpora, where `prior` is the fraction of distinct `unlabelled` texts that are toxic.

        Each corpus is deduplicated, so that ordinary words in a heavily duplicated text do not count as evidence.
        If either corpus is empty, every text scores `prior`.
        """
        if not 0 <= prior <= 1:
            raise ValueError(f"the prior must lie between 0 and 1, got {prior}")
        corpora = (positives, unlabelled)
        sample_limits = (config.max_positives, config.max_unlabelled)
        sizes = [corpus.select(text_digest()).distinct().count() for corpus in corpora]
        if not all(sizes):
            return cls(np.empty(0, np.int64), np.array([_log_odds(prior)]))
        features = _select_toxic_features(corpora, sizes, config)
        samples = [
            _sample_feature_matrix(*args, features)
            for args in zip(corpora, sizes, sample_limits)
        ]
        return cls(features, minimize_risk(*samples, prior, len(features), config))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and `score` (0 to 1). Null texts and texts without words use only the bias."""

        def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches):
                scores = _build_feature_matrix(
                    chunk["text"], self.features
                ).probabilities(self.weights)
                yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})

        return select_texts(docs).mapInArrow(score_texts, "doc_id bigint, score double")


def minimize_risk(
    positives: SparseFeatureMatrix,
    unlabelled: SparseFeatureMatrix,
    prior: float,
    n_features: int,
    config: TrainingConfig,
) -> np.ndarray:
    """Minimize the non-negative PU risk with Adam. Feature weights are constrained to be non-negative.

    Uses the sigmoid loss: the score for a clean text, and one minus the score for a toxic text.
    """
    weights = np.append(np.zeros(n_features), _log_odds(prior))
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, config.steps + 1):
        positive_scores = positives.probabilities(weights)
        unlabelled_scores = unlabelled.probabilities(weights)
        positive_gradient = prior * positives.mean_gradient(positive_scores, n_features)
        clean_risk_gradient = (
            unlabelled.mean_gradient(unlabelled_scores, n_features) - positive_gradient
        )
        clean_risk = unlabelled_scores.mean() - prior * positive_scores.mean()
        gradient = (
            clean_risk_gradient - positive_gradient
            if clean_risk >= 0
            else -clean_risk_gradient
        )
        gradient[:-1] += config.weight_decay * weights[:-1]
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights -= config.learning_rate * (1 - (step - 1) / config.steps) * direction
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _log_odds(probability: float) -> float:
    return float(np.log(max(probability, 1e-9) / max(1 - probability, 1e-9)))


def _distinct_texts(corpus: DataFrame) -> DataFrame:
    return corpus.select(text_or_empty()).distinct()


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and feature hash of every word and word prefix, and the word count of each text."""
    code_points, rows = extract_letter_code_points(texts)
    separators = np.flatnonzero(code_points == 0)
    spacing = np.diff(separators, append=len(code_points))
    positions = np.arange(len(code_points)) - np.repeat(separators, spacing)
    sums = np.cumsum(
        code_points * POSITION_MULTIPLIERS[positions & (len(POSITION_MULTIPLIERS) - 1)]
    )
    boundaries = separators[spacing > 1]
    lengths = spacing[spacing > 1] - 1
    starts = [
        boundaries,
        *(boundaries[lengths >= prefix_length] for prefix_length in PREFIX_LENGTHS),
    ]
    hashes = [
        sums[start + length] - sums[start]
        for start, length in zip(starts, (lengths, *PREFIX_LENGTHS))
    ]
    hashes = np.concatenate([~hashes[0], *hashes[1:]]) * HASH_MULTIPLIER >> np.uint64(
        64 - FEATURE_BITS
    )
    return (
        rows[np.concatenate(starts)],
        hashes.astype(np.int64),
        np.bincount(rows[boundaries], minlength=len(texts)),
    )


def _build_feature_matrix(texts: pa.Array, features: np.ndarray) -> SparseFeatureMatrix:
    rows, hashes, n_words = _hash_features(texts)
    hash_to_column = np.full(1 << FEATURE_BITS, -1, np.int32)
    hash_to_column[features] = np.arange(len(features))
    columns = hash_to_column[hashes]
    flat_indices, counts = np.unique(
        (rows << FEATURE_BITS | columns)[columns >= 0], return_counts=True
    )
    rows, columns = np.divmod(flat_indices, 1 << FEATURE_BITS)
    return SparseFeatureMatrix(
        len(texts),
        rows,
        columns,
        np.sqrt(counts * LENGTH_NORM_WORDS / (n_words[rows] + LENGTH_NORM_WORDS)),
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << FEATURE_BITS, np.int64)
    for chunk in iter_text_chunks(batches):
        rows, hashes, _ = _hash_features(chunk["text"])
        flat_indices = np.sort(rows << FEATURE_BITS | hashes)
        np.add.at(
            counts,
            flat_indices[np.diff(flat_indices, prepend=-1) != 0] % len(counts),
            1,
        )
    seen_features = np.flatnonzero(counts)
    yield pa.record_batch({"feature": seen_features, "texts": counts[seen_features]})


def _select_toxic_features(
    corpora: tuple[DataFrame, ...], sizes: list[int], config: TrainingConfig
) -> np.ndarray:
    """Select features significantly more frequent in toxic than unlabelled texts. The hash space bounds the result."""
    toxic_counts, unlabelled_counts = (
        texts.mapInArrow(_count_document_frequencies, "feature bigint, texts bigint")
        .groupBy("feature")
        .sum("texts")
        for texts in map(_distinct_texts, corpora)
    )
    counts = (
        toxic_counts.toDF("feature", "toxic")
        .join(unlabelled_counts.toDF("feature", "mixed"), "feature", "left")
        .fillna(0)
    )
    pooled_rate = (F.col("toxic") + F.col("mixed")) / sum(sizes)

    def llr_term(count: Column, size: int) -> Column:
        return 2 * count * F.log(F.greatest(count, F.lit(1)) / (pooled_rate * size))

    selected = (
        counts.withColumn(
            "evidence",
            llr_term(F.col("toxic"), sizes[0]) + llr_term(F.col("mixed"), sizes[1]),
        )
        .filter(
            (F.col("toxic") > pooled_rate * sizes[0])
            & (F.col("evidence") >= config.min_evidence)
        )
        .select("feature")
    )
    return np.sort(store(selected).toArrow()["feature"].to_numpy())


def _sample_feature_matrix(
    corpus: DataFrame, size: int, max_rows: int, features: np.ndarray
) -> SparseFeatureMatrix:
    """Sample the `max_rows` distinct texts with the lowest hashes, collecting only their selected features."""

    def featurize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            matrix = _build_feature_matrix(chunk["text"], features)
            row_offsets = offsets(np.bincount(matrix.rows, minlength=len(chunk)))
            downcast = (
                matrix.columns.astype(np.int32),
                matrix.values.astype(np.float32),
            )
            columns, values = (
                pa.ListArray.from_arrays(row_offsets, array) for array in downcast
            )
            yield pa.record_batch(
                {"draw": chunk["draw"], "columns": columns, "values": values}
            )

    hashed_texts = _distinct_texts(corpus).withColumn(
        "draw", F.pmod(F.xxhash64("text"), F.lit(size << 16))
    )
    candidates = hashed_texts.filter(F.col("draw") < 2 * max_rows << 16).mapInArrow(
        featurize_partition, "draw bigint, columns array<int>, values array<float>"
    )
    sample = store(candidates.orderBy("draw").limit(max_rows))
    n_fetches = min(size, max_rows) // FETCH_ROWS + 1
    table = pa.concat_tables(
        sample.filter(F.col("draw") % n_fetches == i).toArrow()
        for i in range(n_fetches)
    )
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    coo_arrays = (
        pc.list_parent_indices(columns).cast(pa.int32()),
        columns.flatten(),
        values.flatten(),
    )
    return SparseFeatureMatrix(
        max(len(table), 1), *(array.to_numpy() for array in coo_arrays)
    )
