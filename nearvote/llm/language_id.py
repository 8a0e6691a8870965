"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1 values. An n-gram vector binds (multiplies) its letter vectors,
each rotated by its position. A text or language profile bundles (sums) its n-gram vectors, weighted by the square
root of their counts so that repeated words do not dominate. The prediction is the prototype nearest by cosine.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearvote.llm.batches import extract_letter_code_points, iter_text_chunks
from nearvote.llm.corpus import text_or_empty

UNDETERMINED_LANGUAGE = "und"
# Each n-gram packs up to three code points into one integer.
CODE_POINT_BITS = 21
# Maximum number of n-gram vectors held in memory at once.
NGRAMS_PER_BATCH = 1024


@dataclass(frozen=True)
class VectorSpace:
    """Hyperdimensional n-gram encoder. Cosine similarities have noise of about 1 / sqrt(`dimensions`)."""

    dimensions: int = 1024
    gram_letters: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        if self.dimensions % 8 or not 1 <= self.gram_letters <= 3:
            raise ValueError(
                f"dimensions must be a multiple of 8 and n-grams of 1 to 3 letters, got {self}"
            )

    def count_grams(
        self, texts: pa.Array, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return arrays of n-grams, group ids and counts, given each text's group id. Equal n-grams are adjacent."""
        code_points, text_ids = extract_letter_code_points(texts)
        n_windows = max(len(code_points) - self.gram_letters + 1, 0)
        ngrams = np.zeros(n_windows, np.int64)
        for offset in range(self.gram_letters):
            ngrams |= code_points[offset : offset + n_windows].astype(np.int64) << (
                offset * CODE_POINT_BITS
            )
        is_valid = (text_ids[:n_windows] == text_ids[len(text_ids) - n_windows :]) & (
            ngrams != 0
        )
        encoded = pa.array(ngrams[is_valid]).dictionary_encode()
        n_groups = group_ids.max() + 1
        keys = (
            encoded.indices.to_numpy().astype(np.int64) * n_groups
            + group_ids[text_ids[:n_windows][is_valid]]
        )
        keys, counts = np.unique(keys, return_counts=True)
        return encoded.dictionary.to_numpy()[keys // n_groups], keys % n_groups, counts

    def letter_bits(self, code_point: int) -> np.ndarray:
        """Return a letter's sign bits (1 means -1). They derive from the seed, so no shared lookup table is needed."""
        digest = hashlib.shake_128(f"{self.seed}:{code_point}".encode()).digest(
            self.dimensions // 8
        )
        return np.unpackbits(np.frombuffer(digest, np.uint8))

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Return one vector per n-gram. Multiplication is implemented as XOR on packed sign bits."""
        shifts = np.arange(self.gram_letters) * CODE_POINT_BITS
        alphabet, letter_ids = np.unique(
            (ngrams[:, None] >> shifts) % (1 << CODE_POINT_BITS), return_inverse=True
        )
        vectors = np.array(
            [self.letter_bits(code_point) for code_point in alphabet.tolist()]
        )
        packed = np.zeros((len(ngrams), self.dimensions // 8), np.uint8)
        for offset in range(self.gram_letters):
            packed ^= np.packbits(np.roll(vectors, offset, axis=1), axis=1)[
                letter_ids[:, offset]
            ]
        return (1 - 2 * np.unpackbits(packed, axis=1).view(np.int8)).astype(np.float32)

    def bundle(
        self,
        ngrams: np.ndarray,
        group_ids: np.ndarray,
        counts: np.ndarray,
        n_groups: int,
    ) -> np.ndarray:
        """Build one profile vector per group from the output of `count_grams`."""
        is_first = np.diff(ngrams, prepend=-1) != 0
        unique_ngrams = ngrams[is_first]
        ngram_ids = np.cumsum(is_first) - 1
        profiles = np.zeros((n_groups, self.dimensions))
        for start in range(0, len(unique_ngrams), NGRAMS_PER_BATCH):
            vectors = self.bind(unique_ngrams[start : start + NGRAMS_PER_BATCH])
            batch_slice = slice(
                *np.searchsorted(ngram_ids, [start, start + NGRAMS_PER_BATCH])
            )
            weights = np.zeros((len(vectors), n_groups), np.float32)
            weights[ngram_ids[batch_slice] - start, group_ids[batch_slice]] = np.sqrt(
                counts[batch_slice]
            )
            profiles += weights.T @ vectors
        return profiles


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-prototype classifier with one unit-length prototype for each of the sorted `languages`."""

    space: VectorSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        space: VectorSpace = VectorSpace(),
        max_languages: int = 2000,
    ) -> LanguageModel:
        """Train on the `text` of all `examples` with a non-null `lang`. Rows are not deduplicated."""
        examples = examples.filter(F.col("lang").isNotNull()).select(
            F.col("lang").cast("string"), text_or_empty()
        )
        languages = sorted(
            row.lang
            for row in examples.select("lang")
            .distinct()
            .limit(max_languages + 1)
            .collect()
        )
        if len(languages) > max_languages:
            raise ValueError(f"`lang` has more than {max_languages} values")
        language_to_id = {language: index for index, language in enumerate(languages)}

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches):
                group_ids = np.array(
                    [language_to_id[language] for language in chunk["lang"].to_pylist()]
                )
                yield pa.record_batch(
                    list(space.count_grams(chunk["text"], group_ids)),
                    ["gram", "language", "n"],
                )

        def build_profiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                profiles = space.bundle(
                    *(column.to_numpy() for column in batch.columns), len(languages)
                ).ravel()
                nonzero_indices = np.flatnonzero(profiles)
                yield pa.record_batch(
                    {"cell": nonzero_indices, "value": profiles[nonzero_indices]}
                )

        partial_counts = examples.mapInArrow(
            count_ngrams, "gram bigint, language bigint, n bigint"
        )
        counts = partial_counts.groupBy("gram", "language").sum("n")
        sums = (
            counts.mapInArrow(build_profiles, "cell bigint, value double")
            .groupBy("cell")
            .sum("value")
            .toArrow()
        )
        prototypes = np.zeros((len(languages), space.dimensions))
        prototypes.flat[sums[0].to_numpy()] = sums[1].to_numpy()
        return cls(space, tuple(languages), _normalize_rows(prototypes))

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and score for each text."""
        ngrams, text_ids, counts = self.space.count_grams(texts, np.arange(len(texts)))
        cosines = (
            _normalize_rows(self.space.bundle(ngrams, text_ids, counts, len(texts)))
            @ self.prototypes.T
        )
        labels = np.full(len(texts), UNDETERMINED_LANGUAGE, dtype=object)
        if self.languages:
            has_letters = np.bincount(text_ids, minlength=len(texts)) > 0
            labels[has_letters] = np.array(self.languages, dtype=object)[
                cosines[has_letters].argmax(axis=1)
            ]
        return labels, np.minimum(cosines.max(axis=1, initial=0.0), 1.0)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and `score` to `docs`, replacing any existing columns with these names.

        The score is the cosine similarity, floored at 0. Ties go to the language that sorts first. A text that
        is null or has no letters gets `und` with score 0, as does every text if the model has no languages.
        """
        row_without_text = F.struct("*").withField("text", F.substring("text", 1, 0))
        df = docs.select(row_without_text.alias("row"), text_or_empty())

        def predict_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in iter_text_chunks(batches):
                labels, scores = self.identify(chunk["text"])
                yield chunk.append_column("lang_pred", pa.array(labels)).append_column(
                    "score", pa.array(scores)
                )

        predictions = df.mapInArrow(
            predict_batches,
            df.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema,
        )
        # The text is sent to the Python worker only once. The empty placeholder in `row` preserves nulls.
        row = F.col("row").withField("text", F.concat("row.text", "text"))
        row = row.withField("lang_pred", F.col("lang_pred")).withField(
            "score", F.col("score")
        )
        return predictions.select(row.alias("row")).select("row.*")


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
