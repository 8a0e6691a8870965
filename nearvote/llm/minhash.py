"""MinHash signatures and Jaccard similarity of the character shingles of lines (Broder, 1997)."""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearvote.functions.columns import evaluate_once, let

# This encoding lets each shingle be sliced in constant time. A character beyond U+FFFF counts as two.
ENCODING, CHARACTER_BYTES = "UTF-16LE", 2
# Number of shingles batched into one row, so they share a lookup in the aggregation's hash table.
SHINGLES_PER_ROW = 16
# Number of 64-bit words in a line's parity bitmap.
PARITY_WORDS = 16


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH settings for finding near-duplicate lines, using only column expressions.

    Shingles are identified by their 64-bit hash, and a line shorter than `shingle_chars` is a single shingle.
    One changed character alters up to `shingle_chars` shingles, so longer shingles miss near duplicates of short lines.
    With the defaults, a 79-character line with no repeated shingles still matches after any one character is changed.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 8
    rows_per_band: int = 4
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(self.shingle_chars, self.bands, self.rows_per_band) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                f"sizes must be positive and the threshold in (0, 1], got {self}"
            )

    def recall(self, similarity: float) -> float:
        """Return the probability that two lines with this Jaccard similarity share a bucket."""
        return 1 - (1 - similarity**self.rows_per_band) ** self.bands

    def signed(self, lines: DataFrame) -> DataFrame:
        """Replace the `text` of `lines` with `buckets`, one hash per band of the MinHash signature.

        The other columns must form a unique key. No shuffle is needed if `lines` is partitioned by a subset of them.
        """
        key_cols = lines.drop("text").columns
        encoded = F.col("encoded")
        start = F.col("start")
        last_start = F.col("last")
        shingles = {
            f"shingle_{offset}": self._shingle(
                encoded, F.least(start + offset * CHARACTER_BYTES, last_start)
            )
            for offset in range(SHINGLES_PER_ROW)
        }
        return (
            lines.select(*key_cols, F.encode("text", ENCODING).alias("encoded"))
            .withColumn("last", self._last_start(encoded))
            .withColumn(
                "start",
                F.explode(
                    F.sequence(
                        F.lit(1), last_start, F.lit(SHINGLES_PER_ROW * CHARACTER_BYTES)
                    )
                ),
            )
            .withColumns(shingles)
            .groupBy(*key_cols)
            .agg(self._buckets(list(shingles)).alias("buckets"))
        )

    def alike(self, pairs: DataFrame) -> DataFrame:
        """Keep the `pairs` whose texts `a` and `b` meet the threshold in exact Jaccard similarity, and drop the texts.

        The upper bound size(a) + size(b) - size(union) rejects many pairs without computing their intersection.
        """
        max_intersection = F.size("a") + F.size("b") - F.col("union")
        intersection = F.size(F.array_intersect("a", "b"))
        return (
            pairs.withColumns({side: self._shingles(side) for side in "ab"})
            .withColumn("union", evaluate_once(F.size(F.array_union("a", "b"))))
            .filter(
                (max_intersection / F.col("union") >= self.threshold)
                & (intersection / F.col("union") >= self.threshold)
            )
            .drop("a", "b", "union")
        )

    def parities(self, lines: DataFrame) -> DataFrame:
        """Return each `line` with its shingle set's `size` and a `parity` bitmap in which each shingle toggles one bit.

        The bitmaps' Hamming distance never exceeds the sets' symmetric difference (Sandes, Teodoro and Melo, 2020).
        """
        shingle_arrays = lines.select("line", self._shingles("text").alias("shingles"))
        shingles = shingle_arrays.select(
            "line", F.explode(F.array_distinct("shingles")).alias("hash")
        )
        toggles = shingles.selectExpr(
            "line",
            f"pmod(hash >> 6, {PARITY_WORDS}) AS word",
            "1L << int(hash & 63) AS bit",
        )
        words = [
            F.expr(f"bit_xor(if(word = {word}, bit, 0))")
            for word in range(PARITY_WORDS)
        ]
        return toggles.groupBy("line").agg(
            F.count("*").alias("size"), F.array(*words).alias("parity")
        )

    def most_unshared(self, total_size: Column) -> Column:
        """Return an upper bound on the symmetric difference size of two shingle sets that meet the threshold."""
        return F.ceil(total_size * ((1 - self.threshold) / (1 + self.threshold)))

    def _shingles(self, text_col: str) -> Column:
        def hash_shingles(encoded: Column) -> Column:
            starts = F.sequence(
                F.lit(1), self._last_start(encoded), F.lit(CHARACTER_BYTES)
            )
            return F.transform(starts, lambda start: self._shingle(encoded, start))

        return let(F.encode(text_col, ENCODING), hash_shingles)

    def _last_start(self, encoded: Column) -> Column:
        """Return the 1-based byte offset of a line's last shingle."""
        return F.greatest(
            F.length(encoded) - self.shingle_chars * CHARACTER_BYTES + 1, F.lit(1)
        )

    def _shingle(self, encoded: Column, start: Column) -> Column:
        return F.xxhash64(
            F.substring(encoded, start, self.shingle_chars * CHARACTER_BYTES)
        )

    def _buckets(self, shingle_cols: list[str]) -> Column:
        """Hash each signature band. Each permutation uses its own shift and high-bit XOR, which cannot overflow."""
        rng = random.Random(self.seed)

        def build_min_hash_sql(permutation: int) -> str:
            mask = rng.randrange(-(2**15), 2**15) << 48
            return f"min(least({', '.join(f'({name} << {permutation % 40}) ^ {mask}L' for name in shingle_cols)}))"

        signature = [
            build_min_hash_sql(permutation)
            for permutation in range(self.bands * self.rows_per_band)
        ]
        bands = [", ".join(signature[band :: self.bands]) for band in range(self.bands)]
        return F.array(
            *[F.expr(f"xxhash64({index}, {band})") for index, band in enumerate(bands)]
        )
