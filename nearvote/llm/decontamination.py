"""Detect benchmark contamination with spaced seeds (Ma, Tromp and Li, 2002), using native DataFrame operations.

A seed is the hash of the tokens at a mask's 1 positions, so substituting a token at a 0 position does not
change it. When a document and a benchmark item share a seed, the surrounding tokens are compared.
An item shorter than every mask has a single seed, the hash of all its tokens.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearvote.functions.columns import evaluate_once, let
from nearvote.llm.arrays import index_range
from nearvote.llm.corpus import wrap_with_document_key, document_key, text_or_empty
from nearvote.llm.shuffles import salted_join, apply_bloom_filter, store

TOKEN_PATTERN = r"[\p{L}\p{N}\p{M}]+"


@dataclass(frozen=True)
class OverlapConfig:
    """Defines an overlap as `window` aligned tokens, of which at most `substitutions` differ or are out of bounds.

    The masks must be lossless: for any substitution positions, some mask must fit in the window and skip them all.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11001111", "11101011")

    def __post_init__(self) -> None:
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks {self.masks} would miss substitutions at {substituted}"
                )

    @property
    def shortest_mask(self) -> int:
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """Maximum number of tokens by which a window can start before its seed."""
        return self.window - self.shortest_mask


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Check each row of `docs`, including duplicates, against a `benchmark` with columns `item_id` and `text`.

    Returns `doc_id`, `contaminated`, the matching `item_ids`, `n_overlap_tokens`, and the overlapping
    `spans` (`start`, `end`; 0-based token offsets, end exclusive). Tokens are lowercased runs of letters and
    digits, so matching ignores whitespace, case and punctuation. An item too short for an overlap must
    match exactly and in full, even if it is a single token. An item with null text or no tokens never matches.
    An item with a null id still marks a document as contaminated, but is omitted from `item_ids`.
    """
    matches = _find_overlaps(docs, benchmark, config).select(
        "document", "item_id", F.explode("places").alias("place")
    )
    matches_by_doc = matches.groupBy("document").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.sort_array(F.collect_set("place")).alias("places"),
    )
    overlap_positions = F.coalesce("places", F.array())
    return (
        docs.select("doc_id", document_key())
        .join(matches_by_doc, "document", "left")
        .select(
            "doc_id",
            F.col("places").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.size(overlap_positions).cast("long").alias("n_overlap_tokens"),
            let(overlap_positions, _positions_to_spans).alias("spans"),
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` would flag and return the rest unchanged."""
    contaminated = _find_overlaps(docs, benchmark, config).select("document").distinct()
    return (
        wrap_with_document_key(docs)
        .join(store(contaminated), "document", "left_anti")
        .select("row.*")
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return `document`, `item_id` and the document's overlapping token positions (`places`) per verified hit."""
    item_seeds = store(
        _extract_seeds(benchmark.select("item_id", text_or_empty()), "item_id", config)
        .drop("place")
        .distinct()
    )
    doc_seeds = _extract_seeds(
        docs.select(document_key(), text_or_empty()),
        "document",
        config,
        among=item_seeds,
    )
    hits = store(doc_seeds.drop("n_tokens"))
    pairs = salted_join(
        hits,
        item_seeds.withColumnRenamed("context", "item_context"),
        "seed",
        ["document", "place"],
    )

    min_matches = F.least("n_tokens", F.lit(config.window - config.substitutions))
    is_equal = F.zip_with(
        "context", "item_context", lambda doc_token, item_token: doc_token == item_token
    )
    match_positions = F.array_compact(
        F.transform(
            is_equal, lambda equal, i: F.when(equal, F.col("place") - config.lead + i)
        )
    )

    def expand_overlaps(places: Column) -> Column:
        """Return all positions spanned by `min_matches` successive matches that fit within one window."""
        end_positions = F.slice(places, min_matches, F.size(places))
        ranges = F.zip_with(
            places,
            end_positions,
            lambda a, b: F.when(b - a < config.window, F.sequence(a, b)),
        )
        return F.array_distinct(F.flatten(F.array_compact(ranges)))

    verified = pairs.select(
        "document",
        "item_id",
        evaluate_once(let(match_positions, expand_overlaps)).alias("places"),
    )
    return verified.filter(F.size("places") > 0)


def _extract_seeds(
    texts: DataFrame,
    key_col: str,
    config: OverlapConfig,
    among: DataFrame | None = None,
) -> DataFrame:
    """Return one row per `seed` with `key_col`, `n_tokens`, its position (`place`) and nearby token hashes (`context`).

    Omit `among` for benchmark items. For documents, pass the item seeds: a Bloom filter drops most other seeds in the
    scan, before slicing their context. For each item length n shorter than every mask, every n-gram is also a seed.
    """
    padding = [
        F.array_repeat(F.lit(None).cast("long"), size)
        for size in (config.lead, config.window)
    ]
    tokens = F.transform(
        F.regexp_extract_all(F.lower("text"), F.lit(TOKEN_PATTERN), 0),
        lambda token: F.xxhash64(token),
    )
    df = texts.select(
        key_col, evaluate_once(F.concat(padding[0], tokens, padding[1])).alias("padded")
    )
    df = df.withColumn("n_tokens", F.size("padded") - config.lead - config.window)
    df = df.withColumn("place", F.explode(index_range(F.col("n_tokens"))))

    def hash_seed(mask: str) -> Column:
        selected_tokens = [
            F.get("padded", F.col("place") + (config.lead + offset))
            for offset in _mask_offsets(mask)
        ]
        return F.when(
            F.col("place") + len(mask) <= F.col("n_tokens"),
            F.xxhash64(F.lit(int(mask, 2)), *selected_tokens),
        )

    if among is None:
        exact_seeds = [
            F.when(F.col("n_tokens") == size, hash_seed("1" * size))
            for size in range(1, config.shortest_mask)
        ]
    else:
        short_lengths = (
            among.filter(F.col("n_tokens") < config.shortest_mask)
            .select("n_tokens")
            .distinct()
            .collect()
        )
        exact_seeds = [hash_seed("1" * row.n_tokens) for row in sorted(short_lengths)]
    df = df.withColumn(
        "seed", F.explode(F.array(*map(hash_seed, config.masks), *exact_seeds))
    ).filter("seed IS NOT NULL")
    df = df if among is None else apply_bloom_filter(df, among, "seed")
    context = F.slice("padded", F.col("place") + 1, config.lead + config.window)
    return df.select(key_col, "n_tokens", "place", "seed", context.alias("context"))


def _positions_to_spans(places: Column) -> Column:
    """Merge sorted, distinct positions into contiguous spans with an exclusive end."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            places,
            lambda position, i: ~F.get(places, i + step).eqNullSafe(position + step),
        )

    return F.zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
