"""Fuzzy line deduplication with MinHash LSH, using native DataFrame operations.

Exact duplicates are merged first. Each distinct line gets a MinHash signature of its character shingles, and
lines whose signatures match in a band share a bucket. Two lines in a bucket are linked if their Jaccard
similarity meets the threshold, and only the earliest line of each connected component is kept.

Buckets are never expanded into all pairs. Each line is first compared with its bucket's pivot, which links a
cluster of near duplicates at linear cost. After that, only lines that are still in different components are
compared, which yields the same components as an all-pairs comparison within each bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearvote.functions.columns import evaluate_once
from nearvote.llm.arrays import index_range
from nearvote.llm.corpus import wrap_with_document_key, document_key, has_word
from nearvote.llm.minhash import PARITY_WORDS, MinHash
from nearvote.llm.shuffles import salted_join, apply_bloom_filter, store
from nearvote.llm.union_find import find_roots

LINE_POSITION_COLUMNS = ["document", "line_no"]
# Approximate maximum number of lines per side of a tile when generating a bucket's remaining pairs.
TILE_LINES = 128
# Line ids store rarity from this bit up, above the bits used by `monotonically_increasing_id`.
RARITY_SHIFT = 56


def dedup_lines(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate the lines of `text` across `docs`, keeping the earliest line of each connected component.

    Returns every row with `n_lines` and `n_lines_removed`, replacing any existing columns with these names. Lines are
    split on line feeds and ordered by `doc_id`, then line number. Lines without words are always kept and not counted.
    Null text stays null. Duplicate rows are treated as one document, so they all keep the same lines.
    """
    df = wrap_with_document_key(docs).join(
        _find_lines_to_keep(docs, minhash).hint("shuffle_hash"), "document", "left"
    )

    def should_keep(line: Column, line_no: Column) -> Column:
        bit = F.getbit(
            F.try_element_at("kept", F.shiftright(line_no, 6)), line_no.bitwiseAND(63)
        )
        return bit.eqNullSafe(1) | ~has_word(line)

    df = df.withColumn("lines", F.split("row.text", "\n")).withColumn(
        "kept", F.filter("lines", should_keep)
    )
    counts = {
        "n_lines": F.array_size(F.filter("lines", has_word)),
        "n_lines_removed": F.array_size("lines") - F.array_size("kept"),
    }
    row = F.col("row").withField("text", F.array_join("kept", "\n"))
    for name, count in counts.items():
        row = row.withField(name, F.coalesce(count, F.lit(0)).cast("long"))
    return df.select(row.alias("row")).select("row.*")


def _find_lines_to_keep(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each `document` containing a component's earliest line, with those lines in `kept`, a map of bitmaps."""
    occurrences = docs.select(evaluate_once(document_key()).alias("document"), "text")
    occurrences = occurrences.select(
        "document", F.posexplode_outer(F.split("text", "\n")).alias("line_no", "text")
    )
    occurrences = occurrences.filter(has_word(F.col("text")))
    lines = store(_compute_line_signatures(occurrences, minhash))
    members = store(_get_bucket_members(lines))
    candidates = store(_get_candidate_lines(occurrences, lines, members))
    texts = candidates.select("line", "text")

    pivot_pairs = members.filter("line != pivot").select(
        "line", F.col("pivot").alias("other")
    )
    roots = find_roots(_verify_pairs(pivot_pairs, texts, minhash))
    edges = _verify_pairs(
        _find_unresolved_pairs(members, roots, texts, minhash), texts, minhash
    )
    roots = find_roots(edges.union(roots)).withColumnRenamed("node", "line")

    components = candidates.join(roots, "line", "left").groupBy(
        F.coalesce("root", "line")
    )
    earliest = components.agg(
        F.min(F.struct(*LINE_POSITION_COLUMNS)).alias("place")
    ).select("place.*")
    # XOR toggles each position's bit: set for a distinct line, cleared for a candidate, set for a component's earliest.
    toggles = (
        lines.select(*LINE_POSITION_COLUMNS)
        .union(candidates.select(*LINE_POSITION_COLUMNS))
        .union(earliest)
    )
    bitmaps = toggles.groupBy(
        "document.id", "document.version", F.expr("line_no >> 6 AS word")
    ).agg(F.expr("bit_xor(1L << (line_no & 63)) AS bits"))
    keep_mask = F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias(
        "kept"
    )
    return bitmaps.groupBy(F.struct("id", "version").alias("document")).agg(keep_mask)


def _compute_line_signatures(occurrences: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each distinct line's id (`line`), earliest position (`LINE_POSITION_COLUMNS`) and LSH `buckets`.

    Frequent lines get lower ids, so the original line in a near-duplicate cluster tends to become its pivot.
    """
    digest = [
        F.xxhash64("text").alias("high"),
        F.xxhash64(F.lit(0), "text").alias("low"),
    ]
    distinct_lines = occurrences.groupBy(*digest).agg(
        F.min(F.struct("document.*", "line_no")).alias("earliest"),
        F.count("*").alias("copies"),
        F.first("text").alias("text"),
    )
    rarity = 63 - F.floor(F.log2("copies"))
    return minhash.signed(
        distinct_lines.select("*", "earliest.*").drop("earliest")
    ).select(
        (F.shiftleft(rarity, RARITY_SHIFT) + F.monotonically_increasing_id()).alias(
            "line"
        ),
        F.struct("id", "version").alias("document"),
        "line_no",
        "buckets",
    )


def _get_bucket_members(lines: DataFrame) -> DataFrame:
    """Return every `line` in each `bucket` of two or more lines, with the bucket's lowest line id as `pivot`."""
    entries = lines.select("line", F.explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("line").alias("pivot"), F.count("*").alias("size")
    )
    shared_buckets = store(buckets.filter("size > 1").drop("size"))
    return salted_join(
        store(apply_bloom_filter(entries, shared_buckets, "bucket")),
        shared_buckets,
        "bucket",
        ["line"],
    )


def _get_candidate_lines(
    occurrences: DataFrame, lines: DataFrame, members: DataFrame
) -> DataFrame:
    """Return each `line` that shares a bucket, with its `LINE_POSITION_COLUMNS` and `text` re-read from the source."""
    position_hash = F.xxhash64(*LINE_POSITION_COLUMNS)
    positions = store(
        lines.select("line", *LINE_POSITION_COLUMNS).join(members, "line", "left_semi")
    )
    prefiltered = apply_bloom_filter(
        occurrences.withColumn("lot", position_hash),
        positions.withColumn("lot", position_hash),
        "lot",
    ).drop("lot")
    return prefiltered.dropDuplicates(LINE_POSITION_COLUMNS).join(
        positions, LINE_POSITION_COLUMNS
    )


def _verify_pairs(pairs: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the distinct (`line`, `other`) pairs whose shingle sets meet the Jaccard similarity threshold."""
    endpoints = store(pairs.distinct()).withColumn(
        "end", F.explode(F.array("line", "other"))
    )
    text_aggs = [
        F.expr(f"max(if(end = {name}, text, NULL)) AS {side}")
        for side, name in zip("ab", pairs.columns)
    ]
    text_pairs = (
        salted_join(endpoints, texts.toDF("end", "text"), "end", pairs.columns)
        .groupBy(*pairs.columns)
        .agg(*text_aggs)
    )
    return minhash.alike(text_pairs)


def _find_unresolved_pairs(
    members: DataFrame, roots: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return candidate (`line`, `other`) pairs that share a bucket but are still in different components.

    Each pair includes an outlier: a line outside the bucket's largest component. Outliers and lines are hashed
    into slices, and each pair of slices forms a tile with its own join key. Within a tile, parity bitmaps prune
    most pairs without reading their texts, with no false negatives.
    """
    member_roots = members.filter("line != pivot").join(
        roots.withColumnRenamed("node", "line"), "line", "left"
    )
    member_roots = store(
        member_roots.select("bucket", "line", F.coalesce("root", "line").alias("root"))
    )
    unresolved_buckets = (
        member_roots.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("largest"),
            F.ceil(F.sum("count") / TILE_LINES).alias("line_slices"),
            F.ceil((F.sum("count") - F.max("count")) / TILE_LINES).alias(
                "stray_slices"
            ),
        )
        .filter("stray_slices > 0")
    )
    unresolved = store(
        salted_join(member_roots, unresolved_buckets, "bucket", ["line"])
    )
    parity_cols = {
        f"parity_{word}": F.col("parity")[word] for word in range(PARITY_WORDS)
    }
    parities = (
        minhash.parities(texts.join(unresolved, "line", "left_semi"))
        .withColumns(parity_cols)
        .drop("parity")
    )
    unresolved = unresolved.join(store(parities), "line")

    def assign_tiles(df: DataFrame, hashed_col: str, replicated_col: str) -> DataFrame:
        sliced = df.withColumn(hashed_col, F.pmod(F.xxhash64("line"), hashed_col))
        return sliced.withColumn(
            replicated_col, F.explode(index_range(F.col(replicated_col)))
        )

    outliers = assign_tiles(
        unresolved.filter("root != largest"), "stray_slices", "line_slices"
    ).drop("largest")
    rename_map = {"line": "other"} | {
        name: f"other_{name}" for name in ("root", "size", *parity_cols)
    }
    others = assign_tiles(unresolved, "line_slices", "stray_slices").withColumnsRenamed(
        rename_map
    )
    hamming_distance = F.expr(
        " + ".join(f"bit_count({word} ^ other_{word})" for word in parity_cols)
    )
    max_distance = minhash.most_unshared(F.expr("size + other_size"))
    return (
        outliers.join(others, ["bucket", "stray_slices", "line_slices"])
        .filter("other_root = largest OR other_root < root")
        .filter(
            (F.expr("abs(size - other_size)") <= max_distance)
            & (hamming_distance <= max_distance)
        )
        .select(
            F.greatest("line", "other").alias("line"),
            F.least("line", "other").alias("other"),
        )
    )
