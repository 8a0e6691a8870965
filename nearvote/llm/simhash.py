"""Near-duplicate detection with SimHash (Charikar, 2002) and a join based on the generalised pigeonhole principle.

Documents with the same fingerprint are collapsed into one point. Points are self-joined in tiles of bounded size.
Each tile emits only a spanning forest of its verified edges, so a cluster of near duplicates never yields all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from nearvote.llm.batches import offsets, iter_text_chunks
from nearvote.llm.corpus import wrap_with_document_key, document_key, select_texts
from nearvote.llm.pigeonhole import (
    FINGERPRINT_BITS,
    BitPartition,
    to_bit_matrix,
    build_bitmask,
    plan_bit_partitions,
)
from nearvote.llm.shuffles import salted_join, store
from nearvote.llm.union_find import find_roots
from nearvote.operators.joins import SHARD_COLUMN, apply_to_tiles, shard_hot_keys
from nearvote.settings import Limits
from nearvote.workspace import materialize_with_metrics

HASH_SEED = 42
# Batch sizes that limit how many shingles and candidate pairs are in memory at once.
SHINGLES_PER_BATCH = 2**15
PAIRS_PER_BATCH = 2**20
LINK_COLUMNS = ["first_id", "fingerprint", "other_id", "other_fingerprint"]


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a signed 64-bit integer) and `component_id` for every input row.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the lowest id in the
    row's connected component. Duplicate rows and identical texts share a component. A text with fewer than
    `shingle_words` words forms a single shingle, and a null or blank text has fingerprint zero.
    """
    components = _assign_components(docs, shingle_words, max_distance)
    return components.select(
        "doc_id", "fingerprint", F.col("component.first_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one unmodified row with the lowest id from each connected component."""
    components = _assign_components(docs, shingle_words, max_distance).groupBy(
        "component"
    )
    representatives = components.agg(F.min("document").alias("document")).drop(
        "component"
    )
    return (
        wrap_with_document_key(docs)
        .join(store(representatives), "document", "left_semi")
        .dropDuplicates(["document"])
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Compute the SimHash of `text` as eight little-endian bytes.

    A bit is set if it is set in more than half of the shingle hashes. Only ASCII letters are lower-cased.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for hashes in batched(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), SHINGLES_PER_BATCH
    ):
        votes += 2 * to_bit_matrix(np.array(hashes, np.uint64)).sum(
            axis=0, dtype=np.uint16
        ).astype(np.int64) - len(hashes)
    return np.packbits(votes > 0, bitorder="little").tobytes()


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            fingerprints = b"".join(
                fingerprint(text, shingle_words)
                for text in chunk["text"].cast(pa.binary()).to_pylist()
            )
            yield chunk.drop_columns("text").append_column(
                "fingerprint", pa.array(np.frombuffer(fingerprints, "<i8"))
            )

    texts = select_texts(docs, document_key())
    fingerprinted = store(
        texts.mapInArrow(
            compute_fingerprints, texts.drop("text").schema.add("fingerprint", "long")
        )
    )
    points = fingerprinted.groupBy("fingerprint").agg(
        F.min("document.id").alias("first_id")
    )
    clustered = salted_join(
        fingerprinted,
        cluster_fingerprints(points, max_distance),
        "fingerprint",
        ["document"],
    )
    return clustered.select("doc_id", "document", "fingerprint", "component")


def cluster_fingerprints(points: DataFrame, max_distance: int) -> DataFrame:
    """Assign each point a `component`: the lowest (`first_id`, `fingerprint`) in its connected component.

    `points` must have one row per distinct `fingerprint`, with its `first_id`.
    """
    points, metrics = materialize_with_metrics(points, store, points=F.count("*"))
    partitions = plan_bit_partitions(points, max_distance)
    n_probes = metrics["points"] * sum(
        len(partition.flips()) for partition in partitions
    )
    n_cells = n_probes // Limits.of(points.sparkSession).shard_rows + 1

    # A cell holds many hash buckets. An oversized cell is sharded ("slab"), and its probes are sent to every shard.
    entries = _generate_join_keys(
        points, [partition._replace(threshold=0) for partition in partitions], n_cells
    )
    *sides, n_entries = shard_hot_keys(
        entries,
        _generate_join_keys(points, partitions, n_cells),
        ["cell"],
        ["fingerprint"],
    )
    entries, probes = (side.withColumnRenamed(SHARD_COLUMN, "slab") for side in sides)
    schema = StructType([StructField(name, LongType()) for name in LINK_COLUMNS])
    find_edges = partial(_find_spanning_edges, max_distance=max_distance)
    edges = apply_to_tiles(
        probes,
        entries,
        n_entries,
        ["cell", "slab"],
        ["fingerprint"],
        find_edges,
        schema,
    )

    point = F.struct("first_id", "fingerprint")
    neighbor = F.struct(
        F.col("other_id").alias("first_id"),
        F.col("other_fingerprint").alias("fingerprint"),
    )
    roots = find_roots(edges.select(point, neighbor)).select("node.fingerprint", "root")
    return points.join(roots, "fingerprint", "left").select(
        "fingerprint", F.coalesce("root", point).alias("component")
    )


def _generate_join_keys(
    points: DataFrame, partitions: list[BitPartition], n_cells: int
) -> DataFrame:
    """Emit one row per point and join `key` within each bit partition's threshold.

    When two points differ in a partition, only the one with the lower value probes the other.
    """

    def lookup_by_probe(values: list[int]) -> Column:
        return F.expr(f"array({', '.join(f'{value}L' for value in values)})")[
            F.col("probe")
        ]

    masks, flips = zip(
        *[
            (build_bitmask(partition.bits), flip)
            for partition in partitions
            for flip in partition.flips()
        ]
    )
    masked_bits = F.col("fingerprint").bitwiseAND(lookup_by_probe(masks))
    probe_bits = masked_bits.bitwiseXOR(lookup_by_probe(flips))
    exploded = points.withColumn(
        "probe", F.explode(F.sequence(F.lit(0), F.lit(len(masks) - 1)))
    ).filter(probe_bits >= masked_bits)
    keyed = exploded.select(
        "first_id",
        "fingerprint",
        F.xxhash64(lookup_by_probe(masks), probe_bits).alias("key"),
    )
    return keyed.withColumn("cell", F.pmod("key", F.lit(n_cells)))


def _find_spanning_edges(
    probes: pa.Table, entries: pa.Table, max_distance: int
) -> pa.Table:
    """Verify each probe against the entries with the same key, and return at most one edge per point."""
    entries = entries.sort_by("key")
    starts, ends = (
        np.searchsorted(entries["key"], probes["key"], side)
        for side in ("left", "right")
    )
    counts = ends - starts
    ids, fingerprints = (
        np.append(entries[name], probes[name]) for name in ("first_id", "fingerprint")
    )
    # Number the points in id order, so that local roots are chosen by the same ordering as the final global roots.
    sort_order = np.lexsort((fingerprints, ids))
    is_first = np.append(True, np.diff(fingerprints[sort_order]) != 0)
    point_to_row = sort_order[is_first]
    row_to_point = np.empty(len(ids), np.int64)
    row_to_point[sort_order] = np.cumsum(is_first) - 1
    roots = np.arange(len(point_to_row))
    batch_starts = np.flatnonzero(
        np.diff(offsets(counts)[:-1] // PAIRS_PER_BATCH, prepend=-1)
    )
    for batch in map(slice, batch_starts, [*batch_starts[1:], len(probes)]):
        probe_rows = np.repeat(
            np.arange(batch.start, batch.stop) + len(entries), counts[batch]
        )
        entry_rows = np.repeat(
            starts[batch] - offsets(counts[batch])[:-1], counts[batch]
        ) + np.arange(len(probe_rows))
        is_match = (
            np.bitwise_count(
                (fingerprints[probe_rows] ^ fingerprints[entry_rows]).view(np.uint64)
            )
            <= max_distance
        )
        roots = _union_components(
            roots,
            row_to_point[probe_rows[is_match]],
            row_to_point[entry_rows[is_match]],
        )
    non_roots = np.flatnonzero(roots != np.arange(len(point_to_row)))
    return pa.table(
        [
            values[point_to_row[endpoints]]
            for endpoints in (non_roots, roots[non_roots])
            for values in (ids, fingerprints)
        ],
        LINK_COLUMNS,
    )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
