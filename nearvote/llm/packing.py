"""Pack document pieces into training sequences using bounded-space best fit (Csirik and Johnson, 2001)."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearvote.llm.shuffles import grouped, store
from nearvote.workspace import materialize_with_metrics

# Number of low bits in a sequence id that hold the sequence's index within its shard.
SEQUENCE_BITS = 32


class BestFitPacker:
    """Online best-fit bin packer with at most `limit` open bins. At the limit, opening a bin closes the fullest one.

    Bit f of `_spaces` is set if some open bin has exactly f free slots, so the best fit for an item
    is the lowest set bit at or above its length, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.n_open = self.n_opened = 0
        self._spaces = 0
        self._bins: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        if not 0 <= length <= self.capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit a sequence of {self.capacity}"
            )
        if fit_mask := self._spaces >> length:
            free_slots = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_slots)
        else:
            if self.n_open == self.limit and length < self.capacity:
                self._take(_lowest_set_bit(self._spaces))
            free_slots, bin_id = self.capacity, self.n_opened
            self.n_opened += 1
        if free_slots > length:
            self._bins[free_slots - length].append(bin_id)
            self._spaces |= 1 << (free_slots - length)
            self.n_open += 1
        return bin_id, self.capacity - free_slots

    def _take(self, free_slots: int) -> int:
        bin_id = self._bins[free_slots].pop()
        if not self._bins[free_slots]:
            self._spaces ^= 1 << free_slots
        self.n_open -= 1
        return bin_id


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pack_pieces(
    pieces: DataFrame, capacity: int, open_bins: int = 1024, shard_sequences: int = 4096
) -> DataFrame:
    """Add a `sequence_id` and `offset` to every row of `pieces` (`doc_id`, `piece`, `length` and any other columns).

    Pieces are hashed into shards of about `shard_sequences` sequences, so the result does not depend on the
    input partitioning. Each shard is packed in batches that fill about `open_bins` bins, longest piece
    first, so that short pieces fill the gaps left by long ones before their bins are closed.

    Duplicate rows are packed separately, a null length counts as 0, and a length over `capacity` raises an
    error. Existing `sequence_id` and `offset` columns are replaced.
    """
    length = F.coalesce(F.col("length").cast("long"), F.lit(0))
    df = pieces.select(
        F.xxhash64("doc_id", "piece", length).alias("lot"),
        length.alias("length"),
        F.struct("*"),
    )
    df, metrics = materialize_with_metrics(
        df.toDF("lot", "length", "row"), store, tokens=F.sum("length")
    )
    n_shards = (metrics["tokens"] or 0) // (capacity * shard_sequences) + 1

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        lengths = shard["length"].to_numpy()
        hash_order = np.argsort(shard["lot"].to_numpy())
        batch_ids = np.cumsum(lengths[hash_order]) // (capacity * open_bins)
        packer = BestFitPacker(capacity, open_bins)
        assignments = np.empty((len(shard), 2), np.int64)
        for index in hash_order[np.lexsort((-lengths[hash_order], batch_ids))]:
            assignments[index] = packer.place(int(lengths[index]))
        sequence_ids = (key[0].as_py() << SEQUENCE_BITS) + assignments[:, 0]
        return pa.table(
            {
                "row": shard["row"],
                "sequence_id": sequence_ids,
                "offset": assignments[:, 1],
            }
        )

    schema = df.select("row").schema.add("sequence_id", "long").add("offset", "long")
    sharded = df.withColumn("shard", F.pmod("lot", F.lit(n_shards)).cast("int"))
    packed = grouped(sharded, "shard", n_shards).applyInArrow(pack_shard, schema)
    row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return packed.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the token `ids` of packed pieces per `sequence_id`, and list the pieces' `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
