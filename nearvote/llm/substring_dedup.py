"""Substring deduplication across a corpus, with a count-min sketch prefilter (Cormode and Muthukrishnan, 2005).

Documents are hash-partitioned into blocks, and word windows (n-grams) into shards. Both have bounded size,
so the sketch scales with the corpus and always stays distributed.

1. Each block sends each shard the relevant slice of its sketch in sparse form, using four bytes per window.
2. Each shard merges the slices and replies with one bit per window, set if the window is estimated to repeat.
   A count-min sketch never underestimates, so no duplicate is missed.
3. Only these candidates are grouped exactly, by a 128-bit fingerprint, to find each one's first occurrence.

Each block deduplicates its windows before sending them, so a very common passage does not create a hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearvote.llm.batches import offsets, split_words
from nearvote.llm.corpus import MAX_DOC_ID, select_texts
from nearvote.llm.shuffles import grouped

# Per-row overhead in a block, excluding the text.
ROW_BYTES = 32
# One odd multiplier per sketch row, and the minimum number of counters per window in each row.
SKETCH_HASH_MULTIPLIERS = np.cumprod(np.full(4, 0xD6E8FEB86659FD93, np.uint64))
COUNTERS_PER_WINDOW = 2
KEY_BITS = np.uint64(32)

SKETCH_FIELDS = ("keys", "twice")
CANDIDATE_FIELDS = ("high", "low", "owners", "places", "echoes")
OUTPUT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, text string"


def remove_repeated_substrings(
    docs: DataFrame, window: int = 20, block_bytes: int = 4 << 20, shard_blocks: int = 3
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_removed` and `text` (the remaining words, space-joined) for every input row.

    A word is removed if it is part of a sequence of `window` words that also occurs earlier, either in a document
    with a lower id or in the same document. Duplicates are detected on the original input. No words are removed
    from null texts or those shorter than `window`. Rows that share an id are ordered deterministically, so only
    one of a set of duplicate rows keeps its text.

    Each block holds about `block_bytes` of text, and each shard holds about `shard_blocks` blocks' worth of windows.
    These bound per-task memory. Above a terabyte, increase both, or each message will carry only a few windows.
    """
    texts = select_texts(docs)
    total_bytes = texts.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0
    n_blocks = total_bytes // block_bytes + 1
    n_shards = n_blocks // shard_blocks + 1
    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int")
    blocks = texts.withColumn("block", block_id)
    group_by_block = partial(grouped, number="block", count=n_blocks)

    def apply_per_shard(
        messages: DataFrame, handler: Callable[[pa.Table], list[np.ndarray]]
    ) -> DataFrame:
        def build_replies(shard_messages: pa.Table) -> pa.Table:
            payloads = pa.array(
                [result.tobytes() for result in handler(shard_messages)], pa.binary()
            )
            return shard_messages.select(["block", "shard"]).append_column(
                "answer", payloads
            )

        return grouped(messages, "shard", n_shards).applyInArrow(
            build_replies, _message_schema(["answer"])
        )

    def apply_per_block(
        replies: DataFrame,
        handler: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with its replies and apply `handler`. Spark reuses one text shuffle for every pass."""
        return (
            group_by_block(blocks.toDF(*blocks.columns))
            .cogroup(group_by_block(replies))
            .applyInArrow(handler, schema)
        )

    load_block = partial(DocumentBlock, window=window, n_shards=n_shards)
    sketches = group_by_block(blocks).applyInArrow(
        lambda rows: load_block(rows).sketch(), _message_schema(SKETCH_FIELDS)
    )
    estimates = apply_per_shard(sketches, _estimate_repeats)
    candidates = apply_per_block(
        estimates,
        lambda rows, replies: load_block(rows).suspects(replies),
        _message_schema(CANDIDATE_FIELDS),
    )
    return apply_per_block(
        apply_per_shard(candidates, _find_duplicate_positions),
        lambda rows, replies: load_block(rows).cleaned(replies),
        OUTPUT_SCHEMA,
    )


class DocumentBlock:
    """The sorted documents of one block. A window is identified by the position of its first word in the block."""

    def __init__(self, rows: pa.Table, window: int, n_shards: int):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.window, self.n_shards = window, n_shards
        self.words, self.counts = split_words(self.rows["text"].combine_chunks())
        self.row_of = np.repeat(np.arange(len(rows), dtype=np.int32), self.counts)

    def sketch(self) -> pa.Table:
        """Build one message per shard with the block's distinct window keys and a bitmap of those that repeat in it."""
        addresses, counts = np.unique(
            self._addresses(self._fingerprints(self._places(), 0)), return_counts=True
        )
        payloads = (
            (
                shard,
                addresses[shard_slice].astype(np.uint32),
                np.packbits(counts[shard_slice] > 1),
            )
            for shard, shard_slice in _iter_runs(addresses >> KEY_BITS)
        )
        return self._messages(SKETCH_FIELDS, payloads)

    def suspects(self, replies: pa.Table) -> pa.Table:
        """Build one message per shard with the candidate windows, i.e. those estimated to repeat.

        Each message holds the candidates' first occurrences in this block and the positions of later ones (`echoes`).
        """
        positions = self._places()
        hash_high = self._fingerprints(positions, 0)
        addresses, address_indices = np.unique(
            self._addresses(hash_high), return_inverse=True
        )
        bitmaps_by_shard = dict(
            zip(
                replies["shard"].to_pylist(),
                _decode_arrays(replies["answer"], np.uint8),
            )
        )
        may_repeat = np.zeros(len(addresses), bool)
        for shard, shard_slice in _iter_runs(addresses >> KEY_BITS):
            may_repeat[shard_slice] = np.unpackbits(
                bitmaps_by_shard[shard], count=shard_slice.stop - shard_slice.start
            )

        candidates = np.flatnonzero(may_repeat[address_indices])
        shards = addresses[address_indices[candidates]] >> KEY_BITS
        candidates, shards = candidates[np.argsort(shards, kind="stable")], np.sort(
            shards
        )
        positions, hash_high = positions[candidates], hash_high[candidates]
        hash_low = self._fingerprints(positions, 1)
        doc_ids = (
            self.rows["doc_id"].fill_null(MAX_DOC_ID).to_numpy()[self.row_of[positions]]
        )
        is_duplicate = _has_earlier_duplicate(hash_high, hash_low, positions)
        payloads = (
            (
                shard,
                *(
                    values[shard_slice][~is_duplicate[shard_slice]]
                    for values in (hash_high, hash_low, doc_ids, positions)
                ),
                positions[shard_slice][is_duplicate[shard_slice]],
            )
            for shard, shard_slice in _iter_runs(shards)
        )
        return self._messages(CANDIDATE_FIELDS, payloads)

    def cleaned(self, replies: pa.Table) -> pa.Table:
        """Return the documents after removing the windows that the shards reported as duplicates."""
        window_ends = np.zeros(len(self.words), np.int64)
        for positions in _decode_arrays(replies["answer"], np.int32):
            window_ends[positions] = positions + self.window
        is_kept = np.maximum.accumulate(window_ends) <= np.arange(len(window_ends))
        n_kept = np.bincount(self.row_of[is_kept], minlength=len(self.rows))
        kept_words = pa.ListArray.from_arrays(
            offsets(n_kept), self.words.filter(is_kept).dictionary_decode()
        )
        counts = {"n_words": self.counts, "n_removed": self.counts - n_kept}
        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                **counts,
                "text": pc.binary_join(kept_words, " "),
            }
        )

    def _places(self) -> np.ndarray:
        last_word_rows = self.row_of[self.window - 1 :]
        return np.flatnonzero(
            self.row_of[: len(last_word_rows)] == last_word_rows
        ).astype(np.int32)

    def _fingerprints(self, positions: np.ndarray, seed: int) -> np.ndarray:
        """Hash each window to 64 bits by summing its word hashes, weighted by a random odd multiplier per offset."""
        vocabulary = self.words.dictionary.cast(pa.binary()).to_pylist()
        hashes = np.array(
            [xxhash.xxh3_64_intdigest(word, seed) for word in vocabulary], np.uint64
        )
        multipliers = np.array(
            [
                xxhash.xxh64_intdigest(bytes(offset), seed) | 1
                for offset in range(self.window)
            ],
            np.uint64,
        )
        padded = np.append(hashes[self.words.indices.to_numpy()], multipliers)
        return np.correlate(padded, multipliers)[positions]

    def _addresses(self, fingerprints: np.ndarray) -> np.ndarray:
        """Pack each window's shard id into the high 32 bits and its sketch key into the low 32 bits."""
        return (fingerprints >> KEY_BITS) % np.uint64(
            self.n_shards
        ) << KEY_BITS | fingerprints.astype(np.uint32)

    def _messages(
        self, field_names: tuple[str, ...], payloads: Iterator[tuple]
    ) -> pa.Table:
        schema = pa.schema(
            {
                "block": pa.int32(),
                "shard": pa.int32(),
                **dict.fromkeys(field_names, pa.binary()),
            }
        )
        block_id = self.rows["block"][0].as_py()
        rows = [
            (block_id, shard, *(array.tobytes() for array in arrays))
            for shard, *arrays in payloads
        ]
        return pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )


def count_min_estimates(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a count-min sketch from `keys` and `counts` and return each key's estimate, never below its true total."""
    width_bits = (len(keys) * COUNTERS_PER_WINDOW + 1).bit_length()
    estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    for multiplier in SKETCH_HASH_MULTIPLIERS:
        buckets = (keys * multiplier >> np.uint64(64 - width_bits)).view(np.int64)
        counters = np.zeros(1 << width_bits, np.uint32)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def _estimate_repeats(sketches: pa.Table) -> list[np.ndarray]:
    """Merge a shard's sketches and return one bitmap per block, marking the keys estimated to occur more than once."""
    keys = _decode_arrays(sketches["keys"], np.uint32)
    repeat_flags = [
        np.unpackbits(bitmap, count=len(block_keys))
        for bitmap, block_keys in zip(_decode_arrays(sketches["twice"], np.uint8), keys)
    ]
    estimates = count_min_estimates(
        np.concatenate(keys), np.concatenate(repeat_flags, dtype=np.uint32) + 1
    )
    return [np.packbits(may_repeat) for may_repeat in _split_like(estimates > 1, keys)]


def _find_duplicate_positions(suspects: pa.Table) -> list[np.ndarray]:
    """For each block in a shard's candidates, return the positions of the windows that have an earlier occurrence."""
    hash_high, hash_low = (
        np.concatenate(_decode_arrays(suspects[name], np.uint64))
        for name in ("high", "low")
    )
    positions, local_duplicates = (
        _decode_arrays(suspects[name], np.int32) for name in ("places", "echoes")
    )
    block_ids = np.repeat(
        suspects["block"].to_numpy(),
        [len(block_positions) for block_positions in positions],
    )
    is_duplicate = _has_earlier_duplicate(
        hash_high,
        hash_low,
        np.concatenate(_decode_arrays(suspects["owners"], np.int64)),
        block_ids,
    )
    return [
        np.append(block_positions[mask], block_duplicates)
        for block_positions, mask, block_duplicates in zip(
            positions, _split_like(is_duplicate, positions), local_duplicates
        )
    ]


def _has_earlier_duplicate(
    hash_high: np.ndarray, hash_low: np.ndarray, *sort_keys: np.ndarray
) -> np.ndarray:
    """Flag every occurrence of a fingerprint except the first, as ordered by `sort_keys`."""
    sort_order = np.lexsort((*reversed(sort_keys), hash_low, hash_high))
    is_duplicate = np.zeros(len(sort_order), bool)
    is_duplicate[sort_order[1:]] = (np.diff(hash_high[sort_order]) == 0) & (
        np.diff(hash_low[sort_order]) == 0
    )
    return is_duplicate


def _message_schema(field_names) -> str:
    return ", ".join(
        ["block int", "shard int", *(f"`{name}` binary" for name in field_names)]
    )


def _decode_arrays(column: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), dtype) for value in column]


def _split_like(values: np.ndarray, parts: list[np.ndarray]) -> list[np.ndarray]:
    return np.split(values, offsets([len(part) for part in parts])[1:-1])


def _iter_runs(sorted_values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each distinct value in a sorted array along with the slice it occupies."""
    boundaries = [0, *(np.flatnonzero(np.diff(sorted_values)) + 1), len(sorted_values)]
    return (
        (int(sorted_values[start]), slice(start, end))
        for start, end in pairwise(boundaries)
        if end > start
    )
