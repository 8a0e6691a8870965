"""Arrow helpers for operators that process text on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_ROWS = 4096


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about `chunk_bytes` of `text` each, so that memory use is independent of Spark's batch size."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + chunk_bytes // CHUNK_ROWS,
            dtype=np.int64,
        )
        chunk_starts = np.flatnonzero(np.diff(end_offsets // chunk_bytes, prepend=-1))
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split `texts` on ASCII whitespace, returning the flattened, dictionary-encoded words and per-text word counts."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    text_indices = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
    return words.filter(is_word).dictionary_encode(), np.bincount(
        text_indices, minlength=len(texts)
    )


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def extract_letter_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased letters of `texts` as code points, along with the source text index of each.

    Each run of non-letters collapses to a single zero, and each text starts and ends with its own zero.
    """
    padded = [f" {text.lower()} " for text in texts.to_pylist()]
    lengths = np.array([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), dtype="<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets(lengths)[:-1]] = True
    return (code_points * is_letter)[keep_mask], np.repeat(
        np.arange(len(texts)), lengths
    )[keep_mask]
