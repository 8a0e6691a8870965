"""Tokenize texts and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from nearvote.llm.batches import iter_text_chunks
from nearvote.llm.corpus import select_texts

ID_BYTES = 4
PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# Per-worker word cache limits: maximum number of entries and maximum word length in bytes.
REMEMBERED_WORDS, REMEMBERED_BYTES = 1_000_000, 40
WHITESPACE_TEST_TEXT = " One  two,\tthree's\n\n4 5 (Él) ... six\r\n"
# A plain word contains only Latin, Greek and Cyrillic letters, optionally followed by trailing punctuation.
PLAIN_LETTERS = "".join(
    letter for letter in map(chr, range(0x500)) if letter.lower().isalpha()
)
TRAILING_PUNCTUATION = ".,!?:;"


class TokenEncoder(dict[bytes, bytes]):
    """Encode texts as little-endian unsigned 32-bit token ids, using a `tokenizers` definition.

    If the tokenizer discards whitespace, texts are encoded word by word and this dictionary caches each word's ids.
    Plain words are normalized with a per-character lookup table and passed directly to the model, bypassing the
    slower normalizer and pre-tokenizer. Each fast path is enabled only if it matches the tokenizer on test input.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._drops_white_space = self._is_joined(
            WHITESPACE_TEST_TEXT, WHITESPACE_TEST_TEXT.split()
        )
        self._spelling = {
            ord(letter): "".join(self._prepared(letter)) for letter in PLAIN_LETTERS
        }
        normalizes_per_char = self._prepared(PLAIN_LETTERS) == [
            PLAIN_LETTERS.translate(self._spelling)
        ]
        splits_punctuation = all(
            self._is_joined(f"word{mark}", ["word", mark])
            for mark in TRAILING_PUNCTUATION
        )
        self._plain = frozenset(
            PLAIN_LETTERS if normalizes_per_char and splits_punctuation else ""
        )

    def __call__(self, texts: pa.Array) -> list[bytes]:
        if not self._drops_white_space:
            return [self._encode(text) for text in texts.to_pylist()]
        return [
            b"".join(map(self.__getitem__, text.split()))
            for text in texts.cast(pa.binary()).to_pylist()
        ]

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        letters = text.rstrip(TRAILING_PUNCTUATION)
        if not letters or not self._plain.issuperset(letters):
            ids = self._encode(text)
        elif letters != text:
            ids = self[letters.encode()] + self[text[len(letters) :].encode()]
        else:
            ids = _pack_ids(
                [
                    token.id
                    for token in self._model.tokenize(text.translate(self._spelling))
                ]
            )
        if len(self) < REMEMBERED_WORDS and len(word) <= REMEMBERED_BYTES:
            self[word] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _is_joined(self, text: str, parts: list[str]) -> bool:
        return self._encode(text) == b"".join(map(self._encode, parts))

    def _prepared(self, text: str) -> list[str]:
        """Normalize and pre-tokenize `text` into the strings the tokenizer passes to its model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer
            else [text]
        )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in `directory`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each row, append `eos_id` and split into pieces of `max_length` ids. Only the last may be shorter.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids`. A null or
    empty text yields one piece containing only `eos_id`. Null ids stay null, and duplicate rows are not removed.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    packed_eos = _pack_ids([eos_id])
    piece_bytes = max_length * ID_BYTES

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TokenEncoder(broadcast.value["definition"])
        for chunk in iter_text_chunks(batches):
            encoded = [
                ids + packed_eos for ids in broadcast.value["encoder"](chunk["text"])
            ]
            starts = [
                (row, offset)
                for row, ids in enumerate(encoded)
                for offset in range(0, len(ids), piece_bytes)
            ]
            pieces = [
                encoded[row][offset : offset + piece_bytes] for row, offset in starts
            ]
            row_indices, byte_offsets = np.array(starts).T
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_indices),
                    "piece": (byte_offsets // piece_bytes).astype(np.int32),
                    "start": byte_offsets // ID_BYTES,
                    "length": [len(piece) // ID_BYTES for piece in pieces],
                    "ids": pieces,
                }
            )

    return select_texts(docs).mapInArrow(tokenize_partition, PIECES_SCHEMA)
