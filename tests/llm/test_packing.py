"""Tests for tokenization, chunking and best-fit sequence packing."""

import math
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nearvote.llm import jobs
from nearvote.llm.packing import BestFitPacker, assemble_sequences, pack_pieces
from nearvote.llm.tokens import (
    PLAIN_LETTERS,
    TokenEncoder,
    tokenize_into_pieces,
    get_tokenizer_path,
)
from nearvote.workspace import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, create_corpus, read_input_texts


def encode_texts(texts, tokenizer_name=jobs.TOKENIZER):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def validate_and_count_sequences(rows, capacity):
    """Assert that every sequence is filled from offset 0 without gaps or overflow, and return the sequence count."""
    end_offsets = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length or 0
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 4))
def test_bitset_packer_matches_list_based_reference(lengths, max_open_bins):
    packer, free_spaces = BestFitPacker(20, max_open_bins), []
    for length in lengths:
        best_fit = min((space for space in free_spaces if space >= length), default=20)
        if best_fit < 20 or (len(free_spaces) == max_open_bins and length < 20):
            free_spaces.remove(best_fit if best_fit < 20 else min(free_spaces))
        free_spaces += [best_fit - length] * (best_fit > length)
        assert (
            packer.place(length)[1] == 20 - best_fit
            and packer.n_open == len(free_spaces) <= max_open_bins
        )


@pytest.mark.parametrize("name", [jobs.TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "It's  é ́x ΟΔΟΣ İ <|endoftext|>a   \x1c 2024's\x85b",
        "ab one",
    ]
    rng = random.Random(0)
    texts += [
        "".join(rng.choices(PLAIN_LETTERS + "etaSIN \n.,!?:;'-1\u0301" * 60, k=50_000))
    ]
    encoder = TokenEncoder(Path(get_tokenizer_path(name)).read_text("utf-8"))
    for _ in range(2):
        assert [
            np.frombuffer(ids, "<u4").tolist() for ids in encoder(pa.array(texts))
        ] == encode_texts(texts, name)


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            create_corpus(spark, texts), get_tokenizer_path(jobs.TOKENIZER), 64, 1
        ),
        64,
        4,
        shard_sequences=500,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    rows = sorted(packed_df.collect())
    documents = [[] for _ in texts]
    for row in rows:
        assert row.start == len(documents[row.doc_id]) == 64 * row.piece
        documents[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert documents == [
        [*ids, 1] for ids in encode_texts(texts)
    ] and validate_and_count_sequences(rows, 64) == len(sequences)


def test_duplicate_null_empty_and_oversized_inputs(spark):
    rows = [(1, 0, 3, "x", "y")] * 3 + [
        (None, None, 5, "x", "y"),
        (2, 0, None, "x", "y"),
    ]
    pieces = create_small_df(
        spark, rows, "doc_id long, piece int, length long, offset string, lot string"
    )
    packed_rows = pack_pieces(pieces, 8).collect()
    assert (
        len(packed_rows) == 5
        and validate_and_count_sequences(packed_rows, 8) == 2
        and packed_rows[0].lot == "y"
    )
    assert jobs.packing_plan(create_corpus(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="does not fit"):
        BestFitPacker(8, 2).place(9)


def test_job_packs_within_one_sequence_of_lower_bound(spark, medium_data):
    rows = sorted(jobs.packed_pieces(spark, medium_data).collect())
    documents = [
        np.array([*ids, 1], "<u4")
        for ids in encode_texts(read_input_texts(medium_data))
    ]
    pieces = [
        ids[start : start + 4096]
        for ids in documents
        for start in range(0, len(ids), 4096)
    ]
    assert [(row.length, row.ids_crc32) for row in rows] == [
        (len(ids), zlib.crc32(ids)) for ids in pieces
    ]
    assert (
        validate_and_count_sequences(rows, 4096)
        <= math.ceil(sum(map(len, pieces)) / 4096) + 1
    )
