"""Tests that sequence packing preserves all tokens, respects capacity and achieves high utilization."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import create_documents_df, sort_rows, make_edge_case_rows
from wearcast.llm import jobs, steps
from wearcast.llm.packing import OpenWindows, assemble_sequences, pack_documents
from wearcast.session import create_small_dataframe


def sequence_lengths(pieces) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    return list(end_offsets.values())


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_tree_search_matches_brute_force_best_fit(capacity):
    windows = OpenWindows(capacity)
    used_by_window = defaultdict(int)
    for length in random.Random(capacity).choices(range(1, capacity + 1), k=400):
        best_fit_offset = max(
            (used for used in used_by_window.values() if used + length <= capacity),
            default=0,
        )
        window, offset = windows.place(length)
        assert offset == used_by_window[window] == best_fit_offset
        used_by_window[window] += length


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_splits_documents_into_capacity_sized_pieces(spark, tokenizers, rows):
    vocabulary, ref_tokenizer = tokenizers(steps.WORD_TOKENIZER)
    pieces = pack_documents(
        create_documents_df(spark, rows),
        vocabulary,
        2,
        capacity=100,
        documents_per_group=5,
    ).collect()
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*ref_tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        chunks = [
            (start, ids[start : start + 100]) for start in range(0, len(ids), 100)
        ]
        expected += [
            (doc_id, start, len(chunk), len(ids), chunk.tobytes())
            for start, chunk in chunks
        ]
    assert sort_rows(
        (*piece[:4], bytes(piece.token_ids)) for piece in pieces
    ) == sort_rows(expected)
    assert max(sequence_lengths(pieces), default=0) <= 100


def test_omitting_tokens_preserves_positions_and_checksums(spark, tokenizers):
    vocabulary, _ = tokenizers(steps.WORD_TOKENIZER)
    with_tokens_df, without_tokens_df = (
        pack_documents(
            create_documents_df(spark, make_edge_case_rows()),
            vocabulary,
            2,
            100,
            5,
            with_tokens=with_tokens,
        )
        for with_tokens in (True, False)
    )
    assert all(
        piece.ids_crc32 == zlib.crc32(piece.token_ids)
        for piece in with_tokens_df.collect()
    )
    assert sort_rows(without_tokens_df.collect()) == sort_rows(
        with_tokens_df.drop("token_ids").collect()
    )


def test_skewed_duplicate_rows_are_distributed_across_groups(spark, tokenizers):
    vocabulary, _ = tokenizers(steps.WORD_TOKENIZER)
    duplicates_df = spark.range(0, 400, 1, 32).selectExpr(
        "1L AS doc_id", "'same' AS text"
    )
    pieces = pack_documents(
        duplicates_df, vocabulary, 2, documents_per_group=100
    ).collect()
    assert len(pieces) == 400
    assert max(Counter(piece.sequence_id for piece in pieces).values()) < 160


def test_packing_job_exceeds_99_percent_utilization(spark, small_data):
    pieces_df = jobs.pack_sequences(spark, small_data)
    assert pieces_df.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    lengths = sequence_lengths(pieces_df.collect())
    assert max(lengths) == 4096
    assert sum(lengths) / (4096 * len(lengths)) > 0.99


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    placements = [(1, 2, [7]), (1, 0, [5, 6]), (2, 0, [1, 2, 3, 4])]
    rows = [
        (sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for sequence_id, offset, ids in placements
    ]
    pieces_df = create_small_dataframe(
        spark, rows, "sequence_id long, offset long, length long, token_ids binary"
    )
    first, second = sorted(
        assemble_sequences(pieces_df, pad_id=9, capacity=8).collect()
    )
    assert (first.piece_offsets, np.frombuffer(first.token_ids, "<u4").tolist()) == (
        [0, 2],
        [5, 6, 7, 9, 9, 9, 9, 9],
    )
    assert np.frombuffer(second.token_ids, "<u4").tolist() == [1, 2, 3, 4]
