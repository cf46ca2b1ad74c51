"""Round-trip tests for bit-packed token files."""

import zlib

import numpy as np
import pytest

from tests.llm.corpus import create_documents_df, sort_rows, make_edge_case_rows
from wearcast.llm import jobs, steps
from wearcast.llm.token_format import bit_width, pack_bits, unpack_bits
from wearcast.llm.token_store import read_token_range, read_tokens, write_tokens
from wearcast.sources.storage import Location


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 18, 31, 32])
def test_bit_packing_is_contiguous_and_round_trips(bits):
    token_ids = np.append(
        np.random.default_rng(bits).integers(0, 2**bits, 130), 2**bits - 1
    ).astype(np.uint32)
    packed = pack_bits(token_ids, bits)
    assert int.from_bytes(packed, "little") == sum(
        int(value) << (bits * index) for index, value in enumerate(token_ids)
    )
    assert unpack_bits(packed, bits)[: len(token_ids)].tolist() == token_ids.tolist()


def test_bit_width_is_minimal_for_vocabulary_size():
    assert [bit_width(size) for size in (1, 2, 32_000, 50_257, 65_536, 65_537)] == [
        1,
        1,
        15,
        16,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8], np.uint32), 3)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_token_store_supports_sequential_and_random_access(
    spark, tokenizers, tmp_path, rows
):
    vocabulary, reference_tokenizer = tokenizers(steps.BYTE_TOKENIZER)
    store_dir = Location(spark, str(tmp_path / "my tokens"))
    write_tokens(
        create_documents_df(spark, rows), store_dir, vocabulary, end_id=2, block_ids=128
    )
    # Simulate a partial file left by a lost executor.
    (tmp_path / "my tokens/tokens-00000000-lost.bin").write_bytes(b"unfinished")

    stored_rows = sorted(
        read_tokens(store_dir, ids_per_batch=100).collect(), key=lambda row: row.start
    )
    token_ids = [np.frombuffer(row.token_ids, "<u4").tolist() for row in stored_rows]
    expected = [
        (
            doc_id,
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
        )
        for doc_id, text in rows
    ]
    doc_ids = [row.doc_id for row in stored_rows]
    assert sort_rows(zip(doc_ids, token_ids, strict=True)) == sort_rows(expected)
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    assert [row.start for row in stored_rows] == np.cumsum([0, *map(len, token_ids)])[
        :-1
    ].tolist()
    for start, stop in [(0, 0), (3, 700), (20_000, 20_001), (0, 10**9)]:
        assert (
            read_token_range(store_dir, start, stop).tolist()
            == sum(token_ids, [])[start:stop]
        )
    with pytest.raises(FileExistsError):
        write_tokens(create_documents_df(spark, rows), store_dir, vocabulary, end_id=2)


def test_bit_packed_tokens_job_stores_two_bytes_per_token(
    spark, tokenizers, tiny_data, tmp_path
):
    _, reference_tokenizer = tokenizers(steps.BYTE_TOKENIZER)
    expected, offset = [], 0
    for row in sorted(steps.read_corpus_table(spark, tiny_data).collect()):
        token_ids = np.array(
            [*reference_tokenizer.encode(row.text, add_special_tokens=False).ids, 2],
            "<u4",
        )
        expected.append((row.doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert sort_rows(
        jobs.bit_packed_tokens(spark, tiny_data, str(tmp_path)).collect()
    ) == sort_rows(expected)
    assert sum(file.stat().st_size for file in tmp_path.glob("*.bin")) == pytest.approx(
        2 * offset, rel=0.02
    )
