"""Tests that BPE encoding and decoding match the reference ``tokenizers`` library."""

import hashlib
import random
import string
from itertools import pairwise
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import create_documents_df, sort_rows, make_edge_case_rows
from wearcast.llm import bpe, jobs
from wearcast.llm.merges import MergeTable
from wearcast.llm.steps import BYTE_TOKENIZER, WORD_TOKENIZER, read_corpus_table

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    " ",
    " ",
    "　",
    "'s",
    "'LL",
    "a",
    "aa",
    "İ",
    "Σ",
    "́",
]
TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, "12", "<|endoftext|>", "<|startoftext|>"])
    | st.text(max_size=4)
)


def assert_same_ids(vocabulary, ref_tokenizer, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    expected = [
        ref_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:stop].tolist()
        for start, stop in zip(offsets[:-1], offsets[1:], strict=True)
    ] == expected


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(max_examples=150, deadline=None)
@given(texts=st.lists(TEXTS.map("".join), max_size=6))
def test_encode_matches_reference_for_arbitrary_text(tokenizers, name, texts):
    assert_same_ids(*tokenizers(name), texts)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_encode_matches_reference_for_rare_characters_and_long_words(tokenizers, name):
    code_points = [
        *range(0x500),
        *range(0x2000, 0x2070),
        *range(0x3000, 0x3100),
        *range(0x10000, 0x34000, 97),
    ]
    long_words = ["a" * 5001, "".join(random.Random(1).choices("abcdefgh", k=5000))]
    assert_same_ids(
        *tokenizers(name),
        [
            *(f"a{chr(code)}1{chr(code)}'s {chr(code)} b" for code in code_points),
            *long_words,
        ],
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_merge_rounds_are_bounded_for_very_long_word(tokenizers, name):
    long_word = "".join(random.Random(2).choices(string.ascii_lowercase, k=100_000))
    with mock.patch.object(
        MergeTable, "_look_up", autospec=True, side_effect=MergeTable._look_up
    ) as lookup_spy:
        assert_same_ids(*tokenizers(name), [f"short {long_word}th{'e' * 1001} words"])
    assert lookup_spy.call_count < 600


@pytest.mark.parametrize("seed", range(40))
def test_vectorized_merges_match_sequential_merges(seed):
    rng, merges = random.Random(seed), {}
    while len(merges) < 12:
        merges.setdefault(
            tuple(rng.choices(range(3 + len(merges) // 2), k=2)), 3 + len(merges)
        )
    words = [
        [
            s
            for s in rng.choices(range(3), k=k)
            for _ in range(rng.choice([1, 1, 1, 2, 35]))
        ]
        for k in (2, 60, 9)
    ]
    table = MergeTable(
        np.array([(*pair, merged_id) for pair, merged_id in merges.items()])
    )
    ids, offsets = table.apply(
        np.concatenate(words), np.array([len(word) for word in words])
    )
    for word in words:
        while candidates := [
            (merges[pair], pos)
            for pos, pair in enumerate(pairwise(word))
            if pair in merges
        ]:
            merged_id, pos = min(candidates)
            word[pos : pos + 2] = [merged_id]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == words


def test_chunk_cache_eviction_does_not_change_token_ids(tokenizers, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_CHUNKS", 4)
    for _, text in make_edge_case_rows()[6:]:
        assert_same_ids(*tokenizers(BYTE_TOKENIZER), [text or ""])


def test_newly_enabled_lower_rank_merge_takes_priority():
    # Merging (0, 1) -> 2 enables the lower-rank (2, 0) -> 3, which consumes the second 0 before it can merge with 1.
    ids, _ = MergeTable(np.array([[2, 0, 3], [0, 1, 2]])).apply(
        np.array([0, 1, 0, 1]), np.array([4])
    )
    assert ids.tolist() == [3, 1]


def test_decode_matches_reference_for_partial_utf8_sequences(tokenizers):
    vocabulary, ref_tokenizer = tokenizers(BYTE_TOKENIZER)
    ids = np.append(
        np.random.default_rng(0).integers(0, 400, 500), [50256, 60000]
    ).astype(bpe.TOKEN_DTYPE)
    expected = ref_tokenizer.decode(ids.tolist(), skip_special_tokens=False)
    assert vocabulary.decode(ids, np.array([0, len(ids)])).to_pylist() == [expected]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_round_trip_preserves_all_rows(spark, tokenizers, rows):
    vocabulary, _ = tokenizers(BYTE_TOKENIZER)
    docs_df = create_documents_df(spark, rows)
    decoded_df = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).drop(
        "token_ids"
    )
    assert sort_rows(decoded_df.collect()) == sort_rows(
        docs_df.fillna("", ["text"]).collect()
    )


def test_round_trip_job_hashes_token_ids_and_decoded_text(spark, tokenizers, tiny_data):
    _, ref_tokenizer = tokenizers(BYTE_TOKENIZER)
    expected = []
    for row in read_corpus_table(spark, tiny_data).collect():
        ids = np.array(
            ref_tokenizer.encode(row.text, add_special_tokens=False).ids, "<u4"
        )
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(hashlib.sha256(x).hexdigest() for x in (ids, row.text.encode())),
            )
        )
    assert sort_rows(jobs.bpe_round_trip(spark, tiny_data).collect()) == sort_rows(
        expected
    )
