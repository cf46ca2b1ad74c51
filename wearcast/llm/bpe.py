"""Byte-pair encoding and decoding with the vocabulary of a tokenizer file.

Token ids are stored in a binary column as little-endian unsigned 32-bit integers. No shuffle is needed: each task
deduplicates the chunks in a batch of texts, applies BPE merges to the unseen ones and keeps a bounded cache.
"""

import json
import os
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit

from wearcast.llm.arrays import to_binary_column, flatten_column
from wearcast.llm.columns import sanitize_text
from wearcast.llm.merges import MergeTable
from wearcast.llm.pretokens import CHAR_TO_BYTE, PreTokenizer, find_chunk_offsets
from wearcast.llm.runtime import prepare_workers

TOKEN_DTYPE = np.dtype("<u4")
_REMEMBERED_CHUNKS = 400_000


class Vocabulary:
    """A byte-level BPE vocabulary. Its token ids match the tokenizers library with ``add_special_tokens=False``."""

    def __init__(self, spec: dict):
        model = spec["model"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(
            model.get(option) for option in unsupported_options
        ):
            raise ValueError("The tokenizer must have a plain BPE model")
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        merge_pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            np.array(
                [(vocab[a], vocab[b], vocab[a + b]) for a, b in merge_pairs], np.int32
            )
        )
        self._splitter = PreTokenizer(spec)
        alphabet = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        self._byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._last_byte_ids = np.array(
            [vocab[char + suffix] for char in alphabet], np.int32
        )

        id_to_bytes = {
            token_id: _token_to_bytes(token, suffix)
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        self.size = max(id_to_bytes) + 1
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(self.size + 1)], pa.large_binary()
        )
        self._known: dict[str, bytes] = {}

    @classmethod
    def load(cls, name: str, base_dir: str | None = None) -> "Vocabulary":
        """Load tokenizer file ``name``. Relative paths resolve against ``base_dir``, by default ``$TOKENIZER_DIR``."""
        return cls(
            json.loads(
                Path(base_dir or os.environ.get("TOKENIZER_DIR", ""), name).read_bytes()
            )
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts`` into a flat array of token ids and its offsets. Append ``end_id`` to each text if given."""
        data, text_offsets = flatten_column(texts)
        chunk_offsets = find_chunk_offsets(data, text_offsets)
        chunks = (
            to_binary_column(data, chunk_offsets).view(pa.string()).dictionary_encode()
        )
        encoded = self._encode_distinct(
            chunks.dictionary.to_numpy(zero_copy_only=False)
        )
        ids, offsets = flatten_column(encoded.take(chunks.indices), TOKEN_DTYPE)
        offsets = offsets[np.searchsorted(chunk_offsets, text_offsets)]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence to text. Unknown ids are skipped and invalid UTF-8 is replaced with U+FFFD."""
        data, token_offsets = flatten_column(
            self._spellings.take(np.minimum(ids, self.size))
        )
        texts = to_binary_column(data, token_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_distinct(self, chunks: np.ndarray) -> pa.Array:
        if len(self._known) > _REMEMBERED_CHUNKS:
            # Frequent chunks tend to appear early, so evict the newest cache entries.
            self._known = dict(islice(self._known.items(), _REMEMBERED_CHUNKS // 2))
        encoded = np.fromiter(map(self._known.get, chunks), object, len(chunks))
        is_cache_miss = np.equal(encoded, None)
        encoded[is_cache_miss] = self._merge(chunks[is_cache_miss]).to_numpy(
            zero_copy_only=False
        )
        self._known.update(
            zip(chunks[is_cache_miss], encoded[is_cache_miss], strict=True)
        )
        return pa.array(encoded, pa.large_binary())

    def _merge(self, chunks: np.ndarray) -> pa.Array:
        words, word_offsets, special_tokens = self._splitter.split(chunks)
        data, offsets = flatten_column(pa.array(words, pa.large_binary()))
        symbols = self._byte_ids[data]
        last_byte_idx = offsets[1:] - 1
        symbols[last_byte_idx] = self._last_byte_ids[data[last_byte_idx]]
        symbols[last_byte_idx[list(special_tokens)]] = list(special_tokens.values())
        ids, offsets = self._merges.apply(symbols, np.diff(offsets))
        return to_binary_column(ids.astype(TOKEN_DTYPE), offsets[word_offsets])


def _token_to_bytes(token: str, end_of_word_suffix: str) -> bytes:
    if end_of_word_suffix and token.endswith(end_of_word_suffix):
        return _token_to_bytes(token.removesuffix(end_of_word_suffix), "") + b" "
    return bytes(map(CHAR_TO_BYTE.get, token))


def encode(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Encode each full text into token ids in ``ids_col``, replacing any existing column of that name.

    All rows and other columns are preserved. Null or empty text produces no tokens.
    """
    prepare_workers(documents_df.sparkSession)
    broadcast_vocab = documents_df.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("binary")
    def encode_texts(texts: pa.Array) -> pa.Array:
        return to_binary_column(*broadcast_vocab.value.encode(texts))

    return documents_df.withColumn(ids_col, encode_texts(sanitize_text(text_col)))


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    text_col: str = "text",
) -> DataFrame:
    """Decode each row's token ids into ``text_col``, replacing any existing column of that name.

    All rows and other columns are preserved. Special tokens decode to their literal text, end-of-word suffixes to
    a space, and null ids to an empty string.
    """
    prepare_workers(df.sparkSession)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return broadcast_vocab.value.decode(*flatten_column(ids, TOKEN_DTYPE))

    return df.withColumn(text_col, decode_ids(coalesce(ids_col, lit(b""))))
