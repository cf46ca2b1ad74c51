"""Pack tokenized documents into training sequences using best-fit-decreasing bin packing."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    lit,
    pmod,
    repeat,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from wearcast.llm.arrays import to_binary_column, parent_indices, concat_ranges
from wearcast.llm.bpe import TOKEN_DTYPE, Vocabulary
from wearcast.llm.columns import sanitize_text
from wearcast.llm.runtime import prepare_workers

_SEQUENCES_PER_GROUP = 2**32
# Salt at most this many of the most frequent IDs. Any ID beyond the limit has under 1 / _MAX_SALTED_IDS of the rows.
_MAX_SALTED_IDS = 1_000


class OpenWindows:
    """Partially filled context windows, indexed by free space in a segment tree.

    Leaf ``r`` represents the windows with ``r`` free slots; a node is true if its subtree contains a window.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._occupied = [False] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(capacity)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting window, or a new one if none fits. Return the window ID and offset."""
        free_space = self._tightest(length)
        if free_space is None:
            window_id = self._opened
            free_space = self._capacity
            self._opened += 1
        else:
            window_id = self._by_room[free_space].pop()
            self._refresh(free_space)
        if free_space > length:
            self._by_room[free_space - length].append(window_id)
            self._refresh(free_space - length)
        return window_id, self._capacity - free_space

    def _tightest(self, length: int) -> int | None:
        node = self._leaves + length
        while not self._occupied[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._occupied[2 * node])
        return node - self._leaves

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        occupied = bool(self._by_room[free_space])
        while node and self._occupied[node] != occupied:
            self._occupied[node] = occupied
            node, occupied = node >> 1, occupied or self._occupied[node ^ 1]


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    capacity: int = 4096,
    documents_per_group: int = 10_000,
    with_tokens: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize all documents and assign each piece to a position in a sequence of at most ``capacity`` tokens.

    Only documents longer than the capacity are split, into full windows and a remainder. Pieces are
    hash-partitioned into groups of bounded size; each group is packed longest first and leaves about one
    sequence partially filled.

    Returns one row per piece with ``doc_id``, ``start`` (in the document), ``length``, ``doc_tokens``,
    ``token_ids``, their checksum ``ids_crc32``, ``sequence_id`` (unique, not consecutive) and ``offset`` (in the
    sequence). If ``with_tokens`` is false, the assignments are the same, but ``token_ids`` is dropped before the
    shuffle.

    Null or empty text is encoded as just ``eos_id``. Null IDs and duplicate rows are packed like any other row;
    pieces of equal length are ordered by ID, start and checksum. Other columns are ignored. Empty input produces
    empty output.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    texts = documents.select(
        col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    n_groups = max(1, math.ceil(texts.count() / documents_per_group))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _split_into_pieces(
                batch["doc_id"],
                *broadcast_vocab.value.encode(batch["text"], eos_id),
                capacity,
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = OpenWindows(capacity)
        for batch in batches:
            assignments = np.array(
                [windows.place(length) for length in batch["length"].to_pylist()],
                np.int64,
            )
            sequence_ids = (
                batch["group"].to_numpy().astype(np.int64) * _SEQUENCES_PER_GROUP
                + assignments[:, 0]
            )
            packed_batch = batch.drop_columns("group").append_column(
                "sequence_id", pa.array(sequence_ids)
            )
            yield packed_batch.append_column("offset", pa.array(assignments[:, 1]))

    piece_fields = StructType.fromDDL(
        "start long, length long, doc_tokens long, token_ids binary"
    )
    pieces = texts.mapInArrow(
        tokenize_and_split, StructType([texts.schema["doc_id"], *piece_fields])
    )
    pieces = pieces.withColumn("ids_crc32", crc32("token_ids"))
    if not with_tokens:
        pieces = pieces.drop("token_ids")
    key_cols = ["doc_id", "start", "ids_crc32", "doc_tokens"]
    partition_hash = xxhash64(
        *key_cols, _build_salt_column(texts, documents_per_group // 10)
    )
    return (
        pieces.withColumn("group", pmod(partition_hash, lit(n_groups)).cast("int"))
        .repartitionById(n_groups, "group")
        .sortWithinPartitions(desc("length"), *key_cols)
        .mapInArrow(
            pack_partition,
            StructType(
                [*pieces.schema, *StructType.fromDDL("sequence_id long, offset long")]
            ),
        )
    )


def _build_salt_column(texts: DataFrame, max_rows: int) -> Column:
    """Salt IDs that have more than ``max_rows`` rows with the input partition ID, which is stable across retries."""
    key = xxhash64("doc_id")
    key_counts = (
        texts.groupBy(key.alias("key")).count().filter(col("count") > max(max_rows, 1))
    )
    skewed_keys = [
        row.key
        for row in key_counts.orderBy(desc("count")).limit(_MAX_SALTED_IDS).collect()
    ]
    return when(key.isin(skewed_keys), spark_partition_id())


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(doc_offsets)
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = parent_indices(piece_counts)
    starts = concat_ranges(0, piece_counts) * capacity
    piece_offsets = np.append(doc_offsets[doc_idx] + starts, doc_offsets[-1])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts,
            "length": np.diff(piece_offsets),
            "doc_tokens": doc_lengths[doc_idx],
            "token_ids": to_binary_column(token_ids, piece_offsets),
        }
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``n_tokens``, ``piece_offsets`` and ``token_ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "token_ids"))).alias("pieces"),
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(
        repeat(lit(np.array(pad_id, TOKEN_DTYPE).tobytes().hex()), pad_length)
    )
    token_ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    offsets = col("pieces.offset").alias("piece_offsets")
    return sequences.select(
        "sequence_id",
        "n_tokens",
        offsets,
        concat(token_ids, padding).alias("token_ids"),
    )
