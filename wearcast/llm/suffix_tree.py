"""A word-level suffix tree over all passages of a corpus, built as independent subtrees.

Suffixes are partitioned by prefix, following Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree
Construction for Very Long Strings" (VLDB 2011): a hot prefix is extended until its subtree is small enough, and the
subtrees are assigned to groups that fit in one task's memory. The tree is truncated at a given depth, and its edges
span several words. Each edge is labelled with a hash of its words, so no text is shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, flatten

from wearcast.llm.arrays import (
    to_binary_column,
    flatten_column,
    to_list_column,
    parent_indices,
    concat_ranges,
    find_run_offsets,
)
from wearcast.llm.runtime import task_count
from wearcast.llm.words import WordBatch, mix64
from wearcast.session import cached

DOCUMENT_KEYS = ["id_key", "text_key"]

# Minimum number of subtrees per group, to keep group sizes balanced.
_SUBTREES_PER_GROUP = 8
# Prefix counts are estimated by sampling suffixes at a rate that gives a maximum-size subtree this many samples.
_SAMPLES_PER_SUBTREE = 1024
# A prefix with this many samples or fewer is never treated as hot.
_MIN_SAMPLES = 16
# Caps the broadcast at 32 MB. Less frequent prefixes beyond the cap are not extended, so their groups are larger.
_MAX_HOT_PREFIXES = 4_000_000

_SUFFIX_BATCH_SCHEMA = "keys binary, counts binary, starts binary, labels binary, settled boolean, task int"


class Suffixes(NamedTuple):
    """Columnar suffixes, each with a passage (a row index into ``keys``), a start word index and edge labels.

    For the shuffle, suffixes are packed into one row per input batch, target task and ``settled`` flag.
    Each row stores a passage's keys only once.
    """

    keys: np.ndarray
    passage: np.ndarray
    starts: np.ndarray
    labels: np.ndarray

    def take(self, indices: np.ndarray) -> "Suffixes":
        return Suffixes(
            self.keys, self.passage[indices], self.starts[indices], self.labels[indices]
        )

    def parcels(
        self, partition_hashes: np.ndarray, n_tasks: int, settled: np.ndarray | bool
    ) -> pa.RecordBatch:
        """Pack the suffixes into shuffle rows by ``partition_hashes``, with separate rows for ``settled`` ones."""
        buckets = (2 * (partition_hashes % np.uint64(n_tasks)) + settled).astype(
            np.min_scalar_type(2 * n_tasks)
        )
        order = np.argsort(buckets, kind="stable")
        buckets, (keys, passage, starts, labels) = buckets[order], self.take(order)
        row_offsets = find_run_offsets(buckets)
        run_offsets = find_run_offsets(buckets, passage)
        row_run_offsets = np.searchsorted(run_offsets, row_offsets)
        return pa.record_batch(
            {
                "keys": to_binary_column(
                    keys[passage[run_offsets[:-1]]].ravel(),
                    row_run_offsets * len(DOCUMENT_KEYS),
                ),
                "counts": to_binary_column(
                    np.diff(run_offsets).astype(np.int32), row_run_offsets
                ),
                "starts": to_binary_column(starts.astype(np.int32), row_offsets),
                "labels": to_binary_column(
                    labels.ravel(), row_offsets * labels.shape[1]
                ),
                "settled": buckets[row_offsets[:-1]] % 2 == 1,
                "task": (buckets[row_offsets[:-1]] // 2).astype(np.int32),
            }
        )

    @classmethod
    def from_parcels(cls, batch: pa.RecordBatch, label_type: np.dtype) -> "Suffixes":
        keys, counts, starts, labels = (
            flatten_column(column, dtype)[0]
            for column, dtype in zip(
                batch.columns, (np.int64, np.int32, np.int32, label_type), strict=False
            )
        )
        return cls(
            keys.reshape(-1, len(DOCUMENT_KEYS)),
            parent_indices(counts),
            starts,
            labels.reshape(len(starts), -1),
        )


@dataclass(frozen=True)
class SuffixTree:
    """A suffix tree truncated at ``depth`` words, with ``edge_words`` words and a ``label_type`` label per edge.

    ``max_suffixes`` is the target group size. It affects partitioning only, never the result.

    A ``window`` above 1 makes the tree sparse: each window of consecutive suffixes keeps only those whose first
    edge has the lowest hash, the minimizers of Roberts et al. (2004). Identical passages select the same minimizers.
    """

    depth: int
    edge_words: int
    label_type: np.dtype
    max_suffixes: int
    window: int = 1

    def deep_suffixes(self, passages: DataFrame) -> DataFrame:
        """Find the suffixes whose first ``depth`` words are repeated, i.e. those under full-depth internal nodes.

        ``passages`` has the ``DOCUMENT_KEYS``, ``text`` and ``start``, the passage's word offset in its document.
        Returns the ``DOCUMENT_KEYS`` and the word indices ``starts`` for each document with a repeated suffix.
        """
        spark = passages.sparkSession
        n_groups, hot_prefixes = self._measure_prefixes(passages)
        hot_prefixes_bc = spark.sparkContext.broadcast(hot_prefixes)

        def partition_suffixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield self._deal(batch, hot_prefixes_bc.value, n_groups)

        def build_subtrees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for repeated in self._build_group(batches):
                doc_hashes = _document_hashes(repeated.keys)[repeated.passage]
                yield repeated._replace(labels=repeated.labels[:, :0]).parcels(
                    doc_hashes, n_groups, settled=True
                )

        def aggregate_starts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _group_by_document(Suffixes.from_parcels(batch, self.label_type))

        return (
            passages.mapInArrow(partition_suffixes, _SUFFIX_BATCH_SCHEMA)
            .repartitionById(n_groups, "task")
            .mapInArrow(build_subtrees, _SUFFIX_BATCH_SCHEMA)
            .repartitionById(n_groups, "task")
            .mapInArrow(
                aggregate_starts, "id_key long, text_key long, starts array<int>"
            )
            .groupBy(*DOCUMENT_KEYS)
            .agg(flatten(collect_set("starts")).alias("starts"))
        )

    @property
    def _prefix_lengths(self) -> list[int]:
        return [2**power for power in range((self.depth - 1).bit_length())] + [
            self.depth
        ]

    def _suffixes(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and passage index of every suffix with at least ``depth`` words."""
        counts = np.maximum(words.counts - self.depth + 1, 0)
        return concat_ranges(words.bounds[:-1], counts), parent_indices(counts)

    def _measure_prefixes(self, passages: DataFrame) -> tuple[int, np.ndarray]:
        """Return the number of groups and the sorted hashes of hot prefixes, whose subtrees would be too large."""
        weight = max(
            self.max_suffixes // (_SUBTREES_PER_GROUP * _SAMPLES_PER_SUBTREE), 1
        )

        def sample_prefixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words = WordBatch(batch["text"])
                suffixes, _ = self._suffixes(words)
                rng = np.random.default_rng(len(words.data))
                sampled = rng.choice(
                    suffixes, rng.binomial(len(suffixes), 1 / weight), replace=False
                )
                ngrams = WordBatch(words.stretches(sampled, sampled + self.depth))
                prefixes = np.concatenate(
                    [
                        ngrams.phrase_hashes(ngrams.bounds[:-1], n)
                        for n in self._prefix_lengths
                    ]
                )
                yield pa.record_batch(
                    {
                        "prefix": prefixes.view(np.int64),
                        "size": np.full(len(prefixes), weight),
                    }
                )
                yield pa.record_batch(
                    {"prefix": pa.nulls(1, pa.int64()), "size": [len(suffixes)]}
                )

        samples = passages.select("text").mapInArrow(
            sample_prefixes, "prefix long, size long"
        )
        totals = samples.groupBy("prefix").agg(F.sum("size").alias("size"))
        with cached(totals.filter(col("size") > _MIN_SAMPLES * weight)) as sizes:
            # The null prefix represents the root, so its size is the total suffix count.
            n_suffixes = sum(
                root.size for root in sizes.filter("prefix IS NULL").collect()
            )
            n_groups = task_count(passages.sparkSession, n_suffixes, self.max_suffixes)
            hot_prefixes = sizes.dropna().filter(
                col("size") > n_suffixes / n_groups / _SUBTREES_PER_GROUP
            )
            top_prefixes = (
                hot_prefixes.orderBy(desc("size")).limit(_MAX_HOT_PREFIXES).toArrow()
            )
        return n_groups, np.sort(top_prefixes["prefix"].to_numpy().view(np.uint64))

    def _deal(
        self, batch: pa.RecordBatch, hot_prefixes: np.ndarray, n_groups: int
    ) -> pa.RecordBatch:
        """Extract a batch's suffixes and edge labels, and pack them into shuffle rows by group."""
        batch = _drop_excess_duplicates(batch)
        words = WordBatch(batch["text"])
        keys = np.column_stack([batch[key] for key in DOCUMENT_KEYS])
        edges = [
            (start, min(self.edge_words, self.depth - start))
            for start in range(0, self.depth, self.edge_words)
        ]
        hashes = {
            length: words.phrase_hashes(None, length)
            for length in {length for _, length in edges}
        }
        suffixes, passage = self._suffixes(words)
        if self.window > 1:
            is_minimizer = _is_window_minimum(
                hashes[edges[0][1]][suffixes], self.window
            )
            suffixes, passage = suffixes[is_minimizer], passage[is_minimizer]

        prefixes = np.zeros(len(suffixes), np.uint64)
        hot_indices = np.arange(len(suffixes))
        for length in self._prefix_lengths:
            prefixes[hot_indices] = extended = words.phrase_hashes(
                suffixes[hot_indices], length
            )
            hot_indices = hot_indices[_isin_sorted(extended, hot_prefixes)]
        # A prefix that is still hot at full depth is a known repeat (settled), so its suffixes need no co-location.
        prefixes[hot_indices] = _document_hashes(keys)[passage[hot_indices]]
        settled = np.zeros(len(suffixes), bool)
        settled[hot_indices] = True

        labels = np.column_stack(
            [hashes[length][suffixes + start] for start, length in edges]
        )
        starts = suffixes + (batch["start"].to_numpy() - words.bounds[:-1])[passage]
        return Suffixes(keys, passage, starts, labels.astype(self.label_type)).parcels(
            prefixes, n_groups, settled
        )

    def _build_group(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Suffixes]:
        """Yield the repeated suffixes of a group. Known repeats (``settled``) pass through unchanged."""
        pending = []
        for batch in batches:
            settled = batch["settled"].to_numpy(zero_copy_only=False)
            if settled.any():
                yield Suffixes.from_parcels(batch.filter(settled), self.label_type)
            if not settled.all():
                pending.append(batch.filter(~settled))
        if pending:
            group = Suffixes.from_parcels(pa.concat_batches(pending), self.label_type)
            pending.clear()
            yield group.take(np.sort(find_repeated_suffixes(group.labels)))


def find_repeated_suffixes(labels: np.ndarray) -> np.ndarray:
    """Build a tree from edge ``labels`` and return the indices of the suffixes under full-depth internal nodes.

    Each level splits every node's suffixes by their next edge. A suffix with a unique edge is a leaf and is
    pruned; the rest form that level's internal nodes.
    """
    active = np.arange(len(labels))
    node_ids = np.zeros(len(labels), np.int32)
    for edges in labels.T:
        order = np.argsort(edges[active])
        order = order[np.argsort(node_ids[order], kind="stable")]
        active = active[order]
        sizes = np.diff(find_run_offsets(node_ids[order], edges[active]))
        active = active[np.repeat(sizes > 1, sizes)]
        node_ids = parent_indices(sizes[sizes > 1])
    return active


def _drop_excess_duplicates(passages: pa.RecordBatch) -> pa.RecordBatch:
    """Keep at most two copies of each row. Two suffice to detect its repeats, and the rest have the same keys."""
    key_columns = [passages[name].to_numpy() for name in (*DOCUMENT_KEYS, "start")]
    order = np.lexsort(key_columns)
    keep_mask = (
        concat_ranges(
            0, np.diff(find_run_offsets(*(column[order] for column in key_columns)))
        )
        < 2
    )
    return passages if keep_mask.all() else passages.take(np.sort(order[keep_mask]))


def _is_window_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the values that are the minimum of at least one sliding window, including ties."""
    n_windows = max(len(values) - window_size + 1, 0)
    shifted_slices = [
        slice(offset, offset + n_windows) for offset in range(window_size)
    ]
    minima = reduce(np.minimum, (values[shifted] for shifted in shifted_slices))
    is_minimum = np.zeros(len(values), bool)
    for shifted in shifted_slices:
        is_minimum[shifted] |= values[shifted] == minima
    return is_minimum


def _document_hashes(keys: np.ndarray) -> np.ndarray:
    """Hash the id and text keys together to avoid skew when many documents have null or duplicate ids."""
    id_keys, text_keys = keys.view(np.uint64).T
    return mix64(mix64(id_keys) ^ text_keys)


def _group_by_document(suffixes: Suffixes) -> pa.RecordBatch:
    """Return one row per document with its ``DOCUMENT_KEYS`` and the distinct ``starts`` of its suffixes."""
    order = np.lexsort(suffixes.keys.T)
    doc_offsets = find_run_offsets(*suffixes.keys[order].T)
    doc_indices = np.empty_like(order)
    doc_indices[order] = parent_indices(np.diff(doc_offsets))
    packed_positions = np.sort(doc_indices[suffixes.passage] << 32 | suffixes.starts)
    packed_positions = packed_positions[find_run_offsets(packed_positions)[:-1]]
    starts = to_list_column(
        packed_positions.astype(np.int32), find_run_offsets(packed_positions >> 32)
    )
    return pa.record_batch(
        [*suffixes.keys[order[doc_offsets[:-1]]].T, starts], [*DOCUMENT_KEYS, "starts"]
    )


def _isin_sorted(values: np.ndarray, sorted_lookup: np.ndarray) -> np.ndarray:
    if not len(sorted_lookup):
        return np.zeros(len(values), bool)
    return (
        sorted_lookup.take(np.searchsorted(sorted_lookup, values), mode="clip")
        == values
    )
