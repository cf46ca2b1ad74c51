"""Exact substring deduplication across a corpus, using a prefix-partitioned suffix tree.

The tree is built in two passes, so that long paths are shuffled only for the few suffixes that need them. The first
pass goes one edge deep, where most suffixes are already leaves. It samples at least one suffix per passage, based
only on the passage's words, so all copies of a passage collide. The second pass extends all suffixes of the colliding
passages to full depth. Deep nodes at consecutive word positions are merged into maximal repeats.

Collisions between the short edge hashes of the first pass only add false candidates. In the second pass, two
different edges from the same node collide with probability 2^-64.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, when

from wearcast.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    to_list_column,
    concat_ranges,
)
from wearcast.llm.columns import (
    row_identity_keys,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from wearcast.llm.runtime import prepare_workers, materialize
from wearcast.llm.suffix_tree import DOCUMENT_KEYS, SuffixTree
from wearcast.llm.words import WordBatch
from wearcast.sources.storage import scratch

_MAX_EDGE_WORDS = 20
_RESULT_SCHEMA = "struct<text: string, n_words: long, n_removed: long, removed: array<struct<start: long, end: long>>>"


def remove_repeats(
    documents: DataFrame,
    min_words: int = 35,
    report: bool = True,
    group_bytes: int = 32 * 2**20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every word covered by an n-gram of ``min_words`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, including
    repeats within one document. ``text_col`` is replaced by the remaining text with its original whitespace, so a
    text without repeats is unchanged. ``report`` adds ``n_words``, ``n_removed`` and ``removed`` (the maximal
    repeated spans as end-exclusive word indices), overwriting any columns with those names. ``group_bytes`` limits
    the input size of each task's subtrees.

    All rows and other columns are preserved. Null text stays null and has no words. Ids may be null or duplicated,
    and duplicate rows count as repeats of each other.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    # Half a passage rarely repeats by chance, and leaves the first pass about as many suffixes to sample from.
    edge_words = min(_MAX_EDGE_WORDS, -(-min_words // 2))
    n_edges = -(-min_words // edge_words)
    window = min_words - edge_words + 1
    shallow_tree = SuffixTree(
        edge_words, edge_words, np.uint32, max_suffixes=group_bytes // 16, window=window
    )
    deep_tree = SuffixTree(
        min_words, edge_words, np.uint64, max_suffixes=group_bytes // (32 + 8 * n_edges)
    )

    key_exprs = row_identity_keys(id_col, text_col)
    keys = [key.alias(name) for key, name in zip(key_exprs, DOCUMENT_KEYS, strict=True)]
    texts = documents.select(
        *keys, lit(0).alias("start"), sanitize_text(text_col).alias("text")
    )
    with scratch(spark, "suffix-tree") as scratch_dir:
        candidate_starts = shallow_tree.deep_suffixes(texts)
        candidates = _join_on_keys(
            texts,
            materialize(candidate_starts, "branching", scratch_dir),
            [col(key) for key in DOCUMENT_KEYS],
            "inner",
        )
        passages = materialize(
            _extract_candidate_passages(candidates, window, min_words),
            "passages",
            scratch_dir,
        )
        repeat_starts = materialize(deep_tree.deep_suffixes(passages), "repeats")

    @arrow_udf(_RESULT_SCHEMA)
    def remove_spans_udf(texts: pa.Array, starts: pa.Array) -> pa.Array:
        return _remove_spans(WordBatch(texts), starts, min_words)

    joined = _join_on_keys(documents, repeat_starts, key_exprs, "left")
    starts_col = joined.columns[-1]
    cleaned_col = unique_column_name(joined, "rest")
    udf_result = remove_spans_udf(sanitize_text(text_col), starts_col)
    result = (
        with_struct_fields(joined, udf_result, text=cleaned_col)
        if report
        else joined.withColumn(cleaned_col, udf_result["text"])
    )
    return result.withColumn(
        text_col, when(col(text_col).isNotNull(), col(cleaned_col))
    ).drop(starts_col, cleaned_col)


def _join_on_keys(
    df: DataFrame, starts_df: DataFrame, key_exprs: list[Column], how: str
) -> DataFrame:
    """Join ``df`` to ``starts_df`` on the document keys, appending ``starts`` as the last column."""
    *key_cols, starts_col = (
        unique_column_name(df, name) for name in [*DOCUMENT_KEYS, "starts"]
    )
    conditions = [
        expr == col(key) for expr, key in zip(key_exprs, key_cols, strict=True)
    ]
    return df.join(starts_df.toDF(*key_cols, starts_col), conditions, how).drop(
        *key_cols
    )


def _extract_candidate_passages(
    candidates: DataFrame, window: int, min_words: int
) -> DataFrame:
    """Extract passages covering every ``min_words``-gram with a candidate suffix in its first ``window`` positions.

    Passages may overlap, but always by fewer than ``min_words`` words, so an overlap is never mistaken for a repeat.
    """

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = WordBatch(batch["text"])
            span_starts, span_ends, text_idx = _merge_ngram_spans(
                words, batch["starts"], min_words, max_step=window
            )
            span_starts = np.maximum(span_starts - window + 1, words.bounds[text_idx])
            span_ends = np.minimum(span_ends, words.bounds[text_idx + 1])
            long_enough = span_ends - span_starts >= min_words
            span_starts, span_ends, text_idx = (
                span_starts[long_enough],
                span_ends[long_enough],
                text_idx[long_enough],
            )
            yield pa.record_batch(
                {key: batch[key].take(text_idx) for key in DOCUMENT_KEYS}
                | {
                    "start": (span_starts - words.bounds[text_idx]).astype(np.int32),
                    "text": words.stretches(span_starts, span_ends),
                }
            )

    candidates = candidates.select(
        *DOCUMENT_KEYS, "text", col(candidates.columns[-1]).alias("starts")
    )
    return candidates.mapInArrow(
        extract_passages, "id_key long, text_key long, start int, text string"
    )


def _merge_ngram_spans(
    words: WordBatch, starts: pa.Array, ngram_size: int, max_step: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge n-grams starting at most ``max_step`` words apart. Return span starts, exclusive ends and text indices."""
    is_start = np.zeros(len(words), bool)
    counts = starts.value_lengths().fill_null(0).to_numpy()
    is_start[np.repeat(words.bounds[:-1], counts) + starts.flatten().to_numpy()] = True
    positions = np.flatnonzero(is_start)
    text_idx = np.searchsorted(words.bounds, positions, "right") - 1
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = (np.diff(positions) > max_step) | (np.diff(text_idx) > 0)
    offsets = np.flatnonzero(is_boundary)
    return (
        positions[offsets[:-1]],
        positions[offsets[1:] - 1] + ngram_size,
        text_idx[offsets[:-1]],
    )


def _remove_spans(words: WordBatch, starts: pa.Array, min_words: int) -> pa.StructArray:
    span_starts, span_ends, text_idx = _merge_ngram_spans(
        words, starts, min_words, max_step=min_words
    )
    # Remove the whitespace before each span, or the whitespace after it if the span is at the start of the text.
    is_prefix = span_starts == words.bounds[text_idx]
    is_suffix = span_ends == words.bounds[text_idx + 1]
    byte_starts = np.where(
        is_prefix, words.starts[span_starts], words.ends[span_starts - 1]
    )
    byte_ends = np.where(
        is_prefix & ~is_suffix,
        words.starts.take(span_ends, mode="clip"),
        words.ends[span_ends - 1],
    )
    span_offsets = np.searchsorted(text_idx, np.arange(len(words.bounds)))
    remaining_bytes = np.delete(
        words.data, concat_ranges(byte_starts, byte_ends - byte_starts)
    )
    removed_spans = pa.StructArray.from_arrays(
        [span_starts - words.bounds[text_idx], span_ends - words.bounds[text_idx]],
        ["start", "end"],
    )
    return pa.StructArray.from_arrays(
        [
            to_binary_column(
                remaining_bytes,
                words.text_bounds
                - lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
            ).view(pa.string()),
            words.counts,
            np.diff(lengths_to_offsets(span_ends - span_starts)[span_offsets]),
            to_list_column(removed_spans, span_offsets),
        ],
        ["text", "n_words", "n_removed", "removed"],
    )
