"""Tests that substring deduplication matches a brute-force count of all sliding windows."""

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from wearcast.llm import jobs, jobs_sql
from wearcast.llm.runtime import prepare_workers
from wearcast.llm.substrings import remove_repeats
from wearcast.llm.suffix_tree import SuffixTree


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_remove_repeats(rows, min_words):
    tokenized_docs = [split_words(text) for _, text in rows]
    windows = [
        [tuple(words[n : n + min_words]) for n in range(len(words) - min_words + 1)]
        for words in tokenized_docs
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), words, doc_windows in zip(
        rows, tokenized_docs, windows, strict=True
    ):
        removed_indices = {
            n + offset
            for n, window in enumerate(doc_windows)
            if counts[window] > 1
            for offset in range(min_words)
        }
        yield doc_id, len(words), len(removed_indices), [
            word for n, word in enumerate(words) if n not in removed_indices
        ]


def assert_matches_reference(spark, rows, min_words, **options):
    result = remove_repeats(
        create_documents_df(spark, rows), min_words, **options
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(reference_remove_repeats(rows, min_words))
    assert all(
        sum(span.end - span.start for span in row.removed) == row.n_removed
        for row in result
    )


def test_handles_edge_case_rows_and_passages_at_length_threshold(spark):
    shared_passages = {n: generate_text(f"shared {n}", n) for n in (34, 35, 36, 80)}
    cross_doc_repeats = [
        (n, f"{generate_text((n, k), 9 * k)} a{k} {text} z{k}")
        for n, text in shared_passages.items()
        for k in range(2)
    ]
    intra_doc_repeat = (
        99,
        f"{generate_text('echo', 40)} between\n{generate_text('echo', 40)}",
    )
    short_fragments = [
        (100, " ".join(shared_passages[80].split()[:20])),
        (101, " ".join(shared_passages[80].split()[20:40])),
    ]
    assert_matches_reference(
        spark,
        [
            *make_edge_case_rows(),
            *cross_doc_repeats,
            intra_doc_repeat,
            *short_fragments,
        ],
        35,
    )


@pytest.mark.parametrize(("size", "group_bytes"), [(3, 20_000), (12, 6_000)])
def test_matches_reference_with_small_groups_and_small_vocabulary(
    spark, size, group_bytes
):
    rng = random.Random(size)
    rows = [
        (n, " ".join(rng.choices("aaaabbc", k=rng.randint(0, 60)))) for n in range(60)
    ] + [(0, "x " * 300)]
    assert_matches_reference(spark, rows, size, group_bytes=group_bytes)


@pytest.mark.parametrize("size", [1, 2, 35, 50])
def test_removes_repeats_at_any_offset_and_keeps_those_below_threshold(spark, size):
    rng = random.Random(size)
    source_words = [f"w{n}" for n in range(4000)]
    rows = [(0, " ".join(source_words)), (None, None), (1, ""), (1, " \n")]
    for n in range(200):
        words = []
        for part in range(rng.randint(1, 3)):
            start = rng.randrange(len(source_words))
            length = rng.choice([size // 2 + 1, size - 1, size, size + 1])
            words += source_words[start : start + length] + [
                f"own{n}.{part}.{k}" for k in range(rng.choice([0, 1, size]))
            ]
        rows.append((rng.choice([n, n, 7, None]), " ".join(words)))
    assert_matches_reference(spark, [*rows, *rows[-3:]], size)


def test_shuffled_suffix_count_and_label_size_are_bounded(spark, monkeypatch):
    trees = []
    original_deep_suffixes = SuffixTree.deep_suffixes
    monkeypatch.setattr(
        SuffixTree,
        "deep_suffixes",
        lambda tree, df: trees.append(tree) or original_deep_suffixes(tree, df),
    )
    texts = [generate_text(n, 400) for n in range(50)]
    remove_repeats(create_documents_df(spark, list(enumerate(texts))))
    batch = pa.record_batch(
        {"id_key": range(50), "text_key": range(50), "start": [0] * 50, "text": texts}
    )
    shallow_pdf, deep_pdf = (
        tree._deal(batch, np.zeros(0, np.uint64), 8).to_pandas() for tree in trees
    )
    assert shallow_pdf.starts.map(len).sum() // 4 < 50 * 400 / 8
    assert deep_pdf.starts.map(len).sum() // 4 == 50 * (400 - 34)
    assert deep_pdf.labels.map(len).sum() == 16 * 50 * (400 - 34)


def test_empty_input_returns_no_rows(spark):
    assert_matches_reference(spark, [], 35)


def test_preserves_remaining_whitespace_and_input_columns(spark):
    expected_by_input = {
        " a b c\n\nkeep  me\n": " keep  me\n",
        "x\ta b c\ny": "x\ny",
        "z  a b c": "z",
    }
    expected_by_input |= {text: text for text in (" c\t b ", None)}
    cleaned_df = remove_repeats(
        create_documents_df(spark, list(enumerate(expected_by_input))),
        min_words=3,
        report=False,
    )
    assert sort_rows(cleaned_df.collect()) == sort_rows(
        create_documents_df(
            spark, list(enumerate(expected_by_input.values()))
        ).collect()
    )


def test_frequent_words_and_duplicate_texts_do_not_skew_partitions(spark):
    texts = [
        generate_text(n, 50).replace(" ", " the ") if n % 3 else "spam " * 100
        for n in range(600)
    ]
    batch = pa.record_batch(
        {
            "id_key": range(600),
            "text_key": range(600),
            "start": [0] * 600,
            "text": texts,
        }
    )
    tree = SuffixTree(depth=7, edge_words=7, label_type=np.uint32, max_suffixes=4000)
    prepare_workers(spark)
    n_groups, hot_prefixes = tree._measure_prefixes(
        spark.createDataFrame(pa.table(batch))
    )
    suffixes_pdf = tree._deal(batch, hot_prefixes, n_groups).to_pandas()
    suffixes_per_task = (
        suffixes_pdf.starts.map(len).groupby(suffixes_pdf.task).sum() // 4
    )
    assert suffixes_per_task.sum() == sum(len(text.split()) - 6 for text in texts)
    assert suffixes_per_task.max() < 1.5 * 4000


def test_shared_id_causes_no_skew_and_duplicate_rows_are_shuffled_only_twice(spark):
    texts = 3 * [f"{'spam ' * 50}{n}" for n in range(400)]
    batch = pa.record_batch(
        {
            "id_key": [0] * 1200,
            "text_key": 3 * [*range(400)],
            "start": [0] * 1200,
            "text": texts,
        }
    )
    tree = SuffixTree(depth=7, edge_words=7, label_type=np.uint32, max_suffixes=4000)
    prepare_workers(spark)
    n_groups, hot_prefixes = tree._measure_prefixes(
        spark.createDataFrame(pa.table(batch))
    )
    suffixes_pdf = tree._deal(batch, hot_prefixes, n_groups).to_pandas()
    suffixes_per_task = (
        suffixes_pdf.starts.map(len).groupby(suffixes_pdf.task).sum() // 4
    )
    assert suffixes_per_task.sum() == 2 * 400 * 45
    assert suffixes_per_task.max() < 4000


def test_handles_many_duplicate_rows_and_null_ids(spark):
    null_id_rows = [
        (None, f"{generate_text(n, 10)} {generate_text('footer', 36)}")
        for n in range(30)
    ]
    unique_rows = list(enumerate(generate_text("own", 30).split()))
    assert_matches_reference(
        spark, [*[(5, generate_text("same", 40))] * 30, *null_id_rows, *unique_rows], 35
    )


def test_substring_dedup_job_matches_reference_sql(spark, tiny_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tiny_data}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(jobs_sql.SUBSTRING_DEDUP_SQL).to_arrow_table()
    assert_same_rows(jobs.substring_dedup(spark, tiny_data), expected)
