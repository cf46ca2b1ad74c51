"""Tests that block-max search returns the same results as brute-force search."""

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.helpers import assert_same_rows
from wearcast.llm import jobs, jobs_sql
from wearcast.llm.block_index import BlockIndex
from wearcast.llm.search import quantize, top_k
from wearcast.session import create_small_dataframe


def brute_force_top_k(vectors: dict, query_ids, k):
    for query_id in query_ids:
        scores = [
            (-sum(map(int.__mul__, vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("largest", [2, 40, 2**29])
@pytest.mark.parametrize("block_size", [1, 5, 64])
def test_search_handles_ties_negative_values_and_large_scores(largest, block_size):
    vectors = np.random.default_rng(largest).integers(-largest, largest, (200, 3))
    ids = np.random.default_rng(0).permutation(200)
    index = BlockIndex(ids, vectors, block_size)
    query_indices, row_indices, scores, _ = index.search(ids[:30], vectors[:30], 7)
    expected = brute_force_top_k(
        dict(zip(ids.tolist(), vectors.tolist(), strict=True)), ids[:30].tolist(), 7
    )
    assert list(
        zip(ids[query_indices], index.ids[row_indices], scores, strict=True)
    ) == [(q, n, s) for q, _, n, s in expected]


def test_search_prunes_most_blocks_when_adjacent_ids_have_similar_vectors():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.integers(-30, 30, (100, 32)), 64, axis=0) + rng.integers(
        -2, 3, (6400, 32)
    )
    result = BlockIndex(np.arange(6400), vectors, 64).search(
        np.arange(0, 6400, 64), vectors[::64], 20
    )
    assert result.blocks_scored < 0.05 * 100 * 100


def test_search_scores_only_first_block_for_identical_vectors():
    vectors = np.ones((6400, 8), np.int64)
    result = BlockIndex(np.arange(6400), vectors, 64).search(
        np.array([3]), vectors[:1], 5
    )
    assert (result.row.tolist(), result.blocks_scored) == ([0, 1, 2, 4, 5], 1)


def test_top_k_matches_brute_force_with_sharding_and_query_batching(spark):
    vectors = dict(
        enumerate(np.random.default_rng(2).integers(-3, 4, (150, 4)).tolist())
    )
    df = create_small_dataframe(
        spark, vectors.items(), "vec_id long, vector array<long>"
    )
    result_df = top_k(
        df.filter("vec_id % 5 = 0"),
        df,
        k=6,
        block_size=4,
        shard_size=40,
        queries_per_task=12,
    )
    assert sorted(result_df.collect()) == list(
        brute_force_top_k(vectors, range(0, 150, 5), 6)
    )


def test_top_k_ignores_invalid_vectors_and_duplicate_rows(spark):
    valid_rows = [(0, [0.5, -0.01]), (0, [0.5, -0.01]), (1, [0.25]), (2, [])]
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [-math.inf],
        [1e30],
        [1e12],
    ]
    raw_df = create_small_dataframe(
        spark,
        [*valid_rows, (None, [1.0]), *enumerate(invalid_vectors, 3)],
        "vec_id long, vector array<float>",
    )
    df = raw_df.withColumns(
        {"vector": quantize("vector"), "id": lit("mine"), "task": lit("mine")}
    )
    assert sorted(top_k(df, df).collect()) == list(
        brute_force_top_k({0: [32, -1], 1: [16], 2: []}, range(3), 20)
    )
    assert top_k(df, df.limit(0)).collect() == top_k(df.limit(0), df).collect() == []


def test_exact_top_k_job_matches_reference_sql(spark, small_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_data}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(jobs_sql.TOP_K_INNER_PRODUCTS_SQL).to_arrow_table()
    assert_same_rows(jobs.exact_top_k(spark, small_data), expected)
