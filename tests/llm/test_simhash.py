"""Tests that SimHash fingerprints and near-duplicate groups match a brute-force, all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import spark_partition_id

from tests.helpers import force_large_table_paths, settings
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from wearcast.llm import jobs
from wearcast.llm.components import _large_star, _small_star, find_component_roots
from wearcast.llm.runtime import prepare_workers
from wearcast.llm.simhash import _Shard, find_near_duplicate_edges, drop_near_duplicates
from wearcast.llm.vantage_tree import VantageTree, build_covering_metrics
from wearcast.session import create_small_dataframe
from wearcast.sources.storage import Location

NEAR_DUPLICATES = [
    (20 + n, f"{generate_text('original', 2000)} edit{n}") for n in range(4)
]


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[n : n + 4]) for n in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_near_duplicate_groups(fingerprints):
    return reference_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if ((a ^ b) % 2**64).bit_count() <= 4
        ),
    )


@pytest.mark.parametrize(
    "rows", [[*make_edge_case_rows(), *NEAR_DUPLICATES], []], ids=["odd", "empty"]
)
def test_simhash_job_assigns_fingerprint_and_group_to_each_row(spark, tmp_path, rows):
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_near_duplicate_groups({value for _, value in fingerprints})
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    min_ids = {
        fingerprint: min(
            (n for n, value in rows_with_id if value in group), default=None
        )
        for fingerprint, group in groups.items()
    }
    expected = [
        (doc_id, f"{fingerprint:016x}", min_ids[fingerprint])
        for doc_id, fingerprint in fingerprints
    ]
    assert sort_rows(jobs.simhash_groups(spark, str(tmp_path)).collect()) == sort_rows(
        expected
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    df = create_documents_df(spark, [*make_edge_case_rows(), *NEAR_DUPLICATES])
    deduplicated_rows = drop_near_duplicates(df).collect()
    assert set(deduplicated_rows) < set(df.collect())
    assert sorted((row.doc_id for row in deduplicated_rows), key=str) == [
        -(2**63),
        1,
        20,
        4,
        5,
        6,
        7,
        7,
        2**63 - 1,
        None,
    ]


def test_chains_and_dense_clusters_are_found_across_shards(spark, tmp_path):
    rng, points = random.Random(0), set()
    for cluster in range(60):
        point = rng.getrandbits(63)
        for _ in range(400 if cluster == 0 else 12):
            perturbed = point ^ sum(
                1 << bit
                for bit in rng.sample(
                    range(63), 2 if cluster == 0 else rng.choice([4, 4, 5])
                )
            )
            points.add(perturbed)
            point = point if cluster == 0 else perturbed
    prepare_workers(spark)
    edges_df = find_near_duplicate_edges(
        create_small_dataframe(
            spark, [[point] for point in points], "fingerprint long"
        ),
        4,
        shard_size=100,
    )
    expected = {
        point: min(group)
        for point, group in reference_near_duplicate_groups(points).items()
        if point != min(group)
    }
    assert (
        dict(find_component_roots(edges_df, Location(spark, str(tmp_path))).collect())
        == expected
    )
    assert edges_df.count() < 5 * len(points)


def test_vantage_tree_prunes_most_leaves_without_false_negatives():
    points = np.unique(np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64))
    flip_masks = [
        sum(1 << bit for bit in random.Random(n).sample(range(64), 4))
        for n in range(200)
    ]
    queries = points[::100] ^ np.array(flip_masks, np.uint64)
    candidate_pairs = {
        (query, member)
        for tree in (
            VantageTree(points, 8, metrics) for metrics in build_covering_metrics(4)
        )
        for leaf, query_indices in tree.search(queries, np.zeros(len(queries), int))
        for query in query_indices.tolist()
        for member in tree.leaves[leaf].tolist()
    }
    assert all((query, 100 * query) in candidate_pairs for query in range(len(queries)))
    assert len(candidate_pairs) < 0.05 * len(points) * len(queries)


@pytest.mark.parametrize(
    ("step", "edges", "lowest"),
    [
        (_large_star, ["id AS node", "-1L AS root"], -1),
        (_small_star, ["9000L AS node", "id AS root"], 0),
    ],
)
def test_high_degree_node_does_not_skew_partitions(spark, step, edges, lowest):
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with force_large_table_paths(spark, max_group_rows=50), settings(
        spark, shuffle_conf
    ):
        result_pdf = (
            step(spark.range(4000).selectExpr(*edges))
            .withColumn("task", spark_partition_id())
            .toPandas()
        )
    assert (result_pdf.node.nunique(), set(result_pdf.root)) == (4000, {lowest})
    assert result_pdf.task.value_counts().max() < 4000 / 3


def test_dense_cluster_with_outliers_yields_exact_components_from_few_pairs(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    flip_masks = [
        np.uint64(1) << rng.integers(0, 20, (4000, n_bits), np.uint64) * 3
        for n_bits in (3, 4)
    ]
    flip_masks.append(np.uint64(1) << rng.integers(0, 64, (1500, 7), np.uint64))
    points = np.unique(
        np.concatenate([np.bitwise_xor.reduce(bits, axis=1) for bits in flip_masks])
    )
    adjacency = np.bitwise_count(points[:, None] ^ points) <= 4
    expected = np.arange(len(points), dtype=np.int16)
    while not np.array_equal(
        min_labels := np.where(adjacency, expected, len(points)).min(axis=1), expected
    ):
        expected = min_labels

    original_compare = _Shard._compare
    pair_counts = []
    monkeypatch.setattr(
        _Shard,
        "_compare",
        lambda *args: pair_counts.append(original_compare(*args)) or pair_counts[-1],
    )
    shard = _Shard(points, build_covering_metrics(4)[0][-1:])
    shard.link(points, shard.tree.homes(points))
    np.testing.assert_array_equal(shard.sets.roots(np.arange(len(points))), expected)
    assert len(set(expected)) > 100
    assert sum(pair_counts) < np.triu(adjacency).sum() / 2
