"""Near-duplicate detection using SimHash fingerprints (Charikar, STOC 2002) and vantage-point trees.

Fingerprints are deduplicated first, then partitioned into shards by the top levels of each tree. A fingerprint is
indexed in its home shard and probes any later shards whose boundary it overlaps. Each shard builds the rest of its
tree, compares full fingerprints in the leaves and emits only a spanning forest of the matching pairs, so a dense
cluster never emits all its pairs. Already connected pairs are skipped, which also avoids most of the comparisons.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, pmod, struct, xxhash64

from wearcast.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from wearcast.llm.columns import row_identity_keys, unique_column_name, sanitize_text
from wearcast.llm.components import DisjointSets, find_component_roots
from wearcast.llm.runtime import prepare_workers, materialize, task_count
from wearcast.llm.vantage_tree import HammingMetric, VantageTree, build_covering_metrics
from wearcast.llm.words import WordBatch
from wearcast.operators.joins import salted_join
from wearcast.operators.ordering import top_n_per_group
from wearcast.sources.storage import get_checkpoint_dir

# Fingerprints sampled per shard to choose shard boundaries. This affects load balancing only, never the result.
_SAMPLE_PER_SHARD = 32
_LEAF_SIZE = 256
_QUERIES_PER_TILE = 512
# Queries probe a leaf in batches of increasing size, so edges found early let later batches skip most comparisons.
_INITIAL_BATCH_SIZE = 64
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def compute_fingerprints(texts: pa.Array, shingle_words: int, seed: int) -> np.ndarray:
    """Compute each text's SimHash: the bits set in over half of its XXH64 shingle hashes, after ASCII lowercasing."""
    words = WordBatch(texts)
    joined, offsets = words.spaced()
    joined = joined.lower()
    counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    word_starts = concat_ranges(words.bounds[:-1], counts)
    text_idx = parent_indices(counts)
    byte_starts = offsets[word_starts]
    byte_ends = (
        offsets[np.minimum(word_starts + shingle_words, words.bounds[text_idx + 1])] - 1
    )
    shingles = map(joined.__getitem__, map(slice, byte_starts.data, byte_ends.data))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8", len(word_starts)
    )

    result = np.zeros((len(counts), 8), np.uint8)
    for byte_idx, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        bit_counts = (
            np.bincount(text_idx * 256 + values, minlength=256 * len(counts)).reshape(
                -1, 256
            )
            @ _BYTE_TO_BITS
        )
        result[:, byte_idx] = np.packbits(
            2 * bit_counts > counts[:, None], axis=1, bitorder="little"
        )[:, 0]
    return result.view("<i8").ravel()


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    seed: int = 42,
    shard_size: int = 1_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id in the group),
    ``text_key`` (a hash of the text) and ``is_first``, which flags the group's smallest id, with ties broken by
    the smallest ``text_key``. Other columns are ignored.

    A text shorter than ``shingle_words`` is a single shingle. Null or empty text has fingerprint zero and is matched
    like any other. Null ids sort last, so ``component_id`` is null only if every id in the group is null.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    work_dir = get_checkpoint_dir(spark).new_folder("simhash")

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(compute_fingerprints(texts, shingle_words, seed))

    _, text_key = row_identity_keys(id_col, text_col)
    fingerprints = documents.select(
        id_col, fingerprint_udf(sanitize_text(text_col)), text_key
    )
    fingerprints = materialize(
        fingerprints.toDF("doc_id", "fingerprint", "text_key"), "fingerprints", work_dir
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(_dedup_sort_key()).alias("first")
        ),
        "distinct",
        work_dir,
    )

    roots = find_component_roots(
        find_near_duplicate_edges(
            distinct.select("fingerprint"), max_distance, shard_size
        ),
        work_dir,
    )
    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint")),
        "rooted",
        work_dir,
    )
    groups = salted_join(
        with_roots.drop("first"),
        with_roots.groupBy("root").agg(F.min("first").alias("first")),
        ["root"],
    )
    return salted_join(fingerprints, groups.drop("root"), ["fingerprint"]).select(
        "doc_id",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        "text_key",
        (_dedup_sort_key() == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Keep only the first row of each :func:`group_near_duplicates` group, preserving all columns."""
    groups = group_near_duplicates(
        documents, id_col=id_col, text_col=text_col, **options
    )
    join_keys = [unique_column_name(documents, name) for name in ("id_key", "text_key")]
    canonical_keys = (
        groups.filter("is_first")
        .select(xxhash64("doc_id"), "text_key")
        .toDF(*join_keys)
        .distinct()
    )
    rank_col = unique_column_name(documents, "place")
    keyed = documents.withColumns(
        dict(zip(join_keys, row_identity_keys(id_col, text_col), strict=True))
    )
    # Order rows with the same id and text by their remaining columns, so the result is deterministic.
    tiebreaker = struct(
        lit(0),
        *(documents[f"`{name}`"] for name in documents.columns if name != text_col),
    )
    deduplicated = top_n_per_group(
        keyed, join_keys, [tiebreaker.cast("string")], 1, rank_col
    )
    return deduplicated.join(canonical_keys, join_keys, "left_semi").drop(
        rank_col, *join_keys
    )


def find_near_duplicate_edges(
    points: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) between the distinct fingerprints in ``points``.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    spark = points.sparkSession
    n_points = points.count()
    tree_metrics = build_covering_metrics(max_distance)
    sample_size = (
        task_count(spark, n_points * len(tree_metrics), shard_size)
        * _SAMPLE_PER_SHARD
        // len(tree_metrics)
    )
    sample_df = points.filter(
        pmod(xxhash64("fingerprint"), lit(max(n_points, 1))) < sample_size
    ).limit(2 * sample_size)
    sample = np.sort(_extract_fingerprints(sample_df.toArrow()))
    # Leaves end up 50-100% full, so the leaf size is scaled up to compensate.
    routing_trees = [
        VantageTree(sample, _SAMPLE_PER_SHARD * 3 // 2, metrics)
        for metrics in tree_metrics
    ]
    shard_offsets = lengths_to_offsets([len(tree.leaves) for tree in routing_trees])
    broadcast_trees = spark.sparkContext.broadcast(routing_trees)

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree_idx, tree in enumerate(broadcast_trees.value):
                home_leaves = tree.homes(_extract_fingerprints(batch))
                leaves, rows_per_leaf = zip(
                    *tree.search(_extract_fingerprints(batch), home_leaves), strict=True
                )
                leaf_idx = np.repeat(leaves, [len(rows) for rows in rows_per_leaf])
                row_idx = np.concatenate(rows_per_leaf)
                yield pa.record_batch(
                    {
                        "fingerprint": batch["fingerprint"].take(row_idx),
                        "tree": np.full(len(row_idx), tree_idx, np.int8),
                        "shard": (shard_offsets[tree_idx] + leaf_idx).astype(np.int32),
                        "visits": leaf_idx != home_leaves[row_idx],
                    }
                )

    return (
        points.mapInArrow(
            route_to_shards, "fingerprint long, tree tinyint, shard int, visits boolean"
        )
        .repartitionById(int(shard_offsets[-1]), "shard")
        .sortWithinPartitions("visits", "fingerprint")
        .mapInArrow(
            lambda batches: _find_shard_edges(batches, max_distance), "a long, b long"
        )
    )


def _find_shard_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Index the shard's own fingerprints, which sort first, then stream probes from other shards against them."""
    buffered_batches = []
    for batch in batches:
        buffered_batches.append(batch)
        if batch["visits"].true_count:
            break
    if not buffered_batches:
        return
    rows = pa.concat_batches(buffered_batches)
    is_probe = rows["visits"].to_numpy(zero_copy_only=False)
    if is_probe.all():
        return
    shard = _Shard(
        _extract_fingerprints(rows)[~is_probe],
        build_covering_metrics(max_distance)[rows["tree"][0].as_py()],
    )
    indexed_points = shard.residents
    shard.link(indexed_points, shard.tree.homes(indexed_points))
    for probes in chain(
        [_extract_fingerprints(rows)[is_probe]], map(_extract_fingerprints, batches)
    ):
        anchors = shard.link(probes, np.zeros(len(probes), np.int32))
        yield _build_edge_batch(
            probes[anchors >= 0], indexed_points[anchors[anchors >= 0]]
        )
    yield _build_edge_batch(
        indexed_points, indexed_points[shard.sets.roots(np.arange(len(indexed_points)))]
    )


class _Shard:
    """A vantage-point tree over one shard's fingerprints, with a union-find of the components found so far."""

    def __init__(self, points: np.ndarray, metrics: Sequence[HammingMetric]):
        self.residents = points
        self._max_distance = metrics[-1].reach
        self.tree = VantageTree(points, _LEAF_SIZE, metrics)
        self.sets = DisjointSets(len(points))

    def link(self, queries: np.ndarray, start_leaves: np.ndarray) -> np.ndarray:
        """Union the indexed points matching each query. Return the index of one match per query (its anchor), or -1."""
        anchors = np.full(len(queries), -1)
        for leaf, pending in self.tree.search(queries, start_leaves):
            members = self.tree.leaves[leaf]
            batch_size = _INITIAL_BATCH_SIZE
            n_matches = 0
            while len(pending):
                batch = pending[:batch_size]
                pending = pending[batch_size:]
                batch_size = 8 * batch_size
                if n_matches:
                    # Queries already connected to the leaf's largest component only need to check members outside it.
                    roots = self.sets.roots(members)
                    unique_roots, sizes = np.unique(roots, return_counts=True)
                    largest_root = unique_roots[sizes.argmax()]
                    in_largest = (anchors[batch] >= 0) & (
                        self.sets.roots(anchors[batch]) == largest_root
                    )
                    self._compare(
                        queries,
                        batch[in_largest],
                        members[roots != largest_root],
                        anchors,
                    )
                    batch = batch[~in_largest]
                n_matches += self._compare(queries, batch, members, anchors)
        return anchors

    def _compare(
        self,
        queries: np.ndarray,
        query_rows: np.ndarray,
        members: np.ndarray,
        anchors: np.ndarray,
    ) -> int:
        """Link the queries at ``query_rows`` to their matches in ``members`` and return the number of matching pairs."""
        n_matches, points = 0, self.residents[members]
        for start in range(
            0, len(query_rows) if len(members) else 0, _QUERIES_PER_TILE
        ):
            tile = query_rows[start : start + _QUERIES_PER_TILE]
            matches = np.flatnonzero(
                np.bitwise_count(queries[tile, None] ^ points) <= self._max_distance
            )
            if len(matches):
                query_idx = tile[matches // len(members)]
                point_idx = members[matches % len(members)]
                anchors[query_idx] = np.where(
                    anchors[query_idx] < 0, point_idx, anchors[query_idx]
                )
                self.sets.join(anchors[query_idx], point_idx)
                n_matches += len(matches)
        return n_matches


def _extract_fingerprints(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _build_edge_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"a": a[a != b].view(np.int64), "b": b[a != b].view(np.int64)}
    )


def _dedup_sort_key() -> Column:
    return struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", "text_key")
