"""Batched exact top-k inner product search over a table of vectors."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    sequence,
    size,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from wearcast.llm.block_index import BlockIndex
from wearcast.llm.runtime import prepare_workers
from wearcast.operators.ordering import top_n_per_group

_QUERY_BATCH_SIZE = 1024


def quantize(vector: Column | str, scale: int = 64) -> Column:
    """Quantize each component to ``floor(scale * x)``; return null if any is null, non-finite or out of range."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    return when(
        forall(scaled, lambda x: F.abs(x) < 2.0**62),
        transform(scaled, lambda x: floor(x)),
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    block_size: int = 64,
    shard_size: int = 32_768,
    queries_per_task: int = 16_384,
    id_col: str = "vec_id",
    vector_col: str = "vector",
) -> DataFrame:
    """Return each query's top ``k`` integer inner products: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Candidates are range-partitioned by id into shards, and queries into batches. Each task searches one shard's
    block index for one batch, so neither side is broadcast, and emits at most ``k`` rows per query.

    Ties go to the smaller id, and a query never matches its own id. If there are fewer than ``k`` candidates, all
    are returned. Rows are deduplicated; different vectors with the same query id share one ranking. Shorter vectors
    are zero-padded. A row is dropped if its id, its vector or any component is null, or if its scores could
    overflow 64 bits. Other columns are ignored.
    """
    spark = candidates.sparkSession
    prepare_workers(spark)
    queries = _filter_valid_vectors(queries, id_col, vector_col)
    candidates = _filter_valid_vectors(candidates, id_col, vector_col)
    n_queries = queries.count()
    n_shards = max(1, math.ceil(candidates.count() / shard_size))
    batches_for_parallelism = min(
        spark.sparkContext.defaultParallelism / n_shards, n_queries / _QUERY_BATCH_SIZE
    )
    n_batches = math.ceil(max(1, batches_for_parallelism, n_queries / queries_per_task))

    def assign_tasks(
        df: DataFrame, is_query: bool, n_partitions: int, n_replicas: int
    ) -> DataFrame:
        partitioned = df.distinct().repartitionByRange(
            n_partitions, "id", xxhash64("vector")
        )
        replica_id = explode(sequence(lit(0), lit(n_replicas - 1)))
        replicated = partitioned.withColumn("part", spark_partition_id()).withColumn(
            "copy", replica_id
        )
        batch_col, shard_col = ("part", "copy") if is_query else ("copy", "part")
        task_id = (col(batch_col) * n_shards + col(shard_col)).cast("int")
        return replicated.select(
            "id", "vector", lit(is_query).alias("is_query"), task_id.alias("task")
        )

    shard_results = (
        assign_tasks(queries, True, n_batches, n_shards)
        .unionByName(assign_tasks(candidates, False, n_shards, n_batches))
        .repartitionById(n_batches * n_shards, "task")
        .mapInArrow(
            lambda batches: _search_shard(batches, k, block_size),
            "query_id long, vec_id long, score long",
        )
    )
    ranked = top_n_per_group(
        shard_results, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast("array<long>").alias("vector"),
    )
    squares = transform("vector", lambda x: coalesce(F.pow(x, 2), lit(math.inf)))
    in_range = coalesce(array_max(squares), lit(0.0)) * size("vector") < 2.0**62
    return df.filter(col("id").isNotNull() & col("vector").isNotNull() & in_range)


def _search_shard(
    batches: Iterator[pa.RecordBatch], k: int, block_size: int
) -> Iterator[pa.RecordBatch]:
    buffered_batches = list(batches)
    if not buffered_batches:
        return
    rows = pa.concat_batches(buffered_batches)
    ids = rows["id"].to_numpy()
    is_query = rows["is_query"].to_numpy(zero_copy_only=False)
    if is_query.all():
        return
    lengths = rows["vector"].value_lengths().to_numpy()
    vectors = np.zeros((len(ids), lengths.max()), np.int64)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = (
        rows["vector"].flatten().to_numpy()
    )
    index = BlockIndex(ids[~is_query], vectors[~is_query], block_size)
    query_rows = np.flatnonzero(is_query)
    for start in range(0, len(query_rows), _QUERY_BATCH_SIZE):
        batch_rows = query_rows[start : start + _QUERY_BATCH_SIZE]
        query_idx, candidate_idx, scores, _ = index.search(
            ids[batch_rows], vectors[batch_rows], k
        )
        yield pa.record_batch(
            {
                "query_id": ids[batch_rows][query_idx],
                "vec_id": index.ids[candidate_idx],
                "score": scores,
            }
        )
