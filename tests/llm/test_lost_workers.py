"""Fault tolerance tests: results must not change when a worker and its shuffle files are lost in every stage."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

from tests.helpers import settings
from tests.llm.corpus import sort_rows
from wearcast.llm import jobs, steps
from wearcast.llm.bpe import Vocabulary
from wearcast.llm.packing import pack_documents


@contextmanager
def losing_workers(spark: SparkSession) -> Iterator[set[int]]:
    """Simulate losing the only worker after each new shuffle's first map output. Yield the affected shuffle ids."""
    scala_sc = spark.sparkContext._jsc.sc()
    failed_shuffle_ids = set()
    stop_event = Event()
    tracker = scala_sc.env().mapOutputTracker()
    host = scala_sc.env().blockManager().blockManagerId().host()
    baseline_shuffle_id = scala_sc.newShuffleId()

    def inject_worker_failures() -> None:
        while not stop_event.wait(0.01):
            for shuffle_id in (
                set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))
                - failed_shuffle_ids
            ):
                if shuffle_id > baseline_shuffle_id and tracker.getNumAvailableOutputs(
                    shuffle_id
                ):
                    failed_shuffle_ids.add(shuffle_id)
                    scala_sc.dagScheduler().workerRemoved(
                        "worker", host, "a loss made up for the test"
                    )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_failures)
        try:
            yield failed_shuffle_ids
        finally:
            stop_event.set()
        future.result()


def pack_in_small_groups(spark, data_dir):
    """Pack a skewed corpus in which a third of the rows share one id, to trigger salting."""
    skewed_df = steps.read_corpus_table(spark, data_dir).selectExpr(
        "if(doc_id % 3 = 0, 0, doc_id) AS doc_id", "text"
    )
    return pack_documents(
        skewed_df,
        Vocabulary.load(steps.WORD_TOKENIZER),
        steps.END_ID,
        documents_per_group=20,
    )


@pytest.mark.parametrize(
    "job",
    [
        pack_in_small_groups,
        jobs.substring_dedup,
        jobs.bit_packed_tokens,
        jobs.simhash_groups,
        jobs.exact_top_k,
    ],
)
def test_results_are_unchanged_after_worker_loss(spark, tiny_data, job):
    expected = sort_rows(job(spark, tiny_data).collect())
    # Use more tasks than cores so that some read their input before the worker is lost and others after.
    two_wave_conf = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism + 3,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, two_wave_conf), losing_workers(spark) as failed_shuffle_ids:
        actual = sort_rows(job(spark, tiny_data).collect())
    assert failed_shuffle_ids
    assert actual == expected
