"""Store a corpus as a folder of bit-packed token files in document order.

Each task attempt writes its own file. The manifest is written last and lists only the files from successful
attempts, so executor loss and speculative execution cannot duplicate or drop a document.
"""

import uuid
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from wearcast.llm.arrays import iter_batch_ranges, to_binary_column
from wearcast.llm.bpe import TOKEN_DTYPE, Vocabulary
from wearcast.llm.columns import sanitize_text
from wearcast.llm.runtime import prepare_workers, task_count
from wearcast.llm.token_format import TokenFile, bit_width, write_file
from wearcast.sources.storage import Location

_MANIFEST_FILE = "manifest.json"


def write_tokens(
    documents: DataFrame,
    folder: Location,
    vocabulary: Vocabulary,
    end_id: int,
    documents_per_file: int = 100_000,
    block_ids: int = 65_536,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize all documents and write them to a new ``folder`` in ascending order of their integer ids.

    Null or empty text is encoded as just ``end_id``. Null ids sort last. Rows with duplicate ids are all written,
    ordered by text hash. Other columns are ignored, and empty input produces no token files.
    """
    spark = documents.sparkSession
    if (folder / _MANIFEST_FILE).exists():
        raise FileExistsError(f"{folder} already holds token files")
    prepare_workers(spark)
    vocab_bc = spark.sparkContext.broadcast(vocabulary)
    uri = folder.uri()
    bits = bit_width(max(vocabulary.size, end_id + 1))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        name = (
            f"tokens-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex[:12]}.bin"
        )
        fs, path = FileSystem.from_uri(uri)
        fs.create_dir(path)
        encoded = (
            (b["doc_id"], *vocab_bc.value.encode(b["text"], end_id))
            for b in chain([first], batches)
        )
        with fs.open_output_stream(f"{path}/{name}") as stream:
            n_documents, n_tokens = write_file(stream, encoded, bits, block_ids)
        yield pa.record_batch(
            {"name": [name], "n_documents": [n_documents], "n_tokens": [n_tokens]}
        )

    texts = documents.select(
        col(id_col).cast("long").alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    # Break ties on the source partition id, so heavily duplicated rows can span several files.
    sorted_texts = (
        texts.withColumn("origin", spark_partition_id())
        .repartitionByRange(
            task_count(spark, texts.count(), documents_per_file), *sort_keys, "origin"
        )
        .sortWithinPartitions(*sort_keys)
    )
    # Collects only one row per file.
    files = sorted(
        sorted_texts.mapInArrow(
            write_partition, "name string, n_documents long, n_tokens long"
        ).collect()
    )
    starts = accumulate((file.n_tokens for file in files), initial=0)
    entries = [
        file.asDict() | {"start": start}
        for file, start in zip(files, starts, strict=False)
    ]
    (folder / _MANIFEST_FILE).write_json(
        {"bits": bits, "end_id": end_id, "files": entries}
    )


def read_tokens(folder: Location, ids_per_batch: int = 2**20) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``."""
    prepare_workers(folder.spark)
    uri, files = folder.uri(), _read_manifest(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (
            files[index] for batch in batches for index in batch["id"].to_pylist()
        ):
            with _open_input_file(uri, entry["name"]) as stream:
                reader = TokenFile(stream)
                for start_doc, stop_doc in iter_batch_ranges(
                    reader.bounds, ids_per_batch
                ):
                    offsets = reader.bounds[start_doc : stop_doc + 1]
                    yield pa.record_batch(
                        {
                            "doc_id": reader.doc_ids[start_doc:stop_doc],
                            "start": entry["start"] + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "token_ids": to_binary_column(
                                reader.ids(offsets[0], offsets[-1]),
                                offsets - offsets[0],
                            ),
                        }
                    )

    file_indices = folder.spark.range(len(files), numPartitions=max(len(files), 1))
    return file_indices.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, token_ids binary"
    )


def read_token_range(folder: Location, start: int, stop: int) -> np.ndarray:
    """Return the token ids at global positions ``[start, stop)``, reading only the blocks that contain them."""
    chunks = [np.empty(0, TOKEN_DTYPE)]
    for entry in _read_manifest(folder):
        local_start = max(start - entry["start"], 0)
        local_stop = min(stop - entry["start"], entry["n_tokens"])
        if local_start < local_stop:
            with _open_input_file(folder.uri(), entry["name"]) as stream:
                chunks.append(TokenFile(stream).ids(local_start, local_stop))
    return np.concatenate(chunks)


def _read_manifest(folder: Location) -> list[dict]:
    return (folder / _MANIFEST_FILE).read_json("token manifest")["files"]


def _open_input_file(uri: str, name: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(uri)
    return fs.open_input_file(f"{path}/{name}")
