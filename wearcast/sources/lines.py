"""Read raw text files as rows of ``line_id``, ``dataset`` and ``line_text``.

A *dataset* is a set of files delivered together, at most one of each kind. The data directory stores
each kind as either text files or a Parquet table of lines; the format is transparent to jobs.
"""

import re
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from wearcast.functions.numbers import is_blank
from wearcast.operators.joins import skew_safe_join
from wearcast.schema import LINES_SCHEMA
from wearcast.session import create_small_dataframe, with_fixed_partitions
from wearcast.sources.storage import Location
from wearcast.sources.tables import (
    file_stream_reader,
    read_table,
    stream_table,
    table_location,
)


@dataclass(frozen=True)
class FileKind:
    """The table name and glob patterns used to locate one kind of input file."""

    description: str
    table: str
    patterns: tuple[str, ...]


TRAIN = FileKind("training files", "train_lines", ("train_*.{txt,txt.gz}",))
TEST = FileKind("test files", "test_lines", ("test_*.{txt,txt.gz}",))
TRUTH = FileKind("truth files", "rul_lines", ("RUL_*.{txt,txt.gz}",))
PREDICTIONS = FileKind(
    "prediction files",
    "prediction_lines",
    ("predictions_*.{csv,csv.gz}", "predictions/dataset=*/*.csv"),
)

# line_id = zero-based index among the files read * LINES_PER_FILE + line number.
LINES_PER_FILE = 10**12


def has_input_files(
    spark: SparkSession, data_dir: str, kind: FileKind, dataset: str | None = None
) -> bool:
    """Return whether ``data_dir`` contains any file of the given kind."""
    return table_location(spark, data_dir, kind.table).exists() or bool(
        _find_matching_globs(spark, data_dir, kind, dataset)
    )


def read_lines(
    spark: SparkSession, data_dir: str, kind: FileKind, dataset: str | None = None
) -> DataFrame:
    """Read all lines from files of the given kind, optionally filtered to one ``dataset``.

    ``line_id`` is unique, increases with position in the file, and is independent of file splits.
    """
    if table_location(spark, data_dir, kind.table).exists():
        lines_df = read_table(spark, data_dir, kind.table)
    else:
        lines_df = with_line_ids(
            _with_file_metadata(
                spark.read.text(_require_matching_globs(spark, data_dir, kind, dataset))
            )
        )
    return lines_df if dataset is None else lines_df.filter(col("dataset") == dataset)


def read_lines_or_empty(
    spark: SparkSession, data_dir: str, kind: FileKind, dataset: str | None = None
) -> DataFrame:
    """Like :func:`read_lines`, but return an empty DataFrame if no files match."""
    if not has_input_files(spark, data_dir, kind, dataset):
        return create_small_dataframe(spark, [], LINES_SCHEMA)
    return read_lines(spark, data_dir, kind, dataset)


def stream_lines(
    spark: SparkSession,
    data_dir: str,
    kind: FileKind,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream lines from files of the given kind. Pass each micro-batch through :func:`with_line_ids`."""
    if table_location(spark, data_dir, kind.table).exists():
        return stream_table(spark, data_dir, kind.table, files_per_batch)
    return _with_file_metadata(
        file_stream_reader(spark, files_per_batch).text(
            _require_matching_globs(spark, data_dir, kind)[0]
        )
    )


def with_line_ids(lines_df: DataFrame, file_step: int = LINES_PER_FILE) -> DataFrame:
    """Add ``line_id`` to lines read from text files. Lines read from a table already have one.

    A first pass counts the lines in each split so that tasks can assign IDs without a shuffle.
    With ``file_step=0``, the IDs are per-file line numbers, independent of the other files.
    """
    if "line_id" in lines_df.columns:
        return lines_df
    indexed_df = with_fixed_partitions(lines_df).withColumn(
        "counter", monotonically_increasing_id()
    )
    # Safe to collect: one row per split, comparable to the file listing already on the driver.
    splits = sorted(
        indexed_df.groupBy("file", "split_start")
        .agg(count("*"), F.max("counter"))
        .collect()
    )
    offsets = []
    for file_index, (_, file_splits) in enumerate(
        groupby(splits, lambda split: split.file)
    ):
        last_id = file_index * file_step
        for file, start, n_lines, last_counter in file_splits:
            last_id += n_lines
            offsets.append((file, start, last_id - last_counter))
    offsets_df = create_small_dataframe(
        lines_df.sparkSession, offsets, "file string, split_start bigint, shift bigint"
    )
    joined_df = skew_safe_join(
        indexed_df,
        offsets_df.selectExpr("*", f"{_dataset_from_path_sql('file')} AS dataset"),
        ["file", "split_start"],
    )
    return joined_df.selectExpr("counter + shift AS line_id", "dataset", "line_text")


def drop_blank_lines(lines_df: DataFrame) -> DataFrame:
    """Drop lines that are empty or contain only spaces and tabs."""
    return lines_df.filter(f"NOT ({is_blank('line_text')})")


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def _dataset_from_path_sql(path_expr: str) -> str:
    """Build SQL to extract the dataset from a ``kind_NAME.txt`` filename or ``dataset=NAME`` partition directory."""
    filename = f"substring_index({path_expr}, '/', -1)"
    from_filename = _url_decode_sql(
        rf"regexp_extract({filename}, r'^[^_]+_(.*)\.(?:txt|csv)')"
    )
    # Partition directory names are escaped twice: by the writer, and again as a URI.
    from_partition = _url_decode_sql(
        _url_decode_sql(f"regexp_extract({path_expr}, '/dataset=([^/]+)/[^/]+$')")
    )
    return f"if(startswith({filename}, 'part-'), {from_partition}, {from_filename})"


def _url_decode_sql(expr: str) -> str:
    return f"url_decode(replace({expr}, '+', '%2B'))"


def _require_matching_globs(
    spark: SparkSession, data_dir: str, kind: FileKind, dataset: str | None = None
) -> list[str]:
    patterns = _find_matching_globs(spark, data_dir, kind, dataset)
    if not patterns:
        expected = " or ".join(
            [f"{kind.table}.parquet", *_build_glob_patterns(kind, dataset)]
        )
        raise FileNotFoundError(
            f"Missing {kind.description}: no {expected} in {data_dir}"
        )
    return patterns


def _find_matching_globs(
    spark: SparkSession, data_dir: str, kind: FileKind, dataset: str | None
) -> list[str]:
    candidates = [
        Location(spark, data_dir) / pattern
        for pattern in _build_glob_patterns(kind, dataset)
    ]
    return [candidate.path for candidate in candidates if candidate.has_matches()]


def _build_glob_patterns(kind: FileKind, dataset: str | None) -> list[str]:
    """Build glob patterns for a dataset, using wildcards for characters that may be escaped in paths."""
    dataset_glob = "*" if dataset is None else re.sub(r"[^A-Za-z0-9_-]+", "*", dataset)
    return [pattern.replace("*", dataset_glob, 1) for pattern in kind.patterns]
