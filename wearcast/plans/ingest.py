"""Jobs that parse raw text files into typed tables and validate the input data.

Each job reads all datasets in the data directory, or only the one specified by ``dataset``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr, lit

from wearcast.functions.numbers import is_blank
from wearcast.operators.distributions import summarize_counts
from wearcast.operators.groups import Aggregate, OrderedGroups
from wearcast.operators.joins import skew_safe_join
from wearcast.operators.ordering import top_n_per_group
from wearcast.operators.readings import HAS_KEY, Readings
from wearcast.schema import CHANNELS
from wearcast.session import run_concurrently
from wearcast.sources.lines import (
    PREDICTIONS,
    TEST,
    TRAIN,
    TRUTH,
    drop_blank_lines,
    read_lines,
    read_lines_or_empty,
)
from wearcast.sources.outputs import Outputs
from wearcast.sources.prediction_files import PredictionFiles
from wearcast.sources.reading_files import count_field_values, parse_lines, parse_tokens
from wearcast.sources.storage import checkpoint
from wearcast.sources.truth_files import parse_truth


def explore_training_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset: str | None = None,
) -> DataFrame:
    """Profile training files with an unknown number of columns, reporting shape and column statistics.

    Returns one row per dataset and field with at least one numeric value; empty columns are dropped.
    Each file's first five rows are written to ``first_rows``.
    """
    lines = read_lines(spark, data_dir, TRAIN, dataset)
    outputs = Outputs.of(spark, output_dir, "explore_training_files")
    preview_df = top_n_per_group(
        drop_blank_lines(lines), ["dataset"], ["line_id"], 5, "row_no"
    ).selectExpr("dataset", "row_no", "split(line_text, ' ') AS fields")
    value_counts_df, _ = run_concurrently(
        spark,
        [
            lambda: checkpoint(count_field_values(lines)),
            lambda: outputs.table("first_rows", preview_df),
        ],
    )
    # Every line has a field 0, so the count for that field equals the line count.
    shapes_df = value_counts_df.groupBy("dataset").agg(
        expr("sum(if(field_no = 0, weight, 0)) AS n_rows"),
        expr("int(count(DISTINCT if(value IS NULL, null, field_no))) AS n_columns"),
    )
    field_stats_df = summarize_counts(value_counts_df, ["dataset", "field_no"])
    stat_cols = field_stats_df.drop("dataset", "field_no").columns
    return field_stats_df.join(shapes_df, "dataset").select(
        "dataset", "field_no", "n_rows", "n_columns", *stat_cols
    )


def ingest_reading_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dataset: str | None = None,
) -> DataFrame:
    """Load training and test files into typed tables, assigning a status to every line.

    A line is ``blank``, has a ``bad_key``, is ``superseded`` by a later line for the same unit and
    cycle, or is ``accepted``. The ``readings`` output is partitioned by status and kind:
    ``status=accepted`` contains the two typed tables, and ``status=bad_key`` contains quarantined
    lines with their raw text. A rerun overwrites the output.
    """
    readings = _union_train_test_readings(
        read_lines(spark, data_dir, TRAIN, dataset),
        read_lines(spark, data_dir, TEST, dataset),
    )
    versions = OrderedGroups.of(readings.keyed(), [*readings.unit, "cycle"], "line_id")
    keyed_df = (
        versions.with_windows(totals=[Aggregate("last_line", "max", "line_id")])
        .rows()
        .withColumn("status", expr("if(line_id < last_line, 'superseded', 'accepted')"))
    )
    missing_key_df = readings.rows.filter(f"NOT {HAS_KEY}").selectExpr(
        "*",
        f"if({is_blank('line_text')}, 'blank', 'bad_key') AS status",
        "if(status = 'bad_key', line_text, null) AS rejected_text",
    )
    classified_df = keyed_df.unionByName(missing_key_df, allowMissingColumns=True)
    columns = ["kind", "line_id", "dataset", "status", "unit_id", "cycle", *CHANNELS]
    cleaned_df = readings.clean(classified_df).select(*columns, "rejected_text")
    outputs = Outputs.of(spark, output_dir, "ingest_reading_files")
    return outputs.table(
        "readings", cleaned_df, partition_by=["status", "kind"]
    ).select(*columns)


def load_whitespace_readings(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    """Read training files leniently, treating consecutive spaces and tabs as a single delimiter."""
    return parse_tokens(read_lines(spark, data_dir, TRAIN, dataset))


def load_truth_files(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    """Read each unit's true remaining useful life from ground truth files, deriving unit IDs from line order."""
    return parse_truth(read_lines(spark, data_dir, TRUTH, dataset))


def load_prediction_files(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    """Read prediction files with differing headers into one typed table, with a status per line."""
    files = PredictionFiles.parse(read_lines(spark, data_dir, PREDICTIONS, dataset))
    return files.rows.select(
        "line_id", "dataset", "unit_id", "cycle", "predicted_rul", "status"
    )


def check_dataset_files(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    """Check whether each dataset is ready for training, scoring and evaluation, and report what is missing.

    ``n_shared_channels`` counts the channels with a non-null value in both the training and test files.
    ``n_uncovered`` counts the test units with no matching line in the ground truth file.
    """
    train_lines, test_lines, truth_lines = (
        read_lines_or_empty(spark, data_dir, kind, dataset)
        for kind in (TRAIN, TEST, TRUTH)
    )
    readings = _union_train_test_readings(train_lines, test_lines)
    # Bitmask with one bit set per non-null channel.
    non_null_mask = " + ".join(
        f"if({channel} IS NULL, 0L, {1 << bit}L)"
        for bit, channel in enumerate(CHANNELS)
    )
    units_df = readings.histories().summarize(
        lambda df: df.groupBy(*readings.unit).agg(
            expr(f"bit_or({non_null_mask}) AS filled")
        )
    )
    datasets_df = checkpoint(
        truth_lines.selectExpr("dataset", f"NOT ({is_blank('line_text')}) AS is_truth")
        .unionByName(readings.rows.selectExpr("dataset", "false AS is_truth"))
        .groupBy("dataset")
        .agg(count_if("is_truth").alias("n_truth"))
    )
    shared_mask = "bit_or(filled) FILTER (WHERE kind = 'train') & bit_or(filled) FILTER (WHERE kind = 'test')"
    counts_df = (
        skew_safe_join(units_df, datasets_df, ["dataset"])
        .groupBy("dataset")
        .agg(
            expr("count_if(kind = 'train') AS n_train_units"),
            expr("count_if(kind = 'test') AS n_test_units"),
            expr(f"bit_count({shared_mask}) AS n_shared_channels"),
            expr(
                "count_if(kind = 'test' AND unit_id NOT BETWEEN 1 AND n_truth) AS n_uncovered"
            ),
        )
    )
    status_expr = """CASE
        WHEN n_train_units = 0 THEN 'no_train'
        WHEN n_test_units = 0 THEN 'no_test'
        WHEN n_shared_channels = 0 THEN 'no_shared_channel'
        WHEN n_truth = 0 THEN 'no_truth'
        WHEN n_uncovered > 0 THEN 'partial_truth'
        ELSE 'ready'
    END AS status"""
    count_cols = [
        "n_train_units",
        "n_test_units",
        "n_shared_channels",
        "n_truth",
        "n_uncovered",
    ]
    return (
        datasets_df.join(counts_df, "dataset", "left")
        .fillna(0, count_cols)
        .selectExpr("dataset", *count_cols, status_expr)
    )


def _union_train_test_readings(
    train_lines: DataFrame, test_lines: DataFrame
) -> Readings:
    """Union and parse training and test lines, adding ``kind`` to the key to distinguish their units."""
    lines = train_lines.withColumn("kind", lit("train")).unionByName(
        test_lines.withColumn("kind", lit("test"))
    )
    return parse_lines(lines, file_key=("kind", "dataset"))
