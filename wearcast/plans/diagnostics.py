"""Jobs that measure prediction files against truth files and explain what they find."""

import logging
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from wearcast.functions.metrics import residual
from wearcast.models.scoring import TOP_FEATURES, top_features
from wearcast.models.training_set import EmptyTrainingSetError
from wearcast.models.trees import Forest
from wearcast.operators.evaluation import (
    compute_accuracy,
    compute_histogram,
    join_latest_with_truth,
    summarize_residuals,
)
from wearcast.operators.groups import add_group_row_number
from wearcast.operators.readings import Readings
from wearcast.plans.model_steps import load_or_train_models
from wearcast.schema import CHANNELS
from wearcast.session import run_concurrently, create_small_dataframe
from wearcast.sources.lines import PREDICTIONS, TRAIN, TRUTH, read_lines
from wearcast.sources.outputs import Outputs
from wearcast.sources.prediction_files import PredictionFiles
from wearcast.sources.reading_files import parse_lines, parse_tokens
from wearcast.sources.storage import checkpoint
from wearcast.sources.truth_files import parse_truth, truth_values


def evaluate_prediction_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    predictions_dir: str | None = None,
    dataset: str | None = None,
) -> DataFrame:
    """Compute last-cycle RMSE and R-squared per dataset for units with a prediction and ground truth.

    Prediction files are read from ``predictions_dir``, which defaults to ``data_dir``. Writes the
    evaluated units to ``actual_vs_predicted``, and invalid input to ``rejected_files`` and
    ``rejected_lines``. A prediction file's own ``RUL`` column is never used as ground truth.
    """
    files, truth_df = _parse_predictions_and_truth(
        spark, data_dir, predictions_dir, dataset
    )
    outputs = Outputs.of(spark, output_dir, "evaluate_prediction_files")
    evaluated_df, _, _ = run_concurrently(
        spark,
        [
            lambda: outputs.table(
                "actual_vs_predicted", _join_predictions_with_truth(files, truth_df)
            ),
            lambda: outputs.table("rejected_files", files.rejected_files()),
            lambda: outputs.table("rejected_lines", files.rejected_lines()),
        ],
    )
    return compute_accuracy(evaluated_df, ["dataset"])


def pair_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join predictions to ground truth by line position, for files with unreliable unit IDs.

    Extra lines in the longer file are dropped. Unparseable values become null and keep their position.
    """
    files, truth_df = _parse_predictions_and_truth(spark, data_dir)
    predictions_df = files.rows.filter("estimate_field IS NOT NULL").selectExpr(
        "dataset", "line_id", "unit_id AS stated_unit_id", "predicted_rul"
    )
    return (
        add_group_row_number(
            checkpoint(predictions_df), ["dataset"], "line_id", "place"
        )
        .join(truth_df.withColumnRenamed("unit_id", "place"), ["dataset", "place"])
        .select(
            "dataset",
            "place",
            "stated_unit_id",
            "true_rul",
            "predicted_rul",
            residual().alias("residual"),
        )
    )


def diagnose_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    predictions_dir: str | None = None,
    dataset: str | None = None,
) -> DataFrame:
    """Build a prediction diagnostics report with one ``figure`` per ``section`` and ``item``.

    ``residual``, ``histogram`` and ``metric`` summarize errors across all datasets; ``missing``
    counts missing values in the training files; ``range`` compares training labels with ground truth.
    Writes the evaluated units to ``actual_vs_predicted``, and the most important features of the
    forest in ``model_dir`` to ``top_features``. If ``model_dir`` is omitted, a forest is trained first;
    if the training files contain no readings, ``top_features`` is empty and a warning is logged.
    """
    train_lines = read_lines(spark, data_dir, TRAIN, dataset)
    files, truth_df = _parse_predictions_and_truth(
        spark, data_dir, predictions_dir, dataset
    )
    outputs = Outputs.of(spark, output_dir, "diagnose_predictions")
    evaluated_df = outputs.table(
        "actual_vs_predicted", _join_predictions_with_truth(files, truth_df)
    )
    readings = parse_lines(train_lines)
    # Training needs per-unit row counts and the report needs cycle spans, so compute both in one scan.
    units = (
        _summarize_training_units(readings)
        if model_dir
        else checkpoint(_summarize_training_units(readings))
    )
    outputs.table(
        "top_features",
        _top_forest_features(outputs, model_dir, replace(readings, unit_counts=units)),
    )
    sections = [
        *_error_sections(evaluated_df),
        _missing_values_section(train_lines),
        *_range_sections(units, read_lines(spark, data_dir, TRUTH, dataset)),
    ]
    return reduce(DataFrame.unionByName, sections)


def _summarize_training_units(readings: Readings) -> DataFrame:
    """Return the row count (``n_rows``) and cycle range (``span``) of each unit."""
    span = F.max("cycle") - F.min("cycle")
    return (
        readings.keyed()
        .groupBy(*readings.unit)
        .agg(count("*").alias("n_rows"), span.alias("span"))
    )


def _top_forest_features(
    outputs: Outputs, model_dir: str | None, readings: Readings
) -> DataFrame:
    try:
        store = load_or_train_models(
            outputs, model_dir, lambda: readings, {"forest": Forest()}
        )
    except EmptyTrainingSetError as exc:
        logging.getLogger(__name__).warning(
            "%s, so there is no forest and top_features is empty", exc
        )
        return create_small_dataframe(outputs.folder.spark, [], TOP_FEATURES)
    return top_features(store.load("forest"))


def _parse_predictions_and_truth(
    spark: SparkSession,
    data_dir: str,
    predictions_dir: str | None = None,
    dataset: str | None = None,
) -> tuple[PredictionFiles, DataFrame]:
    prediction_lines = read_lines(
        spark, predictions_dir or data_dir, PREDICTIONS, dataset
    )
    truth_lines = read_lines(spark, data_dir, TRUTH, dataset)
    return tuple(
        run_concurrently(
            spark,
            [
                lambda: PredictionFiles.parse(prediction_lines),
                lambda: parse_truth(truth_lines),
            ],
        )
    )


def _join_predictions_with_truth(
    files: PredictionFiles, truth_df: DataFrame
) -> DataFrame:
    return join_latest_with_truth(
        files.usable(), truth_df, ["dataset", "unit_id"], version="line_id"
    )


def _error_sections(evaluated_df: DataFrame) -> list[DataFrame]:
    residual_stats_df = summarize_residuals(evaluated_df).filter("n_units > 0")
    stat_exprs = [
        f"{stat}_residual AS {stat}" for stat in ("mean", "std", "min", "max")
    ]
    histogram_df = compute_histogram(
        evaluated_df.withColumn("section", lit("histogram")), ["section"], "residual"
    )
    return [
        _unpivot_section("residual", residual_stats_df.selectExpr(*stat_exprs)),
        histogram_df.selectExpr(
            "section", "string(bin) AS item", "double(n_units) AS figure"
        ),
        _unpivot_section(
            "metric", compute_accuracy(evaluated_df).filter("n_units > 0")
        ),
    ]


def _missing_values_section(train_lines: DataFrame) -> DataFrame:
    null_count_exprs = [
        f"count(*) - count({column}) AS {column}"
        for column in ("unit_id", "cycle", *CHANNELS)
    ]
    return _unpivot_section(
        "missing", parse_tokens(train_lines).selectExpr(*null_count_exprs)
    )


def _range_sections(units: DataFrame, truth_lines: DataFrame) -> list[DataFrame]:
    # A unit's labels range from 0 to its cycle span, so there is no need to label individual rows.
    truth_df = truth_values(truth_lines)
    return [
        _unpivot_section(
            "range", units.selectExpr("min(0) AS train_min", "max(span) AS train_max")
        ),
        _unpivot_section(
            "range",
            truth_df.selectExpr(
                "min(true_rul) AS test_min", "max(true_rul) AS test_max"
            ),
        ),
    ]


def _unpivot_section(name: str, metrics_df: DataFrame) -> DataFrame:
    """Unpivot a single-row DataFrame into a report section with one row per input column."""
    unpivoted_df = metrics_df.unpivot([], metrics_df.columns, "item", "figure")
    return unpivoted_df.select(
        lit(name).alias("section"), "item", col("figure").cast("double")
    )
