"""Steps shared by the training and scoring jobs."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from wearcast.models.selection import Estimator, compare_models
from wearcast.models.store import ModelStore
from wearcast.models.training_set import training_set
from wearcast.operators.readings import Readings
from wearcast.schema import CHANNELS
from wearcast.sources.lines import TRAIN
from wearcast.sources.outputs import Outputs
from wearcast.sources.prediction_files import ESTIMATE_HEADER
from wearcast.sources.reading_files import load_readings
from wearcast.sources.storage import Location


def get_model_store(outputs: Outputs, model_dir: str | None) -> ModelStore:
    """Return the model store at ``model_dir``, defaulting to ``models`` under the output directory."""
    return ModelStore(
        Location(outputs.folder.spark, model_dir)
        if model_dir
        else outputs.folder / "models"
    )


def read_training_files(
    spark: SparkSession, data_dir: str, dataset: str | None, infer_channels: bool
) -> Readings:
    """Load training readings with the default channels, or all non-empty channels if ``infer_channels`` is set."""
    return load_readings(
        spark, data_dir, TRAIN, None if infer_channels else CHANNELS, dataset
    )


def train_and_save(
    readings: Readings,
    outputs: Outputs,
    model_dir: str | None,
    estimators: Mapping[str, Estimator],
    **options
) -> DataFrame:
    """Fit, compare and save ``estimators`` on run-to-failure readings; return their holdout accuracy.

    ``options`` are forwarded to :func:`training_set`.
    """
    with training_set(readings, **options) as training_data:
        comparison = compare_models(training_data, estimators)
    comparison.publish(get_model_store(outputs, model_dir))
    return outputs.table("holdout_accuracy", comparison.to_frame())


def load_or_train_models(
    outputs: Outputs,
    model_dir: str | None,
    load_training_readings: Callable[[], Readings],
    estimators: Mapping[str, Estimator],
) -> ModelStore:
    """Return the model store, training and saving the models first if ``model_dir`` is not given."""
    if not model_dir:
        train_and_save(load_training_readings(), outputs, None, estimators)
    return get_model_store(outputs, model_dir)


def write_predictions(predictions_df: DataFrame, outputs: Outputs) -> Location:
    """Write keys, features and predicted RUL to ``predictions`` for evaluation, as CSV partitioned by dataset."""
    # Rebalance so that a small dataset is written as one file and a large one is split across several.
    sorted_df = predictions_df.hint("rebalance", "dataset").sortWithinPartitions(
        "dataset", "unit_id", "cycle"
    )
    return outputs.csv(
        "predictions",
        sorted_df.withColumnRenamed("predicted_rul", ESTIMATE_HEADER),
        ["dataset"],
    )


def fit_and_predict(
    readings: Readings,
    outputs: Outputs,
    model_dir: str | None,
    model_name: str,
    estimator: Estimator,
) -> DataFrame:
    """Fit and save one model; write its ``holdout_accuracy`` and its training and holdout ``estimates``."""
    with training_set(readings) as training_data:
        comparison = compare_models(training_data, {model_name: estimator})
        comparison.publish(get_model_store(outputs, model_dir))
        outputs.table("holdout_accuracy", comparison.to_frame())
        return outputs.table(
            "estimates",
            comparison.models[model_name].predict(training_data.rows).drop("features"),
        )
