"""Jobs that label readings and derive model features from them.

All jobs operate on current readings: deduplicated to the latest row per unit and cycle, with
non-finite values replaced by null.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wearcast.models.catalog import FeatureCatalog
from wearcast.models.training_set import build_labelled_features, training_set
from wearcast.operators.features import (
    CUMULATIVE_FEATURES,
    DIFFERENCE_FEATURES,
    ROLLING_FEATURES,
    feature_names,
    feature_table,
    compute_history_features,
    label_histories,
    with_last_cycle,
)
from wearcast.operators.readings import get_last_known_values
from wearcast.operators.scaling import (
    ColumnStatistics,
    fill_with_means,
    fit_statistics,
    load_statistics,
    save_statistics,
    with_zscores,
    with_group_zscores,
)
from wearcast.schema import CHANNELS
from wearcast.sources.lines import TRAIN
from wearcast.sources.outputs import Outputs
from wearcast.sources.reading_files import load_readings
from wearcast.sources.storage import Location
from wearcast.sources.tables import (
    failure_readings,
    load_known_outcomes,
    service_readings,
)

_ZSCORE_COLUMNS = feature_names(CHANNELS, ["z"])


def label_remaining_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each cycle of the failed units with remaining useful life (RUL) and the fraction of life elapsed."""
    return label_histories(failure_readings(spark, data_dir).cycles())


def label_service_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each cycle of the service units with its true RUL, where the unit's outcome is known.

    ``rul`` is null for units without an outcome, because the last observed cycle is not a failure.
    """
    cycles = with_last_cycle(service_readings(spark, data_dir).cycles())
    labelled_df = cycles.join(load_known_outcomes(spark, data_dir), "left").rows()
    return labelled_df.selectExpr(
        "unit_id",
        "cycle",
        "last_cycle - cycle AS cycles_to_end",
        "last_cycle - cycle + true_rul AS rul",
    )


def rolling_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's five-reading rolling mean and standard deviation per service unit."""
    return _compute_service_features(spark, data_dir, ROLLING_FEATURES)


def channel_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's first and second differences between consecutive readings per service unit."""
    return _compute_service_features(spark, data_dir, DIFFERENCE_FEATURES)


def running_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's cumulative sum, maximum and minimum per service unit."""
    return _compute_service_features(spark, data_dir, CUMULATIVE_FEATURES)


def last_reading_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's latest non-null value per service unit."""
    return get_last_known_values(service_readings(spark, data_dir), keep=["fleet"])


def zscore_per_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize service readings using per-fleet means and standard deviations."""
    scaled_df = with_group_zscores(service_readings(spark, data_dir), "fleet")
    return scaled_df.select("unit_id", "cycle", "fleet", *_ZSCORE_COLUMNS)


def zscore_with_training_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    statistics_dir: str | None = None,
) -> DataFrame:
    """Standardize service readings with saved training statistics, so scaling matches training.

    The statistics are loaded from ``statistics_dir``. If it is omitted, they are first fitted on the
    failed units and saved to the ``statistics`` output.
    """
    statistics = _load_or_fit_statistics(spark, data_dir, output_dir, statistics_dir)
    return with_zscores(service_readings(spark, data_dir).current(), statistics).select(
        "unit_id", "cycle", *_ZSCORE_COLUMNS
    )


def impute_with_training_means(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    statistics_dir: str | None = None,
) -> DataFrame:
    """Impute missing values in service readings with saved training means.

    The means are loaded from ``statistics_dir``. If it is omitted, they are first fitted on the failed
    units and saved to the ``statistics`` output.
    """
    statistics = _load_or_fit_statistics(spark, data_dir, output_dir, statistics_dir)
    imputed_df = fill_with_means(
        service_readings(spark, data_dir).current(), statistics
    )
    return imputed_df.select("unit_id", "cycle", *CHANNELS, "n_filled")


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label and eight features per channel for each training reading, without imputation.

    Z-scores are computed across all files. ``cycle_norm`` is for analysis only, as it leaks the label.
    """
    return feature_table(load_readings(spark, data_dir, TRAIN))


def prepare_training_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a labelled, mean-imputed training set from the training files, split 80/20 by row.

    All-null features are dropped. Writes ``training_set`` and its feature ``catalog``.
    """
    outputs = Outputs.of(spark, output_dir, "prepare_training_set")
    with training_set(load_readings(spark, data_dir, TRAIN)) as data:
        outputs.publish("catalog", data.catalog.save)
        return outputs.table(
            "training_set",
            data.rows.selectExpr(*data.key, "side", "rul", *data.catalog.unpack()),
        )


def fit_feature_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the feature list, scaling and imputation means on the failed units; return the saved ``catalog``."""
    readings = failure_readings(spark, data_dir)
    catalog = FeatureCatalog.fit(build_labelled_features(readings), readings.channels)
    catalog_dir = Outputs.of(spark, output_dir, "fit_feature_catalog").publish(
        "catalog", catalog.save
    )
    return FeatureCatalog.load(catalog_dir).to_frame(spark)


def _compute_service_features(
    spark: SparkSession, data_dir: str, suffixes: Sequence[str]
) -> DataFrame:
    features_df = compute_history_features(service_readings(spark, data_dir), suffixes)
    return features_df.selectExpr(
        "unit_id", "cycle", *feature_names(CHANNELS, suffixes)
    )


def _load_or_fit_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    statistics_dir: str | None,
) -> dict[str, ColumnStatistics]:
    if statistics_dir:
        return load_statistics(Location(spark, statistics_dir))
    statistics = fit_statistics(failure_readings(spark, data_dir).current(), CHANNELS)
    outputs = Outputs.of(spark, output_dir, "training_statistics")
    return load_statistics(
        outputs.publish("statistics", partial(save_statistics, statistics))
    )
