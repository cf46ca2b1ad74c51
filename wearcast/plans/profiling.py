"""Jobs that profile the readings and validate the models' assumptions about them.

Unless documented as using raw rows, each job uses current readings: deduplicated to the latest row
per unit and cycle, with non-finite values replaced by null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count_distinct, expr, stddev_samp

from wearcast.functions.numbers import round_down
from wearcast.operators import profiling
from wearcast.operators.channels import unpivot_channels, map_channel_names
from wearcast.operators.correlation import (
    compute_correlations,
    fit_univariate_regressions,
)
from wearcast.operators.evaluation import label_ranges
from wearcast.operators.features import label_histories
from wearcast.operators.scaling import compute_value_statistics
from wearcast.schema import CHANNELS
from wearcast.session import run_concurrently
from wearcast.sources.tables import (
    failure_readings,
    load_known_outcomes,
    service_readings,
)


def preview_readings(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first raw service readings, ordered by unit and cycle."""
    return profiling.preview(service_readings(spark, data_dir), count)


def describe_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every channel over all service readings, with exact quartiles."""
    readings = service_readings(spark, data_dir)
    cycle_counts_df = (
        readings.keyed()
        .groupBy("unit_id")
        .agg(count_distinct("cycle").alias("n_cycles"))
    )
    summary_df, (n_rows, n_units) = run_concurrently(
        spark,
        [
            lambda: profiling.describe(readings.current(), CHANNELS),
            cycle_counts_df.agg(F.sum("n_cycles"), F.count("*")).first,
        ],
    )
    return summary_df.selectExpr(
        "channel",
        f"{n_rows or 0}L AS n_rows",
        f"{n_units}L AS n_units",
        *summary_df.drop("channel").columns,
    )


def approx_channel_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles per fleet and channel in a single scan of the raw service readings."""
    return profiling.approximate_quartiles(
        service_readings(spark, data_dir).rows, ["fleet"], CHANNELS
    )


def count_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, NaN and infinite values per fleet in every column of the raw service readings."""
    raw_df = service_readings(spark, data_dir).rows
    return profiling.missing_counts(raw_df, ["unit_id", "cycle", *CHANNELS], ["fleet"])


def find_dead_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag channels that are empty or constant in a fleet's training data and so have no predictive value."""
    unpivoted_df = unpivot_channels(
        failure_readings(spark, data_dir).current(), CHANNELS, ["fleet"]
    )
    stats_df = map_channel_names(
        compute_value_statistics(unpivoted_df, ["fleet"]), CHANNELS
    )
    verdict_expr = "CASE WHEN n_values = 0 THEN 'empty' WHEN min_value = max_value THEN 'constant' ELSE 'varying' END"
    return stats_df.selectExpr(
        "fleet",
        "channel",
        "n_values",
        "min_value",
        "max_value",
        f"{verdict_expr} AS verdict",
    )


def compare_label_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ranges of training labels and ground-truth outcomes to check whether models must extrapolate."""
    return label_ranges(
        label_histories(failure_readings(spark, data_dir).cycles()),
        load_known_outcomes(spark, data_dir),
    )


def audit_unit_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing cycles, duplicate rows, corrections and late-arriving cycles per service unit.

    A cycle is late if it first arrived after a higher cycle of the same unit.
    """
    return profiling.check_history_quality(service_readings(spark, data_dir))


def measure_channel_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each fleet's service readings from the training data used for feature scaling."""
    service = service_readings(spark, data_dir)
    training = failure_readings(spark, data_dir)
    return profiling.compute_drift(
        service.current(), training.current(), ["fleet"], CHANNELS
    )


def screen_channels_for_life_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress remaining useful life (RUL) on each channel separately to find sensors that indicate wear."""
    return fit_univariate_regressions(failure_readings(spark, data_dir))


def correlate_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between training channels to find redundant sensors."""
    return compute_correlations(failure_readings(spark, data_dir).current(), CHANNELS)


def trace_degradation_curves(
    spark: SparkSession, data_dir: str, step: int = 10
) -> DataFrame:
    """Aggregate run-to-failure readings by fleet, channel and RUL bin to show sensor trends before failure.

    ``rul_from`` is the lower bound of a bin of ``step`` cycles.
    """
    labeled_df = label_histories(failure_readings(spark, data_dir).histories())
    binned_df = labeled_df.withColumn("rul_from", expr(round_down("rul", step)))
    curves_df = (
        unpivot_channels(binned_df, CHANNELS, ["fleet", "rul_from", "unit_id"])
        .filter("value IS NOT NULL")
        .groupBy("fleet", "channel", "rul_from")
        .agg(
            F.count("*").alias("n_values"),
            count_distinct("unit_id").alias("n_units"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("std_value"),
        )
    )
    return map_channel_names(curves_df, CHANNELS)
