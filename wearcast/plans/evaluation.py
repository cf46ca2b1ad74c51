"""Jobs that measure the models in the prediction log against the outcomes of service units.

A model's prediction for a unit is its finite estimate at the highest cycle it scored. A residual
is the true remaining life minus that estimate.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    collect_list,
    count_distinct,
    expr,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    to_date,
)

from wearcast.functions.metrics import residual, rmse
from wearcast.functions.numbers import round_down
from wearcast.operators.evaluation import (
    compute_histogram,
    join_ground_truth,
    get_latest_predictions,
    build_leaderboard,
    predict_from_age,
    summarize_residuals,
    filter_valid_predictions,
)
from wearcast.operators.groups import OrderedGroups
from wearcast.operators.joins import skew_safe_join
from wearcast.operators.ordering import (
    top_n_per_group,
    get_latest_per_key,
    sort_with_row_number,
)
from wearcast.sources.storage import checkpoint
from wearcast.sources.tables import (
    failure_readings,
    load_known_outcomes,
    read_table,
    service_readings,
)

# Sketches keep the 2**14 lowest hashes: exact up to that many units, within about 0.8% beyond.
_SKETCH_BITS = 14


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put each model's last prediction for a unit beside the unit's true remaining life."""
    pairs = _load_predictions_with_truth(spark, data_dir)
    return pairs.select(
        "model_name", "unit_id", "cycle", "true_rul", "predicted_rul", "residual"
    )


def rank_logged_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each logged model's last-cycle RMSE and R-squared over all fleets, and mark the winner."""
    return build_leaderboard(_load_predictions_with_truth(spark, data_dir))


def best_model_per_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each logged model's last-cycle accuracy within each fleet, and mark each fleet's winner."""
    return build_leaderboard(
        _load_predictions_with_truth(spark, data_dir), within=["fleet"]
    )


def residual_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each logged model's last-cycle residuals, to expose bias and spread."""
    return summarize_residuals(
        _load_predictions_with_truth(spark, data_dir), ["model_name"]
    )


def residual_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Give the distribution of each logged model's last-cycle residuals in equally wide bins."""
    return compute_histogram(
        _load_predictions_with_truth(spark, data_dir), ["model_name"], "residual", bins
    )


def error_by_horizon(spark: SparkSession, data_dir: str, step: int = 10) -> DataFrame:
    """Show how each model's error changes as failure nears, from its predictions at all cycles.

    ``rul_from`` is the start of a band of ``step`` cycles of actual remaining life.
    """
    failures = (
        service_readings(spark, data_dir)
        .last_cycles()
        .join(load_known_outcomes(spark, data_dir), "unit_id")
        .selectExpr("unit_id", "cycle + true_rul AS failure_cycle")
    )
    predictions = (
        OrderedGroups.of(
            filter_valid_predictions(_read_prediction_log(spark, data_dir)),
            ["unit_id"],
            "cycle",
        )
        .merge_ties(
            lambda rows, key: get_latest_per_key(
                rows, [*key, "model_name"], "prediction_id"
            )
        )
        .join(failures)
        .rows()
        .withColumn("true_rul", expr("failure_cycle - cycle"))
    )
    return predictions.groupBy(
        "model_name", expr(round_down("true_rul", step)).alias("rul_from")
    ).agg(
        F.count("*").alias("n_predictions"),
        count_distinct("unit_id").alias("n_units"),
        avg(residual()).alias("mean_residual"),
        rmse().alias("rmse"),
    )


def list_unevaluated_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the units that evaluation drops for a model: it never scored them, or their outcome is unknown."""
    log = _read_prediction_log(spark, data_dir)
    models = checkpoint(
        sort_with_row_number(
            log.select("model_name").distinct(), ["model_name"], "model_no"
        )
    )
    scored = filter_valid_predictions(log).select("model_name", "unit_id").distinct()
    units = (
        skew_safe_join(scored, models, ["model_name"])
        .groupBy("unit_id")
        .agg(collect_list("model_no").alias("scored_by"))
        .join(load_known_outcomes(spark, data_dir), "unit_id", "full")
    )
    # A unit's list holds each model at most once, and only its gaps become rows.
    all_models = f"array_remove(sequence(0L, {models.count()}L), 0L)"
    gaps = units.selectExpr(
        "unit_id",
        "if(true_rul IS NULL, 'no_truth', 'no_prediction') AS reason",
        f"explode(if(true_rul IS NULL, scored_by, array_except({all_models}, coalesce(scored_by, array()))))"
        " AS model_no",
    )
    return skew_safe_join(gaps, models, ["model_no"]).select(
        "model_name", "unit_id", "reason"
    )


def most_urgent_units(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """List, per model and fleet, the units with the least predicted life left."""
    predictions = get_latest_predictions(_read_prediction_log(spark, data_dir))
    urgent = top_n_per_group(
        predictions, ["model_name", "fleet"], ["predicted_rul", "unit_id"], count
    )
    return urgent.select(
        "model_name", "fleet", "place", "unit_id", "cycle", "predicted_rul"
    )


def age_only_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each service unit's remaining life from its age alone: the baseline that models must beat."""
    units = service_readings(spark, data_dir)
    failed = failure_readings(spark, data_dir)
    estimates = predict_from_age(units.last_cycles(), failed.last_cycles())
    return estimates.join(
        load_known_outcomes(spark, data_dir), "unit_id", "left"
    ).select(
        "unit_id",
        "cycle",
        "n_peers",
        "predicted_rul",
        "true_rul",
        residual().alias("residual"),
    )


def approx_scored_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct units each model scored on each day, and up to that day.

    Only one sketch per model and day is shuffled, and repeated rows never change an estimate.
    """
    days = (
        filter_valid_predictions(_read_prediction_log(spark, data_dir))
        .groupBy("model_name", to_date("received_at").alias("received_day"))
        .agg(
            F.count("*").alias("n_rows"),
            theta_sketch_agg("unit_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    so_far = Window.partitionBy("model_name").orderBy("received_day")
    return days.select(
        "model_name",
        "received_day",
        "n_rows",
        theta_sketch_estimate("sketch").alias("units_that_day"),
        theta_sketch_estimate(
            theta_union_agg("sketch", _SKETCH_BITS).over(so_far)
        ).alias("units_so_far"),
    )


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def _load_predictions_with_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_ground_truth(
        get_latest_predictions(_read_prediction_log(spark, data_dir)),
        load_known_outcomes(spark, data_dir),
    )
