"""Tests for training, scoring and experiment jobs, using brute-force references or accuracy on held-out units."""

import math
import shutil

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    run_sql,
)
from wearcast.models.store import ModelStore
from wearcast.plans import diagnostics, features, features_sql
from wearcast.plans.common_sql import current
from wearcast.schema import CHANNELS
from wearcast.sources.storage import Location

UNIT_KEYS = ["dataset", "unit_id"]


def query_to_pandas(data_dir, sql) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def load_failure_readings(data_dir) -> pd.DataFrame:
    return query_to_pandas(data_dir, f"FROM {current('failure_readings')}")


def impute_channels(readings_pdf: pd.DataFrame) -> pd.DataFrame:
    non_constant_pdf = readings_pdf[
        [name for name in CHANNELS if readings_pdf[name].nunique() > 1]
    ]
    return non_constant_pdf.fillna(non_constant_pdf.mean())


def load_saved_model(spark, model_dir):
    return ModelStore(Location(spark, str(model_dir))).load()


def test_training_set_matches_mean_imputed_feature_table(spark, awkward_data):
    key_columns = [*UNIT_KEYS, "cycle"]
    actual = (
        features.prepare_training_set(spark, awkward_data)
        .toPandas()
        .set_index(key_columns)
        .sort_index()
    )
    features_pdf = (
        query_to_pandas(awkward_data, features_sql.FEATURE_TABLE)
        .set_index(key_columns)
        .sort_index()
    )
    expected = features_pdf.drop(columns="cycle_norm").dropna(axis="columns", how="all")
    assert set(actual.pop("side")) == {"train", "holdout"}
    pd.testing.assert_frame_equal(
        actual, expected.fillna(expected.mean()), check_like=True
    )


def test_diagnosis_without_training_data_writes_empty_top_features_and_logs_reason(
    spark, empty_data, tmp_path, caplog
):
    spark.range(1).write.parquet(str(tmp_path / "top_features"))
    diagnostics.diagnose_predictions(spark, empty_data, str(tmp_path))
    assert pq.read_table(tmp_path / "top_features").shape == (0, 3)
    assert "no readings to train on" in caplog.text
