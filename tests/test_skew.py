"""Tests that skew-handling operators match their standard equivalents and spread hot keys across partitions."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.helpers import force_large_table_paths, assert_same_rows, settings
from wearcast.operators.distributions import summarize_counts
from wearcast.operators.groups import (
    Aggregate,
    Lag,
    OrderedGroups,
    add_group_row_number,
)
from wearcast.operators.joins import skew_safe_join
from wearcast.operators.ordering import sort_with_row_number
from wearcast.session import create_small_dataframe

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_ids = df.select("*", spark_partition_id().alias("task")).toPandas().task
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("max_group_rows", [1, 40, 149, 1000])
def test_windows_match_pandas_for_any_block_size(spark, max_group_rows):
    rng = random.Random(max_group_rows)
    steps_by_key = {
        "heavy": [*rng.sample(range(-500, 500), 150), 2**62, 2**62 + 1],
        "light": range(6),
        "single": [3],
    }
    rows = [
        (key, step, rng.choice([None, rng.random()]))
        for key, steps in steps_by_key.items()
        for step in steps
    ]
    df = create_small_dataframe(spark, rows, "key string, step bigint, x double")
    with force_large_table_paths(spark, max_group_rows):
        windowed = OrderedGroups.of(df, ["key"], "step").with_windows(
            lags=[Lag("back1", "x", 1), Lag("back4", "x", 4)],
            running=[
                Aggregate(f"running_{function}", function, "x")
                for function in ("sum", "max", "min")
            ],
            totals=[Aggregate("last_step", "max", "step")],
        )
        actual = (
            windowed.rows().toPandas().sort_values(["key", "step"], ignore_index=True)
        )

    expected = df.toPandas().sort_values(["key", "step"], ignore_index=True)
    groups = expected.groupby("key")
    expected = expected.assign(
        back1=groups.x.shift(1),
        back4=groups.x.shift(4),
        **{
            f"running_{func}": groups.x.expanding().agg(func).to_numpy()
            for func in ("sum", "max", "min")
        },
        last_step=groups.step.transform("max"),
    )
    pd.testing.assert_frame_equal(actual, expected)


def test_row_numbering_spreads_large_group_across_partitions(spark):
    # Nearly all steps are tightly clustered, so equal-width blocks would be skewed.
    df = spark.range(20_000).selectExpr(
        "'only' AS key", "if(id = 19999, 1000000000000, id) AS step"
    )
    with force_large_table_paths(spark, 1000), settings(spark, NO_COALESCE_CONF):
        numbered_df = add_group_row_number(df, ["key"], "step", "number")
        assert numbered_df.where("number <> least(step, 19999) + 1").isEmpty()
        assert max_partition_fraction(numbered_df) < 0.25


@pytest.mark.parametrize("n_groups", [1, 100])
def test_block_count_scales_linearly_with_row_count(spark, n_groups):
    df = spark.range(300 * n_groups).selectExpr("id div 300 AS key", "id % 300 AS step")
    with force_large_table_paths(spark, 200):
        windowed = OrderedGroups.of(df, ["key"], "step").with_windows(
            running=[Aggregate("number", "sum", "1")]
        )
        actual = windowed.long.toPandas()
    assert (actual.number == actual.step + 1).all()
    assert 20 * n_groups < len(actual.groupby(["key", "_block"])) < 30 * n_groups


def test_window_partition_count_can_exceed_shuffle_partitions(spark):
    df = spark.range(3_000_000).selectExpr("id div 100 AS key", "id AS step")
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        assert OrderedGroups.of(df, ["key"], "step").short.rdd.getNumPartitions() >= 6


def test_detects_single_hot_key_among_unique_keys(spark):
    df = spark.range(900_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id AS step")
    groups = OrderedGroups.of(df, ["key"], "step")
    assert groups.long_keys.collect() == [(-1,)]
    assert groups.n_long_rows == pytest.approx(300_000, rel=0.1)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_standard_join_and_spreads_hot_keys(spark, how):
    skewed_df = spark.range(9000).selectExpr(
        "CASE WHEN id < 5000 THEN 0 WHEN id < 6000 THEN id END AS key", "id"
    )
    lookup_df = spark.range(5500).selectExpr("id AS key", "string(id) AS name")
    with force_large_table_paths(spark, 50), settings(spark, NO_COALESCE_CONF):
        joined_df = skew_safe_join(skewed_df, lookup_df, ["key"], how)
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
        assert max_partition_fraction(joined_df) < 0.25


def test_row_numbering_spreads_duplicate_sort_keys_across_partitions(spark):
    df = spark.range(0, 8000, 1, 16).selectExpr("if(id % 4 = 0, id, 4001) AS value")
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = sort_with_row_number(df, ["value"], "row_no")
        assert max_partition_fraction(numbered_df) < 0.25
    in_partition_order = numbered_df.toPandas()
    assert in_partition_order.row_no.tolist() == list(range(1, 8001))
    assert in_partition_order.value.is_monotonic_increasing


@pytest.mark.parametrize("max_group_rows", [20, 10_000])
def test_summary_statistics_match_numpy(spark, max_group_rows):
    rng = np.random.default_rng(3)
    samples = {
        "smooth": rng.normal(3000, 0.1, 500),
        "tied": rng.integers(0, 3, 101),
        "pair": np.array([1.0, 4.0]),
    }
    counts = [
        (name, float(value), int(weight))
        for name, values in samples.items()
        for value, weight in zip(*np.unique(values, return_counts=True), strict=True)
    ]
    counts += [("pair", None, 9), ("void", None, 1)]
    df = create_small_dataframe(spark, counts, "name string, value double, weight long")
    with force_large_table_paths(spark, max_group_rows):
        actual = {
            name: stats for name, *stats in summarize_counts(df, ["name"]).collect()
        }
    assert actual == {
        name: pytest.approx(
            [len(x), x.mean(), x.std(ddof=1), *np.quantile(x, [0, 0.25, 0.5, 0.75, 1])],
            rel=1e-10,
        )
        for name, x in samples.items()
    }


def test_window_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    for n_rows in (100_000, 1_000_000):
        df = add_group_row_number(
            spark.range(n_rows).selectExpr("id div 100 AS unit", "id"),
            ["unit"],
            "id",
            "number",
        )
        partition_sizes_df = (
            df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        assert partition_sizes_df.agg(F.max("count")).first()[0] < 75_000
