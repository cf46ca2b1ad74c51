"""Tests that the diagnosis job shares one scan of the training files between its report and random forest training."""

from contextlib import nullcontext

import pytest

from tests.helpers import force_large_table_paths, assert_same_rows, run_sql
from wearcast.operators.groups import OrderedGroups
from wearcast.plans import diagnostics, diagnostics_sql
from wearcast.session import create_small_dataframe
from wearcast.sources.lines import TRAIN, read_lines


def test_diagnosis_of_edge_case_lines_matches_reference_sql_in_three_scans(
    spark, awkward_data, monkeypatch
):
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(batch.num_rows)
            yield batch

    def read_and_count(spark, data_dir, kind, dataset):
        lines_df = read_lines(spark, data_dir, kind, dataset)
        return (
            lines_df.mapInArrow(count_rows, lines_df.schema)
            if kind == TRAIN
            else lines_df
        )

    monkeypatch.setattr(diagnostics, "read_lines", read_and_count)
    report_df = diagnostics.diagnose_predictions(spark, awkward_data)
    assert_same_rows(
        report_df, run_sql(awkward_data, diagnostics_sql.PREDICTION_DIAGNOSIS)
    )
    # Expect one scan each for units, features and missing values.
    assert n_rows_read.value == 3 * read_lines(spark, awkward_data, TRAIN).count()


@pytest.mark.parametrize("huge", [False, True])
def test_precomputed_counts_split_groups_without_dropping_rows(spark, huge):
    steps_by_key = {"heavy": [*range(30), 7, 7], "light": range(3), None: [1, 1]}
    df = create_small_dataframe(
        spark,
        [(key, step) for key, steps in steps_by_key.items() for step in steps],
        "key string, step bigint",
    )
    counts_df = create_small_dataframe(
        spark,
        [(key, len(steps)) for key, steps in steps_by_key.items()],
        "key string, n_rows bigint",
    )
    with force_large_table_paths(spark) if huge else nullcontext():
        groups = OrderedGroups.of(df, ["key"], "step", counts_df)
        assert groups.n_long_rows == (32 if huge else 0)
        assert_same_rows(groups.rows(), df)
