"""Compare job output with hand-calculated results for a small synthetic fleet history."""

from math import inf, nan, sqrt

import pytest

from tests.helpers import make_line_rows, prediction, make_reading, write_tables
from wearcast.plans import evaluation, features, ingest, profiling


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        # Unit 1 fails at cycle 3 and unit 2 at cycle 12. After deduplication, the c2 values are 5, 3, 1, 23 and 1
        # (2 * RUL + 1), with mean 6.6 and population variance 69.44.
        failure_readings=[
            make_reading(1, 1, 1, c2=5.0, c3=7.0),
            make_reading(2, 1, 2, c2=99.0, c3=8.0),
            make_reading(3, 1, 2, c2=3.0, c3=7.0),
            make_reading(4, 1, 3, c2=1.0, c3=inf),
            make_reading(5, 2, 1, c2=23.0),
            make_reading(6, 2, 12, c2=1.0),
            make_reading(7, None, 50, c2=99.0),
        ],
        # For unit 10, cycle 3 is missing, cycle 2 is late and duplicated, and a correction sets c2 to NaN in cycle 4.
        service_readings=[
            make_reading(1, 10, 1, c2=10.0),
            make_reading(2, 10, 4, c2=99.0),
            make_reading(3, 10, 2, c2=30.0),
            make_reading(3, 10, 2, c2=30.0),
            make_reading(4, 10, 4, c2=nan, c3=2.0),
            make_reading(5, 11, 3, c2=-inf),
            make_reading(6, 12, 20, "south"),
            make_reading(7, 12, None, "south", c2=1.0),
        ],
        unit_outcomes=[
            {"unit_id": unit, "true_rul": rul}
            for unit, rul in [(10, 8), (11, 14), (12, None)]
        ],
        prediction_log=[
            prediction(1, "a", 10, 1, 1.0),
            prediction(2, "a", 10, 4, 50.0),
            prediction(3, "a", 10, 4, 9.0),
            prediction(4, "a", 11, 3, 7.0),
            prediction(5, "a", 12, 20, -2.0, "south"),
            prediction(6, "b", 10, 4, 6.0),
            prediction(7, "b", 11, 3, nan),
        ],
        train_lines=make_line_rows(x=[" 3.7\t1  0.5 ERR 2e1 ", " \t", "U3 2"]),
    )


WORKED_EXAMPLES = [
    (
        evaluation.error_by_horizon,
        "true",
        [("a", 0, 1, 1, -1, 1), ("a", 10, 2, 2, 8.5, sqrt(74.5)), ("b", 0, 1, 1, 2, 2)],
    ),
    (
        evaluation.list_unevaluated_units,
        "true",
        [("a", 12, "no_truth"), ("b", 11, "no_prediction")],
    ),
    (
        evaluation.most_urgent_units,
        "model_name = 'a'",
        [
            ("a", "north", 1, 11, 3, 7),
            ("a", "north", 2, 10, 4, 9),
            ("a", "south", 1, 12, 20, -2),
        ],
    ),
    (
        evaluation.age_only_baseline,
        "true",
        [(10, 4, 1, 8, 8, 0), (11, 3, 2, 4.5, 14, 9.5), (12, 20, 0, None, None, None)],
    ),
    (
        evaluation.best_model_per_fleet,
        "true",
        [("north", "a", 2, 5, 1 - 25 / 9, False), ("north", "b", 1, 2, None, True)],
    ),
    (
        evaluation.rank_logged_models,
        "true",
        [("a", 2, 5, 1 - 25 / 9, False), ("b", 1, 2, None, True)],
    ),
    (
        profiling.audit_unit_histories,
        "unit_id <> 11",
        [(10, 5, 3, 1, 4, 1, 1, 1, 1), (12, 1, 1, 20, 20, 0, 0, 0, 0)],
    ),
    (
        profiling.measure_channel_drift,
        "fleet = 'north' AND channel IN ('c2', 'c3')",
        [
            ("north", "c2", 2, 13.4 / sqrt(69.44), 10 / sqrt(69.44), 1),
            ("north", "c3", 1, None, None, 1),
        ],
    ),
    (
        profiling.compare_label_ranges,
        "true",
        [("test", 2, 8, 14, 1), ("train", 5, 0, 11, 4)],
    ),
    (
        profiling.count_missing_values,
        "column_name = 'c2' OR column_name = 'cycle' AND fleet = 'south'",
        [
            ("north", "c2", 6, 0, 1, 1, 1),
            ("south", "c2", 2, 1, 0, 0, 1),
            ("south", "cycle", 2, 1, 0, 0, 1),
        ],
    ),
    (
        profiling.find_dead_channels,
        "channel IN ('c2', 'c3', 'c4')",
        [
            ("north", "c2", 5, 1, 23, "varying"),
            ("north", "c3", 2, 7, 7, "constant"),
            ("north", "c4", 0, None, None, "empty"),
        ],
    ),
    (
        profiling.trace_degradation_curves,
        "channel = 'c2'",
        [
            ("north", "c2", 0, 4, 2, 2.5, sqrt(11 / 3)),
            ("north", "c2", 10, 1, 1, 23, None),
        ],
    ),
    (
        profiling.screen_channels_for_life_signal,
        "channel IN ('c2', 'c3')",
        [("c2", 5, 0.5, -0.5, 1, 0), ("c3", 2, None, None, None, None)],
    ),
    (
        features.last_reading_per_unit,
        "unit_id = 10",
        [(10, 4, "north", 3, 30, 2, *[None] * 22, 1)],
    ),
    (
        features.label_service_histories,
        "true",
        [
            (10, 1, 3, 11),
            (10, 2, 2, 10),
            (10, 4, 0, 8),
            (11, 3, 0, 14),
            (12, 20, 0, None),
        ],
    ),
    (
        ingest.load_whitespace_readings,
        "true",
        [
            (3, "x", 5, 3, 1, 0.5, None, 20, *[None] * 21),
            (9, "x", 2, None, 2, *[None] * 24),
        ],
    ),
]


@pytest.mark.parametrize(
    ("job", "condition", "expected"),
    WORKED_EXAMPLES,
    ids=[job.__name__ for job, _, _ in WORKED_EXAMPLES],
)
def test_job_matches_hand_calculated_result(spark, data_dir, job, condition, expected):
    rows = sorted(map(tuple, job(spark, data_dir).filter(condition).collect()))
    assert rows == [pytest.approx(row, abs=1e-6) for row in expected]
