"""Tests for estimators, train/holdout splits and the model store."""

import numpy as np
import pytest
from pyspark import SparkContext

from tests.helpers import least_squares_rmse
from wearcast.models import least_squares
from wearcast.models.catalog import Feature, FeatureCatalog
from wearcast.models.linear import Linear, LinearModel
from wearcast.models.selection import ModelComparison, Score, compare_models
from wearcast.models.store import ModelStore
from wearcast.models.training_set import TrainingSet
from wearcast.models.trees import Boosted, Forest
from wearcast.operators.scaling import ColumnStatistics
from wearcast.operators.splits import split_by_row, split_by_unit, assign_unit_folds
from wearcast.sources.storage import Location

CATALOG = FeatureCatalog(
    {"x": ColumnStatistics(400)},
    [Feature(name, 0, 0.5) for name in ("wear", "noise", "constant")],
)


@pytest.fixture(scope="module")
def data(spark):
    df = spark.range(400).selectExpr(
        "id",
        "if(id % 5 = 0, 'holdout', 'train') AS side",
        "id AS rul",
        "array(id / 400, sin(id), 7D) AS features",
    )
    return TrainingSet(df, ("id",), CATALOG)


def collect_predictions(model, df):
    return model.predict(df).orderBy("id").toPandas().predicted_rul.to_numpy()


def gram(features, labels):
    augmented_matrix = np.column_stack([np.ones(len(labels)), features, labels])
    return augmented_matrix.T @ augmented_matrix


def test_least_squares_handles_constant_and_collinear_features():
    a, b, noise = np.random.default_rng(0).normal(size=(3, 200))
    features = np.column_stack([a, np.full(200, 0.07), 1e6 * b, a - b, 3 * a])
    labels = 5 + 2 * a - b + noise
    fit = least_squares.solve(gram(features, labels))
    residuals = labels - fit.intercept - features @ fit.coefficients
    assert np.mean(residuals**2) == pytest.approx(fit.mean_squared_error)
    assert fit.mean_squared_error == pytest.approx(
        least_squares_rmse(np.column_stack([a, b]), labels) ** 2
    )
    assert fit.coefficients[1] == 0


def test_forward_selection_breaks_ties_by_position_and_ranks_collinear_features_last():
    a, b, noise = np.random.default_rng(0).normal(size=(3, 200))
    steps = least_squares.forward_selection(
        gram(np.column_stack([b, a, 3 * a, -b]), 9 * a + b + noise)
    )
    assert [index for index, _ in steps] == [1, 0, 2, 3]
    assert steps[0][1] > steps[1][1] == steps[2][1] == steps[3][1]


def test_boosting_scales_residual_correction_by_learning_rate(spark):
    # The first stump fits the large step. The second fits the small one, scaled by the 0.3 learning rate.
    df = spark.range(400).selectExpr(
        "id",
        "'train' AS side",
        "100 * (id % 2) + 10 * (id div 200) AS rul",
        "array(id % 2, id div 200) AS features",
    )
    model = Boosted(n_trees=2, max_depth=1).fit(TrainingSet(df, ("id",), CATALOG))
    assert model.errors_by_tree(df) == pytest.approx([5, 5 * 0.7])


def test_forest_ignores_row_order_and_holdout_labels(data):
    modified_df = data.rows.selectExpr(
        "id", "side", "if(side = 'train', rul, -1) AS rul", "features"
    ).repartition(3)
    baseline_model, modified_model = (
        Forest(n_trees=3).fit(dataset)
        for dataset in (data, TrainingSet(modified_df, data.key, CATALOG))
    )
    np.testing.assert_allclose(
        collect_predictions(baseline_model, data.rows),
        collect_predictions(modified_model, data.rows),
    )
    assert sum(baseline_model.importances()) == pytest.approx(1)
    assert baseline_model.importances()[0] > 0.9
    assert baseline_model.importances()[2] == 0


def test_forest_is_independent_of_default_parallelism(data, monkeypatch):
    predictions = []
    for parallelism in (2, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        predictions.append(collect_predictions(Forest(n_trees=3).fit(data), data.rows))
    np.testing.assert_array_equal(*predictions)


def test_forest_max_depth_is_independent_of_row_count(data):
    for n_rows in (20, 2_000_000):
        training_set = TrainingSet(
            data.rows,
            data.key,
            FeatureCatalog({"x": ColumnStatistics(n_rows)}, CATALOG.features),
        )
        assert Forest(n_trees=1).fit(training_set).ensemble.getMaxDepth() == 8


def test_publish_keeps_other_models_and_updates_best_only_on_promotion(spark, tmp_path):
    store = ModelStore(Location(spark, str(tmp_path)))
    empty_catalog = FeatureCatalog({}, [])
    store.publish(
        CATALOG,
        {"a": LinearModel(1.0, []), "b": LinearModel(2.0, [])},
        "b",
        promote=False,
    )
    store.publish(empty_catalog, {"b": LinearModel(3.0, [])}, "b", promote=False)
    actual = {
        name: (store.load(name).model(name).intercept, store.load(name).catalog)
        for name in ("a", "b", "best")
    }
    assert actual == {
        "a": (1.0, CATALOG),
        "b": (3.0, empty_catalog),
        "best": (2.0, CATALOG),
    }
    store.publish(empty_catalog, {"c": LinearModel(4.0, [])}, "c")
    assert (store.names(), store.load().best_name) == (["a", "b", "c"], "c")


def test_predictions_are_unchanged_after_save_and_load(
    spark, data, quick_estimators, tmp_path
):
    comparison = compare_models(data, quick_estimators)
    store = ModelStore(Location(spark, str(tmp_path)))
    comparison.publish(store)
    release = store.load()
    assert (release.best_name, release.catalog) == ("linear", CATALOG)
    for name, model in [
        *comparison.models.items(),
        (None, comparison.models["linear"]),
    ]:
        loaded_model = release.model(name and name.upper())
        np.testing.assert_array_equal(
            collect_predictions(loaded_model, data.rows),
            collect_predictions(model, data.rows),
        )
    with pytest.raises(FileNotFoundError, match="'ridge'"):
        release.model("ridge")


def test_interrupted_publish_keeps_previous_release_active(spark, tmp_path):
    class FailingSaveModel(LinearModel):
        def save(self, folder):
            raise InterruptedError

    store = ModelStore(Location(spark, str(tmp_path)))
    store.publish(CATALOG, {"Linear": LinearModel(1.0, [])}, "Linear")
    with pytest.raises(InterruptedError):
        store.publish(
            FeatureCatalog({}, []), {"linear": FailingSaveModel(2.0, [])}, "linear"
        )
    assert (store.load().model().intercept, store.load().catalog) == (1.0, CATALOG)
    store.publish(CATALOG, {"linear": LinearModel(3.0, [])}, "linear")
    assert store.load().model("linear").intercept == 3.0


@pytest.mark.parametrize(
    ("file", "message"),
    [("features.json", "feature list"), ("statistics.json", "scaling")],
)
def test_missing_release_artifact_raises_descriptive_error(
    spark, tmp_path, file, message
):
    store = ModelStore(Location(spark, str(tmp_path)))
    store.publish(CATALOG, {"linear": LinearModel(1.0, [])}, "linear")
    (tmp_path / "release-000001" / file).unlink()
    with pytest.raises(FileNotFoundError, match=message):
        store.load()


def test_model_comparison_selects_first_model_on_tie(data):
    assert (
        ModelComparison(
            data, {}, {"z": Score(9, 2.0), "b": Score(9, 1.0), "a": Score(9, 1.0)}
        ).best_name
        == "b"
    )
    assert ModelComparison(data, {}, {"z": Score(), "a": Score()}).best_name == "z"


def test_fit_raises_on_empty_train_split(data):
    with pytest.raises(ValueError, match="no readings to train on"):
        Linear().fit(TrainingSet(data.holdout, data.key, CATALOG))


def test_row_split_holds_out_20_percent_regardless_of_partitioning(spark):
    def get_holdout_ids(n_partitions, seed=42):
        df = spark.range(0, 10_000, 1, n_partitions).select(
            "id", split_by_row(["id"], seed=seed)
        )
        return {row.id for row in df.where("side = 'holdout'").collect()}

    assert get_holdout_ids(1) == get_holdout_ids(7) != get_holdout_ids(7, seed=1)
    assert abs(len(get_holdout_ids(1)) - 2000) < 200


@pytest.mark.parametrize(
    ("n_units", "n_held_out"), [(0, 0), (1, 1), (2, 1), (5, 1), (52, 11)]
)
def test_unit_splits_are_balanced_and_assign_each_unit_to_one_split(
    spark, n_units, n_held_out
):
    df = spark.range(3 * n_units).selectExpr("id div 3 AS unit_id")
    units_pdf = (
        df.select(
            "*", split_by_unit(df, ["unit_id"]), assign_unit_folds(df, ["unit_id"], 5)
        )
        .distinct()
        .toPandas()
    )
    assert len(units_pdf) == n_units
    assert (units_pdf.side == "holdout").sum() == n_held_out
    assert all(
        abs((units_pdf.fold == fold).sum() - n_units / 5) <= 1 for fold in range(1, 6)
    )
