"""Tests for histogram-based tree training: parity with MLlib and consistency across partitionings."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from wearcast.models import binned, histograms
from wearcast.models.catalog import Feature, FeatureCatalog
from wearcast.models.selection import fit_models
from wearcast.models.training_set import EmptyTrainingSetError, TrainingSet
from wearcast.models.trees import Boosted, BoostedModel, Forest, ForestModel
from wearcast.operators.scaling import ColumnStatistics
from wearcast.sources.storage import Location

N_ROWS = 3000


def make_noisy_training_set(
    spark,
    n_rows=N_ROWS,
    n_features=5,
    label="bigint(90 * features[0] * features[1] + id % 17)",
):
    features_expr = f"transform(sequence(1, {n_features}), n -> pmod(xxhash64(id, n), 100000) / 50000 + 0.1) AS features"
    df = spark.range(0, n_rows, 1, 4).selectExpr(
        "id", "'train' AS side", features_expr, f"{label} AS rul"
    )
    catalog = FeatureCatalog(
        {"x": ColumnStatistics(n_rows)},
        [Feature(f"x{n}", 0, 1.0) for n in range(n_features)],
    )
    return TrainingSet(df, ("id",), catalog)


def collect_predictions(scored_df):
    return (
        scored_df.orderBy("id")
        .select("predicted_rul")
        .toPandas()
        .predicted_rul.to_numpy()
    )


def fit_mllib_model(data, estimator_cls, **options):
    vectors_df = data.rows.withColumn("features", array_to_vector("features"))
    model = estimator_cls(labelCol="rul", predictionCol="predicted_rul", **options).fit(
        vectors_df
    )
    return model, collect_predictions(model.transform(vectors_df))


def test_boosting_matches_mllib_and_loads_mllib_models(spark, tmp_path):
    data = make_noisy_training_set(spark)
    model_location = Location(spark, str(tmp_path / "model"))
    mllib_model, expected = fit_mllib_model(
        data, GBTRegressor, maxIter=4, maxDepth=3, stepSize=0.15
    )
    mllib_model.save(model_location.path)
    for model in (Boosted(4, 3).fit(data), BoostedModel.load(model_location)):
        np.testing.assert_allclose(
            collect_predictions(model.predict(data.rows)), expected, atol=1e-6
        )


def test_loaded_mllib_forest_preserves_predictions_and_importances(spark, tmp_path):
    data = make_noisy_training_set(spark)
    model_location = Location(spark, str(tmp_path / "model"))
    mllib_model, expected = fit_mllib_model(
        data, RandomForestRegressor, numTrees=3, maxDepth=4
    )
    mllib_model.save(model_location.path)
    loaded = ForestModel.load(model_location)
    np.testing.assert_allclose(collect_predictions(loaded.predict(data.rows)), expected)
    np.testing.assert_allclose(
        loaded.importances(), mllib_model.featureImportances.toArray()
    )


def test_cached_training_set_uses_about_one_byte_per_feature_value(spark):
    def get_cached_rdd_sizes():
        infos = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {info.id(): info.memSize() + info.diskSize() for info in infos}

    sizes_before = get_cached_rdd_sizes()
    with make_noisy_training_set(spark, n_features=100).laid_out():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        added_bytes = sum(
            size
            for rdd_id, size in get_cached_rdd_sizes().items()
            if rdd_id not in sizes_before
        )
    assert 0 < added_bytes < 1.5 * 100 * N_ROWS


@pytest.mark.parametrize(
    "estimator", [Forest(12, 6), Boosted(10, 2)], ids=["forest", "boosted"]
)
def test_distributed_training_matches_single_task_training(
    spark, monkeypatch, estimator
):
    data = make_noisy_training_set(spark)
    expected = estimator.fit(data).ensemble.trees
    monkeypatch.setattr(binned, "_MAX_TASK_BYTES", 14_000)
    monkeypatch.setattr(binned, "_TREES_PER_COPY", 2)
    monkeypatch.setattr(binned, "_TREES_PER_LINEAGE", 6)
    with data.laid_out() as cached_data:
        assert cached_data.binned.blocks.getNumPartitions() == 5
        actual = estimator.fit(cached_data).ensemble.trees
    assert [tree.tolist() for tree in actual] == [tree.tolist() for tree in expected]


def test_bootstrap_samples_are_poisson_and_independent():
    first, second = (
        histograms._bootstrap_counts(np.arange(100_000, dtype=np.uint64), tree)
        for tree in (0, 1)
    )
    stats = (
        first.mean(),
        first.var(),
        (first == 0).mean(),
        np.corrcoef(first, second)[0, 1],
    )
    assert stats == pytest.approx((1, 1, 1 / np.e, 0), abs=0.02)


def test_forest_trained_on_single_row_predicts_its_label(spark):
    data = make_noisy_training_set(spark, 1, label="7")
    model = Forest(20).fit(data)
    assert (
        collect_predictions(model.predict(data.rows)).tolist(),
        model.importances(),
    ) == ([7], [0] * 5)


def test_fit_rejects_empty_training_set_and_null_labels(spark):
    with pytest.raises(EmptyTrainingSetError):
        Forest().fit(make_noisy_training_set(spark, 0))
    with pytest.raises(ValueError, match="finite label"):
        Boosted().fit(make_noisy_training_set(spark, 9, label="nullif(id, 3)"))


@pytest.mark.parametrize(("n_rows", "n_nodes"), [(500, 70), (9000, 1), (9000, 70)])
def test_batched_node_histograms_match_numpy(n_rows, n_nodes):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 32, (n_rows, 5))
    targets = rng.integers(-99, 99, n_rows) / 4
    hashes = np.arange(n_rows, dtype=np.uint64)
    block = (
        histograms.bin_and_pack(bins, np.tile(np.arange(32.0), (5, 1))),
        targets,
        hashes,
    )
    splits = [(node % 5, node % 32, node % 3 == 1) for node in range(7, 7 + n_nodes)]
    actual = histograms.of_nodes(
        block, [(0, (split,)) for split in splits], bootstrap=True
    )
    for (feature, cut, is_left), histogram in zip(splits, actual, strict=True):
        weights = histograms._bootstrap_counts(hashes, 0) * (
            (bins[:, feature] <= cut) == is_left
        )
        expected = [
            np.bincount(col, weights, 32) + 1j * np.bincount(col, weights * targets, 32)
            for col in bins.T
        ]
        np.testing.assert_array_equal(histogram[:5], expected)


def test_cache_uses_few_blocks_and_block_size_does_not_affect_trees(spark, monkeypatch):
    monkeypatch.setattr(binned, "_MAX_TASK_BYTES", 40_000)
    n_blocks, trees = [], []
    for block_bytes in (binned._BLOCK_BYTES, 1):
        monkeypatch.setattr(binned, "_BLOCK_BYTES", block_bytes)
        with make_noisy_training_set(spark).laid_out() as cached_data:
            n_blocks.append(cached_data.binned.blocks.count())
            trees.append(
                [
                    tree.tolist()
                    for tree in Boosted(3, 2).fit(cached_data).ensemble.trees
                ]
            )
    assert n_blocks[0] <= 2 < n_blocks[1]
    assert trees[0] == trees[1]


def test_identically_binned_features_are_deduplicated():
    bins = np.array([[0, 1, 0, 1, 2, 0, 3], [0, 2, 0, 2, 1, 0, 3]])
    cuts = np.tile(np.arange(32.0), (7, 1))
    (packed_bins, _, _), features = histograms.deduplicate_features(
        (histograms.bin_and_pack(bins, cuts), np.ones(2), np.ones(2))
    )
    assert features.tolist() == [0, 1, 4, 6]
    np.testing.assert_array_equal(
        packed_bins, histograms.bin_and_pack(bins[:, features], cuts[features])
    )


@pytest.mark.parametrize(
    "estimator", [Forest(3, 4), Boosted(3, 2)], ids=["forest", "boosted"]
)
def test_feature_deduplication_does_not_affect_trees(spark, monkeypatch, estimator):
    base = make_noisy_training_set(spark)
    duplicated_expr = (
        "concat(array(7D, features[1], 0D), features, features) AS features"
    )
    data = TrainingSet(
        base.rows.selectExpr("id", "side", "rul", duplicated_expr),
        base.key,
        base.catalog,
    )
    expected = estimator.fit(data).ensemble.trees
    monkeypatch.setattr(binned, "_MAX_TASK_BYTES", 50_000)
    assert [tree.tolist() for tree in estimator.fit(data).ensemble.trees] == [
        tree.tolist() for tree in expected
    ]


def test_six_features_pack_into_four_bytes():
    assert (
        histograms.bin_and_pack(
            np.zeros((100, 60)), np.tile(np.arange(32.0), (60, 1))
        ).nbytes
        == 100 * 40
    )


@pytest.mark.parametrize("unit", [1, 0.25, 2**24], ids=["whole", "fractions", "huge"])
def test_single_pass_histograms_match_numpy_for_mixed_node_sizes(unit):
    rng = np.random.default_rng(1)
    bins = rng.integers(0, 32, (80_000, 8))
    targets = rng.integers(-99, 99, 80_000) * float(unit)
    hashes = np.arange(len(bins), dtype=np.uint64)
    block = (
        histograms.bin_and_pack(bins, np.tile(np.arange(32.0), (8, 1))),
        targets,
        hashes,
    )
    thresholds = [(0, 0), (31, 20), (3, 9), (31, 31), (1, 0), (7, 7)]
    nodes = [(0, ((2, first, True), (7, second, True))) for first, second in thresholds]
    for (first, second), histogram in zip(
        thresholds, histograms.of_nodes(block, nodes, bootstrap=True), strict=True
    ):
        weights = histograms._bootstrap_counts(hashes, 0) * (
            (bins[:, 2] <= first) & (bins[:, 7] <= second)
        )
        expected = [
            np.bincount(col, weights, 32) + 1j * np.bincount(col, weights * targets, 32)
            for col in bins.T
        ]
        np.testing.assert_array_equal(histogram[:8], expected)


def test_cached_block_size_stays_bounded_in_large_partition(spark):
    with make_noisy_training_set(
        spark, 40_000, n_features=100
    ).laid_out() as cached_data:
        sizes = cached_data.binned.blocks.map(lambda block: block[0].nbytes).collect()
    assert max(sizes) < 1_000_000 < sum(sizes)


@pytest.mark.parametrize(
    "estimator", [Forest(3, 3), Boosted(6, 2)], ids=["forest", "boosted"]
)
def test_chunked_histogram_aggregation_does_not_affect_trees(
    spark, monkeypatch, estimator
):
    data = make_noisy_training_set(spark)
    expected = estimator.fit(data).ensemble.trees
    monkeypatch.setattr(binned, "_MAX_TASK_BYTES", 40_000)
    monkeypatch.setattr(binned, "_COUNT_BYTES", 1_300)
    assert [tree.tolist() for tree in estimator.fit(data).ensemble.trees] == [
        tree.tolist() for tree in expected
    ]


@pytest.mark.parametrize(
    ("target", "kind"), [(-300, float), (0.5, complex), (2**40, complex)]
)
def test_histogram_cells_use_float_dtype_only_when_sums_stay_exact(target, kind):
    cells, _ = histograms._cells(
        np.full(1000, 2, np.uint8), np.full(1000, target, float)
    )
    assert cells.dtype == kind


def test_constant_features_are_not_cached_and_indices_are_preserved(spark):
    base = make_noisy_training_set(spark)
    padded_expr = "concat(array_repeat(7D, 40), features) AS features"
    data = TrainingSet(
        base.rows.selectExpr("id", "side", "rul", padded_expr), base.key, base.catalog
    )
    with data.laid_out() as cached_data:
        assert len(cached_data.binned.blocks.first()[0]) == 2
        importances = Forest(3, 4).fit(cached_data).importances()
    assert importances == pytest.approx([0] * 40 + Forest(3, 4).fit(base).importances())


def test_forests_differing_only_in_depth_are_trained_once_and_match_separate_fits(
    spark, monkeypatch
):
    forests = {
        "low": Forest(3, 2),
        "high": Forest(3, 7),
        "middle": Forest(3, 4),
        "other": Forest(2, 3),
    }
    calls, fit_forest = [], binned.BinnedRows.forest
    with make_noisy_training_set(spark).laid_out() as data:
        expected = {name: forest.fit(data) for name, forest in forests.items()}
        monkeypatch.setattr(
            binned.BinnedRows,
            "forest",
            lambda rows, *args: calls.append(args) or fit_forest(rows, *args),
        )
        actual = fit_models(data, forests)
    assert (sorted(calls), list(actual)) == ([(2, 3), (3, 7)], list(forests))
    for name, model in actual.items():
        assert model.ensemble.max_depth == forests[name].max_depth
        assert model.importances() == pytest.approx(expected[name].importances())
        np.testing.assert_array_equal(
            collect_predictions(model.predict(data.rows)),
            collect_predictions(expected[name].predict(data.rows)),
        )


def test_binning_matches_searchsorted_for_boundary_and_out_of_range_values():
    values = np.array([-np.inf, -1, 0.5, 0.6, 1.5, 40, 1e300, np.inf, np.nan])
    cuts = np.array(
        [histograms.compute_cut_points(np.arange(float(n))) for n in (1, 3, 100)]
    )
    packed_bins = histograms.bin_and_pack(np.tile(values, (3, 1)).T, cuts)[0]
    for feature, edges in enumerate(cuts):
        np.testing.assert_array_equal(
            histograms._unpack_bins(packed_bins, feature),
            np.searchsorted(edges[:-1], values),
        )


def test_previous_trees_are_applied_only_to_rows_in_requested_nodes(monkeypatch):
    rng = np.random.default_rng(2)
    bins = rng.integers(0, 32, (4000, 5))
    targets = rng.integers(-99, 99, 4000) / 4
    block = (
        histograms.bin_and_pack(bins, np.tile(np.arange(32.0), (5, 1))),
        targets,
        np.arange(4000, dtype=np.uint64),
    )
    (tree,) = histograms.grow_trees(
        1, 4, lambda nodes: histograms.of_nodes(block, nodes)
    )
    tree["value"] = histograms.round_to_step(tree["value"], 1 / 64)
    nodes = [(0, ((3, 0, True),)), (0, ((3, 1, True),))]
    expected = list(
        histograms.of_nodes(histograms.compute_residuals(block, [tree, tree]), nodes)
    )
    split_sizes, split_rows = [], histograms._divided
    monkeypatch.setattr(
        histograms,
        "_divided",
        lambda *args: split_sizes.append(len(args[1])) or split_rows(*args),
    )
    np.testing.assert_array_equal(
        list(histograms.of_nodes(block, nodes, after=[tree, tree])), expected
    )
    assert sum(split_sizes) < 3 * len(targets)


@pytest.mark.parametrize(
    "unit", [1, 0.25, 1001, 2**24], ids=["whole", "fractions", "large sums", "huge"]
)
def test_node_shared_by_many_trees_is_computed_once(monkeypatch, unit):
    rng = np.random.default_rng(3)
    bins = rng.integers(0, 32, (70_000, 8))
    targets = rng.integers(-9, 99, 70_000) * float(unit)
    bins[:, 4:6] = 0
    hashes = np.arange(len(bins), dtype=np.uint64)
    block = (
        histograms.bin_and_pack(bins, np.tile(np.arange(32.0), (8, 1))),
        targets,
        hashes,
    )
    paths = [
        (),
        ((2, 9, True),),
        ((2, 9, True), (7, 24, False)),
        ((2, 9, True), (2, 20, False)),
    ]
    nodes = [(tree, path) for tree in range(30) for path in paths] + [
        (5, ((2, 9, False), (0, 1, True)))
    ]
    split_sizes = []
    cell_counts = []
    split_rows = histograms._divided
    build_cells = histograms._cells
    monkeypatch.setattr(
        histograms,
        "_divided",
        lambda *args: split_sizes.append(len(args[1])) or split_rows(*args),
    )
    monkeypatch.setattr(
        histograms,
        "_cells",
        lambda *args: cell_counts.append(len(args[1])) or build_cells(*args),
    )
    for (tree, path), histogram in zip(
        nodes, histograms.of_nodes(block, nodes, bootstrap=True), strict=True
    ):
        weights = histograms._bootstrap_counts(hashes, tree)
        for feature, cut, is_left in path:
            weights = weights * ((bins[:, feature] <= cut) == is_left)
        expected = [
            np.bincount(col, weights, 32) + 1j * np.bincount(col, weights * targets, 32)
            for col in bins.T
        ]
        np.testing.assert_array_equal(histogram[:8], expected)
    assert len(split_sizes) == 4
    assert sum(cell_counts) < len(bins) / 10


def test_node_sharing_does_not_affect_trees(monkeypatch):
    rng = np.random.default_rng(4)
    bins = rng.integers(0, 32, (30_000, 5))
    targets = (bins[:, 0] * bins[:, 1] + rng.integers(0, 99, len(bins))).astype(float)
    block = (
        histograms.bin_and_pack(bins, np.tile(np.arange(32.0), (5, 1))),
        targets,
        np.arange(len(bins), dtype=np.uint64),
    )
    with_sharing = histograms.grow_trees(
        40, 4, lambda nodes: histograms.of_nodes(block, nodes, bootstrap=True)
    )
    monkeypatch.setattr(histograms, "_SHARING_TREES", 40)
    without_sharing = histograms.grow_trees(
        40, 4, lambda nodes: histograms.of_nodes(block, nodes, bootstrap=True), 7
    )
    assert [tree.tolist() for tree in with_sharing] == [
        tree.tolist() for tree in without_sharing
    ]


def test_forest_uses_one_pass_per_level_when_histograms_fit_in_memory(
    spark, monkeypatch
):
    data = make_noisy_training_set(spark)
    nodes_per_pass = []
    measure = binned.BinnedRows._measure
    expected = Forest(100, 4).fit(data).ensemble.trees

    def measure_spy(rows, nodes, **options):
        nodes_per_pass.append(len(nodes))
        return measure(rows, nodes, **options)

    monkeypatch.setattr(binned, "_MAX_TASK_BYTES", 40_000)
    monkeypatch.setattr(binned.BinnedRows, "_measure", measure_spy)
    actual = Forest(100, 4).fit(data).ensemble.trees
    assert nodes_per_pass == [100, 100, 200, 400]
    assert [tree.tolist() for tree in actual] == [tree.tolist() for tree in expected]
