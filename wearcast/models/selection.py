"""Fit several models on one training set and compare them on its holdout split."""

import math
from collections.abc import Mapping
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from wearcast.models.linear import Linear
from wearcast.models.store import Model, ModelStore
from wearcast.models.training_set import TrainingSet
from wearcast.models.trees import Boosted, Forest
from wearcast.operators.evaluation import compute_accuracy
from wearcast.session import run_concurrently, create_small_dataframe

Estimator = Linear | Forest | Boosted

# In order of preference: ties in accuracy go to the earlier model.
ESTIMATORS: Mapping[str, Estimator] = {
    "linear": Linear(),
    "forest": Forest(),
    "boosted": Boosted(),
}


class Score(NamedTuple):
    """A model's evaluation metrics, which are ``None`` if there are no rows."""

    n_rows: int = 0
    rmse: float | None = None
    r2: float | None = None


@dataclass(frozen=True)
class ModelComparison:
    """Models fitted on the training split of ``data``, with their holdout scores. ``n_rows`` counts both splits."""

    data: TrainingSet
    models: Mapping[str, Model]
    scores: Mapping[str, Score]
    n_rows: int = 0

    @property
    def best_name(self) -> str:
        """The name of the model with the lowest holdout RMSE. Ties go to the earlier model."""
        rmse_by_model = {
            name: math.inf if score.rmse is None else score.rmse
            for name, score in self.scores.items()
        }
        return min(rmse_by_model, key=rmse_by_model.get)

    def publish(self, store: ModelStore) -> None:
        """Save all models with their catalog, and promote the best one if more than one was compared."""
        store.publish(
            self.data.catalog, self.models, self.best_name, promote=len(self.models) > 1
        )

    def to_frame(self) -> DataFrame:
        """Return one row of metrics per model."""
        catalog, best = self.data.catalog, self.best_name
        return create_small_dataframe(
            self.data.rows.sparkSession,
            [
                (name, self.n_rows, len(catalog.used), *score, name == best)
                for name, score in self.scores.items()
            ],
            "model_name string, n_rows bigint, n_features int, n_holdout bigint, "
            "rmse double, r2 double, is_best boolean",
        )


def compare_models(
    data: TrainingSet, estimators: Mapping[str, Estimator] = ESTIMATORS
) -> ModelComparison:
    """Fit each estimator on the training split and evaluate it on the holdout split."""
    with _shared_training_set(data, estimators) as shared_data:
        models = fit_models(shared_data, estimators)
        return ModelComparison(
            data,
            models,
            score_models(shared_data.holdout, models),
            shared_data.rows.count(),
        )


def fit_models(
    data: TrainingSet, estimators: Mapping[str, Estimator]
) -> dict[str, Model]:
    """Fit the estimators concurrently to use cores that would otherwise be idle.

    Forests that differ only in depth share their upper levels, so only the deepest is fitted and then pruned.
    """
    source_names = {
        name: _find_deepest_matching_forest(name, estimators) for name in estimators
    }
    names_to_fit = list(dict.fromkeys(source_names.values()))
    with _shared_training_set(data, estimators) as shared_data:
        fit_tasks = [
            partial(estimators[name].fit, shared_data) for name in names_to_fit
        ]
        models = dict(
            zip(
                names_to_fit,
                run_concurrently(data.rows.sparkSession, fit_tasks),
                strict=True,
            )
        )
    return {
        name: (
            models[name]
            if name == source
            else models[source].limited_to(estimators[name].max_depth)
        )
        for name, source in source_names.items()
    }


def _find_deepest_matching_forest(
    name: str, estimators: Mapping[str, Estimator]
) -> str:
    """Return the name of the deepest forest that differs from ``name`` only in depth, or ``name`` if not a forest."""
    configs = {
        key: replace(est, max_depth=0)
        for key, est in estimators.items()
        if isinstance(est, Forest)
    }
    matching_names = [
        key for key, config in configs.items() if config == configs.get(name)
    ]
    return max(matching_names, key=lambda key: estimators[key].max_depth, default=name)


def _shared_training_set(
    data: TrainingSet, estimators: Mapping[str, Estimator]
) -> AbstractContextManager[TrainingSet]:
    """Materialize one copy of ``data`` for all estimators, unless all are linear and need only one unordered scan."""
    return (
        nullcontext(data)
        if all(isinstance(est, Linear) for est in estimators.values())
        else data.laid_out()
    )


def add_model_predictions(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add a ``<name>_rul`` prediction column for each model, and drop ``features``."""
    for name, model in models.items():
        df = model.predict(df, f"{name}_rul")
    return df.drop("features")


def accuracy_by_model(
    predictions_df: DataFrame, model_names: list[str], keys: tuple[str, ...] = ()
) -> DataFrame:
    """Compute accuracy metrics per ``model_name`` and group from the output of :func:`add_model_predictions`."""
    renamed_df = predictions_df.withColumnsRenamed(
        {f"{name}_rul": name for name in model_names}
    )
    unpivoted_df = renamed_df.unpivot(
        [*keys, "rul"], model_names, "model_name", "predicted_rul"
    )
    return compute_accuracy(
        unpivoted_df, ["model_name", *keys], actual="rul", count="n_rows"
    )


def score_models(df: DataFrame, models: Mapping[str, Model]) -> dict[str, Score]:
    """Evaluate all models on labelled rows in one pass."""
    metric_rows = accuracy_by_model(
        add_model_predictions(df, models), list(models)
    ).collect()
    scores = {name: Score(*metrics) for name, *metrics in metric_rows}
    return {name: scores.get(name, Score()) for name in models}
