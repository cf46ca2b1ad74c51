"""Feature metadata needed for scoring: which features are used, their order, scaling and imputation values."""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wearcast.functions.sql import double, double_array_literal, quoted
from wearcast.operators.features import feature_names
from wearcast.operators.scaling import (
    ColumnStatistics,
    collect_statistics,
    load_statistics,
    save_statistics,
)
from wearcast.session import create_small_dataframe
from wearcast.sources.storage import Location

_CATALOG_FILE = "features.json"
# Impute features in at least this many slices, since a reading is rarely missing more than a few channels.
_N_SLICES = 4


def pack(df: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Pack the history features of ``channels`` into the array column ``history``, keeping all other columns.

    Spark plans, caches and aggregates one array several times faster than hundreds of columns.
    Channels missing from ``df`` are filled with nulls, but at least one channel must be present.
    """
    history_cols = feature_names(channels)
    input_cols = set(df.columns)
    if input_cols.isdisjoint(history_cols):
        raise ValueError(
            "The input has none of the features that the models are trained on"
        )
    history_sql = ", ".join(
        quoted(name) if name in input_cols else "null" for name in history_cols
    )
    return df.selectExpr(
        *(quoted(name) for name in df.columns if name not in history_cols),
        *(
            f"double(null) AS {quoted(name)}"
            for name in channels
            if name not in input_cols
        ),
        f"array({history_sql}) AS history",
    )


class Feature(NamedTuple):
    """A model input. If it was always null in training, ``fill_mean`` is ``None`` and the feature is unused."""

    name: str
    n_missing: int
    fill_mean: float | None


@dataclass(frozen=True)
class FeatureCatalog:
    """Per-channel training statistics and the ordered features with their imputation means."""

    scaling: Mapping[str, ColumnStatistics]
    features: Sequence[Feature]

    @classmethod
    def fit(
        cls, df: DataFrame, channels: Sequence[str], extra_cols: Sequence[str] = ()
    ) -> "FeatureCatalog":
        """Fit the catalog on a packed feature table in one pass. ``extra_cols`` lists additional feature columns.

        Z-score features come first. Their mean is 0 by definition, so they are not computed here.
        """
        scalar_cols = [*channels, *extra_cols]
        derived_cols = [*feature_names(channels), *extra_cols]
        explode_sql = f"posexplode(concat(array({', '.join(map(quoted, scalar_cols))}), history)) AS (channel, value)"
        stats = collect_statistics(
            df.selectExpr(explode_sql), [*scalar_cols, *feature_names(channels)]
        )
        scaling = {name: stats[name] for name in channels}
        zscore_features = [
            (
                Feature(f"{name}_z", channel_stats.n_missing, 0.0)
                if channel_stats.varies
                else Feature(
                    f"{name}_z", channel_stats.n_missing + channel_stats.n_values, None
                )
            )
            for name, channel_stats in scaling.items()
        ]
        derived_features = [
            Feature(name, stats[name].n_missing, stats[name].mean_value)
            for name in derived_cols
        ]
        return cls(scaling, zscore_features + derived_features)

    @property
    def used(self) -> list[Feature]:
        """The features used as model inputs, in order."""
        return [feature for feature in self.features if feature.fill_mean is not None]

    @property
    def n_rows(self) -> int:
        """The number of readings the catalog was fitted on."""
        return max(
            (stats.n_values + stats.n_missing for stats in self.scaling.values()),
            default=0,
        )

    @property
    def channels(self) -> list[str]:
        return list(self.scaling)

    def design(
        self,
        df: DataFrame,
        keep_cols: Sequence[str],
        input_channels: Sequence[str] | None = None,
    ) -> DataFrame:
        """Select ``keep_cols`` from a packed feature table and assemble the imputed model inputs as ``features``.

        Pass ``input_channels`` if the table's channels differ from the catalog's. Missing channels are imputed.
        """
        input_channels = self.channels if input_channels is None else input_channels
        means = {feature.name: feature.fill_mean for feature in self.used}
        zscore_exprs = {
            f"{name}_z": stats.zscore(
                quoted(name) if name in input_channels else double(None)
            )
            for name, stats in self.scaling.items()
        }
        history_cols = feature_names(self.channels)
        extra_exprs = {
            name: quoted(name)
            for name in means
            if name not in zscore_exprs and name not in history_cols
        }

        def build_imputed_array(exprs: Mapping[str, str]) -> str:
            imputed = [
                f"coalesce({expr}, {double(means[name])})"
                for name, expr in exprs.items()
                if name in means
            ]
            return f"array({', '.join(imputed)})"

        indices = {
            name: index for index, name in enumerate(feature_names(input_channels))
        }
        used = [name for name in history_cols if name in means]
        slices = _imputed_slice_exprs(
            "history",
            [indices.get(name) for name in used],
            [means[name] for name in used],
        )
        array_exprs = [
            build_imputed_array(zscore_exprs),
            *slices,
            build_imputed_array(extra_exprs),
        ]
        return df.selectExpr(
            *map(quoted, keep_cols), f"concat({', '.join(array_exprs)}) AS features"
        )

    def unpack(self) -> list[str]:
        """Return SQL expressions that expand ``features`` into one named column per feature."""
        return [
            f"features[{index}] AS {quoted(feature.name)}"
            for index, feature in enumerate(self.used)
        ]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature. ``place`` is its 1-based position among the used features."""
        positions = {
            feature.name: position for position, feature in enumerate(self.used, 1)
        }
        rows = [
            (name, positions.get(name), n_missing, mean)
            for name, n_missing, mean in self.features
        ]
        return create_small_dataframe(
            spark, rows, "feature string, place int, n_missing bigint, fill_mean double"
        )

    def save(self, directory: Location) -> None:
        """Save the scaling statistics, feature list and imputation means as JSON in ``directory``."""
        save_statistics(self.scaling, directory)
        (directory / _CATALOG_FILE).write_json(
            [feature._asdict() for feature in self.features]
        )

    @classmethod
    def load(cls, directory: Location) -> "FeatureCatalog":
        """Load a saved catalog, or raise ``FileNotFoundError`` naming the missing artifact."""
        features = (directory / _CATALOG_FILE).read_json("feature list and fill means")
        return cls(
            load_statistics(directory), [Feature(**feature) for feature in features]
        )


def _imputed_slice_exprs(
    array_col: str, positions: Sequence[int | None], means: Sequence[float]
) -> Iterator[str]:
    """Yield SQL slices selecting ``positions`` from ``array_col``, imputing null or absent elements with ``means``.

    The imputation loop is interpreted rather than code-generated, so only slices containing a null go through it.
    """

    def get_slice_key(index: int) -> tuple[int, int] | None:
        return (
            None
            if positions[index] is None
            else (positions[index] - index, index * _N_SLICES // len(positions))
        )

    for _, group in groupby(range(len(positions)), get_slice_key):
        indices = list(group)
        start = positions[indices[0]]
        means_sql = double_array_literal(means[index] for index in indices)
        if start is None:
            yield means_sql
            continue
        slice_sql = f"slice({array_col}, {start + 1}, {len(indices)})"
        imputed_sql = f"zip_with({slice_sql}, {means_sql}, (value, mean) -> coalesce(value, mean))"
        # array_contains returns false only if the array has no nulls.
        yield f"if(NOT array_contains({slice_sql}, {double(math.inf)}), {slice_sql}, {imputed_sql})"
