"""Labelled, imputed model inputs, split into training and holdout sets."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from wearcast.models.binned import BinnedRows, EmptyTrainingSetError, binned_rows
from wearcast.models.catalog import FeatureCatalog, pack
from wearcast.operators.features import compute_history_features, with_labels
from wearcast.operators.readings import Readings
from wearcast.operators.splits import (
    IS_HOLDOUT,
    IS_TRAIN,
    SEED,
    split_by_row,
    split_by_unit,
)
from wearcast.session import cached

SPLITS = ("row", "unit")
Split = Literal["row", "unit"] | Column | None


@dataclass(frozen=True)
class TrainingSet:
    """Training data. ``rows`` contains the ``key`` columns, ``side``, ``rul`` and the ``features`` array."""

    rows: DataFrame
    key: tuple[str, ...]
    catalog: FeatureCatalog
    binned: BinnedRows | None = None

    @classmethod
    def of(
        cls, df: DataFrame, unit_cols: Sequence[str], catalog: FeatureCatalog
    ) -> "TrainingSet":
        """Impute a packed, labelled feature table. Without a ``side`` column, all rows are used for training."""
        if not catalog.n_rows:
            raise EmptyTrainingSetError
        if "side" not in df.columns:
            df = df.withColumn("side", lit("train"))
        key_cols = (*unit_cols, "cycle")
        return cls(catalog.design(df, [*key_cols, "side", "rul"]), key_cols, catalog)

    @classmethod
    def holding_out_units(
        cls,
        df: DataFrame,
        readings: Readings,
        split_col: Column,
        extra_cols: Sequence[str] = (),
    ) -> "TrainingSet":
        """Split by ``split_col`` and fit scaling and imputation statistics on the training split only."""
        split_df = df.select("*", split_col)
        return cls.of(
            split_df,
            readings.unit,
            FeatureCatalog.fit(
                split_df.filter(IS_TRAIN), readings.channels, extra_cols
            ),
        )

    @contextmanager
    def laid_out(self, seed: int = SEED) -> Iterator["TrainingSet"]:
        """Yield this dataset with its training split binned and cached within the context, for reuse by all trees."""
        if self.binned and self.binned.seed == seed:
            yield self
            return
        with binned_rows(self.train, self.key, seed) as binned:
            yield replace(self, binned=binned)

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(IS_TRAIN)

    @property
    def holdout(self) -> DataFrame:
        return self.rows.filter(IS_HOLDOUT)


def build_labelled_features(readings: Readings) -> DataFrame:
    """Build the packed, labelled feature table from run-to-failure readings."""
    return with_labels(pack(compute_history_features(readings), readings.channels))


@contextmanager
def training_set(
    readings: Readings, split: Split = "row", include_cycle_norm: bool = False
) -> Iterator[TrainingSet]:
    """Prepare run-to-failure readings for training, caching their features within the context.

    ``split`` selects a 20% holdout by row or by unit, or supplies the ``side`` column directly. A row split
    evaluates interpolation within known units. A unit split evaluates generalization to unseen units, which
    are also excluded from scaling and imputation statistics. Features are always computed before splitting.
    ``include_cycle_norm`` adds the elapsed fraction of a unit's lifetime as a feature, which leaks the label.
    """
    with training_sets(readings, [split], include_cycle_norm) as (dataset,):
        yield dataset


@contextmanager
def training_sets(
    readings: Readings, splits: Sequence[Split], include_cycle_norm: bool = False
) -> Iterator[list[TrainingSet]]:
    """Yield a list with one :func:`training_set` per split, all sharing one cached feature table."""
    for split in splits:
        if isinstance(split, str) and split not in SPLITS:
            raise ValueError(
                f"Unknown split '{split}'; choose one of {', '.join(SPLITS)}"
            )
    extra_cols = ["cycle_norm"] if include_cycle_norm else []
    with cached(build_labelled_features(readings)) as features_df:
        yield [_divided(features_df, readings, split, extra_cols) for split in splits]


def _divided(
    df: DataFrame, readings: Readings, split: Split, extra_cols: Sequence[str]
) -> TrainingSet:
    if isinstance(split, str) and split == "unit":
        split_col = split_by_unit(readings.keyed(), readings.unit, min_units=2)
        return TrainingSet.holding_out_units(df, readings, split_col, extra_cols)
    split_col = (
        split_by_row([*readings.unit, "cycle"]) if isinstance(split, str) else split
    )
    split_df = df if split_col is None else df.select("*", split_col)
    return TrainingSet.of(
        split_df, readings.unit, FeatureCatalog.fit(df, readings.channels, extra_cols)
    )
