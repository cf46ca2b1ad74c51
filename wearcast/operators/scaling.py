"""Per-column statistics, z-score scaling and mean imputation."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, count, stddev_pop, when

from wearcast.functions.sql import double, quoted
from wearcast.operators.channels import unpivot_channels
from wearcast.operators.joins import skew_safe_join, can_broadcast
from wearcast.operators.readings import Readings
from wearcast.sources.storage import Location, checkpoint

_STATISTICS_FILE = "statistics.json"


@dataclass(frozen=True)
class ColumnStatistics:
    """Statistics of one column's non-null values. ``std_value`` is the population standard deviation."""

    n_values: int = 0
    n_missing: int = 0
    mean_value: float | None = None
    std_value: float | None = None
    min_value: float | None = None
    max_value: float | None = None

    @property
    def varies(self) -> bool:
        """Whether min and max differ. Rounding can make the standard deviation nonzero even for a constant column."""
        return self.min_value != self.max_value

    def zscore(self, expr: str) -> str:
        """Return SQL for the z-score of ``expr``, which is null if the column is constant."""
        if not self.varies:
            return double(None)
        return (
            f"try_divide({expr} - {double(self.mean_value)}, {double(self.std_value)})"
        )


def compute_value_statistics(
    values_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the :class:`ColumnStatistics` fields of the ``value`` column per group and ``channel`` index."""
    min_value = F.min("value")
    max_value = F.max("value")
    return values_df.groupBy(*keys, "channel").agg(
        count("value").alias("n_values"),
        (count("*") - count("value")).alias("n_missing"),
        when(min_value == max_value, min_value)
        .otherwise(avg("value"))
        .alias("mean_value"),
        stddev_pop("value").alias("std_value"),
        min_value.alias("min_value"),
        max_value.alias("max_value"),
    )


def collect_statistics(
    values_df: DataFrame, names: Sequence[str]
) -> dict[str, ColumnStatistics]:
    """Collect statistics for each ``channel`` index in ``values_df``, keyed by the matching entry in ``names``."""
    by_index = {
        index: ColumnStatistics(*fields)
        for index, *fields in compute_value_statistics(values_df).collect()
    }
    return {
        name: by_index.get(index, ColumnStatistics())
        for index, name in enumerate(names)
    }


def fit_statistics(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStatistics]:
    """Compute statistics for ``columns`` in a single pass over ``df``."""
    return collect_statistics(unpivot_channels(df, columns), columns)


def save_statistics(
    statistics: Mapping[str, ColumnStatistics], folder: Location
) -> None:
    """Save per-column statistics as JSON in ``folder``."""
    (folder / _STATISTICS_FILE).write_json(
        {name: asdict(stats) for name, stats in statistics.items()}
    )


def load_statistics(folder: Location) -> dict[str, ColumnStatistics]:
    """Load the statistics written by :func:`save_statistics`, or raise ``FileNotFoundError``."""
    saved_stats = (folder / _STATISTICS_FILE).read_json(
        "training statistics (scaling and fill means)"
    )
    return {name: ColumnStatistics(**fields) for name, fields in saved_stats.items()}


def with_zscores(
    df: DataFrame, statistics: Mapping[str, ColumnStatistics]
) -> DataFrame:
    """Add a ``<column>_z`` z-score for each column in ``statistics``."""
    return df.selectExpr(
        "*",
        *(
            f"{stats.zscore(quoted(name))} AS {quoted(f'{name}_z')}"
            for name, stats in statistics.items()
        ),
    )


def with_population_zscores(
    df: DataFrame, population_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_z`` using ``population_df`` statistics, in one query plan so both inputs can share a shuffle."""
    stat_exprs = [
        f"avg({col}), if(min({col}) < max({col}), stddev_pop({col}), null)"
        for col in map(quoted, columns)
    ]
    zscore_exprs = (
        f"try_divide({quoted(name)} - _scale[{2 * index}], _scale[{2 * index + 1}]) AS {quoted(f'{name}_z')}"
        for index, name in enumerate(columns)
    )
    stats_subquery = population_df.selectExpr(
        f"array({', '.join(stat_exprs)})"
    ).scalar()
    return df.withColumn("_scale", stats_subquery).selectExpr(
        "* EXCEPT (_scale)", *zscore_exprs
    )


def fill_with_means(
    df: DataFrame, statistics: Mapping[str, ColumnStatistics]
) -> DataFrame:
    """Impute nulls with the means from ``statistics``, and count each row's imputed values in ``n_filled``."""
    means = {
        name: stats.mean_value for name, stats in statistics.items() if stats.n_values
    }
    n_filled_expr = " + ".join(
        ["0", *(f"int({quoted(name)} IS NULL)" for name in means)]
    )
    return df.selectExpr(
        *(
            (
                f"coalesce({quoted(name)}, {double(means[name])}) AS {quoted(name)}"
                if name in means
                else quoted(name)
            )
            for name in df.columns
        ),
        f"{n_filled_expr} AS n_filled",
    )


def with_group_zscores(readings: Readings, group_col: str) -> DataFrame:
    """Return the current readings with ``<channel>_z`` z-scores computed within each ``group_col`` group."""
    stat_exprs, zscore_exprs = [], []
    for name in readings.channels:
        value_col = quoted(name)
        mean_col = quoted(f"_mean_{name}")
        std_col = quoted(f"_std_{name}")
        stat_exprs.append(f"avg({value_col}) AS {mean_col}")
        stat_exprs.append(
            f"if(min({value_col}) < max({value_col}), stddev_pop({value_col}), null) AS {std_col}"
        )
        zscore_exprs.append(
            f"try_divide({value_col} - {mean_col}, {std_col}) AS {quoted(f'{name}_z')}"
        )

    def compute_group_stats(df: DataFrame) -> DataFrame:
        return df.groupBy(group_col).agg(*map(F.expr, stat_exprs))

    current_df = readings.current()
    # Estimate the broadcast size from the group column alone so both uses of the readings can share one shuffle.
    if can_broadcast(
        readings.rows.select(group_col).distinct(), extra_columns=len(stat_exprs)
    ):
        joined_df = current_df.join(
            broadcast(compute_group_stats(current_df)), group_col
        )
    else:
        current_df = checkpoint(current_df)
        joined_df = skew_safe_join(
            current_df, compute_group_stats(current_df), [group_col]
        )
    return joined_df.selectExpr(*map(quoted, current_df.columns), *zscore_exprs)
