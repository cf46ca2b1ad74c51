"""Labels and per-channel rolling, difference and cumulative features.

Feature windows are row-based rather than ranges of cycle values, and never include future readings.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from wearcast.functions.sql import quoted
from wearcast.operators.groups import Aggregate, Lag, OrderedGroups
from wearcast.operators.ordering import top_n_per_group
from wearcast.operators.readings import Readings
from wearcast.operators.scaling import (
    ColumnStatistics,
    with_zscores,
    with_population_zscores,
)

ROLLING_FEATURES = ("roll_mean", "roll_std")
DIFFERENCE_FEATURES = ("diff1", "diff2")
CUMULATIVE_FEATURES = ("cumsum", "cummax", "cummin")
HISTORY_FEATURES = ROLLING_FEATURES + DIFFERENCE_FEATURES + CUMULATIVE_FEATURES
ROLLING_WINDOW_SIZE = 5

_LAST_CYCLE = Aggregate("last_cycle", "max", "cycle")
_N_READINGS = Aggregate("n_readings", "sum", "1")


def feature_names(
    channels: Sequence[str], suffixes: Sequence[str] = HISTORY_FEATURES
) -> list[str]:
    """Return the feature column names for ``suffixes``, grouped by channel."""
    return [f"{channel}_{suffix}" for channel in channels for suffix in suffixes]


def with_last_cycle(histories: OrderedGroups) -> OrderedGroups:
    """Add ``last_cycle``, the unit's highest cycle."""
    return histories.with_windows(totals=[_LAST_CYCLE])


def with_labels(df: DataFrame) -> DataFrame:
    """Add ``rul``, the cycles remaining until ``last_cycle``, and ``cycle_norm``, the fraction of lifetime elapsed.

    Both are only meaningful for units that ran to failure. An existing ``rul`` column is preserved.
    """
    rul_exprs = [] if "rul" in df.columns else ["last_cycle - cycle AS rul"]
    return df.selectExpr("*", *rul_exprs, "try_divide(cycle, last_cycle) AS cycle_norm")


def label_histories(histories: OrderedGroups) -> DataFrame:
    """Return the rows of run-to-failure histories with ``last_cycle``, ``rul`` and ``cycle_norm`` added."""
    return with_labels(with_last_cycle(histories).rows())


def compute_history_features(
    readings: Readings,
    suffixes: Sequence[str] = HISTORY_FEATURES,
    window_size: int = ROLLING_WINDOW_SIZE,
    units_df: DataFrame | None = None,
) -> DataFrame:
    """Return the current readings with each unit's ``last_cycle`` and ``n_readings``, plus these features:

    - ``roll_mean``, ``roll_std``: mean and sample standard deviation over the last ``window_size``
      readings. The standard deviation is 0 with fewer than two values.
    - ``diff1``, ``diff2``: first- and second-order differences between consecutive readings;
      0 where a value is missing.
    - ``cumsum``, ``cummax``, ``cummin``: cumulative aggregates; null where the current value is null.

    If given, ``units_df`` (one row per unit) restricts the result to those units and adds its columns.
    """
    unknown = set(suffixes) - set(HISTORY_FEATURES)
    if unknown:
        raise ValueError(f"Unknown features: {', '.join(sorted(unknown))}")
    histories = (
        readings.histories()
        if units_df is None
        else readings.histories().join(units_df)
    )
    return _compute_window_features(histories, readings.channels, suffixes, window_size)


def _compute_window_features(
    histories: OrderedGroups,
    channels: Sequence[str],
    suffixes: Sequence[str],
    window_size: int,
) -> DataFrame:
    lags = range(1, _max_lookback(suffixes, window_size) + 1)
    windowed = histories.with_windows(
        lags=[
            Lag(_lag_column_name(channel, lag), quoted(channel), lag)
            for lag in lags
            for channel in channels
        ],
        running=_cumulative_aggregates(channels, suffixes),
        totals=[_LAST_CYCLE, _N_READINGS],
    )
    return _derive_features(windowed.rows(), channels, suffixes, window_size)


def feature_table(
    readings: Readings, statistics: Mapping[str, ColumnStatistics] | None = None
) -> DataFrame:
    """Build a table of keys, z-scores, ``rul``, history features and ``cycle_norm`` from run-to-failure readings.

    If ``statistics`` is omitted, scaling statistics are computed from the readings.
    """
    channels = readings.channels
    histories = readings.histories()
    df = with_labels(
        _compute_window_features(
            histories, channels, HISTORY_FEATURES, ROLLING_WINDOW_SIZE
        )
    )
    scaled_df = (
        with_zscores(df, statistics)
        if statistics
        else with_population_zscores(df, histories.rows(), channels)
    )
    columns = [
        *readings.unit,
        "cycle",
        *feature_names(channels, ["z"]),
        "rul",
        *feature_names(channels),
        "cycle_norm",
    ]
    return scaled_df.selectExpr(*map(quoted, columns))


def compute_last_cycle_features(readings: Readings) -> DataFrame:
    """Return the :func:`compute_history_features` row for each unit's last cycle, without computing earlier rows."""
    return features_from_summaries(summarize_histories(readings), readings.channels)


def summarize_histories(readings: Readings) -> DataFrame:
    """Return one row per unit with the recent readings and overall aggregates needed for its latest features."""
    struct_sql = f"struct({', '.join(map(quoted, readings.channels))})"
    lag_exprs = [
        f"first({struct_sql}) FILTER (WHERE n_readings - __number = {lag})"
        for lag in range(ROLLING_WINDOW_SIZE)
    ]
    agg_exprs = [
        "max(cycle) AS cycle",
        "count(*) AS n_readings",
        f"array_compact(array({', '.join(lag_exprs)})) AS __recent",
        *(
            f"{func}({expr}) AS {quoted(name)}"
            for name, func, expr in _cumulative_aggregates(readings.channels)
        ),
    ]
    return (
        readings.histories()
        .with_windows(running=[Aggregate("__number", "sum", "1")], totals=[_N_READINGS])
        .summarize(lambda df: df.groupBy(*readings.unit).agg(*map(F.expr, agg_exprs)))
    )


def merge_history_summaries(
    summaries_df: DataFrame, unit_cols: Sequence[str], channels: Sequence[str]
) -> DataFrame:
    """Merge summaries of disjoint cycle ranges into one history summary per unit."""
    totals_df = summaries_df.groupBy(*unit_cols).agg(
        F.max("cycle").alias("cycle"),
        F.sum("n_readings").alias("n_readings"),
        *(
            F.expr(f"{func}({quoted(name)}) AS {quoted(name)}")
            for name, func, _ in _cumulative_aggregates(channels)
        ),
    )
    newest_first_sql = (
        "flatten(sort_array(collect_list(struct(place, __recent))).__recent)"
    )
    recent_df = (
        top_n_per_group(summaries_df, unit_cols, [desc("cycle")], ROLLING_WINDOW_SIZE)
        .groupBy(*unit_cols)
        .agg(F.expr(f"slice({newest_first_sql}, 1, {ROLLING_WINDOW_SIZE}) AS __recent"))
    )
    return totals_df.join(recent_df, list(unit_cols))


def features_from_summaries(
    summaries_df: DataFrame, channels: Sequence[str]
) -> DataFrame:
    """Compute the history features for the last reading of each summary."""
    lag_exprs = [
        f"get(__recent, {lag}).{quoted(channel)} AS {quoted(_lag_column_name(channel, lag))}"
        for lag in range(ROLLING_WINDOW_SIZE)
        for channel in channels
    ]
    return _derive_features(
        summaries_df.selectExpr("*", "cycle AS last_cycle", *lag_exprs),
        channels,
        HISTORY_FEATURES,
        ROLLING_WINDOW_SIZE,
    )


def _max_lookback(suffixes: Sequence[str], window_size: int) -> int:
    """Return the number of preceding readings the features require."""
    lookbacks = {
        "roll_mean": window_size - 1,
        "roll_std": window_size - 1,
        "diff1": 1,
        "diff2": 2,
    }
    return max((lookbacks.get(suffix, 0) for suffix in suffixes), default=0)


def _lag_column_name(channel: str, lag: int) -> str:
    return f"__{channel}_back{lag}" if lag else channel


def _cumulative_aggregates(
    channels: Sequence[str], suffixes: Sequence[str] = CUMULATIVE_FEATURES
) -> list[Aggregate]:
    return [
        Aggregate(f"__{channel}_{suffix}", suffix.removeprefix("cum"), quoted(channel))
        for channel in channels
        for suffix in suffixes
        if suffix in CUMULATIVE_FEATURES
    ]


def _derive_features(
    df: DataFrame, channels: Sequence[str], suffixes: Sequence[str], window_size: int
) -> DataFrame:
    """Replace the temporary columns (prefixed with ``__``) with the features derived from them."""
    passthrough_cols = [
        quoted(name) for name in df.columns if not name.startswith("__")
    ]
    if set(suffixes) & set(ROLLING_FEATURES):
        df = _with_rolling_means(df, channels, window_size)
    feature_exprs = {
        channel: _feature_expressions(channel, window_size) for channel in channels
    }
    return df.selectExpr(
        *passthrough_cols,
        *(
            f"{feature_exprs[channel][suffix]} AS {quoted(f'{channel}_{suffix}')}"
            for channel in channels
            for suffix in suffixes
        ),
    )


def _with_rolling_means(
    df: DataFrame, channels: Sequence[str], window_size: int
) -> DataFrame:
    """Add the non-null count and mean of each rolling window.

    Arithmetic on lag columns is about twice as fast as a sliding window, which recomputes its aggregates
    for every row. Averaging offsets from one of the values keeps the mean exact for constant input.
    """
    count_exprs, mean_exprs = [], []
    for channel in channels:
        lag_cols = [
            quoted(_lag_column_name(channel, lag)) for lag in range(window_size)
        ]
        origin, count, mean = (
            quoted(f"__{channel}_{suffix}") for suffix in ("origin", "count", "mean")
        )
        offset_sum = (
            " + ".join(f"coalesce({col} - {origin}, 0D)" for col in lag_cols[1:])
            or "0D"
        )
        count_exprs.append(f"coalesce({', '.join(lag_cols)}) AS {origin}")
        count_exprs.append(
            f"{' + '.join(f'double({col} IS NOT NULL)' for col in lag_cols)} AS {count}"
        )
        mean_exprs.append(f"{origin} + try_divide({offset_sum}, {count}) AS {mean}")
    return df.selectExpr("*", *count_exprs).selectExpr("*", *mean_exprs)


def _feature_expressions(channel: str, window_size: int) -> dict[str, str]:
    current, lag1, lag2 = (quoted(_lag_column_name(channel, lag)) for lag in range(3))
    count = quoted(f"__{channel}_count")
    mean = quoted(f"__{channel}_mean")
    sum_squares = " + ".join(
        f"coalesce(pow({quoted(_lag_column_name(channel, lag))} - {mean}, 2D), 0D)"
        for lag in range(window_size)
    )
    return {
        "roll_mean": mean,
        "roll_std": f"if({count} > 1D, sqrt(({sum_squares}) / ({count} - 1D)), 0D)",
        "diff1": f"coalesce({current} - {lag1}, 0D)",
        "diff2": f"coalesce(({current} - {lag1}) - ({lag1} - {lag2}), 0D)",
        **{
            suffix: f"if({current} IS NULL, null, {quoted(f'__{channel}_{suffix}')})"
            for suffix in CUMULATIVE_FEATURES
        },
    }
