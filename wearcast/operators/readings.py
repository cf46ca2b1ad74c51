"""Raw sensor readings and the cleaned, deduplicated views used by jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wearcast.functions.numbers import finite_or_null, parse_integer, trim_blanks
from wearcast.functions.sql import quoted
from wearcast.operators.groups import OrderedGroups
from wearcast.operators.ordering import get_latest_per_key
from wearcast.schema import CHANNELS, require_columns

HAS_KEY = "(unit_id IS NOT NULL AND cycle IS NOT NULL)"


@dataclass(frozen=True)
class Readings:
    """Raw readings, which may contain duplicates, corrections, null keys and invalid values.

    ``unit`` lists the columns that identify a unit. For each unit and cycle, the row with the highest
    ``version`` is current; without a version column, an arbitrary row is kept. ``unit_counts``, a
    materialized table of each unit's ``n_rows``, lets :meth:`histories` skip estimating group sizes.
    """

    rows: DataFrame
    unit: tuple[str, ...] = ("unit_id",)
    version: str | None = "reading_id"
    channels: tuple[str, ...] = CHANNELS
    unit_counts: DataFrame | None = None

    def keyed(self) -> DataFrame:
        """Return the raw rows with a non-null unit and cycle."""
        return self.rows.filter(HAS_KEY)

    def unkeyed(self) -> DataFrame:
        """Return the raw rows that jobs cannot use because the unit or cycle is null."""
        return self.rows.filter(f"NOT {HAS_KEY}")

    def clean(self, df: DataFrame) -> DataFrame:
        """Replace non-finite channel values in ``df`` with null."""
        return df.selectExpr(
            *(
                (
                    f"{finite_or_null(quoted(name))} AS {quoted(name)}"
                    if name in self.channels
                    else quoted(name)
                )
                for name in df.columns
            )
        )

    def current(self) -> DataFrame:
        """Return cleaned readings, deduplicated by unit and cycle and evenly partitioned."""
        return self._current(self.keyed(), [*self.unit, "cycle"])

    def histories(self) -> OrderedGroups:
        """Return cleaned, deduplicated readings, grouped by unit and ordered by cycle."""
        return OrderedGroups.of(
            self.keyed(), self.unit, "cycle", self.unit_counts
        ).merge_ties(self._current)

    def cycles(self) -> OrderedGroups:
        """Return each unit's distinct cycles without reading any channel columns."""
        groups = OrderedGroups.of(
            self.keyed().select(*self.unit, "cycle"), self.unit, "cycle"
        )
        return groups.merge_ties(DataFrame.dropDuplicates)

    def last_cycles(self) -> DataFrame:
        """Return the maximum ``cycle`` for each unit."""
        return self.keyed().groupBy(*self.unit).agg(F.max("cycle").alias("cycle"))

    def _current(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return self.clean(
            get_latest_per_key(df, keys, self.version)
            if self.version
            else df.dropDuplicates(keys)
        )


def as_readings(
    df: DataFrame,
    unit_col: str | None = None,
    cycle_col: str | None = None,
    version_col: str | None = None,
) -> Readings:
    """Convert a DataFrame to :class:`Readings`. The unit and cycle default to its first two columns.

    String or fractional keys are truncated to integers, and unparseable keys become null.
    A column named ``rul`` (case-insensitive) is kept as the label. All other columns are channels.
    """
    if len(df.columns) < 2:
        raise ValueError(
            f"Readings need at least two columns, a unit and a cycle; found {df.columns}"
        )
    unit_col, cycle_col = unit_col or df.columns[0], cycle_col or df.columns[1]
    version_cols = [version_col] if version_col else []
    require_columns(df, [unit_col, cycle_col, *version_cols])
    label_cols = [name for name in df.columns if name.lower() == "rul"]
    channels = tuple(
        name
        for name in df.columns
        if name not in (unit_col, cycle_col, *version_cols, *label_cols)
    )

    def parse_key(name: str) -> str:
        return parse_integer(trim_blanks(f"string({quoted(name)})"))

    parsed_df = df.selectExpr(
        f"{parse_key(unit_col)} AS unit_id",
        f"{parse_key(cycle_col)} AS cycle",
        *map(quoted, version_cols),
        *(f"{quoted(name)} AS rul" for name in label_cols),
        *(f"try_cast({quoted(name)} AS double) AS {quoted(name)}" for name in channels),
    )
    return Readings(parsed_df, version=version_col, channels=channels)


def get_last_known_values(readings: Readings, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per unit with each channel's last non-null value in cycle order.

    ``cycle`` and the ``keep`` columns come from the unit's last reading. ``n_stale`` counts the
    channels whose value is older than that reading.
    """
    non_null_cycles = {
        channel: f"if({channel} IS NULL, null, cycle)"
        for channel in map(quoted, readings.channels)
    }
    n_stale_expr = " + ".join(
        f"if(max({cycle_expr}) < max(cycle), 1, 0)"
        for cycle_expr in non_null_cycles.values()
    )
    agg_exprs = [
        "max(cycle) AS cycle",
        *(f"max_by({quoted(name)}, cycle) AS {quoted(name)}" for name in keep),
        "count(*) AS n_readings",
        *(
            f"max_by({channel}, {cycle_expr}) AS {channel}"
            for channel, cycle_expr in non_null_cycles.items()
        ),
        f"{n_stale_expr} AS n_stale",
    ]
    return readings.histories().summarize(
        lambda df: df.groupBy(*readings.unit).agg(*map(expr, agg_exprs))
    )
