"""Parse headerless reading files, where each line has a unit, a cycle and one field per channel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, split

from wearcast.functions.numbers import (
    finite_or_null,
    parse_double,
    parse_finite,
    parse_integer,
)
from wearcast.operators.ordering import get_latest_per_key
from wearcast.operators.readings import Readings
from wearcast.schema import CHANNELS
from wearcast.sources.lines import FileKind, drop_blank_lines, read_lines


class LineReadings(Readings):
    """Readings with unparsed channel values.

    Only the keys are parsed up front. Raw lines are smaller than their parsed values, so they are
    shuffled as text and parsed only after deduplication.
    """

    def unkeyed(self) -> DataFrame:
        return drop_blank_lines(super().unkeyed()).select(
            "dataset", "line_id", "line_text"
        )

    def clean(self, df: DataFrame) -> DataFrame:
        fields = split("line_text", " ", _n_fields(self.channels) + 1)
        return _parse_channels(
            df.withColumn("_fields", fields).drop("line_text"), self.channels
        )


def parse_lines(
    lines_df: DataFrame,
    channels: Sequence[str] = CHANNELS,
    file_key: Sequence[str] = ("dataset",),
) -> LineReadings:
    """Parse lines delimited by single spaces, so two consecutive spaces produce an empty field.

    Fields that are missing or not finite decimals become null, and extra fields are ignored. Unit
    IDs are scoped to the file identified by ``file_key``. A later line supersedes an earlier one
    with the same key.
    """
    unit_expr = "substring_index(line_text, ' ', 1)"
    cycle_expr = "split_part(substring_index(line_text, ' ', 2), ' ', 2)"
    keyed_df = lines_df.selectExpr(
        "*",
        f"{parse_integer(unit_expr)} AS unit_id",
        f"{parse_integer(cycle_expr)} AS cycle",
    )
    return LineReadings(keyed_df, (*file_key, "unit_id"), "line_id", tuple(channels))


def load_readings(
    spark: SparkSession,
    data_dir: str,
    kind: FileKind,
    channels: Sequence[str] | None = CHANNELS,
    dataset: str | None = None,
) -> LineReadings:
    """Load readings from files of the given kind. With ``channels=None``, infer the channels from the data."""
    lines_df = read_lines(spark, data_dir, kind, dataset)
    return parse_lines(
        lines_df, discover_channels(lines_df) if channels is None else channels
    )


def count_field_values(lines_df: DataFrame) -> DataFrame:
    """Count occurrences (``weight``) of each ``value`` per dataset and ``field_no``.

    Lines may have any number of fields. Counting before parsing means each distinct string is parsed once.
    ``value`` is null for strings that are not finite decimals, and different strings may yield the same value.
    """
    fields_df = drop_blank_lines(lines_df).selectExpr(
        "dataset", "posexplode(split(line_text, ' ')) AS (field_no, field)"
    )
    counts_df = fields_df.groupBy("dataset", "field_no", "field").agg(
        count("*").alias("weight")
    )
    return counts_df.selectExpr(
        "dataset", "field_no", f"{parse_finite('field')} AS value", "weight"
    )


def discover_channels(lines_df: DataFrame) -> tuple[str, ...]:
    """Return channels with a numeric value in any current reading, for files with an unknown field count."""
    numeric_fields_df = (
        _count_numeric_fields(lines_df)
        .filter("field_no >= 2")
        .agg(collect_set("field_no"))
    )
    return tuple(f"c{field_no}" for field_no in sorted(numeric_fields_df.first()[0]))


def dataset_shapes(lines_df: DataFrame) -> DataFrame:
    """Return the current reading count (``n_rows``) and numeric ``channels`` for each dataset with current readings."""
    field_numbers_expr = (
        "sort_array(collect_list(field_no) FILTER (WHERE field_no >= 2))"
    )
    channels_col = expr(
        f"transform({field_numbers_expr}, number -> concat('c', number)) AS channels"
    )
    return (
        _count_numeric_fields(lines_df)
        .groupBy("dataset")
        .agg(F.max("n_values").alias("n_rows"), channels_col)
    )


def _count_numeric_fields(lines_df: DataFrame) -> DataFrame:
    """Count numeric values in the current readings per dataset and ``field_no``, omitting fields with none."""
    readings = parse_lines(lines_df)
    latest_df = get_latest_per_key(
        readings.keyed(), [*readings.unit, "cycle"], readings.version
    )
    value_counts_df = count_field_values(latest_df).filter(
        "field_no < 2 OR value IS NOT NULL"
    )
    return value_counts_df.groupBy("dataset", "field_no").agg(
        F.sum("weight").alias("n_values")
    )


def parse_tokens(lines_df: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Parse lines treating consecutive spaces and tabs as one delimiter, so an empty field shifts later values left.

    Return one row per non-blank line, with its token count in ``n_tokens``.
    """
    tokens_df = drop_blank_lines(lines_df).selectExpr(
        "line_id",
        "dataset",
        r"array_remove(split(replace(line_text, '\t', ' '), ' '), '') AS _fields",
    )
    keyed_df = tokens_df.selectExpr(
        "*",
        "size(_fields) AS n_tokens",
        f"{parse_integer('get(_fields, 0)')} AS unit_id",
        f"{parse_integer('get(_fields, 1)')} AS cycle",
    )
    return _parse_channels(keyed_df, channels)


def _field_number(channel: str) -> int:
    return int(channel.removeprefix("c"))


def _n_fields(channels: Sequence[str]) -> int:
    return max(map(_field_number, channels), default=1) + 1


def _parse_channels(df: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Replace the string array ``_fields`` with parsed channel columns.

    All channels are parsed in one array transform. Repeating the parse expression per channel would
    generate a method too large for the JVM to compile.
    """
    passthrough_cols = [name for name in df.columns if name != "_fields"]
    doubles_expr = f"transform(slice(_fields, 3, {_n_fields(channels) - 2}), field -> {parse_double('field')})"
    parsed_df = df.selectExpr(
        *passthrough_cols,
        f"transform({doubles_expr}, number -> {finite_or_null('number')}) AS _values",
    )
    return parsed_df.selectExpr(
        *passthrough_cols,
        *(f"get(_values, {_field_number(name) - 2}) AS {name}" for name in channels),
    )
