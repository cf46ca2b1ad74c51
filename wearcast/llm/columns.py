"""Column helpers for DataFrames that may contain arbitrary caller-defined columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64


def sanitize_text(text_col: str) -> Column:
    """Cast ``text_col`` to string, converting nulls to empty strings and replacing invalid UTF-8."""
    return make_valid_utf8(coalesce(col(text_col).cast("string"), lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column, **aliases: str) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing any existing columns with the same names."""
    tmp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(tmp_col, struct)
    fields = struct_df.schema[tmp_col].dataType.names
    return struct_df.withColumns(
        {aliases.get(field, field): col(tmp_col)[field] for field in fields}
    ).drop(tmp_col)


def row_identity_keys(id_col: str, text_col: str) -> tuple[Column, Column]:
    """Return two non-null 64-bit hashes that form a composite key identifying a row by its id and text."""
    return xxhash64(id_col), xxhash64(sanitize_text(text_col))
