"""Schema contracts: a table's required columns and how each is derived from its source."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


@dataclass(frozen=True)
class Field:
    """An output column, derived by applying ``convert`` to its source column names."""

    name: str
    sources: Sequence[str]
    convert: Callable[..., Column] = col

    @cached_property
    def column(self) -> Column:
        """The aliased column expression for this field."""
        return self.convert(*self.sources).alias(self.name)


def column_drift(
    df: DataFrame, expected_cols: Iterable[str]
) -> tuple[list[str], list[str]]:
    """Return the missing and unexpected column names, lowercased and sorted."""
    actual = {name.lower() for name in df.columns}
    expected = {name.lower() for name in expected_cols}
    return sorted(expected - actual), sorted(actual - expected)


def require_columns(
    df: DataFrame, required_cols: Iterable[str], source: str = "the input"
) -> None:
    """Raise :class:`MissingColumnsError` listing any missing columns, without reading data."""
    missing, _ = column_drift(df, required_cols)
    if missing:
        raise MissingColumnsError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )


def apply_contract(
    df: DataFrame, fields: Sequence[Field], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the contract fields, then the passthrough columns in ``keep``, dropping the rest."""
    require_columns(
        df, [*(source for field in fields for source in field.sources), *keep]
    )
    return df.select(*(field.column for field in fields), *keep)


def conform(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Lowercase column names and cast to the schema's types, preserving any extra columns."""
    require_columns(df, schema)
    renamed_df = df.toDF(*(column.lower() for column in df.columns))
    cols_to_cast = [
        name for name, dtype in renamed_df.dtypes if schema.get(name, dtype) != dtype
    ]
    return renamed_df.withColumns(
        {name: col(name).cast(schema[name]) for name in cols_to_cast}
    )
