"""Column expressions for parsing and validating scalar values."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    from_json,
    get,
    lit,
    lower,
    nanvl,
    nullif,
    schema_of_variant,
    trim,
    try_divide,
    when,
    xxhash64,
)

# A Column, or a SQL expression string such as a column name or a predicate.
Expr = Column | str


def as_column(expression: Expr) -> Column:
    """Convert a SQL expression string to a Column; return a Column unchanged."""
    return expr(expression) if isinstance(expression, str) else expression


def any_of(conditions: Iterable[Expr]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, map(as_column, conditions))


def to_int(value: Expr) -> Column:
    """Cast to INT, returning null if the value doesn't fit."""
    return as_column(value).try_cast("int")


def sentinel_to_null(value: Expr, sentinel: int | float | str) -> Column:
    """Replace ``sentinel``, the source's placeholder for an unknown value, with null."""
    return nullif(as_column(value), lit(sentinel))


def decode_boolean(value: Expr, yes: str = "Y", no: str = "N") -> Column:
    """Map exact matches of ``yes`` to true and ``no`` to false, and anything else to null."""
    text = as_column(value)
    return when(text.isin(yes, no), text == yes)


def nan_to_null(value: Expr) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return nanvl(as_column(value), lit(None))


def finite_or_null(value: Expr) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(value)
    return when(F.abs(number) < float("inf"), number)


def normalize_label(value: Expr) -> Column:
    """Lowercase a label and trim surrounding spaces."""
    return lower(trim(as_column(value)))


def safe_divide(numerator: Expr, denominator: Expr) -> Column:
    """Divide as doubles, returning null if the denominator is 0 or either operand is null."""
    return try_divide(as_column(numerator).cast("double"), as_column(denominator))


def get_json_string(json_expr: Expr, field_name: str) -> Column:
    """Extract a top-level string field from a well-formed JSON object; otherwise return null.

    Spark's JSON parsers accept single quotes, coerce numbers to strings and ignore trailing
    content. For strict parsing, the field is read as a variant, and an appended end marker must
    directly follow the object.
    """
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    json_text = as_column(json_expr)
    end_marker = xxhash64(json_text)
    wrapped_json = concat(
        lit("["), json_text, lit(',{"_end":'), end_marker.cast("string"), lit("}]")
    )
    parsed = from_json(
        wrapped_json,
        f"array<struct<`{field_name}`: variant, _end: bigint>>",
        strict_options,
    )
    value = when(get(parsed, 1)["_end"] == end_marker, get(parsed, 0)[field_name])
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
