"""Content hashes for identifying rows without a key and detecting attribute changes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, md5

from tripledger.functions.values import Expr, as_column


def content_hash(*values: Expr) -> Column:
    """Return the lowercase hex MD5 of the values, cast to strings and joined with ``|``.

    Nulls become empty strings to preserve their position; ``concat_ws`` alone would skip them.
    """
    string_columns = [
        coalesce(as_column(value).cast("string"), lit("")) for value in values
    ]
    return md5(concat_ws("|", *string_columns))
