"""Parquet writer for warehouse tables and staged data."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Snappy can't compress hex-encoded hashes; Zstandard halves them even at its fastest level.
# Parquet v2 pages use delta encoding for timestamps and sequential numbers.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
}

MAX_OPEN_FILES = 32
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write a DataFrame to a new folder as Parquet, optionally partitioned by ``partition_by``.

    By default, Spark sorts each task's rows by the partition column. Unless already configured,
    the session is set to use up to MAX_OPEN_FILES concurrent writers before falling back to a sort.
    """
    conf = df.sparkSession.conf
    if partition_by and conf.get(_OPEN_FILES_SETTING, None) is None:
        conf.set(_OPEN_FILES_SETTING, MAX_OPEN_FILES)
    df.write.options(**_PARQUET_OPTIONS).parquet(path, partitionBy=partition_by)
