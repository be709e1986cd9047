"""Readers for source tables, monthly trip files, the zone lookup and file streams."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, count, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripledger.operators.contract import conform, require_columns
from tripledger.sources import schemas

# Streams process a backlog in micro-batches of this size, publishing each before starting the next.
MAX_BATCH_BYTES = 256 * 1024**3

# Temporary column holding each row's source file path; dropped once the file is validated.
FILE_PATH_COLUMN = "_file_path"


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path to ``<table_name>.parquet``, which may be a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a source table without transforming it."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def read_trip_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read monthly trip files or globs into one DataFrame, adding the file name as ``source_file``.

    Schemas are merged, so columns added in later files are null for earlier ones. Fails if a path
    is missing or unreadable, or if any file lacks a required column. The column check triggers a
    scan of the data.
    """
    raw_df = spark.read.option("mergeSchema", True).parquet(*paths)
    metadata_columns = {
        "source_file": col("_metadata.file_name"),
        FILE_PATH_COLUMN: col("_metadata.file_path"),
    }
    return validate_file_columns(
        conform(raw_df.withColumns(metadata_columns), schemas.RAW_TRIPS_SCHEMA),
        schemas.TRIP_FILE_SCHEMA,
    )


def validate_file_columns(df: DataFrame, required_columns: Iterable[str]) -> DataFrame:
    """Validate that every source file has the required columns, then drop ``FILE_PATH_COLUMN``.

    Spark reads missing columns as null, so only files with an all-null column are reopened to
    check whether that column is absent from their schema.
    """
    all_null_exprs = [when(count(name) == 0, name) for name in required_columns]
    files_df = df.groupBy(FILE_PATH_COLUMN).agg(
        array_compact(array(*all_null_exprs)).alias("empty")
    )
    for file_uri, all_null_columns in files_df.where("size(empty) > 0").collect():
        path = unquote(file_uri)
        source_df = df.sparkSession.read.parquet(
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
        )
        require_columns(source_df, all_null_columns, source=path)
    return df.drop(FILE_PATH_COLUMN)


def read_csv(
    spark: SparkSession, path: str, type_overrides: schemas.Schema | None = None
) -> DataFrame:
    """Read a UTF-8 CSV file with a header, inferring types for columns not in ``type_overrides``.

    Quotes, commas, line breaks and surrounding spaces are preserved, and only empty fields are
    read as null. A malformed record fails the read.
    """
    options = {"header": True, "escape": '"', "multiLine": True, "mode": "FAILFAST"}
    inferred_types = spark.read.csv(path, inferSchema=True, **options).dtypes
    schema = {
        name: (type_overrides or {}).get(name.lower(), data_type)
        for name, data_type in inferred_types
    }
    return spark.read.csv(path, schemas.to_ddl(schema), enforceSchema=False, **options)


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup CSV, ignoring column order and case and allowing extra columns."""
    return conform(
        read_csv(spark, path, schemas.ZONE_LOOKUP_SCHEMA), schemas.ZONE_LOOKUP_SCHEMA
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: schemas.Schema,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or the Parquet files arriving in a directory, oldest first.

    Adds ``FILE_PATH_COLUMN`` so that each micro-batch can be passed to
    :func:`validate_file_columns`.
    """
    reader = spark.readStream.schema(schemas.to_ddl(schema))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
    # The streaming file source requires a directory unless the path is a glob.
    parent_dir, separator, basename = path.rstrip("/").rpartition("/")
    stream_df = reader.parquet(f"{parent_dir}{separator}{{{basename}}}")
    return stream_df.withColumn(FILE_PATH_COLUMN, col("_metadata.file_path"))


def create_inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small local relation from literal rows so the optimizer knows its exact size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
