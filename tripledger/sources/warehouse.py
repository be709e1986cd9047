"""Parquet tables with atomic multi-table commits, using the write-audit-publish pattern.

Spark can't update Parquet in place, and an interrupted overwrite corrupts the table. Every write
therefore goes to a new folder, and a job commits by adding a small release manifest that lists
each table's folders. Until then, readers see the previous release, which is also where an
interrupted job restarts. Published data is never deleted. A warehouse has one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, shiftright, xxhash64

from tripledger.operators.lookup import broadcast_anti_join
from tripledger.operators.reshape import union_by_name
from tripledger.sources.filesystem import Folder, TemporaryFolder
from tripledger.sources.readers import create_inline_table
from tripledger.sources.schemas import to_ddl
from tripledger.sources.scratch import get_checkpoint_dir
from tripledger.sources.writers import write_parquet

_log = logging.getLogger(__name__)

# Appends compact any partition with more folders than this, to keep manifests and scans small.
MAX_FOLDERS = 8

_RELEASES_DIR = "_releases"
_WRITE_ID = "write_id"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _TableMetadata:
    columns: dict[str, str]
    partition_by: str | None
    folders: list[str]

    def folders_of(self, partitions: Iterable[object]) -> list[str]:
        partition_values = set(map(_format_partition_value, partitions))
        return [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) in partition_values
        ]


def collect_partition_values(df: DataFrame, column: str) -> list[str | None]:
    """Collect the distinct partition values as strings. Daily partitioning keeps the list small."""
    values = df.select(column).distinct().select(col(column).cast("string"))
    return [row[0] for row in values.collect()]


def in_partitions(value: Column, partitions: Iterable[object]) -> Column:
    """Return a predicate that tests whether ``value`` is in ``partitions``. It is never null."""
    partition_value = coalesce(value.cast("string"), lit(_NULL_PARTITION))
    return partition_value.isin(list(map(_format_partition_value, partitions)))


def find_changed_partitions(
    left: DataFrame, right: DataFrame, column: str
) -> list[str | None]:
    """Return the partitions whose row count or checksum differs. Only aggregates are shuffled."""
    combined_df = union_by_name(
        [left.withColumn("_side", lit(1)), right.withColumn("_side", lit(-1))]
    )
    row_hash = xxhash64(*(f"`{name}`" for name in combined_df.drop("_side").columns))
    # Sum the high and low 32 bits of the hash separately to avoid overflow.
    terms = lit(1), shiftright(row_hash, 32), row_hash.bitwiseAND(0xFFFFFFFF)
    diffs = array(*(F.sum(term * col("_side")) for term in terms))
    diffs_df = combined_df.groupBy(column).agg(diffs.alias("_gaps"))
    return collect_partition_values(
        diffs_df.filter("_gaps <> array(0L, 0L, 0L)"), column
    )


class Snapshot:
    """A consistent view of the tables, with job progress markers stored in ``marks``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.marks: dict[str, Any] = {}
        self._tables: dict[str, _TableMetadata] = {}
        self._scans: dict[str, tuple[_TableMetadata, DataFrame]] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def columns(self, name: str) -> list[str]:
        """Return a table's column names, or an empty list if it doesn't exist yet."""
        return list(self._tables[name].columns) if name in self else []

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders, relative to the table root."""
        return list(self._table(name).folders)

    def partitions(self, name: str) -> list[str]:
        """Return a partitioned table's partition values as sorted strings."""
        return sorted(self.last_writes(name))

    def last_writes(self, name: str) -> dict[str, str]:
        """Map each partition to its latest write ID, which jobs save to track their progress."""
        return {
            _parse_partition_value(folder): folder.partition("/")[0]
            for folder in self.folders(name)
        }

    def changed_since(self, name: str, previous_writes: Mapping[str, str]) -> set[str]:
        """Return the partitions written or emptied since an earlier :meth:`last_writes` result."""
        return {
            partition
            for partition, _ in self.last_writes(name).items() ^ previous_writes.items()
        }

    def read(self, name: str, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read a table. If ``partitions`` is given, only their files are listed and read."""
        table = self._table(name)
        if partitions is not None:
            return self._scan(name, table.folders_of(partitions))
        if name not in self._scans or self._scans[name][0] is not table:
            self._scans[name] = table, self._scan(name, table.folders)
        return self._scans[name][1]

    def get(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it doesn't exist yet."""
        return self.read(name) if name in self else None

    def register_views(self) -> None:
        """Register each table in this snapshot as a temporary view with the same name."""
        for name in self._tables:
            self.read(name).createOrReplaceTempView(name)

    def _table(self, name: str) -> _TableMetadata:
        if name not in self._tables:
            raise LookupError(f"there is no table {name} in {self.root}")
        return self._tables[name]

    def _scan(self, name: str, folders: Sequence[str]) -> DataFrame:
        columns = self._tables[name].columns
        base_path = f"{self.root}/{name}"
        schema = to_ddl(columns)
        if not folders:
            return create_inline_table(self.spark, [], schema)
        reader = self.spark.read.schema(f"{schema}, {_WRITE_ID} string").option(
            "basePath", base_path
        )
        df = reader.parquet(*(f"{base_path}/{folder}" for folder in folders))
        return df.selectExpr(*(f"`{column}`" for column in columns))

    def _copy_from(self, other: Snapshot) -> None:
        self.marks, self._tables = dict(other.marks), dict(other._tables)
        self._scans = dict(other._scans)


class Release(Snapshot):
    """A warehouse transaction. It reads its own writes, which others see only after commit."""

    def __init__(self, published: Snapshot, staging: Folder) -> None:
        super().__init__(published.spark, published.root)
        self._copy_from(published)
        self._staging = staging

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame for reuse. The result is readable until the release ends."""
        path = f"{self._staging.path}/{uuid4().hex}"
        write_parquet(df, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite a table with ``rows``, which may be derived from the table itself.

        Partitioned data is first rebalanced to produce well-sized files, splitting skewed
        partitions across tasks. Set ``clustered`` to skip this shuffle for already clustered data.
        """
        folders = self._write(name, rows, partition_by, clustered)
        self._tables[name] = _TableMetadata(dict(rows.dtypes), partition_by, folders)

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        instead_of: Iterable[object] = (),
        clustered: bool = False,
    ) -> list[str]:
        """Append rows to a new or existing table, replacing the partitions in ``instead_of``.

        Columns are matched by name. New columns extend the schema and read as null in existing
        rows. A partition that exceeds MAX_FOLDERS folders is compacted into one. Returns the
        folders that the input rows were written to.
        """
        table = self._tables.get(name, _TableMetadata({}, partition_by, []))
        if table.partition_by != partition_by:
            raise ValueError(
                f"{name} is partitioned by {table.partition_by}, not {partition_by}"
            )
        for column, data_type in rows.dtypes:
            if table.columns.get(column, data_type) != data_type:
                raise ValueError(
                    f"{name}.{column} is {table.columns[column]}, not {data_type}"
                )
        replaced_folders = set(table.folders_of(instead_of))
        new_folders = self._write(name, rows, partition_by, clustered)
        folders = [
            folder for folder in table.folders if folder not in replaced_folders
        ] + new_folders
        self._tables[name] = _TableMetadata(
            table.columns | dict(rows.dtypes), partition_by, folders
        )

        folder_counts = Counter(map(_parse_partition_value, folders))
        if fragmented := [
            partition
            for partition in folder_counts
            if folder_counts[partition] > MAX_FOLDERS
        ]:
            self.append(
                name, self.read(name, fragmented), partition_by, instead_of=fragmented
            )
        elif partition_by is None and len(folders) > MAX_FOLDERS:
            self.replace(name, self.read(name).hint("rebalance"))
        return new_folders

    def insert(self, name: str, rows: DataFrame, partition_by: str) -> DataFrame:
        """Append clustered rows and read them back, avoiding a separate staging write."""
        return self._scan(name, self.append(name, rows, partition_by, clustered=True))

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key_columns: Sequence[str],
        partition_by: str,
        outdated: DataFrame | None = None,
    ) -> None:
        """Delete rows whose key is in ``outdated`` (default: ``rows``), then insert ``rows``.

        ``outdated`` must contain the non-null key columns and the partition column. Only its
        partitions are rewritten; the others keep their files and may gain new ones. If the outdated
        keys are few or numerically close, the retained rows are copied without a shuffle.
        """
        outdated = rows if outdated is None else outdated
        affected_partitions = (
            collect_partition_values(outdated, partition_by) if name in self else []
        )
        outdated_keys = outdated.select(*key_columns)
        clustered = False
        if affected_partitions:
            existing_df = self.read(name, affected_partitions)
            retained_df = broadcast_anti_join(existing_df, outdated_keys)
            if clustered := retained_df is not None:
                rows = rows.hint("rebalance", partition_by).unionByName(retained_df)
            else:
                rows = rows.unionByName(
                    existing_df.join(outdated_keys, list(key_columns), "left_anti")
                )
        self.append(name, rows, partition_by, affected_partitions, clustered)

    def _write(
        self, name: str, rows: DataFrame, partition_by: str | None, clustered: bool
    ) -> list[str]:
        folder = f"{_WRITE_ID}={uuid4().hex}"
        path = f"{self.root}/{name}/{folder}"
        if partition_by is None:
            write_parquet(rows, path)
            return [folder]
        clustered_df = rows if clustered else rows.hint("rebalance", partition_by)
        write_parquet(clustered_df, path, partition_by)
        entries = Folder(self.spark, path).names()
        return [
            f"{folder}/{entry}"
            for entry in entries
            if entry.startswith(f"{partition_by}=")
        ]


class Warehouse(Snapshot):
    """The published tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """Open the latest release, or a new warehouse in shared scratch space if no ``root``."""
        super().__init__(
            spark, root or f"{get_checkpoint_dir(spark)}/warehouse-{uuid4().hex}"
        )
        self._releases = Folder(spark, f"{self.root}/{_RELEASES_DIR}")
        self.version = 0
        manifests = [name for name in self._releases.names() if name.endswith(".json")]
        self._catch_up(int(manifests[-1].removesuffix(".json")) if manifests else 0)

    @contextmanager
    def release(self) -> Iterator[Release]:
        """Atomically commit all writes made in the ``with`` block, unless the block raises."""
        self._catch_up(self.version)
        with TemporaryFolder(self.spark, get_checkpoint_dir(self.spark)) as staging:
            release = Release(self, staging)
            version = self.version + 1
            yield release
            self._commit(release, version)

    def publish(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite one table in its own release and return the published table."""
        with self.release() as release:
            release.replace(name, rows, partition_by)
        return self.read(name)

    def _commit(self, release: Release, version: int) -> None:
        changed_tables = [
            name
            for name, table in release._tables.items()
            if table != self._tables.get(name)
        ]
        if not changed_tables and release.marks == self.marks:
            return
        tables = {name: asdict(table) for name, table in release._tables.items()}
        manifest = json.dumps({"tables": tables, "marks": release.marks}, indent=1)
        self._releases.create_text(_format_release_filename(version), manifest)
        self._copy_from(release)
        self.version = version
        _log.info(
            "published release %d of %s with tables %s",
            version,
            self.root,
            changed_tables,
        )

    def _catch_up(self, version: int) -> None:
        while self._releases.exists(_format_release_filename(version + 1)):
            version += 1
        if version != self.version:
            manifest = json.loads(
                self._releases.read_text(_format_release_filename(version))
            )
            self._tables = {
                name: _TableMetadata(**table)
                for name, table in manifest["tables"].items()
            }
            self.marks, self.version = manifest["marks"], version


def _format_release_filename(version: int) -> str:
    return f"{version:010d}.json"


def _format_partition_value(value: object) -> str:
    return _NULL_PARTITION if value is None else str(value)


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
