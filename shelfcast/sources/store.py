"""Crash-safe storage for tables and artifacts.

A table is a plain Parquet directory that contains only its current rows, so any reader can open it by
path. Each write is fully staged in ``_history`` next to the table and then renamed into place; after a crash,
the next access to the table completes the renames. Replaced data is archived in ``_history``, because the
library never deletes stored results. Only one job may use a table at a time.
"""

import json
import re
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.sources.files import HadoopFolder
from shelfcast.sources.tables import create_small_dataframe

# Default partition count for tables with one or a few rows per product. Jobs may request more.
PRODUCT_BUCKETS = 32
_COMMIT_MARKER = "_COMMITTED"
_VERSION = "_VERSION"
_BATCH_LOG = "_deliveries"


class VersionedFolder:
    """Numbered versions of a non-tabular artifact, such as a model. The latest committed version is current."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = HadoopFolder(spark, path)
        self.path = self._folder.path

    def exists(self) -> bool:
        return any(self._finished())

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        for path in self._finished():
            return path
        raise FileNotFoundError(f"nothing has been stored in {self.path}")

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield the path for a new version and commit it if the block exits without an error."""
        version = f"{max(map(int, self._names()), default=0) + 1:08d}"
        yield f"{self.path}/{version}"
        self._folder.write(f"{version}/{_COMMIT_MARKER}", b"")

    def _finished(self) -> Iterator[str]:
        return (
            f"{self.path}/{name}"
            for name in reversed(self._names())
            if self._folder.has(f"{name}/{_COMMIT_MARKER}")
        )

    def _names(self) -> list[str]:
        return [name for name in self._folder.names() if name.isdecimal()]


class ArtifactBundle(VersionedFolder):
    """A set of small files that are versioned together, such as a model's settings and weights."""

    def save(self, files: Mapping[str, bytes]) -> None:
        with self.new_version() as path:
            HadoopFolder(self.spark, path).write_all(files)

    def load(self, *names: str) -> list[bytes]:
        folder = HadoopFolder(self.spark, self.latest())
        return [folder.read(name) for name in names]


class Partitioning(NamedTuple):
    """A table's partition ``column`` and the SQL expression that computes its date or numeric ``value``."""

    column: str
    value: str


def partition_by_day(column: str) -> Partitioning:
    return Partitioning(column, column)


def partition_by_product_bucket(num_buckets: int) -> Partitioning:
    """Hash-partition by product. The column name includes the bucket count, so a mismatched count is rejected."""
    return Partitioning(
        f"bucket_of_{num_buckets}", f"pmod(xxhash64(stock_code), {num_buckets})"
    )


class Table:
    """A Parquet table that supports full overwrites and idempotent batch writes.

    With a ``key``, batches are upserted. The key must be non-null and must determine the ``partitioning``.
    Only the affected partitions are read and rewritten. Without a key, batches are appended. The IDs of
    applied batches are logged in the table directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        key: Sequence[str] = (),
        partitioning: Partitioning | None = None,
        compression: str | None = None,
    ):
        if bool(key) != bool(partitioning):
            raise ValueError("a table has both a key and a partitioning, or neither")
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.partitioning = partitioning
        self.compression = compression
        parent, separator, self._name = self.path.rpartition("/")
        self._parent = HadoopFolder(spark, parent if separator else ".")
        self._history = f"_history/{self._name}"

    def exists(self) -> bool:
        self._finish_write()
        return self._parent.has(self._name)

    def version(self) -> str:
        """Return a version ID that changes whenever the table is overwritten."""
        self._require()
        return self._parent.read(f"{self._name}/{_VERSION}").decode()

    def read(self) -> DataFrame:
        """Read the table. As with any Parquet scan, the result must be consumed before the next write."""
        self._require()
        return self._scan(self.path)

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame with the declared schema if it doesn't exist yet."""
        return (
            self.read()
            if self.exists()
            else create_small_dataframe(self.spark, [], self.schema)
        )

    def partitions(self) -> list[str]:
        """List the stored partition values in lexicographic order, without reading any data."""
        self._finish_write()
        partition_specs = [
            name.split("=") for name in self._parent.names(self._name) if "=" in name
        ]
        if any(column != self.partitioning.column for column, _ in partition_specs):
            raise ValueError(
                f"{self.path} is not partitioned by {self.partitioning.column}"
            )
        return [value for _, value in partition_specs]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``df``, bounded by the number of dates or buckets."""
        return df.selectExpr(f"collect_set(string({self.partitioning.value}))").first()[
            0
        ]

    def read_partitions(self, values: Sequence[str]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        existing_values = sorted(set(values) & set(self.partitions()))
        paths = [
            f"{self.path}/{self.partitioning.column}={value}"
            for value in existing_values
        ]
        return (
            self._scan(*paths, basePath=self.path)
            if paths
            else create_small_dataframe(self.spark, [], self.schema)
        )

    def replace(
        self, df: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame over the written data.

        ``check`` validates the staged data before the commit. If it raises, the table is unchanged. The batch
        log is preserved, so ``replace(read())`` safely compacts the small files left by many appends.
        """
        staging_dir = self._new_draft()
        self._write(df, staging_dir)
        if check:
            check(
                self.spark.read.schema(df.schema).parquet(
                    f"{self._parent.path}/{staging_dir}/new"
                )
            )
        self._commit(staging_dir, is_whole=True)
        return self.spark.read.schema(df.schema).parquet(self.path)

    def has_delivery(self, batch_id: str) -> bool:
        if not re.fullmatch(r"\w[\w.-]*", batch_id, re.ASCII):
            raise ValueError(
                f"a delivery is named with letters, digits, '_', '.' and '-', not {batch_id!r}"
            )
        self._finish_write()
        return self._parent.has(f"{self._name}/{_BATCH_LOG}/{batch_id}")

    def apply(self, batch_id: str, df: DataFrame) -> None:
        """Upsert a batch, or append it if the table has no key. Skip batches that were already applied."""
        if self.has_delivery(batch_id):
            return
        staging_dir = self._new_draft()
        is_first_write = not self.exists()
        if self.key:
            df.write.parquet(f"{self._parent.path}/{staging_dir}/delivered")
            df = self._scan(f"{self._parent.path}/{staging_dir}/delivered")
            if not is_first_write:
                existing_df = self.read_partitions(self.partitions_of(df))
                # Force a sort-merge join: keys compress so well that Spark would underestimate and broadcast millions.
                df = df.unionByName(
                    existing_df.join(df.hint("merge"), self.key, "left_anti")
                )
        self._write(df, staging_dir)
        self._commit(staging_dir, is_first_write, batch_id)

    def delivered(self, batch_id: str) -> DataFrame:
        """Read the rows that a batch upserted into a keyed table. Its history must still be retained."""
        self._require()
        return self._scan(
            f"{self._parent.path}/{self._history}/delivery-{batch_id}/delivered"
        )

    def superseded(self) -> list[str]:
        """List the directories of replaced files and aborted writes. A retention policy may delete them all."""
        self._finish_write()
        return [
            f"{self._parent.path}/{self._history}/{name}"
            for name in self._parent.names(self._history)
        ]

    def _require(self) -> None:
        if not self.exists():
            raise FileNotFoundError(f"nothing has been stored in {self.path}")

    def _scan(self, *paths: str, **options: str) -> DataFrame:
        reader = self.spark.read.options(**options)
        if not self.schema:
            return reader.parquet(*paths)
        return (
            reader.schema(self.schema)
            .parquet(*paths)
            .select(StructType.fromDDL(self.schema).names)
        )

    def _new_draft(self) -> str:
        return f"{self._history}/{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex}"

    def _write(self, df: DataFrame, staging_dir: str) -> None:
        writer = df.write
        if self.partitioning:
            column, value_expr = self.partitioning
            writer = (
                df.withColumn(column, F.expr(value_expr))
                .hint("rebalance", column)
                .write.partitionBy(column)
            )
        writer.parquet(
            f"{self._parent.path}/{staging_dir}/new", compression=self.compression
        )

    def _commit(
        self, staging_dir: str, is_whole: bool, batch_id: str | None = None
    ) -> None:
        """Commit a staged write. Renaming the staging directory to ``pending`` is the commit point."""
        if is_whole:
            self._parent.write(f"{staging_dir}/new/{_VERSION}", staging_dir.encode())
        archive_dir = (
            f"{self._history}/delivery-{batch_id}" if batch_id else staging_dir
        )
        if batch_id and self._parent.has(archive_dir):
            self._parent.move(archive_dir, self._new_draft())
        self._parent.write(
            f"{staging_dir}/write.json",
            json.dumps([is_whole, batch_id, archive_dir]).encode(),
        )
        self._parent.move(staging_dir, f"{self._history}/pending")
        self._finish_write()

    def _finish_write(self) -> None:
        """Rename a pending write into place. Every step is idempotent, so it is safe to retry after a crash."""
        parent = self._parent
        table_dir = self._name
        pending_dir = f"{self._history}/pending"
        if not parent.has(pending_dir):
            return
        is_whole, batch_id, archive_dir = json.loads(
            parent.read(f"{pending_dir}/write.json")
        )
        if is_whole:
            subpaths = [""] if parent.has(f"{pending_dir}/new") else []
        else:
            subpaths = [
                f"/{name}"
                for name in parent.names(f"{pending_dir}/new")
                if not name.startswith(("_", "."))
            ]
            parent.make_folder(f"{pending_dir}/old")
        for subpath in subpaths:
            if parent.has(table_dir + subpath):
                parent.move(table_dir + subpath, f"{pending_dir}/old{subpath}")
            parent.move(f"{pending_dir}/new{subpath}", table_dir + subpath)
        if parent.has(f"{pending_dir}/old/{_BATCH_LOG}"):
            parent.move(f"{pending_dir}/old/{_BATCH_LOG}", f"{table_dir}/{_BATCH_LOG}")
        if batch_id and not parent.has(f"{table_dir}/{_BATCH_LOG}/{batch_id}"):
            parent.write(f"{table_dir}/{_BATCH_LOG}/{batch_id}", b"")
        parent.move(pending_dir, archive_dir)
