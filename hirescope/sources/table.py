"""Parquet tables with atomic, idempotent writes.

Spark cannot overwrite Parquet files that it is reading, and a failed overwrite loses the existing data. Each write
therefore goes to a new directory and is committed by a versioned, constant-size marker that records the directory and
the write ID. A table supports one writer at a time and any number of readers. Files are never modified or deleted.
"""

from collections.abc import Callable
from functools import lru_cache
from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirescope.session import create_empty_df
from hirescope.sources.files import HadoopFileSystem

# Merge-on-read function for appended rows, such as keeping the latest record per key. Must preserve the schema.
Resolver = Callable[[DataFrame], DataFrame]


class Table:
    """Versioned Parquet table at ``path``. If ``schema`` is given, the table reads as empty before its first write.

    A *write ID* (``stamp`` in commit markers) is an idempotency key, such as a run or micro-batch ID. A write whose
    ID has already been committed is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        resolver: Resolver | None = None,
        on_write: Callable[[], None] | None = None,
    ):
        self.spark = spark
        self._files = HadoopFileSystem(spark)
        self.path = self._files.qualified(path)
        self._declared = schema
        self._resolve = resolver
        self._on_write = on_write
        self._last_seen = 0
        self._marker = lru_cache(
            lambda version: self._files.read_json(self._marker_path(version))
        )

    @property
    def version(self) -> int:
        """The current table version, equal to the number of committed writes."""
        # Versions are contiguous, so an exponential search finds the latest marker without listing the directory.
        step = 1
        while step:
            if self._files.exists(self._marker_path(self._last_seen + step)):
                self._last_seen, step = self._last_seen + step, step * 2
            else:
                step //= 2
        return self._last_seen

    @property
    def schema(self) -> StructType | None:
        version = self.version
        return (
            StructType.fromJson(self._marker(version)["schema"])
            if version
            else self._declared
        )

    def exists(self) -> bool:
        return self.version > 0

    def has(self, write_id: str | None) -> bool:
        """Return whether ``write_id`` has already been committed."""
        return bool(write_id) and (
            write_id == self._last_stamp()
            or self._files.exists(self._receipt_path(write_id))
        )

    def acknowledge(self, write_id: str | None) -> None:
        """Record ``write_id`` as committed without writing data, for example for a no-op write."""
        if write_id and not self._files.exists(self._receipt_path(write_id)):
            self._files.create_json(self._receipt_path(write_id), write_id)

    def folders(self) -> list[str]:
        """Return the data directories of the last full write and all later appends. Any others are obsolete."""
        version = self.version
        active_versions = (
            range(self._marker(version)["since"], version + 1) if version else []
        )
        folders = (
            self._marker(active_version)["folder"] for active_version in active_versions
        )
        return [
            f"{self.path}/{folder}" if folder.startswith("data/") else folder
            for folder in folders
        ]

    def entries(self) -> DataFrame:
        """Return a snapshot of the stored rows without applying the resolver. Later writes do not affect it."""
        schema, folders = self.schema, self.folders()
        if schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        if not folders:
            return create_empty_df(self.spark, schema)
        # The first directory may be partitioned external data, which Spark cannot read together with other paths.
        df = self.spark.read.schema(schema).parquet(folders[0])
        df = df if df.columns == schema.names else df.select(*schema.names)
        return (
            df.union(self.spark.read.schema(schema).parquet(*folders[1:]))
            if folders[1:]
            else df
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table with the resolver applied, if any. Later writes do not affect it."""
        return self._resolve(self.entries()) if self._resolve else self.entries()

    def adopt(self, parquet_path: str) -> None:
        """Register existing Parquet data as the table's first version, without copying or modifying it."""
        if self.exists():
            raise FileExistsError(f"{self.path} already holds a table")
        if not self._files.exists(parquet_path):
            raise FileNotFoundError(parquet_path)
        schema = self._declared or self.spark.read.parquet(parquet_path).schema
        self._mark(1, 1, self._files.qualified(parquet_path), schema, None)

    def overwrite(self, df: DataFrame, write_id: str | None = None) -> None:
        if not self.has(write_id):
            next_version = self.version + 1
            self._mark(next_version, next_version, self._write(df), df.schema, write_id)

    def append(self, df: DataFrame, write_id: str | None = None) -> None:
        """Append ``df`` as a new data directory, without reading or rewriting existing data."""
        version = self.version
        schema = self.schema or df.schema
        if df.schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"{self.path} holds {schema.simpleString()}, not {df.schema.simpleString()}"
            )
        if not self.has(write_id):
            self._mark(
                version + 1,
                self._marker(version)["since"] if version else 1,
                self._write(df),
                schema,
                write_id,
            )

    def compact(self) -> None:
        """Rewrite the resolved rows into a single directory of evenly sized files."""
        self.overwrite(self.read().hint("rebalance"))

    def _write(self, df: DataFrame) -> str:
        # Use a relative path so that the table can be moved or copied.
        folder = f"data/{uuid4().hex}"
        df.write.parquet(f"{self.path}/{folder}")
        return folder

    def _mark(
        self,
        version: int,
        base_version: int,
        folder: str,
        schema: StructType,
        write_id: str | None,
    ) -> None:
        self.acknowledge(self._last_stamp())
        marker = {
            "folder": folder,
            "since": base_version,
            "stamp": write_id,
            "schema": schema.jsonValue(),
        }
        self._files.create_json(self._marker_path(version), marker)
        if self._on_write:
            self._on_write()

    def _last_stamp(self) -> str | None:
        version = self.version
        return self._marker(version)["stamp"] if version else None

    def _marker_path(self, version: int) -> str:
        return f"{self.path}/markers/{version:010d}.json"

    def _receipt_path(self, write_id: str) -> str:
        return f"{self.path}/applied/{sha256(write_id.encode()).hexdigest()}.json"
