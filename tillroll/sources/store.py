"""Versioned Parquet tables and stored checkpoints under one shared root.

Plain Parquet cannot be overwritten from a plan that reads it, and a failed
overwrite loses the table. So every write lands in a new version folder and
becomes current only when a commit record is appended after the write
succeeded. Readers take the newest committed version; an interrupted write
leaves an uncommitted folder that nobody reads, and the previous version
stays current. A single writer per table is assumed.

Checkpoints (high-water marks) use the same append-only commit records.
"""

from __future__ import annotations

import json
import time
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("schema_json", T.StringType()),
    T.StructField("partition_by", T.StringType()),
    T.StructField("location", T.StringType()),
])

_MARK_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("micros", T.LongType()),
])

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

COMPRESSION = "zstd"
"""Codec of stored tables: each layer is written in full, and its files are smaller than with Spark's default."""


class TableStore:
    """Tables named ``<root>/<name>``, each a series of committed versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self, name: str) -> str:
        return f"{self.root}/{name}/_commits"

    def _version_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/versions/{version:010d}"

    def _last_commit(self, name: str):
        try:
            log = self.spark.read.schema(_COMMIT_SCHEMA).json(self._commits(name))
            rows = log.orderBy(F.col("version").desc()).limit(1).collect()
        except AnalysisException:
            return None
        return rows[0] if rows else None

    def current_version(self, name: str) -> int | None:
        commit = self._last_commit(name)
        return None if commit is None else commit["version"]

    def exists(self, name: str) -> bool:
        return self._last_commit(name) is not None

    def read(self, name: str) -> DataFrame | None:
        """The current version of a table, or None if it was never committed."""
        commit = self._last_commit(name)
        if commit is None:
            return None
        return self._read_commit(name, commit)

    def _read_commit(self, name: str, commit) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(commit["schema_json"]))
        location = commit["location"] or self._version_path(name, commit["version"])
        return self.spark.read.schema(schema).parquet(location)

    def location(self, name: str) -> str | None:
        """Folder of the current version, or None."""
        commit = self._last_commit(name)
        if commit is None:
            return None
        return commit["location"] or self._version_path(name, commit["version"])

    def adopt(self, name: str, other: "TableStore", other_name: str | None = None) -> DataFrame:
        """Make another store's current version of a table this store's next version, without copying."""
        source = other._last_commit(other_name or name)
        if source is None:
            raise ValueError(f"nothing committed for {other_name or name}")
        previous = self.current_version(name)
        version = 1 if previous is None else previous + 1
        record = [(version, datetime.now(timezone.utc), source["schema_json"], source["partition_by"],
                   other.location(other_name or name))]
        (self.spark.createDataFrame(record, _COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").json(self._commits(name)))
        return self.read(name)

    def publish(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = (),
                cluster_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` as the next version, then commit it; returns the written table.

        The previous version stays current until the commit record exists, so
        a failure at any point leaves readers on the old state. A partitioned
        write is range-partitioned on the partition columns (then
        ``cluster_by``) first: each task writes few folders, and one large
        partition value is still spread over several tasks.
        """
        previous = self.current_version(name)
        version = 1 if previous is None else previous + 1
        path = self._version_path(name, version)
        if partition_by:
            df = df.repartitionByRange(*partition_by, *cluster_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path, compression=COMPRESSION)
        schema = df.schema
        if partition_by:
            # Partition columns come back last when read from folders.
            fields = [f for f in schema.fields if f.name not in partition_by]
            fields += [schema[c] for c in partition_by]
            schema = T.StructType(fields)
        record = [(version, datetime.now(timezone.utc), schema.json(), ",".join(partition_by), path)]
        (self.spark.createDataFrame(record, _COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").json(self._commits(name)))
        return self.read(name)

    def ensure(self, name: str, schema: T.StructType, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Create an empty typed table if none is committed yet (idempotent)."""
        current = self.read(name)
        if current is not None:
            return current
        return self.publish(name, self.spark.createDataFrame([], schema), partition_by)


def newest(df: DataFrame, column: str) -> datetime | None:
    """The greatest time in a column, to the microsecond and in UTC whatever the driver's time zone."""
    micros = df.agg(F.max(F.unix_micros(column))).first()[0]
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)


class CheckpointStore:
    """Named high-water marks, each advanced by appending a commit record.

    Marks are whole microseconds: JSON timestamps would lose the last digits,
    and rows already loaded would be extracted again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def get(self, name: str, default: datetime | None = None) -> datetime | None:
        try:
            log = self.spark.read.schema(_MARK_SCHEMA).json(self._path(name))
            rows = log.orderBy(F.col("seq").desc()).limit(1).collect()
        except AnalysisException:
            return default
        if not rows:
            return default
        return None if rows[0]["micros"] is None else _EPOCH + timedelta(microseconds=rows[0]["micros"])

    def set(self, name: str, value: datetime | None) -> None:
        """Store a time that carries its zone."""
        micros = None if value is None else (value - _EPOCH) // timedelta(microseconds=1)
        # Records are ordered by a nanosecond stamp, so no read is needed before appending.
        (self.spark.createDataFrame([(time.time_ns(), micros)], _MARK_SCHEMA).coalesce(1)
         .write.mode("append").json(self._path(name)))

    def advance(self, name: str, value: datetime | None) -> None:
        """Move a mark forward; an older or missing value leaves it."""
        previous = self.get(name)
        if value is not None and (previous is None or value > previous):
            self.set(name, value)
