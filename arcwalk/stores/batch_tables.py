"""Parquet tables that commit changes in named batches, each exactly once.

A batch is one directory, ``<serial>.<level>.<name>.<attempt>``, and is committed once Spark writes its ``_SUCCESS``
marker. Directories are never modified or deleted, so an interrupted write leaves the table unchanged, readers are
isolated from writes, and a batch writes only its own rows instead of rewriting the table. A table has a single writer.

To limit the number of directories a reader scans, every 16 batches of one level are compacted into one batch of the
next. Files are sorted by the table's leading key and use small pages, so a small batch can look up its keys without a
full table scan.
"""

from __future__ import annotations

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from arcwalk import filesystem
from arcwalk.functions.rows import union_by_name
from arcwalk.plans.scratch import SizedFrame

# A snapshot has the highest level: like any compacted batch, it supersedes all earlier batches of a lower level.
_SNAPSHOT_LEVEL = 99
_COMPACTED = "folded"
_BATCH_NAME_PATTERN = re.compile(r"[A-Za-z0-9_-]+")
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    "parquet.page.row.count.limit": 2_000,
}
# Up to this row limit, a batch's keys are collected to the driver and grouped into ranges for Parquet data skipping.
_MAX_LISTED_KEYS = 100_000
_NUM_KEY_RANGES = 64


class _Batch(NamedTuple):
    serial: int
    level: int
    name: str
    path: str


class BatchTable(ABC):
    """Base class that tracks, writes and compacts batches for append and upsert tables."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        sort_key: str | None = None,
        fold_every: int = 16,
    ) -> None:
        if fold_every < 2:
            raise ValueError("it takes at least two batches to fold")
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.sort_key = sort_key or self.schema.names[0]
        self._fold_every = fold_every

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current table contents. Later batches do not affect the returned DataFrame."""

    def batch_names(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [batch.name for batch in self._batches() if batch.name != _COMPACTED]

    def has(self, batch_name: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return batch_name in self.batch_names()

    @abstractmethod
    def _combined(self, batches: Sequence[_Batch]) -> DataFrame:
        """Return the rows of a single batch equivalent to applying ``batches`` in order."""

    def _batches(self) -> list[_Batch]:
        batches = []
        for batch_dir in filesystem.list_folders_containing(
            self.spark, self.path, "_SUCCESS"
        ):
            serial, level, name, _attempt = batch_dir.split(".")
            batches.append(
                _Batch(int(serial), int(level), name, f"{self.path}/{batch_dir}")
            )
        return sorted(batches)

    def _live(self) -> list[_Batch]:
        """Return the batches that have not been superseded, oldest first."""
        live: list[_Batch] = []
        for batch in self._batches():
            live = [previous for previous in live if previous.level >= batch.level] + [
                batch
            ]
        return live

    def _take(self, df: DataFrame, name: str, level: int = 0) -> bool:
        if name == _COMPACTED or not _BATCH_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a batch name has only letters, digits, - and _, and is not {_COMPACTED!r}: {name!r}"
            )
        if self.has(name):
            return False
        self._write(df, name, level)
        while (
            len(batches := [batch for batch in self._live() if batch.level == level])
            >= self._fold_every
        ):
            level += 1
            self._write(
                self._combined(batches).repartitionByRange(
                    self.sort_key, *self.schema.names
                ),
                _COMPACTED,
                level,
            )
        return True

    def _write(self, df: DataFrame, name: str, level: int) -> None:
        serial = max((batch.serial for batch in self._batches()), default=-1) + 1
        batch_dir = f"{serial:08d}.{level}.{name}.{uuid.uuid4().hex[:12]}"
        writer = (
            df.to(self.schema)
            .sortWithinPartitions(self.sort_key)
            .write.options(**_WRITE_OPTIONS)
        )
        writer.parquet(f"{self.path}/{batch_dir}")

    def _scan(self, batches: Sequence[_Batch]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(batch.path for batch in batches)
        )

    def _around(self, keys: SizedFrame) -> Column:
        """Build a range predicate that matches all the given sort keys and excludes the widest gaps between them."""
        if keys.rows > _MAX_LISTED_KEYS:
            return lit(True)
        values = sorted(
            keys.frame.select(self.sort_key).dropna().toArrow()[0].unique().to_pylist()
        )
        gaps = sorted(range(1, len(values)), key=lambda i: values[i - 1] - values[i])[
            : _NUM_KEY_RANGES - 1
        ]
        bounds = pairwise(sorted({0, *gaps, len(values)}))
        predicates = (
            col(self.sort_key).between(values[start], values[end - 1])
            for start, end in bounds
        )
        return reduce(lambda acc, predicate: acc | predicate, predicates, lit(False))


class AppendTable(BatchTable):
    """An append-only table."""

    def append(self, df: DataFrame, batch_name: str) -> bool:
        """Append the rows unless the batch is already committed. Return whether they were appended."""
        return self._take(df, batch_name)

    def read(self) -> DataFrame:
        return self._scan(self._live())

    def near(self, keys: SizedFrame) -> DataFrame:
        """Return a range-pruned scan containing at least the rows whose sort key is in ``keys``."""
        return self.read().where(self._around(keys))

    def unseen(self, incoming: SizedFrame) -> DataFrame:
        """Return the rows of a distinct input that are not yet stored. Small inputs are broadcast to avoid a shuffle."""
        existing = self.near(incoming)
        if incoming.fits_broadcast:
            existing = existing.join(incoming.hinted, self.schema.names, "semi")
        return incoming.frame.join(existing, self.schema.names, "anti")

    def _combined(self, batches: Sequence[_Batch]) -> DataFrame:
        return self._scan(batches)


class UpsertTable(BatchTable):
    """A table with one row per key, where a later batch replaces the rows of earlier ones."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        *,
        fold_every: int = 16,
    ) -> None:
        super().__init__(spark, path, schema, sort_key=keys[0], fold_every=fold_every)
        self.keys = list(keys)

    def upsert(self, df: DataFrame, batch_name: str) -> bool:
        """Upsert rows with distinct, non-null keys, unless the batch is already committed.

        The first batch becomes the table's snapshot. It can be very large because it is never rewritten.
        """
        return self._take(df, batch_name, 0 if self._batches() else _SNAPSHOT_LEVEL)

    def increment(self, deltas: SizedFrame, batch_name: str) -> bool:
        """Increment the counters in all non-key columns, starting new keys at 0. ``deltas`` may have duplicate keys."""
        existing = self.rows_for(
            deltas.derive(deltas.frame.select(*self.keys).distinct())
        )
        sums = [F.sum(name).alias(name) for name in self._values]
        return self.upsert(
            existing.unionByName(deltas.frame).groupBy(*self.keys).agg(*sums),
            batch_name,
        )

    def read(self) -> DataFrame:
        return self._current(lambda df: df)

    def rows_for(self, keys: SizedFrame) -> DataFrame:
        """Look up current rows by distinct keys or key prefixes. Small key sets are broadcast to avoid a shuffle."""
        join_keys = [name for name in self.keys if name in keys.frame.columns]
        range_filter = self._around(keys)
        return self._current(
            lambda df: df.where(range_filter).join(
                keys.select(*join_keys).hinted, join_keys, "semi"
            )
        )

    @property
    def _values(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.keys]

    def _current(self, scan_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Merge the snapshot with later changes on read, applying ``scan_filter`` directly to both scans."""
        live = self._live()
        snapshot = scan_filter(self._scan(live[:1]))
        if len(live) < 2:
            return snapshot.select(*self.schema.names)
        latest = self._latest(scan_filter(self._versions(live[1:])))
        return union_by_name(snapshot.join(latest, self.keys, "anti"), latest).select(
            *self.schema.names
        )

    def _combined(self, batches: Sequence[_Batch]) -> DataFrame:
        return self._latest(self._versions(batches))

    def _versions(self, batches: Sequence[_Batch]) -> DataFrame:
        return union_by_name(
            *(
                self._scan([batch]).withColumn("_serial", lit(batch.serial))
                for batch in batches
            )
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        return versions.groupBy(*self.keys).agg(
            *(max_by(name, "_serial").alias(name) for name in self._values)
        )
