"""Materialize intermediate DataFrames and track upper bounds on their size.

Iterative algorithms truncate lineage by writing Parquet under ``spark.checkpoint.dir``, so losing an executor
reruns at most one job. Each write also collects the size statistics used to decide on later broadcasts.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from arcwalk import filesystem
from arcwalk.plans.concurrency import run_concurrently
from arcwalk.plans.settings import can_broadcast

_WORD_BYTES = 8
# Scratch tables are read once or twice by the application that wrote them, so write speed matters most.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}
_COMPACT_WRITE_OPTIONS = _WRITE_OPTIONS | {"compression": "zstd"}
_CLEANUPS: ContextVar[ExitStack | None] = ContextVar("scratch_cleanups", default=None)


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with guaranteed upper bounds on its row count and the byte size of its variable-length columns."""

    frame: DataFrame
    rows: int
    payload: int = 0

    @property
    def fits_broadcast(self) -> bool:
        """Whether the upper bound on in-memory size is below the broadcast threshold."""
        size_bytes = (
            self.rows * _WORD_BYTES * (len(self.frame.columns) + 1) + self.payload
        )
        return can_broadcast(self.frame.sparkSession, size_bytes)

    @property
    def hinted(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is small enough."""
        return broadcast(self.frame) if self.fits_broadcast else self.frame

    def derive(self, frame: DataFrame) -> SizedFrame:
        """Propagate the size bounds to a DataFrame filtered, projected or aggregated from this one."""
        return SizedFrame(frame, self.rows, self.payload)

    def select(self, *expressions: str) -> SizedFrame:
        """Select or rename columns using SQL expressions, preserving the size bounds."""
        return self.derive(self.frame.selectExpr(*expressions))

    def where(self, condition: Column | str) -> SizedFrame:
        """Filter rows, preserving the size bounds."""
        return self.derive(self.frame.where(condition))


@dataclass(frozen=True, kw_only=True)
class MaterializedTable(SizedFrame):
    """A table written by :func:`materialize`. ``rows`` is exact, and ``discard()`` deletes its files."""

    metrics: Mapping[str, Any]
    discard: Callable[[], object]


def materialize(
    frame: DataFrame,
    *,
    read_in: SparkSession | None = None,
    compact: bool = False,
    **metrics: Column,
) -> MaterializedTable:
    """Write ``frame`` to shared storage and compute the aggregates in ``metrics`` in the same pass.

    The table is read back in the ``read_in`` session, which defaults to the DataFrame's session. ``compact`` trades
    write speed for better compression, which is worthwhile for large tables with similar adjacent rows.
    """
    spark = read_in or frame.sparkSession
    path = scratch_path(spark, "table")
    observation = Observation()
    metric_exprs = {
        "_rows": F.expr("count(*)"),
        "_payload": F.expr(f"sum({_payload_bytes_sql(frame)})"),
        **metrics,
    }
    observed_df = frame.observe(
        observation, *(expr.alias(name) for name, expr in metric_exprs.items())
    )
    observed_df.write.options(
        **(_COMPACT_WRITE_OPTIONS if compact else _WRITE_OPTIONS)
    ).parquet(path)
    stats = observation.get

    def discard() -> None:
        fs, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)

    if (cleanup_stack := _CLEANUPS.get()) is not None:
        cleanup_stack.callback(discard)
    materialized_df = spark.read.schema(frame.schema).parquet(path)
    return MaterializedTable(
        materialized_df,
        stats["_rows"],
        stats["_payload"] or 0,
        metrics=stats,
        discard=discard,
    )


def materialize_all(*frames: DataFrame) -> list[MaterializedTable]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        frames[0].sparkSession,
        *(functools.partial(materialize, frame) for frame in frames),
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete all tables materialized in the block to limit storage use in long-running applications."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_CLEANUPS.reset, _CLEANUPS.set(cleanup_stack))
        yield


def materialize_with_cleanup(
    build_fn: Callable[[], DataFrame], *, compact: bool = False, **metrics: Column
) -> MaterializedTable:
    """Materialize the result of ``build_fn``, then delete the intermediate tables created while building it."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, build_fn(), compact=compact, **metrics)


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in shared storage that is deleted when the application exits."""
    return f"{_get_run_dir(spark, _get_shared_dir(spark))}/{name}-{uuid.uuid4().hex}"


def _get_shared_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


@functools.cache
def _get_run_dir(spark: SparkSession, parent: str) -> str:
    path = f"{parent.rstrip('/')}/arcwalk-{uuid.uuid4().hex}"
    fs, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def _payload_bytes_sql(frame: DataFrame) -> str:
    """Build SQL for the byte size of a row's strings, binaries, arrays and structs, including padding and headers."""
    size_exprs = (
        _variable_bytes_sql(_quote_identifier(field.name), field.dataType)
        for field in frame.schema
    )
    return " + ".join(["0L", *filter(None, size_exprs)])


def _variable_bytes_sql(expr: str, data_type: DataType) -> str | None:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(octet_length({expr}), 0L) + {_WORD_BYTES}"
    if isinstance(data_type, StructType):
        size_exprs = (
            _variable_bytes_sql(
                f"{expr}.{_quote_identifier(field.name)}", field.dataType
            )
            for field in data_type
        )
        return " + ".join(
            [f"{(len(data_type) + 1) * _WORD_BYTES}L", *filter(None, size_exprs)]
        )
    if isinstance(data_type, ArrayType):
        base_size = f"(coalesce(array_size({expr}), 0L) + 2) * {_WORD_BYTES}"
        item_size = _variable_bytes_sql("item", data_type.elementType)
        return (
            f"{base_size} + coalesce(aggregate({expr}, 0L, (total, item) -> total + {item_size}), 0L)"
            if item_size
            else base_size
        )
    return None


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
