"""All-pairs shortest path job that can be interrupted at any time and resumed by another Spark application."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from arcwalk.operators.edges import simple_edges
from arcwalk.operators.piece_search import iter_all_pairs_results
from arcwalk.plans.scratch import materialize
from arcwalk.stores.batch_tables import AppendTable

_SCHEMA = "src BIGINT, dst BIGINT, distance INT, run_no INT"
_BATCH_NAME = re.compile(
    r"graph-(?P<graph>\w+)-run-(?P<run>\d+)-(?:upto-(?P<depth>\d+)|complete)"
)


class ResumablePaths:
    """Shortest paths checkpointed under ``path``, a few distance levels per batch.

    Each batch name encodes the graph digest, run number and search depth, so results and progress are committed
    atomically and partially written batches are ignored.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = AppendTable(spark, path, _SCHEMA)

    def run(self, edges: DataFrame, *, stop_after: int | None = None) -> None:
        """Resume from the last checkpoint and run until complete or until distance ``stop_after`` is committed.

        Raises ``ValueError`` if the checkpoint belongs to a different graph.
        """
        graph = materialize(
            simple_edges(edges),
            digest=expr("hex(coalesce(bit_xor(xxhash64(src, dst)), 0))"),
        )
        digest = graph.metrics["digest"]
        checkpoint = self._progress()
        if checkpoint and checkpoint["graph"] != digest:
            raise ValueError(f"{self._table.path} holds the progress of another graph")
        if self.is_complete:
            return
        run_no, depth = (
            (int(checkpoint["run"]) + 1, int(checkpoint["depth"]))
            if checkpoint
            else (1, 0)
        )
        known_pairs = self.read() if checkpoint else None
        for batch in iter_all_pairs_results(
            graph, max_hops=stop_after, known=known_pairs, depth=depth
        ):
            status = "complete" if batch.exhausted else f"upto-{batch.depth}"
            self._table.append(
                batch.pairs().withColumn("run_no", lit(run_no)),
                f"graph-{digest}-run-{run_no}-{status}",
            )

    @property
    def is_complete(self) -> bool:
        """Whether all reachable pairs have been committed."""
        checkpoint = self._progress()
        return checkpoint is not None and checkpoint["depth"] is None

    def read(self) -> DataFrame:
        """Return the pairs committed so far. ``run_no`` is the 1-based number of the run that wrote each row."""
        return self._table.read()

    def _progress(self) -> re.Match[str] | None:
        batch_names = self._table.batch_names()
        return _BATCH_NAME.fullmatch(batch_names[-1]) if batch_names else None
