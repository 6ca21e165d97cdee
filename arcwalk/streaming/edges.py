"""Streaming jobs on an append-only graph.

Duplicates can arrive arbitrarily late, so a watermark cannot bound the state. State is kept in sorted tables instead,
and a small batch reads only the Parquet pages that cover its key ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arcwalk.operators.cycles import triangles_closed_by
from arcwalk.operators.edges import distinct_edges, simple_edges
from arcwalk.plans.concurrency import run_concurrently
from arcwalk.plans.scratch import MaterializedTable, materialize
from arcwalk.sources.edge_files import classify_lines, split_edges_and_malformed
from arcwalk.sources.tables import ADDITIONS_SCHEMA, EDGES_SCHEMA
from arcwalk.stores.batch_tables import AppendTable
from arcwalk.stores.degrees import DegreeStore
from arcwalk.stores.distances import DistanceStore
from arcwalk.streaming.base import StreamJob


class EdgeIngestStream(StreamJob):
    """Ingests text files of edges into a deduplicated table and quarantines malformed lines."""

    input_schema = "value STRING"
    input_format = "text"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._edges = AppendTable(spark, f"{folder}/edges", EDGES_SCHEMA)
        self._quarantine = AppendTable(
            spark, f"{folder}/quarantine", "file_path STRING, line_text STRING"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return classify_lines(
            stream.selectExpr("_metadata.file_path AS file_name", "value AS line_text")
        )

    def apply(self, batch: MaterializedTable, batch_name: str) -> None:
        edges, malformed = split_edges_and_malformed(batch.frame)
        new_edges = self._edges.unseen(batch.derive(distinct_edges(edges)))
        run_concurrently(
            self.spark,
            lambda: self._quarantine.append(
                malformed.toDF("file_path", "line_text"), batch_name
            ),
            lambda: self._edges.append(new_edges, batch_name),
        )

    def result(self) -> DataFrame:
        return self._edges.read()

    def quarantined(self) -> DataFrame:
        """Return the malformed lines with their source file paths."""
        return self._quarantine.read()


class DegreeStream(StreamJob):
    """Maintains the degree table of all edges received, including duplicate edges and self-loops."""

    input_schema = EDGES_SCHEMA

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._degrees = DegreeStore(spark, f"{folder}/degrees")

    def apply(self, batch: MaterializedTable, batch_name: str) -> None:
        self._degrees.add_edges(batch.frame, batch_name)

    def result(self) -> DataFrame:
        return self._degrees.read()


class ShortestPathStream(StreamJob):
    """Maintains the distance table of an initial graph as edges are added."""

    input_schema = ADDITIONS_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, starting_edges: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._distances = DistanceStore(spark, folder)
        self._distances.load_graph(starting_edges)

    def apply(self, batch: MaterializedTable, batch_name: str) -> None:
        self._distances.add_edges(batch.frame, batch_name)

    def result(self) -> DataFrame:
        return self._distances.read()


class ClosedCycleStream(StreamJob):
    """Appends each directed 3-cycle ``v1``, ``v2``, ``v3`` once, in the batch that adds its last edge."""

    input_schema = ADDITIONS_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, starting_edges: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._cycles = AppendTable(
            spark, f"{folder}/cycles", "v1 BIGINT, v2 BIGINT, v3 BIGINT"
        )
        self._edges = AppendTable(spark, f"{folder}/edges", EDGES_SCHEMA)
        self._by_target = AppendTable(
            spark, f"{folder}/edges-by-target", EDGES_SCHEMA, sort_key="dst"
        )
        self._edges.append(simple_edges(starting_edges), "graph")
        self._by_target.append(self._edges.read(), "graph")

    def apply(self, batch: MaterializedTable, batch_name: str) -> None:
        new_edges = materialize(
            self._edges.unseen(batch.derive(simple_edges(batch.frame)))
        )
        if new_edges.rows:
            out_edges = self._edges.near(new_edges.select("dst AS src")).union(
                new_edges.frame
            )
            in_edges = self._by_target.near(new_edges.select("src AS dst")).union(
                new_edges.frame
            )
            self._cycles.append(
                triangles_closed_by(new_edges, out_edges, in_edges), batch_name
            )
            self._by_target.append(new_edges.frame, batch_name)
            self._edges.append(new_edges.frame, batch_name)

    def result(self) -> DataFrame:
        return self._cycles.read()
