"""Command-line interface for the batch jobs, table stores, streaming jobs and built-in queries."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from arcwalk.jobs.cycles import write_cycle_report
from arcwalk.jobs.degrees import write_degree_report, write_graph_stats
from arcwalk.jobs.export import write_cycle_edges, write_gexf_edges, write_gexf_graph
from arcwalk.jobs.ingest import ingest_dump, write_audit
from arcwalk.jobs.paths import (
    write_diameter_pair,
    write_labelled_paths,
    write_shortest_paths,
    write_weighted_paths,
)
from arcwalk.jobs.resumable import ResumablePaths
from arcwalk.plans.scratch import scratch_scope
from arcwalk.queries.catalog import QUERIES
from arcwalk.session import build_session
from arcwalk.sources.sinks import check_output_paths, write_parquet
from arcwalk.sources.tables import EDGES_SCHEMA, EVENTS_SCHEMA
from arcwalk.stores.follows import FollowStore
from arcwalk.stores.landmarks import LandmarkStore
from arcwalk.streaming.edges import (
    ClosedCycleStream,
    DegreeStream,
    EdgeIngestStream,
    ShortestPathStream,
)
from arcwalk.streaming.events import (
    DailyFollowerStream,
    FollowBackStream,
    FollowerCountStream,
)

# Report malformed lines and missing input paths with an error message instead of a stack trace.
_INPUT_ERRORS = ("USER_RAISED_EXCEPTION", "PATH_NOT_FOUND")

STREAMS_WITHOUT_INITIAL_GRAPH = {
    "edge-ingest": EdgeIngestStream,
    "degrees": DegreeStream,
    "daily-followers": DailyFollowerStream,
    "follow-backs": FollowBackStream,
}
STREAMS_WITH_INITIAL_GRAPH = {
    "follower-counts": FollowerCountStream,
    "shortest-paths": ShortestPathStream,
    "closed-cycles": ClosedCycleStream,
}


def resume_paths(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    stop_after: int | None = None,
) -> None:
    """Compute all-pairs shortest paths for a Parquet edge table, resuming from the output directory's checkpoint."""
    ResumablePaths(spark, output_dir).run(
        _read_edge_table(spark, input_path), stop_after=stop_after
    )


def merge_events(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    batch_name: str,
    *,
    starting_edges: str | None = None,
) -> None:
    """Merge a Parquet log of follow and unfollow events into the edge table in the output directory."""
    store = FollowStore(spark, output_dir)
    if starting_edges is not None:
        store.load_snapshot(_read_edge_table(spark, starting_edges))
    store.merge(spark.read.schema(EVENTS_SCHEMA).parquet(input_path), batch_name)


def repair_distances(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    batch_name: str,
    *,
    starting_edges: str | None = None,
    landmarks: Sequence[int] = (),
) -> None:
    """Incrementally update the landmark distances in the output directory from a Parquet event log."""
    store = LandmarkStore(spark, output_dir)
    store.load_snapshot(
        _read_edge_table(spark, starting_edges),
        spark.createDataFrame(zip(landmarks), "id BIGINT"),
    )
    changes = store.merge(
        spark.read.schema(EVENTS_SCHEMA).parquet(input_path), batch_name
    )
    logging.getLogger("arcwalk").info("%d distances changed", changes.rows)


def run_stream(
    spark: SparkSession,
    stream: str,
    input_path: str,
    output_dir: str,
    *,
    starting_edges: str | None = None,
    every: str | None = None,
    max_files_per_batch: int | None = None,
) -> None:
    """Run a streaming job that updates the output tables from new files in the input directory."""
    if stream in STREAMS_WITH_INITIAL_GRAPH:
        job = STREAMS_WITH_INITIAL_GRAPH[stream](
            spark, output_dir, _read_edge_table(spark, starting_edges)
        )
    elif starting_edges is None:
        job = STREAMS_WITHOUT_INITIAL_GRAPH[stream](spark, output_dir)
    else:
        raise ValueError(f"the stream {stream} takes no starting edges")
    source = job.watch(input_path, max_files_per_batch=max_files_per_batch)
    if every is None:
        job.catch_up(source)
    else:
        job.start(source, every).awaitTermination()


def run_query(
    spark: SparkSession,
    query: str,
    data_dir: str,
    *,
    output: str | None = None,
    overwrite: bool = False,
) -> None:
    """Run a built-in query on a data directory, and show the first rows or write the full result as Parquet."""
    if output is None:
        QUERIES[query].run(spark, data_dir).show(truncate=60)
        return
    check_output_paths(spark, output, overwrite=overwrite)
    write_parquet(QUERIES[query].run(spark, data_dir), output, overwrite=overwrite)


COMMANDS: dict[str, Callable[..., object]] = {
    "audit": write_audit,
    "ingest": ingest_dump,
    "graph-stats": write_graph_stats,
    "degree-report": write_degree_report,
    "shortest-paths": write_shortest_paths,
    "weighted-paths": write_weighted_paths,
    "labelled-paths": write_labelled_paths,
    "diameter-pair": write_diameter_pair,
    "resume-paths": resume_paths,
    "cycle-report": write_cycle_report,
    "cycle-edges": write_cycle_edges,
    "gexf": write_gexf_graph,
    "gexf-edges": write_gexf_edges,
    "merge-events": merge_events,
    "repair-distances": repair_distances,
    "stream": run_stream,
    "query": run_query,
}

# argparse options for each command parameter. Defaults come from the function signatures.
ARGUMENTS: dict[str, dict[str, Any]] = {
    "input_path": {
        "help": "a file, folder or glob on any file system that Spark can read"
    },
    "output_dir": {"help": "the folder for the results"},
    "data_dir": {"help": "the folder with the Parquet tables"},
    "batch_name": {
        "help": "a name for this batch; a name that was merged before is skipped"
    },
    "stream": {
        "choices": [*STREAMS_WITHOUT_INITIAL_GRAPH, *STREAMS_WITH_INITIAL_GRAPH]
    },
    "query": {
        "choices": list(QUERIES),
        "metavar": "query",
        "help": "a name from 'arcwalk list'",
    },
    "strict": {"help": "fail on a malformed line instead of passing over it"},
    "overwrite": {
        "help": "replace existing output, which is kept beside it under another name"
    },
    "single_file": {"help": "write each result as one part file"},
    "separator": {
        "help": "the literal text between the ids of a line (default: spaces and tabs)"
    },
    "pair_keyed": {
        "help": "write ((dst,src),distance) instead of (dst,(src,distance))"
    },
    "swap_degrees": {
        "help": "put out-degrees under in_edges and in-degrees under out_edges"
    },
    "edge_weight": {"type": int, "help": "the weight of every edge"},
    "mutual_weight": {
        "type": int,
        "help": "the weight of an edge whose reverse is an edge too",
    },
    "one_way_weight": {"type": int, "help": "the weight of any other edge"},
    "landmarks": {
        "type": int,
        "nargs": "+",
        "help": "the ids to measure from; needed in the first run only",
    },
    "id_cap": {"type": int, "help": "use only ids below this"},
    "max_id": {"type": int, "help": "use only ids up to and including this"},
    "cycle_length": {"type": int, "help": "the longest walk to look for"},
    "stop_after": {"type": int, "help": "stop once this distance is saved"},
    "starting_edges": {
        "help": "a Parquet edge table with the graph before the first change"
    },
    "every": {
        "help": "keep running, with a batch at this interval, such as '5 minutes'"
    },
    "max_files_per_batch": {"type": int, "help": "the most files to take in one batch"},
    "output": {"help": "write the result here instead of showing it"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    if command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28}{_get_doc_summary(query.run)}")
        return 0
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("arcwalk").setLevel(logging.INFO)
    try:
        with scratch_scope():
            COMMANDS[command](build_session(f"arcwalk {command}"), **arguments)
    except (FileExistsError, ValueError, PySparkException) as error:
        if (
            isinstance(error, PySparkException)
            and error.getCondition() not in _INPUT_ERRORS
        ):
            raise
        print(f"arcwalk: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="arcwalk", description="Directed-graph analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_doc_summary(function),
            description=_get_doc_summary(function),
        )
        _spark, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            options = dict(ARGUMENTS[parameter.name])
            if parameter.kind is not parameter.KEYWORD_ONLY:
                subparser.add_argument(parameter.name, **options)
                continue
            if isinstance(parameter.default, bool):
                options["action"] = argparse.BooleanOptionalAction
                options["help"] += " (default: %(default)s)"
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                **options,
            )
    return parser


def _get_doc_summary(function: Callable[..., object]) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "'")


def _read_edge_table(spark: SparkSession, path: str | None) -> DataFrame:
    return (
        spark.createDataFrame([], EDGES_SCHEMA)
        if path is None
        else spark.read.schema(EDGES_SCHEMA).parquet(path)
    )
