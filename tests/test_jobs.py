"""End-to-end job tests, from input files to output files, mostly run through the CLI."""

import shutil

import pytest

from arcwalk.cli import main
from arcwalk.jobs.export import write_ego_networks
from arcwalk.jobs.ingest import ingest_dump
from arcwalk.jobs.resumable import ResumablePaths
from arcwalk.queries.catalog import QUERIES
from arcwalk.sources.tables import EVENTS_SCHEMA
from arcwalk.stores.follows import FollowStore
from tests import naive
from tests.compare import assert_rows_equal
from tests.events import make_event
from tests.files import parts, read_output_text, write_edges, write_lines
from tests.graphs import TWO_COMPONENT_GRAPH, path_edges, parse_edges

pytestmark = pytest.mark.usefixtures("spark")

SAMPLE_GEXF = """\
<?xml version="1.0" encoding="UTF-8"?>
<gexf xmlns="http://www.gexf.net/1.2draft" version="1.2">
  <graph mode="static" defaultedgetype="directed">
    <nodes>
     <node id="10" label="10" in_edges="1" out_edges="1" />
     <node id="2" label="2" in_edges="0" out_edges="2" />
     <node id="3" label="3" in_edges="2" out_edges="0" />
    </nodes>
    <edges>
      <edge source="2" target="3" />
      <edge source="2" target="10" />
      <edge source="10" target="3" />
    </edges>
  </graph>
</gexf>
"""

# Maps each command that reads edge files to one of its output folders.
TEXT_OUTPUT_BY_COMMAND = {
    "ingest": "edges",
    "graph-stats": "stats/numTotalEdges",
    "shortest-paths": "diameter",
    "labelled-paths": "distances",
    "diameter-pair": "diameter",
    "cycle-report": ".",
    "gexf": "gexf",
    "cycle-edges": "gexf",
    "weighted-paths": "diameter",
}


def run(*args) -> int:
    return main([str(arg) for arg in args])


def test_ingest_loads_valid_edges_and_quarantines_invalid_lines(spark, tmp_path):
    write_lines(
        tmp_path / "dump" / "a.txt.gz",
        ["# header", "1\t2", "1\t2", "", "# later", "3 x"],
    )
    dump_dir = write_lines(tmp_path / "dump" / "b.txt.gz", ["04\t4"])
    assert_rows_equal(
        ingest_dump(spark, dump_dir, str(tmp_path / "out")),
        [("a.txt.gz", 1, 2)] * 2 + [("b.txt.gz", 4, 4)],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out/quarantine")),
        [("a.txt.gz", ""), ("a.txt.gz", "3 x")],
    )


def test_audit_attributes_duplicates_to_later_file(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": "5"})
    lines_by_file = {
        "b.gz": ["1 2", "01 2", "5 5", "5 5"],
        "a": ["#x", "1\t2", " ", "7", "x y"],
        "c": ["#"],
    }
    for name, lines in lines_by_file.items():
        write_lines(tmp_path / "dump" / name, lines)
    assert run("audit", tmp_path / "dump", tmp_path) == 0
    expected = [
        ("a", 1, 1, 1, 1, 1, 0, 0, 3),
        ("b.gz", 0, 0, 0, 0, 4, 2, 3, None),
        ("c", 1, 0, 0, 0, 0, 0, 0, None),
    ]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "audit")), expected)


def test_graph_stats_and_degree_report(spark, tmp_path):
    input_dir = write_lines(
        tmp_path / "in" / "edges.txt", ["2\t10 2\t3", "10\t3 10\t3"]
    )
    assert run("graph-stats", input_dir, tmp_path, "--single-file") == 0
    assert {
        folder.name: read_output_text(folder)
        for folder in (tmp_path / "stats").iterdir()
    } == {
        "numTotalEdges": "4\n",
        "numNodesWithInEdges": "2\n",
        "numNodesWithOutEdges": "2\n",
        "countsNodeInEdges": "3,3\n10,1\n",
        "countsNodeOutEdges": "2,2\n10,2\n",
        "nodeStatsDf": "id,in_edges_(num_followers),out_edges_(num_following)\n2,0,2\n3,3,0\n10,1,2\n",
    }
    assert (
        run("degree-report", tmp_path / "stats/nodeStatsDf", tmp_path / "report") == 0
    )
    row_counts = {
        folder.name: spark.read.parquet(str(folder)).count()
        for folder in (tmp_path / "report").iterdir()
    }
    assert row_counts == {"profile": 3, "histogram": 50, "series": 3}


def test_shortest_paths_with_id_cap(tmp_path):
    assert (
        run(
            "shortest-paths",
            write_edges(tmp_path / "in" / "e.tsv", TWO_COMPONENT_GRAPH),
            tmp_path,
            "--id-cap",
            7,
        )
        == 0
    )
    expected = [
        f"({dst},({src},{hops}))"
        for src, dst, hops in naive.distance_rows(TWO_COMPONENT_GRAPH[:-1])
    ]
    assert sorted(read_output_text(tmp_path / "convergedDistances").split()) == sorted(
        expected
    )
    assert read_output_text(tmp_path / "diameter") == "2\n"


def test_labelled_paths_writes_single_file(tmp_path):
    input_dir = write_edges(
        tmp_path / "in" / "e.txt", path_edges(["é 1", "#b", "雲"]), "|"
    )
    assert run("labelled-paths", input_dir, tmp_path, "--separator", "|") == 0
    assert len(parts(tmp_path / "distances")) == 1
    assert sorted(read_output_text(tmp_path / "distances").splitlines()) == [
        "((#b,é 1),1)",
        "((雲,#b),1)",
        "((雲,é 1),2)",
    ]


@pytest.mark.parametrize(
    ("graph", "line"),
    [
        (TWO_COMPONENT_GRAPH, "((7,4),3)\n"),
        ([("\U0001f33f", "a"), ("Ａ", "b")], "((b,Ａ),1)\n"),
        ([(1, 1)], ""),
    ],
    ids=["two_pieces", "tie_by_code_point", "no_pairs"],
)
def test_diameter_pair(tmp_path, graph, line):
    assert (
        run(
            "diameter-pair",
            write_edges(tmp_path / "in" / "e.txt", graph, " "),
            tmp_path,
        )
        == 0
    )
    assert read_output_text(tmp_path / "diameter") == line


def test_cycle_report_with_id_cap(tmp_path):
    input_dir = write_edges(
        tmp_path / "in" / "e.tsv",
        path_edges([0, 1, 2, 3, 0]) + path_edges([6, 7, 8, 9, 6]),
    )
    assert run("cycle-report", input_dir, tmp_path / "out", "--id-cap", 9) == 0
    assert [part.read_text() for part in parts(tmp_path / "out")] == [
        "Total Cycles with length 4 is: 1\nMax Cycle Size is: 4\n"
    ]


def test_gexf_export_with_inclusive_max_id_and_swapped_degrees(tmp_path):
    input_dir = write_edges(
        tmp_path / "in" / "e.tsv", parse_edges("2>10 2>3 10>3 10>11")
    )
    assert run("gexf", input_dir, tmp_path, "--max-id", 10) == 0
    assert read_output_text(tmp_path / "gexf") == SAMPLE_GEXF
    assert run("gexf", input_dir, tmp_path, "--swap-degrees", "--overwrite") == 0
    assert '<node id="2" label="2" in_edges="2" out_edges="0" />' in read_output_text(
        tmp_path / "gexf"
    )


@pytest.mark.parametrize("command", TEXT_OUTPUT_BY_COMMAND)
def test_strict_mode_writes_nothing_on_malformed_line(tmp_path, capsys, command):
    input_dir = write_lines(tmp_path / "in" / "e.txt", ["1\t2", "oops"])
    assert run(command, input_dir, tmp_path / "out", "--strict") == 1
    assert "malformed edge in e.txt: oops" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("command", "folder"), [*TEXT_OUTPUT_BY_COMMAND.items(), ("gexf-edges", "gexf")]
)
def test_job_fails_on_existing_output_before_reading_input(
    tmp_path, capsys, command, folder
):
    (tmp_path / "out" / folder).mkdir(parents=True)
    assert run(command, tmp_path / "missing-input", tmp_path / "out") == 1
    assert "already exists" in capsys.readouterr().err


def test_ego_networks_are_partitioned_by_landmark(table, tmp_path):
    write_ego_networks(
        table(TWO_COMPONENT_GRAPH),
        table([(0,), (7,), (99,)], "id BIGINT"),
        str(tmp_path / "egos"),
    )
    assert sorted(folder.name for folder in tmp_path.glob("egos/landmark=*")) == [
        "landmark=0",
        "landmark=7",
    ]


def test_interrupted_all_pairs_run_resumes_from_checkpoint(spark, table, tmp_path):
    graph = path_edges(range(12)) + parse_edges("11>5 3>3")
    ResumablePaths(spark, str(tmp_path)).run(table(graph), stop_after=3)
    [checkpoint] = tmp_path.iterdir()
    partial_checkpoint = tmp_path / checkpoint.name.replace(
        "00000000.", "00000001."
    ).replace("upto-3", "upto-9")
    shutil.copytree(
        checkpoint, partial_checkpoint, ignore=shutil.ignore_patterns("*_SUCCESS*")
    )

    resumed = ResumablePaths(spark, str(tmp_path))
    assert not resumed.is_complete
    with pytest.raises(ValueError, match="another graph"):
        resumed.run(table(graph[1:]))
    resumed.run(table(graph))
    folders = sorted(tmp_path.iterdir())
    resumed.run(table(graph))
    assert resumed.is_complete and sorted(tmp_path.iterdir()) == folders
    assert_rows_equal(
        resumed.read(),
        [(*row, 1 if row[2] <= 3 else 2) for row in naive.distance_rows(graph)],
    )


def test_resume_paths_and_merge_events_read_parquet(spark, table, tmp_path):
    table(parse_edges("1>2 2>3")).write.parquet(str(tmp_path / "edges"))
    table(
        [make_event(1, 1, 2, 0, "unfollow"), make_event(2, 3, 4, 0)], EVENTS_SCHEMA
    ).write.parquet(str(tmp_path / "events"))
    assert run("resume-paths", tmp_path / "edges", tmp_path / "paths") == 0
    assert_rows_equal(
        ResumablePaths(spark, str(tmp_path / "paths")).read(),
        [(1, 2, 1, 1), (2, 3, 1, 1), (1, 3, 2, 1)],
    )
    snapshot_args = ("--starting-edges", tmp_path / "edges")
    assert (
        run(
            "merge-events",
            tmp_path / "events",
            tmp_path / "follows",
            "day-1",
            *snapshot_args,
        )
        == 0
    )
    assert_rows_equal(
        FollowStore(spark, str(tmp_path / "follows")).read().drop("followed_at"),
        parse_edges("2>3 3>4"),
    )


def test_queries_are_listed_and_run_by_name(spark, small_data, tmp_path, capsys):
    assert run("list") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert run("query", "top_accounts", small_data, "--output", tmp_path / "top") == 0
    assert spark.read.parquet(str(tmp_path / "top")).count() == 300


def test_gexf_edge_export_reads_adjacency_lists(table, tmp_path):
    table(
        [(10, [3]), (2, [10, 3])], "src BIGINT, neighbors ARRAY<BIGINT>"
    ).write.parquet(f"{tmp_path}/lists")
    assert run("gexf-edges", tmp_path / "lists", tmp_path) == 0
    assert read_output_text(tmp_path / "gexf") == "".join(
        line for line in SAMPLE_GEXF.splitlines(True) if "<node " not in line
    )


def test_export_and_cycle_jobs_accept_custom_separator(spark, tmp_path):
    input_dir = write_edges(
        tmp_path / "in" / "edges.csv", parse_edges("2>10 2>3 10>3"), ","
    )
    assert (
        run("gexf", input_dir, tmp_path, "--separator", ",") == 0
        and read_output_text(tmp_path / "gexf") == SAMPLE_GEXF
    )
    write_edges(tmp_path / "in" / "more.csv", parse_edges("3>2 3>4"), ",")
    assert run("cycle-report", input_dir, tmp_path / "report", "--separator", ",") == 0
    assert read_output_text(tmp_path / "report").endswith("Max Cycle Size is: 3\n")
    assert run("cycle-edges", input_dir, tmp_path / "rings", "--separator", ",") == 0
    expected = [(2, 3, 1, 0, 0), (3, 2, 1, 1, 0), (2, 10, 0, 1, 0), (10, 3, 0, 1, 0)]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/rings/edges"), expected)
    assert [
        read_output_text(tmp_path / "rings" / "gexf").count(tag)
        for tag in ("<node ", "<edge ")
    ] == [3, 4]


@pytest.mark.parametrize(
    ("command", "folder", "line"),
    [
        ("shortest-paths", "diameter", "10"),
        ("weighted-paths", "convergedDistances", "(3,(1,10))"),
        ("labelled-paths", "distances", "((3,1),10)"),
        ("diameter-pair", "diameter", "((3,1),10)"),
    ],
)
def test_path_job_applies_edge_weight_and_cleans_up_scratch_tables(
    configure, tmp_path, command, folder, line
):
    scratch_dir = tmp_path / "scratch"
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(scratch_dir),
        }
    )
    assert (
        run(
            command,
            write_edges(tmp_path / "in" / "edges", parse_edges("1>2 2>3")),
            tmp_path,
            "--edge-weight",
            5,
        )
        == 0
    )
    assert line in read_output_text(tmp_path / folder).splitlines() and not list(
        scratch_dir.rglob("*.parquet")
    )
