"""Tests for reading edge files and writing result files."""

from xml.etree import ElementTree

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from arcwalk.functions.formats import PAIR_KEYED, TARGET_KEYED
from arcwalk.functions.parsing import LABEL_FORMAT, LineFormat
from arcwalk.sources import degree_files, distance_files, edge_files, sinks, text_lines
from arcwalk.sources.gexf import write_gexf
from tests import naive
from tests.compare import assert_rows_equal
from tests.files import parts, read_output_text, write_lines
from tests.graphs import RANDOM_HUB_GRAPH, parse_edges

LINES_SCHEMA = "file_name STRING, line_text STRING"
SPARK_ERRORS = (PySparkException, Py4JJavaError)

# Synthetic, deliberately malformed input lines.
MALFORMED_LINES = [
    "",
    " \t",
    "7",
    "a b",
    "1,2",
    "-1 2",
    "+1 2",
    "1.0 2",
    "1 2x",
    "1 2",
    "1 ２",
    "1 2 ",
    "1 " + "9" * 19,
]


def test_parses_numeric_lines(table):
    valid_lines = ["1 2", "  3\t\t4 ", "01\t1", "5 6 extra 7", "0 " + "9" * 18]
    lines_df = table(
        [("f", line) for line in valid_lines + MALFORMED_LINES + ["#8 9"]], LINES_SCHEMA
    )
    edges_df = edge_files.parse_edges(lines_df, strict=False).drop("file_name")
    assert_rows_equal(edges_df, parse_edges("1>2 3>4 1>1 5>6") + [(0, 10**18 - 1)])


def test_labels_allow_any_character_except_space_and_tab(table):
    lines_df = table(
        [("f", line) for line in ["#a <b&'", " 01\t1 third", "x y z", "alone", ""]],
        LINES_SCHEMA,
    )
    edges_df = edge_files.parse_edges(lines_df, LABEL_FORMAT, strict=False).drop(
        "file_name"
    )
    assert_rows_equal(edges_df, [("#a", "<b&'"), ("01", "1"), ("x y", "z")])


@pytest.mark.parametrize("separator", ["|", ",", ".*", "\\"])
def test_separator_is_matched_literally(table, separator):
    long_label = "w" * 20_000
    records = [["a b", "c"], ["1", "2", "3"], [long_label, "x"], ["", "y"], ["z"]]
    lines_df = table(
        [("f", separator.join(fields)) for fields in records], LINES_SCHEMA
    )
    label_edges_df = edge_files.parse_edges(
        lines_df, LineFormat(labels=True, separator=separator), strict=False
    )
    assert_rows_equal(
        label_edges_df.drop("file_name"), [("a b", "c"), ("1", "2"), (long_label, "x")]
    )
    assert_rows_equal(
        edge_files.parse_edges(lines_df, LineFormat(separator=separator), strict=False),
        [("f", 1, 2)],
    )


def test_skips_malformed_packed_records_without_dropping_line(table):
    lines_df = table(
        [("f", " 1\t2  3\t4\tnote 5\t\t6 \t7\t8 x\t9 10 011\t12")], LINES_SCHEMA
    )
    assert_rows_equal(
        edge_files.parse_packed_edges(lines_df, strict=False).drop("file_name"),
        parse_edges("1>2 3>4 11>12"),
    )


def test_strict_mode_skips_comments_and_empty_records_but_raises_on_malformed_line(
    table,
):
    assert (
        edge_files.parse_edges(
            table([("f", "# header"), ("f", "1 2")], LINES_SCHEMA)
        ).count()
        == 1
    )
    assert (
        edge_files.parse_packed_edges(
            table([("f", "1\t2  3\t4 ")], LINES_SCHEMA)
        ).count()
        == 2
    )
    for parse_lines in (edge_files.parse_edges, edge_files.parse_packed_edges):
        with pytest.raises(SPARK_ERRORS, match="malformed edge in f.txt: 1,2"):
            parse_lines(table([("f.txt", "1,2")], LINES_SCHEMA)).count()


def test_read_lines_preserves_file_names(spark, table, tmp_path):
    input_dir = write_lines(tmp_path / "plain" / "a b+c%41.txt.gz", ["1 2"])
    assert_rows_equal(
        text_lines.read_lines(spark, input_dir), [("a b+c%41.txt.gz", "1 2")]
    )
    lines = [("007", "1 2"), ("007", ""), ("_hidden name=%41.txt", " x ")]
    text_lines.unpack_lines(
        table(lines, LINES_SCHEMA), str(tmp_path / "parts"), compression="gzip"
    )
    assert_rows_equal(text_lines.read_lines(spark, str(tmp_path / "parts")), lines)


@pytest.mark.parametrize(
    ("layout", "line"), [(PAIR_KEYED, "((7,-4),3)\n"), (TARGET_KEYED, "(7,(-4,3))\n")]
)
def test_distance_files_round_trip_with_target_first(
    spark, table, tmp_path, layout, line
):
    distances_df = table([(-4, 7, 3)], "src BIGINT, dst BIGINT, distance INT")
    distance_files.write_distances(distances_df, str(tmp_path / "out"), layout)
    assert read_output_text(tmp_path / "out") == line
    assert_rows_equal(
        distance_files.read_distances(spark, str(tmp_path / "out")), [(-4, 7, 3)]
    )


@pytest.mark.parametrize(
    "lines", [["id,a,b", "1,2,3"], [",".join(degree_files.HEADER.values()), "1,2.5,3"]]
)
def test_read_degree_csv_rejects_wrong_header_or_non_integer_value(
    spark, tmp_path, lines
):
    with pytest.raises(SPARK_ERRORS):
        degree_files.read_degree_csv(
            spark, write_lines(tmp_path / "degrees.csv", lines)
        ).collect()


def test_document_order_is_preserved_across_part_files_and_splits(
    spark, table, configure, tmp_path
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "300",
        }
    )
    edges = naive.valid_edges(RANDOM_HUB_GRAPH)
    write_gexf(table(edges), str(tmp_path / "gexf"))
    document = read_output_text(tmp_path / "gexf")
    written_edges = [
        (int(edge.get("source")), int(edge.get("target")))
        for edge in ElementTree.fromstring(document)[0][1]
    ]
    assert len(parts(tmp_path / "gexf")) > 1 and written_edges == sorted(edges)
    assert_rows_equal(
        text_lines.read_document(spark, str(tmp_path / "gexf")),
        enumerate(document.splitlines(), 1),
    )

    write_gexf(table(edges), str(tmp_path / "single"), single_file=True)
    assert [part.read_text() for part in parts(tmp_path / "single")] == [document]


def test_overwrite_is_opt_in_and_backs_up_existing_output(spark, tmp_path):
    path = str(tmp_path / "number")
    sinks.write_number(spark, 1, path)
    with pytest.raises(FileExistsError):
        sinks.write_number(spark, 2, path)
    sinks.write_number(spark, 3, path, overwrite=True)
    assert read_output_text(tmp_path / "number") == "3\n"
    assert [
        read_output_text(backup_dir)
        for backup_dir in tmp_path.glob("_number.replaced-*")
    ] == ["1\n"]


def test_failed_overwrite_preserves_existing_output(spark, tmp_path):
    sinks.write_number(spark, 1, str(tmp_path / "number"))
    failing_df = spark.range(1).selectExpr("string(raise_error('x'))")
    with pytest.raises(SPARK_ERRORS):
        sinks.write_text(failing_df, str(tmp_path / "number"), overwrite=True)
    assert read_output_text(tmp_path / "number") == "1\n"


def test_single_gzip_file_is_parsed_in_parallel_and_once_per_line(
    spark, configure, tmp_path, capsys
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.enabled": "true",
        }
    )
    lines = [
        f"{number}\t{number + 1}" if number % 50 else "bad" for number in range(5000)
    ]
    input_dirs = (
        write_lines(tmp_path / name / name, lines) for name in ("edges.gz", "edges.txt")
    )
    gzip_df, plain_df = (
        text_lines.read_lines(spark, input_dir) for input_dir in input_dirs
    )
    classified_rows = (
        edge_files.classify_lines(gzip_df)
        .selectExpr("src", "dst", "line_text", "spark_partition_id()")
        .collect()
    )
    assert len({row[-1] for row in classified_rows}) > 1
    assert_rows_equal(
        edge_files.classify_lines(plain_df).drop("file_name"),
        [row[:-1] for row in classified_rows],
    )
    edge_files.parse_edges(plain_df).where("src <> dst").explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("regexp_") + plan.count("RLIKE") == 1


def test_single_file_writer_receives_less_than_one_byte_per_pair(
    spark, monkeypatch, tmp_path
):
    pairs_df = spark.range(0, 40_000, numPartitions=2).selectExpr(
        "'å,%s(' || (id % 200) AS src",
        "'to ' || (id DIV 200) AS dst",
        "int(id % 7) AS distance",
    )
    shuffle_inputs = []
    original_repartition = type(pairs_df).repartition
    monkeypatch.setattr(
        type(pairs_df),
        "repartition",
        lambda df, n: shuffle_inputs.append(df) or original_repartition(df, n),
    )
    distance_files.write_distances(
        pairs_df, str(tmp_path / "out"), PAIR_KEYED, single_file=True
    )
    expected = [f"((to {n // 200},å,%s({n % 200}),{n % 7})\n" for n in range(40_000)]
    assert len(parts(tmp_path / "out")) == 1
    assert sorted(
        read_output_text(tmp_path / "out").splitlines(keepends=True)
    ) == sorted(expected)
    assert (
        0 < sum(len(row[0]) for df in shuffle_inputs for row in df.collect()) < 40_000
    )


def test_single_file_output_is_empty_for_empty_input(table, tmp_path):
    empty_df = table([], "src BIGINT, dst BIGINT, distance INT")
    distance_files.write_distances(empty_df, str(tmp_path / "out"), single_file=True)
    assert (
        len(parts(tmp_path / "out")) == 1 and read_output_text(tmp_path / "out") == ""
    )
