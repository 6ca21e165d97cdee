"""Export to GEXF 1.2, an XML format used by graph visualization tools.

The document is built as a DataFrame with one row per line, ordered by a single distributed sort. Ids are numeric,
so no XML escaping is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, when

from arcwalk.functions.formats import fill_template
from arcwalk.sources.sinks import sort_for_output, write_text

# Document lines in output order. NODE_TEMPLATE is repeated per vertex and EDGE_TEMPLATE per edge.
NODE_TEMPLATE = '     <node id="%s" label="%s" in_edges="%s" out_edges="%s" />'
EDGE_TEMPLATE = '      <edge source="%s" target="%s" />'
DOCUMENT_TEMPLATE = (
    '<?xml version="1.0" encoding="UTF-8"?>',
    '<gexf xmlns="http://www.gexf.net/1.2draft" version="1.2">',
    '  <graph mode="static" defaultedgetype="directed">',
    "    <nodes>",
    NODE_TEMPLATE,
    "    </nodes>",
    "    <edges>",
    EDGE_TEMPLATE,
    "    </edges>",
    "  </graph>",
    "</gexf>",
)

_NODES = DOCUMENT_TEMPLATE.index(NODE_TEMPLATE)
_EDGES = DOCUMENT_TEMPLATE.index(EDGE_TEMPLATE)


def write_gexf(
    edges: DataFrame,
    path: str,
    *,
    degrees: DataFrame | None = None,
    single_file: bool = False,
    overwrite: bool = False,
) -> None:
    """Write part files that form one GEXF document when concatenated in file name order.

    Edges are sorted numerically, and duplicates are preserved. If ``degrees`` is given, vertices are also written,
    sorted lexicographically by id.
    """
    rows = edges.select(
        lit(_EDGES).cast("long").alias("section"),
        col("src").cast("long").alias("first"),
        col("dst").cast("long").alias("second"),
        # Salt the sort key so that a heavily duplicated edge can be split across partitions.
        spark_partition_id().alias("origin"),
        lit(None).cast("string").alias("label"),
    )
    sections = edges.sparkSession.range(len(DOCUMENT_TEMPLATE), numPartitions=1).toDF(
        "section"
    )
    rows = rows.unionByName(
        sections.where(~col("section").isin(_NODES, _EDGES)), allowMissingColumns=True
    )
    if degrees is not None:
        nodes = degrees.selectExpr(
            f"{_NODES} AS section",
            "string(bigint(id)) AS label",
            "in_degree AS first",
            "out_degree AS second",
        )
        rows = rows.unionByName(nodes, allowMissingColumns=True)
    sorted_rows = sort_for_output(
        rows, "section", "label", "first", "second", "origin", single_file=single_file
    )
    write_text(sorted_rows.select(_format_line()), path, overwrite=overwrite)


def _format_line() -> Column:
    section = col("section")
    return (
        when(section == _EDGES, fill_template(EDGE_TEMPLATE, "first", "second"))
        .when(
            section == _NODES,
            fill_template(NODE_TEMPLATE, "label", "label", "first", "second"),
        )
        .otherwise(lit(list(DOCUMENT_TEMPLATE))[section])
    )
