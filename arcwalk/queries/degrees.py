"""Queries on in-degrees and out-degrees in the follow graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from arcwalk.jobs.degrees import write_graph_stats
from arcwalk.operators import degree_statistics, degrees
from arcwalk.operators.edges import valid_edges
from arcwalk.plans.scratch import scratch_path
from arcwalk.queries import common
from arcwalk.queries.common import (
    FOLLOW_DEGREES_CTE,
    read_follow_edges,
    unpack_text_files,
)
from arcwalk.sources import degree_files, sinks, text_lines

TOP_ACCOUNTS = 100

_BY_METRIC = f"""{FOLLOW_DEGREES_CTE},
    long AS (
        UNPIVOT (SELECT *, in_degree + out_degree AS total_degree FROM deg)
        ON in_degree, out_degree, total_degree INTO NAME metric VALUE degree),
    sides AS (FROM long WHERE metric <> 'total_degree')"""

GRAPH_STATS_SQL = f"""
    WITH {common.PACKED_TOKENS_CTE}, {common.PARSED_CTE}, {common.all_edges_cte("parsed")}, {common.DEGREES_CTE} SELECT * FROM deg"""


def graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the degree job on the packed edge files, and return the degree table that it wrote."""
    input_dir = unpack_text_files(spark, data_dir, "packed_lines")
    return write_graph_stats(
        spark, input_dir, scratch_path(spark, "degrees"), strict=False
    )


DEGREE_TABLE_SQL = f"{FOLLOW_DEGREES_CTE} SELECT * FROM deg"


def degree_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-degree and out-degree of each account."""
    return degrees.degree_table(read_follow_edges(spark, data_dir))


IN_DEGREE_SQL = (
    f"{FOLLOW_DEGREES_CTE} SELECT id, in_degree FROM deg WHERE in_degree > 0"
)


def in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-degree of each account with incoming edges."""
    return degrees.in_degrees(read_follow_edges(spark, data_dir))


OUT_DEGREE_SQL = (
    f"{FOLLOW_DEGREES_CTE} SELECT id, out_degree FROM deg WHERE out_degree > 0"
)


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-degree of each account with outgoing edges."""
    return degrees.out_degrees(read_follow_edges(spark, data_dir))


TOTAL_DEGREE_SQL = (
    f"{FOLLOW_DEGREES_CTE} SELECT *, in_degree + out_degree AS total_degree FROM deg"
)


def total_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-degree, out-degree and total degree of each account."""
    return degrees.with_total_degree(degree_table(spark, data_dir))


DEGREES_BY_ID_SQL = f"{FOLLOW_DEGREES_CTE} SELECT * FROM deg ORDER BY id"


def degrees_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degree table sorted numerically by ID."""
    return degree_table(spark, data_dir).orderBy("id")


DEGREES_BY_LABEL_SQL = f"{FOLLOW_DEGREES_CTE} SELECT * FROM deg ORDER BY id::VARCHAR"


def degrees_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degree table sorted lexicographically by ID (10 before 2)."""
    return degree_table(spark, data_dir).orderBy(col("id").cast("string"))


GRAPH_TOTALS_SQL = f"""
    {FOLLOW_DEGREES_CTE}
    SELECT count(*) AS edges, (SELECT count(*) FROM deg) AS vertices, count(DISTINCT dst) AS vertices_with_in_edges,
        count(DISTINCT src) AS vertices_with_out_edges, max(greatest(src, dst)) AS max_vertex_id
    FROM e"""


def graph_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the follow graph's edge count, vertex counts and maximum vertex ID in a single row."""
    return degrees.graph_totals(degree_table(spark, data_dir))


EDGE_COUNT_SQL = f"SELECT edges FROM ({GRAPH_TOTALS_SQL})"


def edge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the follow edges without shuffling by account."""
    return valid_edges(read_follow_edges(spark, data_dir)).selectExpr(
        "count(*) AS edges"
    )


VERTICES_WITH_IN_EDGES_SQL = f"SELECT vertices_with_in_edges FROM ({GRAPH_TOTALS_SQL})"


def vertices_with_in_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts with at least one incoming edge."""
    return in_degree(spark, data_dir).selectExpr("count(*) AS vertices_with_in_edges")


VERTICES_WITH_OUT_EDGES_SQL = (
    f"SELECT vertices_with_out_edges FROM ({GRAPH_TOTALS_SQL})"
)


def vertices_with_out_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts with at least one outgoing edge."""
    return out_degree(spark, data_dir).selectExpr("count(*) AS vertices_with_out_edges")


MAX_VERTEX_ID_SQL = f"SELECT max_vertex_id FROM ({GRAPH_TOTALS_SQL})"


def max_vertex_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum account ID without shuffling by account."""
    return valid_edges(read_follow_edges(spark, data_dir)).selectExpr(
        "max(greatest(src, dst)) AS max_vertex_id"
    )


DEGREE_COUNTS_SQL = f"""
    {FOLLOW_DEGREES_CTE}
    SELECT count(id) AS ids, count(in_degree) AS in_degrees, count(out_degree) AS out_degrees FROM deg"""


def degree_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values in each column of the degree table as a completeness check."""
    degrees_df = degree_table(spark, data_dir)
    return degrees_df.agg(
        *(count(column).alias(f"{column}s") for column in degrees_df.columns)
    )


DEGREE_SUMS_SQL = f"""
    {FOLLOW_DEGREES_CTE} SELECT nullif(count(*), 0) AS in_degree_sum, in_degree_sum AS out_degree_sum FROM e"""


def degree_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the in-degrees and out-degrees as a consistency check: each sum should equal the edge count."""
    return degree_table(spark, data_dir).agg(
        *(F.sum(column).alias(f"{column}_sum") for column in degrees.SIDES)
    )


SAVED_EDGE_COUNT_SQL = f"SELECT edges AS value FROM ({GRAPH_TOTALS_SQL})"


def saved_edge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the follow edge count to its own directory, and read it back."""
    path = scratch_path(spark, "edge-count")
    sinks.write_number(
        spark, valid_edges(read_follow_edges(spark, data_dir)).count(), path
    )
    return sinks.read_number(spark, path)


SAVED_DEGREE_TABLE_SQL = DEGREE_TABLE_SQL


def saved_degree_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the degree table as CSV with a header, and read it back with its column types."""
    path = scratch_path(spark, "degree-csv")
    degree_files.write_degree_csv(degree_table(spark, data_dir), path)
    return degree_files.read_degree_csv(spark, path)


IN_DEGREE_CSV_LINES_SQL = f"""
    SELECT row_number() OVER (ORDER BY id) AS line_no, id || ',' || in_degree AS line_text FROM ({IN_DEGREE_SQL})"""


def in_degree_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the in-degrees as CSV sorted by ID, and return the output lines with line numbers."""
    path = scratch_path(spark, "in-degree-csv")
    degree_files.write_one_sided_csv(in_degree(spark, data_dir), "in_degree", path)
    return text_lines.read_document(spark, path)


DEGREE_PROFILE_SQL = f"""
    {FOLLOW_DEGREES_CTE}, long AS (UNPIVOT deg ON id, in_degree, out_degree INTO NAME metric VALUE x)
    SELECT metric, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std_dev, min(x) AS min_value,
        quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
        max(x) AS max_value, CASE WHEN metric <> 'id' THEN sum(x) END::BIGINT AS degree_sum
    FROM (VALUES ('id'), ('in_degree'), ('out_degree')) metrics(metric) LEFT JOIN long USING (metric)
    GROUP BY metric"""


def degree_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the degree table through CSV, and compute summary statistics for each column."""
    return degree_statistics.degree_profile(saved_degree_table(spark, data_dir))


DEGREE_SUMMARY_SQL = f"SELECT * EXCLUDE (degree_sum) FROM ({DEGREE_PROFILE_SQL})"


def degree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and quartiles of IDs and degrees directly from the edges."""
    return degree_statistics.degree_profile(degree_table(spark, data_dir)).drop(
        "degree_sum"
    )


DEGREE_HISTOGRAM_SQL = f"""
    {_BY_METRIC},
    charted AS (SELECT 'in_out' AS chart, * FROM sides UNION ALL SELECT 'with_total', * FROM long),
    spans AS (SELECT chart, min(degree) AS lo, max(degree) AS hi FROM charted GROUP BY chart)
    SELECT chart, metric, bin::INT AS bin, lo + bin * (hi - lo) / 10 AS bin_low,
        lo + (bin + 1) * (hi - lo) / 10 AS bin_high,
        count(*) FILTER (bin = CASE WHEN hi = lo THEN 0 ELSE least(9, 10 * (degree - lo) // (hi - lo)) END) AS vertices
    FROM (SELECT *, unnest(range(10)) AS bin FROM charted JOIN spans USING (chart))
    GROUP BY chart, metric, bin, lo, hi"""


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts in ten equal-width degree bins, both with and without the total degree."""
    return degree_statistics.degree_histogram(degree_table(spark, data_dir))


DEGREE_DISTRIBUTION_SQL = f"""
    {_BY_METRIC}
    SELECT metric, degree, count(*) AS vertices,
        sum(count(*)) OVER (PARTITION BY metric ORDER BY degree DESC) / (SELECT count(*) FROM deg) AS tail_share
    FROM sides GROUP BY metric, degree"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts per in-degree and out-degree, with the fraction at or above each degree (CCDF)."""
    return degree_statistics.degree_distribution(degree_table(spark, data_dir))


DEGREE_SERIES_SQL = f"""
    {FOLLOW_DEGREES_CTE}
    SELECT segment, min(id) AS first_id, max(id) AS last_id, count(*) AS vertices, max(in_degree) AS max_in,
        max(out_degree) AS max_out, max(in_degree + out_degree) AS max_total
    FROM (SELECT *, (500 * (row_number() OVER (ORDER BY id) - 1) // count(*) OVER ())::INT AS segment FROM deg)
    GROUP BY segment"""


def degree_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the degrees, sorted by ID, to 500 segments, keeping the maximum of each."""
    return degree_statistics.degree_series(degree_table(spark, data_dir))


TOP_ACCOUNTS_SQL = f"""
    {_BY_METRIC}
    SELECT metric, row_number() OVER (PARTITION BY metric ORDER BY degree DESC, id)::INT AS place, id, degree
    FROM long QUALIFY place <= {TOP_ACCOUNTS}"""


def top_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 accounts for each of in-degree, out-degree and total degree."""
    return degrees.top_vertices(degree_table(spark, data_dir), TOP_ACCOUNTS)


DEGREE_POWER_LAW_SQL = f"""
    {_BY_METRIC},
    counts AS (
        SELECT metric, degree, count(*) AS n,
            sum(count(*)) OVER (PARTITION BY metric ORDER BY degree DESC)::BIGINT AS tail
        FROM sides WHERE degree > 0 GROUP BY metric, degree),
    fits AS (
        SELECT m.metric, m.degree AS min_degree, m.tail AS tail_vertices,
            1 + m.tail / sum(x.n * ln(x.degree / (m.degree - 0.5))) AS alpha
        FROM counts m JOIN counts x ON x.metric = m.metric AND x.degree >= m.degree
        GROUP BY 1, 2, 3 HAVING m.tail >= 50 AND count(*) >= 10)
    SELECT DISTINCT ON (fits.metric) fits.*,
        max(abs(tail / tail_vertices - pow((degree - 0.5) / (min_degree - 0.5), 1 - alpha))) AS ks_distance
    FROM fits JOIN counts ON counts.metric = fits.metric AND degree >= min_degree
    GROUP BY ALL ORDER BY ks_distance, min_degree"""


def degree_power_law(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best power-law fit for the tail of each degree distribution."""
    return degree_statistics.degree_power_law(degree_table(spark, data_dir))


DEGREE_ASSORTATIVITY_SQL = f"""
    WITH {common.simple_graph_cte("follow_edges")}, {common.DEGREES_CTE},
    long AS (UNPIVOT deg ON in_degree, out_degree INTO NAME metric VALUE degree),
    ends AS (
        SELECT a.metric AS src_metric, b.metric AS dst_metric, a.degree AS x, b.degree AS y
        FROM e JOIN long a ON a.id = src JOIN long b ON b.id = dst)
    SELECT src_metric, dst_metric, nullif(corr(x, y), 'NaN'::DOUBLE) AS correlation
    FROM (SELECT *, unnest(['in_degree', 'out_degree']) AS dst_metric
        FROM (VALUES ('in_degree'), ('out_degree')) sides(src_metric))
    LEFT JOIN ends USING (src_metric, dst_metric) GROUP BY ALL"""


def degree_assortativity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between source and destination degrees across follow edges."""
    return degree_statistics.degree_assortativity(read_follow_edges(spark, data_dir))
