"""Tests for scratch tables, salted joins and distributed ranking."""

import os
from collections import Counter
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from arcwalk.plans.adjacency import Adjacency
from arcwalk.plans.concurrency import run_concurrently
from arcwalk.plans.joins import HotKeys, colocate, skew_join, lookup
from arcwalk.plans.ordering import top_k_per_group, with_offset
from arcwalk.plans.scratch import materialize, materialize_all, scratch_scope
from arcwalk.plans.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from arcwalk.queries import degrees, edges
from tests import naive
from tests.compare import assert_rows_equal, collect_rows
from tests.graphs import RANDOM_HUB_GRAPH


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def get_input_file_paths(scratch_table) -> list[str]:
    return [urlparse(uri).path for uri in scratch_table.frame.inputFiles()]


def test_scratch_tables_use_session_checkpoint_dir(table, configure, tmp_path):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    unrelated_file = tmp_path / "of-another-job"
    unrelated_file.write_text("")
    scratch_table = materialize(table(RANDOM_HUB_GRAPH), largest=F.max("src"))
    files = get_input_file_paths(scratch_table)
    assert (scratch_table.rows, scratch_table.metrics["largest"]) == (
        len(RANDOM_HUB_GRAPH),
        2**62,
    )
    assert all(path.startswith(str(tmp_path)) for path in files)
    scratch_table.discard()
    assert unrelated_file.exists() and not any(map(os.path.exists, files))


def test_scratch_scope_cleans_up_only_its_own_tables_across_threads(spark, table):
    outer_table = materialize(table(RANDOM_HUB_GRAPH))
    with scratch_scope():
        [files] = run_concurrently(
            spark, lambda: get_input_file_paths(materialize(table(RANDOM_HUB_GRAPH)))
        )
    assert files and not any(map(os.path.exists, files))
    assert outer_table.frame.count() == len(RANDOM_HUB_GRAPH)


def test_materialize_does_not_modify_session_config(spark, table, monkeypatch):
    dfs = [table(RANDOM_HUB_GRAPH)] * 2
    monkeypatch.setattr(
        type(spark.conf), "set", lambda _, name, value: pytest.fail(f"{name} was set")
    )
    materialize_all(*dfs)


def test_variable_length_values_count_toward_broadcast_limit(table, configure):
    configure({BROADCAST_BYTES: "1000"})
    assert materialize(
        table([("a", [1])], "label STRING, ids ARRAY<BIGINT>")
    ).fits_broadcast
    assert not materialize(table([("a" * 1000,)], "label STRING")).fits_broadcast
    assert not materialize(table([([1] * 125,)], "ids ARRAY<BIGINT>")).fits_broadcast
    assert not materialize(
        table([([("a" * 1000,)],)], "`odd``name` ARRAY<STRUCT<label STRING>>")
    ).fits_broadcast


@pytest.mark.parametrize("limit", ["-1", "10b"])
def test_fits_broadcast_respects_session_threshold(table, configure, limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    assert not materialize(table([(1, 2)])).fits_broadcast


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(table, large_table_plans, how):
    df = table(RANDOM_HUB_GRAPH + [(src, None) for src in range(20)])
    lookup_df = table([(0, 10), (3, 11), (999, 12)], "dst BIGINT, value INT")
    assert_rows_equal(
        lookup(df, materialize(lookup_df), ["dst"], how),
        collect_rows(df.join(lookup_df, "dst", how)),
    )


def test_skew_join_matches_plain_join_with_hot_key_on_both_sides(
    table, large_table_plans
):
    left_df = table(RANDOM_HUB_GRAPH, "src BIGINT, via BIGINT")
    right_df = table(RANDOM_HUB_GRAPH, "via BIGINT, dst BIGINT")
    assert_rows_equal(
        skew_join(left_df, materialize(right_df), ["via"]),
        collect_rows(left_df.join(right_df, "via")),
    )


def test_salting_splits_hot_key_evenly(spark, configure):
    configure({HOT_KEY_ROWS: "10000"})
    df = spark.range(300_000).selectExpr("id AS src", "IF(id < 100000, 7, id) AS dst")
    bucket_counts_df = (
        HotKeys.find(df, ["dst"]).split(df).groupBy("dst", "_salt").count()
    )
    assert bucket_counts_df.agg(F.max("count")).first()[0] < 12_000


def test_hot_key_detection_accounts_for_join_output_size(spark, configure):
    configure({HOT_KEY_ROWS: "5000"})
    df = spark.range(2_000).selectExpr("id", "7 AS via")
    assert not HotKeys.find(df, ["via"]).salts
    assert HotKeys.find(df, ["via"], partners=df).salts


def test_colocate_splits_only_hot_keys_across_partitions(spark, configure):
    configure({HOT_KEY_ROWS: "10000"})
    skewed_table = materialize(
        spark.range(300_000).selectExpr(
            "IF(id < 100000, -1, id DIV 10) AS src", "id AS dst"
        )
    )
    key_partitions_df = (
        colocate(skewed_table, ["src"], skewed_table, work=10**8)
        .select("src", spark_partition_id())
        .distinct()
    )
    assert_rows_equal(
        key_partitions_df.groupBy("src").count().where("count > 1").select("src"),
        [(-1,)],
    )


def test_spread_keeps_all_rows_and_propagates_active_rows(table, both_plan_forms):
    graph = naive.simple_edge_set(RANDOM_HUB_GRAPH)
    state = [(vertex, tag) for vertex in (0, 2, 51) for tag in range(20)]
    propagated = [
        (dst, tag, True)
        for vertex, tag in state
        if tag > 3
        for src, dst in graph
        if src == vertex
    ]
    with Adjacency.of(materialize(table(graph)), crowded=True) as adjacency:
        result_df = adjacency.spread(
            table(state, "id BIGINT, tag INT"), "tag > 3"
        ).select("id", "tag", "moved")
        assert_rows_equal(result_df, [(*row, False) for row in state] + propagated)


def test_large_edge_table_is_not_reshuffled_per_iteration(
    table, large_table_plans, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with Adjacency.of(
        materialize(table(naive.simple_edge_set(RANDOM_HUB_GRAPH)))
    ) as adjacency:
        for _ in range(2):
            step_df = adjacency.spread(table([(0,)], "id BIGINT"))
            step_df.collect()
        step_df.explain()
    plan_lines = capsys.readouterr().out.splitlines()
    scan_index = next(
        i for i, line in enumerate(plan_lines) if "InMemoryTableScan" in line
    )
    assert not any(
        "Exchange" in line or "Sort " in line
        for line in plan_lines[scan_index - 3 : scan_index]
    )


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_offsets_accumulate_across_range_partitions(
    table, configure, broadcast_threshold
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold})
    rows = [("big" if key < 250 else "small", key, key % 3 + 1) for key in range(300)]
    totals, expected = Counter(), []
    for group, key, weight in rows:
        expected.append((group, key, weight, totals[group]))
        totals[group] += weight
    df = table(reversed(rows), "group STRING, key INT, weight INT")
    assert_rows_equal(with_offset(df, ["key"], by=["group"], weight="weight"), expected)


def test_top_k_per_group_applies_partial_limit_before_shuffle(table, capsys):
    top_df = top_k_per_group(
        table([(1, 5), (1, 3), (1, 4), (2, 9)]), ["src"], ["dst"], 2
    )
    assert "row_number(), 2, Partial" in get_query_plan(top_df, capsys)
    assert_rows_equal(top_df, [(1, 3, 1), (1, 4, 2), (2, 9, 1)])


def test_id_filters_are_pushed_down_to_parquet_scan(spark, small_data, capsys):
    assert "LessThan(src,30000), LessThan(dst,30000)" in get_query_plan(
        edges.subgraph_below(spark, small_data), capsys
    )


def test_degree_table_uses_one_scan_and_one_shuffle(spark, small_data, capsys):
    plan = get_query_plan(degrees.degree_table(spark, small_data), capsys)
    assert (plan.count(") Scan parquet"), plan.count(") Exchange")) == (1, 1)
