"""Tests for incrementally updated tables and stores."""

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from arcwalk.cli import main
from arcwalk.plans.scratch import materialize
from arcwalk.sources.tables import EDGES_SCHEMA, EVENTS_SCHEMA, FETCHES_SCHEMA
from arcwalk.stores.batch_tables import AppendTable, UpsertTable
from arcwalk.stores.degrees import DegreeStore
from arcwalk.stores.distances import DistanceStore
from arcwalk.stores.follows import FollowStore
from arcwalk.stores.friend_lists import FriendListStore
from arcwalk.stores.landmarks import LandmarkStore
from tests import naive
from tests.compare import assert_rows_equal
from tests.events import timestamp_at, make_event
from tests.graphs import TWO_COMPONENT_GRAPH, parse_edges


def test_append_is_idempotent_per_batch_id(spark, table, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), EDGES_SCHEMA)
    assert_rows_equal(append_table.read(), [])
    assert [
        append_table.append(table([(1, i)]), batch_id)
        for i, batch_id in enumerate(["a", "b", "a"])
    ] == [True, True, False]
    assert_rows_equal(append_table.read(), parse_edges("1>0 1>1"))
    with pytest.raises(ValueError):
        append_table.append(table([]), "../outside")


def test_compaction_preserves_upsert_and_append_table_contents(spark, table, tmp_path):
    upsert_table = UpsertTable(
        spark, str(tmp_path / "latest"), EDGES_SCHEMA, ["src"], fold_every=2
    )
    append_table = AppendTable(spark, str(tmp_path / "log"), EDGES_SCHEMA, fold_every=2)
    written_rows = []
    for i in range(6):
        rows = [(i, i), (i // 2 - 1, None if i % 2 else 100)]
        written_rows += rows
        assert upsert_table.upsert(table(rows), f"batch-{i}") and append_table.append(
            table(rows), f"batch-{i}"
        )
        assert_rows_equal(upsert_table.read(), dict(written_rows).items())
        assert_rows_equal(append_table.read(), written_rows)
    assert (
        len({os.path.dirname(path) for path in append_table.read().inputFiles()}) == 2
    )
    assert not upsert_table.upsert(table([(0, -1)]), "batch-1")


def test_small_batch_lookup_does_not_shuffle_snapshot(
    spark, table, configure, tmp_path, capsys
):
    # Inflate file size estimates so that Spark does not broadcast anything automatically.
    configure({"spark.sql.sources.fileCompressionFactor": "1e9"})
    upsert_table = UpsertTable(spark, str(tmp_path), EDGES_SCHEMA, ["src"])
    for batch_id in ("snapshot", "changes", "more-changes"):
        upsert_table.upsert(table([(1, 1), (2, 2)]), batch_id)
    upsert_table.rows_for(materialize(table([(1, 0)]))).explain()
    plan_lines = capsys.readouterr().out.splitlines()
    scan_indices = [
        i for i, line in enumerate(plan_lines) if "FileScan" in line and "dst" in line
    ]
    assert scan_indices and all(
        "BroadcastHashJoin" in "".join(plan_lines[i - 3 : i]) for i in scan_indices
    )


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(
    spark, table, tmp_path
):
    upsert_table = UpsertTable(spark, str(tmp_path), EDGES_SCHEMA, ["src"])
    upsert_table.upsert(table([(1, 1)]), "first")
    with pytest.raises((PySparkException, Py4JJavaError)):
        upsert_table.upsert(
            spark.range(8).selectExpr(
                "id AS src", "IF(id = 7, raise_error('stop'), 0L) AS dst"
            ),
            "second",
        )
    assert_rows_equal(upsert_table.read(), [(1, 1)])
    assert upsert_table.upsert(table([(1, 2)]), "second")
    assert_rows_equal(upsert_table.read(), [(1, 2)])


def test_degree_upsert_is_idempotent(spark, table, both_plan_forms, tmp_path):
    store = DegreeStore(spark, str(tmp_path))
    store.add_edges(table(parse_edges("1>2 1>2 2>3")), "old")
    new_edges_df = table(parse_edges("3>4 4>4") + [(1, None)])
    assert [store.add_edges(new_edges_df, "new") for _ in range(2)] == [True, False]
    expected = [
        (1, 0, 2, "unchanged"),
        (2, 2, 1, "unchanged"),
        (3, 1, 1, "updated"),
        (4, 2, 1, "inserted"),
    ]
    assert_rows_equal(store.read_with_outcome(), expected)


def test_stale_or_failed_fetch_does_not_overwrite_friend_list(spark, table, tmp_path):
    batches = [
        [
            (5, 1, [3, None, 1, 3], timestamp_at(2)),
            (6, 2, [9], timestamp_at(2)),
            (7, 3, [9], timestamp_at(1)),
            (8, None, [9], timestamp_at(1)),
        ],
        [
            (9, 1, [7], timestamp_at(1)),
            (4, 1, [8], timestamp_at(2)),
            (10, 2, None, timestamp_at(3)),
            (11, 3, [], timestamp_at(1)),
            (12, 4, [2], timestamp_at(0)),
        ],
    ]
    store = FriendListStore(spark, str(tmp_path))
    for i, batch in enumerate([*batches, batches[0]]):
        store.add_fetches(table(batch * 2, FETCHES_SCHEMA), f"crawl-{i}")
    assert_rows_equal(
        store.read().drop("fetched_at"),
        [(1, 5, [1, 3]), (2, 6, [9]), (3, 11, []), (4, 12, [2])],
    )


def test_merge_keeps_latest_event_regardless_of_batch_order(
    spark, table, both_plan_forms, tmp_path
):
    first_batch = [
        make_event(1, 1, 2, 5, "unfollow"),
        make_event(3, 5, 6, 1),
        make_event(4, 7, 7, 1),
        make_event(9, 3, 4, 1, "FOLLOW"),
    ]
    second_batch = [
        make_event(5, 1, 2, 4),
        make_event(2, 5, 6, 1, "unfollow"),
        make_event(7, None, 4, 1),
        make_event(8, 3, 4, 1, None),
    ]
    store = FollowStore(spark, str(tmp_path))
    store.load_snapshot(table(parse_edges("1>2 3>4 3>4") + [(None, 4)]))
    for batch_id, events in [
        ("a", first_batch * 2),
        ("b", second_batch),
        ("b", second_batch),
        ("whole-log", first_batch + second_batch),
    ]:
        store.merge(table(events, EVENTS_SCHEMA), batch_id)
    follows_df = store.read().selectExpr("src", "dst", "unix_seconds(followed_at)")
    assert_rows_equal(
        follows_df,
        [
            (3, 4, None),
            (5, 6, timestamp_at(1).timestamp()),
            (7, 7, timestamp_at(1).timestamp()),
        ],
    )
    assert_rows_equal(store.quarantined().select("event_id"), [(7,), (8,), (9,)])


def test_add_edges_updates_only_new_or_shorter_distances(
    spark, table, both_plan_forms, tmp_path
):
    new_edges = parse_edges("0>3 4>6 7>8 8>9 0>1 5>5") + [(None, 1)]
    old_distances = naive.distances(TWO_COMPONENT_GRAPH)
    new_distances = naive.distances(TWO_COMPONENT_GRAPH + new_edges)
    store = DistanceStore(spark, str(tmp_path))
    store.load_graph(table(TWO_COMPONENT_GRAPH))
    changes = store.add_edges(table(new_edges), "first")
    assert_rows_equal(
        changes.frame,
        [
            (*pair, old_distances.get(pair), hops)
            for pair, hops in new_distances.items()
            if old_distances.get(pair) != hops
        ],
    )
    assert [
        store.add_edges(table(new_edges), batch_id).rows
        for batch_id in ("first", "second")
    ] == [0, 0]
    assert_rows_equal(
        store.read(), naive.distance_rows(TWO_COMPONENT_GRAPH + new_edges)
    )


def count_scanned_rows(df) -> int:
    """Execute a DataFrame and count the rows output by its scans. Adaptive query execution must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(i).metrics().apply("numOutputRows").value()
        for i in range(leaves.size())
    )


def test_small_batch_lookup_skips_most_rows_of_large_table(
    spark, table, configure, tmp_path
):
    large_df = spark.range(600_000, numPartitions=2).selectExpr(
        "id * 7919 % 600000 AS src", "1L AS dst"
    )
    append_table = AppendTable(spark, f"{tmp_path}/log", EDGES_SCHEMA)
    upsert_table = UpsertTable(spark, f"{tmp_path}/latest", EDGES_SCHEMA, ["src"])
    assert append_table.append(large_df, "all") and upsert_table.upsert(large_df, "all")
    configure({"spark.sql.adaptive.enabled": "false"})
    batch = materialize(table([(5, 1), (300_000, 2), (599_999, 1), (700_000, 1)]))
    assert_rows_equal(append_table.unseen(batch), [(300_000, 2), (700_000, 1)])
    assert_rows_equal(
        upsert_table.rows_for(batch), [(5, 1), (300_000, 1), (599_999, 1)]
    )
    assert (
        max(
            count_scanned_rows(append_table.unseen(batch)),
            count_scanned_rows(upsert_table.rows_for(batch)),
        )
        < 20_000
    )


def test_landmark_distance_repair_is_idempotent(spark, table, tmp_path):
    events = [
        make_event(1, 0, 2, 1, "unfollow"),
        make_event(2, 3, 4, 1),
        make_event(3, 5, 6, 1, "unfollow"),
        make_event(4, 9, 7, 1),
    ]
    table(events, EVENTS_SCHEMA).write.parquet(f"{tmp_path}/log")
    table(TWO_COMPONENT_GRAPH).write.parquet(f"{tmp_path}/graph")
    bootstrap_args = [
        "--starting-edges",
        f"{tmp_path}/graph",
        "--landmarks",
        "0",
        "4",
        "9",
    ]
    assert (
        main(
            [
                "repair-distances",
                f"{tmp_path}/log",
                f"{tmp_path}/store",
                "log",
                *bootstrap_args,
            ]
        )
        == 0
    )
    store = LandmarkStore(spark, f"{tmp_path}/store")
    assert store.merge(table(events, EVENTS_SCHEMA), "again").rows == 0
    updated_edges = {*TWO_COMPONENT_GRAPH, (3, 4), (9, 7)} - {(0, 2), (5, 6)}
    assert_rows_equal(
        store.read(),
        [row for row in naive.distance_rows(updated_edges) if row[0] in (0, 4, 9)],
    )
