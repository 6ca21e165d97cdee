"""Tests for streaming jobs, including recovery from mid-batch failures."""

from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from arcwalk.cli import main
from arcwalk.stores.batch_tables import BatchTable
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
from tests import naive
from tests.compare import assert_rows_equal
from tests.events import make_event
from tests.files import write_lines
from tests.graphs import RANDOM_HUB_GRAPH, TWO_COMPONENT_GRAPH, parse_edges


@pytest.fixture
def run_with_crashes(spark, table, tmp_path, monkeypatch):
    """Return a runner that feeds batches to a job, crashing and restarting it after each write in the last batch."""
    original_write = BatchTable._write

    def write_then_raise(*args):
        original_write(*args)
        raise RuntimeError("stopped by the test")

    def run(job_class, batches, *args, **kwargs):
        landing_dir = str(tmp_path / "landing")
        for batch_number, rows in enumerate(batches, 1):
            job = job_class(spark, str(tmp_path / "job"), *args, **kwargs)
            table(rows, job.input_schema).write.format(job.input_format).save(
                f"{landing_dir}/{batch_number}"
            )
            if batch_number < len(batches):
                job.catch_up(job.watch(landing_dir))
        monkeypatch.setattr(BatchTable, "_write", write_then_raise)
        for crash_count in count():
            job = job_class(spark, str(tmp_path / "job"), *args, **kwargs)
            try:
                job.catch_up(job.watch(landing_dir))
            except StreamingQueryException as error:
                assert "stopped by the test" in str(error) and crash_count < 3
            else:
                assert crash_count
                return job

    return run


def parse_edge_additions(text):
    return [(*edge, None) for edge in parse_edges(text)]


def test_edge_ingest_recovers_from_crashes(run_with_crashes):
    batches = [["# header", "1\t2", "bad"], ["01 2", "3 3", "3 3", "", "2 1"]]
    job = run_with_crashes(
        EdgeIngestStream, [[(line,) for line in lines] for lines in batches]
    )
    assert_rows_equal(job.result(), parse_edges("1>2 3>3 2>1"))
    assert_rows_equal(job.quarantined().select("line_text"), [("bad",), ("",)])


def test_degrees_recover_from_crashes(run_with_crashes):
    assert_rows_equal(
        run_with_crashes(
            DegreeStream, [RANDOM_HUB_GRAPH[::2], RANDOM_HUB_GRAPH[1::2]]
        ).result(),
        naive.degrees(RANDOM_HUB_GRAPH),
    )


def test_shortest_paths_recover_from_crashes(run_with_crashes, table):
    job = run_with_crashes(
        ShortestPathStream,
        [parse_edge_additions("3>4 0>1"), parse_edge_additions("0>7 3>4 7>8")],
        table(TWO_COMPONENT_GRAPH),
    )
    assert_rows_equal(
        job.result(),
        naive.distance_rows(TWO_COMPONENT_GRAPH + parse_edges("3>4 0>7 7>8")),
    )


def test_closed_cycles_recover_from_crashes(run_with_crashes, table):
    batches = [
        parse_edge_additions("3>0 4>5 8>9 20>21 21>22 22>20"),
        parse_edge_additions("3>0 9>7 7>8 7>7"),
    ]
    job = run_with_crashes(ClosedCycleStream, batches, table(TWO_COMPONENT_GRAPH))
    assert_rows_equal(job.result(), [(0, 1, 3), (0, 2, 3), (20, 21, 22), (7, 8, 9)])


def test_follower_counts_recover_from_crashes(run_with_crashes, table):
    first_batch = [
        make_event(1, 1, 2, 5, "unfollow"),
        make_event(2, 3, 4, 1),
        make_event(3, 5, 4, 1),
    ]
    second_batch = [
        *first_batch,
        make_event(4, 1, 2, 4),
        make_event(5, 5, 4, 1, "unfollow"),
        make_event(6, 6, 6, 0),
        make_event(7, 8, 4, 0, "mute"),
    ]
    job = run_with_crashes(
        FollowerCountStream,
        [first_batch, second_batch],
        table(parse_edges("1>2 3>4 3>4 7>9")),
    )
    assert_rows_equal(job.result(), [(4, 1), (6, 1), (9, 1)])


def test_daily_followers_use_utc_dates_regardless_of_session_timezone(
    run_with_crashes, configure
):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    first_batch = [
        make_event(1, 1, 2, 0),
        make_event(2, 3, 2, 23.9, "unfollow"),
        make_event(3, 1, 2, None),
    ]
    second_batch = [
        *first_batch,
        make_event(4, 2, 2, 24),
        make_event(5, 4, 2, 1, delay=24),
        make_event(6, 5, 2, 1, delay=24.001),
    ]
    job = run_with_crashes(DailyFollowerStream, [first_batch, second_batch])
    assert_rows_equal(
        job.result(), [(date(2025, 3, 1), 2, 2, 1), (date(2025, 3, 2), 2, 1, 0)]
    )
    assert_rows_equal(job.late_events().select("event_id"), [(6,)])


def test_daily_followers_count_events_in_reverse_chronological_order(
    spark, table, tmp_path
):
    daily_batches = [
        [
            make_event(day, 1, 2, 24 * day),
            make_event(100 + day, 3, 2, 24 * day, delay=30),
        ]
        for day in (20, 10, 0)
    ]
    landing_dir = str(tmp_path / "landing")
    per_file_job = DailyFollowerStream(spark, str(tmp_path / "by-file"))
    for i, rows in enumerate([*daily_batches, daily_batches[1]]):
        table(rows, per_file_job.input_schema).write.parquet(f"{landing_dir}/{i}")
        per_file_job.catch_up(per_file_job.watch(landing_dir))
    backfill_job = DailyFollowerStream(spark, str(tmp_path / "at-once"))
    backfill_job.catch_up(backfill_job.watch(landing_dir))
    for job in (per_file_job, backfill_job):
        assert_rows_equal(
            job.result(), [(date(2025, 3, day), 2, 1, 0) for day in (1, 11, 21)]
        )
        assert_rows_equal(
            job.late_events().select("event_id"), [(100,), (110,), (120,)]
        )


def test_follow_backs_match_out_of_order_events(run_with_crashes, both_plan_forms):
    first_batch = [
        make_event(2, 2, 1, 168),
        make_event(10, 3, 4, 0),
        make_event(20, 5, 6, 0),
        make_event(21, 6, 5, 1 / 2400),
        make_event(30, 7, 7, 0),
    ]
    second_batch = [
        *first_batch,
        make_event(1, 1, 2, 0, delay=700),
        make_event(3, 2, 1, 168.001),
        make_event(11, 4, 3, 0),
        make_event(12, 4, 3, 2),
        make_event(13, 4, 3, 3, "unfollow"),
        make_event(31, 7, 7, 1),
    ]
    job = run_with_crashes(FollowBackStream, [first_batch, second_batch])
    assert_rows_equal(
        job.result(),
        [(1, 2, 1, 2, 168 * 3600), (10, 12, 3, 4, 7200), (20, 21, 5, 6, 1)],
    )


def test_stream_cli_respects_max_files_per_batch(spark, tmp_path):
    for i in range(3):
        landing_dir = write_lines(
            tmp_path / "landing" / f"{i}.txt.gz", ["1 2", f"1 {i}", "x"]
        )
    assert (
        main(
            [
                "stream",
                "edge-ingest",
                landing_dir,
                str(tmp_path / "job"),
                "--max-files-per-batch",
                "1",
            ]
        )
        == 0
    )
    job = EdgeIngestStream(spark, str(tmp_path / "job"))
    assert_rows_equal(job.result(), parse_edges("1>0 1>1 1>2"))
    assert_rows_equal(
        job.quarantined(), [(f"file:{landing_dir}/{i}.txt.gz", "x") for i in range(3)]
    )
    assert len(list(tmp_path.glob("job/edges/*"))) == 3
