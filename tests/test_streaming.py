"""Tests for the streaming jobs, restarting them between input files. Malformed input is synthetic."""

from __future__ import annotations

import json
import os
from dataclasses import replace
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from tests.support import (
    BAR_DDL,
    BASE_EPOCH_S,
    make_arrow_table,
    assert_rows_equal,
    ts_at,
    rows,
)
from tickbars.jobs.bar_upkeep import export_missed_points
from tickbars.jobs.publish import open_line_quarantine
from tickbars.operators.quality import reconcile_stores
from tickbars.schemas import TABLES
from tickbars.sinks.point_table import PointTable
from tickbars.sinks.tables import KeyedTable
from tickbars.sources.tables import stream_parquet
from tickbars.sources.topic import read_message_snapshot, read_message_stream
from tickbars.streaming import runner, windows
from tickbars.streaming.archive import (
    open_message_quarantine,
    start_tick_archive,
    open_tick_archive,
)
from tickbars.streaming.bar_job import BarJobConfig, start_bar_job, start_point_feed
from tickbars.streaming.csv_ingest import open_load_report_table, start_csv_ingest
from tickbars.streaming.monitor import LagMonitor
from tickbars.streaming.rollup import open_hourly_rollup_table, start_hourly_rollup
from tickbars.streaming.runner import (
    AVAILABLE_NOW,
    open_batch_log,
    start_append_query,
    start_batch_log_query,
    start_upsert_query,
)
from tickbars.streaming.views import TICK_VIEWS


class FileStreamSource:
    """An input directory that gets one file per `add` call, plus checkpoint and output paths for the job reading it."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.numbers = count(1)
        self.watched, self.checkpoint, self.output = (
            str(folder / name) for name in ("in", "checkpoint", "out")
        )
        Path(self.watched).mkdir()

    def add(self, schema, records):
        file_number = next(self.numbers)
        path = f"{self.watched}/{file_number}.parquet"
        pq.write_table(make_arrow_table(schema, records), path)
        # Spark reads the oldest file first, and two quick writes could share a modification time.
        os.utime(path, (BASE_EPOCH_S + file_number, BASE_EPOCH_S + file_number))

    def add_ticks(self, *ticks):
        self.add(
            "ticks",
            [
                (next(self.numbers), "A", ts_at(time), price, 1.0, ts_at(0))
                for time, price in ticks
            ],
        )

    def add_messages(self, *times, partition=0):
        values = [
            json.dumps(
                {"timestamp": BASE_EPOCH_S + time, "close": 1, "symbol": "A"}
            ).encode()
            for time in times
        ]
        self.add(
            "topic_messages",
            [
                (partition, next(self.numbers), None, value, ts_at(0))
                for value in values
            ],
        )

    def stream(self, schema):
        return stream_parquet(self.spark, self.watched, TABLES.get(schema, schema))

    def catch_up(self, stream_df, *columns):
        start_append_query(
            stream_df, self.output, self.checkpoint, AVAILABLE_NOW
        ).awaitTermination()
        return rows(
            self.spark.read.schema(stream_df.schema).parquet(self.output), *columns
        )

    def bar_job(self, **overrides):
        defaults = {"starting_offsets": "earliest", "trigger": AVAILABLE_NOW}
        return BarJobConfig.in_folder(
            str(self.folder), self.watched, **{**defaults, **overrides}
        )


@pytest.fixture
def feed(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return FileStreamSource(session, tmp_path)


def test_late_ticks_are_counted_until_window_closes_then_dropped(feed):
    bars = windows.stream_bars(feed.stream("ticks"))
    emitted = []
    for times in [(10, 50), (200,), (20, 30, 70), (600,)]:
        feed.add_ticks(*((time, 1.0) for time in times))
        emitted.append(feed.catch_up(bars, "window_start", "count_trades"))
    assert emitted == [
        [],
        [(ts_at(0), 2)],
        [(ts_at(0), 2)],
        [(ts_at(0), 2), (ts_at(60), 1), (ts_at(180), 1)],
    ]


def test_bar_is_emitted_and_state_evicted_when_watermark_reaches_window_end(feed):
    feed.add_ticks((10, 1.0), (180, 1.0))
    bars = windows.stream_bars(feed.stream("ticks"))
    log = open_batch_log(bars, feed.output)
    query = start_batch_log_query(bars, log, feed.checkpoint, AVAILABLE_NOW)
    query.awaitTermination()
    assert rows(log.read(), "window_end", "batch_id") == [(ts_at(60), 1)]
    assert [
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress
    ] == [2, 1]


@pytest.mark.parametrize("broken", ["table", "audit"])
def test_bar_job_fails_on_write_error_and_replays_idempotently(feed, broken):
    feed.add_messages(10, 20, 70, 300)
    (feed.folder / "a file").touch()
    config = feed.bar_job()
    with pytest.raises(StreamingQueryException):
        start_bar_job(
            feed.spark, replace(config, **{broken: str(feed.folder / "a file")})
        ).awaitTermination()

    sinks = config.open_sinks(feed.spark)
    for _ in range(2):
        start_bar_job(feed.spark, config).awaitTermination()
        assert rows(sinks.table.read(), "window_start", "count_trades") == [
            ("2024-01-01T00:00:00", 2),
            ("2024-01-01T00:01:00", 1),
        ]
        assert sinks.export.read().count() == 2
        assert rows(sinks.audit.read(), "batch_id", "processed", "sample_symbol") == [
            (0, 0, None),
            (1, 2, "A"),
        ]


def test_bar_job_tolerates_export_failure_and_writes_after_checkpoint_reset(feed):
    feed.add_messages(10, 300)
    (feed.folder / "export").touch()
    config = feed.bar_job()
    start_bar_job(feed.spark, config).awaitTermination()
    feed.add_messages(20)
    start_bar_job(
        feed.spark, replace(config, checkpoint=str(feed.folder / "afresh"))
    ).awaitTermination()
    sinks = config.open_sinks(feed.spark)
    assert rows(sinks.table.read(), "count_trades") == [(2,)]
    assert rows(sinks.audit.read().filter("processed > 0"), "export_failed") == [
        (True,),
        (True,),
    ]


@pytest.mark.parametrize(
    ("offsets", "at_first"), [("LATEST", []), ('{"0": 2, "1": -1, "7": 99}', [(0, 2)])]
)
def test_starting_offsets_apply_only_on_first_start(feed, offsets, at_first):
    def read_from(starting_offsets):
        messages = read_message_stream(
            feed.spark, feed.watched, feed.checkpoint, starting_offsets
        )
        return feed.catch_up(messages, "partition_id", "msg_offset")

    feed.add_messages(1, 2)
    feed.add_messages(3, partition=1)
    assert read_from(offsets) == at_first
    feed.add_messages(4, partition=1)
    assert read_from("latest") == [*at_first, (1, 6)]


def test_resent_messages_are_deduplicated_across_restarts_while_window_is_open(feed):
    bars = windows.deduplicated_bars(feed.stream("topic_messages"))
    feed.add_messages(10, 10, 170)
    assert feed.catch_up(bars) == []
    feed.add_messages(10, 11, 180, partition=1)
    assert feed.catch_up(bars, "window_start", "count_trades") == [(ts_at(0), 2)]


def test_price_alert_is_emitted_once_when_window_closes(feed):
    alerts = windows.price_alerts(feed.stream("ticks"))
    feed.add_ticks((0, 100.0), (60, 110.0), (200, 500.0))
    assert feed.catch_up(alerts) == []
    for time in (240, 250):
        feed.add_ticks((time, 500.0))
        assert_rows_equal(feed.catch_up(alerts), [("A", ts_at(60), 110, 100, 0.1)])


def test_late_tick_merges_two_open_sessions(feed):
    sessions = windows.activity_sessions(feed.stream("ticks"))
    feed.add_ticks((0, 1.0), (200, 1.0))
    assert feed.catch_up(sessions) == []
    feed.add_ticks((120, 1.0), (321, 1.0), (441, 1.0))
    assert feed.catch_up(sessions) == [("A", ts_at(0), ts_at(320), 3, 3)]


@pytest.mark.parametrize(
    ("operator", "key", "columns"),
    [
        (windows.latest_prices, ["symbol"], ["close_price", "high_price", "low_price"]),
        (
            windows.live_bars,
            ["symbol", "window_start"],
            ["last_price", "max_price", "min_price"],
        ),
    ],
)
def test_live_tables_update_every_batch_and_late_ticks_do_not_overwrite_latest_price(
    feed, operator, key, columns
):
    result = operator(feed.stream("ticks"))
    table = KeyedTable.shaped_like(result, feed.output, key)
    for tick, expected in [((50, 5.0), (5, 5, 5)), ((10, 9.0), (5, 9, 5))]:
        feed.add_ticks(tick)
        start_upsert_query(
            result, table, feed.checkpoint, AVAILABLE_NOW
        ).awaitTermination()
        assert rows(table.read(), *columns) == [expected]


def test_small_batch_is_written_as_single_file(feed):
    feed.add("ticks", [(i, str(i), ts_at(0), 1.0) for i in range(20)])
    view = TICK_VIEWS["latest_prices"]
    ticks = feed.stream("ticks")
    view.start(ticks, feed.output, feed.checkpoint, AVAILABLE_NOW).awaitTermination()
    prices_df = view.read(ticks, feed.output)
    assert (prices_df.count(), len(prices_df.inputFiles())) == (20, 1)


def test_hourly_rollup_excludes_superseded_bars(feed):
    schema = f"batch_id bigint, write_id bigint, {BAR_DDL}"
    paths = {
        "write_log": str(feed.folder / "log"),
        "rollup": feed.output,
        "checkpoint": feed.checkpoint,
    }
    initial = [
        (1, 1, None, ts_at(0), None, 9.0, 9.0),
        (1, 2, None, ts_at(60), None, 3.0, 3.0),
    ]
    initial.append((1, 3, "B", ts_at(0), None, 1.0, 1.0))
    correction = [(2, 4, None, ts_at(0), None, 1.0, 1.0), (2, 5, "no start", None)]
    for writes, (avg_price, max_price) in [
        (initial, (6, 9)),
        (correction, (2, 3)),
        (initial, (2, 3)),
    ]:
        feed.add(schema, writes)
        start_hourly_rollup(
            feed.stream(schema), **paths, trigger=AVAILABLE_NOW
        ).awaitTermination()
        rollup = open_hourly_rollup_table(feed.spark, feed.output).read()
        actual = rows(rollup, "symbol", "avg_price", "max_price", "bar_count")
        assert actual == [(None, avg_price, max_price, 2), ("B", 1, 1, 1)]


def test_messages_are_archived_or_quarantined_exactly_once(feed):
    paths = {
        "archive": feed.output,
        "quarantine": str(feed.folder / "bad"),
        "checkpoint": feed.checkpoint,
    }
    malformed_message = (0, 99, b"K", b'{"cut\xff', ts_at(0))
    feed.add("topic_messages", [malformed_message])
    for time in (86_400, 5):
        feed.add_messages(time, time)
        start_tick_archive(
            feed.stream("topic_messages"), **paths, trigger=AVAILABLE_NOW
        ).awaitTermination()
    assert (
        rows(open_tick_archive(feed.spark, feed.output).read(), "event_ts")
        == [(ts_at(5),)] * 2 + [(ts_at(86_400),)] * 2
    )
    assert (
        feed.spark.read.parquet(f"{feed.output}/commit=*/event_date=2024-01-02").count()
        == 2
    )
    assert rows(open_message_quarantine(feed.spark, paths["quarantine"]).read()) == [
        malformed_message
    ]


def test_csv_ingest_publishes_each_file_once_despite_old_mtime_or_batch_replay(feed):
    paths = {
        name: str(feed.folder / name)
        for name in ("topic", "quarantine", "report", "checkpoint")
    }

    def run_ingest(**overrides):
        settings = {
            **paths,
            **overrides,
            "clock": lit(ts_at(0)),
            "trigger": AVAILABLE_NOW,
        }
        start_csv_ingest(feed.spark, feed.watched, **settings).awaitTermination()

    content = "header\n1,1,1,1,1,1,A\n1,1,1,1,1,1,A\n\nshort\n"
    Path(feed.watched, "first.csv").write_text(content)
    with pytest.raises(StreamingQueryException):
        run_ingest(report=f"{feed.watched}/first.csv")
    run_ingest()
    Path(feed.watched, "same content.csv").write_text(content)
    os.utime(Path(feed.watched, "same content.csv"), (BASE_EPOCH_S, BASE_EPOCH_S))
    run_ingest()

    assert read_message_snapshot(feed.spark, paths["topic"]).count() == 4
    assert (
        rows(
            open_load_report_table(feed.spark, paths["report"]).read().drop("file_path")
        )
        == [(0, 2, 1, 0)] * 2
    )
    rejects = rows(
        open_line_quarantine(feed.spark, paths["quarantine"]).read(),
        "file_path",
        "line_no",
    )
    assert [(Path(path).name, line_no) for path, line_no in rejects] == [
        ("first.csv", 5),
        ("same%20content.csv", 5),
    ]


def test_monitor_tracks_backlog_watermark_state_and_dropped_rows_across_restart(feed):
    config = feed.bar_job(batch_limit=1)

    def run_monitored_job():
        monitor = LagMonitor(feed.spark, config.source, config.checkpoint, feed.output)
        monitor.watch(lambda: start_bar_job(feed.spark, config))
        return monitor.read()

    feed.add_messages(10, 20)
    feed.add_messages(600, 610, 620, partition=1)
    assert rows(
        run_monitored_job().filter("batch_id < 2"),
        "batch_id",
        "partition_id",
        "input_rows",
        "backlog",
        "next_offset",
    ) == [
        (0, 0, 2, 0, 3),
        (0, 1, 2, 3, 4),
        (1, 0, 3, 0, 3),
        (1, 1, 3, 0, 7),
    ]
    feed.add_messages(30)
    late_batch = run_monitored_job().filter("batch_id = 3 and partition_id = 0")
    assert rows(late_batch, "watermark", "state_rows", "dropped_rows", "backlog") == [
        (ts_at(500), 1, 1, 0)
    ]


def test_monitor_records_beyond_recent_progress_limit_and_reports_missed_batches(feed):
    feed.spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "3")
    config = feed.bar_job(batch_limit=1)
    feed.add_messages(10)
    start_bar_job(feed.spark, config).awaitTermination()
    for _ in range(7):
        feed.add_messages(10)
    monitor = LagMonitor(feed.spark, config.source, config.checkpoint, feed.output)
    monitor.watch(lambda: start_bar_job(feed.spark, config))
    assert rows(config.open_sinks(feed.spark).audit.read(), "batch_id") == [
        (batch_id,) for batch_id in range(9)
    ]
    expected = [
        (batch_id, 2 * (batch_id == 2), 8 - batch_id) for batch_id in range(2, 9)
    ]
    assert rows(monitor.read(), "batch_id", "missed_batches", "backlog") == expected


def test_failed_export_is_backfilled_from_bar_table(feed):
    feed.add_messages(10, 70, 300)
    (feed.folder / "a file").touch()
    config = feed.bar_job(points=str(feed.folder / "points"))
    start_bar_job(
        feed.spark, replace(config, export=str(feed.folder / "a file"))
    ).awaitTermination()
    sinks = config.open_sinks(feed.spark)
    assert rows(reconcile_stores(sinks.table.read(), sinks.points.read())) == []
    assert (
        rows(
            reconcile_stores(sinks.table.read(), sinks.export.read_points()), "finding"
        )
        == [("missing_point",)] * 2
    )
    export_missed_points(sinks.table.read(), sinks.export.read_points(), sinks.export)
    assert rows(reconcile_stores(sinks.table.read(), sinks.export.read_points())) == []
    assert list(Path(config.checkpoint, "state").rglob("*.changelog"))


def test_point_feed_upserts_only_finite_measures_replays_idempotently_and_compacts(
    feed, monkeypatch
):
    monkeypatch.setattr(runner, "COMPACTION_PERIOD", 2)
    schema = f"batch_id bigint, write_id bigint, {BAR_DDL}"
    points = PointTable(feed.spark, feed.output)

    def run_point_feed():
        start_point_feed(
            feed.stream(schema), points, feed.checkpoint, AVAILABLE_NOW
        ).awaitTermination()
        return rows(points.read(), "symbol", "avg_price", "max_price")

    feed.add(
        schema,
        [(1, 2, "", ts_at(0), None, 2.0, None), (1, 1, None, ts_at(0), None, 1.0, 5.0)],
    )
    assert run_point_feed() == [("None", 2, 5)]
    feed.add(schema, [(2, 3, "None", ts_at(0), None, float("nan"), 6.0)])
    assert run_point_feed() == [("None", 2, 6)]
    commits = points.commits.folders()
    for last_commit_file in Path(feed.checkpoint, "commits").glob("*1*"):
        last_commit_file.unlink()
    assert run_point_feed() == [("None", 2, 6)]
    assert points.commits.folders() == commits and len(points.superseded()) == 2


def test_hourly_rollup_prunes_unchanged_hour_partitions(feed):
    schema = f"batch_id bigint, write_id bigint, {BAR_DDL}"
    paths = {
        "write_log": str(feed.folder / "log"),
        "rollup": feed.output,
        "checkpoint": feed.checkpoint,
    }
    for batch_id, hours in [(1, (0, 1, 2)), (2, (0, 2))]:
        feed.add(
            schema,
            [
                (batch_id, hour, "A", ts_at(3_600 * hour), None, float(batch_id))
                for hour in hours
            ],
        )
        start_hourly_rollup(
            feed.stream(schema), **paths, trigger=AVAILABLE_NOW
        ).awaitTermination()
        (log_file,) = (feed.folder / "log").glob(
            f"commit=*/hour_no={BASE_EPOCH_S // 3_600 + 1}/*.parquet"
        )
        log_file.write_text("spoiled on purpose, so that reading it would fail")
    actual = rows(
        open_hourly_rollup_table(feed.spark, feed.output).read(),
        "hour_start",
        "avg_price",
    )
    assert actual == [(ts_at(0), 2), (ts_at(3_600), 1), (ts_at(7_200), 2)]


def test_batch_limit_defers_files_without_dropping_any(feed):
    paths = {
        name: str(feed.folder / name)
        for name in ("topic", "quarantine", "report", "checkpoint")
    }
    for file_number in range(3):
        Path(feed.watched, f"{file_number}.csv").write_text("header\n1,1,1,1,1,1,A\n")
    query = start_csv_ingest(
        feed.spark, feed.watched, **paths, trigger=AVAILABLE_NOW, batch_limit=2
    )
    query.awaitTermination()
    assert (
        len(query.recentProgress),
        read_message_snapshot(feed.spark, paths["topic"]).count(),
    ) == (2, 3)


def test_sliding_bars_assign_ticks_to_five_windows_and_emit_only_closed_windows(feed):
    feed.add_ticks((0, 1.0), (59, 2.0), (60, 6.0), (60, None), (240, 9.0))
    actual = feed.catch_up(
        windows.sliding_bars(feed.stream("ticks")),
        "window_start",
        "avg_price",
        "count_trades",
    )
    assert actual == [(ts_at(-240), 1.5, 2), (ts_at(-180), 3, 4)]
