"""Tests for Parquet table replays, failure recovery and maintenance."""

from __future__ import annotations

import shutil
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

from tests.support import (
    BAR_DDL,
    NAN,
    assert_rows_equal,
    ts_at,
    make_df,
    get_explain_output,
    rows,
)
from tickbars.files import SharedPath
from tickbars.jobs.bar_upkeep import (
    backfill_bars,
    repair_late_bars,
    replay_batches,
    write_revision_history,
)
from tickbars.jobs.points import PointRetentionTable, import_points, write_rollups
from tickbars.operators.documents import get_bars_as_of, latest_bars
from tickbars.operators.joins import broadcast_if_small, join_summary
from tickbars.operators.series import union_panels
from tickbars.scratch import materialize, new_scratch_path, tidied
from tickbars.session import scoped_settings
from tickbars.sinks.bar_table import INSERTION_ORDER, BarTable, upsert_bars
from tickbars.sinks.export import FileExport
from tickbars.sinks.fan_out import BarSinks
from tickbars.sinks.point_table import PointTable
from tickbars.sinks.tables import AppendTable, KeyedTable


def batch(spark, batch_id, *bars):
    records = [
        (batch_id, symbol, ts_at(start), ts_at(start + 60), price)
        for symbol, start, price in bars
    ]
    return make_df(spark, f"batch_id bigint, {BAR_DDL}", records)


def test_upsert_replaces_by_key_and_preserves_insertion_order(spark, tmp_path):
    table = BarTable(spark, str(tmp_path))
    assert rows(table.read()) == []
    upsert_bars(batch(spark, 0, ("A", 0, 15.0), (None, 60, 7.0)), table)
    for _ in range(2):
        upsert_bars(
            batch(spark, 1, ("A", 0, None), (None, 60, 8.0), ("", 0, 1.0)), table
        )

    assert rows(
        table.read(),
        "symbol",
        "window_start",
        "avg_price",
        "first_batch_id",
        "last_batch_id",
    ) == [
        (None, "2024-01-01T00:01:00", 8, 0, 1),
        ("", "2024-01-01T00:00:00", 1, 1, 1),
        ("A", "2024-01-01T00:00:00", None, 0, 1),
    ]
    assert rows(
        latest_bars(table.read_with_commits(), 1, INSERTION_ORDER), "symbol"
    ) == [("",)]


def test_initial_load_and_batch_replay_are_idempotent(spark, tmp_path):
    stored_bars = [(doc_id, "A", "2024-01-01T00:00:00", None, 1.0) for doc_id in (7, 9)]
    table = BarTable(spark, str(tmp_path))
    for _ in range(2):
        table.take_over(make_df(spark, "stored_bars", stored_bars))
        upsert_bars(batch(spark, 3, ("A", 0, 2.0)), table, token="batch-3")
        assert rows(
            table.read(), "avg_price", "doc_id", "first_batch_id", "last_batch_id"
        ) == [(2, 9, None, 3)]


def test_append_is_atomic_and_can_be_retried(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    table.append(spark.range(2), "first")
    with pytest.raises(Exception, match="disk on fire"):
        table.append(
            spark.range(8).selectExpr(
                "if(id < 7, id, raise_error('disk on fire')) as id"
            ),
            "second",
        )
    assert rows(table.read()) == [(0,), (1,)]

    for _ in range(2):
        table.append(spark.range(2, 3), "second")
    assert rows(table.read()) == [(0,), (1,), (2,)]
    assert table.commits.folders() == ["commit=first", "commit=second"]
    with pytest.raises(ValueError, match="token"):
        table.append(spark.range(1), "../elsewhere")


def test_compaction_preserves_rows_and_supersedes_earlier_commits(spark, tmp_path):
    schema = "key string, born bigint, value double"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], insert_only=["born"])
    table.upsert(make_df(spark, schema, [("a", None, 1.0), (None, 1, 1.0)]))
    table.upsert(make_df(spark, schema, [("a", 2, NAN), ("b", 2, 2.0)]))
    rows_before = rows(table.read_with_commits())
    table.compact()
    assert_rows_equal(table.read_with_commits(), rows_before)
    assert "Exchange" not in get_explain_output(table.read())
    assert len(table.superseded()) == 2

    commit = table.upsert(make_df(spark, schema, [(None, 4, 4.0), ("c", 4, 4.0)]))
    assert_rows_equal(
        table.read_with_outcome(commit),
        [
            (None, 1, 4, "replaced"),
            ("a", None, NAN, "kept"),
            ("b", 2, 2, "kept"),
            ("c", 4, 4, "inserted"),
        ],
    )
    assert not any(
        old_path in path
        for old_path in table.superseded()
        for path in table.read().inputFiles()
    )


def get_scanned_days(df):
    return {path.split("/day=")[1].partition("/")[0] for path in df.inputFiles()}


def test_compaction_skips_unchanged_partitions_and_keeps_malformed_window_starts(
    spark, tmp_path, monkeypatch
):
    window_starts = [
        "2024-01-01T00:00:00",
        "2024-01-02T00:00:00",
        "2024-01-02 00:00:00",
        "soon/later",
        "",
    ]
    table = BarTable(spark, str(tmp_path))
    table.take_over(
        make_df(
            spark,
            "stored_bars",
            [(i, "A", start) for i, start in enumerate(window_starts)],
        )
    )
    log = make_df(
        spark,
        f"batch_id bigint, write_id bigint, {BAR_DDL}",
        [(i, i, "A", ts_at(0)) for i in (3, 9, 70)],
    )
    replay_batches(log, table)
    assert len(table.commits.folders()) == 4
    rows_before = rows(table.read())
    files = set(table.read().inputFiles())

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(table.commits, "_claim_name", lambda token: 1 / 0)
        table.compact()
    assert rows(table.read()) == rows_before

    for _ in range(2):
        table.compact()
        for path in table.superseded():
            shutil.rmtree(path)
        assert rows(table.read()) == rows_before and len(rows_before) == len(
            window_starts
        )
        assert files & set(table.read().inputFiles()) == {
            path for path in files if "day=2024-01-01" not in path
        }
        assert len(table.commits.folders()) == 2
    assert upsert_bars(batch(spark, 71, ("A", 0, 2.0)), table) == 6


def test_upsert_avoids_listing_commits_and_assigns_unique_commit_numbers(
    spark, tmp_path, monkeypatch
):
    table = BarTable(spark, str(tmp_path))
    listed_paths = []
    original_glob = SharedPath.glob
    monkeypatch.setattr(
        SharedPath,
        "glob",
        lambda path, pattern: listed_paths.append(str(path))
        or original_glob(path, pattern),
    )
    assert [
        upsert_bars(batch(spark, i, ("A", 0, 1.0)), table, token=f"t{i}")
        for i in (1, 2, 1)
    ] == [1, 2, 1]
    assert str(tmp_path) not in listed_paths
    # Simulate a concurrent writer that read the last commit number before the first writer committed.
    monkeypatch.setattr(table.commits, "last_number", lambda: 0)
    assert upsert_bars(batch(spark, 3, ("A", 0, 3.0)), table) == 3


@pytest.fixture
def sinks(spark, tmp_path):
    table, export, audit, points = (
        f"{tmp_path}/{name}" for name in ("table", "export", "audit", "points")
    )
    return BarSinks.open(spark, table, export, audit, points=points)


def test_one_hour_panel_scans_single_day_partition(spark, sinks):
    sinks.deliver(
        batch(spark, 0, *(("A", 86_400 * day, float(day)) for day in range(3))), "job"
    )
    time_range = (ts_at(86_400), ts_at(89_999))
    for points in (
        sinks.points.read(*time_range),
        sinks.export.read_points(sinks.measurement, *time_range),
    ):
        assert get_scanned_days(points) == {"2024-01-02"}
        assert rows(union_panels(points, *time_range, 3_600)) == [
            ("mean_price", time_range[0], "A", 1, None, None, None)
        ]


def test_backfill_is_idempotent_and_retries_failed_export(spark, sinks, tmp_path):
    message = (0, 1, b"A", b'{"close": 2}', ts_at(5))
    make_df(spark, "topic_messages", [message]).write.parquet(f"{tmp_path}/topic")
    upsert_bars(batch(spark, 0, ("B", 0, 9.0)), sinks.table)
    (tmp_path / "file").touch()
    failing_sinks = replace(
        sinks,
        export=FileExport(spark, f"{tmp_path}/file"),
        points=PointTable(spark, f"{tmp_path}/file"),
    )
    for target, outcome in [(failing_sinks, "inserted"), (sinks, "replaced")]:
        commit, export_failed = backfill_bars(spark, f"{tmp_path}/topic", target)
        actual = rows(
            sinks.table.read_with_outcome(commit), "symbol", "avg_price", "outcome"
        )
        assert (actual, export_failed) == (
            [("A", 2, outcome), ("B", 9, "kept")],
            target is failing_sinks,
        )
    assert (
        rows(sinks.points.read())
        == rows(sinks.export.read_points())
        == [("A", ts_at(0), 2, 2, 2, None, 1)]
    )


def test_repair_late_bars_updates_bar_and_point_tables(spark, sinks):
    tick_values = [
        (10, 10, 1.0),
        (180, 180, 5.0),
        (20, 185, 2.0),
        (30, 190, 6.0),
        (70, 190, 9.0),
    ]
    ticks = [
        (i, "A", ts_at(event_s), price, 1.0, ts_at(arrival_s))
        for i, (event_s, arrival_s, price) in enumerate(tick_values)
    ]
    sinks.deliver(batch(spark, 0, ("A", 0, 1.5)), "job")
    corrections, _ = repair_late_bars(make_df(spark, "ticks", ticks), sinks)
    assert rows(corrections) == [("A", ts_at(0), 3, 6, 1, 3, 3, 1)]
    assert rows(sinks.table.read(), "window_end", "avg_price") == [
        ("2024-01-01T00:01:00", 3)
    ]
    assert rows(sinks.points.read()) == [("A", ts_at(0), 3, 6, 1, 3, 3)]


def test_revision_history_returns_bars_as_of_any_batch(spark, tmp_path):
    prices = {1: NAN, 3: NAN, 5: None, 8: NAN}
    writes = [
        (batch_id, batch_id, "A", ts_at(0), ts_at(60), price)
        for batch_id, price in prices.items()
    ]
    log = make_df(spark, f"batch_id bigint, write_id bigint, {BAR_DDL}", writes)
    history = write_revision_history(log, str(tmp_path)).read()
    assert [
        rows(get_bars_as_of(history, as_of), "version_no") for as_of in (0, 4, 5, 9)
    ] == [[], [(1,)], [(2,)], [(3,)]]


def test_import_points_overwrites_only_provided_fields(spark, tmp_path):
    def run_import(*field_sets):
        lines = [
            (i, f"crypto_agg,symbol=A {field_set} 5")
            for i, field_set in enumerate(field_sets)
        ]
        return import_points(
            make_df(spark, "protocol_lines", lines),
            f"{tmp_path}/points",
            f"{tmp_path}/bad",
        )

    run_import("avg_price=1,count_trades=2i")
    table = run_import("avg_price=3", "count_trades=9i,avg_price=nan")
    assert rows(table.read(), "time_ns", "avg_price", "count_trades") == [(5, 3, 2)]
    assert rows(spark.read.parquet(f"{tmp_path}/bad"), "line_id", "reason") == [
        (1, "bad_fields")
    ]


def test_rollups_are_partitioned_by_width_and_day(spark, tmp_path):
    points = [("A", ts_at(seconds), 1.0) for seconds in (0, 600, 86_400)]
    write_rollups(make_df(spark, "series_points", points), str(tmp_path))
    table = write_rollups(make_df(spark, "series_points", points[:1]), str(tmp_path))
    assert rows(table.read().filter("width_s = 300"), "bucket") == [
        (ts_at(0),),
        (ts_at(86_400),),
    ]
    assert rows(
        spark.read.parquet(f"{tmp_path}/commit=*/width_s=3600/day=2024-01-02"), "bucket"
    ) == [(ts_at(86_400),)]


def test_retention_rewrites_only_partitions_with_expired_points_and_is_idempotent(
    spark, tmp_path
):
    prices = {0: 1.0, 60: 3.0, 120: NAN, 7_200: 5.0, 86_400: 7.0}
    table = PointRetentionTable(spark, str(tmp_path))
    points = [
        {"symbol": "A", "point_ts": ts_at(time), "avg_price": price, "count_trades": 2}
        for time, price in prices.items()
    ]
    table.store_days(make_df(spark, "series_points", points))
    for _ in range(2):
        table.expire(ts_at(3_600))
        assert rows(
            table.read(), "point_ts", "width_s", "avg_price", "count_trades"
        ) == [
            (ts_at(0), 3_600, 2, 6),
            (ts_at(7_200), 60, 5, 2),
            (ts_at(86_400), 60, 7, 2),
        ]
        assert [path.rpartition("/")[2] for path in table.superseded()] == [
            "day=2024-01-01"
        ]
    with pytest.raises(ValueError, match="cutoff"):
        table.expire(ts_at(90))


def test_broadcast_if_small_respects_max_rows(spark):
    large_df = spark.range(1_000)
    small_df = spark.range(10).select(explode(array("id")).alias("id"))
    assert "BroadcastHashJoin" in get_explain_output(
        large_df.join(broadcast_if_small(small_df, max_rows=10), "id")
    )
    assert "Broadcast" not in get_explain_output(
        large_df.join(broadcast_if_small(small_df, max_rows=9), "id")
    )


def test_join_summary_splits_skewed_partition(spark):
    skewed_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, id, null) as key", "xxhash64(id) as payload"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with scoped_settings(spark, skew_join_conf):
        joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        aggregated_df = joined_df.groupBy("key").agg(F.sum("count"), F.max("payload"))
        assert rows(aggregated_df)[0][:2] == (None, 40_000**2)
    assert "skew=true" in get_explain_output(aggregated_df)


def test_scratch_cleanup_deletes_only_own_intermediate_results(spark):
    input_df = materialize(spark.range(3), "given")
    intermediate_dfs = []

    @tidied
    def double_ids(df, depth):
        intermediate_dfs.append(
            double_ids(df, depth - 1) if depth > 1 else materialize(df, "step")
        )
        return intermediate_dfs[-1].selectExpr("2 * id as id")

    assert (rows(double_ids(input_df, 2)), input_df.count()) == ([(0,), (4,), (8,)], 3)
    assert not any(
        SharedPath(spark, df.inputFiles()[0]).exists() for df in intermediate_dfs
    )


def test_scratch_path_on_cluster_requires_checkpoint_dir():
    def make_cluster_session(conf):
        return SimpleNamespace(
            conf=conf, sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=str)
        )

    assert new_scratch_path(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}), "x")
