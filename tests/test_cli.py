"""CLI tests covering the pipeline from CSV files to dashboard panels."""

from __future__ import annotations

import pytest

from tests.support import ts_at, sample_data_dir, make_df, rows
from tickbars.cli import build_parser, main

RANGE_ARGS = "--start 2024-01-01T00:00 --end 2024-01-01T00:01"


@pytest.fixture
def run(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "candles.csv").write_text(
        "header\n1,1,1,1,10,2,A\n1,1,1,1,20,3,A\n"
    )
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_pipeline_stages_run_individually(spark, run, tmp_path, capsys):
    for clock in ("2024-01-01T00:00:30", "2024-01-01T01:05+01:00"):
        run(f"publish @csv --topic @topic --quarantine @rejects --clock {clock}")
    run(
        "stream --topic @topic --checkpoint @state --table @bars --export @lines --audit @audit"
        " --starting-offsets earliest --trigger available-now"
    )
    run(f"panel volume @lines {RANGE_ARGS} --output @panel")
    assert rows(spark.read.parquet(f"{tmp_path}/panel")) == [
        (ts_at(0), "A", 5),
        (ts_at(60), "A", None),
    ]

    for command, expected_output in [
        ("peek --topic @topic --messages 1", '"close":10.0'),
        ("resync @bars @points", ""),
        (f"dashboard @points {RANGE_ARGS}", "price_range"),
        (
            "backfill --topic @topic --table @bars --export @lines --audit @audit --points @points",
            "",
        ),
        ("dashboard @points --start 2024-01-01T00:05 --end 2024-01-01T00:05", "15.0"),
        ("compact @bars", "bars/commit=0000000001_"),
        ("latest @bars --bars 1", "2024-01-01T00:05:00"),
        (f"query latest_bars {sample_data_dir('sf0.001')}", "rank_no"),
    ]:
        run(command)
        assert expected_output in capsys.readouterr().out


def test_second_end_to_end_run_finalizes_bars_from_first_run(spark, run, tmp_path):
    run(f"end-to-end @csv @work {RANGE_ARGS} --clock 2024-01-01T00:00:30")
    run(
        f"end-to-end @csv @work {RANGE_ARGS} --clock 2024-01-01T00:03:00 --output @panels"
    )
    assert rows(spark.read.parquet(f"{tmp_path}/panels")) == [
        (ts_at(0), "A", 15, 5, 10, 20),
        (ts_at(60), "A", None, None, None, None),
    ]


def test_watched_files_are_published_and_archived(spark, run, tmp_path):
    run(
        "watch @csv --topic @topic --quarantine @rejects --report @report --checkpoint @one --trigger available-now"
    )
    run(
        "archive --topic @topic --archive @ticks --quarantine @broken --checkpoint @two --trigger available-now"
    )
    assert rows(spark.read.parquet(f"{tmp_path}/ticks"), "close_price") == [
        (10,),
        (20,),
    ]


def test_streams_views_and_deduplicated_bars_from_topic(spark, run, tmp_path):
    for clock in ("00:00", "00:00", "00:05"):
        run(
            f"publish @csv --topic @topic --quarantine @rejects --clock 2024-01-01T{clock}"
        )
    stream_args = "--topic @topic --starting-offsets earliest --trigger available-now"
    run(f"follow latest_prices @board {stream_args} --checkpoint @one")
    assert rows(spark.read.parquet(f"{tmp_path}/board"), "event_ts", "close_price") == [
        (ts_at(300), 20)
    ]
    run(
        f"stream {stream_args} --checkpoint @two --table @bars --export @lines --audit @audit --deduplicate"
    )
    assert rows(spark.read.parquet(f"{tmp_path}/bars"), "count_trades") == [(2,)]


def test_load_history_keeps_latest_line_per_key(spark, run, tmp_path):
    run("load-history @csv @history --quarantine @rejects")
    assert rows(
        spark.read.parquet(f"{tmp_path}/history"), "asset_id", "close_price"
    ) == [("A", 20)]


def test_points_are_rolled_up_and_expired(spark, run, tmp_path):
    make_df(
        spark, "series_points", [("A", ts_at(seconds)) for seconds in (0, 600, 3_600)]
    ).write.parquet(f"{tmp_path}/points")
    run("roll-up @points @rollups --output @widths")
    assert rows(spark.read.parquet(f"{tmp_path}/widths")) == [
        (300, 3),
        (3_600, 2),
        (86_400, 1),
    ]
    run("expire @retained --new-days @points --cutoff 2024-01-01T01:00 --output @left")
    assert rows(spark.read.parquet(f"{tmp_path}/left")) == [(60, 1), (3_600, 1)]


def test_endpoints_default_to_environment_variables():
    environment = {
        "KAFKA_BOOTSTRAP": "broker:9092",
        "MONGO_URI": "mongodb://documents:27017",
        "INFLUX_HOST": "http://series:8086",
        "CHECKPOINT_DIR": "hdfs:///state",
    }
    args = build_parser(environment).parse_args(["stream", "--audit", "hdfs:///audit"])
    assert (
        args.topic,
        args.table,
        args.export,
        args.checkpoint,
        args.starting_offsets,
    ) == (
        "kafka://broker:9092/crypto-topic",
        "mongodb://documents:27017",
        "http://series:8086?db=metrics",
        "hdfs:///state",
        "latest",
    )
    with pytest.raises(SystemExit):
        build_parser({}).parse_args(["stream", "--audit", "hdfs:///audit"])
    with pytest.raises(SystemExit):
        build_parser(environment).parse_args(
            ["follow", "alerts", "hdfs:///needs-its-own-checkpoint"]
        )
