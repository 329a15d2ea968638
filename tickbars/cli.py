"""Run the market-data jobs. Addresses are folders, or kafka://, mongodb:// and http:// URLs."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickbars.functions.line_protocol import MEASUREMENT
from tickbars.jobs.backtest import backtest
from tickbars.jobs.bar_upkeep import (
    backfill_bars,
    export_missed_points,
    repair_late_bars,
    open_revision_history,
)
from tickbars.jobs.end_to_end import run_csv_to_dashboard
from tickbars.jobs.history import CandleHistory, load_candles
from tickbars.jobs.points import PointRetentionTable, write_rollups
from tickbars.jobs.publish import publish_csv_folder
from tickbars.operators.bars import BAR_COLUMNS
from tickbars.operators.documents import get_bars_as_of, latest_bars
from tickbars.operators.indicators import find_moving_average_crossovers
from tickbars.operators.messages import get_first_messages
from tickbars.operators.returns import deduplicate_candles
from tickbars.operators.series import PANELS, query_panel, union_panels
from tickbars.operators.ticks import message_tick_id, normalize_ticks
from tickbars.plans import discover_plans
from tickbars.schemas import POINT_DDL, TABLES
from tickbars.session import get_session
from tickbars.sinks.bar_table import INSERTION_ORDER, BarTable
from tickbars.sinks.export import DEFAULT_DATABASE, FileExport
from tickbars.sinks.fan_out import BarSinks, Delivery
from tickbars.sinks.point_table import PointTable
from tickbars.sources.candle_files import read_candle_lines
from tickbars.sources.kafka_topic import DEFAULT_TOPIC
from tickbars.sources.topic import read_message_snapshot, read_message_stream
from tickbars.streaming.archive import start_tick_archive
from tickbars.streaming.bar_job import BarJobConfig, start_bar_job
from tickbars.streaming.csv_ingest import start_csv_ingest
from tickbars.streaming.monitor import LagMonitor
from tickbars.streaming.runner import AVAILABLE_NOW
from tickbars.streaming.views import TICK_VIEWS
from tickbars.streaming.windows import WATERMARK_DELAY, BAR_WIDTH


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a folder of CSV candles to the topic."""
    publish_csv_folder(
        spark,
        args.csv,
        args.topic,
        args.quarantine,
        _get_clock_column(args),
        args.token,
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Watch a folder and publish each new CSV file once."""
    locations = _select_args(args, "topic", "quarantine", "report", "checkpoint")
    start_csv_ingest(
        spark,
        args.csv,
        **locations,
        clock=_get_clock_column(args),
        trigger=args.trigger,
    ).awaitTermination()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Aggregate the topic stream into bars and write them to the keyed table and the time-series export."""
    settings = _select_args(
        args, *(field.name for field in fields(BarJobConfig) if field.name != "source")
    )
    start_query = partial(
        start_bar_job, spark, BarJobConfig(source=args.topic, **settings)
    )
    if args.lag_table:
        LagMonitor(spark, args.topic, args.checkpoint, args.lag_table).watch(
            start_query
        )
    else:
        start_query().awaitTermination()


def follow(spark: SparkSession, args: Namespace) -> None:
    """Maintain a streaming view of the topic's ticks in a folder."""
    messages_df = read_message_stream(
        spark, args.topic, args.checkpoint, args.starting_offsets, args.batch_limit
    )
    ticks_df = normalize_ticks(messages_df, keep=[message_tick_id()])
    TICK_VIEWS[args.view].start(
        ticks_df, args.folder, args.checkpoint, args.trigger
    ).awaitTermination()


def archive(spark: SparkSession, args: Namespace) -> None:
    """Archive the topic as typed ticks, partitioned by day."""
    messages_df = read_message_stream(
        spark, args.topic, args.checkpoint, "earliest", args.batch_limit
    )
    start_tick_archive(
        messages_df,
        **_select_args(args, "archive", "quarantine", "checkpoint", "trigger"),
    ).awaitTermination()


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild bars from the whole topic and write them to the keyed table and the time-series export."""
    _exit_if_export_failed(
        backfill_bars(spark, args.topic, _open_sinks(spark, args), args.token)
    )


def repair(spark: SparkSession, args: Namespace) -> None:
    """Recompute bars affected by dropped late ticks and write them to the keyed table and the time-series export."""
    ticks_df = spark.read.schema(TABLES["ticks"]).parquet(args.ticks)
    _exit_if_export_failed(
        repair_late_bars(ticks_df, _open_sinks(spark, args), token=args.token)[1]
    )


def resync(spark: SparkSession, args: Namespace) -> None:
    """Sync missing or mismatched bars from a file-based keyed table to a point table."""
    point_table = PointTable(spark, args.point_table)
    export_missed_points(
        BarTable(spark, args.folder).read(), point_table.read(), point_table
    )


def as_of(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the bars as of a given batch, read from a revision history folder."""
    return get_bars_as_of(open_revision_history(spark, args.folder).read(), args.batch)


def backtest_crossovers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backtest a moving-average crossover strategy and write the trades to a ledger folder."""
    candles_df = deduplicate_candles(
        spark.read.schema(TABLES["candle_history"]).parquet(args.history)
    )
    return backtest(
        candles_df,
        find_moving_average_crossovers(candles_df),
        args.folder,
        args.fee,
        args.token,
    )


def load_history(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert CSV candles into a history folder; later rows, by file path and line number, take precedence."""
    lines_df = read_candle_lines(spark, args.csv)
    history = CandleHistory(spark, args.folder)
    merged_df = load_candles(
        lines_df, history, args.quarantine, ("file_path", "line_no"), args.token
    )
    return merged_df.groupBy("outcome").count()


def roll_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Roll up complete days of minute points into five-minute, hourly and daily bars in a folder."""
    rollups = write_rollups(
        spark.read.schema(POINT_DDL).parquet(args.points), args.folder
    )
    return rollups.read().groupBy("width_s").count()


def expire(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store any new days provided, then downsample points before the cutoff to one per hour."""
    table = PointRetentionTable(spark, args.folder)
    if args.new_days:
        table.store_days(spark.read.schema(POINT_DDL).parquet(args.new_days))
    table.expire(args.cutoff)
    return table.read().groupBy("width_s").count()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a file-based keyed table and print its superseded subfolders."""
    table = BarTable(spark, args.folder)
    table.compact()
    print(*table.superseded(), sep="\n")


def peek(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the first messages of the topic without affecting consumer offsets."""
    return get_first_messages(read_message_snapshot(spark, args.topic), args.messages)


def latest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the bars most recently inserted into a file-based keyed table."""
    documents_df = BarTable(spark, args.folder).read_with_commits()
    return latest_bars(documents_df, args.bars, INSERTION_ORDER).select(
        "rank_no", *BAR_COLUMNS
    )


def panel(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a dashboard panel query against an export folder or Parquet points."""
    if args.parquet:
        points_df = spark.read.schema(POINT_DDL).parquet(args.folder)
    else:
        points_df = FileExport(spark, args.folder).read_points(
            args.measurement, args.start, args.end
        )
    panel_df = query_panel(points_df, args.panel, args.start, args.end, args.interval)
    return panel_df.orderBy(*PANELS[args.panel].keys, "bucket")


def dashboard(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run all three panel queries against a point table, reading only the day partitions in range."""
    points_df = PointTable(spark, args.point_table).read(args.start, args.end)
    return union_panels(points_df, args.start, args.end, args.interval).orderBy(
        "panel", "symbol", "bucket"
    )


def end_to_end(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the full pipeline in one working folder, from CSV files to the three dashboard panels."""
    lines_df = read_candle_lines(spark, args.csv)
    panels_df = run_csv_to_dashboard(
        lines_df,
        args.folder,
        args.start,
        args.end,
        args.interval,
        _get_clock_column(args),
        args.token,
    )
    return panels_df.orderBy("symbol", "bucket")


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query over a folder of Parquet tables."""
    return discover_plans()[args.name](spark, args.folder)


_RANGE_OPTIONS = ("--start", "--end", "--interval")
_RESULT_OPTIONS = ("--output", "--show")
_SUBSCRIPTION_OPTIONS = ("--topic", "--checkpoint", "--trigger", "--batch-limit")
_SINK_OPTIONS = ("--table", "--export", "--audit", "--measurement", "--points")
_BAR_JOB_OPTIONS = (*_SINK_OPTIONS, "--width", "--delay", "--deduplicate")

COMMANDS: dict[Callable, Sequence[str]] = {
    publish: ("csv", "--topic", "--quarantine", "--clock", "--token"),
    watch: (
        "csv",
        "--topic",
        "--quarantine",
        "--report",
        "--checkpoint",
        "--clock",
        "--trigger",
    ),
    stream: (
        *_SUBSCRIPTION_OPTIONS,
        "--starting-offsets",
        *_BAR_JOB_OPTIONS,
        "--lag-table",
    ),
    follow: ("view", "folder", *_SUBSCRIPTION_OPTIONS, "--starting-offsets"),
    archive: (*_SUBSCRIPTION_OPTIONS, "--archive", "--quarantine"),
    backfill: ("--topic", *_SINK_OPTIONS, "--token"),
    repair: ("ticks", *_SINK_OPTIONS, "--token"),
    resync: ("folder", "point_table"),
    as_of: ("folder", "--batch", *_RESULT_OPTIONS),
    backtest_crossovers: ("history", "folder", "--fee", "--token", *_RESULT_OPTIONS),
    load_history: ("csv", "folder", "--quarantine", "--token", *_RESULT_OPTIONS),
    roll_up: ("points", "folder", *_RESULT_OPTIONS),
    expire: ("folder", "--cutoff", "--new-days", *_RESULT_OPTIONS),
    compact: ("folder",),
    peek: ("--topic", "--messages", *_RESULT_OPTIONS),
    latest: ("folder", "--bars", *_RESULT_OPTIONS),
    panel: (
        "panel",
        "folder",
        "--parquet",
        "--measurement",
        *_RANGE_OPTIONS,
        *_RESULT_OPTIONS,
    ),
    dashboard: ("point_table", *_RANGE_OPTIONS, *_RESULT_OPTIONS),
    end_to_end: (
        "csv",
        "folder",
        "--clock",
        "--token",
        *_RANGE_OPTIONS,
        *_RESULT_OPTIONS,
    ),
    query: ("name", "folder", *_RESULT_OPTIONS),
}


def build_parser(env: Mapping[str, str]) -> ArgumentParser:
    """Build the argument parser, using variables in ``env`` as defaults for omitted options."""
    parser = ArgumentParser(prog="tickbars", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, option_names in COMMANDS.items():
        # Two jobs must never share a checkpoint, so CHECKPOINT_DIR applies only to the bar job.
        options = _build_option_specs(
            env, checkpoint_variable="CHECKPOINT_DIR" if handler is stream else ""
        )
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for name in option_names:
            subparser.add_argument(name, **options[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command and write or show its result, if any."""
    args = build_parser(os.environ).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(levelname)s: %(message)s")
    logging.getLogger("tickbars").setLevel(logging.INFO)
    result_df = args.run(SparkSession.getActiveSession() or get_session(), args)
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)


def _build_option_specs(
    env: Mapping[str, str], checkpoint_variable: str
) -> dict[str, dict]:
    def location_option(text: str, env_var: str = "", template: str = "{}") -> dict:
        value = env.get(env_var)
        help_text = f"{text} (or set {env_var})" if env_var else text
        return {
            "help": help_text,
            "required": not value,
            "default": value and template.format(value),
        }

    topic_template = f"kafka://{{}}/{env.get('KAFKA_TOPIC', DEFAULT_TOPIC)}"
    export_template = f"{{}}?db={env.get('INFLUX_DB', DEFAULT_DATABASE)}"
    default_offsets = env.get("KAFKA_STARTING_OFFSETS", "latest")
    return {
        "csv": {"help": "folder of CSV files"},
        "points": {"help": "Parquet minute points"},
        "ticks": {"help": "Parquet ticks"},
        "history": {"help": "Parquet candle history"},
        "point_table": {"help": "folder of the dashboard's point table"},
        "folder": {"help": "the folder to work on"},
        "panel": {"choices": PANELS},
        "view": {"choices": TICK_VIEWS},
        "name": {
            "choices": sorted(discover_plans()),
            "metavar": "name",
            "help": "one of %(choices)s",
        },
        "--topic": location_option(
            "the message topic", "KAFKA_BOOTSTRAP", topic_template
        ),
        "--table": location_option("the keyed table of bars", "MONGO_URI"),
        "--export": location_option(
            "the time-series export", "INFLUX_HOST", export_template
        ),
        "--checkpoint": location_option(
            "shared folder for this job's checkpoint", checkpoint_variable
        ),
        "--audit": location_option("folder for one row per micro-batch"),
        "--quarantine": location_option("folder for rejected input"),
        "--report": location_option("folder for one row per loaded file"),
        "--archive": location_option("folder for the archived ticks"),
        "--points": {"help": "folder in which to keep the dashboard's point table"},
        "--batch": {"type": int, "required": True, "help": "the last batch to include"},
        "--fee": {
            "type": float,
            "default": 0.001,
            "help": "share of the account per trade (default: %(default)s)",
        },
        "--lag-table": {
            "help": "folder in which to record rates, backlog and state size"
        },
        "--starting-offsets": {
            "default": default_offsets,
            "help": "earliest, latest or JSON (default: %(default)s)",
        },
        "--width": {
            "default": BAR_WIDTH,
            "help": "length of a bar (default: %(default)s)",
        },
        "--delay": {
            "default": WATERMARK_DELAY,
            "help": "allowed lateness (default: %(default)s)",
        },
        "--measurement": {
            "default": MEASUREMENT,
            "help": "name of the time series (default: %(default)s)",
        },
        "--deduplicate": {"action": "store_true", "help": "count resent messages once"},
        "--trigger": {
            "help": f"an interval such as '10 seconds', or {AVAILABLE_NOW} to catch up and stop"
        },
        "--batch-limit": {
            "type": int,
            "help": "most messages (Kafka) or files (folder) per micro-batch",
        },
        "--clock": {
            "type": _instant,
            "help": "the time to stamp on the messages (default: now)",
        },
        "--token": {
            "help": "a name for this load; a repeat under the same name adds nothing"
        },
        "--messages": {
            "type": int,
            "default": env.get("CONSUME_MAX", "10"),
            "help": "how many; 0 for all",
        },
        "--bars": {
            "type": int,
            "default": 5,
            "help": "how many (default: %(default)s)",
        },
        "--parquet": {
            "action": "store_true",
            "help": "the folder holds Parquet points",
        },
        "--start": {
            "type": _instant,
            "required": True,
            "help": "ISO time, UTC unless it has an offset",
        },
        "--end": {
            "type": _instant,
            "required": True,
            "help": "ISO time, included in the range",
        },
        "--cutoff": {
            "type": _instant,
            "required": True,
            "help": "ISO time of a whole hour",
        },
        "--new-days": {
            "help": "Parquet minute points that replace the days they cover"
        },
        "--interval": {
            "type": int,
            "default": 60,
            "help": "bucket width in seconds (default: %(default)s)",
        },
        "--output": {"help": "write the whole result to this new Parquet folder"},
        "--show": {
            "type": int,
            "default": 50,
            "help": "rows to print otherwise (default: %(default)s)",
        },
    }


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _get_clock_column(args: Namespace) -> Column | None:
    return None if args.clock is None else lit(args.clock)


def _open_sinks(spark: SparkSession, args: Namespace) -> BarSinks:
    return BarSinks.open(
        spark, **_select_args(args, "table", "export", "audit", "measurement", "points")
    )


def _exit_if_export_failed(result: Delivery) -> None:
    if result.export_failed:
        raise SystemExit(
            "the keyed table is corrected, but the export failed; run the command again to complete it"
        )


def _select_args(args: Namespace, *names: str) -> dict:
    return {name: getattr(args, name) for name in names}
