"""End-to-end pipeline: CSV lines to topic, bars, both sinks, and dashboard panels in a single run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame

from tickbars.jobs.publish import publish_lines
from tickbars.operators.series import query_all_panels, filter_time_range
from tickbars.scratch import materialize
from tickbars.sinks.export import FileExport
from tickbars.streaming.bar_job import BarJobConfig, start_bar_job
from tickbars.streaming.runner import AVAILABLE_NOW


def run_csv_to_dashboard(
    lines: DataFrame,
    base_dir: str,
    start: datetime,
    end: datetime,
    interval_s: int,
    clock: Column | None = None,
    token: str | None = None,
) -> DataFrame:
    """Publish CSV data lines, stream them into bars, and run the three panel queries against the export.

    The topic, quarantine, checkpoint, table, export and audit are all stored under ``base_dir``. A later run on
    the same directory resumes from the checkpoint and finalizes the bars this run left open.
    """
    spark = lines.sparkSession
    config = BarJobConfig.in_folder(
        base_dir,
        f"{base_dir}/topic",
        starting_offsets="earliest",
        trigger=AVAILABLE_NOW,
    )
    publish_lines(lines, config.source, f"{base_dir}/quarantine", clock, token)
    start_bar_job(spark, config).awaitTermination()
    # Read only the days in range, and materialize the points so they are parsed once for all panels.
    points = filter_time_range(
        FileExport(spark, config.export).read_points(start=start, end=end), start, end
    )
    return query_all_panels(materialize(points, "points"), start, end, interval_s)
