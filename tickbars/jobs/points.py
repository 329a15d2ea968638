"""Maintain the time-series tables: import, rollups and retention."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickbars.functions.times import DAY, HOUR, MINUTE, floor_time, utc_date
from tickbars.operators.filters import split_rejects, drop_accepted_line_text
from tickbars.operators.point_lines import merge_posted_points, parse_lines
from tickbars.operators.series import rollup_aggregates, rollup_points
from tickbars.schemas import MEASURES, MEASURES_DDL, POINT_DDL
from tickbars.scratch import cached
from tickbars.sinks.tables import AppendTable, KeyedTable, PartitionedTable


def import_points(
    lines: DataFrame, path: str, quarantine_path: str, token: str | None = None
) -> KeyedTable:
    """Upsert line-protocol text, in ``line_id`` order, into a point table that the dashboard can read.

    As in the time-series store, a line overwrites only the fields it contains, including values from earlier
    imports. Invalid lines are quarantined in full.
    """
    spark = lines.sparkSession
    key = ("symbol", "point_ts", "time_ns")
    table = KeyedTable(
        spark,
        path,
        f"{POINT_DDL}, time_ns bigint",
        key,
        patched=MEASURES,
        dated_by="point_ts",
    )
    with cached(
        drop_accepted_line_text(parse_lines(lines)).drop("series_key", "fields")
    ) as parsed:
        valid, invalid = split_rejects(parsed)
        AppendTable(
            spark, quarantine_path, "line_id bigint, line_text string, reason string"
        ).append(invalid, token)
        table.upsert(merge_posted_points(valid), token)
    return table


def write_rollups(
    points: DataFrame, path: str, widths_s: Sequence[int] = (5 * MINUTE, HOUR, DAY)
) -> PartitionedTable:
    """Write rollups partitioned by bucket width and day. Pass complete days, as their partitions are overwritten."""
    if any(DAY % width for width in widths_s):
        raise ValueError("every width must divide a day")
    schema = f"width_s int, symbol string, bucket timestamp, {MEASURES_DDL}, point_count bigint, day date"
    table = PartitionedTable(
        points.sparkSession, path, schema, partition_by=["width_s", "day"]
    )
    table.replace_partitions(
        rollup_points(points, widths_s).withColumn("day", utc_date("bucket"))
    )
    return table


class PointRetentionTable(PartitionedTable):
    """Point table partitioned by UTC day, where ``width_s`` is each point's resolution in seconds."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"symbol string, point_ts timestamp, width_s int, {MEASURES_DDL}, day date"
        )
        super().__init__(spark, path, schema, partition_by=["day"])

    def store_days(self, points: DataFrame) -> None:
        """Write complete days of minute points without repartitioning, as the input is roughly in time order."""
        with_day = points.withColumns(
            {"width_s": lit(MINUTE), "day": utc_date("point_ts")}
        )
        self.replace_partitions(with_day, regroup=False)

    def expire(self, cutoff: datetime, width_s: int = HOUR) -> None:
        """Downsample finer-grained points before ``cutoff`` to one per symbol and ``width_s`` bucket.

        Only partitions that still contain such points are rewritten, in a single atomic commit. An interrupted
        run therefore changes nothing, and rerunning a completed one is a no-op.
        """
        if DAY % width_s or cutoff.timestamp() % width_s:
            raise ValueError(
                "the width must divide a day, and the cutoff must be a multiple of it"
            )
        is_expired = (col("point_ts") < cutoff) & (col("width_s") < width_s)
        stored = self.read().filter(col("day") <= utc_date(lit(cutoff)))
        expired = stored.filter(is_expired)
        downsampled = (
            expired.groupBy(
                "symbol", "day", floor_time("point_ts", width_s).alias("point_ts")
            )
            .agg(*rollup_aggregates())
            .withColumn("width_s", lit(width_s))
        )
        retained = stored.filter(~is_expired).join(
            expired.select("day").distinct(), "day", "left_semi"
        )
        self.replace_partitions(downsampled.unionByName(retained))
