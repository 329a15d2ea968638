"""Serialize points to line protocol and parse line protocol into points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    split,
    startswith,
    substr,
    substring_index,
    timestamp_micros,
    when,
)

from tickbars.functions import line_protocol
from tickbars.functions.line_protocol import MEASUREMENT
from tickbars.functions.times import floor_div, utc_date
from tickbars.operators.bars import nullify_non_finite_measures
from tickbars.schemas import MEASURES


def render_lines(points: DataFrame, measurement: str = MEASUREMENT) -> DataFrame:
    """Return each point's ``line_text`` and UTC ``day``, skipping timestamps that overflow 64-bit nanoseconds."""
    time_ns = line_protocol.to_epoch_nanos("point_ts")
    series_key = concat(
        lit(line_protocol.series_prefix(measurement)),
        line_protocol.escape_tag("symbol"),
    )
    line = concat_ws(
        " ", series_key, line_protocol.format_fields(), time_ns.cast("string")
    )
    return points.filter(isnotnull(time_ns)).select(
        line.alias("line_text"), utc_date("point_ts").alias("day")
    )


def parse_lines(lines: DataFrame, measurement: str = MEASUREMENT) -> DataFrame:
    """Parse and validate each ``line_text``.

    Adds ``series_key``, ``fields`` (null if malformed), ``symbol``, ``time_ns``, ``point_ts``, the measures and
    ``reason``, which is null for a valid line and otherwise ``bad_time``, ``bad_series`` or ``bad_fields``.
    """
    prefix = line_protocol.series_prefix(measurement)
    # Only the tag can contain spaces, so the last two spaces always delimit the series key, fields and timestamp.
    parts = lines.selectExpr(
        "*", "substring_index(line_text, ' ', -2) as tail"
    ).selectExpr(
        "*",
        "left(line_text, length(line_text) - length(tail) - 1) as series_key",
        "substring_index(tail, ' ', 1) as fields",
    )
    tag = when(
        startswith("series_key", lit(prefix)),
        substr("series_key", lit(len(prefix) + 1)),
    )
    parsed = parts.withColumn(
        "fields", when(line_protocol.is_valid_field_set("fields"), col("fields"))
    ).withColumns(
        {
            "symbol": line_protocol.unescape_tag(tag),
            "time_ns": line_protocol.parse_nanos(substring_index("tail", " ", -1)),
            **line_protocol.parse_fields("fields"),
        }
    )
    # A duplicate or out-of-range field results in fewer non-null measures than fields.
    measure_count = expr(" + ".join(f"int({name} is not null)" for name in MEASURES))
    reason = (
        when(isnull("time_ns"), "bad_time")
        .when(isnull("symbol"), "bad_series")
        .when(
            isnull("fields") | (measure_count != size(split("fields", ","))),
            "bad_fields",
        )
    )
    point_ts = timestamp_micros(floor_div(col("time_ns"), 1000))
    return (
        nullify_non_finite_measures(parsed)
        .withColumns({"point_ts": point_ts, "reason": reason})
        .drop("tail")
    )


def merge_posted_points(parsed: DataFrame, order: str = "line_id") -> DataFrame:
    """Merge valid lines into one point per symbol and timestamp, taking the latest non-null value of each measure."""
    latest_measures = [
        max_by(name, when(isnotnull(name), col(order))).alias(name) for name in MEASURES
    ]
    return parsed.groupBy("symbol", "time_ns", "point_ts").agg(*latest_measures)
