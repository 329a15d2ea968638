"""Plans for building one-minute bars, writing them to the sinks and correcting them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from tickbars.jobs.bar_upkeep import (
    backfill_bars,
    repair_late_bars,
    replay_batches,
    write_revision_history,
)
from tickbars.operators import bars, documents, lateness
from tickbars.operators.point_lines import parse_lines
from tickbars.plans import sql_parts as sql
from tickbars.plans.topic import TOPIC_TICKS
from tickbars.schemas import MEASURES
from tickbars.scratch import materialize, new_scratch_path
from tickbars.sinks import bar_table, export
from tickbars.sinks.bar_table import BarTable
from tickbars.sinks.fan_out import BarSinks
from tickbars.sources.tables import load_table, table_path

AS_OF_BATCH = 600

_LATEST_STORED_BARS = """(
    select * from stored_bars
    qualify row_number() over (partition by symbol, window_start order by doc_id desc) = 1
)"""

_TICKS_WITH_MAX_PRIOR_EVENT_TS = f"""(
    select *, date_trunc('minute', event_ts) as window_start,
           max(event_ts) over (
               order by {sql.bucket("arrived_at", 10)}
               range between unbounded preceding and interval 1 second preceding
           ) as seen
    from {sql.TICKS}
)"""


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the tick archive into one-minute bars per symbol."""
    return bars.build_price_bars(load_table(spark, data_dir, "ticks"))


PRICE_BARS_SQL = f"select * from {sql.minute_bars(sql.TICKS)}"


def bar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each written bar to a document for the keyed table."""
    return bars.to_bar_documents(_load_bar_writes(spark, data_dir)).select(
        "batch_id", "write_id", *bars.BAR_COLUMNS
    )


BAR_DOCUMENTS_SQL = f"""
select batch_id, write_id, symbol, window_start, window_end, {sql.MEASURE_NAMES}
from {sql.as_documents(sql.WRITES)} where window_start is not null
"""


def bar_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each written bar to a point for the time-series store."""
    return bars.to_bar_points(_load_bar_writes(spark, data_dir))


BAR_POINTS_SQL = f"""
select coalesce(nullif(symbol, ''), 'None') as symbol, window_start as point_ts, {sql.FINITE_MEASURES}
from {sql.WRITES} where window_start is not null and {sql.HAS_FINITE_MEASURE}
"""


def upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all batches into the stored documents and return the keyed table."""
    table = _create_stored_table(spark, data_dir)
    bar_table.upsert_bars(
        _load_bar_writes(spark, data_dir), table, write_order=["write_id"]
    )
    return table.read()


UPSERT_BARS_SQL = f"""
with versions as (select * from {_LATEST_STORED_BARS} union all by name {BAR_DOCUMENTS_SQL})
select symbol, window_start, window_end, {sql.MEASURE_NAMES}, max(doc_id) over same_key as doc_id,
       if(count(doc_id) over same_key = 0, min(batch_id) over same_key, null) as first_batch_id,
       batch_id as last_batch_id
from versions
window same_key as (partition by symbol, window_start)
qualify row_number() over (same_key order by batch_id desc nulls last, write_id desc) = 1
"""


def compact_bar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the same table as :func:`upsert_bars` with eight separate upserts followed by a compaction."""
    table = _create_stored_table(spark, data_dir)
    replay_batches(_load_bar_writes(spark, data_dir), table, steps=8)
    table.compact()
    return table.read()


def export_line_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every written bar as line protocol, then read the files back and return the parsed lines."""
    file_export = export.FileExport(spark, new_scratch_path(spark, "export"))
    export.export_line_protocol(bar_points(spark, data_dir), file_export)
    field_names = regexp_replace("fields", "=[^,]*", "").alias("field_names")
    return parse_lines(file_export.read()).select(
        "line_text", "series_key", field_names, "time_ns", *MEASURES
    )


def batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows each batch sent to the sinks, including replays."""
    return documents.audit_batches(
        _load_bar_writes(spark, data_dir), write_order=["write_id"]
    )


def _batch_audit_sql(writes: str) -> str:
    return f"""
    select batch_id, count(window_start) as processed, count(*) - count(window_start) as skipped,
           count(window_start) filter {sql.HAS_FINITE_MEASURE} as exported,
           first(symbol order by write_id) filter (window_start is not null) as sample_symbol,
           first({sql.format_bound("window_start")} order by write_id) filter (window_start is not null)
               as sample_window_start
    from {writes} group by batch_id
    """


BATCH_AUDIT_SQL = _batch_audit_sql(sql.WRITES)


def fan_out_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate replayed rows, write all batches to both sinks and return the audit table."""
    sinks = _create_sinks(spark)
    writes = materialize(_load_bar_writes(spark, data_dir).distinct(), "writes")
    sinks.deliver(writes, writer="catch-up", write_order=["write_id"])
    return sinks.audit.read().drop("writer", "export_failed", "audited_at")


FAN_OUT_AUDIT_SQL = _batch_audit_sql(f"(select distinct * from {sql.WRITES})")


def topic_backfill_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill bars from the entire topic and return the keyed table with each row's upsert outcome."""
    sinks = _create_sinks(spark)
    sinks.table.take_over(load_table(spark, data_dir, "stored_bars"))
    delivery = backfill_bars(spark, table_path(data_dir, "topic_messages"), sinks)
    return sinks.table.read_with_outcome(delivery.commit).select(
        *bars.BAR_COLUMNS, "outcome"
    )


BACKFILL_BARS_SQL = f"""
with versions as (
    select * exclude (doc_id), false as is_new from {_LATEST_STORED_BARS}
    union all by name
    select *, true as is_new from {sql.as_documents(sql.minute_bars(TOPIC_TICKS))}
)
select * exclude (is_new),
       case when not is_new then 'kept' when count(*) over same_key = 2 then 'replaced' else 'inserted' end
           as outcome
from versions
window same_key as (partition by symbol, window_start)
qualify is_new = max(is_new) over same_key
"""


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the revision history (SCD Type 2) of all upserted bars."""
    return write_revision_history(
        _load_bar_writes(spark, data_dir), new_scratch_path(spark, "revisions")
    ).read()


REVISION_HISTORY_SQL = f"""
with per_batch as (
    select *, row({sql.MEASURE_NAMES}) as measures from {sql.WRITES} where window_start is not null
    qualify row_number() over (partition by symbol, window_start, batch_id order by write_id desc) = 1
), changes as (
    select * from per_batch
    window bar as (partition by symbol, window_start order by batch_id)
    qualify row_number() over bar = 1 or measures is distinct from lag(measures) over bar
)
select symbol, window_start, (row_number() over versions)::int as version_no, {sql.MEASURE_NAMES},
       batch_id as from_batch_id, lead(batch_id) over versions as to_batch_id
from changes window versions as (partition by symbol, window_start order by batch_id)
"""


def bars_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the bars as of batch 600, read from the full stored revision history."""
    return documents.get_bars_as_of(
        bar_revision_history(spark, data_dir), AS_OF_BATCH
    ).drop("to_batch_id")


BARS_AS_OF_SQL = f"""
select * exclude (to_batch_id) from ({REVISION_HISTORY_SQL}) where from_batch_id <= {AS_OF_BATCH}
qualify version_no = max(version_no) over (partition by symbol, window_start)
"""


def watermark_loss_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks and bars that each candidate watermark delay would drop."""
    return lateness.simulate_watermark_loss(load_table(spark, data_dir, "ticks"))


WATERMARK_LOSS_SQL = f"""
with bars as (
    select delay_s, symbol, window_start, count(*) as ticks,
           count(*) filter (window_start + interval 1 minute <= seen - to_seconds(delay_s)) as late
    from (select *, unnest([0, 30, 120, 600, 3600]) as delay_s from {_TICKS_WITH_MAX_PRIOR_EVENT_TS})
    group by all
)
select delay_s, symbol, sum(ticks)::bigint as tick_count, sum(late)::bigint as late_ticks,
       count(*) filter (late > 0) as damaged_bars, count(*) filter (late = ticks) as lost_bars
from bars group by all
"""


def late_bar_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the bars that missed late ticks, write them to the sinks and return them."""
    corrections, _ = repair_late_bars(
        load_table(spark, data_dir, "ticks"), _create_sinks(spark)
    )
    return corrections


REPAIRED_BARS_SQL = f"""
select symbol, window_start, {sql.BAR_MEASURES},
       count(*) filter (window_start + interval 3 minute <= seen) as late_ticks
from {_TICKS_WITH_MAX_PRIOR_EVENT_TS} group by symbol, window_start having late_ticks > 0
"""


def correct_both_stores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the late-tick repair and the backfill to the keyed table and time-series store, and return their union."""
    sinks = _create_sinks(spark, with_points=True)
    sinks.table.take_over(load_table(spark, data_dir, "stored_bars"))
    sinks.points.start_from(load_table(spark, data_dir, "series_points"))
    repair_late_bars(load_table(spark, data_dir, "ticks"), sinks)
    backfill_bars(spark, table_path(data_dir, "topic_messages"), sinks)
    table, points = (
        store.read_with_commits().selectExpr(
            "*", f"'{name}' as store", "last_commit > 1 as corrected"
        )
        for name, store in (("table", sinks.table), ("points", sinks.points))
    )
    combined = table.unionByName(points, allowMissingColumns=True)
    return combined.select(
        "store", "symbol", "window_start", "point_ts", *MEASURES, "corrected"
    )


CORRECTED_STORES_SQL = f"""
with corrections as materialized (
    select symbol, window_start, {sql.MEASURE_NAMES}, 1 as delivery from ({REPAIRED_BARS_SQL})
    union all
    select symbol, window_start, {sql.MEASURE_NAMES}, 2 from {sql.minute_bars(TOPIC_TICKS)}
), documents as (
    select symbol, window_start, {sql.MEASURE_NAMES}, 0 as delivery from {_LATEST_STORED_BARS}
    union all
    select * replace ({sql.format_bound("window_start")} as window_start) from corrections
)
select 'table' as store, symbol, window_start, null::timestamp as point_ts, {sql.MEASURE_NAMES},
       delivery > 0 as corrected
from documents qualify delivery = max(delivery) over (partition by symbol, window_start)
union all
select 'points', symbol, null, point_ts, {sql.MEASURE_NAMES}, written
from {sql.upserted_points("corrections", "delivery, symbol nulls first")}
"""


def _create_sinks(spark: SparkSession, with_points: bool = False) -> BarSinks:
    base_dir = new_scratch_path(spark, "sinks")
    points_path = f"{base_dir}/points" if with_points else None
    return BarSinks.open(
        spark,
        f"{base_dir}/table",
        f"{base_dir}/export",
        f"{base_dir}/audit",
        points=points_path,
    )


def _load_bar_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars.flatten_window(load_table(spark, data_dir, "bar_batches"), "bar_window")


def _create_stored_table(spark: SparkSession, data_dir: str) -> BarTable:
    table = BarTable(spark, new_scratch_path(spark, "bars"))
    table.take_over(load_table(spark, data_dir, "stored_bars"))
    return table
