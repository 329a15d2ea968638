"""Tests for the time-series export, the MongoDB adapter, and bar delivery to both sinks."""

from __future__ import annotations

import json
import sys
import uuid
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from tests.support import (
    BAR_DDL,
    INF,
    NAN,
    BASE_EPOCH_S,
    ts_at,
    sample_data_dir,
    make_df,
    rows,
)
from tickbars.operators.bars import to_bar_documents, to_bar_points
from tickbars.plans import bars
from tickbars.schemas import MEASURES
from tickbars.sinks.bar_table import open_bar_table
from tickbars.sinks.export import (
    FileExport,
    HttpExport,
    export_line_protocol,
    open_export,
)
from tickbars.sinks.fan_out import BarSinks
from tickbars.sinks.mongo import MongoBarTable

BARS = [
    ("A", ts_at(0), ts_at(60), 15.0, 20.0, 10.0, 3.0, 3),
    ("a b,c=d\n", ts_at(0), ts_at(60), NAN, INF, None, 1e7, None),
    (None, ts_at(60), None, None, None, None, None, 1),
    ("no measure", ts_at(0), ts_at(60), NAN, None, None, None, None),
    ("no start", None, ts_at(60), 1.0, 1.0, 1.0, 1.0, 1),
    ("beyond 64 bits", ts_at(1e10), None, 1.0, 1.0, 1.0, 1.0, 1),
]


def record_call(folder: Path, *arguments, **options) -> None:
    """Stub a network call inside a Spark task by writing its arguments to a JSON file."""
    (folder / f"{uuid.uuid4().hex}.json").write_text(
        json.dumps([*arguments, options], default=bytes.decode)
    )


def read_recorded_calls(folder: Path) -> list:
    return [json.loads(path.read_text()) for path in folder.glob("*.json")]


def refuse(url: str, body: bytes) -> None:
    raise ConnectionRefusedError(url)


@dataclass(frozen=True)
class RecordingMongoTable(MongoBarTable):
    """Run the real adapter against a fake pymongo that records bulk writes in the directory given as the URI."""

    def _write_partition(self, documents):
        collection = SimpleNamespace(bulk_write=partial(record_call, Path(self.uri)))
        fake_pymongo = SimpleNamespace(
            UpdateOne=lambda *arguments, **options: [*arguments, options],
            MongoClient=lambda uri, **options: nullcontext(
                {"crypto": {"realtime": collection}}
            ),
        )
        with patch.dict(sys.modules, pymongo=fake_pymongo):
            super()._write_partition(documents)


def test_line_protocol_contains_finite_measures_in_order(spark, tmp_path):
    target = FileExport(spark, f"{tmp_path}/not/there/yet")
    export_line_protocol(to_bar_points(make_df(spark, BAR_DDL, BARS)), target)
    text = "".join(path.read_text() for path in tmp_path.rglob("*.txt"))
    assert sorted(text.splitlines()) == [
        "crypto_agg,symbol=A avg_price=15.0,max_price=20.0,min_price=10.0,sum_volume=3.0,count_trades=3i"
        f" {BASE_EPOCH_S}000000000",
        f"crypto_agg,symbol=None count_trades=1i {BASE_EPOCH_S + 60}000000000",
        rf"crypto_agg,symbol=a\ b\,c\=d\n sum_volume=1.0E7 {BASE_EPOCH_S}000000000",
    ]


def test_edge_case_points_round_trip_exactly(spark, tmp_path):
    symbols = [
        "tail\\",
        "back\\ slash",
        " ",
        "=,",
        "币\u2028\U0001f319",
        "x" * 20_000,
        "avg_price=1 2",
    ]
    measures = (5e-324, 1.7976931348623157e308, 2e23, 0.1 + 0.2, -(2**63))
    points = make_df(
        spark,
        "series_points",
        [(symbol, ts_at(-BASE_EPOCH_S - 0.000_001), *measures) for symbol in symbols],
    )
    target = FileExport(spark, str(tmp_path))
    export_line_protocol(points, target, measurement="odd name,too")
    assert rows(target.read_points("odd name,too")) == rows(points)


def test_sample_bars_round_trip_exactly(spark):
    data_dir = sample_data_dir("sf0.01")
    exported = bars.export_line_protocol(spark, data_dir)
    points = bars.bar_points(spark, data_dir).selectExpr(
        "unix_micros(point_ts) * 1000 as time_ns", *MEASURES
    )
    assert rows(exported, "time_ns", *MEASURES) == rows(points)
    for line, series_key, field_names, time_ns, *values in rows(exported):
        assert line.startswith(f"{series_key} ") and line.endswith(f" {time_ns}")
        assert field_names == ",".join(
            name for name, value in zip(MEASURES, values) if value is not None
        )


def test_http_export_posts_lines_in_chunks(spark, tmp_path):
    target = replace(
        open_export(spark, "http://store:8086/?db=prices"),
        chunk=2,
        post=partial(record_call, tmp_path),
    )
    export_line_protocol(
        to_bar_points(make_df(spark, BAR_DDL, BARS)).coalesce(1), target
    )
    assert sorted(
        (url, len(body.splitlines())) for url, body, _ in read_recorded_calls(tmp_path)
    ) == [
        ("http://store:8086/query?q=CREATE+DATABASE+%22prices%22", 0),
        ("http://store:8086/write?db=prices", 1),
        ("http://store:8086/write?db=prices", 2),
    ]


def test_mongo_upsert_uses_unordered_bulk_writes(spark, tmp_path):
    assert open_bar_table(spark, "mongodb://store:27017") == MongoBarTable(
        "mongodb://store:27017"
    )
    documents = to_bar_documents(
        make_df(spark, BAR_DDL, [(None, ts_at(60 * i)) for i in range(1_001)])
    )
    RecordingMongoTable(str(tmp_path)).upsert(documents.coalesce(1))

    bulk_writes = sorted(read_recorded_calls(tmp_path), key=lambda call: len(call[0]))
    assert [(len(updates), options) for updates, options in bulk_writes] == [
        (n, {"ordered": False}) for n in (1, 500, 500)
    ]
    key = {"symbol": None, "window_start": "2024-01-01T16:40:00"}
    assert bulk_writes[0][0] == [
        [
            key,
            {"$set": {**key, **dict.fromkeys(["window_end", *MEASURES])}},
            {"upsert": True},
        ]
    ]


@pytest.fixture
def sinks(spark, tmp_path):
    return BarSinks.open(
        spark, f"{tmp_path}/table", f"{tmp_path}/export", f"{tmp_path}/audit"
    )


@pytest.fixture
def batch(spark):
    return make_df(
        spark, f"batch_id bigint, {BAR_DDL}", [(4, *bar) for bar in BARS[:5]]
    )


def test_replayed_batch_is_audited_and_exported_once(sinks, batch):
    for _ in range(2):
        sinks.deliver(batch, "job", token="job-4")
    assert (sinks.table.read().count(), sinks.export.read().count()) == (4, 3)
    sinks.deliver(batch, "job", token="by-hand")
    assert rows(sinks.audit.read().drop("audited_at")) == [
        ("job", 4, 4, 1, 3, "A", "2024-01-01T00:00:00", False)
    ]


def test_failed_export_is_logged_and_does_not_block_upsert(sinks, batch, caplog):
    replace(sinks, export=HttpExport("http://store", post=refuse)).deliver(batch, "job")
    assert "export failed" in caplog.text
    assert sinks.table.read().count() == 4
    assert rows(sinks.audit.read(), "export_failed") == [(True,)]


def test_failed_upsert_aborts_batch_before_export_and_audit(sinks, batch, tmp_path):
    (tmp_path / "table").write_text("a file where the table's folder should be")
    with pytest.raises(Exception, match="table"):
        sinks.deliver(batch, "job")
    assert not sinks.export.commits.folders() and not sinks.audit.commits.folders()


def test_last_exported_revision_of_each_bar_matches_table(spark, sinks, tmp_path):
    writes = [
        (i // 500, i, f"S{i % 7}", ts_at(86_400 * (i % 3)), None, float(i))
        for i in range(2_000)
    ]
    shuffled = make_df(
        spark, f"batch_id bigint, write_id bigint, {BAR_DDL}", writes[::-1]
    ).repartition(5)
    sinks.deliver(shuffled, "job", write_order=["write_id"])
    lines = [
        line.split()
        for path in sorted(tmp_path.rglob("*.txt"))
        for line in path.read_text().splitlines()
    ]
    last_values = {
        (key, time): float(fields.removeprefix("avg_price="))
        for key, fields, time in lines
    }
    assert [(value,) for value in sorted(last_values.values())] == rows(
        sinks.table.read(), "avg_price"
    )


def test_read_points_ignores_other_measurements(spark, sinks):
    for measurement, price in [(sinks.measurement, 1.0), ("weather", 999.0)]:
        export_line_protocol(
            make_df(spark, "series_points", [("A", ts_at(0), price)]),
            sinks.export,
            measurement,
        )
    assert rows(sinks.export.read_points(), "symbol", "avg_price") == [("A", 1)]
