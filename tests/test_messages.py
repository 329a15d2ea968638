"""Tests for parsing messages into ticks, topic options and topic health. The malformed messages are synthetic."""

from __future__ import annotations

import json
import re
from datetime import UTC, datetime

import pytest

from tests.support import (
    INF,
    NAN,
    BASE_EPOCH_S,
    assert_rows_equal,
    ts_at,
    sample_data_dir,
    make_df,
    get_explain_output,
    rows,
)
from tickbars.operators.bars import build_price_bars
from tickbars.operators.messages import (
    fallback_report,
    field_census,
    get_first_messages,
    audit_partitions,
)
from tickbars.operators.ticks import message_tick_id, normalize_ticks
from tickbars.session import scoped_settings
from tickbars.sources.file_topic import FileTopic
from tickbars.sources.kafka_topic import KafkaTopic
from tickbars.sources.offsets import parse_starting_offsets
from tickbars.sources.tables import load_table
from tickbars.sources.topic import open_topic

ARRIVAL_TS = ts_at(999)

# Maps each message's (key, value) to the expected (event_ts, close_price, volume, symbol).
TICK_CASES = {
    (b"K", b'{"timestamp":1704067205,"close":1.5,"volume":2,"symbol":"A"}'): (
        ts_at(5),
        1.5,
        2.0,
        "A",
    ),
    (
        b"K",
        b'{"timestamp":"2024-01-01T01:00:05+01:00","Close":"3","Volume":4,"target":"T"}',
    ): (ts_at(5), 3.0, 4.0, "K"),
    (
        None,
        b'{"timestamp":"1704067205.9","close":"x","close_price":5,"vol":6,"target":"T"}',
    ): (ts_at(5), 5.0, 6.0, "T"),
    (
        None,
        b'{"timestamp":"2024-01-01","ClosePrice":7,"Volume_(BTC)":8,"asset_id":1}',
    ): (ts_at(0), 7.0, 8.0, "1"),
    (None, b'{"timestamp":"2024-01-01 00:01","target":"T","asset_id":1}'): (
        ts_at(60),
        None,
        None,
        "T",
    ),
    (None, b'{"timestamp":"2024-01-01T00:01Z","Asset_ID":2,"asset_id":1}'): (
        ts_at(60),
        None,
        None,
        "1",
    ),
    (None, b'{"timestamp":"2023-12-31T23:00:00.25-0100"}'): (
        ts_at(0.25),
        None,
        None,
        None,
    ),
    (None, b'{"timestamp":1704067205.9,"CLOSE":9,"Asset_ID":2}'): (
        ARRIVAL_TS,
        None,
        None,
        "2",
    ),
    (None, b'{"timestamp":5.5}'): (ARRIVAL_TS, None, None, None),
    (None, b'{"timestamp":5.5,"close":"5.5"}'): (ARRIVAL_TS, 5.5, None, None),
    (
        None,
        b'{"book":{"timestamp":"5.5"},"vol":NaN,"timestamp":55e-1,"timestamp":"5.5"}',
    ): (ARRIVAL_TS, None, None, None),
    (None, b'{"close":5.5,"vol":-Infinity,"timestamp":" 5.5"}'): (
        ts_at(5 - BASE_EPOCH_S),
        5.5,
        None,
        None,
    ),
    (None, b'{"timestamp":"5.5"}'): (ts_at(5 - BASE_EPOCH_S), None, None, None),
    (None, b'{"timestamp":20240101}'): (
        datetime(1970, 8, 23, 6, 15, 1, tzinfo=UTC),
        None,
        None,
        None,
    ),
    (None, b'{"timestamp":"12:00:00","close":" 2 ","volume":"Infinity"}'): (
        ARRIVAL_TS,
        2.0,
        INF,
        None,
    ),
    (b"K", b'{"timestamp":"junk","close":NaN,"volume":"NaN","symbol":""}'): (
        ARRIVAL_TS,
        None,
        NAN,
        "",
    ),
    (b"K", b'{"timestamp":1704067205000,"symbol":null}'): (ARRIVAL_TS, None, None, "K"),
    (None, b'{"timestamp":170406720500000000000000}'): (ARRIVAL_TS, None, None, None),
    (None, b'{"close":1,"close":2,"book":{"volume":3,"symbol":"N"}}'): (
        ARRIVAL_TS,
        1.0,
        None,
        None,
    ),
    (b"K", b'{"close":1'): (ARRIVAL_TS, None, None, "K"),
    (None, b'{"close":1} and more'): (ARRIVAL_TS, None, None, None),
    (None, b'{"close":1},{"close":2}'): (ARRIVAL_TS, None, None, None),
    (None, b'{"symbol":"X","close":1},{"tickbars:end":1}] junk'): (
        ARRIVAL_TS,
        None,
        None,
        None,
    ),
    (None, b'[{"close":1}]'): (ARRIVAL_TS, None, None, None),
    (None, b'{"close":1,"symbol":"\xff"}'): (ARRIVAL_TS, None, None, None),
    (None, b"{}"): (ARRIVAL_TS, None, None, None),
    (None, None): (ARRIVAL_TS, None, None, None),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_each_message_produces_one_tick(spark, ansi):
    records = [
        (0, offset, *message, ARRIVAL_TS) for offset, message in enumerate(TICK_CASES)
    ]
    with scoped_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        ticks = rows(normalize_ticks(make_df(spark, "topic_messages", records)))
    assert_rows_equal(
        ticks, [(0, offset, *tick) for offset, tick in enumerate(TICK_CASES.values())]
    )


@pytest.mark.parametrize(
    "query",
    [lambda df: build_price_bars(normalize_ticks(df)), fallback_report, field_census],
)
def test_messages_are_decoded_once_and_shuffled_once(spark, query):
    plan = get_explain_output(
        query(load_table(spark, sample_data_dir("sf0.001"), "topic_messages"))
    )
    assert (plan.count("from_json"), plan.count("Exchange")) == (1, 1)


@pytest.mark.parametrize("query", [normalize_ticks, fallback_report])
def test_codegen_method_size_stays_below_jit_limit(spark, query):
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = get_explain_output(
            query(load_table(spark, sample_data_dir("sf0.001"), "topic_messages")),
            "codegen",
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 7_000


def test_tick_ids_are_unique_across_partitions_and_increase_with_offset(spark):
    partition_offsets = [
        (partition, offset) for offset in (1, 2, 10**12) for partition in (0, 1, 999)
    ]
    actual = rows(
        make_df(spark, "topic_messages", partition_offsets).select(
            message_tick_id(), "partition_id", "msg_offset"
        )
    )
    assert [row[1:] for row in actual] == partition_offsets and len(
        {row[0] for row in actual}
    ) == len(partition_offsets)


def test_zero_limit_ranks_all_messages(spark):
    partition_offsets = [
        (partition, offset) for offset in (3, 4, 70_000, 10**12) for partition in (0, 5)
    ]
    messages = make_df(
        spark,
        "topic_messages",
        [(*position, None, b"\xff", ARRIVAL_TS) for position in partition_offsets],
    )
    expected = [
        (rank, *position, None) for rank, position in enumerate(partition_offsets, 1)
    ]
    assert rows(get_first_messages(messages, 0)) == expected
    assert rows(get_first_messages(messages, 3)) == expected[:3]


def test_offset_gaps_are_counted_across_bitmap_word_boundaries(spark):
    key_values = [
        (None, None),
        (None, b""),
        (b"", None),
        (None, None),
        (b"a", b"b"),
        (b"ab", b""),
        (b"a", b"b"),
    ]
    offsets = [62, 63, 64, 127, 129, 130, 1_000]
    records = [
        (0, offset, *key_value, ARRIVAL_TS)
        for offset, key_value in zip(offsets, key_values)
    ]
    audit = audit_partitions(
        make_df(spark, "topic_messages", [*records, (1, 63, None, None, ARRIVAL_TS)])
    )
    assert_rows_equal(
        audit, [(0, 7, 62, 1_000, 932, 3, 2, 7 / 8), (1, 1, 63, 63, 0, 0, 0, 1 / 8)]
    )


@pytest.mark.parametrize(
    ("text", "parsed"),
    [
        ("EARLIEST", "earliest"),
        (" Latest ", "latest"),
        ('{"0": 5, "1": -1}', {0: 5, 1: -1}),
        ('{"Topic": {"0": 5, "3": -2}}', {0: 5, 3: -2}),
    ],
)
def test_starting_offsets_are_parsed(text, parsed):
    assert parse_starting_offsets(text) == parsed


@pytest.mark.parametrize(
    "text", ["soon", "[1]", '{"a": 1}', '{"0": -3}', '{"0": 1.5}', '{"0": true}']
)
def test_invalid_starting_offsets_are_rejected(text):
    with pytest.raises(ValueError, match="starting offsets"):
        parse_starting_offsets(text)


def test_kafka_url_sets_connector_options(spark, tmp_path):
    topic = open_topic(spark, "kafka://one:9092,two:9092/Prices")
    options = topic.read_options({0: 5}, batch_limit=100)
    assert json.loads(options.pop("startingOffsets")) == {"Prices": {"0": 5}}
    assert options == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "Prices",
        "failOnDataLoss": "false",
        "maxRecordsPerPartition": "500000",
        "maxOffsetsPerTrigger": "100",
    }
    assert topic.write_options()["kafka.retries"] == "5"
    assert open_topic(spark, "kafka://one:9092").name == "crypto-topic"
    assert isinstance(open_topic(spark, str(tmp_path)), FileTopic)


def test_kafka_records_and_progress_map_to_library_schemas(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages = KafkaTopic.as_messages(
        make_df(spark, schema, [(b"k", b"v", "t", 2, 9, ARRIVAL_TS)])
    )
    assert messages.dtypes == make_df(spark, "topic_messages", []).dtypes
    assert rows(messages) == [(2, 9, b"k", b"v", ARRIVAL_TS)]

    offsets = {
        "endOffset": {"t": {"0": 10, "1": 4}},
        "latestOffset": {"t": {"0": 25, "1": 4}},
    }
    backlog = KafkaTopic(spark, "one:9092", "t").backlog(
        [{"batchId": 3, "sources": [offsets]}], "unused"
    )
    assert rows(backlog) == [(3, 0, 10, 15), (3, 1, 4, 0)]
