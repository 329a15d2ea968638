"""Generate a small dataset of edge-case rows. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import INF, NAN, make_arrow_table
from tickbars.schemas import TABLES
from tickbars.sources.tables import table_path

# The last two symbols sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_SYMBOLS = [
    "A",
    "A",
    "A",
    "A",
    "a",
    "07",
    "7",
    "None",
    "",
    "x y,z=1",
    "tail\\",
    "Ａ",
    "\U0001f319",
]
EDGE_CASE_NUMBERS = [None, NAN, INF, -INF, 0.0, -3.0]
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def write_tables(data_dir: Path, records: dict[str, list]) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``records`` are written empty."""
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, records.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def generate_edge_case_records(seed: int = 7) -> dict[str, list]:
    """Return edge-case records for every table, keyed by table name."""
    generator = _RecordGenerator(seed)
    return {name: getattr(generator, name)() for name in TABLES}


def march_timestamp(day: int, seconds: float = 0) -> datetime:
    return datetime(2024, 3, day, tzinfo=UTC) + timedelta(seconds=seconds)


class _RecordGenerator(random.Random):
    def rarely(self, default, *edge_cases, chance: float = 0.1):
        return self.choice(edge_cases) if self.random() < chance else default

    def number(self, base: float = 100.0) -> float | None:
        return self.rarely(
            base * math.exp(self.gauss(0, 0.02)),
            base,
            base * 30,
            base / 30,
            *EDGE_CASE_NUMBERS,
            chance=0.2,
        )

    def symbol(self) -> str | None:
        return self.rarely(self.choice(EDGE_CASE_SYMBOLS), None)

    def measures(self) -> tuple:
        default = (
            *(self.number() for _ in range(4)),
            self.rarely(self.randint(1, 9), None, 0, -1),
        )
        return self.rarely(
            default,
            (None,) * 5,
            (NAN, INF, None, None, None),
            (1.0, 1.0, 1.0, 1.0, 1),
            chance=0.3,
        )

    def candle_lines(self) -> list[tuple]:
        def generate_field() -> str:
            edge_cases = [
                "",
                "nan",
                "-NaN",
                "+Infinity",
                "INF",
                ".5",
                "7.",
                "2E3",
                "1e999",
                "1d",
                "0x1p3",
                "1_0",
                "١",
            ]
            return self.rarely(
                f"{self.uniform(1, 9):.3f}",
                *edge_cases,
                " 4\u3000",
                "\u00a05\t",
                '"6"',
                ".",
                "e5",
                "1 2",
            )

        def generate_line() -> str:
            timestamp = self.rarely(
                str(1_709_596_800 + 60 * self.randrange(8)),
                "junk",
                "",
                "1709596800000",
                " 60 ",
                "-5",
            )
            symbol = self.rarely(self.choice(EDGE_CASE_SYMBOLS), ' "Q" ', "p=q r")
            asset_line = ",".join(
                [timestamp, symbol, *(generate_field() for _ in range(8))]
            )
            plain_line = ",".join(
                [timestamp, *(generate_field() for _ in range(5)), symbol]
            )
            return self.rarely(
                self.choice([asset_line, plain_line]),
                "",
                " \u2003",
                ",,,,,,",
                "1,2",
                asset_line + ",,,",
                plain_line + "\r",
            )

        return [
            (
                file_id,
                first_line_no + 2 * i,
                generate_line(),
                march_timestamp(7, 1_000 * file_id + 97.3 * i - 500),
            )
            for file_id, first_line_no, num_lines in [
                (0, 1, 150),
                (1, 40, 90),
                (2, 1, 1),
                (85, 1, 60),
            ]
            for i in range(num_lines)
        ] + [
            (3, 1, "", march_timestamp(7)),
            (3, 2, "1,1,1,1,1,1,kept", march_timestamp(7)),
        ]

    def topic_messages(self) -> list[tuple]:
        def generate_payload(arrival_time: datetime) -> bytes | None:
            seconds = int(arrival_time.timestamp()) - self.rarely(0, 200, 4_000)
            iso = datetime.fromtimestamp(seconds, UTC).isoformat()
            edge_case_times = [
                seconds * 1000,
                seconds + 0.5,
                5.5,
                "5.5",
                0,
                -1,
                20240306,
                "junk",
                None,
                True,
                "2024-02-30",
            ]
            time_variants = [
                seconds,
                str(seconds),
                f"{seconds}.9",
                iso,
                iso[:19],
                iso[:19].replace("T", " "),
                iso[:10],
            ]
            fields = {
                "timestamp": self.rarely(
                    self.choice([*time_variants, iso[:19] + ".25+01:30"]),
                    *edge_case_times,
                    chance=0.2,
                )
            }
            for name in self.sample(
                [
                    "close",
                    "Close",
                    "close_price",
                    "ClosePrice",
                    "CLOSE",
                    "vol",
                    "Volume",
                ],
                3,
            ):
                fields[name] = self.rarely(
                    self.number(),
                    " 2.5 ",
                    "NaN",
                    "-Infinity",
                    "x",
                    "",
                    False,
                    [1],
                    chance=0.2,
                )
            for name in self.sample(
                ["symbol", "target", "asset_id", "Asset_ID", "book"], self.randrange(3)
            ):
                fields[name] = (
                    {"close": 1}
                    if name == "book"
                    else self.rarely(self.symbol(), 7, self.randrange(999))
                )
            text = json.dumps(fields)
            malformed = [
                text[:-1],
                text + "x",
                text + text,
                f"[{text}]",
                text.replace('"', "'"),
                "null",
                "5",
                "",
            ]
            duplicate_keys = [
                f'{{"close": {first_value}, {text[1:]}' for first_value in ("null", "3")
            ]
            encoded = self.rarely(
                text, *malformed, *duplicate_keys, "{}", f" {text}\n", chance=0.2
            ).encode()
            return self.rarely(
                encoded, None, b"\x89\xff", b'{"symbol": "\xff"}', chance=0.03
            )

        messages = []
        offsets = dict.fromkeys([0, 1, 2, 3, 9], 1_020)
        for i in range(500):
            arrival_time, partition = march_timestamp(6, 42_600 + 2.5 * i), self.choice(
                list(offsets)
            )
            offsets[partition] += self.rarely(1, 2, 64, 700)
            key = self.rarely(None, b"A", b"", b"None", f"key{i}".encode(), chance=0.3)
            key_value = (
                messages[-1][2:4]
                if messages and self.random() < 0.2
                else (key, generate_payload(arrival_time))
            )
            messages.append((partition, offsets[partition], *key_value, arrival_time))
        return messages

    def ticks(self) -> list[tuple]:
        ticks = []
        for tick_id in range(900):
            arrival_time = march_timestamp(
                1, self.choice([21_300, 42_900, 64_500]) + self.randrange(600)
            )
            event_time = arrival_time - timedelta(
                seconds=self.rarely(0, 0.000_001, 61, 180, 500, 30_000, -20, chance=0.3)
            )
            event_time = self.rarely(
                event_time,
                EPOCH,
                EPOCH - timedelta(seconds=0.5),
                EPOCH + timedelta(seconds=9),
                chance=0.02,
            )
            tick = (
                tick_id,
                self.symbol(),
                event_time,
                self.number(),
                self.rarely(self.number(40), 1e11),
                arrival_time,
            )
            ticks += [tick] * self.rarely(1, 2, 3)
        return ticks

    def candle_history(self) -> list[tuple]:
        market_returns = [self.gauss(0, 0.002) for _ in range(400)]
        candles = []
        assets = [
            ("2", 1, 1),
            ("10", 2, 1),
            ("07", -1, 1),
            ("7", 0, 3),
            ("", 0, 9),
            ("flat", 0, 0),
        ]
        for asset, beta, noise_scale in assets:
            price = self.uniform(1, 50)
            for i, market_return in enumerate(market_returns):
                price *= math.exp(
                    beta * market_return + noise_scale * self.gauss(0, 0.001)
                )
                timestamp = march_timestamp(
                    2 + i // 100,
                    60 * (i % 100 - 70) + self.rarely(0, 30, 0.5, chance=0.02),
                )
                for _ in range(self.rarely(1, 0, 2, 2, chance=0.06)):
                    key = (
                        self.rarely(timestamp, None, chance=0.005),
                        self.rarely(asset, None, "rare", chance=0.005),
                    )
                    prices = [self.number(price * scale) for scale in (1, 1.05, 0.95)]
                    close = self.rarely(price, *EDGE_CASE_NUMBERS, chance=0.02)
                    target = self.rarely(self.gauss(0, 0.01), None, NAN, INF)
                    candles.append(
                        (
                            *key,
                            self.number(),
                            *prices,
                            close,
                            self.number(),
                            self.number(price),
                            target,
                        )
                    )
        return [
            (row_id, *candle)
            for row_id, candle in enumerate(self.sample(candles, len(candles)))
        ]

    def bar_batches(self) -> list[tuple]:
        writes = []
        for write_id in self.sample(range(400), 400):
            start = march_timestamp(6, 1_200 * self.randrange(5) + self.rarely(0, 0.25))
            window = self.rarely(
                (start, start + timedelta(minutes=1)),
                None,
                (None, start),
                (start, None),
            )
            writes += [
                (
                    write_id,
                    3 * self.randrange(12),
                    window,
                    self.symbol(),
                    *self.measures(),
                )
            ] * self.rarely(1, 2)
        return [*writes, (400, 99, None, "A", *self.measures())]

    def stored_bars(self) -> list[tuple]:
        def generate_window_bound(seconds: int) -> str:
            text = f"{march_timestamp(6, seconds):%Y-%m-%dT%H:%M:%S}"
            return self.rarely(
                text,
                text.replace("T", " "),
                text[:17] + "30",
                text + "Z",
                "2024-02-30T00:00:00",
                "",
            )

        starts = [self.choice([1_200 * self.randrange(5), 43_200]) for _ in range(200)]
        return [
            (
                doc_id,
                self.symbol(),
                generate_window_bound(start),
                self.rarely(generate_window_bound(start + 60), None),
                *self.measures(),
            )
            for doc_id, start in zip(self.sample(range(200), 200), starts)
        ]

    def series_points(self) -> list[tuple]:
        range_starts = [
            march_timestamp(2, 85_800),
            march_timestamp(3, 85_800),
            march_timestamp(4, 85_800),
            march_timestamp(5, 21_000),
            march_timestamp(6),
            march_timestamp(6, 21_000),
        ]
        offsets = [60 * self.randrange(25) + self.rarely(0, 0.5) for _ in range(900)]
        keys = {
            (
                self.choice(EDGE_CASE_SYMBOLS),
                self.choice(range_starts) + timedelta(seconds=offset),
            )
            for offset in offsets
        }
        keys |= {
            ("ancient", EPOCH - timedelta(seconds=90)),
            ("too late", march_timestamp(7)),
        }
        return [(*key, *self.measures()) for key in sorted(keys)]

    def protocol_lines(self) -> list[tuple]:
        def generate_line() -> str:
            tag = self.rarely(
                self.choice(["A", r"x\ y\,z\=1", "tail\\", r"a\\ b", r"a\b"]),
                "",
                "a=b",
                "a b",
                "a,b",
            )
            float_fields = [
                f"{name}={self.uniform(1, 9):.2f}"
                for name in ("avg_price", "max_price", "sum_volume")
            ]
            fields = self.sample(
                [*float_fields, "min_price=-.5e3", "count_trades=3i"],
                self.randint(1, 5),
            )
            edge_cases = [
                "avg_price=nan",
                "min_price=1e999",
                "count_trades=3",
                f"count_trades={2**63}i",
                "other=1",
                "",
            ]
            fields += self.rarely(
                [], fields[:1], *([field] for field in edge_cases), chance=0.2
            )
            timestamp = self.rarely(
                str(1_709_337_600_000_000_000 + self.randrange(3)),
                "",
                "-7",
                str(2**63),
                "1.0",
                "5 ",
            )
            text = f"crypto_agg,symbol={tag} {','.join(fields)} {timestamp}"
            return self.rarely(
                text, "", text[:30], "other" + text[10:], " " + text, text + "\n"
            )

        return [(line_id, generate_line()) for line_id in self.sample(range(300), 300)]

    def panel_requests(self) -> list[tuple]:
        time_ranges = [
            (march_timestamp(3, -307), march_timestamp(3, 611), 7),
            (march_timestamp(3), march_timestamp(3), 60),
            (march_timestamp(3), march_timestamp(6), 200),
            (
                EPOCH - timedelta(days=9_000),
                datetime(9000, 1, 1, tzinfo=UTC),
                2_000_000_000,
            ),
            (march_timestamp(20), march_timestamp(21), 3_600),
            (march_timestamp(4), march_timestamp(3), 60),
            (march_timestamp(3), None, 60),
            (march_timestamp(3), march_timestamp(4), 0),
            (march_timestamp(3), march_timestamp(4), None),
        ]
        panels = ["mean_price", "volume", "price_range", "price_range", "Volume", None]
        return [
            (request_id, *request)
            for request_id, request in enumerate(
                (panel, *time_range) for panel in panels for time_range in time_ranges
            )
        ]
