"""The time-series export: line-protocol text, written to files or posted to an InfluxDB 1.x endpoint."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import islice
from urllib.parse import parse_qs, urlencode
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from tickbars.functions.line_protocol import MEASUREMENT
from tickbars.functions.times import prune_day_partitions
from tickbars.operators.bars import POINT_KEY, to_ordered_points
from tickbars.operators.filters import split_rejects
from tickbars.operators.point_lines import parse_lines, render_lines
from tickbars.schemas import MEASURES
from tickbars.sinks.commits import OrderedCommitLog

logger = logging.getLogger(__name__)

DEFAULT_DATABASE = "metrics"
HTTP_TIMEOUT_S = 5


def open_export(spark: SparkSession, address: str) -> HttpExport | FileExport:
    """Return the export sink at ``address``, which is ``http://host:8086?db=name`` or a directory path."""
    if address.startswith(("http://", "https://")):
        url, _, query = address.partition("?")
        return HttpExport(
            url.rstrip("/"), parse_qs(query).get("db", [DEFAULT_DATABASE])[0]
        )
    return FileExport(spark, address)


def export_line_protocol(
    points_df: DataFrame,
    sink: HttpExport | FileExport,
    measurement: str = MEASUREMENT,
    token: str | None = None,
) -> None:
    """Write one line per point to ``sink``, creating the destination if it does not exist."""
    sink.write(render_lines(points_df, measurement), token)


def export_bars(
    bars_df: DataFrame,
    sink: HttpExport | FileExport,
    order: Sequence[str] = (),
    measurement: str = MEASUREMENT,
    token: str | None = None,
) -> None:
    """Export bars sorted by ``order``, because several may share a point key and the last write wins."""
    sorted_points_df = (
        to_ordered_points(bars_df, order)
        .repartition(*POINT_KEY)
        .sortWithinPartitions("turn")
    )
    export_line_protocol(sorted_points_df, sink, measurement, token)


class FileExport:
    """Export sink that writes newline-delimited UTF-8 text files, partitioned by commit and UTC day."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.commits = OrderedCommitLog(spark, path)

    def write(self, lines_df: DataFrame, token: str | None = None) -> None:
        """Append ``lines_df``, preserving row order within each task. Idempotent per token."""
        sorted_df = lines_df.withColumn(
            "turn", monotonically_increasing_id()
        ).sortWithinPartitions("day", "turn")
        self.commits.add(sorted_df.drop("turn").write.partitionBy("day").text, token)

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read every exported ``line_text``, pruning to the day partitions that overlap the range if one is given."""
        folders = prune_day_partitions(
            self.commits.root.glob("commit=*/day=*"), start, end
        )
        paths = [str(self.commits.root / folder) for folder in folders]
        return self.spark.read.text(paths, recursiveFileLookup=True).toDF("line_text")

    def read_points(
        self,
        measurement: str = MEASUREMENT,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Parse the valid lines of ``measurement`` into typed points for the dashboard, without deduplicating."""
        valid_df, _ = split_rejects(parse_lines(self.read(start, end), measurement))
        return valid_df.select(*POINT_KEY, *MEASURES)


def http_post(url: str, body: bytes) -> None:
    """POST UTF-8 text, raising on any non-success status."""
    request = Request(
        url, body, {"Content-Type": "text/plain; charset=utf-8"}, method="POST"
    )
    urlopen(request, timeout=HTTP_TIMEOUT_S).close()


@dataclass(frozen=True)
class HttpExport:
    """InfluxDB export sink. Each task posts its own partition in batches of ``chunk`` lines."""

    url: str
    database: str = DEFAULT_DATABASE
    chunk: int = 5_000
    post: Callable[[str, bytes], None] = http_post

    def write(self, lines_df: DataFrame, token: str | None = None) -> None:
        """Post ``lines_df``. The database overwrites duplicate points, so ``token`` is ignored."""
        statement = f'CREATE DATABASE "{self.database}"'
        try:
            self.post(f"{self.url}/query?{urlencode({'q': statement})}", b"")
        except OSError as error:
            # An account with write but not create privileges still works if the database exists.
            logger.warning("could not create database %s: %s", self.database, error)
        lines_df.foreachPartition(self._post_partition)

    def _post_partition(self, rows: Iterator[Row]) -> None:
        endpoint = f"{self.url}/write?{urlencode({'db': self.database})}"
        while body := "\n".join(row.line_text for row in islice(rows, self.chunk)):
            self.post(endpoint, body.encode())
