"""Starting offsets for topic subscriptions."""

from __future__ import annotations

import json

# Kafka's sentinel values for per-partition offsets.
LATEST, EARLIEST = -1, -2

# "earliest", "latest", or an offset per partition.
StartingOffsets = str | dict[int, int]


def parse_starting_offsets(text: str) -> StartingOffsets:
    """Parse ``earliest`` or ``latest`` (case-insensitive), or JSON with an offset per partition.

    The JSON is ``{"0": 1050, "1": -1}``, optionally nested under the topic name. -1 means latest and
    -2 means earliest.
    """
    normalized = text.strip().lower()
    if normalized in ("earliest", "latest"):
        return normalized
    try:
        raw_offsets = json.loads(text)
        values = list(raw_offsets.values())
        if len(values) == 1 and isinstance(values[0], dict):
            raw_offsets = values[0]
        offsets = {int(partition): offset for partition, offset in raw_offsets.items()}
    except (ValueError, AttributeError) as error:
        raise ValueError(
            f"starting offsets must be earliest, latest or a JSON object: {text!r}"
        ) from error
    if not all(
        type(offset) is int and offset >= EARLIEST for offset in offsets.values()
    ):
        raise ValueError(
            f"starting offsets must be integers from {EARLIEST} up: {text!r}"
        )
    return offsets
