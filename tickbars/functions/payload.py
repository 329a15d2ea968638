"""Extract tick fields from JSON messages whose keys vary by feed.

Each field has candidates in priority order, and the first valid one is used. The ``resolve_*`` functions return
its value, while :func:`first_non_null_name` and :func:`first_numeric_key` return its name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    current_timestamp,
    get,
    get_json_object,
    instr,
    isnotnull,
    lit,
    regexp_replace,
    rpad,
    sha2,
    startswith,
    struct,
    substr,
    substring_index,
    timestamp_seconds,
    trim,
    try_element_at,
    unhex,
    when,
)

from tickbars.functions.columns import condition_labels

# The JSON keys that feeds use for each field, in priority order.
TIME_KEY = "timestamp"
PRICE_KEYS = ("close", "Close", "close_price", "ClosePrice")
VOLUME_KEYS = ("volume", "Volume", "vol", "Volume_(BTC)")
SYMBOL_KEY = "symbol"
SYMBOL_FALLBACK_KEYS = ("target", "asset_id", "Asset_ID")

# Epoch seconds for the years 1 to 9999. This excludes epoch milliseconds: a single such value parsed as seconds
# would advance the watermark past all real data.
_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)

# A failed cast throws an exception internally, which is slow, so only cast strings that match the relevant pattern.
_NUMBER_HINT_PATTERN = r"\d|(?i:nan|inf)"
_EPOCH_PATTERN = r"\A[+-]?+\d++(?:\.\d*+)?+\z"
_ISO_PATTERN = r"\A\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?+)?+(?:Z|[+-]\d\d(?::?\d\d)?+)?+)?+\z"
_STRING_OR_FRACTION_PATTERN = r'("(?:[^"\\]++|\\.)*+")|(?<=\d)[.eE][-+\deE]*+'
_NON_FINITE_LITERAL_PATTERN = r"NaN|[+-]?(?:Infinity|INF)"


def time_candidates(payload: Column, raw_json: Column) -> dict[str, Column]:
    """Parse the timestamp field both as ``epoch`` seconds and as an ``iso`` date or datetime.

    ``raw_json`` is the full message. Integers and quoted decimals are valid epochs; unquoted decimals are not.
    """
    value = trim(payload[TIME_KEY])
    return {"epoch": _parse_epoch_time(value, raw_json), "iso": _parse_iso_time(value)}


def symbol_candidates(payload: Column, message_key: Column) -> dict[str, Column]:
    """Return the symbol candidates in priority order. The message ``key`` ranks second."""
    fallbacks = {key: try_element_at(payload, lit(key)) for key in SYMBOL_FALLBACK_KEYS}
    return {SYMBOL_KEY: payload[SYMBOL_KEY], "key": message_key, **fallbacks}


def resolve_event_time(
    payload: Column, raw_json: Column, fallback: Column | None = None
) -> Column:
    """Return the event time from the payload, or else ``fallback``, which defaults to processing time."""
    fallback = current_timestamp() if fallback is None else fallback
    return coalesce(*time_candidates(payload, raw_json).values(), fallback)


def resolve_price(payload: Column, keys: Sequence[str] = PRICE_KEYS) -> Column:
    """Return the first price field that parses as a number."""
    return _coalesce_numeric(payload, keys)


def resolve_volume(payload: Column, keys: Sequence[str] = VOLUME_KEYS) -> Column:
    """Return the first volume field that parses as a number."""
    return _coalesce_numeric(payload, keys)


def resolve_symbol(payload: Column, message_key: Column) -> Column:
    """Return the first non-null symbol candidate, even if it is an empty string."""
    return coalesce(*symbol_candidates(payload, message_key).values())


def first_non_null_name(candidates: dict[str, Column], default: str = "none") -> Column:
    """Return the name of the first non-null candidate, or ``default`` if all are null."""
    not_null_conditions = {name: isnotnull(value) for name, value in candidates.items()}
    return coalesce(*condition_labels(not_null_conditions), lit(default))


def first_numeric_key(
    payload: Column, keys: Sequence[str], default: str = "none"
) -> Column:
    """Return the first of ``keys`` whose value parses as a number, or ``default`` if none does."""
    numeric_keys = F.filter(
        lit(list(keys)), lambda key: isnotnull(_parse_number(payload, key))
    )
    return coalesce(get(numeric_keys, 0), lit(default))


def message_digest() -> Column:
    """Return a compact message fingerprint: a struct of the key and the SHA-256 hash of the value."""
    return struct("msg_key", unhex(sha2("msg_value", 256)).alias("value_hash")).alias(
        "digest"
    )


def _coalesce_numeric(payload: Column, keys: Sequence[str]) -> Column:
    # Unrolling this per key would push the generated method past the JVM's 8,000-byte JIT compilation limit.
    null_double = lit(None).cast("double")
    return aggregate(
        lit(list(keys)),
        null_double,
        lambda acc, key: coalesce(acc, _parse_number(payload, key)),
    )


def _parse_number(payload: Column, key: Column) -> Column:
    value = try_element_at(payload, key)
    return when(value.rlike(_NUMBER_HINT_PATTERN), value.try_cast("double"))


def _parse_epoch_time(value: Column, raw_json: Column) -> Column:
    seconds = substring_index(value, ".", 1).try_cast("bigint")
    # The JSON parser renders unquoted decimals of 1e7 or more in scientific notation, so they fail the pattern.
    # Smaller ones are indistinguishable from quoted decimals. For those rare messages, extract the field again
    # after truncating every unquoted number to its integer part.
    is_ambiguous = (instr(value, ".") > 0) & seconds.between(-9_999_999, 9_999_999)
    integer_json = regexp_replace(
        regexp_replace(raw_json, _STRING_OR_FRACTION_PATTERN, "$1"),
        _NON_FINITE_LITERAL_PATTERN,
        "0",
    )
    is_unquoted = is_ambiguous & (
        instr(get_json_object(integer_json, f"$.{TIME_KEY}"), ".") == 0
    )
    timestamp = when(
        seconds.between(*_EPOCH_RANGE) & ~is_unquoted, timestamp_seconds(seconds)
    )
    return when(value.rlike(_EPOCH_PATTERN), timestamp)


def _parse_iso_time(value: Column) -> Column:
    """Parse an ISO 8601 string, filling in any missing time or offset so the session time zone is never used."""
    minute_prefix = rpad(value, 16, "T00:00")
    suffix = substr(value, lit(17))
    seconds = when(startswith(suffix, lit(":")), "").otherwise(":00")
    zone = when(suffix.rlike("[Z+-]"), "").otherwise("Z")
    return when(
        value.rlike(_ISO_PATTERN),
        concat(minute_prefix, seconds, suffix, zone).try_cast("timestamp_ltz"),
    )
