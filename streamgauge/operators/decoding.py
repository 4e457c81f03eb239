"""Decode raw sensor messages into typed readings.

A message is rejected if it is invalid JSON or lacks a required key, never because of a value's type.
Values are coerced instead: numeric strings to numbers, `true` to 1 and any other non-number to 0.
"""

from enum import Enum
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgauge.functions import json_fields
from streamgauge.functions.times import MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS
from streamgauge.functions.values import with_pushdown_barrier
from streamgauge.sources.topics import ARRIVAL_ORDER

# The JSON keys of a sensor message, in the order in which devices write them.
PAYLOAD_FIELDS = ("timestamp", "deviceId", "temperature", "humidity")

MALFORMED_JSON = "malformed_json"
MISSING_FIELD = "missing_field"
TIMESTAMP_OUT_OF_RANGE = "timestamp_out_of_range"
REJECT_REASONS = (MALFORMED_JSON, MISSING_FIELD, TIMESTAMP_OUT_OF_RANGE)
REJECTS_SCHEMA = "msg_offset BIGINT, msg_partition BIGINT, record_ms BIGINT, reason STRING, raw_value BINARY"

# Fast path: most messages are canonical, i.e. these four keys, in order, with plain numbers. Splitting them
# on commas is several times faster than parsing them. A timestamp of up to 14 digits is before the year 9999,
# so a canonical message is a valid reading for every time source.
_PLAIN_NUMBER_PATTERN = r"(?!-0(?!\.))-?(?:0|[1-9]\d{0,18}+)(?:\.\d{1,18}+)?+"
_CANONICAL_VALUE_PATTERNS = dict.fromkeys(PAYLOAD_FIELDS, _PLAIN_NUMBER_PATTERN) | {
    "timestamp": r"[1-9]\d{0,13}+"
}
_CANONICAL_MESSAGE_PATTERN = (
    r"\A\{"
    + ",".join(
        f'"{name}":{pattern}' for name, pattern in _CANONICAL_VALUE_PATTERNS.items()
    )
    + r"\}\z"
)

# Most other messages are flat: short objects of plain numbers, literals and ASCII strings without escapes, with
# any keys in any order. In these, a quoted name before a colon can only be a key, so a regex is enough to find it.
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_FLAT_STRING_PATTERN = r'"[ !#-\[\]-~]{0,255}+"'
_FLAT_ENTRY_PATTERN = rf"{_WHITESPACE_PATTERN}{_FLAT_STRING_PATTERN}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(?:{_PLAIN_NUMBER_PATTERN}|{_FLAT_STRING_PATTERN}|true|false|null){_WHITESPACE_PATTERN}"
_FLAT_MESSAGE_PATTERN = rf"\A{_WHITESPACE_PATTERN}\{{{_FLAT_ENTRY_PATTERN}(?:,{_FLAT_ENTRY_PATTERN}){{0,63}}+\}}{_WHITESPACE_PATTERN}\z"


class TimeSource(Enum):
    """The timestamp to use as a reading's event time."""

    RECORD = "record"
    """The topic record's timestamp. The payload timestamp is optional, and rejected messages also have an event time."""
    PAYLOAD = "payload"
    """The device's payload timestamp, which is required. Only valid readings have an event time."""
    PAYLOAD_OR_RECORD = "payload-or-record"
    """The payload timestamp if present, falling back to the record timestamp."""


def _extract_canonical_token(text: Column, field_name: str) -> Column:
    if field_name == PAYLOAD_FIELDS[-1]:
        return F.substring_index(F.substring_index(text, ":", -1), "}", 1)
    return F.substring_index(
        F.substring_index(text, ",", PAYLOAD_FIELDS.index(field_name) + 1), ":", -1
    )


def _extract_flat_token(text: Column, field_name: str) -> Column:
    """Extract the token for the last occurrence of the key, or an empty string if it is absent."""
    return F.regexp_extract(
        text,
        rf'(?s)\A.*"{field_name}"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}("[^"]*+"|[^,}}\s]++)',
        1,
    )


@cache
def _build_token_columns() -> dict[str, Column]:
    """Build an expression for each field's token (empty if absent). Cached, like the other large expressions."""
    text, is_canonical, is_flat, is_json, parsed = map(
        F.col, ("text", "is_plain", "is_flat", "is_json", "parsed")
    )
    return {
        name: F.when(is_canonical, _extract_canonical_token(text, name))
        .when(is_flat, _extract_flat_token(text, name))
        .when(is_json, json_fields.get_field_token(parsed, name))
        for name in PAYLOAD_FIELDS
    }


@cache
def _number_text_columns() -> dict[str, Column]:
    return {
        f"{name}_number": json_fields.coerce_number_text(F.col(name))
        for name in PAYLOAD_FIELDS
    }


@cache
def _typed_columns() -> dict[str, Column]:
    return {
        "is_json": F.col("is_json"),
        "device_id": json_fields.to_long(F.col("deviceId_number")),
        "temperature": F.col("temperature_number").cast("double"),
        "humidity": F.col("humidity_number").cast("double"),
        "payload_ms": json_fields.to_long(F.col("timestamp_number")),
    }


def with_json_tokens(messages_df: DataFrame) -> DataFrame:
    """Add `text`, `is_plain`, `is_json` and one JSON token column for each field in `PAYLOAD_FIELDS`."""
    json_fields.allow_duplicate_keys(messages_df.sparkSession)
    text, is_canonical, is_flat, parsed = map(
        F.col, ("text", "is_plain", "is_flat", "parsed")
    )
    return (
        messages_df.withColumn("text", F.col("msg_value").cast("string"))
        .withColumn("is_plain", text.rlike(_CANONICAL_MESSAGE_PATTERN))
        .withColumn("is_flat", is_canonical | text.rlike(_FLAT_MESSAGE_PATTERN))
        .select(
            "*", with_pushdown_barrier(parsed=F.when(~is_flat, json_fields.parse(text)))
        )
        .withColumn("is_json", is_flat | json_fields.is_strict_json(text, parsed))
        # The barrier also splits the codegen method. The JVM won't JIT-compile one over 8,000 bytes, so it runs far slower.
        .select("*", with_pushdown_barrier(**_build_token_columns()))
        .withColumns(
            {name: F.when(F.col(name) != "", F.col(name)) for name in PAYLOAD_FIELDS}
        )
        # Spark prunes this column unless a caller reads other keys from it.
        .withColumn(
            "parsed",
            F.when(is_flat & ~is_canonical, json_fields.parse(text)).otherwise(parsed),
        )
        .drop("is_flat")
    )


def parse_messages(messages_df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Add the typed fields to every message. A field is null if its key is absent.

    The new columns are `is_json`, `device_id`, `temperature`, `humidity`, `payload_ms` and
    `record_ms`. `extra_columns` are additional columns derived from the output of `with_json_tokens`.
    """
    coerced_df = with_json_tokens(messages_df).withColumns(_number_text_columns())
    record_ms = F.unix_millis("record_time").alias("record_ms")
    return coerced_df.select(
        *messages_df.columns,
        record_ms,
        with_pushdown_barrier(**_typed_columns(), **extra_columns),
    )


@cache
def reject_reason(clock: TimeSource) -> Column:
    """Return a parsed message's reject reason for the time source `clock`, or null if it is valid."""
    required_fields = ["device_id", "temperature", "humidity"] + ["payload_ms"] * (
        clock is TimeSource.PAYLOAD
    )
    has_missing_field = F.expr(
        " OR ".join(f"{field} IS NULL" for field in required_fields)
    )
    reason = F.when(
        F.expr("msg_value IS NOT NULL AND NOT is_json"), MALFORMED_JSON
    ).when(has_missing_field, MISSING_FIELD)
    if clock is TimeSource.RECORD:
        return reason
    return reason.when(
        F.expr(f"payload_ms < {MIN_TIMESTAMP_MS} OR payload_ms > {MAX_TIMESTAMP_MS}"),
        TIMESTAMP_OUT_OF_RANGE,
    )


def decode(
    messages_df: DataFrame, clock: TimeSource, **extra_columns: Column
) -> DataFrame:
    """Add the typed fields, the reject `reason` and `event_ms` to every message.

    `event_ms` is the message's event time according to `clock`, or null if it has none.
    """
    event_ms = (
        "record_ms"
        if clock is TimeSource.RECORD
        else "if(reason IS NULL, coalesce(payload_ms, record_ms), NULL)"
    )
    validated_df = parse_messages(messages_df, **extra_columns).withColumn(
        "reason", reject_reason(clock)
    )
    return validated_df.withColumn("event_ms", F.expr(event_ms))


def select_valid_readings(decoded_df: DataFrame) -> DataFrame:
    """Filter decoded messages to valid readings and drop the raw message columns."""
    raw_columns = (
        "topic",
        "timestamp_type",
        "msg_key",
        "msg_value",
        "is_json",
        "reason",
    )
    return decoded_df.filter("reason IS NULL").drop(*raw_columns)


def rejected(decoded_df: DataFrame) -> DataFrame:
    """Return the rejected messages with their reject reason and raw bytes."""
    return decoded_df.filter("reason IS NOT NULL").select(
        *ARRIVAL_ORDER, "record_ms", "reason", F.col("msg_value").alias("raw_value")
    )


def readings(
    messages_df: DataFrame, clock: TimeSource, **extra_columns: Column
) -> DataFrame:
    """Decode the messages and return the valid readings, with event times taken from `clock`."""
    return select_valid_readings(decode(messages_df, clock, **extra_columns))


def _filter_reject_candidates(messages_df: DataFrame) -> DataFrame:
    """Keep only null and non-canonical messages, the only ones a decoder can reject."""
    return messages_df.filter(
        F.isnull("msg_value")
        | ~F.col("msg_value").cast("string").rlike(_CANONICAL_MESSAGE_PATTERN)
    )


def find_rejected_messages(messages_df: DataFrame, clock: TimeSource) -> DataFrame:
    """Return the messages rejected for the time source `clock`, without decoding the canonical ones."""
    return rejected(decode(_filter_reject_candidates(messages_df), clock))


def reject_count_aggregates() -> list[Column]:
    """Return aggregate expressions that count all decoded messages and the rejects for each reason."""
    counts_by_reason = (
        F.expr(f"count_if(reason = '{reason}') AS {reason}")
        for reason in REJECT_REASONS
    )
    return [F.count("*").alias("messages"), *counts_by_reason]


def find_rejects_by_decoder(
    messages_df: DataFrame, decoders: dict[str, TimeSource]
) -> DataFrame:
    """Return one row per message and decoder that rejects it, parsing each message only once."""
    decoder_results = [
        F.struct(F.lit(name).alias("decoder"), reject_reason(clock).alias("reason"))
        for name, clock in decoders.items()
    ]
    return (
        parse_messages(_filter_reject_candidates(messages_df))
        .select(
            *ARRIVAL_ORDER,
            F.inline(F.array(*decoder_results)),
            F.col("msg_value").alias("raw_value"),
        )
        .filter("reason IS NOT NULL")
    )


def _is_invalid_json(column: str, fast_path_pattern: str) -> Column:
    text = F.col(column).cast("string")
    return (
        text.isNotNull()
        & ~text.rlike(fast_path_pattern)
        & ~json_fields.is_strict_json(text, json_fields.parse(text))
    )


@cache
def has_bad_key() -> Column:
    """Return whether the message key is non-null and not strict JSON."""
    return _is_invalid_json("msg_key", rf"\A{_PLAIN_NUMBER_PATTERN}\z")


@cache
def has_bad_value() -> Column:
    """Return whether the message value is non-null and not strict JSON."""
    return _is_invalid_json("msg_value", _CANONICAL_MESSAGE_PATTERN)


def require_json(messages_df: DataFrame) -> DataFrame:
    """Enforce strict mode: pass messages through, but fail the job if a key or value is invalid JSON."""
    json_fields.allow_duplicate_keys(messages_df.sparkSession)
    error_message = F.format_string(
        "the message at offset %d of partition %d is not JSON", *ARRIVAL_ORDER
    )
    return messages_df.filter(
        F.assert_true(~(has_bad_key() | has_bad_value()), error_message).isNull()
    )
