"""Epoch-millisecond time helpers, which keep results independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# The first and last millisecond of the years 1 to 9999.
MIN_TIMESTAMP_MS = -62_135_596_800_000
MAX_TIMESTAMP_MS = 253_402_300_799_999


def window_start(time_ms: str, size_ms: int) -> Column:
    """Return the start of the epoch-aligned window [start, start + size) containing `time_ms`, even before 1970."""
    return F.expr(f"({time_ms}) - pmod({time_ms}, {size_ms})")


def window_end(time_ms: str, size_ms: int) -> Column:
    return window_start(time_ms, size_ms) + size_ms


def to_epoch_millis(time_col: Column, data_type: DataType) -> Column:
    """Convert a timestamp to epoch milliseconds. TIMESTAMP_NTZ is treated as UTC; numbers are only cast to BIGINT."""
    if isinstance(data_type, TimestampType):
        return F.unix_millis(time_col)
    if isinstance(data_type, TimestampNTZType):
        since_epoch = time_col - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        return F.floor(since_epoch.cast("decimal(18,6)") * SECOND_MS).cast("bigint")
    return time_col.cast("bigint")
