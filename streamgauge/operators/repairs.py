"""Recover readings from messages that the decoder rejected."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgauge.functions import json_fields
from streamgauge.functions.times import MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS
from streamgauge.functions.values import with_pushdown_barrier
from streamgauge.operators import decoding
from streamgauge.operators.decoding import PAYLOAD_FIELDS
from streamgauge.sources.topics import ARRIVAL_ORDER


def _get_token_case_insensitive(field_name: str) -> Column:
    """Return the token for the exact key, falling back to the last key that matches ignoring ASCII case."""
    matching_keys = F.filter(
        "keys",
        lambda key: F.translate(key, string.ascii_uppercase, string.ascii_lowercase)
        == field_name.lower(),
    )
    return F.coalesce(
        F.col(field_name),
        json_fields.get_field_token(
            F.col("parsed"), F.try_element_at(matching_keys, F.lit(-1))
        ),
    )


def _normalize_to_millis(time_column: str) -> Column:
    """Truncate micro- or nanosecond timestamps to milliseconds, detecting them as values outside the years 1 to 9999."""
    candidates = (
        F.expr(f"{time_column} DIV {1000**exponent}") for exponent in range(3)
    )
    return F.coalesce(
        *(
            F.when(value.between(MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS), value)
            for value in candidates
        )
    )


def repair_rejected_messages(rejects_df: DataFrame) -> DataFrame:
    """Return the readings recoverable from `decoding.rejected` messages that are JSON objects.

    Missing keys are matched ignoring ASCII case. A timestamp that is still missing defaults to the record
    timestamp, and one in finer units is converted to milliseconds. Values are coerced as in the decoder.
    """
    parsed_df = decoding.with_json_tokens(
        rejects_df.withColumnRenamed("raw_value", "msg_value")
    )
    objects_df = parsed_df.filter(
        F.col("is_json") & json_fields.is_json_object(F.col("text"))
    )
    tokens_df = objects_df.withColumn("keys", F.json_object_keys("text")).select(
        *ARRIVAL_ORDER,
        "record_ms",
        with_pushdown_barrier(
            **{
                f"{name}_token": _get_token_case_insensitive(name)
                for name in PAYLOAD_FIELDS
            }
        ),
    )
    coerced_df = tokens_df.withColumns(
        {
            name: json_fields.coerce_number_text(F.col(f"{name}_token"))
            for name in PAYLOAD_FIELDS
        }
    )
    return (
        coerced_df.dropna(subset=["deviceId", "temperature", "humidity"])
        .withColumn(
            "time", F.coalesce(json_fields.to_long(F.col("timestamp")), "record_ms")
        )
        .select(
            *ARRIVAL_ORDER,
            "record_ms",
            _normalize_to_millis("time").alias("payload_ms"),
            json_fields.to_long(F.col("deviceId")).alias("device_id"),
            F.col("temperature").cast("double"),
            F.col("humidity").cast("double"),
        )
    )
