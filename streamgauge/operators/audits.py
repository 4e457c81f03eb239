"""Data quality reports for stored topics, covering device payloads and message ordering."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamgauge.functions import json_fields
from streamgauge.functions.times import MINUTE_MS
from streamgauge.operators import decoding, rollups
from streamgauge.operators.decoding import PAYLOAD_FIELDS, TimeSource
from streamgauge.operators.ordered import (
    RangeSlices,
    max_before,
    aggregate_over_key,
    previous_value,
    running_sum,
)
from streamgauge.sources.topics import ARRIVAL_ORDER
from streamgauge.storage.scratch import materialize


def count_json_violations(messages_df: DataFrame) -> DataFrame:
    """Count, per partition, the keys and values that are invalid JSON and would fail a strict consumer."""
    json_fields.allow_duplicate_keys(messages_df.sparkSession)
    flagged_df = messages_df.withColumns(
        {"bad_key": decoding.has_bad_key(), "bad_value": decoding.has_bad_value()}
    )
    aggregates = [
        "count(*) AS message_count",
        "count_if(bad_key) AS bad_keys",
        "count_if(bad_value) AS bad_values",
        "count_if(bad_key OR bad_value) AS bad_messages",
        "min(if(bad_key OR bad_value, msg_offset, NULL)) AS first_bad_offset",
    ]
    return flagged_df.groupBy("msg_partition").agg(*map(F.expr, aggregates))


def _filter_json_objects(messages_df: DataFrame) -> DataFrame:
    """Return the messages that are JSON objects, with the columns added by `decoding.with_json_tokens`."""
    is_object = F.col("is_json") & json_fields.is_json_object(F.col("text"))
    return decoding.with_json_tokens(messages_df).filter(F.col("is_plain") | is_object)


def count_field_types(messages_df: DataFrame) -> DataFrame:
    """Count how often each payload field has each JSON type, among messages that are JSON objects."""
    types_df = _filter_json_objects(messages_df).select(
        *(json_fields.json_kind(F.col(name)).alias(name) for name in PAYLOAD_FIELDS)
    )
    return (
        types_df.groupBy(*PAYLOAD_FIELDS)
        .count()
        .unpivot("count", list(PAYLOAD_FIELDS), "field_name", "json_kind")
        .groupBy("field_name", "json_kind")
        .agg(F.sum("count").alias("message_count"))
        .withColumn(
            "share",
            F.col("message_count")
            / F.sum("message_count").over(Window.partitionBy("field_name")),
        )
    )


def profile_payload_keys(messages_df: DataFrame) -> DataFrame:
    """Profile each top-level key: whether the decoder reads it, its message count, and when it was first and last seen."""
    keys = F.when(F.col("is_plain"), F.lit(list(PAYLOAD_FIELDS))).otherwise(
        F.array_distinct(F.json_object_keys("text"))
    )
    return (
        _filter_json_objects(messages_df)
        .select(
            F.unix_millis("record_time").alias("record_ms"),
            F.explode(keys).alias("field_name"),
        )
        .groupBy("field_name")
        .agg(
            F.col("field_name").isin(*PAYLOAD_FIELDS).alias("is_read"),
            F.count("*").alias("message_count"),
            F.min("record_ms").alias("first_record_ms"),
            F.max("record_ms").alias("last_record_ms"),
        )
    )


def compare_coerced_and_numeric_averages(
    messages_df: DataFrame, size_ms: int = MINUTE_MS
) -> DataFrame:
    """Compute averages per device and window, both over coerced values and over only those sent as JSON numbers."""
    numeric_flags = {
        f"genuine_{measure}": json_fields.extract_number_text(
            F.col(measure)
        ).isNotNull()
        for measure in rollups.MEASURES
    }
    aggregates = [
        "count_if(genuine_temperature) AS genuine_temperatures",
        "count_if(genuine_humidity) AS genuine_humidities",
        "avg(if(genuine_temperature, temperature, NULL)) AS genuine_avg_temperature",
        "avg(if(genuine_humidity, humidity, NULL)) AS genuine_avg_humidity",
    ]
    return rollups.mean_rollup(
        decoding.readings(messages_df, TimeSource.PAYLOAD, **numeric_flags),
        size_ms,
        *map(F.expr, aggregates),
    )


def compute_window_load(readings_df: DataFrame, size_ms: int) -> DataFrame:
    """Return each device's window count, reading count and window with the most readings (the earliest if tied).

    A rollup's lists grow with the window's reading count, so this identifies devices that produce oversized messages.
    """
    windows_df = rollups.mean_rollup(readings_df, size_ms, measures=[])
    largest_window = F.min(F.struct(-F.col("reading_count"), "window_start_ms"))
    return windows_df.groupBy("device_id").agg(
        F.count("*").alias("window_count"),
        F.sum("reading_count").alias("reading_count"),
        F.max("reading_count").alias("longest_list"),
        largest_window["window_start_ms"].alias("fullest_window_start_ms"),
    )


def compute_partition_health(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Report offset gaps, null values, size and maximum record-time out-of-orderness per topic and partition."""
    messages_df = reduce(
        DataFrame.unionByName,
        (
            topic_df.select(
                F.lit(name).alias("source_table"),
                *ARRIVAL_ORDER,
                F.unix_millis("record_time").alias("record_ms"),
                F.octet_length("msg_value").alias("value_bytes"),
            )
            for name, topic_df in topics.items()
        ),
    )
    partition_cols = ["source_table", "msg_partition"]
    aggregates = [
        "count(*) AS message_count",
        "min(msg_offset) AS first_offset",
        "max(msg_offset) AS last_offset",
        "max(msg_offset) - min(msg_offset) - (count(*) - 1) AS missing_offsets",
        "count_if(value_bytes IS NULL) AS null_values",
        "coalesce(sum(value_bytes), 0) AS value_bytes",
        "greatest(max(latest_before - record_ms), 0) AS max_disorder_ms",
    ]
    scanned_df = RangeSlices(messages_df, partition_cols, ["msg_offset"]).scan(
        messages_df, latest_before=max_before("record_ms")
    )
    return scanned_df.groupBy(*partition_cols).agg(*map(F.expr, aggregates))


def compute_clock_skew(messages_df: DataFrame) -> DataFrame:
    """Compute each device's clock skew from record time (min, exact median, max) and count its backward clock jumps."""
    readings_df = materialize(
        decoding.readings(messages_df, TimeSource.PAYLOAD).selectExpr(
            *ARRIVAL_ORDER,
            "device_id",
            "payload_ms",
            "payload_ms - record_ms AS skew_ms",
        )
    )
    skew_counts_df = (
        RangeSlices(readings_df, ["device_id"], ARRIVAL_ORDER)
        .scan(readings_df, previous_ms=previous_value("payload_ms"))
        .groupBy("device_id", "skew_ms")
        .agg(
            F.count("*").alias("readings"),
            F.expr("count_if(payload_ms < previous_ms) AS backward_steps"),
        )
    )
    ranked_df = RangeSlices(readings_df, ["device_id"], ["skew_ms"]).scan(
        skew_counts_df,
        summarize_from=readings_df.selectExpr("device_id", "skew_ms", "1L AS readings"),
        rank=running_sum("readings"),
        total=aggregate_over_key(F.sum, "readings"),
    )
    aggregates = [
        "sum(readings) AS reading_count",
        "min(skew_ms) AS min_skew_ms",
        "min(if(2 * rank >= total, skew_ms, NULL)) AS median_skew_ms",
        "max(skew_ms) AS max_skew_ms",
        "sum(backward_steps) AS backward_steps",
    ]
    return ranked_df.groupBy("device_id").agg(*map(F.expr, aggregates))
