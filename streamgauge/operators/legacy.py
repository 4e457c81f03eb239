"""Parse the rollup lines and legacy-format messages written by earlier deployments.

Each input row gets a `status`: "ok"; "inconsistent" if it is well formed but a list's length doesn't
match the declared count; or "malformed".
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgauge.functions import formats
from streamgauge.functions.text import decode_utf8
from streamgauge.functions.values import with_pushdown_barrier, is_finite, list_sum
from streamgauge.operators.rollups import MEASURES

STATUS_OK = "ok"


def _parse_rollups(
    df: DataFrame,
    text: Column,
    is_well_formed: Callable[[Column], Column],
    extract_values: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Add `status`, the typed values (null if malformed), and the struct `spelled` with their original text."""
    raw_values = F.struct(
        *(value.alias(column) for column, value in extract_values(text).items())
    )
    fits_bigint = " AND ".join(
        f"try_cast(spelled.{column} AS BIGINT) IS NOT NULL"
        for column in formats.INTEGER_COLUMNS
    )
    sizes_match = " AND ".join(
        f"size({column}) = reading_count" for column in formats.LIST_COLUMNS
    )
    return (
        df.select(
            "*", with_pushdown_barrier(spelled=F.when(is_well_formed(text), raw_values))
        )
        .selectExpr(
            "*",
            *(
                f"if({fits_bigint}, cast(spelled.{column} AS BIGINT), NULL) AS {column}"
                for column in formats.INTEGER_COLUMNS
            ),
            *(
                f"if({fits_bigint}, split(spelled.{column}, ','), NULL) AS {column}"
                for column in formats.LIST_COLUMNS
            ),
        )
        .withColumns(
            {
                "status": F.expr(
                    f"CASE WHEN device_id IS NULL THEN 'malformed' WHEN {sizes_match} THEN '{STATUS_OK}' ELSE 'inconsistent' END"
                ),
                **{
                    column: F.col(column).cast("array<double>")
                    for column in formats.LIST_COLUMNS
                },
            }
        )
    )


def parse_lines(lines_df: DataFrame, text_column: str = "line_text") -> DataFrame:
    """Parse rollup lines, adding `status`, `device_id`, `reading_count` and the two measure lists."""
    return _parse_rollups(
        lines_df, F.col(text_column), formats.is_rollup_line, formats.rollup_line_values
    ).drop("spelled")


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Parse legacy messages like `parse_lines`. Rows with status "ok" also get `message`, their valid JSON equivalent.

    Number formatting and the declared averages are preserved; NaN and infinite values become null.
    """
    parsed_df = _parse_rollups(
        messages_df,
        decode_utf8(F.col("msg_value")),
        formats.is_legacy_message,
        formats.legacy_message_values,
    )
    raw_values = {
        column: F.col(f"spelled.{column}")
        for column in formats.MESSAGE_KEY_TO_COLUMN.values()
    }
    json_message = F.regexp_replace(
        F.replace(formats.build_json_message(raw_values), F.lit(" ")),
        "NaN|-?Infinity",
        "null",
    )
    return parsed_df.withColumn(
        "message", F.when(F.col("status") == STATUS_OK, json_message)
    ).drop("spelled")


def compute_device_totals(parsed_by_origin: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate rollups with status "ok" by origin and device. Averages weight all finite values equally."""
    finite_lists = [
        F.filter(f"{measure}_list", lambda value: is_finite(value)).alias(measure)
        for measure in MEASURES
    ]
    valid_dfs = (
        parsed_df.filter(F.col("status") == STATUS_OK).select(
            F.lit(origin).alias("origin"), "device_id", "reading_count", *finite_lists
        )
        for origin, parsed_df in parsed_by_origin.items()
    )
    averages = (
        F.try_divide(F.sum(list_sum(measure)), F.sum(F.size(measure))).alias(
            f"avg_{measure}"
        )
        for measure in MEASURES
    )
    return (
        reduce(DataFrame.unionByName, valid_dfs)
        .groupBy("origin", "device_id")
        .agg(
            F.count("*").alias("rollup_count"),
            F.sum("reading_count").alias("reading_count"),
            *averages,
        )
    )
