"""Serialization and parsing of the text formats for word counts and rollups."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamgauge.functions.values import is_finite

# Wire format that existing consumers depend on: the rollup line prefix, and the mapping from
# rollup message keys to columns.
LINE_PREFIX = "SensorAggregatedResult"
MESSAGE_KEY_TO_COLUMN = {
    "deviceId": "device_id",
    "count": "reading_count",
    "temperatureList": "temperature_list",
    "avgTemperatures": "avg_temperature",
    "humidityList": "humidity_list",
    "avgHumidity": "avg_humidity",
}

INTEGER_COLUMNS = ("device_id", "reading_count")
LIST_COLUMNS = ("temperature_list", "humidity_list")

# Possessive quantifiers prevent a stack overflow in Java's regex engine on lists with thousands of elements.
_INTEGER_PATTERN = r"-?(?:0|[1-9]\d*+)"
_DOUBLE_PATTERN = rf"(?:{_INTEGER_PATTERN}\.\d++(?:[eE][+-]?\d++)?+|NaN|-?Infinity)"
_LIST_PATTERN = rf"List\({_DOUBLE_PATTERN}(?:, {_DOUBLE_PATTERN})*+\)"
_LINE_PATTERN = rf"\A{LINE_PREFIX}\({_INTEGER_PATTERN},{_INTEGER_PATTERN},{_LIST_PATTERN},{_LIST_PATTERN}\)\z"


def _concat_parts(*parts: Column | str) -> Column:
    """Concatenate columns and string literals."""
    return F.concat(*(F.lit(part) if isinstance(part, str) else part for part in parts))


def printed_double(number: Column) -> Column:
    """The fewest digits that read back exactly, such as 21.5, 5.0E-4, 1.25E7 or NaN.

    Before version 19, Java prints surplus digits for some numbers that have an exponent (2e23 comes
    out as 1.9999999999999998E23), so for those the shortest spelling is searched for. Rounding
    those digits a second time can miss it, so each length is also tried with the digits cut off.
    """

    def format_candidate(attempt: Column) -> Column:
        precision = F.shiftright(attempt, 1)
        full_precision_text = F.printf(F.lit("%.17E"), number)
        truncated = _concat_parts(
            F.left(full_precision_text, F.instr(full_precision_text, ".") + precision),
            "E",
            F.substring_index(full_precision_text, "E", -1),
        )
        return F.when(
            attempt % 2 == 0, F.printf(_concat_parts("%.", precision, "E"), number)
        ).otherwise(truncated)

    candidates = F.transform(F.expr("sequence(2, 32)"), format_candidate)
    shortest = F.filter(
        candidates, lambda candidate: candidate.cast("double") == number
    )[0]
    has_no_exponent = (
        F.abs(number).between(1e-3, 1e7) | (number == 0) | ~is_finite(number)
    )
    return F.when(has_no_exponent, number.cast("string")).otherwise(
        F.regexp_replace(shortest, r"E\+?(-?)0*", "E$1")
    )


def _format_json_double(number: Column) -> Column:
    """Format a double for JSON. NaN and infinities become null because JSON can't represent them."""
    return F.when(is_finite(number), printed_double(number)).otherwise("null")


def _format_rollup_values(
    format_double: Callable[[Column], Column], separator: str
) -> dict[str, Column]:
    """Format each rollup column as a string. Lists are joined without enclosing brackets."""

    def format_column(column: str) -> Column:
        if column in LIST_COLUMNS:
            return F.array_join(F.transform(column, format_double), separator)
        return (
            F.col(column).cast("string")
            if column in INTEGER_COLUMNS
            else format_double(F.col(column))
        )

    return {column: format_column(column) for column in MESSAGE_KEY_TO_COLUMN.values()}


def _build_message(
    values: Mapping[str, Column],
    key_separator: str,
    item_separator: str,
    brackets: tuple[str, str],
) -> Column:
    parts: list[Column | str] = []
    for key, column in MESSAGE_KEY_TO_COLUMN.items():
        opening, closing = brackets if column in LIST_COLUMNS else ("", "")
        parts += [
            f'{item_separator if parts else "{"}"{key}"{key_separator}{opening}',
            values[column],
            closing,
        ]
    return _concat_parts(*parts, "}")


def build_json_message(values: Mapping[str, Column]) -> Column:
    """Build a JSON rollup message from preformatted values, keyed by rollup column."""
    return _build_message(values, ":", ",", ("[", "]"))


@cache
def json_message() -> Column:
    """Serialize a rollup as valid JSON: {"deviceId":7,"count":2,"temperatureList":[21.5,20.0],...}."""
    return build_json_message(_format_rollup_values(_format_json_double, ","))


@cache
def legacy_message() -> Column:
    """A rollup in the old form, which isn't JSON: {"deviceId" : 7, ..., "temperatureList" : List(21.5, 20.0), ...}."""
    return _build_message(
        _format_rollup_values(printed_double, ", "), " : ", ", ", ("List(", ")")
    )


@cache
def rollup_line() -> Column:
    """A rollup as one line: SensorAggregatedResult(7,2,List(21.5, 20.0),List(48.0, 47.5))."""
    values = _format_rollup_values(printed_double, ", ")
    device_id, count, temperatures, humidities = (
        values[column] for column in INTEGER_COLUMNS + LIST_COLUMNS
    )
    return _concat_parts(
        f"{LINE_PREFIX}(",
        device_id,
        ",",
        count,
        ",List(",
        temperatures,
        "),List(",
        humidities,
        "))",
    )


def format_sensor_message() -> Column:
    """An archived reading as a device sends it: {"timestamp":5,"deviceId":7,"temperature":21.5,"humidity":48.0}."""
    timestamp_field = F.coalesce(
        _concat_parts(
            '"timestamp":', F.unix_millis("reading_time").cast("string"), ","
        ),
        F.lit(""),
    )
    temperature = printed_double(F.col("temperature"))
    humidity = printed_double(F.col("humidity"))
    device_id = F.col("device_id").cast("string")
    return _concat_parts(
        "{",
        timestamp_field,
        '"deviceId":',
        device_id,
        ',"temperature":',
        temperature,
        ',"humidity":',
        humidity,
        "}",
    )


def format_word_count_line(word_column: str, count_column: str) -> Column:
    """Format a word and its count as one line, without escaping: (word,3)."""
    return _concat_parts(
        "(", F.col(word_column), ",", F.col(count_column).cast("string"), ")"
    )


def is_rollup_line(text: Column) -> Column:
    return text.rlike(_LINE_PATTERN)


def rollup_line_values(line: Column) -> dict[str, Column]:
    """Extract the raw string values from a well-formed rollup line, keyed by rollup column."""
    integer_fields = F.substring_index(F.substring_index(line, ",", 2), "(", -1)
    return {
        "device_id": F.substring_index(integer_fields, ",", 1),
        "reading_count": F.substring_index(integer_fields, ",", -1),
        "temperature_list": F.substring_index(F.substring_index(line, ")", 1), "(", -1),
        "humidity_list": F.substring_index(F.substring_index(line, ")", 2), "(", -1),
    }


def is_legacy_message(text: Column) -> Column:
    """Check that `text` fully matches the legacy message format, with each key exactly once, in any order."""

    def get_value_pattern(column: str) -> str:
        return (
            _INTEGER_PATTERN
            if column in INTEGER_COLUMNS
            else _LIST_PATTERN if column in LIST_COLUMNS else _DOUBLE_PATTERN
        )

    key_lookaheads = "".join(f'(?=.*?"{key}")' for key in MESSAGE_KEY_TO_COLUMN)
    entry_pattern = (
        "(?:"
        + "|".join(
            f'"{key}" : {get_value_pattern(column)}'
            for key, column in MESSAGE_KEY_TO_COLUMN.items()
        )
        + ")"
    )
    return text.rlike(
        rf"\A{key_lookaheads}\{{{entry_pattern}(?:, {entry_pattern}){{{len(MESSAGE_KEY_TO_COLUMN) - 1}}}\}}\z"
    )


def legacy_message_values(message: Column) -> dict[str, Column]:
    """Extract the raw string values from a well-formed legacy message, keyed by rollup column."""

    def extract_value(key: str, column: str) -> Column:
        value_pattern = r"List\(([^)]*+)" if column in LIST_COLUMNS else "([^,}]*+)"
        return F.regexp_extract(message, f'"{key}" : {value_pattern}', 1)

    return {
        column: extract_value(key, column)
        for key, column in MESSAGE_KEY_TO_COLUMN.items()
    }


def parse_json_message(message: Column) -> Column:
    """Parse a JSON rollup message into a struct of rollup columns."""

    def get_data_type(column: str) -> str:
        return (
            "bigint"
            if column in INTEGER_COLUMNS
            else "array<double>" if column in LIST_COLUMNS else "double"
        )

    json_schema = ", ".join(
        f"{key} {get_data_type(column)}"
        for key, column in MESSAGE_KEY_TO_COLUMN.items()
    )
    struct_fields = ", ".join(
        f"{column}: {get_data_type(column)}"
        for column in MESSAGE_KEY_TO_COLUMN.values()
    )
    return F.from_json(message, json_schema).cast(f"struct<{struct_fields}>")
