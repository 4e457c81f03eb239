"""Strict JSON parsing and lenient field extraction.

A *token* is the JSON text of one field, such as `21.5`, `"21.5"` or `null`. It is SQL NULL only if
the field is absent, a distinction that a typed `from_json` would lose.

Spark's parser rejects values nested about 1,000 levels deep, keys longer than 50,000 characters and
inputs of many megabytes. Such messages are treated as malformed.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_ESCAPED_WHITESPACE_PATTERN = r"(?: |\\[tnr])*+"
_NUMERIC_STRING_PATTERN = rf'\A"{_ESCAPED_WHITESPACE_PATTERN}([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?){_ESCAPED_WHITESPACE_PATTERN}"\z'

_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# The parser preserves short decimals exactly. Any other number would lose its precision, sign or type.
_SHORT_DECIMAL_PATTERN = r"(?!-0\.)-?\d{1,19}+(?:\.\d{1,18}+)?+(?![\d.eE])"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_LOSSY_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|{_STRING_PATTERN}|{_SHORT_DECIMAL_PATTERN})*+)({_NUMBER_PATTERN})(?=[ \t\r\n]*+(?:[,\]}}]|\z))'
_SENTINEL_HEX_DIGITS = 32


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark exposes this only as a session config."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _compute_sentinel(text: Column) -> Column:
    """Return 128 bits of the SHA-256 of `text`, a sentinel that even crafted or escaped input can't contain."""
    return F.left(F.sha2(text.cast("binary"), 256), F.lit(_SENTINEL_HEX_DIGITS))


def _extract_sentinel(parsed: Column) -> Column:
    return F.try_variant_get(parsed, "$[1]", "string")


def parse(text: Column) -> Column:
    """Parse `text` into a variant for `is_strict_json` and `get_field_token`.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is wrapped
    in an array and followed by a sentinel, which must parse as the second element. Numbers that
    the parser would alter are preserved as strings prefixed with the sentinel.
    """
    sentinel = _compute_sentinel(text)
    escaped_text = F.regexp_replace(
        text, _NEXT_LOSSY_NUMBER_PATTERN, F.concat(F.lit('$1"'), sentinel, F.lit('$2"'))
    )
    return F.try_parse_json(
        F.concat(F.lit("["), escaped_text, F.lit(',"'), sentinel, F.lit('"]'))
    )


def is_strict_json(text: Column, parsed: Column) -> Column:
    """Check that `text`, the source of `parsed`, is exactly one JSON value in valid UTF-8. False for null."""
    return (
        text.isNotNull()
        & F.is_valid_utf8(text)
        & _extract_sentinel(parsed).eqNullSafe(_compute_sentinel(text))
    )


def is_json_object(text: Column) -> Column:
    """Check whether the JSON in `text` is an object."""
    return text.rlike(r"\A[ \t\r\n]*+\{")


def get_field_token(parsed: Column, name: Column | str) -> Column:
    """Return the token for a top-level key. The key is case-sensitive and must contain only letters."""
    path = f"$[0].{name}" if isinstance(name, str) else F.concat(F.lit("$[0]."), name)
    token = F.to_json(F.try_variant_get(parsed, path, "variant"))
    has_sentinel_prefix = token.startswith(
        F.concat(F.lit('"'), _extract_sentinel(parsed))
    )
    return F.when(
        has_sentinel_prefix,
        F.substr(F.btrim(token, F.lit('"')), F.lit(_SENTINEL_HEX_DIGITS + 1)),
    ).otherwise(token)


def _is_number(token: Column) -> Column:
    """Check whether a token is a number. Only numbers start with a digit or a minus sign."""
    return (token >= "-") & (token < ":")


def extract_number_text(token: Column) -> Column:
    """Return the decimal text of a number or numeric string token, or null for any other token."""
    unquoted = F.when(
        token.rlike(_NUMERIC_STRING_PATTERN),
        F.regexp_extract(token, _NUMERIC_STRING_PATTERN, 1),
    )
    return F.when(_is_number(token), token).otherwise(unquoted)


def coerce_number_text(token: Column) -> Column:
    """Like `extract_number_text`, but coerce `true` to 1 and other non-numeric values to 0. Null only for an absent field."""
    return F.coalesce(
        extract_number_text(token), (token == "true").cast("int").cast("string")
    )


def _extract_integer_part(number: Column) -> Column:
    """Return the sign and integer digits of `number` after applying its exponent."""
    mantissa, exponent = (
        F.substring_index(F.translate(number, "e", "E"), "E", side) for side in (1, -1)
    )
    digits = F.translate(mantissa, ".", "")
    decimal_position = F.length(
        F.substring_index(mantissa, ".", 1)
    ) + exponent.try_cast("int").cast("bigint")
    # Cap the padding at 20 zeros, which is enough for any nonzero value to overflow 64 bits.
    return F.rpad(
        digits,
        F.greatest(F.least(decimal_position, F.length(digits) + 20), F.lit(0)).cast(
            "int"
        ),
        "0",
    )


def to_long(number: Column) -> Column:
    """Convert a decimal string to a long, truncating toward zero. Keeps full 64-bit precision; overflow returns 0."""
    has_exponent = number.contains("E") | number.contains("e")
    integer_part = F.when(has_exponent, _extract_integer_part(number)).otherwise(
        F.substring_index(number, ".", 1)
    )
    return F.when(
        number.isNotNull(), F.coalesce(integer_part.try_cast("bigint"), F.lit(0))
    )


def json_kind(token: Column) -> Column:
    """Classify a token by JSON type, distinguishing numeric strings from other strings."""
    return (
        F.when(token.isNull(), "absent")
        .when(_is_number(token), "number")
        .when(token == "null", "null")
        .when(token.isin("true", "false"), "boolean")
        .when(token.startswith("["), "array")
        .when(token.startswith("{"), "object")
        .when(token.rlike(_NUMERIC_STRING_PATTERN), "numeric_string")
        .otherwise("other_string")
    )
