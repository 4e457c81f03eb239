"""UTF-8 decoding and word tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(raw_bytes: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(raw_bytes.cast("string"))


def words(text: Column) -> Column:
    """Split `text` into words on the space character (U+0020) only.

    Leading and interior empty tokens are kept and trailing ones are dropped. An empty string yields
    one empty token, while null or all-space text yields an empty array.
    """
    trimmed = F.rtrim(text)
    return F.when((text == "") | (trimmed != ""), F.split(trimmed, " ")).otherwise(
        F.array().cast("array<string>")
    )
