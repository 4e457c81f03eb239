"""Helpers for preserving input columns through an operator, regardless of their names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamgauge.llm.batches import sanitize_text

# Key columns added by `pack_with_key`. Sorting by them ascending orders documents by id, nulls last.
KEY_COLUMNS = ("id_key", "text_key")

_MAX_LONG = (1 << 63) - 1


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` to `df` as columns, replacing existing columns of the same name.

    The fields are expanded with a generator so that filtering on them doesn't evaluate `struct_col` twice.
    """
    fields = F.inline(F.array(struct_col))
    return df.select(*_columns_except(df, df.select(fields).columns), fields)


def pack_with_key(docs: DataFrame) -> DataFrame:
    """Pack each document into a `row` struct and add `KEY_COLUMNS`, derived from its id and text hash."""
    return docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_LONG)).alias("id_key"),
        F.hash(sanitize_text("text")).alias("text_key"),
    )


def decode_id_key(id_key: Column) -> Column:
    """Convert an `id_key` back to a document id, mapping the sentinel value to null."""
    return F.nullif(id_key, F.lit(_MAX_LONG))


def unpack_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Expand the `row` struct into columns and append `extra_columns`, replacing fields of the same name."""
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in field_names),
        *(value.alias(name) for name, value in extra_columns.items()),
    )


def deduplicate_by_key(docs: DataFrame) -> DataFrame:
    """Deterministically keep one `pack_with_key` row per key. Duplicates are dropped before the shuffle."""
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    row_number = F.row_number().over(
        Window.partitionBy(*KEY_COLUMNS).orderBy(tiebreaker)
    )
    return docs.withColumn("place", row_number).filter("place = 1").drop("place")


def _columns_except(df: DataFrame, excluded_names: list[str]) -> list[Column]:
    return [
        F.col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() not in excluded_names
    ]
