"""Many-to-one lookup joins that tolerate heavily skewed join keys."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup table rows hold only a few numbers, so this keeps a broadcast under about 100 MB.
MAX_BROADCAST_ROWS = 1_000_000
# A key is salted if it has over 1/NUM_WEIGHT_SHARES of the rows, so this also bounds the number of hot keys.
NUM_WEIGHT_SHARES = 16_384

_JoinType = Literal["inner", "left"]


def lookup_join(
    df: DataFrame, table: DataFrame, key: str, weight: str, spread_by: Sequence[str]
) -> DataFrame:
    """Inner join `df` with `table`, which must have at most one row per `key` and should be cheap to re-read.

    Uses a broadcast join if the table is small, and `salted_join` otherwise.
    """
    if table.count() <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(table), key)
    return salted_join(df, table, [key], weight, spread_by)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    weight: str,
    spread_by: Sequence[str],
    how: _JoinType = "inner",
) -> DataFrame:
    """Join like `lookup_join`, for a table that grows with the data. Only the list of hot keys is broadcast.

    Rows of a hot key are salted with a hash of the `spread_by` columns, and its table row is replicated per salt.
    The table's `weight` column estimates each key's row count and affects only load balancing. A left join
    keeps rows whose key isn't in the table, but doesn't salt them.
    """
    total_weight = table.agg(F.sum(weight)).first()[0] or 1
    num_salts = F.greatest(
        F.least(
            F.ceil(F.col(weight) / total_weight * NUM_WEIGHT_SHARES), F.ceil(weight)
        ),
        F.lit(1),
    )
    hot_keys_df = table.select(*keys, num_salts.alias("_parts")).filter("_parts > 1")
    salted_df = df.join(F.broadcast(hot_keys_df), list(keys), "left").withColumn(
        "_part", F.pmod(F.xxhash64(*spread_by), F.coalesce("_parts", F.lit(1)))
    )
    replicated_df = table.withColumn(
        "_part", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_part"], how).drop("_parts", "_part")
