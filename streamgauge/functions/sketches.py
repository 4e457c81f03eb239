"""Theta sketches for distinct counts, aggregated in two stages so no single task merges all of a group's partial sketches.

Rows are first grouped by key and hash bucket (`assign_bucket`), then the few small sketches per key are unioned.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 entries per merged sketch: small counts are exact, and large ones have a standard error under 1%.
SKETCH_BITS = 14
_BUCKET_BITS = 5


def assign_bucket(value: Column | str) -> Column:
    """Hash `value` into the grouping column `bucket`. Equal values share a bucket, so the sketch depends only on the distinct values."""
    return F.pmod(F.hash(value), F.lit(1 << _BUCKET_BITS)).alias("bucket")


def build_bucket_sketch(value: Column | str) -> Column:
    """Aggregate one bucket's values into a partial sketch."""
    return F.theta_sketch_agg(value, SKETCH_BITS - _BUCKET_BITS)


def union(sketch: Column | str) -> Column:
    """Merge a group's sketches into one."""
    return F.theta_union_agg(sketch, SKETCH_BITS)
