"""Column expression helpers for numbers and arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(*columns: Column | str) -> Column:
    """Check that none of the columns is NaN or infinite. Relies on Spark ordering NaN above infinity."""
    first_is_finite = F.abs(columns[0]) < float("inf")
    return first_is_finite & is_finite(*columns[1:]) if columns[1:] else first_is_finite


def list_sum(array_col: Column | str) -> Column:
    """Sum an array from left to right, so the floating-point result is deterministic."""
    return F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + x)


def lower_median(array_col: Column) -> Column:
    """Return the median of an array, taking the lower middle value if its length is even."""
    return F.get(F.sort_array(array_col), F.shiftright(F.size(array_col) - 1, 1))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), body)[0]


def with_pushdown_barrier(**columns: Column) -> Column:
    """Project the named `columns` so that downstream filters reuse the results instead of recomputing them.

    Spark pushes a filter through a projection by inlining the projected expressions into it. It can't
    do that through a generator, and this one yields exactly one output row per input row.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )
