"""Ordered per-key computations that stay parallel under heavy key skew.

`Window.partitionBy(key)` sends all rows of a key to one task, and an unpartitioned window sends every
row to one task. This module instead range-partitions the rows, sorted by key and order, into slices of
similar size, using sampled boundaries. Window functions run within each slice. Only the few keys that
span a boundary need data from other slices, and they get it from one summary row per slice.

The boundaries affect only load balancing: any choice of boundaries gives the same result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from streamgauge.functions.values import with_pushdown_barrier
from streamgauge.session import get_shuffle_partitions

# Limits the boundaries embedded in the query plan and the broadcast summaries (two rows per slice).
MAX_SLICES = 16_384
SLICES_PER_PARTITION = 16
SAMPLES_PER_SLICE = 4
ROWS_PER_SAMPLE = 256


@dataclass(frozen=True)
class WindowScan:
    """A window expression decomposed into a within-slice part and a cross-slice part."""

    inside: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[str, WindowSpec], Column]
    combine: Callable[[str, str], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _running_total(
    within_slice: Callable[[WindowSpec], Column], summary: Column
) -> WindowScan:
    return WindowScan(
        within_slice,
        summary,
        lambda totals, window: F.sum(totals).over(_preceding_frame(window)),
        lambda local_total, carry: F.expr(f"{local_total} + coalesce({carry}, 0L)"),
    )


def running_count() -> WindowScan:
    """Return a scan for the row count per key, up to and including the current row."""
    return _running_total(
        lambda window: F.row_number().over(window).cast("bigint"), F.count("*")
    )


def running_sum(column: str) -> WindowScan:
    """Return a scan for the cumulative sum per key, including the current row."""
    return _running_total(
        lambda window: F.sum(column).over(_cumulative_frame(window)), F.sum(column)
    )


def _exclusive_scan(
    column: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[str, str], Column],
) -> WindowScan:
    def aggregate_preceding(value_column: str, window: WindowSpec) -> Column:
        return aggregate(value_column).over(_preceding_frame(window))

    return WindowScan(
        lambda window: aggregate_preceding(column, window),
        aggregate(column),
        aggregate_preceding,
        combine,
    )


def max_before(column: str) -> WindowScan:
    """Return a scan for the maximum over the key's preceding rows, or null if there are none."""
    return _exclusive_scan(column, F.max, F.greatest)


def min_before(column: str) -> WindowScan:
    """Return a scan for the minimum over the key's preceding rows, or null if there are none."""
    return _exclusive_scan(column, F.min, F.least)


def previous_value(column: str) -> WindowScan:
    """Return a scan for the value in the key's previous row. The column must not contain nulls."""
    return WindowScan(
        lambda window: F.lag(column).over(window),
        F.max_by(column, "_position"),
        lambda last_values, window: F.lag(last_values).over(window),
        F.coalesce,
    )


def aggregate_over_key(aggregate: Callable[[str], Column], column: str) -> WindowScan:
    """Return a scan that applies `F.sum`, `F.min` or `F.max` over all rows of the key."""

    def aggregate_all(value_column: str, window: WindowSpec) -> Column:
        return aggregate(value_column).over(_unbounded_frame(window))

    return WindowScan(
        lambda window: aggregate_all(column, window),
        aggregate(column),
        aggregate_all,
        lambda local, overall: F.coalesce(overall, local),
    )


def _search(boundaries: Column, num_boundaries: int) -> tuple[list[Column], Column]:
    """Build binary search steps that advance `_slice` to the number of boundaries at or before `_position`.

    Also returns a predicate for whether either adjacent boundary has the row's key. The boundaries are
    a literal in each expression because, as a column, they might be copied into every row.
    """

    def boundary_at(offset: int) -> Column:
        return F.get(boundaries, F.expr(f"_slice + {offset}"))

    def build_step(stride: int) -> Column:
        return F.when(
            boundary_at(stride - 1) <= F.col("_position"), F.expr(f"_slice + {stride}")
        ).otherwise(F.col("_slice"))

    steps = [
        build_step(1 << power) for power in reversed(range(num_boundaries.bit_length()))
    ]
    key_hash = F.col("_position._key")
    return steps, (boundary_at(-1)["_key"] == key_hash) | (
        boundary_at(0)["_key"] == key_hash
    )


class RangeSlices:
    """Range partitioning of rows sorted by `keys` and then by `order`, ascending.

    The constructor runs one Spark job to sample `df`. It needs only the key and order columns, so it
    can be an upstream DataFrame that is cheaper to compute than the one scanned later.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        rows_per_sample: int = ROWS_PER_SAMPLE,
    ):
        self.keys, self.order = list(keys), list(order)
        # Hashing keeps the boundaries small for any key type. Colliding keys just share slices.
        key_hash = F.xxhash64(*keys) if keys else F.lit(0)
        position = F.struct(key_hash.alias("_key"), *order)
        positions_df = df.select(position.alias("_position"))
        # Positions and boundaries must have identical types, or every comparison would cast the position again.
        position_type = positions_df.schema["_position"].dataType.simpleString()
        self._position = position.cast(position_type).alias("_position")
        num_slices = min(
            MAX_SLICES, SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        )
        # Keeping one row per hash bucket bounds the sample size without counting the rows first.
        sample_df = (
            positions_df.selectExpr("_position", "xxhash64(_position) AS hash")
            .filter(f"pmod(hash, {rows_per_sample}) = 0")
            .groupBy(F.expr(f"pmod(hash >> 32, {num_slices * SAMPLES_PER_SLICE})"))
            .agg(F.min_by("_position", "hash").alias("_position"))
        )
        every_nth_sample = (
            f"(cut, i) -> i % {SAMPLES_PER_SLICE} = {SAMPLES_PER_SLICE - 1}"
        )
        boundaries_df = sample_df.selectExpr(
            f"filter(sort_array(collect_list(_position)), {every_nth_sample}) AS cuts"
        )
        self.cut_count, boundaries_json = boundaries_df.selectExpr(
            "size(cuts)", "to_json(cuts)"
        ).collect()[0]
        self._search, self._is_cut = _search(
            F.from_json(F.lit(boundaries_json), f"array<{position_type}>"),
            self.cut_count,
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add `_position`, `_slice` and `_is_cut`, which is true if a slice boundary falls within the row's key."""
        labelled_df = df.select("*", self._position, F.lit(0).alias("_slice"))
        for step in self._search:
            labelled_df = labelled_df.withColumn("_slice", step)
        return labelled_df.select(
            *df.columns,
            "_position",
            with_pushdown_barrier(_slice=F.col("_slice"), _is_cut=self._is_cut),
        )

    def scan(
        self,
        df: DataFrame,
        summarize_from: DataFrame | None = None,
        **scans: WindowScan,
    ) -> DataFrame:
        """Add one column per scan to `df`, shuffling its rows only once.

        Slice summaries are computed in a second pass over `df`. Pass `summarize_from` to use a cheaper
        DataFrame that yields the same summaries.
        """
        group_columns = [*self.keys, "_slice"]
        labelled_df = self.label(df)
        slice_window = Window.partitionBy(*group_columns).orderBy(*self.order)
        local_df = labelled_df.withColumns(
            {f"_own_{name}": scan.inside(slice_window) for name, scan in scans.items()}
        )
        if not self.cut_count:
            return local_df.select(
                *df.columns, *(F.col(f"_own_{name}").alias(name) for name in scans)
            )

        split_keys_df = (
            labelled_df if summarize_from is None else self.label(summarize_from)
        ).filter("_is_cut")
        summaries_df = split_keys_df.groupBy(*group_columns).agg(
            *(scan.summary.alias(name) for name, scan in scans.items())
        )
        # Without keys, all summaries form one group of at most MAX_SLICES rows. Partitioning by an
        # always-true expression avoids Spark's warning about unpartitioned windows.
        cross_slice_window = Window.partitionBy(
            *self.keys or [F.expr("_slice >= 0")]
        ).orderBy("_slice")
        carry_df = summaries_df.select(
            *(F.col(column).alias(f"_of_{column}") for column in group_columns),
            *(
                scan.across(name, cross_slice_window).alias(f"_carried_{name}")
                for name, scan in scans.items()
            ),
        )

        # The slice number is the only equi-join key; the CASE picks between its two summaries. Unless the key is a single
        # integer, the driver allocates a memory page of up to 64 MB for these few rows in every streaming micro-batch.
        keys_match = " AND ".join(f"{key} <=> _of_{key}" for key in self.keys) or "true"
        join_condition = F.expr(
            f"_slice = _of__slice AND CASE WHEN _is_cut THEN {keys_match} END"
        )
        result_columns = (
            scan.combine(f"_own_{name}", f"_carried_{name}").alias(name)
            for name, scan in scans.items()
        )
        return local_df.join(F.broadcast(carry_df), join_condition, "left").select(
            *df.columns, *result_columns
        )

    def runs(
        self,
        df: DataFrame,
        links: Mapping[str, str],
        totals: Mapping[str, str],
        keep: str = "true",
    ) -> DataFrame:
        """Merge each key's consecutive rows into maximal runs (gaps and islands), returning one row per run.

        `links` maps columns of the current row to columns of the previous row; a row continues the run if
        every pair is equal. A run takes the order columns and the keys of `links` from its first row, and
        the remaining link columns from its last. `totals` maps each other column to `sum`, `min` or `max`,
        and `keep` is a SQL predicate that filters the completed runs.
        """
        first_row_columns = list(dict.fromkeys([*self.order, *links]))
        last_row_columns = [
            column for column in links.values() if column not in first_row_columns
        ]

        def merge_runs(
            input_df: DataFrame,
            group_columns: list[str],
            can_continue: str,
            extra_aggregates: list[str],
        ) -> DataFrame:
            window = f"PARTITION BY {', '.join(group_columns)} ORDER BY {', '.join(self.order)}"
            links_match = " AND ".join(
                f"{current} = lag({previous}) OVER ({window})"
                for current, previous in links.items()
            )
            numbered_df = input_df.selectExpr(
                "*", f"NOT coalesce({can_continue} AND {links_match}, false) AS _opens"
            ).selectExpr(
                "*",
                f"count_if(_opens) OVER ({window} ROWS UNBOUNDED PRECEDING) AS _run",
                f"lead(_opens) OVER ({window}) AS _next_opens",
            )
            aggregates = [
                *(
                    f"max(if(_opens, {column}, NULL)) AS {column}"
                    for column in first_row_columns
                ),
                *(
                    f"max(if(coalesce(_next_opens, true), {column}, NULL)) AS {column}"
                    for column in last_row_columns
                ),
                *(
                    f"{aggregate}({column}) AS {column}"
                    for column, aggregate in totals.items()
                ),
                *extra_aggregates,
            ]
            return numbered_df.groupBy(*group_columns, "_run").agg(
                *map(F.expr, aggregates)
            )

        local_runs_df = merge_runs(
            self.label(df),
            [*self.keys, "_slice"],
            "true",
            ["max(_next_opens IS NULL) AS _is_last"],
        )
        # Only the first and last run of a slice can extend across a boundary. They go into one group
        # per key, while the completed runs between them stay partitioned by slice.
        regrouped_df = (
            local_runs_df.withColumns(
                {
                    "_is_first": F.expr("_run = 1"),
                    "_group": F.expr("if(_run = 1 OR _is_last, -1, _slice)"),
                }
            )
            .filter(f"_group = -1 OR ({keep})")
            .drop("_run")
        )
        return (
            merge_runs(regrouped_df, [*self.keys, "_group"], "_is_first", [])
            .filter(keep)
            .drop("_group", "_run")
        )
