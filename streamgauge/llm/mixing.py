"""Weighted corpus sampling over a hierarchy of domains, languages and sources.

A token budget is allocated from the root down to the leaves, and each leaf fills its budget from seeded random
permutations of its documents. Everything is a DataFrame operation, and document text is never shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamgauge.llm.rows import KEY_COLUMNS, pack_with_key, unpack_rows
from streamgauge.operators.lookup import lookup_join
from streamgauge.storage.scratch import materialize

# Each leaf's documents are bucketed into 2**_SLICE_BITS slices by the top bits of their shuffle keys.
_SLICE_BITS = 12


@dataclass(frozen=True)
class MixtureConfig:
    """Target weights and token budget for a mixture.

    `levels` lists the columns that define the hierarchy, top level first. `weights` sets each node's weight
    relative to its siblings. Its keys are paths such as `("web", "en")`, where `"*"` is a wildcard; if several
    paths match, the last one wins. The default weight is 1, and a weight of 0 excludes the whole subtree.

    The budget is `tokens` if set, otherwise the fraction `share` of the corpus. No document is used more than
    `max_epochs` times.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0
    levels: Sequence[str] = ("domain", "lang", "source")

    def __post_init__(self):
        if not all(
            value >= 0
            for value in (
                *self.weights.values(),
                self.tokens or 0,
                self.share,
                self.max_epochs,
            )
        ):
            raise ValueError("weights, budget and epochs can't be negative")
        if not all(
            isinstance(path, tuple) and 0 < len(path) <= len(self.levels)
            for path in self.weights
        ):
            raise ValueError(
                f"weights are keyed by tuples of 1 to {len(self.levels)} names"
            )

    def weight_at(self, depth: int) -> Column:
        """Return the weight of the node at the one-based `depth` along the `path` array column."""
        weight = F.lit(1.0)
        for path, value in self.weights.items():
            if len(path) == depth:
                is_match = F.lit(True)
                for level, name in enumerate(path):
                    is_match &= (
                        F.lit(True)
                        if name == "*"
                        else F.col("path")[level].eqNullSafe(name)
                    )
                weight = F.when(is_match, float(value)).otherwise(weight)
        return weight


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace. Used as a fallback when token counts are unavailable."""
    return F.regexp_count(text, F.lit(r"\S+"))


def allocate_leaf_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add a `budget` column to `leaves` (`path`, `tokens`) with the integer token count allocated to each leaf.

    A node's capacity is the total capacity of its leaves. Its budget is split among its children by weight, and
    any shortfall is redistributed to the child's siblings, also by weight. A shortfall therefore spills over to
    an ancestor's siblings only when the whole subtree is exhausted. The budgets sum to the configured budget,
    capped at the total capacity.
    """
    depths = range(1, len(config.levels) + 1)
    is_included = F.least(F.lit(1.0), *map(config.weight_at, depths)) > 0
    capacity = F.when(is_included, F.col("tokens") * config.max_epochs).otherwise(0)

    def aggregate_to_depth(depth: int) -> DataFrame:
        prefixes_df = leaves.select(
            F.slice("path", 1, depth).alias("path"),
            capacity.alias("capacity"),
            "tokens",
        )
        return prefixes_df.groupBy("path").agg(
            F.sum("capacity").alias("capacity"), F.sum("tokens").alias("tokens")
        )

    target_tokens = (
        F.round(F.col("tokens") * config.share)
        if config.tokens is None
        else F.lit(config.tokens)
    )
    budgets_df = aggregate_to_depth(0).select(
        "path", F.least(target_tokens.cast("bigint"), "capacity").alias("budget")
    )
    for depth in depths:
        children_df = aggregate_to_depth(depth).filter("capacity > 0")
        children_df = children_df.withColumns(
            {"weight": config.weight_at(depth), "parent": F.slice("path", 1, depth - 1)}
        )
        budgets_df = _split_parent_budget(
            children_df.join(budgets_df.withColumnRenamed("path", "parent"), "parent")
        )
    return leaves.join(budgets_df, "path", "left").fillna({"budget": 0})


def _split_parent_budget(children: DataFrame) -> DataFrame:
    """Divide each parent's `budget` among its children by water-filling.

    Children are ordered by capacity / weight, the order in which they saturate. Assuming that a prefix of them
    is saturated gives a candidate rate (tokens per unit of weight) for the rest; the true rate is the largest.
    """
    parent_window = Window.partitionBy("parent")
    asc_window = parent_window.orderBy(F.col("capacity") / F.col("weight"), "path")
    cumulative_window = asc_window.rowsBetween(Window.unboundedPreceding, 0)
    desc_window = parent_window.orderBy(
        F.desc(F.col("capacity") / F.col("weight")), F.desc("path")
    )
    remaining_budget = (
        F.col("budget") - F.sum("capacity").over(cumulative_window) + F.col("capacity")
    )
    remaining_weight = F.sum("weight").over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    rates_df = children.withColumn("rate", remaining_budget / remaining_weight)
    shares_df = rates_df.withColumn(
        "share",
        F.least("capacity", F.max("rate").over(parent_window) * F.col("weight")),
    )
    # Rounding the running total keeps the sum exact.
    totals_df = shares_df.withColumn(
        "total", F.round(F.sum("share").over(cumulative_window)).cast("bigint")
    )
    rounded_share = F.col("total") - F.lag("total", 1, 0).over(asc_window)
    return totals_df.select("path", F.least(rounded_share, "capacity").alias("budget"))


def _compute_shuffle_key(seed: int, epoch: Column) -> Column:
    """Return the seeded hash that determines a document's sort order within an epoch."""
    return F.xxhash64(F.lit(seed), epoch.cast("bigint"), *KEY_COLUMNS)


def _find_token_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find each leaf's `order_col` value at which cumulative `tokens` reach `needed`, and the tokens needed from it."""
    sums_df = df.groupBy("leaf", "documents", "needed", order_col).agg(
        F.sum("tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - F.col("tokens")
    cutoffs_df = sums_df.withColumn(
        "needed", F.col("needed") - preceding_tokens
    ).filter("needed > 0 AND needed <= tokens")
    return cutoffs_df.select("leaf", "documents", "needed", order_col)


def _compute_sampling_plan(token_counts: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each leaf's number of `full_epochs` and `last_draw`, the inclusive cutoff of its final partial epoch.

    Tokens are first aggregated by slice of the shuffle key, so only the slice containing the cutoff is
    sorted, regardless of the size of the leaf.
    """
    leaves_df = materialize(
        token_counts.groupBy("leaf", "path").agg(
            F.sum("tokens").alias("tokens"), F.count("*").alias("documents")
        )
    )
    budgets_df = materialize(
        allocate_leaf_budgets(leaves_df, config).selectExpr(
            "leaf",
            "documents",
            "budget DIV tokens AS full_epochs",
            "budget % tokens AS needed",
        )
    )
    shuffle_key = _compute_shuffle_key(config.seed, F.col("full_epochs"))
    keyed_df = (
        lookup_join(
            token_counts.drop("path"), budgets_df, "leaf", "documents", KEY_COLUMNS
        )
        .filter("needed > 0")
        .withColumn("draw", shuffle_key)
    )
    keyed_df = keyed_df.withColumn("slice", F.shiftright("draw", 64 - _SLICE_BITS))
    slice_cutoffs_df = materialize(
        _find_token_cutoff(keyed_df, "slice").withColumnRenamed("slice", "last_slice")
    )
    candidates_df = lookup_join(
        keyed_df.drop("documents", "needed"),
        slice_cutoffs_df,
        "leaf",
        "documents",
        KEY_COLUMNS,
    )
    key_cutoffs_df = _find_token_cutoff(
        candidates_df.filter("slice = last_slice"), "draw"
    ).selectExpr("leaf", "draw AS last_draw")
    return materialize(budgets_df.drop("needed").join(key_cutoffs_df, "leaf", "left"))


def build_mixture(
    docs: DataFrame, config: MixtureConfig, tokens: str | None = None
) -> DataFrame:
    """Sample `docs`, returning one row per use of a document with its zero-based `epoch`, `n_tokens` and `draw`.

    Each leaf's documents form a sequence of epochs, each sorted by `draw`, a hash of the seed, the epoch,
    `doc_id` and `text`. A leaf contributes the shortest prefix of whole documents that covers its budget, so it
    overshoots by less than one document, and a larger budget yields a superset of a smaller one.
    `tokens` names a column of token counts; by default the word count of `text` is used.

    Null is treated as a regular value at every level. Documents with a null or non-positive count, such as
    those with null or empty text, are never sampled. Rows with the same id and text have the same `draw` and
    are sampled together. Empty input yields empty output. Existing columns with the same names as the output
    columns are overwritten.
    """
    row = F.col("row")
    path = F.array(*(row[level].cast("string") for level in config.levels))
    token_count = word_count(row["text"]) if tokens is None else row[tokens]
    # Emit the count through explode so that filter pushdown doesn't evaluate it twice.
    packed_df = (
        pack_with_key(docs)
        .select("*", F.explode(F.array(token_count.cast("bigint"))).alias("tokens"))
        .filter("tokens > 0")
    )
    packed_df = packed_df.withColumns(
        {"path": path, "leaf": F.xxhash64(F.to_json(path))}
    )

    plan_df = _compute_sampling_plan(materialize(packed_df.drop("row")), config)
    in_partial_epoch = F.coalesce(
        _compute_shuffle_key(config.seed, F.col("full_epochs")) <= F.col("last_draw"),
        F.lit(False),
    )
    num_epochs = F.col("full_epochs") + in_partial_epoch.cast("int")
    sampled_df = lookup_join(
        packed_df, plan_df, "leaf", "documents", KEY_COLUMNS
    ).filter(num_epochs > 0)
    sampled_df = sampled_df.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), num_epochs.cast("int") - 1))
    )
    return unpack_rows(
        sampled_df,
        epoch=F.col("epoch"),
        n_tokens=F.col("tokens"),
        draw=_compute_shuffle_key(config.seed, F.col("epoch")),
    )
