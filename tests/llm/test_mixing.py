import random
from collections import defaultdict
from dataclasses import replace

import pytest

from streamgauge.llm.mixing import MixtureConfig, allocate_leaf_budgets, build_mixture
from tests.llm.building import documents, with_conflicting_columns

TWO_LEVELS = ("lang", "source")


def collect_budgets(
    spark, token_counts: dict[tuple, int], config: MixtureConfig
) -> dict[tuple, int]:
    leaves_df = spark.createDataFrame(
        [(list(path), n) for path, n in token_counts.items()],
        "path ARRAY<STRING>, tokens BIGINT",
    )
    return {
        tuple(row.path): row.budget
        for row in allocate_leaf_budgets(leaves_df, config).collect()
    }


def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark):
    token_counts = {
        ("web", "en", "a"): 10,
        ("web", "en", "b"): 999,
        ("web", "de", "a"): 999,
    }
    token_counts |= {
        ("books", "en", "c"): 20,
        ("books", "de", "c"): 30,
        ("news", None, None): 999,
        ("spam", "en", "d"): 999,
    }
    config = MixtureConfig(
        {("web",): 2, ("spam",): 0, ("*", "en"): 3}, tokens=1_000, max_epochs=2
    )
    # Books can supply only 100 of their 250 tokens, so web and news split 900. In web/en, b covers a's shortfall.
    assert list(
        map(collect_budgets(spark, token_counts, config).get, token_counts)
    ) == [20, 430, 150, 40, 60, 300, 0]


def test_budgets_are_integers_and_sum_to_total(spark):
    token_counts = {("en", str(n)): 100 for n in range(7)}
    budgets = collect_budgets(
        spark, token_counts, MixtureConfig(tokens=100, levels=TWO_LEVELS)
    )
    assert sum(budgets.values()) == 100 and set(budgets.values()) == {14, 15}
    assert collect_budgets(
        spark, token_counts, MixtureConfig(share=9.0, max_epochs=3, levels=TWO_LEVELS)
    ) == dict.fromkeys(token_counts, 300)


def reference_budgets(
    capacities: dict[tuple, int], weights: dict, budget: float, node: tuple = ()
) -> dict[tuple, float]:
    """Recursively split `budget` by weight under `node`, capping children at capacity and redistributing the excess."""
    if node in capacities:
        return {node: budget}
    child_capacities, allocated = defaultdict(int), {}
    for leaf, capacity in capacities.items():
        if leaf[: len(node)] == node:
            child_capacities[leaf[: len(node) + 1]] += capacity
    while child_capacities:
        rate = (budget - sum(allocated.values())) / sum(
            map(weights.get, child_capacities)
        )
        capped = [
            child
            for child in child_capacities
            if child_capacities[child] <= rate * weights[child]
        ]
        allocated |= {
            child: min(child_capacities.pop(child), rate * weights[child])
            for child in capped or list(child_capacities)
        }
    subtree_budgets = (
        reference_budgets(capacities, weights, share, child)
        for child, share in allocated.items()
    )
    return {leaf: share for shares in subtree_budgets for leaf, share in shares.items()}


@pytest.mark.parametrize("share", [0.4, 1.6])
def test_budgets_match_recursive_reference_on_random_trees(spark, share):
    rng = random.Random(share)
    token_counts = {
        tuple(rng.choices("abc", k=3)): int(10 ** rng.uniform(2, 6)) for _ in range(25)
    }
    weights = {
        leaf[:depth]: rng.uniform(0.1, 5)
        for leaf in token_counts
        for depth in (1, 2, 3)
    }
    expected = reference_budgets(
        {leaf: 2 * n for leaf, n in token_counts.items()},
        weights,
        round(share * sum(token_counts.values())),
    )
    # Each of the three levels rounds to whole tokens.
    assert collect_budgets(
        spark, token_counts, MixtureConfig(weights, share=share, max_epochs=2)
    ) == pytest.approx(expected, abs=3)


def test_selects_shortest_epoch_ordered_prefix_covering_each_leaf_budget(spark):
    rng = random.Random(0)
    rows = [
        (n, "word " * rng.randint(1, 30), "en", "hot" if n % 10 else "rare")
        for n in range(9_000)
    ]
    docs_df = documents(spark, rows)
    config = MixtureConfig(tokens=50_000, max_epochs=3, seed=5, levels=TWO_LEVELS)
    all_epoch_rows = build_mixture(docs_df, replace(config, tokens=10**9)).collect()
    assert len(all_epoch_rows) == 3 * len(rows)
    expected = set()
    tokens_by_source = defaultdict(int)
    for row in sorted(all_epoch_rows, key=lambda row: (row.epoch, row.draw)):
        if tokens_by_source[row.source] < 25_000:
            tokens_by_source[row.source] += row.n_tokens
            expected.add(row)
    mixture_df = build_mixture(docs_df.repartition(7), config)
    assert sorted(mixture_df.collect()) == sorted(expected)
    assert {(row.source, row.epoch) for row in expected} == {
        ("hot", 0),
        ("rare", 0),
        ("rare", 1),
    }
    assert "Python" not in mixture_df._jdf.queryExecution().executedPlan().toString()


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "en", "a"),
        (2, " \n", "en", "a"),
        (3, "x " * 500_000, None, None),
        (None, "a b", "en", None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (4, "a", "de", "a"), (4, "a", "de", "a")])
    )
    result = (
        build_mixture(docs_df, MixtureConfig(levels=TWO_LEVELS))
        .select("doc_id", "n_tokens", "epoch", "leaf")
        .collect()
    )
    assert sorted(map(tuple, result), key=repr) == [
        (3, 500_000, 0, "extra"),
        *[(4, 1, 0, "extra")] * 2,
        (None, 2, 0, "extra"),
    ]
    assert (
        build_mixture(documents(spark, []), MixtureConfig(levels=TWO_LEVELS)).collect()
        == []
    )


def test_uses_precomputed_token_counts_and_keeps_tied_draws(spark):
    docs_df = documents(
        spark, [(1, "abcde", "en", "a"), (1, "abcde", "en", "a"), (2, None, "en", "a")]
    )
    assert (
        build_mixture(docs_df, MixtureConfig(tokens=1, levels=TWO_LEVELS), "n_chars")
        .select("doc_id", "n_tokens")
        .collect()
        == [(1, 5)] * 2
    )


def test_rejects_invalid_mixture_configs():
    for kwargs in (
        {"weights": {("web",): -1}},
        {"weights": {"web": 1}},
        {"share": float("nan")},
    ):
        with pytest.raises(ValueError):
            MixtureConfig(**kwargs)
