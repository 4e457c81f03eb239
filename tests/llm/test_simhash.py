import itertools
import random
import re
from collections.abc import Iterable

import pytest
import xxhash

from streamgauge.llm import queries, simhash
from streamgauge.llm.components import (
    _large_star,
    _with_min_neighbour,
    connected_components,
)
from tests.llm.building import (
    CONFLICTING_COLUMNS,
    generate_text,
    count_rows_per_task,
    make_texts_df,
    disable_join_optimizations,
    with_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(component) for node, component in components.items()}


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def flip_bits(value: int, bits: Iterable[int]) -> int:
    return ((value ^ sum(1 << bit for bit in bits)) + 2**63) % 2**64 - 2**63


def reference_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    edges = (
        pair
        for pair in itertools.combinations(fingerprints, 2)
        if hamming_distance(*map(fingerprints.get, pair)) <= 4
    )
    components = reference_connected_components(fingerprints, edges)
    return sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id, _ in rows
    )


def test_groups_match_brute_force_on_edge_case_rows(spark):
    original = generate_text(1, 3_000)
    edge_case_texts = [
        None,
        "",
        " \t\v\f",
        "One",
        "ONE",
        "É two",
        "é two",
        "a b c d e",
        "a\u00a0b c d e",
        "a b c d " * 70_000,
    ]
    rows = [
        *enumerate(
            [
                *edge_case_texts,
                original,
                original + " more",
                "less " + original,
                generate_text(2),
            ]
        ),
        (3, "One"),
    ]
    actual = sorted(
        simhash.find_near_duplicate_groups(
            with_conflicting_columns(make_texts_df(spark, rows))
        ).collect()
    )
    assert actual == reference_groups(rows)
    assert [row.component_id for row in actual] == [
        0,
        0,
        0,
        3,
        3,
        3,
        5,
        6,
        7,
        8,
        9,
        10,
        10,
        10,
        13,
    ]


def test_groups_match_brute_force_on_sample_data(spark, sample_data):
    rows = (
        spark.read.parquet(f"{sample_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(
        queries.simhash_groups(spark, sample_data).collect()
    ) == reference_groups(rows)


@pytest.mark.parametrize("tile_rows", [40, 1_024])
def test_clustering_matches_brute_force_on_chains_and_dense_clusters(spark, tile_rows):
    rng = random.Random(tile_rows)
    fingerprints = {
        flip_bits(0, rng.sample(range(20), rng.randint(0, 9))) for _ in range(400)
    }
    for _ in range(30):
        value = flip_bits(rng.getrandbits(64), [])
        for _ in range(12):
            fingerprints.add(
                value := flip_bits(
                    value, rng.sample(range(64), rng.choice([3, 4, 4, 5]))
                )
            )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint BIGINT"
    )
    expected = reference_connected_components(
        fingerprints,
        (
            pair
            for pair in itertools.combinations(fingerprints, 2)
            if hamming_distance(*pair) <= 4
        ),
    )
    assert (
        dict(simhash.cluster_fingerprints(fingerprints_df, 4, tile_rows).collect())
        == expected
    )


@pytest.mark.parametrize("fingerprints", [10, 10**7, 10**9, 10**11])
def test_similar_fingerprints_share_a_cell_at_any_corpus_size(fingerprints):
    masks = simhash.build_cell_masks(4, fingerprints)
    rng = random.Random(0)
    for _ in range(500):
        differing_bits = flip_bits(0, rng.sample(range(64), 4))
        assert any(mask & differing_bits == 0 for mask in masks)
    assert fingerprints / 2 ** min(hamming_distance(mask, 0) for mask in masks) < 128


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(1_000, 2_000), 100)
    edges = [
        *itertools.pairwise(path),
        *((500, n) for n in range(300)),
        (500, 1),
        (7, 7),
    ]
    components_df = connected_components(
        spark.createDataFrame([*edges, (None, 3)], "a BIGINT, b BIGINT")
    )
    expected = reference_connected_components(itertools.chain(*edges), edges)
    assert sorted(components_df.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_large_star_balances_hub_edges_across_tasks(spark):
    with disable_join_optimizations(spark):
        rows_per_task = count_rows_per_task(
            _large_star(spark.range(1, 2_001).selectExpr("id AS node", "0L AS root"))
        )
    assert (
        sum(rows_per_task) == 2_000
        and len(rows_per_task) == 8
        and max(rows_per_task) < 2 * min(rows_per_task)
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    a = generate_text(1)
    b = generate_text(2)
    c = generate_text(3)
    rows = [
        (5, a),
        (5, a),
        (9, a.upper()),
        (5, b),
        (None, b),
        (None, c),
        (None, c),
        (7, None),
        (8, ""),
    ]
    docs_df = with_conflicting_columns(make_texts_df(spark, rows))
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sorted(map(repr, deduped_df.select("doc_id", "text").collect())) == sorted(
        map(
            repr, make_texts_df(spark, [(5, a), (5, b), (None, c), (7, None)]).collect()
        )
    )


def test_handles_null_ids_and_empty_table(spark):
    actual = simhash.find_near_duplicate_groups(
        make_texts_df(spark, [(None, "a"), (4, "a"), (None, "b")])
    ).collect()
    assert {(row.doc_id, row.component_id) for row in actual} == {
        (None, 4),
        (4, 4),
        (None, None),
    }
    assert simhash.find_near_duplicate_groups(make_texts_df(spark, [])).collect() == []


def test_max_bigint_id_is_not_treated_as_null(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    actual = simhash.find_near_duplicate_groups(
        make_texts_df(spark, [(max_id, "a"), (None, "a"), (min_id, "b")])
    ).collect()
    assert {row.doc_id: row.component_id for row in actual} == {
        max_id: max_id,
        None: max_id,
        min_id: min_id,
    }


def test_skewed_cell_is_balanced_across_tasks(spark):
    even_bits_df = spark.createDataFrame(
        [(int(f"{n:b}", 4),) for n in range(2_000)], "fingerprint BIGINT"
    )
    with disable_join_optimizations(spark):
        rows_per_task = count_rows_per_task(
            simhash._assign_cells(even_bits_df, max_distance=1, tile_rows=10)
        )
    assert (
        sum(rows_per_task) == 2_000 * (200 + 1)
        and len(rows_per_task) == 8
        and max(rows_per_task) < sum(rows_per_task) / 4
    )


def test_node_with_many_smaller_neighbours_is_balanced_across_tasks(spark):
    edges_df = spark.range(2_000).selectExpr("5000L AS node", "id AS root")
    with disable_join_optimizations(spark):
        rows_per_task = count_rows_per_task(
            _with_min_neighbour(edges_df).filter("smallest = 0")
        )
    assert (
        sum(rows_per_task) == 2_000
        and len(rows_per_task) == 8
        and max(rows_per_task) < 2 * min(rows_per_task)
    )
