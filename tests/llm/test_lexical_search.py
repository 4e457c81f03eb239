import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from streamgauge.llm import queries, terms
from streamgauge.llm.lexical_search import Bm25, search
from streamgauge.llm.postings import PostingLists, RangeMaxIndex
from tests.comparing import assert_matches_sql
from tests.llm.building import generate_text, make_texts_df, with_conflicting_columns

SCORING = Bm25(12, 25)


def reference_tokenize(text: str | None) -> list[bytes]:
    return [
        term.encode().lower()
        for term in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def reference_search(docs: list[tuple], query_rows: list[tuple], k: int) -> Counter:
    doc_term_counts = [
        (doc_id, counts)
        for doc_id, text in docs
        if (counts := Counter(reference_tokenize(text)))
    ]
    num_docs = len(doc_term_counts)
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    doc_freq = Counter(term for _, counts in doc_term_counts for term in counts)

    def score_term(term: bytes, counts: Counter) -> int:
        idf = math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[term] + 1)))
        length_norm = 75 + 25 * counts.total() * num_docs // total_terms
        return idf * (10**9 * counts[term] // (1000 * counts[term] + 12 * length_norm))

    rows = Counter()
    for query_id, text in query_rows:
        query_terms = Counter(reference_tokenize(text))
        scores = [
            (
                sum(
                    query_terms[t] * score_term(t, counts)
                    for t in query_terms.keys() & counts.keys()
                ),
                n,
            )
            for n, counts in doc_term_counts
        ]
        ranked = sorted(
            (hit for hit in scores if hit[0] > 0),
            key=lambda hit: (-hit[0], hit[1] is None, hit[1] or 0),
        )
        rows.update(
            (query_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(ranked[:k], 1)
        )
    return rows


def run_search(
    spark, docs: list[tuple], query_rows: list[tuple], k: int, **limits: int
) -> Counter:
    queries_df = with_conflicting_columns(
        make_texts_df(spark, query_rows).withColumnRenamed("doc_id", "query_id")
    )
    corpus_df = with_conflicting_columns(make_texts_df(spark, docs)).selectExpr(
        "*", "1 AS query", "2 AS terms", "3 AS rank"
    )
    return Counter(
        map(tuple, search(corpus_df, queries_df, k, SCORING, **limits).collect())
    )


def build_index_from_impacts(impacts: np.ndarray) -> PostingLists:
    """Build posting lists from an impact matrix with one row per term and one column per document."""
    term_ids, doc_ids = np.nonzero(impacts)
    return PostingLists(
        impacts.shape[1], len(impacts), term_ids, doc_ids, impacts[term_ids, doc_ids]
    )


@settings(deadline=None, database=None)
@given(some.lists(some.text("aZ9 _-\n\x00\x7fÉ😀 @[`{/:")))
def test_term_extraction_matches_reference_regex(samples):
    actual, counts = terms.extract_terms(pa.array(samples, pa.string()))
    expected = [reference_tokenize(text) for text in samples]
    assert actual.to_pylist() == sum(expected, []) and counts.tolist() == list(
        map(len, expected)
    )
    assert [terms.normalize_terms(text).encode() for text in samples] == list(
        map(b" ".join, expected)
    )


def test_range_max_index_matches_brute_force():
    lengths = np.array([37, 16, 15, 2, 1, 0])
    keys = np.random.default_rng(0).integers(1, 1000, lengths.sum())
    range_max = RangeMaxIndex(keys, lengths)
    for end, length in zip(np.cumsum(lengths), lengths, strict=True):
        low, high = np.array(np.triu_indices(length + 1)) + end - length
        assert range_max(low, high).tolist() == [
            keys[a:b].max(initial=0) for a, b in zip(low, high, strict=True)
        ]


@pytest.mark.parametrize("seed", range(40))
def test_best_first_search_matches_exhaustive_scoring(seed):
    rng = np.random.default_rng(seed)
    num_docs = rng.choice([1, 7, 400, 3000])
    impact_bound = rng.choice([2, 4, 10**6])
    impacts = rng.integers(1, impact_bound, (12, num_docs)) * (
        rng.random((12, num_docs)) < rng.random((12, 1)) ** 3
    )
    weights = rng.integers(0, 4, 12)
    k = rng.choice([1, 5, 50])
    min_score = rng.choice([1, 3])
    scores = weights @ impacts
    expected = [
        n for n in np.argsort(-scores, kind="stable")[:k] if scores[n] >= min_score
    ]
    hits = build_index_from_impacts(impacts).best(np.arange(12), weights, k, min_score)
    assert (
        hits.documents.tolist() == expected
        and hits.scores.tolist() == scores[expected].tolist()
    )


def test_prunes_most_documents_despite_common_terms_or_duplicates():
    rng = np.random.default_rng(0)
    impacts = rng.integers(1, 1000, (3, 50_000)) * (
        rng.random((3, 50_000)) < [[1], [0.01], [0.002]]
    )
    assert (
        build_index_from_impacts(impacts)
        .best(np.arange(3), np.array([1, 5, 7]), 10)
        .scored
        < 1_000
    )
    duplicate_hits = build_index_from_impacts(np.ones((2, 50_000), int)).best(
        np.arange(2), np.array([1, 1]), 10
    )
    assert (
        duplicate_hits.documents.tolist() == list(range(10))
        and duplicate_hits.scored < 1_000
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {"block_bytes": 1_500, "shard_postings": 200}],
    ids=["whole", "in pieces"],
)
def test_ranking_matches_reference_regardless_of_block_and_shard_size(spark, limits):
    rng = random.Random(0)
    docs = [
        (rng.getrandbits(64) - 2**63, generate_text(n if n % 3 else 0, 10 + n % 3 * n))
        for n in range(300)
    ]
    query_rows = [(n, generate_text(n, 3 + n)) for n in range(20)]
    assert run_search(spark, docs, query_rows, 7, **limits) == reference_search(
        docs, query_rows, 7
    )


def test_handles_edge_case_documents_and_queries(spark):
    long_text = generate_text(1, 200_000) + " needle"
    docs = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (5, "Needle É"),
        (5, "Needle É"),
        (None, "needle É"),
    ]
    docs += [(2**63 - 1, "NEEDLE_É"), (6, "é")]
    query_rows = [
        (1, "needle"),
        (1, "needle"),
        (1, "é"),
        (None, "É, É"),
        (2, None),
        (3, ""),
        (4, "unheard"),
        (5, long_text),
    ]
    actual = run_search(spark, docs, query_rows, 20)
    assert actual == reference_search(docs, query_rows, 20)
    assert sorted(row[1:3] for row in actual if row[0] is None) == [
        (1, 5),
        (2, 5),
        (3, 2**63 - 1),
        (4, None),
    ]


def test_term_in_every_document_returns_no_hits(spark):
    assert (
        run_search(spark, [(n, "the") for n in range(600)], [(1, "the")], 3)
        == Counter()
    )


@pytest.mark.parametrize(
    ("docs", "asked"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "")])]
)
def test_empty_corpus_or_queries_return_no_hits(spark, docs, asked):
    assert run_search(spark, docs, asked, 3) == Counter()


def test_benchmark_matches_agree_with_sql_on_sample_data(spark, sample_data):
    assert assert_matches_sql(
        queries.benchmark_matches(spark, sample_data),
        queries.BENCHMARK_MATCHES_SQL,
        sample_data,
    )
