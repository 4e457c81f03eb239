from collections import Counter

import numpy as np
import pytest

from streamgauge.llm.syncmers import (
    Syncmers,
    extract_anchors,
    fingerprint_documents,
    jaccard_similarity,
    hash_substrings,
)
from tests.llm.building import (
    collect_by_id,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)


def reference_closed_syncmers(text: str, k: int, s: int) -> list[int]:
    def hash_smer(substring: str) -> int:
        return hash_substrings(
            np.array([ord(character) for character in substring], np.uint32), s
        )[0]

    smer_hashes = [hash_smer(text[i : i + s]) for i in range(len(text) - s + 1)]
    windows = (smer_hashes[i : i + k - s + 1] for i in range(len(text) - k + 1))
    return [
        i for i, window in enumerate(windows) if min(window) in (window[0], window[-1])
    ]


def fingerprint_pairs(spark, syncmers: Syncmers, rows: list[tuple]):
    pairs_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], "doc_id INT, a STRING, b STRING"
    )
    return pairs_df.select(
        "doc_id",
        syncmers.fingerprint("a").alias("a"),
        syncmers.fingerprint("b").alias("b"),
    )


@pytest.mark.parametrize(("k", "s"), [(32, 5), (9, 3)])
def test_anchors_match_reference_closed_syncmers(spark, k, s):
    texts_by_id = dict(
        enumerate(
            [
                generate_text(1),
                generate_text(2, lang="de"),
                "😀é " * 30,
                "a" * 70,
                generate_text(3, 300, "es"),
            ]
        )
    )
    fingerprints_df = fingerprint_documents(
        make_texts_df(spark, texts_by_id.items()), Syncmers(k, s)
    )
    kmer_hashes = {}
    for doc_id, anchors in fingerprints_df.select(
        "doc_id", extract_anchors("fingerprint")
    ).collect():
        positions = [anchor.position for anchor in anchors]
        assert positions == reference_closed_syncmers(texts_by_id[doc_id], k, s)
        assert max(np.diff(positions)) <= k - s
        for position, anchor in anchors:
            assert (
                kmer_hashes.setdefault(
                    texts_by_id[doc_id][position : position + k], anchor
                )
                == anchor
            )
    assert len(set(kmer_hashes.values())) == len(kmer_hashes)


def test_locates_shared_passage_in_both_texts(spark):
    passage = generate_text(1, 80, "es")
    syncmers = Syncmers()
    left_text = "x" * 7 + passage + generate_text(2)
    right_text = generate_text(3, lang="de") + passage
    pairs_df = fingerprint_pairs(
        spark,
        syncmers,
        [
            (left_text, right_text),
            (generate_text(4), generate_text(5, lang="de")),
            (None, None),
        ],
    )
    actual = collect_by_id(
        pairs_df.select("doc_id", syncmers.shared_passages("a", "b").alias("shared"))
    )
    ((left_start, right_start, length),) = actual[0].shared
    assert (
        left_text[left_start : left_start + length]
        == right_text[right_start : right_start + length]
    )
    assert right_start - left_start == right_text.index(passage) - 7 and length > len(
        passage
    ) - 2 * (syncmers.k - syncmers.s)
    assert actual[1].shared == actual[2].shared == []


def test_similarity_equals_jaccard_index_of_anchors(spark):
    text = generate_text(1, 400)
    rows = [
        (text, text),
        (text, text[:1_000] + generate_text(2)),
        (text * 2, text),
        ("ab", "ab"),
        ("ab", "ac"),
        ("", None),
        ("", "a"),
    ]
    similarities_df = fingerprint_pairs(spark, Syncmers(), rows).select(
        "doc_id",
        jaccard_similarity("a", "b"),
        extract_anchors("a"),
        extract_anchors("b"),
    )
    similarities = {}
    for doc_id, similarity, *anchor_lists in similarities_df.collect():
        left, right = (
            Counter(anchor.anchor for anchor in anchors) for anchors in anchor_lists
        )
        assert similarity == (
            (left & right).total() / (left | right).total() if left or right else 1
        )
        similarities[doc_id] = similarity
    assert [similarities[n] for n in (0, 3, 4, 5, 6)] == [
        1,
        1,
        0,
        1,
        0,
    ] and 0.2 < similarities[1] < 0.6


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (4, long_text),
        (5, long_text + " and an end that is long enough to hold an anchor of its own"),
        (None, "a"),
    ]
    result_df = fingerprint_documents(
        with_conflicting_columns(make_texts_df(spark, rows + rows))
    )
    assert (
        result_df.count() == 12
        and result_df.select("doc_id", "fingerprint").distinct().count() == 6
    )
    fingerprints = {
        n: row.fingerprint
        for n, row in collect_by_id(result_df.select("doc_id", "fingerprint")).items()
    }
    assert (
        fingerprints[1] == fingerprints[2] == ""
        and fingerprints[3] == fingerprints[None] != ""
    )
    assert (
        fingerprints[5].startswith(fingerprints[4])
        and fingerprints[5] != fingerprints[4]
    )
    assert fingerprint_documents(make_texts_df(spark, [])).collect() == []
