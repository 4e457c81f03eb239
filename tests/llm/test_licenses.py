"""License scanner tests. The notices are synthetic, and most are intentionally misspelt."""

import random
import string

import pytest

from streamgauge.llm import queries, settings
from streamgauge.llm.licenses import LicenseNotice, scan_licenses
from tests.comparing import assert_matches_sql
from tests.llm.building import (
    collect_by_id,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def reference_findings(words: list[str], notices: list[LicenseNotice]) -> list[tuple]:
    """Check every word span and return (phrase, start index, matched words, edit distance) for each finding."""
    findings = []
    for notice in notices:
        spans = [(start, end) for end in range(len(words) + 1) for start in range(end)]
        spans = [
            (a, b)
            for a, b in spans
            if abs(len(" ".join(words[a:b])) - len(notice.phrase)) <= notice.max_edits
        ]
        matched_positions = set()
        for edits, start, end in sorted(
            (edit_distance(" ".join(words[a:b]), notice.phrase), a, b) for a, b in spans
        ):
            if (
                edits == 0
                or edits <= notice.max_edits
                and matched_positions.isdisjoint(range(start, end))
            ):
                matched_positions.update(range(start, end))
                findings.append((notice.phrase, start, words[start:end], edits))
    return sorted(findings)


def apply_random_edits(phrase: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        position = rng.choice(
            [0, len(phrase), len(phrase) - 1, *rng.choices(range(len(phrase) + 1), k=5)]
        )
        inserted = rng.choice(["", " ", "é", rng.choice(string.ascii_lowercase)])
        phrase = phrase[:position] + inserted + phrase[position + rng.randint(0, 1) :]
    return phrase


@pytest.mark.parametrize(
    "notices",
    [
        list(settings.NOTICES),
        [
            LicenseNotice("x", "ab ab", 1),
            LicenseNotice("y", "aba b", 2),
            LicenseNotice("z", "b b"),
        ],
    ],
    ids=["production", "self-overlapping"],
)
def test_findings_match_brute_force_search(spark, notices):
    rng, words_by_id = random.Random(0), {}
    for doc_id in range(400):
        sampled_notices = rng.choices(notices, k=3)
        edited_phrases = [
            apply_random_edits(notice.phrase, rng.randint(0, notice.max_edits + 1), rng)
            for notice in sampled_notices
        ]
        words_by_id[doc_id] = " ".join(
            f"{phrase} {rng.choice(['', 'a', 'ther'])}" for phrase in edited_phrases
        ).split()
    result = scan_licenses(
        make_texts_df(
            spark, ((n, ", ".join(words)) for n, words in words_by_id.items())
        ),
        notices,
    ).collect()
    for row in result:
        actual = [
            (
                finding.phrase,
                finding.word,
                row.text[finding.start : finding.end].split(", "),
                finding.edits,
            )
            for finding in row.findings
        ]
        assert sorted(actual) == reference_findings(words_by_id[row.doc_id], notices)
    assert {finding.edits for row in result for finding in row.findings} == set(
        range(max(n.max_edits for n in notices) + 1)
    )


def test_spans_are_code_point_offsets_into_original_text(spark):
    text = "😀 Under the GNU  Generel\nPublic Licence (v3); see CC-BY-NC."
    (row,) = scan_licenses(
        make_texts_df(spark, [(1, text)]), settings.NOTICES
    ).collect()
    assert [
        (finding.label, finding.word, text[finding.start : finding.end], finding.edits)
        for finding in row.findings
    ] == [
        ("gpl", 3, "GNU  Generel\nPublic Licence", 2),
        ("cc-by", 9, "CC-BY", 0),
        ("cc-by-nc", 9, "CC-BY-NC", 0),
    ]
    assert (row.n_words, row.labels, row.score) == (12, ["cc-by", "cc-by-nc", "gpl"], 1)


def test_handles_edge_case_texts(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, generate_text(4, 200_000) + " MIT licence"),
        (None, "submit license, acc by"),
    ]
    docs_df = with_conflicting_columns(make_texts_df(spark, rows + rows)).selectExpr(
        "*", "1 AS Labels", "2 AS findings"
    )
    result_df = scan_licenses(docs_df, settings.NOTICES)
    assert result_df.count() == 10 and result_df.distinct().count() == 5
    assert {
        n: (row.n_words, row.labels, row.score)
        for n, row in collect_by_id(result_df).items()
    } == {
        **dict.fromkeys((1, 2, 3), (0, [], 0)),
        4: (200_002, ["mit"], pytest.approx(10 / 11)),
        None: (4, [], 0),
    }
    assert scan_licenses(make_texts_df(spark, []), settings.NOTICES).collect() == []


@pytest.mark.parametrize(
    ("phrase", "edits"),
    [("MIT License", 0), ("a  b", 0), ("", 0), ("ab", 2), ("ab", -1)],
)
def test_rejects_notices_that_never_or_always_match(phrase, edits):
    with pytest.raises(ValueError):
        LicenseNotice("label", phrase, edits)


def test_exact_mentions_match_sql(spark, sample_data, tmp_path):
    edge_case_texts = [
        None,
        "",
        "cc by CC_BY\x00cc\nby",
        "mit mit license license",
        "Apache Licence",
        "mit license É",
    ]
    make_texts_df(spark, enumerate(edge_case_texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for data_dir in (sample_data, str(tmp_path)):
        result_df = queries.license_notices(spark, data_dir)
        assert assert_matches_sql(
            result_df.drop("labels", "score"),
            queries.EXACT_LICENSE_MENTIONS_SQL,
            data_dir,
        )
        exact_matches = result_df.filter("n_base > 0").collect()
        assert exact_matches and all(
            set(row.base_labels.split(",")) <= set(row.labels.split(","))
            for row in exact_matches
        )
