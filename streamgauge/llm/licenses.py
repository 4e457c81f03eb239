"""Fuzzy matching of short license notices in text, tolerant of misspellings and corruption.

A notice that allows k edits is split into k + 1 seeds, at least one of which must match exactly
(Navarro, A Guided Tour to Approximate String Matching, 2001). An Aho-Corasick automaton finds all exact seed
matches, and only the surrounding words are verified with a fuzzy regex. No match within the edit limit is missed.
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from streamgauge.llm import batches
from streamgauge.llm.rows import with_struct_fields
from streamgauge.llm.terms import TERM_PATTERN, normalize_terms

_FINDING_INT_FIELDS = dict.fromkeys(("word", "start", "end", "edits"), pa.int32())
_FINDING_TYPE = pa.struct(
    {"label": pa.string(), "phrase": pa.string(), **_FINDING_INT_FIELDS}
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "findings": pa.list_(_FINDING_TYPE)}
)


@dataclass(frozen=True)
class LicenseNotice:
    """A `phrase` that identifies the license `label`, matched within a Levenshtein distance of `max_edits`."""

    label: str
    phrase: str
    max_edits: int = 0

    def __post_init__(self):
        if self.phrase != normalize_terms(self.phrase):
            raise ValueError(
                f"write {self.phrase!r} as {normalize_terms(self.phrase)!r}"
            )
        if not 0 <= self.max_edits < len(self.phrase):
            raise ValueError(
                f"{self.phrase!r} must be longer than its edits, which can't be negative"
            )

    def seeds(self) -> list[tuple[int, str]]:
        """Split the space-padded phrase evenly into seeds, each paired with its offset from the phrase's start."""
        padded = f" {self.phrase} "
        num_seeds = self.max_edits + 1
        boundaries = [len(padded) * i // num_seeds for i in range(num_seeds + 1)]
        return [
            (start - 1, padded[start:end])
            for start, end in itertools.pairwise(boundaries)
        ]


class _Match(NamedTuple):
    """A word span in the padded, normalized text, with its edit distance to the notice at index `notice`."""

    edits: int
    start: int
    end: int
    notice: int


class _LicenseScanner:
    """Scans text for a set of notices using a seed automaton and precompiled fuzzy regexes."""

    def __init__(self, notices: Sequence[LicenseNotice]):
        self.notices = notices
        self.automaton = ahocorasick.Automaton()
        for notice_idx, notice in enumerate(notices):
            for offset, seed in notice.seeds():
                self.automaton.add_word(
                    seed,
                    [
                        *self.automaton.get(seed, []),
                        (notice_idx, offset + len(seed) - 1),
                    ],
                )
        self.automaton.make_automaton()
        self.within = [
            [
                regex.compile(f"(?:{regex.escape(notice.phrase)}){{e<={edits}}}")
                for edits in range(notice.max_edits + 1)
            ]
            for notice in notices
        ]

    def scan(self, text: str) -> dict:
        terms = normalize_terms(text)
        padded = f" {terms} "
        matches = sorted(
            _resolve_overlapping_matches(self._matches(padded)),
            key=lambda match: (match.start, match.notice),
        )
        findings = list(self._located(matches, padded, text)) if matches else []
        return {"n_words": terms.count(" ") + bool(terms), "findings": findings}

    def _matches(self, padded: str) -> Iterator[_Match]:
        """Yield every span of whole words within a notice's edit limit, along with its edit distance."""
        candidates = {
            (notice_idx, start + 1)
            for seed_end, seed_entries in self.automaton.iter(padded)
            for notice_idx, end_offset in seed_entries
            for start in _find_nearby_spaces(
                padded, seed_end - end_offset - 1, self.notices[notice_idx].max_edits
            )
        }
        for notice_idx, start in candidates:
            notice, patterns = self.notices[notice_idx], self.within[notice_idx]
            for end in _find_nearby_spaces(
                padded, start + len(notice.phrase), notice.max_edits
            ):
                if patterns[-1].fullmatch(words := padded[start:end]):
                    edits = next(
                        edits
                        for edits, pattern in enumerate(patterns)
                        if pattern.fullmatch(words)
                    )
                    yield _Match(edits, start, end, notice_idx)

    def _located(
        self, matches: Sequence[_Match], padded: str, text: str
    ) -> Iterator[dict]:
        """Convert `matches`, which must be sorted by start, to findings with offsets into the original `text`."""
        spans = [term.span() for term in TERM_PATTERN.finditer(text)]
        first_word, prev_start = -1, 0
        for edits, start, end, notice_idx in matches:
            first_word = first_word + padded.count(" ", prev_start, start)
            prev_start = start
            notice = self.notices[notice_idx]
            last_word = first_word + padded.count(" ", start, end)
            location = {
                "word": first_word,
                "start": spans[first_word][0],
                "end": spans[last_word][1],
            }
            yield {
                "label": notice.label,
                "phrase": notice.phrase,
                "edits": edits,
                **location,
            }


def _find_nearby_spaces(padded: str, position: int, max_distance: int) -> list[int]:
    window = range(
        max(position - max_distance, 0), min(position + max_distance + 1, len(padded))
    )
    return [i for i in window if padded[i] == " "]


def _resolve_overlapping_matches(matches: Iterator[_Match]) -> Iterator[_Match]:
    """Yield all exact matches, plus fuzzy matches that don't overlap a better match of the same notice."""
    covered: set[tuple[int, int]] = set()
    for match in sorted(matches):
        positions = [(match.notice, i) for i in range(match.start, match.end)]
        if match.edits == 0 or covered.isdisjoint(positions):
            covered.update(positions)
            yield match


def get_distinct_labels(findings: Column) -> Column:
    """Return the sorted, distinct labels of an array of findings."""
    return F.sort_array(F.array_distinct(findings["label"]))


def scan_licenses(docs: DataFrame, notices: Sequence[LicenseNotice]) -> DataFrame:
    """Scan the full `text` of `docs` for `notices`, adding `findings`, `labels`, `score` and `n_words` columns.

    A finding is a span of whole words (see `terms`) that, joined by single spaces, is within a notice's edit limit
    of its phrase. Case, punctuation and line breaks therefore don't count as edits. Each finding is a struct of
    the notice's `label` and `phrase`, the zero-based index of its first `word`, its `start` and `end` offsets in
    code points of the original text (zero-based, end exclusive), and its edit distance, `edits`.

    Findings are sorted by start. All exact matches are kept. A fuzzy match is dropped in favor of an overlapping
    match of the same notice with fewer edits, with ties going to the earlier start, then the earlier end. The
    score is the highest `1 - edits / length(phrase)` among the findings, or 0 if there are none.

    Null or empty text has no words and no findings. Rows are processed independently, so duplicate rows get
    identical results and empty input yields empty output. Existing columns with the same names as the output
    columns are overwritten. No shuffle is required.
    """
    if not (notices := list(dict.fromkeys(notices))):
        raise ValueError("there is no notice to look for")

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_LicenseScanner(notices).scan, texts.to_pylist()), _SCAN_RESULT_TYPE
        )

    scanned_df = with_struct_fields(
        docs,
        batches.apply_text_udf(
            scan_batch, from_arrow_type(_SCAN_RESULT_TYPE).simpleString(), "text"
        ),
    )
    findings = F.col("findings")
    similarities = F.transform(
        findings, lambda finding: 1 - finding["edits"] / F.length(finding["phrase"])
    )
    return scanned_df.withColumns(
        {
            "labels": get_distinct_labels(findings),
            "score": F.coalesce(F.array_max(similarities), F.lit(0.0)),
        }
    )
