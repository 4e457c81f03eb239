"""URL allowlist and blocklist filtering, with all glob rules matched at once by a Shift-And automaton.

Each position of each rule is one bit in a state vector of 64-bit words. For each byte of a URL, the state is
shifted by one and masked with the positions that accept that byte; a wildcard is a position with a self-loop.
Matching costs O(URL length * number of words) and never backtracks.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgauge.llm import batches
from streamgauge.llm.rows import with_struct_fields

ALLOW, BLOCK = "allow", "block"

_LOWER_CASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_ANY_BYTE = frozenset(range(256))
_SLASH = frozenset(b"/")
_UTF8_CONTINUATION_BYTES = frozenset(range(0x80, 0xC0))
# Maximum number of state words a task holds in memory at a time.
_STATE_WORDS = 1 << 18
# A vectorized step is only worthwhile while more than this many URLs have unread bytes.
_MIN_VECTORIZED_URLS = 16


@dataclass(frozen=True)
class Rule:
    """Allow or block rule for URLs matching `pattern`: a host, then an optional path starting at the first slash.

    The host also matches its subdomains, and the path matches as a prefix. `*` matches any sequence of
    characters and `?` matches a single character, but neither crosses from the host into the path.
    """

    verdict: str
    pattern: str

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    def positions(self) -> Iterator[tuple[frozenset[int], frozenset[int]]]:
        """For each state bit of the rule, yield the bytes that transition into it and the bytes that loop on it."""
        host, slash, path = self.pattern.partition("/")
        transition_bytes = frozenset()
        loop_bytes = frozenset()
        # The canonical form of a URL is a dot, the host, a separator slash and the path.
        host_glob = f"*.{host.translate(_LOWER_CASE_TABLE)}/"
        path_glob = f"{slash}{path}*"
        for glob, wildcard_bytes in (
            (host_glob, _ANY_BYTE - _SLASH),
            (path_glob, _ANY_BYTE),
        ):
            for byte in glob.encode():
                if byte == ord("*"):
                    loop_bytes = wildcard_bytes
                    continue
                yield transition_bytes, loop_bytes
                matches_any_char = byte == ord("?")
                transition_bytes = (
                    wildcard_bytes - _UTF8_CONTINUATION_BYTES
                    if matches_any_char
                    else frozenset([byte])
                )
                loop_bytes = (
                    _UTF8_CONTINUATION_BYTES if matches_any_char else frozenset()
                )
        yield transition_bytes, loop_bytes


class Automaton:
    """Shift-And bitmasks for `rules`, which are sorted by precedence so that the first match wins."""

    def __init__(self, rules: Sequence[Rule]):
        self.rules = sorted(
            set(rules),
            key=lambda rule: (-len(rule.pattern), rule.verdict != BLOCK, rule.pattern),
        )
        positions_by_rule = [list(rule.positions()) for rule in self.rules]
        offsets = batches.lengths_to_offsets(
            np.array([len(positions) for positions in positions_by_rule], int)
        )
        self.words = int(offsets[-1]) // 64 + 1
        self.enter, self.stay = np.zeros((2, 256, self.words), np.uint64)
        for bit, (transition_bytes, loop_bytes) in enumerate(
            position for positions in positions_by_rule for position in positions
        ):
            self.enter[list(transition_bytes), bit // 64] |= np.uint64(1 << bit % 64)
            self.stay[list(loop_bytes), bit // 64] |= np.uint64(1 << bit % 64)
        self.start, self.accept, self.last_bits = (
            self._mask(offsets[:-1]),
            self._mask(offsets[1:] - 1),
            offsets[1:] - 1,
        )

    def _mask(self, bits: np.ndarray) -> np.ndarray:
        return np.packbits(
            np.isin(np.arange(self.words * 64), bits), bitorder="little"
        ).view("<u8")

    def first_fit(self, canonical_urls: pa.Array) -> np.ndarray:
        """Return the index of the first matching rule for each canonical URL, or the number of rules if none matches."""
        chunks = batches.slice_by_size(
            np.full(len(canonical_urls), self.words), _STATE_WORDS
        )
        return np.concatenate(
            [self._first_fit(canonical_urls[chunk]) for chunk in chunks]
        )

    def _first_fit(self, canonical_urls: pa.Array) -> np.ndarray:
        data, offsets = batches.flatten_to_bytes(canonical_urls)
        # Sort by descending length so the URLs with unread bytes always form a prefix of the batch.
        order = np.argsort(-np.diff(offsets))
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        states = np.tile(self.start, (len(order), 1))
        vectorized_steps = (
            lengths[_MIN_VECTORIZED_URLS] if len(order) > _MIN_VECTORIZED_URLS else 0
        )
        for position, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(vectorized_steps))
        ):
            state = states[:num_active]
            byte = data[starts[:num_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state[:] = (shifted & self.enter[byte]) | (state & self.stay[byte])
        for row in np.flatnonzero(lengths > vectorized_steps):
            states[row] = self._read_on(
                states[row],
                data[starts[row] + vectorized_steps : starts[row] + lengths[row]],
            )

        accepted = (states & self.accept)[np.argsort(order)]
        word_index = (accepted != 0).argmax(axis=1)
        lowest_word = accepted[np.arange(len(word_index)), word_index]
        bit_index = word_index * 64 + np.bitwise_count(~lowest_word & (lowest_word - 1))
        return np.where(
            lowest_word != 0,
            np.searchsorted(self.last_bits, bit_index),
            len(self.rules),
        )

    def _read_on(self, state: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        """Advance a single URL's `state` over its `remaining_bytes`, using Python integers as bit vectors."""
        bits, (enter, stay) = _words_to_int(state), self._integer_masks
        for byte in remaining_bytes.tobytes():
            bits = (bits << 1 & enter[byte]) | (bits & stay[byte])
        return np.frombuffer(bits.to_bytes(8 * self.words, "little"), "<u8")

    @cached_property
    def _integer_masks(self) -> tuple[list[int], list[int]]:
        return list(map(_words_to_int, self.enter)), list(map(_words_to_int, self.stay))


def _words_to_int(words: np.ndarray) -> int:
    return int.from_bytes(words.astype("<u8").tobytes(), "little")


def extract_host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the host (from the first `://` up to `/`, `?` or `#`) and the path that follows it (up to `?` or `#`).

    ASCII letters in the host are lowercased. Both are empty strings if the URL is null or has no `://`.
    """
    host, path = (
        F.regexp_extract(batches.sanitize_text(url), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def apply_url_rules(
    pages_df: DataFrame, rules: Sequence[Rule], default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of each page's `url`, the matching `rule`, and its `verdict`.

    The longest matching pattern wins; ties go to block rules, then to alphabetical order. If no rule matches,
    as for a null or empty URL, the rule is null and the verdict is `default`. URLs are never truncated.
    Rows are evaluated independently, so duplicate rows get identical results and empty input gives empty
    output. Existing columns with the output names are overwritten. Does not trigger a shuffle.
    """
    automaton = Automaton(rules)
    patterns = pa.array(
        [*(rule.pattern for rule in automaton.rules), None], pa.string()
    )
    verdicts = pa.array([*(rule.verdict for rule in automaton.rules), default])

    def match_rules(canonical_urls: pa.Array) -> pa.Array:
        rule_indices = automaton.first_fit(canonical_urls)
        return pa.StructArray.from_arrays(
            [patterns.take(rule_indices), verdicts.take(rule_indices)],
            ["rule", "verdict"],
        )

    host, path = extract_host_and_path("url")
    parsed_df = with_struct_fields(
        pages_df, F.struct(host.alias("host"), path.alias("path"))
    )
    canonical_url = F.concat(F.lit("."), "host", F.lit("/"), "path")
    return with_struct_fields(
        parsed_df,
        batches.apply_text_udf(
            match_rules, "rule STRING, verdict STRING", canonical_url
        ),
    )
