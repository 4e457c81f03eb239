"""Posting lists for one shard of documents, with best-first top-k search over document intervals.

A sparse table returns the maximum impact in any range of a posting list in two lookups (Bender and
Farach-Colton, The LCA Problem Revisited, 2000). The weighted sum of these maxima over a query's terms is an
upper bound on the score of every document in an interval. The intervals with the highest bounds are split at
their highest-impact document, which is scored, and intervals that can't reach the top k are pruned.
"""

from typing import NamedTuple

import numpy as np

from streamgauge.llm import batches

# A key packs its document's tiebreaker into this many low bits, and the posting's impact into the bits above.
_TIEBREAK_BITS = 32
# The best intervals are split in batches to amortize NumPy call overhead. A batch is a fraction of the frontier,
# subject to a minimum size and a cap on the number of posting list ranges.
_SHARE_AT_A_TIME = 0.5
_LEAST_AT_A_TIME = 32
_RANGES_AT_A_TIME = 200_000


class Hits(NamedTuple):
    """A shard's top documents in descending score order, and the number of documents `scored` during the search."""

    documents: np.ndarray
    scores: np.ndarray
    scored: int


class RangeMaxIndex:
    """Sparse tables for range maximum queries over concatenated lists of `keys`, with `lengths` in descending order.

    Level j stores the maximum of every range of 2**j keys, and covers only the lists that are at least that long.
    """

    def __init__(self, keys: np.ndarray, lengths: np.ndarray):
        max_length = int(lengths.max(initial=1))
        level_sizes = [
            max(lengths[lengths >= 1 << j].sum() - (1 << j) + 1, 0)
            for j in range(max_length.bit_length())
        ]
        offsets = batches.lengths_to_offsets(level_sizes)
        self._table = np.zeros(offsets[-1] + 1, np.int64)
        self._table[: len(keys)] = keys
        for j, size in enumerate(level_sizes[1:]):
            prev_level = self._table[offsets[j] :]
            self._table[offsets[j + 1] : offsets[j + 2]] = np.maximum(
                prev_level[:size], prev_level[1 << j :][:size]
            )
        # For each range length, precompute its level's offset and the number of keys covered by an entry at that level.
        levels = np.frexp(np.maximum(np.arange(max_length + 1), 1))[1] - 1
        self._level_start = offsets[levels]
        self._covered = 1 << levels.astype(np.int64)

    def __call__(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the maximum key in each range [low, high), or 0 if it is empty. A range must lie within one list."""
        length = high - low
        level_offset = self._level_start.take(length)
        left_max = self._table.take(level_offset + low)
        right_max = self._table.take(level_offset + high - self._covered.take(length))
        return np.maximum(left_max, right_max) * (length > 0)


class PostingLists:
    """An inverted index over `size` documents and `vocab_size` terms, both with zero-based ids.

    Built from parallel arrays in which each (term, document) pair appears once, with an impact below 2**31.
    """

    def __init__(
        self,
        size: int,
        vocab_size: int,
        terms: np.ndarray,
        documents: np.ndarray,
        impacts: np.ndarray,
    ):
        self.size = size
        self._lengths = np.bincount(terms, minlength=vocab_size)
        longest_first = np.argsort(-self._lengths, kind="stable")
        # A posting's sort key is its list's base offset plus its document id.
        self._origins = np.argsort(longest_first) * (size + 1)
        sort_keys = self._origins[terms] + documents
        order = np.argsort(sort_keys)
        self._places = sort_keys[order]
        # Break impact ties with a random permutation. Otherwise a run of duplicates would be split off one at a time.
        self._holders = np.random.default_rng(0).permutation(size)
        keys = (
            impacts.astype(np.int64) << _TIEBREAK_BITS
            | np.argsort(self._holders)[documents]
        )
        self._maxima = RangeMaxIndex(keys[order], self._lengths[longest_first])

    def best(
        self, terms: np.ndarray, weights: np.ndarray, k: int, min_score: int = 1
    ) -> Hits:
        """Return the top `k` documents by sum of weight times impact, among those scoring at least `min_score`.

        Ties go to the smaller document id.
        """
        is_active = (self._lengths[terms] > 0) & (weights > 0)
        base_offsets = self._origins[terms[is_active], None]
        weights = weights[is_active, None]
        doc_ids = np.zeros(0, np.int64)
        scores = np.zeros(0, np.int64)
        num_scored = 0
        if not len(base_offsets):
            return Hits(doc_ids, scores, num_scored)

        # A document qualifies if it scores above `min_score`, or ties it and has an id below `cutoff_doc_id`.
        cutoff_doc_id = self.size
        frontier = self._judge(base_offsets, weights, np.array([[0, self.size]]))[:, 0]
        while len(
            frontier := frontier[
                (frontier[:, 0] > min_score)
                | (frontier[:, 0] == min_score) & (frontier[:, 1] < cutoff_doc_id)
            ]
        ):
            batch_size = max(int(len(frontier) * _SHARE_AT_A_TIME), _LEAST_AT_A_TIME)
            batch_size = min(batch_size, 1 + _RANGES_AT_A_TIME // len(base_offsets))
            frontier = frontier[np.lexsort((frontier[:, 1], -frontier[:, 0]))]
            _, start, end, pivot = frontier[np.argsort(frontier[:batch_size, 1])].T
            subintervals = self._judge(
                base_offsets, weights, np.column_stack([start, pivot, pivot + 1, end])
            )
            frontier = np.concatenate(
                [frontier[batch_size:], subintervals[:, 0], subintervals[:, 2]]
            )

            # The upper bound of a single-document interval is that document's exact score.
            num_scored = num_scored + len(pivot)
            meets_threshold = subintervals[:, 1, 0] >= min_score
            doc_ids = np.append(doc_ids, pivot[meets_threshold])
            scores = np.append(scores, subintervals[meets_threshold, 1, 0])
            top_k_idx = np.lexsort((doc_ids, -scores))[:k]
            doc_ids = doc_ids[top_k_idx]
            scores = scores[top_k_idx]
            if len(top_k_idx) == k:
                min_score, cutoff_doc_id = scores[-1], doc_ids[-1]
        return Hits(doc_ids, scores, num_scored)

    def _judge(
        self, base_offsets: np.ndarray, weights: np.ndarray, boundaries: np.ndarray
    ) -> np.ndarray:
        """Return (upper bound, start, end, highest-impact document) for the intervals between each row's `boundaries`."""
        positions = np.searchsorted(
            self._places, base_offsets + boundaries.ravel()
        ).reshape(len(base_offsets), *boundaries.shape)
        keys = self._maxima(positions[:, :, :-1], positions[:, :, 1:]).reshape(
            len(base_offsets), -1
        )
        term_bounds = (keys >> _TIEBREAK_BITS) * weights
        tiebreakers = (
            keys[term_bounds.argmax(axis=0), np.arange(keys.shape[1])]
            & (1 << _TIEBREAK_BITS) - 1
        )
        columns = (
            term_bounds.sum(axis=0),
            boundaries[:, :-1].ravel(),
            boundaries[:, 1:].ravel(),
            self._holders[tiebreakers],
        )
        return np.column_stack(columns).reshape(len(boundaries), -1, 4)
