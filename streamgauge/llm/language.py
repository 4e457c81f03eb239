"""Language identification using unigram models over a fixed vocabulary of subword pieces.

Each language has its own probability distribution over the pieces. A word's likelihood is the sum
over all of its possible segmentations, computed with the forward algorithm. The probabilities are
learned by expectation-maximization (EM) over the same segmentation lattices.
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgauge.llm import batches
from streamgauge.llm.rows import with_struct_fields
from streamgauge.storage.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Probability mass spread uniformly over all pieces, so that no word has zero likelihood.
_SMOOTHING = 1e-3
# Interval in bytes at which a word's forward probabilities are rescaled, well before they could underflow.
_RESCALE_BYTES = 16
# Maximum number of values a task stores per lattice, and the approximate number used by edges per input byte.
_LATTICE_NUMBERS, _EDGE_NUMBERS = 2_000_000, 20
_ROOT = 1


class Vocabulary:
    """A byte-level trie of pieces. Every single byte is a piece, so every word has a segmentation."""

    def __init__(self, pieces: Sequence[bytes]):
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(1, 256))})
        prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(len(piece) + 1)}
        )
        node_ids = {
            prefix: node_id for node_id, prefix in enumerate(prefixes, start=_ROOT)
        }
        # Each non-root node's index in the `children` transition table, from its parent node and last byte.
        self.entries = np.array(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        )
        self.piece_at = np.full(len(node_ids) + 1, -1)
        self.piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )
        self.longest = max(map(len, self.pieces))

    @classmethod
    def of_model(cls, path: str) -> "Vocabulary":
        """Load the pieces of a SentencePiece model that can occur in a space-prefixed lowercase word."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = (
            piece.replace("▁", " ")
            for piece in model.id_to_piece(list(range(model.get_piece_size())))
        )
        return cls(
            [
                p.encode()
                for p in pieces
                if p.removeprefix(" ").isalpha() and p == p.lower()
            ]
        )

    def children(self) -> np.ndarray:
        """Build the (node, byte) -> child transition table, with 0 for none. It is sparse, so tasks build it locally."""
        transitions = np.zeros(
            len(self.piece_at) * 256, np.min_scalar_type(len(self.piece_at))
        )
        transitions[self.entries] = np.arange(_ROOT + 1, len(self.piece_at))
        return transitions


class _Lattice:
    """Segmentation lattice over the byte positions of words, each prefixed with a space and null-terminated."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        self.vocabulary = vocabulary
        data, offsets = batches.flatten_to_bytes(words)
        data = np.insert(data, offsets[:-1], ord(" "))
        offsets = offsets + np.arange(len(offsets))
        self.data = np.insert(data, offsets[1:], 0)
        self.lengths = np.diff(offsets)
        self.starts = offsets[:-1] + np.arange(len(words))
        self.ends = self.starts + self.lengths

    def edges(self, backwards: bool = False) -> Iterator[np.ndarray]:
        """Yield the edges' source positions, target positions and piece IDs, grouped by start depth in the word."""
        children = self.vocabulary.children()
        piece_at = self.vocabulary.piece_at
        positions = np.arange(len(self.data))
        nodes = _ROOT
        edges_by_length = []
        while len(positions):
            nodes = children[
                nodes * 256
                + self.data[positions + len(edges_by_length)].astype(np.int64)
            ].astype(np.int64)
            active = np.flatnonzero(nodes)
            positions = positions[active]
            nodes = nodes[active]
            terminal = np.flatnonzero(piece_at[nodes] >= 0)
            edges_by_length.append(
                [
                    positions[terminal],
                    positions[terminal] + len(edges_by_length) + 1,
                    piece_at[nodes[terminal]],
                ]
            )
        edges = np.concatenate(edges_by_length, axis=1)
        position_depths = np.arange(len(self.data)) - self.starts.repeat(
            self.lengths + 1
        )
        depths = position_depths.astype(np.min_scalar_type(self.lengths.max()))[
            edges[0]
        ]
        edges = edges.take(np.argsort(depths, kind="stable"), 1)
        bounds = batches.lengths_to_offsets(np.bincount(depths))
        for bound, next_bound in itertools.pairwise(
            bounds[::-1] if backwards else bounds
        ):
            yield edges[:, min(bound, next_bound) : max(bound, next_bound)]

    def log_likelihoods(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, summed over segmentations, under each column of `probabilities`."""
        forward = np.zeros((len(self.data), probabilities.shape[1]))
        forward[self.starts] = 1
        log_scales = np.zeros((len(self.starts), probabilities.shape[1]))
        active_words = np.arange(len(self.starts))
        for depth, (source, target, piece) in enumerate(self.edges()):
            if depth and depth % _RESCALE_BYTES == 0:
                # Every partial path ends within the next few positions, so they can share one scale factor.
                active_words = active_words[self.lengths[active_words] > depth]
                frontier = (
                    self.starts[active_words]
                    + depth
                    + np.arange(self.vocabulary.longest)[:, None]
                )
                frontier = np.minimum(frontier, self.ends[active_words])
                scale = forward[frontier].max(axis=0)
                forward[frontier] /= scale
                log_scales[active_words] += np.log(scale)
            forward[target] = forward.take(target, 0) + forward.take(
                source, 0
            ) * probabilities.take(piece, 0)
        return log_scales + np.log(forward[self.ends])

    def expected_counts(
        self, probabilities: np.ndarray, languages: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the expected piece counts per language (the E-step) for words seen `weights` times in `languages`.

        Each word's weight is propagated back from its end and split among incoming edges in proportion to likelihood.
        """
        language_ids = languages.repeat(self.lengths + 1)
        log_probs = np.log(probabilities)
        forward = np.full(len(self.data), -np.inf)
        flow = np.zeros(len(self.data))
        counts = np.zeros(log_probs.size)
        forward[self.starts], flow[self.ends] = 0, weights
        for source, target, piece in self.edges():
            forward[target] = np.logaddexp(
                forward[target],
                forward[source] + log_probs[piece, language_ids[source]],
            )
        for source, target, piece in self.edges(backwards=True):
            flat_index = piece * log_probs.shape[1] + language_ids[source]
            edge_flow = flow[target] * np.exp(
                forward[source] + log_probs.take(flat_index) - forward[target]
            )
            np.add.at(flow, source, edge_flow)
            np.add.at(counts, flat_index, edge_flow)
        return counts.reshape(log_probs.shape)


def log_likelihoods(
    vocabulary: Vocabulary, probabilities: np.ndarray, words: pa.Array
) -> np.ndarray:
    """Return the log-likelihood of each space-prefixed word, of any length, under each column of `probabilities`."""
    result = np.zeros((len(words), probabilities.shape[1]))
    for chunk in _slice_words(words, probabilities.shape[1]):
        result[chunk] = _Lattice(vocabulary, words[chunk]).log_likelihoods(
            np.ascontiguousarray(probabilities)
        )
    return result


def _slice_words(words: pa.Array, width: int) -> Iterator[slice]:
    padded_lengths = pc.binary_length(words).to_numpy().astype(np.int64) + 2
    return batches.slice_by_size(
        padded_lengths, _LATTICE_NUMBERS // (width + _EDGE_NUMBERS)
    )


@dataclass(frozen=True)
class LanguageModel:
    """Language `priors` and a `probabilities` matrix with one row per piece and one column per language."""

    vocabulary: Vocabulary
    languages: Sequence[str]
    priors: np.ndarray
    probabilities: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of `lang_pred` and `score` for the full text; see `identify_language`."""
        slice_bytes = batches.SLICE_BYTES // (1 + len(self.languages) // 16)
        return batches.apply_text_udf(
            self._predict, "lang_pred STRING, score DOUBLE", text, slice_bytes
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        label_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            log_joint = self._evidence(texts)[has_letters]
            odds = np.exp(log_joint - log_joint.max(axis=1, keepdims=True))
            label_ids[has_letters] = log_joint[:, :-1].argmax(axis=1)
            scores[has_letters] = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED])
        return pa.StructArray.from_arrays(
            [labels.take(label_ids), pa.array(scores)], ["lang_pred", "score"]
        )

    def _evidence(self, texts: pa.Array) -> np.ndarray:
        """Return log(prior * likelihood) per language, with a final column for a uniform background model."""
        uniform = np.full(len(self.probabilities), 1 / len(self.probabilities))
        words = batches.tokenize_letter_runs(texts)
        word_log_probs = log_likelihoods(
            self.vocabulary,
            np.column_stack([self.probabilities, uniform]),
            words.distinct,
        )
        text_log_probs = [
            np.bincount(words.rows, column.take(words.codes), len(texts))
            for column in word_log_probs.T
        ]
        return np.column_stack(text_log_probs) + np.log(
            [*self.priors, self.priors.min()]
        )


def train_language_model(
    labelled_df: DataFrame,
    vocabulary: Vocabulary,
    documents_per_language: int = 5_000,
    iterations: int = 4,
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns, ignoring rows where either is null.

    Duplicate texts count once, including in the priors. A language with more than `documents_per_language`
    distinct texts is downsampled by hash to about that many. Texts are never collected to the driver: each
    iteration is one pass over their word counts that returns one value per piece and language.
    """
    labelled_df = labelled_df.select("text", F.col("lang").cast("string")).dropna()
    doc_counts_df = labelled_df.groupBy("lang").agg(
        F.count_distinct(F.xxhash64("text"))
    )
    doc_counts = dict(doc_counts_df.orderBy("lang").limit(MAX_LANGUAGES + 1).collect())
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} values of lang")
    shape = (len(vocabulary.pieces), len(doc_counts))
    probabilities = np.full(shape, 1 / shape[0])
    if doc_counts:
        word_counts_df = materialize(
            _count_words_by_language(labelled_df, doc_counts, documents_per_language)
        )
        for _ in range(iterations):
            counts = (
                _compute_expected_counts(word_counts_df, vocabulary, probabilities)
                + _SMOOTHING / shape[0]
            )
            probabilities = (1 - _SMOOTHING) * counts / counts.sum(
                axis=0
            ) + _SMOOTHING / shape[0]
    prior_counts = np.array(list(doc_counts.values()), float)
    return LanguageModel(
        vocabulary,
        list(doc_counts),
        prior_counts / max(prior_counts.sum(), 1),
        probabilities,
    )


def _count_words_by_language(
    labelled_df: DataFrame, doc_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Count word occurrences in each language's sample. Languages are identified by their index in `doc_counts`."""

    def count_words(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            for chunk in batches.slice_texts(batch["text"]):
                words = batches.tokenize_letter_runs(batch["text"][chunk])
                languages = (
                    batch["language"][chunk].to_numpy()[words.rows].astype(np.int64)
                )
                packed_keys, counts = np.unique(
                    languages << 32 | words.codes, return_counts=True
                )
                decoded_words = words.distinct.take(packed_keys & 0xFFFFFFFF)
                yield pa.record_batch(
                    {"language": packed_keys >> 32, "word": decoded_words, "n": counts}
                )

    language_id = F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1
    is_sampled = (
        F.pmod(F.xxhash64("text"), F.lit(list(doc_counts.values()))[language_id])
        < sample_size
    )
    sample_df = labelled_df.filter(is_sampled).select(
        language_id.alias("language"), batches.sanitize_text("text").alias("text")
    )
    partial_counts_df = sample_df.distinct().mapInArrow(
        count_words, "language BIGINT, word STRING, n BIGINT"
    )
    return partial_counts_df.groupBy("language", "word").agg(F.sum("n").alias("n"))


def _compute_expected_counts(
    word_counts_df: DataFrame, vocabulary: Vocabulary, probabilities: np.ndarray
) -> np.ndarray:
    def compute_batch_counts(batch: pa.RecordBatch) -> np.ndarray:
        languages = batch["language"].to_numpy()
        weights = batch["n"].to_numpy()
        return sum(
            _Lattice(vocabulary, batch["word"][chunk]).expected_counts(
                probabilities, languages[chunk], weights[chunk]
            )
            for chunk in _slice_words(batch["word"], width=8)
        )

    return batches.sum_over_partitions(
        word_counts_df, compute_batch_counts, probabilities.shape
    )


def identify_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full `text`, and `score`, its posterior probability.

    The posterior includes a uniform background model, so text in a script not seen during training
    scores near 0. Ties between languages are broken alphabetically.

    Null texts, texts without letters, and all texts under a model trained on no data get `und` and
    0. Rows are scored independently, so duplicate rows get identical results and empty input gives
    empty output. Existing `lang_pred` and `score` columns are overwritten. No shuffle is required.
    """
    return with_struct_fields(docs_df, model.predict("text"))
