"""Hash-based text deduplication at the paragraph, line, sentence or clause level.

Each unit is normalized and hashed, the digests are grouped across the corpus, and the first occurrence
of each is kept. Sequences of adjacent units are grouped the same way, because a duplicate passage may consist
of units that first appeared separately. So are short lines, because only frequency distinguishes boilerplate from
coincidence. These steps shuffle only digests and offsets; the texts are shuffled once, to remove the spans.
"""

import itertools
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamgauge.functions.values import with_pushdown_barrier
from streamgauge.llm import batches
from streamgauge.llm.rows import KEY_COLUMNS, decode_id_key, pack_with_key, unpack_rows
from streamgauge.operators.lookup import salted_join
from streamgauge.storage.scratch import materialize

# Delimiter pattern for each unit type. A unit includes its trailing whitespace, so units cover the text without gaps.
UNIT_DELIMITERS = {
    "paragraph": r"\n[^\S\n]*\n\s*",
    "line": r"\n\s*",
    "sentence": r"[\n.!?。！？](?:(?<![.!?])\s*|\s+)",
    "clause": r"[\n.!?,;:。！？，；：](?:(?<![.!?,;:])\s*|\s+)",
}

_UNITS_SCHEMA = "ARRAY<STRUCT<start: INT, length: INT, words: INT, digest: BIGINT>>"
_SPANS_SCHEMA = "ARRAY<STRUCT<start: INT, end: INT, kept_in: BIGINT>>"
# Duplicate types, stored in the `kind` column.
_UNIT, _SEQUENCE, _LINE = range(3)

# Approximate characters per word for scripts written without spaces: Han and kana;
# Thai, Lao, Tibetan, Myanmar and Khmer.
_UNSPACED_SCRIPT_CHARS_PER_WORD = {
    "\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff": 2,
    "\u0e00-\u109f\u1780-\u17ff": 5,
}
_UNSPACED_SCRIPT_PATTERN = re.compile(f"[{''.join(_UNSPACED_SCRIPT_CHARS_PER_WORD)}]")


@dataclass(frozen=True)
class BoilerplateConfig:
    """Boilerplate thresholds: whole lines of at least `min_words` words that occur at least `min_repeats` times in the corpus."""

    min_repeats: int = 10
    min_words: int = 3


def _estimate_unspaced_word_count(text: str) -> int:
    return sum(
        len(re.findall(f"[{char_ranges}]", text)) // chars_per_word
        for char_ranges, chars_per_word in _UNSPACED_SCRIPT_CHARS_PER_WORD.items()
    )


def _split_into_units(
    text: str, delimiter: re.Pattern, max_words: int | None
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (start, length, word count, digest) for each non-blank unit with at most `max_words` whitespace-separated words."""
    has_unspaced_script = not text.isascii() and _UNSPACED_SCRIPT_PATTERN.search(text)
    for start, end in itertools.pairwise(
        [0, *(match.end() for match in delimiter.finditer(text)), len(text)]
    ):
        unit = text[start:end]
        if max_words is not None and len(unit.split(maxsplit=max_words)) > max_words:
            continue
        if words := unicodedata.normalize("NFKC", unit).casefold().split():
            normalized = " ".join(words)
            word_count = (
                max(len(words), _estimate_unspaced_word_count(normalized))
                if has_unspaced_script
                else len(words)
            )
            yield start, end - start, word_count, xxhash.xxh3_64_intdigest(
                normalized.encode()
            )


def _build_unit_lists(unit_matrix: np.ndarray, list_sizes: np.ndarray) -> pa.Array:
    """Convert (start, length, word count, digest) rows into Arrow lists of structs with the given `list_sizes`."""
    start, length, words, digest = unit_matrix.T
    fields = [
        start.astype(np.int32),
        length.astype(np.int32),
        words.astype(np.int32),
        digest.copy(),
    ]
    values = pa.StructArray.from_arrays(fields, ["start", "length", "words", "digest"])
    return batches.build_list_array(values, batches.lengths_to_offsets(list_sizes))


def units(
    text: Column | str, unit: str = "line", max_words: int | None = None
) -> Column:
    """Split the full text into an array of (start, length, words, digest) units, with zero-based code point offsets.

    Units that differ only in case, whitespace or Unicode compatibility forms have the same digest. For scripts
    without spaces, the word count is estimated from the character count. Units with more than `max_words`
    whitespace-separated words are omitted.
    """
    delimiter = re.compile(UNIT_DELIMITERS[unit])

    def compute_batch(texts: pa.Array) -> pa.Array:
        units_per_text = [
            list(_split_into_units(text, delimiter, max_words))
            for text in texts.to_pylist()
        ]
        flat_values = np.fromiter(
            itertools.chain.from_iterable(
                itertools.chain.from_iterable(units_per_text)
            ),
            np.uint64,
        )
        return _build_unit_lists(
            flat_values.view(np.int64).reshape(-1, 4),
            np.array([len(text_units) for text_units in units_per_text]),
        )

    return batches.apply_text_udf(compute_batch, _UNITS_SCHEMA, text)


def _build_unit_sequences(repeated_units: Column | str, min_words: int) -> Column:
    """For each of a document's `repeated_units` (sorted by start), build the shortest adjacent run from it that reaches `min_words` words.

    The result has the same schema as `units`. Any longer duplicate starts with one of these sequences. Sequences whose
    units all first occurred in one document are omitted, because those units alone trigger their removal.
    """

    def compute_batch(unit_lists: pa.Array) -> pa.Array:
        rows = pc.list_parent_indices(unit_lists).to_numpy()
        flat_units = unit_lists.flatten()
        start, length, words, digest, source_doc = (
            flat_units.field(name).to_numpy()
            for name in ("start", "length", "words", "digest", "kept_in")
        )
        end = start + length
        word_offsets = batches.lengths_to_offsets(words)
        run_ids = batches.lengths_to_offsets(
            (rows[1:] != rows[:-1]) | (start[1:] != end[:-1])
        )
        source_run_ids = batches.lengths_to_offsets(source_doc[1:] != source_doc[:-1])
        last = np.searchsorted(word_offsets, word_offsets[:-1] + min_words) - 1
        first = np.flatnonzero(last < len(flat_units))
        last = last[first]
        is_candidate = (run_ids[first] == run_ids[last]) & (
            source_run_ids[first] != source_run_ids[last]
        )
        first, last = first[is_candidate], last[is_candidate]
        hashes = (
            xxhash.xxh3_64_intdigest(digest[i : j + 1].tobytes())
            for i, j in zip(first, last, strict=True)
        )
        sequence_digests = np.fromiter(hashes, np.uint64, len(first)).view(np.int64)
        columns = [
            start[first],
            end[last] - start[first],
            word_offsets[last + 1] - word_offsets[first],
            sequence_digests,
        ]
        return _build_unit_lists(
            np.column_stack(columns),
            np.bincount(rows[first], minlength=len(unit_lists)),
        )

    return batches.apply_arrow_udf(compute_batch, _UNITS_SCHEMA, repeated_units)


def _find_repeated_entries(
    df: DataFrame, order_cols: list[str], column: Column | str, min_count: int = 2
) -> DataFrame:
    """Explode the arrays in `column` and return the entries that occur at least `min_count` times.

    `kept_in` is the id key of the entry's first occurrence by `order_cols`, and `later` flags all other occurrences.
    """
    occurrences_df = df.select(*order_cols, F.inline(column))

    # The minimum is partially aggregated before the shuffle, and the count tells the join which skewed keys to salt.
    sort_key = F.struct(*order_cols, "start")
    first_occurrences_df = occurrences_df.groupBy("digest", "words").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n")
    )
    repeated_df = materialize(first_occurrences_df.filter(F.col("n") >= min_count))
    is_duplicate = F.struct(*KEY_COLUMNS, "start") != F.struct(
        *(F.col("first")[name].alias(name) for name in (*KEY_COLUMNS, "start"))
    )
    joined_df = salted_join(
        occurrences_df,
        repeated_df,
        ["digest", "words"],
        "n",
        spread_by=(*KEY_COLUMNS, "start"),
    )
    return joined_df.select(
        *occurrences_df.columns,
        F.col("first.id_key").alias("kept_in"),
        is_duplicate.alias("later"),
    )


def _find_duplicate_occurrences(
    docs: DataFrame,
    unit: str,
    rank: Column | None,
    min_words: int = 1,
    boilerplate: BoilerplateConfig | None = None,
) -> DataFrame:
    """Return each duplicate unit in `docs` (from `pack_with_key`), with the id key of its first occurrence.

    Duplicate unit sequences and `boilerplate` lines are included too, distinguished by `kind`. Units are omitted for documents
    with fewer than `min_words` repeated words. Lines of at least `min_words` words are omitted, as they are removed as passages anyway.
    """
    rank_cols = (
        [] if rank is None else [rank.isNull().alias("unranked"), rank.alias("rank")]
    )
    ranked_df = docs.select("*", *rank_cols)
    order_cols = ranked_df.columns[len(docs.columns) :] + list(KEY_COLUMNS)
    fields = ("start", "length", "words", "kept_in")
    short_line_cols = (
        [units("row.text", "line", min_words - 1).alias("lines")] if boilerplate else []
    )
    hashed_df = materialize(
        ranked_df.select(
            *order_cols, units("row.text", unit).alias("units"), *short_line_cols
        )
    )

    def select_duplicates(entries_df: DataFrame, kind: int) -> DataFrame:
        return entries_df.filter("later").select(
            *KEY_COLUMNS, *fields, F.lit(kind).alias("kind")
        )

    repeated_units_df = _find_repeated_entries(hashed_df, order_cols, "units")
    duplicates_df = select_duplicates(repeated_units_df, _UNIT)
    if min_words > 1:
        # A sequence can only repeat if all its units do, but some of those units may be first occurrences.
        sorted_units = F.sort_array(F.collect_set(F.struct(*fields, "digest", "later")))
        per_document_df = repeated_units_df.groupBy(*order_cols).agg(
            sorted_units.alias("units"), F.sum("words").alias("words")
        )
        duplicate_units = F.transform(
            F.filter("units", lambda entry: entry.later),
            lambda entry: entry.dropFields("digest"),
        )
        array_cols = duplicate_units.alias("units"), _build_unit_sequences(
            "units", min_words
        ).alias("sequences")
        candidates_df = materialize(
            per_document_df.filter(F.col("words") >= min_words).select(
                *order_cols, *array_cols
            )
        )
        duplicates_df = select_duplicates(
            candidates_df.select(*KEY_COLUMNS, F.inline("units")), _UNIT
        )
        duplicates_df = duplicates_df.union(
            select_duplicates(
                _find_repeated_entries(candidates_df, order_cols, "sequences"),
                _SEQUENCE,
            )
        )
    if boilerplate:
        lines = F.filter("lines", lambda line: line["words"] >= boilerplate.min_words)
        duplicates_df = duplicates_df.union(
            select_duplicates(
                _find_repeated_entries(
                    hashed_df, order_cols, lines, boilerplate.min_repeats
                ),
                _LINE,
            )
        )
    return duplicates_df


def _compute_removal_spans(duplicates: pa.Array, min_words: int) -> pa.Array:
    """Compute the spans to remove from each document's `duplicates` (sorted by start). Line spans may overlap other spans."""
    rows = pc.list_parent_indices(duplicates).to_numpy()
    flat_duplicates = duplicates.flatten()
    start, length, words, source_doc, kind = (
        field.to_numpy() for field in flat_duplicates.flatten()
    )
    unit_idx, sequence_idx, line_idx = (
        np.flatnonzero(kind == target_kind) for target_kind in (_UNIT, _SEQUENCE, _LINE)
    )
    position_key = rows << 32 | start
    is_passage_start = (
        position_key[unit_idx]
        != np.append(-1, position_key[unit_idx] + length[unit_idx])[:-1]
    )
    passage_ids = np.cumsum(is_passage_start)

    # Score each unit as evidence for removing its passage: the number of words its source document contributes to the
    # passage if that reaches `min_words`, otherwise a lower score of 1 if the unit starts a duplicate sequence.
    passage_source_ids = np.unique(
        passage_ids << 32 | np.unique(source_doc[unit_idx], return_inverse=True)[1],
        return_inverse=True,
    )[1]
    source_words = np.bincount(passage_source_ids, words[unit_idx])[passage_source_ids]
    matched_by_sequence = (source_words < min_words) & np.isin(
        position_key[unit_idx], position_key[sequence_idx]
    )
    scores = np.where(source_words < min_words, matched_by_sequence, source_words)
    evidence_idx = unit_idx.copy()
    evidence_idx[matched_by_sequence] = sequence_idx[
        np.searchsorted(
            position_key[sequence_idx], position_key[unit_idx[matched_by_sequence]]
        )
    ]
    best_per_passage = np.lexsort((-scores, passage_ids))[is_passage_start]
    should_remove = scores[best_per_passage] > 0

    passage_indices = (
        unit_idx[is_passage_start],
        unit_idx[np.roll(is_passage_start, -1)],
        evidence_idx[best_per_passage],
    )
    first, last, source_idx = (
        np.append(indices[should_remove], line_idx) for indices in passage_indices
    )
    fields = [start[first], start[last] + length[last], source_doc[source_idx]]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "kept_in"])
    spans = spans.take(np.argsort(position_key[first], kind="stable"))
    return batches.build_list_array(
        spans,
        batches.lengths_to_offsets(np.bincount(rows[first], minlength=len(duplicates))),
    )


def _cut(text: str, passages: list[dict]) -> dict:
    """Remove `passages` (sorted by start) from `text`; return the new text and removed spans, merging any that touch or overlap."""
    spans = passages[:1]
    for passage in passages[1:]:
        if passage["start"] <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], passage["end"])
        else:
            spans.append(passage)
    kept_segments, position = [], 0
    for span in spans:
        start, end = span["start"], span["end"]
        content_end = start + len(text[start:end].rstrip())
        if start and text[start - 1] != "\n" and "\n" in text[content_end:end]:
            # The start of the line is kept, so preserve its line break too.
            span["end"] = text.index("\n", content_end)
        kept_segments.append(text[position:start])
        position = span["end"]
    return {"text": "".join([*kept_segments, text[position:]]), "spans": spans}


def remove_duplicate_passages(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 1,
    rank: str | None = None,
    boilerplate: BoilerplateConfig | None = None,
) -> DataFrame:
    """Remove from each `text` the units that occur earlier in the same document or in another one.

    Documents are ordered by the `rank` column, if given, and then by `doc_id`, with nulls last. Adjacent
    duplicate units form a passage. A passage is removed if a single document contains the first occurrence of at
    least `min_words` of its words, or if a run of its units with that many words already occurred in the same
    order, regardless of where each unit first appeared. With `min_words` above 1, common phrases are kept unless they
    are part of such a passage. Shorter `boilerplate` lines are also removed, except for their first occurrence as a line.

    Two columns are added, overwriting any with the same name. `removed_spans` lists the passages as (start,
    end, kept_in): zero-based, end-exclusive code point offsets into the original text, and the id of the source
    document, or of the document where the sequence or line first occurred. `removed_chars` is their total length.

    All rows are kept, even if their entire text is removed. Null and empty texts are unchanged. Rows with the same id
    and text get the same result and count as one document, except when counting line frequency. Empty input
    yields empty output.
    """
    keyed_df = pack_with_key(docs)
    duplicates_df = _find_duplicate_occurrences(
        keyed_df,
        unit,
        None if rank is None else F.col("row")[rank],
        min_words,
        boilerplate,
    )
    sorted_duplicates = F.sort_array(
        F.collect_set(F.struct("start", "length", "words", "kept_in", "kind"))
    )
    removal_spans = batches.apply_arrow_udf(
        lambda duplicates: _compute_removal_spans(duplicates, min_words),
        _SPANS_SCHEMA,
        "repeats",
    )
    per_document_df = duplicates_df.groupBy(*KEY_COLUMNS).agg(
        sorted_duplicates.alias("repeats")
    )
    affected_df = materialize(
        per_document_df.select(
            *KEY_COLUMNS, with_pushdown_barrier(passages=removal_spans)
        ).filter("size(passages) > 0")
    )

    def remove_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), passages.to_pylist(), strict=True)
        results = [
            _cut(text, text_passages) if text_passages else None
            for text, text_passages in rows
        ]
        return pa.array(
            results, pa.struct({"text": pa.string(), "spans": passages.type})
        )

    text_if_affected = F.when(
        F.col("passages").isNotNull(), batches.sanitize_text("row.text")
    )
    passages_with_ids = F.transform(
        "passages",
        lambda passage: passage.withField("kept_in", decode_id_key(passage["kept_in"])),
    )
    removal_result = batches.apply_arrow_udf(
        remove_passages,
        f"text STRING, spans {_SPANS_SCHEMA}",
        text_if_affected,
        passages_with_ids,
    )
    joined_df = keyed_df.join(affected_df, list(KEY_COLUMNS), "left").select(
        "row", with_pushdown_barrier(cut=removal_result)
    )
    spans = F.coalesce("cut.spans", F.array().cast(_SPANS_SCHEMA))
    text = F.when(F.size(spans) > 0, F.col("cut.text")).otherwise(F.col("row.text"))
    return unpack_rows(
        joined_df.withColumn("row", F.col("row").withField("text", text)),
        removed_spans=spans,
        removed_chars=F.aggregate(
            spans,
            F.lit(0).cast("bigint"),
            lambda acc, span: acc + span.end - span.start,
        ),
    )
