"""Ranked lexical search: exact top-k retrieval for each query, using integer BM25 scores.

One pass over the texts materializes the postings for the query terms, from which Spark aggregates the corpus
statistics. Each task then indexes its postings shard by shard and searches them best-first (see `postings`),
carrying each query's score threshold from one shard to the next. Neither texts nor postings are shuffled, so a
term that appears in every document doesn't become a hot key; only each task's top hits are merged.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamgauge.llm import batches
from streamgauge.llm.postings import PostingLists
from streamgauge.llm.rows import with_struct_fields
from streamgauge.llm.terms import extract_terms
from streamgauge.storage.scratch import materialize

_POSTINGS_SCHEMA = "length BIGINT, terms ARRAY<INT>, counts ARRAY<INT>"
_HITS_SCHEMA = "query BIGINT, doc_id BIGINT, score BIGINT"
# Fixed size added to each query, so that a block of empty queries is bounded too.
_QUERY_BYTES = 64
# Each query's hits are first merged within this many groups, so the final merge doesn't grow with the corpus.
_MERGE_GROUPS = 256


@dataclass(frozen=True)
class Bm25:
    """BM25 with k1 in tenths and b in hundredths. Scores are integers, so summation order can't affect ranking."""

    k1_tenths: int = 12
    b_hundredths: int = 75

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_hundredths <= 100:
            raise ValueError("k1 can't be negative, and b lies between 0 and 1")

    def weights(self, doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
        """Return the inverse document frequency (IDF) of each term, in thousandths."""
        idfs = (
            math.log((2 * num_docs + 2) / (2 * doc_freq + 1))
            for doc_freq in doc_freqs.tolist()
        )
        return np.array([math.floor(1000 * idf) for idf in idfs], np.int64)

    def norms(
        self, doc_lengths: np.ndarray, num_docs: int, total_length: int
    ) -> np.ndarray:
        """Return each document's length normalization, in hundredths. Intermediate products may exceed 64 bits."""
        b = self.b_hundredths
        return np.array(
            [
                100 - b + b * length * num_docs // total_length
                for length in doc_lengths.tolist()
            ],
            np.int64,
        )

    def impacts(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the term frequency saturation of each posting, in millionths."""
        term_freqs = term_freqs.astype(np.int64)
        return (
            1_000_000_000 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)
        )


def _count_terms(texts: pa.Array, vocabulary: pa.Array) -> pa.StructArray:
    """Return each text's length in terms, the IDs of the `vocabulary` terms it contains, and their frequencies."""
    terms, lengths = extract_terms(texts)
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    in_vocab = term_ids >= 0
    packed_keys, counts = np.unique(
        np.repeat(np.arange(len(texts)), lengths)[in_vocab] << 32 | term_ids[in_vocab],
        return_counts=True,
    )
    offsets = batches.lengths_to_offsets(
        np.bincount(packed_keys >> 32, minlength=len(texts))
    )
    list_arrays = (
        batches.build_list_array(values.astype(np.int32), offsets)
        for values in (packed_keys & 0xFFFFFFFF, counts)
    )
    return pa.StructArray.from_arrays(
        [pa.array(lengths), *list_arrays], ["length", "terms", "counts"]
    )


def _compute_corpus_statistics(
    postings_df: DataFrame, vocab_size: int
) -> tuple[np.ndarray, int, int]:
    """Return each term's document frequency, the number of documents with any terms, and their total length."""

    def count_doc_freqs(batch: pa.RecordBatch) -> np.ndarray:
        return np.bincount(batch["terms"].flatten().to_numpy(), minlength=vocab_size)

    doc_freqs = batches.sum_over_partitions(
        postings_df.select("terms"), count_doc_freqs, (vocab_size,)
    )
    num_docs, total_length = postings_df.agg(
        F.count_if(F.col("length") > 0), F.sum("length")
    ).first()
    return doc_freqs.astype(np.int64), num_docs, total_length or 0


def _iter_shards(
    record_batches: Iterable[pa.RecordBatch], min_postings: int
) -> Iterator[pa.Table]:
    """Regroup a task's documents into shards of `min_postings` to about twice that. The last may be smaller."""
    buffer, num_postings = [], 0
    for batch in record_batches:
        posting_counts = (
            pc.list_value_length(batch["terms"]).to_numpy().astype(np.int64)
        )
        for chunk in batches.slice_by_size(posting_counts, min_postings):
            buffer = [*buffer, batch[chunk]]
            num_postings = num_postings + posting_counts[chunk].sum()
            if num_postings >= min_postings:
                yield pa.Table.from_batches(buffer)
                buffer, num_postings = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _select_top_k_hits(hits: pa.Table, k: int) -> pa.Table:
    """Return the top `k` hits for each query, in rank order."""
    ranked = hits.sort_by(
        [("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")]
    )
    return ranked.filter(batches.mask_first_n_per_group(ranked["query"].to_numpy(), k))


def _search_block(
    docs_df: DataFrame,
    query_block: pa.Table,
    k: int,
    scoring: Bm25,
    shard_postings: int,
) -> DataFrame:
    """Return each partition's top `k` documents for every query in `query_block`."""
    query_keys = query_block["query"].to_numpy()
    query_texts = query_block["text"].combine_chunks()
    vocabulary = extract_terms(query_texts)[0].unique()
    _, query_terms, query_term_freqs = _count_terms(query_texts, vocabulary).flatten()
    term_counts = batches.apply_text_udf(
        lambda texts: _count_terms(texts, vocabulary), _POSTINGS_SCHEMA, "text"
    )
    postings_df = materialize(
        with_struct_fields(
            docs_df.select(F.col("doc_id").cast("bigint"), "text"), term_counts
        ).drop("text")
    )
    doc_freqs, num_docs, total_length = _compute_corpus_statistics(
        postings_df, len(vocabulary)
    )
    offsets = query_terms.offsets.to_numpy()
    term_ids = query_terms.flatten().to_numpy()
    weights = (
        scoring.weights(doc_freqs, num_docs)[term_ids]
        * query_term_freqs.flatten().to_numpy()
    )

    def search_shard(shard: pa.Table, thresholds: np.ndarray) -> pa.Table:
        doc_terms, term_freqs = (
            shard[name].combine_chunks() for name in ("terms", "counts")
        )
        doc_rows = pc.list_parent_indices(doc_terms).to_numpy()
        norms = scoring.norms(shard["length"].to_numpy(), num_docs, total_length)
        impacts = scoring.impacts(term_freqs.flatten().to_numpy(), norms[doc_rows])
        index = PostingLists(
            len(shard),
            len(doc_freqs),
            doc_terms.flatten().to_numpy(),
            doc_rows,
            impacts,
        )
        hit_rows, scores, _ = zip(
            *(
                index.best(term_ids[start:end], weights[start:end], k, min_score)
                for start, end, min_score in zip(
                    offsets[:-1], offsets[1:], thresholds, strict=True
                )
            ),
            strict=True,
        )
        query_indices = np.repeat(np.arange(len(hit_rows)), list(map(len, hit_rows)))
        doc_ids = shard["doc_id"].take(np.concatenate(hit_rows))
        return pa.table(
            {"query": query_indices, "doc_id": doc_ids, "score": np.concatenate(scores)}
        )

    def search_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_hits = None
        thresholds = np.ones(len(query_keys), np.int64)
        for shard in _iter_shards(record_batches, shard_postings):
            hits = search_shard(shard.sort_by("doc_id"), thresholds)
            top_hits = _select_top_k_hits(
                hits if top_hits is None else pa.concat_tables([top_hits, hits]), k
            )
            kth_hits = top_hits.filter(
                ~batches.mask_first_n_per_group(top_hits["query"].to_numpy(), k - 1)
            )
            thresholds[kth_hits["query"].to_numpy()] = kth_hits["score"].to_numpy()
        if top_hits is not None:
            yield from top_hits.set_column(
                0, "query", pa.array(query_keys[top_hits["query"].to_numpy()])
            ).to_batches()

    return postings_df.filter(F.size("terms") > 0).mapInArrow(
        search_partition, _HITS_SCHEMA
    )


def _rank_hits(hits_df: DataFrame, k: int, *partition_cols: str) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    return hits_df.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def search(
    docs_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    scoring: Bm25 = Bm25(),
    block_bytes: int = 4 << 20,
    shard_postings: int = 1_000_000,
) -> DataFrame:
    """Return the top `k` documents for each query (`query_id`, `text`) as `query_id`, `rank`, `doc_id` and `score`.

    A score is the sum of weight times impact over the query's terms, including repeats; see `terms` for
    tokenization. Only positive scores are returned. Ranks start at 1, with ties broken by ascending ID, nulls last.
    Texts are not truncated, and the corpus statistics cover every document with at least one term.

    Queries are sent to the tasks in blocks of about `block_bytes`, each requiring one pass over the corpus, and a
    task indexes about `shard_postings` postings at a time. Neither limit affects the result.

    Null and empty texts have no terms: such documents never match, and such queries return no rows. Inputs are
    not deduplicated, so each duplicate document gets its own rank and each duplicate query its own results.
    IDs may be null, other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    sanitized_df = queries_df.select(
        "query_id", batches.sanitize_text("text").alias("text")
    )
    keyed_queries_df = materialize(
        sanitized_df.withColumn("query", F.monotonically_increasing_id())
    )
    num_blocks = math.ceil(
        (
            keyed_queries_df.agg(F.sum(F.octet_length("text") + _QUERY_BYTES)).first()[
                0
            ]
            or 0
        )
        / block_bytes
    )

    block_results = [
        docs_df.sparkSession.createDataFrame([], f"{_HITS_SCHEMA}, rank INT").limit(0)
    ]
    for block_id in range(num_blocks):
        query_block = (
            keyed_queries_df.filter(
                F.pmod(F.xxhash64("query"), F.lit(num_blocks)) == block_id
            )
            .select("query", "text")
            .toArrow()
        )
        if len(query_block):
            hits_df = _search_block(docs_df, query_block, k, scoring, shard_postings)
            salted_df = hits_df.withColumn(
                "group", F.pmod(F.xxhash64("doc_id"), F.lit(_MERGE_GROUPS))
            )
            block_results.append(
                materialize(
                    _rank_hits(
                        _rank_hits(salted_df, k, "query", "group").drop("group"),
                        k,
                        "query",
                    )
                )
            )
    results_df = reduce(DataFrame.unionByName, block_results).join(
        keyed_queries_df.drop("text"), "query"
    )
    return results_df.select("query_id", "rank", "doc_id", "score")
