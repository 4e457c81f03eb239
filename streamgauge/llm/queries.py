"""Queries that run each operator with its production parameters over a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge.llm import settings
from streamgauge.llm.corpus import Corpus, in_fold, get_piece_model_path
from streamgauge.llm.language import Vocabulary, identify_language, train_language_model
from streamgauge.llm.lexical_search import search
from streamgauge.llm.licenses import get_distinct_labels, scan_licenses
from streamgauge.llm.mixing import build_mixture
from streamgauge.llm.neighbours import build_index
from streamgauge.llm.quality import score_quality
from streamgauge.llm.repeats import remove_duplicate_passages
from streamgauge.llm.rows import with_struct_fields
from streamgauge.llm.simhash import find_near_duplicate_groups
from streamgauge.llm.tokenization import PieceModel, encode_documents
from streamgauge.llm.toxicity import (
    score_toxicity,
    estimate_toxic_prior,
    train_toxicity_model,
)
from streamgauge.llm.url_filter import apply_url_rules
from streamgauge.llm.whitening import (
    fit_whitening,
    identity_error,
    is_finite_vector,
    whiten,
)

# DuckDB reference query for `url_verdicts`, using string comparisons instead of an automaton.
URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM urls LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, rules.verdict
    FROM rules
    WHERE ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
    ORDER BY length(rule) DESC
    LIMIT 1
) AS best ON true
"""

# DuckDB reference query for `benchmark_matches`, scoring every document that shares a term with an item.
BENCHMARK_MATCHES_SQL = r"""
WITH texts AS (
    SELECT 'document' AS kind, row_number() OVER () AS place, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', row_number() OVER (), item_id, text FROM benchmark
), counts AS MATERIALIZED (
    SELECT kind, place, id, term, count(*) AS tf
    FROM (
        SELECT kind, place, id, unnest(regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
        FROM texts
    )
    GROUP BY ALL
), postings AS (
    SELECT *, sum(tf) OVER (PARTITION BY place) AS length, count(*) OVER (PARTITION BY term) AS df,
           count(DISTINCT place) OVER () AS documents, sum(tf) OVER () AS total_length
    FROM counts
    WHERE kind = 'document'
), scores AS (
    SELECT items.place AS item, items.id AS item_id, postings.id AS doc_id,
           sum(items.tf * floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT * (
               1000000000 * postings.tf // (1000 * postings.tf + 12 * (75 + 25 * length * documents // total_length))
           ))::BIGINT AS score
    FROM counts AS items JOIN postings USING (term)
    WHERE items.kind = 'item'
    GROUP BY items.place, items.id, postings.place, postings.id
)
SELECT item_id, (row_number() OVER (PARTITION BY item ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
"""

# DuckDB reference query for the exact-match columns of `license_notices`, using word-by-word comparison.
EXACT_LICENSE_MENTIONS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place
    FROM (
        SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                          '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM documents
    )
), labelled AS (
    SELECT doc_id, place,
           CASE WHEN ahead = ['gnu', 'general', 'public', 'license'] THEN 'gpl'
                WHEN ahead[:2] = ['apache', 'license'] THEN 'apache'
                WHEN ahead[:2] = ['cc', 'by'] THEN 'cc-by'
                WHEN ahead[:2] = ['mit', 'license'] THEN 'mit' END AS label
    FROM (
        SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS ahead
        FROM words
    )
)
SELECT doc_id, count(place) AS n_words, count(label) AS n_base,
       min(place) FILTER (label IS NOT NULL) AS first_word, max(place) FILTER (label IS NOT NULL) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM documents LEFT JOIN labelled USING (doc_id)
GROUP BY doc_id
"""


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mixture, with one row per document for each epoch in which it is used."""
    docs = Corpus(spark, sf_dir).documents()
    return build_mixture(
        docs.withColumn("domain", settings.map_source_to_domain(F.col("source"))),
        settings.MIXTURE_CONFIG,
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the `held_out` fold (one of four)."""
    docs = Corpus(spark, sf_dir).documents().withColumn("held_out", in_fold(2, folds=4))
    model = train_language_model(
        docs.filter("NOT held_out"), Vocabulary.of_model(get_piece_model_path())
    )
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the `held_out` fold (one of five).

    The labels provide the confirmed toxic documents and the class prior, but no negative examples.
    """
    corpus = Corpus(spark, sf_dir)
    held_out = in_fold(0, folds=5)
    docs = corpus.documents()
    labels = corpus.labels().filter(~held_out)
    model = train_toxicity_model(
        docs, labels.filter("toxic = 1"), estimate_toxic_prior(docs, labels)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def piece_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 hashes of its token ids and decoded text."""
    docs = Corpus(spark, sf_dir).documents()
    return encode_documents(
        docs, PieceModel(get_piece_model_path()), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(
        Corpus(spark, sf_dir).documents(),
        settings.SHINGLE_WORDS,
        settings.MAX_BIT_DISTANCE,
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    embeddings = Corpus(spark, sf_dir).embeddings()
    return build_index(embeddings).search(embeddings.filter("vec_id % 50 = 0"), k=5)


def texts_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document, and report the removed spans."""
    docs = Corpus(spark, sf_dir).documents().select("doc_id", "text")
    return remove_duplicate_passages(
        docs,
        settings.REPEAT_UNIT,
        settings.MIN_REPEATED_WORDS,
        boilerplate=settings.BOILERPLATE_CONFIG,
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the allow or block verdict for each page's URL, along with the matching rule."""
    return apply_url_rules(Corpus(spark, sf_dir).pages(), settings.URL_RULES).drop(
        "url"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the `held_out` fold (one of five)."""
    corpus = Corpus(spark, sf_dir)
    held_out = in_fold(0, folds=5)
    labels = corpus.labels().filter(~held_out).withColumnRenamed("quality", "label")
    scored_df = score_quality(corpus.documents(), labels, threshold=0.3)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 documents by lexical match score for each benchmark item."""
    corpus = Corpus(spark, sf_dir)
    queries_df = corpus.benchmark().withColumnRenamed("item_id", "query_id")
    matches_df = search(
        corpus.documents(), queries_df, settings.SEARCH_RESULTS, settings.SEARCH_SCORING
    )
    return matches_df.withColumnRenamed("query_id", "item_id")


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses each document mentions, with the count and positions of exact matches for the four most common."""
    scanned_df = scan_licenses(Corpus(spark, sf_dir).documents(), settings.NOTICES)
    base_phrases = [notice.phrase for notice in settings.BASE_NOTICES]
    exact_matches = F.filter(
        "findings",
        lambda finding: (finding["edits"] == 0) & finding["phrase"].isin(base_phrases),
    )
    base_col = F.col("base")
    return scanned_df.withColumn("base", exact_matches).select(
        "doc_id",
        "n_words",
        F.size(base_col).cast("bigint").alias("n_base"),
        F.array_min(base_col["word"]).cast("bigint").alias("first_word"),
        F.array_max(base_col["word"]).cast("bigint").alias("last_word"),
        F.array_join(get_distinct_labels(base_col), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def _quantize(entry: Column) -> Column:
    """Quantize an embedding element to an integer; return null if it is not finite or overflows 64 bits."""
    scaled = entry.cast("double") * settings.QUANTIZATION_STEPS
    return F.when(
        F.abs(scaled) < 2.0**63,
        F.try_add(F.floor(scaled), F.lit(settings.QUANTIZATION_ZERO)),
    )


def _scaled_squared_deviation(vectors_df: DataFrame, count: int) -> Column:
    """Return the squared distance of `x` from the mean of all `count` vectors, times `count` squared; null on 64-bit overflow."""
    entries_df = vectors_df.select(F.posexplode("x").alias("place", "entry"))
    sums_df = entries_df.groupBy("place").agg(
        F.try_sum(F.try_subtract("entry", F.lit(settings.QUANTIZATION_ZERO)))
    )
    dimension_totals = F.lit([total for _, total in sorted(sums_df.collect())]).cast(
        "array<bigint>"
    )

    def compute_scaled_deviation(entry: Column, total: Column) -> Column:
        steps = F.try_subtract(entry, F.lit(settings.QUANTIZATION_ZERO))
        return F.try_subtract(F.try_multiply(steps, F.lit(count)), total)

    deviations = F.zip_with("x", dimension_totals, compute_scaled_deviation)
    return F.aggregate(
        deviations,
        F.lit(0).cast("bigint"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantize and whiten all finite embeddings, returning one row per embedding for each of the top 32 principal components.

    `n` is the embedding count, `deviation` the exact squared distance from the mean times `n` squared, `explained` the
    component's explained variance ratio, and `identity_error` the whitened covariance's largest deviation from the identity.
    """
    embeddings = Corpus(spark, sf_dir).embeddings().select("vec_id", "embedding")
    quantized_df = with_struct_fields(
        embeddings, F.struct(F.transform("embedding", _quantize).alias("x"))
    )
    whitening = fit_whitening(quantized_df, settings.WHITENED_COMPONENTS, "x")
    deviation = _scaled_squared_deviation(
        quantized_df.filter(is_finite_vector(F.col("x"))), whitening.count
    )
    whitened_df = whiten(quantized_df, whitening, "x").select(
        "vec_id", "whitened", deviation.alias("deviation")
    )
    return whitened_df.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(whitening.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(whitening.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        F.lit(identity_error(quantized_df, whitening, "x")).alias("identity_error"),
    )
