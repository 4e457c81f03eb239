"""Pipeline that turns raw documents into a tokenized training mixture.

Each stage consumes the previous stage's output. Results are materialized as Parquet and read back,
so losing an executor recomputes at most part of one stage. All stages except the last return the
documents table schema.

Every stage processes texts without truncation, drops extra columns regardless of name, and returns empty
output for empty input. Documents are never dropped because of a null `lang`, `source` or `n_chars`.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgauge.llm import settings
from streamgauge.llm.batches import sanitize_text
from streamgauge.llm.corpus import Corpus, get_piece_model_path, use_small_batches
from streamgauge.llm.language import Vocabulary, identify_language, train_language_model
from streamgauge.llm.mixing import build_mixture
from streamgauge.llm.repeats import remove_duplicate_passages
from streamgauge.llm.simhash import drop_near_duplicates
from streamgauge.llm.tokenization import PieceModel, encode_documents
from streamgauge.session import build_session
from streamgauge.storage.scratch import materialize_stages

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _select_document_columns(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Configure the session for small batches and select only the document columns."""
    use_small_batches(spark)
    return docs.select(*DOCUMENT_COLUMNS)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the documents' own labels and set `lang` to its prediction.

    Drops documents whose text is null, has no letters or gets a low-confidence prediction, including ties
    between languages. If no document is labeled, all are dropped. Duplicate rows are kept or dropped together.
    """
    docs = _select_document_columns(spark, docs)
    model = train_language_model(docs, Vocabulary.of_model(get_piece_model_path()))
    identified_df = identify_language(docs, model).filter(
        F.col("score") >= settings.MIN_LANGUAGE_SCORE
    )
    return identified_df.withColumn("lang", F.col("lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping exactly one row with the smallest id (nulls last).

    Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(
        _select_document_columns(spark, docs),
        settings.SHINGLE_WORDS,
        settings.MAX_BIT_DISTANCE,
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages and boilerplate lines that occur earlier in the corpus, and recompute `n_chars`.

    Documents reduced to whitespace are dropped; those that were already null or empty are kept.
    A passage stays in the document with the smallest id (nulls last). Rows with the same id and text get the same edits.
    """
    docs = _select_document_columns(spark, docs)
    deduplicated_df = remove_duplicate_passages(
        docs,
        settings.REPEAT_UNIT,
        settings.MIN_REPEATED_WORDS,
        boilerplate=settings.BOILERPLATE_CONFIG,
    )
    retained_df = deduplicated_df.filter(
        (F.col("removed_chars") == 0) | F.col("text").rlike(r"\S")
    )
    return retained_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


def mix_to_recipe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture, with one row per document per epoch that uses it. Blank documents are excluded.

    Texts aren't tokenized yet, so size is measured in UTF-8 bytes, a better proxy for token count across languages
    than word count. A null source counts as web text. Rows with the same id and text are sampled together.
    """
    size_bytes = F.when(F.col("text").rlike(r"\S"), F.octet_length("text"))
    sized_df = _select_document_columns(spark, docs).withColumns(
        {"domain": settings.map_source_to_domain(F.col("source")), "size": size_bytes}
    )
    return build_mixture(sized_df, settings.MIXTURE_CONFIG, tokens="size").select(
        *DOCUMENT_COLUMNS
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row's text into `token_ids`; `lossless` flags whether they decode back to the text.

    Null or empty text produces no token ids. Duplicate rows are preserved.
    """
    encoded_df = encode_documents(
        _select_document_columns(spark, docs),
        PieceModel(get_piece_model_path()),
        with_decoded=True,
    )
    is_lossless = F.col("decoded") == sanitize_text("text")
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        is_lossless.alias("lossless"),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_to_recipe),
    ("tokenization", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in the directory `sf_dir`. Empty input produces an empty result.

    Each stage's intermediate data is deleted as soon as the next result no longer depends on it.
    """
    return materialize_stages(
        Corpus(spark, sf_dir).documents(),
        (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES),
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the encoded mixture")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
