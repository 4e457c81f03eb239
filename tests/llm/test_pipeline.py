import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from streamgauge.storage.scratch import materialize
from tests.llm.building import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

STAGES = dict(corpus_pipeline.STAGES)
PASSAGE = generate_text(999, 60).replace("\n", " ")
ORIGINAL_TEXT = generate_text(998, 3_000)

CLEAN_DOCS = [
    (n, generate_text(n, 90, lang), lang, f"src{n % 9}")
    for n, lang in enumerate(["en", "en", "de", "es"] * 15)
]
PLANTED_DOCS = [
    (100, "12345 678", "en", "src0"),
    (101, generate_text(101, 90, "de"), None, None),
    (102, ORIGINAL_TEXT, "en", "src0"),
    (103, ORIGINAL_TEXT + " end", "en", "src0"),
    (104, f"{generate_text(104)} {PASSAGE} {generate_text(105)}", "en", "src0"),
    (105, f"{generate_text(106)} {PASSAGE} {generate_text(107)}", "en", "src0"),
    (106, PASSAGE, "en", "src0"),
]
EDGE_CASE_DOCS = [
    (200, None, None, None),
    (201, "", "en", "src0"),
    (None, generate_text(202, 50_000), "en", None),
    CLEAN_DOCS[0],
    CLEAN_DOCS[0],
]


def test_each_stage_processes_previous_stage_output(spark, pieces):
    docs_df = documents(spark, CLEAN_DOCS + PLANTED_DOCS + EDGE_CASE_DOCS)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        input_columns = docs_df.columns
        docs_df = stage_outputs[name] = materialize(
            stage(spark, with_conflicting_columns(docs_df), "unused")
        )
        assert name == "tokenization" or docs_df.columns == input_columns
    lang_identified, near_deduped, substring_deduped = (
        collect_by_id(stage_outputs[name])
        for name in ("language_id", "near_dedup", "substring_dedup")
    )

    assert {row[0] for row in CLEAN_DOCS + PLANTED_DOCS + EDGE_CASE_DOCS} - set(
        lang_identified
    ) == {100, 200, 201}
    assert lang_identified[101].lang == "de"
    assert set(lang_identified) - set(near_deduped) == {103} and stage_outputs[
        "near_dedup"
    ].count() == len(near_deduped)
    assert set(near_deduped) - set(substring_deduped) == {106}
    assert [
        n for n in substring_deduped if substring_deduped[n] != near_deduped[n]
    ] == [105]
    assert substring_deduped[
        105
    ].text == f"{generate_text(106)} {generate_text(107)}" and substring_deduped[
        105
    ].n_chars == len(
        substring_deduped[105].text
    )

    mixture = stage_outputs["mixing"].collect()
    assert set(mixture) <= set(substring_deduped.values()) and len(set(mixture)) < len(
        mixture
    )
    encoded = stage_outputs["tokenization"].collect()
    assert sorted(row.token_ids for row in encoded) == sorted(
        pieces.processor.encode(row.text) for row in mixture
    )
    assert all(row.lossless for row in encoded)


@pytest.mark.parametrize(
    ("name", "rows"),
    [("near_dedup", 3), ("substring_dedup", 5), ("mixing", None), ("tokenization", 5)],
)
def test_downstream_stages_handle_edge_case_rows(spark, name, rows):
    result = STAGES[name](
        spark, with_conflicting_columns(documents(spark, EDGE_CASE_DOCS)), "unused"
    ).collect()
    assert len(result) == rows if rows else {row.doc_id for row in result} == {0, None}


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_output_token_shares_match_mixture_weights(spark, sample_data):
    # Replicate each text under 30 IDs so that a leaf's last document is a small fraction of its budget.
    replicated_ids = F.expr("explode(sequence(doc_id * 30, doc_id * 30 + 29))")
    docs_df = (
        spark.read.parquet(f"{sample_data}/documents.parquet")
        .filter("n_chars < 2000")
        .withColumn("doc_id", replicated_ids)
    )
    source_shares = {"src0": 0.45, "src1": 0.2, "src3": 0.2, "src6": 0.15}
    docs_df = materialize(
        docs_df.withColumn(
            "source", F.lit(list(source_shares))[F.col("doc_id") % 4]
        ).repartition(4)
    )
    encoded_df = materialize(
        STAGES["tokenization"](
            spark, STAGES["mixing"](spark, docs_df, "unused"), "unused"
        )
    )

    for level, expected_shares in (
        ("source", source_shares),
        ("lang", {"en": 3 / 6, "de": 1 / 6, "es": 1 / 6, "fr": 1 / 6}),
    ):
        token_counts = dict(encoded_df.groupBy(level).sum("n_tokens").collect())
        assert {
            name: n / sum(token_counts.values()) for name, n in token_counts.items()
        } == pytest.approx(expected_shares, rel=0.07)
