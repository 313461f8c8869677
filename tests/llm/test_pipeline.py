"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

import numpy as np
import pytest

import corpus_pipeline
from quayside.llm.plans import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    random_text,
    with_edge_case_ids,
)
from tests.support.compare import values

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = random_text(500, 51)
CLEAN_TEXTS = {doc_id: random_text(doc_id, 80) for doc_id in range(60)}
# These pass every quality rule, so only their labels identify them as low quality.
SYMBOL_HEAVY_TEXTS = {
    doc_id: random_text(doc_id, 80).replace(" ", "!! ") for doc_id in range(100, 130)
}
DEFECTIVE_TEXTS = {
    200: None,
    201: "",
    202: "too short",
    203: CLEAN_TEXTS[3],
    204: f"{CLEAN_TEXTS[4]} more",
    205: f"{random_text(205, 40)}<{PASSAGE}>",
    206: f"[{PASSAGE}]{random_text(206, 40)}",
    207: random_text(207, 20_000),
}


def write_corpus(spark, corpus_dir, texts: list[tuple]) -> str:
    rows = [
        (doc_id, text, None, "web", text and len(text) or 0) for doc_id, text in texts
    ]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id in CLEAN_TEXTS))
        for doc_id, _ in texts
        if doc_id not in DEFECTIVE_TEXTS
    ]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_defects(spark, tmp_path, library_ids):
    expected = CLEAN_TEXTS | SYMBOL_HEAVY_TEXTS | DEFECTIVE_TEXTS
    corpus_dir = write_corpus(spark, tmp_path, [*expected.items(), (5, CLEAN_TEXTS[5])])
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    input_dtypes = docs_df.dtypes
    deduplicated_texts = {
        205: f"{random_text(205, 40)}<>",
        206: f"[]{random_text(206, 40)}",
    }
    expected_changes = [
        ({200, 201, 202}, {}),
        (SYMBOL_HEAVY_TEXTS, {}),
        ({203, 204}, {}),
        ((), deduplicated_texts),
    ]
    for (_, stage), (dropped_ids, updated_texts) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_ids
        } | updated_texts
        assert docs_df.dtypes == input_dtypes
        assert set(values(docs_df)) == {
            (doc_id, text, None, "web", len(text)) for doc_id, text in expected.items()
        }

    pieces = values(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir),
        "sequence_id",
        "offset",
        "ids",
    )
    packed_ids = np.frombuffer(b"".join(ids for *_, ids in pieces), "<u2").tolist()
    assert packed_ids == [
        token for doc_id in sorted(expected) for token in library_ids(expected[doc_id])
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, name, stage
):
    corpus_dir = write_corpus(
        spark, tmp_path, [*CLEAN_TEXTS.items(), *SYMBOL_HEAVY_TEXTS.items()]
    )
    rows = [
        *with_edge_case_ids(EDGE_CASE_TEXTS),
        (1_000, CLEAN_TEXTS[0]),
        (1_001, DEFECTIVE_TEXTS[207]),
    ]
    docs_df = documents(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", "bigint(NULL) AS n_chars"
    )
    result_df = materialize(stage(spark, docs_df, corpus_dir))
    if name == "packing":
        assert result_df.filter("start = 0").count() == len(rows)
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert set(rows[-2:]) <= set(values(result_df, "doc_id", "text")) <= set(rows)
        assert_extra_columns_preserved(result_df)


@pytest.mark.parametrize(
    "texts", [[], [(None, None), (200, None)]], ids=["no rows", "only nulls"]
)
def test_corpus_without_text_returns_no_sequences(spark, tmp_path, texts):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts)).isEmpty()
