import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sitecat.llm.tables import DOCUMENTS, LABELS
from sitecat.llm.tokenizing import TOKEN_ID_DTYPE, vocabulary_path
from tests.llm.corpus import (
    to_dataframe,
    make_document,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, records, write_tables

CLEAN_TEXTS = {doc_id: generate_text(doc_id, 150) for doc_id in range(100, 180)} | {
    180: generate_text(180, 2_500)
}
PASSAGE = " ".join(CLEAN_TEXTS[100].split()[10:80])


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> str:
    # Synthetic data: clean documents mixed with toxic text, low-quality text, duplicates and a repeated passage.
    toxic = {
        doc_id: f"{generate_text(doc_id, 150)} idiot" for doc_id in range(200, 215)
    }
    unlabelled = {
        300: f"{generate_text(300, 150)} 1d10t",
        301: " ".join(f"{word}$$$" for word in generate_text(301, 150).split()),
        302: "too short",
        303: CLEAN_TEXTS[101],
        304: CLEAN_TEXTS[180] + " edited",
        305: f"{generate_text(305, 90)} from {PASSAGE} on {generate_text(306, 90)}",
    }
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in toxic)}
        for doc_id in CLEAN_TEXTS | toxic
    ]
    rows = [make_document(*item) for item in (CLEAN_TEXTS | toxic | unlabelled).items()]
    return write_tables(
        tmp_path_factory.mktemp("planted"), {DOCUMENTS: rows, LABELS: labels}
    )


def test_packed_tokens_decode_to_clean_text(spark, planted):
    pieces = sorted(
        records(corpus_pipeline.run(spark, planted)), key=lambda piece: piece["start"]
    )
    tokens_by_doc = {piece["doc_id"]: [] for piece in pieces}
    for piece in pieces:
        tokens_by_doc[piece["doc_id"]] += np.frombuffer(
            piece["ids"], TOKEN_ID_DTYPE
        ).tolist()
    tokenizer = Tokenizer.from_file(str(vocabulary_path("byte_bpe_50k.json")))
    texts = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert texts == CLEAN_TEXTS | {
        305: f"{generate_text(305, 90)} from on {generate_text(306, 90)}"
    }


@pytest.mark.parametrize(
    ("name", "survivors"),
    [
        ("toxicity", [-3, 1, 2, 3, 4, 5, 6, 7, 7, 7, 10, 11, 2**62, None, None]),
        ("quality_rules", [-3, 5, 6, 7, 7, 7, None]),
        ("simhash_near_dedup", [-3, 1, 4, 5, 6, 7, 7, 10, 11, 2**62, None]),
        ("substring_dedup", [-3, 1, 2, 3, 4, 5, 7, 7, 7, 10, 11, 2**62, None, None]),
        ("packing", [-3, 1, 2, 3, 4, 5, 6, 7, 7, 7, 10, 11, 2**62, None, None]),
    ],
)
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, planted, tmp_path, name, survivors
):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = to_dataframe(spark, make_edge_case_documents(), clashing=True)
    stage(spark, docs, planted).write.parquet(str(tmp_path / "kept"))
    result = spark.read.parquet(str(tmp_path / "kept"))
    if name == "packing":
        result = result.filter("start = 0")
    else:
        assert result.dtypes == docs.dtypes
    assert [
        row[0]
        for row in result.select("doc_id")
        .sort(result["doc_id"].asc_nulls_last())
        .collect()
    ] == survivors
    assert stage(spark, to_dataframe(spark, []), planted).isEmpty()


@pytest.mark.parametrize(
    ("rows", "survivors"),
    [([], []), (make_edge_case_documents(), [-3, 5, 7, 7, None])],
    ids=["none", "odd"],
)
def test_pipeline_handles_empty_and_edge_case_input(spark, tmp_path, rows, survivors):
    pieces = corpus_pipeline.run(
        spark, write_tables(tmp_path, {DOCUMENTS: rows, LABELS: []})
    )
    assert_rows(
        pieces.filter("start = 0").select("doc_id"), [(doc_id,) for doc_id in survivors]
    )
