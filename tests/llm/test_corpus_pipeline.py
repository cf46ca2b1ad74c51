"""End-to-end tests that each pipeline stage's output feeds the next. Spam and email addresses are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from wearcast.session import create_small_dataframe

CLEAN_DOCS = [(n, generate_text(n, 150)) for n in range(100, 140)]
SPAM_DOCS = [
    (n, generate_text(n, 150).upper().replace(" ", "!! ")) for n in range(200, 220)
]
INJECTED_DOCS = [
    (300, CLEAN_DOCS[0][1]),
    (301, f"{generate_text('a', 200)}\n{generate_text('shared', 60)}"),
    (302, f"{generate_text('shared', 60)}\n{generate_text('b', 200)}"),
    (303, f"{generate_text('c', 200)} me@mail.example.org"),
]


def run_pipeline(spark, data_dir, rows):
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    labels = [(n, 1) for n, _ in CLEAN_DOCS[::2]] + [(n, 0) for n, _ in SPAM_DOCS[::2]]
    create_small_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    pieces = corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out")).collect()
    stage_outputs = {
        name: pq.read_table(data_dir / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    assert all(
        table.column_names == docs_df.columns for table in stage_outputs.values()
    )
    return stage_outputs["pii"].to_pylist(), pieces


@pytest.fixture(scope="module")
def outcome(spark, tmp_path_factory):
    return run_pipeline(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*CLEAN_DOCS, *SPAM_DOCS, *INJECTED_DOCS, *make_edge_case_rows()],
    )


def test_removes_spam_duplicates_and_pii_and_preserves_clean_documents(outcome):
    cleaned_rows, _ = outcome
    expected = dict(CLEAN_DOCS) | {
        301: generate_text("a", 200),
        302: generate_text("b", 200),
        303: f"{generate_text('c', 200)} <EMAIL>",
    }
    assert {
        row["doc_id"]: row["text"]
        for row in cleaned_rows
        if row["doc_id"] in range(100, 400)
    } == expected
    assert all(
        row["n_chars"] == len(row["text"])
        for row in cleaned_rows
        if row["text"] is not None
    )


def test_packs_all_cleaned_documents_without_truncation(outcome):
    cleaned_rows, pieces = outcome
    first_pieces = [piece for piece in pieces if piece.start == 0]
    assert sorted(str(piece.doc_id) for piece in first_pieces) == sorted(
        str(row["doc_id"]) for row in cleaned_rows
    )
    assert sum(piece.length for piece in pieces) == sum(
        piece.doc_tokens for piece in first_pieces
    )


def test_all_stages_handle_empty_corpus(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []) == ([], [])
