"""Test the pipeline stages end to end on a corpus with injected test cases and on an empty corpus."""

from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from salesflow.llm.tokenizing import ID_TYPE, tokenizer_path
from salesflow.storage import materialize
from tests.llm.corpora import (
    LABELS,
    make_documents_df,
    make_labelled_corpus,
    make_edge_case_rows,
)
from tests.support import make_df, stopping


def write_corpus(spark, corpus_dir, rows, labels):
    make_documents_df(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    make_df(spark, LABELS, labels).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows, labels = make_labelled_corpus(1, 600)
    high_quality_ids = {doc_id for doc_id, quality, _ in labels if quality}
    clean_ids = {doc_id for doc_id, quality, toxic in labels if quality and not toxic}
    duplicates = [
        (600 + doc_id, text + " more" * (doc_id % 2), "mirror")
        for doc_id, text, _ in rows[:60]
        if doc_id in clean_ids
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, rows + duplicates + make_edge_case_rows(1000), labels[:400]
    )

    documents_df, counts_by_stage = (
        spark.read.parquet(f"{corpus_dir}/documents.parquet"),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, documents_df = documents_df.dtypes, materialize(
            stage(spark, documents_df, corpus_dir)
        )
        assert documents_df.dtypes == input_dtypes
        counts_by_stage[name] = Counter(
            row.doc_id for row in documents_df.filter("doc_id < 1000").collect()
        )
    assert counts_by_stage["quality"] == Counter(
        high_quality_ids | {row[0] for row in duplicates}
    )
    assert counts_by_stage["toxicity"] == Counter(
        clean_ids | {row[0] for row in duplicates}
    )
    assert counts_by_stage["near_duplicates"] == Counter(clean_ids)
    assert (
        set(counts_by_stage["mixing"]) <= clean_ids
        and 1 < max(counts_by_stage["mixing"].values()) <= 3
    )

    pieces = corpus_pipeline.STAGES[-1][1](spark, documents_df, corpus_dir).collect()
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == Counter(
        row.doc_id for row in documents_df.collect()
    )
    assert len({(row.sequence_id, row.offset) for row in pieces}) == len(pieces)
    assert max(row.offset + row.length for row in pieces) == 1024


def test_interrupted_build_resumes_and_packs_only_clean_documents(
    spark, tmp_path, capsys
):
    rows, labels = make_labelled_corpus(2, 600)
    corpus_dir = write_corpus(spark, tmp_path, rows, labels)
    output_dir = tmp_path / "built"
    with stopping(
        corpus_pipeline, "write_text", lambda spark, path, text: "mixing" in path
    ):
        corpus_pipeline.build(spark, corpus_dir, str(output_dir))
    corpus_pipeline.main([corpus_dir, str(output_dir)])
    attempts = {
        stage_dir.name: len(list(stage_dir.glob("attempt-*")))
        for stage_dir in output_dir.iterdir()
    }
    assert attempts == {
        "quality": 1,
        "toxicity": 1,
        "near_duplicates": 1,
        "mixing": 2,
        "sequences": 1,
    }

    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    encoded_clean_docs = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], ID_TYPE
        ).tobytes()
        for (doc_id, text, _), (_, quality, toxic) in zip(rows, labels)
        if quality and not toxic
    }
    sequences = spark.read.parquet(capsys.readouterr().out.strip()).collect()
    assert max(len(row.ids) for row in sequences) == 1024 * ID_TYPE.itemsize
    for row in sequences:
        pieces = np.split(np.frombuffer(row.ids, ID_TYPE), row.offsets[1:])
        assert all(
            piece.tobytes() in encoded_clean_docs[doc_id]
            for doc_id, piece in zip(row.doc_ids, pieces, strict=True)
        )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
