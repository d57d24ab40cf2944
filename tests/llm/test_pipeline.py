"""End-to-end tests for the corpus pipeline, using a corpus seeded with test cases for each stage."""

import random
from collections import Counter

import corpus_pipeline
from spendtrail.llm.frames import materialize
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    make_edge_case_documents,
    make_doc,
    make_documents_df,
    random_text,
    with_conflicting_columns,
    write_documents,
)


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(0)
    shared_passage = random_text(rng, 60)
    original_text = random_text(rng, 3_000)
    clean_docs = [
        make_doc(doc_id, random_text(rng, 100), source="ab"[doc_id % 2])
        for doc_id in range(100)
    ]
    clean_docs += [
        make_doc(100, original_text, source="b"),
        make_doc(101, f"{shared_passage} {random_text(rng, 200)}", source="b"),
    ]
    unique_text = random_text(rng, 200)
    dirty_texts = {
        200: "12 34",
        201: None,
        202: original_text,
        203: f"{original_text} more",
    }
    dirty_texts |= {204: f"{unique_text} {shared_passage}", 205: shared_passage}
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            clean_docs + [make_doc(*case, source="b") for case in dirty_texts.items()],
        )
    )

    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(
            materialize(
                stage(spark, outputs[-1] if outputs else docs_df, "unused"), name
            )
        )
    assert all(output_df.dtypes == docs_df.dtypes for output_df in outputs[:-1])
    (
        filtered_rows,
        deduplicated_rows,
        span_deduplicated_rows,
        mixed_rows,
        packed_rows,
    ) = (output_df.collect() for output_df in outputs)
    assert {row.doc_id for row in filtered_rows} == {*range(102), 202, 203, 204, 205}
    assert {row.doc_id for row in deduplicated_rows} == {*range(102), 204, 205}
    assert {row[:5] for row in span_deduplicated_rows} == {
        tuple(doc.values())
        for doc in [*clean_docs, make_doc(204, f"{unique_text} ", source="b")]
    }
    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row.source] += len(row.text.split())
    assert word_counts["a"] > 1.5 * word_counts["b"] > 0
    assert Counter(row.doc_id for row in packed_rows if row.piece == 0) == Counter(
        row.doc_id for row in mixed_rows
    )


def test_handles_edge_case_documents_end_to_end(spark, tmp_path):
    docs = make_edge_case_documents()
    packed_rows = corpus_pipeline.run_pipeline(
        spark, write_documents(tmp_path, docs)
    ).collect()
    assert packed_rows and {row.doc_id for row in packed_rows} <= {
        doc["doc_id"] for doc in docs
    }


def test_empty_input(spark, tmp_path):
    assert_rows_equal(
        corpus_pipeline.run_pipeline(spark, write_documents(tmp_path, [])), []
    )
