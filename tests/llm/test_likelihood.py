"""Tests for likelihood scores against a recursive context-tree weighting (CTW) reference and a unigram baseline."""

import math
import random
import statistics
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from spendtrail.llm import batches
from spendtrail.llm.jobs import language_model_scores
from spendtrail.llm.likelihood import score_documents
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    make_edge_case_documents,
    make_doc,
    make_documents_df,
    lower_ascii,
    with_conflicting_columns,
    split_words,
    write_documents,
)


def bits_with_context(text, depth):
    """Yield (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit of the text."""
    data = b"\xff" * depth + lower_ascii(text).encode() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:bit_index], data[pos - depth : pos][::-1], int(bit))
            for bit_index, bit in enumerate(bits)
        )


def log_weighted(events):
    """Return the CTW log probability of a list of (context, bit) pairs, using the recursive definition."""
    counts, kt_log_prob = [0, 0], 0.0
    for _, bit in events:
        kt_log_prob += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
        counts[bit] += 1
    if not events or not events[0][0]:
        return kt_log_prob
    children = defaultdict(list)
    for context, bit in events:
        children[context[0]].append((context[1:], bit))
    return kt_log_prob + math.log(
        0.5 + 0.5 * math.exp(sum(map(log_weighted, children.values())) - kt_log_prob)
    )


def reference_score(training_texts, text, depth):
    trees = defaultdict(list)
    for prefix, context, bit in (
        event
        for training_text in training_texts
        for event in bits_with_context(training_text, depth)
    ):
        trees[prefix].append((context, bit))
    return sum(
        (log_weighted([*trees[prefix], (context, bit)]) - log_weighted(trees[prefix]))
        / math.log(10)
        for prefix, context, bit in bits_with_context(text, depth)
    )


def expected_baseline(docs):
    held_out = [
        doc["doc_id"] is not None and zlib.crc32(str(doc["doc_id"]).encode()) % 7 == 2
        for doc in docs
    ]
    tokenized_docs = [[*split_words(lower_ascii(doc["text"])), None] for doc in docs]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
        for token in tokens
    )
    total = counts.total()
    for doc, is_held_out, tokens in zip(docs, held_out, tokenized_docs):
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        yield doc["doc_id"], is_held_out, len(tokens), sum(
            token in counts for token in tokens
        ), total, score


@pytest.mark.parametrize("depth, head_bytes", [(0, 1 << 20), (2, 0), (4, 400)])
def test_scores_match_ctw_reference(spark, monkeypatch, depth, head_bytes):
    monkeypatch.setattr(batches, "SLICE_BYTES", 16)
    training_texts = [
        "Abra cadabra abra",
        "abab abab abab ab",
        "abab abab abab ab",
        "",
        "größer",
    ]
    docs = [make_doc(1, text) for text in training_texts] + [
        make_doc(0, "abra kadabra é"),
        make_doc(None, None),
        make_doc(None, "zzz"),
    ]
    scores_df = score_documents(
        with_conflicting_columns(make_documents_df(spark, docs)),
        col("doc_id") > 0,
        depth,
        head_bytes,
    )
    expected = [
        (doc["doc_id"], reference_score(training_texts, doc["text"], depth))
        for doc in docs
    ]
    assert_rows_equal(scores_df.select("doc_id", "score"), expected, tolerance=1e-6)


def test_scores_sample_documents(spark, sample_feeds, sample_documents):
    scores_df = language_model_scores(spark, sample_feeds)
    assert_rows_equal(
        scores_df.drop("score", "bits_per_byte"),
        list(expected_baseline(sample_documents)),
    )
    assert (
        statistics.median(
            row.bits_per_byte for row in scores_df.where("held_out").collect()
        )
        < 3
    )


def test_scores_edge_case_documents(spark, tmp_path):
    docs = make_edge_case_documents()
    scores_df = language_model_scores(spark, write_documents(tmp_path, docs))
    assert_rows_equal(
        scores_df.drop("score", "bits_per_byte"), list(expected_baseline(docs))
    )
    assert all(-math.inf < row.score < 0 for row in scores_df.collect())


def test_shuffled_text_has_higher_bits_per_byte_than_unseen_prose(
    spark, sample_documents
):
    unseen_text = max((doc["text"] for doc in sample_documents[200:220]), key=len)
    shuffled_text = "".join(random.Random(0).sample(unseen_text, len(unseen_text)))
    docs_df = make_documents_df(
        spark,
        [
            *sample_documents[:200],
            make_doc(-1, unseen_text),
            make_doc(-2, shuffled_text),
        ],
    )
    bits_per_byte = {
        row.doc_id: row.bits_per_byte
        for row in score_documents(docs_df, col("doc_id") >= 0, depth=2).collect()
    }
    assert bits_per_byte[-2] > 1.5 * bits_per_byte[-1]


def test_empty_training_set_and_empty_input(spark):
    scores_df = score_documents(
        make_documents_df(spark, [make_doc(1, "a b")]), lit(False), depth=1
    )
    assert_rows_equal(scores_df, [(1, 3, 0, 0, 0, -32 * math.log10(2), 8)])
    assert (
        score_documents(make_documents_df(spark, []), lit(True), depth=1).collect()
        == []
    )
