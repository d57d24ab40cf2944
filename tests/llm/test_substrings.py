"""Test the FM-index and substring deduplication against a brute-force reference."""

import hashlib
import random
from pathlib import Path

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendtrail.llm import substrings
from spendtrail.llm.fm_index import FMIndex, WaveletTree
from spendtrail.llm.jobs import SUBSTRING_DEDUP_SQL, substring_dedup
from spendtrail.llm.substrings import deduplicate_substrings
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    make_edge_case_documents,
    make_doc,
    make_documents_df,
    random_text,
    with_conflicting_columns,
    split_words,
    write_documents,
)


def reference_retained_words(docs, window):
    """Yield each document's ID, word count and the words left after removing n-grams seen in earlier documents."""
    first_doc_by_ngram = {}
    for row in sorted(
        (row for row in docs if row["doc_id"] is not None),
        key=lambda row: row["doc_id"],
    ):
        words = split_words(row["text"])
        for start in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(
                tuple(words[start : start + window]), row["doc_id"]
            )
    for row in docs:
        words, removed_positions = split_words(row["text"]), set()
        for start in range(len(words) - window + 1 if row["doc_id"] is not None else 0):
            if first_doc_by_ngram[tuple(words[start : start + window])] < row["doc_id"]:
                removed_positions.update(range(start, start + window))
        yield row["doc_id"], len(words), [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def assert_matches_brute_force(deduplicated_df, docs, window):
    actual = [
        (row.document.doc_id, row.n_words, split_words(row.document.text))
        for row in deduplicated_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        reference_retained_words(docs, window), key=repr
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.text("abc", min_size=1, max_size=12)),
        min_size=1,
        max_size=8,
    )
)
def test_matching_statistics_return_longest_matches_in_earlier_documents(passages):
    symbols = (
        np.unique(list("".join(text for _, text in passages)), return_inverse=True)[1]
        + 1
    )
    sizes = np.array([len(text) for _, text in passages])
    doc_ranks = np.unique([doc_id for doc_id, _ in passages], return_inverse=True)[1]

    def get_longest_match_length(doc_id, suffix):
        earlier_text = "|".join(
            text for other_id, text in passages if other_id < doc_id
        )
        return max(
            length
            for length in range(len(suffix) + 1)
            if suffix[:length] in earlier_text
        )

    expected = [
        get_longest_match_length(doc_id, text[start:])
        for doc_id, text in passages
        for start in range(len(text))
    ]
    assert (
        FMIndex(symbols, sizes, doc_ranks)
        .matching_statistics(symbols, sizes, doc_ranks)
        .tolist()
        == expected
    )


def test_wavelet_tree_size_is_close_to_symbol_entropy():
    symbols = np.unique(
        np.random.default_rng(0).zipf(1.5, 50_000), return_inverse=True
    )[1]
    probabilities = np.bincount(symbols) / len(symbols)
    bits_per_symbol = 64 * len(WaveletTree(symbols).bits.words) / len(symbols)
    assert (
        bits_per_symbol
        < -(probabilities @ np.log2(probabilities)) + 1
        < np.log2(len(probabilities))
    )


def test_report_matches_reference_sql(spark, sample_feeds):
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(Path(sample_feeds) / "documents.parquet")
        ).create_view("documents")
        expected = connection.sql(SUBSTRING_DEDUP_SQL).fetchall()
    assert sum(n_removed for _, _, n_removed, _ in expected) > 10_000
    assert_rows_equal(substring_dedup(spark, sample_feeds), expected)


def test_report_matches_reference_on_edge_cases(spark, tmp_path):
    docs = make_edge_case_documents()
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(retained_words),
            hashlib.sha256(" ".join(retained_words).encode()).hexdigest(),
        )
        for doc_id, n_words, retained_words in reference_retained_words(docs, 13)
    ]
    assert_rows_equal(substring_dedup(spark, write_documents(tmp_path, docs)), expected)


@pytest.mark.parametrize("window, vocabulary", [(1, 300), (6, 3), (13, 2)])
def test_finds_all_matches_when_common_passages_are_sharded(
    spark, monkeypatch, window, vocabulary
):
    monkeypatch.setattr(substrings, "_SHARD_BYTES", 1)
    monkeypatch.setattr(substrings, "_ROUTE_WORDS", 8)
    rng = random.Random(window)
    common_passage = random_text(rng, 20)
    docs = [
        make_doc(
            doc_id,
            f"{random_text(rng, 25, vocabulary)} {common_passage * (doc_id % 3 == 1)}",
        )
        for doc_id in range(300)
    ]
    rng.shuffle(docs)
    assert_matches_brute_force(
        deduplicate_substrings(
            make_documents_df(spark, docs).repartition(6), window, copies_per_route=2
        ),
        docs,
        window,
    )


def test_periodic_text_keeps_repeated_ngrams_only_in_first_document(spark, monkeypatch):
    monkeypatch.setattr(substrings, "_ROUTE_WORDS", 8)
    docs = [
        make_doc(doc_id, "tick tock " * repeats)
        for doc_id, repeats in enumerate([900, 7, 2_000, 6, 300])
    ]
    assert_matches_brute_force(
        deduplicate_substrings(
            make_documents_df(spark, docs).repartition(5), copies_per_route=4
        ),
        docs,
        13,
    )


def test_removes_only_duplicate_spans_and_preserves_other_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [make_doc(1, "a b c"), make_doc(2, " x\n\na  b c\ty\n a b c")]
        )
    )
    first, second = (
        deduplicate_substrings(docs_df, window=3).orderBy("document.doc_id").collect()
    )
    assert (first.document, first.spans) == (docs_df.first(), [])
    assert (second.document.text, second.n_removed) == (" x\n\ny\n ", 6)
    assert [tuple(span) for span in second.spans] == [(1, 4), (5, 8)]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(make_documents_df(spark, [])).collect() == []
