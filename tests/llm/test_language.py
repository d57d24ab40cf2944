"""Tests for language identification: code lengths against a reference PPM, and accuracy on held-out documents."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from spendtrail.llm import batches
from spendtrail.llm.jobs import document_languages
from spendtrail.llm.language import (
    _SAMPLING_RANGE,
    _sample_training_texts,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.compare import assert_rows_equal, to_tuples
from tests.llm.corpora import (
    make_edge_case_documents,
    make_doc,
    make_documents_df,
    with_conflicting_columns,
)

TRAINING_DOCS = [
    make_doc(1, "the cat sat on the mat with the other cats", "en"),
    make_doc(2, "a hat, a mat and that", "en"),
    make_doc(3, "die Katze sitzt auf der Matte und grüßt", "de"),
    make_doc(4, "no label, no lesson", None),
    make_doc(5, "12345", "digits"),
    make_doc(None, None, "none"),
]


def reference_bits(training_texts, text, order):
    """Return the PPM code length in bits, backing off from the longest context with escape method C and exclusion."""

    def iter_contexts(input_text):
        data = b"\xff" * order + (input_text or "").encode() + b"\xff"
        for pos in range(order, len(data)):
            yield [data[pos - length : pos] for length in range(order, -1, -1)], data[
                pos
            ]

    counts_by_context = defaultdict(Counter)
    for contexts, byte in (
        event
        for training_text in training_texts
        for event in iter_contexts(training_text)
    ):
        for context in contexts:
            counts_by_context[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_contexts(text):
        excluded = set()
        for byte_counts in (
            counts_by_context[context]
            for context in contexts
            if context in counts_by_context
        ):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits -= math.log2((byte_counts[byte] or len(byte_counts)) / total)
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_documents_df(spark, TRAINING_DOCS))


@pytest.mark.parametrize("order", [0, 3, 6])
def test_full_text_code_lengths_match_reference(spark, monkeypatch, order):
    monkeypatch.setattr(batches, "SLICE_BYTES", 1_000)
    trained_model = train_language_model(
        make_documents_df(spark, 2 * TRAINING_DOCS), order
    )
    docs = make_edge_case_documents(2_000) + TRAINING_DOCS
    assert trained_model.languages == ["de", "en"]
    training_sets = [
        [doc["text"] for doc in TRAINING_DOCS if doc["lang"] == language]
        for language in trained_model.languages
    ]
    for text, bits in to_tuples(
        make_documents_df(spark, docs).select(
            "text", trained_model.code_lengths("text")
        )
    ):
        assert bits == pytest.approx(
            [
                reference_bits(training_texts, text, order)
                for training_texts in training_sets
            ]
        )


def test_accuracy_on_held_out_documents(spark, sample_feeds, sample_documents):
    labels = {doc["doc_id"]: doc["lang"] for doc in sample_documents}
    rows = document_languages(spark, sample_feeds).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.97


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    docs = [
        make_doc(None, "the mat", "de"),
        make_doc(2, "die Katze"),
        make_doc(2, "die Katze"),
    ]
    docs += [make_doc(3, None), make_doc(4, ""), make_doc(5, "1 ²!")]
    docs_df = with_conflicting_columns(make_documents_df(spark, docs))
    predictions = identify_languages(docs_df, model).collect()
    assert [row.lang_pred for row in predictions] == [
        "en",
        "de",
        "de",
        "und",
        "und",
        "und",
    ]
    assert [round(row.score) for row in predictions] == [1, 1, 1, 0, 0, 0]
    assert_rows_equal(filter_by_language_score(docs_df, model), to_tuples(docs_df)[:3])


def test_unseen_script_scores_zero_and_is_rejected(spark, model):
    docs_df = make_documents_df(
        spark, [make_doc(1, "雑貨店の猫"), make_doc(2, "кошка " * 10_000)]
    )
    assert_rows_equal(
        identify_languages(docs_df, model)
        .where("lang_pred IN ('de', 'en')")
        .select("score"),
        2 * [(0,)],
        1e-3,
    )
    assert filter_by_language_score(docs_df, model).isEmpty()


def test_tie_resolves_to_first_language_and_is_rejected(spark):
    docs_df = make_documents_df(
        spark, [make_doc(1, "same", language) for language in "cab"]
    )
    tied_model = train_language_model(docs_df)
    assert_rows_equal(
        identify_languages(docs_df, tied_model).drop("document"), 3 * [("a", 1 / 3)]
    )
    assert filter_by_language_score(docs_df, tied_model).isEmpty()


def test_training_sample_is_bounded_and_covers_all_languages(spark):
    docs = [make_doc(doc_id, f"text {doc_id:04}", "en") for doc_id in range(2_000)] + [
        make_doc(0, "lang " * 100, "de")
    ]
    small_model = train_language_model(
        make_documents_df(spark, docs), order=6, training_bytes=200
    )
    assert small_model.languages == ["de", "en"]
    assert len(small_model.trees.value[1][-1][0]) < 130


@pytest.mark.parametrize(
    "heavy", [20_000 * ["text 0000"], ["long " * 40_000]], ids=["copies", "giant"]
)
def test_byte_budget_is_filled_in_hash_order_despite_skew(spark, heavy):
    docs_df = make_documents_df(
        spark,
        [make_doc(0, text) for text in [f"text {i:04}" for i in range(200)] + heavy],
    )
    hashes = dict(docs_df.selectExpr("text", "xxhash64(text)").distinct().collect())
    expected = []
    for text in sorted(hashes, key=lambda text: hashes[text] % _SAMPLING_RANGE):
        if sum(map(len, expected)) < 450:
            expected.append(text)
    assert len(expected) == 50
    assert_rows_equal(
        _sample_training_texts(docs_df, 450), [("en", text) for text in expected]
    )


def test_empty_training_set_and_empty_input(spark, model):
    docs_df = make_documents_df(
        spark, [make_doc(1, "text", None), make_doc(2, "!", None)]
    )
    empty_model = train_language_model(docs_df)
    assert_rows_equal(
        identify_languages(docs_df, empty_model).drop("document"), 2 * [("und", 0)]
    )
    assert filter_by_language_score(docs_df, empty_model).count() == 1
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
