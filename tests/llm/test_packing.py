"""Tests for sequence packing: chunks match the reference tokenizer, and sequences stay within capacity."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spendtrail.llm.jobs import packing_layout, sequence_packing, get_tokenizer_path
from spendtrail.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    best_fit_decreasing,
    tokenize_and_split,
    pack_pieces,
)
from spendtrail.sources.literal import create_literal_df
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    make_edge_case_documents,
    make_doc,
    make_documents_df,
    with_conflicting_columns,
)


def reference_chunks(docs, tokenizer_file="word_bpe_49k.json", max_tokens=4096):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    for doc in docs:
        token_ids = np.array(
            [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            yield doc["doc_id"], chunk_index, start, token_ids[
                start : start + max_tokens
            ]


def count_sequences(packed_df, max_tokens=4096):
    """Return the number of sequences, asserting that each is contiguous and within ``max_tokens``."""
    end_offsets = defaultdict(int)
    for row in packed_df.orderBy("offset").collect():
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= max_tokens
    return len(end_offsets)


def assert_tight_layout(layout_df, docs):
    expected = [
        (*chunk_key, len(token_ids), zlib.crc32(token_ids.tobytes()))
        for *chunk_key, token_ids in reference_chunks(docs)
    ]
    assert_rows_equal(layout_df.drop("sequence_id", "offset"), expected)
    assert (
        count_sequences(layout_df)
        <= math.ceil(sum(row[3] for row in expected) / 4096) + 1
    )


def test_packs_sample_documents(spark, sample_feeds, sample_documents):
    assert_tight_layout(sequence_packing(spark, sample_feeds), sample_documents)


def test_packs_edge_case_documents(spark):
    rng = random.Random(0)
    fragments = [
        *"aZ9 \n\t.,'’-_<|>éİΣ\u0301\u0338\u00a0\u2003\x1f雑🎁",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    docs = make_edge_case_documents() + [
        make_doc(100 + count, "a " * count) for count in (4094, 4095, 4096, 8191)
    ]
    docs += [
        make_doc(doc_id, "".join(rng.choices(fragments, k=200)))
        for doc_id in range(10_000, 10_200)
    ]
    assert_tight_layout(
        packing_layout(with_conflicting_columns(make_documents_df(spark, docs))), docs
    )


@given(
    st.lists(st.integers(1, 10), min_size=1, max_size=40),
    st.integers(1, 6),
    st.integers(100, 300),
)
def test_sequences_respect_capacity_and_cannot_be_merged(lengths, documents, attention):
    lengths, capacity = np.array(lengths), SequenceCapacity(16, documents, attention)
    sequence_ids, _ = best_fit_decreasing(lengths, capacity)
    loads = np.stack(
        [
            np.bincount(sequence_ids, demand)
            for demand in (lengths, lengths**0, lengths**2)
        ],
        axis=1,
    )
    assert (loads <= capacity.vector()).all()
    assert all(
        (loads[i] + loads[j] > capacity.vector()).any()
        for i in range(len(loads))
        for j in range(i)
    )


def test_best_fit_minimizes_residual_across_all_dimensions():
    sequence_ids, offsets = best_fit_decreasing(
        np.array([60, 45, 45, 10]), SequenceCapacity(100)
    )
    assert (sequence_ids.tolist(), offsets.tolist()) == ([0, 1, 1, 1], [0, 0, 45, 90])
    # Adding the 2-token chunk to [7] rather than [4, 4] leaves one more token free, but less attention (47 vs. 64).
    assert best_fit_decreasing(np.array([7, 4, 4, 2]), SequenceCapacity(10))[
        0
    ].tolist() == [0, 1, 1, 0]


def test_duplicate_rows_are_distributed_across_pools_with_unique_sequence_ids(spark):
    chunks_df = create_literal_df(
        spark, 1_000 * [(5, "old")], "length long, offset string"
    )
    packed_df = pack_pieces(chunks_df, SequenceCapacity(10), pool_rows=50)
    assert packed_df.count() == 1_000 and 500 <= count_sequences(packed_df, 10) <= 510


def test_assembled_sequences_preserve_chunk_token_ids(spark):
    docs = [make_doc(i, "Some made-up words.\n" * i) for i in range(12)]
    chunks_df = tokenize_and_split(
        make_documents_df(spark, docs),
        get_tokenizer_path("byte_bpe_50k.json"),
        end_id=1,
        max_tokens=32,
    )
    actual = [
        (doc_id, token_ids.tolist())
        for row in assemble_sequences(
            pack_pieces(chunks_df, SequenceCapacity(32))
        ).collect()
        for doc_id, token_ids in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths))
        )
    ]
    assert sorted(actual) == sorted(
        (row[0], row[3].tolist())
        for row in reference_chunks(docs, "byte_bpe_50k.json", 32)
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_chunk_length_raises(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(
            create_literal_df(spark, [(length,)], "length long"),
            SequenceCapacity(16, attention=64),
        )


def test_empty_input(spark):
    assert packing_layout(make_documents_df(spark, [])).collect() == []
