"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random

import numpy as np
import pytest
import xxhash

from spendtrail.llm.components import connected_components
from spendtrail.llm.jobs import simhash_groups
from spendtrail.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from spendtrail.sources.literal import create_literal_df
from tests.compare import assert_rows_equal, to_tuples
from tests.llm.corpora import (
    make_edge_case_documents,
    make_doc,
    make_documents_df,
    lower_ascii,
    random_text,
    with_conflicting_columns,
    split_words,
    write_documents,
)


def reference_simhash(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & 1).sum()) > len(hashes)
    )


def reference_components(values, are_linked):
    groups = []
    for value in set(values):
        linked_groups = [
            group
            for group in groups
            if any(are_linked(value, other) for other in group)
        ]
        groups = [group for group in groups if group not in linked_groups] + [
            frozenset({value}.union(*linked_groups))
        ]
    return set(groups)


def expected_report(docs):
    fingerprints = [(row["doc_id"], reference_simhash(row["text"])) for row in docs]
    for group in reference_components(
        (value for _, value in fingerprints), lambda a, b: (a ^ b).bit_count() <= 3
    ):
        members = [(doc_id, value) for doc_id, value in fingerprints if value in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((doc_id, f"{value:016x}", min_doc_id) for doc_id, value in members)


def compute_components(edges):
    labels = to_tuples(connected_components(edges))
    return {
        frozenset(node % 2**64 for node, label in labels if label == root)
        for _, root in labels
    }


def test_groups_match_reference_on_sample_documents(
    spark, sample_feeds, sample_documents
):
    assert_rows_equal(
        simhash_groups(spark, sample_feeds), list(expected_report(sample_documents))
    )


def test_groups_match_reference_on_edge_cases(spark, tmp_path):
    docs = [
        *make_edge_case_documents(long_words=100_000),
        make_doc(None, "alone without an id"),
    ]
    assert_rows_equal(
        simhash_groups(spark, write_documents(tmp_path, docs)),
        list(expected_report(docs)),
    )


@pytest.mark.parametrize(
    "radius, cell_variants", [(0, 1 << 20), (2, 1 << 20), (3, 1 << 20), (3, 4_000)]
)
def test_finds_all_links_regardless_of_cell_splitting(spark, radius, cell_variants):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    skewed_fingerprints = [rng.getrandbits(48) for _ in range(100)]
    fingerprints = {*centres, *skewed_fingerprints}
    for value in 2 * sorted(fingerprints):
        fingerprints.add(
            value ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    signed_df = create_literal_df(
        spark,
        [(value - (value >> 63 << 64),) for value in fingerprints],
        "fingerprint long",
    )
    expected = {
        group
        for group in reference_components(
            fingerprints, lambda a, b: (a ^ b).bit_count() <= radius
        )
        if len(group) > 1
    }
    assert (
        compute_components(link_fingerprints(signed_df, radius, cell_variants))
        == expected
    )


def test_long_chain_and_star_each_form_one_component(spark):
    edges = [(node, node + 1) for node in range(300)] + [
        (1_000, leaf) for leaf in range(1_000, 1_300)
    ]
    expected = {frozenset(range(301)), frozenset(range(1_000, 1_300))}
    assert (
        compute_components(create_literal_df(spark, edges, "a long, b long"))
        == expected
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    text, other_text = (random_text(random.Random(seed), 3_000) for seed in (1, 2))
    rows = [
        make_doc(4, text),
        make_doc(4, text),
        make_doc(9, f"{text} more"),
        make_doc(None, text),
    ]
    rows += [make_doc(None, other_text), make_doc(6, ""), make_doc(7, None)]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    input_rows = to_tuples(docs_df)
    assert_rows_equal(
        drop_near_duplicates(docs_df), [input_rows[0], input_rows[4], input_rows[5]]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
