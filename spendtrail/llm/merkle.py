"""Merkle tree document fingerprints, implemented with built-in column functions only.

Text is split into sections on blank lines, and sections into paragraphs on line breaks. Each paragraph hashes its text,
each section its paragraph hashes, and the root its section hashes. Splitting is lossless and each level has its own
hash prefix, so two roots are equal if and only if the texts are equal, barring SHA-256 collisions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    coalesce,
    concat_ws,
    flatten,
    floor,
    get,
    lit,
    log2,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)


def merkle_tree(text: Column | str) -> Column:
    """Build the full text's Merkle tree: a ``root`` hash and ``sections``, each with a ``hash`` and ``paragraphs``.

    Null is treated as empty text, which has one section with one empty paragraph. The result is computed per row and
    does not depend on other rows or columns.
    """

    def build_node(leaves: Column) -> Column:
        return struct(
            _hash("section", leaves).alias("hash"), leaves.alias("paragraphs")
        )

    def build_section(body: Column) -> Column:
        return _bind_once(
            transform(
                split(body, "\n"), lambda paragraph: _hash("paragraph", paragraph)
            ),
            build_node,
        )

    sections = transform(split(coalesce(text, lit("")), "\n\n"), build_section)
    return _bind_once(
        sections,
        lambda nodes: struct(
            _hash("root", nodes["hash"]).alias("root"), nodes.alias("sections")
        ),
    )


def dice_similarity(tree: Column, other: Column) -> Column:
    """Return the Dice coefficient of two trees over their distinct paragraph and root hashes.

    The result is 1 only for identical texts, slightly lower if paragraphs were only reordered, and 0 if none is shared.
    """
    left = _paragraphs(tree["sections"])
    right = _paragraphs(other["sections"])
    num_nodes = size(array_distinct(left)) + size(array_distinct(right)) + 2
    return when(tree["root"] == other["root"], 1.0).otherwise(
        2 * size(array_intersect(left, right)) / num_nodes
    )


def locate_edits(tree: Column, other: Column) -> Column:
    """Return the sorted, zero-based ``section`` and ``paragraph`` indices of paragraphs missing from ``other``.

    Short-circuits on equal roots and only expands sections whose hash is missing from ``other``. Paragraphs that only
    moved are not reported. Swap the arguments to find what ``other`` added.
    """

    def index_section(section: Column, idx: Column) -> Column:
        return struct(section["hash"].alias("hash"), idx.alias("section"))

    def expand_section(branch: Column) -> Column:
        return transform(
            tree["sections"][branch["section"]]["paragraphs"],
            lambda leaf, idx: struct(
                leaf.alias("hash"),
                branch["section"].alias("section"),
                idx.alias("paragraph"),
            ),
        )

    branches = _find_missing_nodes(
        transform(tree["sections"], index_section), other["sections"]["hash"]
    )
    leaves = _find_missing_nodes(
        flatten(transform(branches, expand_section)), _paragraphs(other["sections"])
    )
    positions = sort_array(transform(leaves, lambda leaf: leaf.dropFields("hash")))
    return when(tree["root"] == other["root"], array()).otherwise(positions)


def _hash(level: str, content: Column) -> Column:
    return sha2(concat_ws(":", lit(level), content), 256)


def _paragraphs(sections: Column) -> Column:
    return flatten(sections["paragraphs"])


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def _find_missing_nodes(nodes: Column, hashes: Column) -> Column:
    """Return the nodes whose ``hash`` is not in ``hashes``. Binary search avoids quadratic time on long texts."""

    def filter_missing(sorted_hashes: Column) -> Column:
        exponents = sequence(
            floor(log2(size(sorted_hashes) + 1)).cast("int"), lit(0), lit(-1)
        )

        def is_missing(node: Column) -> Column:
            def search_step(lower_bound: Column, exponent: Column) -> Column:
                probe = lower_bound + F.pow(2, exponent).cast("int")
                return when(
                    get(sorted_hashes, probe - 1) < node["hash"], probe
                ).otherwise(lower_bound)

            return ~get(
                sorted_hashes, aggregate(exponents, lit(0), search_step)
            ).eqNullSafe(node["hash"])

        return F.filter(nodes, is_missing)

    return _bind_once(sort_array(hashes), filter_missing)
