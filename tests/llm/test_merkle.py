"""Tests for Merkle trees, Dice similarity and edit locations against pure-Python references."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col

from spendtrail.llm.merkle import dice_similarity, locate_edits, merkle_tree
from spendtrail.sources.literal import create_literal_df


def reference_root_hash(text):
    def digest(*parts):
        return hashlib.sha256(":".join(parts).encode()).hexdigest()

    sections = (body.split("\n") for body in text.split("\n\n"))
    return digest(
        "root",
        *(
            digest("section", *(digest("paragraph", line) for line in lines))
            for lines in sections
        ),
    )


def paragraphs(text):
    sections = enumerate(text.split("\n\n"))
    return {
        (section_index, line_index): line
        for section_index, body in sections
        for line_index, line in enumerate(body.split("\n"))
    }


def compare_trees(spark, pairs):
    trees_df = (
        create_literal_df(spark, pairs, "a string, b string")
        .select(merkle_tree("a"), merkle_tree("b"))
        .toDF("a", "b")
    )
    a, b = col("a"), col("b")
    return trees_df.select(
        a["root"], b["root"], dice_similarity(a, b), locate_edits(a, b)
    )


def test_random_texts_match_reference(spark):
    rng = random.Random(0)

    def random_text():
        return "".join(
            rng.choices(
                ["a", "b", "é", ":", " ", "\n", "\n", "\n\n", "\r\n"],
                k=rng.randrange(14),
            )
        )

    pairs = [(random_text(), random_text()) for _ in range(500)] + [
        (None, ""),
        (None, "a"),
        ("a\nb", "a\n\nb"),
        ("a\nb", "b\na"),
    ]
    for (a, b), (root_a, root_b, similarity, edits) in zip(
        pairs, compare_trees(spark, pairs).collect(), strict=True
    ):
        a = a or ""
        lines_a, lines_b = set(paragraphs(a).values()), set(paragraphs(b).values())
        assert root_a == reference_root_hash(a) and (root_a == root_b) == (a == b) == (
            similarity == 1
        )
        assert a == b or similarity == pytest.approx(
            2 * len(lines_a & lines_b) / (len(lines_a) + len(lines_b) + 2)
        )
        assert list(map(tuple, edits)) == [
            location for location, line in paragraphs(a).items() if line not in lines_b
        ]


def test_locates_edit_at_end_of_very_long_text(spark):
    text = "\n\n".join(f"Heading {i}\nBody {i}" for i in range(40_000))
    _, _, similarity, edits = compare_trees(
        spark, [(text, f"A new opening\n\n{text}!")]
    ).first()
    assert 0.999 < similarity < 1 and list(map(tuple, edits)) == [(39_999, 1)]


def test_physical_plan_has_no_python_udfs(spark):
    tree = merkle_tree(col("id").cast("string"))
    plan = (
        spark.range(1)
        .select(dice_similarity(tree, tree), locate_edits(tree, tree))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not any(
        keyword in plan.toString() for keyword in ("Python", "Arrow", "Pandas")
    )
    assert compare_trees(spark, []).collect() == []
