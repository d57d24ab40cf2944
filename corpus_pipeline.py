"""Build packed training sequences from raw documents: language filtering, deduplication, source mixing and packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the input columns. Empty input yields empty output. See each operator for null and duplicate handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from spendtrail.llm.frames import materialize
from spendtrail.llm.jobs import packing_layout, read_table
from spendtrail.llm.language import filter_by_language_score, train_language_model
from spendtrail.llm.mixing import mix_sources
from spendtrail.llm.simhash import drop_near_duplicates
from spendtrail.llm.substrings import deduplicate_substrings


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labels and drop documents with no letters or a low language score."""
    return filter_by_language_score(docs, train_language_model(docs), min_score=0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word spans seen in earlier documents, update ``n_chars`` and drop fully duplicated documents."""
    is_unchanged = col("n_removed") == 0
    document = col("document")
    if "n_chars" in docs.columns:
        length = F.length(document["text"]).cast(docs.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars", when(is_unchanged, document["n_chars"]).otherwise(length)
        )
    deduped = deduplicate_substrings(docs, window=13).where(
        is_unchanged | (col("n_removed") < col("n_words"))
    )
    return deduped.select(document.alias("document")).select("document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to weights 5, 2 and 1 in turn. Each document appears up to three times with the same id."""
    return mix_sources(docs, weights=(5, 2, 1), max_repeats=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every document copy into 4,096-token sequences. Each row includes its token ``ids``."""
    return packing_layout(docs, with_ids=True)


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
