"""Report jobs that run the corpus operators with production settings on the tables in a ``source`` directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from spendtrail.llm.chat import format_conversations
from spendtrail.llm.language import identify_languages, train_language_model
from spendtrail.llm.likelihood import score_documents
from spendtrail.llm.merkle import merkle_tree
from spendtrail.llm.mixing import plan_mix
from spendtrail.llm.neighbours import nearest_neighbours
from spendtrail.llm.packing import SequenceCapacity, tokenize_and_split, pack_pieces
from spendtrail.llm.simhash import near_duplicate_groups
from spendtrail.llm.substrings import deduplicate_substrings
from spendtrail.llm.urls import ALLOW, BLOCK, Rule, classify_urls

CHAT_RANKS = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"

# URL allowlist and blocklist for the crawl.
URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
# Hostname keywords that mark a host as a seed for distrust propagation.
BLOCKED_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "warez",
    "xxx",
)

# Reference implementation of ``substring_dedup`` in DuckDB SQL.
SUBSTRING_DEDUP_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)
), windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM words
), repeats AS (
    SELECT *, len(ahead) = 13 AND min(doc_id) OVER (PARTITION BY ahead) < doc_id AS starts_repeat FROM windows
), judged AS (
    SELECT *, bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS is_removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``source``."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def chat_sequences(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each conversation and build a loss mask over the assistant messages."""
    return format_conversations(
        read_table(spark, source, "conversations"),
        get_tokenizer_path(CHAT_RANKS, tokenizer_dir),
    )


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Build each document's Merkle tree so it can be stored and compared with a later crawl."""
    trees = read_table(spark, source, "documents").select(
        "doc_id", merkle_tree("text").alias("tree")
    )
    return trees.select("doc_id", col("tree.root").alias("fingerprint"), "tree")


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents and report word counts and a hash of the remaining text."""
    deduped = deduplicate_substrings(
        read_table(spark, source, "documents").select("doc_id", "text"), window=13
    )
    normalized = trim(
        regexp_replace(coalesce("document.text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduped.select(
        "document.doc_id",
        "n_words",
        "n_removed",
        sha2(normalized, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Report the words sampled from each document, with source weights 5, 2 and 1 assigned round-robin."""
    plan = plan_mix(
        read_table(spark, source, "documents"), weights=(5, 2, 1), max_repeats=3
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's SimHash and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, source, "documents"), shingle_words=3, radius=3
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document with language models trained on six of seven folds."""
    held_out = in_fold(7, 2)
    scores = score_documents(
        read_table(spark, source, "documents"), is_training=~held_out, depth=4
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Return each document piece's position in the packed 4,096-token sequences, with a checksum of its token ids."""
    capacity = SequenceCapacity(tokens=4096)
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_and_split(
        docs,
        tokenizer_path,
        end_id=1,
        max_tokens=capacity.longest_piece(),
        by_word=True,
    )
    pieces = pieces.withColumn("ids_crc32", crc32("ids"))
    return pack_pieces(pieces if with_ids else pieces.drop("ids"), capacity)


def sequence_packing(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, aiming to minimize the sequence count."""
    return packing_layout(read_table(spark, source, "documents"), tokenizer_dir)


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Classify each crawled page as allowed or blocked."""
    return classify_urls(read_table(spark, source, "pages"), URL_RULES, BLOCKED_WORDS)


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each vector whose id is divisible by 20."""
    embeddings = read_table(spark, source, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.where(col("vec_id") % 20 == 0), k=20
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language with a model trained on four of five folds."""
    docs = read_table(spark, source, "documents")
    held_out = in_fold(5, 0)
    model = train_language_model(docs.where(~held_out))
    predictions = identify_languages(
        docs.select("doc_id", held_out.alias("held_out"), "text"), model
    )
    return predictions.select(
        "document.doc_id", "document.held_out", "lang_pred", "score"
    )
