"""Builders for small synthetic corpora, and pure-Python reference implementations of shared text operations."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    "key row rows digest document copies size target score bits cleaned intervals fingerprint first part total "
    "host path verdict rank length offset shard block a.b"
).split()


def make_doc(doc_id, text, lang="en", source="web"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or 0,
    }


def make_documents_df(spark, docs):
    return spark.createDataFrame(pa.Table.from_pylist(docs, DOCUMENT_SCHEMA))


def write_documents(data_dir, docs):
    pq.write_table(
        pa.Table.from_pylist(docs, DOCUMENT_SCHEMA),
        Path(data_dir) / "documents.parquet",
    )
    return str(data_dir)


def with_conflicting_columns(df):
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def random_text(rng, num_words, vocab_size=5_000):
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_edge_case_documents(long_words=30_000):
    """Build documents with nulls, blank and long texts, unusual whitespace, and duplicate texts, IDs and rows."""
    rng = random.Random(5)
    passage = random_text(rng, 60)
    other_passage = random_text(rng, 40)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two WORDS",
        "ÄÖ É \U0001f381 雑貨 a\u00a0b\x1cc\x00d <|endoftext|> E",
        passage,
        passage,
        "  " + passage.replace(" ", " \n\t") + "\n",
        passage.upper(),
        f"{random_text(rng, 20)} {passage} {random_text(rng, 20)}",
        f"{other_passage} {other_passage}",
        "la " * 400,
        "la " * 14,
        f"{random_text(rng, long_words)}\n\n{passage}",
    ]
    docs = [
        make_doc(3 * i, text, source=rng.choice(["web", "books", None]))
        for i, text in enumerate(texts)
    ]
    id_edge_cases = [
        make_doc(None, passage),
        make_doc(None, None, None, None),
        make_doc(18, other_passage),
        make_doc(-7, other_passage),
        make_doc(2**63 - 1, other_passage),
    ]
    return docs + id_edge_cases + 2 * docs[6:8]
