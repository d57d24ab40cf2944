"""Document scoring with a byte-level context-tree weighting (CTW) model and a word unigram baseline.

Follows Willems, Shtarkov and Tjalkens (1995). Both models are unpruned count tables that Spark aggregates over all
training documents, so they grow with the corpus and stay distributed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    floor,
    getbit,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    log10,
    log1p,
    log2,
    map_from_entries,
    octet_length,
    shiftright,
    struct,
    when,
    xxhash64,
)

from spendtrail.llm.batches import (
    byte_ngrams,
    split_words,
    segment_sums,
    split_text_batches,
)
from spendtrail.llm.frames import limit_arrow_batch_size, materialize
from spendtrail.operators.combine import repeat_rows, union_by_name

# Extracts model lookup keys from texts, yielding chunks of (key count per text, keys).
KeyExtractor = Callable[[pa.Array], Iterable[tuple[np.ndarray, pa.Array]]]

_DOCUMENT_KEY = ["doc_id", "digest"]
_ENTRY_BYTES = 16


def score_documents(
    docs: DataFrame, is_training: Column, depth: int = 4, broadcast_bytes: int = 8 << 20
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score every row's full text with the frozen models.

    ASCII letters are lowercased first. Returns one row per input row with ``doc_id`` and:

    - ``score``: the log10 probability of the UTF-8 bytes and an end marker, using contexts of up to ``depth`` bytes.
      Scores for training rows are in-sample.
    - ``bits_per_byte``: the same score expressed as a code length.
    - ``base_score``: the log10 probability of the words and an end token under a unigram model with add-one smoothing.
    - ``n_tokens``: the number of words, including the end token.
    - ``n_known``: the number of those tokens seen in training.
    - ``train_tokens``: the total number of training tokens.

    Null text is treated as empty, so only the end marker is scored. Null and duplicate ids are scored normally, every
    duplicate training row is counted, and a null ``is_training`` is treated as false. With no training rows, each byte
    costs 8 bits. Extra columns are ignored, and empty input returns no rows. ``broadcast_bytes`` limits the broadcast
    of each model's most frequent entries and does not affect the results.
    """
    if not 0 <= depth <= 6:
        raise ValueError("depth must be from 0 to 6.")
    texts = limit_arrow_batch_size(docs).select(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("digest"),
        "text",
        coalesce(is_training, lit(False)).alias("is_training"),
    )

    def extract_ngrams(text_batch: pa.Array) -> Iterable[tuple[np.ndarray, pa.Array]]:
        return byte_ngrams(pc.ascii_lower(text_batch), depth)

    ngrams = materialize(
        _apply_context_tree_weighting(
            _count_keys(texts, extract_ngrams, "long"), depth
        ),
        "context_model",
    )
    words = _count_keys(texts, _tokenize, "string")
    train_tokens, vocab_size = words.agg(
        coalesce(F.sum("learned"), lit(0)), count_if(col("learned") > 0)
    ).first()
    words = words.withColumn(
        "log10p", log10((col("learned") + 1) / (train_tokens + vocab_size + 1))
    )

    byte_scores = _lookup_log_probs(
        texts, extract_ngrams, ngrams, broadcast_bytes
    ).select(
        *_DOCUMENT_KEY,
        "rows",
        col("keys").alias("n_bytes"),
        col("log10p").alias("score"),
    )
    word_scores = _lookup_log_probs(texts, _tokenize, words, broadcast_bytes).drop(
        "rows"
    )
    word_scores = word_scores.withColumnsRenamed(
        {"keys": "n_tokens", "known": "n_known", "log10p": "base_score"}
    )
    scored = (
        union_by_name(byte_scores, word_scores)
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.sum("rows").alias("rows"),
            *(
                (F.sum(name) / F.sum("rows")).cast("long").alias(name)
                for name in ("n_tokens", "n_known")
            ),
            lit(train_tokens).cast("long").alias("train_tokens"),
            *(
                (F.sum(name) / F.sum("rows")).alias(name)
                for name in ("base_score", "score")
            ),
            (-F.sum("score") * math.log2(10) / F.sum("n_bytes")).alias("bits_per_byte"),
        )
    )
    return repeat_rows(materialize(scored.drop("digest"), "scores"), "rows")


def _tokenize(texts: pa.Array) -> Iterable[tuple[np.ndarray, pa.Array]]:
    """Split each text into lowercase words plus an end token, which is uppercase so it cannot collide with a word."""
    lowercased = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
    return [split_words(pc.binary_join_element_wise(lowercased, "E", " "))]


def _count_keys(
    texts: DataFrame, extract_keys: KeyExtractor, key_type: str
) -> DataFrame:
    """Count the occurrences of each ``key`` in all texts (``used``) and in training texts (``learned``)."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            for counts, keys in extract_keys(batch["text"]):
                encoded = keys.dictionary_encode()
                key_idx = encoded.indices.to_numpy()
                is_training = np.repeat(np.asarray(batch["is_training"]), counts)
                total_counts = np.bincount(key_idx)
                train_counts = total_counts - np.bincount(
                    key_idx[~is_training], minlength=len(total_counts)
                )
                yield pa.record_batch(
                    {
                        "key": encoded.dictionary,
                        "used": total_counts,
                        "learned": train_counts,
                    }
                )

    counts = texts.select("text", "is_training").mapInArrow(
        count_partition, f"key {key_type}, used long, learned long"
    )
    return materialize(
        counts.groupBy("key").agg(
            *(F.sum(name).alias(name) for name in ("used", "learned"))
        ),
        "counts",
    )


def _apply_context_tree_weighting(ngrams: DataFrame, depth: int) -> DataFrame:
    """Add ``log10p``, the weighted log10 probability of each n-gram's last byte given the preceding bytes.

    Each byte is decomposed into eight binary decisions, with one context tree per bit prefix. A ``node`` id is the
    context followed by a byte holding a sentinel 1 bit and that prefix. Counts are aggregated bottom-up by level, then
    the estimates are mixed top-down. A node has at most 256 children, so there are no hot keys.
    """
    marked_byte = col("key").bitwiseAND(255) + 256
    decisions = [
        (shiftright(marked_byte, bit + 1), getbit("key", lit(bit))) for bit in range(8)
    ]
    context = shiftright("key", 8).alias("context")
    bit_rows = inline(
        array(
            *(
                struct(prefix.alias("before"), bit.alias("bit"))
                for prefix, bit in decisions
            )
        )
    )
    children = ngrams.select(context, "learned", bit_rows).select(
        (col("context") * 256 + col("before")).alias("node"),
        (col("learned") * (1 - col("bit"))).alias("zeros"),
        (col("learned") * col("bit")).alias("ones"),
        lit(None).cast("double").alias("log_weighted"),
    )
    levels = []
    for length in range(depth, -1, -1):
        levels.append(materialize(_aggregate_tree_level(children), "context_level"))
        children = levels[-1].withColumn("node", _parent_node(length))

    mixture = None
    for length, level in enumerate(reversed(levels)):
        if mixture is None:
            level = level.withColumns(
                {"p0": lit(0.0), "p1": lit(0.0), "rest": lit(1.0)}
            )
        else:
            parents = mixture.withColumnRenamed("node", "parent")
            level = level.withColumn("parent", _parent_node(length)).join(
                parents, "parent"
            )
        scale = col("rest") * col("weight") / (col("zeros") + col("ones") + 1)
        mixture = level.select(
            "node",
            (col("p0") + scale * (col("zeros") + 0.5)).alias("p0"),
            (col("p1") + scale * (col("ones") + 0.5)).alias("p1"),
            (col("rest") * (1 - col("weight"))).alias("rest"),
        )

    entry = struct(col("node").bitwiseAND(255), col("p1") / col("p0"))
    by_context = mixture.groupBy(shiftright("node", 8).alias("context"))
    odds = by_context.agg(map_from_entries(collect_list(entry)).alias("odds"))
    log_probs = (
        bit * log(col("odds")[prefix]) - log1p(col("odds")[prefix])
        for prefix, bit in decisions
    )
    log10p = reduce(add, log_probs) / math.log(10)
    return (
        ngrams.select("*", context)
        .join(odds, "context")
        .select(*ngrams.columns, log10p.alias("log10p"))
    )


def _parent_node(context_length: int) -> Column:
    return col("node").bitwiseAND((1 << 8 * context_length) - 1)


def _aggregate_tree_level(children: DataFrame) -> DataFrame:
    """Aggregate child rows by node, averaging its Krichevsky-Trofimov (KT) estimate and its children's product.

    ``weight`` is the fraction of that weighted probability contributed by the KT estimate. It is 1 for leaf nodes.
    """
    nodes = children.groupBy("node").agg(
        F.sum("zeros").alias("zeros"),
        F.sum("ones").alias("ones"),
        F.sum("log_weighted").alias("log_children"),
    )
    zeros = col("zeros")
    ones = col("ones")
    log_own = col("log_own")
    log_children = col("log_children")
    log_kt = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )
    log_sum = greatest(log_own, log_children) + log1p(
        exp(-F.abs(log_own - log_children))
    )
    return nodes.withColumn("log_own", log_kt).select(
        "node",
        "zeros",
        "ones",
        coalesce(log_sum - math.log(2), log_own).alias("log_weighted"),
        coalesce(1 / (1 + exp(log_children - log_own)), lit(1.0)).alias("weight"),
    )


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma using Stirling's series at ``x + 4``. The error is below 2e-9 for ``x >= 0.5``."""
    z = x + 4
    inverse_square = 1 / (z * z)
    series = (
        1 / 12
        - (1 / 360 - (1 / 1260 - inverse_square / 1680) * inverse_square)
        * inverse_square
    ) / z
    return (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - log(x * (x + 1) * (x + 2) * (x + 3))
    )


def _lookup_log_probs(
    texts: DataFrame, extract_keys: KeyExtractor, model: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Return partial aggregates of ``rows``, ``keys``, ``known`` and ``log10p``, to be summed per document.

    Frequent keys are resolved map-side from a broadcast. Only the remaining keys are joined to the model, which keeps
    hot keys out of the join.
    """
    frequent = texts.sparkSession.sparkContext.broadcast(
        _collect_frequent_entries(model, broadcast_bytes)
    )

    def lookup_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Append a sentinel entry for keys that are missing from the broadcast.
        log10p = np.append(frequent.value["log10p"].to_numpy(), 0)
        is_known = np.append(frequent.value["learned"].to_numpy(), 0) > 0
        for batch in split_text_batches(batches):
            for chunk_idx, (counts, keys) in enumerate(extract_keys(batch["text"])):
                entry_idx = (
                    pc.index_in(keys, frequent.value["key"])
                    .fill_null(-1)
                    .to_numpy()
                    .astype(np.intp)
                )
                misses = np.flatnonzero(entry_idx < 0)
                row_idx = np.append(
                    np.arange(len(batch)),
                    np.searchsorted(np.cumsum(counts), misses, "right"),
                )
                partial_sums = {
                    "rows": np.full(len(batch), chunk_idx == 0, np.int64),
                    "keys": counts,
                    "known": segment_sums(is_known[entry_idx], counts, np.int64),
                    "head_log10p": segment_sums(log10p[entry_idx], counts),
                }
                yield pa.record_batch(
                    {
                        **{name: batch[name].take(row_idx) for name in _DOCUMENT_KEY},
                        "key": pa.concat_arrays(
                            [pa.nulls(len(batch), keys.type), keys.take(misses)]
                        ),
                        **{
                            name: np.pad(values, (0, len(misses)))
                            for name, values in partial_sums.items()
                        },
                    }
                )

    key_type = dict(model.dtypes)["key"]
    schema = f"doc_id long, digest long, key {key_type}, rows long, keys long, known long, head_log10p double"
    partials = texts.select(*_DOCUMENT_KEY, "text").mapInArrow(lookup_partition, schema)
    # Partial-sum rows have a null join key. Salt it to avoid skew; the not-null condition prevents false matches.
    salted_key = coalesce("key", xxhash64(*_DOCUMENT_KEY).cast(key_type))
    entries = model.select(col("key").alias("entry"), "learned", "log10p")
    return partials.join(
        entries, (salted_key == col("entry")) & isnotnull("key"), "left"
    ).select(
        *_DOCUMENT_KEY,
        "rows",
        "keys",
        (col("known") + when(col("learned") > 0, 1).otherwise(0)).alias("known"),
        coalesce("log10p", "head_log10p").alias("log10p"),
    )


def _collect_frequent_entries(model: DataFrame, limit_bytes: int) -> pa.Table:
    """Collect the most frequent entries, taking as many whole frequency buckets as fit in ``limit_bytes``."""
    bucket = floor(4 * log2("used"))
    sizes = (
        model.groupBy(bucket)
        .agg(F.sum(octet_length(col("key").cast("string")) + _ENTRY_BYTES))
        .collect()
    )
    sizes.sort(reverse=True)
    num_buckets = np.searchsorted(
        np.cumsum([size for _, size in sizes]), limit_bytes, "right"
    )
    frequent = model.where(
        bucket.isin([bucket_id for bucket_id, _ in sizes[:num_buckets]])
    )
    return frequent.select("key", "learned", "log10p").toArrow().combine_chunks()
