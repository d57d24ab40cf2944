"""Language identification with prediction by partial matching (PPM): pick the model that compresses a text best."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_min,
    array_position,
    arrow_udf,
    col,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    log2,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from spendtrail.llm.batches import (
    byte_ngrams,
    map_slices,
    segment_sums,
    split_text_batches,
)
from spendtrail.llm.frames import limit_arrow_batch_size, materialize
from spendtrail.operators.combine import join_dimension

UNDETERMINED = "und"
_SAMPLING_RANGE = 1 << 52

# One context tree level: (sorted n-grams, n-gram costs, sorted contexts, escape costs). Costs are in bits.
ContextTreeLevel = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A PPM model with one frozen context tree per language and contexts of up to ``order`` bytes."""

    languages: list[str]
    order: int
    trees: Broadcast

    def code_lengths(self, text: Column | str) -> Column:
        """Return the exact bits needed to encode the text and end marker per language. Null is treated as empty."""
        order, trees = self.order, self.trees

        def compute_code_lengths(texts: pa.Array) -> pa.Array:
            return map_slices(
                lambda chunk: _code_lengths(chunk, trees.value, order), texts
            )

        return arrow_udf(compute_code_lengths, "array<double>")(text)


def train_language_model(
    labelled_docs: DataFrame, order: int = 3, training_bytes: int = 16 << 20
) -> LanguageModel:
    """Train a context tree on ``text`` for each value of ``lang``.

    Rows with no label or no letters are skipped, and duplicate texts count once. The ``training_bytes`` budget is split
    evenly across languages: each samples whole texts in hash order until it reaches its quota, and gets at least one.
    This bounds the size of the broadcast model regardless of corpus size.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6.")

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            for language in batch["lang"].unique():
                for _, ngrams in byte_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], language)), order
                ):
                    values, freqs = ngrams.value_counts().flatten()
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(values)),
                            "gram": values,
                            "times": freqs,
                        }
                    )

    counts = (
        _sample_training_texts(labelled_docs, training_bytes)
        .mapInArrow(count_ngrams, "lang string, gram long, times long")
        .groupBy("lang", "gram")
        .agg(F.sum("times").alias("times"))
        .toArrow()
    )
    languages = sorted(counts["lang"].unique().to_pylist())
    lang_counts = (
        counts.filter(pc.equal(counts["lang"], language)) for language in languages
    )
    trees = [
        _build_context_tree(table["gram"].to_numpy(), table["times"].to_numpy(), order)
        for table in lang_counts
    ]
    return LanguageModel(
        languages, order, labelled_docs.sparkSession.sparkContext.broadcast(trees)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language using only its full ``text``.

    Returns one row per input row with:

    - ``document``: a struct of all input columns.
    - ``lang_pred``: the language with the shortest code length, with ties broken by name.
    - ``score``: its probability relative to the other languages and a baseline of 8 bits per byte. The baseline
      dominates for scripts not seen in training.

    Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no languages. Ids are not
    used, and empty input returns no rows.
    """
    min_bits = array_min("bits")
    best_lang = get(
        lit(model.languages).cast("array<string>"),
        array_position("bits", min_bits).cast("int") - 1,
    )
    candidate_bits = array_append("bits", 8.0 * (octet_length("document.text") + 1))
    normalizer = aggregate(
        candidate_bits, lit(0.0), lambda acc, bits: acc + F.pow(2, min_bits - bits)
    )
    is_identifiable = _has_letter("document.text") & lit(bool(model.languages))
    return (
        limit_arrow_batch_size(docs)
        .select(struct("*").alias("document"), model.code_lengths("text").alias("bits"))
        .select(
            "document",
            when(is_identifiable, best_lang).otherwise(UNDETERMINED).alias("lang_pred"),
            when(is_identifiable, 1 / normalizer).otherwise(0.0).alias("score"),
        )
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose predicted language scores at least ``min_score``, unchanged.

    Texts that are null, empty or have no letters are dropped. If the model has no languages, all other rows are kept.
    """
    docs_with_letters = docs.where(_has_letter("text"))
    if not model.languages:
        return docs_with_letters
    return (
        identify_languages(docs_with_letters, model)
        .where(col("score") >= min_score)
        .select("document.*")
    )


def _has_letter(col_name: str) -> Column:
    return col(col_name).rlike(r"\p{L}")


def _sample_training_texts(labelled_docs: DataFrame, training_bytes: int) -> DataFrame:
    eligible = labelled_docs.where(isnotnull("lang") & _has_letter("text")).select(
        col("lang").cast("string"),
        "text",
        octet_length("text").alias("bytes"),
        pmod(xxhash64("text"), lit(_SAMPLING_RANGE)).alias("draw"),
    )
    # Sum the sizes of distinct texts in hash buckets that double in width. Only the buckets needed to fill a
    # language's quota are shuffled and sorted, which is at most about twice the quota.
    bucket = floor(log2(col("draw") + 1)).alias("band")
    buckets = eligible.drop("text").distinct().groupBy("lang", bucket)
    buckets = materialize(
        buckets.agg(F.sum("bytes").alias("bytes"), F.max("draw").alias("draw")),
        "language_sizes",
    )
    quota_bytes = training_bytes / max(buckets.select("lang").distinct().count(), 1)

    def limit_to_quota(df: DataFrame, *order_cols: str) -> DataFrame:
        preceding_rows = (
            Window.partitionBy("lang")
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        running_totals = df.withColumn("taken", F.sum("bytes").over(preceding_rows))
        return running_totals.where(isnull("taken") | (col("taken") < quota_bytes))

    cutoffs = (
        limit_to_quota(buckets, "band")
        .groupBy("lang")
        .agg(F.max("draw").alias("last_draw"))
    )
    candidates = join_dimension(eligible, cutoffs, "lang", how="inner").where(
        col("draw") <= col("last_draw")
    )
    return limit_to_quota(candidates.distinct(), "draw", "text").select("lang", "text")


def _build_context_tree(
    longest_ngrams: np.ndarray, freqs: np.ndarray, order: int
) -> list[ContextTreeLevel]:
    """Build one language's tree levels from its highest-order n-gram counts, starting at the empty context.

    A context's escape count is its number of distinct bytes (PPM method C), and those bytes are excluded after an
    escape. They are always a subset of the next shorter context's bytes, so exclusion only rescales that distribution,
    and the factor is included in the escape cost. The empty context backs off to a uniform distribution over 256 bytes.
    """
    levels: list[ContextTreeLevel] = []
    prev_ngrams = np.zeros(1, np.int64)
    prev_probs = np.full(1, 1 / 256)
    for length in range(order + 1):
        ngrams, ngram_idx = np.unique(
            _last_bytes(longest_ngrams, length + 1), return_inverse=True
        )
        counts = np.bincount(ngram_idx, freqs)
        contexts, context_idx, num_distinct = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_idx, counts) + num_distinct
        probs = counts / totals[context_idx]
        excluded_mass = np.bincount(
            context_idx,
            prev_probs[np.searchsorted(prev_ngrams, _last_bytes(ngrams, length))],
        )
        levels.append(
            (
                ngrams,
                -np.log2(probs),
                contexts,
                np.log2((1 - excluded_mass) * totals / num_distinct),
            )
        )
        prev_ngrams, prev_probs = ngrams, probs
    return levels


def _last_bytes(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * num_bytes) - 1)


def _ngram_code_lengths(
    query_ngrams: np.ndarray, tree: list[ContextTreeLevel]
) -> np.ndarray:
    """Return the cost in bits of each n-gram's last byte, including escapes from contexts where it is unseen."""
    bits = np.zeros(len(query_ngrams))
    pending = np.arange(len(query_ngrams))
    for length, (ngrams, costs, contexts, escape_costs) in reversed(
        list(enumerate(tree))
    ):
        keys = _last_bytes(query_ngrams[pending], length + 1)
        idx = np.searchsorted(ngrams, keys).clip(max=len(ngrams) - 1)
        is_seen = ngrams[idx] == keys
        bits[pending[is_seen]] += costs[idx[is_seen]]
        pending = pending[~is_seen]
        keys = keys[~is_seen] >> 8
        idx = np.searchsorted(contexts, keys).clip(max=len(contexts) - 1)
        bits[pending] += np.where(contexts[idx] == keys, escape_costs[idx], 0)
    bits[pending] += 8
    return bits


def _code_lengths(
    texts: pa.Array, trees: list[list[ContextTreeLevel]], order: int
) -> pa.Array:
    bits = np.zeros((len(texts), len(trees)))
    for counts, ngrams in byte_ngrams(texts, order):
        encoded = ngrams.dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        ngram_idx = encoded.indices.to_numpy().astype(np.intp)
        for lang_idx, tree in enumerate(trees):
            bits[:, lang_idx] += segment_sums(
                _ngram_code_lengths(unique_ngrams, tree)[ngram_idx], counts
            )
    return pa.array(list(bits), pa.list_(pa.float64()))
