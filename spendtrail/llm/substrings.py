"""Substring deduplication: remove from each document the passages that also occur in an earlier document.

Querying every shard's index with every document would be quadratic, so the data is sharded by content. Each window of
words is keyed by an anchor (a minimizer), the minimum hash of its n-grams. Identical windows have the same anchor, so a
passage is only routed to its anchor's shard, and can be skipped if no other document has that anchor. Each shard builds
an FM-index and queries it with its passages. Hashes are used only for routing; the index compares the actual words.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    isnotnull,
    isnull,
    lit,
    log2,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spendtrail.functions.columns import evaluate_once
from spendtrail.llm.batches import (
    GOLDEN_RATIO_64,
    to_list_array,
    interval_mask,
    flatten_bytes,
    list_sizes,
    segment_ids,
    concat_ranges,
    runs,
    map_slices,
    split_words,
    start_offsets,
    segment_sums,
    split_text_batches,
)
from spendtrail.llm.fm_index import FMIndex
from spendtrail.llm.frames import limit_arrow_batch_size, materialize
from spendtrail.operators.combine import union_by_name

_DOCUMENT_KEY = ["doc_id", "digest"]
_ANCHOR_SCHEMA = (
    "doc_id long, digest long, start int, windows int, anchor long, part long"
)
_PASSAGE_SCHEMA = (
    "doc_id long, digest long, start long, passage string, route long, is_split boolean"
)
_MATCH_ARROW_SCHEMA = pa.schema(
    dict.fromkeys([*_DOCUMENT_KEY, "start", "stop"], pa.int64())
    | {"passage": pa.string(), "places": pa.list_(pa.int64())}
)
_CLEANED_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: long, stop: long>>"

# Each routing key covers the duplicates of roughly this many consecutive words of the earliest document.
_ROUTE_WORDS = 512
# Passages are searched in lockstep, so their length determines the number of iterations.
_PASSAGE_WINDOWS = 64
_SHARD_BYTES = 2 << 20
# An anchor with at least this many rows in one batch is a hot key; those rows are partitioned separately per batch.
_HOT_ANCHOR_THRESHOLD = 16


def deduplicate_substrings(
    docs: DataFrame, window: int = 13, copies_per_route: int = 256
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization, always against the original input. Returns
    one row per input row: ``document``, a struct of all input columns with the deduplicated ``text``; ``n_words``, the
    word count before removal; ``n_removed``; and ``spans``, the half-open ranges of removed word indices. Each word is
    removed with its trailing whitespace, and the rest of the text is preserved.

    Null and empty texts have no words and pass through unchanged. Long texts are never truncated. Repeats within a text
    or between rows with the same id are not treated as duplicates, and rows with a null id are excluded from matching.
    Empty input returns no rows. ``copies_per_route`` limits how many copies of a passage are routed to one shard; it
    does not affect the result.
    """
    if window < 1 or copies_per_route < 2:
        raise ValueError("window must be at least 1 and copies_per_route at least 2.")
    keyed_df = limit_arrow_batch_size(docs).select(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("digest"),
        struct("*").alias("document"),
    )
    texts = keyed_df.select(*_DOCUMENT_KEY, "document.text").dropna()
    matches_df = _find_duplicate_intervals(texts, window, copies_per_route)
    intervals = matches_df.groupBy(*_DOCUMENT_KEY).agg(
        collect_set(struct("start", "stop")).alias("intervals")
    )

    def clean_texts(texts: pa.Array, intervals: pa.Array) -> pa.Array:
        return map_slices(_remove_intervals, texts, intervals)

    cleaned_col = evaluate_once(
        arrow_udf(clean_texts, _CLEANED_SCHEMA)("document.text", "intervals")
    )
    return (
        keyed_df.join(intervals, _DOCUMENT_KEY, "left")
        .select("document", cleaned_col.alias("cleaned"))
        .select(
            col("document").withField("text", col("cleaned.text")).alias("document"),
            "cleaned.*",
        )
        .drop("text")
    )


def _find_duplicate_intervals(
    texts: DataFrame, window: int, copies_per_route: int
) -> DataFrame:
    """Return the possibly overlapping intervals of at least ``window`` words that match an earlier document."""
    # Sort for determinism: a retried task must produce the same batches so that every row goes to the same partition.
    anchors_df = texts.sortWithinPartitions(*_DOCUMENT_KEY).mapInArrow(
        partial(_anchor_windows, window=window), _ANCHOR_SCHEMA
    )
    routes_df = materialize(_route_windows(anchors_df, copies_per_route), "routes")
    passages_df = (
        texts.dropDuplicates(_DOCUMENT_KEY)
        .join(routes_df, _DOCUMENT_KEY)
        .mapInArrow(partial(_extract_passages, window=window), _PASSAGE_SCHEMA)
    )
    results_df = _search_passages(passages_df, window)
    windows_per_route = copies_per_route * math.ceil(_ROUTE_WORDS / window)
    matched_df = results_df.where(isnull("passage")).select(
        *_DOCUMENT_KEY, "start", "stop"
    )
    return union_by_name(
        matched_df,
        *_match_across_shards(
            results_df.where(isnotnull("passage")), window, windows_per_route
        ),
    )


def _match_across_shards(
    unmatched_df: DataFrame, window: int, windows_per_route: int
) -> Iterator[DataFrame]:
    """Yield matches for windows whose copies span several shards and that had no earlier match in their own shard.

    The windows are deduplicated per document, repartitioned by their text and searched again in rounds, until the
    earliest copies from all shards have been compared.
    """
    hashed_df = unmatched_df.withColumn("hash", xxhash64("passage"))
    shared_hashes_df = (
        hashed_df.groupBy("hash")
        .agg((F.min("doc_id") < F.max("doc_id")).alias("is_shared"))
        .where("is_shared")
    )
    candidates_df = materialize(
        hashed_df.join(shared_hashes_df, "hash", "left_semi")
        .groupBy(*_DOCUMENT_KEY, "passage")
        .agg(
            F.min("start").alias("start"),
            flatten(collect_list("places")).alias("places"),
        ),
        "contested_windows",
    )
    pending_df = candidates_df.drop("places")
    max_copies = (
        pending_df.groupBy(xxhash64("passage")).count().agg(F.max("count")).first()[0]
    )
    while max_copies:
        num_salts = math.ceil(max_copies / windows_per_route)
        route = xxhash64("passage", pmod(xxhash64("doc_id"), lit(num_salts)))
        results_df = _search_passages(
            pending_df.withColumns({"route": route, "is_split": lit(num_salts > 1)}),
            window,
        )
        matched_df = candidates_df.join(
            results_df.where(isnull("passage")), [*_DOCUMENT_KEY, "start"], "left_semi"
        )
        yield matched_df.select(
            *_DOCUMENT_KEY, explode("places").alias("start")
        ).withColumn("stop", col("start") + window)
        pending_df = results_df.where(isnotnull("passage")).select(*pending_df.columns)
        max_copies = num_salts if num_salts > 1 else 0


def _anchor_windows(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row for each run of consecutive windows with the same anchor.

    Hot anchors are salted with a per-batch ``part`` to avoid skew. A marker row with zero windows is emitted in part 0
    to signal to the anchor's unsalted rows that more copies exist in other parts.
    """
    for batch in split_text_batches(batches):
        word_counts, words = split_words(batch["text"])
        window_counts = (word_counts - window + 1).clip(0)
        if not window_counts.any():
            continue
        anchors, rows = _compute_anchors(words, window)[
            concat_ranges(start_offsets(word_counts), window_counts)
        ], segment_ids(window_counts)
        run_starts, run_lengths = runs(rows, anchors)
        anchors, rows = anchors[run_starts], rows[run_starts]
        _, first_indices, anchor_ids, anchor_counts = np.unique(
            anchors, return_index=True, return_inverse=True, return_counts=True
        )
        batch_salt = (
            xxhash.xxh64_intdigest(batch["doc_id"].to_numpy().tobytes()) >> 1 | 1
        )
        marker_indices = first_indices[anchor_counts >= _HOT_ANCHOR_THRESHOLD]
        output_indices = np.append(np.arange(len(rows)), marker_indices)
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(rows[output_indices])
                    for name in _DOCUMENT_KEY
                },
                "start": (run_starts - start_offsets(window_counts)[rows])[
                    output_indices
                ].astype(np.int32),
                "windows": np.pad(run_lengths, (0, len(marker_indices))).astype(
                    np.int32
                ),
                "anchor": anchors[output_indices],
                "part": np.pad(
                    np.where(
                        anchor_counts[anchor_ids] >= _HOT_ANCHOR_THRESHOLD,
                        batch_salt,
                        0,
                    ),
                    (0, len(marker_indices)),
                ),
            }
        )


def _compute_anchors(words: pa.Array, window: int) -> np.ndarray:
    """Return the minimum n-gram hash in each sliding window of words, where n is half of ``window``, rounded up."""
    encoded_words = words.cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            encoded_words.dictionary.to_numpy(zero_copy_only=False),
        ),
        np.uint64,
    )
    word_hashes = vocab_hashes[encoded_words.indices.to_numpy()]
    ngram_size = (window + 1) // 2
    ngram_hashes = np.zeros(len(word_hashes) - ngram_size + 1, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= GOLDEN_RATIO_64
    anchors = ngram_hashes[: len(word_hashes) - window + 1].copy()
    for offset in range(1, window - ngram_size + 1):
        np.minimum(anchors, ngram_hashes[offset : offset + len(anchors)], out=anchors)
    return anchors.view(np.int64)


def _route_windows(anchors_df: DataFrame, copies_per_route: int) -> DataFrame:
    """Collect, per document, the runs of windows whose anchor may occur in another document, with their routing keys.

    The key is derived from the anchor's first occurrence, so the runs of a duplicated passage are co-located.
    """
    anchor_spec = Window.partitionBy("anchor", "part")
    anchor_stats_df = anchors_df.withColumns(
        {
            "first_doc": F.min("doc_id").over(anchor_spec),
            "last_doc": F.max("doc_id").over(anchor_spec),
            "first_start": F.min("start").over(anchor_spec),
            "fewest_windows": F.min("windows").over(anchor_spec),
            "copies": count("*").over(anchor_spec),
        }
    )
    is_split = (
        (col("part") != 0)
        | (col("fewest_windows") == 0)
        | (col("copies") > copies_per_route)
    )
    # Round up to a power of two so that adjacent anchors with slightly different counts use the same number of salts.
    num_salts = F.pow(2, ceil(log2(ceil(col("copies") / copies_per_route)))).cast(
        "long"
    )
    salt = pmod(xxhash64("doc_id", floor(col("start") / _ROUTE_WORDS)), num_salts)
    route = xxhash64("first_doc", floor(col("first_start") / _ROUTE_WORDS), salt)
    run = struct("start", "windows", route.alias("route"), is_split.alias("is_split"))
    return (
        anchor_stats_df.where(
            (col("windows") > 0) & (is_split | (col("first_doc") < col("last_doc")))
        )
        .groupBy(*_DOCUMENT_KEY)
        .agg(sort_array(collect_set(run)).alias("runs"))
    )


def _extract_passages(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Extract the text of the routed windows, merging adjacent windows with the same routing key into passages."""
    for batch in split_text_batches(batches):
        word_counts, words = split_words(batch["text"])
        starts, window_counts, routes, is_split = map(
            np.asarray, batch["runs"].flatten().flatten()
        )
        run_ids = segment_ids(window_counts)
        starts = concat_ranges(starts, window_counts)
        rows = segment_ids(list_sizes(batch["runs"]))[run_ids]
        _, lengths = runs(
            rows, routes[run_ids], is_split[run_ids], starts - np.arange(len(starts))
        )
        first_indices, lengths = runs(
            segment_ids(lengths), concat_ranges(0, lengths) // _PASSAGE_WINDOWS
        )
        rows, run_ids, starts = (
            rows[first_indices],
            run_ids[first_indices],
            starts[first_indices],
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in _DOCUMENT_KEY},
                "start": starts,
                "passage": _join_words(
                    words,
                    start_offsets(word_counts)[rows] + starts,
                    lengths + window - 1,
                ),
                "route": routes[run_ids],
                "is_split": is_split[run_ids],
            }
        )


def _join_words(words: pa.Array, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pc.binary_join(
        to_list_array(words.take(concat_ranges(starts, sizes)), sizes), " "
    )


def _search_passages(passages_df: DataFrame, window: int) -> DataFrame:
    """Return matched intervals (with a null ``passage``) and the remaining unmatched windows of split routes.

    Each shard emits an unmatched window once per document, with all its positions in ``places``, so a text that repeats
    itself thousands of times does not create a hot key.
    """

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _group_into_shards(batches):
            yield from _search_shard(shard, window)

    partitioned_df = passages_df.repartition("route").sortWithinPartitions("route")
    return materialize(
        partitioned_df.mapInArrow(
            search_partition, from_arrow_schema(_MATCH_ARROW_SCHEMA)
        ),
        "matches",
    )


def _group_into_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch passages sorted by routing key into shards, keeping all rows with the same key in one shard."""
    buffer: list[pa.RecordBatch] = []
    buffered_bytes = 0
    for batch in batches:
        for offset in range(0, len(batch), 512):
            chunk = batch[offset : offset + 512]
            routes = chunk["route"].to_numpy()
            if buffered_bytes >= _SHARD_BYTES and (
                split_index := int(np.searchsorted(routes, routes[-1]))
            ):
                yield pa.concat_batches([*buffer, chunk[:split_index]])
                buffer = []
                buffered_bytes = 0
                chunk = chunk[split_index:]
            buffer.append(chunk)
            buffered_bytes += chunk.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def _search_shard(shard: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    word_counts, words = split_words(shard["passage"])
    match_lengths = _match_earlier_documents(
        shard, word_counts, words.dictionary_encode().indices.to_numpy() + 1
    )
    rows = segment_ids(word_counts)
    positions = concat_ranges(0, word_counts)

    def get_locations(word_indices: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
        keys = {name: shard[name].take(rows[word_indices]) for name in _DOCUMENT_KEY}
        return {
            **keys,
            "start": shard["start"].to_numpy()[rows[word_indices]]
            + positions[word_indices],
        }

    maximal_starts = np.flatnonzero(
        (match_lengths >= window) & (np.roll(match_lengths, 1) <= match_lengths)
    )
    intervals = get_locations(maximal_starts)
    yield from _to_match_batches(
        pa.table(
            {**intervals, "stop": intervals["start"] + match_lengths[maximal_starts]}
        )
    )

    is_window_start = positions + window <= word_counts[rows]
    unmatched_starts = np.flatnonzero(
        is_window_start & (match_lengths < window) & np.asarray(shard["is_split"])[rows]
    )
    passages = _join_words(
        words, unmatched_starts, np.full(len(unmatched_starts), window)
    )
    unmatched_windows = pa.table(
        {**get_locations(unmatched_starts), "passage": passages}
    )
    distinct_windows = unmatched_windows.group_by(
        [*_DOCUMENT_KEY, "passage"], use_threads=False
    ).aggregate([("start", "min"), ("start", "list")])
    yield from _to_match_batches(
        distinct_windows.rename_columns({"start_min": "start", "start_list": "places"})
    )


def _to_match_batches(rows: pa.Table) -> list[pa.RecordBatch]:
    """Convert ``rows`` to record batches with the match schema, filling missing columns with nulls."""
    return (
        pa.concat_tables(
            [_MATCH_ARROW_SCHEMA.empty_table(), rows], promote_options="default"
        )
        .combine_chunks()
        .to_batches()
    )


def _match_earlier_documents(
    shard: pa.RecordBatch, word_counts: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    """Compute the matching statistics of every passage against earlier documents in the shard.

    Identical passages are indexed once, under their earliest document. All later copies have the same matches, so only
    one of them is queried and its result is reused.
    """
    doc_ids = shard["doc_id"].to_numpy()
    passage_ids = shard["passage"].dictionary_encode().indices.to_numpy()
    first_doc_ids = np.full(passage_ids.max() + 1, doc_ids.max())
    np.minimum.at(first_doc_ids, passage_ids, doc_ids)
    group_keys, query_rows, group_ids = np.unique(
        2 * passage_ids + (doc_ids > first_doc_ids[passage_ids]),
        return_index=True,
        return_inverse=True,
    )
    # A document's rank is the number of indexed documents before it.
    ranks = np.searchsorted(np.unique(first_doc_ids), doc_ids)

    def select_passages(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (
            symbols[concat_ranges(start_offsets(word_counts)[rows], word_counts[rows])],
            word_counts[rows],
            ranks[rows],
        )

    match_lengths = FMIndex(
        *select_passages(query_rows[group_keys % 2 == 0])
    ).matching_statistics(*select_passages(query_rows))
    return match_lengths[
        concat_ranges(start_offsets(word_counts[query_rows])[group_ids], word_counts)
    ]


def _remove_intervals(texts: pa.Array, intervals: pa.ListArray) -> pa.StructArray:
    """Remove the words in ``intervals`` from each text."""
    data, byte_counts = flatten_bytes(texts, b"", b" ")
    text_ends = np.cumsum(byte_counts) - 1
    is_space = (data == 0x20) | ((0x09 <= data) & (data <= 0x0D))
    word_starts = np.flatnonzero(~is_space & np.roll(is_space, 1))
    word_counts = np.diff(np.searchsorted(word_starts, text_ends), prepend=0)
    word_offsets = start_offsets(word_counts)

    interval_offsets = np.repeat(word_offsets, list_sizes(intervals))
    is_removed = interval_mask(
        len(word_starts),
        *(
            interval_offsets + bound.to_numpy()
            for bound in intervals.flatten().flatten()
        ),
    )
    rows = segment_ids(word_counts)
    run_starts, run_lengths = runs(rows, is_removed)
    run_starts, run_lengths = (
        run_starts[is_removed[run_starts]],
        run_lengths[is_removed[run_starts]],
    )
    rows = rows[run_starts]
    spans_per_text = np.bincount(rows, minlength=len(texts))

    removed_byte_counts = (
        np.minimum(
            np.append(word_starts, len(data))[run_starts + run_lengths], text_ends[rows]
        )
        - word_starts[run_starts]
    )
    cleaned_data = np.delete(
        data,
        np.append(
            concat_ranges(word_starts[run_starts], removed_byte_counts), text_ends
        ),
    )
    offsets = np.append(
        0,
        np.cumsum(
            byte_counts
            - 1
            - segment_sums(removed_byte_counts, spans_per_text, np.int64)
        ),
    ).astype(np.int32)
    cleaned_texts = pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(cleaned_data)
    )
    span_starts = run_starts - word_offsets[rows]
    spans = to_list_array(
        pa.StructArray.from_arrays(
            [span_starts, span_starts + run_lengths], ["start", "stop"]
        ),
        spans_per_text,
    )
    return pa.StructArray.from_arrays(
        [
            pc.if_else(texts.is_null(), None, cleaned_texts),
            word_counts,
            segment_sums(run_lengths, spans_per_text, np.int64),
            spans,
        ],
        ["text", "n_words", "n_removed", "spans"],
    )
