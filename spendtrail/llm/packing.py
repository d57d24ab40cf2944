"""Pack tokenized documents into training sequences using best-fit vector bin packing (Panigrahy et al., 2011)."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from spendtrail.llm.batches import (
    SLICE_BYTES,
    list_sizes,
    segment_ids,
    concat_ranges,
    split_text_batches,
)
from spendtrail.llm.frames import limit_arrow_batch_size, materialize
from spendtrail.llm.tokens import (
    WordEncoder,
    encode,
    load_tokenizer,
    broadcast_tokenizer,
)
from spendtrail.operators.combine import get_shuffle_partitions

_PLACEMENT_COLUMNS = ["sequence_id", "offset"]


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits on ``tokens``, ``documents`` and ``attention`` (the sum of squared piece lengths).

    ``documents`` and ``attention`` default to the maximum that the token limit allows.
    """

    tokens: int = 4096
    documents: int | None = None
    attention: int | None = None

    def vector(self) -> np.ndarray:
        return np.array(
            [
                self.tokens,
                self.documents or self.tokens,
                self.attention or self.tokens**2,
            ],
            np.float64,
        )

    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.attention or self.tokens**2))


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int = 4096,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id``, and split it into pieces of at most ``max_tokens`` tokens.

    Each output row has ``doc_id``, the ``piece`` index, its ``start`` offset in the document, its ``length``, and
    ``ids`` as little-endian uint32 values. A null or empty text yields one piece containing only ``end_id``. Rows with
    null or duplicate ids are also encoded, and extra columns are ignored. ``by_word`` is several times faster, but is
    only correct for tokenizers supported by ``WordEncoder``. Empty input returns no rows.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_text_batches(batches, 2 * SLICE_BYTES):
            if encoder is None:
                tokenizer = load_tokenizer(tokenizer_broadcast)
                encoder = (
                    WordEncoder(tokenizer) if by_word else partial(encode, tokenizer)
                )
            encoded = encoder(batch["text"])
            token_counts = list_sizes(encoded)
            ids = np.insert(
                encoded.flatten().to_numpy(), np.cumsum(token_counts), end_id
            ).astype("<u4")
            piece_counts = token_counts // max_tokens + 1
            row_idx = segment_ids(piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            lengths = np.minimum(
                token_counts[row_idx] + 1 - piece_idx * max_tokens, max_tokens
            )
            offsets = np.append(0, np.cumsum(lengths) * ids.itemsize).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * max_tokens,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.binary(),
                        len(row_idx),
                        [None, *map(pa.py_buffer, (offsets, ids))],
                    ),
                }
            )

    texts = limit_arrow_batch_size(docs).select(
        col("doc_id").cast("long").alias("doc_id"), "text"
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pool_rows: int = 8192,
) -> DataFrame:
    """Bin-pack rows into sequences by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset``.

    Rows are distributed evenly into pools of at most ``pool_rows``. Each pool is packed independently by
    ``best_fit_decreasing``, leaving about one partially filled sequence per pool. Existing ``sequence_id`` and
    ``offset`` columns are overwritten; all other columns and duplicate rows are preserved. Raises ``ValueError`` if a
    length is null, not positive or exceeds the capacity.
    """
    pieces = materialize(pieces.drop(*_PLACEMENT_COLUMNS), "pieces")
    is_valid_length = col("length").between(1, capacity.longest_piece())
    total_count, valid_count = pieces.agg(count("*"), count_if(is_valid_length)).first()
    if valid_count < total_count:
        raise ValueError(f"Every length must be from 1 to {capacity.longest_piece()}.")
    num_partitions = max(
        1, min(math.ceil(total_count / pool_rows), get_shuffle_partitions(pieces))
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << 36
        for pool in _rebatch(batches, pool_rows):
            sequence_ids, offsets = best_fit_decreasing(
                pool["length"].to_numpy(), capacity
            )
            packed = pa.table(
                [*pool.columns, base_id + sequence_ids, offsets],
                [*pool.column_names, *_PLACEMENT_COLUMNS],
            )
            yield from packed.to_batches()
            base_id += int(sequence_ids.max()) + 1

    # Sort by row hash to mix the lengths and keep the pools deterministic across task retries.
    hashable_columns = (
        pieces[i]
        for i, (_, data_type) in enumerate(pieces.dtypes)
        if "map<" not in data_type
    )
    shuffled = pieces.select(
        struct("*").alias("piece"), xxhash64(*hashable_columns).alias("draw")
    ).repartition(num_partitions)
    shuffled = shuffled.sortWithinPartitions("draw").select("piece.*")
    return shuffled.mapInArrow(
        pack_partition,
        shuffled.withColumns(
            {name: lit(None).cast("long") for name in _PLACEMENT_COLUMNS}
        ).schema,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with the concatenated ``ids`` and the ``doc_ids`` and ``lengths`` of its pieces."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence id and offset assigned to each piece.

    Pieces are processed longest first. Each is assigned to the sequence left with the smallest weighted residual norm,
    among those with enough capacity in every dimension. Each dimension is weighted by the number of sequences that its
    total demand alone would fill.
    """
    demands = np.stack(
        [lengths, np.ones(len(lengths)), np.square(lengths, dtype=np.float64)]
    )
    limits = capacity.vector()
    weights = np.square(demands.sum(axis=1) / limits) / np.square(limits)
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    num_bins = 0
    for piece_idx in np.argsort(-lengths, kind="stable"):
        candidates = np.flatnonzero(remaining[0, :num_bins] >= lengths[piece_idx])
        residual = remaining.take(candidates, axis=1) - demands[:, piece_idx, None]
        norms = np.where(
            residual.min(axis=0) >= 0, weights @ np.square(residual), np.inf
        )
        best_bin = candidates[norms.argmin()] if np.isfinite(norms).any() else num_bins
        sequence_ids[piece_idx], offsets[piece_idx], num_bins = (
            best_bin,
            limits[0] - remaining[0, best_bin],
            max(num_bins, best_bin + 1),
        )
        remaining[:, best_bin] -= demands[:, piece_idx]
    return sequence_ids, offsets


def _rebatch(batches: Iterable[pa.RecordBatch], num_rows: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``num_rows`` rows without copying. The last table may be smaller."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= num_rows:
            table = pa.Table.from_batches(buffer)
            yield table[:num_rows]
            buffer = table[num_rows:].to_batches()
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)
