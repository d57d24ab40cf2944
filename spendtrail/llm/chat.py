"""Convert conversations to token ids and loss masks for supervised fine-tuning.

The turn template is ``<|im_start|>role\\ntext<|im_end|>\\n``. Roles and texts are tokenized separately and the markers
are inserted as reserved ids, so content cannot inject a marker and no token crosses a loss mask boundary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    instr,
    isnotnull,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    xxhash64,
)

from spendtrail.llm.batches import (
    to_list_array,
    interval_mask,
    list_sizes,
    concat_ranges,
    runs,
    slice_by_size,
    start_offsets,
    segment_sums,
    split_text_batches,
)
from spendtrail.llm.byte_pairs import BytePairVocabulary
from spendtrail.llm.frames import limit_arrow_batch_size, materialize
from spendtrail.llm.tokens import broadcast_tokenizer
from spendtrail.operators.combine import (
    join_dimension,
    get_shuffle_partitions,
    union_by_name,
)
from spendtrail.operators.running import add_running_totals

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
_TEMPLATE_BYTES = len(TURN_START + TURN_END) + 2
_PART_COLUMNS = ["conv_id", "part", "is_cut"]


def escape(content: Column) -> Column:
    """Escape special-token strings by inserting an extra backslash between each ``<`` and a following ``|``."""
    return regexp_replace(content, r"<(\\*+)\|", r"<\\$1|")


def unescape(content: Column) -> Column:
    """Undo ``escape``."""
    return regexp_replace(content, r"<\\(\\*+\|)", "<$1")


def turn_marker_ids(vocabulary: BytePairVocabulary) -> tuple[int, int]:
    """Return the turn start and end token ids. They follow the first unused id, conventionally the end-of-text id."""
    return len(vocabulary.ranks) + 1, len(vocabulary.ranks) + 2


def format_conversations(
    turns: DataFrame,
    ranks_path: str,
    trained_roles: Sequence[str] = ("assistant",),
    train_on_end: bool = False,
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Assemble rows of ``conv_id``, ``turn``, ``role`` and ``text`` into ``text``, ``input_ids`` and ``loss_mask``.

    ``ranks_path`` is a ``tiktoken`` rank file. The loss mask covers the texts of ``trained_roles``, plus their end
    markers if ``train_on_end`` is set. Token ids match the vocabulary's encoding of each escaped role and text exactly,
    even for very long words and whitespace runs.

    Returns one row per ``conv_id`` and ``part``. The part is 0 unless the conversation exceeds ``part_bytes``, in which
    case it is split at turn boundaries without truncation and flagged ``is_cut``. Null roles and texts are treated as
    empty, and null ids form one conversation. Rows are ordered by turn (nulls last), role and text, and duplicates are
    kept. Extra columns are ignored, and empty input yields empty output.
    """
    ranks_broadcast = broadcast_tokenizer(turns.sparkSession, ranks_path)
    content_columns = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    df = limit_arrow_batch_size(turns).select("conv_id", "turn", *content_columns)
    sorted_turns = sort_array(
        collect_list(struct(isnull("turn"), "turn", "role", "text"))
    )

    def prepare_turn(turn: Column) -> Column:
        # The first newline terminates the role, so percent-encode any newlines within it.
        role = replace(replace(turn.role, lit("%"), lit("%25")), lit("\n"), lit("%0A"))
        is_trained = turn.role.isin(list(trained_roles))
        return struct(
            escape(role).alias("role"),
            escape(turn.text).alias("text"),
            is_trained.alias("is_trained"),
        )

    def render_turn(turn: Column) -> Column:
        return concat(
            lit(TURN_START), turn.role, lit("\n"), turn.text, lit(TURN_END + "\n")
        )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = None
        for batch in split_text_batches(batches):
            vocabulary = vocabulary or BytePairVocabulary(ranks_broadcast.value)
            ids, mask = _encode_turns(vocabulary, batch["turns"], train_on_end)
            yield batch.drop_columns("turns").append_column(
                "input_ids", ids
            ).append_column("loss_mask", mask)

    return (
        _assign_parts(df, part_bytes)
        # Tokenization is expensive relative to data size, so repartition explicitly to prevent AQE coalescing.
        .withColumn("spread", xxhash64("conv_id", "part"))
        .repartition(get_shuffle_partitions(df), "spread")
        .groupBy("spread", *_PART_COLUMNS)
        .agg(transform(sorted_turns, prepare_turn).alias("turns"))
        .drop("spread")
        .withColumn("text", array_join(transform("turns", render_turn), ""))
        .mapInArrow(
            encode_batches,
            _build_part_schema(
                df, "text string, input_ids array<int>, loss_mask array<boolean>"
            ),
        )
    )


def decode_conversations(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``input_ids`` and ``loss_mask`` to inspect exactly what a model would be trained on.

    For each conversation part, returns the unescaped ``turns`` (role and text) and ``loss_text``, plus the length of
    the formatted text as ``formatted_chars``.
    """
    ranks_broadcast = broadcast_tokenizer(df.sparkSession, ranks_path)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = None
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slice_by_size(list_sizes(batch["input_ids"]))
        ):
            vocabulary = vocabulary or BytePairVocabulary(ranks_broadcast.value)
            turns, loss_texts = _decode_turns(
                vocabulary, chunk["input_ids"], chunk["loss_mask"]
            )
            metadata = chunk.drop_columns(["input_ids", "loss_mask"])
            yield metadata.append_column("turns", turns).append_column(
                "losses", loss_texts
            )

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        text = substr(turn, instr(turn, "\n") + 1)
        role = replace(
            replace(unescape(role), lit("%0A"), lit("\n")), lit("%25"), lit("%")
        )
        return struct(role.alias("role"), unescape(text).alias("text"))

    return (
        df.select(
            *_PART_COLUMNS,
            F.length("text").cast("long").alias("formatted_chars"),
            "input_ids",
            "loss_mask",
        )
        .mapInArrow(
            decode_batches,
            _build_part_schema(
                df, "formatted_chars long, turns array<string>, losses array<string>"
            ),
        )
        .withColumn("turns", transform("turns", parse_turn))
        .withColumn("loss_text", array_join(transform("losses", unescape), ""))
        .drop("losses")
    )


def _build_part_schema(df: DataFrame, columns_ddl: str) -> str:
    return f"conv_id {dict(df.dtypes)['conv_id']}, part long, is_cut boolean, {columns_ddl}"


def _assign_parts(df: DataFrame, part_bytes: int) -> DataFrame:
    """Assign each turn a part number based on its byte offset. Only oversized conversations are sorted."""
    size = (octet_length("role") + octet_length("text")).cast("long") + _TEMPLATE_BYTES
    totals = df.groupBy("conv_id").agg(F.sum(size).alias("total"))
    oversized = materialize(
        totals.where(col("total") > part_bytes), "overlong_conversations"
    )
    single_part_columns = {"part": lit(0).cast("long"), "is_cut": lit(False)}
    if oversized.isEmpty():
        return df.withColumns(single_part_columns)
    joined = join_dimension(df, oversized, "conv_id", nulls_match=True)
    order_by = [asc_nulls_last("turn"), "role", "text"]
    running_totals = add_running_totals(
        joined.where(isnotnull("total")), order_by, {"through": size}, by=["conv_id"]
    )
    return union_by_name(
        joined.where(isnull("total")).withColumns(single_part_columns),
        running_totals.withColumns(
            {"part": floor((col("through") - size) / part_bytes), "is_cut": lit(True)}
        ),
    )


def _encode_turns(
    vocabulary: BytePairVocabulary, conversations: pa.ListArray, train_on_end: bool
) -> tuple[pa.Array, pa.Array]:
    """Build token ids and loss masks by concatenating each turn's six template segments at prefix-sum offsets."""
    roles, texts, is_trained = conversations.flatten().flatten()
    template_ids = (*turn_marker_ids(vocabulary), vocabulary.ranks[b"\n"])
    start, end, newline = (
        pa.repeat(pa.scalar([token_id]), len(texts)) for token_id in template_ids
    )
    segments = [
        start,
        vocabulary.encode(roles),
        newline,
        vocabulary.encode(texts),
        end,
        newline,
    ]
    lengths = np.stack([list_sizes(segment) for segment in segments], axis=1)
    offsets = start_offsets(lengths.ravel()).reshape(lengths.shape)
    ids = np.empty(lengths.sum(), np.int32)
    for segment, offset, length in zip(segments, offsets.T, lengths.T, strict=True):
        ids[concat_ranges(offset, length)] = segment.flatten().to_numpy()
    *_, text_starts, text_ends, _ = offsets[np.asarray(is_trained)].T
    sizes = segment_sums(lengths.sum(axis=1), list_sizes(conversations), np.int64)
    return to_list_array(ids, sizes), to_list_array(
        interval_mask(len(ids), text_starts, text_ends + train_on_end), sizes
    )


def _decode_turns(
    vocabulary: BytePairVocabulary, conversations: pa.ListArray, masks: pa.ListArray
) -> tuple[pa.Array, pa.Array]:
    """Decode each conversation's turns and the spans covered by its loss mask, excluding the turn markers."""
    ids, (start_id, end_id) = conversations.flatten().to_numpy(), turn_marker_ids(
        vocabulary
    )

    def decode_spans(starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        counts = np.diff(
            np.searchsorted(starts, np.cumsum(list_sizes(conversations))), prepend=0
        )
        return to_list_array(
            vocabulary.decode(ids[concat_ranges(starts, sizes)], sizes), counts
        )

    turn_starts = np.flatnonzero(ids == start_id) + 1
    mask = np.asarray(masks.flatten()) & (ids != end_id)
    run_starts, run_lengths = runs(mask)
    turns = decode_spans(turn_starts, np.flatnonzero(ids == end_id) - turn_starts)
    return turns, decode_spans(
        run_starts[mask[run_starts]], run_lengths[mask[run_starts]]
    )
