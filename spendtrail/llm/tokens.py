"""Encode text with a pretrained tokenizer inside a Spark task."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from spendtrail.llm.batches import (
    to_list_array,
    byte_sizes,
    list_sizes,
    slice_by_size,
    split_words,
    segment_sums,
)

# Limit the bytes per batch, since the tokenizer uses on the order of 100 bytes per token while encoding.
_ENCODE_BATCH_SIZE = 1 << 17
_MAX_CACHE_BYTES = 16 << 20
# Most words are a run of Latin letters, optionally ended by ASCII punctuation or a digit.
# No Unicode normalization form composes any two of these characters.
_LETTER_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_PLAIN_WORD_PATTERN = f"^(?P<stem>{_LETTER_PATTERN}+)(?P<rest>|[[:punct:][:digit:]].*)$"


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Read a tokenizer file (a few megabytes of fixed vocabulary) on the driver and broadcast it to the executors."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def load_tokenizer(tokenizer_broadcast: Broadcast) -> Tokenizer:
    """Load the tokenizer for one task, single-threaded by default and with truncation and padding disabled."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    """Return the token IDs of each text, without adding special tokens. A null text yields an empty list."""
    chunks = [_to_id_lists([])]
    for batch_slice in slice_by_size(byte_sizes(texts), _ENCODE_BATCH_SIZE):
        batch = texts[batch_slice].fill_null("").to_numpy(zero_copy_only=False).tolist()
        chunks.append(
            _to_id_lists(
                enc.ids
                for enc in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            )
        )
    return pa.concat_arrays(chunks)


class WordEncoder:
    """Encoder that caches token IDs per word and passes the leading letters of plain words directly to the BPE model.

    The output matches ``encode`` provided the tokenizer drops whitespace, normalizes each character independently, and
    treats a run of letters as one word.
    """

    def __init__(self, tokenizer: Tokenizer):
        normalize = tokenizer.normalizer.normalize_str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        latin1 = map(chr, range(256))
        char_map = [
            (
                pre_tokenize(normalize(char))[0][0]
                if re.match(_LETTER_PATTERN, char)
                else char
            )
            for char in latin1
        ]
        stem_cache = _TokenIdCache(partial(_apply_bpe_merges, tokenizer))
        fallback_cache = _TokenIdCache(partial(encode, tokenizer))

        def encode_words(words: pa.Array) -> pa.ListArray:
            matches = pc.extract_regex(words, _PLAIN_WORD_PATTERN)
            stems = " ".join(
                pc.struct_field(matches, "stem")
                .fill_null("")
                .to_numpy(zero_copy_only=False)
            )
            normalized = pc.split_pattern(
                pa.array([stems.translate(char_map)]), " "
            ).flatten()
            parts = pa.concat_arrays(
                [
                    stem_cache(normalized),
                    fallback_cache(
                        pc.coalesce(pc.struct_field(matches, "rest"), words)
                    ),
                ]
            )
            return _concat_lists(
                parts.take(np.arange(len(parts)).reshape(2, -1).T.ravel()),
                np.full(len(words), 2),
            )

        self._by_word = _TokenIdCache(encode_words)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        word_counts, words = split_words(texts)
        return _concat_lists(self._by_word(words), word_counts)


class _TokenIdCache:
    """Size-bounded cache of token IDs that calls ``encode_fn`` only for cache misses."""

    def __init__(self, encode_fn: Callable[[pa.Array], pa.ListArray]):
        self.ids_of = encode_fn
        self.strings = pa.array([], pa.string())
        self.ids = _to_id_lists([])

    def __call__(self, strings: pa.Array) -> pa.ListArray:
        dict_array = strings.dictionary_encode()
        # Build the hash table on the incoming strings and probe it with the cached ones, which keeps the table small.
        matches = pc.index_in(self.strings, dict_array.dictionary)
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        misses = dict_array.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.strings) + np.arange(len(misses))
        ids = (
            pa.concat_arrays([self.ids, self.ids_of(misses)])
            if len(misses)
            else self.ids
        )
        if self.strings.nbytes + misses.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self.strings, self.ids = pa.concat_arrays([self.strings, misses]), ids
        return ids.take(cache_indices).take(dict_array.indices)


def _apply_bpe_merges(tokenizer: Tokenizer, spelled: pa.Array) -> pa.ListArray:
    token_lists = map(tokenizer.model.tokenize, spelled.to_numpy(zero_copy_only=False))
    return _to_id_lists([token.id for token in tokens] for tokens in token_lists)


def _concat_lists(lists: pa.ListArray, group_sizes: np.ndarray) -> pa.ListArray:
    return to_list_array(
        lists.flatten(), segment_sums(list_sizes(lists), group_sizes, np.int64)
    )


def _to_id_lists(id_lists: Iterable[list[int]]) -> pa.ListArray:
    flat_ids, offsets = [], [0]
    for token_ids in id_lists:
        flat_ids += token_ids
        offsets.append(len(flat_ids))
    return to_list_array(np.array(flat_ids, np.int32), np.diff(offsets))
