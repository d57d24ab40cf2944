"""A byte-level BPE vocabulary that losslessly encodes and decodes any text."""

from __future__ import annotations

import base64
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from spendtrail.llm.batches import to_list_array

# Pre-tokenization regex of the published 50k rank files. The added ``(?:\s{1024})*`` does not change the matches: it
# consumes whitespace in blocks, since one backtracking entry per space would overflow the stack on very long runs.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{1024})*\s+(?!\S)|\s+"""


class BytePairVocabulary:
    """A BPE vocabulary parsed from the contents of a ``tiktoken`` rank file."""

    def __init__(self, ranks_text: str, pattern: str = SPLIT_PATTERN):
        self.ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, ranks_text.splitlines())
        }
        self.pattern = pattern

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text in full as a list of token ids, treating special-token strings as ordinary text."""
        ids, offsets = [], [0]
        for text in texts.to_numpy(zero_copy_only=False):
            ids += self._encoding.encode_ordinary(text)
            offsets.append(len(ids))
        return to_list_array(np.array(ids, np.int32), np.diff(offsets))

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Decode a flat array of token ids into texts, where ``sizes`` is the token count of each text."""
        return pc.binary_join(to_list_array(self._tokens.take(ids), sizes), b"").cast(
            pa.string()
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte_pairs",
            pat_str=self.pattern,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(sorted(self.ranks, key=self.ranks.get), pa.binary())
