"""Byte-level BPE that gives the ids of rank-ordered merging, in time linear in the text.

A sequence of tokens is the BPE encoding of its bytes exactly if each two neighbours are *compatible*:
merging their bytes alone gives those two tokens back. So the encoder takes the longest token at each
position, and falls back on shorter ones, or steps back, where the neighbours are not compatible.
Every prefix has only one encoding, hence no position is entered twice by a valid sequence.

Bytes are held as Latin-1 strings, one character each, because pyahocorasick matches strings.
"""

from __future__ import annotations

import base64
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from math import inf
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.documents import annotate_documents, slice_by_size

# GPT-2's pattern, which cuts a text into the pieces that are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Verdicts on pairs and the ids of whole pieces are remembered up to these limits, then forgotten.
_MAX_PAIRS = 1_000_000
_MAX_PIECE_BYTES = 80 << 20
_ENTRY_BYTES = 130
_BATCH_TOKENS = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """Tokens with their ranks, which are also their ids, and the pattern that cuts texts."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each single byte"
            )

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a ``.tiktoken`` file, whose lines hold a token in base64 and its rank."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``; with ``round_trip`` also the bytes ``decoded`` from them.

    No token is special. Each row is encoded alone and whole, whatever its length and other columns.
    Null and empty texts give no tokens, and no rows give no rows.
    """
    codec = BpeCodec(vocabulary)

    def encoded(texts: list[str]) -> list[pa.Array]:
        ids = codec.encode(texts)
        return [ids, ids.value_lengths(), *([codec.decode(ids)] if round_trip else [])]

    return annotate_documents(
        docs,
        encoded,
        "token_ids array<int>, n_tokens long" + ", decoded binary" * round_trip,
    )


def decode_tokens(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes of ``token_ids``: null if the list is null or has an unknown id."""
    codec = BpeCodec(vocabulary)

    @F.arrow_udf("binary")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(
                codec.decode, slice_by_size(batch, batch.value_lengths(), _BATCH_TOKENS)
            )

    return rows.withColumn("decoded", decoded("token_ids"))


class BpeCodec:
    """Encodes and decodes batches. Its tables are built on first use, that is, in the task."""

    def __init__(self, vocabulary: Vocabulary):
        self._pattern = regex.compile(vocabulary.pattern)
        self._ranks = {
            token.decode("latin-1"): rank
            for token, rank in vocabulary.ranks.items()
            if token
        }
        self._followers: dict[int, dict[int, bool]] = defaultdict(dict)
        self._packed_ids: dict[str, bytes] = {}
        self._n_pairs = self._piece_bytes = 0

    def encode(self, texts: list[str]) -> pa.ListArray:
        known = self._packed_ids.get
        learn = self._learn_piece
        split = partial(self._pattern.findall, concurrent=False)
        packed = [
            b"".join([known(piece) or learn(piece) for piece in split(text)])
            for text in texts
        ]
        offsets = np.cumsum([0, *map(len, packed)]) // 4
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        flat = ids.flatten()
        in_range = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(self._bytes)))
        tokens = self._bytes.take(pc.if_else(in_range, flat, None))
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def encode_piece(self, piece: str) -> list[int]:
        """The ids of a Latin-1 piece. One that is itself a token is not merged, but taken whole."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        # The automaton reports matches by where they end, longest first. It runs backwards, so that
        # this is where tokens start, and a position is the number of bytes that follow it.
        longest = dict(reversed([*self._automaton.iter(piece[::-1])]))
        lengths = self._lengths
        shorter = self._shorter
        followers = self._followers
        ids, position = [], len(piece) - 1
        token = longest.get(position)
        while token is not None:
            fits = followers[ids[-1]].get(token) if ids else True
            if fits or (fits is None and self._learn_pair(ids[-1], token)):
                ids.append(token)
                position -= lengths[token]
                token = longest.get(position)
            else:
                while (token := shorter[token]) is None:
                    token = ids.pop()
                    position += lengths[token]
        return ids

    def _learn_piece(self, piece: str) -> bytes:
        self._piece_bytes += _ENTRY_BYTES + 4 * len(piece)
        if self._piece_bytes > _MAX_PIECE_BYTES:
            self._packed_ids.clear()
            self._piece_bytes = 0
        packed = array(
            "i", self.encode_piece(piece.encode().decode("latin-1"))
        ).tobytes()
        self._packed_ids[piece] = packed
        return packed

    def _learn_pair(self, left: int, right: int) -> bool:
        self._n_pairs += 1
        if self._n_pairs % _MAX_PAIRS == 0:
            self._followers.clear()
        fits = self._followers[left][right] = self._compatible(
            self._tokens[left], self._tokens[right]
        )
        return fits

    def _compatible(self, left: str, right: str) -> bool:
        """Merge the bytes of both tokens by rank, and see that no merge crosses their border."""
        rank = self._ranks.get
        parts = list(left + right)
        ranks = [rank(first + second, inf) for first, second in pairwise(parts)]
        border = len(left) - 1
        while (lowest := min(ranks)) < inf:
            at = ranks.index(lowest)
            if at == border:
                return False
            border -= at < border
            parts[at] += parts.pop(at + 1)
            del ranks[at]
            if at < len(ranks):
                ranks[at] = rank(parts[at] + parts[at + 1], inf)
            if at:
                ranks[at - 1] = rank(parts[at - 1] + parts[at], inf)
        return len(parts) == 2

    @cached_property
    def _tokens(self) -> list[str]:
        """By id, with '' for an id that is not in use."""
        by_id = {rank: token for token, rank in self._ranks.items()}
        return [by_id.get(rank, "") for rank in range(max(by_id) + 1)]

    @cached_property
    def _lengths(self) -> list[int]:
        return list(map(len, self._tokens))

    @cached_property
    def _shorter(self) -> list[int | None]:
        """By id, the longest token that is a proper prefix of that one."""

        def longest_prefix(token: str) -> int | None:
            while (token := token[:-1]) and token not in self._ranks:
                pass
            return self._ranks.get(token)

        return list(map(longest_prefix, self._tokens))

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            automaton.add_word(token[::-1], rank)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _bytes(self) -> pa.BinaryArray:
        return pa.array(
            [token.encode("latin-1") or None for token in self._tokens], pa.binary()
        )
